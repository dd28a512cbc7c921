"""Microaggregation of several columns at once, along a space-filling curve."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veil.common import require_columns
from veil.operators.ranking import with_rank


def hilbert_positions(points: np.ndarray, bits: int) -> np.ndarray:
    """Where each point (integers below 2^bits, one column per dimension) lies on the Hilbert curve.

    Neighbours on the curve are neighbours in space. ``bits`` times the number of
    dimensions must not exceed 62.
    """
    x = points.T.astype(np.int64)
    dims = len(x)
    step = 1 << (bits - 1)
    while step > 1:  # undo the rotations and reflections of each level, from the coarsest
        low = step - 1
        for d in range(dims):
            high = (x[d] & step) != 0
            swap = np.where(high, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(high, low, swap)
            x[d] ^= swap if d else 0
        step >>= 1
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    flips = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << b), (1 << b) - 1, 0)
    x ^= flips
    position = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for d in range(dims):
            position = position << 1 | (x[d] >> b & 1)
    return position


def microaggregate_columns(df: DataFrame, columns: Sequence[str], n: int, key: str) -> DataFrame:
    """Replace the numbers in ``columns`` by their means over groups of ``n`` to ``2n - 1`` neighbouring rows.

    Rows are neighbours if they are close in all columns together, each scaled to
    its range. Values become doubles; a null stays null and takes no part in the
    mean. ``key`` (unique) breaks ties. Fails if there are fewer than ``n`` rows.
    """
    columns = list(columns)
    require_columns(df, key, *columns)
    if n < 1:
        raise ValueError("microaggregation needs n >= 1")
    ends = df.agg(F.count(F.lit(1)).alias("rows"), *[f(c).cast("double") for c in columns for f in (F.min, F.max)]).first()
    total = ends[0]
    if total < n:
        raise ValueError(f"{total} rows can't form groups of {n}")
    low = np.array([v or 0.0 for v in ends[1::2]])
    width = np.maximum(np.array([v or 0.0 for v in ends[2::2]]) - low, 1e-300)
    bits = min(20, 62 // len(columns))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([batch.column(c).cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
                                      for c in columns])
            share = np.nan_to_num((values - low) / width, nan=0.5)
            points = np.clip(share * (1 << bits), 0, (1 << bits) - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_positions(points, bits))],
                                             names=[*batch.schema.names, "__veil_curve"])

    placed = df.mapInArrow(place, T.StructType([*df.schema.fields, T.StructField("__veil_curve", T.LongType())]))
    ranked = with_rank(placed, ["__veil_curve", key], "__veil_rank", unique=True)
    group = F.least(F.floor((F.col("__veil_rank") - 1) / n), F.lit(total // n - 1))
    together = Window.partitionBy("__veil_group")
    means = ranked.withColumn("__veil_group", group).withColumns(
        {c: F.when(F.col(c).isNotNull(), F.avg(c).over(together)) for c in columns})
    return means.select(*df.columns)
