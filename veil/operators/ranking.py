"""Consecutive global ranks and seeded permutations without a single-task sort.

``row_number().over(Window.orderBy(...))`` with no partition moves every row
into one task. ``with_rank`` instead deals the rows out by ranges of their sort
key, sorts each partition, and writes the rows with their positions. A row's
rank is its position plus the sizes of the partitions before its own, a table
with one row per partition.

Equal rows are told apart first, so no two sort keys are equal and a value that
holds most of the rows is spread over many partitions. Nothing grows with the
size of a group: there are no per-group arrays, windows or buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veil.common import require_columns, work_dir
from veil.functions.keyed_random import fresh_seed, keyed_bits
from veil.operators.copies import number_copies

_AT = "__veil_at"
_COPY = "__veil_copy"
# Spark numbers rows by partition in the upper bits and by position in the lower ones.
_POSITION_BITS = 33


def with_rank(
    df: DataFrame,
    order_by: Sequence[str],
    rank_col: str = "rank",
    descending: Sequence[str] = (),
    unique: bool = False,
    stored: bool = False,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``rank_col`` = 1..n following ``order_by`` ascending, nulls first.

    Columns also named in ``descending`` run from high to low, nulls last. Ties
    are broken by the other columns, ascending; rows equal in every column take
    consecutive ranks. Pass ``unique`` if no two rows are equal in ``order_by``,
    which saves a shuffle. Pass ``stored`` if ``df`` is read from files and only
    filtered or changed row by row since: rows then come in the same order each
    time, so their places tell equal ones apart, which saves it too. Columns in
    ``spread_by`` come last in the order and are left out of the result. The sorted
    rows are written to the shared work folder, so ranks stay the same when an
    executor is lost.
    """
    require_columns(df, *order_by, *descending, *spread_by)
    kept = [c for c in df.columns if c not in spread_by]
    if rank_col in df.columns:
        raise ValueError(f"column {rank_col} exists already")
    spark = df.sparkSession
    if unique:
        rows = df
    elif stored:
        rows = df.withColumn(_COPY, F.monotonically_increasing_id())
    else:
        rows = number_copies(df, _COPY)
    ties = list(spread_by) if unique else [c for c in rows.columns if c not in order_by]
    keys = [F.col(c).desc_nulls_last() if c in descending else F.col(c).asc_nulls_first() for c in [*order_by, *ties]]
    path = work_dir(spark, "ranked")
    (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .select(*kept, F.monotonically_increasing_id().alias(_AT)).write.parquet(path))
    placed = spark.read.parquet(path)
    part = F.shiftright(_AT, _POSITION_BITS)
    sizes = placed.groupBy(part.alias("__veil_slice")).agg(F.count(F.lit(1)).alias("__veil_size"))
    # One row per partition.
    before = F.sum("__veil_size").over(Window.orderBy("__veil_slice")) - F.col("__veil_size")
    offsets = sizes.select("__veil_slice", before.alias("__veil_before"))
    position = F.col(_AT).bitwiseAND((1 << _POSITION_BITS) - 1)
    return (placed.join(F.broadcast(offsets), part == F.col("__veil_slice"))
            .select(*kept, (F.col("__veil_before") + position + 1).alias(rank_col)))


def permute(df: DataFrame, column: str, key: str, seed: str | None = None, unique: bool = False) -> DataFrame:
    """Randomly reassign the values of ``column`` across rows, keeping its multiset.

    Rows are ordered by ``key`` (unique) and, separately, by a keyed hash of
    ``seed`` and ``key``; the value of the i-th row in hash order moves to the
    i-th row in key order. The same seed gives the same assignment on any
    partitioning. Anyone holding the seed can undo it, so the default seed is
    fresh for each call. Pass ``unique`` if no key is repeated, which saves two
    shuffles.
    """
    require_columns(df, column, key)
    seed = fresh_seed() if seed is None else seed
    positions = with_rank(df.drop(column), [key], "__veil_pos", unique=unique)
    draws = df.select(
        F.col(column).alias("__veil_val"),
        keyed_bits(seed, f"permute:{column}", key).alias("__veil_h"),
        F.col(key).alias("__veil_key"),
    )
    shuffled = with_rank(draws, ["__veil_h", "__veil_key"], "__veil_pos", unique=unique).select("__veil_pos", "__veil_val")
    joined = positions.join(shuffled, "__veil_pos")
    return joined.select(*[F.col("__veil_val").alias(c) if c == column else F.col(c) for c in df.columns])
