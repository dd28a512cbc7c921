"""Running a text kernel over a column, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# Rows that are Python objects at the same time.
ROWS_AT_ONCE = 256

Kernel = Callable[[list[str]], list[pa.Array]]


def annotate(df: DataFrame, text_col: str, fields: list[StructField], make_kernel: Callable[[], Kernel]) -> DataFrame:
    """``df`` with the columns that a kernel makes of each text.

    ``make_kernel`` runs once per task and returns a function from a list of
    texts (null becomes the empty text) to one Arrow array per field. Rows keep
    their partition, so nothing is shuffled. A column of ``df`` that has the name
    of a new field, in any case, is replaced by it.
    """
    new = {f.name.lower() for f in fields}
    kept = df.select([c for c in df.columns if c.lower() not in new or c == text_col])
    carried = [c for c in kept.columns if c.lower() not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = make_kernel()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = [t or "" for t in part.column(text_col).to_pylist()]
                columns = [part.column(c) for c in carried] + kernel(texts)
                yield pa.RecordBatch.from_arrays(columns, names=carried + [f.name for f in fields])

    return kept.mapInArrow(run, StructType([kept.schema[c] for c in carried] + fields))
