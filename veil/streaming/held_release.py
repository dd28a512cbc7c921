"""Release a stream's rows only once enough persons share their values.

Rows with equal released values form a class. The state of a class is small: how
many of its rows are held back, and fewer than k ids, or the fact that it is
open. Held rows are equal, so their number is all that is needed to release them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Released rows of one class that one task writes in one go.
_RUN = 4096


def hold_until_k(stream: DataFrame, columns: Sequence[str], person: str = "id", k: int = 3) -> DataFrame:
    """The ``columns``, as text, of all rows whose class has ``k`` distinct persons so far or gets them later.

    A null is a value of its own in a column, and no person. Only the released
    columns come out. Each task first merges its rows by class, so a class with
    most of the rows reaches its state as a few counts.
    """
    columns = list(columns)
    classes = ", ".join(f"`{c}` string" for c in columns)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            merged = table.group_by(columns).aggregate([(person, "distinct"), (person, "count", pc.CountOptions("all"))])
            ids = [[i for i in found if i is not None][:k] for found in merged[f"{person}_distinct"].to_pylist()]
            merged = merged.select(columns).append_column("ids", pa.array(ids, pa.list_(pa.string()))).append_column(
                "n", merged[f"{person}_count"])
            yield from merged.combine_chunks().to_batches()

    def release(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ids, held, is_open = state.get if state.exists else ([], 0, False)
        seen = set(ids)
        for part in parts:
            held += int(part["n"].sum())
            if not is_open:
                for found in part["ids"]:
                    seen.update(found)
                is_open = len(seen) >= k
        if is_open:
            state.update(([], 0, True))
            if held:
                yield pd.DataFrame([[*(None if pd.isna(v) else v for v in key), held]], columns=[*columns, "n"])
        else:
            state.update((sorted(seen), held, False))

    narrow = stream.select(*[F.col(c).cast("string").alias(c) for c in columns], F.col(person).cast("string").alias(person))
    merged = narrow.mapInArrow(merge, f"{classes}, ids array<string>, n bigint")
    counts = merged.groupBy(*columns).applyInPandasWithState(
        release, f"{classes}, n bigint", "ids array<string>, held bigint, is_open boolean", "append",
        GroupStateTimeout.NoTimeout)
    runs = counts.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1, F.lit(_RUN).cast("bigint"))).alias("first"))
    copies = F.sequence(F.lit(1).cast("bigint"), F.least(F.lit(_RUN), F.col("n") - F.col("first")))
    return runs.repartition("first", *columns).select(*columns, F.explode(copies).alias("copy")).drop("copy")


def start_held_release(stream: DataFrame, columns: Sequence[str], sink: str, checkpoint: str, person: str = "id",
                       k: int = 3) -> StreamingQuery:
    """Append released rows to the parquet table at ``sink``; held ones stay in the checkpoint's state.

    A stopped query resumes from ``checkpoint`` without losing or repeating rows.
    """
    released = hold_until_k(stream, columns, person, k)
    return (released.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start(sink))
