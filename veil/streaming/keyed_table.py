"""A keyed table kept current by upserts, safe to resume after a stop.

Layout under one folder:

* ``log/batch=<n>/`` holds batch ``n`` reduced to one row per key (its
  newest version). Writing a batch overwrites only its own folder, so a
  replayed batch after a crash rewrites the same files: upserts are
  idempotent.
* ``done/batch=<n>/`` is written after the log folder is complete; a batch
  without it is treated as never applied and is replayed.
* ``base/snapshot=<n>/`` is an optional compacted snapshot, valid once
  ``base_done/snapshot=<n>/`` exists, which lists the batches it holds. A batch
  that commits later is read from the log, whatever its number.
* ``erased/request=<n>/`` lists keys that must not come back. They are left out
  of every read and every later batch.

Reading merges the snapshot and the committed log by key and keeps the row
with the greatest version, so an older version never replaces a newer one
whatever order batches arrive in, and a re-delivered identical row changes
nothing. Each upsert writes only its own batch (no rewrite of the table);
``compact`` folds the log into a new snapshot when it grows long.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.operators.versions import latest_versions


class KeyedTable:
    """Upsert-by-key table over parquet folders under ``path``."""

    def __init__(self, spark: SparkSession, path: str, key: str, version: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.version = version

    # -- progress ---------------------------------------------------------

    def _numbers(self, sub: str, column: str) -> list[int]:
        """Partition values ``column=<n>`` present under ``sub``, read with Spark."""
        try:
            found = self.spark.read.parquet(f"{self.path}/{sub}").select(column).distinct().collect()
        except AnalysisException:
            return []
        return sorted(int(r[0]) for r in found)

    def committed(self) -> list[int]:
        """Batch numbers whose upsert finished."""
        return self._numbers("done", "batch")

    # -- writes -----------------------------------------------------------

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch; replaying the same batch id gives the same table."""
        newest = latest_versions(self._without_erased(batch), self.key, self.version)
        newest.write.mode("overwrite").parquet(f"{self.path}/log/batch={int(batch_id)}")
        self.spark.createDataFrame([(True,)], "committed boolean").write.mode("overwrite").parquet(
            f"{self.path}/done/batch={int(batch_id)}"
        )

    def upsert_pending(self, rows: DataFrame, batch_col: str) -> list[int]:
        """Merge every batch of ``rows`` not yet committed, in one distributed write.

        Each pending batch is reduced to its newest version per key and written
        to its own ``log/batch=<n>`` folder (dynamic partition overwrite, so a
        rerun after a crash rewrites exactly those folders); the markers are
        written afterwards. Returns the batch numbers merged.
        """
        done = set(self.committed())
        numbers = [int(r[0]) for r in rows.select(batch_col).distinct().collect()]
        pending = sorted(n for n in numbers if n not in done)
        if not pending:
            return []
        todo = self._without_erased(rows.filter(F.col(batch_col).isin(pending)))
        others = [c for c in todo.columns if c not in (batch_col, self.key)]
        newest = todo.groupBy(batch_col, self.key).agg(
            F.max_by(F.struct(*others), F.col(self.version)).alias("__veil_row")
        ).select(batch_col, self.key, *[F.col(f"__veil_row.{c}").alias(c) for c in others])
        (newest.withColumnRenamed(batch_col, "batch").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{self.path}/log"))
        markers = self.spark.createDataFrame([(True, n) for n in pending], "committed boolean, batch long")
        (markers.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{self.path}/done"))
        return pending

    def compact(self) -> None:
        """Fold the snapshot and the committed log into a new snapshot."""
        done = self.committed()
        if not done:
            return
        number = max(self._numbers("base_done", "snapshot"), default=0) + 1
        self._merged(done).write.mode("overwrite").parquet(f"{self.path}/base/snapshot={number}/data")
        self.spark.createDataFrame([(b,) for b in done], "held bigint").write.mode("overwrite").parquet(
            f"{self.path}/base_done/snapshot={number}"
        )

    def erase(self, keys: DataFrame) -> None:
        """Remove the rows of ``keys`` (a table with the key column) and keep them out of later batches.

        Writes a snapshot without them. ``superseded`` then names the folders that
        still hold older versions of the table; whoever owns the storage deletes them.
        """
        number = max(self._numbers("erased", "request"), default=0) + 1
        keys.select(self.key).distinct().write.mode("overwrite").parquet(f"{self.path}/erased/request={number}")
        self.compact()

    def _without_erased(self, rows: DataFrame) -> DataFrame:
        if not self._numbers("erased", "request"):
            return rows
        gone = self.spark.read.parquet(f"{self.path}/erased").select(self.key).distinct()
        return rows.join(gone, self.key, "left_anti").select(*rows.columns)

    def superseded(self) -> list[str]:
        """Folders that reads no longer use: older snapshots, and batches held by the latest one."""
        snapshots = self._numbers("base_done", "snapshot")
        if not snapshots:
            return []
        held = self.spark.read.parquet(f"{self.path}/base_done/snapshot={snapshots[-1]}").collect()
        return [f"{self.path}/base/snapshot={n}" for n in snapshots[:-1]] + sorted(
            f"{self.path}/log/batch={r.held}" for r in held)

    # -- reads ------------------------------------------------------------

    def read(self) -> DataFrame:
        """The current table: one row per key, its newest version."""
        return self._merged(self.committed())

    def _merged(self, done: list[int]) -> DataFrame:
        """The newest versions in the latest snapshot and in those of the batches ``done`` that it lacks."""
        snapshot = max(self._numbers("base_done", "snapshot"), default=0)
        parts, held = [], set()
        if snapshot:
            parts.append(self.spark.read.parquet(f"{self.path}/base/snapshot={snapshot}/data"))
            marks = self.spark.read.parquet(f"{self.path}/base_done/snapshot={snapshot}")
            held = {r.held for r in marks.collect()}
        fresh = [b for b in done if b not in held]
        if fresh:
            logs = self.spark.read.option("basePath", f"{self.path}/log").parquet(
                *[f"{self.path}/log/batch={b}" for b in fresh]
            ).drop("batch")
            parts.append(logs)
        if not parts:
            raise ValueError(f"keyed table at {self.path} has no committed batch")
        merged = parts[0]
        for p in parts[1:]:
            merged = merged.unionByName(p)
        return latest_versions(self._without_erased(merged), self.key, self.version)


def upsert_in_batches(table: KeyedTable, source: DataFrame, batch_of, transform=None,
                      together: bool = False) -> KeyedTable:
    """Merge ``source`` into ``table`` batch by batch, in batch order.

    ``batch_of`` is a column giving each row's batch number (for example its
    arrival month); batches already committed are skipped, so a job stopped
    part way resumes where it left off without losing or repeating a batch.
    ``transform`` (a row-local mask) is applied to each batch before it is
    merged. With ``together`` all pending batches are merged by one job (a
    catch-up run); otherwise one job per batch, in batch order.
    """
    tagged = source.withColumn("__veil_batch", batch_of.cast("long"))
    if together:
        masked = transform(tagged) if transform is not None else tagged
        table.upsert_pending(masked, "__veil_batch")
        return table
    numbers = [r[0] for r in tagged.select("__veil_batch").distinct().orderBy("__veil_batch").collect()]
    done = set(table.committed())
    for n in numbers:
        if n in done:
            continue
        batch = tagged.filter(F.col("__veil_batch") == n).drop("__veil_batch")
        if transform is not None:
            batch = transform(batch)
        table.upsert(batch, n)
    return table
