"""Structured Streaming jobs over patient records arriving as files.

Sources are folders of parquet files that land over time in arrival order;
``patient_stream`` reads them with a fixed schema. Every job keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off
without losing or repeating rows:

* ``start_masked_release`` masks rows as they arrive and appends them to a
  parquet release (the file sink commits each batch exactly once);
* ``start_dedupe`` drops exact re-deliveries, whatever order files land in;
* ``start_latest_upsert`` upserts each batch into a keyed table;
* ``MonthlySmallCells`` counts records per month and residence, sets late
  rows aside and publishes a month only once its counts are final, with
  counts below the threshold suppressed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from veil.functions import masks as m
from veil.operators.lookups import generalize
from veil.streaming.keyed_table import KeyedTable

PATIENT_SCHEMA = (
    "id bigint, gender string, age int, residence string, time string, empty string, "
    "recorded_at timestamp_ntz, arrived_at timestamp_ntz"
)


def patient_stream(spark: SparkSession, path: str, files_per_batch: int = 4) -> DataFrame:
    """Stream of patient records from parquet files landing under ``path``."""
    return (
        spark.readStream.schema(PATIENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def mask_patients(df: DataFrame, residence_outline: DataFrame) -> DataFrame:
    """The patient-release masks as a row-local transformation of a stream.

    id blurred to two leading and two trailing characters, age in width-5
    buckets, residence one level up its outline (the marker for non-labels),
    period tokenized; gender, empty and arrival time unchanged.
    """
    out = generalize(df, "residence", residence_outline, 1, on_missing="suppress")
    return out.select(
        m.blur("id", 2, 2).alias("id"), "gender", m.bucket_width("age", 5).alias("age"),
        "residence", m.tokenize("time").alias("time"), "empty", "arrived_at",
    )


def _run(writer, checkpoint: str, start_path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return writer.start(start_path) if start_path else writer.start()


def start_masked_release(stream: DataFrame, residence_outline: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Mask arriving rows and append them to the parquet release at ``sink``."""
    # The outline is a small static side read by every micro-batch: keep it in memory.
    masked = mask_patients(stream, residence_outline.cache())
    return _run(masked.writeStream.format("parquet").outputMode("append"), checkpoint, sink)


def dedupe_redeliveries(stream: DataFrame, within: str | None = None) -> DataFrame:
    """Drop rows equal to an earlier row; copies share id and arrival time.

    ``within``, such as ``"30 days"``, is for feeds that land in order of arrival:
    a key is forgotten once the feed is that far ahead of it, so the state stays
    bounded. Without it files may land in any order, and every key is kept, spread
    over the shuffle partitions.
    """
    if within is None:
        return stream.dropDuplicates(["id", "arrived_at"])
    timed = stream.withColumn("__veil_time", F.col("arrived_at").cast("timestamp")).withWatermark("__veil_time", within)
    return timed.dropDuplicatesWithinWatermark(["id", "arrived_at"]).drop("__veil_time")


def start_dedupe(stream: DataFrame, sink: str, checkpoint: str, within: str | None = None) -> StreamingQuery:
    """Append each record version once to the parquet table at ``sink``."""
    kept = dedupe_redeliveries(stream, within)
    return _run(kept.writeStream.format("parquet").outputMode("append"), checkpoint, sink)


def await_whole(query: StreamingQuery) -> None:
    """Wait for ``query`` to end; stop it and fail if a row came too late for the state and was dropped."""
    ended = False
    while not ended:
        ended = query.awaitTermination(1)
        if any(s["numRowsDroppedByWatermark"] for p in query.recentProgress for s in p["stateOperators"]):
            query.stop()
            raise RuntimeError("rows arrived later than the state is kept: widen it, or land files in order of arrival")


def start_latest_upsert(stream: DataFrame, table: KeyedTable, checkpoint: str) -> StreamingQuery:
    """Upsert each micro-batch into ``table`` by key; replays rewrite the same batch."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    return _run(stream.writeStream.foreachBatch(merge), checkpoint)


class MonthlySmallCells:
    """Monthly record counts per residence with small cells suppressed.

    A row arriving more than ``late_days`` after it was recorded is late: it
    goes to the side table ``late/`` and is not counted. Other rows are
    counted per calendar month of ``recorded_at`` and residence. Each
    micro-batch writes its late rows and partial counts to folders named by
    batch id (a replay overwrites them) and then a completion marker, so a
    restart never double counts. A month is final once the stream has seen
    rows arriving ``late_days`` after the month ended. The batch that makes it
    final also writes its counts to ``final/``, those below ``threshold``
    suppressed. A row that would still change a final month fails the batch:
    files must land in order of arrival.
    """

    def __init__(self, spark: SparkSession, path: str, late_days: int = 30, threshold: int = 5):
        self.spark = spark
        self.path = path.rstrip("/")
        self.late_days = late_days
        self.threshold = threshold

    def _late(self) -> F.Column:
        return F.col("arrived_at") > F.col("recorded_at") + F.expr(f"INTERVAL {int(self.late_days)} DAYS")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            late = batch.filter(self._late())
            late.write.mode("overwrite").parquet(f"{self.path}/late/batch={batch_id}")
            counts = batch.filter(~self._late()).groupBy(
                F.date_trunc("month", "recorded_at").cast("timestamp_ntz").alias("month_start"), "residence"
            ).agg(F.count(F.lit(1)).alias("records"))
            counts.write.mode("overwrite").parquet(f"{self.path}/counts/batch={batch_id}")
            earlier = [b for b in self._committed() if b < batch_id]
            before = self._horizon(earlier)
            now = max(filter(None, [before, batch.agg(F.max("arrived_at")).first()[0]]), default=None)
            if not batch.filter(~self._late() & self._final(before, F.date_trunc("month", "recorded_at"))).isEmpty():
                raise RuntimeError("rows of a month that is published already: land files in order of arrival")
            new = self._final(now) & ~self._final(before)
            self._cells([*earlier, batch_id], new).write.mode("overwrite").parquet(f"{self.path}/final/batch={batch_id}")
            # Written last: its presence marks the batch as complete.
            seen = batch.agg(F.max("arrived_at").alias("max_arrived"))
            seen.write.mode("overwrite").parquet(f"{self.path}/progress/batch={batch_id}")
        finally:
            batch.unpersist()

    def start(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return _run(stream.writeStream.foreachBatch(self.process), checkpoint)

    def _progress(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/progress")
        except AnalysisException:
            return None

    def _committed(self) -> list[int]:
        progress = self._progress()
        if progress is None:
            return []
        return sorted(int(r[0]) for r in progress.select("batch").distinct().collect())

    def _horizon(self, batches: list[int]) -> dt.datetime | None:
        """The latest arrival in these batches."""
        if not batches:
            return None
        return self._progress().filter(F.col("batch").isin(batches)).agg(F.max("max_arrived")).first()[0]

    def _final(self, horizon: dt.datetime | None, month_start: F.Column | str = "month_start") -> F.Column:
        """Whether no row on time can come for a month any more, once rows have arrived up to ``horizon``."""
        if horizon is None:
            return F.lit(False)
        month_end = F.add_months(month_start, 1).cast("timestamp_ntz")
        return month_end + F.expr(f"INTERVAL {int(self.late_days)} DAYS") < F.lit(horizon)

    def _cells(self, batches: list[int], months: F.Column) -> DataFrame:
        """``(month_start, residence, records, suppressed)`` of some months, from the counts of ``batches``."""
        counts = self.spark.read.option("basePath", f"{self.path}/counts").parquet(
            *[f"{self.path}/counts/batch={b}" for b in batches]).drop("batch")
        total = counts.filter(months).groupBy("month_start", "residence").agg(F.sum("records").alias("records"))
        small = F.col("records") < F.lit(self.threshold)
        return total.select(
            "month_start", "residence",
            F.when(small, F.lit(None).cast("bigint")).otherwise(F.col("records").cast("bigint")).alias("records"),
            small.alias("suppressed"),
        )

    def published(self, input_complete: bool = False) -> DataFrame:
        """The final months: ``(month_start, residence, records, suppressed)``, as the batches published them.

        With ``input_complete`` (the source has ended) the months still open to
        on-time rows are added; otherwise they are held back.
        """
        done = self._committed()
        if not done:
            raise ValueError("no batch has been processed yet")
        final = self.spark.read.option("basePath", f"{self.path}/final").parquet(
            *[f"{self.path}/final/batch={b}" for b in done]).drop("batch")
        if input_complete:
            final = final.unionByName(self._cells(done, ~self._final(self._horizon(done))))
        return final

    def late_rows(self) -> DataFrame:
        done = self._committed()
        return self.spark.read.option("basePath", f"{self.path}/late").parquet(
            *[f"{self.path}/late/batch={b}" for b in done]).drop("batch")
