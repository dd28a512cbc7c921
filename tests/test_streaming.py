import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from veil.streaming.keyed_table import KeyedTable, upsert_in_batches
from veil.streaming.patients import (
    PATIENT_SCHEMA,
    MonthlySmallCells,
    await_whole,
    patient_stream,
    start_dedupe,
    start_latest_upsert,
)

T0 = dt.datetime(2010, 1, 1)


def rows():
    """Made-up patient versions: daily records, one re-delivery and one late arrival."""
    out = []
    for i in range(60):
        rec = T0 + dt.timedelta(days=i)
        arr = rec + dt.timedelta(hours=5)
        out.append((i % 20, "F" if i % 2 else "M", i, "2417" if i % 3 else None, "2008 - 2010", None, rec, arr))
    out.append(out[5])                      # exact re-delivery
    late = out[7]
    out.append(late[:6] + (late[6], late[6] + dt.timedelta(days=45)))   # arrives 45 days late
    return out


def land(spark, data, feed, stage, tag, chunks=3):
    """Write rows as parquet files landing one by one in the feed folder, in arrival order."""
    data = sorted(data, key=lambda r: r[7])
    step = len(data) // chunks + 1
    for i in range(chunks):
        part = data[i * step:(i + 1) * step]
        out = f"{stage}/{tag}-{i:03d}"
        spark.createDataFrame(part, PATIENT_SCHEMA).coalesce(1).write.parquet(out)
        name = next(f for f in os.listdir(out) if f.endswith(".parquet"))
        os.rename(f"{out}/{name}", f"{feed}/{tag}-{i:03d}.parquet")


def run_twice(spark, data, start):
    """Land half the rows, run to the end, stop; land the rest and resume from the checkpoint."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = f"{base}/feed"
    os.makedirs(feed)
    half = len(data) // 2
    ordered = sorted(data, key=lambda r: r[7])
    for n, chunk in enumerate((ordered[:half], ordered[half:])):
        land(spark, chunk, feed, f"{base}/stage", f"p{n}")
        start(patient_stream(spark, feed, files_per_batch=1), base).awaitTermination()
    return base


def test_dedupe_stream_keeps_each_version_once(spark):
    data = rows()
    base = run_twice(spark, data, lambda s, b: start_dedupe(s, f"{b}/kept", f"{b}/ckpt"))
    got = spark.read.parquet(f"{base}/kept")
    want = spark.createDataFrame(data, PATIENT_SCHEMA).distinct()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_upsert_stream_equals_latest_versions(spark):
    data = rows()
    holder = {}

    def start(s, b):
        holder.setdefault("t", KeyedTable(spark, f"{b}/latest", "id", "arrived_at"))
        return start_latest_upsert(s, holder["t"], f"{b}/ckpt")

    run_twice(spark, data, start)
    got = {r.id: r.arrived_at for r in holder["t"].read().collect()}
    want = {}
    for r in data:
        want[r[0]] = max(want.get(r[0], r[7]), r[7])
    assert got == want


def test_batch_upsert_resumes_without_repeating(spark):
    data = rows()
    src = spark.createDataFrame(data, PATIENT_SCHEMA)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    table = KeyedTable(spark, path, "id", "arrived_at")
    day = F.dayofyear("arrived_at")
    upsert_in_batches(table, src.filter(F.col("arrived_at") < T0 + dt.timedelta(days=20)), day)
    first = len(table.committed())
    upsert_in_batches(table, src, day)          # resumes; earlier batches are skipped
    assert len(table.committed()) > first
    table.compact()
    assert table.read().count() == 20


def test_monthly_cells_set_late_rows_aside(spark):
    data = rows()
    holder = {}

    def start(s, b):
        holder.setdefault("job", MonthlySmallCells(spark, f"{b}/cells"))
        return holder["job"].start(s, f"{b}/ckpt")

    run_twice(spark, data, start)
    job = holder["job"]
    assert job.late_rows().count() == 1
    out = job.published(input_complete=True).collect()
    counted = [r for r in data if r[7] - r[6] <= dt.timedelta(days=30)]
    assert sum((r.records or 0) for r in out) + sum(1 for r in out if r.suppressed) <= len(counted)
    held = job.published().collect()
    assert {r.month_start for r in held} < {r.month_start for r in out}
    jan = [r for r in out if r.month_start == dt.datetime(2010, 1, 1) and r.residence == "2417"]
    assert jan and jan[0].records == sum(1 for r in counted if r[6].month == 1 and r[6].year == 2010 and r[3] == "2417")


def test_catch_up_merge_equals_batch_by_batch(spark):
    data = rows()
    src = spark.createDataFrame(data, PATIENT_SCHEMA)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = F.dayofyear("arrived_at")
    one = KeyedTable(spark, f"{base}/one", "id", "arrived_at")
    upsert_in_batches(one, src.filter(F.col("arrived_at") < T0 + dt.timedelta(days=20)), day)
    upsert_in_batches(one, src, day, together=True)        # resumes: only missing batches
    each = KeyedTable(spark, f"{base}/each", "id", "arrived_at")
    upsert_in_batches(each, src, day)
    assert sorted(map(tuple, one.read().collect())) == sorted(map(tuple, each.read().collect()))
    assert one.committed() == each.committed()


def test_bounded_deduplication_keeps_each_version_once_and_forgets_old_keys(spark):
    data = rows()
    queries = []

    def start(s, b):
        queries.append(start_dedupe(s, f"{b}/kept", f"{b}/ckpt", "10 days"))
        await_whole(queries[-1])
        return queries[-1]

    base = run_twice(spark, data, start)
    assert sorted(map(str, spark.read.parquet(f"{base}/kept").collect())) == sorted(
        map(str, spark.createDataFrame(data, PATIENT_SCHEMA).distinct().collect()))
    assert queries[-1].recentProgress[-1]["stateOperators"][0]["numRowsTotal"] < len(set(data)) / 2


def test_rows_too_late_for_bounded_deduplication_fail_the_job(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{base}/feed")
    data = sorted(rows(), key=lambda r: r[7])
    for tag, part in (("a", data[30:]), ("b", data[:5])):
        land(spark, part, f"{base}/feed", f"{base}/stage", tag, chunks=1)
        query = start_dedupe(patient_stream(spark, f"{base}/feed"), f"{base}/kept", f"{base}/ckpt", "10 days")
        if tag == "a":
            await_whole(query)
    with pytest.raises(RuntimeError, match="later than the state"):
        await_whole(query)


def test_months_are_published_while_the_stream_runs(spark):
    # Made-up records, ten a month, each arriving the next day.
    days = [dt.datetime(2010, m, d) for m in range(1, 7) for d in range(1, 21, 2)]
    data = [(i, "F", 1, "2417", None, None, day, day + dt.timedelta(days=1)) for i, day in enumerate(days)]
    jobs = []

    def start(s, b):
        jobs.append(MonthlySmallCells(spark, f"{b}/cells"))
        query = jobs[-1].start(s, f"{b}/ckpt")
        query.awaitTermination()
        jobs[-1].seen = {(r.month_start.month, r.records) for r in jobs[-1].published().collect()}
        return query

    run_twice(spark, data, start)
    assert jobs[0].seen == {(1, 10)} and jobs[1].seen == {(m, 10) for m in range(1, 5)}
    assert {(r.month_start.month, r.records) for r in jobs[1].published(input_complete=True).collect()} == {
        (m, 10) for m in range(1, 7)}
