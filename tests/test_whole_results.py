"""No row is lost or added: repeated ids, restarts in mid-year, late batches, blanks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from veil.common import work_dir
from veil.operators.aggregates import microaggregate
from veil.operators import copies
from veil.plans.masking import noisy_mean_ages, release_preview_sample
from veil.plans.releases import upsert_masked_release
from veil.sources.records import write_records
from veil.streaming.keyed_table import KeyedTable


def test_older_batch_after_compaction_is_read(spark):
    table = KeyedTable(spark, work_dir(spark, "test-table"), "id", "version")
    table.upsert(spark.createDataFrame([(1, 5)], "id int, version int"), 7)
    table.compact()
    table.upsert(spark.createDataFrame([(2, 1), (1, 4)], "id int, version int"), 3)
    table.compact()
    assert sorted(map(tuple, table.read().collect())) == [(1, 5), (2, 1)]


def test_release_resumes_in_mid_year(spark, small_dir):
    base = work_dir(spark, "test-release")
    patients = spark.read.parquet(f"{small_dir}/patients.parquet")
    early = patients.filter(F.col("arrived_at") < F.lit(dt.datetime(2012, 6, 17)))
    early.write.parquet(f"{base}/early/patients.parquet")
    upsert_masked_release(spark, f"{base}/early", f"{base}/table")
    resumed = upsert_masked_release(spark, small_dir, f"{base}/table")
    assert resumed.exceptAll(upsert_masked_release(spark, small_dir)).count() == 0
    assert resumed.count() == patients.select("id").distinct().count()


def test_merge_without_values_fails(spark):
    with pytest.raises(Exception, match="at least 5 values"):
        microaggregate(spark.createDataFrame([(None,)], "age int"), "age", 5, remainder="merge").collect()


def test_csv_keeps_blanks(spark):
    path = f"{work_dir(spark, 'test-csv')}/out"
    write_records(spark.createDataFrame([(" padded ",)], "name string"), path, "csv")
    assert [r.value for r in spark.read.text(path).collect()] == [" padded "]


def test_copies_are_numbered_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(copies, "RANGE", 4)
    rows = spark.createDataFrame([("a", None)] * 11 + [("a", 1)] * 4 + [(None, 1)], "s string, n int")
    got = sorted((r.s or "", r.n or 0, r.copy) for r in copies.number_copies(rows, "copy").collect())
    assert got == [("", 1, 1)] + [("a", 0, i) for i in range(1, 12)] + [("a", 1, i) for i in range(1, 5)]


@pytest.mark.parametrize("job", [noisy_mean_ages, release_preview_sample])
def test_draws_do_not_depend_on_files(spark, job):
    base = spark.range(3000).selectExpr(
        "id % 1500 AS id", "'F' AS gender", "cast(id % 90 AS int) AS age", "'r' AS residence", "'t' AS time",
        "cast(null AS string) AS empty", "timestamp_ntz'2012-01-01 00:00:00' AS recorded_at",
        "timestamp_ntz'2012-01-02 00:00:00' AS arrived_at").withColumn("age", F.lit(40))
    results = []
    for files in (1, 4):
        root = work_dir(spark, "test-draws")
        base.repartition(files).write.parquet(f"{root}/patients.parquet")
        results.append(sorted((r.id, r.age) for r in job(spark, root).collect()))
    assert results[0] == results[1] and results[0]
