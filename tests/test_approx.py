"""Approximate and random queries checked against exact answers within their error bounds."""

import math

import duckdb
import pytest

from veil.plans import masking, reports


@pytest.fixture(scope="module")
def mid_dir():
    import os
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def duck(path, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW patients AS SELECT * FROM read_parquet('{path}/patients.parquet')")
    return con.execute(sql).fetchall()


def test_distinct_combos_within_two_percent(spark, mid_dir):
    est = masking.distinct_quasi_combos(spark, mid_dir).first()[0]
    exact = duck(mid_dir, "SELECT count(*) FROM (SELECT DISTINCT gender, age, residence, time FROM patients)")[0][0]
    assert abs(est - exact) <= 0.02 * exact


def test_age_deciles_rank_error(spark, mid_dir):
    ages = sorted(r[0] for r in duck(mid_dir, "SELECT age FROM patients WHERE age IS NOT NULL"))
    n = len(ages)
    present = set(ages)
    for row in masking.age_deciles(spark, mid_dir).collect():
        below = sum(1 for a in ages if a < row.age)
        at_or_below = sum(1 for a in ages if a <= row.age)
        assert row.age in present
        assert below < (row.q + 0.01) * n
        assert at_or_below >= (row.q - 0.01) * n


def test_heavy_residences(spark, mid_dir):
    counts = dict(duck(mid_dir, "SELECT residence, count(*) FROM patients WHERE residence IS NOT NULL GROUP BY 1"))
    n = duck(mid_dir, "SELECT count(*) FROM patients")[0][0]
    got = {r.residence: r.est_rows for r in masking.heavy_residences(spark, mid_dir).collect()}
    for value, c in counts.items():
        if c >= 0.005 * n:
            assert value in got
        if c < 0.0025 * n:
            assert value not in got
    for value, est in got.items():
        assert abs(est - counts[value]) <= 0.001 * n


def test_preview_sample_size_and_rows(spark, mid_dir):
    n = duck(mid_dir, "SELECT count(*) FROM patients")[0][0]
    sample = masking.release_preview_sample(spark, mid_dir)
    size = sample.count()
    assert abs(size - 0.01 * n) <= 5 * math.sqrt(0.0099 * n) + 1
    src = spark.read.parquet(f"{mid_dir}/patients.parquet")
    assert sample.exceptAll(src).count() == 0
    again = masking.release_preview_sample(spark, mid_dir)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, sample.collect()), key=str)


def test_noisy_mean_bounds(spark, mid_dir):
    m = duck(mid_dir, "SELECT CAST(trunc(avg(age)) AS INTEGER) FROM patients")[0][0]
    ages = [r.age for r in masking.noisy_mean_ages(spark, mid_dir).collect()]
    mean = sum(ages) / len(ages)
    sd = math.sqrt(sum((a - mean) ** 2 for a in ages) / len(ages))
    assert abs(mean - (m - 0.5)) <= 0.25
    assert abs(sd - 2.02) <= 0.2
    assert max(abs(a - m) for a in ages) <= 20


def test_permutation_keeps_multiset(spark, mid_dir):
    src = spark.read.parquet(f"{mid_dir}/people.parquet")
    out = masking.permute_names(spark, mid_dir)
    assert sorted(map(str, (r.name for r in out.collect()))) == sorted(map(str, (r.name for r in src.collect())))
    assert out.drop("name").exceptAll(src.drop("name")).count() == 0


def test_attribute_inference_reports_metrics(spark, small_dir):
    row = reports.attribute_inference(spark, small_dir).first()
    assert row.train_rows > row.test_rows > 0
    assert 0.0 <= row.accuracy <= 1.0 and 0.5 <= row.baseline_accuracy <= 1.0
