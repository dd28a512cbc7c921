import statistics

import pytest
from pyspark.sql import functions as F

from veil.common import work_dir
from veil.operators import aggregates as ag
from veil.operators import ranking as rk


def test_mean_truncates_integers_twice(spark):
    ints = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "id long, v int")
    assert [r.v for r in ag.replace_with_mean(ints, "v").collect()] == [1, 1, 1]
    doubles = spark.createDataFrame([(1, 1.0), (2, 2.0)], "id long, v double")
    assert [r.v for r in ag.replace_with_mean(doubles, "v").collect()] == [1.5, 1.5]
    assert ag.replace_with_mean(ints, "v").schema["v"].dataType.simpleString() == "int"


def test_noisy_mean_is_seeded_and_partition_independent(spark):
    df = spark.range(4000).select(F.col("id"), F.lit(30).alias("v"))
    a = ag.replace_with_mean(df, "v", 2.0, seed="s", key=["id"])
    b = ag.replace_with_mean(df.repartition(7), "v", 2.0, seed="s", key=["id"])
    got = sorted((r.id, r.v) for r in a.collect())
    assert got == sorted((r.id, r.v) for r in b.collect())
    vals = [v for _, v in got]
    assert abs(statistics.mean(vals) - 29.5) < 0.25
    assert abs(statistics.pstdev(vals) - 2.02) < 0.2
    with pytest.raises(ValueError):
        ag.replace_with_mean(df, "v", 2.0)


def test_group_sum_keeps_rows_and_null_groups(spark):
    df = spark.createDataFrame([(1, "F", 10), (2, "F", 20), (3, "M", 5), (4, None, 1), (5, None, 2),
                                (6, "X", None), (7, "f", 3)], "id long, g string, v int")
    out = {r.id: r.v for r in ag.replace_with_group_sum(df, "v", "g").collect()}
    assert out == {1: 30, 2: 30, 3: 5, 4: 3, 5: 3, 6: None, 7: 3}


def test_microaggregate_drop_and_merge(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1, 3, 5, 7, 12])] + [(9, None)], "id long, v int")
    dropped = {r.id: r.v for r in ag.microaggregate(df, "v", 2, ["id"]).collect()}
    assert dropped == {0: 2.0, 1: 2.0, 2: 6.0, 3: 6.0, 9: None}
    merged = {r.id: r.v for r in ag.microaggregate(df, "v", 2, ["id"], remainder="merge").collect()}
    assert merged == {0: 2.0, 1: 2.0, 2: 8.0, 3: 8.0, 4: 8.0, 9: None}
    with pytest.raises(ValueError):
        ag.microaggregate(df, "v", 0)


def test_microaggregate_merge_needs_n_values(spark):
    df = spark.createDataFrame([(1, 1), (2, 2)], "id long, v int")
    with pytest.raises(Exception):
        ag.microaggregate(df, "v", 5, ["id"], remainder="merge").collect()


def test_rank_is_consecutive_and_partition_independent(spark):
    rows = [(i % 7 if i % 5 else None, i // 3) for i in range(300)] + [(1, 1)] * 5
    df = spark.createDataFrame(rows, "a int, b long")
    expected = sorted(rows, key=lambda r: ((r[0] is not None), r[0] or 0, r[1]))
    for part in (1, 7):
        ranked = rk.with_rank(df.repartition(part), ["a", "b"], "rank")
        got = [(r.a, r.b) for r in ranked.orderBy("rank").collect()]
        assert got == expected
        assert [r.rank for r in ranked.orderBy("rank").collect()] == list(range(1, len(rows) + 1))


def test_rank_spreads_copies_and_descends(spark):
    # Most rows are copies of one row, more than are numbered in one go.
    df = spark.createDataFrame([(5, "x", 10_000), (7, None, 3), (None, "y", 1), (5, "w", 2)], "a int, b string, n int")
    rows = df.select("a", "b", F.explode(F.sequence(F.lit(1), "n")).alias("k")).drop("k")
    ranked = rk.with_rank(rows, ["a"], descending=["a"])
    spans = {(r.a, r.b): (r.lo, r.hi, r.n) for r in ranked.groupBy("a", "b").agg(
        F.min("rank").alias("lo"), F.max("rank").alias("hi"), F.countDistinct("rank").alias("n")).collect()}
    assert spans == {(7, None): (1, 3, 3), (5, "w"): (4, 5, 2), (5, "x"): (6, 10_005, 10_000), (None, "y"): (10_006, 10_006, 1)}
    assert rk.with_rank(rows.limit(0), ["a"]).count() == 0
    assert [r.rank for r in rk.with_rank(df, ["n"], unique=True).orderBy("n").collect()] == [1, 2, 3, 4]
    with pytest.raises(ValueError):
        rk.with_rank(rows, ["a"], "b")


def test_rank_of_stored_rows_needs_no_count_of_equal_ones(spark, monkeypatch):
    df = spark.createDataFrame([(i % 7 if i % 5 else None, i // 30) for i in range(300)], "a int, b long")
    path = f"{work_dir(spark, 'unused')}/rows"
    df.repartition(5).write.parquet(path)
    expected = [tuple(r) for r in rk.with_rank(df, ["b"]).orderBy("rank").collect()]
    monkeypatch.delattr(rk, "number_copies")
    ranked = rk.with_rank(spark.read.parquet(path), ["b"], stored=True)
    assert ranked.columns == ["a", "b", "rank"]
    assert [tuple(r) for r in ranked.orderBy("rank").collect()] == expected


def test_permute_keeps_multiset_and_is_seeded(spark):
    df = spark.createDataFrame([(i, f"n{i % 13}" if i % 11 else None, i * 2) for i in range(200)],
                               "id long, name string, age int")
    a = rk.permute(df, "name", "id", seed="x")
    b = rk.permute(df.repartition(5), "name", "id", seed="x")
    assert a.columns == df.columns
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert sorted(map(str, [r.name for r in a.collect()])) == sorted(map(str, [r.name for r in df.collect()]))
    assert {(r.id, r.age) for r in a.collect()} == {(r.id, r.age) for r in df.collect()}
    moved = sum(1 for x, y in zip(sorted(a.collect()), sorted(df.collect())) if x.name != y.name)
    assert moved > 100


def test_group_sizes(spark):
    df = spark.createDataFrame([("F", 1), ("F", 1), ("F", 1), (None, 1), (None, 1)], "g string, a int")
    out = {(r.g, r.a): (r.rows, r.below_k) for r in ag.group_sizes(df, ["g", "a"], 3).collect()}
    assert out == {("F", 1): (3, False), (None, 1): (2, True)}


def test_l_diversity_counts_null_as_a_value(spark):
    from veil.operators.risk import l_diversity

    # Made-up classes: A has periods p and null (2 values), B only p, C only null.
    rows = [("A", "p"), ("A", None), ("A", "p"), ("B", "p"), ("B", "p"), ("C", None)]
    df = spark.createDataFrame(rows, "g string, t string")
    out = {r.l: (r.classes_below_l, r.rows_below_l, r.share_below_l) for r in l_diversity(df, ["g"], "t", (2, 3)).collect()}
    assert out[2] == (2, 3, 0.5)
    assert out[3] == (3, 6, 1.0)
