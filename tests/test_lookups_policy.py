import pytest
from pyspark.sql import functions as F

from veil.operators import joins, lookups, masks
from veil.plans.policy import PolicyContext, apply_policy
from veil.sources import outlines


@pytest.fixture
def gender_tree(spark):
    rows = [("gender", 1, "Person"), ("gender", 2, " F"), ("gender", 3, " M")]
    lines = spark.createDataFrame(rows, "outline string, line_no int, line string")
    return outlines.ancestor_levels(lines).select("node", "level", "ancestor")


def test_generalize_modes(spark, gender_tree):
    df = spark.createDataFrame([(1, "M"), (2, "X"), (3, None), (4, "Person")], "id long, g string")
    got = {r.id: r.g for r in lookups.generalize(df, "g", gender_tree, 1, on_missing="suppress").collect()}
    assert got == {1: "Person", 2: "****", 3: None, 4: "****"}
    kept = {r.id: r.g for r in lookups.generalize(df, "g", gender_tree, 1, on_missing="keep").collect()}
    assert kept[2] == "X"
    same = {r.id: r.g for r in lookups.generalize(df, "g", gender_tree, 0, on_missing="null").collect()}
    assert same == {1: "M", 2: None, 3: None, 4: "Person"}
    with pytest.raises(Exception):
        lookups.generalize(df, "g", gender_tree, 1, on_missing="error").collect()
    with pytest.raises(ValueError):
        lookups.generalize(df, "g", gender_tree, -1)


def test_substitute_swaps_once_and_matches_int_columns_as_text(spark):
    swap = spark.createDataFrame([("M", "F"), ("F", "M")], "key string, replacement string")
    df = spark.createDataFrame([("M",), ("F",), ("X",), (None,), (" M ",)], "g string")
    assert [r.g for r in lookups.substitute(df, "g", swap).collect()] == ["F", "M", "X", None, " M "]
    assert [r.g for r in lookups.substitute(df, "g", swap, on_missing="null").collect()] == ["F", "M", None, None, None]
    ages = spark.createDataFrame([(24,), (25,)], "age int")
    recode = spark.createDataFrame([("24", "young")], "key string, replacement string")
    assert [r.age for r in lookups.substitute(ages, "age", recode).collect()] == ["young", "25"]


def test_substitute_by_condition(spark):
    rules = spark.createDataFrame([("F", 24, "a")], "condition string, key int, replacement string")
    df = spark.createDataFrame([(1, "F", 24), (2, "F", 25), (3, "M", 24), (4, None, 24), (5, "F", None)],
                               "id long, g string, age int")
    out = {r.id: r.age for r in lookups.substitute_by(df, "age", "g", rules).collect()}
    assert out == {1: "a", 2: "25", 3: "24", 4: "24", 5: None}


def test_join_on_drops_right_key_and_refuses_clashes(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "id long, v string")
    right = spark.createDataFrame([(1, "x")], "id long, v string")
    out = joins.join_on(left, right, "id", "id", "r_")
    assert out.columns == ["id", "v", "r_v"] and out.count() == 2
    with pytest.raises(ValueError):
        joins.join_on(left, right, "id", "id")


def test_policy_steps_reset_and_checks(spark):
    # A made-up person register.
    df = spark.createDataFrame([(1, "Ann", 23), (2, None, 41)], "id long, name string, age int")
    out = apply_policy(df, [("suppress", ["name"]), ("bucketize", ["age", "18,30,65"])])
    assert [tuple(r) for r in out.collect()] == [(1, "****", "19-30"), (2, "****", "31-65")]
    back = apply_policy(df, [("tokenize", ["id"]), ("addNoise", ["age", "0.1"]), ("reset", [])])
    assert back.collect() == df.collect() and back.schema == df.schema
    mixed = apply_policy(df, [lambda d: masks.blur(d, "name", 1, 1), ("bucketize", ["age", "10"])])
    assert [r.age for r in mixed.collect()] == ["20-30", "40-50"]
    with pytest.raises(ValueError):
        apply_policy(df, [("suppress", ["nosuchcolumn"])])
    with pytest.raises(ValueError):
        apply_policy(df, [("generalize", ["name", "1"])], PolicyContext())
