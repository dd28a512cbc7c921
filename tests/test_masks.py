import pytest

from veil.functions import masks as m
from veil.operators import masks as om


def values(df, col=0):
    return [r[col] for r in df.collect()]


def test_suppress_hides_nulls_and_keeps_position(spark):
    df = spark.createDataFrame([(1, "Orvane"), (2, None)], "id long, name string")
    out = om.suppress(df, "name")
    assert out.columns == ["id", "name"]
    assert values(out, "name") == ["****", "****"]
    assert values(om.suppress(df, "name", "hidden"), "name") == ["hidden", "hidden"]


def test_suppress_rejects_unknown_column(spark):
    df = spark.createDataFrame([(1,)], "id long")
    with pytest.raises(ValueError):
        om.suppress(df, "nmae")


def test_suppress_if_different(spark):
    df = spark.createDataFrame([(7, 7), (7, 8), (None, None), (None, 1)], "a int, b int")
    out = df.select(m.suppress_if_different("a", "b"))
    assert values(out) == ["7", "****", None, "****"]


def test_blur_examples(spark):
    # Names and ids here are made up for the test.
    df = spark.createDataFrame([("12345678",), ("abcd",), ("abc",), (None,), ("Kroová",)], "s string")
    assert values(df.select(m.blur("s", 2, 2)), 0) == ["12****78", "ab****cd", "abc", None, "Kr****vá"]
    assert values(df.select(m.blur("s", 1, 1)), 0)[-1] == "K****á"
    assert values(df.select(m.blur("s", 2, 2, short="suppress")), 0)[2:4] == ["****", None]
    one = spark.createDataFrame([("hello",)], "s string")
    assert values(one.select(m.blur("s", 2, 0)), 0) == ["he****"]
    with pytest.raises(ValueError):
        m.blur("s", -1, 2)


def test_tokenize_is_sha256_hex(spark):
    df = spark.createDataFrame([("Teliska",), (None,), ("Åsa",), ("ÅSA",)], "s string")
    out = values(df.select(m.tokenize("s")), 0)
    assert out[0] == "b008c3b39e7ce402ff3f93d283ff75faa59d41483381a5eecfe40544bc22a5a8"
    assert out[1] is None
    assert out[2] != out[3]
    salted = values(df.select(m.tokenize("s", salt="k7-salt")), 0)
    import hashlib
    assert salted[0] == hashlib.sha256("k7-saltTeliska".encode()).hexdigest()


def test_scale(spark):
    df = spark.createDataFrame([(20,), (0,), (-1,), (None,)], "v int")
    assert values(df.select(m.scale("v", 0.1)), 0) == [22.0, 0.0, -1.1, None]


def test_bucket_width_truncates_toward_zero(spark):
    df = spark.createDataFrame([(41.0,), (45.0,), (44.9,), (-3.0,), (-7.0,), (None,)], "v double")
    assert values(df.select(m.bucket_width("v", 5)), 0) == ["40-45", "45-50", "40-45", "0-5", "-5-0", None]
    big = spark.createDataFrame([(171,)], "v int")
    assert values(big.select(m.bucket_width("v", 30)), 0) == ["150-180"]


def test_bucket_width_floor_contains_value(spark):
    df = spark.createDataFrame([(23,), (0,), (-1,), (130,), (-7,)], "v int")
    assert values(df.select(m.bucket_width("v", 5, "floor")), 0) == ["20-25", "0-5", "-5-0", "130-135", "-10--5"]
    with pytest.raises(ValueError):
        m.bucket_width("v", 0)


def test_bucket_bounds(spark):
    df = spark.createDataFrame([(18.0,), (19.0,), (30.9,), (65.0,), (66.0,), (-1.0,), (None,)], "v double")
    out = values(df.select(m.bucket_bounds("v", [18, 30, 65])), 0)
    assert out == ["<18", "19-30", "19-30", "31-65", ">65", "<18", None]
    with pytest.raises(ValueError):
        m.bucket_bounds("v", [30, 18])
    with pytest.raises(ValueError):
        m.bucket_bounds("v", [])


def test_masks_fuse_into_one_projection(spark):
    df = spark.createDataFrame([(1, "a", 3)], "id long, name string, age int")
    out = om.bucket_width(om.tokenize(om.suppress(df, "id"), "name"), "age", 5)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Project") == 1
