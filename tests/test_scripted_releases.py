"""Scripts checked before they run, and releases made from raw CSV files."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same
from veil.common import read_table, work_dir
from veil.operators import masks, ranking
from veil.plans import loading, releases
from veil.plans.policy import PolicyContext, apply_policy
from veil.plans.script_check import ScriptLine, script_problems
from veil.sources.records import record_lines_from_text

# Made-up side inputs of a small register.
SCHEMA = [("visits", 1, "id,gender,age,place"), ("visits", 2, "BIGINT,STRING,INT,STRING"),
          ("texts", 1, "id,age"), ("texts", 2, "BIGINT,STRING")]
OUTLINE = [("place", i, line) for i, line in enumerate(["World", " North", "  Oslo", " South", "  Rome"], 1)]
SCRIPTS = {
    "means": ["tokenize id", "reset", "average age 0", "aggregate age gender", "UMicroaggregation age 2", "shuffle gender"],
    "runs": ["UMicroaggregation age 2"],
    "twice": ["bucketize age 5", "addNoise age 0.1"],
    "lost": ["generalize gender 1", "substitute place nomap", "kAnonymity 2", "suppress id", "addNoise size 1", "reset",
             "suppress id", "frobnicate x"],
    "groups": ["generalize place 1", "kAnonymity 2", "suppress gender"],
}


@pytest.fixture(scope="module")
def root(spark):
    folder = work_dir(spark, "test-tables")
    lines = [(s, i, line) for s, script in SCRIPTS.items() for i, line in enumerate(script, 1)]
    tables = {"schema_lines": (SCHEMA, "dataset string, line_no int, line string"),
              "outline_lines": (OUTLINE, "outline string, line_no int, line string"),
              "script_lines": (lines, "script string, line_no int, line string"),
              "map_lines": ([("m", 1, "a,b")], "map string, line_no int, line string"),
              "cond_rules": ([("r", "F", 1, "x")], "rule_set string, condition string, key int, replacement string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def csv_files(spark, lines, name):
    folder = f"{work_dir(spark, 'test-csv')}/{name}"
    spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1).write.text(folder)
    return folder


def test_problems_of_every_line(spark, root):
    found = {(r.dataset, r.script): [] for r in releases.script_check(spark, root).select("dataset", "script").distinct().collect()}
    for r in releases.script_check(spark, root).orderBy("line_no").collect():
        found[r.dataset, r.script].append(r.problem)
    assert found["visits", "means"] == [None] * 6
    assert found["texts", "means"] == [None, None, "type", "column", "type", "column"]
    assert found["visits", "twice"] == [None, "type"] and found["texts", "twice"] == ["type", "type"]
    # k-anonymity removes the id and adds a numeric size; reset brings the id back.
    assert found["visits", "lost"] == ["input", "input", None, "column", None, None, None, "syntax"]
    assert found["visits", "groups"] == [None, None, None]
    assert found["texts", "groups"] == ["column", None, "column"]


def test_problems_on_the_stored_scripts(spark, small_dir):
    rows = {(r.dataset, r.script, r.line_no): r.problem for r in releases.script_check(spark, small_dir).collect()}
    assert len(rows) == 4 * 27
    assert [rows["patients", "broken", n] for n in range(1, 9)] == [
        None, "syntax", "syntax", "syntax", None, "column", "syntax", "syntax"]
    assert rows["measures", "patient_release", 1] == "column"
    assert {rows["patients", "mixed", n] for n in range(1, 8)} == {None}


def test_a_failed_line_leaves_the_columns_alone():
    lines = [ScriptLine("generalize", ("age", "1")), ScriptLine("addNoise", ("age", "1"))]
    assert script_problems(lines, {"age": "number"}, {"generalize": {"city"}}) == ["input", None]
    assert script_problems(lines, {"age": "number"}) == [None, "type"]


def test_bad_scripts_are_refused_before_any_output(spark, root):
    lines = spark.createDataFrame([("f", 1, "1,F,2,Oslo")], "file string, line_no long, line string")
    unreadable = lines.withColumn("line", F.raise_error(F.lit("read")).cast("string"))
    with pytest.raises(ValueError, match=r"line 2 \(addNoise: type\).*nothing was run"):
        releases.release_lines(spark, root, unreadable, "visits", "twice")
    with pytest.raises(ValueError, match="no script"):
        releases.release_lines(spark, root, unreadable, "visits", "none")


def test_policies_check_types_around_python_steps(spark):
    df = spark.createDataFrame([(1, 5, "x")], "id long, age int, name string")
    with pytest.raises(ValueError, match="type"):
        apply_policy(df, [("suppress", ["name"]), ("addNoise", ["name", "1"])])
    later = [lambda d: masks.suppress(d, "age"), ("addNoise", ["age", "1"])]
    with pytest.raises(ValueError, match="type"):
        apply_policy(df, later)
    back = [lambda d: d.drop("age"), ("reset", []), ("addNoise", ["age", "1"])]
    assert apply_policy(df, back, PolicyContext()).first().age == 10


def test_lines_of_large_files_are_numbered_by_many_tasks(spark):
    lines = [f"{i} " + "x" * (i % 97) for i in range(5000)]
    folder = csv_files(spark, lines, "long")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = record_lines_from_text(spark, folder)
        assert read.rdd.getNumPartitions() > 3
        assert {(r.line_no, r.line) for r in read.collect()} == set(enumerate(lines, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_files_become_a_release_and_a_quarantine(spark, root):
    good = ["1,F,30,Oslo", "1,F,30,Oslo", "2,M,,Rome", "3,,41,Atlantis", "4,F,7,"]
    bad = ["x,F,30,Oslo", "", "5,F,30", "6,F,3x,Oslo"]
    lines = record_lines_from_text(spark, csv_files(spark, good[:2] + bad + good[2:], "visits"))
    release, quarantine = releases.release_lines(spark, root, lines, "visits", "runs")
    assert {(r.line_no, r.line) for r in quarantine.collect()} == set(enumerate(bad, 3))
    # Ages 7 and 30, 30 and 41 are averaged; the missing one stays.
    assert Counter((r.id, r.age) for r in release.collect()) == Counter(
        [(4, 18.5), (1, 18.5), (1, 35.5), (3, 35.5), (2, None)])


def test_every_step_of_a_script_with_means_runs_and_shuffles(spark, root):
    rows = [(1, "F", 10, "Oslo"), (1, "F", 10, "Oslo"), (2, "M", 21, "Rome"), (3, "M", 30, "Oslo"), (4, "F", None, "Rome")]
    table = spark.createDataFrame(rows, "id long, gender string, age int, place string")
    table.write.parquet(f"{work_dir(spark, 'unused')}/visits.parquet")
    _, run = releases.prepare_script(spark, root, "means", "visits")
    out = run(table).collect()
    # The mean 17 replaces all ages; 3 * 17 for F and 2 * 17 for M; runs of two from the lowest, the last row dropped.
    assert sorted(r.age for r in out) == [34.0, 34.0, 51.0, 51.0]
    assert out[0].__fields__ == ["id", "gender", "age", "place"]
    assert {r.id for r in out if r.age == 34.0} == {2, 3}
    assert Counter(r.gender for r in out) == Counter("FFMM")


def test_scripts_rank_stored_rows_without_counting_equal_ones(spark, root, monkeypatch):
    rows = [(1, "F", 10, "Oslo")] * 3 + [(2, "M", 21, "Rome")] * 2
    folder = work_dir(spark, "unused")
    spark.createDataFrame(rows, "id long, gender string, age int, place string").write.parquet(f"{folder}/visits.parquet")
    _, run = releases.prepare_script(spark, root, "means", "visits")
    monkeypatch.delattr(ranking, "number_copies")
    out = run(read_table(spark, folder, "visits")).collect()
    # The mean is 14: 3 * 14 for F and 2 * 14 for M; runs of two from the lowest, the last row dropped.
    assert sorted(r.age for r in out) == [28.0, 28.0, 42.0, 42.0]


def test_csv_release_matches_sql(spark, small_dir):
    assert_same(releases.csv_release(spark, small_dir), small_dir, releases.CSV_RELEASE_SQL)
    released = releases.csv_release(spark, small_dir).count()
    intake = read_table(spark, small_dir, "record_lines").filter("file like 'intake/%'").count()
    assert released + loading.ingest_intake_quarantine(spark, small_dir).count() == intake


def test_loaders_keep_their_report(spark, root):
    edges, rejected = loading.load_edges(spark, root)
    assert {(r.node, r.parent) for r in edges.collect()} >= {("Oslo", "North"), ("World", None)}
    assert rejected.count() == 0
