import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veil.sources import lookups, outlines, records, schemas, scripts

PATIENT = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()), T.StructField("residence", T.StringType()),
    T.StructField("time", T.StringType()), T.StructField("empty", T.StringType()),
])


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def test_plain_lines_parse_or_quarantine(spark):
    # Patient lines, broken ones included, are made up for the test.
    rows = [
        ("a", 1, "1,F,23,2417,2008 - 2010,"),
        ("a", 2, "2,M,,2417,2008 - 2010,2011-01-02"),
        ("a", 3, "3,F,4O,2417,2008 - 2010,"),      # non-numeric age
        ("a", 4, ""),                               # blank line
        ("a", 5, "4,F,23,2417"),                   # too few fields
        ("a", 6, '"5",F,23,2417,x,'),              # quotes are ordinary: id not numeric
        ("a", 7, "99999999999999999999,F,1,2,3,"),  # id out of range
        ("a", 8, "6, f ,23,****,2008 - 2010,"),     # blanks and marker kept
    ]
    parsed, bad = records.parse_plain(lines_df(spark, rows), PATIENT)
    got = {r.line_no: r for r in parsed.collect()}
    assert sorted(got) == [1, 2, 8]
    assert got[2].age is None and got[2].empty == "2011-01-02"
    assert got[1].empty is None
    assert got[8].gender == " f " and got[8].residence == "****"
    assert sorted(r.line_no for r in bad.collect()) == [3, 4, 5, 6, 7]


def test_quoted_lines(spark):
    # Made-up export lines with quoting.
    rows = [
        ("e", 2, '"1","F",23,"24,17","2008 - 2010",""'),
        ("e", 3, '2,M,30,2417,2008 - 2010,'),
        ("e", 4, '3,F,30,"say ""hi""",x,y'),
        ("e", 5, '4,F,30,2417,x'),
        ("e", 6, '5,F,30,5" pipe,x,y'),                           # a stray quote is an ordinary character
        ("e", 7, '6,F,30,"' + '""' * 10_000 + '","a\nb",'),       # a long field of quotes, a line end in quotes
        ("e", 8, '7,"F,30,a,b,'),                                 # a quote that never closes
        ("e", 9, ""), ("e", 10, None),
    ]
    parsed, _ = records.parse_quoted(lines_df(spark, rows), PATIENT)
    got = {r.line_no: r for r in parsed.collect()}
    assert sorted(got) == [2, 3, 4, 6, 7, 8]
    assert got[6].residence == '5" pipe'
    assert got[7].residence == '"' * 10_000 and got[7].time == "a\nb" and got[7].empty is None
    assert got[8].gender == '"F'
    assert got[2].residence == "24,17" and got[2].empty == ""
    assert got[3].empty is None
    assert got[4].residence == 'say "hi"'


def test_csv_round_trip_keeps_odd_values(spark):
    # Made-up records with awkward text.
    from veil.common import work_dir

    rows = [
        (1, "F", 3, "a,b", "p1", None),
        (2, None, None, ' padded ', "p1", ""),
        (3, "M", 4, 'quote " inside', None, "line\nbreak"),
        (4, "ö", 5, "x" * 3000, "p2", "ünïcode"),
        (5, "F", 5, "r", "", None),
        (6, "F", 5, "r", "~", None),
    ]
    df = spark.createDataFrame(rows, PATIENT)
    path = work_dir(spark, "test-csv") + "/out"
    records.write_csv_by(df, path, "time", PATIENT.fieldNames())
    back = records.read_csv_folders(spark, path, PATIENT, "time").select(*PATIENT.fieldNames())
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(rows, key=lambda r: r[0])


def test_schemas(spark):
    rows = [("p", 1, "id,age"), ("p", 2, "BIGINT,INT"), ("bad", 1, "id,born"), ("bad", 2, "BIGINT,DATE"),
            ("short", 1, "a,b"), ("short", 2, "INT"), ("lower", 1, "a"), ("lower", 2, "int"), ("one", 1, "a")]
    df = spark.createDataFrame(rows, "dataset string, line_no int, line string")
    cols, rejected = schemas.load_record_schemas(df)
    assert [tuple(r) for r in cols.orderBy("dataset", "position").collect()] == [
        ("p", 1, "id", "bigint"), ("p", 2, "age", "int")]
    assert sorted(r.dataset for r in rejected.collect()) == ["bad", "lower", "one", "short"]
    assert schemas.declared_schema(cols, "p") == T.StructType.fromDDL("id bigint, age int")


def test_script_grammar(spark):
    rows = [(1, "suppress name"), (2, "scramble x"), (3, "bucketize age 0"), (4, "bucketize age 30,18"),
            (5, "bucketize age 18,30,65"), (6, "blurring id two 2"), (7, ""), (8, "kAnonymity 1"),
            (9, "kAnonymity 3"), (10, "addNoise age 0.1"), (11, "average age -1"), (12, "reset"),
            (13, "generalize residence 0"), (14, "UMicroaggregation age 5"), (15, "bucketize age 18")]
    df = spark.createDataFrame([("s", n, l) for n, l in rows], "script string, line_no int, line string")
    out = {r.line_no: r for r in scripts.load_policy_scripts(df).collect()}
    valid = {n for n, r in out.items() if r.valid}
    assert valid == {1, 5, 9, 10, 12, 14, 15}
    assert out[7].command == "" and list(out[7].args) == []
    with pytest.raises(ValueError):
        scripts.script_steps(scripts.load_policy_scripts(df), "s")


def test_outlines_parents_and_rejections(spark):
    # The places are made up.
    rows = [("city", 1, "All"), ("city", 2, "  Norhaven"), ("city", 3, "    Tilm "), ("city", 4, "  Sudrike"),
            ("city", 5, "     Ombry"), ("city", 6, "     Quell"),
            ("two", 1, "A"), ("two", 2, " B"), ("two", 3, "C"),
            ("rep", 1, "A"), ("rep", 2, " B"), ("rep", 3, "  X"), ("rep", 4, " C"), ("rep", 5, "  X")]
    df = spark.createDataFrame(rows, "outline string, line_no int, line string")
    edges, rejected = outlines.load_outlines(df)
    got = {r.node: (r.parent, r.depth) for r in edges.collect()}
    assert got == {"All": (None, 0), "Norhaven": ("All", 1), "Tilm ": ("Norhaven", 2), "Sudrike": ("All", 1),
                   "Ombry": ("Sudrike", 2), "Quell": ("Sudrike", 2)}
    assert sorted(r.outline for r in rejected.collect()) == ["rep", "two"]
    anc = {(r.node, r.level): r.ancestor for r in outlines.ancestor_levels(df).collect()}
    assert anc[("Ombry", 0)] == "Ombry" and anc[("Ombry", 2)] == "All"
    rec = {(r.node, r.level): r.ancestor for r in outlines.ancestors(edges).collect()}
    assert rec == anc


def test_mappings_last_line_wins_and_bad_maps_rejected(spark):
    rows = [("g", 1, "M,F"), ("g", 2, "F,M"), ("g", 3, "M,X,extra"), ("bad", 1, "a,b"), ("bad", 2, "c"),
            ("bad", 3, ""), ("sp", 1, " a ,b")]
    df = spark.createDataFrame(rows, "map string, line_no int, line string")
    maps, rejected = lookups.load_mappings(df)
    assert {(r.map, r.key): r.replacement for r in maps.collect()} == {
        ("g", "M"): "X", ("g", "F"): "M", ("sp", " a "): "b"}
    assert [(r.map, r.line_no) for r in rejected.collect()] == [("bad", 2)]


def test_conditional_rules(spark):
    rows = [("r", "F", 24, "a"), ("r", "F", 24, "a"), ("r", "M", 24, "b"), ("r", "M", 24, "c"),
            ("r", "F", 25, None), ("r", "f", 24, "d")]
    df = spark.createDataFrame(rows, "rule_set string, condition string, key int, replacement string")
    ok, rejected = lookups.load_conditional_rules(df)
    assert sorted(tuple(r) for r in ok.collect()) == [("r", "F", 24, "a"), ("r", "f", 24, "d")]
    assert sorted((r.condition, r.key) for r in rejected.collect()) == [("F", 25), ("M", 24)]


def test_read_records_treats_quotes_as_text_and_fails_on_bad_lines(spark):
    import tempfile

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/good.csv", "w", encoding="utf-8") as fh:
        fh.write('1,F,23,"2417",2008 - 2010,\n2,M,,2418,2011 - 2013,note\n')
    rows = records.read_records(spark, f"{folder}/good.csv", PATIENT).orderBy("id").collect()
    assert rows[0].residence == '"2417"' and rows[0].empty is None
    assert rows[1].age is None and rows[1].empty == "note"
    with open(f"{folder}/bad.csv", "w", encoding="utf-8") as fh:
        fh.write("x,F,23,2417,2008 - 2010,\n")
    with pytest.raises(Exception):
        records.read_records(spark, f"{folder}/bad.csv", PATIENT).collect()


def test_write_records_round_trip(spark):
    from veil.common import work_dir

    df = spark.createDataFrame([(1, "F", 3, "a", "p", None)], PATIENT)
    path = work_dir(spark, "test-write") + "/out"
    records.write_records(df, path)
    assert spark.read.parquet(path).collect() == df.collect()
