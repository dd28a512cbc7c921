"""Release jobs: run operator scripts over declared datasets, make k-anonymous
releases, keep a masked release current and link releases through tokens."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veil import MARKER
from veil.common import read_table, staged, work_dir
from veil.functions import masks as m
from veil.functions.keyed_random import fresh_seed
from veil.operators import kanon
from veil.operators.curves import microaggregate_columns
from veil.operators.generalizing import generalize_to_k
from veil.operators.joins import join_small
from veil.operators.lookups import generalize
from veil.operators.noisy_counts import noisy_counts
from veil.operators.private_links import encode_records, link_encoded
from veil.operators.ranges import group_by_ranges
from veil.operators.ranking import with_rank
from veil.operators.versions import latest_versions
from veil.plans import sides
from veil.plans.loading import MAPPING_CTES_SQL, OUTLINE_CTES_SQL, parse_lines
from veil.plans.policy import PolicyContext, apply_policy
from veil.plans.script_check import ScriptLine, check_scripts, column_kinds, names_by_command, require_runnable
from veil.sources.schemas import load_record_schemas
from veil.sources.scripts import load_policy_scripts
from veil.streaming.history_release import HistoryRelease
from veil.streaming.keyed_table import KeyedTable

QUASI = ["gender", "age", "residence", "time"]
SCRIPT_SEED = "policy-seed-7"
# Script commands whose operators make several passes over their input.
MULTI_PASS = {"average", "aggregate", "UMicroaggregation", "shuffle", "kAnonymity"}
# Those that draw for each row or put rows in order.
ROW_ORDER = {"average", "UMicroaggregation", "shuffle"}
ROW_KEY = "__veil_row"

LATEST_PATIENTS_SQL = "SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC) = 1"


def _lines(spark: SparkSession, root: str, script: str) -> list[ScriptLine]:
    """The lines of one script, in order, valid or not. A script is a short program, so it fits the driver."""
    parsed = load_policy_scripts(read_table(spark, root, "script_lines")).filter(F.col("script") == script)
    lines = [ScriptLine(r.command, tuple(r.args), r.valid) for r in parsed.orderBy("line_no").collect()]
    if not lines:
        raise ValueError(f"no script named {script!r}")
    return lines


def _context(spark: SparkSession, root: str, lines: list[ScriptLine]) -> PolicyContext:
    """Load only the side inputs the script's commands refer to."""
    commands = {line.command for line in lines}
    ctx = PolicyContext(seed=SCRIPT_SEED)
    if "generalize" in commands:
        ctx.ancestors = sides.outline_ancestors(spark, root)
    if "substitute" in commands:
        ctx.mappings = sides.mappings(spark, root)
    if "conditionalSubstitute" in commands:
        ctx.rules = sides.rules(spark, root)
    return ctx


def _write(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = f"{work_dir(spark, job)}/release"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def prepare_script(spark: SparkSession, root: str, script: str, dataset: str) -> tuple[T.StructType, Callable[[DataFrame], DataFrame]]:
    """The declared schema of ``dataset`` and ``script`` as one step over tables of that schema.

    Fails, before any record is read, if a line is invalid, names a missing
    column, needs a number where the script has made a text, or refers to an
    outline, map or rule set that doesn't exist. The tables must be read from
    files, or have no equal rows.
    """
    lines = _lines(spark, root, script)
    schema = sides.schema_of(spark, root, dataset)
    ctx = _context(spark, root, lines)
    inputs = names_by_command(ctx.ancestors, ctx.mappings, ctx.rules)
    require_runnable(lines, column_kinds(schema), inputs, what=f"script {script!r} on dataset {dataset!r}")
    steps = [(line.command, list(line.args)) for line in lines]
    commands = {line.command for line in lines}

    def run(data: DataFrame) -> DataFrame:
        if not commands & ROW_ORDER or "kAnonymity" in commands:
            # Clustering keeps its own input.
            several = commands & MULTI_PASS - {"kAnonymity"}
            return apply_policy(staged(data, "script-input") if several else data, steps, ctx)
        # Noise, runs and permutations need to tell rows apart, and ids may be repeated.
        keyed = with_rank(data, data.columns, ROW_KEY, stored=True)
        return apply_policy(keyed, steps, replace(ctx, key=ROW_KEY, unique_key=True)).drop(ROW_KEY)

    return schema, run


def run_script(spark: SparkSession, root: str, script: str, dataset: str, table: str | None = None,
               latest: bool = False) -> DataFrame:
    """Run operator script ``script`` over ``dataset`` read with its declared schema.

    The whole script is checked against the declared columns before anything
    runs; the masked table is written under the shared work folder and read
    back. Every row takes part unless ``latest`` asks for each id's last version,
    which k-anonymity needs where ids are repeated.
    """
    schema, run = prepare_script(spark, root, script, dataset)
    source = read_table(spark, root, table or dataset)
    if latest:
        # Columns that the script doesn't see aren't read or shuffled.
        source = latest_versions(source.select(*dict.fromkeys(["id", "arrived_at", *schema.fieldNames()])), "id", "arrived_at")
    return _write(spark, run(sides.declared(source, schema)), f"script-{script}")


def release_lines(spark: SparkSession, root: str, lines: DataFrame, dataset: str, script: str,
                  quoted: bool = False) -> tuple[DataFrame, DataFrame]:
    """Turn raw CSV lines into a masked release: ``(release, quarantine)``, both written and read back.

    ``lines`` has ``(file, line_no, line)``, as ``records.record_lines_from_text``
    reads it from CSV files. They are parsed with the declared schema of
    ``dataset`` and masked by ``script``; the schema, script and side inputs come
    from the tables under ``root``. Lines that do not parse are kept with file and
    line number in the quarantine. Nothing is read or written if the script has a
    problem.
    """
    schema, run = prepare_script(spark, root, script, dataset)
    folder = work_dir(spark, "csv-release")
    parsed, quarantine = parse_lines(lines, schema, folder, quoted)
    run(parsed.select(*schema.fieldNames())).write.parquet(f"{folder}/release")
    return spark.read.parquet(f"{folder}/release"), quarantine


def csv_release(spark: SparkSession, root: str, files: str = "intake/", dataset: str = "patients",
                script: str = "patient_release") -> DataFrame:
    """Release the raw CSV files whose paths start with ``files``, masked by an operator script."""
    lines = read_table(spark, root, "record_lines").filter(F.col("file").startswith(files))
    return release_lines(spark, root, lines, dataset, script)[0]


def script_check(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every operator script on every declared dataset, with the problem it would meet."""
    inputs = names_by_command(sides.outline_ancestors(spark, root), sides.mappings(spark, root), sides.rules(spark, root))
    columns = load_record_schemas(read_table(spark, root, "schema_lines"))[0]
    return check_scripts(load_policy_scripts(read_table(spark, root, "script_lines")), columns, inputs)


def mixed_script_release(spark: SparkSession, root: str) -> DataFrame:
    """Run script ``mixed`` over all patient records: noisy means, group sums, run means, shuffled gender."""
    return run_script(spark, root, "mixed", "patients")


def names_release(spark: SparkSession, root: str) -> DataFrame:
    """Script ``drop_names`` over the person register: names and surnames suppressed."""
    return run_script(spark, root, "drop_names", "people")


def patient_release(spark: SparkSession, root: str) -> DataFrame:
    """Script ``patient_release``: age buckets, residence district, blurred id, tokenized period."""
    return run_script(spark, root, "patient_release", "patients")


def register_release(spark: SparkSession, root: str) -> DataFrame:
    """The person register with blurred names; names too short to blur are hidden, and so are all postcodes."""
    people = read_table(spark, root, "people")
    placed = generalize(people, "residence", sides.hierarchy(spark, root, "city"), 1, on_missing="suppress")
    return _write(spark, placed.select(
        m.tokenize("id").alias("id"), "gender", m.bucket_width("age", 5).alias("age"),
        *[blur_or_hide(c).alias(c) for c in ("name", "surname")], "residence", m.suppress().alias("postcode"),
    ), "register-release")


def blur_or_hide(column: str) -> F.Column:
    """Two characters at each end around the marker; the marker alone for four characters or fewer."""
    return F.when(F.char_length(column) <= 4, F.lit(MARKER)).otherwise(m.blur(column, 2, 2))


REGISTER_RELEASE_SQL = OUTLINE_CTES_SQL + """
SELECT sha256(CAST(id AS VARCHAR)) AS id, gender,
       CAST(age - age % 5 AS VARCHAR) || '-' || CAST(age - age % 5 + 5 AS VARCHAR) AS age,
       CASE WHEN length(name) <= 4 THEN '****' ELSE left(name, 2) || '****' || right(name, 2) END AS name,
       CASE WHEN length(surname) <= 4 THEN '****' ELSE left(surname, 2) || '****' || right(surname, 2) END AS surname,
       CASE WHEN residence IS NULL THEN NULL ELSE coalesce((SELECT u.ancestor FROM up u
            WHERE u.outline = 'city' AND u.level = 1 AND u.node = residence), '****') END AS residence,
       '****' AS postcode
FROM people
"""


def age_bounds_release(spark: SparkSession, root: str) -> DataFrame:
    """Script ``age_bounds``: bounded age buckets, then swapped gender codes."""
    return run_script(spark, root, "age_bounds", "patients")


def cluster_release(spark: SparkSession, root: str) -> DataFrame:
    """Script ``cluster`` over the latest records: buckets, regions, greedy 3-anonymity, period hidden."""
    return run_script(spark, root, "cluster", "patients", latest=True)


def reset_policy(spark: SparkSession, root: str) -> DataFrame:
    """Script ``mixed`` up to its reset line: the masks before the reset are discarded."""
    lines = _lines(spark, root, "mixed")
    upto = next(i for i, line in enumerate(lines) if line.command == "reset") + 1
    steps = [(line.command, list(line.args)) for line in lines[:upto]]
    return apply_policy(read_table(spark, root, "patients"), steps, _context(spark, root, lines[:upto]))


# ---------------------------------------------------------------------------
# k-anonymous releases of the latest records


def k_anonymous_sorted(spark: SparkSession, root: str) -> DataFrame:
    """3-anonymous release: sorted records cut into blocks of 3 to 5, each collapsed."""
    data = sides.latest_patients(spark, root, "id", *QUASI)
    return kanon.k_anonymize(data, 3, "id", QUASI, block_size=3)


K_ANONYMOUS_SORTED_SQL = """
WITH latest AS (
  SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC) = 1
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY gender NULLS FIRST, age NULLS FIRST, residence NULLS FIRST,
                                        time NULLS FIRST, id) AS r, count(*) OVER () AS n FROM latest
), blocks AS (SELECT *, least((r - 1) // 3, greatest(n // 3 - 1, 0)) AS b FROM ranked)
SELECT
  CASE WHEN count(gender) = 0 THEN NULL WHEN count(gender) = count(*) AND min(gender) = max(gender)
       THEN min(gender) ELSE '****' END AS gender,
  CASE WHEN count(age) = 0 THEN NULL WHEN count(age) = count(*) AND min(age) = max(age)
       THEN CAST(min(age) AS VARCHAR) ELSE '****' END AS age,
  CASE WHEN count(residence) = 0 THEN NULL WHEN count(residence) = count(*) AND min(residence) = max(residence)
       THEN min(residence) ELSE '****' END AS residence,
  CASE WHEN count(time) = 0 THEN NULL WHEN count(time) = count(*) AND min(time) = max(time)
       THEN min(time) ELSE '****' END AS time,
  count(*) AS size
FROM blocks GROUP BY b
"""


def k_anonymous_keep_time(spark: SparkSession, root: str) -> DataFrame:
    """3-anonymous sorted release that keeps the period wherever every period has 3 rows."""
    data = sides.latest_patients(spark, root, "id", *QUASI)
    return kanon.k_anonymize(data, 3, "id", QUASI, keep=["time"], block_size=3)


def k_anonymous_keep_time_gender(spark: SparkSession, root: str) -> DataFrame:
    """3-anonymous sorted release split on period, then on gender where subgroups allow."""
    data = sides.latest_patients(spark, root, "id", *QUASI)
    return kanon.k_anonymize(data, 3, "id", QUASI, keep=["time", "gender"], block_size=3)


def k_anonymous_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every latest record with its quasi-identifiers replaced by its 3-anonymous block's values."""
    data = sides.latest_patients(spark, root).select("id", *QUASI, "empty", "recorded_at", "arrived_at")
    return kanon.k_anonymize(data, 3, "id", QUASI, block_size=3, output="rows")


def k_anonymous_greedy(spark: SparkSession, root: str) -> DataFrame:
    """3-anonymous release by greedy cheapest-merge clustering inside sorted blocks."""
    data = sides.latest_patients(spark, root, "id", *QUASI)
    return kanon.k_anonymize(data, 3, "id", QUASI)


def k_anonymous_greedy_keep_time(spark: SparkSession, root: str) -> DataFrame:
    """3-anonymous greedy release inside the parts that keeping the period allows."""
    data = sides.latest_patients(spark, root, "id", *QUASI)
    return kanon.k_anonymize(data, 3, "id", QUASI, keep=["time"])


def generalized_release(spark: SparkSession, root: str) -> DataFrame:
    """The latest records at the lowest age and residence levels that make them 5-anonymous.

    At most 5 percent of the rows, those in classes that stay small, are
    withheld. Writes the release and, next to it, a report of the chosen levels
    and the withheld rows.
    """
    outlines = {c: sides.hierarchy(spark, root, c) for c in ("age", "residence")}
    rows, choice = generalize_to_k(sides.latest_patients(spark, root).select(*QUASI), QUASI, outlines)
    folder = work_dir(spark, "generalized-release")
    report = [(choice.levels["age"], choice.levels["residence"], choice.rows, choice.withheld)]
    spark.createDataFrame(report, "age_level int, residence_level int, rows bigint, withheld bigint").write.parquet(
        f"{folder}/report")
    rows.select("gender", "age", "residence", "time", F.lit(choice.levels["age"]).alias("age_level"),
                F.lit(choice.levels["residence"]).alias("residence_level")).write.parquet(f"{folder}/release")
    return spark.read.parquet(f"{folder}/release")


GENERALIZED_RELEASE_SQL = OUTLINE_CTES_SQL + f"""
, latest AS ({LATEST_PATIENTS_SQL}),
options AS (SELECT a.range AS a, r.range AS r FROM range(4) a, range(4) r),
levels AS (SELECT o.a, o.r, l.gender, l.time,
    CASE WHEN o.a = 0 OR l.age IS NULL THEN CAST(l.age AS VARCHAR) ELSE coalesce(x.ancestor, '****') END AS age,
    CASE WHEN o.r = 0 OR l.residence IS NULL THEN l.residence ELSE coalesce(y.ancestor, '****') END AS residence
  FROM latest l CROSS JOIN options o
  LEFT JOIN up x ON x.outline = 'age' AND x.level = o.a AND x.node = CAST(l.age AS VARCHAR)
  LEFT JOIN up y ON y.outline = 'residence' AND y.level = o.r AND y.node = l.residence),
sized AS (SELECT *, count(*) OVER (PARTITION BY a, r, gender, age, residence, time) AS size FROM levels),
best AS (SELECT a, r FROM sized GROUP BY a, r HAVING count(*) FILTER (WHERE size < 5) * 100 <= 5 * count(*)
         ORDER BY a + r, count(*) FILTER (WHERE size < 5), a LIMIT 1)
SELECT s.gender, s.age, s.residence, s.time, CAST(s.a AS INTEGER) AS age_level, CAST(s.r AS INTEGER) AS residence_level
FROM sized s JOIN best b ON s.a = b.a AND s.r = b.r WHERE s.size >= 5
"""


def ranged_release(spark: SparkSession, root: str) -> DataFrame:
    """3-anonymous groups of the latest records, each released as narrow ranges of its values."""
    return group_by_ranges(sides.latest_patients(spark, root), QUASI, 3)


def averaged_visits(spark: SparkSession, root: str) -> DataFrame:
    """Age and record date of the latest records, averaged together over groups of five to nine patients."""
    start = F.lit("1970-01-01").cast("timestamp_ntz")
    moments = F.timestamp_diff("MICROSECOND", start, "recorded_at").alias("recorded_at")
    means = microaggregate_columns(sides.latest_patients(spark, root).select("id", "age", moments), ["age", "recorded_at"], 5, "id")
    back = start + F.round("recorded_at").cast("bigint") * F.expr("INTERVAL '0.000001' SECOND")
    return means.select("id", F.col("age").cast("double").alias("age"), back.alias("recorded_at"))


def noisy_district_release(spark: SparkSession, root: str) -> DataFrame:
    """Patients per district and period with Laplace noise; each patient's latest record counts once at most.

    Every district and period is listed, also without patients. Only the noisy
    counts are written.
    """
    edges = staged(sides.outline_edges(spark, root), "outline-edges")
    ends = edges.join(edges.select("outline", F.col("parent").alias("node")), ["outline", "node"], "left_anti")
    periods = [r.node for r in ends.filter("outline = 'time'").select("node").collect()]
    districts = ends.filter("outline = 'residence'").select(F.col("parent").alias("district")).distinct()
    cells = districts.select("district", F.explode(F.array(*map(F.lit, periods))).alias("period"))
    places = edges.filter("outline = 'residence'").select(F.col("node").alias("residence"), F.col("parent").alias("district"))
    placed = join_small(sides.latest_patients(spark, root, "id", "residence", "time").withColumnRenamed("time", "period"), places,
                        ["residence"], how="inner")
    return _write(spark, noisy_counts(placed, cells, "id"), "noisy-counts")


# ---------------------------------------------------------------------------
# Keeping a masked release current


def upsert_masked_release(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge newly arrived patient records into a masked release by id.

    A version replaces the stored one only if it arrived later. Each run merges
    the rows that arrived at or after the newest arrival merged so far, so a job
    may stop and resume at any point of a year; rows that arrived at that very
    moment are merged again, which changes nothing. Returns the release.
    """
    path = path or f"{work_dir(spark, 'masked-release')}/table"
    table = KeyedTable(spark, path, "id", "arrived_at")
    source = read_table(spark, root, "patients").select("id", "gender", "age", "residence", "time", "arrived_at")

    def mask(batch: DataFrame) -> DataFrame:
        return batch.withColumn("age", m.bucket_width("age", 5))

    done = table.committed()
    if done:
        newest = table.read().agg(F.max("arrived_at")).first()[0]
        source = source.filter(F.col("arrived_at") >= F.lit(newest))
    table.upsert(mask(source), max(done, default=0) + 1)
    return table.read().select("id", "gender", "age", "residence", "time", "arrived_at")


def covered_ids(people: DataFrame, requests: DataFrame) -> DataFrame:
    """The ids that erasure ``requests`` cover: their own, and all under which the same person is registered.

    Two rows of ``people`` are the same person if all columns but the id are
    equal, two nulls being equal. An id that the register lacks covers itself.
    """
    asked = requests.select("id").distinct()
    person = [c for c in people.columns if c != "id"]
    named = people.join(asked, "id", "left_semi").select(*[F.col(c).alias(f"asked_{c}") for c in person]).distinct()
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"asked_{c}")) for c in person])
    return people.join(named, same, "left_semi").select("id").union(asked).distinct()


def erase_persons(table: KeyedTable, people: DataFrame, requests: DataFrame) -> DataFrame:
    """Erase all that ``requests`` cover from a stored release, for good; returns the release that is left."""
    table.erase(covered_ids(people, requests))
    return table.read()


def history_release(spark: SparkSession, root: str, release: str | None = None, private: str | None = None) -> DataFrame:
    """Every version of each patient's record, under random pseudonyms and with each person's dates moved alike.

    Records that arrived since the last run are added; without folders a new
    release begins. ``private`` holds what ties pseudonyms to ids.
    """
    folder = work_dir(spark, "history")
    table = HistoryRelease(
        spark, release or f"{folder}/release", private or f"{folder}/private", "id", "arrived_at",
        ["gender", "age", "residence"], {"recorded_at": "recorded_on", "arrived_at": "arrived_on"})
    table.merge(read_table(spark, root, "patients"))
    return table.read()


def link_registers(people: DataFrame, others: DataFrame, secret: str | None = None) -> DataFrame:
    """Pairs of ids of ``people`` and ``others`` whose names, surnames and postcodes are alike, misspelt ones included.

    Each register is encoded on its own and only the encodings are compared. The
    owners agree on ``secret``; it is drawn anew if not given.
    """
    secret = secret or fresh_seed()
    ours, theirs = (staged(encode_records(r, "id", ["name", "surname", "postcode"], secret), "encoded-register")
                    for r in (people, others))
    return _write(people.sparkSession, link_encoded(ours, theirs), "register-links")


def tokenized_linkage(spark: SparkSession, root: str) -> DataFrame:
    """Link the latest patient records to the register through SHA-256 id tokens."""
    patients = sides.latest_patients(spark, root).select(
        m.tokenize("id").alias("id_token"), "gender", "residence", "time")
    people = read_table(spark, root, "people").select(
        m.tokenize("id").alias("id_token"), F.col("gender").alias("person_gender"),
        F.col("residence").alias("person_residence"))
    return patients.join(people, "id_token", "inner")


TOKENIZED_LINKAGE_SQL = """
WITH latest AS (
  SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC) = 1
)
SELECT sha256(CAST(p.id AS VARCHAR)) AS id_token, p.gender, p.residence, p.time,
       q.gender AS person_gender, q.residence AS person_residence
FROM latest p JOIN people q ON p.id = q.id
"""

LATEST_VERSIONS_SQL = """
SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC) = 1
"""


def latest_patient_versions(spark: SparkSession, root: str) -> DataFrame:
    """For each patient id, the version that arrived last."""
    return sides.latest_patients(spark, root)


# ---------------------------------------------------------------------------
# Plain SQL statements of the releases above


def released_sql(col: str, over: str = "") -> str:
    """SQL releasing one attribute of a block: null, the shared value, or the marker."""
    def agg(f: str) -> str:
        return f"{f}({col}){over}"
    return (f"CASE WHEN {agg('count')} = 0 THEN NULL "
            f"WHEN {agg('count')} = count(*){over} AND {agg('min')} = {agg('max')} "
            f"THEN CAST({'min(' + col + ')' + over if over else 'min(' + col + ')'} AS VARCHAR) ELSE '****' END AS {col}")


SORTED_ORDER_SQL = "gender NULLS FIRST, age NULLS FIRST, residence NULLS FIRST, time NULLS FIRST, id"
BLOCK_OF_RANK_SQL = "least((r - 1) // 3, greatest(n // 3 - 1, 0))"
COLLAPSED_BLOCK_SQL = ", ".join(released_sql(c) for c in QUASI) + ", count(*) AS size"

NAMES_RELEASE_SQL = "SELECT id, gender, age, '****' AS name, '****' AS surname, residence, postcode FROM people"

PATIENT_RELEASE_SQL = OUTLINE_CTES_SQL + """
SELECT CASE WHEN length(CAST(id AS VARCHAR)) < 4 THEN CAST(id AS VARCHAR)
            ELSE left(CAST(id AS VARCHAR), 2) || '****' || right(CAST(id AS VARCHAR), 2) END AS id,
       gender,
       CAST(age - age % 5 AS VARCHAR) || '-' || CAST(age - age % 5 + 5 AS VARCHAR) AS age,
       CASE WHEN residence IS NULL THEN NULL ELSE coalesce((SELECT u.ancestor FROM up u
            WHERE u.outline = 'residence' AND u.level = 1 AND u.node = residence), '****') END AS residence,
       sha256(time) AS time, empty
FROM patients
"""

AGE_BOUNDS_RELEASE_SQL = MAPPING_CTES_SQL + """
SELECT id, coalesce((SELECT replacement FROM maps WHERE map = 'gender_swap' AND key = gender), gender) AS gender,
       CASE WHEN age <= 18 THEN '<18' WHEN age <= 30 THEN '19-30'
            WHEN age <= 65 THEN '31-65' WHEN age > 65 THEN '>65' END AS age,
       residence, time, empty
FROM patients
"""

RESET_POLICY_SQL = "SELECT * FROM patients"

MASKED_RELEASE_SQL = f"""
WITH latest AS ({LATEST_PATIENTS_SQL})
SELECT id, gender, CAST(age - age % 5 AS VARCHAR) || '-' || CAST(age - age % 5 + 5 AS VARCHAR) AS age,
       residence, time, arrived_at FROM latest
"""

K_ANONYMOUS_KEEP_TIME_SQL = f"""
WITH latest AS ({LATEST_PATIENTS_SQL}),
split AS (SELECT min(c) >= 3 AS s FROM (SELECT count(*) AS c FROM latest GROUP BY time)),
parted AS (SELECT l.*, (SELECT s FROM split) AS sp,
                  CASE WHEN (SELECT s FROM split) THEN time END AS pt FROM latest l),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sp, pt ORDER BY {SORTED_ORDER_SQL}) AS r,
                  count(*) OVER (PARTITION BY sp, pt) AS n FROM parted),
blocks AS (SELECT *, {BLOCK_OF_RANK_SQL} AS b FROM ranked)
SELECT {COLLAPSED_BLOCK_SQL} FROM blocks GROUP BY sp, pt, b
"""

K_ANONYMOUS_KEEP_TIME_GENDER_SQL = f"""
WITH latest AS ({LATEST_PATIENTS_SQL}),
split AS (SELECT min(c) >= 3 AS s FROM (SELECT count(*) AS c FROM latest GROUP BY time)),
parted AS (SELECT l.*, (SELECT s FROM split) AS sp,
                  CASE WHEN (SELECT s FROM split) THEN time END AS pt FROM latest l),
split2 AS (SELECT sp, pt, min(c) >= 3 AS s2 FROM
             (SELECT sp, pt, gender, count(*) AS c FROM parted GROUP BY sp, pt, gender) GROUP BY sp, pt),
parted2 AS (SELECT p.*, q.s2, CASE WHEN q.s2 THEN p.gender END AS pg
            FROM parted p JOIN split2 q ON p.sp = q.sp AND p.pt IS NOT DISTINCT FROM q.pt),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sp, pt, s2, pg ORDER BY {SORTED_ORDER_SQL}) AS r,
                  count(*) OVER (PARTITION BY sp, pt, s2, pg) AS n FROM parted2),
blocks AS (SELECT *, {BLOCK_OF_RANK_SQL} AS b FROM ranked)
SELECT {COLLAPSED_BLOCK_SQL} FROM blocks GROUP BY sp, pt, s2, pg, b
"""

K_ANONYMOUS_ROWS_SQL = f"""
WITH latest AS ({LATEST_PATIENTS_SQL}),
ranked AS (SELECT *, row_number() OVER (ORDER BY {SORTED_ORDER_SQL}) AS r, count(*) OVER () AS n FROM latest),
blocks AS (SELECT *, {BLOCK_OF_RANK_SQL} AS b FROM ranked)
SELECT {", ".join(released_sql(c, " OVER w") for c in QUASI)}, empty, recorded_at, arrived_at,
       count(*) OVER w AS size
FROM blocks WINDOW w AS (PARTITION BY b)
"""

# Plain SQL of the CSV release: valid intake lines split at commas, then the patient masks.
CSV_RELEASE_SQL = OUTLINE_CTES_SQL + """
, fields AS (SELECT list_transform(string_split(line, ','), lambda x: nullif(x, '')) AS f
             FROM record_lines WHERE starts_with(file, 'intake/')),
parsed AS (
  SELECT f, CAST(f[3] AS INTEGER) AS age FROM fields
  WHERE len(f) = 6 AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND (f[3] IS NULL OR regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)
), ids AS (SELECT *, CAST(CAST(f[1] AS BIGINT) AS VARCHAR) AS id FROM parsed)
SELECT CASE WHEN length(id) < 4 THEN id ELSE left(id, 2) || '****' || right(id, 2) END AS id, f[2] AS gender,
       CAST(age - age % 5 AS VARCHAR) || '-' || CAST(age - age % 5 + 5 AS VARCHAR) AS age,
       CASE WHEN f[4] IS NULL THEN NULL ELSE coalesce((SELECT u.ancestor FROM up u
            WHERE u.outline = 'residence' AND u.level = 1 AND u.node = f[4]), '****') END AS residence,
       sha256(f[5]) AS time, f[6] AS empty
FROM ids
"""
