"""Masking jobs over the patient records and the person register.

Each job takes a Spark session and the folder holding the tables, builds one
lazy plan and returns it. The SQL constants beside some jobs state the same
result in plain SQL over the tables (registered as views under their
names); tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.common import read_table
from veil.operators import aggregates, approx, kanon, lookups, masks, ranking
from veil.operators.copies import number_copies
from veil.operators.joins import join_on
from veil.plans import sides
from veil.plans.loading import MAPPING_CTES_SQL, OUTLINE_CTES_SQL, RULE_CTES_SQL

# ---------------------------------------------------------------------------
# Suppression, blurring, tokens


def suppress_names(spark: SparkSession, root: str) -> DataFrame:
    """Every person's name becomes the suppression marker."""
    return masks.suppress(read_table(spark, root, "people"), "name")


SUPPRESSED_NAMES_SQL = "SELECT id, gender, age, '****' AS name, surname, residence, postcode FROM people"


def suppress_surnames_marker(spark: SparkSession, root: str) -> DataFrame:
    """Surnames suppressed with the caller's marker ``xxxxx``."""
    return masks.suppress(read_table(spark, root, "people"), "surname", marker="xxxxx")


SURNAMES_MARKED_SQL = "SELECT id, gender, age, name, 'xxxxx' AS surname, residence, postcode FROM people"


def release_agreeing_gender(spark: SparkSession, root: str) -> DataFrame:
    """Patient gender released only where the person register agrees for that id."""
    patients = read_table(spark, root, "patients").select("id", "arrived_at", "gender")
    people = read_table(spark, root, "people").select(F.col("id").alias("pid"), F.col("gender").alias("pgender"))
    joined = patients.join(people, patients["id"] == people["pid"], "inner")
    return masks.suppress_if_different(joined, "gender", F.col("pgender")).select("id", "arrived_at", "gender")


AGREEING_GENDER_SQL = """
SELECT p.id, p.arrived_at,
       CASE WHEN p.gender IS NOT DISTINCT FROM q.gender THEN p.gender ELSE '****' END AS gender
FROM patients p JOIN people q ON p.id = q.id
"""


def blur_patient_ids(spark: SparkSession, root: str) -> DataFrame:
    """Patient ids keep two leading and two trailing characters around ``****``."""
    return masks.blur(read_table(spark, root, "patients"), "id", 2, 2)


BLURRED_IDS_SQL = """
SELECT CASE WHEN length(CAST(id AS VARCHAR)) < 4 THEN CAST(id AS VARCHAR)
            ELSE left(CAST(id AS VARCHAR), 2) || '****' || right(CAST(id AS VARCHAR), 2) END AS id,
       gender, age, residence, time, empty, recorded_at, arrived_at
FROM patients
"""


def blur_surnames(spark: SparkSession, root: str) -> DataFrame:
    """Surnames keep one character at each end around ``****``."""
    return masks.blur(read_table(spark, root, "people"), "surname", 1, 1)


BLURRED_SURNAMES_SQL = """
SELECT id, gender, age, name,
       CASE WHEN length(surname) < 2 THEN surname
            ELSE left(surname, 1) || '****' || right(surname, 1) END AS surname,
       residence, postcode
FROM people
"""


def tokenize_names(spark: SparkSession, root: str) -> DataFrame:
    """Names replaced by unsalted SHA-256 tokens; equal names stay joinable."""
    return masks.tokenize(read_table(spark, root, "people"), "name")


TOKENIZED_NAMES_SQL = "SELECT id, gender, age, sha256(name) AS name, surname, residence, postcode FROM people"


def tokenize_names_salted(spark: SparkSession, root: str) -> DataFrame:
    """Names tokenized with the salt ``k7-salt`` in front of the text."""
    return masks.tokenize(read_table(spark, root, "people"), "name", salt="k7-salt")


SALTED_NAMES_SQL = """
SELECT id, gender, age, sha256('k7-salt' || name) AS name, surname, residence, postcode FROM people
"""

# ---------------------------------------------------------------------------
# Numeric masks on ages


def scale_ages(spark: SparkSession, root: str) -> DataFrame:
    """Ages scaled by the fixed factor 0.1: ``v + 0.1 * v``."""
    return masks.scale(read_table(spark, root, "patients"), "age", 0.1)


SCALED_AGES_SQL = """
SELECT id, gender, CAST(age AS DOUBLE) + 0.1 * CAST(age AS DOUBLE) AS age,
       residence, time, empty, recorded_at, arrived_at FROM patients
"""


def bucket_ages(spark: SparkSession, root: str) -> DataFrame:
    """Ages as width-5 labels, remainders truncating toward zero."""
    return masks.bucket_width(read_table(spark, root, "patients"), "age", 5)


BUCKETED_AGES_SQL = """
SELECT id, gender,
       CAST(age - age % 5 AS VARCHAR) || '-' || CAST(age - age % 5 + 5 AS VARCHAR) AS age,
       residence, time, empty, recorded_at, arrived_at FROM patients
"""


def bucket_ages_floor(spark: SparkSession, root: str) -> DataFrame:
    """Ages as width-5 labels of the bucket that contains them."""
    return masks.bucket_width(read_table(spark, root, "patients"), "age", 5, rounding="floor")


FLOOR_BUCKETED_AGES_SQL = """
SELECT id, gender,
       CAST(CAST(floor(age / 5.0) AS BIGINT) * 5 AS VARCHAR) || '-' ||
       CAST(CAST(floor(age / 5.0) AS BIGINT) * 5 + 5 AS VARCHAR) AS age,
       residence, time, empty, recorded_at, arrived_at FROM patients
"""


def bucket_ages_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Ages as labels between the bounds 18, 30 and 65."""
    return masks.bucket_bounds(read_table(spark, root, "patients"), "age", [18, 30, 65])


BOUNDED_AGES_SQL = """
SELECT id, gender,
       CASE WHEN age <= 18 THEN '<18' WHEN age <= 30 THEN '19-30'
            WHEN age <= 65 THEN '31-65' WHEN age > 65 THEN '>65' END AS age,
       residence, time, empty, recorded_at, arrived_at FROM patients
"""

# ---------------------------------------------------------------------------
# Generalization and substitution through side tables


def generalize_gender(spark: SparkSession, root: str) -> DataFrame:
    """Gender one level up its outline; values outside the outline suppressed."""
    return lookups.generalize(read_table(spark, root, "patients"), "gender",
                              sides.hierarchy(spark, root, "gender"), 1, on_missing="suppress")


def generalize_residence(spark: SparkSession, root: str) -> DataFrame:
    """Residence codes two levels up the residence outline: their region."""
    return lookups.generalize(read_table(spark, root, "patients"), "residence",
                              sides.hierarchy(spark, root, "residence"), 2, on_missing="suppress")


def generalize_city(spark: SparkSession, root: str) -> DataFrame:
    """People's cities two levels up the city outline: their continent."""
    return lookups.generalize(read_table(spark, root, "people"), "residence",
                              sides.hierarchy(spark, root, "city"), 2, on_missing="suppress")


def generalize_age(spark: SparkSession, root: str) -> DataFrame:
    """Ages one level up the age outline: five-year bands."""
    return lookups.generalize(read_table(spark, root, "patients"), "age",
                              sides.hierarchy(spark, root, "age"), 1, on_missing="suppress")


def _generalized_sql(table: str, column: str, outline: str, level: int, columns: list[str], as_text: bool) -> str:
    value = f"CAST({column} AS VARCHAR)" if as_text else column
    picked = ", ".join(
        f"""CASE WHEN {column} IS NULL THEN NULL ELSE coalesce((SELECT u.ancestor FROM up u
              WHERE u.outline = '{outline}' AND u.level = {level} AND u.node = {value}), '****') END AS {column}"""
        if c == column else c
        for c in columns
    )
    return OUTLINE_CTES_SQL + f"SELECT {picked} FROM {table}"


_PATIENT_COLS = ["id", "gender", "age", "residence", "time", "empty", "recorded_at", "arrived_at"]
_PEOPLE_COLS = ["id", "gender", "age", "name", "surname", "residence", "postcode"]
GENERALIZED_GENDER_SQL = _generalized_sql("patients", "gender", "gender", 1, _PATIENT_COLS, False)
GENERALIZED_RESIDENCE_SQL = _generalized_sql("patients", "residence", "residence", 2, _PATIENT_COLS, False)
GENERALIZED_CITY_SQL = _generalized_sql("people", "residence", "city", 2, _PEOPLE_COLS, False)
GENERALIZED_AGE_SQL = _generalized_sql("patients", "age", "age", 1, _PATIENT_COLS, True)


def swap_gender_codes(spark: SparkSession, root: str) -> DataFrame:
    """Gender codes swapped through the ``gender_swap`` map; others pass through."""
    return lookups.substitute(read_table(spark, root, "patients"), "gender", sides.lookup(spark, root, "gender_swap"))


def recode_residences(spark: SparkSession, root: str) -> DataFrame:
    """Residence codes recoded through ``residence_recode``; unmapped values kept."""
    return lookups.substitute(read_table(spark, root, "patients"), "residence",
                              sides.lookup(spark, root, "residence_recode"))


def recode_residences_or_null(spark: SparkSession, root: str) -> DataFrame:
    """Residence codes recoded through ``residence_recode``; unmapped values become null."""
    return lookups.substitute(read_table(spark, root, "patients"), "residence",
                              sides.lookup(spark, root, "residence_recode"), on_missing="null")


def _substituted_sql(column: str, select_value: str) -> str:
    cols = ", ".join(f"{select_value} AS {c}" if c == column else c for c in _PATIENT_COLS)
    return f"SELECT {cols} FROM patients"


SWAPPED_GENDER_SQL = MAPPING_CTES_SQL + _substituted_sql(
    "gender", "coalesce((SELECT replacement FROM maps WHERE map = 'gender_swap' AND key = gender), gender)")
RECODED_RESIDENCE_SQL = MAPPING_CTES_SQL + _substituted_sql(
    "residence", "coalesce((SELECT replacement FROM maps WHERE map = 'residence_recode' AND key = residence), residence)")
RECODED_RESIDENCE_OR_NULL_SQL = MAPPING_CTES_SQL + _substituted_sql(
    "residence", "(SELECT replacement FROM maps WHERE map = 'residence_recode' AND key = residence)")


def age_names_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Ages replaced by per-gender names from the ``age_names`` rules."""
    return lookups.substitute_by(read_table(spark, root, "patients"), "age", "gender",
                                 sides.rule_set(spark, root, "age_names"))


def infant_codes_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Infant ages replaced by period-specific codes from the ``infant_codes`` rules."""
    return lookups.substitute_by(read_table(spark, root, "patients"), "age", "time",
                                 sides.rule_set(spark, root, "infant_codes"))


AGE_NAMES_SQL = RULE_CTES_SQL + _substituted_sql(
    "age", "CASE WHEN age IS NULL THEN NULL ELSE coalesce((SELECT replacement FROM rules WHERE rule_set = 'age_names'"
           " AND condition = gender AND key = age), CAST(age AS VARCHAR)) END")
INFANT_CODES_SQL = RULE_CTES_SQL + _substituted_sql(
    "age", "CASE WHEN age IS NULL THEN NULL ELSE coalesce((SELECT replacement FROM rules WHERE rule_set = 'infant_codes'"
           " AND condition = time AND key = age), CAST(age AS VARCHAR)) END")


def join_patients_people(spark: SparkSession, root: str) -> DataFrame:
    """Patient records joined to the person register on id, register key dropped."""
    return join_on(read_table(spark, root, "patients"), read_table(spark, root, "people"), "id", "id", "person_")


JOINED_PATIENTS_PEOPLE_SQL = """
SELECT p.*, q.gender AS person_gender, q.age AS person_age, q.name AS person_name,
       q.surname AS person_surname, q.residence AS person_residence, q.postcode AS person_postcode
FROM patients p JOIN people q ON p.id = q.id
"""

# ---------------------------------------------------------------------------
# Aggregate masks


def mean_ages(spark: SparkSession, root: str) -> DataFrame:
    """Every age replaced by the truncated global mean age."""
    return aggregates.replace_with_mean(read_table(spark, root, "patients"), "age")


MEAN_AGES_SQL = """
SELECT id, gender, (SELECT CAST(trunc(avg(age)) AS INTEGER) FROM patients) AS age,
       residence, time, empty, recorded_at, arrived_at FROM patients
"""

NOISY_MEAN_SEED = "mean-noise-7"


def noisy_mean_ages(spark: SparkSession, root: str) -> DataFrame:
    """Every age replaced by the truncated mean plus seeded normal noise of deviation 2.

    Draws are keyed by each row's content and copy number, so copies of a
    record get independent draws and the result does not depend on files or
    partitions.
    """
    rows = number_copies(read_table(spark, root, "patients"), "__veil_copy")
    return aggregates.replace_with_mean(rows, "age", 2.0, seed=NOISY_MEAN_SEED).drop("__veil_copy")


def gender_sum_ages(spark: SparkSession, root: str) -> DataFrame:
    """Every age replaced by the sum of ages over its exact gender group."""
    return aggregates.replace_with_group_sum(read_table(spark, root, "patients"), "age", "gender")


GENDER_SUM_AGES_SQL = """
SELECT p.id, p.gender, s.total AS age, p.residence, p.time, p.empty, p.recorded_at, p.arrived_at
FROM patients p JOIN (SELECT gender, CAST(sum(age) AS BIGINT) AS total FROM patients GROUP BY gender) s
  ON p.gender IS NOT DISTINCT FROM s.gender
"""


def microaggregate_ages(spark: SparkSession, root: str) -> DataFrame:
    """Ages replaced by the mean of their sorted run of five; a short last run dropped."""
    return aggregates.microaggregate(read_table(spark, root, "patients"), "age", 5, ["id", "arrived_at"], stored=True)


MICROAGGREGATED_AGES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (ORDER BY age, id, arrived_at) AS r,
         count(*) OVER () AS n FROM patients WHERE age IS NOT NULL
), runs AS (
  SELECT *, (r - 1) // 5 AS g FROM ranked WHERE (r - 1) // 5 < n // 5
)
SELECT id, gender, avg(age) OVER (PARTITION BY g) AS age, residence, time, empty, recorded_at, arrived_at
FROM runs
UNION ALL
SELECT id, gender, CAST(NULL AS DOUBLE), residence, time, empty, recorded_at, arrived_at
FROM patients WHERE age IS NULL
"""


def microaggregate_ages_merged(spark: SparkSession, root: str) -> DataFrame:
    """Ages microaggregated in runs of five; a short last run joins the run before it."""
    return aggregates.microaggregate(read_table(spark, root, "patients"), "age", 5, ["id", "arrived_at"],
                                     remainder="merge", stored=True)


MICROAGGREGATED_AGES_MERGED_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (ORDER BY age, id, arrived_at) AS r,
         count(*) OVER () AS n FROM patients WHERE age IS NOT NULL
), runs AS (
  SELECT *, least((r - 1) // 5, n // 5 - 1) AS g FROM ranked
)
SELECT id, gender, avg(age) OVER (PARTITION BY g) AS age, residence, time, empty, recorded_at, arrived_at
FROM runs
UNION ALL
SELECT id, gender, CAST(NULL AS DOUBLE), residence, time, empty, recorded_at, arrived_at
FROM patients WHERE age IS NULL
"""


def quasi_group_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (gender, age, residence, time) and whether the group is below k = 3."""
    return aggregates.group_sizes(read_table(spark, root, "patients"), ["gender", "age", "residence", "time"], 3)


GROUP_SIZES_SQL = """
SELECT gender, age, residence, time, count(*) AS rows, count(*) < 3 AS below_k
FROM patients GROUP BY gender, age, residence, time
"""


def rank_patients(spark: SparkSession, root: str) -> DataFrame:
    """A consecutive global rank by age (nulls first), id and arrival."""
    rows = read_table(spark, root, "patients").select("id", "arrived_at", "age")
    return ranking.with_rank(rows, ["age", "id", "arrived_at"], "rank", stored=True).select("rank", "id", "arrived_at", "age")


RANKED_PATIENTS_SQL = """
SELECT row_number() OVER (ORDER BY age NULLS FIRST, id, arrived_at) AS rank, id, arrived_at, age
FROM patients
"""

PERMUTE_SEED = "permute-names-7"


def permute_names(spark: SparkSession, root: str) -> DataFrame:
    """Names randomly reassigned across people with a fixed seed, multiset kept."""
    return ranking.permute(read_table(spark, root, "people"), "name", "id", seed=PERMUTE_SEED)


def closest_pairs_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Per city, the pair of people whose merge would suppress the fewest cells."""
    pairs = kanon.closest_pair(read_table(spark, root, "people"), "residence", "id",
                               ["gender", "age", "name", "surname", "postcode"])
    return pairs.select("residence", "id1", "id2", "cost")


CLOSEST_PAIRS_SQL = """
WITH t AS (SELECT id, residence, CAST(gender AS VARCHAR) g, CAST(age AS VARCHAR) a, name n,
                  surname s, CAST(postcode AS VARCHAR) p FROM people WHERE residence IS NOT NULL),
pairs AS (
  SELECT x.residence, x.id AS id1, y.id AS id2,
    (CASE WHEN x.g IS NOT DISTINCT FROM y.g THEN 0 WHEN x.g = '****' OR y.g = '****' THEN 1 ELSE 2 END) +
    (CASE WHEN x.a IS NOT DISTINCT FROM y.a THEN 0 WHEN x.a = '****' OR y.a = '****' THEN 1 ELSE 2 END) +
    (CASE WHEN x.n IS NOT DISTINCT FROM y.n THEN 0 WHEN x.n = '****' OR y.n = '****' THEN 1 ELSE 2 END) +
    (CASE WHEN x.s IS NOT DISTINCT FROM y.s THEN 0 WHEN x.s = '****' OR y.s = '****' THEN 1 ELSE 2 END) +
    (CASE WHEN x.p IS NOT DISTINCT FROM y.p THEN 0 WHEN x.p = '****' OR y.p = '****' THEN 1 ELSE 2 END) AS cost
  FROM t x JOIN t y ON x.residence = y.residence AND x.id < y.id)
SELECT residence, id1, id2, CAST(cost AS INTEGER) AS cost FROM pairs
QUALIFY row_number() OVER (PARTITION BY residence ORDER BY cost, id1, id2) = 1
"""


def collapse_city_clusters(spark: SparkSession, root: str) -> DataFrame:
    """People grouped by city, one released row per city with shared values kept."""
    return kanon.collapse_clusters(read_table(spark, root, "people"), "residence", ["gender", "age", "postcode"])


COLLAPSED_CITIES_SQL = """
SELECT residence,
  CASE WHEN count(gender) = 0 THEN NULL
       WHEN count(gender) = count(*) AND min(gender) = max(gender) THEN min(gender) ELSE '****' END AS gender,
  CASE WHEN count(age) = 0 THEN NULL
       WHEN count(age) = count(*) AND min(age) = max(age) THEN CAST(min(age) AS VARCHAR) ELSE '****' END AS age,
  CASE WHEN count(postcode) = 0 THEN NULL
       WHEN count(postcode) = count(*) AND min(postcode) = max(postcode) THEN CAST(min(postcode) AS VARCHAR)
       ELSE '****' END AS postcode,
  count(*) AS size
FROM people GROUP BY residence
"""

# ---------------------------------------------------------------------------
# Planning statistics and previews


def distinct_quasi_combos(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct (gender, age, residence, time) combinations."""
    return approx.approx_distinct(read_table(spark, root, "patients"), ["gender", "age", "residence", "time"])


def age_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate age deciles with a rank error far below one percent."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    return approx.approx_quantiles(read_table(spark, root, "patients"), "age", qs, out="age")


def heavy_residences(spark: SparkSession, root: str) -> DataFrame:
    """Residence codes holding at least 0.5% of all patient rows."""
    return approx.heavy_hitters(read_table(spark, root, "patients"), "residence", 0.005).select(
        "residence", F.col("est_rows").cast("bigint"))


PREVIEW_SEED = "preview-7"


def release_preview_sample(spark: SparkSession, root: str) -> DataFrame:
    """A seeded 1% sample of patient records, each copy drawn independently."""
    rows = number_copies(read_table(spark, root, "patients"), "__veil_copy")
    return approx.sample_rows(rows, 0.01, PREVIEW_SEED, rows.columns).drop("__veil_copy")
