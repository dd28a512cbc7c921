"""Risk and quality reports over patient records, the register and releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.common import read_table
from veil.operators import risk
from veil.plans import sides
from veil.plans.releases import (
    BLOCK_OF_RANK_SQL,
    COLLAPSED_BLOCK_SQL,
    LATEST_PATIENTS_SQL,
    QUASI,
    SORTED_ORDER_SQL,
    k_anonymous_sorted,
)


def reidentification_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows in quasi-identifier classes smaller than k, for k = 2, 3, 5 and 10."""
    return risk.reidentification_risk(sides.latest_patients(spark, root), QUASI, (2, 3, 5, 10))


REIDENTIFICATION_SQL = """
WITH latest AS (
  SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC) = 1
), classes AS (SELECT count(*) AS rows FROM latest GROUP BY gender, age, residence, time),
ks AS (SELECT unnest([2, 3, 5, 10]) AS k)
SELECT CAST(k AS INTEGER) AS k,
       count(*) FILTER (WHERE rows < k) AS classes_below_k,
       CAST(coalesce(sum(rows) FILTER (WHERE rows < k), 0) AS BIGINT) AS rows_below_k,
       coalesce(sum(rows) FILTER (WHERE rows < k), 0) / sum(rows) AS share_below_k
FROM ks, classes GROUP BY k
"""


def lattice_report(spark: SparkSession, root: str) -> DataFrame:
    """Distance from 5-anonymity for each age and residence generalization level 0 to 3."""
    report = risk.generalization_lattice(
        sides.latest_patients(spark, root),
        QUASI,
        {"age": sides.hierarchy(spark, root, "age"), "residence": sides.hierarchy(spark, root, "residence")},
        max_level=3,
        k=5,
    )
    return report.select("age_level", "residence_level", "classes", "min_class", "rows_below_k")


def suppression_report(spark: SparkSession, root: str) -> DataFrame:
    """Suppressed cells per quasi-identifier in the sorted 3-anonymous release."""
    return risk.suppression_loss(k_anonymous_sorted(spark, root), QUASI)


SUPPRESSION_LOSS_SQL = f"""
WITH latest AS ({LATEST_PATIENTS_SQL}),
ranked AS (SELECT *, row_number() OVER (ORDER BY {SORTED_ORDER_SQL}) AS r, count(*) OVER () AS n FROM latest),
blocks AS (SELECT *, {BLOCK_OF_RANK_SQL} AS b FROM ranked),
released AS (SELECT {COLLAPSED_BLOCK_SQL} FROM blocks GROUP BY b),
total AS (SELECT sum(size) AS n FROM released)
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(coalesce(sum(size) FILTER (WHERE {c} = '****'), 0) AS BIGINT) "
    f"AS suppressed_cells, coalesce(sum(size) FILTER (WHERE {c} = '****'), 0) / (SELECT n FROM total) AS share "
    f"FROM released"
    for c in QUASI
)


def repeated_people(spark: SparkSession, root: str) -> DataFrame:
    """Persons registered more than once under different ids."""
    return risk.repeated_persons(read_table(spark, root, "people"), "id",
                                 ["gender", "age", "name", "surname", "residence", "postcode"])


REPEATED_PEOPLE_SQL = """
SELECT gender, age, name, surname, residence, postcode, list_sort(list(id)) AS ids, count(*) AS copies
FROM people GROUP BY gender, age, name, surname, residence, postcode HAVING count(*) >= 2
"""


def outline_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Data values that generalization cannot place: not labels of their outline."""
    edges = sides.outline_edges(spark, root)
    patients = read_table(spark, root, "patients")
    people = read_table(spark, root, "people")
    pairs = [
        (patients, "patients", "gender", "gender"),
        (patients, "patients", "age", "age"),
        (patients, "patients", "residence", "residence"),
        (patients, "patients", "time", "time"),
        (people, "people", "residence", "city"),
    ]
    out = None
    for df, table, column, outline in pairs:
        labels = edges.filter(F.col("outline") == outline).select("node")
        part = risk.unplaceable_values(df, column, labels, table)
        out = part if out is None else out.unionByName(part)
    return out


OUTLINE_COVERAGE_SQL = """
WITH RECURSIVE lines AS (
  SELECT outline, line_no, line, length(line) - length(ltrim(line, ' ')) AS indent,
         ltrim(line, ' ') AS node FROM outline_lines
), bad AS (
  SELECT outline FROM lines GROUP BY outline, node HAVING count(*) > 1
  UNION
  SELECT l.outline FROM lines l JOIN (SELECT outline, min(line_no) AS f FROM lines GROUP BY outline) r
    ON l.outline = r.outline JOIN lines root ON root.outline = l.outline AND root.line_no = r.f
  WHERE l.line_no > r.f AND l.indent <= root.indent
), labels AS (SELECT outline, node FROM lines WHERE outline NOT IN (SELECT outline FROM bad)),
vals AS (
  SELECT 'patients' AS source_table, 'gender' AS source_column, 'gender' AS outline, gender AS value FROM patients
  UNION ALL SELECT 'patients', 'age', 'age', CAST(age AS VARCHAR) FROM patients
  UNION ALL SELECT 'patients', 'residence', 'residence', residence FROM patients
  UNION ALL SELECT 'patients', 'time', 'time', time FROM patients
  UNION ALL SELECT 'people', 'residence', 'city', residence FROM people
)
SELECT source_table, source_column, value, count(*) AS rows
FROM vals v WHERE value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM labels l WHERE l.outline = v.outline AND l.node = v.value)
GROUP BY source_table, source_column, value
"""


INFERENCE_SEED = "inference-split-7"


def attribute_inference(spark: SparkSession, root: str) -> DataFrame:
    """How well a model predicts gender from a masked release's other columns.

    The release is the latest patient records with the patient-release masks
    (age in width-5 buckets, residence one outline level up, tokenized
    period). A logistic regression on one-hot released values is trained on
    a keyed 80% of the records whose gender is exactly ``F`` or ``M`` and
    scored on the rest. Accuracy well above the majority-class baseline
    means the release still discloses gender.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    from veil.functions import masks as m
    from veil.functions.keyed_random import keyed_uniform
    from veil.operators.lookups import generalize

    latest = sides.latest_patients(spark, root)
    release = generalize(latest, "residence", sides.hierarchy(spark, root, "residence"), 1, on_missing="suppress")
    release = release.select(
        "id", "gender",
        m.bucket_width("age", 5).alias("age"), "residence", m.tokenize("time").alias("time"),
    )
    data = release.filter(F.col("gender").isin("F", "M")).select(
        (F.col("gender") == "F").cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit("<null>")).alias(c) for c in ("age", "residence", "time")],
        (keyed_uniform(INFERENCE_SEED, "split", "id") < 0.8).alias("train"),
    ).persist()  # indexing, encoding, every solver iteration and scoring read it
    cols = ["age", "residence", "time"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=cols, outputCols=[f"{c}_i" for c in cols], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_i" for c in cols], outputCols=[f"{c}_v" for c in cols], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_v" for c in cols], outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01),
    ])
    train = data.filter("train")
    test = data.filter(~F.col("train"))
    model = pipeline.fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    stats = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("share_f"),
    )
    train_rows = train.count()
    return stats.select(
        F.lit("gender").alias("target"),
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.col("test_rows").cast("bigint"),
        F.col("accuracy"),
        F.greatest(F.col("share_f"), 1 - F.col("share_f")).alias("baseline_accuracy"),
        F.lit(float(auc)).alias("auc"),
    )


def l_diversity_report(spark: SparkSession, root: str) -> DataFrame:
    """Classes of (gender, age, residence) among the latest records whose stay period is not diverse.

    For l = 2 and 3: classes with fewer than l distinct periods, the rows in
    them and their share of all rows.
    """
    latest = sides.latest_patients(spark, root)
    return risk.l_diversity(latest, ["gender", "age", "residence"], "time", (2, 3))


L_DIVERSITY_SQL = """
WITH latest AS (
  SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC) = 1
), classes AS (
  SELECT count(DISTINCT time) + CAST(count(*) FILTER (WHERE time IS NULL) > 0 AS INTEGER) AS vals,
         count(*) AS rows
  FROM latest GROUP BY gender, age, residence
), ls AS (SELECT unnest([2, 3]) AS l)
SELECT CAST(l AS INTEGER) AS l,
       count(*) FILTER (WHERE vals < l) AS classes_below_l,
       CAST(coalesce(sum(rows) FILTER (WHERE vals < l), 0) AS BIGINT) AS rows_below_l,
       coalesce(sum(rows) FILTER (WHERE vals < l), 0) / sum(rows) AS share_below_l
FROM ls, classes GROUP BY l
"""


PERSON = ["gender", "age", "name", "surname", "residence", "postcode"]


def identifying_columns(spark: SparkSession, root: str) -> DataFrame:
    """How many registered persons each combination of register columns singles out."""
    return risk.singled_out(read_table(spark, root, "people"), PERSON)


IDENTIFYING_COLUMNS_SQL = """
WITH persons AS (SELECT DISTINCT gender, age, name, surname, residence, postcode FROM people),
grouped AS (SELECT grouping_id(gender, age, name, surname, residence, postcode) AS g, count(*) AS n
            FROM persons GROUP BY CUBE (gender, age, name, surname, residence, postcode)),
totals AS (SELECT g, count(*) FILTER (WHERE n = 1) AS singled_out FROM grouped WHERE g < 63 GROUP BY g)
SELECT concat_ws(',', CASE WHEN g & 32 = 0 THEN 'gender' END, CASE WHEN g & 16 = 0 THEN 'age' END,
                 CASE WHEN g & 8 = 0 THEN 'name' END, CASE WHEN g & 4 = 0 THEN 'surname' END,
                 CASE WHEN g & 2 = 0 THEN 'residence' END, CASE WHEN g & 1 = 0 THEN 'postcode' END) AS columns,
       singled_out, singled_out / (SELECT count(*) FROM persons) AS share
FROM totals
"""
