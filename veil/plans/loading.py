"""Jobs that load and check the inputs of masking: schemas, outlines, maps,
rules, scripts and raw CSV lines, plus the CSV release export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veil.common import read_table, work_dir
from veil.plans import sides
from veil.sources import lookups, outlines, records, schemas, scripts


def _load(job: str, accepted: DataFrame, rejected: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write a loaded side input and the report of what was rejected next to each other, and read both back."""
    spark, folder = accepted.sparkSession, work_dir(accepted.sparkSession, job)
    accepted.write.parquet(f"{folder}/accepted")
    rejected.write.parquet(f"{folder}/rejected")
    return spark.read.parquet(f"{folder}/accepted"), spark.read.parquet(f"{folder}/rejected")


def load_schemas(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return _load("load-schemas", *schemas.load_record_schemas(read_table(spark, root, "schema_lines")))


def load_edges(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return _load("load-outlines", *outlines.load_outlines(read_table(spark, root, "outline_lines")))


def load_maps(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return _load("load-maps", *lookups.load_mappings(read_table(spark, root, "map_lines")))


def load_rules(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return _load("load-rules", *lookups.load_conditional_rules(read_table(spark, root, "cond_rules")))


def record_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Typed column lists of every valid two-line schema file."""
    return load_schemas(spark, root)[0]


def rejected_record_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Schema files rejected, with the reason."""
    return load_schemas(spark, root)[1]


def outline_edges(spark: SparkSession, root: str) -> DataFrame:
    """Parent links ``(outline, node, parent, depth)`` of every valid outline."""
    return load_edges(spark, root)[0]


def rejected_outlines(spark: SparkSession, root: str) -> DataFrame:
    """Outlines rejected for two roots or a repeated label."""
    return load_edges(spark, root)[1]


def outline_ancestor_levels(spark: SparkSession, root: str) -> DataFrame:
    """Each node's ancestor at every level, level 0 being the node itself."""
    return sides.outline_ancestors(spark, root)


def lookup_maps(spark: SparkSession, root: str) -> DataFrame:
    """``(map, key, replacement)`` of every accepted mapping file."""
    return load_maps(spark, root)[0]


def rejected_maps(spark: SparkSession, root: str) -> DataFrame:
    """Mapping files rejected, with the first malformed line."""
    return load_maps(spark, root)[1]


def conditional_rules(spark: SparkSession, root: str) -> DataFrame:
    """Validated conditional rules: one replacement per rule set, condition and key."""
    return load_rules(spark, root)[0]


def rejected_rules(spark: SparkSession, root: str) -> DataFrame:
    """Conditional rules rejected for conflicting or null replacements."""
    return load_rules(spark, root)[1]


def policy_scripts(spark: SparkSession, root: str) -> DataFrame:
    """Every script line parsed into a command and arguments, marked valid or not."""
    return scripts.load_policy_scripts(read_table(spark, root, "script_lines"))


def parse_lines(lines: DataFrame, schema: T.StructType, folder: str, quoted: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse CSV lines and write ``(parsed rows, quarantined lines)`` under ``folder`` in one pass.

    The classified lines are written once as a table partitioned by status, so
    the raw lines are read a single time; parsed rows and the quarantine are
    then read back from their partitions. ``quoted`` files start with a header line.
    """
    if quoted:
        classified = records.classify_quoted(records.skip_first_line(lines), schema)
    else:
        classified = records.classify_plain(lines, schema)
    classified.write.mode("errorifexists").partitionBy("status").parquet(f"{folder}/lines")
    back = lines.sparkSession.read.schema(classified.schema).parquet(f"{folder}/lines")
    return records.split_classified(back, schema)


def _ingest(spark: SparkSession, root: str, prefix: str, quoted: bool, job: str) -> tuple[DataFrame, DataFrame]:
    """Parse one family of patient CSV files, chosen by the start of their paths."""
    lines = read_table(spark, root, "record_lines").filter(F.col("file").startswith(prefix))
    return parse_lines(lines, sides.schema_of(spark, root, "patients"), work_dir(spark, job), quoted)


def ingest_intake_csv(spark: SparkSession, root: str) -> DataFrame:
    """Parse headerless intake CSV lines with the declared patient schema.

    Writes parsed records and a quarantine table of every line that does not
    parse (with file and line number) under the shared work folder, and
    returns the parsed records.
    """
    return _ingest(spark, root, "intake/", quoted=False, job="ingest-intake")[0]


def ingest_intake_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine side of ``ingest_intake_csv``: lines that did not parse."""
    return _ingest(spark, root, "intake/", quoted=False, job="ingest-intake")[1]


def ingest_export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Parse quoted export CSV files: skip each header line and drop invalid lines."""
    return _ingest(spark, root, "export/", quoted=True, job="ingest-export")[0]


def export_release_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write patient records as CSV, one folder per period, and read them back.

    Fields are quoted where needed, so commas, quotes, line breaks, blanks
    and the difference between null and empty text survive. The job fails
    if the rows read back differ from the input (compared by row count and
    order-free row-hash sums).
    """
    schema = sides.schema_of(spark, root, "patients")
    data = sides.declared(read_table(spark, root, "patients"), schema)
    path = f"{work_dir(spark, 'release-csv')}/by_period"
    records.write_csv_by(data, path, "time", schema.fieldNames())
    back = records.read_csv_folders(spark, path, schema, "time").select(*schema.fieldNames())
    if _fingerprint(data) != _fingerprint(back):
        raise RuntimeError("CSV release does not read back to the input rows")
    return back


def _fingerprint(df: DataFrame) -> tuple:
    """Row count and two order-free sums of row hashes: one aggregate pass, no shuffle.

    Each row is hashed through its JSON text, which tells null from the empty
    string, so equal fingerprints mean equal multisets of rows up to a hash
    collision.
    """
    row = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    out = df.select(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(row).cast("decimal(20,0)")).alias("h1"),
        F.sum(F.hash(row).cast("decimal(20,0)")).alias("h2"),
    ).first()
    return tuple(out)


# Plain SQL of outline parsing: indent and label per line, rejected outlines,
# the parent as the latest earlier line with a smaller indent, and every
# ancestor by recursion. Later statements append their own final SELECT.
OUTLINE_CTES_SQL = """
WITH RECURSIVE lines AS (
  SELECT outline, line_no, length(line) - length(ltrim(line, ' ')) AS indent, ltrim(line, ' ') AS node
  FROM outline_lines
), firsts AS (SELECT outline, min(line_no) AS first FROM lines GROUP BY outline),
bad AS (
  SELECT outline FROM lines GROUP BY outline, node HAVING count(*) > 1
  UNION
  SELECT l.outline FROM lines l JOIN firsts f ON l.outline = f.outline
    JOIN lines r ON r.outline = l.outline AND r.line_no = f.first
  WHERE l.line_no > f.first AND l.indent <= r.indent
), good AS (SELECT * FROM lines WHERE outline NOT IN (SELECT outline FROM bad)),
edges AS (
  SELECT g.outline, g.node,
    (SELECT p.node FROM good p WHERE p.outline = g.outline AND p.line_no < g.line_no AND p.indent < g.indent
     ORDER BY p.line_no DESC LIMIT 1) AS parent
  FROM good g
), up(outline, node, level, ancestor) AS (
  SELECT outline, node, 0, node FROM edges
  UNION ALL
  SELECT u.outline, u.node, u.level + 1, e.parent FROM up u
  JOIN edges e ON e.outline = u.outline AND e.node = u.ancestor WHERE e.parent IS NOT NULL
)
"""

OUTLINE_EDGES_SQL = OUTLINE_CTES_SQL + """
SELECT e.outline, e.node, e.parent, CAST(max(u.level) AS INTEGER) AS depth
FROM edges e JOIN up u ON u.outline = e.outline AND u.node = e.node
GROUP BY e.outline, e.node, e.parent
"""

OUTLINE_ANCESTORS_SQL = OUTLINE_CTES_SQL + """
SELECT outline, node, CAST(level AS INTEGER) AS level, ancestor FROM up
"""

# Plain SQL of mapping files: lines split at commas with trailing empty fields
# dropped, maps with a short line rejected whole, the latest line per key kept.
MAPPING_CTES_SQL = """
WITH parsed AS (
  SELECT map, line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM map_lines
), bad AS (SELECT DISTINCT map FROM parsed WHERE line = '' OR len(f) < 2),
good AS (SELECT map, line_no, f[1] AS key, f[2] AS replacement FROM parsed WHERE map NOT IN (SELECT map FROM bad)),
maps AS (SELECT map, key, arg_max(replacement, line_no) AS replacement FROM good GROUP BY map, key)
"""

LOOKUP_MAPS_SQL = MAPPING_CTES_SQL + "SELECT map, key, replacement FROM maps"

# Plain SQL of rule validation: exact repeats once, keys with conflicting or
# null replacements rejected.
RULE_CTES_SQL = """
WITH d AS (SELECT DISTINCT rule_set, condition, key, replacement FROM cond_rules),
g AS (SELECT rule_set, condition, key, count(*) AS n, count(replacement) AS filled,
             max(replacement) AS replacement FROM d GROUP BY rule_set, condition, key),
rules AS (SELECT rule_set, condition, key, replacement FROM g WHERE n = 1 AND filled = 1)
"""

CONDITIONAL_RULES_SQL = RULE_CTES_SQL + "SELECT rule_set, condition, key, replacement FROM rules"

RECORD_SCHEMAS_SQL = """
WITH ds AS (
  SELECT dataset, max(CASE WHEN line_no = 1 THEN line END) AS names,
         max(CASE WHEN line_no = 2 THEN line END) AS types
  FROM schema_lines GROUP BY dataset
), sp AS (
  SELECT dataset, string_split(names, ',') AS n, string_split(types, ',') AS t
  FROM ds WHERE names IS NOT NULL AND types IS NOT NULL
), ok AS (
  SELECT * FROM sp WHERE len(n) = len(t)
    AND len(list_filter(t, lambda x: x NOT IN ('BIGINT', 'INT', 'STRING', 'DOUBLE', 'FLOAT'))) = 0
), cols AS (SELECT dataset, unnest(generate_series(1, len(n))) AS position, n, t FROM ok)
SELECT dataset, CAST(position AS INTEGER) AS position, n[position] AS column_name,
       CASE t[position] WHEN 'BIGINT' THEN 'bigint' WHEN 'INT' THEN 'int' WHEN 'STRING' THEN 'string'
                        WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float' END AS spark_type
FROM cols
"""

RELEASE_CSV_SQL = "SELECT id, gender, age, residence, time, empty FROM patients"
