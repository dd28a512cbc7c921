"""Loading the side inputs a masking job needs from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veil.common import read_table
from veil.operators.versions import latest_versions
from veil.sources.lookups import load_conditional_rules, load_mappings
from veil.sources.outlines import ancestor_levels, load_outlines
from veil.sources.schemas import declared_schema, load_record_schemas


def outline_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges ``(outline, node, parent, depth)`` of every valid outline."""
    return load_outlines(read_table(spark, root, "outline_lines"))[0]


def outline_ancestors(spark: SparkSession, root: str, outline: str | None = None) -> DataFrame:
    """``(outline, node, level, ancestor)``, optionally for one outline only."""
    lines = read_table(spark, root, "outline_lines")
    if outline is not None:
        lines = lines.filter(F.col("outline") == outline)
    return ancestor_levels(lines)


def hierarchy(spark: SparkSession, root: str, outline: str) -> DataFrame:
    """One outline's ``(node, level, ancestor)`` table."""
    return outline_ancestors(spark, root, outline).select("node", "level", "ancestor")


def mappings(spark: SparkSession, root: str) -> DataFrame:
    """``(map, key, replacement)`` of every accepted mapping file."""
    return load_mappings(read_table(spark, root, "map_lines"))[0]


def lookup(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One accepted map's ``(key, replacement)`` pairs."""
    return mappings(spark, root).filter(F.col("map") == name).select("key", "replacement")


def rules(spark: SparkSession, root: str) -> DataFrame:
    """Validated ``(rule_set, condition, key, replacement)`` rules."""
    return load_conditional_rules(read_table(spark, root, "cond_rules"))[0]


def rule_set(spark: SparkSession, root: str, name: str) -> DataFrame:
    return rules(spark, root).filter(F.col("rule_set") == name).select("condition", "key", "replacement")


def schema_of(spark: SparkSession, root: str, dataset: str) -> T.StructType:
    """The declared schema of ``dataset`` from the schema files."""
    return declared_schema(load_record_schemas(read_table(spark, root, "schema_lines"))[0], dataset)


def declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` narrowed to the declared columns, in declared order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def latest_patients(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Each patient id's version that arrived last, with ``columns`` or all; others aren't read or shuffled."""
    patients = read_table(spark, root, "patients")
    if not columns:
        return latest_versions(patients, "id", "arrived_at")
    return latest_versions(patients.select(*dict.fromkeys(["id", "arrived_at", *columns])), "id", "arrived_at").select(*columns)
