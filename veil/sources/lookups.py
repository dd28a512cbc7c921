"""Lookup side inputs: ``key,replacement`` mapping files and conditional rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def map_lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Read mapping files into ``(map, line_no, line)``; the map is the file name."""
    raw = spark.read.text(path, wholetext=True).withColumn("__file", F.input_file_name())
    lines = raw.select(
        F.regexp_extract("__file", r"([^/]+?)(\.txt)?$", 1).alias("map"),
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n")).alias("pos", "line"),
    )
    return lines.select("map", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def load_mappings(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turn mapping lines into ``(map, key, replacement)`` and a rejection report.

    Each line splits at commas with empty trailing fields dropped; field 1 is
    the key and field 2 the replacement, untrimmed, further fields ignored. A
    map holding any line with fewer than two fields (a blank line included) is
    rejected whole and reported as ``(map, line_no, line)`` of the first such
    line. For a repeated key the line with the greatest ``line_no`` wins.
    """
    fields = F.split(F.regexp_replace("line", ",+$", ""), ",", -1)
    parsed = lines.select(
        "map",
        "line_no",
        "line",
        F.when(F.col("line") == "", F.lit(0)).otherwise(F.size(fields)).alias("__n"),
        fields.getItem(0).alias("key"),
        F.when(F.size(fields) >= 2, fields.getItem(1)).alias("replacement"),
    )
    bad = parsed.filter(F.col("__n") < 2)
    rejected = bad.groupBy("map").agg(F.min_by(F.struct("line_no", "line"), "line_no").alias("first"))
    rejected = rejected.select("map", "first.line_no", "first.line")
    good = parsed.join(rejected.select("map"), "map", "left_anti")
    latest = good.groupBy("map", "key").agg(F.max_by("replacement", "line_no").alias("replacement"))
    return latest, rejected


def mapping(mappings: DataFrame, name: str) -> DataFrame:
    """The ``(key, replacement)`` pairs of one loaded map."""
    return mappings.filter(F.col("map") == name).select("key", "replacement")


def load_conditional_rules(rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate ``(rule_set, condition, key, replacement)`` rules.

    Exact repeats count once. A ``(rule_set, condition, key)`` with two
    different replacements, or any null replacement, is rejected whole and
    reported with its reason. Returns ``(rules, rejected)``.
    """
    distinct = rules.select("rule_set", "condition", "key", "replacement").distinct()
    grouped = distinct.groupBy("rule_set", "condition", "key").agg(
        F.count(F.lit(1)).alias("__n"),
        F.count("replacement").alias("__filled"),
        F.max("replacement").alias("replacement"),
    )
    reason = F.when(F.col("__filled") < F.col("__n"), F.lit("null replacement")).when(
        F.col("__n") > 1, F.lit("conflicting replacements")
    )
    checked = grouped.withColumn("reason", reason)
    accepted = checked.filter(F.col("reason").isNull()).select("rule_set", "condition", "key", "replacement")
    rejected = checked.filter(F.col("reason").isNotNull()).select("rule_set", "condition", "key", "reason")
    return accepted, rejected


def rule_set(rules: DataFrame, name: str) -> DataFrame:
    """The ``(condition, key, replacement)`` rules of one validated rule set."""
    return rules.filter(F.col("rule_set") == name).select("condition", "key", "replacement")

