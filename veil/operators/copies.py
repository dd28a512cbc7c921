"""Telling equal rows apart without relying on where they are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Copies numbered in one go; more of the same row are dealt out in ranges of this length.
RANGE = 4096


def number_copies(df: DataFrame, out: str) -> DataFrame:
    """Every row of ``df`` plus ``out``: 1, 2, ... among the rows equal to it in all columns.

    Row content and copy number together identify a row however the table is
    split into files and partitions. Equal rows are counted before the shuffle;
    a row with very many copies is expanded by several tasks. Columns must be
    of types that can be grouped.
    """
    if out in df.columns:
        raise ValueError(f"column {out} exists already")
    counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(out))
    few = counts.filter(F.col(out) <= RANGE).withColumn(out, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(out))))
    starts = F.sequence(F.lit(1).cast("bigint"), F.col(out), F.lit(RANGE).cast("bigint"))
    many = (
        counts.filter(F.col(out) > RANGE)
        .select("*", F.explode(starts).alias("__veil_start"))
        .repartition("__veil_start")
        .withColumn(out, F.explode(F.sequence("__veil_start", F.least(out, F.col("__veil_start") + RANGE - 1))))
    )
    return few.unionByName(many.drop("__veil_start"))
