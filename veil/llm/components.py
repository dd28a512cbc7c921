"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.common import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id it reaches, for every id but the smallest of each component.

    ``links`` has ids ``a`` and ``b``. Each round links every id to the least of
    its neighbours, first its larger neighbours, then its smaller ones, until
    nothing changes: about log n rounds. Each round is written to the shared
    folder, so a lost executor costs one round at most. Minima are combined
    before the shuffle, and the joins let Spark split ids with very many links.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")
    state = None
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    for step in range(1000):
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        seen = edges.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 24))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        # a > b in every row. Larger neighbours of an id go to the least id around it.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = (edges.join(least.withColumnRenamed("a", "b"), "b")
                 .select("a", F.col("least").alias("b")).distinct())
        # Then the smaller neighbours, and the id itself, go to the least of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        edges = (large.join(lowest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a != b")
                 .union(lowest)).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
