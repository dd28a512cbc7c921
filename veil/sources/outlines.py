"""Hierarchy outlines: indented text files turned into edge and ancestor tables.

An outline lists one label per line. The first line is the root; a line's
parent is the nearest earlier line with a smaller indent (leading blanks).
Outlines are side inputs of bounded size (a taxonomy, not a data table).

Input shape everywhere: ``(outline string, line_no int, line string)``, which
``outline_lines_from_text`` builds from a folder of plain outline files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def outline_lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Read outline files into ``(outline, line_no, line)``; the outline is the file name."""
    raw = spark.read.text(path, wholetext=True).withColumn("__file", F.input_file_name())
    lines = raw.select(
        F.regexp_extract("__file", r"([^/]+)$", 1).alias("outline"),
        F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n")).alias("pos", "line"),
    )
    return lines.select("outline", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def _chains(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid outline lines with their ancestor chains, and the rejected outlines.

    The parent of a line is the latest earlier line with a smaller indent.
    Every line between that parent and the line is indented at least as deep
    as the line, so the parent's own parent is again the latest line, before
    the current one, with an indent below the parent's. All ancestors can
    therefore be read at the line's own position from running "latest label
    below indent i" values, one per distinct indent: a single ordered pass
    per outline, no joins and no recursion.
    """
    parsed = lines.select(
        "outline",
        F.col("line_no").cast("int").alias("line_no"),
        F.char_length(F.regexp_extract("line", r"^( *)", 1)).alias("indent"),
        F.regexp_replace("line", r"^ +", "").alias("node"),
    )
    by_outline = Window.partitionBy("outline")
    ordered = Window.partitionBy("outline").orderBy("line_no")
    marked = (
        parsed.withColumn("__first", F.min("line_no").over(by_outline))
        .withColumn("__root_indent", F.first("indent").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("__label_count", F.count(F.lit(1)).over(Window.partitionBy("outline", "node")))
    )
    problems = marked.select(
        "outline",
        F.when((F.col("line_no") > F.col("__first")) & (F.col("indent") <= F.col("__root_indent")),
               F.lit("two roots"))
        .when(F.col("__label_count") > 1, F.concat(F.lit("repeated label: "), F.col("node")))
        .alias("reason"),
    ).filter(F.col("reason").isNotNull())
    rejected = problems.groupBy("outline").agg(F.min("reason").alias("reason"))
    valid = marked.join(rejected.select("outline"), "outline", "left_anti")

    # Distinct indents are few (bounded by line length): one running value each.
    indents = sorted(r[0] for r in valid.select("indent").distinct().collect())
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    below = {
        i: F.last(F.when(F.col("indent") < i, F.struct("node", "indent")), ignorenulls=True).over(earlier)
        for i in indents
    }
    if not indents:
        withchain = valid.select("outline", "line_no", "node", F.array(F.col("node")).alias("chain"))
        return withchain, rejected
    staged = valid.select(
        "outline", "line_no", "node", "indent",
        F.create_map(*[x for i in indents for x in (F.lit(i), below[i])]).alias("__below"),
    )
    # One column per ancestor level, each looked up from the previous one, so
    # the plan grows linearly with the depth.
    staged = staged.withColumn("__a1", F.element_at("__below", F.col("indent")))
    for j in range(2, len(indents) + 1):
        staged = staged.withColumn(f"__a{j}", F.element_at("__below", F.col(f"__a{j - 1}").getField("indent")))
    chain = F.array(F.col("node"), *[F.col(f"__a{j}").getField("node") for j in range(1, len(indents) + 1)])
    withchain = staged.select("outline", "line_no", "node", F.filter(chain, lambda x: x.isNotNull()).alias("chain"))
    return withchain, rejected


def load_outlines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse outline lines into edges and a report of rejected outlines.

    Returns ``(edges, rejected)``: edges are ``(outline, node, parent, depth)``
    with a null parent for the root; rejected is ``(outline, reason)`` for an
    outline with two roots or a label that occurs twice. Labels keep trailing
    blanks and are case-sensitive.
    """
    chains, rejected = _chains(lines)
    edges = chains.select(
        "outline", "node", F.try_element_at("chain", F.lit(2)).alias("parent"),
        (F.size("chain") - 1).cast("int").alias("depth"),
    )
    return edges, rejected


def ancestor_levels(lines: DataFrame) -> DataFrame:
    """``(outline, node, level, ancestor)`` straight from outline lines, level 0 the node."""
    chains, _ = _chains(lines)
    return chains.select("outline", "node", F.posexplode("chain").alias("level", "ancestor")).select(
        "outline", "node", F.col("level").cast("int").alias("level"), "ancestor"
    )


def ancestors(edges: DataFrame) -> DataFrame:
    """Every node's ancestor at each level from any ``(outline, node, parent)`` edge table.

    A recursive query that climbs one parent link per iteration, for edge
    tables that do not come from outline files; outline files use the
    single-pass ``ancestor_levels``.
    """
    spark = edges.sparkSession
    return spark.sql(
        """
        WITH RECURSIVE up(outline, node, level, ancestor) AS (
            SELECT outline, node, 0, node FROM {edges}
            UNION ALL
            SELECT u.outline, u.node, u.level + 1, e.parent
            FROM up u JOIN {edges} e ON u.outline = e.outline AND u.ancestor = e.node
            WHERE e.parent IS NOT NULL
        )
        SELECT outline, node, CAST(level AS INT) AS level, ancestor FROM up
        """,
        edges=edges.select("outline", "node", "parent"),
    )
