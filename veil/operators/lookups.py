"""Masks that look values up in side tables: generalize, substitute, substitute_by.

A lookup never changes the row count: keys are made unique first and the
join is a left join, broadcast when the side table is proven small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil import MARKER
from veil.common import require_columns
from veil.operators.joins import join_small

_ON_MISSING = ("keep", "null", "suppress", "error")


def _missing(value, original, on_missing: str, marker: str, what: str):
    if on_missing == "keep":
        return F.coalesce(value, original)
    if on_missing == "null":
        return value
    if on_missing == "suppress":
        return F.when(original.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(value, F.lit(marker)))
    if on_missing == "error":
        return F.when(original.isNull() | value.isNotNull(), value).otherwise(
            F.raise_error(F.concat(F.lit(f"no {what} for value "), original))
        )
    raise ValueError(f"on_missing must be one of {_ON_MISSING}")


def generalize(
    df: DataFrame,
    column: str,
    ancestors: DataFrame,
    level: int,
    on_missing: str = "error",
    marker: str = MARKER,
) -> DataFrame:
    """Replace each value with its ancestor ``level`` parent links up an outline.

    ``ancestors`` is one outline's ``(node, level, ancestor)`` table, as made by
    ``veil.sources.outlines.ancestors``. Values are matched as text, exactly.
    A value that is not a label, or that has fewer than ``level`` ancestors, is
    handled by ``on_missing``: ``"error"`` fails the job, ``"suppress"`` gives
    the marker, ``"null"`` gives null and ``"keep"`` leaves it. Level 0 maps a
    label to itself. Null stays null.
    """
    if int(level) != level or level < 0:
        raise ValueError("generalization level must be >= 0")
    require_columns(df, column)
    side = ancestors.filter(F.col("level") == int(level)).select(
        F.col("node").alias("__veil_node"), F.col("ancestor").alias("__veil_anc")
    )
    keyed = df.withColumn("__veil_node", F.col(column).cast("string"))
    joined = join_small(keyed, side, ["__veil_node"], how="left")
    value = _missing(F.col("__veil_anc"), F.col(column).cast("string"), on_missing, marker, "outline label")
    return joined.select(*[value.alias(c) if c == column else F.col(c) for c in df.columns])


def substitute(
    df: DataFrame,
    column: str,
    lookup: DataFrame,
    on_missing: str = "keep",
    marker: str = MARKER,
) -> DataFrame:
    """Replace each value of ``column`` by its replacement in ``lookup``.

    ``lookup`` has columns ``(key, replacement)`` with unique keys. Each value
    is looked up once, so swaps work. Keys are compared with the column's
    value as text, exactly; the result is text. Unmapped values follow
    ``on_missing`` (``"keep"`` by default). Null stays null.
    """
    require_columns(df, column)
    side = lookup.select(F.col("key").cast("string").alias("__veil_key"), F.col("replacement").alias("__veil_rep"))
    keyed = df.withColumn("__veil_key", F.col(column).cast("string"))
    joined = join_small(keyed, side, ["__veil_key"], how="left")
    original = F.col(column).cast("string")
    value = F.when(original.isNull(), F.lit(None).cast("string")).otherwise(
        _missing(F.col("__veil_rep"), original, on_missing, marker, "mapping")
    )
    return joined.select(*[value.alias(c) if c == column else F.col(c) for c in df.columns])


def substitute_by(
    df: DataFrame,
    column: str,
    condition_column: str,
    rules: DataFrame,
    on_missing: str = "keep",
    marker: str = MARKER,
) -> DataFrame:
    """Replace ``column`` by the rule chosen by the row's ``condition_column``.

    ``rules`` has ``(condition, key, replacement)`` with unique
    ``(condition, key)``. A row whose condition and value both match a rule
    takes its replacement; a miss at either level follows ``on_missing``
    (``"keep"`` passes the value through as text). Null value stays null; a
    null condition finds no rule.
    """
    require_columns(df, column, condition_column)
    side = rules.select(
        F.col("condition").cast("string").alias("__veil_cond"),
        F.col("key").cast("string").alias("__veil_key"),
        F.col("replacement").alias("__veil_rep"),
    )
    keyed = df.withColumn("__veil_cond", F.col(condition_column).cast("string")).withColumn(
        "__veil_key", F.col(column).cast("string")
    )
    joined = join_small(keyed, side, ["__veil_cond", "__veil_key"], how="left")
    original = F.col(column).cast("string")
    value = F.when(original.isNull(), F.lit(None).cast("string")).otherwise(
        _missing(F.col("__veil_rep"), original, on_missing, marker, "rule")
    )
    return joined.select(*[value.alias(c) if c == column else F.col(c) for c in df.columns])
