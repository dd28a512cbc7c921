"""k-anonymity by generalization: the lowest outline levels at which few rows stay rare.

Raising a column's level merges classes, so rows in small classes never become
more. The lattice of level combinations is therefore searched by height, with a
binary search, and everything below a combination that failed is left out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil import MARKER
from veil.common import require_columns, staged
from veil.operators.joins import join_small
from veil.operators.risk import class_sizes


@dataclass(frozen=True)
class LevelChoice:
    """The level chosen for each generalized column, the rows there are and those withheld."""

    levels: dict[str, int]
    rows: int
    withheld: int


def _ladder(column: str) -> str:
    return f"__veil_ladder_{column}"


def with_ladders(df: DataFrame, hierarchies: Mapping[str, DataFrame], max_level: int, marker: str = MARKER) -> DataFrame:
    """``df`` with, per generalized column, an array of its value at levels 0 to ``max_level``.

    Level 0 is the value as text. A value that is no label, or has too few
    ancestors, is the marker above that. Null stays null.
    """
    for column, ancestors in hierarchies.items():
        above = F.array(*[F.max(F.when(F.col("level") == lv, F.col("ancestor"))) for lv in range(1, max_level + 1)])
        side = ancestors.groupBy(F.col("node").alias("__veil_node")).agg(above.alias("__veil_above"))
        text = F.col(column).cast("string")
        joined = join_small(df.withColumn("__veil_node", text), side, ["__veil_node"])
        steps = [F.when(text.isNotNull(), F.coalesce(F.col("__veil_above")[lv], F.lit(marker))) for lv in range(max_level)]
        df = joined.select(*df.columns, F.array(text, *steps).alias(_ladder(column)))
    return df


def rare_rows(classes: DataFrame, kept: Sequence[str], columns: Sequence[str], candidates: Sequence[tuple[int, ...]],
              k: int) -> list[int]:
    """For each candidate's levels, the rows in classes smaller than ``k``; one job for all of them."""
    options = F.array(*[
        F.struct(F.lit(n).alias("option"), *[F.col(_ladder(c))[lv].alias(c) for c, lv in zip(columns, levels, strict=True)])
        for n, levels in enumerate(candidates)])
    merged = (classes.select(*kept, "rows", F.explode(options).alias("__veil_o")).select(*kept, "rows", "__veil_o.*")
              .groupBy("option", *kept, *columns).agg(F.sum("rows").alias("rows")))
    found = merged.groupBy("option").agg(F.sum(F.when(F.col("rows") < k, F.col("rows")).otherwise(0)).alias("rare"))
    rare = {r.option: r.rare for r in found.collect()}
    return [rare[n] for n in range(len(candidates))]


def choose_levels(classes: DataFrame, quasi: Sequence[str], columns: Sequence[str], max_level: int, k: int,
                  percent_withheld: int) -> LevelChoice:
    """The allowed level combination of least height, then fewest rare rows, then lowest first levels.

    ``classes`` has one row per class with ``rows`` and the ladders of
    ``columns``. A combination is allowed if at most ``percent_withheld`` percent
    of all rows are in classes smaller than ``k``. Fails if none is.
    """
    kept = [c for c in quasi if c not in columns]
    total = classes.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    every = list(product(range(max_level + 1), repeat=len(columns)))
    rare: dict[tuple[int, ...], int] = {}

    def allowed(levels: tuple[int, ...]) -> bool:
        return rare[levels] * 100 <= percent_withheld * total

    def some_allowed(height: int) -> bool:
        failed = [levels for levels in rare if not allowed(levels)]
        open_ones = [levels for levels in every if sum(levels) == height and levels not in rare
                     and not any(all(a <= b for a, b in zip(levels, f, strict=True)) for f in failed)]
        if open_ones:
            rare.update(zip(open_ones, rare_rows(classes, kept, columns, open_ones, k), strict=True))
        return any(sum(levels) == height and allowed(levels) for levels in rare)

    low, high = 0, max_level * len(columns)
    if not total or not some_allowed(high):
        raise ValueError(f"no generalization makes the table {k}-anonymous with {percent_withheld}% withheld")
    while low < high:
        middle = (low + high) // 2
        if some_allowed(middle):
            high = middle
        else:
            low = middle + 1
    withheld, levels = min((n, levels) for levels, n in rare.items() if sum(levels) == high and allowed(levels))
    return LevelChoice(dict(zip(columns, levels, strict=True)), total, withheld)


def generalize_to_k(df: DataFrame, quasi: Sequence[str], hierarchies: Mapping[str, DataFrame], k: int = 5,
                    max_level: int = 3, percent_withheld: int = 5, marker: str = MARKER) -> tuple[DataFrame, LevelChoice]:
    """Generalize to the lowest levels that make ``df`` ``k``-anonymous, and withhold the rows that stay rare.

    ``hierarchies`` maps the columns to generalize to their ``(node, level,
    ancestor)`` tables; the other ``quasi`` columns stay as they are. Null is a
    value of its own. Returns the released rows, with all columns of ``df``, and
    the choice. Fails before anything is released if no levels are allowed.
    """
    require_columns(df, *quasi, *hierarchies)
    columns = list(hierarchies)
    kept = [c for c in quasi if c not in columns]
    as_text = df.withColumns({c: F.col(c).cast("string") for c in columns})
    classes = staged(with_ladders(class_sizes(as_text, quasi), hierarchies, max_level, marker), "classes")
    choice = choose_levels(classes, quasi, columns, max_level, k, percent_withheld)

    # The classes of the chosen levels, by their values before generalization: rows need one join only.
    at = {c: F.col(_ladder(c))[level] for c, level in choice.levels.items()}
    chosen = classes.select(*quasi, "rows", *[value.alias(f"__veil_to_{c}") for c, value in at.items()])
    target = [*kept, *[f"__veil_to_{c}" for c in columns]]
    large = chosen.groupBy(*target).agg(F.sum("rows").alias("size")).filter(F.col("size") >= k)
    open_classes = join_small(chosen.drop("rows"), large, target, null_safe=True, how="inner").drop("size")
    rows = join_small(as_text, open_classes, quasi, null_safe=True, how="inner")
    return rows.select(*[F.col(f"__veil_to_{c}").alias(c) if c in at else F.col(c) for c in df.columns]), choice
