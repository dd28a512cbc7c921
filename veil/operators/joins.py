"""Joins: the inner equi-join operator and lookups against small side tables.

A lookup side (outline, mapping, per-group aggregate) is broadcast only after
counting it against a row bound; above the bound the join is left to a
shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.common import require_columns

# Largest lookup side, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def bounded(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` marked for broadcast if it holds at most ``max_rows`` rows.

    Counting a side table is one cheap job; it proves the bound instead of
    trusting an estimate.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def join_small(
    df: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``df`` to a lookup side on equal ``keys``; keys are taken from ``df``."""
    side = bounded(small, max_rows)
    renamed = side.select(*[F.col(c).alias(f"__veil_r_{c}") if c in keys else F.col(c) for c in small.columns])
    cond = None
    for k in keys:
        left, right = df[k], renamed[f"__veil_r_{k}"]
        term = left.eqNullSafe(right) if null_safe else left == right
        cond = term if cond is None else cond & term
    joined = df.join(renamed, cond, how)
    return joined.drop(*[f"__veil_r_{k}" for k in keys])


def join_on(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, prefix: str = ""
) -> DataFrame:
    """Inner equi-join that keeps the left table's columns and drops the right key.

    The right table's other columns are renamed with ``prefix`` so names never
    clash. Repeated left keys each match.
    """
    require_columns(left, left_key)
    require_columns(right, right_key)
    other = [c for c in right.columns if c != right_key]
    r = right.select(F.col(right_key).alias("__veil_jk"), *[F.col(c).alias(prefix + c) for c in other])
    clash = set(left.columns) & {prefix + c for c in other}
    if clash:
        raise ValueError(f"joined columns would clash: {sorted(clash)}; pass a prefix")
    joined = left.join(r, left[left_key] == r["__veil_jk"], "inner")
    return joined.select(*left.columns, *[prefix + c for c in other])
