"""Column masks applied to a DataFrame in place.

Each operator replaces one column under its own name and position and leaves
every other column untouched. They compile to a single projection, so a chain
of masks costs one pass over the data with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from veil import MARKER
from veil.common import require_columns
from veil.functions import masks as m


def replace_column(df: DataFrame, column: str, expr) -> DataFrame:
    """Replace ``column`` with ``expr``, keeping its position."""
    require_columns(df, column)
    return df.withColumn(column, expr)


def suppress(df: DataFrame, column: str, marker: str = MARKER) -> DataFrame:
    """Every value of ``column``, null included, becomes ``marker``."""
    return replace_column(df, column, m.suppress(column, marker))


def suppress_if_different(df: DataFrame, column: str, other, marker: str = MARKER) -> DataFrame:
    """Release ``column`` only where it equals ``other`` (a column or expression)."""
    return replace_column(df, column, m.suppress_if_different(column, other, marker))


def blur(
    df: DataFrame, column: str, start: int = 2, end: int = 2, marker: str = MARKER, short: str = "keep"
) -> DataFrame:
    """Keep ``start`` leading and ``end`` trailing characters of ``column``; ``short`` values are kept or suppressed."""
    return replace_column(df, column, m.blur(column, start, end, marker, short))


def tokenize(df: DataFrame, column: str, salt: str | None = None) -> DataFrame:
    """Replace ``column`` with the SHA-256 hex token of its text."""
    return replace_column(df, column, m.tokenize(column, salt))


def scale(df: DataFrame, column: str, factor: float) -> DataFrame:
    """Replace numeric ``column`` with ``v + factor * v`` as a double."""
    return replace_column(df, column, m.scale(column, factor))


def bucket_width(df: DataFrame, column: str, width: int, rounding: str = "trunc") -> DataFrame:
    """Replace numeric ``column`` with its fixed-width bucket label."""
    return replace_column(df, column, m.bucket_width(column, width, rounding))


def bucket_bounds(df: DataFrame, column: str, bounds: Sequence[int]) -> DataFrame:
    """Replace numeric ``column`` with the label of its bucket between ``bounds``."""
    return replace_column(df, column, m.bucket_bounds(column, bounds))
