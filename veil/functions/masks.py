"""Row-local masks as Spark column expressions.

Every function here returns a ``Column`` built only from built-in Spark
functions, so masks stay inside whole-stage code generation, compose freely
and work the same on batch and streaming DataFrames. Null in gives null out,
except ``suppress``, which hides nulls too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from veil import MARKER


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def suppress(c=None, marker: str = MARKER) -> Column:
    """Every value, null included, becomes the marker string."""
    return F.lit(marker).cast("string")


def suppress_if_different(a, b, marker: str = MARKER) -> Column:
    """``a`` as text where it equals ``b`` (two nulls being equal), else the marker."""
    a, b = _col(a), _col(b)
    return F.when(a.eqNullSafe(b), a.cast("string")).otherwise(F.lit(marker))


def blur(c, start: int = 2, end: int = 2, marker: str = MARKER, short: str = "keep") -> Column:
    """Keep ``start`` leading and ``end`` trailing characters around a fixed marker.

    Values shorter than ``start + end`` characters are released unchanged with
    ``short="keep"`` and become the marker with ``short="suppress"``.
    Characters are code points.
    """
    if short not in ("keep", "suppress"):
        raise ValueError("short must be 'keep' or 'suppress'")
    if start < 0 or end < 0:
        raise ValueError("blur needs start >= 0 and end >= 0")
    s = _col(c).cast("string")
    tail = F.substring(s, -end, end) if end > 0 else F.lit("")
    return F.when(F.char_length(s) < start + end, s if short == "keep" else F.lit(marker)).otherwise(
        F.concat(F.substring(s, 1, start), F.lit(marker), tail)
    )


def tokenize(c, salt: str | None = None) -> Column:
    """Lowercase hex SHA-256 of the value's UTF-8 text, optionally salted in front."""
    s = _col(c).cast("string")
    if salt:
        s = F.concat(F.lit(salt), s)
    return F.sha2(s, 256)


def scale(c, factor: float) -> Column:
    """``v + factor * v`` in double precision: a fixed, reversible scaling."""
    v = _col(c).cast("double")
    return v + F.lit(float(factor)) * v


def bucket_width(c, width: int, rounding: str = "trunc") -> Column:
    """Fixed-width bucket label ``lo-hi`` with ``hi = lo + width``.

    ``rounding="trunc"`` truncates the value toward zero and takes the
    remainder with the value's sign, so -1 lands in ``0-5`` at width 5.
    ``rounding="floor"`` picks the bucket that contains the value: ``-5-0``.
    """
    if int(width) != width or width <= 0:
        raise ValueError("bucket width must be a positive integer")
    w = F.lit(int(width)).cast("bigint")
    v = _col(c)
    if rounding == "trunc":
        n = v.cast("bigint")
        lo = n - (n % w)
    elif rounding == "floor":
        n = F.floor(v).cast("bigint")
        lo = n - F.pmod(n, w)
    else:
        raise ValueError("rounding must be 'trunc' or 'floor'")
    return F.concat(lo.cast("string"), F.lit("-"), (lo + w).cast("string"))


def bucket_bounds(c, bounds: Sequence[int]) -> Column:
    """Labels from strictly increasing integer bounds ``b0 < b1 < ...``.

    With ``n`` the value truncated toward zero: ``<b0`` if ``n <= b0``,
    ``{prev+1}-{b}`` for the first bound ``b >= n``, else ``>{last}``.
    Null stays null.
    """
    bounds = [int(b) for b in bounds]
    if len(bounds) < 1 or any(b2 <= b1 for b1, b2 in zip(bounds, bounds[1:])):
        raise ValueError("bucket bounds must be present and strictly increasing")
    n = _col(c).cast("bigint")
    expr = F.when(n <= bounds[0], F.lit(f"<{bounds[0]}"))
    for prev, b in zip(bounds, bounds[1:]):
        expr = expr.when(n <= b, F.lit(f"{prev + 1}-{b}"))
    return expr.when(n > bounds[-1], F.lit(f">{bounds[-1]}"))
