"""Repeatable random draws keyed by row content instead of row position.

``rand(seed)`` depends on how rows are split into partitions, so a re-run on
another cluster size, or a retried task after a lost executor, could draw
different numbers. Here each draw is a pure function of a secret seed, a tag
(usually the column name, so columns draw independently) and key columns of
the row: SHA-256 of ``seed:tag:key...``, its first 12 hex digits read as an
integer ``h``, and ``u = (h + 0.5) / 2^48``. The result does not depend on
partitioning, ordering or retries.
"""

from __future__ import annotations

import math
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2**48)


def fresh_seed() -> str:
    """A new secret seed; anyone holding the seed and the keys can replay draws."""
    return secrets.token_hex(16)


def _key_text(seed, tag: str, keys) -> Column:
    parts = [F.lit(str(seed)), F.lit(tag)]
    for k in keys:
        c = F.col(k) if isinstance(k, str) else k
        parts.append(F.coalesce(c.cast("string"), F.lit("\u0000")))
    return F.concat_ws(":", *parts)


def keyed_bits(seed, tag: str, *keys) -> Column:
    """A 48-bit non-negative integer per row, uniform over ``[0, 2^48)``."""
    digest = F.sha2(_key_text(seed, tag, keys), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint")


def keyed_uniform(seed, tag: str, *keys) -> Column:
    """A uniform draw in ``(0, 1)`` per row."""
    return (keyed_bits(seed, tag, *keys).cast("double") + F.lit(0.5)) / F.lit(_SCALE)


def keyed_normal(seed, tag: str, *keys) -> Column:
    """A standard normal draw per row (Box-Muller over two keyed uniforms)."""
    u1 = keyed_uniform(seed, f"{tag}#1", *keys)
    u2 = keyed_uniform(seed, f"{tag}#2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def keyed_laplace(seed, tag: str, scale: float, *keys) -> Column:
    """A draw per row from the Laplace distribution with mean 0 and the given scale."""
    centred = keyed_uniform(seed, tag, *keys) - F.lit(0.5)
    return F.lit(-float(scale)) * F.signum(centred) * F.log(F.lit(1.0) - F.lit(2.0) * F.abs(centred))
