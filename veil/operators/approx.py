"""One-pass, bounded-memory statistics and seeded sampling for previews and planning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.common import require_columns
from veil.functions.keyed_random import keyed_uniform


def approx_distinct(df: DataFrame, columns: Sequence[str], rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct combinations of ``columns`` (null a value).

    HyperLogLog++ sketches merge across tasks; memory per task depends only
    on ``rsd`` (relative standard deviation), not on the data.
    """
    require_columns(df, *columns)
    combo = F.struct(*[F.col(c) for c in columns])
    return df.agg(F.approx_count_distinct(combo, rsd).cast("double").alias("distinct_combos"))


def approx_quantiles(
    df: DataFrame, column: str, probs: Sequence[float], accuracy: int = 10_000, out: str | None = None
) -> DataFrame:
    """Approximate quantiles of ``column``: one row ``(q, value)`` per probability.

    The rank error is at most about ``1 / accuracy`` of the non-null count;
    each returned value occurs in the data.
    """
    require_columns(df, column)
    qs = [float(p) for p in probs]
    est = df.agg(F.percentile_approx(column, qs, accuracy).alias("v"))
    rows = est.select(F.posexplode("v").alias("i", "value"))
    table = F.array(*[F.lit(q) for q in qs])
    return rows.select(F.get(table, F.col("i")).alias("q"), F.col("value").alias(out or column))


def heavy_hitters(df: DataFrame, column: str, share: float, out: str = "est_rows") -> DataFrame:
    """Values of ``column`` held by at least ``share`` of all rows, with their counts.

    Counting runs as a partial aggregate, so even a value holding a third of
    the rows is pre-counted in every task before one small shuffle; nulls are
    ignored; the threshold is compared with the total row count.
    """
    require_columns(df, column)
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(out))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.filter(F.col(out) >= total * F.lit(float(share)))


def sample_rows(df: DataFrame, fraction: float, seed: str, key: Sequence[str]) -> DataFrame:
    """Keep each row with probability ``fraction``, independently, by a keyed draw.

    ``key`` must identify a row (for copies of a row too, as all columns
    after ``copies.number_copies`` do); the sample is then the same for a seed on every partitioning
    and every retry. A map-side filter: no shuffle.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    draw = keyed_uniform(seed, "sample", *key)
    return df.filter(draw < F.lit(float(fraction)))
