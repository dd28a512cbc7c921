"""Masks that replace values with aggregates of many rows.

All of them aggregate with Spark's partial (map-side) then final aggregation,
so a group that holds a large share of the rows is pre-combined before any
shuffle. Aggregates are attached back to the rows through a scalar subquery
or a join whose small side is broadcast only after its size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veil.common import require_columns, staged
from veil.functions.keyed_random import keyed_normal
from veil.operators.joins import join_small
from veil.operators.ranking import with_rank

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def replace_with_mean(
    df: DataFrame,
    column: str,
    deviation: float = 0.0,
    seed: str | None = None,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Replace every value of ``column`` with the global mean plus seeded noise.

    The mean ``M`` is taken over the non-null values of all rows. Each row gets
    ``M + deviation * z`` with ``z`` a standard normal draw keyed by ``seed``
    and the ``key`` columns (all columns when not given), so the output is the
    same on every run and every partitioning. Integer columns truncate twice
    toward zero, once for the mean and once for the noisy value, and keep
    their type; rows with a null value are overwritten too.
    """
    require_columns(df, column, *(key or []))
    if deviation < 0:
        raise ValueError("deviation must be >= 0")
    dtype = df.schema[column].dataType
    mean = df.select(F.avg(F.col(column))).scalar()
    if isinstance(dtype, _INTEGRAL):
        base = mean.cast("bigint").cast("double")
    else:
        base = mean
    if deviation:
        if seed is None:
            raise ValueError("a seed is required for noisy means")
        value = base + F.lit(float(deviation)) * keyed_normal(seed, f"mean:{column}", *(key or df.columns))
    else:
        value = base
    return df.withColumn(column, value.cast(dtype))


def replace_with_group_sum(df: DataFrame, column: str, by: str | Sequence[str]) -> DataFrame:
    """Replace every value of ``column`` with the sum over its group of ``by``.

    Groups compare exactly and a null key is a group of its own. Rows are not
    collapsed. Integer sums widen to bigint.
    """
    by = [by] if isinstance(by, str) else list(by)
    require_columns(df, column, *by)
    # Written once: the join reads them twice, and what follows may read the joined rows several times.
    sums = staged(df.groupBy(*by).agg(F.sum(column).alias("__veil_sum")), "group-sums")
    joined = join_small(df, sums, by, null_safe=True, how="left")
    return joined.select(*[F.col("__veil_sum").alias(c) if c == column else F.col(c) for c in df.columns])


def microaggregate(
    df: DataFrame,
    column: str,
    n: int,
    order_by: Sequence[str] = (),
    remainder: str = "drop",
    unique: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Univariate microaggregation of ``column`` in runs of ``n`` rows.

    Rows with a value are ordered by ``column`` then ``order_by`` and cut into
    consecutive runs of ``n`` from the lowest; each value becomes its run's mean
    as a double. A final short run is dropped (``remainder="drop"``) or folded
    into the run before it (``"merge"``, which needs at least ``n`` values).
    Rows with a null value pass through unchanged. Runs have at most
    ``2n - 1`` rows, so the per-run window stays small. ``unique``, if no two rows
    are equal in ``order_by``, and ``stored`` save a shuffle as in ``with_rank``.
    """
    if int(n) != n or n < 1:
        raise ValueError("microaggregation needs n >= 1")
    if remainder not in ("drop", "merge"):
        raise ValueError("remainder must be 'drop' or 'merge'")
    require_columns(df, column, *order_by)
    valued = df.filter(F.col(column).isNotNull())
    ranked = with_rank(valued, [column, *order_by], "__veil_rank", unique=unique, stored=stored)
    total = valued.select(F.count(F.lit(1))).scalar()
    full = F.floor(total / F.lit(int(n)))
    run = F.floor((F.col("__veil_rank") - 1) / F.lit(int(n)))
    if remainder == "drop":
        ranked = ranked.filter(run < full).withColumn("__veil_run", run)
    else:
        check = F.when(total < F.lit(int(n)), F.raise_error(F.lit(f"microaggregation needs at least {n} values")))
        ranked = ranked.withColumn("__veil_run", F.least(run, full - 1) + F.coalesce(check.cast("bigint"), F.lit(0)))
    means = ranked.withColumn(
        column, F.avg(F.col(column).cast("double")).over(Window.partitionBy("__veil_run"))
    )
    kept = means.select(*df.columns)
    nulls = df.filter(F.col(column).isNull()).withColumn(column, F.col(column).cast("double"))
    if remainder == "merge":
        # Without any value there is no run to raise the error.
        nulls = nulls.withColumn(column, F.coalesce(check.cast("double"), column))
    return kept.unionByName(nulls)


def group_sizes(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Rows per distinct combination of ``columns`` and whether it is below ``k``."""
    require_columns(df, *columns)
    counts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("below_k", F.col("rows") < F.lit(int(k)))
