"""Counts that do not reveal whether a single person is in the data (differential privacy)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.common import require_columns
from veil.functions.keyed_random import fresh_seed, keyed_laplace
from veil.operators.joins import join_small


def noisy_counts(df: DataFrame, cells: DataFrame, person: str, out: str = "noisy_records", scale: float = 1.0) -> DataFrame:
    """Rows of ``df`` in each of ``cells``, each count with its own Laplace noise.

    ``cells`` lists every cell to publish, also those without rows, since a
    missing cell would tell that nobody is there; rows outside them count
    nowhere, and so do rows with a null in a cell column. A ``person`` must count
    at most once: the job fails if one has several rows in the cells. The privacy
    loss is then ``1 / scale``. Noise comes from a secret seed that is not kept.
    Write the result once and publish only that: a second run draws new noise,
    and averages of several runs come close to the truth.
    """
    keys: Sequence[str] = cells.columns
    require_columns(df, person, *keys)
    inside = join_small(df.select(person, *keys), cells.distinct(), keys, how="left_semi")
    # One pass over the rows gives the counts and tells whether a person was counted twice. The true counts,
    # one row per cell, are kept by this session only and never written to a table.
    persons = inside.groupBy(person).agg(F.count(F.lit(1)).alias("__veil_rows"), F.min(F.struct(*keys)).alias("__veil_cell"))
    counts = persons.groupBy("__veil_cell").agg(
        F.count(F.lit(1)).alias("__veil_n"), F.max("__veil_rows").alias("__veil_most")).persist()
    if (counts.agg(F.max("__veil_most")).first()[0] or 0) > 1:
        raise ValueError(f"some values of {person} have several rows; keep one row for each before counting")
    counts = counts.select("__veil_cell.*", "__veil_n")
    noise = keyed_laplace(fresh_seed(), "count", scale, *keys)
    joined = join_small(cells.distinct(), counts, keys)
    return joined.select(*keys, (F.coalesce("__veil_n", F.lit(0)) + noise).alias(out))
