"""Record versions: collapse re-deliveries and corrections to the latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.common import require_columns


def latest_versions(df: DataFrame, key: str = "id", version: str = "arrived_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Exact re-deliveries collapse into one. Uses ``max_by`` over a struct of
    the row, a partial aggregate, so a key delivered many times is reduced
    on the map side before the shuffle. Rows equal in key and version must be
    identical for the result to be determined.
    """
    require_columns(df, key, version)
    others = [c for c in df.columns if c not in (key, version)]
    # The version is kept beside the row, so it isn't shuffled twice where nobody asks for it.
    latest = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("__veil_row"), F.max(version).alias(version))
    return latest.select(key, version, *[F.col(f"__veil_row.{c}").alias(c) for c in others]).select(*df.columns)
