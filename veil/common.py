"""Helpers shared by every module: column checks, table reads and work folders."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from veil import MARKER

__all__ = ["MARKER", "require_columns", "read_table", "work_dir", "staged"]


def require_columns(df: DataFrame, *columns: str) -> None:
    """Fail before any job runs if a named column is missing.

    ``withColumn`` with a misspelled name would silently add a column and leave
    the real one unmasked, so every operator checks its targets first.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s) {missing}; table has {df.columns}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one parquet table ``name`` stored under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    The cluster's ``spark.checkpoint.dir`` when set. A session on one machine
    may leave it unset and then uses its warehouse directory; on a cluster that
    may be a folder of one machine, so the setting is required.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/veil-work/{job}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    For results that several later steps read: they are computed once, and a lost
    executor costs no more than its own tasks.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
