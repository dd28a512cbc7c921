"""Clean a corpus for training: each stage works on all that the one before it kept.

Toxic documents go, then all but one of each group of near copies, then
documents that hold test items. Secrets are masked in the texts that are left,
which are then encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veil.common import read_table, work_dir
from veil.llm.byte_pairs import encode_texts, read_definition
from veil.llm.jaccard_join import one_of_each
from veil.llm.leaked_items import drop_test_leaks
from veil.llm.secret_scan import redact_secrets
from veil.llm.toxicity import drop_toxic


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 percent of their five-word n-grams."""
    return one_of_each(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the table ``benchmark``."""
    return drop_test_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every credential; ``n_chars`` follows the text."""
    return redact_secrets(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; the other columns stay."""
    return encode_texts(docs, read_definition())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", one_of_each_group),
    ("test items", without_test_items),
    ("secrets", without_secrets),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
