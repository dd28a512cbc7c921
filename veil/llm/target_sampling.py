"""Draw the texts of a corpus that resemble a target collection.

Words and word n-grams are counted in a fixed number of buckets, in the corpus
and in the target. A text's weight is the sum of the log ratios of its buckets;
Gumbel noise from a seed and the id turns the highest scores into a random
sample without replacement that follows the target's distribution.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from veil.common import read_table, work_dir
from veil.llm.texts import annotate
from veil.operators.ranking import with_rank

# Lower-cases A-Z and blanks every other ASCII byte that is no letter or digit.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def feature_buckets(text: str, buckets: int, longest: int = 1) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to ``longest`` words, repeats included."""
    words = text.encode().translate(_WORD_BYTES).split()
    hashes = list(map(crc32, words))
    for width in range(2, longest + 1):
        hashes.extend(map(crc32, map(b" ".join, zip(*(words[k:] for k in range(width)), strict=False))))
    return len(words), np.array(hashes, np.int64) % buckets


def bucket_counts(texts: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; partitions are summed before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py() or "", buckets, longest)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    parts = texts.select(text_col).mapInArrow(count, "bucket bigint, n bigint")
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its smoothed share in the target over that in the corpus, rounded down."""
    buckets = len(corpus)
    all_corpus, all_target = float(corpus.sum() + buckets), float(target.sum() + buckets)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def gumbel_noise(seed: int, id_col: str) -> Column:
    """1000 times a standard Gumbel draw, rounded down, from the SHA-256 of seed and id (null: no digits)."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def cutoff(rows: DataFrame, id_col: str, wanted: int, total: int, margin: float = 0.002) -> tuple[int, object]:
    """Score and id of the row that is ``wanted``-th by falling score, then rising id (null first).

    A quantile sketch gives a bracket around the cutoff. Exact counts of the rows
    above and inside it tell whether the cutoff lies there; if not, the bracket is
    widened. Only its rows are sorted.
    """
    at = 1 - wanted / total
    while True:
        shares = [max(at - margin, 0.0), min(at + margin, 1.0)]
        ends = rows.agg(F.percentile_approx("score", shares, 10_000).alias("p"),
                        F.min("score").alias("least"), F.max("score").alias("most")).first()
        low = ends.p[0] if shares[0] > 0 else ends.least
        high = ends.p[1] if shares[1] < 1 else ends.most
        inside = F.col("score").between(low, high)
        above, within = rows.agg(F.count_if(F.col("score") > high), F.count_if(inside)).first()
        if above < wanted <= above + within:
            break
        margin *= 4
    ranked = with_rank(rows.filter(inside).select("score", id_col), ["score", id_col], "place", descending=["score"])
    return tuple(ranked.filter(F.col("place") == wanted - above).select("score", id_col).first())


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, text_col: str = "text",
                     id_col: str = "doc_id", buckets: int = 10_000, longest: int = 1, min_words: int = 20,
                     seed: int = 2024) -> DataFrame:
    """Draw ``percent`` percent of the texts with ``min_words`` words or more, by likeness to ``target``.

    One row per row of ``docs``: its id, ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank``, which is 1, 2, ... by falling score for the texts drawn
    and null for others. Equal scores go by the smaller id, a null id first; rows
    with an equal id and score take consecutive ranks. Null and empty texts have
    no words. With an empty corpus there are no rows; an empty target leaves the
    smoothed weights. Other columns, whatever their names, are left out: join the
    result to the texts by id.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets, longest),
                         bucket_counts(target, text_col, buckets, longest))

    def kernel():
        def run(texts: list[str]) -> list[pa.Array]:
            found = [feature_buckets(t, buckets, longest) for t in texts]
            return [pa.array([n for n, _ in found], pa.int64()), pa.array([len(b) for _, b in found], pa.int64()),
                    pa.array([int(gains[b].sum()) for _, b in found], pa.int64())]
        return run

    spark = docs.sparkSession
    fields = [StructField(name, LongType()) for name in ("n_words", "n_features", "weight")]
    weighed = annotate(docs.select(id_col, text_col), text_col, fields, kernel).drop(text_col)
    path = work_dir(spark, "target-scores")
    weighed.withColumn("score", F.col("weight") + gumbel_noise(seed, id_col)).write.parquet(path)
    scored = spark.read.parquet(path)

    enough = F.col("n_words") >= min_words
    total = scored.filter(enough).count()
    wanted = percent * total // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("bigint"))
    score, last_id = cutoff(scored.filter(enough), id_col, wanted, total)
    tied = F.col(id_col).isNull() if last_id is None else F.coalesce(F.col(id_col) <= F.lit(last_id), F.lit(True))
    chosen = enough & ((F.col("score") > score) | ((F.col("score") == score) & tied))
    ranked = with_rank(scored.filter(chosen), ["score", id_col], descending=["score"])
    # Rows equal to the last one drawn may be more than are wanted.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(scored.filter(~chosen), allowMissingColumns=True)


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's likeness to the texts of ``benchmark``, and the tenth that is drawn by it."""
    drawn = draw_like_target(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
