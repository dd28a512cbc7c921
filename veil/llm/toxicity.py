"""Toxicity scores from a linear classifier over character n-grams.

An n-gram counts by how densely a text is strewn with it, since a long clean text
holds most n-grams once. It is scaled by its naive Bayes log-count ratio: how much
more of it toxic texts hold than others. A logistic regression over the scaled
n-grams then weighs them against each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from veil.common import read_table, work_dir
from veil.llm.texts import annotate

BITS = 20
_SIZES = (3, 4, 5)
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                               0xA0761D6478BD642F)]


def ngram_slots(text: str) -> np.ndarray:
    """The slot, of 2^BITS, of every n-gram of 3 to 5 characters; letter case is ignored."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    parts = []
    sums = np.zeros(len(chars), np.uint64)
    for k, odd in enumerate(_ODD):
        n = len(chars) - k
        if n <= 0:
            break
        sums = sums[:n] + chars[k:] * odd
        if k + 1 in _SIZES:
            parts.append(((sums ^ (sums >> np.uint64(29))) * _ODD[1]) >> np.uint64(64 - BITS))
    return np.concatenate(parts).astype(np.int64) if parts else np.empty(0, np.int64)


def densities(counts: np.ndarray, length: int) -> np.ndarray:
    """0 to 1 for how densely n-grams stand in a text: one in a thousand characters gives a half.

    The 200 characters added keep one n-gram in a short text from saying much.
    """
    return counts / (counts + (length + 200) / 1000)


@dataclass
class ToxicityModel:
    """One weight per slot, most of them zero, and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        slots = ngram_slots(text)
        weighed, counts = np.unique(slots[self.weights[slots] != 0], return_counts=True)
        total = self.bias + self.weights[weighed] @ densities(counts, len(text))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _slot_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slot, the summed densities in toxic and in other texts, all squares, and the texts; slot -1 counts texts."""
    sums = np.zeros((2, 1 << BITS))
    squares, texts, found = np.zeros(1 << BITS), np.zeros(1 << BITS, np.int64), [0, 0]
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            slots, counts = np.unique(ngram_slots(text or ""), return_counts=True)
            share = densities(counts, len(text or ""))
            sums[toxic][slots] += share
            squares[slots] += share**2
            texts[slots] += 1
            found[toxic] += 1
    slots = np.flatnonzero(texts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(slots, -1)), pa.array(np.append(sums[1, slots], found[1])),
         pa.array(np.append(sums[0, slots], found[0])), pa.array(np.append(squares[slots], 0.0)),
         pa.array(np.append(texts[slots], sum(found)))], names=["slot", "toxic", "other", "squares", "texts"])


def _fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, y: np.ndarray, width: int,
                  penalty: float, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge logistic regression over sparse rows, by accelerated gradient steps."""
    n = max(len(y), 1)
    norm = np.bincount(rows, values**2, n).max(initial=0) + 1
    rate = 1 / (norm / 4 + penalty)
    w = ahead = np.zeros(width + 1)
    for step in range(steps):
        z = np.bincount(rows, values * ahead[columns], n)[:len(y)] + ahead[-1]
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / n
        slope = np.append(np.bincount(columns, values * error[rows], width), error.sum())
        slope[:-1] += penalty / n * ahead[:-1]
        new = ahead - rate * slope
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w[:-1], float(w[-1])


def train_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", id_col: str = "doc_id",
                   max_rows: int = 20_000, max_features: int = 4096, penalty: float = 1.0) -> ToxicityModel:
    """Fit the classifier on at most ``max_rows`` labelled texts, chosen by the hash of their id.

    Rows without a label are left out. With one class only, or no rows, every
    text scores that class's share. ``max_features`` slots that tell the classes
    apart best take part in the regression.
    """
    spark = labelled.sparkSession
    rows = labelled.filter(F.col(label_col).isin(0, 1))
    share = F.xxhash64(F.col(id_col).cast("string")) / F.lit(2.0**64) + 0.5
    found = rows.count()
    if found > max_rows:
        rows = rows.filter(share < max_rows / found)
    path = work_dir(spark, "toxicity-sample")
    rows.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).write.parquet(path)
    sample = spark.read.parquet(path)

    sums = (sample.mapInArrow(_slot_sums, "slot bigint, toxic double, other double, squares double, texts bigint")
            .groupBy("slot").agg(*[F.sum(c).alias(c) for c in ("toxic", "other", "squares", "texts")]))
    all_texts = sums.filter("slot = -1").first()
    toxic, other = (all_texts.toxic, all_texts.other) if all_texts else (0, 0)
    weights = np.zeros(1 << BITS, np.float32)
    if not toxic or not other:
        return ToxicityModel(weights, float(np.log((toxic + 0.5) / (other + 0.5))))
    mean = (F.col("toxic") + F.col("other")) / (toxic + other)
    # How far the classes' mean densities lie apart, in standard deviations.
    apart = (F.abs(F.col("toxic") / toxic - F.col("other") / other)
             / F.sqrt(F.greatest(F.col("squares") / (toxic + other) - mean**2, F.lit(0.0)) + 1e-4))
    best = (sums.filter("slot >= 0 and texts >= 3").withColumn("apart", apart)
            .orderBy(F.desc("apart"), "slot").limit(max_features).collect())
    slots = np.array(sorted(r.slot for r in best), np.int64)
    ratio = {r.slot: np.log((r.toxic + 1) / toxic) - np.log((r.other + 1) / other) for r in best}
    ratios = np.array([ratio[s] for s in slots])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, values = [], []
            for text in batch.column(0).to_pylist():
                found = ngram_slots(text or "")
                held, counts = np.unique(found[np.isin(found, slots)], return_counts=True)
                columns.append(np.searchsorted(slots, held).astype(np.int32))
                values.append(densities(counts, len(text or "")))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(columns, pa.list_(pa.int32())),
                                              pa.array(values, pa.list_(pa.float64()))], names=["toxic", "slots", "shares"])

    examples = sample.mapInArrow(features, "toxic int, slots array<int>, shares array<double>").toArrow()
    lists = examples["slots"].combine_chunks()
    columns, per_row = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    shares = examples["shares"].combine_chunks().flatten().to_numpy()
    w, bias = _fit_logistic(np.repeat(np.arange(len(per_row)), per_row), columns, ratios[columns] * shares,
                            examples["toxic"].to_numpy(), len(slots), penalty)
    weights[slots] = w * ratios
    return ToxicityModel(weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, 0 to 1, of each whole text; null counts as the empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kernel():
        score = shared.value.score
        return lambda texts: [pa.array([score(t) for t in texts], pa.float64())]

    return annotate(docs, text_col, [StructField(score_col, DoubleType())], kernel)


def held_out(id_col: str = "doc_id"):
    """True for the quarter of ids whose labels are kept for measuring accuracy."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def _document_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> ToxicityModel:
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    known = labels.filter(F.coalesce(~held_out(), F.lit(False)) & F.col("toxic").isNotNull())
    return train_toxicity(docs.select("doc_id", "text").join(known, "doc_id"))


def document_toxicity(spark: SparkSession, sf_dir: str, cut: float = 0.3) -> DataFrame:
    """Toxicity of every document, from labels outside the held-out quarter."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, _document_model(spark, docs, sf_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= cut).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str, cut: float = 0.3) -> DataFrame:
    """``docs`` without the rows whose text scores ``cut`` or more.

    Null texts count as empty. All columns stay as they are, one named ``score`` too.
    """
    scored = score_toxicity(docs, _document_model(spark, docs, sf_dir), score_col="__veil_toxicity")
    return scored.filter(F.col("__veil_toxicity") < cut).select(docs.columns)
