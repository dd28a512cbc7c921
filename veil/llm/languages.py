"""The language of a text, from a string kernel.

Two texts are as similar as the share of letter n-grams, of one to three
characters, that both contain (a blended-spectrum presence kernel). A bounded
set of labelled texts serves as landmarks (the Nyström method): every text is
described by its similarity to them, and one kernel ridge regression per
language, against all others, scores that description.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from veil.common import read_table, work_dir
from veil.llm.texts import annotate

NO_LANGUAGE = "und"
BITS = 16
_LONGEST = 3
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]
_NO_LETTERS = re.compile(r"[\W\d_]+")
# Texts whose similarities are computed by one matrix product.
_BATCH = 64


def presence_slots(text: str, seen: np.ndarray) -> np.ndarray:
    """The distinct slots, of 2^BITS, of a text's n-grams; case is ignored and what is no letter parts words.

    ``seen`` is a scratch array of 2^BITS flags, all unset before and after.
    """
    chars = np.frombuffer(f" {_NO_LETTERS.sub(' ', text.lower()).strip()} ".encode("utf-32-le"), np.uint32)
    chars = chars.astype(np.uint64)
    sums = np.zeros(len(chars), np.uint64)
    for k in range(min(_LONGEST, len(chars))):
        sums = sums[:len(chars) - k] + chars[k:] * _ODD[k]
        seen[((sums ^ (sums >> np.uint64(31))) * _ODD[0]) >> np.uint64(64 - BITS)] = True
    slots = np.flatnonzero(seen)
    seen[slots] = False
    return slots


@dataclass
class LanguageModel:
    """Landmark texts as columns of n-gram flags, and each language's coefficients over them."""

    languages: list[str]
    landmarks: list[np.ndarray]
    coefficients: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.float32))

    def __post_init__(self):
        used = np.unique(np.concatenate([np.empty(0, np.int64), *self.landmarks]))
        self._row = np.full(1 << BITS, -1, np.int32)
        self._row[used] = np.arange(len(used))
        self._flags = np.zeros((len(used), len(self.landmarks)), np.float32)
        for k, slots in enumerate(self.landmarks):
            # Scaled to length one, so that a long landmark is not similar to everything.
            self._flags[self._row[slots], k] = len(slots) ** -0.5
        self._seen = np.zeros(1 << BITS, bool)

    def similarities(self, found: list[np.ndarray]) -> np.ndarray:
        """The kernel between texts, given by their slots, and every landmark."""
        texts = np.zeros((len(found), len(self._flags)), np.float32)
        for k, slots in enumerate(found):
            rows = self._row[slots]
            texts[k, rows[rows >= 0]] = len(slots) ** -0.5
        return texts @ self._flags

    def slots(self, text: str) -> np.ndarray:
        return presence_slots(text, self._seen)

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its share of all positive scores."""
        named, shares = [], []
        for start in range(0, len(texts), _BATCH):
            part = texts[start:start + _BATCH]
            if self.languages:
                scores = self.similarities([self.slots(t) for t in part]) @ self.coefficients
                best = scores.argmax(axis=1)
                positive = np.maximum(scores, 0)
                top = positive[np.arange(len(part)), best] / np.maximum(positive.sum(axis=1), 1e-12)
            for k, text in enumerate(part):
                known = self.languages and any(map(str.isalpha, text))
                named.append(self.languages[best[k]] if known else NO_LANGUAGE)
                shares.append(float(min(top[k], 1.0)) if known else 0.0)
        return named, shares


def _landmark_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(1 << BITS, bool)
    for batch in batches:
        slots = [presence_slots(t, seen).astype(np.int32) for t in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.list_(pa.int32()))], names=["slots"])


def train_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                    max_rows: int = 20_000, max_landmarks: int = 160, penalty: float = 1e-3) -> LanguageModel:
    """Fit the classifier on at most about ``max_rows`` labelled texts, the same number for each language.

    Which texts take part depends on the hash of their ids alone. Up to
    ``max_landmarks`` of them, but at least one for each language, are landmarks,
    those with 200 letters or more first. Rows without a text, a letter or a
    language are left out; without any rows left, no language is ever predicted.
    """
    spark = labelled.sparkSession
    rows = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"),
                            F.xxhash64(F.col(id_col).cast("string")).alias("draw"))
            .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")))
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return LanguageModel([], [])
    languages = sorted(sizes)
    bound = max(1, max_rows // len(languages))
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, bound / sizes[lang]))])
    path = work_dir(spark, "language-sample")
    rows.filter(F.col("draw") / F.lit(2.0**64) + 0.5 <= shares[F.col("lang")]).repartition(16).write.parquet(path)
    sample = spark.read.parquet(path)

    order = Window.partitionBy("lang").orderBy(F.length("text") < 200, "draw", "text")
    places = sample.withColumn("place", F.row_number().over(order))
    chosen = places.filter(F.col("place") <= max(1, max_landmarks // len(languages))).select("text")
    slots = chosen.mapInArrow(_landmark_slots, "slots array<int>").collect()
    model = LanguageModel(languages, sorted((np.array(r.slots, np.int64) for r in slots), key=lambda s: s.tobytes()))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sums over this partition's texts that the normal equations need."""
        m = len(model.landmarks)
        total = np.zeros((m, m + len(languages)))
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH):
                part = batch.slice(start, _BATCH)
                near = model.similarities([model.slots(t) for t in part.column(0).to_pylist()])
                wanted = np.array(part.column(1).to_pylist())[:, None] == np.array(languages)
                total += near.T.astype(np.float64) @ np.hstack([near, wanted])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["total"])

    m = len(model.landmarks)
    sums = sum(np.frombuffer(r.total).reshape(m, -1)
               for r in sample.select("text", "lang").mapInArrow(products, "total binary").collect())
    ridge = penalty * sums[:, :m].trace() / m * (model.similarities(model.landmarks) + 1e-3 * np.eye(m))
    model.coefficients = np.linalg.solve(sums[:, :m] + ridge, sums[:, m:]).astype(np.float32)
    return model


def name_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) of each whole text.

    Null texts and those without a letter are ``und``, with score 0. Columns that
    have these names already, in any case, are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kernel():
        def run(texts: list[str]) -> list[pa.Array]:
            named, scores = shared.value.predict(texts)
            return [pa.array(named, pa.string()), pa.array(scores, pa.float64())]
        return run

    return annotate(docs, text_col, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], kernel)


def held_out(id_col: str = "doc_id"):
    """True for the fifth of ids whose languages are kept for measuring accuracy."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fifth."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_languages(docs.filter(~held_out()))
    named = name_languages(docs.select("doc_id", "text"), model)
    return named.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
