"""Group the spelling variants of a corpus's words: each word's more frequent form, one edit away.

Letters are reduced to a few symbols. A word's one-edit neighbourhood, all that
one inserted, deleted or replaced letter can make of it, is then small enough to
be written out. Reduced neighbours that are reduced words of the corpus name the
candidates, and the original spellings decide.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil.common import staged, work_dir

SYMBOLS = 8
# Distinct words that a task counts before it passes them on.
_MOST_WORDS = 500_000
_CODES_AT_ONCE = 1 << 18
# Latin-1: lower-cases A-Z and blanks what is neither an ASCII letter nor one of the last 64 characters.
_LETTER_BYTES = bytes(b if b >= 0xC0 or chr(b).isascii() and chr(b).isalpha() else 32 for b in bytes(range(256)).lower())


def count_words(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each run of letters (A-Z, a-z, U+00C0 to U+00FF) occurs, A-Z lower-cased."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def rows() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in found], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                found.update((text.as_py() or "").encode("latin-1", "replace").translate(_LETTER_BYTES).split())
                if len(found) > _MOST_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    return (texts.select(text_col).mapInArrow(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUES = np.array([(k * 0xD6E8FEB86659FD93 + 0xA0761D6478BD642F) % (1 << 64) for k in range(SYMBOLS)], np.uint64)


def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the step, modulo 2^64."""
    steps = np.full(n, _STEP)
    steps[:1] = 1
    return np.cumprod(steps)


def reduced_code(word: str) -> np.ndarray:
    """The word's reduced letters as terms whose sum, modulo 2^64, stands for the reduced word."""
    letters = np.frombuffer(word.encode("utf-32-le"), np.uint32)
    return _VALUES[(letters * np.uint32(0x9E3779B1)) >> np.uint32(29)] * _powers(len(letters))


def neighbour_codes(word: str) -> np.ndarray:
    """The distinct codes of the reduced word and of all that one edit makes of it.

    Each code follows from the sums before and behind the edit, so a very long
    word costs eight bytes per neighbour.
    """
    terms = reduced_code(word)
    before = np.append(np.uint64(0), np.cumsum(terms))
    whole = before[-1]
    behind = whole - before
    powers = _powers(len(terms) + 1)
    deleted = before[:-1] + behind[1:] * _STEP_BACK
    replaced = (whole - terms)[:, None] + powers[:-1, None] * _VALUES
    inserted = (before + behind * _STEP)[:, None] + powers[:, None] * _VALUES
    return np.unique(np.concatenate([deleted, replaced.ravel(), inserted.ravel()]))


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [int(reduced_code(w).sum().view(np.int64)) for w in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int64()), *batch.columns], names=["code", "near", "near_n"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(words: list[str], codes: list[np.ndarray]) -> pa.RecordBatch:
        owner = np.repeat(np.arange(len(words)), [len(c) for c in codes])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(codes).view(np.int64)), pa.array(words, pa.string()).take(pa.array(owner))],
            names=["code", "word"])

    for batch in batches:
        words, codes, held = [], [], 0
        for word in batch.column(0).to_pylist():
            found = neighbour_codes(word)
            for start in range(0, len(found), _CODES_AT_ONCE):
                words.append(word)
                codes.append(found[start:start + _CODES_AT_ONCE])
                held += len(codes[-1]) * (1 + len(word) // 64)
                if held > _CODES_AT_ONCE:
                    yield rows(words, codes)
                    words, codes, held = [], [], 0
        if words:
            yield rows(words, codes)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of words that differ by exactly one edit, both ways round."""
    known = vocabulary.select("word", "n").mapInArrow(_codes, "code bigint, near string, near_n bigint")
    around = vocabulary.select("word").mapInArrow(_neighbours, "code bigint, word string")
    return around.join(known.hint("merge"), "code").filter(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def group_variants(texts: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5,
                   ratio: int = 5) -> DataFrame:
    """Each word's ``form``: the most frequent word one edit away, if at least ``ratio`` times as frequent.

    One row per word of ``min_letters`` letters and ``min_count`` occurrences or
    more: ``word``, ``form`` (null if there is none), ``root`` (the last form
    reached by following forms, the word itself if it has none), ``n``, ``n_near``
    (words one edit away) and ``form_n``. Of equally frequent forms the first in
    code-point order is taken. Null and empty texts have no words, repeated rows
    count again, and other columns are not read.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that forms never lead back to a word")
    spark = texts.sparkSession
    folder = work_dir(spark, "spelling")
    counted = count_words(texts, text_col).filter((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    counted.write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")

    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    taken = -F.col("best.less") >= ratio * F.col("n")
    formed = words.join(best.hint("merge"), "word", "left").select(
        "word", F.when(taken, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(taken, -F.col("best.less")).alias("form_n"))
    formed.write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")

    # Counts grow by the ratio with every form, so chains are short. Each round doubles the steps taken and is
    # written out, since it reads the one before twice. Tables that grow with the vocabulary are never broadcast:
    # that would gather them in Spark's driver.
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio)))) + 1):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(further.hint("merge"), "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return forms.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
