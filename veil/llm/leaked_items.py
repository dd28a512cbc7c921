"""Find passages of test items in training texts.

The items are indexed for BM25 by their pairs of adjacent words, which ordinary
text shares far less than words. Each pair's postings, in item order, are cut
into blocks with the largest score that the pair gives any item of the block.
Every passage of every text is a query. The bounds of its pairs, then of its
blocks, rule out nearly all items before any is scored; what is left above the
threshold counts only if both the item's question and its answer are there.

An item of fewer than eight words has too few pairs to be ranked. It is searched
for whole, by its exact sequence of words, and in scripts that put no blanks
between words by its characters.

More items than one index should hold are cut into blocks with an index each.
Frequencies and lengths are those of all items, so scores do not depend on blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from veil.common import read_table, work_dir
from veil.llm.texts import annotate

_TO_SPACE = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_SENTENCE = re.compile(r"(?<=[.!?])\s+")
# Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = re.compile("[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]")
MIN_WORDS = 8
_FIELDS = [("item_id", LongType(), pa.int64()), ("score", DoubleType(), pa.float64()),
           ("question_overlap", DoubleType(), pa.float64()), ("answer_overlap", DoubleType(), pa.float64())]
LEAKS_TYPE = ArrayType(StructType([StructField(n, t) for n, t, _ in _FIELDS]))
_ARROW_LEAKS = pa.list_(pa.struct([(n, t) for n, _, t in _FIELDS]))


def words_of(text: str) -> list[bytes]:
    """Lower-case words; ASCII punctuation counts as a blank."""
    return text.lower().encode().translate(_TO_SPACE).split()


def whole_sequence(words: list[bytes]) -> str | None:
    """What a text with this short item holds between its joined words; null if that says too little.

    Two words are the least that can be a question and an answer, or eight
    characters of a script without blanks, which may stand anywhere in a word.
    """
    joined = b" ".join(words).decode()
    if len(_UNSPACED.findall(joined)) >= 8:
        return joined
    return f" {joined} " if len(words) > 1 else None


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """An item's last sentence is its answer; with a single sentence, its second half."""
    sentences = _SENTENCE.split(text.strip())
    question, answer = words_of(" ".join(sentences[:-1])), words_of(sentences[-1])
    if question and answer:
        return question, answer
    words = question + answer
    return words[:len(words) // 2], words[len(words) // 2:]


def overlap(part: list[bytes], passage: list[bytes], width: int = 3) -> float:
    """Share of a part's word n-grams that the passage holds."""
    width = min(width, len(part))
    grams = [tuple(part[i:i + width]) for i in range(len(part) - width + 1)]
    held = set(zip(*(passage[k:] for k in range(width)), strict=False))
    return sum(g in held for g in grams) / len(grams)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(blake2b(w, digest_size=8).digest() for w in words), np.uint64)


def _pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return ((first ^ (first >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second).view(np.int64)


@dataclass
class ItemStatistics:
    """Figures of all items, for the index of a part of them. ``pairs`` are sorted; a pair that is not there is in one item."""

    n: int
    mean_length: float
    longest: int
    pairs: np.ndarray
    counts: np.ndarray

    def frequencies(self, pairs: np.ndarray) -> np.ndarray:
        if not len(self.pairs):
            return np.ones(len(pairs), np.int64)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.counts[at], 1)


class ItemIndex:
    """Block-max BM25 index whose scores are shares of the score that an item gives itself."""

    def __init__(self, items: list[tuple[int, str]], min_words: int = MIN_WORDS, block: int = 16, k1: float = 1.2, b: float = 0.75,
                 among: ItemStatistics | None = None):
        items = [(i, t, words_of(t)) for i, t in items if t]
        self.sequences: dict[str, list[int]] = {}
        for i, _, words in items:
            if len(words) < min_words and (sequence := whole_sequence(words)):
                self.sequences.setdefault(sequence, []).append(i)
        self.automaton = ahocorasick.Automaton()
        for sequence in self.sequences:
            self.automaton.add_word(sequence, sequence)
        self.automaton.make_automaton()
        self.items = [(i, t, w) for i, t, w in items if len(w) >= min_words]
        self.block = block
        self.words = {w: k for k, w in enumerate(sorted({w for _, _, words in self.items for w in words}))}
        keys = [self._pair_keys(self._ids(words)) for _, _, words in self.items]
        self.pairs, terms = np.unique(np.concatenate([*keys, np.empty(0, np.int64)]), return_inverse=True)
        owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        posting, tf = np.unique(terms * max(len(keys), 1) + owner, return_counts=True)
        term, self.item = np.divmod(posting, max(len(keys), 1))
        n = len(self.items)
        lengths = np.array([len(w) for _, _, w in self.items], float)
        df = np.bincount(term, minlength=len(self.pairs))
        everywhere, total, mean = df, n, lengths.mean() if n else 1
        if among:
            hashes = _word_hashes(list(self.words))
            everywhere = among.frequencies(_pair_hashes(*(hashes[k] for k in np.divmod(self.pairs, max(len(self.words), 1)))))
            total, mean = among.n, among.mean_length
        idf = np.log1p((total - everywhere + 0.5) / (everywhere + 0.5))
        scale = k1 * (1 - b + b * lengths / max(mean, 1))
        score = idf[term] * tf * (k1 + 1) / (tf + scale[self.item])
        self.score = score / np.bincount(self.item, score, n)[self.item]
        self.starts = np.concatenate([[0], np.cumsum(df)])
        # The same postings by block, each with its largest score, and each pair's largest score of all.
        keys, first = np.unique(term * (n // block + 1) + self.item // block, return_index=True)
        self.block_of = keys % (n // block + 1)
        self.block_max = np.maximum.reduceat(self.score, first) if n else self.score
        self.block_starts = np.searchsorted(keys // (n // block + 1), np.arange(len(self.pairs) + 1))
        self.pair_max = np.zeros(len(self.pairs) + 1)
        np.maximum.at(self.pair_max, term, self.score)
        self.longest = among.longest if among else int(lengths.max(initial=1))

    def _ids(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))

    def _pair_keys(self, ids: np.ndarray) -> np.ndarray:
        """A number for each word and the next; negative if the items lack either."""
        first, second = ids[:-1], ids[1:]
        return np.where((first < 0) | (second < 0), -1, first * len(self.words) + second)

    def _terms(self, words: list[bytes]) -> np.ndarray:
        """The index's number of each pair of adjacent words, or -1."""
        keys = self._pair_keys(self._ids(words))
        terms = np.full(len(keys), -1)
        known = np.flatnonzero(keys >= 0)
        at = np.minimum(np.searchsorted(self.pairs, keys[known]), max(len(self.pairs) - 1, 0))
        same = self.pairs[at] == keys[known]
        terms[known[same]] = at[same]
        return terms

    @staticmethod
    def _gather(starts: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Positions of all postings of the terms."""
        counts = starts[terms + 1] - starts[terms]
        shift = np.cumsum(counts) - counts
        return np.repeat(starts[terms] - shift, counts) + np.arange(counts.sum())

    def above(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """Items that the distinct terms score at the threshold or more."""
        at = self._gather(self.block_starts, terms)
        bounds = np.bincount(self.block_of[at], self.block_max[at])
        if bounds.max(initial=0) < threshold:
            return []
        at = self._gather(self.starts, terms)
        at = at[bounds[self.item[at] // self.block] >= threshold]
        scores = np.bincount(self.item[at], self.score[at])
        return [(int(i), float(scores[i])) for i in np.flatnonzero(scores >= threshold)]

    def leaks(self, text: str, threshold: float, min_overlap: float) -> list[dict]:
        """The items that a text holds, in order."""
        words = words_of(text)
        found = self._ranked(words, threshold, min_overlap)
        if self.sequences and words:
            held = {sequence for _, sequence in self.automaton.iter(f" {b' '.join(words).decode()} ")}
            found += [{"item_id": i, "score": 1.0, "question_overlap": 1.0, "answer_overlap": 1.0}
                      for sequence in held for i in self.sequences[sequence]]
            found.sort(key=lambda leak: leak["item_id"])
        return found

    def _ranked(self, words: list[bytes], threshold: float, min_overlap: float) -> list[dict]:
        """The longer items that some passage holds, each with its best scores.

        Passages are twice as long as the longest item and overlap by half, so
        that each item lies whole in one of them.
        """
        if len(words) < 2 or not len(self.pairs):
            return []
        pairs = self._terms(words)
        bound = np.concatenate([[0.0], np.cumsum(self.pair_max[pairs])])
        starts = np.arange(0, max(len(words) - self.longest, 1), self.longest)
        ends = np.minimum(starts + 2 * self.longest, len(words))
        last = np.maximum(ends - 1, starts)
        found: dict[int, dict] = {}
        for k in np.flatnonzero(bound[last] - bound[starts] >= threshold):
            terms = np.unique(pairs[starts[k]:last[k]])
            for item, score in self.above(terms[terms >= 0], threshold):
                item_id, item_text, _ = self.items[item]
                question, answer = question_and_answer(item_text)
                passage = words[starts[k]:ends[k]]
                shares = overlap(question, passage), overlap(answer, passage)
                if min(shares) >= min_overlap and score > found.get(item, {"score": 0})["score"]:
                    found[item] = {"item_id": item_id, "score": score, "question_overlap": shares[0],
                                   "answer_overlap": shares[1]}
        return [found[i] for i in sorted(found)]


def _search(docs: DataFrame, text_col: str, index: Broadcast[ItemIndex], threshold: float, min_overlap: float) -> DataFrame:
    def kernel():
        find = index.value.leaks
        return lambda texts: [pa.array([find(t, threshold, min_overlap) for t in texts], _ARROW_LEAKS)]

    return annotate(docs, text_col, [StructField("leaks", LEAKS_TYPE)], kernel)


def _in_order(rows: list) -> list[tuple[int, str]]:
    return sorted(((r.item_id, r.text) for r in rows if r.item_id is not None), key=lambda r: (r[0], r[1] or ""))


def _item_blocks(items: DataFrame, n_blocks: int, folder: str) -> Iterator[ItemIndex]:
    """One index after another, which together hold all items."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = words_of(text or "")
                if item_id is not None and (len(words) >= MIN_WORDS or whole_sequence(words)):
                    hashes = _word_hashes(words)
                    rows.append((item_id, text, len(words), np.unique(_pair_hashes(hashes[:-1], hashes[1:]))))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.string(), pa.int64(), pa.list_(pa.int64())))],
                names=["item_id", "text", "n_words", "pairs"])

    spark = items.sparkSession
    (items.select(F.col("item_id").cast("bigint"), "text").mapInArrow(measure, "item_id bigint, text string, n_words bigint, pairs array<bigint>")
     .withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))).write.parquet(f"{folder}/items"))
    measured = spark.read.parquet(f"{folder}/items")
    ranked = measured.filter(F.col("n_words") >= MIN_WORDS)
    (ranked.select("block", F.explode("pairs").alias("pair")).groupBy("pair")
     .agg(F.count("*").alias("n"), F.collect_set("block").alias("blocks")).filter("n > 1").write.parquet(f"{folder}/pairs"))
    total = ranked.agg(F.count("*").alias("n"), F.avg("n_words").alias("mean"), F.max("n_words").alias("longest")).first()
    for k in range(n_blocks):
        shared = spark.read.parquet(f"{folder}/pairs").filter(F.array_contains("blocks", F.lit(k).cast("bigint"))).select("pair", "n").toArrow()
        pairs, counts = (shared.column(c).to_numpy() for c in ("pair", "n"))
        order = np.argsort(pairs)
        among = ItemStatistics(total.n, total.mean or 1, total.longest or 1, pairs[order], counts[order])
        yield ItemIndex(_in_order(measured.filter(F.col("block") == k).select("item_id", "text").collect()), among=among)


def find_test_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", threshold: float = 0.5,
                    min_overlap: float = 0.5, block_items: int = 50_000) -> DataFrame:
    """``docs`` with ``leaks``: the test items that each whole text holds.

    ``items`` has ``item_id`` and ``text``. Every worker holds an index of about
    ``block_items`` items at a time; more items take one pass over the texts for
    each block. Items of fewer than eight words are found where they stand whole;
    those without text, or of one word, are not searched for. Null and empty texts
    hold nothing.
    """
    spark = docs.sparkSession
    rows = items.select("item_id", "text").limit(block_items + 1).collect()
    if len(rows) <= block_items:
        return _search(docs, text_col, spark.sparkContext.broadcast(ItemIndex(_in_order(rows))), threshold, min_overlap)
    folder = work_dir(spark, "leaked-items")
    n_blocks = -(-items.count() // block_items)
    digest = F.sha2(F.col(text_col), 256)
    for k, block in enumerate(_item_blocks(items, n_blocks, folder)):
        index = spark.sparkContext.broadcast(block)
        (_search(docs.select(text_col), text_col, index, threshold, min_overlap).filter(F.size("leaks") > 0)
         .select(digest.alias("__digest"), "leaks").write.parquet(f"{folder}/leaks/part={k}"))
        index.unpersist()
    # Copies of a text have equal leaks in each part.
    found = (spark.read.schema(StructType([StructField("__digest", StringType()), StructField("leaks", LEAKS_TYPE)]))
             .parquet(f"{folder}/leaks").groupBy("__digest").agg(F.array_sort(F.flatten(F.collect_set("leaks"))).alias("leaks")))
    return (docs.drop("leaks").withColumn("__digest", digest).join(found, "__digest", "left").drop("__digest")
            .withColumn("leaks", F.coalesce("leaks", F.array().cast(LEAKS_TYPE))))


def leaked_test_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per document and test item that it holds."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_test_leaks(docs, read_table(spark, sf_dir, "benchmark")).drop("text")
    return found.select("doc_id", F.inline("leaks"))


def drop_test_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a test item.

    Null texts hold none. All columns stay as they are, one named ``leaks`` too.
    """
    aside = {c: f"__veil_kept_{c}" for c in docs.columns if c.lower() == "leaks"}
    clean = find_test_leaks(docs.withColumnsRenamed(aside), items).filter(F.size("leaks") == 0)
    return clean.select([F.col(aside.get(c, c)).alias(c) for c in docs.columns])
