"""Byte-pair encoding with a segment tree over the ranks of adjacent pairs.

The tree's root names the leftmost pair of the lowest rank. Merging it changes
at most three leaves, each in logarithmic time, so even a single run of a
million letters is encoded in O(n log n). Runs between blanks repeat a lot and
are remembered per worker.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from veil.common import read_table
from veil.llm.texts import ROWS_AT_ONCE, annotate

# Above every rank, and above every id.
_NEVER = _NO_SYMBOL = (1 << 31) - 1
# The white space of Unicode, stated since regex and re add control characters 1C to 1F to \s.
_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# How the byte-level vocabulary splits a text before it merges pairs.
_SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# No piece of the split above crosses the edge of one of these.
_RUNS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = iter(range(256, 512))
    return [chr(b if b in plain else next(shifted)) for b in range(256)]


def _merge_in_one_node(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """The same as ``merge_pairs`` for symbols so few that the tree is its root: updates need no way up."""
    rank_of = ranks.get
    leaves = [rank_of(a << 32 | b, _NEVER) for a, b in pairwise(symbols)]
    while leaves and (least := min(leaves)) != _NEVER:
        at = leaves.index(least)
        new = merged[least]
        symbols[at:at + 2] = [new]
        del leaves[at]
        if at:
            leaves[at - 1] = rank_of(symbols[at - 1] << 32 | new, _NEVER)
        if at < len(leaves):
            leaves[at] = rank_of(new << 32 | symbols[at + 1], _NEVER)
    return symbols


def merge_pairs(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """Merge the leftmost adjacent pair of the lowest rank until no pair can be merged.

    ``ranks`` maps a pair, as ``first << 32 | second``, to its rank, and
    ``merged`` a rank to the id of the merged pair. A leaf of the tree is the rank
    of the pair that starts there, then its position; an inner node is the least
    of its 32 children, and the root that of the top level.
    """
    n = len(symbols)
    if n <= 32:
        return _merge_in_one_node(symbols, ranks, merged)
    symbols = [*symbols, _NO_SYMBOL]
    rank_of = ranks.get
    leaves = [rank_of(symbols[i] << 32 | symbols[i + 1], _NEVER) << 32 | i for i in range(n)]
    tree = [leaves]
    while len(tree[-1]) > 32:
        tree.append([min(tree[-1][i:i + 32]) for i in range(0, len(tree[-1]), 32)])
    top = tree[-1]
    after = list(range(1, n + 2))
    before = list(range(-1, n))
    while n and (least := min(top)) < _NEVER << 32:
        left = least & 0xFFFFFFFF
        gone = after[left]
        right = after[gone]
        symbols[left] = new = merged[least >> 32]
        symbols[gone] = _NO_SYMBOL
        after[left] = right
        before[right] = left
        leaves[gone] = _NEVER << 32
        leaves[left] = rank_of(new << 32 | symbols[right], _NEVER) << 32 | left
        first = before[left]
        if left:
            leaves[first] = rank_of(symbols[first] << 32 | new, _NEVER) << 32 | first
        if top is not leaves:
            changed = {left, gone, max(first, 0)}
            for below, above in pairwise(tree):
                changed = {node >> 5 for node in changed}
                for node in changed:
                    above[node] = min(below[node << 5:(node + 1) << 5])
    return [s for s in symbols if s != _NO_SYMBOL]


class BytePairCodec:
    """Encoder and decoder of a byte-level vocabulary in a tokenizer JSON file."""

    def __init__(self, definition: str, remembered: int = 1 << 19):
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        pairs = [p if isinstance(p, list) else p.split(" ") for p in spec["model"]["merges"]]
        self.ranks = {vocab[a] << 32 | vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        symbols = byte_symbols()
        value = {s: b for b, s in enumerate(symbols)}
        self.byte_ids = [vocab[s] for s in symbols]
        self.bytes_of = {i: bytes(value[c] for c in token) for token, i in vocab.items() if all(c in value for c in token)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of.update({i: token.encode() for token, i in self.special.items()})
        longest_first = sorted(self.special, key=len, reverse=True)
        self._marks = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None
        self._run = lru_cache(remembered // 4)(self._encode_run)
        self._piece = lru_cache(remembered)(self._encode_piece)

    def _encode_run(self, run: str) -> bytes:
        return b"".join(map(self._piece, _SPLIT.findall(run)))

    def _encode_piece(self, piece: str) -> bytes:
        ids = merge_pairs([self.byte_ids[b] for b in piece.encode()], self.ranks, self.merged)
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as 32-bit integers; strings of special tokens get their own id."""
        if not self._marks or not any(token in text for token in self.special):
            return b"".join(map(self._run, _RUNS.findall(text)))
        parts = self._marks.split(text)
        return b"".join(np.int32(self.special[p]).tobytes() if k % 2 else b"".join(map(self._run, _RUNS.findall(p)))
                        for k, p in enumerate(parts))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace")


def read_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR.

    It is read where the job is started and shipped with it, so executors need no such folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(2)
def _codec(definition: str) -> BytePairCodec:
    return BytePairCodec(definition)


def encode_texts(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` in place of the text: the ids of each whole text.

    Null and empty texts have an empty list. Rows stay where they are.
    """
    def kernel():
        codec = _codec(definition)

        def run(texts: list[str]) -> list[pa.Array]:
            coded = [codec.encode(t) for t in texts]
            ends = np.cumsum([0] + [len(c) // 4 for c in coded])
            ids = pa.array(np.frombuffer(b"".join(coded), np.int32))
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)]
        return run

    return annotate(docs, text_col, [StructField("token_ids", ArrayType(IntegerType()))], kernel).drop(text_col)


def _joined(ids: pa.ListArray, tokens: pa.BinaryArray) -> pa.Array:
    """The bytes of each list of ids put together; null lists are empty."""
    lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    parts = tokens.take(ids.flatten())
    if parts.null_count:
        raise ValueError("ids that the vocabulary lacks")
    ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(ends, parts), b"")


def decode_ids(tokens: DataFrame, definition: str, ids_col: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded_text``; bytes that are not UTF-8 become replacement characters.

    A column that has this name already, in any case, is replaced.
    """
    carried = [c for c in tokens.columns if c.lower() != "decoded_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition)
        known = pa.array([codec.bytes_of.get(i) for i in range(max(codec.bytes_of) + 1)], pa.binary())
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                joined = _joined(part.column(ids_col), known)
                try:
                    texts = joined.cast(pa.string())
                except pa.ArrowInvalid:
                    texts = pa.array([b.decode(errors="replace") for b in joined.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*carried, "decoded_text"])

    kept = tokens.select(carried)
    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("decoded_text", StringType())]))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token counts and digests of the ids and of the text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    definition = read_definition()
    coded = decode_ids(encode_texts(docs, definition), definition)
    return coded.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))
