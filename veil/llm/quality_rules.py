"""Clean texts line by line, then reject those that lost too much.

A line fails if it reads like navigation, like a page's boilerplate, or lacks
the punctuation of running text. Failed lines are removed first; a text is
kept if enough of its words are left and it is neither too short nor too
repetitive as a whole.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StringType, StructField

from veil.common import read_table
from veil.llm.texts import annotate

_BLANKS = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_SENTENCE_END = (b".", b"!", b"?", b":", b";", b'"', b"'", b")", b"\xe2\x80\xa6", b"\xe2\x80\x9d", b"\xc2\xbb")
_SEPARATORS = re.compile(rb" (?:[|>/-]|\xc2\xb7) ")
# Phrases that pages repeat around their text.
_BOILERPLATE = re.compile(
    rb"cookie|javascript|terms of (?:use|service)|privacy policy|sign in|log in|subscribe|newsletter"
    rb"|click here|read more|share this|all rights reserved", re.IGNORECASE)

FIELDS = [StructField(n, LongType()) for n in
          ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_kept_words")] + [
    StructField("base_failed", BooleanType()), StructField("kept", BooleanType()),
    StructField("clean_text", StringType())]

_ODD = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: list[bytes], width: int = 8) -> int:
    """Words that lie in a run of ``width`` words which the text holds at least twice."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for k in range(width):
        runs = runs * _ODD + h[k:k + n]
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    again = np.zeros(n, bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again
    edges[width:] -= again
    return int(np.count_nonzero(np.cumsum(edges)))


def line_fails(line: bytes, n_words: int) -> bool:
    """Whether a line reads like navigation or boilerplate, or lacks the punctuation of running text.

    Running text has fewer symbols than half its words, and a line of one or two
    words ends a sentence.
    """
    if len(_SEPARATORS.findall(line)) >= 3 or n_words < 12 and _BOILERPLATE.search(line):
        return True
    if 2 * (len(line) - len(line.translate(None, _SYMBOLS))) > n_words:
        return True
    return n_words < 3 and not line.rstrip(_BLANKS).endswith(_SENTENCE_END)


def judge(text: str, min_words: int, max_repeated: int, min_left: int) -> tuple:
    """The values of ``FIELDS`` for one text."""
    data = text.encode()
    words = data.split()
    n = len(words)
    blanks = len(data) - len(data.translate(None, _BLANKS))
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    seen: set[bytes] = set()
    kept_lines, twice, left = [], 0, 0
    for line in data.split(b"\n"):
        in_line = len(line.split())
        if not in_line:
            kept_lines.append(line)
            continue
        twice += line in seen
        seen.add(line)
        if not line_fails(line, in_line):
            left += in_line
            kept_lines.append(line)
    repeated = repeated_words(words)
    failed = n < min_words or 100 * repeated > max_repeated * n
    kept = not failed and 100 * left >= min_left * n
    return n, len(text) - blanks, symbols, twice, repeated, left, failed, kept, b"\n".join(kept_lines).decode()


def clean_lines(docs: DataFrame, text_col: str = "text", min_words: int = 20, max_repeated: int = 30,
                min_left: int = 50, with_text: bool = True) -> DataFrame:
    """``docs`` with the counts and verdict of each whole text, and the text without its failed lines.

    ``base_failed``: under ``min_words`` words, or over ``max_repeated`` percent
    of them in repeated runs. ``kept``: not so, and at least ``min_left`` percent
    of the words stand in lines that pass. Null counts as the empty text, which
    is never kept; repeated rows are judged alike.
    """
    fields = FIELDS if with_text else FIELDS[:-1]

    def kernel():
        def run(texts: list[str]) -> list[pa.Array]:
            rows = [judge(t, min_words, max_repeated, min_left)[:len(fields)] for t in texts]
            kinds = {LongType(): pa.int64(), BooleanType(): pa.bool_(), StringType(): pa.string()}
            return [pa.array([r[k] for r in rows], kinds[f.dataType]) for k, f in enumerate(fields)]
        return run

    return annotate(docs, text_col, fields, kernel).drop(text_col)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return clean_lines(docs, with_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_kept_words")
