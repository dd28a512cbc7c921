"""Find credentials in texts: known formats, and strings that do not compress.

Known formats are matched by pattern. Every other long string that stands
behind a sensitive word (key, auth, credential ...) is judged by its novelty:
the bytes it adds to a zstandard frame that holds the text around it, with a
dictionary of the identifiers that the whole corpus uses. A name made of known
words adds few bytes; a random key adds nearly all of its own. Strings that
follow a reported one directly, such as the lines of a wrapped key or the parts
of a token, are judged too. Between the marks of a private key every string counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from veil.common import read_table
from veil.llm.texts import annotate

KINDS = ("assign", "access", "hex", "novel")
BASE_KINDS = KINDS[:3]

# Matched on UTF-8 bytes, where ignoring case touches ASCII letters only.
_ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
_ASSIGN_WORDS = (b"passw", b"secret", b"token", b"apikey", b"api_key")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{32,}")
_CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{16,}")
_SENSITIVE = re.compile(
    rb"pass|pwd|secret|token|\bkey|key\b|_key|auth|credential|bearer|private|signature|webhook")
_GAP = re.compile(rb"[\s.\\]{1,64}")
_KEY_BEGIN = re.compile(rb"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----")
# The last line of a key can be shorter than a candidate. Line ends may be written as escapes.
_KEY_TAIL = re.compile(rb"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{1,15}(?=(?:\\[nr]|\s)*\Z)")
_PIECE = re.compile(rb"[A-Za-z]{3,24}")

SPAN_TYPE = ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", IntegerType()),
    StructField("end", IntegerType()), StructField("novelty", DoubleType())]))
_ARROW_SPANS = pa.list_(pa.struct([
    ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("novelty", pa.float64())]))


def _pattern_spans(data: bytes, lowered: bytes) -> list[tuple[int, int, int]]:
    """(start, kind, end) in bytes of every match of a known format."""
    found = []
    if any(word in lowered for word in _ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(data) if m.end(2) - m.start(2) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(data) if m.end() - m.start() >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(data)]
    return sorted(found)


def identifier_dictionary(docs: DataFrame, text_col: str = "text", size: int = 4096) -> bytes:
    """The ``size`` most frequent word pieces of long identifiers in all texts, the most frequent last.

    Counts are added up per batch before the shuffle, and only the ``size``
    pieces of at most 24 letters that win reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: Counter[bytes] = Counter()
            for text in batch.column(0).to_pylist():
                for name in _CANDIDATE.findall((text or "").encode()):
                    pieces.update(_PIECE.findall(name))
            yield pa.RecordBatch.from_pydict({
                "piece": pa.array([p.decode() for p in pieces], pa.string()),
                "n": pa.array(list(pieces.values()), pa.int64())})

    top = (docs.select(text_col).mapInArrow(count, "piece string, n bigint")
           .groupBy("piece").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "piece").limit(size).collect())
    return b" ".join(row.piece.encode() for row in reversed(top))


class Novelty:
    """Bytes that a string adds to the compressed text around it, per byte of the string."""

    def __init__(self, dictionary: bytes):
        # zstandard refuses dictionaries under eight bytes.
        primed = zstandard.ZstdCompressionDict(dictionary.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._size = lambda data: len(compressor.compress(data))
        compressor = zstandard.ZstdCompressor(
            level=3, dict_data=primed, write_checksum=False, write_content_size=False, write_dict_id=False)

    def __call__(self, before: bytes, value: bytes, after: bytes) -> float:
        return (self._size(before + after + value) - self._size(before + after)) / len(value)


def _private_keys(data: bytes) -> Iterator[tuple[int, int]]:
    """(start, end) of what stands between the marks of each private key."""
    for m in _KEY_BEGIN.finditer(data):
        end = data.find(b"-----", m.end())
        if end < 0:
            return
        if data.startswith(b"-----END", end):
            yield m.end(), end


def _novel_spans(data: bytes, lowered: bytes, known, novelty: Novelty, threshold: float, reach: int):
    """(start, kind, end, novelty) of candidates in private keys, and of those in sensitive places that hardly compress."""
    keys = list(_private_keys(data))
    tails = [m.span() for start, end in keys if (m := _KEY_TAIL.search(data, max(start, end - 64), end))]
    candidates = (m.span() for m in _CANDIDATE.finditer(data))
    at = covered = key = run_start = 0
    run_end = None
    for start, end in sorted([*candidates, *tails]) if tails else candidates:
        while key < len(keys) and keys[key][1] <= start:
            key += 1
        in_key = key < len(keys) and keys[key][0] <= start
        follows = run_end is not None and _GAP.fullmatch(data, run_end, start)
        if not (in_key or follows or _SENSITIVE.search(lowered, max(0, start - reach), start)):
            continue
        while at < len(known) and known[at][0] < end:
            covered = max(covered, known[at][2])
            at += 1
        if covered > start:
            run_start, run_end = run_start if follows else start, end
            continue
        if follows:
            # The rest of a key would make its own letters cheap, so only the text before the key counts.
            score = novelty(data[max(0, run_start - 256):run_start], data[start:end], b"")
        else:
            run_start = start
            score = novelty(data[max(0, start - 256):start], data[start:end], data[end:end + 256])
        reported = in_key or score >= threshold
        run_end = end if reported or follows else None
        if reported:
            yield start, 3, end, score


class SecretScanner:
    """Spans of one text, in code points: ``(kind, start, end, novelty)``, by start, then kind."""

    def __init__(self, dictionary: bytes, threshold: float = 0.7, reach: int = 48):
        self.novelty, self.threshold, self.reach = Novelty(dictionary), threshold, reach

    def __call__(self, text: str) -> list[dict]:
        data = text.encode()
        lowered = data.lower()
        known = _pattern_spans(data, lowered)
        spans = [(*span, None) for span in known]
        spans += _novel_spans(data, lowered, known, self.novelty, self.threshold, self.reach)
        point = {}
        at = points = 0
        for offset in sorted({x for start, _, end, _ in spans for x in (start, end)}):
            points += len(data[at:offset].decode())
            at = offset
            point[offset] = points
        return [{"kind": KINDS[kind], "start": point[start], "end": point[end], "novelty": score}
                for start, kind, end, score in sorted(spans, key=lambda s: s[:2])]


def find_secrets(docs: DataFrame, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``secret_spans`` in place of the text: every credential of each whole text.

    A span has its kind, start and end in code points (end exclusive) and, for
    kind ``novel``, the compressed bytes that it adds per byte. Null and empty
    texts have no spans; repeated rows are each scanned; an empty table gives an
    empty one.
    """
    dictionary = identifier_dictionary(docs, text_col)

    def kernel():
        scan = SecretScanner(dictionary, threshold)
        return lambda texts: [pa.array([scan(t) for t in texts], _ARROW_SPANS)]

    return annotate(docs, text_col, [StructField("secret_spans", SPAN_TYPE)], kernel).drop(text_col)


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every reported span of the text replaced by ``mask``; ``n_chars``, if there, follows the text.

    Other columns and null texts stay.
    """
    dictionary = identifier_dictionary(docs, text_col)

    def kernel():
        scan = SecretScanner(dictionary)

        def redact(text: str) -> str:
            out, at = [], 0
            for span in scan(text):
                if span["end"] <= at:
                    continue
                if span["start"] >= at:
                    out += [text[at:span["start"]], mask]
                at = span["end"]
            return "".join(out) + text[at:]

        return lambda texts: [pa.array([redact(t) for t in texts], pa.string())]

    named = "__redacted"
    clean = annotate(docs.withColumn(named, F.col(text_col)), named, [StructField(named, StringType())], kernel)
    clean = clean.withColumn(text_col, F.when(F.col(text_col).isNotNull(), F.col(named)))
    if "n_chars" in docs.columns:
        changed = F.when(F.col(text_col).isNotNull(), F.length(text_col).cast(docs.schema["n_chars"].dataType))
        clean = clean.withColumn("n_chars", F.coalesce(changed, "n_chars"))
    return clean.select(docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts by known format, a digest of those spans, and all spans."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    spans = F.col("secret_spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
    return find_secrets(docs).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(_listed(F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        _listed(spans).alias("spans"), count("novel").alias("n_novel"))
