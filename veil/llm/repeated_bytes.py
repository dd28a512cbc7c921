"""Remove every stretch of text that already occurred earlier in the corpus, and keep the first.

The longest previous factor of a position is the longest string that starts
there and also starts earlier. It is long enough to remove if the position's
window of ``length`` bytes occurred before. Equal windows have the same least
32-byte string (their anchor) at the same place, so windows are compared only
below a common anchor:

1. Each text is cut into the ranges of windows that share an anchor.
2. Ranges with equal content are settled by their hash: all but the first go.
3. Where ranges around an anchor differ, their windows are put in suffix order,
   ties by position. The neighbour before a window is then its previous smaller
   position, and an equal neighbour is an earlier match.
4. Where very many ranges around an anchor differ, as around a common phrase,
   their windows are dealt out by hash instead, and all but the first of each go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.common import read_table, work_dir

ANCHOR = 32
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2^64, as many as the longest text needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << n.bit_length()
            rows = [np.full(size, x, np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64))]
            for row in rows:
                row[0] = 1
            self.up, self.down = (np.multiply.accumulate(row) for row in rows)
        return self.up[:n], self.down[:n]


_powers = _Powers()


def anchored_ranges(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Ranges of window starts with a common anchor: hash of the anchor, hash of the range, first start, count."""
    windows = len(data) - length + 1
    if windows < 1:
        return (np.empty(0, np.int64),) * 4
    up, down = _powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[np.frombuffer(data, np.uint8)] * up[:-1], out=sums[1:])
    strings = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:-ANCHOR])
    # The upper half orders the strings, the lower half is the position: the leftmost least string wins.
    least = (strings & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(strings), dtype=np.uint64)
    width, span = length - ANCHOR + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    start = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    count = np.diff(np.append(start, windows))
    anchor = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    content = (sums[start + count - 1 + length] - sums[start]) * down[start]
    content = _mixed(content + (anchor - start).astype(np.uint64) * _MIX + count.astype(np.uint64))
    return strings[anchor].view(np.int64), content.view(np.int64), start, count


_RANGE = ["anchor", "content", "id", "start", "count"]
_RANGE_DDL = "anchor bigint, content bigint, id bigint, start bigint, count bigint"


def _settle(rows: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Split ranges into the first of each content below an anchor, and the later ones."""
    anchor, content, ids, start, _ = rows
    order = np.lexsort((start, ids, content, anchor))
    rows = [r[order] for r in rows]
    anchor, content, ids, start, _ = rows
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])])[:len(anchor)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(anchor) else np.empty(0, np.int64)
    # A row that repeats a document's id holds the same place, not an earlier one.
    later = (ids != ids[first]) | (start != start[first])
    return [r[new] for r in rows], [r[later] for r in rows]


def _ranges(length: int):
    """Ranges of each batch, settled within it; later ones have no anchor any more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                anchor, content, start, count = anchored_ranges((text.as_py() or "").encode(), length)
                found.append((anchor, content, np.full(len(start), i, np.int64), start, count))
            first, later = _settle([np.concatenate(c) for c in zip(*found, strict=True)])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in first], names=_RANGE)
            gone = np.ones(len(later[0]), bool)
            # Dealt out by place, so that copies of one text spread evenly.
            yield pa.RecordBatch.from_arrays(
                [pa.array(later[2] * 1_000_003 + later[3]), pa.array(later[1], mask=gone), *map(pa.array, later[2:])], names=_RANGE)
    return run


def _across(crowd: int):
    """Later ranges, without an anchor, and first ones that differ from others below their anchor.

    The latter have the number of such ranges, up to just above ``crowd``, in place of their content.
    """
    def gone(columns):
        n = len(columns[0])
        return pa.RecordBatch.from_arrays(
            [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), *map(pa.array, columns[2:])], names=_RANGE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[list[np.ndarray]] = []
        for batch in batches:
            settled = batch.column("content").is_null()
            yield gone([c.to_numpy(zero_copy_only=False) for c in batch.filter(settled).columns])
            parts.append([c.to_numpy() for c in batch.filter(pa.compute.invert(settled)).columns])
        if parts:
            first, later = _settle([np.concatenate(c) for c in zip(*parts, strict=True)])
            yield gone(later)
            _, group, sizes = np.unique(first[0], return_inverse=True, return_counts=True)
            first[1] = np.minimum(sizes[group], crowd + 1)
            yield pa.RecordBatch.from_arrays([pa.array(c[first[1] > 1]) for c in first], names=_RANGE)
    return run


def window_keys(data: bytes, anchor: int, length: int) -> np.ndarray:
    """A hash of each window of ``data``, all of which have the given anchor."""
    up, down = _powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[np.frombuffer(data, np.uint8)] * up[:-1], out=sums[1:])
    content = (sums[length:] - sums[:-length]) * down[:len(data) - length + 1]
    return _mixed(content + np.array([anchor], np.int64).view(np.uint64) * _MIX).view(np.int64)


def _dealt_windows(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Windows (hash, id, start) settled among themselves, as rows (anchor, content, id, start, count) for ``_across``."""
    key, ids, start = (np.concatenate(c) for c in zip(*found, strict=True))
    first, later = _settle([key, np.zeros(len(key), np.int64), ids, start, np.ones(len(key), np.int64)])
    gone = np.concatenate([np.zeros(len(first[0]), bool), np.ones(len(later[0]), bool)])
    rows = [np.concatenate(c) for c in zip(first, later, strict=True)]
    # Dealt out by place, so that copies of one window spread evenly.
    rows[0] = np.where(gone, rows[2] * 1_000_003 + rows[3], rows[0])
    return [pa.array(rows[0]), pa.array(rows[1], mask=gone), *map(pa.array, rows[2:])]


def earlier_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Per text, the starts of windows that a text before it, or an earlier start in it, also holds."""
    counts = np.array([len(t) - length + 1 for t in texts])
    windows = np.concatenate([np.lib.stride_tricks.sliding_window_view(np.frombuffer(t, np.uint8), length) for t in texts])
    content = np.ascontiguousarray(windows).view(np.dtype((np.void, length))).ravel()
    order = np.argsort(content, kind="stable")
    matched = np.zeros(len(content), bool)
    matched[order[1:]] = content[order[1:]] == content[order[:-1]]
    return [np.flatnonzero(m) for m in np.split(matched, np.cumsum(counts)[:-1])]


def _compare(length: int):
    """Removed ranges among rows (anchor, id, start, text) whose anchors follow each other."""
    def spans(rows: list[tuple]) -> pa.RecordBatch:
        rows = sorted(rows, key=lambda r: (r[1], r[2]))
        ids, starts = [], []
        for (_, i, start, _), found in zip(rows, earlier_windows([r[3] for r in rows], length), strict=True):
            ids.append(np.full(len(found), i, np.int64))
            starts.append(found + start)
        starts = np.concatenate(starts)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(ids)), pa.array(starts), pa.array(np.ones(len(starts), np.int64))],
            names=["id", "start", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                # Windows below different anchors differ, so many anchors are compared at once.
                if len(rows) >= 2000 and row[0] != rows[-1][0]:
                    yield spans(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield spans(rows)
    return run


def _cut(data: bytes, starts: list[int], counts: list[int], length: int) -> tuple[bytes, int]:
    """What is left of a text without the windows at the given starts, and the number of gaps."""
    edges = np.zeros(len(data) + 1, np.int32)
    starts, ends = np.array(starts, np.int64), np.array(starts, np.int64) + np.array(counts, np.int64) - 1 + length
    inside = ends <= len(data)
    np.add.at(edges, starts[inside], 1)
    np.add.at(edges, ends[inside], -1)
    gone = np.cumsum(edges[:-1]) > 0
    runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].any())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(runs)


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                          crowd: int = 1000) -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes``, ``n_spans`` removed and ``kept``, the bytes that are left.

    A byte goes if a string of ``length`` bytes over it also starts earlier: in a
    document with a smaller id, or further ahead in the same one. Null texts are
    empty. Rows that repeat an id are one document; rows without one stay whole.
    Up to ``crowd`` differing ranges around one anchor are compared in one task.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "repeated-bytes")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    (texts.filter("id is not null").mapInArrow(_ranges(length), _RANGE_DDL)
     .repartition("anchor").mapInArrow(_across(crowd), _RANGE_DDL).write.parquet(f"{folder}/ranges"))
    ranges = spark.read.parquet(f"{folder}/ranges")
    gone = ranges.filter("anchor is null").select("id", "start", "count")
    per_text = lambda which: (ranges.filter("anchor is not null").filter(which).groupBy("id")
                              .agg(F.collect_list(F.struct("anchor", "start", "count")).alias("ranges")))

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text, found in zip(batch.column(0), batch.column(1), batch.column(2), strict=True):
                data, found = (text.as_py() or "").encode(), found.as_py()
                found = [r for r in found if r["start"] + r["count"] - 1 + length <= len(data)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["anchor"] for r in found], pa.int64()), pa.array([i.as_py()] * len(found), pa.int64()),
                     pa.array([r["start"] for r in found], pa.int64()),
                     pa.array([data[r["start"]:r["start"] + r["count"] - 1 + length] for r in found], pa.binary())],
                    names=["anchor", "id", "start", "text"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dealt = []
            for i, text, found in zip(*batch.columns, strict=True):
                data = (text.as_py() or "").encode()
                for r in found.as_py():
                    part = data[r["start"]:r["start"] + r["count"] - 1 + length]
                    if len(part) == r["count"] - 1 + length:
                        starts = np.arange(r["start"], r["start"] + r["count"])
                        dealt.append((window_keys(part, r["anchor"], length), np.full(len(starts), i.as_py(), np.int64), starts))
            if dealt:
                yield pa.RecordBatch.from_arrays(_dealt_windows(dealt), names=_RANGE)

    crowded = (texts.join(per_text(F.col("content") > crowd), "id").select("id", "text", "ranges")
               .mapInArrow(windows, _RANGE_DDL).repartition("anchor").mapInArrow(_across(crowd), _RANGE_DDL)
               .filter("anchor is null").select("id", "start", "count"))
    unsettled = (texts.join(per_text(F.col("content") <= crowd), "id").select("id", "text", "ranges")
                 .mapInArrow(around, "anchor bigint, id bigint, start bigint, text binary")
                 .repartition("anchor").sortWithinPartitions("anchor")
                 .mapInArrow(_compare(length), "id bigint, start bigint, count bigint"))
    spans = gone.union(unsettled).union(crowded).groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = []
                for text, starts, counts in zip(*(part.column(c).to_pylist() for c in (1, 2, 3)), strict=True):
                    data = (text or "").encode()
                    rows.append((len(data), *reversed(_cut(data, starts, counts, length) if starts else (data, 0))))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                     pa.array([r[2] for r in rows], pa.binary())], names=["id", "n_bytes", "n_spans", "kept"])

    left = texts.join(spans, "id", "left").select("id", "text", "starts", "counts")
    return (left.mapInArrow(cut, "id bigint, n_bytes bigint, n_spans bigint, kept binary")
            .withColumnRenamed("id", id_col))


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 100-byte strings that occurred earlier: bytes removed, gaps and a digest of the rest."""
    cut = remove_repeated_bytes(read_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))
