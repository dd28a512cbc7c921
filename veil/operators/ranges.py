"""k-anonymity by value ranges: groups of at least k rows, cut at values until no cut is possible.

Each column's distinct values are numbered in order, and equal rows become one
class with a count. A group is cut where its widest column has its median, as
long as both halves keep k rows. A tree of cuts made from a sample of the
classes deals them out to tasks; each task finishes its own part of the space.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veil.common import require_columns, staged
from veil.operators.joins import join_small
from veil.operators.ranking import with_rank

# Classes that one task groups, and classes of the sample that the tree of first cuts comes from.
CLASSES_PER_TASK = 50_000
SAMPLE = 200_000


def _cut(codes: np.ndarray, counts: np.ndarray, spans: np.ndarray, k: int) -> tuple[int, int] | None:
    """The column and the first value above the cut, or null if no column can be cut.

    The widest column that can be cut is taken, at the value that parts the rows most evenly.
    """
    widths = (codes.max(axis=0) - codes.min(axis=0)) / spans
    total = counts.sum()
    if total < 2 * k:
        return None
    for column in np.argsort(-widths, kind="stable"):
        if not widths[column]:
            return None
        order = np.argsort(codes[:, column], kind="stable")
        values, below = codes[order, column], np.cumsum(counts[order])
        last = np.flatnonzero(values[1:] != values[:-1])
        fit = last[(below[last] >= k) & (total - below[last] >= k)]
        if len(fit):
            at = fit[np.argmin(np.abs(2 * below[fit] - total))]
            return int(column), int(values[at + 1])
    return None


def cut_into_groups(codes: np.ndarray, counts: np.ndarray, spans: np.ndarray, k: int) -> list[np.ndarray]:
    """The row numbers of each group: at least ``k`` counted rows, and no cut left that would keep that."""
    groups, todo = [], [np.arange(len(codes))]
    while todo:
        rows = todo.pop()
        cut = _cut(codes[rows], counts[rows], spans, k)
        if cut is None:
            groups.append(rows)
        else:
            above = codes[rows, cut[0]] >= cut[1]
            todo += [rows[above], rows[~above]]
    return groups


def first_cuts(codes: np.ndarray, counts: np.ndarray, spans: np.ndarray, most: int) -> list[tuple[int, int, int, int]]:
    """A tree of cuts down to parts of at most ``most`` sampled classes.

    Each node is (column, value, next node below the value, next node from it on);
    a next node of -1 - n is part n.
    """
    nodes: list[tuple[int, int, int, int]] = []
    parts = 0

    def grow(rows: np.ndarray) -> int:
        nonlocal parts
        cut = _cut(codes[rows], counts[rows], spans, max(1, most // 4)) if len(rows) > most else None
        if cut is None:
            parts += 1
            return -parts
        number = len(nodes)
        nodes.append((0, 0, 0, 0))
        above = codes[rows, cut[0]] >= cut[1]
        nodes[number] = (*cut, grow(rows[~above]), grow(rows[above]))
        return number

    grow(np.arange(len(codes)))
    return nodes


def _part_of(nodes: list[tuple[int, int, int, int]], codes: np.ndarray) -> np.ndarray:
    at = np.zeros(len(codes), np.int64) if nodes else np.full(len(codes), -1)
    table = np.array(nodes or [(0, 0, 0, 0)], np.int64)
    while (inner := at >= 0).any():
        node = table[at[inner]]
        above = codes[inner, node[:, 0]] >= node[:, 1]
        at[inner] = np.where(above, node[:, 3], node[:, 2])
    return -1 - at


def group_by_ranges(df: DataFrame, columns: Sequence[str], k: int, classes_per_task: int = CLASSES_PER_TASK) -> DataFrame:
    """One row per group of at least ``k`` rows: ``<column>_from`` and ``<column>_to`` of each column, and ``size``.

    Every row lies within the ranges of exactly one group, and no group could be
    cut at a value of one column into two groups of ``k`` rows. Null comes before
    all values, text is ordered by code point. Fails if there are fewer than ``k``
    rows.
    """
    columns = list(columns)
    require_columns(df, *columns)
    classes = staged(df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__veil_n")), "range-classes")
    total, found = classes.agg(F.coalesce(F.sum("__veil_n"), F.lit(0)), F.count(F.lit(1))).first()
    if total < k:
        raise ValueError(f"{total} rows can't form groups of {k}")
    coded, spans = classes, []
    codes = [f"__veil_code_{c}" for c in columns]
    for column, code in zip(columns, codes, strict=True):
        values = with_rank(classes.select(column).distinct(), [column], code, unique=True)
        spans.append(max(1, values.count() - 1))
        coded = join_small(coded, values, [column], null_safe=True)
    coded = staged(coded, "range-codes")
    widths = np.array(spans, float)

    nodes: list[tuple[int, int, int, int]] = []
    if found > classes_per_task:
        share = min(1.0, SAMPLE / found)
        drawn = F.xxhash64(*codes) / F.lit(2.0**64) + 0.5
        sample = coded.filter(drawn < share).select(*codes, "__veil_n").toPandas().to_numpy(np.int64)
        nodes = first_cuts(sample[:, :-1], np.ones(len(sample), np.int64), widths, max(4 * k, int(classes_per_task * share)))

    def place(batches):
        for batch in batches:
            found = np.column_stack([batch.column(c).to_numpy() for c in codes])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_part_of(nodes, found))],
                                             names=[*batch.schema.names, "__veil_part"])

    fields = [T.StructField(f"{c}_{end}", df.schema[c].dataType) for c in columns for end in ("from", "to")]

    def group(table: pa.Table) -> pa.Table:
        found = np.column_stack([table[c].to_numpy() for c in codes])
        counts = table["__veil_n"].to_numpy()
        groups = cut_into_groups(found, counts, widths, k)
        ends = []
        for n, column in enumerate(columns):
            for pick in (np.argmin, np.argmax):
                ends.append(table[column].take(pa.array([rows[pick(found[rows, n])] for rows in groups])))
        sizes = pa.array([int(counts[rows].sum()) for rows in groups], pa.int64())
        return pa.Table.from_arrays([*ends, sizes], names=[*[f.name for f in fields], "size"])

    placed = coded.mapInArrow(place, T.StructType([*coded.schema.fields, T.StructField("__veil_part", T.LongType())]))
    return placed.groupBy("__veil_part").applyInArrow(group, T.StructType([*fields, T.StructField("size", T.LongType())]))
