"""Disclosure-risk reports: small classes, generalization lattices, lost cells,
repeated persons, unplaceable values and attribute inference.

Every report starts from one aggregation of the data into quasi-identifier
classes (a partial aggregate, so hot classes shrink map-side) and does the
rest of its work on that much smaller class table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil import MARKER
from veil.common import require_columns, staged
from veil.operators.joins import join_small

# Rows grouped by all column subsets in one pass, and rows that a task counts in its memory.
AT_ONCE = 500_000
ROWS_PER_TASK = 250_000
_PERSONS = "__veil_persons"


def class_sizes(df: DataFrame, quasi: Sequence[str]) -> DataFrame:
    """Rows per distinct quasi-identifier combination (null a value of its own)."""
    require_columns(df, *quasi)
    return df.groupBy(*quasi).agg(F.count(F.lit(1)).alias("rows"))


def reidentification_risk(df: DataFrame, quasi: Sequence[str], ks: Sequence[int] = (2, 3, 5, 10)) -> DataFrame:
    """For each ``k``: classes below ``k``, rows in them, and their share of all rows."""
    classes = class_sizes(df, quasi)
    aggs = [F.sum("rows").alias("n")]
    for k in ks:
        small = F.col("rows") < F.lit(int(k))
        aggs.append(F.count(F.when(small, 1)).alias(f"c{k}"))
        aggs.append(F.coalesce(F.sum(F.when(small, F.col("rows"))), F.lit(0)).alias(f"r{k}"))
    totals = classes.agg(*aggs)
    per_k = F.explode(F.array(*[
        F.struct(F.lit(int(k)).alias("k"), F.col(f"c{k}").alias("classes_below_k"), F.col(f"r{k}").alias("rows_below_k"))
        for k in ks
    ])).alias("x")
    return totals.select("n", per_k).select(
        F.col("x.k").cast("int").alias("k"),
        F.col("x.classes_below_k").cast("bigint").alias("classes_below_k"),
        F.col("x.rows_below_k").cast("bigint").alias("rows_below_k"),
        (F.col("x.rows_below_k") / F.col("n")).cast("double").alias("share_below_k"),
    )


def _levels_table(ancestors: DataFrame, max_level: int) -> DataFrame:
    """One row per outline node with its ancestor at each level 1..max_level."""
    return ancestors.groupBy("node").agg(
        *[F.max(F.when(F.col("level") == lv, F.col("ancestor"))).alias(f"l{lv}") for lv in range(1, max_level + 1)]
    )


def generalization_lattice(
    df: DataFrame,
    quasi: Sequence[str],
    hierarchies: dict[str, DataFrame],
    max_level: int = 3,
    k: int = 5,
    marker: str = MARKER,
) -> DataFrame:
    """Distance from ``k``-anonymity for every combination of generalization levels.

    ``hierarchies`` maps a quasi-identifier to its outline's ``(node, level,
    ancestor)`` table. For each column a level from 0 to ``max_level`` is
    chosen; level 0 keeps the value, a higher level replaces it by its
    ancestor (the marker for a value that is not a label or lacks that many
    ancestors). One row per level combination: ``classes``, ``min_class``
    and ``rows_below_k``. The data is aggregated once into classes; every
    combination is computed from that class table.
    """
    cols = list(hierarchies)
    classes = class_sizes(df.select(*[F.col(c).cast("string").alias(c) if c in cols else F.col(c) for c in quasi]),
                          quasi)
    for c in cols:
        key, prefix = f"__veil_node_{c}", f"__veil_anc_{c}_"
        levels = _levels_table(hierarchies[c], max_level)
        levels = levels.select(F.col("node").alias(key), *[F.col(f"l{lv}").alias(f"{prefix}{lv}")
                                                           for lv in range(1, max_level + 1)])
        joined = join_small(classes.withColumn(key, F.col(c)), levels, [key], how="left").drop(key)
        options = [F.struct(F.lit(0).alias("lv"), F.col(c).alias("v"))]
        for lv in range(1, max_level + 1):
            v = F.when(F.col(c).isNull(), F.lit(None).cast("string")).otherwise(
                F.coalesce(F.col(f"{prefix}{lv}"), F.lit(marker)))
            options.append(F.struct(F.lit(lv).alias("lv"), v.alias("v")))
        kept = [x for x in joined.columns if x != c and not x.startswith(prefix)]
        classes = joined.select(*kept, F.explode(F.array(*options)).alias("__veil_o")).select(
            *kept, F.col("__veil_o.lv").alias(f"__veil_lv_{c}"), F.col("__veil_o.v").alias(c))
    lv_cols = [f"__veil_lv_{c}" for c in cols]
    regrouped = classes.groupBy(*lv_cols, *quasi).agg(F.sum("rows").alias("rows"))
    report = regrouped.groupBy(*lv_cols).agg(
        F.count(F.lit(1)).alias("classes"),
        F.min("rows").alias("min_class"),
        F.coalesce(F.sum(F.when(F.col("rows") < F.lit(int(k)), F.col("rows"))), F.lit(0)).alias("rows_below_k"),
    )
    return report.select(
        *[F.col(f"__veil_lv_{c}").cast("int").alias(f"{c}_level") for c in cols],
        F.col("classes").cast("bigint"), F.col("min_class").cast("bigint"), F.col("rows_below_k").cast("bigint"),
    )


def suppression_loss(released: DataFrame, quasi: Sequence[str], marker: str = MARKER) -> DataFrame:
    """Cells suppressed per quasi-identifier in a cluster release with a ``size`` column."""
    require_columns(released, "size", *quasi)
    aggs = [F.sum("size").alias("n")] + [
        F.coalesce(F.sum(F.when(F.col(c) == F.lit(marker), F.col("size"))), F.lit(0)).alias(c) for c in quasi
    ]
    totals = released.agg(*aggs)
    per = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cells")) for c in quasi]))
    return totals.select("n", per.alias("x")).select(
        F.col("x.column_name").alias("column_name"),
        F.col("x.cells").cast("bigint").alias("suppressed_cells"),
        (F.col("x.cells") / F.col("n")).cast("double").alias("share"),
    )


def repeated_persons(df: DataFrame, id_col: str, attrs: Sequence[str]) -> DataFrame:
    """Persons registered more than once: groups of equal ``attrs`` with 2+ ids.

    Returns the attributes, ``ids`` (ascending) and ``copies``. The id list is
    the report itself, so it holds every id of a group.
    """
    require_columns(df, id_col, *attrs)
    groups = df.groupBy(*attrs).agg(
        F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list(id_col)).alias("ids")
    )
    return groups.filter(F.col("copies") >= 2).select(*attrs, "ids", "copies")


def unplaceable_values(df: DataFrame, column: str, labels: DataFrame, source_table: str) -> DataFrame:
    """Non-null values of ``column`` that are not exactly a label, with row counts."""
    require_columns(df, column)
    values = df.select(F.col(column).cast("string").alias("value")).filter(F.col("value").isNotNull())
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    side = labels.select(F.col("node").alias("value")).distinct()
    missing = join_small(counts, side.withColumn("__veil_hit", F.lit(True)), ["value"], how="left")
    return missing.filter(F.col("__veil_hit").isNull()).select(
        F.lit(source_table).alias("source_table"), F.lit(column).alias("source_column"), "value",
        F.col("rows").cast("bigint"),
    )


def l_diversity(df: DataFrame, quasi: Sequence[str], sensitive: str, ls: Sequence[int] = (2, 3)) -> DataFrame:
    """For each ``l``: classes whose sensitive column has fewer than ``l`` distinct values.

    A class of equal quasi-identifiers that shows only one stay period (say)
    reveals it for every member, however many members it has. Distinct
    values count null as a value. Returns ``(l, classes_below_l,
    rows_below_l, share_below_l)``. Per class, distinct values come from one
    aggregation of (class, value) pairs, so no class is gathered in one place.
    """
    require_columns(df, *quasi, sensitive)
    pairs = df.groupBy(*quasi, sensitive).agg(F.count(F.lit(1)).alias("rows"))
    classes = pairs.groupBy(*quasi).agg(F.count(F.lit(1)).alias("values"), F.sum("rows").alias("rows"))
    aggs = [F.sum("rows").alias("n")]
    for lv in ls:
        low = F.col("values") < F.lit(int(lv))
        aggs.append(F.count(F.when(low, 1)).alias(f"c{lv}"))
        aggs.append(F.coalesce(F.sum(F.when(low, F.col("rows"))), F.lit(0)).alias(f"r{lv}"))
    totals = classes.agg(*aggs)
    per_l = F.explode(F.array(*[
        F.struct(F.lit(int(lv)).alias("l"), F.col(f"c{lv}").alias("c"), F.col(f"r{lv}").alias("r")) for lv in ls
    ])).alias("x")
    return totals.select("n", per_l).select(
        F.col("x.l").cast("int").alias("l"),
        F.col("x.c").cast("bigint").alias("classes_below_l"),
        F.col("x.r").cast("bigint").alias("rows_below_l"),
        (F.col("x.r") / F.col("n")).cast("double").alias("share_below_l"),
    )


def singled_out(df: DataFrame, columns: Sequence[str], person: Sequence[str] | None = None,
                at_once: int = AT_ONCE) -> DataFrame:
    """For every non-empty subset of ``columns``, the persons whose values no other person has.

    Persons are the distinct combinations of ``person`` (default: ``columns``), two
    nulls being equal. One row per subset: ``columns`` (names in the given order,
    joined by commas), ``singled_out`` and ``share`` (null without persons).

    Up to ``at_once`` rows are grouped by all subsets in one pass. A larger table is
    first dealt out by its most varied column, so that all subsets with this column
    are counted where the rows lie. The others need only the remaining columns,
    whose equal rows are merged.
    """
    columns = list(columns)
    require_columns(df, *columns, *(person or []))
    persons = df.select(*(person or columns)).distinct().groupBy(*columns).agg(F.count(F.lit(1)).alias(_PERSONS))
    rows = staged(persons, "persons")
    kinds = [F.approx_count_distinct(c) for c in columns]
    size, total, *varied = rows.agg(F.count(F.lit(1)), F.sum(_PERSONS), *kinds).first()
    bits = {c: 1 << (len(columns) - 1 - i) for i, c in enumerate(columns)}
    left = [c for _, c in sorted(zip(varied, columns, strict=True), key=lambda x: -x[0])]
    found = []
    while left and size > at_once:
        found += _alone_with_first(rows, left, bits, size, at_once)
        left = left[1:]
        if left:
            rows = staged(rows.groupBy(*left).agg(F.sum(_PERSONS).alias(_PERSONS)), "persons")
            size = rows.count()
    if left:
        found.append(_alone_in_sets(rows, left, _subsets(left), bits))
    alone = reduce(DataFrame.unionByName, found).groupBy("missing").agg(F.sum("alone").alias("singled_out"))
    names = [(missing, ",".join(c for n, c in enumerate(columns) if n in kept)) for missing, kept in column_subsets(len(columns))]
    listed = df.sparkSession.createDataFrame(names, "missing bigint, columns string")
    counts = F.coalesce("singled_out", F.lit(0))
    return listed.join(alone, "missing", "left").select(
        "columns", counts.alias("singled_out"), (counts / F.lit(total or None).cast("bigint")).alias("share"))


def _subsets(columns: Sequence[str]) -> list[list[str]]:
    return [list(s) for n in range(1, len(columns) + 1) for s in combinations(columns, n)]


def _alone_in_sets(rows: DataFrame, columns: Sequence[str], sets: list[list[str]], bits: dict[str, int]) -> DataFrame:
    """Persons ``alone`` in their group for each of ``sets``, named by the ``missing`` columns' bits."""
    missing = sum((F.grouping(c).cast("bigint") * bits[c] for c in columns), F.lit(sum(bits.values()) - sum(bits[c] for c in columns)))
    groups = rows.groupingSets(sets, *columns).agg(missing.alias("missing"), F.sum(_PERSONS).alias("n"))
    return groups.groupBy("missing").agg(F.count_if(F.col("n") == 1).alias("alone"))


def _alone_with_first(rows: DataFrame, columns: Sequence[str], bits: dict[str, int], size: int, at_once: int) -> list[DataFrame]:
    """As ``_alone_in_sets``, for all subsets with the first of ``columns``, whose equal values come to one task.

    Values that more than ``at_once`` rows have are left to grouping.
    """
    first, others = columns[0], columns[1:]
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(size / ROWS_PER_TASK))
    common = rows.groupBy(first).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > at_once).select(first)
    found = []
    if not common.isEmpty():
        often = join_small(rows, common, [first], null_safe=True, how="left_semi")
        found.append(_alone_in_sets(often, columns, [[first], *([first, *s] for s in _subsets(others))], bits))
        rows = join_small(rows, common, [first], null_safe=True, how="left_anti")
    every = sum(bits.values())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        codes = [table[c].chunk(0).dictionary_encode(null_encoding="encode").indices.to_numpy().astype(np.int64) for c in columns]
        alone = {}

        def add(column: int, group: np.ndarray, at: np.ndarray, missing: int, before: int) -> None:
            """Split the groups of the rows ``at`` by one more column. Who is alone stays alone with further columns."""
            missing -= bits[columns[column]]
            key = group * (codes[column].max() + 1) + codes[column][at]
            order = np.argsort(key)
            begins = np.diff(key[order], prepend=-1) != 0
            shared = ~(begins & np.append(begins[1:], True))
            alone[missing] = before + len(at) - int(shared.sum())
            group, at = np.cumsum(begins)[shared], at[order[shared]]
            for further in range(column + 1, len(columns)):
                add(further, group, at, missing, alone[missing])

        # Rows that stand for several persons count as two, so that they are never alone.
        at = np.repeat(np.arange(table.num_rows), np.minimum(table[_PERSONS].to_numpy(), 2))
        add(0, np.zeros(len(at), np.int64), at, every, 0)
        yield pa.RecordBatch.from_pydict({"missing": list(alone), "alone": list(alone.values())})

    return [*found, rows.repartition(tasks, first).mapInArrow(count, "missing bigint, alone bigint")]


def column_subsets(n: int) -> list[tuple[int, set[int]]]:
    """Each non-empty subset of ``n`` columns with its grouping id, which has a bit for every column left out."""
    return [(missing, {i for i in range(n) if not missing >> (n - 1 - i) & 1}) for missing in range((1 << n) - 1)]
