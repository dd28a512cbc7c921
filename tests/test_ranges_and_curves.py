"""Groups released as ranges or means, and columns that single persons out. All records are made up."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from sqlcheck import assert_same
from veil.operators.curves import hilbert_positions, microaggregate_columns
from veil.operators.ranges import group_by_ranges
from veil.operators.risk import singled_out
from veil.plans import releases, reports, sides

K = 3


def low(value):
    """Null first, then numbers or text in order."""
    return (value is not None, value if value is not None else 0)


def within(row, group, columns):
    return all(low(group[f"{c}_from"]) <= low(row[c]) <= low(group[f"{c}_to"]) for c in columns)


@pytest.mark.parametrize("per_task", [50_000, 60])
def test_ranges_hold_every_row_once_and_cannot_be_cut(spark, per_task):
    rng = random.Random(per_task)
    rows = [(rng.choice(["F", "M", None, "é"]), rng.choice([0, 0, 0, None, *range(60)]), rng.choice("abcdefgh") * 2)
            for _ in range(900)] + [("F", 0, "aa")] * 300
    df = spark.createDataFrame(rows, "g string, age int, place string")
    columns = df.columns
    groups = group_by_ranges(df, columns, K, classes_per_task=per_task).collect()
    members = {n: [] for n in range(len(groups))}
    for row in df.collect():
        (home,) = [n for n, group in enumerate(groups) if within(row, group, columns)]
        members[home].append(row)
    assert len(groups) > 50
    for n, rows in members.items():
        assert len(rows) == groups[n].size >= K
        for c in columns:
            sizes = Counter(low(r[c]) for r in rows)
            below = np.cumsum([sizes[v] for v in sorted(sizes)])[:-1]
            assert not ((below >= K) & (len(rows) - below >= K)).any()


def test_too_few_rows_are_refused(spark):
    df = spark.createDataFrame([(1, 2), (2, 2)], "id long, v int")
    with pytest.raises(ValueError):
        group_by_ranges(df, ["v"], 3)
    with pytest.raises(ValueError):
        microaggregate_columns(df, ["v"], 3, "id")


def test_the_curve_visits_all_points_in_unit_steps():
    for dims, bits in ((1, 4), (2, 5), (3, 3)):
        points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
        places = hilbert_positions(points, bits)
        assert sorted(places) == list(range(len(points)))
        assert (np.abs(np.diff(points[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_means_of_two_columns_stay_close_to_both(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice([None, 0, rng.randrange(90)]), rng.gauss(0, 1e6)) for i in range(4003)]
    df = spark.createDataFrame(rows, "id long, age int, at double")
    out = {r.id: r for r in microaggregate_columns(df, ["age", "at"], 5, "id").collect()}
    assert len(out) == 4003 and set(Counter(r.at for r in out.values()).values()) <= set(range(5, 10))
    assert all((out[i].age is None) == (age is None) for i, age, _ in rows)
    for n, c in ((1, "age"), (2, "at")):
        values = np.array([r[n] for r in rows if r[n] is not None], float)
        means = np.array([out[r[0]][c] for r in rows if r[n] is not None])
        assert abs(values.sum() - means.sum()) < 1e-6 * np.abs(values).sum()
        assert ((values - means) ** 2).sum() < 0.02 * ((values - values.mean()) ** 2).sum()


def test_visits_are_averaged_to_the_microsecond(spark, small_dir):
    stored = {r.id: r for r in sides.latest_patients(spark, small_dir).collect()}
    groups = {}
    for row in releases.averaged_visits(spark, small_dir).collect():
        groups.setdefault(row.recorded_at, []).append(stored[row.id].recorded_at)
    assert sum(map(len, groups.values())) == len(stored)
    for mean, moments in groups.items():
        gaps = [(m - mean).total_seconds() for m in moments]
        assert len(gaps) >= 5 and abs(sum(gaps) / len(gaps)) <= 1.1e-6


def test_ranges_of_patients_are_narrow(spark, small_dir):
    groups = releases.ranged_release(spark, small_dir).collect()
    assert sum(g.size for g in groups) == sides.latest_patients(spark, small_dir).count()
    assert sum(g.size * (g.time_from == g.time_to) for g in groups) > 0.9 * sum(g.size for g in groups)


def test_singled_out_persons_match_brute_force(spark, small_dir):
    rng = random.Random(6)
    rows = [(rng.choice("ab"), rng.choice([1, 2, 3, None]), rng.choice([None, "x", "y", "z"])) for _ in range(25)]
    persons = set(rows)
    found = {r.columns: (r.singled_out, r.share) for r in singled_out(
        spark.createDataFrame(rows, "a string, b int, c string"), ["a", "b", "c"]).collect()}
    assert len(found) == 7
    for size in (1, 2, 3):
        for subset in combinations(range(3), size):
            counts = Counter(tuple(p[i] for i in subset) for p in persons)
            alone = sum(n == 1 for n in counts.values())
            assert found[",".join("abc"[i] for i in subset)] == (alone, alone / len(persons))
    assert_same(reports.identifying_columns(spark, small_dir), small_dir, reports.IDENTIFYING_COLUMNS_SQL)
    empty = singled_out(spark.createDataFrame([], "a string, b int"), ["a", "b"]).collect()
    assert {(r.singled_out, r.share) for r in empty} == {(0, None)}


@pytest.mark.parametrize("at_once", [8, 30])
def test_tables_too_large_for_one_pass_are_counted_column_by_column(spark, at_once):
    rng = random.Random(7)
    rows = [(rng.choice("ab"), rng.choice([1, 2, None, *range(9, 40)]), rng.choice([None, "x", "x", rng.choice("uvw") * 2]), n % 50)
            for n in range(120)]
    found = {r.columns: r.singled_out for r in singled_out(spark.createDataFrame(rows, "a string, b int, c string, d int"),
                                                           ["a", "b", "c"], ["a", "b", "c", "d"], at_once).collect()}
    assert len(found) == 7
    for subset in (s for size in (1, 2, 3) for s in combinations(range(3), size)):
        counts = Counter(tuple(p[i] for i in subset) for p in set(rows))
        assert found[",".join("abc"[i] for i in subset)] == sum(n == 1 for n in counts.values())
