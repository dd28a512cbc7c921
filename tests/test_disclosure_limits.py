"""Generalization to k-anonymity, noisy counts, erasure and blurred names. All records are made up."""

import datetime as dt
import random
from collections import Counter
from itertools import product

import pytest

from sqlcheck import assert_same
from veil.common import work_dir
from veil.operators.generalizing import generalize_to_k
from veil.operators.noisy_counts import noisy_counts
from veil.plans import releases, sides
from veil.streaming.keyed_table import KeyedTable

UP = {"a": "ab", "b": "ab", "c": "cd", "d": "cd", "ab": "all", "cd": "all"}


def climb(value, level):
    if value is None or not level:
        return value
    for _ in range(level):
        value = UP.get(value)
    return value or "****"


def outline(spark):
    rows = [(n, lv, climb(n, lv)) for n in [*UP, "all"] for lv in range(3) if climb(n, lv) != "****"]
    return spark.createDataFrame(rows, "node string, level int, ancestor string")


@pytest.mark.parametrize("seed, percent", [(1, 0), (2, 5), (3, 10), (4, 30)])
def test_lowest_allowed_levels_match_brute_force(spark, seed, percent):
    rng = random.Random(seed)
    values = [*"aaaaaabbbcccd", None, "odd"]
    rows = [(i, rng.choice("FM"), rng.choice(values), rng.choice(values)) for i in range(150)]
    df = spark.createDataFrame(rows, "id long, g string, x string, y string")
    found = []
    for x, y in product(range(3), repeat=2):
        sizes = Counter((g, climb(a, x), climb(b, y)) for _, g, a, b in rows)
        rare = sum(n for n in sizes.values() if n < 4)
        if rare * 100 <= percent * len(rows):
            found.append((x + y, rare, x, y, sizes))
    side = outline(spark)
    if not found:
        with pytest.raises(ValueError):
            generalize_to_k(df, ["g", "x", "y"], {"x": side, "y": side}, 4, 2, percent)
        return
    _, rare, x, y, sizes = min(found, key=lambda f: f[:4])
    released, choice = generalize_to_k(df, ["g", "x", "y"], {"x": side, "y": side}, 4, 2, percent)
    assert (choice.levels, choice.rows, choice.withheld) == ({"x": x, "y": y}, 150, rare)
    assert Counter((r.g, r.x, r.y) for r in released.collect()) == {c: n for c, n in sizes.items() if n >= 4}


def test_generalized_release_matches_sql(spark, small_dir):
    assert_same(releases.generalized_release(spark, small_dir), small_dir, releases.GENERALIZED_RELEASE_SQL)


def test_register_release_matches_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(releases.register_release(spark, folder), folder, releases.REGISTER_RELEASE_SQL)


def test_empty_tables_are_not_released(spark):
    side = outline(spark)
    with pytest.raises(ValueError):
        generalize_to_k(spark.createDataFrame([], "g string, x string"), ["g", "x"], {"x": side})


def test_noise_has_the_promised_spread_and_every_cell_is_there(spark):
    cells = spark.range(4000).selectExpr("id as cell")
    rows = spark.range(9000).selectExpr("id as person", "if(id < 3000, id % 1000, id + 100000) as cell")
    noise = [r.noisy_records - (3 if r.cell < 1000 else 0) for r in noisy_counts(rows, cells, "person", scale=2.0).collect()]
    assert len(noise) == 4000 and len(set(noise)) == 4000
    assert abs(sum(noise) / 4000) < 0.25 and 1.7 < sum(map(abs, noise)) / 4000 < 2.3
    with pytest.raises(ValueError, match="several rows"):
        noisy_counts(rows.selectExpr("person % 10 as person", "cell"), cells, "person")


def test_district_counts_are_near_the_truth(spark, small_dir):
    out = releases.noisy_district_release(spark, small_dir).collect()
    assert len(out) == 50 * 4 and len({(r.district, r.period) for r in out}) == 200
    edges = {r.node: r.parent for r in sides.outline_edges(spark, small_dir).filter("outline = 'residence'").collect()}
    true = Counter((edges.get(r.residence), r.time) for r in sides.latest_patients(spark, small_dir).collect())
    gaps = [r.noisy_records - true[r.district, r.period] for r in out]
    assert max(map(abs, gaps)) < 30 and 0.5 < sum(map(abs, gaps)) / 200 < 1.5


def version(i, day, value):
    return (i, value, dt.datetime(2020, 1, day))


def test_erased_keys_stay_out_of_later_batches(spark):
    schema = "id long, v string, arrived_at timestamp_ntz"
    table = KeyedTable(spark, work_dir(spark, "erasure"), "id", "arrived_at")
    table.upsert(spark.createDataFrame([version(i, 1, "old") for i in range(5)], schema), 1)
    people = spark.createDataFrame([(1, "Ann", None), (3, "Ann", None), (4, "ann", None), (9, "Bo", 5)],
                                   "id long, name string, postcode int")
    for _ in range(2):  # the second time changes nothing
        left = releases.erase_persons(table, people, spark.createDataFrame([(1,), (77,), (9,)], "id long"))
        assert {r.id for r in left.collect()} == {0, 2, 4}
    batch = spark.createDataFrame([version(i, 2, "new") for i in (1, 2, 3, 6)], schema)
    table.upsert(batch, 2)
    table.upsert_pending(batch.selectExpr("*", "3 as batch"), "batch")
    assert {(r.id, r.v) for r in table.read().collect()} == {(0, "old"), (2, "new"), (4, "old"), (6, "new")}
    # What is still read or written for later reads holds no erased id.
    stored = {f"{table.path}/base/snapshot=1", f"{table.path}/log/batch=1"}
    assert set(table.superseded()) == stored
    assert not {1, 3} & {r.id for r in spark.read.parquet(f"{table.path}/log/batch=2", f"{table.path}/log/batch=3").collect()}


def test_noisy_counts_read_the_rows_once(spark):
    passed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch
    rows = spark.range(500).selectExpr("id as person", "id % 7 as cell").mapInArrow(count, "person long, cell long")
    assert noisy_counts(rows, spark.range(7).selectExpr("id as cell"), "person").count() == 7
    assert passed.value == 500
