"""Histories under pseudonyms, and registers linked through encodings. All persons are made up."""

import datetime as dt
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from veil.common import work_dir
from veil.plans.releases import link_registers
from veil.streaming.history_release import HistoryRelease

RECORD = "id long, arrived_at timestamp_ntz, recorded_at timestamp_ntz, age int"
START = dt.datetime(2015, 1, 1)


def history(spark, folder=None):
    folder = folder or work_dir(spark, "test-history")
    return folder, HistoryRelease(spark, f"{folder}/open", f"{folder}/private", "id", "arrived_at", ["age"],
                                  {"recorded_at": "recorded_on", "arrived_at": "arrived_on"})


def records(seed, n):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        arrived = START + dt.timedelta(hours=rng.randint(0, 20000))
        rows.append((rng.randint(1, 12), arrived, arrived - dt.timedelta(days=rng.randint(1, 90)), rng.choice([None, 5, 70])))
    # A record is known by person and arrival; some are delivered again.
    rows = sorted({r[:2]: r for r in rows}.values(), key=lambda r: r[1])
    return rows


def spans(released):
    """What a release says about each person, without the pseudonym and the person's own shift."""
    persons = {}
    for r in released:
        persons.setdefault(r.pseudonym, []).append(r)
    out = []
    for rows in persons.values():
        rows.sort(key=lambda r: r.version)
        first = rows[0].arrived_on
        out.append(tuple((r.version, r.age, (r.recorded_on - first).days, (r.arrived_on - first).days) for r in rows))
    return sorted(out, key=str)


def expected(rows):
    persons = {}
    for r in rows:
        persons.setdefault(r[0], []).append(r)
    day = lambda moment, first: (moment.date() - first.date()).days
    return sorted((tuple((n, r[3], day(r[2], own[0][1]), day(r[1], own[0][1])) for n, r in enumerate(own, 1))
                   for own in persons.values()), key=str)


def test_batches_give_one_history(spark):
    rows = records(1, 80)
    folder, table = history(spark)
    table.merge(spark.createDataFrame(rows[:30] + rows[5:20], RECORD))
    before = set(table.read().collect())
    assert spans(before) == expected(rows[:30])
    # The next batch repeats the last records of the one before, and a new session goes on where this one stopped.
    _, table = history(spark, folder)
    table.merge(spark.createDataFrame(rows[25:], RECORD))
    after = table.read().collect()
    assert before <= set(after) and len(after) == len(rows) and spans(after) == expected(rows)
    table.merge(spark.createDataFrame(rows, RECORD))
    table.merge(spark.createDataFrame([], RECORD))
    assert sorted(table.read().collect(), key=str) == sorted(after, key=str)
    assert table.read().columns == ["pseudonym", "version", "age", "recorded_on", "arrived_on"]


def test_a_stopped_run_is_written_anew(spark):
    rows = records(2, 40)
    folder, table = history(spark)
    table.merge(spark.createDataFrame(rows[:20], RECORD))
    # What a run leaves that stopped before its end: records without a mark.
    junk = spark.createDataFrame(rows[20:25], RECORD).withColumn("version", F.lit(99))
    junk.write.parquet(f"{folder}/private/seen/run=2")
    assert table.read().count() == 20
    table.merge(spark.createDataFrame(rows[20:], RECORD))
    assert spans(table.read().collect()) == expected(rows)


def test_private_state_must_lie_apart(spark):
    with pytest.raises(ValueError, match="private"):
        HistoryRelease(spark, "/x/open", "/x/open/private", "id", "arrived_at", [], {})


PERSON = "id long, name string, surname string, postcode int"


def pairs_of(*texts):
    out = set()
    for t in texts:
        t = "" if t is None else str(t).strip(" ").lower()
        out |= {t[i:i + 2] for i in range(len(t) - 1)}
    return out


def register(seed, n):
    rng = random.Random(seed)
    part = lambda k: "".join(rng.choice(["ba", "lor", "ti", "müs", "ken", "ra", "vo", "sel"]) for _ in range(k))
    surnames = [part(3).capitalize() for _ in range(40)]
    rows = [(i, part(2), rng.choice(surnames), rng.randint(10000, 10400)) for i in range(n)]
    rows += [(n, None, None, None), (n + 1, "A", "", None), (n + 2, " " + rows[0][1].upper(), rows[0][2] + " ", rows[0][3]),
             (n + 3, rows[1][1], None, rows[1][3]), (n + 4, "x" * 3000, "yz", 1), (n + 5, rows[2][1], rows[2][2], None)]
    return rows


def test_links_match_brute_force(spark):
    rows = register(4, 700)
    other = [(i + 10_000, a, b if b is None or len(b) < 3 else b[0] + b[2:], p) for i, a, b, p in rows]
    found = [tuple(r) for r in link_registers(spark.createDataFrame(rows, PERSON), spark.createDataFrame(other, PERSON), "k").collect()]
    ours, theirs = ({r[0]: pairs_of(*r[1:]) for r in rs} for rs in (rows, other))
    alike = {(i, j): 2 * len(a & b) / (len(a) + len(b)) for (i, a), (j, b) in product(ours.items(), theirs.items()) if a and b}
    wanted = {pair for pair, s in alike.items() if s >= 0.8}
    assert len(found) == len(set(found)) and len(wanted) > 600
    assert len(wanted & set(found)) >= 0.9 * len(wanted)
    assert sum(pair not in alike or alike[pair] < 0.7 for pair in found) <= 0.02 * len(found)


def test_a_run_shuffles_its_records_once(spark):
    rows = records(3, 60)
    _, table = history(spark)
    table.runs(), table._secret()
    spark.sparkContext.setJobGroup("one-run", "one run")
    table.merge(spark.createDataFrame(rows + rows[:9], RECORD))
    tracker = spark.sparkContext.statusTracker()
    stages = {s for j in tracker.getJobIdsForGroup("one-run") for s in tracker.getJobInfo(j).stageIds}
    spark.sparkContext.setJobGroup("", "")
    assert spans(table.read().collect()) == expected(rows)
    assert len(stages) <= 9
