"""Rows held back until their class is large enough, for any split into batches. All rows are made up."""

import random
from collections import Counter, defaultdict

import pytest

from veil.common import work_dir
from veil.streaming.held_release import start_held_release

SCHEMA = "id long, a string, b int"


def made_up_rows():
    rng = random.Random(3)
    rows = [(rng.randrange(40), rng.choice(["x", "y", None, ""]), rng.choice([1, 2, 3, 4, None, *range(10, 40)])) for _ in range(400)]
    return rows + [(1, "hot", 1), (2, "hot", 1), (3, "hot", 1)] * 3000 + [(5, "one", 1)] * 50 + [(None, "none", 1)] * 5


@pytest.mark.parametrize("batches", [1, 3])
def test_final_release_does_not_depend_on_batches(spark, batches):
    rows = made_up_rows()
    persons, sizes = defaultdict(set), Counter()
    for i, a, b in rows:
        persons[a, b] |= {i} - {None}
        sizes[a, b] += 1
    wanted = {(a, None if b is None else str(b)): n for (a, b), n in sizes.items() if len(persons[a, b]) >= 3}

    folder = work_dir(spark, "held")
    random.Random(batches).shuffle(rows)
    before = 0
    for n in range(batches):  # the query is stopped and resumed between batches
        spark.createDataFrame(rows[n::batches], SCHEMA).write.mode("append").parquet(f"{folder}/feed")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{folder}/feed")
        start_held_release(stream, ["a", "b"], f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
        released = spark.read.parquet(f"{folder}/out")
        assert released.columns == ["a", "b"] and released.count() > before
        before = released.count()
    assert Counter(map(tuple, released.collect())) == wanted
