"""Held-out toxicity labels in every language, and cleaning stages on odd rows. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from veil.common import work_dir
from veil.llm import toxicity
from veil.llm.jaccard_join import one_of_each
from veil.llm.leaked_items import drop_test_leaks, find_test_leaks


def made_up(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgimnorstu", k=rng.randint(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """A repeated row, a null id and text, an empty text, and columns named like those the stages work with."""
    base = made_up(1)
    texts = [(1, base), (1, base), (2, base), (3, made_up(3)), (4, None), (5, ""), (None, made_up(6)), (7, made_up(7) + " x")]
    return spark.createDataFrame([(i, t, 7.5, "kept", ["a"]) for i, t in texts],
                                 "doc_id long, text string, Score double, score_note string, leaks array<string>")


def test_toxic_texts_are_found_in_every_language(spark, small_dir):
    tables = small_dir.replace("sf0.001", "sf0.1")
    scored = toxicity.document_toxicity(spark, tables).filter("held_out")
    known = (scored.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
             .join(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang"), "doc_id"))
    by_lang = known.groupBy("lang").agg(F.sum("toxic").alias("toxic"), F.sum("predicted").alias("predicted"),
                                        F.sum(F.col("toxic") * F.col("predicted")).alias("both")).collect()
    assert len(by_lang) == 4
    for row in by_lang:
        assert row.both >= 0.9 * row.toxic > 5, row
    assert sum(r.both for r in by_lang) >= 0.95 * sum(r.predicted for r in by_lang)


def test_toxic_rows_go_and_columns_stay(spark, docs):
    folder = work_dir(spark, "test-labels")
    insult = "zzkrx qqwv " * 20  # stands for an insult
    rows = docs.union(spark.createDataFrame([(100 + i, made_up(i) + insult, 7.5, "kept", ["a"]) for i in range(30)], docs.schema))
    clean = spark.createDataFrame([(200 + i, made_up(500 + i), 7.5, "kept", ["a"]) for i in range(30)], docs.schema)
    labels = [(i, int(i < 200)) for i in [*range(100, 130), *range(200, 230)]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    out = toxicity.drop_toxic(spark, rows.union(clean), folder)
    assert out.columns == docs.columns and {r.Score for r in out.collect()} == {7.5}
    assert out.filter("doc_id between 100 and 129").count() == 0 and out.count() == docs.count() + 30
    assert toxicity.drop_toxic(spark, docs.limit(0), folder).count() == 0


def test_one_row_of_each_group_stays(docs):
    out = one_of_each(docs)
    assert out.columns == docs.columns
    assert sorted(str(r.doc_id) for r in out.collect()) == ["1", "3", "4", "5", "7", "None"]
    assert one_of_each(docs.limit(0)).count() == 0


def test_rows_with_test_items_go_and_columns_stay(spark, docs):
    items = spark.createDataFrame([(1, made_up(3)), (2, None)], "item_id long, text string")
    out = drop_test_leaks(docs, items)
    assert out.columns == docs.columns and {tuple(r.leaks) for r in out.collect()} == {("a",)}
    assert sorted(str(r.doc_id) for r in out.collect()) == ["1", "1", "2", "4", "5", "7", "None"]
    assert drop_test_leaks(docs.limit(0), items).count() == 0


def test_short_items_and_scripts_without_blanks_are_found(spark):
    items = [(1, "What is the capital of Veldor? Marnholm."), (2, "Yes."), (3, "維爾多的首都是哪裡？馬恩霍姆。"),
             (4, "Why? Because."), (4, "why, BECAUSE"), (5, made_up(5, 30)), (6, None), (7, "?!")]
    texts = {10: "x what is the capital of veldor - MARNHOLM, they said", 11: "what is the capital of veldor marnholmish yes",
             12: "他問：維爾多的首都是哪裡？馬恩霍姆。然後走了", 13: "Yes. Why because", 14: f"a {made_up(5, 30)} b why because", 15: None, 16: ""}
    table = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    wanted = {10: [1], 11: [], 12: [3], 13: [4, 4], 14: [4, 4, 5], 15: [], 16: []}
    found = find_test_leaks(docs, table).collect()
    assert {r.doc_id: [leak.item_id for leak in r.leaks] for r in found} == wanted
    in_blocks = find_test_leaks(docs, table, block_items=2).collect()
    assert {r.doc_id: sorted({leak.item_id for leak in r.leaks}) for r in in_blocks} == {i: sorted(set(w)) for i, w in wanted.items()}
