"""Languages of held-out texts, and texts without any. All texts are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from veil.llm.languages import BITS, LanguageModel, document_languages, name_languages, presence_slots, train_languages

SYLLABLES = {"aa": ["lo", "mi", "ré", "ta"], "bb": ["sch", "ung", "ü", "kt"], "cc": ["が", "の", "を", "日"]}


def made_up(lang, n, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, made_up(lang, 1 + i % 90, i), lang) for i in range(300) for lang in SYLLABLES]
    return spark.createDataFrame([*rows, (1, None, "aa"), (2, "123", "dd"), (3, "lo", None), (None, "ré ta", "aa")],
                                 "doc_id long, text string, lang string")


def test_every_language_is_recognised(spark, labelled):
    model = train_languages(labelled, max_rows=300, max_landmarks=30)
    assert model.languages == ["aa", "bb", "cc"]
    new = [(made_up(lang, n, f"new{n}"), lang) for lang in SYLLABLES for n in (1, 2, 5, 50, 20_000)]
    odd = [(None, "und"), ("", "und"), ("12 + 4 = 16!", "und"), (" \n", "und"), ("ТА?", None)]
    docs = spark.createDataFrame([(t, w, 7.5) for t, w in [*new, *odd]], "text string, wanted string, Score double")
    out = name_languages(docs, model)
    assert out.columns == ["text", "wanted", "lang_pred", "score"]
    for row in out.collect():
        assert row.wanted in (None, row.lang_pred) and 0 <= row.score <= 1
    assert name_languages(docs.limit(0), model).count() == 0


def test_the_model_does_not_depend_on_how_rows_are_stored(labelled):
    one, other = (train_languages(rows, max_landmarks=9) for rows in (labelled, labelled.repartition(7)))
    assert np.allclose(one.coefficients, other.coefficients, atol=1e-4)


def test_without_labels_nothing_is_named(spark, labelled):
    model = train_languages(labelled.filter("lang is null"))
    assert {r.lang_pred for r in name_languages(labelled, model).collect()} == {"und"}


def test_similarity_is_the_share_of_common_ngrams():
    seen = np.zeros(1 << BITS, bool)
    texts = ["abc", "ABC!", "abd", "xyz"]
    slots = [presence_slots(t, seen) for t in texts]
    near = LanguageModel([], slots).similarities(slots)
    assert np.allclose(near.diagonal(), 1) and np.isclose(near[0, 1], 1)
    # Of " abd " and " abc ", with 12 - 1 distinct n-grams each, five are common: " ", "a", "b", " a", "ab", " ab".
    assert np.isclose(near[0, 2], 6 / 11) and near[0, 3] < 0.2 and not seen.any()


def test_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    out = document_languages(spark, small_dir).join(docs, "doc_id").filter("held_out and lang is not null")
    right, all_rows = out.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert all_rows > 20 and right >= 0.95 * all_rows
