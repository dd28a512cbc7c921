"""Spelling variants against a comparison of all pairs of words. All words are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from veil.llm.spelling_variants import group_variants, neighbour_codes, reduced_code

LETTERS = "abcdefgéüÿ"


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at:] == b[at + 1:] or a[at + 1:] == b[at + 1:] and len(a) == len(b)


def brute_force(texts, min_letters, min_count, ratio):
    runs = (re.findall("[A-Za-zÀ-ÿ]+", t or "") for t in texts)
    counts = Counter(re.sub("[A-Z]", lambda m: m.group().lower(), w) for words in runs for w in words)
    n = {w: c for w, c in counts.items() if len(w) >= min_letters and c >= min_count}
    near = {w: [x for x in n if one_edit_apart(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: b if b and n[b] >= ratio * n[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    texts = ["Colour " * 300 + "color colourł", None, "", "a1b colours colours", "x" * 3000 + " " + "x" * 2999]
    for _ in range(60):
        word = "".join(rng.choices(LETTERS, k=rng.randint(4, 9)))
        for times in (130, 20, 3, 1):  # chains of ever rarer variants
            texts.append(rng.choice([" ", "-", "\n", "7"]).join([word] * times))
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice(LETTERS) + word[at:],
                               word[:at] + rng.choice(LETTERS) + word[at + 1:]])
    return texts


@pytest.mark.parametrize("ratio", [2, 5])
def test_variants_match_brute_force(spark, texts, ratio):
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, Word string")
    out = group_variants(docs, "text", min_letters=3, min_count=1, ratio=ratio)
    assert out.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = {tuple(r) for r in out.collect()}
    assert got == brute_force(texts, 3, 1, ratio)
    assert any(form and root != form for _, form, root, *_ in got)


def test_repeated_rows_count_again_and_empty_tables_have_no_words(spark):
    docs = spark.createDataFrame([("planet planets",)] * 5 + [(None,)], "text string")
    assert {tuple(r) for r in group_variants(docs).collect()} == {
        ("planet", None, "planet", 5, 1, None), ("planets", None, "planets", 5, 1, None)}
    assert group_variants(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        group_variants(docs, ratio=1)


def test_every_edit_is_in_the_neighbourhood():
    rng = random.Random(2)
    for _ in range(300):
        word = "".join(rng.choices(LETTERS, k=rng.randint(1, 12)))
        codes = neighbour_codes(word)
        at = rng.randrange(len(word))
        for other in (word[:at] + word[at + 1:], word[:at] + "q" + word[at:], word + "é", word[:at] + "ß" + word[at + 1:]):
            assert np.isin(reduced_code(other).sum(), codes)


def test_forms_are_followed_without_broadcasts_or_growing_plans(spark, texts):
    docs = spark.createDataFrame([(t,) for t in [*texts, "planet " * 20_000]], "text string")
    plan = group_variants(docs, min_letters=3, min_count=1, ratio=2)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 1 and "Broadcast" not in plan
