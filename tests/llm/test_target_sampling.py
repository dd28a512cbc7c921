"""Drawing texts like a target, against a plain version of the same arithmetic. All texts are made up."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from veil.llm.target_sampling import cutoff, documents_like_benchmark, draw_like_target, feature_buckets

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute_force(docs, target, percent, buckets, longest, min_words, seed):
    def features(text):
        words = words_of(text)
        return [crc32(" ".join(words[i:i + k]).encode()) % buckets
                for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
    s, t = (Counter(b for text in texts for b in features(text)) for texts in ([d[1] for d in docs], target))
    all_s, all_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    out = []
    for doc_id, text in docs:
        drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in features(text))
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        out.append([doc_id, len(features(text)), weight, weight + noise, None, len(words_of(text))])
    fit = sorted((r for r in out if r[5] >= min_words), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for place, row in enumerate(fit[:percent * len(fit) // 100]):
        row[4] = place + 1
    return sorted(map(str, (r[:5] for r in out)))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary = ["Alpha", "beta", "über", "x9", "the", "of", "ÉTÉ", "Zulu", "nine", "日本"]
    texts = [rng.choice(" -\n_").join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(400)]
    # Null and empty texts, a null id, repeated rows and one very long text.
    return [*enumerate(texts), (400, None), (401, ""), (None, texts[3]), (7, texts[7]), (7, texts[7]),
            (402, "alpha zulu " * 60_000)]


@pytest.mark.parametrize("percent, longest", [(10, 1), (37, 2), (100, 1), (0, 1)])
def test_draws_match_brute_force(spark, rows, percent, longest):
    target = ["alpha alpha zulu", "über 9", None]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, Score string, rank string")
    out = draw_like_target(docs, spark.createDataFrame([(t,) for t in target], "text string"),
                           percent, buckets=500, longest=longest)
    got = [[r.doc_id, r.n_features, r.weight, r.score, r["rank"]] for r in out.collect()]
    assert sorted(map(str, got)) == brute_force(rows, target, percent, 500, longest, 20, 2024)


def test_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert draw_like_target(docs.limit(0), docs.select("text")).count() == 0
    assert draw_like_target(docs, docs.select("text").limit(0)).filter("rank is not null").count() > 0


def test_the_bracket_widens_until_it_holds_the_cutoff(spark):
    # Half of the rows share one score, so a narrow bracket misses most of the cutoffs.
    scores = [5] * 500 + list(range(1000, 1500))
    docs = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "doc_id long, score long")
    order = sorted(enumerate(scores), key=lambda r: (-r[1], r[0]))
    for wanted in (1, 250, 500, 501, 777, 1000):
        doc_id, score = order[wanted - 1]
        assert cutoff(docs, "doc_id", wanted, 1000, margin=1e-6) == (score, doc_id)


def test_words_end_at_ascii_marks_only():
    assert feature_buckets("A_b-9 Ü x\x7f", 10)[0] == len(words_of("A_b-9 Ü x\x7f")) == 4


def test_documents_like_benchmark(spark, small_dir):
    out = documents_like_benchmark(spark, small_dir)
    assert out.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    ranks = sorted(r["rank"] for r in out.collect() if r["rank"])
    assert ranks == list(range(1, len(ranks) + 1)) and ranks
