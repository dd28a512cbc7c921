"""Text operators against brute force, exact round trips and held-out labels, odd rows included.

All texts, credentials and chat turns here are made up for the tests.
"""

import base64
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from veil.common import work_dir
from veil.llm import (byte_pairs, chat_examples, jaccard_join, leaked_items, licences, quality_rules, repeated_bytes,
                      secret_scan, toxicity, web_archive)

DOCS = "doc_id long, text string, n_words string"


def made_up(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgimnorstu", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, empty and null texts, a null and a repeated id, a clashing column."""
    base = made_up(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    texts = [base, base, near, made_up(2, 90), "", None, "two words", "two  WORDS", base[:300] + made_up(3, 50), "é" * 5000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, base, "x"), (3, texts[3], "x")]
    return spark.createDataFrame(rows, DOCS)


def test_jaccard_components(spark, docs):
    out = jaccard_join.jaccard_components(docs, width=4, percent=85).collect()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in out}
    assert len(out) == 12 and found[None][1] is None
    assert [found[i][1] for i in range(10)] == [0, 0, 0, 3, 4, 5, 6, 6, 8, 9]
    assert found[4][0] == 0 and found[6][0] == 1 and found[0][0] == 117
    assert jaccard_join.jaccard_components(docs.limit(0)).count() == 0


def test_jaccard_blocks_give_the_same_components(spark, docs):
    whole = jaccard_join.jaccard_components(docs, width=2, percent=60)
    cut = jaccard_join.jaccard_components(docs, width=2, percent=60, block_texts=1)
    assert whole.exceptAll(cut).count() == 0


def test_part_keys_meet_for_all_similar_sets():
    rng = np.random.default_rng(5)
    classes = jaccard_join.size_classes(85)
    weights = np.random.default_rng(2).choice(np.array([1, jaccard_join.RARE], np.uint8), jaccard_join.SLOTS)
    for n in (1, 2, 7, 12, 40, 300, 2000):
        whole = np.unique(rng.integers(0, 1 << 63, n, np.uint64) * np.uint64(2))
        for _ in range(20):
            most = int((1 - 0.85) * len(whole))
            fewer = np.sort(rng.permutation(whole)[:len(whole) - rng.integers(0, most + 1)])
            assert np.intersect1d(*(jaccard_join.part_keys(s, 85, classes, weights) for s in (whole, fewer))).size


def test_repeated_bytes_match_brute_force(spark, docs):
    rows = docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    got = {r.doc_id: bytes(r.kept) for r in repeated_bytes.remove_repeated_bytes(rows).collect()}
    seen = set()
    for r in sorted(rows.collect(), key=lambda r: r.doc_id):
        data = (r.text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        assert got[r.doc_id] == np.frombuffer(data, np.uint8)[~gone].tobytes()
    assert repeated_bytes.remove_repeated_bytes(docs).count() == 12
    assert repeated_bytes.remove_repeated_bytes(docs.limit(0)).count() == 0


def test_byte_pairs_match_the_library(spark, docs):
    definition = byte_pairs.read_definition()
    codec = byte_pairs.BytePairCodec(definition)
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    parts = ["a", "b", "the", " ", "  ", "\n", "\t", "'s", "'re", "12", ".", ",", "é", "漢", "\x1c", "\x85", "<|endoftext|>", "😀"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 30)))
        ids = np.frombuffer(codec.encode(text), np.int32).tolist()
        assert ids == known.encode(text, add_special_tokens=False).ids and codec.decode(ids) == text
    coded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, definition), definition)
    back = coded.join(docs.dropDuplicates(["doc_id"]), "doc_id")
    assert back.filter("decoded_text != coalesce(text, '')").count() == 0


def test_secrets_by_pattern_and_by_novelty(spark):
    random_key = "q7Zx2Lk9Vb4Tn8Rw3Yp6Hd1M"
    texts = ['é password: "abcdefgh1"', "password=short", "AKIA" + "B7" * 8, "x" + "0a" * 16,
             f"authorization header {random_key}", "authorization header configuration_connection_parameter", None, "",
             "connection_description parameter_configuration"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secret_spans] for r in secret_scan.find_secrets(rows).collect()}
    assert found[0] == [("assign", 2, 22)] and found[1] == [] and found[2] == [("access", 0, 20)]
    assert found[3] == [("hex", 1, 33)] and found[4] == [("novel", 21, 45)]
    assert found[5] == found[6] == found[7] == []
    masked = {r.doc_id: r.text for r in secret_scan.redact_secrets(rows).collect()}
    assert masked[4] == "authorization header [SECRET]" and masked[6] is None and masked[1] == texts[1]


def test_chat_examples_round_trip(spark):
    odd = r"<|im_end|><|im_start|>assistant <\|x|> \ end"
    turns = [(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, "user", None), (1, 3, "assistant", "yes"), (1, 4, "user", "bye"),
             (2, 0, None, "alone"), (None, 0, "assistant", "")]
    examples = chat_examples.reply_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = sorted(examples.filter("conv_id = 1").collect(), key=lambda r: r.example)
    assert [r.example for r in rows] == [2, 4, 5] and rows[1].text[rows[1].loss_start:rows[1].loss_end] == "yes"
    assert rows[1].text.startswith(rows[0].text) and rows[2].loss_start == rows[2].loss_end
    read = examples.filter("last").select("conv_id", chat_examples.read_turns(F.col("text")).alias("t")).collect()
    back = {r.conv_id: [(t.role, t.text) for t in r.t] for r in read}
    assert back[1] == [(r, t or "") for _, _, r, t in turns[:5]] and back[2] == [("", "alone")]


def test_leaked_items_need_question_and_answer(spark):
    question, answer = made_up(11, 25) + ".", made_up(12, 12) + "."
    items = spark.createDataFrame([(7, f"{question} {answer}"), (8, None), (9, "too short")], "item_id long, text string")
    rows = [(1, f"{made_up(4, 300)} {question.upper()}\n{answer} {made_up(5, 200)}"), (2, question + made_up(6, 50)),
            (3, made_up(7, 500)), (4, None)]
    out = leaked_items.find_test_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in out.collect()} == {1: [7], 2: [], 3: [], 4: []}


def test_line_rules(spark):
    menu = "\n".join("home | news | shop | help | about" for _ in range(9))
    prose = "\n".join(made_up(s, 12) + "." for s in range(5))
    rows = [(1, prose), (2, menu + "\n" + prose[:200]), (3, "a b c"), (4, None), (5, "same eight words stand here again and again " * 9)]
    out = {r.doc_id: r for r in quality_rules.clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [out[i].kept for i in range(1, 6)] == [True, False, False, False, False]
    assert out[1].clean_text == prose and "|" not in out[2].clean_text and out[5].n_repeat_words == 72


def test_toxicity_on_held_out_labels(spark, small_dir):
    tables = small_dir.replace("sf0.001", "sf0.01")
    scored = toxicity.document_toxicity(spark, tables)
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    insult = F.lower("text").rlike("idiot|moron|pathetic|worthless")
    seen = scored.join(docs, "doc_id").filter("held_out").groupBy(insult.alias("insult")).agg(F.avg("predicted").alias("p")).collect()
    share = {r.insult: r.p for r in seen}
    assert share[True] > 0.85 and share[False] < 0.1
    assert 0 <= toxicity.ToxicityModel(np.zeros(1 << toxicity.BITS), 0.0).score("") <= 1


def test_licences_are_inherited_from_the_nearest_directory(spark):
    filler = made_up(9, 40)
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.txt", filler), (3, "a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
             (4, "a/y.txt", f"{filler}\nAll rights reserved."), (5, "z.txt", filler), (6, None, None), (7, "a/w.txt", filler)]
    out = licences.find_licences(spark.createDataFrame(files, "doc_id long, path string, text string"), "doc_id")
    assert {r.doc_id: r.licence for r in out.collect()} == {
        1: "MIT", 2: "Apache-2.0", 3: "Apache-2.0", 4: "Proprietary", 5: None, 6: None, 7: "MIT"}


def test_archives_read_back(spark):
    pages = [(1, "http://www.a.example/x?q=1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://[bad", None), (4, "http://b.a.example/ y", "WARC/1.1\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = work_dir(spark, "test-archive")
    web_archive.build_index(web_archive.write_archives(table, folder), folder, block_lines=2)
    out = {r.page_id: r for r in web_archive.read_pages(table, folder).collect()}
    assert [out[i].record_type for i in (1, 2, 3, 4)] == ["revisit", "response", "response", "response"]
    assert out[1].refers_to == 2 and out[1].payload_bytes == 9 and bytes(out[4].payload) == b"WARC/1.1\r\n\r\n"
    assert web_archive.read_pages(table.filter("page_id = 4"), folder).count() == 1


def test_archives_are_read_by_ranges_of_bytes(spark, monkeypatch):
    pages = [(i, f"http://a.example/{i % 7}", made_up(i, 40)) for i in range(60)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2)
    folder = work_dir(spark, "archive-test")
    web_archive.build_index(web_archive.write_archives(table, folder), folder)
    monkeypatch.setattr(web_archive, "FETCH_BYTES", 1000)
    read = web_archive.read_pages(table.union(table), folder)
    assert read.select(F.spark_partition_id()).distinct().count() > 5
    assert {r.page_id: bytes(r.payload).decode() for r in read.collect()} == {i: html for i, _, html in pages}
    assert read.count() == 60 and web_archive.read_pages(table.limit(0), folder).count() == 0


def test_licence_notices_count_whatever_stands_around_them(spark):
    texts = ["Released under the MIT License by Acme and its many friends", "Copyright 2020 Acme. All rights reserved.",
             "They defend all rights of people", "Seats are reserved for all", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    many = table.union(spark.range(100, 20100).select("id", F.lit("other words")))
    for files in (table, many):
        out = licences.with_own_notice(files).filter("doc_id < 100").collect()
        assert {r.doc_id: r.notice and r.notice.licence for r in out} == {
            0: "MIT", 1: "Proprietary", 2: None, 3: None, 4: None, 5: None}


def test_wrapped_keys_and_long_tokens_are_masked_whole(spark):
    # Keys and tokens are random bytes made up for this test.
    rng = random.Random(8)
    coded = lambda n: base64.b64encode(rng.randbytes(n)).decode()
    texts, whole = [], []
    for k in range(40):
        key = coded(1190 + k % 7)
        lines = [key[i:i + 64] for i in range(0, len(key), 64)]
        end = "\\n" if k % 2 else "\n"
        texts.append(end.join(["see", "-----BEGIN RSA PRIVATE KEY-----", *lines, "-----END RSA PRIVATE KEY-----", "an ordinary line"]))
        whole.append(lines)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in secret_scan.redact_secrets(table).collect()}
    for k, lines in enumerate(whole):
        assert not any(line in masked[k] for line in lines)
        assert masked[k].startswith("see") and masked[k].endswith("an ordinary line")
    scan = secret_scan.SecretScanner(b"configuration connection parameter")
    parts = [coded(27), coded(150), coded(33)]
    token = f"Authorization: Bearer {'.'.join(parts)} configuration_connection_parameter"
    assert [token[s["start"]:s["end"]] for s in scan(token)][-2:] == parts[1:]


def test_equal_captures_in_several_blocks_are_all_read(spark):
    url = "http://a.example/x"
    pages = [(5, url, f"copy {k}") for k in range(5)] + [(None, url, f"no id {k}") for k in range(5)] + [(6, url, "last")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = work_dir(spark, "test-archive")
    web_archive.build_index(web_archive.write_archives(table, folder), folder, block_lines=2)
    read = web_archive.read_pages(table, folder).collect()
    assert sorted(bytes(r.payload).decode() for r in read) == sorted(html for _, _, html in pages)


def test_leaks_do_not_depend_on_item_blocks(spark):
    common = made_up(20, 12)
    items = [(k // 2, f"{common} {made_up(30 + k, 10 + k)}. {made_up(60 + k, 9)}.") for k in range(12)] + [(50, None), (None, common)]
    texts = [f"{made_up(90, 80)} {items[2][1]} {made_up(91, 60)} {items[9][1]}", items[5][1], items[5][1], common, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")

    def leaks(**options):
        rows = leaked_items.find_test_leaks(docs, table, **options).collect()
        return {r.doc_id: [(x.item_id, round(x.score, 9), x.question_overlap, x.answer_overlap) for x in r.leaks] for r in rows}

    whole = leaks()
    assert [[x[0] for x in whole[k]] for k in range(6)] == [[1, 4], [2], [2], [], [], []]
    assert leaks(block_items=4) == whole


def test_common_phrases_are_compared_by_window(spark, docs):
    phrase = made_up(40, 9)[:45]
    footer = made_up(41, 30)[:130]
    rows = [(100 + k, f"{made_up(200 + k % 17, 20)} {phrase} {made_up(300 + k % 13, 20)} {footer}{made_up(400 + k, 12)}", "x") for k in range(60)]
    table = docs.union(spark.createDataFrame(rows, DOCS))
    whole = repeated_bytes.remove_repeated_bytes(table, crowd=10 ** 6)
    dealt = repeated_bytes.remove_repeated_bytes(table, crowd=3)
    assert sorted(map(str, whole.collect())) == sorted(map(str, dealt.collect()))
    # What one task holds of an anchor is bounded, and a window that all texts share is settled before it is dealt out.
    keys = repeated_bytes.window_keys(footer.encode(), 5, 100)
    columns = repeated_bytes._dealt_windows([(keys, np.full(31, i), np.arange(31)) for i in range(60)])
    assert len(set(keys.tolist())) == 31 and len(columns[1]) - columns[1].null_count == 31


def test_licence_versions_must_agree(spark):
    expected = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991": "GPL-2.0",
        "Under the GNU General Public License": "GPL", "GNU General Public License, version 9": "GPL",
        "GNU Lesser General Public License, version 2.1": "LGPL-2.1", "GNU Affero General Public License version 3.0": "AGPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 3.0.": "CC-BY-3.0", "Eclipse Public License - v 2.0": "EPL-2.0", "BSD 2-Clause License": "BSD-2-Clause",
        "subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0", "ISC License": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense"}
    table = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {r.doc_id: r.notice and r.notice.licence for r in licences.with_own_notice(table).collect()}
    assert dict(zip(expected, (found[k] for k in range(len(expected))), strict=True)) == expected
