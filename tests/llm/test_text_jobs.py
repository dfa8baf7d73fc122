"""The text corpus jobs on small rows, with nulls, empty and long texts, ties and repeated rows."""

import base64
import gzip
import hashlib
import os
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from papergraph.llm import chat, licenses, mixing, near_duplicates, personal_data, quality, sentencepiece, sharding, top_k, warc
from papergraph.llm.chat_template import compile_template, escape, parse_value, unescape

DOCS = "doc_id long, text string, lang string, source string, size long"
WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents; ``size`` clashes with a column that some jobs add."""
    text = " ".join(WORDS[:100])
    rows = [
        (1, text, "en", "a", 0),
        (2, text, "en", "a", 0),
        (3, " ".join([*WORDS[:99], "other"]), "en", "b", 0),
        (4, " ".join(WORDS[200:300]), None, None, 0),
        (5, None, None, "b", None),
        (6, "", "en", "b", 0),
        (7, "x" * 100_000, "en", "a", 0),
        (4, " ".join(WORDS[200:300]), None, None, 0),
    ]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_windows_and_verdict(spark):
    once = "the cat and the dog sat on a mat with an old hat by the big red door of a house near the sea"
    rows = [("good", once), ("twice", f"{once} {once}"), ("none", None), ("marks", re.sub(r"(\w+)", r"\1 |", once))]
    out = spark.createDataFrame(rows, "name string, text string").select("name", quality.quality(F.col("text"), F.lit("en")).alias("q"))
    got = {r["name"]: r["q"] for r in out.collect()}
    assert (got["good"]["n_repeat_words"], got["good"]["kept"]) == (0, True)
    assert got["twice"]["n_repeat_words"] == got["twice"]["n_words"] and got["twice"]["base_failed"]
    assert got["none"]["n_words"] == 0 and got["none"]["base_failed"]
    assert not got["marks"]["base_failed"] and not got["marks"]["kept"]


def test_personal_data_is_found_and_redacted(spark):
    # Made-up personal data.
    text = "é mail a.b@c.de or 10.0.0.300, card 4539 1488 0343 6467, call +1 (487) 555-7209, iban GB82 WEST 1234 5698 7654 32"
    rows = [(text,), (None,), ("",), ("1" * 50_000,), ("a@" * 20_000,)]
    col = F.col("text")
    out = spark.createDataFrame(rows, "text string").select(personal_data.personal_data(col).alias("found"), personal_data.redact(col).alias("clean")).collect()
    assert [text[s["start"] : s["end"]] for s in out[0]["found"]] == ["a.b@c.de", "4539 1488 0343 6467", "+1 (487) 555-7209", "GB82 WEST 1234 5698 7654 32"]
    assert out[0]["clean"] == "é mail [EMAIL] or 10.0.0.300, card [CARD], call [PHONE], iban [IBAN]"
    assert [r["found"] for r in out[1:]] == [[]] * 4 and out[1]["clean"] is None


def test_numbers_end_before_the_next_word_or_date(spark):
    # Made-up texts around well-known example numbers.
    numbers = {
        "DE89 3704 0044 0532 0130 00": "The rest", "DE89370400440532013000": "BIC COBADEFFXXX", "GB82 WEST 1234 5698 7654 32": "2025",
        "4222222222222": "12/25", "30569309025904": "12/25", "3782 822463 10005": "12/25", "4111 1111 1111 1111": "12/25",
    }
    frame = spark.createDataFrame([(f"card or account {n} {after}", n) for n, after in numbers.items()], "text string, number string")
    rows = frame.select("text", "number", personal_data.personal_data(F.col("text")).alias("found")).collect()
    assert [[r["text"][s["start"] : s["end"]] for s in r["found"]] for r in rows] == [[n] for n in numbers]


def test_shards_are_even_and_slots_gapless(spark, docs, empty):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    rows = sharding.shard_evenly(many, 4).collect()
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += r["size"]
    assert len(sizes) == 4 and max(sizes.values()) < 1.05 * min(sizes.values())
    for shard in sizes:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert sharding.shard_evenly(docs, 4).count() == 8
    assert sharding.shard_evenly(empty, 4).count() == 0


def test_documents_keep_their_own_columns(spark):
    rows = [(i, "a b c", "s", -1, -2, -3, -4, -5) for i in range(9)]
    names = "doc_id long, text string, source string"
    mixed = mixing.repeat_to_weights(spark.createDataFrame(rows, f"{names}, size long, target long, copies long, gap long, whole long"))
    assert {r["doc_id"] for r in mixed.collect()} == set(range(9)) and {tuple(r)[1:] for r in mixed.collect()} == {rows[0][1:]}
    sharded = sharding.shard_evenly(spark.createDataFrame(rows, f"{names}, first long, cell long, group_key long, row_key long, n long"), 2)
    assert sorted(tuple(r)[:8] for r in sharded.collect()) == rows


def test_stop_words_count_in_their_own_language(spark):
    # A made-up text with four English stop words.
    text = " ".join(["the of and to house garden tree street", *[f"word{i}" for i in range(20)]])
    frame = spark.createDataFrame([("en",), ("de",), ("xx",), (None,)], "lang string").withColumn("text", F.lit(text))
    got = {r["lang"]: r["q"] for r in frame.select("lang", quality.quality(F.col("text"), F.col("lang")).alias("q")).collect()}
    assert {k: (v["stop_word_share"], v["kept"]) for k, v in got.items()} == {"en": (4 / 28, True), "de": (0, False), "xx": (None, True), None: (None, True)}


def test_mix_clamps_and_reshares(spark, docs, empty):
    sources = spark.createDataFrame([("a", 10, 1.0), ("b", 100, 1.0), ("c", 100, 2.0), ("d", 0, 1.0)], "source string, source_size long, weight double")
    targets = {r["source"]: r["target"] for r in mixing.fill(sources).collect()}
    assert targets == pytest.approx({"a": 30, "b": 60, "c": 120, "d": 0})
    mixed = mixing.mix(docs, mixing.word_count(docs["text"]))
    first, again = sorted(map(repr, mixed.collect())), sorted(map(repr, mixing.mix(docs, mixing.word_count(docs["text"])).collect()))
    assert first == again and len(first) == 8 and all(0 <= r["copies"] <= 3 for r in mixed.collect())
    assert mixing.repeat_to_weights(empty).count() == 0


def test_mix_meets_its_target_beside_a_very_long_document(spark):
    # Forty sources, so forty orders, of 300 short documents and a long one each.
    size = F.when(F.col("id") % 301 == 0, 30_000).otherwise(100 + F.col("id") * 7919 % 401)
    many = spark.range(40 * 301).select(F.col("id").alias("doc_id"), F.expr("id div 301").alias("source"), size.alias("words"))
    mixed = mixing.mix(many, F.col("words"), max_epochs=0.3)
    sums = mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max(F.col("copies") * F.col("size")).alias("most")).collect()
    assert len(sums) == 40 and all(abs(r["taken"] - r["target"]) <= 100 for r in sums)
    assert 0 < sum(r["most"] == 30_000 for r in sums) < 40


def test_near_duplicates(spark, docs, empty):
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 3: (1, 2), 4: (4, 1), 5: (5, 1), 6: (5, 1), 7: (7, 0)}
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5, 7]
    assert near_duplicates.near_duplicate_classes(empty).count() == 0


@pytest.mark.parametrize("same_block", [True, False])
def test_a_chain_of_similar_texts_stays_together(same_block):
    for keys in permutations(range(4)):
        # Each text shares 90 of its 100 n-grams with the next one only.
        rows = [{"text_key": k, "copies": 1, "side": 0 if same_block else i % 2, "grams": np.arange(10 * i, 10 * i + 100)} for i, k in enumerate(keys)]
        edges = list(near_duplicates._compare(rows, same_block))
        assert {e["text_key"]: e["links"] for e in edges} == dict(zip(keys, (1, 2, 2, 1), strict=True))
        assert {e["near"] for e in edges} == {0}


def test_bands_reach_the_recall():
    bands, rows = near_duplicates.bands_and_rows(0.8, 0.99, 100)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.99 and bands * rows <= 100


def test_tokens_equal_the_library_s(spark, docs, empty):
    model = sentencepiece.default_model()
    texts = [None, "", " ", "Hello  world\nfoo\tbar ", "naïve 漢字 \U0001f600", "the" * 300, "x" * 5000, "1234567890" * 7]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = sentencepiece.encode(rows, model)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert {r["doc_id"]: r["tokens"] for r in encoded.collect()} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["text"] for r in sentencepiece.decode(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}
    both = sentencepiece.encode(rows, model, with_text=True).collect()
    assert {r["doc_id"]: (r["tokens"], r["text"]) for r in both} == {i: (library.encode(t or ""), t or "") for i, t in enumerate(texts)}
    assert sentencepiece.encode(docs, model).count() == 8
    marks = ["a\u2581b \u2581 c", "\n  \n a   b\n\n", " \n", "   x"]
    for batch in (marks, [*marks, "cut\x01 here"]):
        encoded = sentencepiece.encode(spark.createDataFrame(list(enumerate(batch)), "doc_id long, text string"), model)
        assert {r["doc_id"]: r["tokens"] for r in encoded.collect()} == {i: library.encode(t) for i, t in enumerate(batch)}
    assert sentencepiece.encode(empty, model).count() == 0


def test_top_k_equals_brute_force():
    draw = np.random.default_rng(3)
    vectors = draw.integers(-9, 9, (6000, 8)).astype(float)
    ids = draw.permutation(6000)
    hits = top_k.search_all(ids[:20], vectors[:20], top_k.sorted_lists(ids, vectors), 5)
    for q in range(20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        assert [(i, s) for a, i, s in hits if a == ids[q]] == [(ids[i], scores[i]) for i in best]


def test_top_k_leaves_out_broken_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, float("nan")]), (2, None), (3, [0.5, None]), (4, [0.5]), (5, [0.5, 0.1])]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<float>").select("vec_id", top_k.fixed_point(F.col("v")).alias("vector"))
    got = top_k.top_k(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(4, 128 * 256), (5, 128 * 256)]


def test_top_k_over_blocks_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATES", 100)
    draw = np.random.default_rng(5)
    table = {i: draw.integers(-5, 6, draw.integers(0, 7)).tolist() for i in range(700)}
    # Some rows are there twice, and some ids have a second, greater vector.
    rows = [*table.items(), *list(table.items())[:90], *[(i, [*table[i], 9]) for i in range(0, 300, 30)]]
    got = top_k.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0, 4).collect()
    score = lambda a, b: sum(x * y for x, y in zip(table[a], table[b]))
    want = {(q, rank, i, -s) for q in range(0, 700, 20) for rank, (s, i) in enumerate(sorted((-score(q, i), i) for i in table if i != q)[:4], 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert top_k.top_k(spark.createDataFrame([], "vec_id long, vector array<long>"), F.lit(True)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    rows = [(3, "http://a/ b", "é" * 9), (1, None, "é" * 9), (2, "u", None), (5, "u", ""), (9, "u", "y" * 3_000_000), (None, "u", "n")]
    pages = warc.first_of_each_payload(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r["page_id"]: r for r in warc.pages_of(warc.read_archives(warc.write_archives(pages, f"file://{tmp_path}/w"))).collect()}
    assert (got.pop(None)["payload_bytes"], len(got)) == (1, 5)
    assert {i: (r["payload_bytes"], r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: (18, "response", None), 2: (0, "response", None), 3: (18, "revisit", 1), 5: (0, "revisit", 2), 9: (3_000_000, "response", None)
    }
    assert all(r["digest_ok"] for r in got.values() if r["record_type"] == "response")


def test_archives_of_other_crawlers_are_read(spark, tmp_path):
    # A made-up archive with the record types and ids that crawlers write.
    http = b"HTTP/1.1 200 OK\r\nX-Odd\r\nContent-Type: text/html\r\n\r\n"
    digest = {n: hashlib.new(n, b"<p>hi</p>").digest() for n in ("sha1", "sha256")}
    parts = [
        ("warcinfo", "application/warc-fields", None, b"software: example\r\n"),
        ("request", "application/http; msgtype=request", None, b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"),
        ("response", "application/http; msgtype=response", "sha1:" + base64.b32encode(digest["sha1"]).decode(), http + b"<p>hi</p>"),
        ("response", "application/http", "sha256:" + digest["sha256"].hex(), http + b"<p>hi</p>"),
        ("response", "application/http", None, http + b"<p>hi</p>"),
        ("response", "text/dns", "own:1", b"a. 60 IN A 10.0.0.1"),
        ("response", "application/http", "sha1:" + "A" * 32, http),
        ("revisit", "application/http", None, b""),
    ]
    out = b""
    for i, (kind, content, stated, body) in enumerate(parts):
        head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{i}>", f"Content-Type: {content}", f"Content-Length: {len(body)}"]
        head += [f"WARC-Payload-Digest: {stated}"] if stated else []
        out += gzip.compress("\r\n".join(["WARC/1.0", *head]).encode() + b"\r\n\r\n" + body + b"\r\n\r\n")
    (tmp_path / "a.warc.gz").write_bytes(out)
    rows = warc.read_archives(spark.createDataFrame([(f"file://{tmp_path}/a.warc.gz",)], "path string")).orderBy("record_id").collect()
    assert [r["record_id"] for r in rows] == [f"urn:uuid:{i}" for i in range(8)]
    assert [r["record_type"] for r in rows] == [p[0] for p in parts]
    assert [r["payload_bytes"] for r in rows] == [19, 0, 9, 9, 9, 19, 0, None]
    assert [r["digest_ok"] for r in rows] == [None, None, True, True, None, None, False, None]


def test_cut_off_archive_is_an_error(tmp_path):
    path = tmp_path / "cut.warc.gz"
    path.write_bytes(gzip.compress(warc.record_bytes(1, "u", b"text", None, "1970-01-01T00:00:00Z")[:-9]))
    with pytest.raises(ValueError), open(path, "rb") as source:
        list(warc.records(source))


def test_chat_format_is_reversible(spark):
    # Made-up turns that hold control strings.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\\<\\|", None, "a" * 50]
    assert all(unescape(escape(t)) == t for t in texts if t)
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(None, 0, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for part_chars in (10, 1 << 20):
        got = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(turns, part_chars=part_chars)).collect()}
        learnt = texts[1] + texts[3]
        assert (got[1]["n_turns"], got[1]["loss_chars"], got[1]["loss_sha256"]) == (4, len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
        assert got[None]["n_turns"] == 1


def test_template_constants_fold_and_errors_are_named():
    assert parse_value("'a' + 'b' | upper") == ("text", "aB")
    for bad in ("{% if x %}", "{{ x | run }}", "{{ }}", "{% exec %}"):
        with pytest.raises(ValueError):
            compile_template(bad)


def test_licenses(spark):
    # Made-up documents around real licence sentences.
    mit = f"Copyright 2020 X\n\n{licenses.SENTENCES['mit-grant']}\n\n{licenses.SENTENCES['mit-condition']}".replace("software and", "software\nand")
    bsd = " ".join(licenses.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary"))
    rows = [(mit,), (bsd,), (f"{bsd} {licenses.SENTENCES['bsd-names']}",), ("no stop\nReleased under the MIT License.",), (None,), (licenses.SENTENCES["mit-grant"],)]
    frame = spark.createDataFrame(rows, "text string")
    got = [r[0] for r in frame.select(licenses.licenses(spark, F.col("text"))).collect()]
    assert got == [["MIT"], ["BSD-2-Clause"], ["BSD-3-Clause"], ["MIT"], [], []]


def test_common_licence_notices_and_texts(spark):
    # Made-up documents around real licence sentences.
    bsd = " ".join(licenses.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"))
    gpl = "{} is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as published by\nthe Free Software Foundation; either version {} of the License, or\n(at your option) any later version."
    rows = {
        bsd.replace("the copyright holder nor", "Example Inc. nor"): "BSD-3-Clause",
        gpl.format("This program", "General", "2"): "GPL-2.0-or-later",
        gpl.format("This library", "Lesser General", "2.1"): "LGPL-2.1-or-later",
        gpl.format("Example", "Affero General", "3"): "AGPL-3.0-or-later",
        "0. Definitions.\n\n  \"This License\" refers to version 3 of the GNU General Public License.\n\n" + gpl.format("This program", "General", "3"): "GPL-3.0",
        licenses.SENTENCES["apache-text"]: "Apache-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": "MPL-2.0",
        "To the extent possible under law, A. Person has waived all copyright and related or neighboring rights to Example.": "CC0-1.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
    }
    frame = spark.createDataFrame(list(rows.items()), "text string, licence string")
    got = frame.select("licence", licenses.licenses(spark, F.col("text")).alias("found")).collect()
    assert [r["found"] for r in got] == [[r["licence"]] for r in got]


def test_close_licences_are_told_apart(spark):
    # Made-up documents around real licence sentences.
    s = licenses.SENTENCES
    clauses = [s["bsd-grant"], "1. " + s["bsd-source"], "2. " + s["bsd-binary"], "3. " + s["bsd-advertising"], "This product includes software developed by the Example.", "4. " + s["bsd-names"]]
    rows = {
        "\n".join(clauses): ["BSD-4-Clause"],
        f"{s['mit-grant']}\n\n{s['mit-condition']}\n\n{s['json-good']}": ["JSON"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) OR Apache-2.0\nimport x": ["Apache-2.0", "GPL-2.0"],
        "This project is licensed under the MIT License - see the file LICENSE.": ["MIT"],
        "The code is released under the terms of the Apache License, Version 2.0, and more.": ["Apache-2.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": ["CC-BY-SA-3.0"],
        "Licensed under CC BY 3.0.": ["CC-BY-3.0"],
        s["bsd-grant"] + " " + s["bsd-source"] + " " + s["bsd-binary"] + " " + s["bsd-names"].replace("the copyright holder", "Example " * 60): ["BSD-3-Clause"],
        "The MIT building is licensed to sell under the Apache tent.": [],
    }
    frame = spark.createDataFrame([(t, n) for t, n in rows.items()], "text string, licences array<string>")
    got = frame.select("licences", licenses.licenses(spark, F.col("text")).alias("found")).collect()
    assert [r["found"] for r in got] == [r["licences"] for r in got]


def test_jobs_run_over_sample_tables_with_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    assert licenses.document_licenses(spark, folder).count() == n
    assert sharding.document_shards(spark, folder).count() == n
