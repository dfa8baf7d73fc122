"""Exact duplicates, vector codes and source divergence against plain versions, with odd rows."""

import hashlib
import os
import random

import duckdb
import numpy as np
import pytest

from papergraph.llm import exact_duplicates, source_divergence, vector_codes

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def reference(sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{DATA}/documents.parquet')")
    return sorted(con.sql(sql).fetchall())


def test_copies_of_all_documents(spark):
    out = exact_duplicates.document_copies(spark, DATA)
    assert sorted(map(tuple, out.collect())) == reference(exact_duplicates.DOCUMENT_COPIES_SQL)


def test_texts_that_part_at_any_byte(spark):
    """Texts of one length that differ only after a long common start, null and repeated ids, clashing names."""
    lengths = [0, 1, 63, 64, 65, 1023, 1024, 1025, 16_384, 16_385, 300_000]
    texts = [t for n in lengths for t in ("é" * (n // 2) + "a" * (n % 2), "é" * (n // 2) + "b" * (n % 2), "é" * max(n // 2 - 1, 0) + "x" * (2 + n % 2))]
    rows = [(i % 40, t, "own", i) for i, t in enumerate(texts * 3)] + [(None, "é", "own", -1), (None, "é", "own", -2), (7, None, "own", -3), (7, None, "own", -3)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, row long").repartition(5)
    out = exact_duplicates.mark_duplicates(docs)
    assert out.columns == ["doc_id", "text", "row", "keep_id", "group_size", "kept"]
    groups = {}
    for r in out.collect():
        groups.setdefault(r["text"] or "", []).append(r)
    wanted = {}
    for doc_id, text, _, _ in rows:
        wanted.setdefault(text or "", []).append(doc_id)
    assert {t: sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in g) for t, g in groups.items()} == {
        t: sorted((i is None, i or 0) for i in ids) for t, ids in wanted.items()
    }
    for group in groups.values():
        least = min((r["doc_id"] is None, r["doc_id"] or 0) for r in group)
        assert [(r["doc_id"] is None, r["doc_id"] or 0) for r in group if r["kept"]] == [least]
        assert {(r["keep_id"] is None, r["keep_id"] or 0, r["group_size"]) for r in group} == {(*least, len(group))}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert exact_duplicates.mark_duplicates(docs).count() == 0
    assert source_divergence.divergence(docs).count() == 0


def plain_codes(vectors, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks of ``(id, whole numbers)`` rows by comparing every part with every entry."""
    vectors = sorted(vectors)
    width = len(vectors[0][1]) // parts
    cut = [[tuple(v[i * width : (i + 1) * width]) for i in range(parts)] for _, v in vectors]
    books = [[c[i] for c in cut[:entries]] for i in range(parts)]

    def best(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, e)), j) for j, e in enumerate(book))

    for _ in range(rounds):
        for i, book in enumerate(books):
            near = {}
            for c in cut:
                near.setdefault(best(c[i], book)[1], []).append(c[i])
            books[i] = [tuple(sum(x) // len(near[j]) for x in zip(*near[j])) if j in near else e for j, e in enumerate(book)]
    found = {}
    for (vec_id, _), c in zip(vectors, cut):
        chosen = [best(p, b) for p, b in zip(c, books)]
        found[vec_id] = "".join(f"{j:02x}" for _, j in chosen), sum(d for d, _ in chosen)
    return found, hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


def test_vector_codes(spark, scratch):
    """Common prefixes, repeated vectors, ties and vectors that take no part."""
    rng = np.random.default_rng(3)
    rows = [(i, (rng.integers(-4, 5, 16) / 8).tolist(), [None, 1, 2][i % 3]) for i in range(300)]
    rows += [(1000 + i, rows[5][1], i) for i in range(40)]
    odd = [(-1, None, 1), (-2, [None] * 16, 1), (-3, [float("nan")] * 16, 1), (-4, [float("inf")] * 16, None), (-5, [1e30] * 16, 1), (2000, [0.5] * 8, 1)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(4).write.parquet(f"{scratch}/embeddings.parquet")
    out = {r["vec_id"]: r for r in vector_codes.embedding_codes(spark, scratch).collect()}
    wanted, digest = plain_codes([(i, [int(np.floor(4096 * x)) for x in v]) for i, v, _ in rows])
    assert {i: (r["code"], r["error"]) for i, r in out.items()} == wanted
    assert {r["codebooks_sha256"] for r in out.values()} == {digest}
    by_label = {}
    for i, _, label in rows:
        by_label[label] = by_label.get(label, 0) + wanted[i][1]
    assert {i: out[i]["label_error"] for i, _, _ in rows} == {i: by_label[label] for i, _, label in rows}


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [1, 2, 3, 4]), (None, [1, 2, 3, 5])], "vec_id long, vector array<long>")
    books = vector_codes.fit(few, parts=2, entries=16)
    assert sorted(r["code"] for r in vector_codes.encode(few, books).collect()) == ["0000", "0001"]
    none = few.filter("vec_id > 5")
    assert vector_codes.encode(none, vector_codes.fit(none)).count() == 0


@pytest.mark.parametrize("tree_terms", [source_divergence.TREE_TERMS, 20])
def test_source_divergence(spark, monkeypatch, tree_terms):
    """One tree for all terms of a language, and many."""
    monkeypatch.setattr(source_divergence, "TREE_TERMS", tree_terms)
    out = source_divergence.document_source_divergence(spark, DATA)
    assert sorted(map(tuple, out.collect())) == reference(source_divergence.DOCUMENT_SOURCE_DIVERGENCE_SQL)


def test_divergence_by_hand(spark):
    """Made-up texts: ASCII capitals are lowered, others kept; a source without terms has its pairs."""
    rows = [("Rot rot; ROT-blau Éa", "de", "a"), ("blau2rot", "de", None), ("", "de", "c"), (None, None, "a"), (None, None, "b")]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    got = {(r["lang"], r["source"], r["part"], r["item"]): (r["value"], r["rank"]) for r in source_divergence.divergence(docs, least_docs=1).collect()}
    share = lambda n, total: 1 + 10**9 * (n + 5) // (total + 15)
    a, none, c = [share(3, 5), share(1, 5), share(1, 5)], [share(1, 2), share(1, 2), share(0, 2)], [share(0, 0)] * 3
    gap = lambda x, y: sum(abs(p - q) for p, q in zip(x, y))
    assert got["de", "a", "pair", ""][0] == gap(a, none) and got["de", "a", "pair", "c"][0] == gap(a, c)
    assert got["", "a", "pair", "b"] == (0, 1)
    assert got["de", "a", "term", "Éa"] == (share(1, 5) - share(1, 7), 1)
    assert ("de", "a", "term", "rot") not in got and got["de", "", "term", "blau"][0] == share(1, 2) - share(2, 7)
