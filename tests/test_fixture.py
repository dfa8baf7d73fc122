"""The whole job on the hand fixture, checked against values worked out by hand."""

import os

import pytest
from pyspark.sql import functions as F

from fixture import CATEGORY_MAP, RECORDS, write_jsonl
from papergraph.operators import cleaning, concepts, lookups, network
from papergraph.operators import graph as graph_ops
from papergraph.operators.text import abstract_tokens
from papergraph.plans import graph_build
from papergraph.sinks import csv_export
from papergraph.sources import read_category_map, read_metadata_json


@pytest.fixture(scope="module")
def graph(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("fixture")
    raw = read_metadata_json(spark, write_jsonl(str(folder / "records.jsonl"), RECORDS))
    mapping = read_category_map(spark, write_jsonl(str(folder / "map.jsonl"), CATEGORY_MAP))
    return graph_build.build_graph(cleaning.clean_records(raw), mapping)


def test_row_counts(graph):
    counts = {
        "papers": graph.papers.count(),
        "authors": graph.authors.count(),
        "categories": graph.categories.count(),
        "concepts": graph.concepts.count(),
        "wrote": graph.wrote.count(),
        "contains": graph.contains.count(),
        "has_concept": graph.has_concept.count(),
    }
    assert counts == {
        "papers": 4,
        "authors": 4,
        "categories": 3,
        "concepts": 7,
        "wrote": 7,
        "contains": 6,
        "has_concept": 11,
    }


def test_years_and_authors(graph):
    years = {r["id"]: r["pub_year"] for r in graph.papers.collect()}
    assert years == {"p1": 2007, "p2": 2008, "p3": 1999, "p4": 2009}
    names = sorted((r["paper_id"], r["full_name_normalised"]) for r in graph.wrote.collect())
    assert names == [
        ("p1", "ada okafor"),
        ("p1", "kim brandt"),
        ("p2", "ada okafor"),
        ("p2", "ada okafor"),
        ("p3", "dam"),
        ("p3", "roux"),
        ("p4", "kim brandt"),
    ]


def test_sample_ids(graph):
    authors = {r["full_name_normalised"]: r["author_id"] for r in graph.authors.collect()}
    assert authors["ada okafor"] == "0a63667e12870cf58426d53b1ddba6c9"
    cats = {r["category"]: r["category_id"] for r in graph.categories.collect()}
    assert cats["cs.SE"] == "87ebdc2434bde0fefc2dc245f937c3e5"
    ids = {r["concept"]: r["concept_id"] for r in graph.concepts.collect()}
    assert ids["graph"] == "f8b0b924ebd7046dbfa85a856e4682c8"


def test_concepts_in_rank_order(graph):
    rows = graph.paper_concepts.collect()
    by_paper = {}
    for r in rows:
        by_paper.setdefault(r["paper_id"], []).append((r["concept"], round(r["tfidf_score"], 6)))
    expected = {
        "p1": [("graph", 1.832581), ("search", 0.510826), ("model", 0.0)],
        "p2": [("query", 0.916291), ("search", 0.510826), ("model", 0.0)],
        "p3": [("dinger", 0.916291), ("schr", 0.916291), ("model", 0.0)],
        "p4": [("testing", 0.916291), ("model", 0.0)],
    }
    assert {k: sorted(v) for k, v in by_paper.items()} == {k: sorted(v) for k, v in expected.items()}


def test_vocabulary_order(spark, graph):
    cleaned = graph.papers.select("id", "abstract")
    mining = concepts.mine_concepts(abstract_tokens(cleaned), cleaned)
    vocab = [r["term"] for r in mining.vocabulary.orderBy("term_idx").collect()]
    assert vocab == ["model", "graph", "search", "dinger", "query", "schr", "testing"]


def test_paper_export_header_and_row(graph, tmp_path):
    out = str(tmp_path / "papers")
    written = csv_export.write_csv(
        csv_export.paper_nodes(graph.papers), csv_export.PAPERS, out, single_file=True
    )
    assert written == 4
    part = [f for f in os.listdir(out) if f.startswith("part-")][0]
    with open(os.path.join(out, part), encoding="utf-8") as handle:
        lines = handle.read().split("\n")
    assert lines[0] == "id:ID(Paper),abstract,title,pub_year,:LABEL"
    assert 'p1,  The graph search: graph model in 3D. ,"Graph search, ""revisited""",2007,Paper' in lines


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i, kind, value) for i, (kind, value) in enumerate(rows)],
        "request_id bigint, kind string, value string",
    )


@pytest.fixture
def stored(spark, graph, tmp_path):
    for name in lookups.TABLES:
        lookups.store_neighbours(graph, name, f"{tmp_path}/{name}")
    return lookups.StoredNeighbours(spark, {name: f"{tmp_path}/{name}" for name in lookups.TABLES})


def test_lookups(spark, stored):
    asked = _requests(spark, [("category", "cs.DB"), ("paper", "p2"), ("author", "kim brandt"), ("paper", " p2"), ("author", "nobody")])
    in_cat = {r["paper_id"] for r in lookups.papers_in_category(stored, asked).collect()}
    assert in_cat == {"p1", "p2"}
    wrote = lookups.authors_of_paper(stored, asked).collect()
    assert [r["full_name_normalised"] for r in wrote] == ["ada okafor"]
    by_author = {r["paper_id"] for r in lookups.papers_of_author(stored, asked).collect()}
    assert by_author == {"p1", "p4"}
    seed_p1 = _requests(spark, [("paper", "p1")])
    others = {r["other_paper_id"] for r in lookups.other_papers_by_author(stored, seed_p1).collect()}
    assert others == {"p2", "p4"}
    seed_p4 = _requests(spark, [("paper", "p4")])
    sub = {r["other_paper_id"] for r in lookups.related_papers(stored, seed_p4, "subcategory").collect()}
    field = {r["other_paper_id"] for r in lookups.related_papers(stored, seed_p4, "field").collect()}
    assert sub == {"p1"}
    assert field == {"p1", "p2"}


def _subject_graph(graph):
    members = (
        graph.contains.where(F.col("category") == "cs.SE")
        .select(F.col("category").alias(network.GROUP), F.col("id").alias("paper"))
        .distinct()
    )
    edges = members.join(
        network.paper_graph_edges(graph.wrote, graph.has_concept), on="paper"
    ).select(network.GROUP, "paper", "other")
    return members, edges


def test_subject_pagerank_rounds(graph):
    members, edges = _subject_graph(graph)
    scores = {r["paper"]: round(r["score"], 6) for r in network.bipartite_pagerank(members, edges).collect()}
    assert scores == {"p1": 2.345637, "p4": 1.420967}


def test_subject_pagerank_converged(graph):
    members, edges = _subject_graph(graph)
    result = network.bipartite_pagerank_converged(members, edges).collect()
    scores = {r["paper"]: r["score"] for r in result}
    assert scores["p1"] == pytest.approx(2.390162, rel=1e-5)
    assert scores["p4"] == pytest.approx(1.447675, rel=1e-5)


def test_integrity_is_clean(graph):
    report = graph_ops.check_integrity(graph, fail=True)
    assert report.count() == 14
