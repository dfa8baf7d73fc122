"""Edge cases of cleaning and mining, each on its own small made-up input."""

import math
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fixture import write_jsonl
from papergraph.functions.columns import parse_created
from papergraph.operators import cleaning, concepts, entities, graph
from papergraph.operators.text import abstract_tokens
from papergraph.sources import read_metadata_json


def _read(spark, tmp_path, rows, extra_lines=()):
    path = str(tmp_path / "records.jsonl")
    write_jsonl(path, rows)
    with open(path, "a", encoding="utf-8") as out:
        for line in extra_lines:
            out.write(line + "\n")
    return read_metadata_json(spark, path)


def test_years_from_odd_version_lists(spark, tmp_path):
    # Made-up records: empty, null, dateless and out-of-order version lists.
    rows = [
        {"id": "a", "versions": []},
        {"id": "b", "versions": None},
        {"id": "c", "versions": [{"created": "no date here"}]},
        {"id": "d", "versions": [{"created": "Sat, 1 Jan 2011 00:00:00 GMT"}, {"created": "Fri, 1 Jan 1999 00:00:00 GMT"}]},
        {"id": "e", "versions": [{"created": None}]},
    ]
    cleaned = cleaning.clean_records(_read(spark, tmp_path, rows, ["{not json"]))
    years = {r["id"]: r["pub_year"] for r in cleaned.collect()}
    assert years == {"a": None, "b": None, "c": None, "d": 2011, "e": None}


def test_survivor_is_fixed_for_conflicting_copies(spark, tmp_path):
    # Made-up copies of one id that differ in year and title.
    rows = [
        {"id": "x", "title": "B", "versions": [{"created": "Mon, 1 Jan 2018 00:00:00 GMT"}]},
        {"id": "x", "title": "A", "versions": [{"created": "Mon, 1 Jan 2018 00:00:00 GMT"}]},
        {"id": "x", "title": "Z", "versions": [{"created": "Tue, 1 Jan 2019 00:00:00 GMT"}]},
        {"id": "x", "title": None, "versions": [{"created": "Tue, 1 Jan 2019 00:00:00 GMT"}]},
    ]
    raw = _read(spark, tmp_path, rows)
    for parts in (1, 3):
        kept = cleaning.clean_records(raw.repartition(parts)).collect()
        assert [(r["title"], r["pub_year"]) for r in kept] == [("Z", 2019)]


def test_short_and_invalid_author_entries(spark, tmp_path):
    rows = [
        {
            "id": "p",
            "authors_parsed": [["Solo"], ["Big Collab", ""], [None, "Ann"], ["123", "456"], ["Lee", "Ann"]],
        }
    ]
    cleaned = cleaning.clean_records(_read(spark, tmp_path, rows))
    reasons = [(r["position"], r["reason"]) for r in entities.author_entries(cleaned).orderBy("position").collect()]
    assert reasons == [(1, "short"), (2, "empty_part"), (3, "null_part"), (4, "no_letter"), (5, None)]
    names = [r["full_name_normalised"] for r in entities.author_pairs(cleaned).collect()]
    assert names == ["ann lee"]


def test_repeated_map_code_gives_one_node(spark):
    mapping = spark.createDataFrame(
        [("c.X", "F2", "S"), ("c.X", "F1", None), ("c.X", "F1", "S1"), ("c.Y", None, "S")],
        "category string, field string, subcategory string",
    )
    reduced = {r["category"]: (r["field"], r["subcategory"]) for r in entities.reduced_category_map(mapping).collect()}
    assert reduced == {"c.X": ("F1", "S1"), "c.Y": (None, "S")}


def test_null_and_stop_word_abstracts_count_in_n(spark, tmp_path):
    rows = [
        {"id": "a", "abstract": "graph graph theory"},
        {"id": "b", "abstract": None},
        {"id": "c", "abstract": "the of and"},
    ]
    cleaned = cleaning.clean_records(_read(spark, tmp_path, rows))
    tokens = {r["paper_id"]: r["tokens"] for r in abstract_tokens(cleaned).collect()}
    assert tokens == {"a": ["graph", "graph", "theory"], "b": [], "c": []}
    vocab = concepts.mine_concepts(abstract_tokens(cleaned), cleaned).vocabulary
    idf = {r["term"]: r["idf"] for r in vocab.collect()}
    assert abs(idf["graph"] - math.log(4 / 2)) < 1e-12


def test_vocabulary_cut_breaks_ties_alphabetically(spark, tmp_path):
    rows = [{"id": "a", "abstract": "delta alpha charlie bravo echo echo"}]
    cleaned = cleaning.clean_records(_read(spark, tmp_path, rows))
    counts = concepts.term_counts(abstract_tokens(cleaned))
    vocab = concepts.vocabulary(counts, F.lit(1), vocab_size=3)
    assert [r["term"] for r in vocab.orderBy("term_idx").collect()] == ["echo", "alpha", "bravo"]


def test_more_equal_scores_than_slots_keep_lowest_indexes(spark):
    scores = spark.createDataFrame(
        [("p", f"t{i:02d}", i, 1, 1.0) for i in range(15)],
        "paper_id string, term string, term_idx int, tf bigint, tfidf_score double",
    )
    kept = [r["concept"] for r in concepts.top_concepts(scores, 10).collect()]
    assert sorted(kept) == [f"t{i:02d}" for i in range(10)]
    assert concepts.above_mean_concepts(scores, 10).count() == 0


def test_version_dates_must_be_in_gmt(spark):
    rows = [("Mon, 2 Apr 2007 19:18:42 GMT",), ("Mon, 2 Apr 2007 19:18:42 EST",), ("2 Apr 2007 19:18:42 GMT",), (None,)]
    parsed = spark.createDataFrame(rows, "created string").select(parse_created(F.col("created")).isNotNull()).collect()
    assert [r[0] for r in parsed] == [True, False, False, False]


def test_broken_graph_is_reported(spark):
    # Made-up graph with a null id, a repeated id and edges that lack an end.
    broken = SimpleNamespace(
        papers=spark.createDataFrame([("p",), ("p",), (None,)], "id string"),
        authors=spark.createDataFrame([("a",)], "author_id string"),
        categories=spark.createDataFrame([("c",)], "category_id string"),
        concepts=spark.createDataFrame([("k",)], "concept_id string"),
        wrote=spark.createDataFrame([("a", "p"), ("x", "p"), ("a", None)], "author_id string, paper_id string"),
        contains=spark.createDataFrame([("c", "q")], "category_id string, id string"),
        has_concept=spark.createDataFrame([("p", "k")], "paper_id string, concept_id string"),
    )
    found = {(r["table_name"], r["rule"]): r["violations"] for r in graph.integrity(broken).collect() if r["violations"]}
    assert found == {
        ("papers", "null_id"): 1, ("papers", "duplicate_id"): 1,
        ("wrote", "missing_start"): 1, ("wrote", "missing_end"): 1, ("contains", "missing_end"): 1,
    }
    with pytest.raises(graph.GraphIntegrityError):
        graph.check_integrity(broken)
