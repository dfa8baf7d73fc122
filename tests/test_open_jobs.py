"""Incremental refresh, namesake splitting and concept communities on small inputs."""

from compare import data_dir
from papergraph.operators import cleaning, concepts, entities
from papergraph.sources import TableFolder


def _pairs(spark, rows):
    return spark.createDataFrame(
        rows, "paper_id string, family string, given string, full_name_normalised string, author_id string"
    )


def test_namesake_report_counts_spellings(spark):
    tables = TableFolder(spark, data_dir("sf0.001"))
    pairs = entities.author_pairs(cleaning.clean_records(tables.paper_records()))
    for row in pairs.groupBy("author_id").agg({"family": "count"}).limit(5).collect():
        assert row[1] >= 1


def test_terms_are_counted_without_holding_a_part_of_the_corpus(spark, capsys):
    tokens = spark.createDataFrame([("p1", ["b", "a", "b"]), ("p2", []), ("p3", None)], "paper_id string, tokens array<string>")
    counts = concepts.term_counts(tokens)
    assert {tuple(r) for r in counts.collect()} == {("p1", "a", 1), ("p1", "b", 2)}
    counts.explain()
    plan = capsys.readouterr().out
    assert "Generate" in plan and "Aggregate" not in plan and "Exchange" not in plan


def test_parts_of_papers_grow_in_number_and_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(concepts, "PART_PAPERS", 10)
    tokens = spark.range(1000).selectExpr("cast(id as string) as paper_id", "array('a') as tokens")
    assert concepts.dealt_papers(tokens).rdd.getNumPartitions() == 100
    # Ten rows for each of 100 papers.
    assert concepts.dealt_papers(tokens, 10).rdd.getNumPartitions() == 10


def test_term_totals_of_token_lists(spark):
    tokens = spark.createDataFrame([("p1", ["b", "a", "b"]), ("p2", ["b"]), ("p3", []), ("p4", None)], "paper_id string, tokens array<string>")
    assert {tuple(r) for r in concepts.token_totals(tokens).collect()} == {("a", 1, 1), ("b", 3, 2)}
