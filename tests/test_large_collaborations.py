"""Jobs over coauthors, on made-up papers with many authors who share several of them."""

from itertools import combinations

import pytest

from papergraph.operators import analytics, network

PAPERS = {"p1": range(0, 60), "p2": range(40, 90), "p3": [1, 2], "p4": [7], "p5": [200, 201]}


def _authorship(spark):
    return spark.createDataFrame([(f"a{n:03}", paper) for paper, who in PAPERS.items() for n in who], "author_id string, paper_id string")


def _pairs():
    counts = {}
    for who in PAPERS.values():
        for a, b in combinations(who, 2):
            counts[f"a{a:03}", f"a{b:03}"] = counts.get((f"a{a:03}", f"a{b:03}"), 0) + 1
    return counts


def test_pairs_are_counted_where_they_are_formed(spark):
    pairs = network.coauthor_pairs(_authorship(spark))
    assert {(r.author_a, r.author_b): r.papers for r in pairs.collect()} == _pairs()
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    above = plan[: plan.index("Generate explode(left")]
    assert "HashAggregate" in above and "Exchange" not in above


def test_ranks_over_shared_papers_equal_ranks_over_pairs(spark):
    authorship = _authorship(spark)
    pairs = network.coauthor_pairs(authorship)
    vertices = authorship.selectExpr("author_id as id").distinct()
    expected = {r.id: r.score for r in network.pagerank(vertices, network.undirected(pairs), rounds=3).collect()}
    repeats = pairs.where("papers > 1").selectExpr("*", "1 - papers as times")
    papers = authorship.selectExpr("author_id as member", "paper_id as via")
    found = {r.id: r.score for r in network.group_pagerank(vertices, papers, network.undirected(repeats, "times"), rounds=3).collect()}
    assert found == pytest.approx(expected, abs=1e-12) and len(found) == 92
    assert found["a007"] > 0.15 and found["a200"] == pytest.approx(1)


def test_summary_forms_pairs_once(spark):
    authorship = _authorship(spark)
    authors = authorship.selectExpr("author_id", "author_id as full_name_normalised").distinct()
    years = authorship.selectExpr("paper_id as id", "2000 as pub_year").distinct()
    summary = analytics.author_publication_summary(authors, authorship, years, network.coauthor_pairs(authorship))
    assert summary._jdf.queryExecution().executedPlan().toString().count("Generate explode(left") == 1
    assert {r.author_id: r.coauthors for r in summary.collect()}["a041"] == 89
