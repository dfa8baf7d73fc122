"""Pairs of similar papers, on made-up concepts and vectors."""

from itertools import combinations

import numpy as np

from papergraph.operators import analytics, similarity


def test_exploded_concepts_are_not_broadcast(spark):
    papers = {f"p{n:02}": {f"c{n * k % 11}" for k in range(1, 8)} | {f"d{n % 3}"} for n in range(40)}
    rows = spark.createDataFrame([(paper, c) for paper, cs in papers.items() for c in cs], "paper_id string, concept string")
    similar = analytics.paper_similarity_by_concepts(rows)
    shared = {(a, b): len(papers[a] & papers[b]) for a, b in combinations(sorted(papers), 2)}
    assert {(r.paper_a, r.paper_b): r.shared for r in similar.collect()} == {pair: n for pair, n in shared.items() if n >= 3}
    plan = similar._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=merge" in plan


def test_bitmaps_drop_unrelated_candidates_only(spark):
    rng = np.random.default_rng(5)
    # Made-up papers in pairs that share 0 to 59 of 60 terms, all in one band with everything else.
    papers = {}
    for n in range(60):
        one = [f"w{t}" for t in rng.choice(2000, 60, replace=False)]
        papers[f"a{n:02}"], papers[f"b{n:02}"] = one, one[:n] + [f"x{n}-{t}" for t in range(60 - n)]
    sets = spark.createDataFrame(list(papers.items()), "paper_id string, terms array<string>")
    keys = similarity.minhash_bands(sets, bands=1).cache()
    a, b = (keys.selectExpr(f"paper_id AS {x}", f"n_terms AS {x}_n", f"bits AS {x}_bits") for x in "ab")
    left = {(r.a, r.b) for r in a.crossJoin(b).where("a < b").where(similarity.may_reach(0.6)).select("a", "b").collect()}
    jaccard = {(x, y): len({*papers[x]} & {*papers[y]}) / len({*papers[x]} | {*papers[y]}) for x, y in combinations(sorted(papers), 2)}
    assert {pair for pair, j in jaccard.items() if j >= 0.6} <= left
    assert not {pair for pair, j in jaccard.items() if j < 0.3} & left
