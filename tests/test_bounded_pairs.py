"""Jobs whose answers are pairs, on made-up papers: no pair comes twice, and none is held to find that out."""

from itertools import combinations

from papergraph.operators import analytics, lookups


def test_related_papers_are_not_compared_with_each_other(spark, scratch):
    # Some papers share several labels, some have none.
    labels = {f"p{n}": {(f"f{n * k % 3}", f"s{n * k % 4}") for k in range(n % 5)} for n in range(30)} | {"p30": {("f1", None), (None, "s1")}}
    rows = spark.createDataFrame([(p, *label) for p, found in labels.items() for label in found], "paper_id string, field string, subcategory string")
    folders = {}
    for name in ("fields_by_paper", "papers_by_field"):
        folders[name] = f"{scratch}/{name}"
        rows.withColumn("part", lookups._part(lookups.TABLES[name][0])).write.partitionBy("part").parquet(folders[name])
    stored = lookups.StoredNeighbours(spark, folders)
    asked = {1: "p4", 2: "p9", 3: "p5", 4: "p30", 5: "p4"}
    requests = spark.createDataFrame([(n, "paper", p) for n, p in asked.items()], "request_id long, kind string, value string")
    for level, key in (("field", lambda label: label[:1]), ("subcategory", lambda label: label)):
        known = {p: {key(label) for label in found if None not in key(label)} for p, found in labels.items()}
        related = lookups.related_papers(stored, requests, level)
        expected = [(n, p, other) for n, p in asked.items() for other in labels if other != p and known[p] & known[other]]
        assert sorted(map(tuple, related.collect())) == sorted(expected)
        plan = related._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate" not in plan[: plan.index("Join")]


def test_cooccurrence_counts_pairs_without_their_papers(spark):
    papers = {f"p{n}": {f"c{n * k % 7}" for k in range(1, 5)} for n in range(40)}
    rows = [(p, c) for p, found in papers.items() for c in found]
    # A repeated row counts once; a row without a paper or a concept not at all.
    table = spark.createDataFrame([*rows, rows[0], (None, "c1"), (None, "c2"), ("p1", None)], "paper_id string, concept string")
    counted = analytics.concept_cooccurrence(table)
    expected = {}
    for found in papers.values():
        for pair in combinations(sorted(found), 2):
            expected[pair] = expected.get(pair, 0) + 1
    assert {(r.concept_a, r.concept_b): r.papers for r in counted.collect()} == expected
    assert "Join" not in counted._jdf.queryExecution().optimizedPlan().toString()
