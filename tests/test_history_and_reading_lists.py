"""Past states of papers and chains of citations, against plain walks over the same rows."""

import pytest

from compare import data_dir, normalise
from papergraph.operators import citations
from papergraph.plans import citation_jobs, jobs


def walk(cites: dict[str, set[str]], seed: str) -> dict[str, int]:
    """Papers that the seed cites through any chain, with the length of the shortest."""
    hops, last = {seed: 0}, [seed]
    while last:
        last = [c for p in last for c in cites.get(p, ()) if c not in hops and not hops.update({c: hops[p] + 1})]
    return {c: n for c, n in hops.items() if n}


def test_reading_lists_end_in_circles_and_take_the_shortest_chain(spark):
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("d", "e"), ("e", "c"), ("c", "f"), ("x", "a"), ("c", None)]
    edges = spark.createDataFrame(pairs[:-1], "citing_id string, cited_id string")
    cites = {p: {c for q, c in pairs[:-1] if q == p} for p, _ in pairs}
    seeds = spark.createDataFrame([("a",), ("a",), ("x",), ("f",), (None,)], "paper_id string")
    got = sorted(tuple(r) for r in citations.reading_lists(seeds, edges).collect())
    assert got == sorted((s, c, n) for s in ("a", "x", "f") for c, n in walk(cites, s).items())


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_reading_lists_of_requests(spark, sample):
    folder = data_dir(sample)
    cites: dict[str, set[str]] = {}
    for r in citation_jobs.build_citation_graph(spark, folder).collect():
        cites.setdefault(r["citing_id"], set()).add(r["cited_id"])
    papers = {r["id"]: (r["title"], r["pub_year"]) for r in jobs.clean_metadata(spark, folder).collect()}
    asked = spark.read.parquet(f"{folder}/lookup_requests.parquet").where("kind = 'paper'").collect()
    want = [(r["request_id"], r["value"], c, n, *papers[c]) for r in asked if r["value"] in papers for c, n in walk(cites, r["value"]).items()]
    got = citation_jobs.reading_list_for_papers(spark, folder).collect()
    assert want and normalise(got) == normalise(want)


def test_states_without_an_end_are_the_merged_papers(spark):
    folder = data_dir("sf0.01")
    for _ in range(2):
        history = jobs.paper_record_history(spark, folder)
    live = history.where("valid_to is null").drop("change_id", "valid_from", "valid_to")
    merged = jobs.merge_record_changes(spark, folder)
    assert live.columns == merged.columns and normalise(live.collect()) == normalise(merged.collect())
    assert history.count() == history.select("id", "change_id").distinct().count()
