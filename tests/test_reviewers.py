"""Suggested reviewers against a plain search over all earlier papers."""

from collections import Counter

from compare import data_dir
from papergraph.plans import jobs


def _by(rows, key, value):
    found: dict[str, set[str]] = {}
    for r in rows:
        found.setdefault(r[key], set()).add(r[value])
    return found


def test_reviewers_equal_a_search_over_all_papers(spark):
    folder = data_dir("sf0.01")
    earlier = {r["id"] for r in jobs.clean_metadata(spark, folder).select("id").collect()}
    merged = jobs.merge_record_changes(spark, folder)
    arrived = {r["id"] for r in merged.select("id").collect()} - earlier
    concepts = _by(jobs.mine_paper_concepts(spark, folder).collect(), "paper_id", "concept")
    new_concepts = _by(jobs.incremental_concept_refresh(spark, folder).collect(), "paper_id", "concept")
    authors = _by(jobs.export_wrote_edges(spark, folder).collect(), "end_id", "start_id")
    new_authors = _by(jobs.entities.author_pairs(merged).collect(), "paper_id", "author_id")

    want = set()
    for paper in arrived:
        own = new_authors.get(paper, set())
        barred = own.union(*[a for a in authors.values() if a & own])
        shared: dict[str, list[int]] = {}
        for other in earlier:
            n = len(concepts.get(other, set()) & new_concepts.get(paper, set()))
            for author in authors.get(other, set()) - barred if n else ():
                shared.setdefault(author, []).append(n)
        best = sorted((-max(ns), -Counter(ns)[max(ns)], a) for a, ns in shared.items())[:5]
        want |= {(paper, rank, a, -s, -n) for rank, (s, n, a) in enumerate(best, 1)}
    got = [tuple(r) for r in jobs.suggest_reviewers(spark, folder).collect()]
    assert want and len(got) == len(want) and set(got) == want
