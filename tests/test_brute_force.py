"""Jobs without reference SQL, checked against brute-force Python over the same rows."""

import itertools
import math
from collections import defaultdict, deque

import numpy as np
import pytest

from compare import data_dir
from papergraph.operators import learning, similarity
from papergraph.operators.text import abstract_tokens
from papergraph.plans import jobs
from papergraph.sources import TableFolder

SAMPLE = "sf0.01"


@pytest.fixture(scope="module")
def folder():
    return data_dir(SAMPLE)


@pytest.fixture(scope="module")
def authorship(spark, folder):
    graph = jobs._graph(spark, folder)
    rows = graph.wrote.select("author_id", "paper_id").distinct().collect()
    authors = [r["author_id"] for r in graph.authors.collect()]
    names = {r["author_id"]: r["full_name_normalised"] for r in graph.authors.collect()}
    return [(r["author_id"], r["paper_id"]) for r in rows], authors, names


def _coauthor_graph(pairs):
    by_paper = defaultdict(set)
    for author, paper in pairs:
        by_paper[paper].add(author)
    neighbours = defaultdict(set)
    for members in by_paper.values():
        for a, b in itertools.permutations(members, 2):
            neighbours[a].add(b)
    return neighbours


def test_components_match_union_find(spark, folder, authorship):
    pairs, authors, _ = authorship
    neighbours = _coauthor_graph(pairs)
    component = {}
    for start in sorted(authors):
        if start in component:
            continue
        seen, queue = {start}, deque([start])
        while queue:
            node = queue.popleft()
            for nxt in neighbours[node]:
                if nxt not in seen:
                    seen.add(nxt)
                    queue.append(nxt)
        label = min(seen)
        for node in seen:
            component[node] = (label, len(seen))
    got = {
        r["author_id"]: (r["component_id"], r["component_size"])
        for r in jobs.author_collaboration_components(spark, folder).collect()
    }
    assert got == component


def test_collaboration_distance_matches_bfs(spark, folder, authorship):
    pairs, _, names = authorship
    neighbours = _coauthor_graph(pairs)
    sources = [a for a, n in names.items() if n == "tamsin orveld"]
    expected = {}
    if sources:
        expected = {sources[0]: 0}
        queue = deque(sources)
        while queue:
            node = queue.popleft()
            for nxt in neighbours[node]:
                if nxt not in expected:
                    expected[nxt] = expected[node] + 1
                    queue.append(nxt)
    got = {r["author_id"]: r["hops"] for r in jobs.collaboration_distance(spark, folder).collect()}
    assert got == expected


def test_converged_pagerank_is_a_fixed_point(spark, folder):
    graph = jobs._graph(spark, folder)
    edges = {
        (r["paper_id"], "A" + r["author_id"]) for r in graph.wrote.collect()
    } | {(r["paper_id"], "C" + r["concept_id"]) for r in graph.has_concept.collect()}
    papers = [r["id"] for r in graph.papers.collect()]
    nodes = sorted(set(papers) | {o for _, o in edges})
    index = {n: i for i, n in enumerate(nodes)}
    adjacency = defaultdict(list)
    for p, o in edges:
        adjacency[index[p]].append(index[o])
        adjacency[index[o]].append(index[p])
    rank = np.ones(len(nodes))
    degree = np.array([max(len(adjacency[i]), 1) for i in range(len(nodes))])
    src = np.array([i for i in adjacency for _ in adjacency[i]])
    dst = np.array([j for i in adjacency for j in adjacency[i]])
    for _ in range(5000):
        sums = np.bincount(dst, weights=(rank / degree)[src], minlength=len(nodes))
        new = 0.15 + 0.85 * sums
        if np.max(np.abs(new - rank)) < 1e-12:
            break
        rank = new
    got = {r["paper_id"]: r["score"] for r in jobs.paper_pagerank_converged(spark, folder).collect()}
    assert set(got) == set(papers)
    for paper in papers:
        assert got[paper] == pytest.approx(rank[index[paper]], rel=1e-4)


def test_subject_pagerank_matches_direct_rounds(spark, folder):
    graph = jobs._graph(spark, folder)
    requests = TableFolder(spark, folder).lookup_requests()
    subjects = {r["value"] for r in requests.where("kind = 'category'").collect()}
    members = defaultdict(set)
    for r in graph.contains.collect():
        if r["category"] in subjects:
            members[r["category"]].add(r["id"])
    wrote = [(r["paper_id"], "A" + r["author_id"]) for r in graph.wrote.collect()]
    has = [(r["paper_id"], "C" + r["concept_id"]) for r in graph.has_concept.collect()]
    expected = {}
    for subject, papers in members.items():
        edges = {(p, o) for p, o in wrote + has if p in papers}
        adjacency = defaultdict(set)
        for p, o in edges:
            adjacency[p].add(o)
            adjacency[o].add(p)
        rank = {v: 1.0 for v in set(papers) | set(adjacency)}
        for _ in range(20):
            rank = {
                v: 0.15 + 0.85 * sum(rank[u] / len(adjacency[u]) for u in adjacency[v])
                for v in rank
            }
        for p in papers:
            expected[(subject, p)] = rank[p]
    got = {
        (r["category"], r["paper_id"]): r["score"]
        for r in jobs.subject_pagerank(spark, folder).collect()
    }
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, rel=1e-9)


def test_near_duplicates_on_made_up_sets(spark):
    base = [f"word{i}" for i in range(40)]
    rows = [
        ("a", base),
        ("b", base[:39] + ["other"]),  # Jaccard 39/41, above 0.9
        ("c", base[:20] + [f"x{i}" for i in range(20)]),  # about 0.33
        ("d", base),  # exact copy of a
        ("e", []),
    ]
    tokens = spark.createDataFrame(rows, "paper_id string, tokens array<string>")
    got = {(r["paper_a"], r["paper_b"]): r["jaccard"] for r in similarity.near_duplicates(tokens).collect()}
    assert got[("a", "d")] == 1.0
    assert got[("a", "b")] == pytest.approx(39 / 41)
    assert ("a", "c") not in got and ("c", "d") not in got
    assert all(v >= 0.6 for v in got.values())


def test_approximate_statistics_within_bounds(spark, folder):
    graph = jobs._graph(spark, folder)
    cats = defaultdict(set)
    for r in graph.contains.collect():
        cats[r["category"]].add(r["id"])
    writers = defaultdict(set)
    for r in graph.wrote.collect():
        writers[r["paper_id"]].add(r["author_id"])
    got = {r["category"]: r for r in jobs.approx_distinct_authors_per_category(spark, folder).collect()}
    for category, papers in cats.items():
        exact = len(set().union(*[writers[p] for p in papers]))
        assert got[category]["papers"] == len(papers)
        assert abs(got[category]["authors_estimate"] - exact) <= 0.05 * exact

    counts = defaultdict(int)
    for r in abstract_tokens(jobs._cleaned(spark, folder)).collect():
        for t in r["tokens"]:
            counts[t] += 1
    total = sum(counts.values())
    heavy = {r["term"]: r["est_count"] for r in jobs.approx_top_terms(spark, folder).collect()}
    assert {t for t, c in counts.items() if c >= 0.001 * total} <= set(heavy)
    for term, est in heavy.items():
        assert counts[term] >= 0.0008 * total
        assert abs(est - counts[term]) <= 0.0001 * total


def test_length_quantiles_within_rank_error(spark, folder):
    graph = jobs._graph(spark, folder)
    tokens = {r["paper_id"]: len(r["tokens"]) for r in abstract_tokens(jobs._cleaned(spark, folder)).collect()}
    fields = defaultdict(set)
    labels = {r["category"]: r["field"] for r in graph.mapping.collect()}
    for r in graph.contains.collect():
        fields[labels[r["category"]]].add(r["id"])
    for row in jobs.approx_abstract_length_quantiles(spark, folder).collect():
        lengths = sorted(tokens[p] for p in fields[row["field"]])
        n = len(lengths)
        assert row["papers"] == n
        for q, value in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, v in enumerate(lengths) if v == value]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def test_field_classifier_accuracy(spark, folder):
    predictions = jobs.field_classifier(spark, folder).collect()
    assert predictions
    accuracy = np.mean([r["true_field"] == r["predicted_field"] for r in predictions])
    assert accuracy >= 0.85


def test_topic_clusters_purity(spark, folder):
    tables = TableFolder(spark, folder)
    clusters = {r["paper_id"]: r["cluster"] for r in jobs.embedding_topic_clusters(spark, folder).collect()}
    labels = {
        r["paper_id"]: r["field"]
        for r in learning.field_labels(jobs._cleaned(spark, folder), tables.category_map()).collect()
    }
    k = learning.field_count(tables.category_map())
    assert set(clusters.values()) <= set(range(k))
    tally = defaultdict(lambda: defaultdict(int))
    for paper, cluster in clusters.items():
        if paper in labels:
            tally[cluster][labels[paper]] += 1
    agree = sum(max(c.values()) for c in tally.values())
    assert agree / sum(sum(c.values()) for c in tally.values()) >= 0.8
