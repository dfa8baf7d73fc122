"""Iterative graph algorithms: PageRank, coauthorship, components and distances.

All of them iterate joins and aggregations over edge tables. Each round moves
only vertex-sized state (ranks, labels, frontiers) across the shuffle, and
lineage is cut regularly with reliable checkpoints in the shared folder, so a
lost executor never replays more than a few rounds and plans stay small.
PageRank keeps its edges bucketed on disk by the end that a round starts from,
so that they are read in place (see :func:`stored_edges`).

PageRank here is the undamped-sum form of Brin and Page (1998):
``r(v) = (1 - d) + d * sum(r(u) / degree(u))`` over neighbours ``u``, starting
from 1 everywhere. On the paper-author-concept graph every edge joins a paper
to a non-paper, so the graph is bipartite: round ``t`` of the papers depends
only on round ``t - 1`` of the others. The paper scores after ``n`` rounds
therefore need only the alternating chain that ends at them, half the work of
updating every vertex every round.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papergraph.runtime import cut_lineage, fresh_work_path

DAMPING = 0.85
ROUNDS = 20
TOLERANCE = 1e-7
CHECKPOINT_EVERY = 10
# Sweeps between convergence checks (each check also extrapolates).
CHECK_EVERY = 5
MAX_SWEEPS = 10_000

GROUP = "grp"

# Lets Spark use the order in which bucketed files are stored, where a bucket is one file.
STORED_ORDER = "spark.sql.legacy.bucketedTableScan.outputOrdering"

# A vertex with more than one in so many edges is dealt over several tasks.
SHARE = 1000

# Coauthor pairs that one task counts: some hundred megabytes.
CELL_PAIRS = 500_000


def paper_graph_edges(wrote: DataFrame, has_concept: DataFrame) -> DataFrame:
    """``(paper, other)``: distinct undirected paper-author and paper-concept pairs.

    Author and concept ids live in separate id spaces, so each carries a label
    prefix; ``other`` is unique across both.
    """
    return (
        wrote.select(
            F.col("paper_id").alias("paper"), F.concat(F.lit("Author:"), "author_id").alias("other")
        )
        .unionByName(
            has_concept.select(
                F.col("paper_id").alias("paper"),
                F.concat(F.lit("Concept:"), "concept_id").alias("other"),
            )
        )
        .distinct()
    )


@dataclass(frozen=True)
class StoredEdges:
    """Edges in buckets of their ``ends``; heavy vertices' edges have several values of ``deal``."""

    table: DataFrame
    ends: tuple[str, ...]
    limit: int

    def join(self, weights: DataFrame) -> DataFrame:
        """Every edge with the weight ``w`` of its vertex; ``weights`` also has the vertex's degree ``deg``."""
        last = F.ceil(F.col("deg") / self.limit).cast("int") - 1
        dealt = weights.select(*self.ends, "w", F.explode(F.sequence(F.lit(0), last)).alias("deal"))
        return self.table.join(dealt, on=[*self.ends, "deal"])


@contextmanager
def stored_edges(edges: DataFrame, *ends: tuple[str, ...]) -> Iterator[list[StoredEdges]]:
    """Writes ``edges`` once for each of ``ends``, the columns that name a vertex to start from.

    The tables are bucketed by these columns, so joining a round's weights to them shuffles the
    weights only, and they are stored in the order that the join needs, so no round sorts them
    again. Rounds must run before the block ends. A vertex with more than a thousandth of all edges, of which there are fewer than
    a thousand, is cut: its edges are dealt over several buckets and its weight is sent to each.
    """
    spark = edges.sparkSession
    edges = cut_lineage(edges)
    limit = max(1, edges.count() // SHARE)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    names, stored = [], []
    order = spark.conf.get(STORED_ORDER)
    for end in ends:
        heavy = edges.groupBy(*end).agg(F.count(F.lit(1)).alias("deg")).where(F.col("deg") > limit)
        deal = F.pmod(F.xxhash64(*edges.columns), F.ceil(F.col("deg") / limit)).cast("int")
        dealt = edges.join(F.broadcast(heavy), on=list(end), how="left").select(*edges.columns, F.coalesce(deal, F.lit(0)).alias("deal"))
        names.append(f"edges_{uuid.uuid4().hex}")
        writer = dealt.repartition(buckets, *end, "deal").write.bucketBy(buckets, *end, "deal").sortBy(*end, "deal")
        writer.option("path", fresh_work_path(spark, "edges")).saveAsTable(names[-1])
        stored.append(StoredEdges(spark.table(names[-1]), end, limit))
    spark.conf.set(STORED_ORDER, "true")
    try:
        yield stored
    finally:
        spark.conf.set(STORED_ORDER, order)
        for name in names:
            spark.sql(f"DROP TABLE {name}")


def _half_step(weights: DataFrame, edges: StoredEdges, target: str, damping: float) -> DataFrame:
    """One side's new ranks from the other side's ``rank / degree`` weights.

    Returns ``(grp, target, rank, w, deg)``; a vertex's degree is the number of
    its (distinct) edges, counted in the same aggregation.
    """
    spread = edges.join(weights).groupBy(GROUP, target).agg(F.sum("w").alias("s"), F.count(F.lit(1)).alias("deg"))
    rank = F.lit(1.0 - damping) + F.lit(damping) * F.col("s")
    return spread.select(GROUP, target, rank.alias("rank"), (rank / F.col("deg")).alias("w"), "deg")


def _initial_weights(edges: StoredEdges) -> DataFrame:
    degree = edges.table.groupBy(*edges.ends).agg(F.count(F.lit(1)).alias("deg"))
    return degree.withColumn("w", F.lit(1.0) / F.col("deg"))


def _finish(papers: DataFrame, ranks: DataFrame, damping: float) -> DataFrame:
    return papers.join(ranks.select(GROUP, "paper", "rank"), on=[GROUP, "paper"], how="left").select(
        GROUP, "paper", F.coalesce("rank", F.lit(1.0 - damping)).alias("score")
    )


def bipartite_pagerank(
    papers: DataFrame,
    edges: DataFrame,
    rounds: int = ROUNDS,
    damping: float = DAMPING,
) -> DataFrame:
    """Paper scores after exactly ``rounds`` synchronous rounds, per group.

    ``papers`` is ``(grp, paper)`` and ``edges`` is ``(grp, paper, other)``,
    distinct; groups are independent graphs (a constant group gives one graph).
    Papers without edges score ``1 - damping``.
    """
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    with stored_edges(edges, (GROUP, "paper"), (GROUP, "other")) as (by_paper, by_other):
        # Round 0 is all ones; walk the chain that ends at the papers' round.
        turns = [(by_other, "paper"), (by_paper, "other")]
        ranks = _initial_weights(turns[(rounds - 1) % 2][0])
        for step in range(1, rounds + 1):
            ranks = _half_step(ranks, *turns[(rounds - step) % 2], damping)
            if step % CHECKPOINT_EVERY == 0 or step == rounds:
                ranks = cut_lineage(ranks)
    return _finish(papers, ranks, damping)


def bipartite_pagerank_converged(
    papers: DataFrame,
    edges: DataFrame,
    tolerance: float = TOLERANCE,
    damping: float = DAMPING,
    check_every: int = CHECK_EVERY,
) -> DataFrame:
    """Paper scores at the fixed point of the PageRank rule, per group.

    Sweeps update the non-paper side from the papers, then the papers from that
    (Gauss-Seidel over the two sides), which reaches the same fixed point as
    synchronous rounds in half the sweeps. A sweep maps the paper scores
    ``P`` to ``c + d^2 T P`` with ``T`` column-stochastic, so the slowest error
    component shrinks by exactly ``rho = d^2`` per sweep. Every
    ``check_every`` sweeps the largest change of any paper over one sweep is
    measured; iteration stops once it is at most ``tolerance``, and otherwise
    that component is removed by extrapolating
    ``P + rho / (1 - rho) * (P - P_previous)`` before sweeping on.
    """
    rho = damping * damping
    previous = None
    with stored_edges(edges, (GROUP, "paper"), (GROUP, "other")) as (by_paper, by_other):
        ranks = _initial_weights(by_paper)
        for sweep in range(1, MAX_SWEEPS + 1):
            ranks = _half_step(_half_step(ranks, by_paper, "other", damping), by_other, "paper", damping)
            check = sweep % check_every == 0
            if check or sweep % check_every == check_every - 1:
                ranks = cut_lineage(ranks)
            if check and previous is not None:
                change = (
                    ranks.join(previous, on=[GROUP, "paper"])
                    .agg(F.max(F.abs(F.col("rank") - F.col("prev_rank"))).alias("d"))
                    .first()["d"]
                )
                if change is None or change <= tolerance:
                    break
                jump = F.col("rank") + F.lit(rho / (1.0 - rho)) * (F.col("rank") - F.col("prev_rank"))
                ranks = cut_lineage(
                    ranks.join(previous, on=[GROUP, "paper"]).select(
                        GROUP, "paper", jump.alias("rank"), (jump / F.col("deg")).alias("w"), "deg"
                    )
                )
            previous = ranks.select(GROUP, "paper", F.col("rank").alias("prev_rank"))
        else:
            raise RuntimeError(f"PageRank did not converge to {tolerance} in {MAX_SWEEPS} sweeps")
    return _finish(papers, ranks, damping)


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    rounds: int = ROUNDS,
    damping: float = DAMPING,
) -> DataFrame:
    """Synchronous PageRank on a general undirected graph.

    ``vertices`` is ``(id)``; ``edges`` is ``(src, dst)`` holding both
    directions of every undirected edge once. Returns ``(id, score)``; a vertex
    without edges scores ``1 - damping``.
    """
    nobody = vertices.select(F.col("id").alias("member"), F.col("id").alias("via")).limit(0)
    return group_pagerank(vertices, nobody, edges.select("src", "dst", F.lit(1).alias("times")), rounds, damping)


def group_pagerank(
    vertices: DataFrame,
    groups: DataFrame,
    edges: DataFrame,
    rounds: int = ROUNDS,
    damping: float = DAMPING,
) -> DataFrame:
    """Like :func:`pagerank`, where all members of a group are linked with each other.

    ``groups`` is ``(member, via)``, distinct. ``edges`` is ``(src, dst, times)``, both directions:
    links to count so many times more, or fewer if negative. A pair in several groups needs one to
    take its repeats away. A member's neighbours in a group then weigh as much as the whole group
    without the member, so a large group costs its member count, not its square.
    """
    with stored_edges(groups, ("member",), ("via",)) as (by_member, by_via), stored_edges(edges, ("src",)) as (by_src,):
        sizes = by_via.table.groupBy("via").agg(F.count(F.lit(1)).alias("deg"))
        near = by_via.join(sizes.withColumn("w", F.col("deg") - 1)).select(
            F.col("member").alias("id"), "w", F.lit(1).alias("groups"), F.lit(0).alias("links")
        )
        other = by_src.table.select(F.col("src").alias("id"), F.col("times").alias("w"), F.lit(0).alias("groups"), F.lit(1).alias("links"))
        degree = near.unionByName(other).groupBy("id").agg(
            F.sum("w").alias("degree"), F.sum("groups").alias("groups"), F.sum("links").alias("links")
        )
        ranks = cut_lineage(degree.where(F.col("degree") > 0).withColumn("rank", F.lit(1.0)))
        for step in range(1, rounds + 1):
            weights = ranks.withColumn("w", F.col("rank") / F.col("degree"))
            sums = (
                by_member.join(weights.where("groups > 0").select(F.col("id").alias("member"), "w", F.col("groups").alias("deg")))
                .groupBy("via").agg(F.sum("w").alias("w"), F.count(F.lit(1)).alias("deg"))
            )
            linked = by_src.join(weights.where("links > 0").select(F.col("id").alias("src"), "w", F.col("links").alias("deg")))
            fixed = [F.lit(None).cast("long").alias(name) for name in ("degree", "groups", "links")]
            shares = (
                by_via.join(sums).select(F.col("member").alias("id"), "w", *fixed)
                .unionByName(linked.select(F.col("dst").alias("id"), (F.col("w") * F.col("times")).alias("w"), *fixed))
                .unionByName(weights.select("id", (-F.col("w") * F.col("groups")).alias("w"), "degree", "groups", "links"))
            )
            ranks = shares.groupBy("id").agg(
                (F.lit(1.0 - damping) + F.lit(damping) * F.sum("w")).alias("rank"),
                *[F.max(name).alias(name) for name in ("degree", "groups", "links")],
            )
            # Each round reads the last one several times.
            ranks = cut_lineage(ranks)
    return vertices.join(ranks.select("id", "rank"), on="id", how="left").select(
        "id", F.coalesce("rank", F.lit(1.0 - damping)).alias("score")
    )


# Coauthorship -------------------------------------------------------------------


def _pair_cells(authorship: DataFrame) -> DataFrame:
    """``(cell, same, left, right)``: groups of a paper's authors whose pairs are counted in ``cell``.

    Authors are dealt into groups by hash. Any two groups have a cell of their own, and so has a
    group with itself (``same``). All papers of a pair meet in one cell, which receives authors
    instead of pairs: a paper sends each author once per group, not once per coauthor. There are
    enough cells for about :data:`CELL_PAIRS` pairs each.
    """
    size = F.count(F.lit(1))
    total = authorship.groupBy("paper_id").agg((size * (size - 1) / 2).alias("pairs")).agg(F.sum("pairs")).first()[0] or 0
    cells = max(int(authorship.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / CELL_PAIRS))
    groups = math.ceil(math.sqrt(2 * cells))
    part = F.pmod(F.xxhash64("author_id"), F.lit(groups)).cast("int")
    dealt = authorship.groupBy("paper_id", part.alias("part")).agg(F.collect_list("author_id").alias("members"))
    papers = dealt.groupBy("paper_id").agg(F.array_sort(F.collect_list(F.struct("part", "members"))).alias("parts"))
    first = papers.select("parts", F.posexplode("parts").alias("pos", "a"))
    both = first.select("a", F.explode(F.expr("slice(parts, pos + 1, size(parts))")).alias("b"))
    same = F.col("a.part") == F.col("b.part")
    return (
        both.where(~same | (F.size("a.members") > 1))
        .select(
            (F.col("a.part") * groups + F.col("b.part")).alias("cell"),
            same.alias("same"),
            F.col("a.members").alias("left"),
            F.col("b.members").alias("right"),
        )
        .repartition(cells, "cell")
    )


def coauthor_pairs(authorship: DataFrame) -> DataFrame:
    """``(author_a, author_b, papers)`` for every pair of coauthors, ``author_a < author_b``.

    ``authorship`` has distinct ``(author_id, paper_id)`` rows. Large collaborations yield many
    pairs, all kept. Each is formed and counted in the task of its cell (see :func:`_pair_cells`),
    so pairs are never shuffled.
    """
    known = cut_lineage(authorship.select("author_id", "paper_id").where("author_id is not null and paper_id is not null"))
    one = _pair_cells(known).select("cell", "same", "right", F.explode("left").alias("x"))
    two = one.select("cell", "same", "x", F.explode("right").alias("y")).where(~F.col("same") | (F.col("x") < F.col("y")))
    return (
        two.groupBy("cell", F.least("x", "y").alias("author_a"), F.greatest("x", "y").alias("author_b"))
        .agg(F.count(F.lit(1)).alias("papers"))
        .select("author_a", "author_b", "papers")
    )


def undirected(pairs: DataFrame, *columns: str) -> DataFrame:
    """``(src, dst)`` with both directions of each ``(author_a, author_b)`` pair, and its other ``columns``."""
    ends = [F.struct(F.col(a).alias("src"), F.col(b).alias("dst")) for a, b in (("author_a", "author_b"), ("author_b", "author_a"))]
    return pairs.select(F.explode(F.array(*ends)).alias("link"), *columns).select("link.*", *columns)


def min_label_components(links: DataFrame) -> DataFrame:
    """``(member, component)`` of a bipartite member-connector graph.

    ``links`` is ``(member, via)``: members are connected when they share a
    connector. Labels propagate over the bipartite graph itself, so a
    connector shared by many members costs its member count, not its square:
    a connector takes the least label of its members, a member the least label
    of its connectors. Starting from each member's own value, labels settle on
    the least member of each component; iteration stops when a round changes
    no label. Members without connectors are not returned.
    """
    links = cut_lineage(links.select("member", "via").distinct())
    labels = cut_lineage(links.select("member").distinct().withColumn("label", F.col("member")))
    while True:
        via_labels = links.join(labels, on="member").groupBy("via").agg(
            F.min("label").alias("vlabel")
        )
        proposed = links.join(via_labels, on="via").groupBy("member").agg(
            F.min("vlabel").alias("proposed")
        )
        updated = cut_lineage(
            labels.join(proposed, on="member", how="left").select(
                "member",
                F.least(F.col("label"), F.coalesce("proposed", F.col("label"))).alias("label"),
                (F.col("proposed") < F.col("label")).alias("changed"),
            )
        )
        changed = updated.where(F.col("changed")).limit(1).count()
        labels = updated.select("member", "label")
        if not changed:
            break
    return labels.select("member", F.col("label").alias("component"))


def connected_components(authorship: DataFrame, authors: DataFrame) -> DataFrame:
    """``(author_id, component_id, component_size)`` of the coauthorship graph.

    Components are found on the author-paper graph (see
    :func:`min_label_components`), so a large collaboration never expands into
    its coauthor pairs. ``component_id`` is the least author id of the
    component; every author in ``authors`` gets a row.
    """
    links = authorship.select(F.col("author_id").alias("member"), F.col("paper_id").alias("via"))
    found = min_label_components(links)
    labels = authors.select(F.col("author_id").alias("member")).join(found, on="member", how="left")
    labels = labels.select(
        F.col("member").alias("author_id"),
        F.coalesce("component", F.col("member")).alias("component_id"),
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, on="component_id").select(
        "author_id", "component_id", "component_size"
    )


def hop_distances(authorship: DataFrame, sources: DataFrame) -> DataFrame:
    """``(author_id, hops)``: shortest coauthorship distance from the source authors.

    Breadth-first search over the author-paper graph: each round expands the
    frontier's unvisited papers and then their unvisited authors. Only
    reachable authors are returned.
    """
    links = cut_lineage(authorship.select("author_id", "paper_id").distinct())
    visited = cut_lineage(sources.select("author_id", F.lit(0).alias("hops")).distinct())
    seen_papers = None
    frontier = visited
    hops = 0
    while True:
        papers = frontier.join(links, on="author_id").select("paper_id").distinct()
        if seen_papers is not None:
            papers = papers.join(seen_papers, on="paper_id", how="left_anti")
        papers = cut_lineage(papers)
        if papers.limit(1).count() == 0:
            break
        seen_papers = papers if seen_papers is None else cut_lineage(seen_papers.unionByName(papers))
        hops += 1
        reached = (
            papers.join(links, on="paper_id")
            .select("author_id")
            .distinct()
            .join(visited, on="author_id", how="left_anti")
        )
        frontier = cut_lineage(reached.select("author_id", F.lit(hops).alias("hops")))
        if frontier.limit(1).count() == 0:
            break
        visited = cut_lineage(visited.unionByName(frontier))
    return visited


def _graph_cte() -> str:
    from papergraph.operators.entities import GRAPH_TABLES_CTE

    return GRAPH_TABLES_CTE


def _unrolled_pagerank_sql(rounds: int, damping: float) -> str:
    """Synchronous rounds over ``links(src, dst)`` and ``deg(v, d)``, one CTE per round."""
    steps = ["rank0 AS (SELECT v, 1.0::DOUBLE AS r FROM deg)"]
    for k in range(1, rounds + 1):
        steps.append(
            f"rank{k} AS (SELECT l.dst AS v, {1 - damping} + {damping} * sum(p.r / dg.d) AS r "
            f"FROM links l JOIN rank{k - 1} p ON p.v = l.src JOIN deg dg ON dg.v = l.src "
            f"GROUP BY l.dst)"
        )
    return ",\n".join(steps)


# Reference SQL (DuckDB dialect) for the coauthorship and PageRank jobs, over
# views paper_records, category_map and lookup_requests.
COAUTHOR_PAIRS_SQL = f"""
WITH {_graph_cte()}
SELECT a.author_id AS author_a, b.author_id AS author_b, count(*) AS papers
FROM authorship a JOIN authorship b ON a.paper_id = b.paper_id AND a.author_id < b.author_id
GROUP BY ALL
"""
PAPER_PAGERANK_SQL = f"""
WITH {_graph_cte()},
links0 AS (
    SELECT DISTINCT paper_id AS p, 'Author:' || author_id AS o FROM wrote
    UNION SELECT DISTINCT paper_id, 'Concept:' || concept_id FROM has_concept
),
links AS (SELECT p AS src, o AS dst FROM links0 UNION ALL SELECT o, p FROM links0),
deg AS (SELECT src AS v, count(*) AS d FROM links GROUP BY src),
{_unrolled_pagerank_sql(ROUNDS, DAMPING)}
SELECT p.id AS paper_id, coalesce(r.r, {1 - DAMPING}) AS score
FROM papers p LEFT JOIN rank{ROUNDS} r ON r.v = p.id
"""
AUTHOR_PAGERANK_SQL = f"""
WITH {_graph_cte()},
coauthors AS (
    SELECT DISTINCT a.author_id AS x, b.author_id AS y
    FROM authorship a JOIN authorship b ON a.paper_id = b.paper_id AND a.author_id < b.author_id
),
links AS (SELECT x AS src, y AS dst FROM coauthors UNION ALL SELECT y, x FROM coauthors),
deg AS (SELECT src AS v, count(*) AS d FROM links GROUP BY src),
{_unrolled_pagerank_sql(ROUNDS, DAMPING)}
SELECT a.author_id, coalesce(r.r, {1 - DAMPING}) AS score
FROM authors a LEFT JOIN rank{ROUNDS} r ON r.v = a.author_id
"""
