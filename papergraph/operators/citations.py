"""Citations between papers, matched from reference lists of another source.

Reference lists spell their targets loosely: as an id with spaces or a version mark, or as a DOI
in any case. All spellings of a reference are looked up in one join, against one table that holds
every paper's id and every DOI that belongs to a single paper.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papergraph.operators.entities import GRAPH_TABLES_CTE
from papergraph.runtime import cut_lineage, fresh_work_path

DAMPING = 0.85
#: Score of a paper that nobody cites.
BASE = 0.15
ROUNDS = 20
CHECKPOINT_EVERY = 10
SUGGESTIONS = 10


def _doi_key(doi: Column) -> Column:
    """A DOI without outer spaces, its ASCII letters in lower case; null if blank."""
    plain = F.translate(F.trim(doi), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(plain != "", F.concat(F.lit("doi:"), plain))


def _id_key(paper_id: Column) -> Column:
    return F.concat(F.lit("id:"), paper_id)


def paper_keys(records: DataFrame) -> DataFrame:
    """``(key, paper)``: what a reference may call each paper. A DOI held by several ids is left out."""
    known = records.where(F.col("id").isNotNull())
    dois = (
        known.select(_doi_key(F.col("doi")).alias("key"), "id")
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.min("id").alias("paper"), F.max("id").alias("other"))
        .where(F.col("paper") == F.col("other"))
        .select("key", "paper")
    )
    ids = known.select("id").distinct()
    return ids.select(_id_key(F.col("id")).alias("key"), F.col("id").alias("paper")).unionByName(dois)


def match_references(records: DataFrame, references: DataFrame) -> DataFrame:
    """Every reference with the ``paper`` it cites and the ``reason`` why it gives no edge.

    The cited paper is the first found by id, by id without a final version mark, or by DOI.
    ``reason`` is ``unknown_citing``, ``unknown_cited``, ``self_citation`` or null. ``records`` is the
    raw dump, whose repeated rows may each hold a DOI; ``ref_id`` is unique in ``references``.
    """
    columns = ["ref_id", "citing_id", "cited_id", "cited_doi"]
    trimmed = F.trim("cited_id")
    spellings = [
        _id_key(trimmed),
        _id_key(F.regexp_replace(trimmed, r"v[0-9]+\z", "")),
        _doi_key(F.col("cited_doi")),
    ]
    tries = F.array(*[F.struct(F.lit(i).alias("turn"), k.alias("key")) for i, k in enumerate(spellings)])
    spelled = references.select(
        *columns, F.explode_outer(F.filter(tries, lambda t: t["key"].isNotNull())).alias("try")
    ).select(*columns, "try.turn", "try.key")
    hit = F.when(F.col("paper").isNotNull(), F.struct("turn", "paper"))
    matched = (
        spelled.join(paper_keys(records), "key", "left")
        .groupBy(*columns)
        .agg(F.min(hit)["paper"].alias("paper"))
    )
    citing = records.where(F.col("id").isNotNull()).select(F.col("id").alias("citing_id")).distinct()
    reason = (
        F.when(F.col("known").isNull(), "unknown_citing")
        .when(F.col("paper").isNull(), "unknown_cited")
        .when(F.col("paper") == F.col("citing_id"), "self_citation")
    )
    return matched.join(citing.withColumn("known", F.lit(True)), "citing_id", "left").select(
        *columns, "paper", reason.alias("reason")
    )


def citation_edges(matched: DataFrame) -> DataFrame:
    """``(citing_id, cited_id, listed)``: each pair once, with the number of references that give it."""
    return (
        matched.where(F.col("reason").isNull())
        .groupBy("citing_id", F.col("paper").alias("cited_id"))
        .agg(F.count(F.lit(1)).alias("listed"))
    )


def reading_lists(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """``(paper_id, cited_id, hops)``: all papers that each seed cites, directly or through others.

    ``seeds`` has a ``paper_id`` column. ``hops`` counts the citations of the shortest chain.
    Every round follows one more citation from the papers found last, for all seeds at once, and is
    written to the shared work folder. It drops papers that a list already has, so circles end.
    """
    spark, path = edges.sparkSession, fresh_work_path(edges.sparkSession, "reading_lists")
    found = f"{path}/found"
    start = seeds.select("paper_id", F.col("paper_id").alias("cited_id")).where(F.col("paper_id").isNotNull()).distinct()
    start.write.parquet(f"{found}/hops=0")
    hops = 0
    while True:
        known = spark.read.schema("paper_id string, cited_id string, hops int").parquet(found)
        last = known.where(F.col("hops") == hops)
        if last.isEmpty():
            return known.where(F.col("hops") > 0)
        hops += 1
        onward = last.select("paper_id", F.col("cited_id").alias("citing_id")).join(edges.select("citing_id", "cited_id"), "citing_id")
        new = onward.select("paper_id", "cited_id").distinct().join(known, ["paper_id", "cited_id"], "left_anti")
        new.write.parquet(f"{found}/hops={hops}")


def citation_pagerank(
    papers: DataFrame, edges: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING, base: float = BASE
) -> DataFrame:
    """``(paper_id, score)`` after exactly ``rounds`` synchronous rounds from citing to cited papers.

    Only the sums that papers receive move between rounds. A paper that nobody cites receives
    nothing and scores ``base``; what papers without references hold isn't passed on.
    """
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    out = edges.groupBy("citing_id").agg((F.lit(1.0) / F.count(F.lit(1))).alias("share"))
    shares = cut_lineage(edges.select("citing_id", "cited_id").join(out, "citing_id"))
    score = F.lit(base) + F.lit(damping) * F.coalesce("received", F.lit(0.0))
    received = shares.groupBy("cited_id").agg(F.sum("share").alias("received"))
    for step in range(2, rounds + 1):
        ranks = received.withColumnRenamed("cited_id", "citing_id")
        received = (
            shares.join(ranks, "citing_id", "left")
            .groupBy("cited_id")
            .agg(F.sum(F.col("share") * score).alias("received"))
        )
        if step % CHECKPOINT_EVERY == 0 and step < rounds:
            received = cut_lineage(received)
    return papers.select(F.col("id").alias("cited_id")).join(received, "cited_id", "left").select(
        F.col("cited_id").alias("paper_id"), score.alias("score")
    )


def author_impact(authors: DataFrame, authorship: DataFrame, edges: DataFrame) -> DataFrame:
    """Papers, citations, citations by others and h-index of every author.

    ``authorship`` holds distinct ``(author_id, paper_id)``. An author's papers are first counted by
    how often they are cited, so that the ranking behind the h-index stays small for any author:
    h is the greatest of min(c, papers cited c times or more) over the counts c that occur.
    """
    cited = edges.groupBy(F.col("cited_id").alias("paper_id")).agg(F.count(F.lit(1)).alias("cites"))
    levels = (
        authorship.join(cited, "paper_id", "left")
        .groupBy("author_id", F.coalesce("cites", F.lit(0)).alias("cites"))
        .agg(F.count(F.lit(1)).alias("papers"))
    )
    from_top = Window.partitionBy("author_id").orderBy(F.desc("cites"))
    totals = (
        levels.withColumn("as_often", F.sum("papers").over(from_top))
        .groupBy("author_id")
        .agg(
            F.sum("papers").alias("papers"),
            F.sum(F.col("papers") * F.col("cites")).alias("citations"),
            F.max(F.least("cites", "as_often")).cast("int").alias("h_index"),
        )
    )
    own = (
        edges.join(authorship.withColumnRenamed("paper_id", "cited_id"), "cited_id")
        .join(authorship.withColumnRenamed("paper_id", "citing_id"), ["author_id", "citing_id"], "left_semi")
        .groupBy("author_id")
        .agg(F.count(F.lit(1)).alias("own"))
    )
    none = F.lit(0).cast("long")
    return (
        authors.select("author_id")
        .join(totals, "author_id", "left")
        .join(own, "author_id", "left")
        .select(
            "author_id",
            F.coalesce("papers", none).alias("papers"),
            F.coalesce("citations", none).alias("citations"),
            (F.coalesce("citations", none) - F.coalesce("own", none)).alias("citations_by_others"),
            F.coalesce("h_index", F.lit(0)).alias("h_index"),
        )
    )


def cited_together(edges: DataFrame, top_n: int = SUGGESTIONS) -> DataFrame:
    """``(paper_id, rank, other_id, together)``: the papers most often cited along with each paper.

    Each pair of a reference list is counted once and turned around after counting.
    """
    left = edges.select("citing_id", F.col("cited_id").alias("a"))
    right = edges.select("citing_id", F.col("cited_id").alias("b"))
    pairs = (
        left.join(right, "citing_id")
        .where(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("together"))
    )
    ends = F.array(
        F.struct(F.col("a").alias("paper_id"), F.col("b").alias("other_id")),
        F.struct(F.col("b").alias("paper_id"), F.col("a").alias("other_id")),
    )
    best = Window.partitionBy("paper_id").orderBy(F.desc("together"), "other_id")
    return (
        pairs.select(F.explode(ends).alias("end"), "together")
        .select("end.*", "together")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top_n)
        .select("paper_id", "rank", "other_id", "together")
    )


# Reference SQL (DuckDB dialect) over views paper_records and paper_references.
CITATIONS_CTE = r"""
ids AS (SELECT DISTINCT id FROM paper_records WHERE id IS NOT NULL),
dois AS (
    SELECT translate(trim(doi), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS doi, min(id) AS id
    FROM paper_records WHERE id IS NOT NULL AND trim(doi) <> ''
    GROUP BY 1 HAVING count(DISTINCT id) = 1
),
found AS (
    SELECT r.ref_id, c.id AS citing_id, coalesce(a.id, b.id, d.id) AS cited_id
    FROM paper_references r
    JOIN ids c ON c.id = r.citing_id
    LEFT JOIN ids a ON a.id = trim(r.cited_id)
    LEFT JOIN ids b ON b.id = regexp_replace(trim(r.cited_id), 'v[0-9]+$', '')
    LEFT JOIN dois d
        ON d.doi = translate(trim(r.cited_doi), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
),
citations AS (
    SELECT citing_id, cited_id, count(*) AS listed
    FROM found WHERE cited_id <> citing_id GROUP BY ALL
)"""

BUILD_CITATION_GRAPH_SQL = f"WITH {CITATIONS_CTE}\nSELECT * FROM citations"

CITATION_PAGERANK_SQL = f"""
WITH RECURSIVE {CITATIONS_CTE},
shares AS (SELECT citing_id, cited_id, 1.0::DOUBLE / count(*) OVER (PARTITION BY citing_id) AS share FROM citations),
ranks AS (
    SELECT id, 1.0::DOUBLE AS score, 0 AS step FROM ids
    UNION ALL
    SELECT i.id, 0.15 + 0.85 * coalesce(s.received, 0), s0.step + 1
    FROM ids i
    CROSS JOIN (SELECT max(step) AS step FROM ranks) s0
    LEFT JOIN (
        SELECT e.cited_id, sum(r.score * e.share) AS received
        FROM shares e JOIN ranks r ON r.id = e.citing_id GROUP BY 1
    ) s ON s.cited_id = i.id
    WHERE s0.step < {ROUNDS}
)
SELECT id AS paper_id, score FROM ranks WHERE step = {ROUNDS}
"""

AUTHOR_CITATION_IMPACT_SQL = f"""
WITH {GRAPH_TABLES_CTE}, {CITATIONS_CTE},
written AS (SELECT DISTINCT author_id, paper_id FROM wrote),
cited_papers AS (
    SELECT a.author_id, a.paper_id, c.citing_id, o.author_id IS NULL AS by_others
    FROM written a
    LEFT JOIN citations c ON c.cited_id = a.paper_id
    LEFT JOIN written o ON o.author_id = a.author_id AND o.paper_id = c.citing_id
),
paper_cites AS (
    SELECT author_id, paper_id, count(citing_id) AS cites, count(citing_id) FILTER (by_others) AS others
    FROM cited_papers GROUP BY ALL
),
by_cites AS (SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY cites DESC) AS place FROM paper_cites)
SELECT author_id, count(*) AS papers, CAST(sum(cites) AS BIGINT) AS citations,
       CAST(sum(others) AS BIGINT) AS citations_by_others, CAST(count(*) FILTER (cites >= place) AS INTEGER) AS h_index
FROM by_cites GROUP BY author_id
"""

PAPERS_CITED_TOGETHER_SQL = f"""
WITH {CITATIONS_CTE},
pairs AS (
    SELECT a.cited_id AS paper_id, b.cited_id AS other_id, count(*) AS together
    FROM citations a JOIN citations b ON a.citing_id = b.citing_id AND a.cited_id <> b.cited_id
    GROUP BY ALL
)
SELECT paper_id, row_number() OVER (PARTITION BY paper_id ORDER BY together DESC, other_id) AS rank, other_id, together
FROM pairs QUALIFY rank <= {SUGGESTIONS}
"""
