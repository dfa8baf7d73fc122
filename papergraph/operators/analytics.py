"""Reports over the graph tables: concept statistics, category statistics and author profiles.

All are aggregations with partial (map-side) combining, so hot keys such as a
very common category or a prolific author are pre-aggregated before they are
shuffled. Pair-producing reports are built so that every intermediate pair is
part of the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from papergraph.operators import entities
from papergraph.operators.concepts import SCORE_DIGITS
from papergraph.runtime import cut_lineage


def _rank_within(df: DataFrame, part: str, order: list, limit: int) -> DataFrame:
    window = Window.partitionBy(part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(window).cast("int")).where(
        F.col("rank") <= limit
    )


# Concepts ---------------------------------------------------------------------


def concept_cooccurrence(paper_concepts: DataFrame) -> DataFrame:
    """``(concept_a, concept_b, papers)``: how many papers have both concepts.

    Pairs are formed within a paper's list, so each paper brings a pair once and papers needn't be
    told apart when counting. A paper has at most ``top_n`` concepts, so it contributes a bounded
    number of pairs however hot its concepts are.
    """
    listed = paper_concepts.where(F.col("paper_id").isNotNull()).groupBy("paper_id").agg(F.array_sort(F.collect_set("concept")).alias("listed"))
    first = listed.select("listed", F.posexplode("listed").alias("pos", "concept_a"))
    pairs = first.select("concept_a", F.explode(F.expr("slice(listed, pos + 2, size(listed))")).alias("concept_b"))
    return pairs.groupBy("concept_a", "concept_b").agg(F.count(F.lit(1)).alias("papers"))


def concept_trends_by_year(paper_concepts: DataFrame, cleaned: DataFrame) -> DataFrame:
    """``(concept, pub_year, papers)``; a null year is its own group."""
    years = cleaned.select(F.col("id").alias("paper_id"), "pub_year")
    return (
        paper_concepts.join(years, on="paper_id")
        .groupBy("concept", "pub_year")
        .agg(F.count_distinct("paper_id").alias("papers"))
    )


def emerging_concepts(paper_concepts: DataFrame, cleaned: DataFrame) -> DataFrame:
    """``(concept, first_year, first_year_papers, total_papers)`` per concept."""
    per_year = concept_trends_by_year(paper_concepts, cleaned)
    earliest = F.min(F.when(F.col("pub_year").isNotNull(), F.struct("pub_year", "papers")))
    return per_year.groupBy("concept").agg(
        earliest.alias("_first"), F.sum("papers").alias("total_papers")
    ).select(
        "concept",
        F.col("_first.pub_year").alias("first_year"),
        F.coalesce(F.col("_first.papers"), F.lit(0)).cast("bigint").alias("first_year_papers"),
        F.col("total_papers").cast("bigint"),
    )


def category_top_concepts(
    paper_concepts: DataFrame, contains_edges: DataFrame, limit: int = 10
) -> DataFrame:
    """``(category, rank, concept, papers)``: the most common concepts among a category's papers."""
    members = contains_edges.select("category", F.col("id").alias("paper_id")).distinct()
    counts = (
        members.join(paper_concepts.select("paper_id", "concept"), on="paper_id")
        .groupBy("category", "concept")
        .agg(F.count(F.lit(1)).alias("papers"))
    )
    ranked = _rank_within(
        counts, "category", [F.col("papers").desc(), F.col("concept").asc()], limit
    )
    return ranked.select("category", "rank", "concept", "papers")


def author_top_concepts(
    paper_concepts: DataFrame, authorship: DataFrame, limit: int = 5
) -> DataFrame:
    """``(author_id, rank, concept, score_sum)``: an author's concepts by total score."""
    sums = (
        authorship.join(paper_concepts, on="paper_id")
        .groupBy("author_id", "concept")
        .agg(F.sum("tfidf_score").alias("score_sum"))
    )
    ranked = _rank_within(
        sums,
        "author_id",
        [F.round("score_sum", SCORE_DIGITS).desc(), F.col("concept").asc()],
        limit,
    )
    return ranked.select("author_id", "rank", "concept", "score_sum")


def _triples(concepts_col: str) -> F.Column:
    """All 3-element subsets of a short sorted array, as sorted arrays."""
    items = F.array_sort(F.col(concepts_col))
    idx = F.sequence(F.lit(0), F.size(items) - 1)
    nested = F.transform(
        idx,
        lambda i: F.transform(
            idx, lambda j: F.transform(idx, lambda k: F.array(i, j, k))
        ),
    )
    ordered = F.filter(
        F.flatten(F.flatten(nested)),
        lambda t: (t[0] < t[1]) & (t[1] < t[2]),
    )
    return F.transform(ordered, lambda t: F.array(items[t[0]], items[t[1]], items[t[2]]))


def paper_similarity_by_concepts(paper_concepts: DataFrame, min_shared: int = 3) -> DataFrame:
    """``(paper_a, paper_b, shared)`` for papers sharing at least three concepts.

    Each paper emits every 3-subset of its (at most ten) concepts; two papers
    meet on a subset exactly when they share those three concepts. So every
    joined pair is an answer, however many papers a hot concept sits on. It is
    kept only where the subset holds the first three concepts that the two share,
    so pairs need no further shuffle to tell repeats. Concepts are numbered to keep rows
    short. The exploded subsets are far larger than their source, by which Spark
    would choose to broadcast them, so the join is told to sort and merge.
    """
    if min_shared != 3:
        raise ValueError("only triples are supported")
    mined = cut_lineage(paper_concepts.select("paper_id", "concept").where("paper_id is not null and concept is not null").distinct())
    numbers = cut_lineage(mined.select("concept").distinct().withColumn("number", F.monotonically_increasing_id()))
    per_paper = mined.join(numbers, on="concept").groupBy("paper_id").agg(F.array_sort(F.collect_list("number")).alias("concepts"))
    keyed = per_paper.where(F.size("concepts") >= 3).select("paper_id", "concepts", F.explode(_triples("concepts")).alias("triple"))
    left = keyed.select(F.col("paper_id").alias("paper_a"), F.col("concepts").alias("a"), "triple")
    right = keyed.select(F.col("paper_id").alias("paper_b"), F.col("concepts").alias("b"), "triple")
    common = F.array_intersect("a", "b")
    return (
        left.hint("merge")
        .join(right, on="triple")
        .where((F.col("paper_a") < F.col("paper_b")) & (F.slice(common, 1, 3) == F.col("triple")))
        .select("paper_a", "paper_b", F.size(common).alias("shared"))
    )


# Categories -------------------------------------------------------------------


def paper_categories(contains_edges: DataFrame) -> DataFrame:
    """Distinct ``(paper_id, category)`` of mapped codes."""
    return contains_edges.select(F.col("id").alias("paper_id"), "category").distinct()


def category_cross_listing(contains_edges: DataFrame) -> DataFrame:
    """``(category_a, category_b, papers)``: papers listed in both categories."""
    pc = paper_categories(contains_edges)
    left = pc.select("paper_id", F.col("category").alias("category_a"))
    right = pc.select("paper_id", F.col("category").alias("category_b"))
    return (
        left.join(right, on="paper_id")
        .where(F.col("category_a") < F.col("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.count(F.lit(1)).alias("papers"))
    )


def papers_per_category_year(contains_edges: DataFrame, cleaned: DataFrame) -> DataFrame:
    """``(category, pub_year, papers)``; a code listed twice counts once."""
    years = cleaned.select(F.col("id").alias("paper_id"), "pub_year")
    return (
        paper_categories(contains_edges)
        .join(years, on="paper_id")
        .groupBy("category", "pub_year")
        .agg(F.count(F.lit(1)).alias("papers"))
    )


def field_year_rollup(contains_edges: DataFrame, mapping: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Distinct papers per (field, subcategory, year) with field-year, field and total subtotals."""
    years = cleaned.select(F.col("id").alias("paper_id"), "pub_year")
    labelled = (
        entities.paper_labels(contains_edges, mapping)
        .select("paper_id", "field", "subcategory")
        .distinct()
        .join(years, on="paper_id")
    )
    grouped = labelled.groupingSets(
        [["field", "subcategory", "pub_year"], ["field", "pub_year"], ["field"], []],
        "field",
        "subcategory",
        "pub_year",
    ).agg(
        F.count_distinct("paper_id").alias("papers"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "subcategory_year")
        .when(F.col("_gid") == 2, "field_year")
        .when(F.col("_gid") == 3, "field")
        .otherwise("all")
    )
    return grouped.select(level.alias("level"), "field", "subcategory", "pub_year", "papers")


def journal_publication_share(cleaned: DataFrame, category_map: DataFrame) -> DataFrame:
    """``(primary_category, pub_year, papers, with_journal, share)`` over mapped primary codes."""
    known = entities.broadcast_category_map(category_map).select(
        F.col("category").alias("primary_category")
    )
    primary = cleaned.select(
        F.get(F.col("categories"), 0).alias("primary_category"),
        "pub_year",
        (F.col("journal_ref").isNotNull() & (F.trim("journal_ref") != "")).alias("_journal"),
    ).join(known, on="primary_category", how="left_semi")
    return (
        primary.groupBy("primary_category", "pub_year")
        .agg(
            F.count(F.lit(1)).alias("papers"),
            F.count(F.when(F.col("_journal"), 1)).alias("with_journal"),
        )
        .withColumn("share", F.col("with_journal") / F.col("papers"))
    )


def unmapped_category_codes(cleaned: DataFrame, category_map: DataFrame) -> DataFrame:
    """``(category, papers, listings)`` for codes on papers that the map does not know."""
    known = entities.broadcast_category_map(category_map).select("category")
    return (
        entities.category_pairs(cleaned)
        .join(known, on="category", how="left_anti")
        .groupBy("category")
        .agg(
            F.count_distinct("id").alias("papers"),
            F.count(F.lit(1)).alias("listings"),
        )
    )


def category_map_quality(category_map: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per map code: row count, label variants, the chosen labels and whether papers use it."""
    stats = (
        category_map.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("field", "subcategory")).alias("label_variants"),
        )
    )
    chosen = entities.reduced_category_map(category_map).select(
        "category",
        F.col("field").alias("chosen_field"),
        F.col("subcategory").alias("chosen_subcategory"),
    )
    used = (
        entities.category_pairs(cleaned)
        .join(stats.select("category"), on="category", how="left_semi")
        .select("category")
        .distinct()
        .withColumn("used", F.lit(True))
    )
    return (
        stats.join(chosen, on="category")
        .join(used, on="category", how="left")
        .select(
            "category",
            "rows",
            "label_variants",
            "chosen_field",
            "chosen_subcategory",
            F.coalesce("used", F.lit(False)).alias("used"),
        )
    )


# Authors ----------------------------------------------------------------------


def namesake_merge_report(pairs: DataFrame) -> DataFrame:
    """Author nodes whose canonical name comes from several distinct raw spellings."""
    return (
        pairs.groupBy("author_id", "full_name_normalised")
        .agg(
            F.count_distinct(F.struct("family", "given")).alias("spellings"),
            F.count_distinct("paper_id").alias("papers"),
        )
        .where(F.col("spellings") > 1)
    )


def author_publication_summary(
    authors: DataFrame, authorship: DataFrame, cleaned: DataFrame, coauthor_pairs: DataFrame
) -> DataFrame:
    """Per author: papers, first and last year, and distinct coauthors."""
    years = cleaned.select(F.col("id").alias("paper_id"), "pub_year")
    output = (
        authorship.join(years, on="paper_id")
        .groupBy("author_id")
        .agg(
            F.count(F.lit(1)).alias("papers"),
            F.min("pub_year").alias("first_year"),
            F.max("pub_year").alias("last_year"),
        )
    )
    partners = (
        coauthor_pairs.select(F.explode(F.array("author_a", "author_b")).alias("author_id"))
        .groupBy("author_id")
        .agg(F.count(F.lit(1)).alias("coauthors"))
    )
    return (
        authors.join(output, on="author_id", how="left")
        .join(partners, on="author_id", how="left")
        .select(
            "author_id",
            "full_name_normalised",
            F.coalesce("papers", F.lit(0)).cast("bigint").alias("papers"),
            "first_year",
            "last_year",
            F.coalesce("coauthors", F.lit(0)).cast("bigint").alias("coauthors"),
        )
    )


def _graph_cte() -> str:
    from papergraph.operators.entities import GRAPH_TABLES_CTE

    return GRAPH_TABLES_CTE


# Reference SQL (DuckDB dialect) for the reports above, over views
# paper_records and category_map.
CONCEPT_COOCCURRENCE_SQL = f"""
WITH {_graph_cte()}
SELECT a.concept AS concept_a, b.concept AS concept_b, count(DISTINCT a.paper_id) AS papers
FROM paper_concepts a JOIN paper_concepts b ON a.paper_id = b.paper_id AND a.concept < b.concept
GROUP BY ALL
"""
CONCEPT_TRENDS_BY_YEAR_SQL = f"""
WITH {_graph_cte()}
SELECT concept, pub_year, count(DISTINCT paper_id) AS papers
FROM paper_concepts JOIN papers ON papers.id = paper_concepts.paper_id
GROUP BY ALL
"""
EMERGING_CONCEPTS_SQL = f"""
WITH {_graph_cte()},
years AS (SELECT pc.concept, p.pub_year FROM paper_concepts pc JOIN papers p ON p.id = pc.paper_id),
firsts AS (SELECT concept, min(pub_year) AS first_year, count(*) AS total_papers
           FROM years GROUP BY concept)
SELECT f.concept, f.first_year,
       (SELECT count(*) FROM years y WHERE y.concept = f.concept AND y.pub_year = f.first_year)
           AS first_year_papers,
       f.total_papers
FROM firsts f
"""
CATEGORY_TOP_CONCEPTS_SQL = f"""
WITH {_graph_cte()},
category_counts AS (
    SELECT m.category, pc.concept, count(*) AS papers
    FROM (SELECT DISTINCT category, id FROM contains) m
    JOIN paper_concepts pc ON pc.paper_id = m.id
    GROUP BY ALL
)
SELECT category, rank, concept, papers FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY papers DESC, concept)
                   AS INTEGER) AS rank
    FROM category_counts)
WHERE rank <= 10
"""
AUTHOR_TOP_CONCEPTS_SQL = f"""
WITH {_graph_cte()},
sums AS (
    SELECT a.author_id, pc.concept, sum(pc.tfidf_score) AS score_sum
    FROM authorship a JOIN paper_concepts pc USING (paper_id)
    GROUP BY ALL
)
SELECT author_id, rank, concept, score_sum FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY author_id
                                      ORDER BY round(score_sum, {SCORE_DIGITS}) DESC, concept)
                   AS INTEGER) AS rank
    FROM sums)
WHERE rank <= 5
"""
PAPER_SIMILARITY_BY_CONCEPTS_SQL = f"""
WITH {_graph_cte()}
SELECT a.paper_id AS paper_a, b.paper_id AS paper_b, CAST(count(*) AS INTEGER) AS shared
FROM paper_concepts a JOIN paper_concepts b ON a.concept = b.concept AND a.paper_id < b.paper_id
GROUP BY ALL
HAVING count(*) >= 3
"""
CATEGORY_CROSS_LISTING_SQL = f"""
WITH {_graph_cte()},
pc AS (SELECT DISTINCT id, category FROM contains)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS papers
FROM pc a JOIN pc b ON a.id = b.id AND a.category < b.category
GROUP BY ALL
"""
PAPERS_PER_CATEGORY_YEAR_SQL = f"""
WITH {_graph_cte()}
SELECT c.category, p.pub_year, count(DISTINCT c.id) AS papers
FROM contains c JOIN papers p ON p.id = c.id
GROUP BY ALL
"""
FIELD_YEAR_ROLLUP_SQL = f"""
WITH {_graph_cte()},
labelled AS (SELECT DISTINCT l.paper_id, l.field, l.subcategory, p.pub_year
             FROM labels l JOIN papers p ON p.id = l.paper_id)
SELECT 'subcategory_year' AS level, field, subcategory, pub_year, count(DISTINCT paper_id) AS papers
FROM labelled GROUP BY field, subcategory, pub_year
UNION ALL
SELECT 'field_year', field, NULL, pub_year, count(DISTINCT paper_id)
FROM labelled GROUP BY field, pub_year
UNION ALL
SELECT 'field', field, NULL, NULL, count(DISTINCT paper_id) FROM labelled GROUP BY field
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(DISTINCT paper_id) FROM labelled
"""
JOURNAL_PUBLICATION_SHARE_SQL = f"""
WITH {_graph_cte()},
prim AS (
    SELECT categories[1] AS primary_category, pub_year,
           journal_ref IS NOT NULL AND trim(journal_ref) <> '' AS has_journal
    FROM cleaned
)
SELECT primary_category, pub_year, count(*) AS papers,
       count(*) FILTER (WHERE has_journal) AS with_journal,
       count(*) FILTER (WHERE has_journal) / count(*) AS share
FROM prim
WHERE primary_category IN (SELECT category FROM cmap)
GROUP BY ALL
"""
UNMAPPED_CATEGORY_CODES_SQL = f"""
WITH {_graph_cte()}
SELECT category, count(DISTINCT id) AS papers, count(*) AS listings
FROM cpairs
WHERE category NOT IN (SELECT category FROM cmap)
GROUP BY category
"""
CATEGORY_MAP_QUALITY_SQL = f"""
WITH {_graph_cte()},
stats AS (
    SELECT category, count(*) AS rows,
           count(DISTINCT {{'f': field, 's': subcategory}}) AS label_variants
    FROM category_map WHERE category IS NOT NULL GROUP BY category
)
SELECT s.category, s.rows, s.label_variants, m.field AS chosen_field,
       m.subcategory AS chosen_subcategory,
       s.category IN (SELECT category FROM cpairs) AS used
FROM stats s JOIN cmap m USING (category)
"""
NAMESAKE_MERGE_REPORT_SQL = f"""
WITH {_graph_cte()}
SELECT author_id, full_name_normalised,
       count(DISTINCT {{'f': family, 'g': given}}) AS spellings,
       count(DISTINCT paper_id) AS papers
FROM pairs
GROUP BY ALL
HAVING count(DISTINCT {{'f': family, 'g': given}}) > 1
"""
AUTHOR_PUBLICATION_SUMMARY_SQL = f"""
WITH {_graph_cte()},
coauthors AS (
    SELECT a.author_id, count(DISTINCT b.author_id) AS n
    FROM authorship a JOIN authorship b ON a.paper_id = b.paper_id AND a.author_id <> b.author_id
    GROUP BY a.author_id
),
output AS (
    SELECT w.author_id, count(*) AS papers, min(p.pub_year) AS first_year,
           max(p.pub_year) AS last_year
    FROM authorship w JOIN papers p ON p.id = w.paper_id
    GROUP BY w.author_id
)
SELECT a.author_id, a.full_name_normalised, coalesce(o.papers, 0) AS papers,
       o.first_year, o.last_year, coalesce(c.n, 0) AS coauthors
FROM authors a LEFT JOIN output o USING (author_id) LEFT JOIN coauthors c USING (author_id)
"""
