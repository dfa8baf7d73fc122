"""Normalisation of cleaned papers into node and bridge tables.

Node keys are MD5 hashes of the node's text, computed in a projection. The
bridge tables therefore never join back to their own ``distinct`` to fetch a
key: a pair's key is a pure function of the pair. The category map is a small
lookup table and is broadcast after a size check; everything keyed by paper
stays in the cleaned table's partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papergraph.functions.columns import author_rejection, canonical_author_name, md5_id
from papergraph.runtime import bounded_broadcast

# The category map is a taxonomy of codes; it is broadcast only below this size.
CATEGORY_MAP_BROADCAST_ROWS = 1_000_000


def papers(cleaned: DataFrame) -> DataFrame:
    """``(id, abstract, title, pub_year)``: the paper table, text untouched."""
    return cleaned.select("id", "abstract", "title", "pub_year")


def author_entries(cleaned: DataFrame) -> DataFrame:
    """Every author entry of every cleaned paper with its 1-based position and validity.

    Columns: ``paper_id, position, family, given, reason`` where ``reason`` is
    null for a valid entry.
    """
    exploded = cleaned.select(
        F.col("id").alias("paper_id"),
        F.posexplode("authors_parsed_cleaned").alias("pos", "entry"),
    )
    return exploded.select(
        "paper_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.get("entry", 0).alias("family"),
        F.get("entry", 1).alias("given"),
        author_rejection(F.col("entry")).alias("reason"),
    )


def rejected_author_entries(cleaned: DataFrame) -> DataFrame:
    """Author entries the validity rule drops, with the first reason that applies."""
    return author_entries(cleaned).where(F.col("reason").isNotNull())


def author_pairs(cleaned: DataFrame) -> DataFrame:
    """``(paper_id, family, given, full_name_normalised, author_id)`` per valid entry.

    One row per listed entry, so an author listed twice on a paper gives two rows.
    """
    valid = author_entries(cleaned).where(F.col("reason").isNull())
    named = valid.select(
        "paper_id",
        "family",
        "given",
        canonical_author_name(F.col("family"), F.col("given")).alias("full_name_normalised"),
    )
    return named.withColumn("author_id", md5_id(F.col("full_name_normalised")))


def authors(pairs: DataFrame) -> DataFrame:
    """``(author_id, full_name_normalised)``: one node per canonical name."""
    return pairs.select("author_id", "full_name_normalised").distinct()


def wrote(pairs: DataFrame) -> DataFrame:
    """``(full_name_normalised, paper_id, author_id)``: Author to Paper edges, repeats kept."""
    return pairs.select("full_name_normalised", "paper_id", "author_id")


def authorship(pairs: DataFrame) -> DataFrame:
    """Distinct ``(author_id, paper_id)`` pairs."""
    return pairs.select("author_id", "paper_id").distinct()


def reduced_category_map(category_map: DataFrame) -> DataFrame:
    """One row per non-null code: its least ``(field, subcategory)``, nulls last."""
    least = F.min(
        F.struct(
            F.col("field").isNull().alias("_no_field"),
            F.col("field"),
            F.col("subcategory").isNull().alias("_no_sub"),
            F.col("subcategory"),
        )
    )
    return (
        category_map.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(least.alias("_least"))
        .select("category", "_least.field", "_least.subcategory")
    )


def broadcast_category_map(category_map: DataFrame) -> DataFrame:
    """The reduced map, broadcast when its size allows."""
    return bounded_broadcast(reduced_category_map(category_map), CATEGORY_MAP_BROADCAST_ROWS)


def category_pairs(cleaned: DataFrame) -> DataFrame:
    """``(id, category)``: one row per listed code of each paper, repeats and empty codes kept."""
    return cleaned.select("id", F.explode("categories").alias("category"))


def contains(pairs: DataFrame, mapping: DataFrame) -> DataFrame:
    """``(id, category, category_id)``: Category to Paper edges for mapped codes, repeats kept."""
    return pairs.join(mapping.select("category"), on="category", how="left_semi").select(
        "id", "category", md5_id(F.col("category")).alias("category_id")
    )


def categories(pairs: DataFrame, mapping: DataFrame) -> DataFrame:
    """``(category, category_id, field, subcategory)`` for each mapped code used by a paper."""
    used = pairs.select("category").distinct()
    return mapping.join(used, on="category", how="left_semi").select(
        "category", md5_id(F.col("category")).alias("category_id"), "field", "subcategory"
    )


def paper_labels(contains_edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Distinct ``(paper_id, category, field, subcategory)`` of each paper's mapped codes."""
    return (
        contains_edges.select(F.col("id").alias("paper_id"), "category")
        .distinct()
        .join(mapping, on="category")
    )


def concepts(paper_concepts: DataFrame) -> DataFrame:
    """``(concept, concept_id)``: one node per term that is some paper's concept."""
    return paper_concepts.select("concept").distinct().withColumn(
        "concept_id", md5_id(F.col("concept"))
    )


def has_concept(paper_concepts: DataFrame) -> DataFrame:
    """``(paper_id, concept_id, tfidf_score)``: Paper to Concept edges."""
    return paper_concepts.select(
        "paper_id", md5_id(F.col("concept")).alias("concept_id"), "tfidf_score"
    )


def _reference_ctes() -> str:
    from papergraph.operators.concepts import CONCEPT_MINING_CTE

    return CONCEPT_MINING_CTE + r""",
entries AS (
    SELECT paper_id, position, entry, entry[1] AS family, entry[2] AS given,
           CASE WHEN coalesce(len(entry), 0) < 2 THEN 'short'
                WHEN entry[1] IS NULL OR entry[2] IS NULL THEN 'null_part'
                WHEN entry[1] = '' OR entry[2] = '' THEN 'empty_part'
                WHEN NOT regexp_matches(entry[1], '[a-zA-Z]')
                  OR NOT regexp_matches(entry[2], '[a-zA-Z]') THEN 'no_letter'
           END AS reason
    FROM (SELECT id AS paper_id,
                 unnest(authors_parsed_cleaned) AS entry,
                 CAST(generate_subscripts(authors_parsed_cleaned, 1) AS INTEGER) AS position
          FROM cleaned)
),
pairs AS (
    SELECT paper_id, family, given, name AS full_name_normalised, md5(name) AS author_id
    FROM (SELECT *, lower(trim(regexp_replace(
                     given || ' ' || family,
                     '^[^A-Z\n\r\x{85}\x{2028}\x{2029}]*([A-Z])', '\1'))) AS name
          FROM entries WHERE reason IS NULL)
),
authors AS (SELECT DISTINCT author_id, full_name_normalised FROM pairs),
wrote AS (SELECT full_name_normalised, paper_id, author_id FROM pairs),
authorship AS (SELECT DISTINCT author_id, paper_id FROM pairs),
cmap AS (
    SELECT category, field, subcategory
    FROM (SELECT *, row_number() OVER (PARTITION BY category
                                       ORDER BY field ASC NULLS LAST,
                                                subcategory ASC NULLS LAST) AS r
          FROM category_map WHERE category IS NOT NULL)
    WHERE r = 1
),
cpairs AS (SELECT id, unnest(categories) AS category FROM cleaned),
contains AS (
    SELECT id, category, md5(category) AS category_id
    FROM cpairs WHERE category IN (SELECT category FROM cmap)
),
categories AS (
    SELECT category, md5(category) AS category_id, field, subcategory
    FROM cmap WHERE category IN (SELECT category FROM cpairs)
),
labels AS (
    SELECT DISTINCT c.id AS paper_id, c.category, m.field, m.subcategory
    FROM contains c JOIN cmap m USING (category)
),
concepts AS (SELECT DISTINCT concept, md5(concept) AS concept_id FROM paper_concepts),
has_concept AS (SELECT paper_id, md5(concept) AS concept_id, tfidf_score FROM paper_concepts),
papers AS (SELECT id, abstract, title, pub_year FROM cleaned)"""


# Reference SQL (DuckDB dialect) for the normalised tables, their exports and
# the reports built on them, over views paper_records and category_map.
GRAPH_TABLES_CTE = _reference_ctes()

_SCRUB = "regexp_replace({}, '[\\r\\n]+', ' ', 'g')"

REJECTED_AUTHOR_ENTRIES_SQL = f"""
WITH {GRAPH_TABLES_CTE}
SELECT paper_id, position, family, given, reason FROM entries WHERE reason IS NOT NULL
"""
EXPORT_PAPER_NODES_SQL = f"""
WITH {GRAPH_TABLES_CTE}
SELECT id, {_SCRUB.format('abstract')} AS abstract, {_SCRUB.format('title')} AS title,
       pub_year, 'Paper' AS label
FROM papers
"""
EXPORT_AUTHOR_NODES_SQL = f"""
WITH {GRAPH_TABLES_CTE}
SELECT author_id, {_SCRUB.format('full_name_normalised')} AS full_name_normalised,
       'Author' AS label
FROM authors
"""
EXPORT_CATEGORY_NODES_SQL = f"""
WITH {GRAPH_TABLES_CTE}
SELECT category_id, field, subcategory, {_SCRUB.format('category')} AS category,
       'Category' AS label
FROM categories
"""
EXPORT_CONCEPT_NODES_SQL = f"""
WITH {GRAPH_TABLES_CTE}
SELECT concept_id, {_SCRUB.format('concept')} AS concept, 'Concept' AS label FROM concepts
"""
EXPORT_WROTE_EDGES_SQL = f"""
WITH {GRAPH_TABLES_CTE}
SELECT author_id AS start_id, paper_id AS end_id, 'WROTE' AS type FROM wrote
"""
EXPORT_CONTAINS_EDGES_SQL = f"""
WITH {GRAPH_TABLES_CTE}
SELECT category_id AS start_id, id AS end_id, 'CONTAINS' AS type FROM contains
"""
EXPORT_HAS_CONCEPT_EDGES_SQL = f"""
WITH {GRAPH_TABLES_CTE}
SELECT paper_id AS start_id, concept_id AS end_id, tfidf_score, 'HAS_CONCEPT' AS type
FROM has_concept
"""
BUILD_GRAPH_EXPORTS_SQL = f"""
WITH {GRAPH_TABLES_CTE}
SELECT 'authors' AS table_name, count(*) AS row_count FROM authors
UNION ALL SELECT 'categories', count(*) FROM categories
UNION ALL SELECT 'concepts', count(*) FROM concepts
UNION ALL SELECT 'contains', count(*) FROM contains
UNION ALL SELECT 'has_concept', count(*) FROM has_concept
UNION ALL SELECT 'papers', count(*) FROM papers
UNION ALL SELECT 'wrote', count(*) FROM wrote
"""
