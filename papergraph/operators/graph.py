"""Graph operators over the seven tables: unified views, integrity checks and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NODE_TABLES = ("papers", "authors", "categories", "concepts")


def vertices(graph) -> DataFrame:
    """``(label, id, name)``: one row per node; a vertex is keyed by (label, id)."""
    return (
        graph.papers.select(F.lit("Paper").alias("label"), F.col("id"), F.col("title").alias("name"))
        .unionByName(
            graph.authors.select(
                F.lit("Author").alias("label"),
                F.col("author_id").alias("id"),
                F.col("full_name_normalised").alias("name"),
            )
        )
        .unionByName(
            graph.categories.select(
                F.lit("Category").alias("label"),
                F.col("category_id").alias("id"),
                F.col("category").alias("name"),
            )
        )
        .unionByName(
            graph.concepts.select(
                F.lit("Concept").alias("label"),
                F.col("concept_id").alias("id"),
                F.col("concept").alias("name"),
            )
        )
    )


def edges(graph) -> DataFrame:
    """``(src_label, src, dst_label, dst, type, tfidf_score)``: every edge row, repeats kept."""
    no_score = F.lit(None).cast("double").alias("tfidf_score")
    return (
        graph.wrote.select(
            F.lit("Author").alias("src_label"),
            F.col("author_id").alias("src"),
            F.lit("Paper").alias("dst_label"),
            F.col("paper_id").alias("dst"),
            F.lit("WROTE").alias("type"),
            no_score,
        )
        .unionByName(
            graph.contains.select(
                F.lit("Category").alias("src_label"),
                F.col("category_id").alias("src"),
                F.lit("Paper").alias("dst_label"),
                F.col("id").alias("dst"),
                F.lit("CONTAINS").alias("type"),
                no_score,
            )
        )
        .unionByName(
            graph.has_concept.select(
                F.lit("Paper").alias("src_label"),
                F.col("paper_id").alias("src"),
                F.lit("Concept").alias("dst_label"),
                F.col("concept_id").alias("dst"),
                F.lit("HAS_CONCEPT").alias("type"),
                F.col("tfidf_score"),
            )
        )
    )


def _node_rules(name: str, ids: DataFrame) -> DataFrame:
    return ids.agg(
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_id"),
        (F.count("id") - F.count_distinct("id")).alias("duplicate_id"),
    ).select(
        F.lit(name).alias("table_name"),
        F.explode(
            F.array(
                F.struct(F.lit("null_id").alias("rule"), F.col("null_id").alias("violations")),
                F.struct(
                    F.lit("duplicate_id").alias("rule"), F.col("duplicate_id").alias("violations")
                ),
            )
        ).alias("r"),
    ).select("table_name", "r.rule", "r.violations")


def _edge_rules(name: str, ends: DataFrame, starts: DataFrame, stops: DataFrame) -> DataFrame:
    """Counts edges whose start or end id has no node of the stated label."""
    flagged = (
        ends.join(starts.select(F.col("id").alias("start"), F.lit(True).alias("_s")).distinct(),
                  on="start", how="left")
        .join(stops.select(F.col("id").alias("end"), F.lit(True).alias("_e")).distinct(),
              on="end", how="left")
    )
    return flagged.agg(
        F.count(F.when(F.col("_s").isNull(), 1)).alias("missing_start"),
        F.count(F.when(F.col("_e").isNull(), 1)).alias("missing_end"),
    ).select(
        F.lit(name).alias("table_name"),
        F.explode(
            F.array(
                F.struct(
                    F.lit("missing_start").alias("rule"),
                    F.col("missing_start").alias("violations"),
                ),
                F.struct(
                    F.lit("missing_end").alias("rule"), F.col("missing_end").alias("violations")
                ),
            )
        ).alias("r"),
    ).select("table_name", "r.rule", "r.violations")


def integrity(graph) -> DataFrame:
    """``(table_name, rule, violations)``: the 14 checks a bulk import relies on."""
    paper_ids = graph.papers.select(F.col("id"))
    author_ids = graph.authors.select(F.col("author_id").alias("id"))
    category_ids = graph.categories.select(F.col("category_id").alias("id"))
    concept_ids = graph.concepts.select(F.col("concept_id").alias("id"))
    parts = [
        _node_rules("papers", paper_ids),
        _node_rules("authors", author_ids),
        _node_rules("categories", category_ids),
        _node_rules("concepts", concept_ids),
        _edge_rules(
            "wrote",
            graph.wrote.select(F.col("author_id").alias("start"), F.col("paper_id").alias("end")),
            author_ids,
            paper_ids,
        ),
        _edge_rules(
            "contains",
            graph.contains.select(F.col("category_id").alias("start"), F.col("id").alias("end")),
            category_ids,
            paper_ids,
        ),
        _edge_rules(
            "has_concept",
            graph.has_concept.select(
                F.col("paper_id").alias("start"), F.col("concept_id").alias("end")
            ),
            paper_ids,
            concept_ids,
        ),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


class GraphIntegrityError(RuntimeError):
    """Raised when a graph fails a bulk-import check."""


def check_integrity(graph, fail: bool = True) -> DataFrame:
    """Computes the checks once; raises when any count is non-zero and ``fail`` is set.

    The result carries an ``ok`` flag per row either way.
    """
    report = integrity(graph).withColumn("ok", F.col("violations") == 0)
    rows = report.collect()
    bad = [r for r in rows if r["violations"]]
    if bad and fail:
        raise GraphIntegrityError(
            "; ".join(f"{r['table_name']}.{r['rule']}={r['violations']}" for r in bad)
        )
    return report.sparkSession.createDataFrame(rows, report.schema)


def seeds(requests: DataFrame, kind: str) -> DataFrame:
    """``(request_id, value)`` of one kind of lookup request."""
    return requests.where(F.col("kind") == kind).select("request_id", "value")


# Shape of the graph -----------------------------------------------------------


def isolated_papers(graph) -> DataFrame:
    """``(paper_id, title, pub_year)`` of papers no edge touches."""
    touched = (
        graph.wrote.select("paper_id")
        .unionByName(graph.contains.select(F.col("id").alias("paper_id")))
        .unionByName(graph.has_concept.select("paper_id"))
    )
    return (
        graph.papers.select(F.col("id").alias("paper_id"), "title", "pub_year")
        .join(touched, on="paper_id", how="left_anti")
    )


# Edge types that touch each node label.
LABEL_EDGE_TYPES = [
    ("Author", "WROTE"),
    ("Paper", "WROTE"),
    ("Category", "CONTAINS"),
    ("Paper", "CONTAINS"),
    ("Paper", "HAS_CONCEPT"),
    ("Concept", "HAS_CONCEPT"),
]


def degree_summary(graph) -> DataFrame:
    """``(label, type, degree, vertices)``: how many nodes have each degree, per edge type."""
    all_edges = edges(graph)
    ends = all_edges.select(
        F.col("src_label").alias("label"), F.col("src").alias("id"), "type"
    ).unionByName(all_edges.select(F.col("dst_label").alias("label"), F.col("dst").alias("id"), "type"))
    degrees = ends.groupBy("label", "id", "type").agg(F.count(F.lit(1)).alias("degree"))
    spark = graph.papers.sparkSession
    label_types = F.broadcast(spark.createDataFrame(LABEL_EDGE_TYPES, "label string, type string"))
    nodes = vertices(graph).select("label", "id").join(label_types, on="label")
    return (
        nodes.join(degrees, on=["label", "id", "type"], how="left")
        .select("label", "type", F.coalesce(F.col("degree"), F.lit(0)).alias("degree"))
        .groupBy("label", "type", "degree")
        .agg(F.count(F.lit(1)).alias("vertices"))
    )


def _graph_cte() -> str:
    from papergraph.operators.entities import GRAPH_TABLES_CTE

    return GRAPH_TABLES_CTE


# Reference SQL (DuckDB dialect) for the graph views and lookups, over views
# paper_records, category_map and lookup_requests.
GRAPH_VERTICES_SQL = f"""
WITH {_graph_cte()}
SELECT 'Paper' AS label, id, title AS name FROM papers
UNION ALL SELECT 'Author', author_id, full_name_normalised FROM authors
UNION ALL SELECT 'Category', category_id, category FROM categories
UNION ALL SELECT 'Concept', concept_id, concept FROM concepts
"""
GRAPH_EDGES_SQL = f"""
WITH {_graph_cte()}
SELECT 'Author' AS src_label, author_id AS src, 'Paper' AS dst_label, paper_id AS dst,
       'WROTE' AS type, CAST(NULL AS DOUBLE) AS tfidf_score FROM wrote
UNION ALL SELECT 'Category', category_id, 'Paper', id, 'CONTAINS', NULL FROM contains
UNION ALL SELECT 'Paper', paper_id, 'Concept', concept_id, 'HAS_CONCEPT', tfidf_score
FROM has_concept
"""
VALIDATE_GRAPH_SQL = f"""
WITH {_graph_cte()},
node_ids AS (
    SELECT 'papers' AS table_name, id FROM papers
    UNION ALL SELECT 'authors', author_id FROM authors
    UNION ALL SELECT 'categories', category_id FROM categories
    UNION ALL SELECT 'concepts', concept_id FROM concepts
),
node_rules AS (
    SELECT table_name, 'null_id' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations
    FROM node_ids GROUP BY table_name
    UNION ALL
    SELECT table_name, 'duplicate_id', count(id) - count(DISTINCT id)
    FROM node_ids GROUP BY table_name
),
edge_ends AS (
    SELECT 'wrote' AS table_name, author_id AS s, paper_id AS e,
           author_id IN (SELECT author_id FROM authors) AS s_ok,
           paper_id IN (SELECT id FROM papers) AS e_ok
    FROM wrote
    UNION ALL
    SELECT 'contains', category_id, id, category_id IN (SELECT category_id FROM categories),
           id IN (SELECT id FROM papers)
    FROM contains
    UNION ALL
    SELECT 'has_concept', paper_id, concept_id, paper_id IN (SELECT id FROM papers),
           concept_id IN (SELECT concept_id FROM concepts)
    FROM has_concept
)
SELECT * FROM node_rules
UNION ALL
SELECT table_name, 'missing_start', count(*) FILTER (WHERE NOT coalesce(s_ok, false))
FROM edge_ends GROUP BY table_name
UNION ALL
SELECT table_name, 'missing_end', count(*) FILTER (WHERE NOT coalesce(e_ok, false))
FROM edge_ends GROUP BY table_name
"""
PAPERS_IN_CATEGORY_SQL = f"""
WITH {_graph_cte()}
SELECT DISTINCT r.request_id, r.value AS category, c.id AS paper_id, p.title, p.pub_year
FROM lookup_requests r
JOIN contains c ON c.category = r.value
JOIN papers p ON p.id = c.id
WHERE r.kind = 'category'
"""
AUTHORS_OF_PAPER_SQL = f"""
WITH {_graph_cte()}
SELECT DISTINCT r.request_id, r.value AS paper_id, w.author_id, w.full_name_normalised
FROM lookup_requests r JOIN wrote w ON w.paper_id = r.value
WHERE r.kind = 'paper'
"""
OTHER_PAPERS_BY_AUTHOR_SQL = f"""
WITH {_graph_cte()}
SELECT DISTINCT r.request_id, r.value AS paper_id, w.author_id, o.paper_id AS other_paper_id
FROM lookup_requests r
JOIN wrote w ON w.paper_id = r.value
JOIN wrote o ON o.author_id = w.author_id AND o.paper_id <> r.value
WHERE r.kind = 'paper'
"""
PAPERS_OF_AUTHOR_SQL = f"""
WITH {_graph_cte()}
SELECT DISTINCT r.request_id, a.author_id, w.paper_id, p.pub_year
FROM lookup_requests r
JOIN authors a ON a.full_name_normalised = r.value
JOIN wrote w ON w.author_id = a.author_id
JOIN papers p ON p.id = w.paper_id
WHERE r.kind = 'author'
"""
RELATED_PAPERS_BY_SUBCATEGORY_SQL = f"""
WITH {_graph_cte()}
SELECT DISTINCT r.request_id, r.value AS paper_id, o.paper_id AS other_paper_id
FROM lookup_requests r
JOIN labels s ON s.paper_id = r.value
JOIN labels o ON o.field = s.field AND o.subcategory = s.subcategory
WHERE r.kind = 'paper' AND o.paper_id <> r.value
"""
RELATED_PAPERS_BY_FIELD_SQL = f"""
WITH {_graph_cte()}
SELECT DISTINCT r.request_id, r.value AS paper_id, o.paper_id AS other_paper_id
FROM lookup_requests r
JOIN labels s ON s.paper_id = r.value
JOIN labels o ON o.field = s.field
WHERE r.kind = 'paper' AND o.paper_id <> r.value
"""
ISOLATED_PAPERS_SQL = f"""
WITH {_graph_cte()}
SELECT id AS paper_id, title, pub_year FROM papers
WHERE id NOT IN (SELECT paper_id FROM wrote)
  AND id NOT IN (SELECT id FROM contains)
  AND id NOT IN (SELECT paper_id FROM has_concept)
"""
VERTEX_DEGREE_SUMMARY_SQL = f"""
WITH {_graph_cte()},
nodes AS (
    SELECT 'Paper' AS label, id FROM papers
    UNION ALL SELECT 'Author', author_id FROM authors
    UNION ALL SELECT 'Category', category_id FROM categories
    UNION ALL SELECT 'Concept', concept_id FROM concepts
),
label_types(label, type) AS (
    VALUES ('Author', 'WROTE'), ('Paper', 'WROTE'), ('Category', 'CONTAINS'),
           ('Paper', 'CONTAINS'), ('Paper', 'HAS_CONCEPT'), ('Concept', 'HAS_CONCEPT')
),
ends AS (
    SELECT 'Author' AS label, author_id AS id, 'WROTE' AS type FROM wrote
    UNION ALL SELECT 'Paper', paper_id, 'WROTE' FROM wrote
    UNION ALL SELECT 'Category', category_id, 'CONTAINS' FROM contains
    UNION ALL SELECT 'Paper', id, 'CONTAINS' FROM contains
    UNION ALL SELECT 'Paper', paper_id, 'HAS_CONCEPT' FROM has_concept
    UNION ALL SELECT 'Concept', concept_id, 'HAS_CONCEPT' FROM has_concept
),
degrees AS (SELECT label, id, type, count(*) AS degree FROM ends GROUP BY ALL)
SELECT n.label, lt.type, coalesce(d.degree, 0) AS degree, count(*) AS vertices
FROM nodes n
JOIN label_types lt USING (label)
LEFT JOIN degrees d ON d.label = n.label AND d.id = n.id AND d.type = lt.type
GROUP BY ALL
"""
