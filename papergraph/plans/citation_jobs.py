"""Jobs that add citations to the paper graph and rank papers and authors by them.

They read ``paper_records`` and ``paper_references``, reference lists from another source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.operators import citations, entities
from papergraph.operators.cleaning import clean_records
from papergraph.plans.jobs import output_path
from papergraph.runtime import cut_lineage
from papergraph.sinks import csv_export
from papergraph.sources import TableFolder


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = TableFolder(spark, tables_dir)
    matched = citations.match_references(tables.paper_records(), tables.paper_references())
    return cut_lineage(citations.citation_edges(matched))


def build_citation_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports who cites whom as one more edge table; references without an edge go to a side table."""
    tables = TableFolder(spark, tables_dir)
    matched = cut_lineage(citations.match_references(tables.paper_records(), tables.paper_references()))
    rejected = output_path(spark, tables_dir, "quarantine", "references")
    matched.where(F.col("reason").isNotNull()).drop("paper").write.mode("overwrite").parquet(rejected)
    edges = cut_lineage(citations.citation_edges(matched))
    csv_export.write_csv(
        csv_export.cites_edges(edges), csv_export.CITES, output_path(spark, tables_dir, "exports", "graph", "cites")
    )
    return edges


def citation_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranks all papers by who cites them, to show where to start reading."""
    records = TableFolder(spark, tables_dir).paper_records()
    papers = records.where(F.col("id").isNotNull()).select("id").distinct()
    return citations.citation_pagerank(papers, _edges(spark, tables_dir))


def author_citation_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each author is cited, how often by others, and their h-index."""
    pairs = entities.author_pairs(clean_records(TableFolder(spark, tables_dir).paper_records()))
    authorship = cut_lineage(entities.wrote(pairs).select("author_id", "paper_id").distinct())
    return citations.author_impact(authorship.select("author_id").distinct(), authorship, _edges(spark, tables_dir))


def papers_cited_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten papers most often cited together with each cited paper."""
    return citations.cited_together(_edges(spark, tables_dir))


def reading_list_for_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each requested paper builds on: all papers that it cites, directly or through others."""
    tables = TableFolder(spark, tables_dir)
    papers = cut_lineage(clean_records(tables.paper_records()).select("id", "title", "pub_year"))
    asked = tables.lookup_requests().where(F.col("kind") == "paper").select("request_id", F.col("value").alias("paper_id"))
    known = asked.join(papers.select(F.col("id").alias("paper_id")), "paper_id", "left_semi")
    lists = citations.reading_lists(known, _edges(spark, tables_dir))
    return (
        known.join(lists, "paper_id")
        .join(papers.withColumnRenamed("id", "cited_id"), "cited_id")
        .select("request_id", "paper_id", "cited_id", "hops", "title", "pub_year")
    )
