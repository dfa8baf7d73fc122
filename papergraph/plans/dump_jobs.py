"""The whole job from the line-by-line JSON dump and category file to the exported graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.operators.cleaning import clean_records
from papergraph.plans import graph_build
from papergraph.sinks import csv_export
from papergraph.sources import read_category_map, read_malformed_lines, read_metadata_json


def graph_from_dump(spark: SparkSession, records_path: str, categories_path: str, output_dir: str) -> DataFrame:
    """Writes the seven graph tables and returns each exported paper with its number of edges.

    The tables go to ``output_dir/graph`` and the dump's malformed lines, which add nothing to the
    graph, to ``output_dir/malformed_lines``. Both replace earlier output.
    """
    read_malformed_lines(spark, records_path).write.mode("overwrite").parquet(f"{output_dir}/malformed_lines")
    records = read_metadata_json(spark, records_path)
    graph = graph_build.materialized_graph(clean_records(records), read_category_map(spark, categories_path))
    graph_build.export_graph(graph, f"{output_dir}/graph")

    report = csv_export.paper_nodes(graph.papers).select("id", "title", "abstract", "pub_year")
    edges = {
        "wrote": graph.wrote.select(F.col("paper_id").alias("id")),
        "contains": graph.contains.select("id"),
        "has_concept": graph.has_concept.select(F.col("paper_id").alias("id")),
    }
    for name, ends in edges.items():
        report = report.join(ends.groupBy("id").agg(F.count(F.lit(1)).alias(name)), "id", "left")
    return report.fillna(0, list(edges))
