"""Changes of a loaded graph, and the saved concept statistics behind them."""

import pytest
from pyspark.sql import functions as F

from compare import normalise
from papergraph.operators import concepts, graph_changes
from papergraph.plans import graph_build


def whole(cleaned, mapping, mined):
    """Every element of a graph with its value."""
    frames = graph_build.build_graph(cleaned, mapping, mined=mined).export_frames()
    return {tuple(r)[:3]: r["value"] for r in graph_changes.elements(frames).distinct().collect()}


def test_large_vocabularies_rank_alike(spark, monkeypatch):
    totals = spark.range(5000).select(F.col("id").cast("string").alias("term"), (F.col("id") % 50).alias("corpus_count"), F.lit(1).alias("doc_freq"))
    small = concepts.ranked_terms(totals, 3000).select("term", "term_idx").collect()
    monkeypatch.setattr(concepts, "BROADCAST_TERMS", 10)
    assert normalise(concepts.ranked_terms(totals, 3000).select("term", "term_idx").collect()) == normalise(small)
