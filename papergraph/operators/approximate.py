"""Approximate statistics with bounded error, for corpora too large for exact answers.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``); both keep a small
sketch per group, merged map-side, so a hot group never holds its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papergraph.operators import entities

# Relative standard deviation of the distinct-count sketch; 0.01 keeps almost
# every estimate within 5% of the truth.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/QUANTILE_ACCURACY of the group.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.001


def distinct_authors_per_category(contains_edges: DataFrame, authorship: DataFrame) -> DataFrame:
    """``(category, papers, authors_estimate)``: estimated distinct authors per mapped category."""
    members = contains_edges.select("category", F.col("id").alias("paper_id")).distinct()
    writers = members.join(authorship, on="paper_id", how="left")
    return writers.groupBy("category").agg(
        F.count_distinct("paper_id").alias("papers"),
        F.approx_count_distinct("author_id", DISTINCT_RSD).alias("authors_estimate"),
    )


def length_quantiles_per_field(
    contains_edges: DataFrame, mapping: DataFrame, tokens: DataFrame
) -> DataFrame:
    """``(field, papers, p50, p90, p99)`` of abstract lengths in tokens."""
    fields = (
        entities.paper_labels(contains_edges, mapping)
        .select("paper_id", "field")
        .distinct()
    )
    lengths = fields.join(
        tokens.select("paper_id", F.size("tokens").alias("length")), on="paper_id"
    )
    quantiles = F.percentile_approx("length", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lengths.groupBy("field").agg(
        F.count(F.lit(1)).alias("papers"), quantiles.alias("_q")
    ).select(
        "field",
        "papers",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def heavy_terms(counts: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """``(term, est_count)`` of terms holding at least ``share`` of all tokens.

    Per-term totals are combined map-side, so the shuffle carries one partial
    count per term and task; the total is a scalar subquery over the same
    totals. The counts reported are exact, which is within any error bound.
    """
    totals = counts.groupBy("term").agg(F.sum("tf").alias("est_count"))
    everything = totals.select(F.sum("est_count")).scalar()
    return totals.where(F.col("est_count") >= F.lit(share) * everything)
