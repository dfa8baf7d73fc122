"""Edges kept on disk for PageRank: read in place, with heavy vertices cut."""

from pyspark.sql import functions as F

from papergraph.operators import network


def test_rounds_do_not_shuffle_edges(spark):
    """A made-up graph in which one concept is on half of all papers."""
    concept = F.when(F.col("id") % 2 == 0, "common").otherwise(F.concat(F.lit("c"), F.col("id") % 500))
    edges = spark.range(6000).select(F.lit("").alias("grp"), F.col("id").cast("string").alias("paper"), concept.alias("other"))
    with network.stored_edges(edges, ("grp", "other")) as (by_other,):
        sizes = [r["n"] for r in by_other.table.groupBy("other", "deal").agg(F.count("*").alias("n")).collect()]
        assert sum(sizes) == 6000 and max(sizes) < 60
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            ranks = network._half_step(network._initial_weights(by_other), by_other, "paper", 0.85)
            plan = ranks._jdf.queryExecution().executedPlan().toString()
            assert ranks.where(F.abs(F.col("rank") - (0.15 + 0.85 / 3000)) < 1e-12).count() == 3000
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan[: plan.index("Initial Plan")].splitlines() if "Initial Plan" in plan else plan.splitlines()
    join = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line)
    scan = next(i for i in range(join, len(lines)) if "FileScan" in lines[i])
    assert not any("Exchange" in line for line in lines[join:scan])


def test_rounds_do_not_sort_stored_edges(spark):
    """A made-up ring of papers and authors."""
    edges = spark.range(600).selectExpr("'' AS grp", "CAST(id AS string) AS paper", "CAST(id DIV 2 AS string) AS other")
    order = spark.conf.get(network.STORED_ORDER)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with network.stored_edges(edges, ("grp", "other")) as (by_other,):
            plan = by_other.join(network._initial_weights(by_other))._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert spark.conf.get(network.STORED_ORDER) == order
    join = next(i for i, line in enumerate(plan) if "SortMergeJoin" in line)
    scan = next(i for i in range(join, len(plan)) if "FileScan" in plan[i])
    assert not any("Sort " in line for line in plan[join + 1 : scan])
