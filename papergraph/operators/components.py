"""Connected components of an edge table in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papergraph.runtime import fresh_work_path


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest neighbour of u."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    return edges.join(least, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_least(both).filter("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    near = _with_least(edges)
    moved = near.filter("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.union(near.select("u", F.col("least").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex`` and ``component``, the smallest vertex that it is linked to, for every linked vertex.

    ``edges`` has two columns of one sortable type; direction, repeats and loops don't matter, and
    edges with a null end are left out. Each round hangs the larger neighbours of every vertex on
    the smallest one, then the smaller ones, which halves path lengths, so that rounds grow with
    the logarithm of the graph's width. Only edges move, never a vertex's whole neighbourhood into
    one row. Every round is written to the shared work folder.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    clean = edges.filter(F.col(a) != F.col(b))
    star = clean.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    path, known, turn = fresh_work_path(spark, "components"), None, 0
    while True:
        star.write.parquet(f"{path}/{turn}")
        star = spark.read.parquet(f"{path}/{turn}")
        now = star.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == known or not now[0]:
            break
        star, known, turn = _small_star(_large_star(star)), now, turn + 1
    roots = star.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()
    return star.select(F.col("u").alias("vertex"), F.col("v").alias("component")).union(roots)
