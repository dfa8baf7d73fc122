"""Batch lookups over stored neighbours: edges kept on disk under the vertex that a lookup starts from.

A table of neighbours is divided by a hash of its key and sorted by the key within each file. A
batch of lookups reads the parts of its own keys, and within them the row groups whose statistics
allow one of the keys, so its cost follows the answers and not the graph. Values are matched
exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.functions.columns import md5_id
from papergraph.operators import entities
from papergraph.operators.graph import seeds

PARTS = 64
# A key's rows are dealt over so many tasks, when stored and when joined.
SPREAD = 16
# Batches of more keys than this read the whole table, most of which they need anyway.
MOST_KEYS = 10_000


def _papers_by_category(graph) -> DataFrame:
    papers = graph.papers.select(F.col("id").alias("paper_id"), "title", "pub_year")
    return graph.contains.select("category", F.col("id").alias("paper_id")).distinct().join(papers, "paper_id")


def _papers_by_author(graph) -> DataFrame:
    papers = graph.papers.select(F.col("id").alias("paper_id"), "pub_year")
    return entities.authorship(graph.wrote).join(papers, "paper_id")


def _fields(graph) -> DataFrame:
    return entities.paper_labels(graph.contains, graph.mapping).select("paper_id", "field", "subcategory").distinct()


#: Each table of neighbours with its key.
TABLES = {
    "papers_by_category": ("category", _papers_by_category),
    "papers_by_author": ("author_id", _papers_by_author),
    "authors_by_paper": ("paper_id", lambda graph: graph.wrote.distinct()),
    "fields_by_paper": ("paper_id", _fields),
    "papers_by_field": ("field", _fields),
}


def _part(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")


def store_neighbours(graph, name: str, folder: str) -> None:
    """Writes the table ``name`` of :data:`TABLES`; keys of many rows get several files."""
    key, build = TABLES[name]
    table = build(graph)
    spread = F.pmod(F.xxhash64(*table.columns), F.lit(SPREAD))
    dealt = table.withColumn("part", _part(key)).repartition("part", spread)
    dealt.sortWithinPartitions("part", key).write.partitionBy("part").parquet(folder)


@dataclass(frozen=True)
class StoredNeighbours:
    """Folders of stored tables by name."""

    spark: SparkSession
    folders: dict[str, str]

    def of(self, name: str, keys: DataFrame) -> DataFrame:
        """The rows of table ``name`` whose key is in the column of that name in ``keys``."""
        key, _ = TABLES[name]
        table = self.spark.read.parquet(self.folders[name])
        asked = keys.where(F.col(key).isNotNull()).select(key, _part(key)).distinct().limit(MOST_KEYS + 1).collect()
        if len(asked) <= MOST_KEYS:
            table = table.where(F.col("part").isin(sorted({part for _, part in asked})) & F.col(key).isin([value for value, _ in asked]))
        return table.drop("part")


def papers_in_category(stored: StoredNeighbours, requests: DataFrame) -> DataFrame:
    """``(request_id, category, paper_id, title, pub_year)`` for category lookups."""
    asked = seeds(requests, "category").withColumnRenamed("value", "category")
    found = asked.join(stored.of("papers_by_category", asked), "category")
    return found.select("request_id", "category", "paper_id", "title", "pub_year")


def authors_of_paper(stored: StoredNeighbours, requests: DataFrame) -> DataFrame:
    """``(request_id, paper_id, author_id, full_name_normalised)`` for paper lookups."""
    asked = seeds(requests, "paper").withColumnRenamed("value", "paper_id")
    found = asked.join(stored.of("authors_by_paper", asked), "paper_id")
    return found.select("request_id", "paper_id", "author_id", "full_name_normalised")


def other_papers_by_author(stored: StoredNeighbours, requests: DataFrame) -> DataFrame:
    """``(request_id, paper_id, author_id, other_paper_id)``: what else a paper's authors wrote."""
    authors = authors_of_paper(stored, requests).select("request_id", "paper_id", "author_id")
    written = stored.of("papers_by_author", authors).select("author_id", F.col("paper_id").alias("other_paper_id"))
    found = authors.join(written, "author_id").where("other_paper_id != paper_id")
    return found.select("request_id", "paper_id", "author_id", "other_paper_id")


def papers_of_author(stored: StoredNeighbours, requests: DataFrame) -> DataFrame:
    """``(request_id, author_id, paper_id, pub_year)`` for lookups by canonical name, which the author's key hashes."""
    asked = seeds(requests, "author").select("request_id", md5_id(F.col("value")).alias("author_id"))
    found = asked.join(stored.of("papers_by_author", asked), "author_id")
    return found.select("request_id", "author_id", "paper_id", "pub_year")


def related_papers(stored: StoredNeighbours, requests: DataFrame, level: str) -> DataFrame:
    """``(request_id, paper_id, other_paper_id)``: papers sharing the asked paper's field or subcategory.

    ``level`` is ``"field"`` or ``"subcategory"``; the latter matches on the (field, subcategory)
    pair. Labels are compared exactly and a null label matches nothing. There are few labels, some
    on a large share of all papers, so both sides of the join carry a number that deals each
    label's papers over several tasks. Two papers may share several labels; only the least of them
    links the papers, so no answer comes twice and the answers, which grow with requests times
    papers, are neither shuffled nor held in memory.
    """
    keys = {"field": ["field"], "subcategory": ["field", "subcategory"]}[level]
    known = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    all_labels = F.collect_set(F.struct(*keys))
    asked = seeds(requests, "paper").withColumnRenamed("value", "paper_id")
    labels = asked.join(stored.of("fields_by_paper", asked), "paper_id").where(known)
    own = labels.groupBy("request_id", "paper_id").agg(all_labels.alias("own"))
    every = own.select("*", F.explode("own").alias("label"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("deal"))
    others = stored.of("papers_by_field", labels).where(known).groupBy(F.col("paper_id").alias("other_paper_id")).agg(all_labels.alias("theirs"))
    dealt = others.select("*", F.explode("theirs").alias("label"), F.pmod(F.xxhash64("other_paper_id"), F.lit(SPREAD)).cast("int").alias("deal"))
    found = every.join(dealt, ["label", "deal"]).where("other_paper_id != paper_id")
    return found.where(F.col("label") == F.array_min(F.array_intersect("own", "theirs"))).select("request_id", "paper_id", "other_paper_id")
