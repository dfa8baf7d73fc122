"""Bulk-import CSV export of the graph's node and edge tables.

Each table is first shaped with plain column names (what ``*_nodes`` and
``*_edges`` return), then written with the header a graph bulk importer expects.
All tables share one dialect: a header line, double quotes escaped by doubling,
LF line ends, white space as it is, and overwrite on rerun. Text that may hold line breaks is
scrubbed first. Parts are written in parallel unless one file is requested.
Row counts come from an observation on the writing job itself, so counting
never reruns the lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from papergraph.functions.columns import scrub_newlines


@dataclass(frozen=True)
class ExportSpec:
    """Name of the output folder and the CSV header of each column, in order."""

    name: str
    headers: tuple[str, ...]


PAPERS = ExportSpec("papers", ("id:ID(Paper)", "abstract", "title", "pub_year", ":LABEL"))
AUTHORS = ExportSpec("authors", ("author_id:ID(Author)", "full_name_normalised", ":LABEL"))
CATEGORIES = ExportSpec(
    "categories", ("category_id:ID(Category)", "field", "subcategory", "category", ":LABEL")
)
CONCEPTS = ExportSpec("concepts", ("concept_id:ID(Concept)", "concept", ":LABEL"))
WROTE = ExportSpec("wrote", (":START_ID(Author)", ":END_ID(Paper)", ":TYPE"))
CONTAINS = ExportSpec("contains", (":START_ID(Category)", ":END_ID(Paper)", ":TYPE"))
HAS_CONCEPT = ExportSpec(
    "has_concept", (":START_ID(Paper)", ":END_ID(Concept)", "tfidf_score", ":TYPE")
)
CITES = ExportSpec("cites", (":START_ID(Paper)", ":END_ID(Paper)", ":TYPE"))

#: The tables built from the dump itself; citations come from another source.
ALL_SPECS = (PAPERS, AUTHORS, CATEGORIES, CONCEPTS, WROTE, CONTAINS, HAS_CONCEPT)


def paper_nodes(papers: DataFrame) -> DataFrame:
    return papers.select(
        "id",
        scrub_newlines(F.col("abstract")).alias("abstract"),
        scrub_newlines(F.col("title")).alias("title"),
        "pub_year",
        F.lit("Paper").alias("label"),
    )


def author_nodes(authors: DataFrame) -> DataFrame:
    return authors.select(
        "author_id",
        scrub_newlines(F.col("full_name_normalised")).alias("full_name_normalised"),
        F.lit("Author").alias("label"),
    )


def category_nodes(categories: DataFrame) -> DataFrame:
    return categories.select(
        "category_id",
        "field",
        "subcategory",
        scrub_newlines(F.col("category")).alias("category"),
        F.lit("Category").alias("label"),
    )


def concept_nodes(concepts: DataFrame) -> DataFrame:
    return concepts.select(
        "concept_id",
        scrub_newlines(F.col("concept")).alias("concept"),
        F.lit("Concept").alias("label"),
    )


def wrote_edges(wrote: DataFrame) -> DataFrame:
    return wrote.select(
        F.col("author_id").alias("start_id"),
        F.col("paper_id").alias("end_id"),
        F.lit("WROTE").alias("type"),
    )


def contains_edges(contains: DataFrame) -> DataFrame:
    return contains.select(
        F.col("category_id").alias("start_id"),
        F.col("id").alias("end_id"),
        F.lit("CONTAINS").alias("type"),
    )


def has_concept_edges(has_concept: DataFrame) -> DataFrame:
    return has_concept.select(
        F.col("paper_id").alias("start_id"),
        F.col("concept_id").alias("end_id"),
        "tfidf_score",
        F.lit("HAS_CONCEPT").alias("type"),
    )


def cites_edges(citations: DataFrame) -> DataFrame:
    return citations.select(
        F.col("citing_id").alias("start_id"),
        F.col("cited_id").alias("end_id"),
        F.lit("CITES").alias("type"),
    )


def write_csv(df: DataFrame, spec: ExportSpec, path: str, single_file: bool = False) -> int:
    """Writes ``df`` (columns in header order) as a CSV folder and returns its row count."""
    if len(df.columns) != len(spec.headers):
        raise ValueError(f"{spec.name}: expected {len(spec.headers)} columns, got {df.columns}")
    shaped = df.toDF(*spec.headers)
    if single_file:
        shaped = shaped.repartition(1)
    observed = Observation(f"export_{spec.name}")
    counted = shaped.observe(observed, F.count(F.lit(1)).alias("rows"))
    (
        counted.write.mode("overwrite").csv(
            path, header=True, quote='"', escape='"', lineSep="\n",
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        )
    )
    return int(observed.get["rows"])


def read_csv(spark, path: str) -> DataFrame:
    """Reads an exported folder back (all columns as strings)."""
    return spark.read.csv(path, header=True, quote='"', escape='"', multiLine=True)
