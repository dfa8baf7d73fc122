"""Readers for every input of the job, all with declared schemas.

The metadata dump arrives either as JSON Lines (one nested object per paper) or
as Parquet. Both readers return the same columns so everything downstream is
format-agnostic. Malformed JSON lines come back as rows whose columns are all
null (Spark's PERMISSIVE mode), so cleaning drops them with the null ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from papergraph import schemas

# JSON dumps spell these keys with hyphens; tables use snake case.
_JSON_KEY_RENAMES = {"journal-ref": "journal_ref", "report-no": "report_no"}


def _json_record_schema() -> T.StructType:
    reverse = {v: k for k, v in _JSON_KEY_RENAMES.items()}
    return T.StructType(
        [
            T.StructField(reverse.get(f.name, f.name), f.dataType, f.nullable)
            for f in schemas.PAPER_RECORD.fields
        ]
    )


def read_metadata_json(spark: SparkSession, path: str) -> DataFrame:
    """Line-delimited JSON dump of paper metadata, one object per line."""
    df = spark.read.schema(_json_record_schema()).option("mode", "PERMISSIVE").json(path)
    for old, new in _JSON_KEY_RENAMES.items():
        df = df.withColumnRenamed(old, new)
    return df.select(*schemas.RAW_COLUMNS)


def read_malformed_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line``: the lines of a JSON dump that can't be parsed."""
    schema = T.StructType([*_json_record_schema().fields, T.StructField("malformed", T.StringType())])
    parsed = F.from_json("value", schema, {"columnNameOfCorruptRecord": "malformed"})
    lines = spark.read.text(path).where(F.trim("value") != "")
    return lines.where(parsed["malformed"].isNotNull()).select(F.col("value").alias("line"))


def read_paper_records(spark: SparkSession, path: str) -> DataFrame:
    """The metadata dump stored as Parquet, read with the declared schema."""
    return spark.read.schema(schemas.PAPER_RECORD).parquet(path)


def read_staged_records(spark: SparkSession, path: str) -> DataFrame:
    """The year-partitioned staged copy; ``pub_year`` comes from the folder names."""
    staged = T.StructType(
        schemas.PAPER_RECORD.fields + [T.StructField("pub_year", T.IntegerType())]
    )
    return spark.read.schema(staged).parquet(path)


def read_category_map(spark: SparkSession, path: str) -> DataFrame:
    """Category code to (field, subcategory) lookup, as JSON Lines or Parquet."""
    if _is_json(path):
        return spark.read.schema(schemas.CATEGORY_MAP).json(path)
    return spark.read.schema(schemas.CATEGORY_MAP).parquet(path)


def read_paper_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Precomputed abstract embeddings keyed by paper id."""
    return spark.read.schema(schemas.PAPER_VECTOR).parquet(path)


def read_record_changes(spark: SparkSession, path: str) -> DataFrame:
    """Change feed of the dump (new, replaced and withdrawn records)."""
    return spark.read.schema(schemas.RECORD_CHANGE).parquet(path)


def read_lookup_requests(spark: SparkSession, path: str) -> DataFrame:
    """A batch of user lookups against the graph."""
    return spark.read.schema(schemas.LOOKUP_REQUEST).parquet(path)


def read_tag_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Part-of-speech tags of words, standing in for a tagger."""
    return spark.read.schema(schemas.TAG_LEXICON).parquet(path)


def read_paper_references(spark: SparkSession, path: str) -> DataFrame:
    """Reference lists of papers, from another source than the dump."""
    return spark.read.schema(schemas.PAPER_REFERENCE).parquet(path)


def _is_json(path: str) -> bool:
    return path.rstrip("/").endswith((".json", ".jsonl", ".json.gz", ".jsonl.gz"))


class TableFolder:
    """A folder holding one ``<name>.parquet`` per input table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def paper_records(self) -> DataFrame:
        return read_paper_records(self.spark, self.path("paper_records"))

    def category_map(self) -> DataFrame:
        return read_category_map(self.spark, self.path("category_map"))

    def paper_vectors(self) -> DataFrame:
        return read_paper_vectors(self.spark, self.path("paper_vectors"))

    def record_changes(self) -> DataFrame:
        return read_record_changes(self.spark, self.path("record_changes"))

    def lookup_requests(self) -> DataFrame:
        return read_lookup_requests(self.spark, self.path("lookup_requests"))

    def tag_lexicon(self) -> DataFrame:
        return read_tag_lexicon(self.spark, self.path("tag_lexicon"))

    def paper_references(self) -> DataFrame:
        return read_paper_references(self.spark, self.path("paper_references"))


__all__ = [
    "TableFolder",
    "read_category_map",
    "read_lookup_requests",
    "read_malformed_lines",
    "read_metadata_json",
    "read_paper_records",
    "read_paper_references",
    "read_paper_vectors",
    "read_record_changes",
    "read_staged_records",
    "read_tag_lexicon",
]
