"""Prepares a text corpus for training: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. ``run`` writes every
stage's result as Parquet to the shared work folder and hands it to the next stage. All stages but
the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from papergraph.llm import mixing, near_duplicates, personal_data, quality, sentencepiece
from papergraph.runtime import fresh_work_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return personal_data.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources have their target weights."""
    return mixing.repeat_to_weights(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokens of every document of the mix."""
    return sentencepiece.encode(docs, sentencepiece.default_model())


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = fresh_work_path(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
