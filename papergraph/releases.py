"""Published results: each run writes a folder of its own, and readers see it once it is complete.

A list of releases lies beside their folders. A run that stops midway leaves its folder out of that
list, so the last complete release stays the current one, and results that another job has not read
yet stay readable. Folders of earlier releases are kept until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTED = "number long, folder string, source string"


@dataclass(frozen=True)
class Release:
    """A complete folder of tables, and what it was made from."""

    number: int
    folder: str
    source: str


def _listed(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(LISTED).parquet(f"{root}/releases")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def current(spark: SparkSession, root: str) -> Release | None:
    """The last complete release under ``root``."""
    listed = _listed(spark, root)
    last = listed and listed.orderBy(F.col("number").desc(), "folder").head()
    return Release(*last) if last else None


@contextmanager
def new_release(spark: SparkSession, root: str, source: str = "") -> Iterator[str]:
    """A new folder to write tables to, published when the block ends without an error."""
    before = current(spark, root)
    number = before.number + 1 if before else 1
    folder = f"{root}/{number}-{uuid.uuid4().hex[:12]}"
    yield folder
    spark.createDataFrame([(number, folder, source)], LISTED).coalesce(1).write.mode("append").parquet(f"{root}/releases")


def source_state(spark: SparkSession, *paths: str) -> str:
    """Changes with the files under these paths: their names, sizes and times, without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{state[0]}:{state[1]}"
