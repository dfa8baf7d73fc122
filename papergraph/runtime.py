"""Session-level helpers: the shared work folder, lineage cuts and checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must be present. Only a local session without it
    (as in tests) gets a fresh folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not base:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="papergraph-")
        spark.conf.set("spark.checkpoint.dir", base)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for tables a job writes and reads back."""
    return os.path.join(checkpoint_base(spark), "papergraph", *parts)


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """Like :func:`work_path`, with a unique last component for one run's scratch data."""
    return work_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` as a Parquet table in the shared folder and returns that table.

    Used by iterative jobs and for tables with several readers. A lost executor
    reads the table again instead of recomputing it, readers take only the
    columns that they need, and a plan starts anew: a checkpoint would hand on
    its constraints, which multiply from round to round until planning stalls.
    """
    path = fresh_work_path(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hints a broadcast of ``df`` only after checking it holds at most ``max_rows`` rows.

    Larger inputs are returned unhinted, so the planner falls back to a
    shuffled join. The check reads at most ``max_rows + 1`` rows.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
