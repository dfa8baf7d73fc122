"""Structured Streaming jobs over the change feed.

``run_record_upserts`` keeps the cleaned paper table current: each micro-batch
of changes is upserted into a stored snapshot of the table. Snapshots are
versioned by batch id, and a batch always reads the newest snapshot older than
itself, so a batch replayed after a failure rewrites exactly the same snapshot.
Each stored row carries the version ``(changed_at, change_id)`` of the change
that wrote it, and a withdrawal leaves a tombstone, so a change only wins over
an older one: redelivered or late changes never overwrite newer state, and the
result does not depend on arrival order or batch boundaries.

``run_category_daily_counts`` counts on-time new and replaced records per
category code and UTC day with an event-time window,
and routes late changes to a quarantine sink. Both queries keep their progress
in a checkpoint folder, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph import schemas
from papergraph.operators import changes as change_ops

VERSION = "_version"
DELETED = "_deleted"


def read_change_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The change feed as a stream of Parquet files, in arrival order.

    ``path`` is a folder that receives new files, or a single file, which is
    then read from its folder through a file-name filter.
    """
    reader = spark.readStream.schema(schemas.RECORD_CHANGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target) and fs.getFileStatus(target).isFile():
        reader = reader.option("pathGlobFilter", target.getName())
        path = target.getParent().toString()
    return reader.parquet(path)


class Snapshots:
    """A table stored as numbered snapshot folders ``v=<n>`` under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def versions(self) -> list[int]:
        """Committed snapshot numbers (those with Spark's success marker)."""
        fs, root = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(
                self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            ):
                found.append(int(name[2:]))
        return sorted(found)

    def path(self, version: int) -> str:
        return os.path.join(self.root, f"v={version:012d}")

    def latest_before(self, version: int) -> int | None:
        older = [v for v in self.versions() if v < version]
        return older[-1] if older else None

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.path(version))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))


def _stored_form(cleaned: DataFrame) -> DataFrame:
    version_type = "struct<changed_at:timestamp,change_id:bigint>"
    return cleaned.select(
        *schemas.CLEANED_COLUMNS,
        F.lit(None).cast(version_type).alias(VERSION),
        F.lit(False).alias(DELETED),
    )


def upsert_batch(current: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored table after applying one batch of changes (idempotent)."""
    latest = change_ops.latest_changes(batch).withColumn(VERSION, change_ops.change_version())
    known = current.select(
        "id",
        F.col(VERSION).alias("_current_version"),
        F.col("journal_ref").alias("_old_journal"),
    )
    winners = latest.join(known, on="id", how="left").where(
        F.col("_current_version").isNull() | (F.col(VERSION) > F.col("_current_version"))
    )
    rebuilt = change_ops.changed_record(winners, F.col("_old_journal")).join(
        winners.select(
            "id", VERSION, (F.col("change_kind") == "withdraw").alias(DELETED)
        ),
        on="id",
    )
    kept = current.join(winners.select("id"), on="id", how="left_anti")
    return kept.unionByName(rebuilt.select(*kept.columns))


def run_record_upserts(
    spark: SparkSession,
    changes_path: str,
    cleaned: DataFrame,
    table_root: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streams the change feed into the stored paper table until the feed is drained.

    Returns the current table: one row per live paper, with cleaned columns. Files may be
    delivered in any order and at any delay: row versions decide which change wins, and make
    redelivered ones harmless.
    """
    snapshots = Snapshots(spark, table_root)
    if not snapshots.versions():
        snapshots.write(_stored_form(cleaned), 0)

    def apply(batch: DataFrame, batch_id: int) -> None:
        target = batch_id + 1
        base = snapshots.latest_before(target)
        upserted = upsert_batch(snapshots.read(base), batch)
        snapshots.write(upserted, target)

    query = (
        read_change_stream(spark, changes_path, max_files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_table(spark, table_root)


def current_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The live rows of the newest committed snapshot."""
    snapshots = Snapshots(spark, table_root)
    latest = snapshots.versions()[-1]
    return snapshots.read(latest).where(~F.col(DELETED)).select(*schemas.CLEANED_COLUMNS)


def daily_category_counts(stream: DataFrame) -> DataFrame:
    """Streaming ``(category, day, changes)`` of on-time new and replaced records."""
    # Whether a change is late depends on its own times alone, so there is no watermark, which
    # would drop on-time changes of files that are delivered late. State holds the ids of counted
    # changes and one count per category and day.
    counted = (
        stream.where(~change_ops.is_late() & (F.col("change_kind") != "withdraw"))
        .dropDuplicates(["change_id"])
        .select(
            "changed_at",
            F.explode(
                F.array_distinct(
                    F.filter(F.split("categories", " "), lambda c: c != "")
                )
            ).alias("category"),
        )
    )
    return (
        counted.groupBy(F.window("changed_at", "1 day"), "category")
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(
            "category",
            # The UTC calendar day, whatever the session time zone.
            F.date_from_unix_date(
                F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int")
            ).alias("day"),
            "changes",
        )
    )


def run_category_daily_counts(
    spark: SparkSession,
    changes_path: str,
    counts_root: str,
    quarantine_path: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Runs the daily counts and the late-change quarantine until the feed is drained.

    Counts are emitted in update mode and upserted by (category, day) into
    snapshot folders; late changes are appended to a Parquet quarantine sink,
    whose own commit log makes the appends exactly-once.
    """
    snapshots = Snapshots(spark, counts_root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        target = batch_id + 1
        base = snapshots.latest_before(target)
        if base is None:
            merged = batch
        else:
            previous = snapshots.read(base)
            merged = previous.join(batch.select("category", "day"), ["category", "day"], "left_anti")
            merged = merged.unionByName(batch)
        snapshots.write(merged, target)

    stream = read_change_stream(spark, changes_path, max_files_per_trigger)
    counts_query = (
        daily_category_counts(stream)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", os.path.join(checkpoint_root, "counts"))
        .trigger(availableNow=True)
        .start()
    )
    late_query = (
        read_change_stream(spark, changes_path, max_files_per_trigger)
        .where(change_ops.is_late())
        .dropDuplicates(["change_id"])
        .select(
            "change_id",
            "id",
            "change_kind",
            "changed_at",
            "received_at",
            (change_ops.delay_micros() / F.lit(3_600_000_000.0)).alias("delay_hours"),
        )
        .writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", os.path.join(checkpoint_root, "late"))
        .trigger(availableNow=True)
        .start()
    )
    counts_query.awaitTermination()
    late_query.awaitTermination()
    versions = snapshots.versions()
    if not versions:
        return spark.createDataFrame([], "category string, day date, changes bigint")
    return snapshots.read(versions[-1])


# Reference SQL (DuckDB dialect) for the final daily counts, over view record_changes.
STREAM_CATEGORY_DAILY_COUNTS_SQL = """
WITH changes AS (
    SELECT DISTINCT * FROM record_changes
    WHERE epoch_us(received_at) - epoch_us(changed_at) <= 172800000000
      AND change_kind <> 'withdraw'
),
codes AS (
    SELECT change_id, CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day,
           unnest(list_distinct(list_filter(string_split(categories, ' '), lambda c: c <> '')))
               AS category
    FROM changes
)
SELECT category, day, count(*) AS changes FROM codes GROUP BY ALL
"""
