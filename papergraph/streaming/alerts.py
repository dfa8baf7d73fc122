"""Alerts for new papers: the change feed as a stream, matched with standing orders.

Orders ask for a category code or an author's canonical name. Each batch of changes writes its
alerts to a folder of its own, partitioned by the day of the change. A batch that is repeated after
a stop replaces what it wrote before, and leaves out alerts that earlier batches gave for a change
delivered again, for which it reads the days of its own changes only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.functions.columns import author_rejection, canonical_author_name, first_two_parts, scrub_newlines
from papergraph.streaming.changefeed import read_change_stream

ALERT = "request_id bigint, change_id bigint, kind string, value string, paper_id string, title string"
STORED = f"{ALERT}, batch bigint, day string"


def _day() -> Column:
    """The UTC day of a change, whatever the session's time zone."""
    days = F.floor(F.unix_seconds("changed_at") / 86400).cast("int")
    return F.coalesce(F.date_from_unix_date(days).cast("string"), F.lit("none"))


def _author_names(authors_parsed: Column) -> Column:
    """Canonical names of the valid entries, as the graph shows them."""
    valid = F.filter(first_two_parts(authors_parsed), lambda entry: author_rejection(entry).isNull())
    return F.transform(valid, lambda entry: scrub_newlines(canonical_author_name(F.get(entry, 0), F.get(entry, 1))))


def new_paper_alerts(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """One alert, with its ``day``, for each order and new paper that meet, however often the change is there.

    Values match exactly. Orders of other kinds and changes of known papers give no alerts.
    """
    topics = [("category", F.split("categories", " ")), ("author", _author_names(F.col("authors_parsed")))]
    offers = F.array(*[F.struct(F.lit(kind).alias("kind"), values.alias("values")) for kind, values in topics])
    offered = (
        changes.where(F.col("change_kind") == "new")
        .select("change_id", F.col("id").alias("paper_id"), "title", _day().alias("day"), F.explode(offers).alias("offer"))
        .select("change_id", "paper_id", "title", "day", "offer.kind", F.explode("offer.values").alias("value"))
    )
    met = offered.join(orders.select("request_id", "kind", "value"), ["kind", "value"])
    return met.dropDuplicates(["request_id", "change_id"]).select(*[c.split()[0] for c in ALERT.split(", ")], "day")


def run_new_paper_alerts(
    spark: SparkSession, changes_path: str, orders: DataFrame, alerts_root: str, checkpoint_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Alerts for everything that the feed holds by now; returns all alerts given so far."""

    def stored() -> DataFrame:
        return spark.read.schema(STORED).parquet(alerts_root)

    def alert(batch: DataFrame, batch_id: int) -> None:
        days = [r["day"] for r in batch.select(_day().alias("day")).distinct().collect()]
        known = stored().where((F.col("batch") < batch_id) & F.col("day").isin(days)).select("request_id", "change_id")
        new = new_paper_alerts(batch, orders).join(known, ["request_id", "change_id"], "left_anti")
        new.write.mode("overwrite").partitionBy("day").parquet(f"{alerts_root}/batch={batch_id}")

    # An empty first folder, so that there is something to read before the first alert.
    spark.createDataFrame([], f"{ALERT}, day string").write.mode("ignore").partitionBy("day").parquet(f"{alerts_root}/batch=-1")
    query = (
        read_change_stream(spark, changes_path, max_files_per_trigger)
        .writeStream.foreachBatch(alert)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stored().drop("batch", "day")


# Reference SQL (DuckDB dialect) for all alerts, over views record_changes and lookup_requests.
STREAM_NEW_PAPER_ALERTS_SQL = r"""
WITH arrived AS (SELECT DISTINCT * FROM record_changes WHERE change_kind = 'new'),
entries AS (SELECT change_id, unnest(authors_parsed) AS entry FROM arrived),
offers AS (
    SELECT change_id, 'category' AS kind, unnest(string_split(categories, ' ')) AS value FROM arrived
    UNION
    SELECT change_id, 'author', regexp_replace(lower(trim(regexp_replace(
               entry[2] || ' ' || entry[1], '^[^A-Z\n\r\x{85}\x{2028}\x{2029}]*([A-Z])', '\1'))), '[\r\n]+', ' ', 'g')
    FROM entries WHERE regexp_matches(entry[1], '[a-zA-Z]') AND regexp_matches(entry[2], '[a-zA-Z]')
)
SELECT r.request_id, a.change_id, r.kind, r.value, a.id AS paper_id, a.title
FROM arrived a JOIN offers o USING (change_id) JOIN lookup_requests r ON r.kind = o.kind AND r.value = o.value
"""
