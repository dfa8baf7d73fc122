"""The streaming upsert survives restarts and ends equal to the batch merge."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq

from compare import data_dir, normalise
from papergraph.sources import read_record_changes
from papergraph.streaming import alerts, changefeed


def _split_feed(source: str, folder: str, parts: int) -> list[str]:
    """Writes the change feed as ``parts`` files in arrival order; returns their paths."""
    table = pq.read_table(source)
    order = pc.sort_indices(table, sort_keys=[("received_at", "ascending"), ("change_id", "ascending")])
    table = table.take(order)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_upsert_ignores_older_and_repeated_changes(spark):
    # Made-up changes for one paper: a newer withdrawal, then a late older replace
    # and a redelivered copy of the withdrawal.
    schema = (
        "change_id bigint, id string, change_kind string, changed_at timestamp, "
        "received_at timestamp, title string, abstract string, categories string, "
        "authors_parsed array<array<string>>, versions array<struct<version:string,created:string>>, "
        "update_date string"
    )
    first = spark.createDataFrame(
        [(2, "p", "withdraw", _ts("2025-02-01"), _ts("2025-02-01"), None, None, None, None, None, None)],
        schema,
    )
    later = spark.createDataFrame(
        [
            (1, "p", "replace", _ts("2025-01-01"), _ts("2025-02-09"), "t", "a", "x.Y", None, None, None),
            (2, "p", "withdraw", _ts("2025-02-01"), _ts("2025-02-01"), None, None, None, None, None, None),
        ],
        schema,
    )
    base = spark.createDataFrame(
        [("p", "old", "abs", "J. Ref", ["x.Y"], 2020, [["A", "B"]])],
        "id string, title string, abstract string, journal_ref string, categories array<string>, "
        "pub_year int, authors_parsed_cleaned array<array<string>>",
    )
    stored = changefeed._stored_form(base)
    after_first = changefeed.upsert_batch(stored, first)
    after_later = changefeed.upsert_batch(after_first, later)
    rows = after_later.collect()
    assert len(rows) == 1 and rows[0]["_deleted"] is True


def _ts(day):
    import datetime as dt

    return dt.datetime.fromisoformat(day)


def test_alerts_resume_without_loss_or_repeats(spark, tmp_path):
    folder = data_dir("sf0.01")
    staging, feed = tmp_path / "staging", tmp_path / "feed"
    staging.mkdir()
    feed.mkdir()
    changed = read_record_changes(spark, f"{folder}/record_changes.parquet").where("change_kind = 'new'")
    # Every code and author of the new papers is asked for, one of them twice.
    codes = {c for r in changed.collect() for c in r["categories"].split(" ")}
    orders = spark.createDataFrame(
        [*enumerate(sorted(codes)), (900, min(codes)), (901, "no such code")], "request_id bigint, value string"
    ).selectExpr("request_id", "'category' AS kind", "value")
    files = _split_feed(f"{folder}/record_changes.parquet", str(staging), 4)
    for part in (files[:2], files[2:]):
        for path in part:
            os.rename(path, feed / os.path.basename(path))
        # The whole feed so far is delivered again in one more file.
        pq.write_table(pq.read_table(str(feed)), feed / f"again-{len(os.listdir(feed))}.parquet")
        got = alerts.run_new_paper_alerts(
            spark, str(feed), orders, str(tmp_path / "alerts"), str(tmp_path / "progress"), max_files_per_trigger=1
        )
    expected = alerts.new_paper_alerts(read_record_changes(spark, str(feed)), orders).drop("day")
    assert expected.count() > len(codes)
    assert normalise(got.collect()) == normalise(expected.collect())
