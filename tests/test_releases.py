"""Published results: complete or absent, readable until read, and lookups that read few of the stored files."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from papergraph import releases
from papergraph.operators import cleaning, lookups
from papergraph.plans import graph_build, jobs
from papergraph.schemas import PAPER_RECORD
from papergraph.sinks import csv_export
from papergraph.sources import TableFolder


def test_a_run_that_stops_midway_leaves_the_last_tables(spark, scratch):
    assert releases.current(spark, scratch) is None
    with releases.new_release(spark, scratch, "first") as folder:
        spark.range(3).write.parquet(f"{folder}/a")
        spark.range(4).write.parquet(f"{folder}/b")
    with pytest.raises(RuntimeError), releases.new_release(spark, scratch) as stopped:
        spark.range(9).write.parquet(f"{stopped}/a")
        raise RuntimeError("stopped")
    assert releases.current(spark, scratch) == releases.Release(1, folder, "first")
    with releases.new_release(spark, scratch, "second") as newer:
        spark.range(5).write.parquet(f"{newer}/a")
    assert releases.current(spark, scratch).folder == newer
    assert spark.read.parquet(f"{folder}/a").count() == 3


def test_results_stay_readable_when_other_jobs_run(spark):
    folder = data_dir("sf0.001")
    staged, merged = jobs.stage_records_by_year(spark, folder), jobs.merge_record_changes(spark, folder)
    jobs.clean_staged_records(spark, folder)
    jobs.merge_record_changes(spark, folder)
    assert staged.count() == TableFolder(spark, folder).paper_records().count()
    assert merged.select("id").distinct().count() == merged.count()


def test_lookups_read_few_files(spark, scratch):
    """A batch of three lookups opens the files of three parts at most, and stored tables hold 64."""
    tables = TableFolder(spark, data_dir("sf0.01"))
    graph = graph_build.build_graph(cleaning.clean_records(tables.paper_records()), tables.category_map())
    folder = f"{scratch}/authors_by_paper"
    lookups.store_neighbours(graph, "authors_by_paper", folder)
    stored = lookups.StoredNeighbours(spark, {"authors_by_paper": folder})
    whole = spark.read.parquet(folder)
    asked = whole.select("paper_id").distinct().orderBy("paper_id").limit(3)
    near = stored.of("authors_by_paper", asked)
    assert near.count() == whole.join(asked, "paper_id").count()
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [part" in plan and "PushedFilters: [In(paper_id" in plan
    # The parts left after planning, of which every file is opened.
    parts = [r[0] for r in asked.select(F.pmod(F.xxhash64("paper_id"), F.lit(lookups.PARTS))).distinct().collect()]
    opened = whole.where(F.col("part").isin(parts)).select("_metadata.file_path").distinct().count()
    assert 0 < opened < 0.15 * len(whole.inputFiles())


def test_neighbours_are_stored_again_once_inputs_change(spark, scratch):
    source = data_dir("sf0.001")
    for name in ("paper_records", "category_map", "lookup_requests"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    first = jobs.papers_in_category(spark, scratch).count()
    root = jobs.output_path(spark, scratch, "neighbours", "papers_by_category")
    jobs.papers_in_category(spark, scratch)
    assert releases.current(spark, root).number == 1 and first > 0
    spark.read.parquet(f"{source}/paper_records.parquet").limit(0).write.mode("append").parquet(f"{scratch}/paper_records.parquet")
    assert jobs.papers_in_category(spark, scratch).count() == first
    assert releases.current(spark, root).number == 2


def test_exports_keep_outer_spaces(spark, scratch):
    rows = spark.createDataFrame([("p", " a ", "\tb ", 2000, "Paper")], "id string, abstract string, title string, pub_year int, label string")
    csv_export.write_csv(rows, csv_export.PAPERS, scratch)
    assert list(csv_export.read_csv(spark, scratch).first())[1:3] == [" a ", "\tb "]


def test_version_history_prefers_the_later_last_version(spark):
    """Records of one paper that differ in version dates only; as text, the earlier date is greater."""
    dates = ["Mon, 2 Apr 2007 19:18:42 GMT", "Wed, 2 May 2007 19:18:42 GMT"]
    rows = [{"id": "p", "versions": [{"version": "v1", "created": d}]} for d in dates]
    history = cleaning.version_history(spark.createDataFrame(rows, PAPER_RECORD)).collect()
    assert [(r["last_created"].month, r["last_created"].day) for r in history] == [(5, 2)]
