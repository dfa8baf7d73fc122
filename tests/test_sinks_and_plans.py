"""CSV round trips, exact headers, and the shape of the main physical plans."""

import os

from compare import data_dir
from papergraph.operators import cleaning
from papergraph.plans import graph_build, jobs
from papergraph.sinks import csv_export
from papergraph.sources import TableFolder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_exports_round_trip(spark, tmp_path):
    tables = TableFolder(spark, data_dir("sf0.001"))
    graph = graph_build.build_graph(
        cleaning.clean_records(tables.paper_records()), tables.category_map()
    )
    counts = graph_build.export_graph(graph, str(tmp_path))
    frames = graph.export_frames()
    for spec in csv_export.ALL_SPECS:
        folder = os.path.join(str(tmp_path), spec.name)
        back = csv_export.read_csv(spark, folder)
        assert back.columns == list(spec.headers)
        assert back.count() == counts[spec.name] == frames[spec.name].count()
    # A rerun replaces the output instead of adding to it.
    again = graph_build.export_graph(graph, str(tmp_path))
    assert again == counts
    assert csv_export.read_csv(spark, os.path.join(str(tmp_path), "wrote")).count() == counts["wrote"]


def test_single_file_export(spark, tmp_path):
    tables = TableFolder(spark, data_dir("sf0.001"))
    graph = graph_build.build_graph(
        cleaning.clean_records(tables.paper_records()), tables.category_map()
    )
    graph_build.export_graph(graph, str(tmp_path), single_file=True)
    parts = [f for f in os.listdir(tmp_path / "papers") if f.endswith(".csv")]
    assert len(parts) == 1


def test_concept_plan_stays_on_the_jvm(spark):
    df = jobs.mine_paper_concepts(spark, data_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns(spark):
    df = jobs.papers_per_category_year(spark, data_dir("sf0.001"))
    df.collect()
    read = [line for line in _plan(df).splitlines() if "submitter" in line or "license" in line or "doi" in line]
    assert not read


def test_staged_year_filter_prunes_partitions(spark, tmp_path):
    tables = TableFolder(spark, data_dir("sf0.001"))
    path = str(tmp_path / "staged")
    cleaning.stage_by_year(tables.paper_records(), path)
    full = cleaning.clean_staged(spark, path)
    recent = cleaning.clean_staged(spark, path, min_year=2020)
    expected = sorted(r["id"] for r in full.where("pub_year >= 2020").collect())
    assert sorted(r["id"] for r in recent.collect()) == expected
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pub_year" in plan


def test_staging_with_bounded_files_per_year(spark, tmp_path):
    tables = TableFolder(spark, data_dir("sf0.001"))
    path = str(tmp_path / "staged")
    cleaning.stage_by_year(tables.paper_records(), path, files_per_year=2)
    for year in os.listdir(path):
        if year.startswith("pub_year="):
            files = [f for f in os.listdir(os.path.join(path, year)) if f.endswith(".parquet")]
            assert 1 <= len(files) <= 2
    assert spark.read.parquet(path).count() == tables.paper_records().count()
