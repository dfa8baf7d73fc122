"""The job from a JSON dump to the exported graph, on made-up records."""

import json

from papergraph.plans.dump_jobs import graph_from_dump


def test_graph_from_a_dump_with_a_malformed_line(spark, tmp_path):
    # Made-up records: a title with quotes, a backslash and outer spaces, and a line cut short.
    record = {
        "id": "2001.000001", "title": ' A "b" \\ é ', "abstract": "graphs of papers", "categories": "x.A x.B",
        "versions": [{"version": "v1", "created": "Mon, 6 Jan 2020 10:00:00 GMT"}],
        "authors_parsed": [["Lee", "Ann", ""]], "journal-ref": None,
    }
    cut = json.dumps(record | {"id": "2001.000002"})[:60]
    (tmp_path / "records.json").write_text(json.dumps(record) + "\n" + cut + "\n", encoding="utf-8")
    (tmp_path / "categories.json").write_text('{"category": "x.A", "field": "X", "subcategory": "A"}\n')
    out = str(tmp_path / "out")
    rows = graph_from_dump(spark, str(tmp_path / "records.json"), str(tmp_path / "categories.json"), out).collect()
    assert [(r.id, r.title, r.pub_year, r.wrote, r.contains) for r in rows] == [("2001.000001", record["title"], 2020, 1, 1)]
    assert rows[0].has_concept >= 1
    assert [r.line for r in spark.read.parquet(f"{out}/malformed_lines").collect()] == [cut]
