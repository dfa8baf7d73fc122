"""What changes in a loaded graph when papers change: nodes and edges to add, remove or update.

Only changed papers are built into graphs, once as they were and once as they are. A node that they
gain or lose is looked up among the papers that stayed the same, so the unchanged part of the graph
is neither built nor compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["element", "start_id", "end_id"]


def _digest(*columns: str) -> F.Column:
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def elements(frames: dict[str, DataFrame]) -> DataFrame:
    """``(element, start_id, end_id, value)`` of every row of the export tables.

    ``element`` is a node's label or an edge's type, a node has no ``end_id``, and ``value`` changes
    with what an update would change: a paper's texts and year, or a concept's score.
    """
    values = {"papers": _digest("title", "abstract", "pub_year"), "has_concept": F.round("tfidf_score", 9).cast("string")}
    parts = []
    for name, frame in frames.items():
        is_node = "label" in frame.columns
        columns = ["label", frame.columns[0], F.lit(None).cast("string")] if is_node else ["type", "start_id", "end_id"]
        parts.append(frame.select(*columns, values.get(name, F.lit(""))).toDF(*KEY, "value"))
    return reduce(DataFrame.union, parts)


def change_set(before: dict[str, DataFrame], after: dict[str, DataFrame], unchanged: DataFrame) -> DataFrame:
    """``(element, start_id, end_id, action)`` that turns one state of a graph into the other.

    ``before`` and ``after`` are the export tables of the changed papers only; ``unchanged`` has the
    ``element`` and ``start_id`` of nodes on other papers, with repeats. Repeated edges count as one.
    """
    sides = elements(before).withColumn("new", F.lit(False)).union(elements(after).withColumn("new", F.lit(True)))
    old, new = (F.max(F.when(F.col("new") == side, F.col("value"))) for side in (False, True))
    compared = sides.groupBy(*KEY).agg(old.alias("old"), new.alias("now"))
    action = F.when(F.col("old").isNull(), "add").when(F.col("now").isNull(), "remove").when(F.col("old") != F.col("now"), "update")
    differing = compared.select(*KEY, action.alias("action")).where(F.col("action").isNotNull())
    nodes = differing.where(F.col("end_id").isNull()).select("element", "start_id")
    kept = unchanged.join(nodes, on=["element", "start_id"], how="left_semi").distinct()
    return differing.join(kept, on=["element", "start_id"], how="left_anti").select(*KEY, "action")


def new_values(frames: dict[str, DataFrame], changes: DataFrame) -> dict[str, DataFrame]:
    """The rows of each export table that the changes add or update."""
    wanted = changes.where(F.col("action") != "remove")
    found = {}
    for name, frame in frames.items():
        key = {"label": "element", frame.columns[0]: "start_id"} if "label" in frame.columns else {"type": "element", "start_id": "start_id", "end_id": "end_id"}
        listed = wanted.select(*[F.col(of).alias(column) for column, of in key.items()])
        found[name] = frame.join(listed, on=list(key), how="left_semi").select(*frame.columns).distinct()
    return found
