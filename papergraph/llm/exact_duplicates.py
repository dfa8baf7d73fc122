"""Exact duplicates by radix partitioning: groups of texts are split by successive bytes, without digests."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from papergraph.llm.expressions import WHITE_SPACE, read_table
from papergraph.runtime import fresh_work_path

#: The first round compares so many bytes; each further one goes on to so many times the length.
FIRST_BYTES, GROWTH = 64, 16

#: A task holds about so many bytes of texts at once.
HELD_BYTES = 64 << 20
SLICE_ROWS = 512

ADDED = ("keep_id", "group_size", "kept")


def _first_of_each(parts: list[pa.Table]) -> pa.RecordBatch:
    """One row per group and next bytes: the row that comes first by id, and all rows."""
    ordered = pa.concat_tables(parts).sort_by([("id", "ascending"), ("row", "ascending")])
    found = ordered.group_by(["group", "size", "part"], use_threads=False).aggregate([("id", "first"), ("row", "first"), ("row", "list")])
    names = {"group": "group", "size": "size", "part": "part", "id": "id_first", "row": "row_first", "rows": "row_list"}
    return found.select(list(names.values())).rename_columns(list(names)).combine_chunks().to_batches()[0]


def _next_parts(open_rows: DataFrame, root: str, blocks: int, id_type: str, start: int, stop: int) -> DataFrame:
    """Bytes start to stop of every open text, equal ones of a block already merged.

    Each task reads the stored blocks whose rows it was given, so texts that are settled don't move.
    """

    def cut(asked: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(asked).sort_by("row")
        numbers = rows["row"].to_numpy()
        store, path = fs.FileSystem.from_uri(f"{root}/block={rows['block'][0].as_py()}")
        texts = ds.dataset(path, filesystem=store, format="parquet")
        held, size = [], 0
        for batch in texts.to_batches(columns=["row", "id", "text"], batch_size=SLICE_ROWS, batch_readahead=1, fragment_readahead=1):
            at = np.searchsorted(numbers, batch["row"].to_numpy())
            asked_for = numbers[np.minimum(at, len(numbers) - 1)] == batch["row"].to_numpy()
            batch, at = batch.filter(pa.array(asked_for)), pa.array(at[asked_for])
            part = pc.binary_slice(batch["text"].cast(pa.binary()), start, stop)
            held.append(pa.table({
                "group": rows["group"].take(at), "size": rows["size"].take(at), "part": part, "id": batch["id"], "row": batch["row"],
            }))
            size += part.nbytes
            if size >= HELD_BYTES:
                yield _first_of_each(held)
                held, size = [], 0
        if sum(map(len, held)):
            yield _first_of_each(held)

    columns = f"group long, size long, part binary, id {id_type}, row long, rows array<long>"
    # Few bytes ask for much reading here, so tasks go by blocks and not by size.
    return open_rows.select("block", "row", "group", "size").repartition(blocks, "block").groupBy("block").applyInArrow(cut, columns)


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Adds ``keep_id``, ``group_size`` and ``kept`` to every row of ``docs``, which has ``doc_id`` and ``text``.

    Rows with the same text form a group. The one with the smallest ``doc_id`` stays (``kept``), and
    ``keep_id`` is its id; of rows that repeat the id as well, exactly one stays. A null id comes
    last, a null text counts as empty. Columns of these names in ``docs`` are replaced, all others
    pass through.

    Texts are split like numbers in a radix sort, from the front: first by length, then by their
    next bytes, in longer and longer steps. A group is settled once it holds one text or has
    reached its end. Only the bytes of texts in open groups are shuffled. Copies within a block are
    merged before that and found again by the block's own row, so that a text on a third of all
    rows adds one row per block to a group's task. Every round is written to the shared work folder.
    """
    spark, id_type = docs.sparkSession, dict(docs.dtypes)["doc_id"]
    folder = fresh_work_path(spark, "exact_duplicates")
    others = [c for c in docs.columns if c not in ADDED and c != "text"]
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(
        F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("id"),
        F.octet_length(text).cast("long").alias("size"), text.alias("text"), F.col("text").isNull().alias("no_text"),
        F.struct(*others).alias("others"),
    )
    texts.write.partitionBy("block").parquet(f"{folder}/texts")
    stored = spark.read.schema(texts.schema).parquet(f"{folder}/texts")
    first = stored.select("_metadata.file_path").head()
    root = first["file_path"].partition("/block=")[0] if first else folder
    blocks = 1 + (stored.agg(F.max("block")).first()[0] or 0)

    open_rows, start, stop, turn = stored.select("block", "row", "size", F.lit(0).cast("long").alias("group")), 0, FIRST_BYTES, 0
    while turn == 0 or not open_rows.isEmpty():
        _next_parts(open_rows, root, blocks, id_type, start, stop).write.parquet(f"{folder}/parts/{turn}")
        parts = spark.read.parquet(f"{folder}/parts/{turn}")
        alike = Window.partitionBy("group", "size", "part")
        groups = parts.select(
            "row", F.min(F.struct(F.col("id").isNull(), "id", "row")).over(alike).alias("first"), F.sum(F.size("rows")).over(alike).alias("group_size"),
        )
        parts.select("row", "rows", "size").join(groups, "row").select(
            F.explode("rows").alias("row"), "size", F.col("first.id").alias("keep_id"), F.col("first.row").alias("group"), "group_size",
            ((F.col("group_size") > 1) & (F.col("size") > stop)).alias("open"),
        ).write.parquet(f"{folder}/groups/turn={turn}")
        # The upper bits of a row's number are its block.
        open_rows = spark.read.parquet(f"{folder}/groups/turn={turn}").filter("open").withColumn("block", F.shiftright("row", 33))
        start, stop, turn = stop, stop * GROWTH, turn + 1

    settled = spark.read.parquet(f"{folder}/groups").filter("not open").select("row", "keep_id", "group_size", (F.col("row") == F.col("group")).alias("kept"))
    whole = {c: F.col("others")[c].alias(c) for c in others} | {"text": F.when(~F.col("no_text"), F.col("text")).alias("text")}
    return stored.join(settled, "row").select(*[whole[c] for c in docs.columns if c in whole], *ADDED)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts differ in white space at most, and which document of each stays."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", text.alias("text"))
    return mark_duplicates(docs.withColumn("text_sha256", F.sha2("text", 256))).select("doc_id", *ADDED, "text_sha256")


# What document_copies returns, in DuckDB's dialect over a view named documents.
DOCUMENT_COPIES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
WINDOW same AS (PARTITION BY text)
"""
