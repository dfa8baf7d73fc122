"""Near-duplicate texts: MinHash bands bring texts together, full word n-gram sets decide."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.llm.expressions import read_table, words
from papergraph.operators.components import connected_components
from papergraph.runtime import fresh_work_path

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.9995
MAX_HASHES = 160
BLOCK = 512
COLUMNS = 4096
SEED = 11


def bands_and_rows(similarity: float = SIMILARITY, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """The most selective bands that still bring a pair at the threshold together with the wanted recall."""
    best = None
    for rows in range(1, max_hashes + 1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-(similarity**rows))))
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("no bands within max_hashes reach this recall")
    return best


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ngram_sets(word_hashes: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word n-grams of a batch of texts, and where each text's begin and end."""
    starts = word_hashes.offsets.to_numpy().astype(np.int64)
    first = starts[0]
    flat = word_hashes.values.to_numpy()[first : starts[-1]].view(np.uint64)
    starts -= first
    grams = np.zeros(max(0, len(flat) - NGRAM + 1), dtype=np.uint64)
    for i in range(NGRAM):
        grams = _mixed(grams + flat[i : i + len(grams)] + np.uint64(i + 1))
    counts = np.maximum(np.diff(starts) - NGRAM + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    rows = np.repeat(starts[:-1] - offsets[:-1], counts) + np.arange(offsets[-1])
    return grams[rows], offsets


def _band_rows(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    draw = np.random.default_rng(SEED)
    factors = draw.integers(1, 1 << 63, bands * rows, dtype=np.uint64) | np.uint64(1)
    shifts = draw.integers(0, 1 << 63, bands * rows, dtype=np.uint64)
    for batch in batches:
        grams, offsets = ngram_sets(batch["word_hashes"])
        full = np.flatnonzero(np.diff(offsets))
        if not len(full):
            continue
        keys = batch["text_key"].to_numpy()[full]
        for band in range(bands):
            sign = np.full(len(full), band, dtype=np.uint64)
            for i in range(band * rows, (band + 1) * rows):
                least = np.minimum.reduceat((grams * factors[i] + shifts[i]) >> np.uint64(16), offsets[full])
                sign = _mixed(sign * np.uint64(31) + least)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sign.view(np.int64))], ["text_key", "bucket"])


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each text on the left has in common with each on the right."""
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    places = [[np.searchsorted(both, g[np.isin(g, both, assume_unique=True)]) for g in side] for side in (left, right)]
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, len(both), COLUMNS):
        sides = []
        for side in places:
            marks = np.zeros((len(side), min(COLUMNS, len(both) - start)), dtype=np.float32)
            for row, at in zip(marks, side, strict=True):
                row[at[(at >= start) & (at < start + COLUMNS)] - start] = 1
            sides.append(marks)
        out += sides[0] @ sides[1].T
    return out


def _least_reached(keys: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each text the smallest key that its links reach, directly or through other texts."""
    least, left = keys.copy(), np.ones(len(keys), dtype=bool)
    for start in np.argsort(keys):
        front = (np.arange(len(keys)) == start) & left
        while front.any():
            least[front], left[front] = keys[start], False
            front = linked[front].any(axis=0) & left
    return least


def _compare(rows: list[dict], same_block: bool) -> Iterator[dict]:
    """Links of a pair of blocks: a count for each text, and one edge to the smallest text of its group."""
    left = [r for r in rows if r["side"] == 0]
    right = left if same_block else [r for r in rows if r["side"] == 1]
    if not left or not right:
        return
    sets = [[r["grams"] for r in side] for side in (left, right)]
    common = _shared(*sets)
    sizes = [np.array([len(g) for g in side]) for side in sets]
    linked = common >= SIMILARITY * (sizes[0][:, None] + sizes[1][None, :] - common) - 1e-6
    if same_block:
        np.fill_diagonal(linked, False)
    if not same_block:
        none = [np.zeros((len(side), len(side)), dtype=bool) for side in (left, right)]
        linked = np.block([[none[0], linked], [linked.T, none[1]]])
    texts = left if same_block else left + right
    keys, copies = np.array([r["text_key"] for r in texts]), np.array([r["copies"] for r in texts])
    for key, hits, near in zip(keys, linked, _least_reached(keys, linked), strict=True):
        if hits.any():
            yield {"text_key": int(key), "links": int(copies[hits].sum()), "near": int(near)}


def similar_texts(texts: DataFrame) -> DataFrame:
    """For each text with a similar one: ``links``, the number of rows that hold those, and an edge.

    ``texts`` has one row per distinct text: ``text_key``, ``text`` and ``copies``. Texts that share
    a band meet in a cluster. A cluster's n-gram sets are compared in pairs of blocks, each in a
    bounded piece of one task, and only counts and one edge per text and block leave it; so a group
    of many near copies is compared in full without a row for each of its pairs. The edges lead to
    the smallest text that links reach within the pair of blocks, which keeps all linked texts together.
    """
    bands, rows = bands_and_rows()
    hashes = F.transform(words(F.col("text")), lambda w: F.xxhash64(w))
    # A text of fewer words than an n-gram has is one n-gram.
    padded = F.when(F.size(hashes).between(1, NGRAM - 1), F.concat(hashes, F.array_repeat(F.lit(0).cast("long"), NGRAM - F.size(hashes)))).otherwise(hashes)
    hashed = texts.select("text_key", padded.alias("word_hashes"))
    signed = hashed.mapInArrow(lambda b: _band_rows(b, bands, rows), "text_key long, bucket long")
    path = fresh_work_path(texts.sparkSession, "text_bands")
    signed.write.parquet(path)
    signed = texts.sparkSession.read.parquet(path)
    met = signed.groupBy("bucket").agg(F.min("text_key").alias("first"), F.max("text_key").alias("last")).filter("first < last")
    clusters = connected_components(signed.join(met, "bucket").select("text_key", "first"))

    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vertex"), F.col("blocks")).cast("int")
    members = clusters.join(sizes, "component").select(F.col("vertex").alias("text_key"), "component", "blocks", own.alias("own"))
    gathered = members.join(texts, "text_key").select(
        "text_key", "copies", "component", "own", padded.alias("word_hashes"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    placed = gathered.select(
        "component", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"),
        (F.col("own") > F.col("other")).cast("int").alias("side"), "text_key", "copies", "word_hashes",
    )
    keys = ["component", "a", "b"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("text_key", pa.int64()), ("links", pa.int64()), ("near", pa.int64())])
        for (_, a, b), group in groupby(_unpacked(batches), key=lambda r: (r["component"], r["a"], r["b"])):
            yield pa.RecordBatch.from_pylist(list(_compare(list(group), a == b)), schema)

    return placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "text_key long, links long, near long")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        grams, offsets = ngram_sets(batch["word_hashes"])
        plain = batch.drop_columns(["word_hashes"]).to_pylist()
        for row, start, stop in zip(plain, offsets[:-1], offsets[1:], strict=True):
            yield row | {"grams": np.unique(grams[start:stop])}


def text_classes(docs: DataFrame) -> DataFrame:
    """``text_key``, ``class_key`` and ``n_links`` for every distinct text of ``docs``.

    Texts whose sets of five-word sequences have a Jaccard similarity of 0.8 or more are linked,
    and linked texts form a class. ``n_links`` counts the other rows with an equal or a linked
    text. Texts without words link only to their own copies; null and empty texts count as equal.
    """
    spark = docs.sparkSession
    path = fresh_work_path(spark, "near_duplicates")
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.xxhash64(text).alias("text_key"), text.alias("text"))
    counts = texts.groupBy("text_key").agg(F.count("*").alias("copies"))
    # Only one copy of a text is compared; any_value keeps one per task before the shuffle.
    distinct = texts.groupBy("text_key").agg(F.count("*").alias("copies"), F.any_value("text").alias("text"))
    similar_texts(distinct).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    classes = connected_components(links.select("text_key", "near"))
    totals = links.groupBy("text_key").agg(F.sum("links").alias("links"))
    return (
        counts.join(totals, "text_key", "left")
        .join(classes.withColumnRenamed("vertex", "text_key"), "text_key", "left")
        .select(
            "text_key", F.coalesce("component", "text_key").alias("class_key"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest id of similar documents) and ``n_links`` for every row."""
    key = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    path = fresh_work_path(docs.sparkSession, "text_classes")
    docs.select("doc_id", key.alias("text_key")).join(text_classes(docs), "text_key").write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    ids = rows.groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    return rows.join(ids, "class_key").select("doc_id", "class_id", "n_links")


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each class of similar documents, that with the smallest id; columns stay as they are."""
    path = fresh_work_path(docs.sparkSession, "text_classes")
    text_classes(docs).filter("n_links > 0").select("text_key", "class_key").write.parquet(path)
    classes = docs.sparkSession.read.parquet(path)
    key = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    row = docs.select(key.alias("text_key"), F.struct("doc_id", *[c for c in docs.columns if c != "doc_id"]).alias("row"))
    alone = row.join(classes, "text_key", "left_anti").select("row.*")
    first = row.join(classes, "text_key").groupBy("class_key").agg(F.min("row").alias("row")).select("row.*")
    return alone.union(first).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates and the number of links of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
