"""Vectors compressed to one code per part, with codebooks fitted over a trie of distinct parts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.llm.expressions import read_table
from papergraph.llm.top_k import fixed_point
from papergraph.runtime import fresh_work_path

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096

#: Components beyond this could overflow a squared distance of 64 dimensions.
LARGEST = 1 << 27

#: Fewer than so many groups can each hold more than one in so many rows.
COMMON = 1000


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, ties to the first, and its squared distance.

    ``parts`` is sorted, so equal prefixes are neighbours: they are nodes of a trie, in the order in
    which a depth-first walk meets them. A node's distances to all entries up to its dimension are
    its parent's plus one term, computed once for all parts below it.
    """
    node, distances = np.zeros(len(parts), np.int64), np.zeros((1, len(book)), np.int64)
    for d in range(parts.shape[1]):
        new = np.ones(len(parts), bool)
        new[1:] = (parts[1:, d] != parts[:-1, d]) | (node[1:] != node[:-1])
        at = np.flatnonzero(new)
        distances = distances[node[at]] + (parts[at, d, None] - book[:, d]) ** 2
        node = np.cumsum(new) - 1
    entry = distances.argmin(axis=1)
    return entry[node], distances[np.arange(len(entry)), entry][node]


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, entry and position within the part."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all numbers in order."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry of each part of each vector, and the squared distances summed over parts."""
        count, _, width = self.entries.shape
        codes, errors = np.empty((len(vectors), count), np.uint8), np.zeros(len(vectors), np.int64)
        for i, book in enumerate(self.entries):
            part = vectors[:, i * width : (i + 1) * width]
            order = np.lexsort(part.T[::-1])
            codes[order, i], distance = nearest(part[order], book)
            errors[order] += distance
        return codes, errors

    def refined(self, distinct: DataFrame) -> Codebooks:
        """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused ones stay."""
        entries = self.entries

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, used = np.zeros_like(entries), np.zeros(entries.shape[:2], np.int64)
            for batch in batches:
                place, parts, weights = batch["place"].to_numpy(), _matrix(batch["part"]), batch["n"].to_numpy()
                for i in np.unique(place):
                    here = place == i
                    entry, _ = nearest(parts[here], entries[i])
                    np.add.at(total[i], entry, parts[here] * weights[here, None])
                    np.add.at(used[i], entry, weights[here])
            place, entry = np.nonzero(used)
            columns = [pa.array(place), pa.array(entry), pa.array(used[place, entry]), pa.array(total[place, entry].tolist(), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["place", "entry", "n", "total"])

        found = distinct.mapInArrow(sums, "place long, entry long, n long, total array<long>")
        means = found.select("place", "entry", "n", F.posexplode("total").alias("d", "x")).groupBy("place", "entry", "d").agg(F.sum("x").alias("x"), F.sum("n").alias("n"))
        changed = entries.copy()
        for row in means.collect():
            changed[row["place"], row["entry"], row["d"]] = row["x"] // row["n"]
        return Codebooks(changed)


def fit(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for ``vectors``, which has ``vec_id`` and ``vector``, all of one length.

    They start as the parts of the vectors with the smallest ids. Equal parts are counted first and
    kept in order on the shared work folder, so a round reads each distinct part once and sends only
    sums to the driver, as many numbers as the codebooks hold.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    width = len(first[0]["vector"]) // parts if first else 0
    start = np.array([r["vector"][: parts * width] for r in first], np.int64).reshape(len(first), parts, width)
    books = Codebooks(start.transpose(1, 0, 2))
    if not width:
        return books
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.slice("vector", i * width + 1, F.lit(width)))
    path = fresh_work_path(vectors.sparkSession, "distinct_parts")
    counted = vectors.select(F.posexplode(cut).alias("place", "part")).groupBy("place", "part").agg(F.count("*").alias("n"))
    counted.sortWithinPartitions("place", "part").write.parquet(path)
    distinct = vectors.sparkSession.read.parquet(path)
    for _ in range(rounds):
        books = books.refined(distinct)
    return books


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Replaces ``vector`` by ``code``, two hex digits per part, and ``error``, its squared distance to the entries."""
    others = [(c, t) for c, t in vectors.dtypes if c not in ("vector", "code", "error")]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, errors = books.encode(_matrix(batch["vector"]))
                columns = [*[batch[c] for c, _ in others], pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)]
                yield pa.RecordBatch.from_arrays(columns, [*[c for c, _ in others], "code", "error"])

    schema = ", ".join([*[f"`{c}` {t}" for c, t in others], "code string", "error long"])
    return vectors.select(*[c for c, _ in others], "vector").mapInArrow(apply, schema)


def with_group_sum(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Adds ``name``, the sum of ``value`` over rows of equal ``key``; nulls are equal.

    Sums of common keys are broadcast, of which there are fewer than ``COMMON`` at any size; rows of
    all other keys are joined by shuffle. So a common key doesn't gather its rows in one task.
    """
    sums = rows.groupBy(F.col(key).alias("of")).agg(F.sum(value).alias(name), F.count("*").alias("n"))
    least = rows.count() / COMMON
    same = F.col(key).eqNullSafe(F.col("of"))
    common = rows.join(F.broadcast(sums.filter(F.col("n") > least)), same, "left")
    found = common.filter("n is not null").select(*rows.columns, name)
    rest = common.filter("n is null").select(*rows.columns).join(sums.filter(F.col("n") <= least), same).select(*rows.columns, name)
    return found.union(rest)


def usable(vector: Column, scale: int = SCALE) -> Column:
    """Components as whole numbers, floor(scale * x); null if one is null, not finite or beyond ``LARGEST``."""
    whole = fixed_point(vector, scale)
    return F.when(F.forall(whole, lambda x: F.abs(x) < LARGEST), whole)


def of_one_length(vectors: DataFrame) -> DataFrame:
    """The rows whose ``vector`` is as long as that of the smallest ``vec_id``; none with a null vector."""
    first = vectors.filter("vector is not null").orderBy(F.col("vec_id").asc_nulls_last(), "vector").select(F.size("vector")).head()
    return vectors.filter(F.size("vector") == (first[0] if first else 0))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code and error of every embedding, and the error of all embeddings with its label."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    vectors = of_one_length(embeddings.select("vec_id", "label", usable(F.col("embedding")).alias("vector")))
    books = fit(vectors)
    path = fresh_work_path(spark, "vector_codes")
    encode(vectors, books).write.parquet(path)
    coded = with_group_sum(spark.read.parquet(path), "label", "error", "label_error")
    return coded.select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
