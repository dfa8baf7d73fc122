"""Exact top-k by inner product from sorted lists, read front to back without random access."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import dataset, fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.llm.expressions import read_table
from papergraph.runtime import fresh_work_path

QUERY_EVERY = 50

#: Candidates that one task sorts into lists, and queries that it reads at a time.
CANDIDATES, QUERIES = 1 << 14, 1 << 10

#: Lists are built over this many vectors; the first ones are short, as they start without a score to beat.
FIRST_LISTS, LISTS = 512, 4096
DEPTHS = 32


class SortedLists:
    """One list per dimension of some vectors, each sorted by component.

    A query reads every list from its best end. What it has read of a vector gives a lower bound
    of the score (the rest counts as each list's worst entry) and an upper bound (the rest counts
    as the last entries read).
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors.T, axis=1, kind="stable")
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)
        self.depths = np.unique(np.linspace(1, len(ids), min(DEPTHS, len(ids)) + 1).astype(int))[1:]

    def _read(self, query: np.ndarray, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Entries start to stop of every list: whose they are, and what they add to the score."""
        n, down = len(self.ids), query >= 0
        rows = np.concatenate([self.order[down, n - stop : n - start], self.order[~down, start:stop]])
        values = np.concatenate([self.values[down, n - stop : n - start], self.values[~down, start:stop]])
        return rows, values * np.concatenate([query[down], query[~down]])[:, None]

    def search(self, query_id: int, query: np.ndarray, k: int, bar: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of all vectors that can be among the k best and reach the bar."""
        n, own, down = len(self.ids), self.ids == query_id, query >= 0
        ends = np.where(down[:, None], self.values[:, n - self.depths], self.values[:, self.depths - 1])
        most_unread = query @ ends
        worst = np.where(down, self.values[:, 0], self.values[:, -1]) * query
        sorted_worst = np.concatenate([worst[down], worst[~down]])[:, None]
        lower, read, i, barred = np.full(n, float(worst.sum())), 0, 0, bar > -np.inf
        # Read on until no vector that is in none of the lists so far can qualify.
        while i < len(self.depths) - 1 and most_unread[i] >= bar:
            if not barred:
                rows, values = self._read(query, read, self.depths[i])
                lower += np.bincount(rows.ravel(), (values - sorted_worst).ravel(), minlength=n)
                read = self.depths[i]
                if n - own.sum() >= k:
                    bar = max(bar, np.partition(np.where(own, -np.inf, lower), n - k)[n - k])
            i += 1
        rows, values = self._read(query, 0, self.depths[i])
        last = ends[:, i] * query
        above = (values - np.concatenate([last[down], last[~down]])[:, None]).ravel()
        upper = most_unread[i] + np.bincount(rows.ravel(), above, minlength=n)
        able = np.flatnonzero((upper >= bar) & ~own)
        return self.ids[able], self.vectors[able] @ query


def sorted_lists(ids: np.ndarray, vectors: np.ndarray) -> list[SortedLists]:
    """The lists of a block of vectors, in parts of bounded size."""
    cuts = [0, *range(FIRST_LISTS, len(ids), LISTS), len(ids)]
    return [SortedLists(ids[start:stop], vectors[start:stop]) for start, stop in zip(cuts, cuts[1:])]


def search_all(query_ids: np.ndarray, queries: np.ndarray, parts: list[SortedLists], k: int) -> list[tuple[int, int, int]]:
    """(query, id, score) of each query's k best, ties to the smaller id.

    The k-th best score found in earlier lists is the bar for the next ones.
    """
    found = []
    for query_id, query in zip(query_ids, queries, strict=True):
        held, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for lists in parts:
            more, new = lists.search(query_id, query, k, scores[-1] if len(scores) == k else -np.inf)
            held, scores = np.concatenate([held, more]), np.concatenate([scores, new])
            top = np.lexsort((held, -scores))[:k]
            held, scores = held[top], scores[top]
        found += [(query_id, i, s) for i, s in zip(held, scores, strict=True)]
    return found


def fixed_point(vector: Column, scale: int = 256) -> Column:
    """Components as whole numbers, floor(scale * x); null if the vector or a component is null or not finite."""
    ok = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(F.forall(vector, lambda x: F.coalesce(ok(x), F.lit(False))), whole)


def _matrix(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """Vectors as rows of a width: shorter ones end in zeros, and longer ones are cut."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v[:width]
    return out


def top_k(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query row with all other rows, exactly.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; rows with a null in
    either take no part, and shorter vectors count as padded with zeros. Of rows that repeat an id
    the one with the least vector counts. Ties go to the smaller id. Each task sorts a block of
    candidates into lists once and reads all queries past them, some at a time, from a table in
    the shared folder; only the k best of each query and block move on.
    """
    rows = vectors.filter("vec_id is not null and vector is not null").select("vec_id", "vector")
    path = fresh_work_path(vectors.sparkSession, "queries")
    rows.filter(queries).groupBy("vec_id").agg(F.min("vector").alias("vector")).write.parquet(path)
    blocks = max(1, -(-rows.count() // CANDIDATES))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, v in zip(batch["vec_id"], batch["vector"], strict=True):
                if i not in least or tuple(v) < tuple(least[i]):
                    least[i] = v
        width = max(map(len, least.values()))
        parts = sorted_lists(np.array(list(least), np.int64), _matrix(list(least.values()), width))
        least.clear()
        store, name = fs.FileSystem.from_uri(path)
        for asked in dataset.dataset(name, filesystem=store, format="parquet").to_batches(batch_size=QUERIES):
            ids, own = asked["vec_id"].to_numpy(), asked["vector"].to_numpy(zero_copy_only=False)
            yield pd.DataFrame(search_all(ids, _matrix(own, width), parts, k), columns=["query_id", "vec_id", "score"])

    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    best = rows.groupBy(block).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def embedding_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", fixed_point(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % QUERY_EVERY == 0)
