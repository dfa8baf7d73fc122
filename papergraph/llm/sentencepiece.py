"""SentencePiece encoding as a relational lattice: substrings joined to pieces, folded word by word."""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from papergraph.llm.expressions import let, read_table
from papergraph.runtime import fresh_work_path

MODEL = "piece_bpe_32k.model"
SPACE = "▁"

#: A word with the spaces before it, spaces at the end, or a line break: no piece crosses their borders.
UNIT = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

#: Cut positions of a word are the bits of one 64-bit number.
LATTICE_CHARS = 60

#: The bit beside the cuts that says that an edge came up too early.
EARLY = 1 << 62

#: Texts are handled in blocks of about this size, and within them so many rows at a time.
BLOCK_BYTES = 32 << 20
SLICE_ROWS = 500

#: The distinct words are dealt into so many shares at least, and four for each shuffle partition.
LEAST_SHARES = 256

#: A task has fewer blocks than this.
TASK_BLOCKS = 1 << 20

#: Stands between words while a batch of texts is split.
BORDER = "\x01"


@dataclass(frozen=True)
class Pieces:
    """The vocabulary of a model: ids and scores of its pieces, and the id of byte 0."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_0: int
    names: tuple[str, ...]

    @staticmethod
    def load(model: str) -> Pieces:
        """Reads a BPE model with byte fallback, which may lie in any folder that the caller can open."""
        sp = SentencePieceProcessor(model_file=model)
        names = tuple(sp.id_to_piece(i) for i in range(sp.vocab_size()))
        plain = [i for i in range(len(names)) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        ids = {names[i]: i for i in plain}
        if any(len(UNIT.findall(p)) != 1 for p in ids):
            raise ValueError("the model has pieces that cross the border of a word")
        if "<0x00>" not in names:
            raise ValueError("the model has no byte pieces for characters that it lacks")
        return Pieces(ids, {names[i]: sp.get_score(i) for i in plain}, names.index("<0x00>"), names)

    def of_char(self, char: str) -> list[int]:
        return [self.ids[char]] if char in self.ids else [self.byte_0 + b for b in char.encode()]


def units(text: str | None) -> list[str]:
    """The words of a text as the model sees them: a space in front, spaces as visible marks."""
    return UNIT.findall(SPACE + text.replace(" ", SPACE)) if text else []


def merge_long(unit: str, pieces: Pieces) -> list[int]:
    """Encodes a word too long for the lattice by the same merges, in n log n steps."""
    parts, after = list(unit), list(range(1, len(unit) + 1))
    before, heap = list(range(-1, len(unit) - 1)), []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < len(parts) and (score := pieces.scores.get(parts[i] + parts[after[i]])) is not None:
            heapq.heappush(heap, (-score, i, parts[i], parts[after[i]]))

    for i in range(len(parts)):
        offer(i)
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if parts[i] != left or j >= len(parts) or parts[j] != right:
            continue
        parts[i], parts[j], after[i] = left + right, "", after[j]
        if after[i] < len(parts):
            before[after[i]] = i
        offer(i)
        offer(before[i])
    return [x for p in parts if p for x in ([pieces.ids[p]] if p in pieces.ids else pieces.of_char(p))]


def lattice(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``share``, ``unit`` and ``edge`` for each piece of two or more characters that occurs in a word.

    ``words`` has one row per distinct ``unit`` of ``chars`` characters, with the share that it is in. Its substrings, no longer than the longest piece,
    are joined to the piece table, whose size the model bounds. An edge is one number: the piece's
    rank by score, then where it starts and ends.
    """
    order = {score: rank for rank, score in enumerate(sorted(set(pieces.scores.values()), reverse=True))}
    rows = [(p, order[score]) for p, score in pieces.scores.items() if len(p) > 1]
    table = words.sparkSession.createDataFrame(rows, "piece string, rank long")
    longest = max(map(len, pieces.ids))
    starts = words.select("share", "unit", F.explode(F.sequence(F.lit(0), F.col("chars") - 2)).alias("start"))
    ends = F.explode(F.sequence(F.col("start") + 2, F.least(F.length("unit"), F.col("start") + longest)))
    cut = starts.select("share", "unit", "start", ends.alias("end")).withColumn("piece", F.expr("substr(unit, start + 1, end - start)"))
    return cut.join(F.broadcast(table), "piece").selectExpr("share", "unit", f"rank * {1 << 12} + start * {1 << 6} + end as edge")


def _bit(at: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), at.cast("int"))


def _borders(edge: Column) -> tuple[Column, Column]:
    """The cuts at both ends of an edge, and those between them."""
    start, end = F.shiftright(edge, 6) % 64, edge % 64
    return _bit(start) + _bit(end), _bit(end) - _bit(start + 1)


def merge_in_turn(edges: Column, length: Column) -> Column:
    """``fold`` for any order of edges: looks for the best one that fits again after each merge."""

    def merge(joins: Column) -> Column:
        def step(state: Column, _: Column) -> Column:
            cuts = state["cuts"]
            fits = lambda e: (F.bit_count(cuts.bitwiseAND(e["inner"])) == 1) & (cuts.bitwiseAND(e["outer"]) == e["outer"])
            best = lambda: F.get(F.filter(joins, fits), F.lit(0))["inner"]
            removed = F.when(state["last"] != 0, F.coalesce(best(), F.lit(0).cast("long"))).otherwise(F.lit(0).cast("long"))
            return let(removed, lambda r: F.struct(cuts.bitwiseAND(F.bitwise_not(r)).alias("cuts"), r.alias("last")))

        start = F.struct((_bit(length + 1) - 1).alias("cuts"), F.lit(1).cast("long").alias("last"))
        return F.aggregate(F.sequence(F.lit(2), length), start, step)["cuts"]

    def ends(edge: Column) -> Column:
        outer, inner = _borders(edge)
        return F.struct(outer.alias("outer"), inner.alias("inner"))

    return let(F.transform(edges, ends), merge)


def fold(edges: Column, length: Column) -> Column:
    """Where a word is cut into pieces, as a bit for each position.

    Starts with a cut around every character. Takes the edges by score, leftmost first, and removes
    the cut within each that joins two neighbouring parts. This is the order in which a BPE model
    merges, which a path of highest total score does not reproduce. An edge whose end has no cut any
    more can never fit again, so one pass is enough, unless an edge comes up while it still holds
    more than two parts; such rare words are merged in turn.
    """

    def step(cuts: Column, edge: Column) -> Column:
        outer, inner = _borders(edge)
        joined = F.when(F.bit_count(cuts.bitwiseAND(inner)) <= 1, cuts.bitwiseAND(F.bitwise_not(inner))).otherwise(cuts.bitwiseOR(F.lit(EARLY)))
        return F.when(cuts.bitwiseAND(outer) == outer, joined).otherwise(cuts)

    def merge(ordered: Column) -> Column:
        once = F.aggregate(ordered, _bit(length + 1) - 1, step)
        return let(once, lambda cuts: F.when(cuts < EARLY, cuts).otherwise(merge_in_turn(ordered, length)))

    return let(F.sort_array(edges), merge)


def cut_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``share``, ``unit`` and ``cuts`` of the distinct words that hold a piece of several characters."""
    edges = lattice(words, pieces).groupBy("share", "unit").agg(F.collect_list("edge").alias("edges"))
    return edges.select("share", "unit", fold(F.col("edges"), F.length("unit")).alias("cuts"))


@lru_cache(maxsize=1 << 16)
def _parts(cuts: int) -> tuple[slice, ...]:
    at = [i for i in range(cuts.bit_length()) if cuts >> i & 1]
    return tuple(map(slice, at, at[1:]))


def word_ids(unit: str, cuts: int | None, pieces: Pieces) -> list[int]:
    """The ids of a word by its cuts; words without any are too long for the lattice or hold no longer piece."""
    if cuts is None:
        return merge_long(unit, pieces) if len(unit) > LATTICE_CHARS else [i for c in unit for i in pieces.of_char(c)]
    parts = [unit[p] for p in _parts(cuts)]
    return [i for p in parts for i in ((pieces.ids[p],) if p in pieces.ids else pieces.of_char(p))]


def split_words(texts: pa.Array) -> pa.ListArray:
    """``units`` of a whole batch of texts at once, with empty words in between."""
    if pc.any(pc.match_substring(texts, BORDER)).as_py():
        return pa.array(map(units, texts.to_pylist()), pa.list_(pa.large_string()))
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
    begun = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
    texts = pc.replace_substring(pc.if_else(pc.equal(texts, ""), texts, begun), " ", BORDER + SPACE)
    while pc.any(pc.match_substring(texts, SPACE + BORDER + SPACE)).as_py():
        texts = pc.replace_substring(texts, SPACE + BORDER + SPACE, SPACE + SPACE)
    return pc.split_pattern(pc.replace_substring(texts, "\n", f"{BORDER}\n{BORDER}"), BORDER)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, so few at a time that what is made of them takes little memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _block(part: int, shares: int, doc_ids: list[pa.Array], sizes: list[np.ndarray], words: list[pa.Array]) -> pa.RecordBatch:
    """One row for a block of texts: its distinct words, and the texts as numbers of these words.

    Words are dealt into shares by a hash and numbered share by share. A share is one string, with
    spaces between its words, as no word has one. Of the numbers, all lowest bytes come first, then
    the next ones, which compresses better.
    """
    coded = pa.chunked_array([pa.array([""], pa.large_string()).dictionary_encode(), *words]).unify_dictionaries()
    distinct = coded.chunk(0).dictionary.cast(pa.string())
    share = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False) % shares
    order = np.argsort(share, kind="stable")
    place = np.empty(len(order), "<u4")
    place[order] = np.arange(len(order))
    numbers = place[np.concatenate([c.indices.to_numpy() for c in coded.chunks[1:]])]
    counts = np.bincount(share.astype(np.int64), minlength=shares)
    lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), distinct.take(pa.array(order)))
    dealt = pc.if_else(pa.array(counts > 0), pc.binary_join(lists, " "), None)

    def whole(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    row = {
        "task": pa.array([TaskContext.get().partitionId()], pa.int64()),
        "part": pa.array([part], pa.int64()),
        "doc_ids": whole(pa.concat_arrays(doc_ids)),
        "ends": whole(pa.array(np.cumsum(np.concatenate(sizes)), pa.int64())),
        "numbers": pa.array([numbers.view(np.uint8).reshape(-1, 4).T.tobytes()], pa.binary()),
        "shares": whole(dealt),
    }
    return pa.RecordBatch.from_arrays(list(row.values()), list(row))


def _blocks(batches: Iterator[pa.RecordBatch], shares: int) -> Iterator[pa.RecordBatch]:
    part, size, rows = 0, 0, []
    for batch in _slices(batches):
        lists = split_words(batch["text"])
        rows.append((batch["doc_id"], np.diff(lists.offsets.to_numpy()), lists.flatten().dictionary_encode()))
        size += batch["text"].nbytes
        if size >= BLOCK_BYTES:
            yield _block(part, shares, *map(list, zip(*rows, strict=True)))
            part, size, rows = part + 1, 0, []
            pa.default_memory_pool().release_unused()
    if rows:
        yield _block(part, shares, *map(list, zip(*rows, strict=True)))
    # Workers live on between tasks, beside those of the next stage.
    rows = []
    pa.default_memory_pool().release_unused()


def encode(docs: DataFrame, model: str, with_text: bool = False) -> DataFrame:
    """``doc_id`` and ``tokens``, the ids that the model's own encoder gives, for every row of ``docs``.

    Texts are written once, in blocks, as numbers of the block's words. Each distinct word of the
    corpus is encoded once, and every block gets the ids of its own words, so that texts are never
    shuffled and a task holds one block. Words travel in shares, many to a row, with a task for each
    share. A null or empty text has no tokens. ``with_text`` adds the ``text`` that the tokens say,
    as :func:`decode` does, in the same task.
    """
    spark = docs.sparkSession
    pieces = Pieces.load(model)
    shared = spark.sparkContext.broadcast(pieces)
    id_type = dict(docs.dtypes)["doc_id"]
    id_size = np.min_scalar_type(len(pieces.names))
    shares = max(LEAST_SHARES, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    folder = fresh_work_path(spark, "texts_to_encode")
    row = f"task long, part long, doc_ids array<{id_type}>, ends array<long>, numbers binary, shares array<string>"
    blocks = docs.select("doc_id", "text").mapInArrow(lambda batches: _blocks(batches, shares), row)
    blocks.write.partitionBy("task", "part").option("compression", "zstd").parquet(folder)

    listed = spark.read.schema(row).parquet(folder)
    first = listed.select("_metadata.file_path").head()
    root = first["file_path"].partition("/task=")[0] if first else folder
    block = (F.col("task") * TASK_BLOCKS + F.col("part")).alias("block")
    dealt = listed.select(block, F.posexplode("shares").alias("share", "words")).filter("words is not null").repartition("share")
    found = dealt.select("block", "share", F.posexplode(F.split("words", " ")).alias("number", "unit"))
    # Both uses of the dealt words need all rows and columns, so that Spark can shuffle them once for
    # both: a filter on "chars" can't move below the shuffle, as it also needs "first".
    distinct = found.groupBy("share", "unit").agg(F.min(F.col("block") + F.col("number")).alias("first"))
    sized = distinct.select("share", "unit", F.when(F.col("first") >= 0, F.length("unit")).alias("chars"))
    cut = cut_words(sized.filter(F.col("chars").between(2, LATTICE_CHARS)), pieces)

    def pack(dealt: pa.Table, cut: pa.Table) -> pa.Table:
        """The ids of a share's words for each block, every distinct word encoded once."""
        cuts, known, sizes, ids = dict(zip(cut["unit"].to_pylist(), cut["cuts"].to_pylist(), strict=True)), {}, [], []
        for words in dealt["words"]:
            coded = []
            for unit in words.as_py().split(" "):
                if unit not in known:
                    known[unit] = array(id_size.char, word_ids(unit, cuts.get(unit), shared.value)).tobytes()
                coded.append(known[unit])
            sizes.append(np.fromiter(map(len, coded), "<u4", len(coded)).tobytes())
            ids.append(b"".join(coded))
        return pa.table([dealt["block"], dealt["share"], pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())], ["block", "share", "sizes", "ids"])

    def apply(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.Table.from_batches(found).sort_by("share")
        task, part = divmod(words["block"][0].as_py(), TASK_BLOCKS)
        store, path = fs.FileSystem.from_uri(f"{root}/task={task}/part={part}")
        texts = pq.read_table(path, filesystem=store, partitioning=None, columns=["doc_ids", "ends", "numbers"])
        numbers = np.frombuffer(texts["numbers"][0].as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
        doc_ids, ends = texts["doc_ids"][0].values, texts["ends"][0].values.to_numpy()
        sizes = np.frombuffer(b"".join(words["sizes"].to_pylist()), "<u4")
        starts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        by_number = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(starts), pa.py_buffer(b"".join(words["ids"].to_pylist()))])
        names = pa.array(_said(shared.value), pa.large_binary()) if with_text else None
        for start in range(0, len(ends), SLICE_ROWS):
            stops = np.concatenate([ends[start - 1 : start] if start else [0], ends[start : start + SLICE_ROWS]]).astype(np.int64)
            data, at = joined(by_number, numbers[stops[0] : stops[-1]])
            tokens = np.frombuffer(data, id_size).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(at[stops - stops[0]] // id_size.itemsize, pa.int32()), pa.array(tokens))
            columns = [doc_ids.slice(start, SLICE_ROWS), lists, *([_texts(lists, names)] if with_text else [])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "tokens", "text"][: len(columns)])
        pa.default_memory_pool().release_unused()

    packed = dealt.groupBy("share").cogroup(cut.withColumnRenamed("share", "of").groupBy("of")).applyInArrow(pack, "block long, share int, sizes binary, ids binary")
    return packed.groupBy("block").applyInArrow(apply, f"doc_id {id_type}, tokens array<int>" + (", text string" if with_text else ""))


def joined(values: pa.Array, chosen: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The chosen byte strings in a row, and where each of them starts; the last number is the end."""
    taken = values.take(pa.array(chosen))
    _, offsets, data = taken.buffers()
    at = np.frombuffer(offsets, np.int64, len(taken) + 1) if len(taken) else np.zeros(1, np.int64)
    return (data.slice(at[0], at[-1] - at[0]).to_pybytes() if data else b""), at - at[0]


def _said(pieces: Pieces) -> list[bytes]:
    """What each id stands for in a text."""
    special = {pieces.byte_0 + b: bytes([b]) for b in range(256)}
    return [special.get(i, p.replace(SPACE, " ").encode() if p in pieces.ids else b"") for i, p in enumerate(pieces.names)]


def _texts(tokens: pa.ListArray, names: pa.Array) -> pa.Array:
    ends = tokens.offsets.to_numpy()
    data, at = joined(names, tokens.values.to_numpy()[ends[0] : ends[-1]])
    cuts = at[ends - ends[0]].tolist()
    return pa.array([data[a:b].decode(errors="replace")[1:] for a, b in zip(cuts, cuts[1:])], pa.string())


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Adds ``text``, what the tokens say: pieces and bytes in a row, marks as spaces, the first space dropped."""
    shared = encoded.sparkSession.sparkContext.broadcast(_said(Pieces.load(model)))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(shared.value, pa.large_binary())
        for batch in _slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, _texts(batch["tokens"], names)], [*batch.schema.names, "text"])

    schema = ", ".join(f"`{c}` {t}" for c, t in encoded.dtypes)
    return encoded.mapInArrow(apply, f"{schema}, text string")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of every document, and the checksum of the text that they decode to."""
    decoded = encode(read_table(spark, tables_dir, "documents"), default_model(), with_text=True)
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens", F.crc32(F.col("text").cast("binary")).alias("decoded_crc32"))
