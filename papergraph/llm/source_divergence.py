"""How far the sources of a language differ in their words, summed over a frequent-pattern tree of terms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.llm.expressions import read_table
from papergraph.runtime import fresh_work_path

LEAST_DOCS, TOP_TERMS = 30, 50

#: What all shares of a group add up to, and what is added to every count.
WHOLE, SMOOTH = 1_000_000_000, 5

#: Texts are split into terms so many bytes at a time; one tree holds about so many terms.
SLICE_BYTES, TREE_TERMS = 8 << 20, 1 << 13

#: Bytes that belong to terms (ASCII letters and those of other characters), and what each becomes.
IN_TERM = np.array([chr(b).isalpha() or b > 127 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _bounds(texts: pa.StringArray) -> np.ndarray:
    """Where each text starts in the data of the array; the last number is the end."""
    return np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]


def terms(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of some texts in order, and the number of each one's text."""
    bounds = _bounds(texts)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = IN_TERM[raw]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = bounds[bounds < len(raw)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    data = LOWER[raw[inside]]
    cuts = np.append(np.cumsum(inside, dtype=np.int32)[starts] - 1, len(data)).astype(np.int32)
    found = pa.StringArray.from_buffers(len(starts), pa.py_buffer(cuts), pa.py_buffer(data))
    return found.dictionary_encode(), np.searchsorted(bounds, starts, side="right") - 1


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The same rows with about ``SLICE_BYTES`` of text at a time."""
    bounds = _bounds(batch["text"])
    cuts = np.unique(np.searchsorted(bounds[:-1], np.arange(bounds[0], bounds[-1], SLICE_BYTES)))
    for start, stop in zip(cuts, [*cuts[1:], len(batch)]):
        yield batch.slice(start, stop - start)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source, slice by slice."""
    for batch in (s for b in batches if len(b) for s in _slices(b)):
        found, owner = terms(batch["text"])
        langs, sources = batch["lang"].dictionary_encode(), batch["source"].dictionary_encode()
        width, height = max(len(found.dictionary), 1), len(sources.dictionary)
        group = langs.indices.to_numpy().astype(np.int64) * height + sources.indices.to_numpy()
        in_doc, n = np.unique(owner * width + found.indices.to_numpy(), return_counts=True)
        keys, at = np.unique(group[in_doc // width] * width + in_doc % width, return_inverse=True)
        columns = [
            langs.dictionary.take(pa.array(keys // width // height)), sources.dictionary.take(pa.array(keys // width % height)),
            found.dictionary.take(pa.array(keys % width)),
            pa.array(np.bincount(at, n, len(keys)).astype(np.int64)), pa.array(np.bincount(at, minlength=len(keys))),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def share(n: Column | str, total: str, kept: str) -> Column:
    """The smoothed share of a term with ``n`` of all ``total`` occurrences of ``kept`` terms, in parts of ``WHOLE``."""
    return F.expr(f"1 + ({WHOLE} * cast({n} + {SMOOTH} as decimal(20))) div nullif({total} + {SMOOTH} * {kept}, 0)")


def tree_sums(paths: list[list[tuple[int, int]]], weights: np.ndarray, absent: np.ndarray) -> np.ndarray:
    """For each two sources, the differences of their shares summed over some terms.

    A term is a path of its sources, in ascending order, with its share in each; ``absent`` has the
    share of a term that a source lacks. Sorted paths form a tree, in which terms with the same
    first sources and shares are below the same nodes. Every pair of sources starts with the
    difference that it would have if both lacked all terms. Each node then corrects it for its
    source against all others, and for its source against that of each node above it, once for all
    terms below.
    """
    sources = len(absent)
    depth = max(map(len, paths), default=0)
    place, value = np.full((len(paths), depth), -1), np.zeros((len(paths), depth), np.int64)
    for i, path in enumerate(paths):
        place[i, : len(path)], value[i, : len(path)] = zip(*path)
    order = np.lexsort(np.stack([place, value], axis=2).reshape(len(paths), -1).T[::-1]) if depth else np.arange(len(paths))
    place, value, weights = place[order], value[order], weights[order]
    apart = np.abs(absent[:, None] - absent)
    sums, node = apart * weights.sum(), np.zeros(len(paths), np.int64)
    for d in range(depth):
        new = np.ones(len(paths), bool)
        new[1:] = (node[1:] != node[:-1]) | (place[1:, d] != place[:-1, d]) | (value[1:, d] != value[:-1, d])
        at = np.flatnonzero(new)
        node = np.cumsum(new) - 1
        below = np.add.reduceat(weights, at)
        at, below = at[place[at, d] >= 0], below[place[at, d] >= 0]
        own, mine = place[at, d], value[at, d]
        alone = np.zeros_like(sums)
        np.add.at(alone, own, (np.abs(mine[:, None] - absent) - apart[own]) * below[:, None])
        for above in range(d):
            other, theirs = place[at, above], value[at, above]
            both = np.abs(mine - theirs) - np.abs(mine - absent[other]) - np.abs(theirs - absent[own]) + apart[own, other]
            np.add.at(alone, (own, other), both * below)
        sums += alone + alone.T
    return sums


def _pair_sums(paths: DataFrame, groups: DataFrame, trees: int) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``, the summed differences, from one tree at a time."""

    def walk(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("source")
        names, absent = right["source"].combine_chunks(), right["absent"].to_numpy()
        number = {s: i for i, s in enumerate(names.to_pylist())}
        terms = [sorted((number[s["source"]], s["share"]) for s in path) for path in left["path"].to_pylist()]
        sums = tree_sums(terms, left["n"].to_numpy(), absent) if terms else np.zeros((len(number), len(number)), np.int64)
        a, b = np.nonzero(~np.eye(len(number), dtype=bool))
        lang = pa.array(right["lang"].to_pylist()[:1] * len(a), pa.string())
        return pa.table([lang, names.take(pa.array(a)), names.take(pa.array(b)), pa.array(sums[a, b])], ["lang", "source", "item", "value"])

    dealt = paths.withColumn("tree", F.pmod(F.xxhash64("path"), F.lit(trees)))
    every = groups.withColumn("tree", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(trees - 1).cast("long"))))
    walked = dealt.groupBy("lang", "tree").cogroup(every.groupBy("lang", "tree")).applyInArrow(walk, "lang string, source string, item string, value long")
    return walked.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """What sets each source apart from the others and from all texts of its language.

    ``docs`` has ``text``, ``lang`` and ``source``; a null counts as empty. Terms are runs of letters,
    lower-cased in ASCII, that at least ``least_docs`` documents of the language hold. Returns
    ``lang, source, part, item, value, rank``: part ``pair`` has every other source of the language
    with the summed difference of all terms' shares, part ``term`` the ``top_terms`` terms that the
    source uses more than the language does. Ties are ranked by item. A source without terms still
    has its pairs; a language without kept terms has differences of 0.

    Counts of terms are merged before they move. Terms used alike are one path with a multiplicity.
    Trees hold parts of the paths, as their sums can be added, so a task grows with the number of
    sources only, like the result.
    """
    spark = docs.sparkSession
    folder = fresh_work_path(spark, "source_divergence")
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    found = texts.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    used = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = used.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("in_lang"), F.collect_list(F.struct("source", "n")).alias("uses"))
    by_term.filter(F.col("docs") >= least_docs).write.parquet(f"{folder}/terms")
    kept = spark.read.parquet(f"{folder}/terms")
    uses = kept.select("lang", "term", "in_lang", F.explode("uses").alias("use")).select("lang", "term", "in_lang", "use.*")

    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("in_lang").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sized = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sized = sized.na.fill(0, ["total", "kept", "lang_total"])
    sized.withColumn("absent", share("0", "total", "kept")).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    uses.join(groups, ["lang", "source"]).select(
        "lang", "term", "source", share("n", "total", "kept").alias("share"), share("in_lang", "lang_total", "kept").alias("in_lang")
    ).write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")
    paths = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "share"))).alias("path")).groupBy("lang", "path").agg(F.count("*").alias("n"))
    sums = _pair_sums(paths, groups.select("lang", "source", "absent"), max(1, -(-kept.count() // TREE_TERMS)))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source != item")
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").na.fill(0, ["value"])
    rank = F.expr("row_number() over (partition by lang, source order by value desc, item)").alias("rank")
    over = shares.filter("share > in_lang").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("in_lang")).alias("value"))
    top = over.select("*", rank).filter(F.col("rank") <= top_terms)
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return pairs.select("*", rank).select(*columns("pair")).union(top.select(*columns("term")))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of all documents differ in their words."""
    return divergence(read_table(spark, tables_dir, "documents"))


# What document_source_divergence returns, in DuckDB's dialect over a view named documents.
DOCUMENT_SOURCE_DIVERGENCE_SQL = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(text, '') AS text, coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents
),
words AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= {LEAST_DOCS}),
langs AS (SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY lang),
used AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM docs),
totals AS (SELECT lang, source, coalesce(sum(n), 0) AS total FROM sources LEFT JOIN used USING (lang, source) GROUP BY ALL),
shares AS (
    SELECT t.lang, t.source, k.term, coalesce(u.n, 0) AS n,
           1 + ({WHOLE}::HUGEINT * (coalesce(u.n, 0) + {SMOOTH})) // (t.total + {SMOOTH} * l.v) AS p,
           1 + ({WHOLE}::HUGEINT * (k.n + {SMOOTH})) // (l.total + {SMOOTH} * l.v) AS q
    FROM totals t JOIN kept k USING (lang) JOIN langs l USING (lang) LEFT JOIN used u ON u.lang = t.lang AND u.source = t.source AND u.term = k.term
),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0)::BIGINT AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= {TOP_TERMS}
"""
