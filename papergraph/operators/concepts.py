"""TF-IDF concept mining, expressed relationally.

Instead of fitting vectorizer models on the driver, term frequencies are a long
table ``(paper_id, term, tf)``. The vocabulary is a top-k over per-term totals
(partially aggregated before the shuffle, so common words never pile up in one
task). One of up to ``BROADCAST_TERMS`` terms is broadcast back onto the term
table; a larger one is ranked and joined in parts. Per-paper ranking is a window partitioned
by paper id. Papers are dealt by id into parts of bounded size before their terms are listed, so
ranking adds no shuffle and a task's memory doesn't grow with the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from papergraph.runtime import cut_lineage

VOCAB_SIZE = 10_000
TOP_N = 10
# Scores are compared after rounding, so last-bit differences never reorder ties.
SCORE_DIGITS = 9
# Vocabularies of up to so many terms are ranked in one task and broadcast: a few megabytes.
BROADCAST_TERMS = 100_000
# Papers whose terms one task ranks: some hundred megabytes.
PART_PAPERS = 20_000


def dealt_papers(tokens: DataFrame, paper_rows: int = 1) -> DataFrame:
    """A table with up to ``paper_rows`` rows per paper, divided into parts of about :data:`PART_PAPERS` papers.

    Counts the table first, so one that costs much to compute should be stored.
    """
    parts = max(int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(tokens.count() / (paper_rows * PART_PAPERS)))
    return tokens.repartition(parts, "paper_id")


def term_counts(tokens: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """``(paper_id, term, tf)``: occurrences of each term in each paper.

    ``tokens`` has one row per paper. Its list is sorted and the length of each run of equal terms
    taken, so a task holds one paper at a time and nothing is shuffled.
    """
    # The lists of one element bind the sorted terms, and where runs start, to a name.
    runs = F.expr(f"""
        transform(array(array_sort({tokens_col})), s -> transform(
            array(filter(sequence(0, size(s)), i -> i = size(s) OR i = 0 OR get(s, i) <> get(s, i - 1))), starts -> transform(
                slice(starts, 1, size(starts) - 1), (start, run) ->
                    struct(get(s, start) AS term, CAST(get(starts, run + 1) - start AS BIGINT) AS tf))))[0][0]""")
    return tokens.select("paper_id", F.explode(runs).alias("run")).select("paper_id", "run.term", "run.tf")


def paper_count(papers: DataFrame) -> Column:
    """Number of papers as a lazily evaluated scalar, for the IDF formula."""
    return papers.select(F.count(F.lit(1))).scalar()


def term_totals(counts: DataFrame) -> DataFrame:
    """``(term, corpus_count, doc_freq)``: occurrences of each term, and papers that have it."""
    return counts.groupBy("term").agg(F.sum("tf").alias("corpus_count"), F.count(F.lit(1)).alias("doc_freq"))


def token_totals(tokens: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """The :func:`term_totals` of a token table with one row per paper, without counting terms in each paper."""
    terms = tokens.select(F.explode(tokens_col).alias("term"), F.lit(1).alias("times"), F.lit(0).alias("papers"))
    papers = tokens.select(F.explode(F.array_distinct(tokens_col)).alias("term"), F.lit(0).alias("times"), F.lit(1).alias("papers"))
    return terms.union(papers).groupBy("term").agg(F.sum("times").alias("corpus_count"), F.sum("papers").alias("doc_freq"))


def ranked_terms(totals: DataFrame, vocab_size: int) -> DataFrame:
    """Adds ``term_idx``, the zero-based rank, to the ``vocab_size`` most frequent terms.

    A large vocabulary is sorted into ranges, each ranked by a task of its own and moved on by the
    number of terms in the ranges before it.
    """
    order = [F.col("corpus_count").desc(), F.col("term").asc()]
    if vocab_size <= BROADCAST_TERMS:
        top = totals.orderBy(*order).limit(vocab_size)
        ranked = top.withColumn("term_idx", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
        return F.broadcast(ranked)
    ranges = cut_lineage(totals.orderBy(*order).withColumn("range", F.spark_partition_id()))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("terms"))
    starts = sizes.select("range", F.coalesce(F.sum("terms").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    ranked = ranges.join(F.broadcast(starts), on="range").withColumn("term_idx", (F.col("start") + within - 1).cast("int"))
    return ranked.where(F.col("term_idx") < vocab_size).drop("range", "start")


def weighted_terms(totals: DataFrame, n_papers: Column, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """The vocabulary of term totals; see :func:`vocabulary`."""
    if vocab_size < 1:
        raise ValueError("vocab_size must be at least 1")
    idf = F.ln((n_papers + F.lit(1)) / (F.col("doc_freq") + F.lit(1)))
    return ranked_terms(totals, vocab_size).select("term", "term_idx", "corpus_count", "doc_freq", idf.alias("idf"))


def vocabulary(counts: DataFrame, n_papers: Column, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """``(term, term_idx, corpus_count, doc_freq, idf)`` for the ``vocab_size`` most frequent terms.

    Terms rank by total occurrences, ties by term ascending; ``term_idx`` is the
    zero-based rank. ``idf = ln((N + 1) / (doc_freq + 1))`` with N all papers,
    including those without tokens.
    """
    return weighted_terms(term_totals(counts), n_papers, vocab_size)


def term_scores(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """``(paper_id, term, term_idx, tf, tfidf_score)`` for every vocabulary term of every paper."""
    return counts.join(vocab.select("term", "term_idx", "idf"), on="term").select(
        "paper_id",
        "term",
        "term_idx",
        "tf",
        (F.col("tf") * F.col("idf")).alias("tfidf_score"),
    )


def _ranked(scores: DataFrame, top_n: int) -> DataFrame:
    window = Window.partitionBy("paper_id").orderBy(
        F.round("tfidf_score", SCORE_DIGITS).desc(), F.col("term_idx").asc()
    )
    return scores.withColumn("_rank", F.row_number().over(window)).where(
        F.col("_rank") <= top_n
    )


def top_concepts(scores: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """``(paper_id, concept, tfidf_score)``: each paper's ``top_n`` highest-scoring terms.

    Ordered by score rounded to nine places, descending, then by vocabulary
    position, so equal scores favour the more frequent term.
    """
    return _ranked(scores, top_n).select(
        "paper_id", F.col("term").alias("concept"), "tfidf_score"
    )


def above_mean_concepts(scores: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Top concepts among only the terms scoring above their paper's mean.

    Both sides are rounded to nine places and compared strictly, so a paper
    whose scores are all equal keeps nothing.
    """
    mean = F.avg("tfidf_score").over(Window.partitionBy("paper_id"))
    above = (
        scores.withColumn("_mean", mean)
        .where(F.round("tfidf_score", SCORE_DIGITS) > F.round("_mean", SCORE_DIGITS))
        .drop("_mean")
    )
    return top_concepts(above, top_n)


@dataclass(frozen=True)
class ConceptMining:
    """All intermediate tables of one concept-mining run."""

    counts: DataFrame
    vocabulary: DataFrame
    scores: DataFrame
    concepts: DataFrame


def mine_concepts(
    tokens: DataFrame,
    papers: DataFrame,
    vocab_size: int = VOCAB_SIZE,
    top_n: int = TOP_N,
    tokens_col: str = "tokens",
) -> ConceptMining:
    """Runs vocabulary, TF-IDF and top-N selection over a token table.

    ``papers`` is the table whose row count is N (every cleaned paper). Both tables are read
    several times, so they should be stored.
    """
    counts = term_counts(dealt_papers(tokens), tokens_col)
    vocab = weighted_terms(token_totals(tokens, tokens_col), paper_count(papers), vocab_size)
    scores = term_scores(counts, vocab)
    return ConceptMining(counts, vocab, scores, top_concepts(scores, top_n))


def _sql_list(words: list[str]) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


def _reference_ctes(nouns_only: bool = False) -> str:
    from papergraph.functions.columns import STOP_WORDS
    from papergraph.operators.cleaning import CLEANED_PAPERS_CTE

    source = "nouns" if nouns_only else "tokens"
    return f"""{CLEANED_PAPERS_CTE},
tokens AS (
    SELECT id AS paper_id,
           coalesce(list_filter(regexp_extract_all(lower(abstract), '[a-z]{{2,}}'),
                                lambda w: NOT list_contains({_sql_list(STOP_WORDS)}, w)),
                    []::VARCHAR[]) AS tokens
    FROM cleaned
),
non_nouns AS (
    SELECT term FROM tag_lexicon GROUP BY term HAVING NOT bool_or(starts_with(tag, 'NN'))
),
token_positions AS (
    SELECT paper_id, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS pos FROM tokens
),
nouns AS (
    SELECT t.paper_id,
           coalesce(list(k.term ORDER BY k.pos) FILTER (WHERE k.term IS NOT NULL),
                    []::VARCHAR[]) AS tokens
    FROM tokens t
    LEFT JOIN (SELECT * FROM token_positions
               WHERE term NOT IN (SELECT term FROM non_nouns)) k USING (paper_id)
    GROUP BY t.paper_id
),
counts AS (
    SELECT paper_id, term, count(*) AS tf
    FROM (SELECT paper_id, unnest(tokens) AS term FROM {source})
    GROUP BY paper_id, term
),
n_papers AS (SELECT count(*) AS n FROM cleaned),
vocab AS (
    SELECT term,
           CAST(row_number() OVER (ORDER BY corpus_count DESC, term ASC) - 1 AS INTEGER)
               AS term_idx,
           corpus_count, doc_freq,
           ln(((SELECT n FROM n_papers) + 1.0) / (doc_freq + 1.0)) AS idf
    FROM (SELECT term, sum(tf)::BIGINT AS corpus_count, count(*) AS doc_freq
          FROM counts GROUP BY term)
    ORDER BY corpus_count DESC, term ASC
    LIMIT {VOCAB_SIZE}
),
scores AS (
    SELECT c.paper_id, c.term, v.term_idx, c.tf, c.tf * v.idf AS tfidf_score
    FROM counts c JOIN vocab v USING (term)
),
ranked_scores AS (
    SELECT *, row_number() OVER (PARTITION BY paper_id
                                 ORDER BY round(tfidf_score, {SCORE_DIGITS}) DESC, term_idx)
                  AS concept_rank
    FROM scores
),
paper_concepts AS (
    SELECT paper_id, term AS concept, tfidf_score FROM ranked_scores
    WHERE concept_rank <= {TOP_N}
)"""


# Reference SQL (DuckDB dialect) stating what each concept-mining step returns.
CONCEPT_MINING_CTE = _reference_ctes()

ABSTRACT_TOKENS_SQL = f"WITH {CONCEPT_MINING_CTE} SELECT paper_id, tokens FROM tokens"
CORPUS_VOCABULARY_SQL = f"WITH {CONCEPT_MINING_CTE} SELECT * FROM vocab"
PAPER_TERM_SCORES_SQL = f"WITH {CONCEPT_MINING_CTE} SELECT * FROM scores"
MINE_PAPER_CONCEPTS_SQL = f"WITH {CONCEPT_MINING_CTE} SELECT * FROM paper_concepts"
NOUN_TOKENS_SQL = f"WITH {CONCEPT_MINING_CTE} SELECT paper_id, tokens AS nouns FROM nouns"
NOUN_CONCEPTS_SQL = f"WITH {_reference_ctes(nouns_only=True)} SELECT * FROM paper_concepts"
ABOVE_MEAN_CONCEPTS_SQL = f"""
WITH {CONCEPT_MINING_CTE},
above AS (
    SELECT * FROM scores s
    WHERE round(tfidf_score, {SCORE_DIGITS}) > round(
        (SELECT avg(tfidf_score) FROM scores m WHERE m.paper_id = s.paper_id), {SCORE_DIGITS})
)
SELECT paper_id, term AS concept, tfidf_score
FROM (SELECT *, row_number() OVER (PARTITION BY paper_id
                                   ORDER BY round(tfidf_score, {SCORE_DIGITS}) DESC, term_idx)
                    AS r
      FROM above)
WHERE r <= {TOP_N}
"""
