"""Abstract tokenisation and noun filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papergraph.functions.columns import abstract_words
from papergraph.runtime import bounded_broadcast

# The lexicon is a lookup table of words; it is broadcast only below this size.
LEXICON_BROADCAST_ROWS = 2_000_000


def abstract_tokens(cleaned: DataFrame) -> DataFrame:
    """``(paper_id, tokens)``: each cleaned abstract's ordered content words.

    Tokens are the maximal runs of two or more letters a-z of the lower-cased
    abstract, minus stop words, in order and with repeats. A null abstract gives
    an empty list. A pure projection: no shuffle, and the input's partitioning
    by paper id is kept.
    """
    return cleaned.select(
        F.col("id").alias("paper_id"), abstract_words(F.col("abstract")).alias("tokens")
    )


def non_noun_terms(lexicon: DataFrame) -> DataFrame:
    """Lexicon terms none of whose tags starts with ``NN``.

    Every other word counts as a noun, including words the lexicon lacks (the
    default tag is ``NN``). Terms are matched exactly, without trimming or
    case-folding.
    """
    return (
        lexicon.groupBy("term")
        .agg(F.max(F.col("tag").startswith("NN")).alias("_any_noun"))
        .where(~F.col("_any_noun"))
        .select("term")
    )


def noun_tokens(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(paper_id, nouns)``: the noun tokens of each paper, in order, with repeats.

    Tokens are exploded with their positions, matched to the broadcast set of
    non-noun lexicon terms, and regrouped by paper. Because the exploded rows
    keep the token table's partitioning by paper id, the regrouping needs no
    shuffle. Papers without nouns get an empty list.
    """
    rejected = bounded_broadcast(
        non_noun_terms(lexicon).withColumn("_not_noun", F.lit(True)),
        LEXICON_BROADCAST_ROWS,
    )
    exploded = tokens.select("paper_id", F.posexplode_outer("tokens").alias("pos", "term"))
    tagged = exploded.join(rejected, on="term", how="left")
    kept = F.when(
        F.col("term").isNotNull() & F.col("_not_noun").isNull(),
        F.struct(F.col("pos"), F.col("term")),
    )
    return tagged.groupBy("paper_id").agg(
        F.transform(F.array_sort(F.collect_list(kept)), lambda s: s.getField("term")).alias(
            "nouns"
        )
    )
