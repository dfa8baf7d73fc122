"""Near-duplicate abstracts by MinHash with banding (Broder, 1997; Indyk and Motwani, 1998).

Every abstract's distinct token set gets ``bands * rows`` min-hash values,
computed with code-generated hash expressions on the JVM. Two sets agree on
one min-hash with probability equal to their Jaccard similarity, so they share
at least one band of ``rows`` values with probability ``1 - (1 - J^rows)^bands``:
near 1 for near-duplicates and near 0 for unrelated abstracts. Candidate pairs
from shared bands are then checked exactly, so no pair below the threshold is
reported.

Of many abstracts in one language, some unrelated ones share a band by chance,
and their number grows with the square of the corpus. Each band key therefore
carries a bitmap of the paper's terms. It bounds the similarity of a pair from
above, so a pair that can't reach the threshold ends in the task that finds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BANDS = 10
ROWS = 5
MIN_JACCARD = 0.6
# Words of 64 bits in a bitmap of terms; abstracts have some hundred different terms.
BITMAP_WORDS = 8


def minhash_bands(sets: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``(paper_id, band, key, n_terms, bits)``: one hashed band key per paper and band.

    ``bits`` is a bitmap with the bit of each term's hash set, as :data:`BITMAP_WORDS` numbers.

    Terms are exploded and hashed with one seed per signature row in plain
    (code-generated) expressions, then reduced with a per-paper minimum; the
    exploded rows keep the token table's partitioning by paper, so the
    reduction needs no shuffle.
    """
    width = bands * rows
    terms = sets.select("paper_id", F.explode("terms").alias("term"))
    hashed = terms.select(
        "paper_id",
        F.pmod(F.xxhash64(F.lit(width), "term"), F.lit(64 * BITMAP_WORDS)).cast("int").alias("bit"),
        *[F.xxhash64(F.lit(seed), "term").alias(f"h{seed}") for seed in range(width)],
    )
    mask = F.expr("shiftleft(1L, bit % 64)")
    signature = hashed.groupBy("paper_id").agg(
        F.count(F.lit(1)).alias("n_terms"),
        *[F.bit_or(F.when(F.expr(f"bit div 64 = {w}"), mask).otherwise(F.lit(0))).alias(f"w{w}") for w in range(BITMAP_WORDS)],
        *[F.min(f"h{seed}").alias(f"h{seed}") for seed in range(width)],
    )
    band_keys = F.array(
        *[
            F.struct(
                F.lit(b).alias("band"),
                F.xxhash64(*[F.col(f"h{b * rows + r}") for r in range(rows)]).alias("key"),
            )
            for b in range(bands)
        ]
    )
    bits = F.struct(*[f"w{w}" for w in range(BITMAP_WORDS)]).alias("bits")
    return signature.select("paper_id", "n_terms", bits, F.explode(band_keys).alias("b")).select(
        "paper_id", "b.band", "b.key", "n_terms", "bits"
    )


def may_reach(min_jaccard: float) -> Column:
    """Whether the sets ``a`` and ``b`` of a candidate pair can be as similar as ``min_jaccard``.

    A bit that only one set has stands for at least one term that only this set has. What is left
    of either set bounds the number of shared terms. Never false for a pair that is similar enough.
    """

    def most_shared(one: str, other: str) -> Column:
        own = [F.bit_count(F.col(f"{one}_bits.w{w}").bitwiseAND(F.bitwise_not(F.col(f"{other}_bits.w{w}")))) for w in range(BITMAP_WORDS)]
        return F.col(f"{one}_n") - sum(own[1:], own[0])

    shared = F.least(most_shared("a", "b"), most_shared("b", "a"))
    # A margin for rounding keeps pairs that are exactly at the threshold.
    return shared * (1 + min_jaccard) >= (F.col("a_n") + F.col("b_n")) * min_jaccard - 1e-6


def near_duplicates(
    tokens: DataFrame,
    min_jaccard: float = MIN_JACCARD,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """``(paper_a, paper_b, jaccard)`` for abstracts whose token sets are nearly equal.

    Pairs at or above ``min_jaccard`` found through a shared band are returned
    with their exact Jaccard similarity; papers without tokens take no part.
    """
    sets = tokens.select("paper_id", F.array_distinct("tokens").alias("terms")).where(
        F.size("terms") > 0
    )
    keys = minhash_bands(sets, bands, rows)
    left, right = (
        keys.select(F.col("paper_id").alias(f"paper_{x}"), "band", "key", F.col("n_terms").alias(f"{x}_n"), F.col("bits").alias(f"{x}_bits"))
        for x in "ab"
    )
    candidates = (
        left.join(right, on=["band", "key"])
        .where((F.col("paper_a") < F.col("paper_b")) & may_reach(min_jaccard))
        .select("paper_a", "paper_b")
        .distinct()
    )
    a_sets = sets.select(F.col("paper_id").alias("paper_a"), F.col("terms").alias("a_terms"))
    b_sets = sets.select(F.col("paper_id").alias("paper_b"), F.col("terms").alias("b_terms"))
    scored = candidates.join(a_sets, on="paper_a").join(b_sets, on="paper_b").select(
        "paper_a",
        "paper_b",
        (
            F.size(F.array_intersect("a_terms", "b_terms"))
            / F.size(F.array_union("a_terms", "b_terms"))
        ).alias("jaccard"),
    )
    return scored.where(F.col("jaccard") >= min_jaccard)
