"""Rule-based quality filter: text statistics and thresholds in one Spark projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.llm.expressions import WHITE_SPACE, let, read_table, total, words

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Very common function words per language; running text is full of them, lists and tables are not.
STOP_WORDS = {
    "en": "the of and to in is that it for on with as was at by be this have from or are an not but which",
    "fr": "le la les de des du et en un une que qui dans pour par sur au aux avec ne pas est il elle ce",
    "de": "der die das den dem des und in zu von mit ist im für auf ein eine nicht sich als auch es an er",
    "es": "el la los las de del y en un una que por con para se no es su al lo como más o pero sus",
}


@dataclass(frozen=True)
class Rule:
    """Keeps texts whose ``ratio`` lies within the bounds; a null ratio passes."""

    ratio: str
    least: float = float("-inf")
    most: float = float("inf")


RULES = (
    Rule("word_length", least=2, most=20),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.02),
    Rule("repeated_line_share", most=0.5),
)


def _repeated_words(ws: Column) -> Column:
    """Words inside any window of eight words that occurs at least twice in the text."""
    hashes = F.when(
        F.size(ws) > WINDOW,
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(ws) - (WINDOW - 1), F.lit(1))),
            lambda i: F.xxhash64(F.slice(ws, i, WINDOW)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(at: Column) -> Column:
        step = F.transform(at, lambda p, k: F.least(F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return total(step)

    def repeats(pairs: Column) -> Column:
        twice = F.filter(
            pairs,
            lambda x, k: F.coalesce(F.get(pairs, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(pairs, k + 1)["h"] == x["h"], F.lit(False)),
        )
        return let(F.sort_array(F.transform(twice, lambda x: x["i"])), covered)

    def count(hs: Column) -> Column:
        pairs = F.sort_array(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0).cast("long")).otherwise(let(pairs, repeats))

    return let(hashes, count)


def quality(text: Column, lang: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """A struct of counts, ratios and verdicts for one text.

    A null text counts as empty. ``base_failed`` marks texts under 20 words and texts of which
    more than 30% of the words lie in repeated eight-word windows; such texts are never kept.
    The others are ``kept`` if every rule holds. Ratios of a text without words are null, as is
    the stop-word share of a language without a list, and a null ratio passes its rule.
    """
    text = F.coalesce(text, F.lit(""))

    def stop_words(ws: Column) -> Column:
        """Stop words of the text's own language; null for a language without a list."""
        count = F.lit(None).cast("int")
        for code, stops in STOP_WORDS.items():
            count = F.when(lang == code, F.size(F.filter(ws, lambda w: F.lower(w).isin(stops.split())))).otherwise(count)
        return count

    def counts(ws: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.regexp_replace(x, WHITE_SPACE, "")) > 0)
        return let(
            lines,
            lambda ls: F.struct(
                F.size(ws).cast("long").alias("n_words"),
                F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
                (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
                (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
                _repeated_words(ws).alias("n_repeat_words"),
                F.size(ls).alias("n_lines"),
                stop_words(ws).alias("n_stop_words"),
            ),
        )

    def verdict(c: Column) -> Column:
        n = F.when(c["n_words"] > 0, c["n_words"])
        ratios = {
            "word_length": c["word_chars"] / n,
            "symbols_per_word": c["n_symbols"] / n,
            "stop_word_share": c["n_stop_words"] / n,
            "repeated_line_share": c["n_dup_lines"] / F.when(c["n_lines"] > 0, c["n_lines"]),
        }
        failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEATED_PERCENT * c["n_words"])
        passes = F.lit(True)
        for rule in rules:
            passes = passes & F.coalesce(ratios[rule.ratio].between(rule.least, rule.most), F.lit(True))
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(
            *[c[x].alias(x) for x in names],
            failed.alias("base_failed"),
            (~failed & passes).alias("kept"),
            *[r.alias(x) for x, r in ratios.items()],
        )

    return let(let(words(text), counts), verdict)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, with their own columns unchanged."""
    return docs.filter(quality(docs["text"], docs["lang"], rules)["kept"])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, ratios and verdict for every document."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", quality(docs["text"], docs["lang"]).alias("q")).select("doc_id", "q.*")
