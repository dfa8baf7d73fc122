"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never crosses into Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark ML's default English stop-word list (StopWordsRemover, "english"), in
# Spark's own order. Tokens are matched against it after lower-casing.
STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves "
    "he him his himself she her hers herself it its itself they them their "
    "theirs themselves what which who whom this that these those am is are was "
    "were be been being have has had having do does did doing a an the and but "
    "if or because as until while of at by for with about against between into "
    "through during before after above below to from up down in out on off over "
    "under again further then once here there when where why how all any both "
    "each few more most other some such no nor not only own same so than too "
    "very s t can will just don should now i'll you'll he'll she'll we'll "
    "they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're "
    "they're i've we've you've they've isn't aren't wasn't weren't haven't "
    "hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't mustn't "
    "can't couldn't cannot could here's how's let's ought that's there's what's "
    "when's where's who's why's would"
).split()

# A word of an abstract: a maximal run of two or more ASCII letters after
# lower-casing. Everything else (digits, hyphens, apostrophes, accented and
# non-Latin letters, line breaks) separates words.
WORD_PATTERN = "[a-z]{2,}"

# The first run of four digits in a version's creation date is its year.
YEAR_PATTERN = "[0-9]{4}"

# Canonical author names drop everything before the first ASCII capital, as
# long as no line terminator comes first (Java's "." stops at these).
NAME_PREFIX_PATTERN = "^[^A-Z\\n\\r\\x{85}\\x{2028}\\x{2029}]*(?=[A-Z])"

# Dates in version lists look like "Mon, 2 Apr 2007 19:18:42 GMT". Spark parses
# no day names, so the leading "Mon, " is matched by a pattern and removed.
CREATED_DAY_PREFIX = "^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), "
CREATED_FORMAT = "d MMM yyyy HH:mm:ss z"


def pub_year(versions: Column) -> Column:
    """Year of the first listed version (by position); null when absent."""
    year = F.regexp_extract(F.get(versions, 0).getField("created"), YEAR_PATTERN, 0)
    return F.when(year != "", year.cast("int"))


def split_codes(categories: Column) -> Column:
    """Category codes split at every single space; empty and repeated codes stay."""
    return F.split(categories, " ")


def first_two_parts(authors_parsed: Column) -> Column:
    """Each author entry cut to its first two parts, (family, given)."""
    return F.transform(authors_parsed, lambda entry: F.slice(entry, 1, 2))


def _has_letter(part: Column) -> Column:
    return part.rlike("[a-zA-Z]")


def author_rejection(entry: Column) -> Column:
    """Why an author entry is not a valid (family, given) pair, or null if it is."""
    family = F.get(entry, 0)
    given = F.get(entry, 1)
    return (
        F.when(F.coalesce(F.size(entry), F.lit(0)) < 2, F.lit("short"))
        .when(family.isNull() | given.isNull(), F.lit("null_part"))
        .when((family == "") | (given == ""), F.lit("empty_part"))
        .when(~_has_letter(family) | ~_has_letter(given), F.lit("no_letter"))
    )


def canonical_author_name(family: Column, given: Column) -> Column:
    """``given family``, without the part before the first capital, trimmed, lower-cased."""
    joined = F.concat(given, F.lit(" "), family)
    return F.lower(F.trim(F.regexp_replace(joined, NAME_PREFIX_PATTERN, "")))


def scrub_newlines(text: Column) -> Column:
    """Each run of CR/LF becomes one space, for line-oriented CSV consumers."""
    return F.regexp_replace(text, "[\\r\\n]+", " ")


def abstract_words(abstract: Column) -> Column:
    """Ordered words of an abstract, stop words removed; empty for a null abstract."""
    words = F.regexp_extract_all(F.lower(abstract), F.lit(WORD_PATTERN), 0)
    content = F.filter(words, lambda w: ~w.isin(STOP_WORDS))
    return F.coalesce(content, F.array().cast("array<string>"))


def parse_created(created: Column) -> Column:
    """Instant of a version date in GMT, or null when it does not parse or names another zone."""
    dated = F.when(created.rlike(CREATED_DAY_PREFIX) & created.endswith(" GMT"), created)
    return F.try_to_timestamp(
        F.regexp_replace(dated, CREATED_DAY_PREFIX, ""), F.lit(CREATED_FORMAT)
    )


def md5_id(text: Column) -> Column:
    """Surrogate key of a node: lower-case hex MD5 of its text."""
    return F.md5(text)
