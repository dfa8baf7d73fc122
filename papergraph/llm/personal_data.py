"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.llm.expressions import let, read_table, total

SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"
CONTEXT_CHARS = 40
THRESHOLD = 0.6
CONTEXT_BONUS = 0.3


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _luhn(x: Column) -> Column:
    """Whether the digits pass the Luhn checksum: every second one from the right counts double."""
    doubled = F.array(*[F.lit(v) for v in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])

    def check(d: Column) -> Column:
        digit = lambda i: F.substr(d, i, F.lit(1)).cast("int")
        parts = F.transform(
            F.sequence(F.lit(1), F.length(d)),
            lambda i: F.when((F.length(d) - i) % 2 == 1, F.get(doubled, digit(i))).otherwise(digit(i)),
        )
        return total(parts) % 10 == 0

    return let(_digits(x), check)


def _card(x: Column) -> Column:
    return F.when(F.length(_digits(x)).between(16, 19), _luhn(x)).otherwise(False)


def _short_card(x: Column) -> Column:
    return F.when(F.length(_digits(x)).between(13, 15), _luhn(x)).otherwise(False)


def _ip(x: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return x.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _phone(x: Column) -> Column:
    return F.length(_digits(x)).between(8, 15)


def _mod97(x: Column) -> Column:
    """Whether an account number passes mod 97: first four characters last, letters as 10 to 35."""

    def check(s: Column) -> Column:
        moved = F.concat(F.substr(s, F.lit(5)), F.left(s, F.lit(4)))
        value = lambda c: F.when(F.ascii(c) >= 65, F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
        fold = F.aggregate(
            F.transform(F.sequence(F.lit(1), F.length(moved)), lambda i: value(F.substr(moved, i, F.lit(1)))),
            F.lit(0),
            lambda a, v: (F.when(v > 9, a * 100).otherwise(a * 10) + v) % 97,
        )
        return F.when(F.length(s).between(15, 34), fold == 1).otherwise(False)

    return let(F.regexp_replace(x, " ", ""), check)


#: Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers end where their country's do, whatever word follows; others take all that may belong to them."""
    known = [f"(?:{'|'.join(c.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}+" for n, c in IBAN_COUNTRIES.items()]
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, '[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+'])})\b"


def _card_pattern(prefixes: dict[str, int], *others: str) -> str:
    """Card numbers end where their issuer's do, whatever number follows."""
    known = [f"{prefix}(?:[ -]?[0-9]){{{more}}}+" for prefix, more in prefixes.items()]
    return rf"(?=[0-9])(?<![0-9.-])(?:{'|'.join([*known, *others])})(?![0-9])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    Patterns start only where a run of their first characters starts, and never give characters
    back, so that they take linear time on texts without spaces. ``always`` kinds are reported
    whatever their score; others need ``THRESHOLD``, which context words before the span can lift
    them over.
    """

    name: str
    pattern: str
    valid: object
    score: float
    context: str
    needs: str = ""
    always: bool = False


KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda x: F.lit(True), 0.7, "mail|contact|write", needs="@", always=True,
    ),
    Kind(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _ip, 0.6, "address|host|server|login", needs=".", always=True,
    ),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _card, 0.7, "card|visa|credit|debit", always=True),
    Kind(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]",
        _phone, 0.6, "phone|call|tel|mobile|fax", needs="+", always=True,
    ),
    Kind("iban", _iban_pattern(), _mod97, 0.7, "iban|account|bank"),
    # A number of 16 digits that a date or code follows, which the basic kind reads as one longer number.
    Kind(
        "long_card", _card_pattern({"4": 15, "(?:5[1-5]|2[2-7]|35|6[0-9])": 14}),
        _card, 0.7, "card|visa|credit|debit",
    ),
    Kind(
        "short_card",
        _card_pattern({"4": 12, "3(?:0[0-5]|[689][0-9])": 11, "3[47]": 13, "(?:2131|1800)": 11}, "[0-9](?:[ -]?[0-9]){12,14}+"),
        _short_card, 0.4, "card|visa|credit|debit|amex",
    ),
    Kind(
        "social_security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda x: ~x.rlike("^(?:000|666|9)|-00-|-0000$"), 0.4, "ssn|social security", needs="-",
    ),
)
BASE = tuple(k.name for k in KINDS if k.always)


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind: the matches, placed by the lengths of the text between them."""
    none = F.array().cast(SPAN)

    def place(matches: Column) -> Column:
        def walk(gaps: Column) -> Column:
            def step(acc: Column, i: Column) -> Column:
                match, gap = F.get(matches, i), F.get(gaps, i)
                start = acc["at"] + F.length(gap)
                near = F.right(gap, F.lit(CONTEXT_CHARS)).rlike(rf"(?i)\b(?:{kind.context})")
                score = F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
                span = F.struct(
                    F.lit(kind.name).alias("kind"), start.alias("start"),
                    (start + F.length(match)).alias("end"), score.alias("score"),
                )
                good = kind.valid(match) & (F.lit(kind.always) | (score >= THRESHOLD))
                found = F.when(good, F.concat(acc["found"], F.array(span).cast(SPAN))).otherwise(acc["found"])
                return F.struct((start + F.length(match)).alias("at"), found.alias("found"))

            start = F.struct(F.lit(0).alias("at"), none.alias("found"))
            return F.aggregate(F.sequence(F.lit(0), F.size(matches) - 1), start, step)["found"]

        return F.when(F.size(matches) == 0, none).otherwise(let(F.split(text, kind.pattern, -1), walk))

    found = let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), place)
    return F.when(F.contains(text, F.lit(kind.needs)), found).otherwise(none) if kind.needs else found


def personal_data(text: Column) -> Column:
    """All spans of a text, by kind in the order of ``KINDS``, then by start, in code points.

    A null or empty text has none. Spans of the four basic kinds may overlap each other; one of
    another kind that overlaps a basic span is left out.
    """
    text = F.coalesce(text, F.lit(""))
    base = F.concat(*[_spans(text, k) for k in KINDS if k.always])
    more = F.concat(*[_spans(text, k) for k in KINDS if not k.always])

    def add(found: Column) -> Column:
        apart = lambda a: ~F.exists(found, lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"]))
        return F.concat(found, F.filter(more, apart))

    return let(base, add)


def redact(text: Column) -> Column:
    """The text with each span of personal data replaced by its kind in brackets; null stays null.

    Of overlapping spans the first names the replacement, which covers them all.
    """

    def cut(spans: Column) -> Column:
        def step(acc: Column, s: Column) -> Column:
            new = s["start"] >= acc["at"]
            piece = F.concat(
                F.substr(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0))),
                F.lit("["), F.upper(s["kind"]), F.lit("]"),
            )
            return F.struct(
                F.greatest(acc["at"], s["end"]).alias("at"),
                F.when(new, F.concat(acc["parts"], F.array(piece))).otherwise(acc["parts"]).alias("parts"),
            )

        by_start = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
        done = F.aggregate(by_start, start, step, lambda a: F.concat(F.array_join(a["parts"], ""), F.substr(text, a["at"] + 1)))
        return F.when(F.size(spans) == 0, text).otherwise(done)

    return let(personal_data(text), cut)


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with redacted texts, and ``n_chars`` to match where there is such a column."""
    clean = docs.withColumn("text", redact(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a digest of the basic kinds."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE],
        F.sha2(_listed(F.filter("found", lambda s: s["kind"].isin(*BASE))), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
        F.transform("found", lambda s: s["score"]).alias("scores"),
    )
