"""Personal data in texts: found by patterns, confirmed by checksums, weighed by context.

Patterns propose spans for each kind, from the left and without overlap within
the kind.  A validator then confirms or drops each: the Luhn sum of card
numbers, the remainder modulo 97 of account numbers (IBAN), the range of
address parts, the number of digits of phone numbers.  Words nearby that speak
of the kind raise a span's score; local phone numbers, which many other numbers
look like, need such a word.  All of it runs as DataFrame expressions.

Defined cases: a null text has no spans and stays null; spans of different
kinds may overlap and are masked as one; repeated rows are searched each; an
empty table gives an empty result.  Positions count characters (code points),
the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters before a span in which a context word counts.
CONTEXT_CHARS = 40
# Sizes of the parts in which long lists and long texts are worked on.
_BLOCK = 256
_PAGE_CHARS = 4096


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_address(value: Column) -> Column:
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _is_account(value: Column) -> Column:
    """Mod-97: the first four characters moved to the end, letters read as 10 to 35, remainder 1."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))
    numbers = F.transform(
        F.split(moved, ""),
        lambda c: F.when(c.rlike("[A-Z]"), F.ascii(c) - 55).when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(0),
    )
    rest = F.aggregate(numbers, F.lit(0), lambda r, n: (r * F.when(n > 9, 100).otherwise(10) + n) % 97)
    return F.length(plain).between(15, 34) & (rest == 1)


# Length of an account number (IBAN) by country.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _account_pattern() -> str:
    """Account numbers in groups of four, each as long as its country has them.

    A word or number that follows is thus never taken for a last group.  Other
    countries' numbers may have any length.
    """

    def rest(length: int) -> str:
        fours, left = divmod(length - 4, 4)
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{fours}}}" + (rf"\x20?[A-Z0-9]{{{left}}}" if left else "")

    known = [f"(?:{names.replace(' ', '|')})[0-9]{{2}}{rest(length)}" for length, names in ACCOUNT_LENGTHS.items()]
    listed = "|".join(ACCOUNT_LENGTHS.values()).replace(" ", "|")
    other = rf"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; a span counts if its score reaches the threshold."""

    name: str
    pattern: str
    context: str
    score: float = 1.0
    confirmed: Callable[[Column], Column] = lambda value: F.lit(True)


# Possessive quantifiers and look-behinds keep the patterns linear on very long runs.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "mail|contact|write",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "address|host|server|login", confirmed=_is_address),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "card|visa|master|credit|payment", confirmed=_is_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "phone|call|mobile|tel|fax", confirmed=_is_phone),
    Kind(
        "iban",
        _account_pattern(),
        "iban|account|bank",
        confirmed=_is_account,
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        "phone|call|mobile|tel|fax",
        score=0.4,
    ),
)
BASE_KINDS = 4
THRESHOLD = 0.5
CONTEXT_SCORE = 0.3


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """All values before each place combined, from 0, and then all values: one more than there are.

    A list grows by a copy for every entry, so it is built in blocks, and long
    lists take little more time for each value than short ones.
    """

    def grown(start: Column, part: Column) -> Column:
        return F.aggregate(part, F.array(start), lambda done, v: F.concat(done, F.array(combine(F.element_at(done, -1), v))))

    last = F.floor((F.greatest(F.size(values), F.lit(1)) - 1) / _BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK)))

    def joined(parts: Column) -> Column:
        whole = F.transform(parts, lambda part: F.aggregate(part, F.lit(0), combine))
        inside = _let(
            grown(F.lit(0), whole),
            lambda starts: F.transform(parts, lambda part, b: F.slice(grown(starts[b], part), F.lit(2), F.lit(_BLOCK))),
        )
        return F.concat(F.array(F.lit(0)), F.flatten(inside))

    return _let(blocks, joined)


def _pages(text: Column) -> Column:
    """The text in parts of equal length, so that a place in it is found without reading all before it."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}"), F.lit(0))


def _between(pages: Column, start: Column, end: Column) -> Column:
    """The text from one place to another."""
    first = F.floor(start / _PAGE_CHARS).cast("int")
    near = F.slice(pages, first + 1, F.floor(end / _PAGE_CHARS).cast("int") - first + 1)
    return F.array_join(near, "").substr((start % _PAGE_CHARS + 1).cast("int"), (end - start).cast("int"))


def _spans_of(text: Column, pages: Column, kind: Kind, rank: int) -> Column:
    """Confirmed spans of one kind: ``(start, rank, end, kind, score)``."""
    pattern = F.lit(kind.pattern)
    # Each match with the text between it and the one before; their lengths add up to its place.
    matches = _let(
        F.split(text, kind.pattern, -1),
        lambda gaps: F.transform(
            F.regexp_extract_all(text, pattern, F.lit(0)),
            lambda m, i: F.struct(m.alias("value"), (F.length(F.get(gaps, i)) + F.length(m)).alias("step")),
        ),
    )

    def placed(found: Column) -> Column:
        ends = _running(F.transform(found, lambda m: m["step"]), lambda a, b: a + b)
        return _let(
            ends,
            lambda at: F.transform(
                found,
                lambda m, i: F.struct(
                    m["value"].alias("value"),
                    (F.get(at, i + 1) - F.length(m["value"])).alias("start"),
                    F.get(at, i + 1).alias("end"),
                ),
            ),
        )

    def score(span: Column) -> Column:
        first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        near = F.lower(_between(pages, first, span["start"])).rlike(kind.context)
        return F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, F.lit(CONTEXT_SCORE)).otherwise(0.0))

    scored = F.transform(
        F.filter(_let(matches, placed), lambda s: kind.confirmed(s["value"])),
        lambda s: F.struct(
            s["start"].alias("start"),
            F.lit(rank).alias("rank"),
            s["end"].alias("end"),
            F.lit(kind.name).alias("kind"),
            score(s).alias("score"),
        ),
    )
    return F.filter(scored, lambda s: s["score"] >= THRESHOLD)


def find(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """``docs`` with the spans of personal data in each text, by start and then kind."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    spans = _let(
        _pages(text), lambda pages: F.concat(*[_spans_of(text, pages, kind, rank) for rank, kind in enumerate(KINDS)])
    )
    # Every pattern needs a digit or an at sign, which most texts lack.
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")
    return docs.withColumn(spans_col, F.when(text.rlike("[0-9@]"), F.array_sort(spans)).otherwise(none))


def mask(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets."""
    spans_col = "_aisle_spans"
    text = F.col(text_col)

    def masked(pages: Column, done: Column) -> Column:
        """The text before each span that starts behind all earlier ones, and its kind; then what is left."""
        parts = F.transform(
            F.col(spans_col),
            lambda s, i: F.when(
                s["start"] >= done[i],
                F.concat(_between(pages, done[i], s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]")),
            ).otherwise(""),
        )
        return F.concat(F.array_join(parts, ""), _between(pages, F.element_at(done, -1), F.length(text)))

    ends = _running(F.transform(F.col(spans_col), lambda s: s["end"]), lambda a, b: F.greatest(a, b))
    changed = _let(_pages(text), lambda pages: _let(ends, lambda done: masked(pages, done)))
    found = find(docs, text_col, spans_col)
    return found.withColumn(text_col, F.when(F.size(spans_col) > 0, changed).otherwise(text)).drop(spans_col)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark, base_dir: str) -> DataFrame:
    """Personal data found in every row of ``documents``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    found = find(docs).select("doc_id", "spans")
    names = F.transform("spans", lambda s: s["kind"])
    counts = [
        (F.size(names) - F.size(F.array_remove(names, k.name))).cast("long").alias(f"n_{k.name}")
        for k in KINDS[:BASE_KINDS]
    ]
    base = F.filter("spans", lambda s: s["rank"] < BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
