"""Text column expressions: search folding, Python-style stripping, capitalising.

Everything here returns a ``Column`` built from Spark's native string functions,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.strip() and str.split() understand it: Unicode
# White_Space plus the four ASCII information separators U+001C..U+001F.
WS_CLASS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{WS_CLASS}+|{WS_CLASS}+$"

# Combining diacritical marks removed by search folding.
MARKS_FIRST, MARKS_LAST = 0x0300, 0x036F

HANGUL_FIRST, HANGUL_LAST = 0xAC00, 0xD7A3


@functools.lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Translate table for NFD + mark removal, derived from ``unicodedata``.

    A character maps to the single character left after decomposing it and
    dropping U+0300..U+036F; marks themselves map to nothing.  Characters that
    leave several are for :func:`_spelled_out`.
    """
    src, dst, drop = [], [], []
    for cp in range(0x80, 0x30000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = "".join(
            c for c in unicodedata.normalize("NFD", ch) if not MARKS_FIRST <= ord(c) <= MARKS_LAST
        )
        if folded == ch:
            continue
        if folded == "":
            drop.append(ch)
        elif len(folded) == 1:
            src.append(ch)
            dst.append(folded)
    # translate() deletes matching characters that have no replacement,
    # so the dropped marks go last.
    return "".join(src) + "".join(drop), "".join(dst)


@functools.lru_cache(maxsize=1)
def _long_decompositions() -> dict[str, str]:
    """Characters other than Hangul syllables that decompose into several, without the marks."""
    found = {}
    for cp in (*range(0x80, HANGUL_FIRST), *range(HANGUL_LAST + 1, 0x30000)):
        if not 0xD800 <= cp <= 0xDFFF:
            folded = fold_python(chr(cp)) if chr(cp).lower() == chr(cp) else ""
            if len(folded) > 1:
                found[chr(cp)] = folded
    return found


def _character(code: Column) -> Column:
    """The character of a code point below U+10000."""
    return F.decode(F.unhex(F.lpad(F.hex(code), 4, "0")), "UTF-16BE")


def _spelled_out(col: Column) -> Column:
    """Characters whose decomposition has several characters replaced by it.

    They are voiced kana, Hangul syllables, which are counted from three lists
    of letters, and some letters of Indic and other scripts.
    """
    table = _long_decompositions()
    known = F.create_map(*[F.lit(x) for pair in table.items() for x in pair])

    def letters(c: Column) -> Column:
        place = F.ascii(c) - HANGUL_FIRST
        last = place % 28
        return F.concat(
            _character(0x1100 + F.floor(place / 588)),
            _character(0x1161 + F.floor(place % 588 / 28)),
            F.when(last > 0, _character(0x11A7 + last)).otherwise(""),
        )

    hangul = f"[{chr(HANGUL_FIRST)}-{chr(HANGUL_LAST)}]"
    spelled = F.transform(
        F.split(col, ""), lambda c: F.when(c.rlike(hangul), letters(c)).otherwise(F.coalesce(F.try_element_at(known, c), c))
    )
    return F.when(col.rlike(f"{hangul}|[{''.join(table)}]"), F.array_join(spelled, "")).otherwise(col)


def fold(col: Column) -> Column:
    """Accent- and case-insensitive search key: lower case, NFD, marks removed."""
    src, dst = _fold_table()
    return _spelled_out(F.translate(F.lower(col), src, dst))


def fold_python(text: str | None) -> str | None:
    """The same folding in plain Python, for building literals on the driver."""
    if text is None:
        return None
    return "".join(
        c for c in unicodedata.normalize("NFD", text.lower())
        if not MARKS_FIRST <= ord(c) <= MARKS_LAST
    )


def strip(col: Column) -> Column:
    """Remove leading and trailing whitespace, as Python's ``str.strip()``."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def capitalise(col: Column) -> Column:
    """First character upper case and all the rest lower case."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))


def nonempty(col: Column) -> Column:
    """True when a string is non-null and not empty; never null."""
    return F.coalesce(F.length(col) > 0, F.lit(False))


def first_nonempty(*cols: Column) -> Column:
    """The first argument that is a non-empty string (Python's ``a or b``)."""
    return F.coalesce(*[F.when(F.length(c) > 0, c) for c in cols])


def sanitise_key(col: Column) -> Column:
    """Keep only Unicode letters, digits, ``-`` and ``_`` (category keys)."""
    return F.regexp_replace(col, r"[^\p{L}\p{Nd}\-_]", "")


def is_http_url(col: Column) -> Column:
    """True for an http(s) URL with a host once spaces are escaped; never null."""
    escaped = F.regexp_replace(col, " ", "%20")
    return F.coalesce(escaped.rlike(r"^(?i)https?://[^/?#\s@]+"), F.lit(False))


def file_stem(file_name: Column) -> Column:
    """File name without a trailing ``.json``."""
    return F.regexp_replace(file_name, r"\.json$", "")


def category_of_stem(stem: Column) -> Column:
    """The part of a file stem before its last ``_page_``, or the whole stem."""
    return F.when(
        stem.contains("_page_"),
        F.regexp_extract(stem, r"^(.*)_page_", 1),
    ).otherwise(stem)
