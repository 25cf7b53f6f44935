"""Price and nutrient number parsing and formatting, as native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number written the way Python's float() reads it, without nan, inf or "_".
NUMERIC_TEXT = r"(?U)^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# A price once spaces and currency are gone: digits with at most one dot.
PRICE_TEXT = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"
# A plain decimal with a dot, as detail nutrient values must be written.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# An amount in promotion text: digits, an optional comma or dot with one or two
# decimals, then optional whitespace and the currency.
AMOUNT_BEFORE_CURRENCY = r"(?U)(\d+(?:[.,]\d{1,2})?)\s*"


def numeric_text_to_double(col: Column) -> Column:
    """Cast text to double only when it is a plain number; otherwise null."""
    return F.when(col.rlike(NUMERIC_TEXT), F.trim(col).try_cast("double"))


def parse_price_text(col: Column) -> Column:
    """Read a price text: drop spaces, no-break spaces, ``Kč`` and ``€``, comma to dot.

    ``'12,90'`` is 12.9 and ``'1 290,00 Kč'`` is 1290; ``'1.290,00'``, ``''``,
    ``'N/A'``, ``'nan'`` and ``'1_0'`` are null.
    """
    cleaned = F.regexp_replace(col, r"[ \x{a0}]|Kč|€", "")
    cleaned = F.translate(cleaned, ",", ".")
    return F.when(cleaned.rlike(PRICE_TEXT), cleaned.try_cast("double"))


def extract_price(col: Column, currency: str = "Kč") -> Column:
    """The first amount followed by optional whitespace and ``currency``.

    ``'1 290,00 Kč'`` gives 290, because the match starts after the space.
    """
    pattern = AMOUNT_BEFORE_CURRENCY + _quote(currency)
    found = F.regexp_extract(col, pattern, 1)
    return F.when(F.length(found) > 0, parse_price_text(found))


def _quote(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in text)


def parse_quantity(col: Column) -> Column:
    """Read a nutrient display text as a number, ignoring units and signs.

    All whitespace goes, the first comma becomes a dot, and the longest number
    at the start of the first run of digits and dots is read: ``'1,5 g'`` is
    1.5, ``'1 234 kJ'`` 1234, ``'<0,5 g'`` 0.5, ``'-3'`` 3, ``'1.234,5'`` 1.234
    and ``'stopy'`` or ``'.'`` null.
    """
    compact = F.regexp_replace(col, r"(?U)[\s\x{feff}]", "")
    compact = F.regexp_replace(compact, r"^([^,]*),", "$1.")
    run = F.regexp_extract(compact, r"[0-9.]+", 0)
    prefix = F.regexp_extract(run, r"^([0-9]+\.?[0-9]*|\.[0-9]+)", 1)
    return F.when(F.length(prefix) > 0, prefix.try_cast("double"))


def _pattern(x: Column, pattern: str) -> Column:
    """``format_number`` with a decimal pattern (SQL form; no grouping)."""
    return F.call_function("format_number", x, F.lit(pattern))


def _comma(col: Column) -> Column:
    return F.translate(col, ".", ",")


def format_energy(x: Column) -> Column:
    """Integer part, thousands grouped by a space: 1234.9 gives ``'1 234'``."""
    return F.translate(F.format_number(x.try_cast("bigint"), 0), ",", " ")


def format_one_dp(x: Column) -> Column:
    """One decimal with a decimal comma, rounded as Python prints the double."""
    return _comma(_pattern(x, "0.0"))


def format_two_dp(x: Column) -> Column:
    """Two decimals with a decimal comma."""
    return _comma(_pattern(x, "0.00"))


def format_short(x: Column) -> Column:
    """No decimals for whole numbers, otherwise one decimal, with a comma."""
    return F.when(x == F.floor(x), _pattern(x, "0")).otherwise(format_one_dp(x))


STYLES = {
    "energy": format_energy,
    "one_dp": format_one_dp,
    "two_dp": format_two_dp,
    "short": format_short,
}
