"""Helpers over ``VariantType`` values parsed from raw JSON text.

Raw captures are parsed once with ``try_parse_json`` and then read with
``try_variant_get``.  A variant keeps the difference between a missing key
(SQL NULL from ``try_variant_get``) and an explicit JSON ``null`` (a variant
null), and it keeps the JSON type of each value, which the extraction rules
need (a price must be a JSON number, not numeric text).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def get(v: Column, path: str, type_: str = "variant") -> Column:
    """``try_variant_get`` with a JSON path such as ``'$.price.regular'``."""
    return F.try_variant_get(v, path, type_)


def jtype(v: Column) -> Column:
    """The JSON type name of a variant value (``STRING``, ``BIGINT``, ``VOID``...)."""
    return F.schema_of_variant(v)


def present(v: Column) -> Column:
    """True when the value exists and is not JSON ``null``; never null.

    ``is_variant_null`` is false for SQL NULL (a missing key), so both are checked.
    """
    return F.coalesce(v.isNotNull() & ~F.is_variant_null(v), F.lit(False))


def is_number(v: Column) -> Column:
    """True when the value is a JSON number; never null."""
    return F.coalesce(F.schema_of_variant(v).rlike(_NUMBER_TYPES), F.lit(False))


def is_string(v: Column) -> Column:
    """True when the value is a JSON string; never null."""
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def number(v: Column) -> Column:
    """The value as a double when it is a JSON number, else null."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def text(v: Column) -> Column:
    """The value as a string when it is a JSON string, else null."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def array(v: Column, path: str = "$") -> Column:
    """The value at ``path`` as ``array<variant>``, or null when it is not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def is_object_text(text: Column, doc: Column) -> Column:
    """True when ``text`` parsed (``doc`` not null) and is a JSON object; never null.

    Parsed text is an object exactly when its first non-blank character is
    ``{``, so the test never walks a large document.
    """
    return F.coalesce(doc.isNotNull() & text.rlike(r"^\s*\{"), F.lit(False))


def is_array_text(text: Column, doc: Column) -> Column:
    """True when ``text`` parsed (``doc`` not null) and is a JSON array; never null."""
    return F.coalesce(doc.isNotNull() & text.rlike(r"^\s*\["), F.lit(False))
