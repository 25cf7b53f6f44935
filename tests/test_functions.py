"""Column functions on literal values: prices, amounts, quantities, number formats, folding."""

from __future__ import annotations

import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aisle.functions.numbers import STYLES, extract_price, parse_price_text, parse_quantity
from aisle.functions.text import fold, fold_python


def _apply(spark, fn, values, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


PRICES = [
    ("12,90", 12.9),
    ("1 290,00 Kč", 1290.0),
    ("1 290,00 Kč", 1290.0),
    ("1.290,00", None),
    ("", None),
    ("N/A", None),
    ("nan", None),
    ("inf", None),
    ("1_0", None),
    ("5 €", 5.0),
]


def test_parse_prices(spark):
    assert _apply(spark, parse_price_text, [p for p, _ in PRICES]) == [v for _, v in PRICES]


AMOUNTS = [
    ("Cena: 12,90 Kč", 12.9),
    ("2 za 50Kč", 50.0),
    ("1 290,00 Kč", 290.0),
    ("5 €", None),
    ("19,90 Kč s Clubcard", 19.9),
    (None, None),
]


def test_extract_prices(spark):
    assert _apply(spark, extract_price, [a for a, _ in AMOUNTS]) == [v for _, v in AMOUNTS]


QUANTITIES = [
    ("1,5 g", 1.5),
    ("1 234 kJ", 1234.0),
    ("<0,5 g", 0.5),
    ("-3", 3.0),
    ("1.234,5", 1.234),
    ("stopy", None),
    (".", None),
    ("NaN", None),
    ("Infinity", None),
]


def test_parse_quantities(spark):
    assert _apply(spark, parse_quantity, [q for q, _ in QUANTITIES]) == [v for _, v in QUANTITIES]


FORMATS = [
    (1234.9, "energy", "1 234"),
    (0.25, "one_dp", "0,2"),
    (0.35, "one_dp", "0,3"),
    (7.0, "short", "7"),
    (7.25, "short", "7,2"),
    (1.005, "two_dp", "1,00"),
    (12.0, "two_dp", "12,00"),
]


@pytest.mark.parametrize("x,style,text", FORMATS)
def test_format_quantities(spark, x, style, text):
    assert _apply(spark, STYLES[style], [x], "double") == [text]


def _py_style(x: float, style: str) -> str:
    if style == "energy":
        return f"{int(x):,}".replace(",", " ")
    if style == "one_dp":
        return f"{x:.1f}".replace(".", ",")
    if style == "two_dp":
        return f"{x:.2f}".replace(".", ",")
    return (f"{x:.0f}" if x == int(x) else f"{x:.1f}").replace(".", ",")


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=0, max_value=1e6, allow_nan=False), min_size=1, max_size=20))
def test_formats_agree_with_python(spark, xs):
    for style, fn in STYLES.items():
        assert _apply(spark, fn, xs, "double") == [_py_style(x, style) for x in xs], style


def test_fold_example(spark):
    assert _apply(spark, fold, ["Žluťoučký KŮŇ", None, "a b"]) == ["zlutoucky kun", None, "a b"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(max_codepoint=0x2FF), max_size=12), min_size=1, max_size=20))
def test_fold_agrees_with_unicodedata(spark, texts):
    want = [
        "".join(c for c in unicodedata.normalize("NFD", t.lower()) if not 0x300 <= ord(c) <= 0x36F) for t in texts
    ]
    got = _apply(spark, fold, texts)
    assert got == want
    assert [fold_python(t) for t in texts] == want
    assert _apply(spark, fold, got) == got
