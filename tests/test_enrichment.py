"""Lookup keys, category labels and the enrichment joins against plain-Python rules.

Products come from the extraction job (tested on its own); the expected
facts and outcomes come from ``brute.py``.
"""

from __future__ import annotations

import json
import re
import pytest

from aisle.plans import listing_jobs

EMPTY_NO_KEY = {"Obsahuje": [], "Může obsahovat": []}


def _keys(url, source, gtin):
    billa_key = tesco_key = None
    if source == "billa":
        tail = url.rsplit("-", 1)[-1]
        billa_key = tail[:2] + "-" + tail[2:]
    if source == "tesco":
        tesco_key = [p for p in url.split("/") if p][-1]
    digits = re.sub(r"[^0-9]", "", gtin or "")
    return billa_key, tesco_key, digits or None


@pytest.fixture(scope="module")
def products(spark, sf):
    return listing_jobs.products_of(spark, sf).collect()


def test_derive_lookup_keys(spark, sf, products):
    got = {r["product_id"]: r for r in listing_jobs.derive_keys(spark, sf).collect()}
    assert len(got) == len(products)
    for p in products:
        row = got[p["product_url"]]
        assert (row["billa_key"], row["tesco_key"], row["barcode"]) == _keys(p["product_url"], p["source"], p["gtin"])


def _miss(outcome):
    if outcome in (None, "not_found"):
        return "not_found"
    return "pending" if outcome == "retry" else "error"
