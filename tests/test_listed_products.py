"""Unit prices, label searches, comparisons, padded barcodes, capture runs and the Czech order."""

from __future__ import annotations

import json
from decimal import Decimal

from aisle.functions.text import fold_python
from aisle.operators import details, enrich, search
from aisle.operators.search import SearchRequest
from aisle.plans import catalog_jobs, listing_jobs, search_jobs


def _label(value, unit):
    if not value:
        return ""
    return f"{Decimal(repr(value)).normalize():f} Kč / {unit or ''}"


def test_unit_prices(spark, sf):
    products = {p["product_url"]: p for p in listing_jobs.products_of(spark, sf).collect()}
    rows = search_jobs.unit_price_offers(spark, sf).collect()
    assert len(rows) == len(products)
    for row in rows:
        p = products[row["product_url"]]
        unit = p["original_ppu"] if p["sale_ppu"] is None else p["sale_ppu"]
        former = p["original_ppu"] if p["original_ppu"] and p["sale_ppu"] != p["original_ppu"] else None
        assert (row["unit_price"], row["former_unit_price"]) == (unit, former)
        assert (row["unit_label"], row["former_unit_label"]) == (_label(unit, p["unit_code"]), _label(former, p["unit_code"]))


def test_search_by_label(spark, sf):
    labelled = listing_jobs.label_categories(spark, sf).collect()
    label = max((r["category_label"] for r in labelled), key=[r["category_label"] for r in labelled].count)
    want = {r["product_url"] for r in labelled if r["category_label"] == label}
    found = search_jobs.search_by_category_label(spark, sf, label, None).orderBy("rank").collect()
    assert {r["product_url"] for r in found} == want
    assert [r["rank"] for r in found] == list(range(1, len(want) + 1))
    assert [r["sale_price"] for r in found] == sorted(r["sale_price"] for r in found)
    named = search_jobs.search_by_category_label(spark, sf, label, "mleko").collect()
    assert {r["product_url"] for r in named} == {r["product_url"] for r in found if "mleko" in fold_python(r["item_name"])}


def test_padded_barcodes_find_other_forms(spark):
    # Made-up products and look-ups.
    products = spark.createDataFrame(
        [("a", "tesco", "0123"), ("b", "tesco", "123"), ("c", "tesco", "9"), ("d", "tesco", None)],
        "product_url string, source string, gtin string",
    )
    body = json.dumps({"status": 1, "product": {"ingredients_text": "x"}})
    log = [(1, "off", "00123", 0, 200, None, body), (2, "off", "123", 0, 200, None, body)]
    schema = "response_id long, provider string, lookup_key string, attempt int, status int, error string, body string"
    responses = spark.createDataFrame(log, schema)
    found = enrich.enrich_by_padded_barcode(
        enrich.derive_lookup_keys(products), responses, details.resolve_attempts(responses)
    )
    got = {r["product_url"]: (r["matched_key"], r["match"], r["enrich_status"]) for r in found.collect()}
    assert got == {
        "a": ("00123", "padded", "ok"),
        "b": ("123", "exact", "ok"),
        "c": (None, "none", "not_found"),
        "d": (None, "no_key", "no_key"),
    }


def _valid_json(body):
    try:
        json.loads(body)
    except (TypeError, ValueError):
        return False
    return True


def test_czech_order(spark):
    words = ["", "1", "cibule", "čaj", "dort", "hrach", "chléb", "chleba", "jablko", "řepa", "sůl", "šunka", "zelí", "žito"]
    rows = [(i, w or None, 0, "a", len(words) - i) for i, w in enumerate(words)]
    table = spark.createDataFrame(rows, "record_id long, item_name string, source_rank int, file_name string, pos int")
    ranked = search.ranked(table, SearchRequest(sort="name", collation="cs")).orderBy("rank").collect()
    assert [r["item_name"] or "" for r in ranked] == words


def test_retailers_are_compared_by_name(spark, sf):
    offers = {"billa": {}, "tesco": {}}
    for p in listing_jobs.products_of(spark, sf).collect():
        key = " ".join(sorted(set(fold_python(p["item_name"]).split())))
        offer = (p["sale_price"], p["product_url"])
        if key:
            offers[p["source"]][key] = min(offer, offers[p["source"]].get(key, offer))
    got = {r["name_key"]: r for r in search_jobs.compare_retailer_prices(spark, sf).collect()}
    assert set(got) == offers["billa"].keys() & offers["tesco"].keys() and got
    for key, row in got.items():
        billa, tesco = offers["billa"][key], offers["tesco"][key]
        assert (row["billa_price"], row["billa_url"], row["tesco_price"], row["tesco_url"]) == (*billa, *tesco)
        assert row["cheaper"] == ("same" if billa[0] == tesco[0] else "billa" if billa[0] < tesco[0] else "tesco")
        assert row["saving"] == abs(billa[0] - tesco[0])


def test_baskets_are_priced_at_both_retailers(spark, sf):
    items = ["mléko", "CHLEB", "mléko", "nothing like this"]
    catalog = catalog_jobs.stored_catalog(spark, sf).collect()
    got = search_jobs.compare_basket(spark, sf, tuple(items)).collect()
    assert {(r["source"], r["item"]) for r in got} == {(s, i) for s in ("tesco", "billa") for i in items}
    for row in got:
        matches = [
            (r["price"], r["file_name"], r["pos"], r["record_id"])
            for r in catalog
            if r["source"] == row["source"] and r["price"] is not None and fold_python(row["item"]) in fold_python(r["item_name"] or "")
        ]
        best = min(matches) if matches else (None,) * 4
        assert (row["price"], row["record_id"]) == (best[0], best[3])
        own = [r for r in got if r["source"] == row["source"]]
        assert abs(row["basket_total"] - sum(r["price"] or 0 for r in own)) < 1e-9
        assert row["missing"] == sum(r["price"] is None for r in own)


def _results(row):
    """The number of results that a page lists and the total it states, each None where missing."""
    try:
        doc = json.loads(row["body"])
        if row["source"] == "billa":
            found, total = doc.get("results"), doc.get("total")
        else:
            category = doc[0]["data"]["category"]
            found, total = category.get("results"), (category.get("pageInformation") or {}).get("totalCount")
    except (ValueError, KeyError, IndexError, TypeError, AttributeError):
        return None, None
    number = isinstance(total, int | float) and not isinstance(total, bool)
    return (len(found) if isinstance(found, list) else None), (total if number else None)
