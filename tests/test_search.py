"""Catalog conforming and the search operators against plain-Python rules.

The conformed maps are checked against the stored JSON records.  The search
operators are checked against Python versions applied to the conformed rows,
so each operator is tested apart from conforming.
"""

from __future__ import annotations

import json
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pytest

from aisle.operators import search
from aisle.plans import catalog_jobs, search_jobs

KINDS = {"contains": "Obsahuje", "may_contain": "Může obsahovat", "free_from": "Neobsahuje"}
NUTRIENTS = {
    "energy_kj": "Energetická hodnota kJ",
    "energy_kcal": "Energetická hodnota kcal",
    "fat": "Tuky",
    "saturates": "z toho nasycené mastné kyseliny",
    "carbohydrates": "Sacharidy",
    "sugars": "z toho cukry",
    "protein": "Bílkoviny",
    "salt": "Sůl",
    "fiber": "Vláknina",
    "per_serving": "Výživové údaje na",
}
BASIS = "Výživové údaje na"
PROTEIN_ALIASES = ("Bílkoviny", "Bílkoviny (g)", "Protein")


def _js_number(x) -> str:
    x = float(x)
    return str(int(x)) if x == int(x) else repr(x)


def _nutrient_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return json.dumps(v)
    if isinstance(v, (int, float)):
        return _js_number(v)
    if isinstance(v, dict) and v.get("value") is not None:
        inner = v["value"] if isinstance(v["value"], str) else _js_number(v["value"])
        return f"{inner} {v.get('unit') or ''}"
    return None


def conform_maps(record: dict) -> tuple:
    """Nutrition and allergies of one stored record, as the catalog schema holds them."""
    nut = record.get("nutrition")
    nutrition = None
    if isinstance(nut, dict):
        nutrition = {}
        for k, v in nut.items():
            text = _nutrient_text(v)
            if text is not None:
                nutrition[NUTRIENTS.get(k, k)] = text
    raw = record.get("allergies")
    if raw is None:
        raw = record.get("allergens")
    allergies = None
    if isinstance(raw, list):
        allergies = {"Obsahuje": raw}
    elif isinstance(raw, dict):
        allergies = {}
        for k, v in raw.items():
            if isinstance(v, list):
                allergies[KINDS.get(k, k)] = v
    return nutrition, allergies


def fold(text):
    if text is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not 0x300 <= ord(c) <= 0x36F)


def parse_quantity(text):
    if text is None:
        return None
    compact = re.sub(r"[\s﻿]", "", text)
    compact = compact.replace(",", ".", 1)
    run = re.search(r"[0-9.]+", compact)
    if not run:
        return None
    prefix = re.match(r"[0-9]+\.?[0-9]*|\.[0-9]+", run.group(0))
    return float(prefix.group(0)) if prefix else None


def present_allergens(allergies):
    out = []
    for kind, items in (allergies or {}).items():
        if kind != "Neobsahuje" and items is not None:
            out.extend(items)
    return out


def fixed2(x) -> str:
    return str(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) + " Kč"


@pytest.fixture(scope="module", params=["sf", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    """Conformed rows in input order."""
    catalog = catalog_jobs.conform_catalog(spark, folder).collect()
    return sorted(catalog, key=lambda r: (r["source_rank"], r["file_name"], r["pos"], r["record_id"]))


def _ids(df) -> set:
    return {r["record_id"] for r in df.collect()}


def test_conformed_maps_follow_the_stored_records(spark, folder, rows):
    import pyarrow.parquet as pq

    stored = {r["record_id"]: r["record"] for r in pq.read_table(f"{folder}/catalog_records.parquet").to_pylist()}
    for row in rows:
        nutrition, allergies = conform_maps(json.loads(stored[row["record_id"]]))
        got_n = None if row["nutrition"] is None else dict(row["nutrition"])
        got_a = None if row["allergies"] is None else {k: list(v) for k, v in row["allergies"].items()}
        assert got_n == nutrition, row["record_id"]
        assert got_a == allergies, row["record_id"]


def test_fold_text(spark, folder, rows):
    got = {r["record_id"]: r["folded_name"] for r in search_jobs.fold_text(spark, folder).collect()}
    for row in rows:
        assert got[row["record_id"]] == fold(row["item_name"])
        assert fold(got[row["record_id"]]) == got[row["record_id"]]


def test_flatten_and_exclude_allergens(spark, folder, rows):
    got = {r["record_id"]: list(r["allergens"]) for r in search_jobs.flatten_allergens(spark, folder).collect()}
    for row in rows:
        assert got[row["record_id"]] == present_allergens(row["allergies"])
    kept = {
        r["record_id"]
        for r in rows
        if not any(a is not None and "mlé" in a.lower() for a in present_allergens(r["allergies"]))
    }
    assert _ids(search_jobs.exclude_allergens(spark, folder)) == kept


def test_filter_nutrients(spark, folder, rows):
    def ok(row):
        if row["nutrition"] is None:
            return True
        v = parse_quantity(row["nutrition"].get("Bílkoviny"))
        return v is not None and v >= 5.0

    assert _ids(search_jobs.filter_nutrients(spark, folder)) == {r["record_id"] for r in rows if ok(r)}


@pytest.mark.parametrize("descending", [False, True])
def test_sort_by_nutrient(spark, folder, rows, descending):
    def value(row):
        for alias in PROTEIN_ALIASES:
            text = (row["nutrition"] or {}).get(alias)
            if text is not None:
                return parse_quantity(text)
        return None

    keyed = [(value(r), i, r["record_id"]) for i, r in enumerate(rows)]
    present = sorted((k for k in keyed if k[0] is not None), key=lambda k: ((-k[0] if descending else k[0]), k[1]))
    expected = [k[2] for k in present] + [k[2] for k in keyed if k[0] is None]
    got = search_jobs.sort_by_nutrient(spark, folder, "protein", descending).orderBy("rank").collect()
    assert [r["record_id"] for r in got] == expected
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))


def test_facets(spark, folder, rows):
    allergens = {a for r in rows for a in present_allergens(r["allergies"]) if a is not None}
    assert {r["allergen"] for r in search_jobs.allergen_facet(spark, folder).collect()} == allergens
    keys = {k for r in rows for k in (r["nutrition"] or {}) if k != BASIS}
    assert {r["nutrient"] for r in search_jobs.nutrient_facet(spark, folder).collect()} == keys


def test_nutrition_and_allergen_tables(spark, folder, rows):
    labels = {**{k: v for k, v in NUTRIENTS.items() if k != "per_serving"}, "sodium": "Sodík"}
    expected = set()
    for r in rows:
        n = r["nutrition"]
        if n is None:
            continue
        basis = n.get(BASIS, n.get("per_serving"))
        for k, v in n.items():
            if k not in (BASIS, "per_serving"):
                expected.add((r["record_id"], k, labels.get(k, k), v, basis))
    got = {tuple(x) for x in search_jobs.nutrition_table(spark, folder).collect()}
    assert got == expected

    classes = {"Obsahuje": "contains", "Může obsahovat": "trace", "Neobsahuje": "safe"}
    expected = set()
    for r in rows:
        for kind, items in (r["allergies"] or {}).items():
            for i, a in enumerate(items or []):
                expected.add((r["record_id"], kind, i, a, classes.get(kind, "contains")))
    got = {tuple(x) for x in search_jobs.allergen_table(spark, folder).collect()}
    assert got == expected


def test_offer_summary(spark, folder, rows):
    got = {r["record_id"]: r for r in search_jobs.offer_summary(spark, folder).collect()}
    for r in rows:
        g = got[r["record_id"]]
        effective = r["sale_price"] if r["sale_price"] is not None else r["price"]
        former = r["original_price"] if r["original_price"] is not None and r["original_price"] != effective else None
        assert g["name"] == (r["item_name"] or "Unnamed")
        assert g["effective"] == effective and g["former"] == former
        assert g["effective_label"] == ("—" if effective is None else fixed2(effective))
        assert g["former_label"] == ("—" if former is None else fixed2(former))
        assert g["badge"] == r["sale_requirement"]


def test_parse_quantities(spark, folder, rows):
    expected = {
        (r["record_id"], k, v, parse_quantity(v)) for r in rows for k, v in (r["nutrition"] or {}).items()
    }
    assert {tuple(x) for x in search_jobs.parse_quantities(spark, folder).collect()} == expected


def test_pages_tile_the_price_order(spark, folder):
    whole = [r["record_id"] for r in search_jobs.sort_by_price(spark, folder).orderBy("rank").collect()]
    pages, page = [], 1
    while True:
        rows = search_jobs.paginate(spark, folder, page).orderBy("rank").collect()
        if not rows:
            break
        assert [r["rank"] for r in rows] == list(range((page - 1) * 48 + 1, (page - 1) * 48 + 1 + len(rows)))
        pages.extend(r["record_id"] for r in rows)
        page += 1
    assert pages == whole


def test_undeclared_allergens(spark, sf):
    rows = catalog_jobs.stored_catalog(spark, sf).collect()

    def declared(row):
        kinds = (row["allergies"] or {}).items()
        return [a for kind, entries in kinds if kind != "Neobsahuje" for a in entries or []]

    terms = {fold(a).strip() for row in rows for a in declared(row) if a} - {""}
    want = []
    for row in rows:
        own = [fold(a) for a in declared(row) if a]
        text = fold(row["ingredients"] or "")
        for term in terms:
            if term in text and not any(term in a for a in own):
                want.append((row["record_id"], term, row["item_name"], not declared(row)))
    found = [tuple(r) for r in search_jobs.undeclared_allergens(spark, sf).collect()]
    assert len(found) > 0
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_undeclared_allergens_of_odd_entries(spark):
    # Made-up products: a short allergen, null and blank entries, a repeated record.
    schema = "record_id long, item_name string, ingredients string, allergies map<string,array<string>>"
    rows = [
        (1, "Chléb", "Pšenice, SÓJA, só", {"Obsahuje": ["pšenice", None, "  "]}),
        (2, "Tofu", "sója", {"Obsahuje": [" Só ", "sója"]}),
        (3, "Sójový nápoj", "voda, sója", {"Neobsahuje": ["sója"]}),
        (3, "Sójový nápoj", "voda, sója", {"Neobsahuje": ["sója"]}),
        (4, None, None, None),
    ]
    found = search.undeclared_allergens(spark.createDataFrame(rows, schema)).collect()
    assert sorted(found) == sorted(search.undeclared_allergens(spark.createDataFrame(rows, schema), few=0).collect())
    assert sorted((r["record_id"], r["allergen"], r["no_allergen_data"]) for r in found) == [
        (1, "so", False), (1, "soja", False), (3, "so", True), (3, "so", True), (3, "soja", True), (3, "soja", True)
    ]
