"""Captured bodies and the attempt log are read once, whatever many columns come from them."""

from __future__ import annotations

import json
import re

from aisle.operators import details, listings

RESPONSES = "response_id long, provider string, lookup_key string, attempt int, status int, error string, body string"


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _pages(spark, items: list):
    """One made-up Billa listing file and one made-up Tesco file with the same items."""
    tesco = [{"data": {"category": {"results": [{"node": i} if isinstance(i, dict) else i for i in items]}}}]
    rows = [("billa", json.dumps({"results": items})), ("tesco", json.dumps(tesco)), ("billa", "{"), ("tesco", "[]")]
    return spark.createDataFrame(
        [(s, f"{s}_page_{n}.json", "2024-01-01", b) for n, (s, b) in enumerate(rows)],
        "source string, file_name string, captured_at string, body string",
    )


def test_listed_items_are_read_in_one_pass(spark):
    seller = {"price": {"price": "12.5", "unitPrice": 3, "unitOfMeasure": "kg"}, "promotions": []}
    good = {
        "slug": "a-1", "name": "A", "images": ["http://x.test/a"], "parentCategories": [[{"name": "Food"}]],
        "price": {"regular": {"value": 1250}},
        "id": "1", "title": "A", "defaultImageUrl": None, "sellers": {"results": [seller]},
    }
    no_image = {k: v for k, v in good.items() if k not in ("images", "defaultImageUrl")}
    text_price = good | {"price": "12", "sellers": "none"}
    found = listings.candidates(_pages(spark, [good, no_image, text_price, None, 7]))
    assert _plan(found).count("data.category.results") == 1
    assert not re.search(r"try_variant_get\(item#\d+, ", _plan(found))
    got = {(r.source, r.file_name[-6], r.item_pos): (r.reason, r.original_price) for r in found.collect()}
    assert got == {
        ("billa", "0", 0): (None, 12.5), ("billa", "0", 1): (None, 12.5), ("billa", "0", 2): ("bad_price", None),
        ("billa", "0", 3): ("missing_name", None), ("billa", "0", 4): ("missing_name", None),
        ("tesco", "1", 0): (None, 12.5), ("tesco", "1", 1): ("missing_field", 12.5), ("tesco", "1", 2): ("bad_price", None),
        ("tesco", "1", 3): ("missing_name", None), ("tesco", "1", 4): ("missing_name", None),
        ("billa", "2", -1): ("bad_body", None), ("tesco", "3", -1): ("bad_body", None),
    }


def test_billa_details_look_each_nutrient_up_once(spark):
    entry = {"name": "Tuky", "valuePer100": " 1.5 "}
    food = lambda *data: {"foodInformation": {"calculatedNutrition": {"data": list(data)}, "allergyAdvice": [{"value1": "soja"}]}}
    infos = [[food(entry, entry | {"valuePer100": "2.5"})], [food(entry | {"valuePer100": 2})], [], None, [3], "x"]
    bodies = [json.dumps({"additionalInformation": i, "allergens": ["MLÉKO", None]}) for i in infos] + ["{}", "no JSON", None]
    rows = [(n, "billa", str(n), 1, 200, None, b) for n, b in enumerate(bodies)]
    responses = spark.createDataFrame(rows, RESPONSES)
    facts = details.billa_facts(responses, details.resolve_attempts(responses))
    assert _plan(facts).count("IN (Tuky,Tuky (g))") == 1
    got = {r.lookup_key: r for r in facts.collect()}
    assert {k: r.status for k, r in got.items()} == dict(zip("0123456", ["ok", *["error"] * 5, "ok"]))
    assert got["0"].nutrition["Tuky"] == "2,5 g" and got["1"].nutrition == {}
    assert got["0"].allergens == ["Mléko", "Soja"] and got["6"].allergens == []


def test_the_attempt_log_is_read_once_for_all_keys_and_once_for_keys_retried_later(spark, tmp_path):
    log = [(1, 1, 503), (2, 2, 503), (3, 3, 200), (3, 3, 200), (4, 4, 503), (5, 1500, 200)]
    rows = [(i, "off", "a", n, s, None, "{}") for i, n, s in log] + [(9, None, None, 1, 200, None, None)]
    spark.createDataFrame(rows, RESPONSES).write.parquet(f"{tmp_path}/log")
    resolved = details.resolve_attempts(spark.read.parquet(f"{tmp_path}/log"))
    assert _plan(resolved).count("parquet") <= 1
    assert {(r.lookup_key, r.outcome, r.response_id, r.attempts) for r in resolved.collect()} == {
        ("a", "ok", 3, 3), (None, "ok", 9, 1),
    }
