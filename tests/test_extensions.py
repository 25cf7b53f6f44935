"""Extension points: a user's page extractor and a user's detail function on the cluster."""

from __future__ import annotations

import json

import pandas as pd

from aisle.operators import extend
from aisle.plans import extension_jobs, listing_jobs
from aisle.sources.listing_files import file_category, latest_files


def test_python_extractor_agrees_with_the_builtin_retailer(spark, sf):
    mine = {r["product_url"]: r for r in extension_jobs.extract_with(spark, sf).collect()}
    builtin = {r["product_url"]: r for r in listing_jobs.extract_billa_products(spark, sf).collect()}
    assert set(mine) == set(builtin)
    for url, row in mine.items():
        for field in ("item_name", "original_price", "sale_price", "sale_requirement", "file_name", "item_pos"):
            assert row[field] == builtin[url][field], (url, field)


def test_items_are_handed_on_before_a_batch_of_pages_ends():
    # Made-up pages of 300 items each.
    body = json.dumps({"results": [{"name": f"Item {i}", "slug": f"item-{i}"} for i in range(300)]})
    pages = pd.DataFrame({"source": "billa", "file_name": [f"f{i}.json" for i in range(100)], "category": "dairy", "body": body})
    frames = list(extend._run_extractor(extension_jobs.results_page_items)(iter([pages])))
    assert max(map(len, frames)) < 2_300
    items = pd.concat(frames)
    assert len(items) == len(items[["file_name", "item_pos"]].drop_duplicates()) == 30_000


def test_extractor_as_table_function(spark, sf):
    pages = latest_files(spark.read.parquet(f"{sf}/listing_pages.parquet").filter("source = 'billa'"))
    pages.withColumn("category", file_category(pages["file_name"])).createOrReplaceTempView("captured_pages")
    spark.udtf.register("page_items", extend.items_function(extension_jobs.results_page_items))
    found = spark.sql("SELECT p.file_name, i.* FROM captured_pages p, LATERAL page_items(p.category, p.body) i").collect()
    items = {(r["file_name"], r["item_pos"]): r for r in found}
    assert len(items) == len(found)
    # A made-up page that is cut short.
    (bad,) = spark.sql("SELECT * FROM page_items('dairy', '{\"results\": [')").collect()
    assert (bad["bad_body"], bad["item_pos"], bad["item_name"]) == (1, -1, None)
    for row in extension_jobs.extract_with(spark, sf).collect():
        same = items[row["file_name"], row["item_pos"]]
        assert all(row[c] == same[c] for c in ("product_url", "item_name", "original_price", "sale_price", "product_category"))


def test_enrich_with_retries_and_gives_failures_the_empty_record(spark, tmp_path):
    # Made-up products: "flaky" fails on its first call, "broken" on every call.
    marks = tmp_path / "calls"
    marks.mkdir()
    products = spark.createDataFrame(
        [("https://shop.example.test/ok",), ("https://shop.example.test/flaky",), ("https://shop.example.test/broken",)],
        "product_url string",
    )

    def details(product: dict) -> dict:
        url = product["product_url"]
        name = url.rsplit("/", 1)[1]
        seen = marks / name
        if name == "broken" or (name == "flaky" and not seen.exists()):
            seen.touch()
            raise RuntimeError("made-up failure")
        return {"ingredients": f"ingredients of {name}", "allergies": {"Obsahuje": ["Mléko"]}}

    out = {r["product_url"].rsplit("/", 1)[1]: r for r in extend.enrich_with(products, details, attempts=3).collect()}
    assert out["ok"]["enrich_status"] == "ok" and out["ok"]["attempts"] == 1
    assert out["flaky"]["enrich_status"] == "ok" and out["flaky"]["attempts"] == 2
    assert out["flaky"]["ingredients"] == "ingredients of flaky"
    broken = out["broken"]
    assert broken["enrich_status"] == "error" and broken["attempts"] == 3
    assert broken["ingredients"] is None and dict(broken["nutrition"]) == {} and dict(broken["allergies"]) == {}


def test_enrich_with_gives_one_row_per_product(spark, sf):
    out = extension_jobs.enrich_with(spark, sf)
    products = listing_jobs.extract_billa_products(spark, sf)
    assert out.count() == products.count()
    assert out.select("product_url").distinct().count() == out.count()
