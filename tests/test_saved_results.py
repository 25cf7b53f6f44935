"""Results that are saved and read again: numbering, searches, state, landed pages, user functions."""

from __future__ import annotations

import json
import os
import tempfile
from pyspark.sql import functions as F

from aisle.functions.text import fold, fold_python
from aisle.operators import catalog, details, extend, search
from aisle.operators.search import SearchRequest
from aisle.plans import catalog_jobs, search_jobs


def test_numbers_are_complete_over_many_wide_partitions(spark, sf):
    rows = catalog_jobs.stored_catalog(spark, sf).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20))))
    rows = rows.withColumn("record_id", F.col("record_id") * 100 + F.col("copy"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        for request in (SearchRequest(sort="name"), SearchRequest(sort="price", descending=True), SearchRequest()):
            found = search.ranked(rows, request).select("rank", "record_id", "item_name", "ingredients", "nutrition").collect()
            assert sorted(r["rank"] for r in found) == list(range(1, rows.count() + 1))
            assert len({r["record_id"] for r in found}) == len(found)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _write_records(spark, base, n):
    # Made-up catalog records.
    rows = [(i, "billa", "a.json", i, json.dumps({"item_name": f"Mléko {i}", "price": i})) for i in range(n)]
    table = spark.createDataFrame(rows, "record_id long, source string, file_name string, pos int, record string")
    table.coalesce(1).write.mode("append").parquet(f"{base}/catalog_records.parquet")


def test_searches_see_changed_records(spark):
    base = tempfile.mkdtemp(prefix="aisle-search-")
    _write_records(spark, base, 2)
    assert search_jobs.sort_input_order(spark, base).count() == 2
    _write_records(spark, base, 3)
    assert search_jobs.sort_input_order(spark, base).count() == 5


def test_combined_search_is_the_intersection_of_its_filters(spark, sf):
    rows = catalog_jobs.stored_catalog(spark, sf)
    filters = {
        "max_price": 90.0,
        "exclude_allergens": ("mléko",),
        "allergen_free": ("lepek",),
        "exclude_ingredients": ("palmový olej",),
        "nutrient_mins": {"Bílkoviny": 2.0},
        "nutrient_maxs": {"Bílkoviny": 60.0},
    }
    passing = [{r[0] for r in search.matching(rows, SearchRequest(**{k: v})).select("record_id").collect()} for k, v in filters.items()]
    want = set.intersection(*passing)
    assert 0 < len(want) < min(map(len, passing))
    for descending in (False, True):
        request = SearchRequest(**filters, sort="price", descending=descending, page_size=7)
        order = {r["rank"]: (r["record_id"], r["price"]) for r in search.ranked(search.matching(rows, request), request).collect()}
        assert {i for i, _ in order.values()} == want
        prices = [order[n][1] for n in sorted(order) if order[n][1] is not None]
        assert prices == sorted(prices, reverse=descending)
        second = search.search(rows, SearchRequest(**filters, sort="price", descending=descending, page_size=7, page=2)).collect()
        assert [(r["rank"], r["record_id"]) for r in second] == [(n, order[n][0]) for n in range(8, min(15, len(order) + 1))]


def test_folding_decomposes_every_script(spark):
    names = ["ガラス", "한국 김치", "Žluťoučký Kůň", "ǖ", "が", None, "", "각"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(fold(F.col("n"))).collect()]
    assert got == [fold_python(n) for n in names]


def test_user_function_runs_once_per_row(spark):
    calls = tempfile.mkdtemp(prefix="aisle-calls-") + "/calls"

    def count(row):
        with open(calls, "a") as out:
            out.write("x")
        return {"ingredients": row["product_url"]}

    products = spark.createDataFrame([("a",), ("b",)], "product_url string")
    out = extend.enrich_with(products, count)
    assert out.count() == 2 and len(out.collect()) == 2
    with open(calls) as done:
        assert done.read() == "xx"


def test_attempts_of_a_key_with_many_retries_after_its_end(spark):
    # A made-up log: attempts 0 to 2499 are rate limits but for 1500, which succeeds.
    rows = [(i, "off", "1", i, 200 if i == 1500 else 429, None) for i in range(2500)]
    log = spark.createDataFrame(rows, "response_id long, provider string, lookup_key string, attempt int, status int, error string")
    (row,) = details.resolve_attempts(log).collect()
    assert (row["outcome"], row["response_id"], row["attempts"]) == ("ok", 1500, 1501)


def test_numbering_an_empty_table(spark):
    empty = spark.createDataFrame([], "a int")
    assert catalog.number_rows(empty, [F.col("a")], "n").collect() == []
