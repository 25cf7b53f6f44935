"""Streams of captured pages: restarts give the same tables as one run, whatever the order of arrival.

The listing pages are landed in capture order, four groups of capture times;
equal capture times stay in one group.
"""

from __future__ import annotations

import tempfile
from pyspark.sql import functions as F

from aisle.operators import search
from aisle.operators.catalog import conform_catalog
from aisle.streaming.batches import PAGE_SCHEMA, covering, read_batches, save_batches
from aisle.streaming.facet_stream import read_facets, track_facets

FIELDS = ["product_category", "item_name", "image_url", "original_price", "sale_price", "sale_ppu",
          "unit_code", "sale_requirement", "gtin", "file_name", "item_pos"]


def _land(spark, sf, landing, group):
    pages = spark.read.parquet(f"{sf}/listing_pages.parquet").select(*PAGE_SCHEMA.fieldNames())
    lo, hi = group
    chunk = pages.filter((F.col("captured_at") >= F.lit(lo)) & (F.col("captured_at") <= F.lit(hi)))
    chunk.write.mode("append").parquet(landing)


def _groups(spark, sf, n=4, table="listing_pages"):
    times = sorted(r[0] for r in spark.read.parquet(f"{sf}/{table}.parquet").select("captured_at").distinct().collect())
    size = -(-len(times) // n)
    return [(times[i], times[min(i + size, len(times)) - 1]) for i in range(0, len(times), size)]


def _table(df):
    return {(r["source"], r["product_url"]): r.asDict() for r in df.collect()}


def test_few_summaries_cover_all_batches():
    for batches in range(1, 1300):
        parts = sorted(covering(batches), key=lambda part: part[1])
        assert [b for size, last in parts for b in range(last - size + 1, last + 1)] == list(range(batches))
        assert len(parts) <= 27
    assert covering(1000) == [(1000, 999)] and len(covering(999_999)) == 54


def test_merged_batches_keep_every_row(spark):
    root = tempfile.mkdtemp(prefix="aisle-merge-")
    sums = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    for day in range(2):
        for i in range(5):
            spark.range(day * 50 + i * 10, day * 50 + i * 10 + 10).selectExpr("id % 3 AS k", "id AS n").coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = spark.readStream.schema("k long, n long").option("maxFilesPerTrigger", "1").parquet(f"{root}/landing")
        save_batches(stream, sums, sums, f"{root}/out", f"{root}/checkpoint", merge=3)
    parts = read_batches(spark, f"{root}/out", merge=3)
    assert {f.split("/out/")[1].rsplit("/", 1)[0] for f in parts.inputFiles()} == {"batches=9/last=8", "batches=1/last=9"}
    assert {r["k"]: r["n"] for r in sums(parts).collect()} == {k: sum(range(k, 100, 3)) for k in range(3)}


def test_facets_follow_the_records(spark, sf):
    root = tempfile.mkdtemp(prefix="aisle-facets-")
    records = spark.read.parquet(f"{sf}/catalog_records.parquet")
    for part in (1, 0):
        records.filter(F.col("record_id") % 2 == part).write.mode("append").parquet(f"{root}/landing")
        for _ in range(2):
            track_facets(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint")
    found = {(r["part"], r["value"]): r["records"] for r in read_facets(spark, f"{root}/out").collect()}
    want = {}
    for row in conform_catalog(records).select("product_category", "nutrition", search.present_allergens(F.col("allergies")).alias("a")).collect():
        values = {("category", row["product_category"] or "Other")}
        values |= {("allergen", a) for a in row["a"] if a is not None}
        values |= {("nutrient", k) for k in row["nutrition"] or {} if k != "Výživové údaje na"}
        for value in values:
            want[value] = want.get(value, 0) + 1
    assert found == want
