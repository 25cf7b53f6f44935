"""Results do not depend on how the input is partitioned or how many shuffle partitions there are."""

from __future__ import annotations

import pytest

from aisle.operators import catalog, details, listings, search
from aisle.operators.search import SearchRequest


def _rows(df) -> list:
    return sorted(repr(sorted(r.asDict(recursive=True).items())) for r in df.collect())


def _split(df, n):
    return df.coalesce(1) if n == 1 else df.repartition(n)


@pytest.fixture
def shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _table(spark, sf, name):
    return spark.read.parquet(f"{sf}/{name}.parquet")


def test_listing_products_and_rejects(spark, sf, shuffle_partitions):
    pages = _table(spark, sf, "listing_pages")
    results = []
    for n, shuffles in ((1, 1), (13, 29)):
        shuffle_partitions(shuffles)
        results.append((_rows(listings.all_products(_split(pages, n))), _rows(listings.listing_rejects(_split(pages, n)))))
    assert results[0] == results[1]


def test_attempt_resolution(spark, sf, shuffle_partitions):
    responses = _table(spark, sf, "detail_responses")
    results = []
    for n, shuffles in ((1, 1), (13, 29)):
        shuffle_partitions(shuffles)
        results.append(_rows(details.resolve_attempts(_split(responses, n))))
    assert results[0] == results[1]


def test_ranks_and_pages(spark, sf, shuffle_partitions):
    records = _table(spark, sf, "catalog_records")
    results = []
    for n, shuffles in ((1, 1), (13, 29)):
        shuffle_partitions(shuffles)
        conformed = catalog.conform_catalog(_split(records, n))
        ranked = search.ranked(conformed, SearchRequest(sort="price", descending=True)).select("rank", "record_id")
        page = search.search(conformed, SearchRequest(text="mleko", sort="name", page=2)).select("rank", "record_id")
        positions = catalog.union_sources(_split(records, n)).select("position", "record_id")
        results.append((_rows(ranked), _rows(page), _rows(positions)))
    assert results[0] == results[1]
