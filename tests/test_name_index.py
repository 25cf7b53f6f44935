"""Searches over the saved name index, against the same searches over the whole catalog."""

from __future__ import annotations

from pyspark.sql import functions as F

from aisle.operators import name_index, search
from aisle.plans.catalog_jobs import stored_catalog
from aisle.session import new_output_dir

SEARCHES = [
    ("POLO mleko", None), ("zlata louka", "palmový olej"), ("ýr", None), ("1 kg", "CUKR"), ("1 kg", "CUKR"),
    ("k", "sůl"), ("", None), (" ", "mouka"), ("nothing has this", None), ("%", None), ("žitný  CHLÉB", ""),
]


def test_index_answers_as_the_catalog_does(spark, sf):
    catalog = stored_catalog(spark, sf)
    path = new_output_dir(spark, "test-index")
    assert name_index.search_index(spark, path, SEARCHES).collect() == []
    for part in (catalog.filter("record_id % 3 = 0"), catalog, catalog):
        name_index.add_records(part, path)
        found = name_index.search_index(spark, path, SEARCHES).collect()
        want = []
        for i, (text, phrase) in enumerate(SEARCHES, 1):
            kept = search.ingredient_exclusion_predicate(None if phrase is None else [phrase])
            rows = part.filter(search.name_predicate(text) & kept).select(F.lit(i), "record_id", "item_name")
            want += rows.collect()
        assert len(want) > 100 and sorted(map(str, map(tuple, found))) == sorted(map(str, map(tuple, want)))


def test_a_search_reads_only_its_runs(spark, sf):
    path = new_output_dir(spark, "test-index")
    name_index.add_records(stored_catalog(spark, sf), path)
    runs = spark.read.parquet(f"{path}/runs")
    plan = name_index._with_all_runs(runs, [(1, "mle"), (1, "lek")])._jdf.queryExecution().toString()
    assert "PartitionFilters: [folder" in plan and "PushedFilters: [In(run, [lek,mle])]" in plan
