"""Written outputs and the remaining detail jobs against plain-Python rules."""

from __future__ import annotations

import json
import os
import tempfile
import pytest

from aisle.plans import catalog_jobs


def test_write_catalog_round_trip(spark, sf):
    out = tempfile.mkdtemp(prefix="aisle-json-") + "/catalog"
    catalog_jobs.write_catalog(spark, sf, out)
    # Rewriting replaces the folder instead of adding to it.
    catalog_jobs.write_catalog(spark, sf, out)
    back = catalog_jobs.read_catalog_json(spark, out)
    conformed = catalog_jobs.conformed(spark, sf).select(*back.columns)
    # Maps cannot take part in set operations, so rows are compared as Python values.
    got = {r["record_id"]: r.asDict(recursive=True) for r in back.collect()}
    want = {r["record_id"]: r.asDict(recursive=True) for r in conformed.collect()}
    assert got == want
    lines = []
    for name in os.listdir(out):
        if name.endswith(".json"):
            with open(f"{out}/{name}", encoding="utf-8") as fh:
                lines += [json.loads(x) for x in fh if x.strip()]
    assert len(lines) == back.count()
    assert all(set(line) == set(back.columns) for line in lines)


@pytest.mark.parametrize("source", ["tesco", "billa"])
def test_union_sources_of_one_source(spark, sf, source):
    got = catalog_jobs.union_sources(spark, sf, source).orderBy("position").collect()
    scanned = [r for r in catalog_jobs.scan_catalog(spark, sf).collect() if r["source"] == source]
    scanned.sort(key=lambda r: (r["file_name"], r["pos"], r["record_id"]))
    assert [r["record_id"] for r in got] == [r["record_id"] for r in scanned]
    assert [r["position"] for r in got] == list(range(1, len(got) + 1))
