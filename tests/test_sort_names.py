"""Name sorting under collations, on small made-up catalog rows."""

from __future__ import annotations

import pytest

from aisle.operators.search import SearchRequest, ranked

# Made-up products: a null name, a tie on name broken by input order, and
# Czech 'ch', which sorts after 'h' in Czech and before 'cu' in root order.
ROWS = [
    (1, 0, "a.json", 0, "hrách"),
    (2, 0, "a.json", 1, "chleba"),
    (3, 0, "a.json", 2, None),
    (4, 1, "b.json", 0, "cukr"),
    (5, 1, "b.json", 1, "Ibišek"),
    (6, 1, "b.json", 2, "cukr"),
]


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(ROWS, "record_id bigint, source_rank int, file_name string, pos int, item_name string")


def _order(catalog, **kw):
    out = ranked(catalog, SearchRequest(sort="name", **kw)).orderBy("rank").collect()
    return [r["record_id"] for r in out]


def test_root_order(catalog):
    assert _order(catalog) == [3, 2, 4, 6, 1, 5]


def test_czech_order(catalog):
    assert _order(catalog, collation="cs") == [3, 4, 6, 1, 2, 5]


def test_descending_keeps_ties_in_input_order(catalog):
    assert _order(catalog, collation="cs", descending=True) == [5, 2, 1, 4, 6, 3]
