"""Extension points: a user's own page extractor or detail function, run on the cluster.

``extract_with`` runs a page -> items function for a retailer the package
does not know, then applies the same validation and deduplication as the
built-in retailers.  ``enrich_with`` runs a product -> details function (for
example a parser of a detail body that was joined to the product) with a
bounded number of attempts; a row that still fails gets the empty record.

Both run user code in Arrow-batched ``mapInPandas`` tasks over partitions
that Spark distributes; no data passes through the driver.  The result of a
user function should be written once (as the catalog jobs do) so that the
function is not run again by a later action.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.udtf import UserDefinedTableFunction

from aisle.operators import listings
from aisle.session import checkpointed
from aisle.sources.listing_files import file_category, latest_files

# What a page extractor returns per item; missing keys are null.
ITEM_FIELDS = StructType(
    [
        StructField("item_pos", IntegerType()),
        StructField("item_name", StringType()),
        StructField("lookup_id", StringType()),
        StructField("product_url", StringType()),
        StructField("product_category", StringType()),
        StructField("image_url", StringType()),
        StructField("original_price", DoubleType()),
        StructField("original_ppu", DoubleType()),
        StructField("sale_price", DoubleType()),
        StructField("sale_ppu", DoubleType()),
        StructField("unit_code", StringType()),
        StructField("sale_requirement", StringType()),
        StructField("gtin", StringType()),
    ]
)

_EXTRACTED = StructType(
    [StructField("source", StringType()), StructField("file_name", StringType()), StructField("bad_body", IntegerType())]
    + ITEM_FIELDS.fields
)

# Items are handed on once there are so many, since those of a whole batch of pages take far more memory than the pages.
_MOST_ITEMS = 2_000

Extractor = Callable[[object, str], Iterable[dict]]


def _page_items(extractor: Extractor, category: str | None, body: str | None) -> list[dict]:
    """The items of one page with all fields, or one at -1 with ``bad_body`` if the page cannot be read."""
    names = ITEM_FIELDS.fieldNames()
    try:
        items = list(extractor(json.loads(body), category))
        return [{k: item.get(k) for k in names} | {"bad_body": 0, "item_pos": pos} for pos, item in enumerate(items)]
    except (ValueError, TypeError, KeyError, IndexError, AttributeError):
        return [dict.fromkeys(names) | {"bad_body": 1, "item_pos": -1}]


def _run_extractor(extractor: Extractor):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pages in batches:
            rows = []
            for source, file_name, category, body in zip(
                pages["source"], pages["file_name"], pages["category"], pages["body"]
            ):
                rows += [item | {"source": source, "file_name": file_name} for item in _page_items(extractor, category, body)]
                if len(rows) >= _MOST_ITEMS:
                    yield pd.DataFrame(rows, columns=_EXTRACTED.fieldNames())
                    rows = []
            yield pd.DataFrame(rows, columns=_EXTRACTED.fieldNames())

    return run


def items_function(extractor: Extractor) -> UserDefinedTableFunction:
    """``extractor`` as a table function of a page's category and body, for lateral joins and SQL.

    Once registered, as with ``spark.udtf.register("items", function)``, a query
    such as ``SELECT p.file_name, i.* FROM pages p, LATERAL items(p.category_key,
    p.body) i`` gives one row per item, or one with ``bad_body`` 1 and
    ``item_pos`` -1 for a page that cannot be read.
    """
    fields = StructType([StructField("bad_body", IntegerType()), *ITEM_FIELDS.fields])

    class Items:
        def eval(self, category: str, body: str) -> Iterator[tuple]:
            for item in _page_items(extractor, category, body):
                yield tuple(item[name] for name in fields.fieldNames())

    return F.udtf(Items, returnType=fields)


def extract_with(pages: DataFrame, source: str, extractor: Extractor) -> tuple[DataFrame, DataFrame]:
    """Run ``extractor(parsed_body, category)`` over the latest capture of each file of ``source``.

    The extractor yields one dict per listed item with keys of
    :data:`ITEM_FIELDS`; a body that does not parse, or an extractor error,
    makes the whole file a ``bad_body`` reject.  Returns the deduplicated
    valid products and the rejects with their reason.
    """
    files = latest_files(pages.filter(F.col("source") == source)).select(
        "source", "file_name", file_category(F.col("file_name")).alias("category"), "body"
    )
    extracted = files.mapInPandas(_run_extractor(extractor), _EXTRACTED)
    items = extracted.select(
        *[c for c in extracted.columns if c != "bad_body"],
        (F.col("bad_body") == 1).alias("bad_body"),
        F.lit(True).alias("fields_ok"),
    )
    classified = listings.classify(items)
    valid = classified.filter(F.col("reason").isNull()).select(*listings.PRODUCT_COLUMNS)
    rejects = classified.filter(F.col("reason").isNotNull()).select("source", "file_name", "item_pos", "reason")
    return listings.dedup_products(valid), rejects


# What a detail function returns; missing keys are the empty record's values.
DETAIL_FIELDS = StructType(
    [
        StructField("nutrition", MapType(StringType(), StringType())),
        StructField("allergies", MapType(StringType(), ArrayType(StringType()))),
        StructField("ingredients", StringType()),
    ]
)

DetailFunction = Callable[[dict], dict]


def _run_details(fn: DetailFunction, key: str, attempts: int, input_columns: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for record in rows[input_columns].to_dict("records"):
                result, status, tries = None, "error", 0
                while tries < attempts:
                    tries += 1
                    try:
                        result = fn(record) or {}
                        status = "ok"
                        break
                    except Exception:
                        result = None
                if result is None:
                    result = {}
                out.append(
                    {
                        key: record[key],
                        "nutrition": result.get("nutrition") or {},
                        "allergies": result.get("allergies") or {},
                        "ingredients": result.get("ingredients"),
                        "enrich_status": status,
                        "attempts": tries,
                    }
                )
            yield pd.DataFrame(out, columns=[key, "nutrition", "allergies", "ingredients", "enrich_status", "attempts"])

    return run


def enrich_with(
    products: DataFrame,
    fn: DetailFunction,
    key: str = "product_url",
    partitions: int | None = None,
    attempts: int = 3,
) -> DataFrame:
    """Run ``fn(product_row_as_dict)`` on executors, with at most ``attempts`` tries per row.

    One output row per input row: ``key``, ``nutrition``, ``allergies``,
    ``ingredients``, ``enrich_status`` (``ok`` or ``error``) and the
    ``attempts`` used.  A row whose every attempt raised gets the empty
    record.  The result is saved, so reading it again does not call ``fn``
    again.  ``partitions`` spreads the rows over that many tasks first, for
    a function that is slow per row.
    """
    columns = products.columns
    spread = products.repartition(partitions) if partitions else products
    schema = StructType(
        [StructField(key, products.schema[key].dataType)]
        + DETAIL_FIELDS.fields
        + [StructField("enrich_status", StringType()), StructField("attempts", IntegerType())]
    )
    return checkpointed(spread.mapInPandas(_run_details(fn, key, attempts, columns), schema))
