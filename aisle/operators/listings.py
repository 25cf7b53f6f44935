"""Listing pages to validated, deduplicated products.

Each retailer's parser turns the latest version of every captured file into
*candidate* rows, one per listed item, in a shared shape.  Validation gives
each candidate a reject reason or none; deduplication keeps the first valid
row per URL.  A file whose body is unreadable or lacks the expected envelope
becomes one candidate with ``item_pos = -1`` and reason ``bad_body``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aisle import config as C
from aisle.functions import json as J
from aisle.functions.numbers import extract_price, numeric_text_to_double
from aisle.functions.sizing import broadcast_if_small
from aisle.functions.text import is_http_url, nonempty, sanitise_key
from aisle.sources.listing_files import file_category, latest_files, with_document

# Shared shape of a candidate listing item.
PRODUCT_COLUMNS = [
    "source",
    "product_url",
    "product_category",
    "item_name",
    "image_url",
    "original_price",
    "original_ppu",
    "sale_price",
    "sale_ppu",
    "unit_code",
    "sale_requirement",
    "gtin",
    "file_name",
    "item_pos",
]

# What is read of a listed item: a Billa ``results[]`` item, or a Tesco one under ``node``.
# A whole item is read in one pass over its fields.  A value whose JSON type
# matters, or for which a missing key differs from ``null``, stays a variant.
ITEM_TYPE = """struct<
    slug: string, name: string, images: array<string>, parentCategories: array<array<struct<name: string>>>,
    price: struct<
        regular: struct<value: variant, perStandardizedQuantity: variant>,
        loyalty: struct<value: variant, perStandardizedQuantity: variant>,
        baseUnitLong: string>,
    node: struct<
        id: string, title: string, gtin: string, defaultImageUrl: variant,
        sellers: struct<results: array<struct<
            price: struct<price: variant, unitPrice: variant, unitOfMeasure: variant>,
            promotions: variant>>>>>"""

# Reject reasons, in the order the rules are checked.
REASONS = ("bad_body", "missing_name", "missing_key", "bad_price", "missing_field", "bad_url")


def _explode_items(files: DataFrame, items: Column) -> DataFrame:
    """One row per item with its 0-based position; a file without a list of items gives one row at -1."""
    placed = F.transform(items, lambda x, i: F.struct(i.alias("pos"), x.alias("item")))
    bad = F.array(F.struct(F.lit(-1).alias("pos"), F.lit(None).cast(ITEM_TYPE).alias("item")))
    return files.select("*", F.inline(F.coalesce(placed, bad)))


def _number_or_text(v: Column) -> Column:
    """A JSON number, or text that reads as a number, as a double."""
    return F.when(J.is_number(v), J.number(v)).when(
        J.is_string(v), numeric_text_to_double(F.try_variant_get(v, "$", "string"))
    )


# Columns an item builder gives besides the shared ones, in output order.
ITEM_FIELDS = [
    "product_url",
    "lookup_id",
    "product_category",
    "item_name",
    "image_url",
    "original_price",
    "original_ppu",
    "sale_price",
    "sale_ppu",
    "unit_code",
    "sale_requirement",
    "gtin",
    "fields_ok",
    "regular_is_number",
    "loyalty_value",
    "price_raw",
    "promotion_text",
]


def _shared_reads(item: Column) -> dict[str, Column]:
    """Numbers and texts of an item that several candidate columns use, so they are read once; null for the other source."""
    price = item["price"]
    seller = F.get(item["node"]["sellers"]["results"], F.lit(0))
    return {
        "_regular": J.number(price["regular"]["value"]),
        "_loyalty": J.number(price["loyalty"]["value"]),
        "_price": _number_or_text(seller["price"]["price"]),
        "_unit_price": _number_or_text(seller["price"]["unitPrice"]),
        "_seller": seller,
        "_promotion": F.try_variant_get(seller["promotions"], "$[0].description", "string"),
        "_unit_info": F.try_variant_get(seller["promotions"], "$[0].unitSellingInfo", "string"),
    }


def _billa_fields(item: Column) -> dict[str, Column]:
    """Candidate columns of one Billa ``results[]`` item."""
    first_path = F.get(item["parentCategories"], F.lit(0))
    category = F.when(
        F.coalesce(F.size(first_path) > 0, F.lit(False)),
        F.coalesce(F.get(first_path, F.lit(0))["name"], F.lit(C.UNKNOWN_CATEGORY)),
    ).otherwise(F.col("file_category"))
    loyalty = F.col("_loyalty")
    original = F.col("_regular") / 100
    ppu = F.coalesce(
        F.nullif(J.number(item["price"]["loyalty"]["perStandardizedQuantity"]), F.lit(0.0)),
        J.number(item["price"]["regular"]["perStandardizedQuantity"]),
    )
    slug = item["slug"]
    return {
        "product_url": F.concat(F.lit(C.BILLA_PRODUCT_URL), slug),
        "lookup_id": slug,
        "product_category": category,
        "item_name": item["name"],
        "image_url": F.get(item["images"], F.lit(0)),
        "original_price": original,
        "original_ppu": F.lit(None).cast("double"),
        "sale_price": F.when(loyalty.isNotNull(), loyalty / 100).otherwise(original),
        "sale_ppu": ppu / 100,
        "unit_code": F.nullif(F.lower(item["price"]["baseUnitLong"]), F.lit("")),
        "sale_requirement": F.when(loyalty.isNotNull(), F.lit(C.BILLA_CARD)),
        "gtin": F.lit(None).cast("string"),
        "fields_ok": F.lit(True),
        "regular_is_number": F.col("_regular").isNotNull(),
        "loyalty_value": loyalty,
        "price_raw": F.lit(None).cast("variant"),
        "promotion_text": F.lit(None).cast("string"),
    }


def _tesco_fields(item: Column) -> dict[str, Column]:
    """Candidate columns of one Tesco ``results[]`` element (its ``node``)."""
    node = item["node"]
    prices, promos = F.col("_seller")["price"], F.col("_seller")["promotions"]
    desc, price, unit_price = F.col("_promotion"), F.col("_price"), F.col("_unit_price")
    clubcard = F.coalesce(desc.contains(C.CLUBCARD_TEXT), F.lit(False))
    was_price = F.coalesce(desc.rlike("(?U)" + C.PERCENT_BEFORE), F.lit(False))
    promo_price = extract_price(desc)
    token = F.substring_index(F.col("_unit_info"), " ", 1)
    token_value = numeric_text_to_double(F.translate(token, ",", "."))
    # A missing key rejects the item; an explicit JSON null image is allowed,
    # since the image is optional in the product schema.
    fields_ok = (
        node["defaultImageUrl"].isNotNull()
        & promos.isNotNull()
        & prices["unitOfMeasure"].isNotNull()
        & (F.try_variant_get(promos, "$[0]", "variant").isNull() | desc.isNotNull())
    )
    tesco_id = node["id"]
    return {
        "product_url": F.concat(F.lit(C.TESCO_PRODUCT_URL), tesco_id),
        "lookup_id": tesco_id,
        "product_category": F.col("file_category"),
        "item_name": node["title"],
        "image_url": F.try_variant_get(node["defaultImageUrl"], "$", "string"),
        "original_price": price,
        "original_ppu": unit_price,
        "sale_price": F.when(clubcard & ~was_price & promo_price.isNotNull(), promo_price).otherwise(price),
        "sale_ppu": F.when(clubcard & token_value.isNotNull(), token_value).otherwise(unit_price),
        "unit_code": F.try_variant_get(prices["unitOfMeasure"], "$", "string"),
        "sale_requirement": F.when(
            F.try_variant_get(promos, "$[0].attributes[0]", "string") == C.CLUBCARD_ATTRIBUTE,
            F.lit(C.TESCO_CARD),
        ),
        "gtin": node["gtin"],
        "fields_ok": fields_ok,
        "regular_is_number": F.lit(None).cast("boolean"),
        "loyalty_value": F.lit(None).cast("double"),
        "price_raw": prices["price"],
        "promotion_text": desc,
    }


def source_items(pages: DataFrame, sources: tuple[str, ...] = (C.TESCO, C.BILLA), latest: bool = True) -> DataFrame:
    """Candidate rows of the chosen sources' listing files, priced, before validation.

    With ``latest`` only the last capture of each file counts; otherwise every
    page row gives its candidates (as a stream of captures does).

    All sources go through one scan, one deduplication shuffle and one parse:
    the result list and every column are picked per row by source (Billa
    bodies are objects with ``results[]``, Tesco bodies arrays whose first
    element holds ``data.category.results[]``).  Splitting by source with a
    filter instead would let Catalyst push each filter into its own scan, so
    the largest table would be read and shuffled once per source.
    """
    chosen = pages.filter(F.col("source").isin(*sources))
    files = with_document(latest_files(chosen) if latest else chosen)
    source, doc, body = F.col("source"), F.col("doc"), F.col("body")
    listed = lambda path: F.try_variant_get(doc, path, f"array<{ITEM_TYPE}>")
    results = F.when(source == C.BILLA, F.when(J.is_object_text(body, doc), listed("$.results"))).when(
        source == C.TESCO, F.when(J.is_array_text(body, doc), listed("$[0].data.category.results"))
    )
    items = _explode_items(files.withColumn("file_category", file_category(F.col("file_name"))), results)
    items = items.select("*", *[c.alias(name) for name, c in _shared_reads(F.col("item")).items()])
    billa = _billa_fields(F.col("item"))
    tesco = _tesco_fields(F.col("item"))
    fields = [
        F.when(source == C.BILLA, billa[name]).when(source == C.TESCO, tesco[name]).alias(name)
        for name in ITEM_FIELDS
    ]
    return items.select(
        "source",
        F.col("pos").alias("item_pos"),
        "file_name",
        "captured_at",
        (F.col("pos") < 0).alias("bad_body"),
        *fields,
    )


def billa_items(pages: DataFrame, latest: bool = True) -> DataFrame:
    """Candidate rows of Billa listing files, priced, before validation."""
    return source_items(pages, (C.BILLA,), latest)


def tesco_items(pages: DataFrame, latest: bool = True) -> DataFrame:
    """Candidate rows of Tesco listing files, priced, before validation."""
    return source_items(pages, (C.TESCO,), latest)


def reject_reason(items: DataFrame) -> Column:
    """The first failed rule of a candidate, or null when it is valid."""
    c = F.col
    price_ok = c("original_price").isNotNull() & c("sale_price").isNotNull()
    url_ok = is_http_url(c("product_url")) & (c("image_url").isNull() | is_http_url(c("image_url")))
    return (
        F.when(c("bad_body"), F.lit("bad_body"))
        .when(~nonempty(c("item_name")), F.lit("missing_name"))
        .when(~nonempty(c("lookup_id")), F.lit("missing_key"))
        .when(~price_ok, F.lit("bad_price"))
        .when(~(F.coalesce(c("fields_ok"), F.lit(False)) & nonempty(c("product_category"))), F.lit("missing_field"))
        .when(~url_ok, F.lit("bad_url"))
    )


def classify(items: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a valid candidate) to candidate rows."""
    return items.withColumn("reason", reject_reason(items))


def candidates(
    pages: DataFrame, sources: tuple[str, ...] = (C.TESCO, C.BILLA), latest: bool = True
) -> DataFrame:
    """Classified candidates of the chosen sources, in the shared column shape.

    With ``latest`` only the last capture of each file counts; otherwise each
    page row is read on its own and ``captured_at`` is kept.
    """
    extra = [] if latest else ["captured_at"]
    items = source_items(pages, sources, latest)
    return classify(items).select(*PRODUCT_COLUMNS, *extra, "lookup_id", "reason")


def validate_products(pages: DataFrame) -> DataFrame:
    """One row per candidate item of both sources: whether it is valid and why not."""
    items = candidates(pages).filter(F.col("item_pos") >= 0)
    return items.select(
        "source", "file_name", "item_pos",
        F.col("reason").isNull().alias("valid"), "reason",
    )


def dedup_products(valid: DataFrame) -> DataFrame:
    """Keep the first valid row per source and URL: least file name as text, then position.

    Files sort by code point, so ``x_page_10.json`` comes before
    ``x_page_2.json``.  The filter on ``row_number() == 1`` is planned as a
    partial group-limit before the shuffle and a final one after it, so a URL
    listed very many times does not send all its rows to one task.
    """
    w = Window.partitionBy("source", "product_url").orderBy("file_name", "item_pos")
    return valid.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def all_products(pages: DataFrame) -> DataFrame:
    """Deduplicated products of both sources."""
    items = candidates(pages)
    return dedup_products(items.filter(F.col("reason").isNull()).select(*PRODUCT_COLUMNS))


def listing_rejects(pages: DataFrame) -> DataFrame:
    """Every rejected candidate and unreadable file of both sources, with its reason."""
    items = candidates(pages)
    return items.filter(F.col("reason").isNotNull()).select("source", "file_name", "item_pos", "reason")


def dedup_report(pages: DataFrame) -> DataFrame:
    """Valid candidate rows, distinct URLs and skipped duplicates per source."""
    valid = candidates(pages).filter(F.col("reason").isNull())
    return (
        valid.groupBy("source")
        .agg(F.count("*").alias("valid_items"), F.count_distinct("product_url").alias("unique_products"))
        .withColumn("duplicates", F.col("valid_items") - F.col("unique_products"))
    )


def items_of_captures(captures: DataFrame) -> DataFrame:
    """Valid items of every capture, the first of each product URL in it; captures must not repeat."""
    valid = candidates(captures, latest=False).filter(F.col("reason").isNull())
    place = Window.partitionBy("source", "file_name", "captured_at", "product_url").orderBy("item_pos")
    return valid.withColumn("_rn", F.row_number().over(place)).filter(F.col("_rn") == 1).drop("_rn")


def listed_prices(pages: DataFrame, recaptures: DataFrame) -> DataFrame:
    """Prices of each product URL in every capture that lists it, numbered in capture order.

    A capture is one version of a file; repeated rows count once, and the body
    in ``pages`` counts before that in ``recaptures``.  ``previous_price`` is
    the sale price of the capture before.
    """
    columns = ["source", "file_name", "category_key", "page", "captured_at", "body"]
    both = pages.select(*columns, F.lit(0).alias("_later")).union(recaptures.select(*columns, F.lit(1).alias("_later")))
    version = Window.partitionBy("source", "file_name", "captured_at").orderBy("_later", "body")
    captures = both.withColumn("_rn", F.row_number().over(version)).filter(F.col("_rn") == 1)
    listed = items_of_captures(captures.select(*columns))
    # One product has as many rows as its files have captures.
    order = Window.partitionBy("product_url").orderBy("captured_at", "file_name", "source")
    return listed.select(
        "product_url",
        F.row_number().over(order).cast("bigint").alias("seq"),
        "source",
        "file_name",
        "captured_at",
        "original_price",
        "sale_price",
        "sale_requirement",
        F.lag("sale_price").over(order).alias("previous_price"),
        "product_category",
    )


def price_history(pages: DataFrame, recaptures: DataFrame) -> DataFrame:
    """The rows of :func:`listed_prices` without the category."""
    return listed_prices(pages, recaptures).drop("product_category")


def loyalty_pricing(pages: DataFrame) -> DataFrame:
    """Billa prices of every candidate whose regular price is a JSON number."""
    items = billa_items(pages).filter(F.col("regular_is_number"))
    return items.select("file_name", "item_pos", "original_price", "sale_price", "sale_ppu", "sale_requirement")


def promotion_pricing(pages: DataFrame) -> DataFrame:
    """Tesco sale price, sale unit price and card requirement of every priced candidate."""
    items = tesco_items(pages).filter(F.col("original_price").isNotNull())
    return items.select("file_name", "item_pos", "sale_price", "sale_ppu", "sale_requirement")


def price_texts(pages: DataFrame) -> DataFrame:
    """Tesco candidates whose first-seller price is written as a JSON string."""
    items = tesco_items(pages).filter(J.is_string(F.col("price_raw")))
    return items.select("file_name", "item_pos", F.try_variant_get("price_raw", "$", "string").alias("text"))


def promotion_texts(pages: DataFrame) -> DataFrame:
    """The first promotion description of every Tesco candidate that has one."""
    items = tesco_items(pages).filter(F.col("promotion_text").isNotNull())
    return items.select("file_name", "item_pos", F.col("promotion_text").alias("text"))


def label_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_label``: the label of the product's category, else its key.

    A category matches when the source is equal and its code, reduced to
    letters, digits, ``-`` and ``_``, equals ``product_category``.  The
    category list is a menu of a few hundred rows; it is broadcast once its
    size has been checked.
    """
    labels = _category_keys(categories).select(
        F.col("source").alias("_src"), F.col("key").alias("_key"), F.col("label").alias("_label")
    )
    joined = products.join(
        broadcast_if_small(labels),
        (F.col("source") == F.col("_src")) & (F.col("product_category") == F.col("_key")),
        "left",
    )
    return joined.withColumn("category_label", F.coalesce(F.col("_label"), F.col("product_category"))).drop(
        "_src", "_key", "_label"
    )


def _category_keys(categories: DataFrame) -> DataFrame:
    """One row per (source, sanitised key): the first listed category with that key."""
    keyed = categories.withColumn("key", sanitise_key(F.col("code")))
    w = Window.partitionBy("source", "key").orderBy("position", "code", "label")
    return keyed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def category_keys(categories: DataFrame) -> DataFrame:
    """Distinct categories per source with their sanitised keys and menu positions."""
    return _category_keys(categories)
