"""Jobs that run user-supplied Python through the extension points.

The functions here are examples of what a user writes for a retailer:
``results_page_items`` reads a listing page of the ``results[]`` shape, and
``detail_body_facts`` reads ingredients and allergens from a retailer detail
body that Spark has joined to each product.  Both are plain Python over one
page or one product; Spark distributes them.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle import config as C
from aisle.operators import details, enrich, extend
from aisle.plans.listing_jobs import products_of
from aisle.sources.tables import read_table


def results_page_items(doc, category: str):
    """Items of a page shaped ``{"results": [{name, slug, images, price}]}``, priced in cents."""
    for item in doc["results"]:
        price = item.get("price") or {}
        regular = (price.get("regular") or {}).get("value")
        loyalty = (price.get("loyalty") or {}).get("value")
        original = regular / 100 if isinstance(regular, (int, float)) and not isinstance(regular, bool) else None
        parents = item.get("parentCategories") or []
        first = parents[0] if parents and isinstance(parents[0], list) and parents[0] else None
        images = item.get("images") or []
        slug = item.get("slug")
        yield {
            "item_name": item.get("name"),
            "lookup_id": slug,
            "product_url": C.BILLA_PRODUCT_URL + slug if isinstance(slug, str) else None,
            "product_category": (first[0].get("name") or C.UNKNOWN_CATEGORY) if first else category,
            "image_url": images[0] if images and isinstance(images[0], str) else None,
            "original_price": original,
            "sale_price": loyalty / 100 if isinstance(loyalty, (int, float)) else original,
            "sale_requirement": C.BILLA_CARD if isinstance(loyalty, (int, float)) else None,
            "unit_code": (price.get("baseUnitLong") or "").lower() or None,
        }


def extract_with(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billa listing pages read by a user-style Python extractor, validated and deduplicated."""
    products, _ = extend.extract_with(read_table(spark, base_dir, "listing_pages"), C.BILLA, results_page_items)
    return products


def detail_body_facts(product: dict) -> dict:
    """Ingredients and allergens from the detail body joined to a product."""
    doc = json.loads(product["body"])
    info = doc.get("additionalInformation") or [{}]
    food = info[0].get("foodInformation") or {}
    names = [a for a in doc.get("allergens") or [] if a]
    names += [a.get("value1") for a in food.get("allergyAdvice") or [] if a.get("value1")]
    cleaned = sorted({n.strip()[:1].upper() + n.strip()[1:].lower() for n in names if n.strip()})
    text = (food.get("ingredientsText") or "").replace("<strong>", "").replace("</strong>", "").strip()
    return {"ingredients": text, "allergies": {C.CONTAINS: cleaned}}


def enrich_with(spark: SparkSession, base_dir: str, attempts: int = 3) -> DataFrame:
    """Billa products enriched by a user-style Python function over their detail bodies.

    Spark joins each product to the body of its final successful look-up; the
    function runs on executors with bounded retries, and products with no
    body, or whose body it cannot read, get the empty record.
    """
    responses = read_table(spark, base_dir, "detail_responses")
    bodies = details.final_bodies(responses, details.resolve_attempts(responses), C.BILLA).select(
        F.col("lookup_key").alias("billa_key"), F.col("doc").cast("string").alias("body")
    )
    keyed = enrich.derive_lookup_keys(products_of(spark, base_dir)).filter(F.col("source") == C.BILLA)
    with_body = keyed.select("product_url", "billa_key").join(bodies, "billa_key", "left")
    return extend.enrich_with(with_body, detail_body_facts, key="product_url", attempts=attempts)
