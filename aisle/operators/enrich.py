"""Attaching detail facts to products, and the append-only enrichment state.

All joins here are equi-joins on a product key.  Neither side has a proven
size bound (both grow with the catalog), so Spark and AQE choose between a
broadcast and a sort-merge join at run time; AQE's skew handling splits a
product-side partition when one key (say, one barcode shared by many
products) is hot, since the facts side has one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aisle import config as C
from aisle.functions.text import first_nonempty
from aisle.operators.details import billa_facts, empty_allergies, empty_nutrition, off_facts


def derive_lookup_keys(products: DataFrame) -> DataFrame:
    """Add the product id, Billa detail key, Tesco key and digits-only barcode.

    The Billa key is the text after the URL's last hyphen with a hyphen after
    its first two characters (``...-12345678`` gives ``12-345678``); the
    Tesco key is the last non-empty path segment; the barcode is the GTIN
    with every non-digit removed, with no padding.
    """
    cols = set(products.columns)
    ids = [F.col(c) for c in ("product_url", "url", "id") if c in cols]
    url = F.col("product_url")
    tail = F.substring_index(url, "-", -1)
    digits = F.regexp_replace(F.col("gtin"), "[^0-9]", "")
    return products.select(
        "*",
        first_nonempty(*ids).alias("product_id"),
        F.when(
            F.col("source") == C.BILLA,
            F.concat(F.substring(tail, 1, 2), F.lit("-"), F.substring(tail, 3, 1 << 30)),
        ).alias("billa_key"),
        F.when(F.col("source") == C.TESCO, F.regexp_extract(url, r"([^/]+)/*$", 1)).alias("tesco_key"),
        F.nullif(digits, F.lit("")).alias("barcode"),
    )


def _status_of_miss(outcome: Column) -> Column:
    """Status of a product whose look-up gave no usable body."""
    return (
        F.when(outcome.isNull() | (outcome == "not_found"), F.lit("not_found"))
        .when(outcome == "retry", F.lit("pending"))
        .otherwise(F.lit("error"))
    )


def enrich_by_product_key(products: DataFrame, responses: DataFrame, resolved: DataFrame) -> DataFrame:
    """Billa products with retailer details joined on the key taken from the URL.

    One row per product.  A successful, parsable response gives the nutrition
    map, ``{'Obsahuje': allergens}`` and the ingredients; an extraction error
    gives the empty record with status ``error``.  A miss gives the empty
    record with ``not_found`` (no match or 404), ``error`` (error, gave up or
    an unparsable body) or ``pending`` (still to be retried).
    """
    keyed = products.filter(F.col("source") == C.BILLA)
    outcomes = resolved.filter(F.col("provider") == C.BILLA).select(
        F.col("lookup_key").alias("_key"), F.col("outcome").alias("_outcome")
    )
    facts = billa_facts(responses, resolved).select(
        F.col("lookup_key").alias("_fkey"),
        F.col("nutrition").alias("_nutrition"),
        F.col("allergens").alias("_allergens"),
        F.col("ingredients").alias("_ingredients"),
        F.col("status").alias("_status"),
    )
    joined = keyed.join(outcomes, keyed["billa_key"] == outcomes["_key"], "left").join(
        facts, F.col("billa_key") == F.col("_fkey"), "left"
    )
    found = F.col("_status") == "ok"
    return joined.select(
        *[c for c in keyed.columns],
        F.when(found, F.col("_nutrition")).otherwise(empty_nutrition()).alias("nutrition"),
        F.when(found, F.create_map(F.lit(C.CONTAINS), F.col("_allergens")))
        .otherwise(empty_allergies())
        .alias("allergies"),
        F.when(found, F.col("_ingredients")).alias("ingredients"),
        F.when(found, F.lit("ok"))
        .when(F.col("_status") == "error", F.lit("error"))
        .when(F.col("_outcome") == "ok", F.lit("error"))
        .otherwise(_status_of_miss(F.col("_outcome")))
        .alias("enrich_status"),
    )


def enrich_by_barcode(products: DataFrame, responses: DataFrame, resolved: DataFrame) -> DataFrame:
    """Tesco products with barcode-database facts joined on the digits-only barcode.

    One row per product.  No barcode gives empty contains and may-contain
    lists with status ``no_key``.  A found product gives the nutrition map,
    both allergen lists and the ingredients, with an empty nutrition map where
    a nutriment is not a number; a response with database status
    other than 1, a 404 or no match gives the empty record with
    ``not_found``; errors give ``error`` and open retries ``pending``.
    """
    keyed = products.filter(F.col("source") == C.TESCO)
    outcomes = resolved.filter(F.col("provider") == C.OFF).select(
        F.col("lookup_key").alias("_key"), F.col("outcome").alias("_outcome")
    )
    facts = off_facts(responses, resolved).select(
        F.col("lookup_key").alias("_fkey"),
        F.col("nutrition").alias("_nutrition"),
        F.col("contains").alias("_contains"),
        F.col("may_contain").alias("_may"),
        F.col("ingredients").alias("_ingredients"),
        F.col("found").alias("_found"),
    )
    # Products without a barcode match nothing; a key of their own keeps them
    # from meeting in one task.
    key = F.coalesce(F.col("barcode"), F.concat(F.lit("none: "), F.col("product_url")))
    joined = keyed.withColumn("_barcode", key).join(outcomes, F.col("_barcode") == F.col("_key"), "left")
    joined = joined.join(facts, F.col("_barcode") == F.col("_fkey"), "left")
    no_key = F.col("barcode").isNull()
    ok = F.coalesce(F.col("_found"), F.lit(False))
    no_key_allergies = F.create_map(
        F.lit(C.CONTAINS), F.array().cast("array<string>"), F.lit(C.MAY_CONTAIN), F.array().cast("array<string>")
    )
    return joined.select(
        *[c for c in keyed.columns],
        F.when(ok, F.col("_nutrition")).otherwise(empty_nutrition()).alias("nutrition"),
        F.when(ok, F.create_map(F.lit(C.CONTAINS), F.col("_contains"), F.lit(C.MAY_CONTAIN), F.col("_may")))
        .when(no_key, no_key_allergies)
        .otherwise(empty_allergies())
        .alias("allergies"),
        F.when(ok, F.col("_ingredients")).alias("ingredients"),
        F.when(no_key, F.lit("no_key"))
        .when(ok, F.lit("ok"))
        .when(F.col("_fkey").isNotNull(), F.lit("not_found"))
        .when(F.col("_outcome") == "ok", F.lit("error"))
        .otherwise(_status_of_miss(F.col("_outcome")))
        .alias("enrich_status"),
    )


# Digits of the longest barcode (GTIN-14); shorter ones are equal to those with leading zeros.
BARCODE_DIGITS = 14


def _padded(code: Column) -> Column:
    return F.when(F.length(code) < BARCODE_DIGITS, F.lpad(code, BARCODE_DIGITS, "0")).otherwise(code)


def enrich_by_padded_barcode(products: DataFrame, responses: DataFrame, resolved: DataFrame) -> DataFrame:
    """As :func:`enrich_by_barcode`, with barcodes that differ in leading zeros alone held equal.

    ``matched_key`` is the database's form of the barcode: the same form if it
    has that, else the least as text.  ``match`` is ``exact``, ``padded``,
    ``none`` or ``no_key``.
    """
    looked_up = resolved.filter(F.col("provider") == C.OFF).groupBy(_padded(F.col("lookup_key")).alias("_padded"))
    # A barcode has at most one form for each number of leading zeros.
    forms = looked_up.agg(F.sort_array(F.collect_set("lookup_key")).alias("_forms"))
    own = products.filter(F.col("source") == C.TESCO).withColumn("own_barcode", F.col("barcode"))
    key = F.coalesce(_padded(F.col("barcode")), F.concat(F.lit("none: "), F.col("product_url")))
    joined = own.withColumn("_code", key).join(forms, F.col("_code") == F.col("_padded"), "left")
    exact = F.coalesce(F.array_contains("_forms", F.col("barcode")), F.lit(False))
    matched = F.when(exact, F.col("barcode")).otherwise(F.get("_forms", F.lit(0)))
    keyed = joined.select(
        *[c for c in own.columns if c != "barcode"],
        F.coalesce(matched, F.col("barcode")).alias("barcode"),
        matched.alias("matched_key"),
        F.when(F.col("barcode").isNull(), "no_key")
        .when(exact, "exact")
        .when(matched.isNotNull(), "padded")
        .otherwise("none")
        .alias("match"),
    )
    found = enrich_by_barcode(keyed, responses, resolved)
    return found.withColumn("barcode", F.col("own_barcode")).drop("own_barcode")


def latest_state(state: DataFrame) -> DataFrame:
    """The last saved record per product id: greatest batch, then greatest position.

    Records without a product id are dropped.  A product saved in very many
    batches is thinned out by the partial group-limit before the shuffle.
    """
    kept = state.filter(F.length("product_id") > 0)
    w = Window.partitionBy("product_id").orderBy(F.col("batch_id").desc(), F.col("pos").desc())
    return kept.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def best_state(state: DataFrame) -> DataFrame:
    """The saved record that counts for each product id: the last ``ok`` one, else the last.

    So a look-up that fails later never hides details found before.
    """
    found = F.coalesce(F.col("enrich_status") == "ok", F.lit(False)).cast("int")
    w = Window.partitionBy("product_id").orderBy(found.desc(), F.col("batch_id").desc(), F.col("pos").desc())
    kept = state.filter(F.length("product_id") > 0)
    return kept.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def pending_products(keyed: DataFrame, state: DataFrame) -> DataFrame:
    """Products with an id that appears in no saved state record, of any batch or status."""
    # Distinct first: the map-side partial aggregation collapses a product saved
    # in very many batches, so its copies never meet in one task.
    saved = state.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    return keyed.filter(F.length("product_id") > 0).join(saved, "product_id", "left_anti")


def merge_enriched(products: DataFrame, latest: DataFrame) -> DataFrame:
    """Each product with its latest saved enrichment, or the empty record as ``pending``.

    Listing columns (prices included) stay as extracted; saved records of
    products that are no longer listed do not appear.
    """
    saved = latest.select(
        F.col("product_id").alias("_pid"),
        F.col("ingredients").alias("_ingredients"),
        F.col("nutrition").alias("_nutrition"),
        F.col("allergies").alias("_allergies"),
        F.col("enrich_status").alias("_status"),
        F.col("batch_id").alias("_batch"),
    )
    joined = products.join(saved, products["product_url"] == saved["_pid"], "left")
    matched = F.col("_pid").isNotNull()
    return joined.select(
        *products.columns,
        F.when(matched, F.col("_ingredients")).alias("ingredients"),
        F.when(matched, F.col("_nutrition")).otherwise(empty_nutrition()).alias("nutrition"),
        F.when(matched, F.col("_allergies")).otherwise(empty_allergies()).alias("allergies"),
        F.when(matched, F.col("_status")).otherwise(F.lit("pending")).alias("enrich_status"),
        F.col("_batch").alias("batch_id"),
    )
