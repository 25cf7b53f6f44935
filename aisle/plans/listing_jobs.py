"""Listing jobs over a capture folder: each takes a session and the folder of
input tables and returns the job's result as a DataFrame.

The folder holds ``listing_pages.parquet`` and ``categories.parquet``.  Jobs
that the catalog pipeline persists (products and their rejects, landed raw
pages) write their tables under the session's output folder and return the
table as read back, so later stages start from the written files rather than
from the whole parsing lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle import config as C
from aisle.functions.numbers import extract_price, parse_price_text
from aisle.functions.text import sanitise_key
from aisle.operators import capture, listings
from aisle.operators.enrich import derive_lookup_keys
from aisle.session import checkpointed, new_output_dir
from aisle.sources.listing_files import scan_raw_pages as scan_files
from aisle.sources.tables import read_table

# Column order of an extracted product table.
PRODUCT_COLUMNS = listings.PRODUCT_COLUMNS


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listing_pages")


def write_products(spark: SparkSession, pages: DataFrame, source: str, out_dir: str | None = None) -> DataFrame:
    """Extract one source's products, write them and their rejects, return the products.

    ``out_dir`` receives ``products/`` and ``rejects/`` as Parquet; a new
    folder under the session's output folder is used when it is not given.
    Products and rejects come from one classification of the candidates,
    saved in the checkpoint folder for the two writes, so each page is parsed
    once.
    """
    out = out_dir or new_output_dir(spark, f"{source}_products")
    items = checkpointed(listings.candidates(pages, (source,)))
    valid = items.filter(F.col("reason").isNull()).select(*PRODUCT_COLUMNS)
    rejects = items.filter(F.col("reason").isNotNull()).select("source", "file_name", "item_pos", "reason")
    listings.dedup_products(valid).write.mode("overwrite").parquet(f"{out}/products")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/products")


def extract_billa_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billa listing pages to one validated product per URL, with loyalty-card prices."""
    return write_products(spark, _pages(spark, base_dir), C.BILLA)


def extract_tesco_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tesco listing pages to one validated product per URL, with Clubcard prices and barcode."""
    return write_products(spark, _pages(spark, base_dir), C.TESCO)


def products_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated products of both sources, computed without writing."""
    return listings.all_products(_pages(spark, base_dir))


def listing_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected listing item and unreadable page of both sources, written as a quarantine table."""
    out = new_output_dir(spark, "listing_rejects")
    listings.listing_rejects(_pages(spark, base_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def validate_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each candidate item of both sources with whether it is valid and the first failed rule."""
    return listings.validate_products(_pages(spark, base_dir))


def dedup_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first valid listing row per source and URL, with its file, position and sale price."""
    items = listings.candidates(_pages(spark, base_dir)).filter(F.col("reason").isNull())
    return listings.dedup_products(items).select("source", "product_url", "file_name", "item_pos", "sale_price")


def dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid items, unique products and skipped duplicates per source."""
    return listings.dedup_report(_pages(spark, base_dir))


def loyalty_pricing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prices of every Billa listing item with a numeric regular price."""
    return listings.loyalty_pricing(_pages(spark, base_dir))


def promotion_pricing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale prices, sale unit prices and card requirements of priced Tesco items."""
    return listings.promotion_pricing(_pages(spark, base_dir))


def parse_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tesco prices written as text, read as numbers (null when unreadable)."""
    texts = listings.price_texts(_pages(spark, base_dir))
    return texts.select("file_name", "item_pos", "text", parse_price_text(F.col("text")).alias("value"))


def extract_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first amount in crowns found in each Tesco promotion text."""
    texts = listings.promotion_texts(_pages(spark, base_dir))
    return texts.select("file_name", "item_pos", "text", extract_price(F.col("text")).alias("value"))


def trim_page_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages of each category captured before the run ended."""
    return capture.trim_page_runs(_pages(spark, base_dir))


def scan_raw_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captured listing files with their category, page number and readability."""
    return scan_files(_pages(spark, base_dir))


def land_raw_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land pages for replay, partitioned by source and category key; return what was landed."""
    out = new_output_dir(spark, "raw_pages")
    capture.land_raw_pages(_pages(spark, base_dir), out)
    landed = capture.read_landed_pages(spark, out)
    return landed.select("source", "category_key", "page", "file_name", "body", "captured_at")


def resume_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and category, the page an interrupted capture resumes from."""
    categories = read_table(spark, base_dir, "categories")
    return capture.resume_points(_pages(spark, base_dir), categories)


def capture_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category, whether its capture is complete and which pages to capture again."""
    return capture.capture_completeness(_pages(spark, base_dir))


def price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product URL, its prices in every capture of its listing files, oldest first."""
    return listings.price_history(_pages(spark, base_dir), read_table(spark, base_dir, "listing_recaptures"))


def label_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with the display label of their category, or the key when none is known."""
    categories = read_table(spark, base_dir, "categories")
    labelled = listings.label_categories(products_of(spark, base_dir), categories)
    return labelled.select("source", "product_url", "product_category", "category_label")


def derive_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product id, retailer detail key and digits-only barcode of every product."""
    keyed = derive_lookup_keys(products_of(spark, base_dir))
    return keyed.select("product_id", "source", "billa_key", "tesco_key", "barcode")


# Reference SQL (DuckDB, tables as views under their names) of scan_raw_pages:
# the last capture of each file, its category and page from the name, and
# whether the body is a JSON object or array.
SCAN_RAW_PAGES_SQL = r"""
WITH latest AS (
    SELECT source, file_name, body
    FROM (
        SELECT *, row_number() OVER (PARTITION BY source, file_name ORDER BY captured_at DESC) AS rn
        FROM listing_pages
    )
    WHERE rn = 1
), named AS (
    SELECT source, file_name, body, regexp_replace(file_name, '\.json$', '') AS stem FROM latest
)
SELECT
    source,
    file_name,
    CASE WHEN contains(stem, '_page_') THEN regexp_extract(stem, '^(.*)_page_', 1) ELSE stem END AS category,
    TRY_CAST(NULLIF(regexp_extract(stem, '_page_([0-9]+)$', 1), '') AS INTEGER) AS page,
    coalesce(json_valid(body) AND json_type(body) IN ('OBJECT', 'ARRAY'), false) AS readable
FROM named
"""

# Reference SQL of resume_capture: per source, the category with the greatest
# menu position that has a saved page resumes after its last page; later
# categories start from page 0.
RESUME_CAPTURE_SQL = r"""
WITH cats AS (
    SELECT source, position, code, regexp_replace(code, '[^\p{L}\p{Nd}_-]', '', 'g') AS category_key
    FROM categories
), saved AS (
    SELECT c.source, c.position, max(p.page) AS last_page
    FROM listing_pages p JOIN cats c ON p.source = c.source AND p.category_key = c.category_key
    GROUP BY c.source, c.position
), checkpoint AS (
    SELECT source, max(position) AS position FROM saved GROUP BY source
)
SELECT
    c.source,
    c.position,
    c.code,
    CAST(CASE WHEN k.position IS NOT NULL AND c.position = k.position THEN s.last_page + 1 ELSE 0 END AS INTEGER)
        AS next_page
FROM cats c
LEFT JOIN checkpoint k ON c.source = k.source
LEFT JOIN saved s ON s.source = c.source AND s.position = c.position
WHERE k.position IS NULL OR c.position >= k.position
"""

# Reference SQL of trim_page_runs: per category, pages before the first page
# that stops the run (unreadable, no envelope, no results), below the page
# limit, and for Tesco no page after the one that reaches the total count.
TRIM_PAGE_RUNS_SQL = r"""
WITH latest AS (
    SELECT source, category_key, page, file_name, body
    FROM (
        SELECT *, row_number() OVER (PARTITION BY source, file_name ORDER BY captured_at DESC) AS rn
        FROM listing_pages
    )
    WHERE rn = 1
), parsed AS (
    SELECT *, coalesce(json_valid(body), false) AS ok FROM latest
), flags AS (
    SELECT
        source, category_key, page, file_name,
        CASE WHEN source = 'billa' THEN
            NOT (ok AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
                 AND json_array_length(body, '$.results') > 0)
        ELSE
            NOT (ok AND json_type(body) = 'ARRAY' AND json_type(body, '$[0].data.category.results') = 'ARRAY'
                 AND json_array_length(body, '$[0].data.category.results') > 0)
        END AS stops,
        CASE WHEN source = 'tesco' AND ok AND json_type(body) = 'ARRAY'
                  AND coalesce(json_array_length(body, '$[0].data.category.results'), 0) > 0 THEN
            coalesce(CASE WHEN json_type(body, '$[0].data.category.pageInformation.totalCount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                          THEN CAST(json_extract_string(body, '$[0].data.category.pageInformation.totalCount') AS DOUBLE) END, 0)
            <= (page + 1) * coalesce(
                nullif(
                    CASE
                        WHEN json_type(body, '$[0].data.category.pageInformation.count') IS NULL
                            THEN json_array_length(body, '$[0].data.category.results')
                        WHEN json_type(body, '$[0].data.category.pageInformation.count') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                            THEN CAST(json_extract_string(body, '$[0].data.category.pageInformation.count') AS DOUBLE)
                    END,
                    0),
                1000)
        ELSE false END AS reaches
    FROM parsed
), limits AS (
    SELECT source, category_key,
           least(coalesce(min(page) FILTER (WHERE stops), 2147483647),
                 coalesce(min(page) FILTER (WHERE reaches) + 1, 2147483647)) AS stop
    FROM flags
    GROUP BY source, category_key
)
SELECT f.source, f.category_key, f.page, f.file_name
FROM flags f JOIN limits l ON f.source = l.source AND f.category_key = l.category_key
WHERE f.page < l.stop AND f.page <= 499
"""

# Reference SQL of land_raw_pages: the last capture of each page, named from
# its sanitised category key and page, kept up to the end of its run.
LAND_RAW_PAGES_SQL = rf"""
WITH latest AS (
    SELECT *
    FROM (
        SELECT *, row_number() OVER (PARTITION BY source, category_key, page ORDER BY captured_at DESC) AS rn
        FROM listing_pages
    )
    WHERE rn = 1
), kept AS ({TRIM_PAGE_RUNS_SQL})
SELECT
    l.source,
    regexp_replace(l.category_key, '[^\p{{L}}\p{{Nd}}_-]', '', 'g') AS category_key,
    l.page,
    regexp_replace(l.category_key, '[^\p{{L}}\p{{Nd}}_-]', '', 'g') || '_page_' || CAST(l.page AS VARCHAR) || '.json'
        AS file_name,
    l.body,
    l.captured_at
FROM latest l
SEMI JOIN kept k ON l.source = k.source AND l.category_key = k.category_key AND l.page = k.page
"""
