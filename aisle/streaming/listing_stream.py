"""Incremental ingestion of listing pages with Structured Streaming.

Every micro-batch extracts and validates the items of its pages and saves the
earliest row of each product URL among them.  Merging batches and reading the
table keep the earliest row of all, so the first capture of a URL wins, in whatever
batches the pages came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aisle.operators import listings
from aisle.streaming.batches import landed_pages, read_batches, save_batches

OUTPUT_COLUMNS = [*listings.PRODUCT_COLUMNS, "captured_at"]


def _earliest(items: DataFrame) -> DataFrame:
    """One row per source and URL: the earliest capture, then the least file name and item position."""
    w = Window.partitionBy("source", "product_url").orderBy("captured_at", "file_name", "item_pos")
    first = items.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return first.select(*OUTPUT_COLUMNS)


def first_arrivals(pages: DataFrame) -> DataFrame:
    """Valid items of a set of page rows, one per source and URL: the earliest capture wins."""
    return _earliest(listings.candidates(pages, latest=False).filter(F.col("reason").isNull()))


def ingest_listings(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append the products of every page file landed since the last run, then stop."""
    pages = landed_pages(spark, landing_dir, max_files_per_trigger)
    save_batches(pages, first_arrivals, _earliest, out_dir, checkpoint_dir)


def read_products(spark: SparkSession, out_dir: str) -> DataFrame:
    """The products that the stream has found so far, one row per source and URL."""
    return _earliest(read_batches(spark, out_dir))
