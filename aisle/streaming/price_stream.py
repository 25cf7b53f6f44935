"""Latest and lowest price of every product, kept from a stream of listing captures.

Captures may arrive late, repeated, in any order and in any batches.  The
stream's state remembers which captures it has seen, by file and time alone, so
a copy that comes in a later batch changes nothing.  Each micro-batch appends
one summary per product: number of captures, latest price and lowest price.
Such summaries combine in any order, which is how the price table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.operators import listings
from aisle.streaming.batches import landed_pages, read_batches, save_batches


def summarise_prices(captures: DataFrame) -> DataFrame:
    """One row per product URL over a set of different captures."""
    return (
        listings.items_of_captures(captures)
        .groupBy("product_url")
        .agg(
            F.count("*").alias("captures"),
            F.max(F.struct("captured_at", "file_name", "sale_price")).alias("last"),
            F.min(F.struct("sale_price", "captured_at")).alias("lowest"),
        )
    )


def _combined(summaries: DataFrame) -> DataFrame:
    """One summary per product URL from those of different captures."""
    return summaries.groupBy("product_url").agg(
        F.sum("captures").alias("captures"), F.max("last").alias("last"), F.min("lowest").alias("lowest")
    )


def track_prices(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Bring the price table up to date with every capture landed since the last run, then stop."""
    pages = landed_pages(spark, landing_dir, max_files_per_trigger)
    captures = pages.dropDuplicates(["source", "file_name", "captured_at"])
    save_batches(captures, summarise_prices, _combined, out_dir, checkpoint_dir)


def read_prices(spark: SparkSession, out_dir: str) -> DataFrame:
    """The price table: each product's captures, latest price and lowest price, and since when it is the lowest."""
    return _combined(read_batches(spark, out_dir)).select(
        "product_url",
        "captures",
        F.col("last.sale_price").alias("last_price"),
        F.col("last.captured_at").alias("last_seen"),
        F.col("lowest.sale_price").alias("lowest_price"),
        F.col("lowest.captured_at").alias("lowest_since"),
        (F.col("last.sale_price") == F.col("lowest.sale_price")).alias("at_lowest"),
    )
