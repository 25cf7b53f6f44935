"""Reading the input tables of a capture folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "categories",
    "listing_pages",
    "detail_responses",
    "product_pages",
    "enrich_state",
    "catalog_records",
)


def table_path(base_dir: str, name: str) -> str:
    """Where a capture folder keeps an input table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))
