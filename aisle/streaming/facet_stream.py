"""Filter lists of the search page, with counts, kept up to date while catalog records arrive.

A micro-batch counts the values of its own records.  Counts add up over
batches, so new records never cause a recount of old ones.  Every record must
land once, in any file and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle import config as C
from aisle.functions.text import nonempty
from aisle.operators.catalog import conform_catalog
from aisle.operators.search import present_allergens
from aisle.streaming.batches import read_batches, save_batches

RECORD_SCHEMA = "record_id long, source string, file_name string, pos int, record string"


def facet_counts(catalog: DataFrame) -> DataFrame:
    """``(part, value, records)``: how many records have each category, allergen and nutrient.

    Records without a category count as ``Other``; a value that a record holds
    several times counts once.
    """
    category = F.when(nonempty(F.col("product_category")), F.col("product_category")).otherwise(F.lit(C.OTHER_CATEGORY))
    nutrients = F.array_remove(F.map_keys("nutrition"), C.BASIS_KEY)
    values = F.create_map(
        F.lit("category"),
        F.array(category),
        F.lit("allergen"),
        F.array_distinct(F.array_compact(present_allergens(F.col("allergies")))),
        F.lit("nutrient"),
        F.coalesce(nutrients, F.array().cast("array<string>")),
    )
    listed = catalog.select(F.explode(values).alias("part", "values"))
    return listed.select("part", F.explode("values").alias("value")).groupBy("part", "value").agg(F.count("*").alias("records"))


def _combined(counts: DataFrame) -> DataFrame:
    return counts.groupBy("part", "value").agg(F.sum("records").alias("records"))


def track_facets(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Add the records of every file landed since the last run to the counts, then stop."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    save_batches(reader.parquet(landing_dir), lambda batch: facet_counts(conform_catalog(batch)), _combined, out_dir, checkpoint_dir)


def read_facets(spark: SparkSession, out_dir: str) -> DataFrame:
    """The filter lists so far: ``(part, value, records)``."""
    return _combined(read_batches(spark, out_dir))
