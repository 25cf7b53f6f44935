"""Jobs over saved catalog files (``catalog_records.parquet`` of a folder):
scanning, conforming, combining sources and writing JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from aisle.operators import catalog
from aisle.session import new_output_dir, output_root
from aisle.sources.tables import read_table, table_path

# Column types of a conformed catalog, as written to and read from JSON lines.
CONFORMED_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("source", StringType()),
        StructField("source_rank", IntegerType()),
        StructField("file_name", StringType()),
        StructField("pos", IntegerType()),
        StructField("item_name", StringType()),
        StructField("product_category", StringType()),
        StructField("image_url", StringType()),
        StructField("price", DoubleType()),
        StructField("original_price", DoubleType()),
        StructField("sale_price", DoubleType()),
        StructField("sale_requirement", StringType()),
        StructField("ingredients", StringType()),
        StructField("nutrition", MapType(StringType(), StringType())),
        StructField("allergies", MapType(StringType(), ArrayType(StringType()))),
        StructField("original_ppu", DoubleType()),
        StructField("sale_ppu", DoubleType()),
        StructField("unit_code", StringType()),
        StructField("product_url", StringType()),
        StructField("gtin", StringType()),
    ]
)


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalog_records")


def conformed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The conformed catalog of a folder as a plan over its saved records."""
    return catalog.conform_catalog(_records(spark, base_dir))


# Conformed catalogs already written in this application: input folder, state
# of its files and output root -> Parquet folder.
_STORED: dict[tuple, str] = {}


def _file_state(spark: SparkSession, base_dir: str) -> tuple:
    """Number of the saved catalog's files and a sum over their names, sizes and times; any change shows in it."""
    # Without their content, files are listed and not read.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(base_dir, "catalog_records"))
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count("*"), F.sum(state)).first())


def stored_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The conformed catalog of a folder, written once as Parquet and read back.

    Searching is many small reads of one catalog.  Conforming parses every
    JSON record, so it is done once for each state of the input files; searches
    then scan a typed, columnar table where filters reach the Parquet reader
    and only the columns a search uses are read.  Writing the table also cuts
    the lineage: a lost executor re-reads Parquet instead of re-parsing JSON.
    """
    state = _file_state(spark, base_dir)
    key = (spark.sparkContext.applicationId, base_dir.rstrip("/"), state, output_root(spark))
    path = _STORED.get(key)
    if path is None:
        path = new_output_dir(spark, "conformed_catalog")
        conformed(spark, base_dir).select(*CONFORMED_SCHEMA.fieldNames()).write.mode(
            "errorifexists"
        ).parquet(path)
        _STORED[key] = path
    return spark.read.parquet(path)


def scan_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per stored product record that is a JSON object."""
    return catalog.scan_catalog(_records(spark, base_dir))


def conform_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved product records of every shape in one catalog schema."""
    return conformed(spark, base_dir).select(*catalog.CONFORMED_COLUMNS)


def union_sources(spark: SparkSession, base_dir: str, source: str = "all") -> DataFrame:
    """Records of one source, or of all in menu order, with their 1-based position."""
    out = catalog.union_sources(_records(spark, base_dir), source)
    return out.select("position", "record_id", "source", "source_rank")


def write_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the conformed catalog as UTF-8 JSON lines, replacing the folder; return it read back."""
    out = out_dir or new_output_dir(spark, "catalog_json")
    catalog.write_catalog(conformed(spark, base_dir).select(*CONFORMED_SCHEMA.fieldNames()), out)
    back = catalog.read_written_catalog(spark, out, CONFORMED_SCHEMA)
    return back.select("record_id", "item_name", "price")


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """A folder written by :func:`write_catalog`, with every conformed column."""
    return catalog.read_written_catalog(spark, path, CONFORMED_SCHEMA)



# Reference SQL (DuckDB) of scan_catalog: records that are JSON objects, and
# whether any of the name fields is a non-empty string.
SCAN_CATALOG_SQL = r"""
SELECT
    record_id, source, file_name, pos,
    coalesce(
        (json_type(record, '$.item_name') = 'VARCHAR' AND length(json_extract_string(record, '$.item_name')) > 0)
        OR (json_type(record, '$.name') = 'VARCHAR' AND length(json_extract_string(record, '$.name')) > 0)
        OR (json_type(record, '$.title') = 'VARCHAR' AND length(json_extract_string(record, '$.title')) > 0),
        false) AS has_name
FROM catalog_records
WHERE json_valid(record) AND json_type(record) = 'OBJECT'
"""

# Reference SQL of union_sources for all sources: every scanned record of a
# known source numbered in menu order, file name and position.
UNION_SOURCES_SQL = r"""
WITH scanned AS (
    SELECT record_id, source, file_name, pos, CASE source WHEN 'tesco' THEN 0 WHEN 'billa' THEN 1 END AS source_rank
    FROM catalog_records
    WHERE json_valid(record) AND json_type(record) = 'OBJECT'
)
SELECT
    row_number() OVER (ORDER BY source_rank, file_name, pos, record_id) AS position,
    record_id, source, CAST(source_rank AS INTEGER) AS source_rank
FROM scanned
WHERE source_rank IS NOT NULL
"""

# The scalar columns of the conformed catalog in DuckDB SQL, for the reference
# SQL of the searches: names, categories and prices from their alternative
# fields, and whether the record has a nutrition object and allergen kinds.
CONFORMED_FIELDS_SQL = r"""
WITH parsed AS (
    SELECT
        record_id, source, file_name, pos, record,
        CASE WHEN coalesce(json_type(record, '$.allergies'), 'NULL') <> 'NULL'
             THEN json_extract(record, '$.allergies') ELSE json_extract(record, '$.allergens') END AS allergy_json
    FROM catalog_records
    WHERE json_valid(record) AND json_type(record) = 'OBJECT'
), fields AS (
    SELECT
        record_id,
        source,
        CASE source WHEN 'tesco' THEN 0 WHEN 'billa' THEN 1 END AS source_rank,
        file_name,
        pos,
        coalesce(
            CASE WHEN json_type(record, '$.item_name') = 'VARCHAR' THEN nullif(json_extract_string(record, '$.item_name'), '') END,
            CASE WHEN json_type(record, '$.name') = 'VARCHAR' THEN nullif(json_extract_string(record, '$.name'), '') END,
            CASE WHEN json_type(record, '$.title') = 'VARCHAR' THEN nullif(json_extract_string(record, '$.title'), '') END
        ) AS item_name,
        coalesce(
            CASE WHEN json_type(record, '$.product_category') = 'VARCHAR'
                 THEN nullif(json_extract_string(record, '$.product_category'), '') END,
            CASE WHEN json_type(record, '$.category') = 'VARCHAR'
                 THEN nullif(json_extract_string(record, '$.category'), '') END
        ) AS product_category,
        TRY_CAST(json_extract_string(record, '$.price') AS DOUBLE) AS stored_price,
        TRY_CAST(json_extract_string(record, '$.original_price') AS DOUBLE) AS original_price,
        TRY_CAST(json_extract_string(record, '$.sale_price') AS DOUBLE) AS sale_price,
        json_extract_string(record, '$.sale_requirement') AS sale_requirement,
        json_extract_string(record, '$.ingredients') AS ingredients,
        coalesce(json_type(record, '$.nutrition') = 'OBJECT', false) AS has_nutrition,
        CASE json_type(allergy_json)
            WHEN 'ARRAY' THEN true
            WHEN 'OBJECT' THEN coalesce(list_bool_or(list_transform(
                json_keys(allergy_json), lambda k: json_type(allergy_json, '$."' || k || '"') = 'ARRAY')), false)
            ELSE false
        END AS has_allergy_kinds
    FROM parsed
)
SELECT *, coalesce(stored_price, sale_price, original_price) AS price FROM fields
"""
