"""Saved catalogs: scanning product records, conforming their shapes, unions and writing.

Catalog files written by older and newer versions of the jobs disagree on
field names and shapes (``name`` or ``title`` for ``item_name``, flat allergen
lists, English nutrition keys with ``{value, unit}`` objects).  The search
works on one conformed schema, produced here by native expressions only: each
record is parsed once into a variant for typed access, and the allergen part
once more as JSON text so that its kinds keep the order they were written in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aisle import config as C
from aisle.functions import json as J
from aisle.functions.text import first_nonempty
from aisle.session import checkpointed

# Order columns of a catalog: menu order of the source, then file and position.
ORDER_COLUMNS = ("source_rank", "file_name", "pos")

CONFORMED_COLUMNS = (
    "record_id",
    "source",
    "source_rank",
    "file_name",
    "pos",
    "item_name",
    "product_category",
    "image_url",
    "price",
    "original_price",
    "sale_price",
    "sale_requirement",
    "ingredients",
    "nutrition",
    "allergies",
)


def source_rank(source: Column) -> Column:
    """Menu order of a source: Tesco 0, Billa 1, anything else null."""
    rank = F.lit(None).cast("int")
    for name, r in sorted(C.SOURCE_RANK.items(), key=lambda kv: kv[1], reverse=True):
        rank = F.when(source == name, F.lit(r)).otherwise(rank)
    return rank


def _parsed(records: DataFrame) -> DataFrame:
    """Records whose text is a JSON object, with the parsed variant in ``doc``.

    The object test looks at the first character of text that parsed, which
    costs nothing next to walking the document for its type.
    """
    parsed = records.withColumn("doc", F.try_parse_json("record"))
    return parsed.filter(J.is_object_text(F.col("record"), F.col("doc")))


def _name(doc: Column) -> Column:
    return first_nonempty(*[J.text(J.get(doc, f"$.{f}")) for f in ("item_name", "name", "title")])


def scan_catalog(records: DataFrame) -> DataFrame:
    """One row per stored record that is a JSON object, in file order columns.

    ``has_name`` tells whether any of ``item_name``, ``name`` or ``title`` is a
    non-empty string.  Repeated records at different positions stay apart.
    """
    return _parsed(records).select(
        "record_id",
        "source",
        "file_name",
        "pos",
        F.coalesce(_name(F.col("doc")).isNotNull(), F.lit(False)).alias("has_name"),
    )


def js_number_text(x: Column) -> Column:
    """A number as a browser prints it: whole values without a fraction."""
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(1e21))
    return F.when(whole, x.cast("decimal(38,0)").cast("string")).otherwise(x.cast("string"))


def _value_text(v: Column) -> Column:
    """A stored nutrient value as display text.

    Text stays as it is; ``{value, unit}`` becomes the value, a space and the
    unit; a bare number is printed as the browser prints it.
    """
    number = J.get(v, "$", "double")
    inner = J.get(v, "$.value")
    inner_text = F.when(J.is_string(inner), J.text(inner)).otherwise(js_number_text(J.get(inner, "$", "double")))
    return (
        F.when(J.is_string(v), J.text(v))
        .when(
            J.jtype(v).startswith("OBJECT") & J.present(inner),
            F.concat(inner_text, F.lit(" "), F.coalesce(J.get(v, "$.unit", "string"), F.lit(""))),
        )
        .when(J.is_number(v), js_number_text(number))
        .otherwise(J.get(v, "$", "string"))
    )


def _czech_key(k: Column) -> Column:
    """English nutrition keys of older writers to their Czech labels."""
    mapped = F.lit(None).cast("string")
    pairs = list(C.ENGLISH_NUTRIENTS.items()) + [(C.ENGLISH_BASIS_KEY, C.BASIS_KEY)]
    for english, czech in pairs:
        mapped = F.when(k == english, F.lit(czech)).otherwise(mapped)
    return F.coalesce(mapped, k)


def _last_per_key(entries: Column) -> Column:
    """Map entries with one entry per key, the last written one winning."""

    def unique_from_here(e, i):
        later = F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1)))
        return ~F.exists(later, lambda x: x["key"] == e["key"])

    return F.filter(entries, unique_from_here)


def nutrition_entries(raw: Column) -> Column:
    """Stored nutrition entries with Czech keys and display text, in written order."""
    return F.transform(
        F.map_entries(raw),
        lambda e: F.struct(_czech_key(e["key"]).alias("key"), _value_text(e["value"]).alias("value")),
    )


def nutrition_map(raw: Column, entries: Column) -> Column:
    """Nutrition as ``map<string,string>``; null stays null, ``{}`` stays ``{}``.

    ``entries`` should be a column of :func:`nutrition_entries`: the last-key
    rule looks at the whole list once per entry.
    """
    kept = F.filter(_last_per_key(entries), lambda e: e["value"].isNotNull())
    return F.when(raw.isNotNull(), F.map_from_entries(kept).cast("map<string,string>"))


def _kind_name(k: Column) -> Column:
    named = F.lit(None).cast("string")
    for english, czech in C.KIND_NAMES.items():
        named = F.when(k == english, F.lit(czech)).otherwise(named)
    return F.coalesce(named, k)


def allergy_text(record: Column) -> Column:
    """The stored allergies JSON text: ``allergies`` when present, else ``allergens``."""
    # get_json_object gives a nested value's JSON text with its keys in written
    # order, and unlike from_json it is compiled with the rest of the projection.
    return F.coalesce(F.get_json_object(record, "$.allergies"), F.get_json_object(record, "$.allergens"))


def allergy_entries(text: Column) -> Column:
    """Kinds of an allergies object with Czech names and their lists, in written order.

    Kinds whose value is null or not a list are dropped.
    """
    entries = F.transform(
        F.map_entries(F.from_json(text, "map<string,string>")),
        lambda e: F.struct(
            _kind_name(e["key"]).alias("key"), F.from_json(e["value"], "array<string>").alias("value")
        ),
    )
    return F.filter(entries, lambda e: e["value"].isNotNull())


def allergy_map(text: Column, entries: Column) -> Column:
    """Allergies as ``map<kind, array<string>>``; a flat list becomes ``{'Obsahuje': list}``.

    ``entries`` should be a column of :func:`allergy_entries`: the last-kind
    rule looks at the whole list once per entry.
    """
    starts = F.ltrim(text)
    return (
        F.when(starts.startswith("["), F.create_map(F.lit(C.CONTAINS), F.from_json(text, "array<string>")))
        .when(starts.startswith("{"), F.map_from_entries(_last_per_key(entries)))
        .cast("map<string,array<string>>")
    )


def conform_catalog(records: DataFrame) -> DataFrame:
    """One conformed product row per scanned record.

    ``price`` is the first non-null of ``price``, ``sale_price`` and
    ``original_price``; names, categories and images take the first non-empty
    of their alternative field names; other fields are copied.

    Three projections: the first reads every field out of the variant once
    and is compiled by whole-stage code generation; the second builds the
    nutrition and allergy entry lists, whose lambdas run interpreted (a
    projection with a higher-order function is never compiled, so they are
    kept apart from the plain reads); the third derives the typed columns.
    Each step refers to its inputs more than once, so Catalyst keeps the
    steps apart instead of repeating the variant reads in every reference.
    """
    doc = F.col("doc")
    fields = {
        "_item_name": "$.item_name",
        "_name": "$.name",
        "_title": "$.title",
        "_product_category": "$.product_category",
        "_category": "$.category",
        "_image_url": "$.image_url",
        "_image": "$.image",
    }
    numbers = ("price", "sale_price", "original_price", "original_ppu", "sale_ppu")
    texts = ("sale_requirement", "ingredients", "unit_code", "product_url", "gtin")
    raw_nutrition = J.get(doc, "$.nutrition", "map<string,variant>")
    read = _parsed(records).select(
        "record_id",
        "source",
        "file_name",
        "pos",
        "record",
        *[J.get(doc, path).alias(name) for name, path in fields.items()],
        *[J.get(doc, f"$.{n}", "double").alias(n) for n in numbers],
        *[J.get(doc, f"$.{n}", "string").alias(n) for n in texts],
        raw_nutrition.alias("_nutrition"),
        allergy_text(F.col("record")).alias("_allergies"),
    ).select(
        "*",
        nutrition_entries(F.col("_nutrition")).alias("_nutrition_entries"),
        allergy_entries(F.col("_allergies")).alias("_allergy_entries"),
    )

    def first_text(*names: str) -> Column:
        return first_nonempty(*[J.text(F.col(n)) for n in names])

    return read.select(
        "record_id",
        "source",
        source_rank(F.col("source")).alias("source_rank"),
        "file_name",
        "pos",
        first_text("_item_name", "_name", "_title").alias("item_name"),
        first_text("_product_category", "_category").alias("product_category"),
        first_text("_image_url", "_image").alias("image_url"),
        F.coalesce(F.col("price"), F.col("sale_price"), F.col("original_price")).alias("price"),
        "original_price",
        "sale_price",
        "sale_requirement",
        "ingredients",
        nutrition_map(F.col("_nutrition"), F.col("_nutrition_entries")).alias("nutrition"),
        allergy_map(F.col("_allergies"), F.col("_allergy_entries")).alias("allergies"),
        "original_ppu",
        "sale_ppu",
        "unit_code",
        "product_url",
        "gtin",
    )


def union_sources(records: DataFrame, source: str = "all") -> DataFrame:
    """Scanned records of one source, or of all in menu order, duplicates kept.

    ``position`` is the 1-based place in (source rank, file, position) order.
    The number is assigned by a global sort; Spark range-partitions the sort,
    so no single task holds the whole catalog.
    """
    scanned = scan_catalog(records).withColumn("source_rank", source_rank(F.col("source")))
    if source != "all":
        scanned = scanned.filter(F.col("source") == source)
    else:
        scanned = scanned.filter(F.col("source_rank").isNotNull())
    return number_rows(scanned, [F.col(c).asc() for c in ORDER_COLUMNS] + [F.col("record_id").asc()], "position")


def number_rows(df: DataFrame, order: list[Column], name: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Add a 1-based row number in a total order, without a one-partition window.

    The rows are range-partitioned and sorted once, and saved with the number
    of their partition and their place in it.  Both the sizes of the
    partitions and the numbered rows are read from that saved copy: a second
    sort may cut the ranges elsewhere.  There is one size per partition, so
    their running total is small.  ``order`` must be total (it ends with a
    unique column).  Only the columns in ``keep`` are saved and returned, all if
    it is not given.
    """
    columns = list(keep or df.columns)
    placed = checkpointed(
        df.orderBy(*order).select(
            *columns, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_inpart")
        )
    )
    counts = placed.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_inpart").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = placed.join(F.broadcast(offsets), "_pid")
    place = F.col("_offset") + F.col("_inpart") - F.col("_first") + 1
    return numbered.select(*columns, place.cast("bigint").alias(name))


def write_catalog(products: DataFrame, path: str) -> None:
    """Replace ``path`` with the products as UTF-8 JSON lines, null fields kept.

    Order columns are written with each row, so a reader restores the order
    without relying on part-file order.
    """
    (
        products.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .json(path)
    )


def read_written_catalog(spark, path: str, schema) -> DataFrame:
    """Read back a folder written by :func:`write_catalog` with its schema."""
    return spark.read.schema(schema).json(path)
