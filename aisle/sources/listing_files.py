"""Captured listing files: the latest version of each file, parsed once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aisle.functions import json as J
from aisle.functions.text import category_of_stem, file_stem


def latest_files(pages: DataFrame) -> DataFrame:
    """Keep, per (source, file_name), one copy of the row captured last.

    A file captured again later replaces its earlier capture; whole repeated
    rows count once.  ``row_number() == 1`` lets Spark insert a partial
    group-limit before the shuffle, so repeated copies are thinned out on the
    map side and a file captured many times does not pile up in one task.
    """
    w = Window.partitionBy("source", "file_name").orderBy(F.col("captured_at").desc())
    return (
        pages.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def with_document(files: DataFrame) -> DataFrame:
    """Parse each body once into a variant column ``doc`` (null when unreadable)."""
    return files.withColumn("doc", F.try_parse_json("body"))


def is_readable(body, doc) -> F.Column:
    """A body is readable when it parses (``doc`` not null) as a JSON object or array."""
    return J.is_object_text(body, doc) | J.is_array_text(body, doc)


def file_category(file_name) -> F.Column:
    """The category a file name stands for: its stem before the last ``_page_``."""
    return category_of_stem(file_stem(file_name))


def scan_raw_pages(pages: DataFrame) -> DataFrame:
    """One row per captured file: its category, page number and readability."""
    files = with_document(latest_files(pages.select("source", "file_name", "captured_at", "body")))
    stem = file_stem(F.col("file_name"))
    page = F.regexp_extract(stem, r"_page_([0-9]+)$", 1)
    return files.select(
        "source",
        "file_name",
        category_of_stem(stem).alias("category"),
        F.when(F.length(page) > 0, page.try_cast("int")).alias("page"),
        is_readable(F.col("body"), F.col("doc")).alias("readable"),
    )
