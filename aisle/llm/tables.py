"""Intermediate tables, row keys and column rules shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aisle.session import new_output_dir

# The column that holds a row's key while an operator joins rows of the caller's tables.
KEY = "_aisle_row_key"

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared output folder, and read from there.

    Later steps start from these files, so a lost executor does not repeat the
    work before them, and a join of two such tables may split hot keys.  The
    shuffle files of the write are freed as soon as it ends.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def row_key(id_col: str, text_col: str) -> Column:
    """A key that tells rows apart by id and text, also where ids are null or repeated."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without columns of these names in any case: an operator's own columns replace them."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])
