"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and works on all that the stage
before kept.  All stages but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.llm import packing, personal, quality, repeats, simhash
from aisle.llm.tables import saved


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` set anew for changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return quality.keep_good(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one(docs, shingle_words=4, max_bits=4)


def repeated_passage_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Removes passages of 50 words and more that occur more than once."""
    return _with_length(repeats.remove_repeats(docs, window_words=50).drop("n_words", "n_removed"))


def personal_data_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Masks personal data."""
    return _with_length(personal.mask(docs))


def packing_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 4096."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    return packing.pack(docs, path, end_id=2)


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("repeated passages", repeated_passage_stage),
    ("personal data", personal_data_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is saved and read again by the next."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), "corpus-" + name.replace(" ", "-"))
    return docs
