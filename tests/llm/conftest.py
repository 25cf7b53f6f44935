"""Small made-up tables for the text operators."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, Score double, `odd name` string"


@pytest.fixture(scope="session")
def docs(spark):
    """Returns a function that makes a table of documents, with further columns, from texts."""

    def make(texts, ids=None, source="a.test"):
        ids = ids or range(len(texts))
        rows = [(i, t, "en", source, len(t or ""), 0.5, "x") for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
