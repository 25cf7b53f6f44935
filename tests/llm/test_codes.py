"""Codes and codebooks against plain k-means in Python integers."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest

from aisle.llm import codes


def _plain(vectors, parts, entries, rounds, scale):
    """Codes, errors and codebooks of vectors in order of their ids."""
    whole = [[math.floor(x * scale) for x in v] for v in vectors]
    width = len(whole[0]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: [min(range(len(b)), key=lambda e: (gap(v[p], b[e]), e)) for p, b in enumerate(books)]
    for _ in range(rounds):
        at = [nearest(v) for v in cut]
        for p in range(parts):
            for e in range(len(books[p])):
                own = [v[p] for v, a in zip(cut, at) if a[p] == e]
                if own:
                    books[p][e] = [sum(column) // len(own) for column in zip(*own)]
    at = [nearest(v) for v in cut]
    return [bytes(a) for a in at], [sum(gap(v[p], books[p][e]) for p, e in enumerate(a)) for v, a in zip(cut, at)], books


def _table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], i % 3 or None) for i, v in enumerate(vectors)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)


@pytest.mark.parametrize(("seed", "n", "entries", "values"), [(1, 300, 16, None), (2, 60, 1, None), (3, 250, 40, 6)])
def test_codes_match_plain_kmeans(spark, seed, n, entries, values):
    rng = random.Random(seed)
    number = (lambda: rng.gauss(0, 0.2)) if values is None else (lambda: rng.randrange(-values, values) / 100)
    vectors = [[number() for _ in range(8)] for _ in range(n)]
    codec = codes.Codec(parts=4, entries=entries, rounds=6)
    coded, books = codes.encode(_table(spark, vectors), codec)
    want_codes, errors, want_books = _plain(vectors, 4, entries, 6, codec.scale)
    assert books.tolist() == want_books
    rows = sorted(coded.collect(), key=lambda r: r["vec_id"])
    assert [bytes(r["code"]) for r in rows] == want_codes and [r["error"] for r in rows] == errors


def test_bounds_spare_most_comparisons(monkeypatch):
    rng = np.random.default_rng(3)
    parts = rng.integers(-3000, 3000, (2000, 4))
    entries = parts[:16].copy()
    known = codes.assigned_anew(parts, entries, 4)
    moved = entries + rng.integers(-20, 20, entries.shape)
    compared = []
    plain = codes._squares
    monkeypatch.setattr(codes, "_squares", lambda p, e: compared.append(len(p) * e.shape[-2]) or plain(p, e))
    drift = np.ceil(np.sqrt(((moved - entries) ** 2).sum(axis=1))).astype(np.int64)
    again = codes.assigned_again(parts, moved, drift, known, 4)
    assert again.near[:, 0].tolist() == plain(parts, moved).argmin(axis=1).tolist()
    assert sum(compared) < 0.25 * len(parts) * len(moved)


def test_odd_vectors(spark):
    good = [[i / 10, 1.0, -i / 7] for i in range(20)]
    odd = [None, [], [1.0], [None, 1.0, 2.0], [math.nan, 1.0, 2.0], [math.inf, 1.0, 2.0], [1e300, -1e300, 0.0], good[3]]
    table = _table(spark, [*good, *odd])
    coded, books = codes.encode(table, codes.Codec(parts=2))
    rows = {r["vec_id"]: r for r in coded.collect()}
    assert sorted(rows) == [*range(20), 26, 27] and rows[27]["code"] == rows[3]["code"] and books.shape == (2, 16, 2)
    none, books = codes.encode(table.limit(0))
    assert none.collect() == [] and none.columns == coded.columns and books.size == 0


def test_label_errors_add_up(spark):
    rows = codes.embedding_codes(spark, f"{os.environ['TEST_DATA_DIR']}/odd").collect()
    sums = {}
    for r in rows:
        sums.setdefault(r["label_error"], []).append(r["error"])
    assert rows and all(sum(errors) % label == 0 for label, errors in sums.items())
    assert all(len(r["code"]) == 16 for r in rows) and len({r["codebooks_sha256"] for r in rows}) == 1
