"""Runs of repeated words against a search of all stretches."""

from __future__ import annotations

import random

import numpy as np
import pytest
from made_up import prose

from aisle.llm import periodic


def _lyndon_length(text):
    best = 1
    for end in range(1, len(text) + 1):
        if all(text[:end] < text[k:end] for k in range(1, end)):
            best = end
    return best


def _all_runs(words, min_length):
    """Every longest stretch with a period, for each smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_length, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _texts():
    rng = random.Random(5)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(60)]
    texts += [" ".join(rng.choices("abc", k=rng.randint(0, 80))) for _ in range(60)]
    for seed in range(20):
        part = prose(seed, rng.randint(1, 30))
        texts.append(f"{prose(99, 5)} {' '.join([part] * rng.randint(1, 5))}\t\n{prose(seed + 1, 9)}")
    fibonacci = ["a", "a b"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    return [*texts, fibonacci[-1], " ".join("x" * 500), None, "", " \n ", "one", "one one"]


@pytest.mark.parametrize("seed", range(200))
def test_longest_lyndon_words(seed):
    rng = random.Random(seed)
    text = [rng.randrange(1 + seed % 4) for _ in range(rng.randint(0, 25))]
    want = [_lyndon_length(text[i:]) for i in range(len(text))]
    assert periodic.lyndon_lengths(np.array(text, dtype=np.int64)).tolist() == want


@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_runs_match_all_stretches(spark, docs, min_length):
    texts = _texts()
    rows = {r["doc_id"]: r for r in periodic.collapse_runs(docs(texts), min_length).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = _all_runs(words, min_length)
        assert [tuple(r) for r in rows[i]["runs"]] == want and rows[i]["n_words"] == len(words)
        repeated = {k for start, length, period in want for k in range(start + period, start + length)}
        assert rows[i]["text"] == " ".join(w for k, w in enumerate(words) if k not in repeated)


def test_longest_run_and_digests(spark, docs):
    twice = " ".join(["a b c d e f g"] * 2)
    rows = periodic.run_digests(periodic.collapse_runs(docs([f"{twice} - {twice}", "none", None]))).collect()
    first, *others = sorted(rows, key=lambda r: r["doc_id"])
    assert first[1:6] == (2, 0, 14, 7, 2000)
    assert all(r["n_runs"] == 0 and r["start"] is r["exponent_milli"] is None for r in others)
    assert all(len(r["runs_sha256"]) == len(r["collapsed_sha256"]) == 64 for r in rows)


def test_one_very_long_text(spark, docs):
    sentence = prose(3, 1000)
    (row,) = periodic.collapse_runs(docs([" ".join([sentence] * 300)])).collect()
    assert (0, 300_000, 1000) in [tuple(r) for r in row["runs"]]


def test_no_rows(spark, docs):
    assert periodic.run_digests(periodic.collapse_runs(docs(["a"]).limit(0))).collect() == []
