"""Near duplicates, repeated passages and neighbours against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from made_up import prose
from pyspark.sql import functions as F

from aisle.llm import components, neighbours, repeats, simhash


def _groups(pairs, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


@pytest.mark.parametrize("bits", [1, 3, 4])
def test_some_mask_avoids_any_bits(bits):
    masks = simhash.covering_masks(bits)
    rng = random.Random(bits)
    for _ in range(3000):
        changed = sum(1 << i for i in rng.sample(range(64), bits))
        assert any(not mask & changed for mask in masks)


@pytest.mark.parametrize("seed", range(3))
def test_components(spark, seed):
    rng = random.Random(seed)
    path = [(i, i + 1) for i in range(100, 130)]
    pairs = [(rng.randrange(90), rng.randrange(90)) for _ in range(60)] + path + [(500, i) for i in range(501, 560)]
    nodes = {n for pair in pairs for n in pair}
    found = components.components(spark.createDataFrame(pairs, "high long, low long")).collect()
    want = _groups(pairs, nodes)
    assert {r["node"]: r["component"] for r in found} == {n: c for n, c in want.items() if n != c}


def test_near_duplicates_match_all_pairs(spark, docs):
    texts = []
    for i in range(12):
        words = prose(i, 120).split()
        for k in range(5):
            texts.append(" ".join([*words[: 120 - k], *["new"] * k]))
    texts += [None, "", " \n", "two words", "TWO words"]
    rows = simhash.near_duplicates(docs(texts), max_bits=4).collect()
    prints = {r["doc_id"]: r["fingerprint"] & (1 << 64) - 1 for r in rows}
    near = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    want = _groups(near, prints)
    assert {r["doc_id"]: r["component_id"] for r in rows} == want
    assert prints[60] == prints[61] == prints[62] == 0 and want[64] == 63


def test_one_of_each_group_stays(spark, docs):
    table = docs([prose(1, 50), prose(2, 50), prose(1, 50), prose(2, 50), prose(3, 50)], [5, 7, 3, 7, 9])
    out = simhash.keep_one(table)
    assert out.columns == table.columns and sorted(r["doc_id"] for r in out.collect()) == [3, 7, 9]
    assert simhash.keep_one(table.limit(0)).collect() == []


def _without_repeats(texts, window):
    words = [(t or "").split() for t in texts]
    places = {}
    for d, w in enumerate(words):
        for i in range(len(w) - window + 1):
            places.setdefault(tuple(w[i : i + window]), []).append((d, i))
    gone = {(d, i + k) for at in places.values() if len(at) > 1 for d, i in at for k in range(window)}
    return [[x for i, x in enumerate(w) if (d, i) not in gone] for d, w in enumerate(words)]


@pytest.mark.parametrize("seed", range(3))
def test_repeated_passages_match_brute_force(spark, docs, seed):
    rng = random.Random(seed)
    shared = prose(1000, 60).split()
    texts = [None, "", "a " * 70, "b\n" * 12, prose(7, 30)]
    for i in range(40):
        start, size = rng.randrange(30), rng.randrange(8, 30)
        texts.append(f"{prose(i, rng.randrange(25))}\n{' '.join(shared[start : start + size])}  {prose(i + 100, rng.randrange(25))}")
    texts += texts[5:8]
    table = docs(texts).withColumn("N_Words", F.lit("other"))
    out = {r["doc_id"]: r for r in repeats.remove_repeats(table, window_words=12).collect()}
    for i, kept in enumerate(_without_repeats(texts, 12)):
        assert (out[i]["text"] or "").split() == kept
        assert out[i]["n_removed"] == out[i]["n_words"] - len(kept) and out[i]["odd name"] == "x"
    assert out[0]["text"] is None and repeats.remove_repeats(docs([None]).limit(0)).collect() == []


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_neighbours_reach_recall(spark):
    rng = np.random.default_rng(5)
    unit = rng.normal(size=(1500, 32)).astype(np.float32)
    found = neighbours.nearest(_vectors(spark, [(i, v.tolist(), 0) for i, v in enumerate(unit)]), F.col("vec_id") % 20 == 0).collect()
    unit = unit.astype(float) / np.linalg.norm(unit.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 20):
        scores = unit @ unit[q]
        scores[q] = -2
        best = np.lexsort((np.arange(1500), -scores))[:5]
        mine = [r for r in found if r["query_id"] == q]
        assert sorted(r["rank"] for r in mine) == [1, 2, 3, 4, 5]
        assert all(abs(r["score"] - scores[r["vec_id"]]) < 1e-12 for r in mine)
        hits += len({r["vec_id"] for r in mine} & set(best.tolist()))
    assert hits / (75 * 5) >= 0.9


def test_copies_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0], []]
    rows = [(i, [1.0, 2.0], 0) for i in range(40)] + [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, [2.0, 1.0], 0)]
    got = neighbours.nearest(_vectors(spark, rows), F.col("vec_id").isin(0, 3, 39, 100, 200)).orderBy("query_id", "rank").collect()
    ids = {q: [r["vec_id"] for r in got if r["query_id"] == q] for q in (0, 3, 39, 100, 200)}
    assert ids == {0: [1, 2, 3, 4, 5], 3: [0, 1, 2, 4, 5], 39: [0, 1, 2, 3, 4], 100: [], 200: [0, 1, 2, 3, 4]}
    assert neighbours.nearest(_vectors(spark, []), F.lit(True)).collect() == []


def test_crowded_ranges_are_dealt_into_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "GROUP_ROWS", 100)
    crowd = spark.range(3000).selectExpr("id as vec_id", "0 as curve", "if(id < 2000, 1, 2) as range")
    among, asked = neighbours._groups(crowd, crowd.filter("vec_id % 4 = 0"), 3)
    by = ["range", "group", "query_group"]
    for table in (among, asked):
        assert table.groupBy(*by).count().agg({"count": "max"}).first()[0] < 200
    met = asked.alias("q").join(among.alias("v"), by)
    assert met.count() == met.select("q.vec_id", "v.vec_id").distinct().count() == 500 * 2000 + 250 * 1000


def test_equal_cosines_give_no_more_than_k_pairs():
    vectors = np.ones((500, 4)) / 2
    ids = np.arange(500)
    asking, found, scores = neighbours.best_pairs(ids[:50], vectors[:50], ids, vectors, 3)
    assert len(asking) == 150 and found[:6].tolist() == [1, 2, 3, 0, 2, 3] and (scores == 1).all()
