"""Approximate nearest neighbours by cosine, along shifted Hilbert curves.

Vectors are projected onto a few random directions and put in the order of a
Hilbert curve, which keeps most near vectors near.  Several curves, each with
directions and a shift of its own, make up for the neighbours that one curve
parts.  Every curve is cut at quantiles into ranges of equally many vectors; a
query looks through its own range and those around it, and the best of all
curves are ranked by their exact cosine.  Both the vectors of a range and its
queries are dealt into groups of bounded size, so that no task grows with the
input, however many vectors lie in one place.

Defined cases: vectors that are null, zero, of another length than most, or
hold null or non-finite numbers take no part; of equal vectors, those with the
smallest ids come first, and a query may be one of them; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from aisle.llm.tables import saved

# Vectors, and queries, that one group holds on average at most.
GROUP_ROWS = 4096
# Pairs that are compared at a time, and those of them whose exact cosine is taken at a time.
_BLOCK_PAIRS = 1 << 20
_EXACT_PAIRS = 1 << 14
_TIE = 1e-12


@dataclass(frozen=True)
class Curves:
    """Number and shape of the curves; ``around`` ranges on each side are searched, of ``ranges``.

    Near vectors of no structure lie almost anywhere on a curve: the defaults
    find over nine in ten even of those.
    """

    number: int = 12
    directions: int = 8
    bits: int = 7
    ranges: int = 50
    around: int = 3
    seed: int = 11


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of cell numbers of ``bits`` bits."""
    x = cells.astype(np.int64).copy()
    dims = x.shape[1]
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(dims):
            high = (x[:, i] & bit) != 0
            swap = np.where(high, 0, (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(high, low, swap)
            x[:, i] ^= swap
        bit >>= 1
    for i in range(1, dims):
        x[:, i] ^= x[:, i - 1]
    flips = np.zeros(len(x), dtype=np.int64)
    bit = 1 << (bits - 1)
    while bit > 1:
        flips ^= np.where((x[:, -1] & bit) != 0, bit - 1, 0)
        bit >>= 1
    x ^= flips[:, None]
    keys = np.zeros(len(x), dtype=np.int64)
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            keys = (keys << 1) | ((x[:, i] >> b) & 1)
    return keys


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one; dividing by the largest number first keeps squares in range."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector)`` of the vectors that take part."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.filter(F.forall("vector", number) & F.exists("vector", lambda x: x != 0))
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    return rows.filter(F.size("vector") == (length or 0))


def _keyed(rows: DataFrame, curves: Curves) -> DataFrame:
    """``rows`` with their key on every curve."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _scaled(_matrix(batch.column("vector")))
            dims = unit.shape[1]
            rng = np.random.default_rng(curves.seed)
            keys = []
            for _ in range(curves.number):
                axes = np.linalg.qr(rng.normal(size=(dims, max(dims, curves.directions))).T)[0][: curves.directions]
                # Coordinates are about 1 / sqrt(dims) in size; eight times that spans the cells, half of them for shifts.
                place = unit @ axes[:, :dims].T * np.sqrt(dims) / 16 + 0.25 + rng.random(len(axes)) / 2
                cells = np.clip(place * (1 << curves.bits), 0, (1 << curves.bits) - 1)
                keys.append(hilbert_keys(cells, curves.bits))
            keys = np.stack(keys, axis=1)
            lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * curves.number, pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), lists], ["vec_id", "vector", "keys"])

    return rows.mapInArrow(keyed, "vec_id long, vector array<double>, keys array<long>")


def _on_curves(keyed: DataFrame, cuts: list[list[int]]) -> DataFrame:
    """One row for each curve, with the range that the key lies in."""
    curve = keyed.select("vec_id", "vector", F.posexplode("keys").alias("curve", "key"))
    bounds = F.array(*[F.array(*[F.lit(c).cast("long") for c in row]) for row in cuts])
    below = F.filter(F.get(bounds, F.col("curve")), lambda cut: cut < F.col("key"))
    return curve.select("vec_id", "vector", "curve", F.size(below).alias("range"))


def _dealt(rows: DataFrame, ranges: int) -> tuple[DataFrame, Column]:
    """``rows`` with a ``part`` of their range, and the number of parts of each range as a column.

    A range has as many parts as its own rows need.
    """
    parts: dict[int, list[int]] = {}
    for curve, place, count in rows.groupBy("curve", "range").count().collect():
        parts.setdefault(curve, [1] * ranges)[place] = -(-count // GROUP_ROWS)
    listed = F.array(*[F.array(*[F.lit(n) for n in parts.get(c, [1] * ranges)]) for c in range(max(parts, default=0) + 1)])
    number = F.get(F.get(listed, F.col("curve")), F.col("range"))
    return rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), number).cast("int")), number


def _groups(among: DataFrame, asked: DataFrame, ranges: int) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``group`` and ``query_group``, so that every part of a range's vectors meets every part of its queries."""
    among, groups = _dealt(among, ranges)
    asked, query_groups = _dealt(asked, ranges)
    each = lambda number: F.explode(F.sequence(F.lit(0), number - 1))
    return (
        among.withColumnRenamed("part", "group").withColumn("query_group", each(query_groups)),
        asked.withColumnRenamed("part", "query_group").withColumn("group", each(groups)),
    )


def best_pairs(
    asking: np.ndarray, left: np.ndarray, others: np.ndarray, right: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and cosines of the ``k`` best others of each query; of equal ones, the smallest ids."""
    kept = [(asking[:0], others[:0], np.zeros(0))]
    step = max(_BLOCK_PAIRS // max(len(others), 1), 1)
    most = min(k, len(others))
    for start in range(0, len(asking) if most else 0, step):
        ids, vectors = asking[start : start + step], left[start : start + step]
        near = vectors @ right.T
        near[ids[:, None] == others[None, :]] = -np.inf
        last = np.partition(near, -most, axis=1)[:, -most]
        # Which of equal scores is kept must not hang on rounding.
        q, c = np.nonzero((near >= last[:, None] - _TIE) & np.isfinite(near))
        pairs = [slice(i, i + _EXACT_PAIRS) for i in range(0, len(q), _EXACT_PAIRS)]
        scores = np.concatenate([np.zeros(0), *[(vectors[q[p]] * right[c[p]]).sum(axis=1) for p in pairs]])
        order = np.lexsort((others[c], -scores, q))
        q, c, scores = q[order], c[order], scores[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < k
        kept.append((ids[q[best]], others[c[best]], scores[best]))
    return tuple(np.concatenate(column) for column in zip(*kept))


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    curves: Curves = Curves(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest others found for each row that ``is_query``."""
    keyed = saved(_keyed(_usable(vectors, id_col, vector_col), curves), "neighbours-keys")
    # A query needs no more than k + 1 of equal vectors, itself among them.
    copies = W.partitionBy("vector").orderBy("vec_id")
    candidates = keyed.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy")
    candidates = saved(candidates, "neighbours-candidates")
    shares = [i / curves.ranges for i in range(1, curves.ranges)]
    quantiles = [F.percentile_approx(F.get("keys", F.lit(c)), shares, 10_000) for c in range(curves.number)]
    cuts = [c or [] for c in candidates.agg(*quantiles).first()]
    among = _on_curves(candidates, cuts)
    asked = _on_curves(keyed.filter(is_query), cuts)
    first, last = F.greatest(F.col("range") - curves.around, F.lit(0)), F.least(F.col("range") + curves.around, F.lit(curves.ranges - 1))
    asked = asked.withColumn("range", F.explode(F.sequence(first, last)))
    among, asked = _groups(among, asked, curves.ranges)

    def ranked(queries: pa.Table, found: pa.Table) -> pa.Table:
        ids = [np.zeros(0, dtype=np.int64)] * 2
        scores = np.zeros(0)
        if queries.num_rows and found.num_rows:
            asking, others = queries.column("vec_id").to_numpy(), found.column("vec_id").to_numpy()
            left, right = (_scaled(_matrix(t.column("vector").combine_chunks())) for t in (queries, found))
            *ids, scores = best_pairs(asking, left, others, right, k)
        return pa.table({"query_id": ids[0], "vec_id": ids[1], "score": scores})

    by = ["curve", "range", "group", "query_group"]
    pairs = asked.groupBy(*by).cogroup(among.groupBy(*by)).applyInArrow(ranked, "query_id long, vec_id long, score double")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        pairs.distinct()
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark, base_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth row of ``embeddings``, among all rows."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 50 == 0)
