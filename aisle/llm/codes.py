"""Vectors compressed to short codes: one byte for each part of a vector, trained in exact integers.

Every number becomes an integer in steps of 1 / ``scale``.  Vectors are cut into
parts, and each part position has a codebook.  It is trained by rounds of
k-means: every part goes to its nearest entry, then entries move to the mean of
their parts.

Most parts keep their entry from round to round, and adaptive bounds after Drake
and Hamerly show it without a comparison.  Each part keeps its closest entries
in order, an upper bound of its distance to the first, lower bounds for the few
that follow, and one outer bound for all the rest.  When entries move, the
bounds widen by as much.  Where they no longer settle the choice, the entries in
question are compared in integers, or all of them where the outer bound fails.
How many entries are kept adapts to how many were needed.  All of this is saved
after each round, so a lost executor repeats the current round at most.

Defined cases: vectors that are null or hold null or non-finite numbers, and those
of another length than most, are left out; parts that do not fill their length
are padded with zeros; numbers beyond 2 ** 28 steps count as that; with fewer
vectors than entries the codebooks are shorter; of equally near entries, the
first is taken; repeated rows are coded each, but an id starts one entry at most;
an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.llm.tables import saved

LIMIT = 1 << 28
_FAR = (1 << 31) - 1
# Of the parts that bounds alone do not settle, this share should find all they need among the entries kept.
_SERVED = 0.95


@dataclass(frozen=True)
class Codec:
    """``parts`` codebooks of up to ``entries`` entries, trained in ``rounds`` rounds."""

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096


@dataclass
class Bounds:
    """What one part position of many vectors remembers of its codebook.

    ``near`` holds the closest entries, the assigned one first.  ``low`` holds
    lower bounds of the distances to the others, ``upper`` the upper bound for
    the assigned one, ``outer`` a lower bound for entries not in ``near``.
    ``used`` is how many of the others were compared; one more than kept if all were.
    """

    near: np.ndarray
    upper: np.ndarray
    low: np.ndarray
    outer: np.ndarray
    used: np.ndarray


def _squares(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of each part to each entry, or to its own entries if they are given by row."""
    listed = entries if entries.ndim == 3 else entries[None]
    out = np.empty((len(parts), listed.shape[1]), dtype=np.int64)
    for i in range(listed.shape[1]):
        gap = parts - listed[:, i]
        out[:, i] = np.einsum("ij,ij->i", gap, gap)
    return out


def _below(squares: np.ndarray) -> np.ndarray:
    """An integer not above the root, nor more than two below it."""
    return np.maximum(np.sqrt(squares.astype(np.float64)).astype(np.int64) - 1, 0)


def _above(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(np.float64)).astype(np.int64) + 2


def assigned_anew(parts: np.ndarray, entries: np.ndarray, keep: int) -> Bounds:
    """The nearest entries of parts about which nothing is known."""
    squares = _squares(parts, entries)
    order = np.argsort(squares, axis=1, kind="stable")
    squares = np.take_along_axis(squares, order, axis=1)
    rest = squares[:, keep + 1] if keep + 1 < len(entries) else None
    return Bounds(
        near=order[:, : keep + 1],
        upper=_above(squares[:, 0]),
        low=_below(squares[:, 1 : keep + 1]),
        outer=_below(rest) if rest is not None else np.full(len(parts), _FAR, dtype=np.int64),
        used=np.full(len(parts), keep + 1, dtype=np.int64),
    )


def assigned_again(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, known: Bounds, keep: int) -> Bounds:
    """The nearest entries after each entry has ``moved`` by no more than that."""
    near = known.near.copy()
    upper = known.upper + moved[near[:, 0]]
    low = known.low - moved[near[:, 1:]]
    outer = np.where(known.outer == _FAR, _FAR, known.outer - moved.max())
    if keep < low.shape[1]:
        outer = np.minimum(outer, low[:, keep:].min(axis=1))
        near, low = near[:, : keep + 1], low[:, :keep]
    # In order: no bound is above one further out.
    low = np.minimum(np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1], outer[:, None])
    used = (upper[:, None] >= low).sum(axis=1)
    all_open = np.flatnonzero(upper >= outer)
    used[all_open] = 0
    doubtful = np.flatnonzero(used)
    if len(doubtful):
        # Entries past those in question are further away than the nearest can be.
        width = int(used.max()) + 1
        asked = near[doubtful, :width]
        squares = _squares(parts[doubtful], entries[asked])
        order = np.lexsort((asked, squares), axis=1)
        squares = np.take_along_axis(squares, order, axis=1)
        near[doubtful, :width] = np.take_along_axis(asked, order, axis=1)
        upper[doubtful] = _above(squares[:, 0])
        low[doubtful, : width - 1] = _below(squares[:, 1:])
    if len(all_open):
        fresh = assigned_anew(parts[all_open], entries, low.shape[1])
        near[all_open], upper[all_open], low[all_open] = fresh.near, fresh.upper, fresh.low
        outer[all_open], used[all_open] = fresh.outer, fresh.used
    return Bounds(near, upper, np.maximum(low, -LIMIT), np.maximum(outer, -LIMIT), used)


def _numbers(column: pa.Array, *shape: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), *shape)


def _lists(values: np.ndarray) -> pa.Array:
    """Each row of a table of numbers as one list."""
    flat = values.reshape(len(values), -1).astype(np.int32)
    return pa.ListArray.from_arrays(np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1], pa.array(flat.ravel()))


def _usable(vectors: DataFrame, codec: Codec, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``(vec_id, label, vector)`` of the vectors that take part, in integers and padded to whole parts."""
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    rows = rows.filter(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    length = rows.filter(F.size("vector") > 0).agg(F.mode(F.size("vector"), True)).first()[0] or 0
    step = lambda x: F.least(F.greatest(F.floor(x * codec.scale), F.lit(-LIMIT)), F.lit(LIMIT)).cast("int")
    padding = F.array_repeat(F.lit(0), -length % codec.parts)
    return rows.filter((F.size("vector") == length) & (F.size("vector") > 0)).withColumn(
        "vector", F.concat(F.transform("vector", step), padding)
    )


def _first_entries(rows: DataFrame, codec: Codec) -> np.ndarray:
    """The codebooks before training: the parts of the vectors with the smallest ids."""
    ids = [r[0] for r in rows.select("vec_id").filter("vec_id is not null").distinct().orderBy("vec_id").limit(codec.entries).collect()]
    chosen = rows.filter(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    vectors = np.array([r["vector"] for r in chosen.orderBy("vec_id").collect()], dtype=np.int64)
    if not len(vectors):
        return np.zeros((codec.parts, 0, 0), dtype=np.int64)
    return vectors.reshape(len(vectors), codec.parts, -1).transpose(1, 0, 2)


def _assigned(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None, keep: int) -> DataFrame:
    """``rows`` with the bounds of every part after a round, from those of the round before if there was one."""
    parts, _, width = books.shape

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _numbers(batch.column("vector"), parts, width)
            if moved is not None:
                near, bounds = _numbers(batch.column("near"), parts, -1), _numbers(batch.column("bounds"), parts, -1)
            found = []
            for p in range(parts):
                if moved is None:
                    found.append(assigned_anew(vectors[:, p], books[p], keep))
                else:
                    known = Bounds(near[:, p], bounds[:, p, 0], bounds[:, p, 2:], bounds[:, p, 1], near[:, p, 0])
                    found.append(assigned_again(vectors[:, p], books[p], moved[p], known, keep))
            columns = {
                "near": np.stack([f.near for f in found], axis=1),
                "bounds": np.stack([np.column_stack([f.upper, f.outer, f.low]) for f in found], axis=1),
                "used": np.stack([f.used for f in found], axis=1),
            }
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "label", "vector")), *map(_lists, columns.values())],
                names=["vec_id", "label", "vector", *columns],
            )

    label = rows.schema["label"].dataType.simpleString()
    schema = f"vec_id long, label {label}, vector array<int>, near array<int>, bounds array<int>, used array<int>"
    return rows.mapInArrow(assigned, schema)


def _totals(state: DataFrame, books: np.ndarray, keep: int) -> np.ndarray:
    """Sums and counts of the parts at each entry, then how many parts needed how many entries."""
    parts, entries, width = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), dtype=np.int64)
        needed = np.zeros(keep + 2, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _numbers(batch.column("vector"), parts, width)
                near = _numbers(batch.column("near"), parts, -1)[:, :, 0]
                for p in range(parts):
                    np.add.at(sums[p, :, :width], near[:, p], vectors[:, p])
                    sums[p, :, width] += np.bincount(near[:, p], minlength=entries)
                needed += np.bincount(_numbers(batch.column("used"), parts).ravel(), minlength=keep + 2)
        values = np.concatenate([sums.ravel(), needed])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["place", "value"])

    found = state.select("vector", "near", "used").mapInArrow(summed, "place long, value long")
    totals = found.groupBy("place").agg(F.sum("value")).collect()  # as many rows as the codebooks have numbers
    return np.array([value for _, value in sorted(totals)], dtype=np.int64)


def _next_keep(needed: np.ndarray, keep: int, entries: int) -> int:
    """How many entries to keep besides the assigned one: fewer if nearly all parts need fewer."""
    open_parts = np.cumsum(needed[1 : keep + 1])
    if not len(open_parts) or not open_parts[-1]:
        return keep
    enough = 1 + int(np.searchsorted(open_parts, _SERVED * open_parts[-1]))
    return min(keep, max(enough, entries // 8))


def encode(
    vectors: DataFrame,
    codec: Codec = Codec(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, label, code, error)`` of every vector, and the codebooks by part, entry and number.

    ``code`` has one byte per part; ``error`` is the squared distance to the
    entries of the code, in squared steps.
    """
    rows = _usable(vectors, codec, id_col, vector_col, label_col)
    books = _first_entries(rows, codec)
    parts, entries, width = books.shape
    if not entries:
        empty = rows.limit(0).select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, books
    keep = min(max(entries // 4, 1), entries - 1)
    state = saved(_assigned(rows, books, None, keep), "codes-bounds")
    for _ in range(codec.rounds):
        totals = _totals(state, books, keep)
        sums = totals[: books.shape[0] * entries * (width + 1)].reshape(parts, entries, width + 1)
        count = sums[:, :, width:]
        new = np.where(count > 0, sums[:, :, :width] // np.maximum(count, 1), books)
        moved = np.where((new == books).all(axis=2), 0, _above(((new - books) ** 2).sum(axis=2)))
        keep = _next_keep(totals[sums.size :], keep, entries)
        books = new
        state = saved(_assigned(state, books, moved, keep), "codes-bounds")
    final = books

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            gaps = _numbers(batch.column("vector"), parts, width)
            near = _numbers(batch.column("near"), parts, -1)[:, :, 0]
            gaps = gaps - final[np.arange(parts), near]
            codes = [row.tobytes() for row in near.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes), pa.array((gaps * gaps).sum(axis=(1, 2)))],
                names=["vec_id", "label", "code", "error"],
            )

    label = rows.schema["label"].dataType.simpleString()
    read = state.select("vec_id", "label", "vector", "near")
    return read.mapInArrow(coded, f"vec_id long, label {label}, code binary, error long"), books


def book_digest(books: np.ndarray) -> str:
    """SHA-256 of the codebooks' numbers in decimal, by part, entry and place, with commas between."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and error of every row of ``embeddings``, and the summed error of the rows with its label."""
    coded, books = encode(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    coded = saved(coded, "codes")
    by_label = saved(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "codes-label-errors")
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["label"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(book_digest(books)).alias("codebooks_sha256")
    )
