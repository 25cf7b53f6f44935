"""Near-duplicate documents by SimHash, found without missing a pair.

A document's fingerprint has 64 bits: each is set if more than half of the
hashes of its word shingles have it set.  Documents whose fingerprints differ
in few bits are linked, and linked documents form groups.

Covering masks find the links.  Every bit gets a non-zero vector of r + 1
binary digits, r being the largest distance, and every non-zero vector v of
that length a table: its key keeps the bits whose vector has an odd product
with v.  Any r bits leave some v that is even with all of them, so two
fingerprints that differ in those bits alone have equal keys in v's table.

Defined cases: a null or blank text has fingerprint zero, linked like any
other; repeated rows have equal fingerprints; a null id takes part, but never
names a group unless all ids in it are null; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aisle.llm.components import components
from aisle.llm.tables import KEY, row_key, saved

_SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's lower-cased word shingles (only A to Z change case)."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(len(words) - shingle_words, 0)
    spans = zip(starts[: last + 1].tolist(), (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], _SEED) for a, b in spans], dtype="<u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[k : k + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * set_bits > len(hashes), bitorder="little")
    return int(majority.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, row_key, fingerprint)`` of every row; the fingerprint's bits are those of a long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(
                [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], dtype=np.uint64
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(values.view(np.int64))],
                names=["doc_id", "row_key", "fingerprint"],
            )

    read = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        row_key(id_col, text_col).alias("row_key"),
        F.col(text_col).cast("string").alias("text"),
    )
    return read.mapInArrow(hashed, "doc_id long, row_key long, fingerprint long")


def covering_masks(max_bits: int) -> list[int]:
    """Masks of which at least one avoids any ``max_bits`` of the 64 bits."""
    size = 1 << (max_bits + 1)
    vectors = [1 + i % (size - 1) for i in range(64)]
    return [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, size)]


def _as_long(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _spanning_links(values: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join what is linked among the fingerprints of one key, one fewer than its nodes."""
    links = []
    left = np.arange(len(values))
    while len(left) > 1:
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            near = np.bitwise_count(values[left] ^ values[reached.pop()]) <= max_bits
            found, left = left[near], left[~near]
            reached.extend(found)
            links.extend((int(nodes[i]), int(nodes[first])) for i in found)
    return links


def _link_batches(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal keys; a run may go on in the next batch."""
    rest: list[np.ndarray] | None = None

    def linked(keys: np.ndarray, values: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        lengths = np.diff(edges)
        pairs = edges[:-1][lengths == 2]
        near = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= max_bits]
        links = list(zip(nodes[near].tolist(), nodes[near + 1].tolist()))
        for k in np.flatnonzero(lengths > 2):
            a, b = edges[k], edges[k + 1]
            links.extend(_spanning_links(values[a:b], nodes[a:b], max_bits))
        high, low = (np.array([x[i] for x in links], dtype=np.int64) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(high), pa.array(low)], names=["high", "low"])

    for batch in batches:
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        columns[1] = columns[1].view(np.uint64)  # bits of negative numbers would count as those of their magnitude
        if rest is not None:
            columns = [np.concatenate(pair) for pair in zip(rest, columns)]
        keys = columns[0]
        if not len(keys):
            continue
        cut = int(np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))[-1])
        if cut:
            yield linked(*[c[:cut] for c in columns])
        rest = [c[cut:] for c in columns]
    if rest is not None:
        yield linked(*rest)


def links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(high, low)`` that join all of ``nodes(fingerprint, node)`` within the distance.

    Nodes have different fingerprints.  A table's key gathers few of them, and
    each key gives at most one link for each of its nodes.
    """
    keys = F.array(
        *[
            F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(_as_long(mask))))
            for i, mask in enumerate(covering_masks(max_bits))
        ]
    )
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tables = nodes.select(F.explode(keys).alias("key"), "fingerprint", "node").repartition(parts, "key")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _link_batches(batches, max_bits)

    return tables.sortWithinPartitions("key", "node").mapInArrow(linked, "high long, low long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, row_key, fingerprint, component_id)`` of every row; a component's id is its smallest doc_id."""
    hashed = saved(fingerprints(docs, shingle_words, id_col, text_col), "simhash-fingerprints")
    # Rows with a null id stand behind all others of their fingerprint.
    nodes = saved(
        hashed.groupBy("fingerprint").agg(F.coalesce(F.min("doc_id"), F.min(_unnamed())).alias("node")),
        "simhash-nodes",
    )
    groups = components(links(nodes, max_bits)).withColumnRenamed("component", "found")
    named = saved(
        nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("found", "node").alias("component_id")),
        "simhash-components",
    )
    return hashed.join(named, "fingerprint")


def _unnamed() -> Column:
    """A stand-in for a missing id: larger than any real one, and different for each fingerprint."""
    return F.shiftrightunsigned("fingerprint", 2) + F.lit(1 << 62)


def keep_one(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: that with the smallest id."""
    found = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    kept = found.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    kept = kept.select(F.col("first.row_key").alias(KEY)).distinct()
    return docs.withColumn(KEY, row_key(id_col, text_col)).join(kept, KEY, "left_semi").dropDuplicates([KEY]).drop(KEY)


def simhash_near_duplicates(spark, base_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every row of ``documents``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return near_duplicates(docs, shingle_words=4, max_bits=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
