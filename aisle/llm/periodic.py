"""Runs of words that repeat with a period, and texts with each run cut to one period.

A run is a stretch whose words equal those one period further on, at least two
periods long, and as long as it can be.  Its Lyndon roots lead to it: at every
run some rotation of its period is the longest Lyndon word that starts there,
in the order of words or in the reverse order.

1. In a run of n words or more, some n / 2 consecutive words occur again within
   the run.  Words outside such repeated windows are set aside first.
2. The longest Lyndon word at every place comes from the first phase of Baier's
   suffix sorter: groups of suffixes, from the largest down, are appended to the
   suffixes before them, which then form new groups.  It is done once for each
   order.
3. Each such word is extended to both sides as far as its period holds, with
   the longest common extension of two places.  Names for all stretches of
   1, 2, 4 ... words give it without hashes or errors.

Defined cases: a null text has no words; an empty table gives an empty result;
repeated rows are treated each on its own; a text of any length is one piece of
work, linear in its words but for a logarithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.llm.words import RunHashes, WordChunk, chunks, mixed

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS_SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at every place of a sequence of numbers."""
    n = len(symbols)
    lengths = [0] * n
    if not n:
        return np.array(lengths, dtype=np.int64)
    starts, group = np.unique(symbols, return_inverse=True)
    count = len(starts)
    ordered = np.argsort(group, kind="stable")
    members = [part.tolist() for part in np.split(ordered, np.cumsum(np.bincount(group))[:-1])]
    group = group.tolist()
    size = [1] * count
    # The groups from the smallest to the largest, as a list linked both ways.
    below, above = list(range(-1, count - 1)), list(range(1, count + 1))
    # For each place plus one: itself while its group waits, else a step towards the nearest such place before it.
    waiting = list(range(n + 1))
    top = count - 1
    while top >= 0:
        inside = [i for i in members[top] if group[i] == top]
        members[top] = []
        length = size[top]
        for i in inside:
            lengths[i] = length
            waiting[i + 1] = i
        followed: dict[int, int] = {}
        for i in inside:
            root = i
            while waiting[root] != root:
                root = waiting[root]
            while i != root:
                waiting[i], i = root, waiting[i]
            if root:
                followed[root - 1] = followed.get(root - 1, 0) + 1
        new_groups: dict[tuple[int, int], list[int]] = {}
        for place, times in followed.items():
            new_groups.setdefault((group[place], times), []).append(place)
        # Each goes right above its old group; of one old group, the suffixes with most copies end up highest.
        for old, times in sorted(new_groups, reverse=True):
            new = len(size)
            places = new_groups[old, times]
            size.append(size[old] + times * length)
            members.append(places)
            for place in places:
                group[place] = new
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
        top = below[top]
    return np.array(lengths, dtype=np.int64)


class _Extensions:
    """Longest common extensions of places of a sequence, to the right and to the left."""

    def __init__(self, symbols: np.ndarray):
        names = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
        self._names = [names]
        width = 1
        # Where all stretches of a width differ, no wider ones are equal.
        while 2 * width <= len(symbols) and names.max() + 1 < len(names):
            pairs = names[:-width] * (len(symbols) + 1) + names[width:]
            names = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
            self._names.append(names)
            width *= 2

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on, for ``a`` below ``b``."""
        found = np.zeros(len(a), dtype=np.int64)
        for level in range(len(self._names) - 1, -1, -1):
            names = self._names[level]
            # Names of the widest level may follow each other many times.
            left = np.arange(len(a))
            while len(left):
                x, y = a[left] + found[left], b[left] + found[left]
                inside = y < len(names)
                left, x, y = left[inside], x[inside], y[inside]
                left = left[names[x] == names[y]]
                found[left] += 1 << level
                if level < len(self._names) - 1:
                    break
        return found

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols up to ``a`` equal those up to ``b``, both included, for ``a`` below ``b``."""
        found = np.zeros(len(a), dtype=np.int64)
        for level in range(len(self._names) - 1, -1, -1):
            names, width = self._names[level], 1 << level
            left = np.arange(len(a))
            while len(left):
                x, y = a[left] - found[left] - width + 1, b[left] - found[left] - width + 1
                inside = x >= 0
                left, x, y = left[inside], x[inside], y[inside]
                left = left[names[x] == names[y]]
                found[left] += width
                if level < len(self._names) - 1:
                    break
        return found


def runs(symbols: np.ndarray, ends: int = 0, min_length: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run of ``min_length`` and more, by start and period.

    Symbols below ``ends`` part one text from the next and occur once each.
    """
    n = len(symbols)
    if n < 2:
        return (np.zeros(0, dtype=np.int64),) * 3
    turned = np.where(symbols < ends, symbols, ends + symbols.max() - symbols)
    extensions = _Extensions(symbols)
    found = []
    for order in (symbols, turned):
        period = lyndon_lengths(order)
        start = np.flatnonzero(symbols >= ends)
        period = period[start]
        after = extensions.right(start, start + period)
        before = extensions.left(start - 1, start + period - 1)
        length = before + period + after
        long = length >= np.maximum(2 * period, min_length)
        found.append(np.stack([start - before, period, length], axis=1)[long])
    start, period, length = np.unique(np.concatenate(found), axis=0).T
    return start, length, period


def _repeated_stretches(chunk: WordChunk, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretches covered by windows of words that occur twice or more in their text."""
    n = len(chunk.hashes)
    none = np.zeros(0, dtype=np.int64)
    if n < window:
        return none, none
    texts = np.repeat(np.arange(len(chunk.text_starts) - 1), np.diff(chunk.text_starts))
    starts = np.arange(n - window + 1)
    starts = starts[texts[starts] == texts[starts + window - 1]]
    keys = RunHashes(chunk.hashes).of(starts, starts + window) ^ mixed(texts[starts] + 1)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated = np.zeros(len(starts), dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    starts = starts[repeated]
    if not len(starts):
        return none, none
    # Stretches of one text that overlap or touch are one.
    parted = (starts[1:] > starts[:-1] + window) | (texts[starts[1:]] != texts[starts[:-1]])
    return starts[np.concatenate(([True], parted))], starts[np.concatenate((parted, [True]))] + window


def chunk_runs(chunk: WordChunk, min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of all texts of a chunk; starts count from the chunk's first word."""
    first, end = _repeated_stretches(chunk, -(-min_length // 2))
    if not len(first):
        return first, first, first
    lengths = end - first
    # The stretches one after the other, each behind a symbol of its own.
    offsets = np.concatenate(([0], np.cumsum(lengths + 1)))[:-1] + 1
    places = np.repeat(first - offsets, lengths) + np.delete(np.arange(lengths.sum() + len(first)), offsets - 1)
    words = np.unique(chunk.hashes[places], return_inverse=True)[1]
    symbols = np.empty(len(places) + len(first), dtype=np.int64)
    symbols[offsets - 1] = np.arange(len(first))
    symbols[np.delete(np.arange(len(symbols)), offsets - 1)] = words + len(first)
    start, length, period = runs(symbols, len(first), min_length)
    stretch = np.searchsorted(offsets, start, side="right") - 1
    return start - offsets[stretch] + first[stretch], length, period


def _collapsed(texts: list[bytes], chunk: WordChunk, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> list[bytes]:
    """The words of each text joined by one space, without those that a run repeats."""
    change = np.zeros(len(chunk.hashes) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    out = []
    for text, a, b in zip(texts, chunk.text_starts[:-1], chunk.text_starts[1:]):
        words = text.split()
        out.append(b" ".join(words if kept[a:b].all() else compress(words, kept[a:b].tolist())))
    return out


def collapse_runs(docs: DataFrame, min_words: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``RUNS_SCHEMA``: the runs of ``min_words`` and more of every row, and its text with one period of each.

    A run's start is the number of its first word, from 0.  A word stays if no
    run repeats it: the first period of a run stays, unless it lies in another.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for at, texts in chunks(t.as_py() for t in batch.column("text")):
                chunk = WordChunk(texts)
                start, length, period = chunk_runs(chunk, min_words)
                collapsed = _collapsed(texts, chunk, start, length, period)
                text = np.searchsorted(chunk.text_starts, start, side="right") - 1
                fields = [pa.array(x) for x in (start - chunk.text_starts[text], length, period)]
                offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(at, len(texts)),
                        pa.array(np.diff(chunk.text_starts)),
                        pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(RUN_TYPE))),
                        pa.array([t.decode("utf-8", "replace") for t in collapsed], pa.string()),
                    ],
                    names=["doc_id", "n_words", "runs", "text"],
                )

    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return read.mapInArrow(found, RUNS_SCHEMA)


def run_digests(found: DataFrame) -> DataFrame:
    """The number of runs of each row of ``collapse_runs``, its longest run, and digests of all runs and of the text."""
    # Of the longest runs, the first in order of start and period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.col3")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
