"""Packing of documents into training sequences of a fixed number of tokens.

Each task keeps a bounded number of open sequences and goes through its
documents once.  A document longer than a sequence first fills whole ones.
What is left goes where it fits best; if it fits nowhere and no more sequences
may be opened, its head fills up the fullest one, which is then complete.
Sequences that a task leaves open are merged afterwards with those of other
tasks, and the very last tokens form short sequences whose lengths are powers
of two, which need no padding.

Defined cases: a null text counts as empty and gives the end token alone;
repeated rows are packed each; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import string
import unicodedata
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aisle.llm.tables import saved

TOKENIZER_FILE = "word_bpe_49k.json"
# Tokens that one task of the final merge takes on.
MERGE_TOKENS = 1 << 20
_BATCH_TOKENS = 1 << 20

SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, complete boolean"


class WordTokenizer:
    """Token ids of texts, for tokenizers that ignore case and white space and mark the ends of words.

    The ids of words seen before are kept, up to a bounded number of words.
    New words that consist of letters are tokenized together, as one text.
    """

    max_words = 1_000_000
    max_word_bytes = 64

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._ends = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        self._ends[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._ids: dict[bytes, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        # A token such as an end mark may stand anywhere, also within a word.
        if any(token in text for token in self._added):
            return self._whole(text)
        words = text.encode("utf-8", "replace").split()
        known = self._ids
        if len(known) > self.max_words:
            known.clear()
        ids = [*map(known.get, words)]
        if None in ids:
            found = self._learned({w for w, i in zip(words, ids) if i is None})
            known.update((w, i) for w, i in found.items() if len(w) <= self.max_word_bytes)
            ids = [found[w] if i is None else i for w, i in zip(words, ids)]
        return b"".join(ids)

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(ids, dtype="<u4").tobytes()

    def _learned(self, new: set[bytes]) -> dict[bytes, bytes]:
        """Ids of words, most of them put together from a run of letters and the signs after it."""
        found: dict[bytes, bytes] = {}
        parts: list[tuple[bytes, bytes, str]] = []
        letters: dict[bytes, bytes | None] = {}
        signs: dict[str, bytes] = {"": b""}
        for word in new:
            text = word.decode("utf-8")
            stem = text.rstrip(string.punctuation)
            plain = _plain(stem)
            if plain is None:
                found[word] = self._whole(text)
                continue
            key = plain.encode("utf-8")
            letters[key] = self._ids.get(key)
            parts.append((word, key, text[len(stem) :]))
        unknown = [key for key, ids in letters.items() if ids is None]
        ids = np.frombuffer(self._whole(b" ".join(unknown).decode("utf-8")), dtype="<u4")
        ends = np.flatnonzero(self._ends[ids]) + 1
        data = ids.tobytes()
        start = 0
        for key, end in zip(unknown, (4 * ends).tolist(), strict=True):
            letters[key] = data[start:end]
            if len(key) <= self.max_word_bytes:
                self._ids[key] = letters[key]
            start = end
        for word, key, after in parts:
            if after not in signs:
                signs[after] = self._ids.get(after.encode()) or self._whole(after)
                if len(after) <= self.max_word_bytes:
                    self._ids[after.encode()] = signs[after]
            found[word] = letters[key] + signs[after]
        return found


def _plain(text: str) -> str | None:
    """``text`` in lower case if it is a run of letters that normalisation leaves alone."""
    if not text.isalpha():
        return None
    lower = text.lower()
    if text.isascii():
        return lower
    # A capital sigma turns into either of two letters, and some letters into one with a mark of its own.
    steady = "\u03a3" not in text and lower.isalpha() and unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", lower)
    return lower if steady else None


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


class _Windows:
    """The open sequences of one task, by free space."""

    def __init__(self, length: int, most_open: int, first_id: int):
        self.length, self.most_open, self.next_id = length, most_open, first_id
        self.open: list[tuple[int, int]] = []  # (free tokens, sequence)
        self.full: set[int] = set()

    def place(self, size: int) -> Iterator[tuple[int, int, int]]:
        """``(sequence, offset, tokens)`` of each piece of a document of ``size`` tokens."""
        while size >= self.length:
            yield self._new(), 0, self.length
            self.full.add(self.next_id - 1)
            size -= self.length
        while size:
            best = bisect_left(self.open, (size,))
            if best == len(self.open) and len(self.open) < self.most_open:
                free, sequence = self.length, self._new()
            else:
                # The tightest fit, or else the fullest sequence takes the head of the piece.
                free, sequence = self.open.pop(best if best < len(self.open) else 0)
            taken = min(size, free)
            yield sequence, self.length - free, taken
            size -= taken
            if free > taken:
                insort(self.open, (free - taken, sequence))
            else:
                self.full.add(sequence)

    def _new(self) -> int:
        self.next_id += 1
        return self.next_id - 1


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows of the result as Arrow batches of a bounded number of tokens."""
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
    held: list[tuple] = []
    size = 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*held), types)], names=names)

    for row in rows:
        held.append(row)
        size += len(row[2]) // 4 + 16
        if size >= _BATCH_TOKENS:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _first_id(stage: int) -> int:
    """Sequence numbers of a task start where no other task's lie."""
    return (stage << 62) | (TaskContext.get().partitionId() << 36)


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 4096,
    most_open: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of all documents: ``ids`` of ``doc_id`` from ``start`` on lie at ``offset`` of a sequence.

    ``ids`` are little-endian unsigned 32-bit numbers.
    """
    if length & (length - 1):
        raise ValueError("length must be a power of two")
    end = np.array([end_id], dtype="<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer_path).encode
        windows = _Windows(length, most_open, _first_id(0))
        waiting: dict[int, list[tuple]] = {}

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = encode(text.as_py() or "") + end
                    total = len(ids) // 4
                    start = 0
                    for sequence, offset, size in windows.place(total):
                        piece = (doc_id, start, ids[4 * start : 4 * (start + size)], total, sequence, offset)
                        waiting.setdefault(sequence, []).append(piece)
                        start += size
                    for sequence in windows.full:
                        yield from ((*piece, True) for piece in waiting.pop(sequence))
                    windows.full.clear()
            for pieces in waiting.values():
                yield from ((*piece, False) for piece in pieces)

        return _batches(rows())

    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    first = saved(read.mapInArrow(packed, SCHEMA), "packing-sequences")
    return first.filter("complete").unionByName(_merged(first.filter("not complete"), length)).drop("complete")


def _merged(left: DataFrame, length: int) -> DataFrame:
    """The pieces of open sequences, put one after the other into full ones."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            sequence = _first_id(1)
            waiting: list[tuple] = []  # pieces of the sequence being filled
            filled = 0
            for batch in batches:
                for doc_id, start, ids, total in zip(*[batch.column(i).to_pylist() for i in range(4)]):
                    while ids:
                        head = ids[: 4 * (length - filled)]
                        waiting.append((doc_id, start, head, total, sequence, filled, True))
                        start, ids, filled = start + len(head) // 4, ids[len(head) :], filled + len(head) // 4
                        if filled == length:
                            yield from waiting
                            sequence, waiting, filled = sequence + 1, [], 0
            # The rest is cut at powers of two, the largest first.
            offset = 0
            room = 1 << filled.bit_length() - 1 if filled else 0
            for doc_id, start, ids, total, *_ in waiting:
                while ids:
                    head = ids[: 4 * (room - offset)]
                    yield doc_id, start, head, total, sequence, offset, True
                    size = len(head) // 4
                    start, ids, offset, filled = start + size, ids[len(head) :], offset + size, filled - size
                    if offset == room:
                        sequence, offset = sequence + 1, 0
                        room = 1 << filled.bit_length() - 1 if filled else 0

        return _batches(rows())

    tokens = left.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    parts = tokens // (4 * MERGE_TOKENS) + 1
    return left.select("doc_id", "start", "ids", "doc_tokens").repartition(parts).mapInArrow(merged, SCHEMA)


def packed_sequences(spark, base_dir: str) -> DataFrame:
    """Where every token of every row of ``documents`` lies in sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(docs, path, end_id=2).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
