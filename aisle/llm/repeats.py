"""Removal of passages that occur more than once in a collection, word by word.

A word goes if some run of ``window_words`` consecutive words that covers it
starts anywhere else too.  Every such window holds several shorter phrases; the
one with the smallest hash stands for it, so equal windows have equal phrases,
and neighbouring windows mostly share theirs.  All windows around one place of
a phrase form a passage.

1. Phrases that stand for windows in only one place are dropped.
2. A passage found twice confirms all its windows.  Where a phrase has passages
   that differ, their windows are compared one by one.
3. Documents are dealt into shards.  The phrases of the confirmed passages that
   a shard needs are compiled into an Aho-Corasick automaton, its documents are
   streamed through, and at every place of a phrase the passage is checked by
   its hash.  Each word is one letter to the automaton.

Defined cases: a null text has no words and stays null; repeated rows repeat
each other's passages; an empty table gives an empty result; other columns pass
through, but for columns named ``n_words`` or ``n_removed``, which are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aisle.llm.tables import KEY, row_key, saved, without
from aisle.llm.words import RunHashes, WordChunk, chunks, mixed

PHRASE_WORDS = 8
SHARD_BYTES = 8 << 20
_BLOCK = 1 << 20


def _letters(words: np.ndarray) -> np.ndarray:
    """One byte for each word."""
    return (words >> np.uint64(56)).astype(np.uint8)


def _phrases(words: np.ndarray) -> np.ndarray:
    """For each word the letters of the phrase that starts there, as one 64-bit value."""
    letters = _letters(words)
    view = np.lib.stride_tricks.sliding_window_view(letters, PHRASE_WORDS)
    return np.ascontiguousarray(view).view("<u8").ravel()


def _first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest of every ``width`` consecutive values."""
    at = np.arange(len(values))
    span = 1
    while span < width:
        step = min(span, width - span)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        span += step
    return at


def _passages(chunk: WordChunk, window: int) -> dict[str, np.ndarray]:
    """The passages of a chunk: text, first word in it, windows, phrase and its place, and hash."""
    n = len(chunk.hashes)
    if n < window:
        none = np.zeros(0, dtype=np.int64)
        return dict.fromkeys(("text", "first", "windows", "before", "phrase", "passage"), none)
    phrases = _phrases(chunk.hashes)
    starts = np.arange(n - window + 1)
    at = _first_smallest(mixed(phrases), window - PHRASE_WORDS + 1)
    text = np.repeat(np.arange(len(chunk.text_starts) - 1), np.diff(chunk.text_starts))[: len(starts)]
    whole = starts + window <= chunk.text_starts[text + 1]
    starts, at, text = starts[whole], at[whole], text[whole]
    new = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1]))) if len(at) else np.zeros(0, dtype=np.int64)
    windows = np.diff(np.append(new, len(at)))
    first, at, text = starts[new], at[new], text[new]
    return {
        "text": text,
        "first": first - chunk.text_starts[text],
        "windows": windows,
        "before": at - first,
        "phrase": phrases[at].view(np.int64),
        "passage": RunHashes(chunk.hashes).of(first, first + windows - 1 + window).view(np.int64),
    }


def _places(docs: DataFrame, window: int) -> DataFrame:
    """Every passage of every text, with its row's key and its place there."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("row_key").to_numpy()
            for start, texts in chunks(t.as_py() for t in batch.column("text")):
                p = _passages(WordChunk(texts), window)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[start + p["text"]]),
                        pa.array(p["first"]),
                        pa.array(p["windows"].astype(np.int32)),
                        pa.array(p["before"].astype(np.int32)),
                        pa.array(p["phrase"]),
                        pa.array(p["passage"]),
                    ],
                    names=["row_key", "first", "windows", "before", "phrase", "passage"],
                )

    schema = "row_key long, first long, windows int, before int, phrase long, passage long"
    return docs.mapInArrow(found, schema)


def _compared_windows(contested: DataFrame, window: int) -> DataFrame:
    """The single windows of the passages listed in ``at`` for each text."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("at")
            offsets = np.asarray(lists.offsets)
            at = lists.values
            for start, texts in chunks(t.as_py() for t in batch.column("text")):
                chunk = WordChunk(texts)
                hashes = RunHashes(chunk.hashes)
                rows = slice(offsets[start], offsets[start + len(texts)])
                field = {at.type[i].name: at.field(i).to_numpy()[rows] for i in range(at.type.num_fields)}
                text = np.repeat(np.arange(len(texts)), np.diff(offsets[start : start + len(texts) + 1]))
                first = chunk.text_starts[text] + field["first"]
                ends = first + field["windows"] - 1 + window
                # Two rows may share a key; only the one that holds the passage counts.
                held = ends <= chunk.text_starts[text + 1]
                held[held] = hashes.of(first[held], ends[held]).view(np.int64) == field["passage"][held]
                field = {k: v[held] for k, v in field.items()}
                counts = field["windows"].astype(np.int64)
                step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                starts = np.repeat(first[held], counts) + step
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(batch.column("row_key").to_numpy()[start + text[held]], counts)),
                        pa.array(np.repeat(field["phrase"], counts)),
                        pa.array((np.repeat(field["before"], counts) - step).astype(np.int32)),
                        pa.array(hashes.of(starts, starts + window).view(np.int64)),
                        pa.array(np.repeat(field["places"] == 1, counts)),
                    ],
                    names=["row_key", "phrase", "before", "passage", "single"],
                )

    return contested.mapInArrow(compared, "row_key long, phrase long, before int, passage long, single boolean")


def repeated_passages(docs: DataFrame, window: int, shards: int) -> DataFrame:
    """Confirmed passages of ``docs(row_key, text)``: ``(shard, phrase, before, words, passage)``.

    A shard holds the texts whose keys have the same remainder.  ``passage`` is the hash of ``words`` words, of which the phrase has
    ``before`` ahead of it.  All their windows occur more than once.
    """
    places = saved(_places(docs, window), "repeats-places")
    phrases = saved(places.groupBy("phrase").agg(F.count("*").alias("n")).filter("n > 1").select("phrase"), "repeats-phrases")
    places = saved(places.join(phrases, "phrase"), "repeats-candidates")
    passages = saved(
        places.groupBy("phrase", "passage").agg(
            F.count("*").alias("places"), F.min(F.struct("row_key", "first", "windows", "before")).alias("at")
        ),
        "repeats-passages",
    )
    shard = F.pmod("row_key", F.lit(shards)).alias("shard")
    # A passage that fills a text or a shard is needed there once: the join sees no copies.
    needed = places.select(
        shard, "phrase", "before", (F.col("windows") + (window - 1)).alias("words"), "passage"
    ).distinct()
    whole = needed.join(passages.filter("places > 1").select("phrase", "passage"), ["phrase", "passage"]).select(
        "shard", "phrase", "before", "words", "passage"
    )
    varied = saved(passages.groupBy("phrase").agg(F.count("*").alias("n")).filter("n > 1").select("phrase"), "repeats-varied")
    contested = (
        passages.join(varied, "phrase")
        .groupBy(F.col("at.row_key").alias("row_key"))
        .agg(F.collect_list(F.struct("at.first", "at.windows", "at.before", "phrase", "passage", "places")).alias("at"))
    )
    windows = saved(_compared_windows(docs.join(contested, "row_key"), window), "repeats-windows")
    shared = saved(
        windows.groupBy("phrase", "passage").agg(F.count("*").alias("n"), F.max("single").alias("single"))
        .filter("n > 1 and single").select("phrase", "passage"),
        "repeats-shared",
    )
    needed = windows.filter("single").select(shard, "phrase", "before", F.lit(window).alias("words"), "passage").distinct()
    single = needed.join(shared, ["phrase", "passage"]).select("shard", "phrase", "before", "words", "passage")
    return whole.union(single)


class _Automaton:
    """Finds the confirmed passages of one shard in its texts."""

    def __init__(self, passages: pa.Table):
        column = lambda name: passages.column(name).to_numpy()
        self._hashes = np.unique(column("passage").view(np.uint64))
        shapes = np.unique(np.stack([column("phrase"), column("before"), column("words")], axis=1), axis=0)
        phrases, self._offsets = np.unique(shapes[:, 0], return_index=True)
        self._offsets = np.append(self._offsets, len(shapes))
        self._before, self._words = shapes[:, 1], shapes[:, 2]
        self._found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, phrase in enumerate(phrases.astype("<i8")):
            self._found.add_word(phrase.tobytes().decode("latin-1"), i)
        self._found.make_automaton()

    def covered(self, chunk: WordChunk) -> np.ndarray:
        """For each word of the chunk, whether a confirmed passage covers it."""
        n = len(chunk.hashes)
        text = _letters(chunk.hashes).tobytes().decode("latin-1")
        matches = np.fromiter((x for match in self._found.iter(text) for x in match), dtype=np.int64).reshape(-1, 2)
        edges = np.zeros(n + 1, dtype=np.int64)
        hashes = RunHashes(chunk.hashes)
        counts = np.diff(self._offsets)[matches[:, 1]]
        blocks = np.searchsorted(np.cumsum(counts), np.arange(0, counts.sum(), _BLOCK), side="right")
        for a, b in zip(blocks, [*blocks[1:], len(matches)]):
            part, repeat = matches[a:b], counts[a:b]
            step = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
            shape = np.repeat(self._offsets[part[:, 1]], repeat) + step
            phrase = np.repeat(part[:, 0] - PHRASE_WORDS + 1, repeat)
            starts = phrase - self._before[shape]
            ends = starts + self._words[shape]
            own = np.searchsorted(chunk.text_starts, phrase, side="right")
            inside = (starts >= chunk.text_starts[own - 1]) & (ends <= chunk.text_starts[np.minimum(own, len(chunk.text_starts) - 1)])
            starts, ends = starts[inside], ends[inside]
            known = np.isin(hashes.of(starts, ends), self._hashes)
            edges += np.bincount(starts[known], minlength=n + 1) - np.bincount(ends[known], minlength=n + 1)
        return np.cumsum(edges[:-1]) > 0


def _without_words(text: bytes, starts: np.ndarray, gone: np.ndarray) -> bytes:
    """``text`` less some of its words, each with the white space after it."""
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    bounds = np.append(starts, len(text))[edges].tolist()
    kept, end = [], 0
    for a, b in zip(bounds[0::2], bounds[1::2]):
        kept.append(text[end:a])
        end = b
    return b"".join([*kept, text[end:]])


def remove_repeats(docs: DataFrame, window_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` less the words of repeated passages, with ``n_words`` (before) and ``n_removed``."""
    if window_words < PHRASE_WORDS:
        raise ValueError(f"window_words must be at least {PHRASE_WORDS}")
    spark = docs.sparkSession
    key = row_key(id_col, text_col)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards = max(size // SHARD_BYTES + 1, 8 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = docs.select(key.alias("row_key"), F.col(text_col).cast("string").alias("text"))
    passages = repeated_passages(texts, window_words, shards)
    rows = without(docs, ["n_words", "n_removed"])
    schema = T.StructType([*rows.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    place = rows.columns.index(text_col)

    def cleaned(texts: pa.Table, passages: pa.Table) -> pa.Table:
        texts = texts.drop_columns([KEY])
        automaton = _Automaton(passages) if passages.num_rows else None
        column = texts.column(place)
        out = column.to_pylist()
        n_words, n_removed = np.zeros(len(out), dtype=np.int64), np.zeros(len(out), dtype=np.int64)
        for start, group in chunks(out):
            chunk = WordChunk(group)
            bounds = chunk.text_starts
            n_words[start : start + len(group)] = np.diff(bounds)
            if automaton is None or not len(chunk.hashes):
                continue
            gone = automaton.covered(chunk)
            offset = 0
            for i, text in enumerate(group):
                a, b = bounds[i], bounds[i + 1]
                if gone[a:b].any():
                    n_removed[start + i] = gone[a:b].sum()
                    out[start + i] = _without_words(text, chunk.byte_starts[a:b] - offset, gone[a:b]).decode("utf-8", "surrogatepass")
                offset += len(text) + 1
        texts = texts.set_column(place, texts.schema.field(place), pa.array(out, type=column.type))
        texts = texts.append_column("n_words", pa.array(n_words)).append_column("n_removed", pa.array(n_removed))
        return texts.rename_columns(schema.names)

    # Grouped tables need plain column names, which the caller's may not be.
    keyed = rows.withColumn(KEY, F.pmod(key, F.lit(shards))).toDF(*[f"column_{i}" for i in range(len(rows.columns))], KEY)
    return keyed.groupBy(KEY).cogroup(passages.groupBy("shard")).applyInArrow(cleaned, schema)


def repeated_passages_removed(spark, base_dir: str) -> DataFrame:
    """Words left in every row of ``documents`` once passages of 35 repeated words are gone."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs, window_words=35).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
