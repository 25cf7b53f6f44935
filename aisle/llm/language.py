"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of some labelled
text.  A text is parsed against each: from the left, the longest run that occurs
in the labelled text is a phrase.  The better a language fits, the longer the
phrases and the fewer of them.  Their number times the logarithm of the labelled
text's length, per character, estimates the cross entropy; the least wins.

Long texts are parsed in blocks of a fixed number of characters, all blocks of a
batch side by side, so every character of every text counts.

Defined cases: a text that is null or has no letter is ``und`` with score 0, and
so is every text if no labelled text was given; ties go to the first language in
alphabetical order; repeated rows are judged each; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# The labelled sample is bounded: this many texts of a language, and characters of each.
SAMPLE_TEXTS = 64
SAMPLE_CHARS = 512

UNKNOWN = "und"
_BLOCK = 256
_PARTS = 64
_CHUNK_CHARS = 2 << 20


def labelled_samples(
    labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS, text_col: str = "text", lang_col: str = "lang"
) -> dict[str, str]:
    """Labelled text by language: the different starts of texts whose hashes are smallest."""
    rows = labelled.select(
        F.col(lang_col).alias("lang"), F.substring(F.col(text_col).cast("string"), 1, chars).alias("text")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Copies have equal hashes and would fill the sample with one text.
    order = [F.xxhash64("text"), "text"]
    first = lambda rows, *by: rows.withColumn("n", F.row_number().over(W.partitionBy(*by).orderBy(*order))).filter(F.col("n") <= texts)
    # A language may have most of the texts, so each is thinned in parts first.
    parts = first(rows.distinct().withColumn("part", F.pmod(F.hash("text"), F.lit(_PARTS))), "lang", "part")
    found: dict[str, list[str]] = {}
    for row in first(parts, "lang").orderBy("lang", "n").collect():
        found.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(texts) for lang, texts in found.items()}


def suffix_automaton(letters: list[int], alphabet: int) -> np.ndarray:
    """Next state by state and letter, -1 where no substring goes on; state 0 is the empty string."""
    following: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for letter in letters:
        state = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and letter not in following[at]:
            following[at][letter] = state
            at = link[at]
        if at >= 0:
            target = following[at][letter]
            if length[target] != length[at] + 1:
                copy = len(following)
                following.append(dict(following[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and following[at].get(letter) == target:
                    following[at][letter] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[state] = target
        last = state
    table = np.full((len(following), alphabet), -1, dtype=np.int32)
    for state, row in enumerate(following):
        for letter, target in row.items():
            table[state, letter] = target
    return table


class LanguageModel:
    """Automata of all languages over one alphabet: white space and signs, letters, others, padding."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in samples]
        texts = [text.lower() for _, text in samples]
        letters = sorted({c for text in texts for c in text if c.isalpha()})
        # Unknown letters come second to last, so that no automaton has a way on for them.
        self._codes = np.zeros(0x110000, dtype=np.uint8 if len(letters) < 250 else np.uint16)
        self._unknown, self._padding = len(letters) + 1, len(letters) + 2
        self._codes[0x80:] = self._unknown
        self._codes[[*range(ord("a"), ord("z") + 1)]] = self._unknown
        self._codes[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self._tables, self._bits = [], []
        for text in texts:
            table = suffix_automaton(self._encoded(text).tolist(), self._padding + 1)
            table[:, self._padding] = np.arange(len(table))
            self._tables.append(table)
            self._bits.append(np.log2(max(len(text), 2)))

    def _encoded(self, text: str) -> np.ndarray:
        return self._codes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")]

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Bits per character of each text (rows) under each language (columns)."""
        encoded = [self._encoded(text.lower()) for text in texts]
        blocks = np.array([-(-len(e) // _BLOCK) for e in encoded])
        firsts = np.cumsum(blocks) - blocks
        cells = np.full(blocks.sum() * _BLOCK, self._padding, dtype=self._codes.dtype)
        for first, e in zip(firsts, encoded):
            cells[first * _BLOCK : first * _BLOCK + len(e)] = e
        columns = np.ascontiguousarray(cells.reshape(-1, _BLOCK).T).astype(np.intp)
        lengths = np.array([len(e) for e in encoded])
        result = np.empty((len(texts), len(self._tables)))
        for k, (table, bits) in enumerate(zip(self._tables, self._bits)):
            width = table.shape[1]
            flat, restart = table.ravel(), np.maximum(table[0], 0)
            state = np.zeros(columns.shape[1], dtype=np.int32)
            phrases = np.ones(columns.shape[1], dtype=np.int32)
            for column in columns:
                following = flat[state * np.intp(width) + column]
                ended = following < 0
                phrases += ended
                state = np.where(ended, restart[column], following)
            result[:, k] = np.add.reduceat(phrases, firsts) * bits / lengths
        return result


@lru_cache(maxsize=2)
def _model(samples: tuple[tuple[str, str], ...]) -> LanguageModel:
    return LanguageModel(samples)


def _judged(texts: list[str | None], model: LanguageModel | None) -> tuple[list[str], list[float]]:
    """Language and score of each text; the score is the lead over the second best."""
    langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    if model is None:
        return langs, scores

    def judge(rows: list[int]) -> None:
        entropies = model.entropies([texts[i] for i in rows])
        best = entropies.argmin(axis=1)
        ordered = np.sort(entropies, axis=1)
        lead = 1 - ordered[:, 0] / ordered[:, 1] if ordered.shape[1] > 1 else np.ones(len(rows))
        for i, k, score in zip(rows, best, lead):
            langs[i], scores[i] = model.languages[k], float(score)

    rows, size = [], 0
    for i, text in enumerate(texts):
        if text and any(map(str.isalpha, text)):
            rows.append(i)
            size += len(text) + _BLOCK
        if size >= _CHUNK_CHARS:
            judge(rows)
            rows, size = [], 0
    if rows:
        judge(rows)
    return langs, scores


def detect(docs: DataFrame, samples: dict[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row of ``docs``."""
    fixed = tuple(sorted(samples.items()))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(fixed) if fixed else None
        for batch in batches:
            langs, scores = _judged(batch.column(1).to_pylist(), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return read.mapInArrow(judged, "doc_id long, lang_pred string, score double")


def document_languages(spark, base_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``; a quarter of the rows is held out from learning."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    samples = labelled_samples(docs.filter(~held_out))
    return detect(docs, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
