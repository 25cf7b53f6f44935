"""Words of many texts at once, and hashes of any run of consecutive words.

A word is a run of characters other than space and the control characters
9 to 13.  Texts are handled as UTF-8, in chunks of bounded size, with numpy:
prefix sums of a polynomial over the bytes hash every word, and prefix sums
over the word hashes hash any run of words in constant time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

CHUNK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the multiplier and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))

        def powers(base: int) -> np.ndarray:
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            return np.multiply.accumulate(factors)

        _powers, _inverses = powers(_MULTIPLIER), powers(_INVERSE)
    return _powers[:n], _inverses[:n]


class RunHashes:
    """Hashes of runs of a sequence of 64-bit values; equal runs have equal hashes."""

    def __init__(self, values: np.ndarray):
        powers, self._back = _power_tables(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each run [start, end)."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])


class WordChunk:
    """The words of some texts, one after the other.

    ``text_starts[i]`` is the position of text i's first word among all words,
    with one more entry for the end; ``hashes`` has one value per word.
    """

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
        lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
        inside = np.concatenate(([False], ~_SPACE[data]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.byte_starts, self.byte_ends = edges[0::2], edges[1::2]
        self.hashes = RunHashes(_BYTE_VALUES[data]).of(self.byte_starts, self.byte_ends)
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        self.text_starts = np.searchsorted(self.byte_starts, offsets)


def chunks(texts: Iterable[str | None], chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8 in order, grouped up to ``chunk_bytes``, each group with its first index.

    A longer text is a group of its own; a missing text counts as empty.
    """
    group: list[bytes] = []
    size = first = 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if group and size + len(data) > chunk_bytes:
            yield first, group
            group, size, first = [], 0, i
        group.append(data)
        size += len(data) + 1
    if group:
        yield first, group
