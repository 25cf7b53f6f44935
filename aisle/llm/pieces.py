"""SentencePiece encoding and decoding, and sampled segmentations for subword regularisation.

``sample`` draws several different segmentations of each text, as if one after
the other without putting back, with probabilities by the weights of their
pieces.  Every segmentation has its log-probability plus Gumbel noise as its
value, and the largest values are the sample.  An A* search over the lattice of
pieces finds them without listing all: the largest value among many
segmentations is itself Gumbel distributed around their total weight, which is
known for each place.  The search follows the largest value down to one
segmentation; at every place it passes, one draw below that value stands for
all ways not taken, until the search returns to the best of them.  The best
value left at the end gives each segmentation's chance to be in such a sample.

Many texts are searched at once.  The lattice holds each different word of them
once, and the way down leads through all their words side by side, since no
piece crosses from one word to the next.

Defined cases: a null or empty text has one segmentation, without pieces; a
text with fewer segmentations than asked for gives all of them, each with
inclusion 1; repeated rows with equal keys are drawn alike; an empty table gives
an empty result.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Characters of the texts that are searched at once; a longer text is searched alone.
_BATCH_CHARS = 1_000_000
_LEAST = 1e-300


class Pieces:
    """The pieces of a model, each with a weight.

    A merge-based model ranks its pieces but has no probabilities: rank r
    weighs 1 / (r + 1), to the power of ``sharpness``.  Characters without a
    piece become the pieces of their bytes.
    """

    def __init__(self, path: str, sharpness: float):
        self.processor = SentencePieceProcessor(model_file=path)
        size = self.processor.get_piece_size()
        pieces: dict[str, tuple[int, float]] = {}
        written = []
        self.byte_ids = np.zeros(256, np.int32)
        for i in range(size):
            piece = self.processor.id_to_piece(i)
            if self.processor.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                written.append(bytes([int(piece[3:5], 16)]))
            elif self.processor.is_control(i) or self.processor.is_unknown(i):
                written.append(b"")
            else:
                pieces[piece] = i, -sharpness * math.log1p(max(-self.processor.get_score(i), 0.0))
                written.append(piece.replace(SPACE, " ").encode())
        self.written = pa.array(written, pa.large_binary())
        self.byte_weight = -sharpness * math.log1p(size)
        starts = sorted({piece[:n] for piece in pieces for n in range(1, len(piece) + 1)}, key=lambda s: (len(s), s))
        number = {"": 0} | {start: n for n, start in enumerate(starts, 1)}
        # For each length, the number of its first start, and every start as the one before it and a character.
        self.steps = [
            (number[same[0]], pa.array([number[s[:-1]] << 21 | ord(s[-1]) for s in same], pa.int64()))
            for same in (list(group) for _, group in groupby(starts, key=len))
        ]
        self.ids = np.array([-1, *(pieces.get(s, (-1,))[0] for s in starts)], np.int32)
        self.weights = np.array([-np.inf, *(pieces.get(s, (-1, -np.inf))[1] for s in starts)])
        self.goes_on = np.zeros(len(number), bool)
        self.goes_on[[number[s[:-1]] for s in starts]] = True

    def places(self, word: str) -> list[tuple]:
        """For each place of a word its ways on, as end, id and log-weight, and the log-weight of all segmentations from there."""
        lattice = Lattice(pa.array([word.replace(SPACE, " ")]), self)
        found = []
        for start in range(len(word)):
            place = lattice.base[len(word) - start]
            ways = np.flatnonzero(lattice.weights[:, place] > -np.inf)
            found.append(
                ([(start + 1 + w, (int(lattice.ids[w, place]),), lattice.weights[w, place]) for w in ways], lattice.total[place])
            )
        return found


class Lattice:
    """The ways to cut each of some words into pieces.

    Words are ranked by length, longest first.  The place of word r with d
    characters left is ``base[d] + r``, so words advance side by side.  Row n of
    ``ids`` and ``weights`` stands for pieces of n + 1 characters.
    """

    def __init__(self, words: pa.StringArray, pieces: Pieces):
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        order = np.argsort(-lengths, kind="stable")
        self.rank = np.empty(len(words), np.int64)
        self.rank[order] = np.arange(len(words))
        self.lengths = lengths = lengths[order]
        _, ends, data = words.take(pa.array(order)).cast(pa.large_string()).buffers()
        text = data.to_pybytes()[: np.frombuffer(ends, np.int64)[len(words)]].decode().replace(" ", SPACE) if data else ""
        longest = int(lengths.max(initial=0))
        counts = np.cumsum(np.bincount(lengths, minlength=longest + 1)[::-1])[::-1]
        self.base = np.append(0, np.cumsum(counts))
        left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(text))
        ranks = np.repeat(np.arange(len(words)), lengths)
        places = self.base[left] + ranks
        codes = np.full(max(self.base[-1], 1), -1)
        codes[places] = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        self.left = np.zeros(len(codes), np.int64)
        self.left[places] = left
        after = np.arange(len(codes))
        after[places] = self.base[left - 1] + ranks
        self._find(codes, after, len(words), pieces)
        self._weigh(longest)

    def _find(self, codes: np.ndarray, after: np.ndarray, ends: int, pieces: Pieces) -> None:
        """Sets the pieces that start at each place."""
        self.ids = np.full((len(pieces.steps), len(codes)), -1, np.int32)
        self.weights = np.full(self.ids.shape, -np.inf)
        at = reached = np.arange(ends, len(codes))
        state = np.zeros(len(at), np.int64)
        for n, (base, steps) in enumerate(pieces.steps):
            found = pc.index_in(pa.array(state << 21 | codes[reached]), value_set=steps)
            state = found.fill_null(-base).to_numpy().astype(np.int64) + base
            self.ids[n, at] = pieces.ids[state]
            self.weights[n, at] = pieces.weights[state]
            if n == 0:
                alone = at[pieces.ids[state] < 0]
                code = codes[alone]
                self.ids[0, alone] = np.where(code < 128, pieces.byte_ids[code & 127], -1 - code)
                self.weights[0, alone] = pieces.byte_weight * _utf8_size(code)
            more = np.flatnonzero(pieces.goes_on[state] & (state > 0))
            if not len(more):
                self.ids, self.weights = self.ids[: n + 1], self.weights[: n + 1]
                break
            at, state, reached = at[more], state[more], after[reached[more]]

    def _weigh(self, longest: int) -> None:
        """Sets the log-weight of all segmentations from each place on, the heaviest way there, and its share."""
        self.total = np.zeros(self.ids.shape[1])
        self.heaviest = np.zeros(len(self.total), np.int64)
        self.share = np.ones(len(self.total))
        # The log-share of all other ways, which one minus a share near 1 would lose.
        self.rest = np.full(len(self.total), -np.inf)
        base = self.base.tolist()
        for left in range(1, longest + 1):
            a, b = base[left], base[left + 1]
            rows = min(left, len(self.ids))
            mass = self.weights[:rows, a:b].copy()
            for n in range(rows):
                to = base[left - n - 1]
                mass[n] += self.total[to : to + b - a]
            heaviest = mass.argmax(axis=0)
            most = mass[heaviest, np.arange(b - a)]
            mass -= most
            mass[heaviest, np.arange(b - a)] = -np.inf
            rest = np.exp(mass).sum(axis=0)
            none = np.flatnonzero(rest == 0)
            rest[none] = np.where((mass[:, none] > -np.inf).any(axis=0), _LEAST, 0)
            self.heaviest[a:b] = heaviest
            self.share[a:b] = 1 / (1 + rest)
            log = np.log1p(rest)
            self.total[a:b] = most + log
            with np.errstate(divide="ignore"):
                self.rest[a:b] = np.log(rest) - log

    def log_shares(self, left: int, place: int) -> np.ndarray:
        """Of each way on from one place."""
        rows = min(left, len(self.ids))
        to = self.base[left - rows : left][::-1] + place - self.base[left]
        return self.weights[:rows, place] + self.total[to] - self.total[place]

    def _other(self, left: np.ndarray, place: np.ndarray, draw: np.ndarray) -> np.ndarray:
        """The way at each place, other than the heaviest, whose share holds the number drawn."""
        way = self.heaviest[place]
        going = np.arange(len(place))
        for n in range(len(self.ids)):
            here = place[going]
            known = (self.weights[n, here] > -np.inf) & (self.heaviest[here] != n)
            some, here = going[known], here[known]
            to = self.base[left[some] - n - 1] + here - self.base[left[some]]
            way[some] = n
            draw[some] -= np.exp(self.weights[n, here] + self.total[to] - self.total[here])
            going = going[draw[going] >= 0]
            if not len(going):
                break
        return way

    def descend(self, ranks: np.ndarray, left: np.ndarray, noise: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Draws a way to the end of each word: pieces, as places in ``ids``, and how many each word has.

        ``first`` is each word's first number in ``noise``.
        """
        count = np.zeros(len(ranks), np.int64)
        owners = np.flatnonzero(left)
        ranks, left, first = ranks[owners], left[owners], first[owners]
        steps = []
        while len(owners):
            place = self.base[left] + ranks
            way, draw = self.heaviest[place], noise[first] - self.share[place]
            others = np.flatnonzero(draw >= 0)
            if len(others):
                way[others] = self._other(left[others], place[others], draw[others])
            steps.append((owners, way * len(self.total) + place))
            count[owners] += 1
            left = left - way - 1
            on = np.flatnonzero(left)
            owners, ranks, left, first = owners[on], ranks[on], left[on], first[on] + 1
        start = np.cumsum(count) - count
        pieces = np.empty(count.sum(), np.int64)
        for n, (owners, piece) in enumerate(steps):
            pieces[start[owners] + n] = piece
        return pieces, count


def _utf8_size(code: np.ndarray) -> np.ndarray:
    return 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)


class _Path:
    """A segmentation, and the best value among the ways not taken at its places.

    The pieces before ``own`` belong to the path that this one left.  ``log`` is
    the log-probability of those, ``others`` the log-share of the ways left at
    the first own place, where the ways ``gone`` are taken.
    """

    def __init__(
        self, pieces: np.ndarray, own: int, log: float, others: float | None, gone: set[int], log_probability: float
    ):
        self.pieces, self.own, self.log, self.others, self.gone = pieces, own, log, others, gone
        self.log_probability = log_probability
        self.left: list[int] = []

    def draw(self, lattice: Lattice, value: float, random: np.random.Generator) -> None:
        """Draws the best value, below the given one, among all ways not taken, and the place where it lies."""
        most = float(self.mass.max())
        self.value = -math.inf
        if most == -math.inf:
            return
        upto = np.exp(self.mass - most).cumsum()
        mass = most + math.log(upto[-1])
        self.value = mass - math.log(math.exp(min(mass - value, 700.0)) + random.standard_exponential())
        self.at = int(upto.searchsorted(random.random() * upto[-1], "right"))
        while self.at == len(self.mass) - 1:
            looked = self.at
            _look([self], lattice, 4 * looked)
            further = self.mass[looked:]
            upto = np.exp(further - further.max()).cumsum()
            self.at = looked + int(upto.searchsorted(random.random() * upto[-1], "right"))


def _look(paths: list[_Path], lattice: Lattice, looked: int) -> None:
    """Weighs the ways not taken at the first own places one by one, then those at all places after them together."""
    own = np.full((len(paths), looked + 1), -1)
    for row, path in zip(own, paths):
        part = path.pieces[path.own : path.own + looked + 1]
        row[: len(part)] = part
    way, place = np.divmod(own, len(lattice.total))
    total = lattice.total[place]
    # A word's last piece has nothing after it.
    after = np.zeros(own.shape)
    after[:, :-1] = total[:, 1:]
    after[lattice.left[place] == way + 1] = 0.0
    logs = np.where(own < 0, 0.0, lattice.weights[way, place] + after - total)
    # What follows the last piece is not looked at, so only the places before it are weighed.
    logs[:, -1] = 0.0
    others = np.where(way == lattice.heaviest[place], lattice.rest[place], np.log1p(-np.minimum(np.exp(logs), 0.5)))
    others[own < 0] = -np.inf
    before = np.array([[path.log] for path in paths]) + np.cumsum(logs, axis=1) - logs
    for path, before, others, more in zip(paths, before, others, own[:, -1] >= 0):
        if path.others is not None:
            others[0] = path.others
        path.before, path.mass = before, before + others
        if more:
            beyond = float(before[-1])
            if path.log_probability > beyond - 0.01:
                _look([path], lattice, len(path.pieces))
                continue
            path.mass[-1] = beyond + math.log1p(-math.exp(path.log_probability - beyond))
        if path.left:
            path.mass[path.left] = -np.inf


class _Search:
    """The search for the segmentations of one text, whose words are ``first`` up to ``last``."""

    def __init__(self, first: int, last: int, seed: int):
        self.first, self.last = first, last
        self.random = np.random.Generator(np.random.SFC64(seed % 2**64))
        self.paths: list[_Path] = []

    def best(self) -> float:
        """The largest value left."""
        return max(path.value for path in self.paths)

    def turn(self, lattice: Lattice) -> tuple[int, int | None] | None:
        """Takes the best way left: the word to go on from, and its characters left; None if no way is left."""
        if not self.paths:
            self.value = float(self.random.gumbel())
            self.head = None
            return self.first, None
        path = max(self.paths, key=lambda path: path.value)
        self.value, at = path.value, path.at if path.value > -math.inf else 0
        if self.value == -math.inf:
            return None
        size = len(lattice.total)
        taken, place = divmod(int(path.pieces[path.own + at]), size)
        left = int(lattice.left[place])
        gone = {taken} | (path.gone if at == 0 else set())
        logs = lattice.log_shares(left, place)
        ways = [w for w, log in enumerate(logs.tolist()) if log > -math.inf and w not in gone]
        shares = [max(math.exp(logs[w]), _LEAST) for w in ways]
        point, i = self.random.random() * sum(shares), 0
        while i < len(ways) - 1 and point >= shares[i]:
            point -= shares[i]
            i += 1
        rest = sum(shares[:i]) + sum(shares[i + 1 :])
        before = path.pieces[: path.own + at]
        self.head = (before, ways[i] * size + place, float(path.before[at]), math.log(rest) if rest else -math.inf, gone)
        path.left.append(at)
        path.mass[at] = -np.inf
        path.draw(lattice, self.value, self.random)
        # Words before this one have ended: count the word ends among the pieces.
        ways_before, places_before = np.divmod(before, size)
        word = self.first + int(np.count_nonzero(lattice.left[places_before] == ways_before + 1))
        return word, left - ways[i] - 1

    def add(self, own: np.ndarray, log_probability: float) -> _Path:
        """Takes the path found, given its pieces after the first one chosen."""
        if self.head:
            before, piece, log, others, gone = self.head
            path = _Path(np.concatenate([before, [piece], own]), len(before), log, others, gone, log_probability)
        else:
            path = _Path(own, 0, 0.0, None, set(), log_probability)
        self.paths.append(path)
        return path


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts as pieces see them, each with the spaces before it, and the first word of each text.

    No piece holds a space after another character: words are cut independently.
    """
    texts = pc.replace_substring(texts.cast(pa.large_string()), SPACE, " ")
    none, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    marked = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(none, texts, space))
    _, offsets, data = marked.buffers()
    offsets = np.frombuffer(offsets, np.int64)[marked.offset : marked.offset + len(marked) + 1]
    letters = np.frombuffer(data, np.uint8)[: offsets[-1]] if data else np.empty(0, np.uint8)
    starts = letters == 32
    starts[1:] &= letters[:-1] != 32
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.append(np.flatnonzero(starts), len(letters))
    words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(letters))
    return words, np.searchsorted(starts, offsets)


def _words(text: str) -> list[str]:
    """A text's words as pieces see them."""
    return [word.replace(" ", SPACE) for word in _cut(pa.array([text]))[0].to_pylist()]


def _searched(texts: pa.Array, seeds: list[int], pieces: Pieces, k: int) -> tuple[Lattice, list[_Search]]:
    """The searches of all texts, after ``k`` segmentations each."""
    words, firsts = _cut(texts)
    coded = words.dictionary_encode()
    lattice = Lattice(coded.dictionary, pieces)
    ranks = lattice.rank[coded.indices.to_numpy()]
    lengths = lattice.lengths[ranks]
    chars = np.append(0, np.cumsum(lengths))
    searches = [_Search(*one) for one in zip(firsts[:-1].tolist(), firsts[1:].tolist(), seeds)]
    noise = np.empty(chars[-1])
    whole = lattice.total[lattice.base[lengths] + ranks]
    totals = [float(whole[search.first : search.last].sum()) for search in searches]
    for _ in range(k):
        left = np.zeros(len(ranks), np.int64)
        going = []
        for search, total in zip(searches, totals):
            turn = search.turn(lattice)
            if turn:
                word, rest = turn
                going.append((search, total))
                left[word : search.last] = lengths[word : search.last]
                if rest is not None:
                    left[word] = rest
                search.random.random(out=noise[chars[word] : chars[search.last]])
        if not going:
            break
        found, count = lattice.descend(ranks, left, noise, chars[:-1])
        upto = np.append(0, np.cumsum(count))
        weights = lattice.weights.ravel()[found]
        paths = []
        for search, total in going:
            own = slice(upto[search.first], upto[search.last])
            fixed = lattice.weights.ravel()[[*search.head[0], search.head[1]]].sum() if search.head else 0.0
            paths.append(search.add(found[own], float(weights[own].sum() + fixed) - total))
        _look(paths, lattice, 32)
        for (search, _), path in zip(going, paths):
            path.draw(lattice, search.value, search.random)
    return lattice, searches


def _spelled(ids: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids with the bytes of characters without a piece, and the place of each former id, and the end, among them."""
    lost = np.flatnonzero(ids < 0)
    if not len(lost):
        return ids, np.arange(len(ids) + 1)
    sizes = np.ones(len(ids), np.int64)
    codes = -1 - ids[lost]
    sizes[lost] = _utf8_size(codes)
    places = np.append(0, np.cumsum(sizes))
    spelled = np.repeat(ids, sizes)
    for code in np.unique(codes).tolist():
        at = places[lost[codes == code]]
        for n, byte in enumerate(chr(code).encode()):
            spelled[at + n] = pieces.byte_ids[byte]
    return spelled, places


def _drawn(texts: pa.Array, seeds: list[int], pieces: Pieces, k: int) -> pa.RecordBatch:
    """The sampled segmentations of all texts: row, number, ids, log-probability, inclusion, and whether the ids give back the text."""
    lattice, searches = _searched(texts, seeds, pieces, k)
    rows = np.repeat(np.arange(len(searches)), [len(search.paths) for search in searches])
    numbers = [n for search in searches for n in range(1, len(search.paths) + 1)]
    paths = [path.pieces for search in searches for path in search.paths]
    ids = lattice.ids.ravel()[np.concatenate(paths)]
    bounds = np.append(0, np.cumsum([len(path) for path in paths]))
    log_probabilities = np.array([path.log_probability for search in searches for path in search.paths])
    thresholds = np.array([search.best() for search in searches])[rows]
    inclusions = -np.expm1(-np.exp(np.minimum(log_probabilities - thresholds, 700.0)))
    ids, places = _spelled(ids, pieces)
    bounds = places[bounds]
    _, ends, data = pieces.written.take(pa.array(ids)).buffers()
    ends = np.frombuffer(ends, np.int64)[bounds].tolist()
    written = memoryview(data or b"")
    wanted = [text.encode() for text in texts.to_pylist()]
    # The first word's space is not part of the text.
    decodes = [bytes(written[a + 1 : b]) == wanted[row] for row, a, b in zip(rows.tolist(), ends, ends[1:])]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(rows),
            pa.array(numbers, pa.int32()),
            pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
            pa.array(log_probabilities),
            pa.array(inclusions),
            pa.array(decodes, pa.bool_()),
        ],
        names=["row", "sample", "ids", "log_probability", "inclusion", "decodes"],
    )


def sampled(text: str, pieces: Pieces, k: int, seed: int) -> list[tuple[list[int], float, float]]:
    """Up to ``k`` different segmentations: ids, log-probability and inclusion, best value first."""
    drawn = _drawn(pa.array([text]), [seed], pieces, k)
    return list(zip(*(drawn.column(name).to_pylist() for name in ("ids", "log_probability", "inclusion"))))


@lru_cache(maxsize=2)
def _pieces(path: str, sharpness: float) -> Pieces:
    return Pieces(path, sharpness)


def encode(texts: Column, path: str) -> Column:
    """The model's own segmentation of each text, as ids."""

    @F.arrow_udf("array<int>")
    def encoded(column: pa.Array) -> pa.Array:
        model = _pieces(path, 1.0).processor
        return pa.array([None if t is None else model.encode(t) for t in column.to_pylist()], pa.list_(pa.int32()))

    return encoded(texts)


def decode(ids: Column, path: str) -> Column:
    """The text of each list of ids."""

    @F.arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        model = _pieces(path, 1.0).processor
        return pa.array([None if i is None else model.decode(i) for i in column.to_pylist()], pa.string())

    return decoded(ids)


def sample(
    rows: DataFrame, path: str, key_cols: list[str], k: int = 3, sharpness: float = 1.0, text_col: str = "text"
) -> DataFrame:
    """Key columns, then ``sample`` from 1, ``ids``, ``log_probability``, ``inclusion`` and ``decodes`` of each segmentation.

    ``decodes`` tells whether the ids give back the text.
    """
    schema = rows.select(*key_cols).schema.add("sample", T.IntegerType()).add("ids", T.ArrayType(T.IntegerType()))
    schema = schema.add("log_probability", T.DoubleType()).add("inclusion", T.DoubleType()).add("decodes", T.BooleanType())

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(path, sharpness)
        for whole in batches:
            texts = pc.fill_null(whole.column(0), "")
            group = np.cumsum(pc.utf8_length(texts).to_numpy(), dtype=np.int64) // _BATCH_CHARS
            bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
            for start, end in zip(bounds, bounds[1:]):
                batch = whole.slice(start, end - start)
                found = _drawn(texts.slice(start, end - start), batch.column(1).to_pylist(), pieces, k)
                keys = batch.select(range(2, batch.num_columns)).take(found.column(0))
                yield pa.RecordBatch.from_arrays([*keys.columns, *found.columns[1:]], names=schema.names)

    read = rows.select(F.col(text_col).cast("string").alias("_text"), F.xxhash64(*key_cols).alias("_seed"), *key_cols)
    return read.mapInArrow(drawn, schema)


def sampled_documents(spark, base_dir: str) -> DataFrame:
    """Three sampled segmentations of every row of ``documents``, and whether each decodes to its text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return sample(spark.read.parquet(f"{base_dir}/documents.parquet"), path, ["doc_id"])
