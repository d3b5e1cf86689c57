"""Byte-level byte-pair encoding of whole texts and its inverse.

Texts are split into pre-tokens without a regular expression. Every code point
gets a class; a small automaton over classes says where pre-tokens begin. Each
class is a function from the automaton's states to its states, and chains of
functions are again functions, so many stretches of text are run side by side
and joined afterwards. Pre-tokens are then merged by the vocabulary's ranks,
each distinct one once per task.

The splitting agrees with the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import base64
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import chunks

#: Bytes up to which a pre-token is merged by plain search.
LONG_PRE_TOKEN = 256

# Classes of characters.
LETTER, NUMBER, OTHER, SPACE, GAP, BLANK, SHORT, LONG, START = range(9)
# SPACE: a space before a visible character; GAP: other white space there; BLANK: white
# space before white space or the end; SHORT and LONG: an apostrophe that one or two
# letters follow as in 's and 're; START: before a text.

# States after a character, named by what the current pre-token can take next.
FRESH, LETTERS, NUMBERS, OTHERS, ANY, BLANKS, ONE_MORE, TWO_MORE = range(8)
_RUN = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SHORT: OTHERS, LONG: OTHERS}


def _move(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether a pre-token begins at this character."""
    if kind == START:
        return FRESH, False
    if state == TWO_MORE:
        return ONE_MORE, False
    if state == ONE_MORE:
        return FRESH, False
    if kind == BLANK:
        return BLANKS, state != BLANKS
    if kind == SPACE:
        return ANY, True
    if kind == GAP:
        return FRESH, True
    if state == ANY or state == _RUN[kind]:
        return _RUN[kind], False
    if kind in (SHORT, LONG):
        return (ONE_MORE if kind == SHORT else TWO_MORE), True
    return _RUN[kind], True


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """State moves, beginnings, all functions that chains of classes can be, and their chaining with a class."""
    moves = np.array([[_move(s, k)[0] for k in range(9)] for s in range(8)], np.uint8)
    begins = np.array([[_move(s, k)[1] for k in range(9)] for s in range(8)], bool)
    known = {tuple(range(8)): 0}
    functions, chained = [tuple(range(8))], []
    for f in functions:
        row = []
        for kind in range(9):
            g = tuple(int(moves[s, kind]) for s in f)
            if g not in known:
                known[g] = len(functions)
                functions.append(g)
            row.append(known[g])
        chained.append(row)
    return moves, begins, np.array(functions, np.uint8), np.array(chained, np.uint16)


@cache
def _classes() -> np.ndarray:
    """The class of each code point: LETTER, NUMBER, OTHER, or GAP for white space."""
    out = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, range(0xD800))) + "".join(map(chr, range(0xE000, 0x110000)))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", GAP)):
        for run in regex.finditer(pattern, every):
            a, b = run.span()
            shift = lambda i: i if i < 0xD800 else i + 0x800
            out[shift(a):shift(b - 1) + 1] = kind
    return out


def begins(codes: np.ndarray, first: np.ndarray, width: int = 256) -> np.ndarray:
    """Where pre-tokens begin in texts laid end to end.

    ``codes``: code points, with one placeholder before each text, at ``first``.
    """
    kinds = _classes()[codes]
    white = kinds == GAP
    white[first] = False
    n = len(kinds)
    following = np.ones(n + 2, bool)  # white space or the end of the text comes next
    following[:n - 1] = white[1:]
    following[first[1:] - 1] = True
    kinds[white] = np.where(following[:n][white], BLANK, np.where(codes[white] == 32, SPACE, GAP))
    marks = np.flatnonzero(codes == 39)
    after = np.concatenate([codes, np.zeros(2, codes.dtype)])
    after[first] = 0
    one, two = after[marks + 1], after[marks + 2]
    kinds[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
    kinds[marks[np.logical_or.reduce([(one == a) & (two == b) for a, b in pairs])]] = LONG
    kinds[first] = START

    moves, starts, functions, chained = _tables()
    rows = -(-n // width)
    grid = np.full(rows * width, START, np.uint8)
    grid[:n] = kinds
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    whole = np.zeros(rows, np.uint16)
    for column in grid:
        whole = chained[whole, column]
    state, entry = FRESH, np.empty(rows, np.uint8)
    for i, f in enumerate(whole.tolist()):
        entry[i] = state
        state = functions[f, state]
    out = np.empty((width, rows), bool)
    for i, column in enumerate(grid):
        out[i] = starts[entry, column]
        entry = moves[entry, column]
    return out.T.reshape(-1)[:n]


def pre_tokens(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The pre-tokens of all texts in order, and how many each text has."""
    joined = "\0" + "\0".join(texts)
    first = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    found = begins(codes, first)
    found[first] = False
    cut = found.copy()
    cut[first] = True  # a placeholder also ends the text before it
    cuts = np.append(np.flatnonzero(cut), len(joined))
    real = found[cuts[:-1]]
    starts = cuts[:-1][real]
    slices = [joined[a:b] for a, b in zip(starts.tolist(), cuts[1:][real].tolist())]
    return slices, np.diff(np.searchsorted(starts, np.append(first, len(joined))))


class Vocabulary(dict):
    """Ranks of byte strings; as a mapping, the packed ids of each pre-token, merged when first asked for."""

    #: Memory for what was merged before; a task gives it back when it ends.
    MOST_BYTES, ENTRY_BYTES = 48 << 20, 250

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.used = 0
        self.ranks = ranks
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            self.pieces[rank] = piece
        self.lengths = np.array([len(p) for p in self.pieces])
        self.bytes = np.frombuffer(b"".join(self.pieces), np.uint8)
        self.places = np.cumsum(self.lengths) - self.lengths

    def __missing__(self, pre_token: str) -> bytes:
        ids = merge(pre_token.encode(), self.ranks)
        ids = struct.pack(f"<{len(ids)}I", *ids)
        size = self.ENTRY_BYTES + 4 * len(pre_token) + len(ids)
        if self.used + size > self.MOST_BYTES:
            self.clear()
        if size < self.MOST_BYTES // 8:
            self[pre_token] = ids
            self.used += size
        return ids

    def clear(self) -> None:
        super().clear()
        self.used = 0


def merge(content: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join the neighbouring pieces of lowest rank, leftmost first, until no pair has a rank."""
    if content in ranks:
        return [ranks[content]]
    if len(content) > LONG_PRE_TOKEN:
        return _merge_long(content, ranks)
    none = len(ranks) + 1
    pieces = [content[i:i + 1] for i in range(len(content))]
    joined = [ranks.get(content[i:i + 2], none) for i in range(len(content) - 1)]
    while joined and (least := min(joined)) < none:
        i = joined.index(least)
        pieces[i:i + 2] = [pieces[i] + pieces[i + 1]]
        del joined[i]
        if i < len(joined):
            joined[i] = ranks.get(pieces[i] + pieces[i + 1], none)
        if i:
            joined[i - 1] = ranks.get(pieces[i - 1] + pieces[i], none)
    return [ranks[p] for p in pieces]


def _merge_long(content: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same by a heap of pairs, for pre-tokens too long to search again after each merge."""
    n = len(content)
    ends, before = list(range(1, n + 1)), list(range(-1, n - 1))  # by where a piece starts; 0: joined to another
    waiting: list[tuple[int, int, int]] = []

    def offer(start: int, end: int) -> None:
        if (rank := ranks.get(content[start:end])) is not None:
            heappush(waiting, (rank, start, end))

    for i in range(n - 1):
        offer(i, i + 2)
    while waiting:
        _, start, end = heappop(waiting)
        middle = ends[start]
        if not middle or middle >= end or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if end < n:
            before[end] = start
            offer(start, ends[end])
        if before[start] >= 0:
            offer(before[start], end)
    out, i = [], 0
    while i < n:
        out.append(ranks[content[i:ends[i]]])
        i = ends[i]
    return out


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 byte string and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


_OPEN: dict[str, Vocabulary] = {}


def vocabulary_of(shared) -> Vocabulary:
    """The task's Python process builds the tables of a shared vocabulary once."""
    if shared.id not in _OPEN:
        _OPEN.clear()
        _OPEN[shared.id] = Vocabulary(shared.value)
    return _OPEN[shared.id]


class Shared:
    """Ranks sent to every executor once; a vocabulary has a fixed size."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        self._sent = spark.sparkContext.broadcast(ranks)
        self.id = uuid.uuid4().hex

    @property
    def value(self) -> dict[bytes, int]:
        return self._sent.value


def encode_texts(texts: list[str], vocabulary: Vocabulary) -> tuple[list[bytes], list[bytes]]:
    """Of each text: its ids, and the byte at which each token ends, as little-endian 32-bit integers."""
    slices, counts = pre_tokens(texts)
    packed = list(map(vocabulary.__getitem__, slices))
    ids, ends, at = [], [], 0
    for n in counts.tolist():
        own = b"".join(packed[at:at + n])
        ids.append(own)
        ends.append(np.cumsum(vocabulary.lengths[np.frombuffer(own, "<u4")]).astype("<u4").tobytes())
        at += n
    return ids, ends


def decode_ids(ids: bytes, ends: bytes, vocabulary: Vocabulary) -> bytes:
    """The bytes of a text, each token's written at its own place."""
    tokens, stops = np.frombuffer(ids, "<u4"), np.frombuffer(ends, "<u4").astype(np.int64)
    if not len(tokens):
        return b""
    lengths = vocabulary.lengths[tokens]
    shift = vocabulary.places[tokens] - (stops - lengths)
    return vocabulary.bytes[np.arange(stops[-1]) + np.repeat(shift, lengths)].tobytes()


def _with(batch: pa.RecordBatch, drop: str | None, **columns) -> pa.RecordBatch:
    kept = [(n, batch.column(n)) for n in batch.schema.names if n != drop]
    return pa.RecordBatch.from_arrays([a for _, a in kept] + list(columns.values()),
                                      [n for n, _ in kept] + list(columns))


def _encoding(shared: Shared, text_col: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(shared)
        for batch in chunks(batches, text_col):
            ids, ends = encode_texts(pc.fill_null(batch.column(text_col), "").to_pylist(), vocabulary)
            yield _with(batch, text_col, token_ids=pa.array(ids, pa.binary()), token_ends=pa.array(ends, pa.binary()))
        vocabulary.clear()
    return run


def _decoding(shared: Shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(shared)
        for batch in chunks(batches, "token_ids"):
            pairs = zip(batch.column("token_ids").to_pylist(), batch.column("token_ends").to_pylist())
            yield _with(batch, "token_ends", decoded=pa.array([decode_ids(*p, vocabulary) for p in pairs], pa.binary()))
    return run


def encode(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """``docs`` with token_ids and token_ends in place of the text.

    Both are packed little-endian unsigned 32-bit integers: the ids, and the
    byte offset at which each token ends. Every row stays, whatever its other
    columns hold; a NULL or empty text has no tokens. Columns of ``docs`` named
    like the new ones are replaced.
    """
    docs = docs.drop("token_ids", "token_ends")
    schema = docs.drop(text_col).withColumns({"token_ids": F.lit(b""), "token_ends": F.lit(b"")}).schema
    return docs.mapInArrow(_encoding(Shared(docs.sparkSession, ranks), text_col), schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the bytes of each text as ``decoded`` in place of token_ends."""
    schema = encoded.drop("token_ends", "decoded").withColumn("decoded", F.lit(b"")).schema
    return encoded.drop("decoded").mapInArrow(_decoding(Shared(encoded.sparkSession, ranks)), schema)


def round_trip(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """``docs`` encoded and decoded again, with token_ids and decoded in place of the text.

    The same rows as from ``decode(encode(docs))``. There each task holds two Python
    processes with a vocabulary and a batch of texts each; here both steps share one.
    """
    shared = Shared(docs.sparkSession, ranks)
    encoding, decoding = _encoding(shared, text_col), _decoding(shared)
    docs = docs.drop(*{"token_ids", "token_ends", "decoded"} - {text_col})
    schema = docs.drop(text_col).withColumns({"token_ids": F.lit(b""), "decoded": F.lit(b"")}).schema
    return docs.mapInArrow(lambda batches: decoding(encoding(batches)), schema)
