"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves at places where a pre-token begins whatever stands
around it: before a space or line break after a visible character. A binary tree
over the leaves keeps sums of characters and tokens. After an edit only the
leaves that it touches are encoded again, with their neighbours where a cut is no
longer such a place, and the sums above them are brought up to date.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.byte_pairs import Shared, Vocabulary, pre_tokens, vocabulary_of
from crashlens.llm.words import chunks

LEAF_CHARS = 512
_CUT = re.compile(r"(?<=\S)[ \n]")


def leaves_of(text: str) -> list[str]:
    """The text in pieces of about LEAF_CHARS; without a place to cut, a piece is longer."""
    out, start = [], 0
    while found := _CUT.search(text, start + LEAF_CHARS):
        out.append(text[start:found.start()])
        start = found.start()
    return [*out, text[start:]]


def count_all(pieces: list[str], vocabulary: Vocabulary) -> np.ndarray:
    """The number of tokens of each piece."""
    slices, counts = pre_tokens(pieces)
    sizes = np.fromiter((len(vocabulary[s]) // 4 for s in slices), np.int64, len(slices))
    sums = np.concatenate([[0], np.cumsum(sizes)])
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]


def tree_of(values: np.ndarray) -> np.ndarray:
    """Node 1 sums all values, node k its children 2k and 2k + 1; the values fill the second half."""
    size = 1 << max(0, (len(values) - 1).bit_length())
    tree = np.zeros(2 * size, np.int64)
    tree[size:size + len(values)] = values
    while size > 1:
        tree[size // 2:size] = tree[size:2 * size].reshape(-1, 2).sum(1)
        size //= 2
    return tree


def put(tree: np.ndarray, leaf: int, value: int) -> None:
    """Set one leaf and the sums above it."""
    node = len(tree) // 2 + leaf
    tree[node] = value
    while node > 1:
        node //= 2
        tree[node] = tree[2 * node] + tree[2 * node + 1]


def edited(text: str, edits: list[dict]) -> str:
    out, at = [], 0
    for e in edits:
        out += [text[at:e["start"]], e["replacement"] or ""]
        at = e["start"] + e["length"]
    return "".join([*out, text[at:]])


def plan_edits(text: str, chars: np.ndarray, tokens: np.ndarray, edits: list[dict]
               ) -> tuple[str, list[str], Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]]:
    """The new text, its pieces to encode again, and what makes its two trees from their token counts.

    Edits are sorted, don't overlap and name places in the old text.
    """
    new = edited(text, edits)
    old = chars[len(chars) // 2:]
    bounds = np.concatenate([[0], np.cumsum(old)])
    first = np.array([e["start"] for e in edits])
    last = first + [e["length"] for e in edits]
    growth = np.concatenate([[0], np.cumsum([len(e["replacement"] or "") - e["length"] for e in edits])])
    moved = bounds + growth[np.searchsorted(last, bounds, "right")]
    inside = np.searchsorted(first, bounds) > np.searchsorted(last, bounds, "right")
    safe = [not i and (p in (0, len(new)) or new[p] in " \n" and not new[p - 1].isspace())
            for i, p in zip(inside.tolist(), moved.tolist())]
    moved[0], safe[0], moved[-1], safe[-1] = 0, True, len(new), True
    touched = np.zeros(len(old), bool)
    for a, b in zip(np.searchsorted(bounds[1:], first), np.searchsorted(bounds[:-1], last, "right")):
        touched[a:b] = True
    starts = np.flatnonzero(safe)
    regions = [(a, b) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()) if b > a + 1 or touched[a]]
    pieces = [new[moved[a]:moved[b]] for a, b in regions]
    if any(len(p) > 8 * LEAF_CHARS * (b - a) for p, (a, b) in zip(pieces, regions)):
        pieces = leaves_of(new)  # a leaf has grown too long: cut the text anew
        return new, pieces, lambda counts: (tree_of(np.array([*map(len, pieces)])), tree_of(counts))

    def updated(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        new_chars, new_tokens = chars.copy(), tokens.copy()
        for piece, count, (a, b) in zip(pieces, counts.tolist(), regions):
            for leaf in range(a, b):
                put(new_chars, leaf, len(piece) if leaf == a else 0)
                put(new_tokens, leaf, count if leaf == a else 0)
        return new_chars, new_tokens

    return new, pieces, updated


def apply_edits(text: str, chars: np.ndarray, tokens: np.ndarray, edits: list[dict],
                vocabulary: Vocabulary) -> tuple[str, np.ndarray, np.ndarray, int]:
    """The new text, its two trees, and how many characters were encoded again."""
    new, pieces, updated = plan_edits(text, chars, tokens, edits)
    return (new, *updated(count_all(pieces, vocabulary) if pieces else np.zeros(0, np.int64)), sum(map(len, pieces)))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(arrays) if arrays else np.zeros(0, np.int64))


def _replaced(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    kept = {n: c for n, c in zip(batch.schema.names, batch.columns)} | columns
    return pa.RecordBatch.from_arrays(list(kept.values()), list(kept))


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """``docs`` with the trees char_sums and token_sums; element 1 (from 0) is the whole text's sum.

    A NULL text is empty and has no tokens. Columns with these names are replaced.
    """
    shared = Shared(docs.sparkSession, ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text_col):
            pieces = [leaves_of(t) for t in pc.fill_null(batch.column(text_col), "").to_pylist()]
            counts = np.split(count_all([p for own in pieces for p in own], vocabulary_of(shared)),
                              np.cumsum([*map(len, pieces)])[:-1])
            yield _replaced(batch, char_sums=_lists([tree_of(np.array([*map(len, p)])) for p in pieces]),
                            token_sums=_lists([tree_of(c) for c in counts]))

    none = F.lit(None).cast("array<long>")
    docs = docs.withColumns({"char_sums": none, "token_sums": none})
    return docs.mapInArrow(run, docs.schema)


def recount(counted: DataFrame, ranks: dict[bytes, int], text_col: str = "text", edits_col: str = "edits") -> DataFrame:
    """``counted`` after its edits: new text and trees, and encoded_chars, the characters encoded again.

    ``edits`` is an array of (start, length, replacement) by places in the old
    text, sorted and without overlap; a NULL or empty one changes nothing. A NULL
    text becomes empty when it is edited.
    """
    shared = Shared(counted.sparkSession, ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text_col):
            plans = []
            for text, chars, tokens, edits in zip(*(batch.column(c).to_pylist() for c in (
                    text_col, "char_sums", "token_sums", edits_col))):
                trees = np.array(chars), np.array(tokens)
                plans.append(plan_edits(text or "", *trees, edits) if edits else (text, [], lambda _, same=trees: same))
            texts, pieces, finish = zip(*plans)
            # The pieces of all texts are encoded in one go.
            again = [p for own in pieces for p in own]
            counts = count_all(again, vocabulary_of(shared)) if again else np.zeros(0, np.int64)
            parts = np.split(counts, np.cumsum([*map(len, pieces)])[:-1])
            chars, tokens = zip(*(f(part) for f, part in zip(finish, parts)))
            encoded = [sum(map(len, own)) for own in pieces]
            yield _replaced(batch, **{text_col: pa.array(texts, batch.column(text_col).type)}, char_sums=_lists(chars),
                            token_sums=_lists(tokens), encoded_chars=pa.array(encoded, pa.int64()))

    return counted.mapInArrow(run, counted.withColumn("encoded_chars", F.lit(0).cast("long")).schema)
