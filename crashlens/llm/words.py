"""Words and word shingles of many texts at once, as numpy arrays.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text handled at once; the arrays made from it take about thirty times as much memory.
CHUNK_BYTES = 1 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about ``limit`` bytes of text; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // limit
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def step(x: np.ndarray) -> np.ndarray:
    """The next value of the random sequence that each element carries."""
    return mix(x + _GOLDEN)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, and where each text's words begin (one more at the end)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return flat.filter(full), before[offsets]


def numbered(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's index among the distinct words, and the distinct words' 64-bit hashes."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    return coded.indices.to_numpy(), hashes


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a text, and each run's text number.

    A text with fewer words has one shingle of all its words; an empty text has none.
    """
    counts = np.diff(offsets)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - np.repeat(offsets[:-1], counts)
    length = np.minimum(size, counts)[owner]
    starts = np.flatnonzero(place + length <= counts[owner])
    out = np.zeros(len(starts), np.uint64)
    for k in range(size):
        inside = length[starts] > k
        at = starts[inside]
        out[inside] = mix(out[inside] * np.uint64(31) + hashes[at + k] + np.uint64(k + 1))
    return out, owner[starts]


def shingle_counts(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hash, text number and how often it occurs there."""
    words, offsets = split_words(texts)
    codes, hashes = numbered(words)
    found, owner = shingles(hashes[codes], offsets, size)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(first)
    return found[starts], owner[starts], np.diff(np.append(starts, len(found)))
