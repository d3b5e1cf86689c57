"""Scoring texts with a bigram model whose estimates are interpolated.

The probability of a word is a mix of its relative frequency after the word
before it, its relative frequency anywhere, and a uniform share. The weights of
the mix depend on how often the word before was seen; expectation maximisation
learns them on the training tokens, each held out in turn: its own occurrence is
deleted from all counts by which it is predicted.

Texts are handled in chunks. A chunk asks for the corpus counts of its distinct
words and word pairs. The questions are dealt out by ranges of a 64-bit hash, so
a very frequent word is one number for each chunk, and no table of all words is
ever in one place. A chunk then gets its answers back and scores its texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.key_ranges import cuts, from_planes, pack, planes, ranges_for, unpack
from crashlens.llm.words import chunks, mix, numbered, split_words
from crashlens.sources.tables import stored

END, BEFORE_FIRST = np.uint64(2), np.uint64(4)
ODD = np.uint64(1)
#: Pairs are told apart by 48 bits, words by all 63; most keys are pairs, and shorter ones take less space.
PAIR_BITS = np.uint64(0xFFFFFFFFFFFF0000)
#: Text of one chunk. The larger it is, the fewer chunks ask for the same keys.
CHUNK_BYTES = 3 << 20
#: Contexts are grouped by the bits of their count; ratios are kept to a quarter of an octave.
LEVELS, STEPS, OCTAVES = 24, 4, 64

_CHUNK = "chunk string, doc_ids binary, held_out binary, ends binary, tokens binary, words binary, n_tokens long, n_trained long, n_learned long"


def _chunked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chunk: its documents, where they end, and each token's number among the distinct words."""
    for batch in chunks(batches, limit=CHUNK_BYTES):
        words, offsets = split_words(pc.ascii_lower(batch.column("text")))
        codes, hashes = numbered(words)
        ends = offsets[1:] + np.arange(1, batch.num_rows + 1)
        tokens = np.full(ends[-1], len(hashes), np.int32)
        inner = np.ones(len(tokens), bool)
        inner[ends - 1] = False
        tokens[inner] = codes
        # Hashes of words are even; END is one of them. Pairs get odd keys.
        hashes = np.append(hashes & ~ODD, END)
        held = batch.column("held_out").to_numpy(zero_copy_only=False).astype(np.uint8)
        ids = pc.fill_null(batch.column("doc_id"), 0).to_numpy()
        unnamed = batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
        row = [uuid.uuid4().hex, ids.tobytes(), (held + 2 * unnamed).astype(np.uint8).tobytes(), ends.astype(np.int64).tobytes(), planes(tokens),
               hashes.tobytes(), len(tokens), int(np.diff(ends, prepend=0)[held == 0].sum()), int((held == 0).sum())]
        kinds = [pa.string(), *[pa.binary()] * 5, *[pa.int64()] * 3]
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)],
                                         [f.split()[0] for f in _CHUNK.split(", ")])


class _Chunk:
    """A chunk's tokens with the distinct keys of its words and word pairs."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["doc_ids"], np.int64)
        marks = np.frombuffer(row["held_out"], np.uint8)
        self.held_out, self.unnamed = marks % 2 > 0, marks > 1
        self.ends = np.frombuffer(row["ends"], np.int64)
        hashes = np.frombuffer(row["words"], np.uint64)
        words = hashes[from_planes(row["tokens"], np.int32)]
        before = np.concatenate([[BEFORE_FIRST], words[:-1]])
        self.starts = np.concatenate([[0], self.ends[:-1]])
        before[self.starts] = BEFORE_FIRST
        pairs = mix(before * np.uint64(31) + words) & PAIR_BITS | ODD
        self.keys, places = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        self.word, self.pair = places[:len(words)], places[len(words):]
        self.trained = np.repeat(~self.held_out, self.ends - self.starts)
        self.counts = (np.bincount(self.word[self.trained], minlength=len(self.keys))
                       + np.bincount(self.pair[self.trained], minlength=len(self.keys)))

    def of_context(self, counts: np.ndarray, texts: int) -> np.ndarray:
        """How often each token's context was seen; a text's beginning as often as there are texts."""
        out = np.concatenate([[texts], counts[self.word][:-1]])
        out[self.starts] = texts
        return out


def _questions(ranges: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                chunk = _Chunk(row)
                parts = cuts(chunk.keys, ranges)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _, _ in parts], pa.int32()), pa.array([row["chunk"]] * len(parts)),
                     pa.array([pack(chunk.keys[a:b]) for _, a, b in parts], pa.binary()),
                     pa.array([planes(chunk.counts[a:b].astype(np.uint32)) for _, a, b in parts], pa.binary())],
                    ["part", "chunk", "keys", "counts"])
    return run


def _answers(table: pa.Table) -> pa.Table:
    """The sums over all chunks of the counts of one range of keys, for each chunk that asked."""
    keys = [unpack(k) for k in table["keys"].to_pylist()]
    counts = np.concatenate([from_planes(c, np.uint32) for c in table["counts"].to_pylist()])
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, places, counts)
    answers = np.split(totals[places], np.cumsum([len(k) for k in keys])[:-1])
    words = np.zeros(len(keys), np.int64)
    words[0] = ((totals > 0) & (distinct & ODD == 0)).sum()
    return pa.table({"part": table["part"], "chunk": table["chunk"], "n_words": words,
                     "totals": pa.array([planes(a) for a in answers], pa.binary())})


def _with_totals(batch: pa.RecordBatch) -> Iterator[tuple[_Chunk, np.ndarray]]:
    for i in range(batch.num_rows):
        row = batch.slice(i, 1).to_pylist()[0]
        parts = sorted(row["answers"], key=lambda a: a["part"])
        yield _Chunk(row), np.concatenate([from_planes(a["totals"], np.int64) for a in parts])


def _level(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(context.astype(float))[1], LEVELS - 1)


def _cells(n: int, v: int, texts: int):
    """Counts of training tokens by context level and by both estimates' ratios to the uniform share."""
    def place(p: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            octaves = np.clip(np.log2(p * (v + 1)), -OCTAVES / 2 + 1, OCTAVES / 2 - 1)
        return np.where(p > 0, np.round((octaves + OCTAVES / 2) * STEPS), 0).astype(np.int64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, totals in _with_totals(batch):
                used = chunk.trained
                context = chunk.of_context(totals, texts)[used] - 1
                pair = (totals[chunk.pair[used]] - 1) / np.maximum(context, 1)
                word = (totals[chunk.word[used]] - 1) / max(n - 1, 1)
                size = OCTAVES * STEPS
                cell = (_level(context) * size + place(pair)) * size + place(word)
                found, counts = np.unique(cell, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["cell", "n"])
    return run


def learn_weights(cells: dict[int, int], rounds: int = 100) -> np.ndarray:
    """For each context level the weights of pair, word and uniform estimate, by expectation maximisation."""
    if not cells:
        return np.tile([0.0, 0.0, 1.0], (LEVELS, 1))
    size = OCTAVES * STEPS
    cell, n = (np.array(x) for x in zip(*sorted(cells.items())))
    level = cell // size ** 2
    codes = np.stack([cell // size % size, cell % size])
    ratio = np.vstack([np.where(codes > 0, 2.0 ** (codes / STEPS - OCTAVES / 2), 0), np.ones(len(cell))])
    weights = np.full((LEVELS, 3), 1 / 3)
    for _ in range(rounds):
        part = weights[level].T * ratio
        part *= n / part.sum(0)
        # One imagined token for each estimate keeps all weights above 0.
        weights = np.stack([np.bincount(level, p, LEVELS) for p in part], 1) + 1
        weights = weights / weights.sum(1, keepdims=True)
    return weights


def _scores(n: int, v: int, texts: int, weights: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, totals in _with_totals(batch):
                context, seen = chunk.of_context(totals, texts), totals[chunk.word]
                w = weights[_level(context)]
                p = (w[:, 0] * totals[chunk.pair] / np.maximum(context, 1) + w[:, 1] * seen / max(n, 1)
                     + w[:, 2] / (v + 1))
                base = np.log10((seen + 0.5) / (n + 0.5 * (v + 1)))
                added = lambda x: np.add.reduceat(x, chunk.starts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chunk.ids, mask=chunk.unnamed), pa.array(chunk.held_out), pa.array(chunk.ends - chunk.starts),
                     pa.array(added((seen > 0).astype(np.int64))), pa.array(np.full(len(chunk.ids), n)),
                     pa.array(added(base)), pa.array(added(np.log10(p)))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Learns from the documents for which ``held_out`` is false or NULL and scores
    all. Tokens are words with A-Z in lower case, and one end for each text; a
    NULL or empty text is its end only. ``score`` is the log10 probability of the
    text, ``base_score`` that of single words with half a count added.
    Repeated rows count as often as they stand. If
    there is nothing to learn from, the model is uniform over no known words and
    gives every token probability 1.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    made = stored(texts.mapInArrow(_chunked, _CHUNK), "text-chunks")
    tokens, n, learned = (x or 0 for x in made.agg(F.sum("n_tokens"), F.sum("n_trained"), F.sum("n_learned")).first())
    asked = made.mapInArrow(_questions(ranges_for(2 * tokens)), "part int, chunk string, keys binary, counts binary")
    answered = stored(asked.groupBy("part").applyInArrow(
        _answers, "part int, chunk string, n_words long, totals binary"), "chunk-counts")
    v = answered.agg(F.sum("n_words")).first()[0] or 0

    answers = answered.groupBy("chunk").agg(F.collect_list(F.struct("part", "totals")).alias("answers"))
    full = made.join(answers, "chunk")
    cells = (full.mapInArrow(_cells(n, v, learned), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
             .collect())  # at most LEVELS * (OCTAVES * STEPS) ** 2 cells, however large the corpus
    weights = learn_weights({r["cell"]: r["n"] for r in cells})
    return full.mapInArrow(_scores(n, v, learned, weights),
                           "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                           "base_score double, score double")
