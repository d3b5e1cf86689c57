"""Hard negatives: for an anchor and a positive, the rows of other labels that score just below it.

A score is the inner product of two integer vectors. It is first estimated from codes
of one bit per dimension. A vector is rotated and replaced by the signs of its
components; the length of its projection on that sign vector, its alignment, is stored
with the code. What the projection leaves over is rotated and coded again, so that each
layer has less to explain. Anchors are written as few bits per dimension, and the inner
product with a code is a matter of counting bits.

By the Cauchy-Schwarz inequality, what the last layer leaves over changes the score by at
most the product of its length and the anchor's, so every score lies in a known
interval. Only rows whose interval reaches the ones sought are scored by their integers,
and none of the rows sought is ever missed.

All rows are packed into blocks, and the anchors, too. Each pair of blocks is one unit of
work of bounded size; the best rows of each are merged per anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from crashlens.sources.tables import stored

#: Layers of one-bit codes, and bits for each component of an anchor.
LAYERS, ANCHOR_BITS = 4, 6
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 512


def rotations(size: int, layers: int = LAYERS, seed: int = 0) -> np.ndarray:
    """A random rotation for each layer, the same in every task."""
    draw = np.random.default_rng(seed)
    return np.stack([np.linalg.qr(draw.standard_normal((size, size)))[0] for _ in range(layers)])


class Codes:
    """One-bit codes of vectors (rows) with their alignments and what all layers leave over."""

    def __init__(self, vectors: np.ndarray, turns: np.ndarray):
        rest, size = vectors.astype(float), vectors.shape[1]
        self.bits, self.alignments = [], []
        for turn in turns:
            rest = rest @ turn.T
            sign = np.where(rest > 0, 1.0, -1.0) / np.sqrt(size)
            along = (rest * sign).sum(1)
            self.bits.append(np.packbits(rest > 0, axis=1).view(np.uint64))
            self.alignments.append(along)
            rest = rest - along[:, None] * sign
        self.left_over = np.linalg.norm(rest, axis=1)


class Anchor:
    """A vector in planes of bits: for each layer its turned components, rounded to a few bits each."""

    def __init__(self, vector: np.ndarray, turns: np.ndarray, bits: int = ANCHOR_BITS):
        turned, self.layers, self.length = vector.astype(float), [], float(np.linalg.norm(vector))
        for turn in turns:
            turned = turn @ turned
            low = turned.min()
            step = (turned.max() - low) / (2 ** bits - 1) or 1.0
            steps = np.rint((turned - low) / step).astype(np.uint8)
            planes = [np.packbits(steps >> b & 1).view(np.uint64) for b in range(bits)]
            missed = float(np.linalg.norm(turned - low - step * steps))
            self.layers.append((low, step, int(steps.sum()), planes, missed))

    def bounds(self, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that each coded vector can have with this one."""
        middle, size = np.zeros(len(codes.left_over)), 64 * codes.bits[0].shape[1]
        reach = codes.left_over * self.length
        for bits, along, (low, step, total, planes, missed) in zip(codes.bits, codes.alignments, self.layers):
            ones = np.bitwise_count(bits).sum(1, dtype=np.int64)
            shared = sum(np.bitwise_count(bits & plane).sum(1, dtype=np.int64) << b for b, plane in enumerate(planes))
            middle += along * (low * (2 * ones - size) + step * (2 * shared - total)) / np.sqrt(size)
            reach += np.abs(along) * missed
        reach += 1e-9 * (np.abs(middle) + reach) + 1e-6  # rounding
        return middle - reach, middle + reach


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:n]


def _fifth(values: np.ndarray, n: int) -> float:
    """The n-th greatest value; at least n rows reach it."""
    return float(np.partition(values, len(values) - n)[len(values) - n]) if len(values) >= n else -np.inf


def first_of_label(anchor: np.ndarray, low: np.ndarray, high: np.ndarray, use: np.ndarray,
                   vectors: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n best rows among ``use`` and their scores; equal scores by the smaller id."""
    at = np.flatnonzero(use)
    at = at[high[at] >= _fifth(low[at], n)]
    scores = vectors[at] @ anchor
    best = _best(scores, ids[at], n)
    return at[best], scores[best]


def first_below(anchor: np.ndarray, low: np.ndarray, high: np.ndarray, use: np.ndarray, positive: int, share: tuple[int, int],
                vectors: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The n best rows among ``use`` that score at most ``positive`` and at least its share."""
    part, whole = share
    least = part * positive / whole
    at = np.flatnonzero(use & (low <= positive) & (high >= least))
    sure = (low[at] >= least) & (high[at] <= positive)
    at = at[high[at] >= _fifth(low[at[sure]], n)]
    scores = vectors[at] @ anchor
    inside = (part * positive <= whole * scores) & (scores <= positive)
    at, scores = at[inside], scores[inside]
    best = _best(scores, ids[at], n)
    return at[best], scores[best]


def _packed(size: int):
    """Blocks of rows; shorter vectors get zeros at their end."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                vectors = part.column("vector")
                full = np.zeros((part.num_rows, size), np.int64)
                full[np.arange(size) < vectors.value_lengths().to_numpy()[:, None]] = vectors.flatten().to_numpy()
                columns = [part.column(n).to_numpy() for n in ("row", "id", "label")]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (*columns, full)],
                                                 ["rows", "ids", "labels", "vectors"])
    return run


def _searched(turns: np.ndarray, search: Callable, names: list[str]):
    """What ``search`` finds for every anchor of a block among the rows of another block."""
    size = turns.shape[1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = codes = None
        for batch in batches:
            for i in range(batch.num_rows):
                rows, ids, labels, vectors = (np.frombuffer(batch.column(n)[i].as_py(), np.int64)
                                              for n in ("rows", "ids", "labels", "vectors"))
                vectors = vectors.reshape(-1, size)
                if held != rows[0]:
                    held, codes = rows[0], Codes(vectors, turns)
                out = []
                for anchor in batch.column("anchors")[i].as_py():
                    vector = np.zeros(size, np.int64)
                    vector[:len(anchor["vector"])] = anchor["vector"]
                    out += search(anchor, vector, *Anchor(vector, turns).bounds(codes), rows, ids, labels, vectors)
                columns = zip(*out) if out else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
    return run


def _of_all(blocks: DataFrame, anchors: DataFrame, turns: np.ndarray, search: Callable, names: list[str]) -> DataFrame:
    """Every block of anchors against every block of rows."""
    parts = -(-anchors.count() // BLOCK_ANCHORS)
    packed = (anchors.groupBy(F.pmod(F.xxhash64("row"), F.lit(max(parts, 1))).alias("block"))
              .agg(F.collect_list(F.struct(*anchors.columns)).alias("anchors")))
    return blocks.crossJoin(packed.select("anchors")).mapInArrow(_searched(turns, search, names), ", ".join(f"{n} long" for n in names))


def _first(found: DataFrame, group: list[str], n: int) -> DataFrame:
    order = W.partitionBy(*group).orderBy(F.desc("score"), "id", "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", scale: int = 256, n_positives: int = 5, n_negatives: int = 5,
                   share: tuple[int, int] = (80, 100)) -> DataFrame:
    """One row per negative: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    A component becomes ``scale`` times its value, rounded down, and a score is the
    inner product of two such vectors. Of equal scores the smaller id comes first.
    The positives of an anchor are its best ``n_positives`` other rows with its label.
    The negatives of each are the best ``n_negatives`` rows of other labels that score
    at most as much as the positive and at least ``share`` of it. Where there are
    fewer, all are returned.

    Rows with a NULL id, label or vector, or with a component that is NULL or no finite
    number, take no part; other columns don't matter. A shorter vector counts as if it
    ended in zeros. Rows that share an id are still different rows. Scores must fit
    into 64 bits.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    used = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))
    used = stored(used, "integer-vectors")
    longest = used.agg(F.max(F.size("vector"))).first()[0] or 1
    turns = rotations(-(-longest // 64) * 64)
    blocks = stored(used.select("row", "id", "label", "vector").mapInArrow(
        _packed(turns.shape[1]), "rows binary, ids binary, labels binary, vectors binary"), "vector-blocks")
    anchors = used.where("is_anchor").select("row", "id", "label", "vector")

    def positives(anchor, vector, low, high, rows, ids, labels, vectors):
        use = (labels == anchor["label"]) & (rows != anchor["row"])
        at, scores = first_of_label(vector, low, high, use, vectors, ids, n_positives)
        return list(zip([anchor["row"]] * len(at), rows[at], ids[at], scores))

    def negatives(anchor, vector, low, high, rows, ids, labels, vectors):
        other, out = labels != anchor["label"], []
        for p in anchor["positives"]:
            at, scores = first_below(vector, low, high, other, p["score"], share, vectors, ids, n_negatives)
            out += zip([anchor["row"]] * len(at), [p["rank"]] * len(at), rows[at], ids[at], scores)
        return out

    chosen = _first(_of_all(blocks, anchors, turns, positives, ["row", "found", "id", "score"]), ["row"], n_positives)
    chosen = stored(chosen, "positives")
    known = chosen.groupBy("row").agg(F.collect_list(F.struct("rank", "score")).alias("positives"))
    found = _first(_of_all(blocks, anchors.join(known, "row"), turns, negatives, ["row", "positive", "found", "id", "score"]),
                   ["row", "positive"], n_negatives)
    return (found.withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
            .join(chosen.select("row", F.col("rank").alias("positive"), F.col("id").alias("positive_id"),
                                F.col("score").alias("positive_score")), ["row", "positive"])
            .join(anchors.select("row", F.col("id").alias("anchor_id")), "row")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
