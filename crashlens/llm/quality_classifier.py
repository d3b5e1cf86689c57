"""A quality classifier: a linear support vector machine over naive Bayes features.

Features say which short runs of bytes a text contains, and in how long
stretches it repeats itself. Each is scaled by the log ratio of how common it is
in good and in bad texts. A hinge-loss model is then fitted by dual coordinate
descent, and a logistic curve fitted on texts that it has not seen turns its margins
into probabilities. All this is learned from a bounded sample of the labels, so only
the sampled texts are gathered and no other text is moved.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import texts_of
from crashlens.llm.words import chunks, mix, numbered, shingles, split_words

FEATURES = 1 << 18
BYTES, REPEAT_WORDS = 3, 2
#: Labelled texts that the model is learned from, chosen by a hash of their ids.
SAMPLE = 8000


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, sorted, and where each text's begin (one more at the end)."""
    raw = texts.cast(pa.binary())
    lengths = np.array([len(x) for x in raw.to_pylist()])
    content = np.frombuffer(b"".join(raw.to_pylist()), np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), lengths)
    n = max(len(content) - BYTES + 1, 0)
    runs = content[:n] + (content[1:n + 1] << np.uint32(8)) + (content[2:n + 2] << np.uint32(16))
    whole = owner[:n] == owner[BYTES - 1:]
    found = (mix(runs[whole].astype(np.uint64)) % np.uint64(FEATURES // 2)).astype(np.int64)
    keys = [owner[:n][whole] * FEATURES + found]

    # Word pairs that stood earlier in the text; a stretch of them is known by the bits of its length.
    words, offsets = split_words(texts)
    codes, hashes = numbered(words)
    pairs, of = shingles(hashes[codes], offsets, REPEAT_WORDS)
    order = np.lexsort((pairs, of))
    again = np.zeros(len(pairs), bool)
    again[order[1:]] = (pairs[order[1:]] == pairs[order[:-1]]) & (of[order[1:]] == of[order[:-1]])
    edge = np.flatnonzero(np.diff(np.concatenate([[0], again * (of + 1), [0]])))
    starts = edge[:-1][again[np.minimum(edge[:-1], len(again) - 1)]] if len(again) else edge
    ends = edge[np.searchsorted(edge, starts, "right")] if len(starts) else starts
    stretch = FEATURES // 2 + np.frexp((ends - starts).astype(float))[1]
    keys.append(of[starts] * FEATURES + stretch if len(starts) else starts)
    keys = np.unique(np.concatenate(keys).astype(np.int64))
    return (keys % FEATURES).astype(np.int32), np.searchsorted(keys, np.arange(len(texts) + 1) * FEATURES)


def _sampled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        found, places = features(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"),
             pa.array([found[a:b].tobytes() for a, b in zip(places, places[1:])], pa.binary())],
            ["doc_id", "label", "features"])


def fit_hinge(rows: list[np.ndarray], scale: np.ndarray, sign: np.ndarray, c: float = 1.0,
              rounds: int = 15, seed: int = 0) -> np.ndarray:
    """Weights (the last is the bias) of a linear model with hinge loss, by dual coordinate descent.

    A row's features have the values ``scale`` and length 1 together.
    """
    weights = np.zeros(len(scale) + 1)
    values = [scale[r] / (np.sqrt((scale[r] ** 2).sum()) or 1) for r in rows]
    duals = np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            r, x, y = rows[i], values[i], sign[i]
            slope = y * (weights[r] @ x + weights[-1]) - 1
            new = min(max(duals[i] - slope / 2, 0.0), c)  # 2: the squared length with the bias
            if new != duals[i]:
                change = (new - duals[i]) * y
                weights[r] += change * x
                weights[-1] += change
                duals[i] = new
    return weights


def fit_curve(margins: np.ndarray, good: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, by Newton's method."""
    x = np.stack([margins, np.ones(len(margins))], 1)
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    line = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        line -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * line)
    return float(line[0]), float(line[1])


@dataclass(frozen=True)
class Model:
    scale: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def margins(self, found: np.ndarray, places: np.ndarray) -> np.ndarray:
        sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (self.scale[found] * self.weights[found], self.scale[found] ** 2)]
        dot, square = (s[places[1:]] - s[places[:-1]] for s in sums)
        return dot / np.sqrt(np.where(square > 1e-12, square, 1)) + self.weights[-1]

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(*features(texts)) + self.offset, -30, 30)))


def train(found: list[np.ndarray], good: np.ndarray) -> Model:
    """A model from the features of texts and whether each is good.

    With texts of one kind only, every score leans to that kind; without any it is 0.5.
    """
    if not found:
        return Model(np.zeros(FEATURES), np.zeros(FEATURES + 1), 0.0, 0.0)
    # Each fourth text is left for the curve.
    kept = np.arange(len(found)) % 4 > 0 if len(found) >= 8 else np.ones(len(found), bool)
    learned = [r for r, k in zip(found, kept) if k]
    each = np.repeat(good[kept], [len(r) for r in learned])
    counts = np.stack([np.bincount(np.concatenate(learned)[each == k], minlength=FEATURES) for k in (False, True)])
    texts = np.array([[(~good[kept]).sum()], [good[kept].sum()]])
    scale = np.log((counts[1] + 1) / (texts[1] + 2)) - np.log((counts[0] + 1) / (texts[0] + 2))
    weights = fit_hinge(learned, scale, np.where(good[kept], 1, -1))
    rest = [r for r, k in zip(found, kept) if not k] or found
    margins = Model(scale, weights, 1.0, 0.0).margins(np.concatenate(rest), np.cumsum([0, *map(len, rest)]))
    return Model(scale, weights, *fit_curve(margins, good[~kept] if (~kept).any() else good))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  sample: int = SAMPLE) -> DataFrame:
    """One row per document: doc_id, score (0 to 1), predicted (1 from 0.5).

    ``labels`` has doc_id and label (1 good, 0 bad) of texts to learn from, of which
    ``sample`` are used; rows with a NULL in either are left out. Only the text
    decides a score: repeated rows have equal ones, and a NULL text is scored as an
    empty one.
    """
    texts = texts_of(docs, id_col, text_col)
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label")).dropna()
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    drawn = (texts.join(F.broadcast(chosen), "doc_id").select("text", "label", "doc_id").mapInArrow(_sampled, "doc_id long, label int, features binary")
             .limit(2 * sample).collect())  # more than the sample only if ids repeat
    drawn.sort(key=lambda r: (mix(np.array([r["doc_id"]]).view(np.uint64))[0], r["label"], r["features"]))
    model = train([np.frombuffer(r["features"], np.int32) for r in drawn], np.array([r["label"] == 1 for r in drawn], bool))
    # The model has a fixed size.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            score = shared.value.scores(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return texts.mapInArrow(run, "doc_id long, score double, predicted int")
