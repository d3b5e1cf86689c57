import numpy as np
from pyspark.sql import functions as F

from crashlens.llm.hard_negatives import Anchor, Codes, hard_negatives, rotations

SCHEMA = "vec_id long, label int, embedding array<float>, row string, id string"


def _brute(rows, n_positives, n_negatives):
    rows = [(i, label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, label, v in rows]
    out = []
    for i, label, v in rows:
        if i % 5:
            continue
        ranked = sorted((-int(v @ w), j, k) for j, k, w in rows)
        for score, p, _ in [r for r in ranked if r[2] == label and r[1] != i][:n_positives]:
            below = [r for r in ranked if r[2] != label and -80 * score <= -100 * r[0] <= -100 * score][:n_negatives]
            out += [(i, p, n, j, -score, -s) for n, (s, j, _) in enumerate(below, 1)]
    return sorted(out)


def test_every_score_lies_in_its_interval():
    draw = np.random.default_rng(2)
    vectors = draw.integers(-99, 99, (300, 128))
    vectors[0] = 0
    turns = rotations(128)
    codes = Codes(vectors, turns)
    for v in vectors[:20]:
        low, high = Anchor(v, turns).bounds(codes)
        assert (low <= vectors @ v).all() and (vectors @ v <= high).all()
        assert np.median(high - low) <= np.linalg.norm(v) ** 2 + 1e-3


def test_hard_negatives_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.standard_normal((6, 12))
    rows = [(i, int(i % 3), (base[i % 6] + draw.standard_normal(12) / 2).tolist()) for i in range(120)]
    rows += [(200 + i, i % 2, rows[7][2]) for i in range(8)]  # equal vectors tie
    rows += [(300, 1, [0.0] * 12), (305, 9, [1.0] * 12)]  # an anchor that nothing is like, and one alone in its label
    bad = [(None, 1, [1.0] * 12), (400, None, [1.0] * 12), (405, 1, None), (410, 1, [1.0, None] * 6),
           (415, 1, [float("nan")] * 12), (420, 1, [float("inf")] * 12)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + bad], SCHEMA).repartition(3)
    for n in (5, 2):
        found = hard_negatives(table, F.col("vec_id") % 5 == 0, n_positives=n, n_negatives=n)
        assert sorted(map(tuple, found.collect())) == _brute(rows, n, n)


def test_without_anchors_or_rows_nothing_is_found(spark):
    rows = spark.createDataFrame([(1, 1, [1.0, 2.0], "x", "y"), (2, 2, [1.0], "x", "y")], SCHEMA)
    assert hard_negatives(rows, F.lit(False)).count() == 0
    assert hard_negatives(rows.where("false"), F.lit(True)).count() == 0
    assert hard_negatives(rows, F.lit(True)).count() == 0
