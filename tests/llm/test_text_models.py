import collections
import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm.interpolated_lm import LEVELS, OCTAVES, STEPS, learn_weights, score_texts
from crashlens.llm.quality_classifier import fit_hinge, score_quality
from crashlens.llm.quality_rules import RULES, drop_low_quality, judge, learn, measure
from tests.llm.conftest import ROWS, prose, varied


def held_out():
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1



def test_base_scores_equal_brute_force(odd_docs):
    def tokens(text):
        return (text or "").lower().encode().split() + [None]

    learned = [r for r in ROWS if r[0] is None or zlib.crc32(str(r[0]).encode()) % 5 != 1]
    counts = collections.Counter(t for r in learned for t in tokens(r[1]))
    n, v = sum(counts.values()), len(counts)
    expected = [(r[0] or 0, len(tokens(r[1])), sum(counts[t] > 0 for t in tokens(r[1])), n, pytest.approx(
        sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens(r[1])))) for r in ROWS]
    got = score_texts(odd_docs, held_out()).collect()
    assert sum(r["doc_id"] is None for r in got) == 1
    found = [(r["doc_id"] or 0, r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in got]
    assert sorted(found) == sorted(expected, key=lambda r: r[:4])
    assert all(r["score"] <= 0 for r in got)


def _model_scores(texts, learned):
    """log10 of each text's probability, from counts in dictionaries; ``learned`` marks the texts to learn from."""
    tokens = [[None, *t.lower().split(), "<end>"] for t in texts]
    used = [t for t, k in zip(tokens, learned) if k]
    words = collections.Counter(w for t in used for w in t[1:])
    seen = collections.Counter(w for t in used for w in t[:-1])
    pairs = collections.Counter(p for t in used for p in zip(t, t[1:]))
    n, v, size = sum(words.values()), len(words), OCTAVES * STEPS

    def level(count):
        return min(int(count).bit_length(), LEVELS - 1)

    def step(share):
        return round((min(max(math.log2(share * (v + 1)), 1 - OCTAVES / 2), OCTAVES / 2 - 1) + OCTAVES / 2) * STEPS) if share else 0

    cells = collections.Counter()
    for (before, word), count in pairs.items():
        left = seen[before] - 1
        cells[(level(left) * size + step((count - 1) / max(left, 1))) * size + step((words[word] - 1) / (n - 1))] += count
    weights = learn_weights(cells)

    def chance(before, word):
        w = weights[level(seen[before])]
        return w[0] * pairs[before, word] / max(seen[before], 1) + w[1] * words[word] / n + w[2] / (v + 1)

    return [sum(math.log10(chance(*p)) for p in zip(t, t[1:])) for t in tokens]


def test_model_scores_equal_brute_force_however_the_texts_are_split(spark):
    texts = [prose(60 + i, i % 9) if i % 4 else varied(50, i % 11) for i in range(90)] + ["", "the the the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = _model_scores(texts, [zlib.crc32(str(i).encode()) % 5 != 1 for i in range(len(texts))])
    for parts in (1, 8, 40):
        got = {r["doc_id"]: r["score"] for r in score_texts(docs.repartition(parts), held_out()).collect()}
        assert [got[i] for i in range(len(texts))] == pytest.approx(expected)


def test_the_model_predicts_unseen_texts_better_than_single_words(spark):
    docs = spark.createDataFrame([(i, prose(200, i % 7)) for i in range(60)], "doc_id long, text string")
    got = score_texts(docs, held_out()).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert got[0] > got[1]


def test_nothing_to_learn_from(spark, no_docs):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = score_texts(docs, F.lit(True)).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0)
    assert row["score"] == pytest.approx(0)
    assert score_texts(no_docs, held_out()).count() == 0


def test_weights_follow_the_better_estimate():
    size = 256
    pair_good, word_good = (3 * size + 180) * size + 130, (5 * size + 0) * size + 170
    weights = learn_weights({pair_good: 10_000, word_good: 10_000})
    assert weights[3].argmax() == 0 and weights[5].argmax() == 1
    assert np.allclose(weights.sum(1), 1)


def _measured(text):
    """The counts from their definitions, word by word."""
    words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip(" \t")]
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside)]


def test_counts_equal_their_definitions():
    for text in ["", "a", "a b c a b c", "é é é é é", "x y z\nx y z\n\n \nx y z", "#a *b* |c|\ta b c a b c d a b c", prose(90, 2)]:
        assert measure(text)[0] == _measured(text)


def test_rules_are_weighted_by_how_they_agree():
    good, bad = 3 ** len(RULES) - 1, 0
    one_against = good - 2 * 3 ** 3
    p = learn({good: 800, one_against: 60, bad: 120})
    assert p[good] > 0.99 and p[one_against] > 0.5 and p[bad] < 0.01
    assert set(learn({})) == {0.5}


def test_low_quality_texts_go_and_others_stay(spark, odd_docs, no_docs):
    junk = [" ".join(f"{w}***" for w in varied(90, s).split()) for s in range(8)] + ["BUY NOW!! " * 60]
    fine = [varied(120, s) for s in range(30, 70)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(fine + junk)], "doc_id long, text string")
    assert {r["doc_id"] for r in drop_low_quality(docs).collect()} == set(range(40))
    found = {(r["doc_id"], r["quality_report"]["base_failed"]) for r in judge(odd_docs).collect()}
    assert found == {(1, False), (2, False), (3, True), (4, True), (5, True), (6, False), (7, True), (8, False), (None, False)}
    assert drop_low_quality(no_docs).columns == no_docs.columns and drop_low_quality(no_docs).count() == 0


def test_hinge_model_separates_its_rows():
    rows = [np.array(r) for r in ([0, 1], [0, 2], [3, 4], [3, 5])]
    sign = np.array([1, 1, -1, -1])
    weights = fit_hinge(rows, np.ones(6), sign)
    assert all((weights[r].sum() / 2 ** 0.5 + weights[-1]) * s > 0 for r, s in zip(rows, sign))


def test_quality_is_learned_from_the_texts(spark, odd_docs, no_docs):
    rows = [(i, prose(60, i) if i % 3 else prose(60, i).upper()) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(120)] + [(None, 1), (5, None)], "doc_id long, label int")
    unseen = [r for r in score_quality(docs, labels).collect() if r["doc_id"] >= 120]
    assert all(r["predicted"] == int(r["doc_id"] % 3 > 0) and 0 <= r["score"] <= 1 for r in unseen)
    assert score_quality(odd_docs, labels).count() == len(ROWS)
    assert score_quality(no_docs, labels).count() == 0
    assert {r["score"] for r in score_quality(odd_docs, labels.limit(0)).collect()} == {0.5}
