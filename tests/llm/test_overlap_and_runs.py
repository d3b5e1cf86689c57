import random
import re

import numpy as np

from crashlens.llm.benchmark_overlap import benchmark_overlap
from crashlens.llm.periodic_runs import periodic_runs, repeating_stretches, runs
from crashlens.llm.words import mix
from tests.llm.conftest import ROWS, varied

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = [(1, varied(80, 1)[40:300]), (2, "Ratomi; so-ber!"), (3, None), (4, "..."), (None, varied(30, 3)),
         (5, varied(25, 77)), (5, varied(25, 78)), (6, "café")]


def _overlap(text, items, size):
    words, hit, names = WORD.findall((text or "").lower()), set(), set()
    for name, item in items:
        wanted = WORD.findall((item or "").lower())
        n = min(size, len(wanted))
        for i in range(len(wanted) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at:at + n] == wanted[i:i + n]:
                    hit |= set(range(at, at + n))
                    names |= {str(name)} if name is not None else set()
    return len(words), len(hit), sorted(names)


def test_benchmark_overlap_equals_brute_force(spark):
    parts = [t for _, t in ITEMS if WORD.findall(t or "")]
    draw = random.Random(5)
    texts = [r[1] for r in ROWS if r[0] != 7] + ["it is ratomi so BER, ratomi so ber", "Café or café"]
    for seed in range(30):  # made-up texts with pieces of items between other words
        piece = WORD.findall(draw.choice(parts))
        a = draw.randrange(len(piece))
        texts.append(" ".join([varied(9, seed), *piece[a:a + draw.randint(1, 25)], varied(5, seed + 50), *piece[:11]]))
    docs = spark.createDataFrame([(i, t, "x", [1]) for i, t in enumerate(texts)], "doc_id long, text string, row string, windows array<int>")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    for size in (10, 4):
        found = benchmark_overlap(docs.repartition(3), items, window_words=size).collect()
        assert len(found) == len(texts)
        for r in found:
            assert (r["n_words"], r["n_hit"], r["items"]) == _overlap(texts[r["doc_id"]], ITEMS, size)
            assert sum(s["n_words"] for s in r["spans"]) == r["n_hit"]


def test_benchmark_overlap_of_odd_and_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    found = benchmark_overlap(odd_docs, items).collect()
    assert sorted((r["doc_id"] for r in found), key=repr) == sorted((r[0] for r in ROWS), key=repr)
    assert {r["doc_id"]: r["n_hit"] for r in found}[7] == 30_000
    assert benchmark_overlap(no_docs, items).count() == 0
    assert all(r["n_hit"] == 0 for r in benchmark_overlap(odd_docs, items.where("false")).collect())


def _runs(words, least):
    found = []
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            n = end - at + q
            smaller = any(all(words[i] == words[i + r] for i in range(at, at + n - r)) for r in range(1, q))
            if end > at and n >= max(2 * q, least) and not smaller:
                found.append((at, n, q))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    draw = random.Random(3)
    for _ in range(800):
        words = [draw.randrange(draw.choice([1, 2, 3, 5])) for _ in range(draw.randint(0, 40))]
        if words and draw.random() < 0.5:
            a, p = draw.randrange(len(words)), draw.randint(1, 8)
            for i in range(a + p, len(words)):
                words[i] = words[i - p]
        for least in (2, 12):
            assert runs(words, least) == _runs(words, least)
            stretches = repeating_stretches(mix(np.array(words, np.uint64)), np.array([0, len(words)]), least)
            inside = [(a + s, n, q) for a, b in stretches for s, n, q in runs(words[a:b], least)]
            assert sorted(inside, key=lambda r: (r[0], r[2])) == _runs(words, least)


def test_periodic_texts_collapse_to_one_period(spark, odd_docs, no_docs):
    said = "we will see\tand wait " * 4
    docs = spark.createDataFrame([(1, f"first {said} then"), (2, "so " * 11), (3, "so " * 12), (4, None)], "doc_id int, text string")
    found = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect()}
    assert found == {1: ([(1, 20, 5)], "first we will see and wait then"), 2: ([], " ".join(["so"] * 11)),
                     3: ([(0, 12, 1)], "so"), 4: ([], "")}
    odd = periodic_runs(odd_docs).collect()
    assert sorted((r["doc_id"] for r in odd), key=repr) == sorted((r[0] for r in ROWS), key=repr)
    assert {r["doc_id"]: r["collapsed"] for r in odd}[7] == "café"
    assert periodic_runs(no_docs).count() == 0
