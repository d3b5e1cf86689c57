import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa

from crashlens.operators.components import connected_components
from crashlens.llm import paragraph_dedup
from crashlens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from crashlens.llm.key_ranges import from_planes
from crashlens.llm.near_dedup import band_keys, drop_near_duplicates, near_duplicates, pairs_across_classes, signatures
from crashlens.llm.paragraph_dedup import RECALL, alike_paragraphs, bands_for, paragraph_pairs, paragraphs, repeated_passages
from crashlens.llm.words import mix
from tests.llm.conftest import ROWS, prose


def _exact(rows):
    """Brute force: kept ids and sizes by the text itself."""
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        kept = [i == keep and ids.index(i) == n for n, i in enumerate(ids)]
        out += [(i, keep, len(ids), k, hashlib.sha256(text.encode()).hexdigest()) for i, k in zip(ids, kept)]
    return sorted(out, key=repr)


def test_exact_duplicates_equal_brute_force(odd_docs, no_docs):
    for block in (7, 16384):  # with tiny blocks names are joined over many levels
        got = [tuple(r) for r in exact_duplicates(odd_docs.where("doc_id <> 7 OR doc_id IS NULL"), block_bytes=block).collect()]
        assert sorted(got, key=repr) == _exact([r for r in ROWS if r[0] != 7])
    assert exact_duplicates(no_docs).count() == 0


def test_texts_that_differ_in_one_block_are_told_apart(spark):
    texts = ["".join(t) for t in itertools.product("ab", repeat=5)] + ["ab", "abab"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert exact_duplicates(docs, block_bytes=1).where("group_size > 1").count() == 0


def test_dropping_exact_duplicates_keeps_one_row_of_each_text(odd_docs, no_docs):
    left = drop_exact_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted((r["doc_id"] for r in left.collect()), key=repr) == sorted([6, 2, 4, 5, 7, 8, None], key=repr)
    assert drop_exact_duplicates(no_docs).count() == 0


def test_signatures_estimate_probability_jaccard():
    draw = np.random.default_rng(1)
    elements = mix(np.arange(200, dtype=np.uint64))
    a, b = draw.integers(0, 4, (2, 200)).astype(float)
    b = np.where(draw.random(200) < 0.7, a, b)
    both = np.flatnonzero((a > 0) & (b > 0))
    exact = sum(1 / np.maximum(a / a[i], b / b[i]).sum() for i in both)
    used = [np.flatnonzero(a), np.flatnonzero(b)]
    made = signatures(np.concatenate([elements[u] for u in used]), np.concatenate([a[used[0]], b[used[1]]]),
                      np.repeat([0, 1], [len(u) for u in used]), 2, 20_000)
    assert abs((made[0] == made[1]).mean() - exact) < 0.02


def _shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def _classes(texts):
    """Brute force: the least index in each text's class."""
    sets = [_shingles(t) for t in texts]
    root = list(range(len(texts)))

    def find(x):
        return x if root[x] == x else find(root[x])

    for i, j in itertools.combinations(range(len(texts)), 2):
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return [find(i) for i in range(len(texts))]


def test_texts_that_repeat_a_part_still_share_a_band():
    texts = []
    for pair in range(400):
        part, rest, other = ([f"{name}{pair}x{i}" for i in range(n)] for name, n in (("p", 44), ("r", 60), ("o", 9)))
        texts += [" ".join(part + rest), " ".join(part * 20 + rest[:-9] + other)]
    a, b = map(_shingles, texts[:2])
    assert 0.8 <= len(a & b) / len(a | b) < 0.81
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    found = [set(bands) for out in band_keys(5, 20, 5)([batch]) for bands in out.column("bands").to_pylist()]
    assert sum(not x & y for x, y in zip(found[::2], found[1::2])) <= 2


def test_near_duplicates_equal_brute_force(spark):
    draw, texts = random.Random(3), []
    for family in range(12):
        base = [f"w{draw.randrange(900)}" for _ in range(120)]
        for copy in range(12):
            # In every third family copies are made of copies, so that most are alike to a few others only.
            words = texts[-1].split() if copy and family % 3 == 0 else list(base)
            for _ in range(2 if family % 3 == 0 else copy // 2):
                words[draw.randrange(len(words))] = f"new{draw.randrange(9999)}"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(docs).collect()}
    assert got == dict(enumerate(_classes(texts)))


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    got = {(r["doc_id"], r["class_id"], r["kept"]) for r in near_duplicates(odd_docs).collect()}
    assert got == {(1, 1, True), (6, 1, False), (2, 2, True), (3, 3, True), (4, 3, False), (5, 5, True), (7, 7, True),
                   (8, 8, True), (None, None, True)}
    left = drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == 8
    assert near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (102, 101), (200, 200)]
    random.Random(1).shuffle(edges)
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100, 102: 100}


def test_a_pasted_passage_is_found_and_other_texts_are_not(spark):
    passage = prose(60, 21)
    rows = [(1, f"{prose(90, 5)} {passage} {prose(40, 6)}"), (2, f"some words before {passage}\n{prose(70, 7)}"),
            (3, prose(100, 8)), (4, f"{prose(30, 9)} {prose(90, 10)}"), (5, f"{prose(60, 11)} {prose(60, 11)}")]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["first_doc"], r["kept"]) for r in got} == {(1, 1, True), (2, 1, False)}
    for r in got:
        words = dict(rows)[r["doc_id"]].split()[r["first_word"]:r["first_word"] + r["n_words"]]
        assert " ".join(words) in passage and len(words) >= 50


def test_passages_inside_running_text_are_found_word_by_word(spark):
    def words(n, seed):
        return [f"v{seed}x{i}" for i in range(n)]

    inner, stops = words(40, 1), words(45, 2)
    for i in (14, 29, 44):
        stops[i] += "."
    edited = [*stops[:22], "changed", *stops[23:]]
    rows = [(1, words(33, 3) + inner + words(50, 4)), (2, words(71, 5) + inner + words(9, 6)),
            (3, words(20, 7) + ["here."] + stops + words(20, 8)), (4, words(10, 9) + ["there."] + edited + words(30, 10)),
            (5, words(30, 11) + inner[:24] + words(30, 12))]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    got = {tuple(r) for r in repeated_passages(docs).collect()}
    assert got == {(1, 33, 40, 1, True), (2, 71, 40, 1, False), (3, 21, 45, 3, True), (4, 11, 45, 3, False)}


def test_alike_paragraphs_with_a_common_phrase_equal_brute_force(spark):
    draw, texts = random.Random(5), []
    for family in range(30):
        own = [f"w{draw.randrange(9999)}" for _ in range(draw.randint(14, 40))]
        for copy in range(family % 4 + 1):
            texts.append(" ".join(["as", "far", "as", "we", "know", "today", *own[:len(own) - copy], *["changed"] * (copy > 1)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # All share a band, as if the phrase had been drawn for it; none is like most of the others.
    found = spark.createDataFrame([(i, 0, len(t.split()), i, [7]) for i, t in enumerate(texts)],
                                  "doc_id long, start int, words int, hash long, bands array<long>")
    got = {r["node"]: r["component"] for r in alike_paragraphs(paragraph_pairs(found), docs).collect()}
    assert [got.get(i, i) for i in range(len(texts))] == _classes(texts)
    assert 30 <= len(set(_classes(texts))) < len(texts)


def test_near_copies_unlike_their_leaders_do_not_make_all_pairs(spark, monkeypatch):
    own = [f"w{i}" for i in range(40)]
    texts = ["as far as we know", "on the other hand it"] + [" ".join([*own, f"end{i}"]) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = spark.createDataFrame([(i, len(t.split()), [[7], [8]][i] if i < 2 else [7, 8]) for i, t in enumerate(texts)],
                                  "hash long, words int, bands array<long>")
    left, across = [], paragraph_dedup.pairs_across_classes

    def counted(*args):
        left.append(across(*args).count())
        return across(*args)

    monkeypatch.setattr(paragraph_dedup, "pairs_across_classes", counted)
    got = {r["node"]: r["component"] for r in alike_paragraphs(paragraph_pairs(found), docs).collect()}
    assert got == {i: 2 for i in range(2, 22)} and left == [0]


def test_alike_texts_of_different_classes_are_linked_by_few_pairs(spark):
    own = [f"w{i}" for i in range(40)]
    texts = ["as far as we know"] + [" ".join([*own, f"end{i}"]) for i in range(40)] + [" ".join([*own[:20], "x", *own[21:]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tried = spark.createDataFrame([(i, 0) for i in range(1, len(texts))], "a long, b long")
    none = spark.createDataFrame([], "node long, component long")
    pairs = pairs_across_classes(tried, none, docs, 5, 0.8)
    assert pairs.count() < 2 * len(texts)  # all pairs would be 780
    got = {r["node"]: r["component"] for r in connected_components(pairs).collect()}
    assert [got.get(i, i) for i in range(len(texts))] == _classes(texts)


def test_repeated_passages_of_odd_rows(odd_docs, no_docs):
    got = {(r["doc_id"], r["n_words"], r["kept"]) for r in repeated_passages(odd_docs).collect()}
    assert got == {(1, 80, True), (6, 80, False)}
    assert repeated_passages(no_docs).count() == 0


def test_paragraphs_cover_every_word_once():
    texts = ["One two. Three four five six seven. Eight", "", "a b c\nd e f g h i.\n\n!", None]
    owner, starts, sizes, keys = paragraphs(pa.array([t or "" for t in texts]), 3)
    assert list(zip(owner, starts, sizes)) == [(0, 0, 7), (0, 7, 1), (2, 0, 3), (2, 3, 6), (2, 9, 1)]
    assert keys.shape == (5, 3)
    assert (1 - 0.8) ** bands_for(0.8, RECALL) < 1e-4  # hardly any alike pair is missed
    assert bands_for(0.8, 0.95) == 2 and bands_for(0.8, 0.99, 5) == 12


def test_words_are_split_once_for_all_that_is_looked_for(monkeypatch):
    split, calls = paragraph_dedup.split_words, []
    monkeypatch.setattr(paragraph_dedup, "split_words", lambda texts: calls.append(1) or split(texts))
    texts = ["One two three four five. Six seven\n\neight nine ten eleven twelve", "", "a b"]
    docs = pa.record_batch({"doc_id": pa.array([1, 2, 3]), "text": pa.array(texts)})
    assert len(list(paragraph_dedup._listed(3, 5)([docs]))) == len(calls) == 1
    # The last part reaches beyond the text, as where two rows with different texts share an id.
    parts = [[(0, 5, 8), (2, 9, None)], [], [(1, 4, 9)]]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("hash", pa.int64())]))
    parts = pa.array([[dict(zip(("start", "end", "hash"), x)) for x in row] for row in parts], kind)
    calls.clear()
    named, runs = paragraph_dedup._read_parts(3)([docs.append_column("parts", parts)])
    assert len(calls) == 1 and named.column("words").to_pylist() == ["One two three four five.", "b"]
    assert from_planes(runs.column("starts")[0].as_py(), np.int32).tolist() == [2, 3, 4, 5, 6, 7, 8]


def test_copies_of_a_paragraph_drop_out_before_its_bands_are_listed(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(paragraph_dedup, "stored", lambda df, purpose: plans.append(df) or df)
    rows = [(1, 5, [7, 7]), (1, 5, [7, 7]), (2, 6, [8, 7]), (2, 6, [8, 7]), (3, 6, [8]), (4, 5, [9]), (5, 5, None), (6, 5, [])]
    found = spark.createDataFrame(rows, "hash long, words int, bands array<long>")
    assert sorted(map(tuple, paragraph_pairs(found).collect())) == [(2, 1), (3, 2)]
    lines = plans[0]._jdf.queryExecution().optimizedPlan().toString().splitlines()
    listed = [i for i, line in enumerate(lines) if "Generate explode" in line]
    assert len(listed) == 2 and all("Aggregate" in "".join(lines[i + 1:i + 3]) for i in listed)
