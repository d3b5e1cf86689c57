import os
import random

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from crashlens.llm import byte_pairs as bp
from crashlens.llm.edited_counts import apply_edits, count_all, count_tokens, leaves_of, recount, tree_of
from tests.llm.conftest import ROWS, prose

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHARS = "'’strevlmd  \n\t\r\x1c\x85\xa0　aé9²½!.,中😀\0-_́"


@pytest.fixture(scope="module")
def ranks():
    return bp.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _random_texts(n, longest=30):
    draw = random.Random(n)
    return ["".join(draw.choice(CHARS) for _ in range(draw.randint(0, longest))) for _ in range(n)]


def test_ids_equal_the_library_and_decode_to_the_text(ranks, reference):
    texts = _random_texts(5000) + ["", "a" * 3000, "é" * 999, " " * 500, "'" * 77, prose(400, 3)]
    vocabulary = bp.Vocabulary(ranks)
    for text, ids, ends in zip(texts, *bp.encode_texts(texts, vocabulary)):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert bp.decode_ids(ids, ends, vocabulary) == text.encode()


def test_every_code_point_is_split_alike(ranks, reference):
    texts = [f"a{chr(c)}1{chr(c)}!{chr(c)}" for c in range(0, 0x30000, 7) if not 0xD800 <= c < 0xE000]
    ids, _ = bp.encode_texts(texts, bp.Vocabulary(ranks))
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == reference.encode_ordinary_batch(texts)


def test_tables_round_trip(odd_docs, no_docs, ranks):
    encoded = bp.encode(odd_docs, ranks)
    assert encoded.columns == [c for c in odd_docs.columns if c != "text"] + ["token_ids", "token_ends"]
    got = sorted(((r["doc_id"], bytes(r["decoded"]).decode()) for r in bp.decode(encoded, ranks).collect()), key=repr)
    assert got == sorted(((i, t or "") for i, t, _ in ROWS), key=repr)
    assert bp.decode(bp.encode(no_docs, ranks), ranks).count() == 0


def test_a_round_trip_takes_one_python_process_a_task(spark, odd_docs, no_docs, ranks):
    once = corpus_pipeline.encode(spark, odd_docs, "")
    assert once._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    apart = bp.decode(bp.encode(odd_docs, ranks), ranks)
    assert once.schema == apart.schema
    assert sorted(once.collect(), key=repr) == sorted(apart.collect(), key=repr)
    renamed = bp.round_trip(odd_docs.withColumnRenamed("text", "decoded"), ranks, "decoded")
    assert sorted(renamed.collect(), key=repr) == sorted(once.collect(), key=repr)
    assert bp.round_trip(no_docs, ranks).count() == 0


def _edits(draw, text):
    places = sorted(draw.sample(range(len(text) + 1), min(len(text) + 1, 2 * draw.randint(1, 4)) // 2 * 2))
    return [{"start": a, "length": b - a if draw.random() < 0.7 else 0, "replacement": "".join(
        draw.choice(CHARS) for _ in range(draw.choice([0, 1, 5, 40])))} for a, b in zip(places[::2], places[1::2])]


def test_edited_counts_equal_counting_anew(ranks, reference, monkeypatch):
    monkeypatch.setattr("crashlens.llm.edited_counts.LEAF_CHARS", 8)
    vocabulary, draw = bp.Vocabulary(ranks), random.Random(5)
    for text in _random_texts(1500, 120) + [prose(60, 4)] * 20:
        pieces = leaves_of(text)
        assert "".join(pieces) == text
        chars, tokens = tree_of(np.array([*map(len, pieces)])), tree_of(count_all(pieces, vocabulary))
        for _ in range(3):  # later edits go to the trees that earlier ones left
            assert (chars[1], tokens[1]) == (len(text), len(reference.encode_ordinary(text)))
            text, chars, tokens, _ = apply_edits(text, chars, tokens, _edits(draw, text), vocabulary)
        assert (chars[1], tokens[1]) == (len(text), len(reference.encode_ordinary(text)))


def test_a_small_edit_encodes_little(ranks):
    vocabulary, text = bp.Vocabulary(ranks), prose(20_000, 5)
    pieces = leaves_of(text)
    trees = tree_of(np.array([*map(len, pieces)])), tree_of(count_all(pieces, vocabulary))
    assert apply_edits(text, *trees, [{"start": 50_000, "length": 2, "replacement": "xyz"}], vocabulary)[3] < 2000


def test_tables_are_counted_again(odd_docs, no_docs, ranks, reference):
    from pyspark.sql import functions as F

    edit = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("length"), F.lit("New: ").alias("replacement")))
    docs = odd_docs.withColumn("edits", F.when(F.col("doc_id") < 8, edit))
    got = recount(count_tokens(docs, ranks), ranks).collect()
    for r in got:
        assert r["token_sums"][1] == len(reference.encode_ordinary(r["text"] or ""))
    assert sorted(r["text"][:5] for r in got if r["doc_id"] and r["doc_id"] < 8) == ["New: "] * 7
    assert recount(count_tokens(no_docs.withColumn("edits", edit), ranks), ranks).count() == 0
