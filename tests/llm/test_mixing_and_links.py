import math

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crashlens.llm.mixing import find_exponent, mix_sources
from crashlens.llm.quote_links import link_quotes
from tests.llm.conftest import ROWS, prose

SIZES = {"a": 7000.0, "b": 2000.0, "c": 1000.0}


@pytest.fixture(scope="module")
def totals(spark):
    return spark.createDataFrame(list(SIZES.items()), "source string, tokens double")


def _shares(e):
    raised = {s: (n / 10_000) ** e for s, n in SIZES.items()}
    return {s: r / sum(raised.values()) for s, r in raised.items()}


def test_the_exponent_meets_its_target(totals):
    found = find_exponent(totals, entropy=1.0)
    assert -sum(w * math.log(w) for w in _shares(found.exponent).values()) == pytest.approx(1.0, abs=1e-6)
    found = find_exponent(totals, most_repeats=3.0, budget=10_000)
    assert max(w * 10_000 / SIZES[s] for s, w in _shares(found.exponent).items()) == pytest.approx(3.0, abs=1e-6) or found.exponent == 0
    found = find_exponent(totals, most_repeats=2.0)
    used = {s: w * found.budget / SIZES[s] for s, w in _shares(found.exponent).items()}
    assert min(used.values()) == pytest.approx(1.0) and max(used.values()) == pytest.approx(2.0, abs=1e-5)


def test_targets_out_of_reach(totals):
    assert find_exponent(totals, entropy=5.0).exponent == 0
    assert find_exponent(totals, entropy=0.1).exponent == 1
    assert find_exponent(totals, most_repeats=0.5, budget=10_000).exponent == 1


def test_documents_are_used_as_often_as_their_weight_says(spark):
    rows = [(i, "a" if i % 10 else "b", prose(20, i)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    used = {r["source"]: r for r in mix_sources(docs, most_repeats=2.0).groupBy("source")
            .agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("distinct"), F.max("mix.place").alias("place")).collect()}
    assert (used["a"]["n"], used["a"]["distinct"]) == (2700, 2700)
    assert (used["b"]["n"], used["b"]["distinct"]) == (600, 300)
    assert all(r["place"] < 1 for r in used.values())
    half = mix_sources(docs, most_repeats=1.0, budget=0.5 * 21 * 3000).groupBy("doc_id").count()
    assert half.agg(F.max("count")).first()[0] == 1 and abs(half.count() - 1500) < 40


def test_mixing_odd_rows(odd_docs, no_docs):
    mixed = mix_sources(odd_docs)
    assert {r["doc_id"] for r in mixed.select("doc_id").collect()} == {r[0] for r in ROWS}
    assert {"kept", "name", "score"} < set(mixed.columns)
    assert mix_sources(no_docs).count() == 0


# Made-up mails.
MAILS = [
    ("m1", "list", 1, "user", "Where is the key?\n\nI looked everywhere."),
    ("m2", "list", 2, "assistant", "> Where is the  KEY?\n>\n> I looked everywhere.\nUnder the mat."),
    ("m3", "list", 3, "user", ">> Where is the key?\n> Under the mat.\nThank you!"),
    ("m4", "list", 4, "other", "> > Where is the key?\n> A lost answer.\nSo do I."),
    ("m5", "other list", 5, "user", "> Under the mat.\nWhat mat?"),
    ("m6", "list", 0, "user", "> Thank you!\nQuotes what comes later."),
    ("m1", "list", 9, "user", "delivered again"),
    ("m7", "list", None, None, None),
    (None, None, 7, "user", "> > >\n>"),
]


def test_replies_follow_what_they_quote(spark, no_docs):
    mails = spark.createDataFrame(MAILS, "id string, archive string, sent long, role string, text string")
    got = {r["id"]: r for r in link_quotes(mails).collect()}
    assert len(got) == 8
    places = {i: (r["conversation"], r["depth"], r["reply_to"], r["text"]) for i, r in got.items()}
    assert places["m1"] == ("m1", 0, None, "Where is the key?\n\nI looked everywhere.")
    assert places["m2"] == ("m1", 1, "m1", "Under the mat.")
    assert places["m3"] == ("m1", 2, "m2", "Thank you!")
    assert places["m4"] == ("m1", 1, "m1", "So do I.")
    assert places["m5"] == ("m5", 0, None, "What mat?")
    assert places["m6"] == ("m6", 0, None, "Quotes what comes later.")
    assert places["m7"] == ("m7", 0, None, "")
    assert got["m2"]["chat"] == "<|assistant|>\nUnder the mat.\n"
    assert link_quotes(mails.limit(0)).count() == 0


def test_greetings_and_signatures_do_not_choose_the_parent(spark):
    # Made-up mails.
    def quote(text):
        return "".join(f"> {line}\n" for line in text.split("\n"))

    first, second = (f"Hi all,\n\n{news}\n\nBest wishes\nAnn" for news in ("The hall is closed.", "The trip is on Monday."))
    rows = [("a1", 1, first), ("a2", 2, second), ("b1", 3, quote(second) + "I will come."), ("b2", 4, quote(first) + "Thanks!"),
            ("b3", 5, quote(second) + "Thanks!"), ("c1", 6, ">" + quote(second).replace("\n>", "\n>>")[:-1] + "\n> Thanks!\nSee you."),
            ("c2", 7, "> Hi all,\n>\n> The trip is on Monday.\nWhere to?")]
    mails = spark.createDataFrame([(i, "list", sent, "user", text) for i, sent, text in rows],
                                  "id string, archive string, sent long, role string, text string")
    got = {r["id"]: r["reply_to"] for r in link_quotes(mails).collect()}
    assert got == {"a1": None, "a2": None, "b1": "a2", "b2": "a1", "b3": "a2", "c1": "b3", "c2": "a2"}


def test_the_plan_runs_no_python(spark):
    mails = spark.createDataFrame(MAILS, "id string, archive string, sent long, role string, text string")
    plan = link_quotes(mails)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_long_threads(spark):
    rows = [(f"{i:03}", "a", i, "user", f"> message {i - 1}\nmessage {i}") for i in range(40)]
    got = link_quotes(spark.createDataFrame(rows, "id string, archive string, sent long, role string, text string"))
    assert {(r["id"], r["conversation"], r["depth"]) for r in got.collect()} == {(f"{i:03}", "000", i) for i in range(40)}


def test_stages_hand_on_whole_documents(spark, odd_docs, no_docs):
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality rules", "exact duplicates", "near duplicates", "source mix", "encoding"]
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, docs, "")
            assert found.columns == docs.columns
            assert {r["mix"] for r in found.collect()} <= {"y"}
        assert corpus_pipeline.encode(spark, docs, "").count() == docs.count()
