"""The operators as named jobs over a folder that holds ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import benchmark_overlap as overlap
from crashlens.llm import byte_pairs, exact_dedup, interpolated_lm, mixing, near_dedup, paragraph_dedup, quality_classifier, quality_rules
from crashlens.llm.tables import read_table, texts_of


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of those with the same text."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every use of a document in a mix that repeats no source more than twice."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, most_repeats=2.0).select("doc_id", "source", "mix.*")


def quality_rules_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts and whether it is kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return quality_rules.judge(docs).select(
        "doc_id", *(f"quality_report.{c}" for c in quality_rules.COUNTS),
        "quality_report.base_failed", "quality_report.kept", "quality_report.p_good")


def byte_pair_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    ranks = byte_pairs.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_pairs.round_trip(texts_of(read_table(spark, root, "documents")), ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document scored by a model of four fifths of the documents."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    return interpolated_lm.score_texts(read_table(spark, root, "documents"), held_out)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of good quality, learned from two thirds of the labels."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_classifier.score_quality(read_table(spark, root, "documents"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage that stands in several documents, once for each of them."""
    return paragraph_dedup.repeated_passages(read_table(spark, root, "documents"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the words and items that it shares with the benchmark."""
    found = overlap.benchmark_overlap(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
