"""From raw documents to token ids: quality rules, exact and near duplicates, source mix, encoding.

Each stage takes what the one before kept. All but the last return the columns
of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm import byte_pairs
from crashlens.llm.exact_dedup import drop_exact_duplicates
from crashlens.llm.mixing import mix_sources
from crashlens.llm.near_dedup import drop_near_duplicates
from crashlens.llm.quality_rules import drop_low_quality
from crashlens.llm.tables import read_table
from crashlens.sources.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_low_quality(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice."""
    return mix_sources(docs, most_repeats=2.0, report="_mix").drop("_mix")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each text, and the text as decoded from them."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_pairs.round_trip(docs, ranks)


STAGES = [
    ("quality rules", keep_good),
    ("exact duplicates", keep_distinct),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each result written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
