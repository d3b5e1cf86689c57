"""Keeping rows by membership in a key set computed from the data.

The keys of the other side are made distinct first: each task then sends a key
once, and a key with very many rows does not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_values_in(df: DataFrame, column: str, top: DataFrame, top_column: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals a value of ``top`` (a bounded top-N frame).

    ``top`` must come from a ``limit``; its size is bounded by that limit, so it
    is broadcast and the semi join needs no shuffle of ``df``. NULL never matches.
    """
    name = top_column or column
    keys = top.select(F.col(name).alias("_v")).where(F.col("_v").isNotNull())
    return df.join(F.broadcast(keys), df[column] == keys["_v"], "left_semi")


def having_key(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with at least one row of ``other`` on equal ``keys`` (EXISTS)."""
    return df.join(other.select(*keys).distinct(), list(keys), "left_semi")


def lacking_key(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with no row of ``other`` on equal ``keys`` (NOT EXISTS)."""
    return df.join(other.select(*keys).distinct(), list(keys), "left_anti")


def join_group_values(rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str,
                      share: int = 1000) -> DataFrame:
    """``rows`` with the columns of their group from ``groups`` (one row per ``keys``).

    ``size`` is the column with each group's number of rows. Groups with more than
    one in ``share`` of all rows number fewer than ``share``: they are broadcast, so
    their rows stay where they are. The rest is joined by key. Both inputs are
    read more than once and should be stored tables. NULL keys never match.
    """
    limit = (groups.agg(F.sum(size)).first()[0] or 0) / share
    large = F.broadcast(groups.where(F.col(size) > limit))
    small = groups.where(F.col(size) <= limit)
    others = rows.join(F.broadcast(large.select(*keys)), list(keys), "left_anti")
    return rows.join(large, list(keys)).unionByName(others.join(small, list(keys)))
