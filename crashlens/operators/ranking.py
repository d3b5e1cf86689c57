"""Top-k, rank bands and best-per-group with deterministic tie-breaks.

``top_k`` compiles to TakeOrderedAndProject: every task keeps its own k best
rows and only k rows per task reach the final merge, so the cost does not
grow with the number of groups. A cut-off always breaks ties by the key so
that the result is reproducible; ranks (``rank``) never break ties.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc(m: str) -> Column:
    return F.col(m).desc_nulls_last()


def _asc(k: str) -> Column:
    return F.col(k).asc_nulls_last()


def top_k(df: DataFrame, k: int, measures: str | Sequence[str], keys: str | Sequence[str],
          measures_desc: Sequence[bool] | None = None) -> DataFrame:
    """The k rows with the largest measures, ties by keys ascending, NULLs last."""
    ms = [measures] if isinstance(measures, str) else list(measures)
    ks = [keys] if isinstance(keys, str) else list(keys)
    desc = measures_desc or [True] * len(ms)
    order = [(_desc(m) if d else _asc(m)) for m, d in zip(ms, desc)] + [_asc(k_) for k_ in ks]
    return df.orderBy(*order).limit(k)


def rank_within(df: DataFrame, measure: str, rank_col: str = "rank") -> DataFrame:
    """Rank (1 + number of rows with a strictly larger measure) over a small frame.

    Only for frames of bounded size, such as the output of ``top_k``: the
    window has no partition and runs in one task.
    """
    w = Window.orderBy(_desc(measure))
    return df.withColumn(rank_col, F.rank().over(w).cast("int"))


def top_per_group(df: DataFrame, group: str, measure: str) -> DataFrame:
    """Rows whose measure equals the largest of their group, ties kept.

    Spark plans ``rank() == 1`` with a WindowGroupLimit on both sides of the
    shuffle, so each task forwards only its group leaders.
    """
    w = Window.partitionBy(group).orderBy(F.col(measure).desc())
    return df.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1).drop("_r")


def global_rank_band(agg: DataFrame, measure: str, first: int, last: int,
                     rank_col: str = "rank") -> DataFrame:
    """Rows of ``agg`` whose rank by ``measure`` (descending) lies in [first, last].

    rank = 1 + the number of rows with a strictly larger measure, over all of
    ``agg``. Rather than one unpartitioned window over every row, the distinct
    measure values are counted (a normal aggregation), only the ``last``
    largest values are kept (a row of rank r has fewer than r larger rows, so
    at most r - 1 larger distinct values), their ranks come from a window over
    at most ``last`` rows, and the band is joined back. The broadcast side has
    at most ``last`` rows.
    """
    values = agg.where(F.col(measure).isNotNull()).groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    top_values = values.orderBy(F.col(measure).desc()).limit(last)
    w = Window.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = top_values.withColumn(
        rank_col, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int"))
    band = ranked.where((F.col(rank_col) >= first) & (F.col(rank_col) <= last)).select(measure, rank_col)
    return agg.join(F.broadcast(band), measure, "inner")
