"""Estimated counts for very large inputs.

Distinct counts use HyperLogLog sketches: each task keeps a sketch of bounded
size per group, so memory and shuffle volume do not grow with the number of
distinct values. With 2 ** 14 registers the standard error is below 1%; small
groups are nearly exact, as a sketch first lists its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.labels import is_motorcycle
from crashlens.operators.ranking import top_k

LOG_REGISTERS = 14


def _distinct(values: Column) -> Column:
    """Estimated distinct non-NULL values; 0 when there is none."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(values, LOG_REGISTERS)), F.lit(0)).cast("double")


def _text(column: str) -> Column:
    """A sketch skips empty strings; behind a letter they count like any other value."""
    return F.concat(F.lit("v"), column)


def approx_two_wheeler_count(units: DataFrame) -> DataFrame:
    """Estimated distinct VINs of motorcycle units (one row, count_estimate)."""
    return units.where(is_motorcycle()).agg(_distinct(_text("VIN")).alias("count_estimate"))


def approx_distinct_crashes_by_state(persons: DataFrame) -> DataFrame:
    """Estimated distinct crashes per driver licence state (NULL is a state)."""
    return persons.groupBy("DRVR_LIC_STATE_ID").agg(_distinct(F.col("CRASH_ID")).alias("crashes_estimate"))


def approx_distinct_vins_by_make(units: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL VINs per make (NULL is a make; 0 when none)."""
    return units.groupBy("VEH_MAKE_ID").agg(_distinct(_text("VIN")).alias("vins_estimate"))


def approx_top_makes(units: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent makes among unit rows with their row counts.

    Row counts per make are additive, so map-side partial aggregation reduces
    every task to one row per make before the shuffle; for a key of this
    cardinality that is cheaper than a frequency sketch and its estimate is
    exact. NULL make is excluded.
    """
    counts = (units.where(F.col("VEH_MAKE_ID").isNotNull())
              .groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).cast("double").alias("rows_estimate")))
    return top_k(counts, k, "rows_estimate", "VEH_MAKE_ID")


# approx_top_makes counts exactly, so its result can be stated in SQL.
APPROX_TOP_MAKES_SQL = """
SELECT VEH_MAKE_ID, CAST(COUNT(*) AS DOUBLE) AS rows_estimate FROM crash_units
WHERE VEH_MAKE_ID IS NOT NULL GROUP BY VEH_MAKE_ID
ORDER BY rows_estimate DESC, VEH_MAKE_ID LIMIT 10
"""
