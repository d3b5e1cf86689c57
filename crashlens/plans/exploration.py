"""Three exploratory analyses: the count of crashes with more than two male
deaths, the 25 most common driver licence states, and the colours of vehicles
plated in those states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.ranking import top_k
from crashlens.operators.sets import keep_values_in
from crashlens.plans.analyses import male_fatality_crashes


def male_fatality_crash_count(persons: DataFrame, threshold: int = 2) -> DataFrame:
    """Number of crashes whose male deaths exceed ``threshold`` (one row, count).

    Equals the row count of ``male_fatality_crashes`` at the same threshold.
    """
    return male_fatality_crashes(persons, threshold).agg(F.count(F.lit(1)).alias("count"))


MALE_FATALITY_CRASH_COUNT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS "count" FROM (
  SELECT CRASH_ID FROM crash_persons WHERE PRSN_GNDR_ID = 'MALE'
  GROUP BY CRASH_ID HAVING SUM(DEATH_CNT) > 2)
"""


def top_driver_states(persons: DataFrame, k: int = 25) -> DataFrame:
    """The k driver licence states with most person rows (NULL is a state too)."""
    counts = persons.groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, k, "count", "DRVR_LIC_STATE_ID")


TOP_DRIVER_STATES_SQL = """
SELECT DRVR_LIC_STATE_ID, CAST(COUNT(*) AS BIGINT) AS "count" FROM crash_persons
GROUP BY DRVR_LIC_STATE_ID ORDER BY "count" DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 25
"""


def top_colors_in_top_states(persons: DataFrame, units: DataFrame, k: int = 25,
                             states: int = 25) -> DataFrame:
    """The k most frequent colours of units plated in one of the top driver states.

    The state set is a bounded top-N and is broadcast; a NULL plate state never
    matches, even when NULL is a top state. NULL and 'NA' colours are groups.
    """
    kept = keep_values_in(units, "VEH_LIC_STATE_ID", top_driver_states(persons, states),
                          "DRVR_LIC_STATE_ID")
    counts = kept.groupBy("VEH_COLOR_ID").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, k, "count", "VEH_COLOR_ID")


TOP_COLORS_IN_TOP_STATES_SQL = f"""
SELECT VEH_COLOR_ID, CAST(COUNT(*) AS BIGINT) AS "count" FROM crash_units
WHERE VEH_LIC_STATE_ID IN (SELECT DRVR_LIC_STATE_ID FROM ({TOP_DRIVER_STATES_SQL}))
GROUP BY VEH_COLOR_ID ORDER BY "count" DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 25
"""
