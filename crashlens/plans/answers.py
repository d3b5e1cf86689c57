"""The answers of analyses 1 to 10 in one shape, and how late rows move them."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.time import seconds_between
from crashlens.plans import analyses as A
from crashlens.plans.concurrency import map_concurrently
from crashlens.plans.jobs import ANALYSES, written_result
from crashlens.plans.reports import LATE_AFTER_SECONDS
from crashlens.sources.csv_files import union_all

# Analysis id -> the columns that name an answer row, and the one with its value.
ANSWER_COLUMNS: dict[int, tuple[str | None, str | None, str]] = {
    1: ("CRASH_ID", None, "total_deaths"),
    2: (None, None, "count"),
    3: ("VEH_MAKE_ID", None, "count"),
    4: (None, None, "count"),
    5: ("DRVR_LIC_STATE_ID", None, "count"),
    6: ("VEH_MAKE_ID", None, "Total_injury_count"),
    7: ("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "count"),
    8: ("DRVR_ZIP", None, "Crashes"),
    9: (None, None, "count"),
    10: ("VEH_MAKE_ID", None, "count"),
}


def labelled(answer: DataFrame, analysis_id: int) -> DataFrame:
    """An answer as (analysis_id, label, second_label, value); columns it lacks are NULL."""
    label, second, value = (F.col(c) if c in answer.columns else F.lit(None) for c in ANSWER_COLUMNS[analysis_id])
    return answer.select(F.lit(analysis_id).cast("int").alias("analysis_id"), label.cast("string").alias("label"),
                         second.cast("string").alias("second_label"), value.cast("bigint").alias("value"))


def written_answers(spark: SparkSession, config: dict, parallel: int = 4) -> DataFrame:
    """Run analyses 1 to 10 as configured and return all rows they wrote."""
    return union_all(map_concurrently(lambda i: labelled(written_result(spark, config, i), i), sorted(ANALYSES), parallel))


def columns_used(table: str) -> list[str]:
    """The columns that analyses 1 to 10 read of a table."""
    return sorted({c for spec in ANALYSES.values() for c in spec.inputs.get(table, [])})


def on_time(rows: DataFrame, first_reports: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Rows loaded no later than so long after their crash; those of unknown crashes stay.

    ``first_reports`` has one row per CRASH_ID with its earliest time as ``crashed``.
    """
    late = seconds_between("LOAD_TS", "crashed") > late_after_seconds
    return rows.join(first_reports, "CRASH_ID", "left").where(~F.coalesce(late, F.lit(False))).select(*rows.columns)


def late_row_impact(all_rows: dict[str, DataFrame], on_time_rows: dict[str, DataFrame]) -> DataFrame:
    """Every answer row of analyses 1 to 10 with its value over all rows and over rows in time.

    A value is NULL where that answer lacks the row. Analysis 10 is given with
    its counts.
    """
    def answers(tables: dict[str, DataFrame], column: str, other: str) -> list[DataFrame]:
        found = []
        for i, spec in ANALYSES.items():
            compute = A.top_speeding_makes_with_counts if i == 10 else spec.compute
            answer = compute(*(tables[t].select(*cols) for t, cols in spec.inputs.items()), **spec.params)
            found.append(labelled(answer, i).withColumnRenamed("value", column)
                         .withColumn(other, F.lit(None).cast("bigint")))
        return found

    both = answers(all_rows, "value_all", "value_on_time") + answers(on_time_rows, "value_on_time", "value_all")
    return (union_all(both).groupBy("analysis_id", "label", "second_label")
            .agg(F.max("value_all").alias("value_all"), F.max("value_on_time").alias("value_on_time")))


_ANSWER_SQL = {
    1: A.MALE_FATALITY_CRASHES_SQL, 2: A.TWO_WHEELER_COUNT_SQL, 3: A.FATAL_NO_AIRBAG_MAKES_SQL,
    4: A.LICENSED_HIT_AND_RUN_COUNT_SQL, 5: A.TOP_NON_FEMALE_STATE_SQL, 6: A.INJURY_MAKES_RANK_3_TO_5_SQL,
    7: A.TOP_ETHNICITY_BY_BODY_STYLE_SQL, 8: A.TOP_ALCOHOL_ZIPS_SQL, 9: A.INSURED_SEVERE_DAMAGE_COUNT_SQL,
    10: A.TOP_SPEEDING_MAKES_WITH_COUNTS_SQL,
}


def _answers_sql(value_of_10: bool = True) -> str:
    parts = []
    for i, (label, second, value) in ANSWER_COLUMNS.items():
        value = "NULL" if i == 10 and not value_of_10 else f'"{value}"'
        parts.append(f"SELECT CAST({i} AS INTEGER) AS analysis_id, CAST({label or 'NULL'} AS VARCHAR) AS label, "
                     f"CAST({second or 'NULL'} AS VARCHAR) AS second_label, CAST({value} AS BIGINT) AS value "
                     f"FROM ({_ANSWER_SQL[i]})")
    return "\nUNION ALL\n".join(parts)


WRITTEN_ANSWERS_SQL = _answers_sql(value_of_10=False)

_TABLES = ("crash_units", "crash_persons", "unit_charges", "crash_damages")

LATE_ROW_IMPACT_SQL = f"""
WITH first_reports AS (SELECT CRASH_ID, MIN(CRASH_TS) AS crashed FROM crash_units GROUP BY CRASH_ID),
{", ".join(f'''in_time_{t} AS (SELECT t.* FROM {t} t LEFT JOIN first_reports f ON f.CRASH_ID = t.CRASH_ID
  WHERE f.crashed IS NULL OR t.LOAD_TS <= f.crashed + INTERVAL 720 HOUR)''' for t in _TABLES)},
every AS ({_answers_sql()}),
in_time AS ({re.sub("|".join(_TABLES), lambda m: "in_time_" + m[0], _answers_sql())})
SELECT COALESCE(e.analysis_id, o.analysis_id) AS analysis_id, COALESCE(e.label, o.label) AS label,
       COALESCE(e.second_label, o.second_label) AS second_label, e.value AS value_all, o.value AS value_on_time
FROM every e FULL JOIN in_time o ON e.analysis_id = o.analysis_id
 AND COALESCE('=' || e.label, '') = COALESCE('=' || o.label, '')
 AND COALESCE('=' || e.second_label, '') = COALESCE('=' || o.second_label, '')
"""
