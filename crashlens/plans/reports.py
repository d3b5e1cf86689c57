"""Reporting tables: per-crash, per-make, per-code and per-month summaries.

All are single aggregations or joins of aggregations. Distinct counts that
share a grouping with plain counts are computed in two explicit stages (first
by the finer key, then by the report key), so a hot report key is reduced by
map-side partial aggregation before its shuffle instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.labels import CHARGE_SUFFIX_PATTERN, charge_offence, flag, has_valid_licence
from crashlens.functions.time import seconds_between, utc_date, utc_month
from crashlens.plans.analyses import hit_and_run_crashes
from crashlens.plans.versions import latest_by_key
from crashlens.schema import UNIT_KEY



def _zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def crash_summary(units: DataFrame, persons: DataFrame, charges: DataFrame,
                  damages: DataFrame) -> DataFrame:
    """One row per crash in crash_units with counts from all four tables.

    Each table is aggregated to one row per CRASH_ID; the aggregates share the
    CRASH_ID hash partitioning, so the joins that combine them add no shuffle.
    """
    per_unit = (units.groupBy(*UNIT_KEY)
                .agg(F.count(F.lit(1)).alias("_rows"), F.sum("DEATH_CNT").alias("_d"),
                     F.sum("TOT_INJRY_CNT").alias("_i"),
                     F.max(flag(F.col("VEH_HNR_FL") == "Y")).alias("_h"),
                     F.min("CRASH_TS").alias("_ts")))
    per_crash = (per_unit.groupBy("CRASH_ID")
                 .agg(F.sum("_rows").alias("unit_rows"), F.count(F.lit(1)).alias("units"),
                      F.sum("_d").alias("deaths"), F.sum("_i").alias("injuries"),
                      F.max("_h").alias("_h"), F.min("_ts").alias("first_crash_ts")))
    p = persons.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("person_rows"))
    c = charges.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("charge_rows"))
    d = damages.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("_dmg"))
    return (per_crash.join(p, "CRASH_ID", "left").join(c, "CRASH_ID", "left")
            .join(d, "CRASH_ID", "left")
            .select("CRASH_ID", F.col("unit_rows").cast("bigint"), F.col("units").cast("bigint"),
                    _zero_if_null("person_rows").alias("person_rows"),
                    _zero_if_null("charge_rows").alias("charge_rows"),
                    _zero_if_null("deaths").alias("deaths"),
                    _zero_if_null("injuries").alias("injuries"),
                    (F.col("_h") == 1).alias("any_hit_and_run"),
                    F.col("_dmg").isNotNull().alias("has_damaged_property"),
                    "first_crash_ts"))


CRASH_SUMMARY_SQL = """
WITH u AS (
  SELECT CRASH_ID, COUNT(*) AS unit_rows, COUNT(DISTINCT UNIT_NBR) AS units,
         COALESCE(SUM(DEATH_CNT), 0) AS deaths, COALESCE(SUM(TOT_INJRY_CNT), 0) AS injuries,
         BOOL_OR(COALESCE(VEH_HNR_FL = 'Y', FALSE)) AS any_hit_and_run,
         MIN(CRASH_TS) AS first_crash_ts
  FROM crash_units GROUP BY CRASH_ID
), p AS (SELECT CRASH_ID, COUNT(*) AS n FROM crash_persons GROUP BY CRASH_ID),
   c AS (SELECT CRASH_ID, COUNT(*) AS n FROM unit_charges GROUP BY CRASH_ID),
   d AS (SELECT DISTINCT CRASH_ID FROM crash_damages)
SELECT u.CRASH_ID, CAST(u.unit_rows AS BIGINT) AS unit_rows, CAST(u.units AS BIGINT) AS units,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS person_rows, CAST(COALESCE(c.n, 0) AS BIGINT) AS charge_rows,
       CAST(u.deaths AS BIGINT) AS deaths, CAST(u.injuries AS BIGINT) AS injuries,
       u.any_hit_and_run, d.CRASH_ID IS NOT NULL AS has_damaged_property, u.first_crash_ts
FROM u LEFT JOIN p ON p.CRASH_ID = u.CRASH_ID LEFT JOIN c ON c.CRASH_ID = u.CRASH_ID
LEFT JOIN d ON d.CRASH_ID = u.CRASH_ID
"""

PERSON_COLUMNS = ["CRASH_ID", "UNIT_NBR", "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_GNDR_ID",
                  "PRSN_ETHNICITY_ID", "DRVR_LIC_STATE_ID", "DRVR_LIC_CLS_ID", "DRVR_ZIP"]
VEHICLE_COLUMNS = ["VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID",
                   "VEH_HNR_FL"]


def person_vehicle_facts(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Every person row with its own unit's vehicle attributes (left join on the unit key).

    Repeated rows on either side multiply, as in any join; a person without a
    unit keeps one row with NULL vehicle columns. Skewed keys are split by
    adaptive execution's skew-join handling.
    """
    return (persons.select(*PERSON_COLUMNS)
            .join(units.select(*UNIT_KEY, *VEHICLE_COLUMNS), UNIT_KEY, "left")
            .select(*PERSON_COLUMNS, *VEHICLE_COLUMNS))


PERSON_VEHICLE_FACTS_SQL = f"""
SELECT {', '.join('p.' + c for c in PERSON_COLUMNS)}, {', '.join('u.' + c for c in VEHICLE_COLUMNS)}
FROM crash_persons p LEFT JOIN crash_units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
"""


def make_summary(units: DataFrame) -> DataFrame:
    """Per make: unit rows, distinct VINs, injuries, deaths and hit-and-run rows."""
    per_vin = (units.groupBy("VEH_MAKE_ID", "VIN")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("TOT_INJRY_CNT").alias("_i"),
                    F.sum("DEATH_CNT").alias("_d"),
                    F.sum(flag(F.col("VEH_HNR_FL") == "Y")).alias("_h")))
    return (per_vin.groupBy("VEH_MAKE_ID")
            .agg(F.sum("_n").cast("bigint").alias("unit_rows"),
                 F.count("VIN").alias("distinct_vins"),
                 F.coalesce(F.sum("_i"), F.lit(0)).cast("bigint").alias("injuries"),
                 F.coalesce(F.sum("_d"), F.lit(0)).cast("bigint").alias("deaths"),
                 F.sum("_h").cast("bigint").alias("hit_and_run_rows")))


MAKE_SUMMARY_SQL = """
SELECT VEH_MAKE_ID, CAST(COUNT(*) AS BIGINT) AS unit_rows, COUNT(DISTINCT VIN) AS distinct_vins,
       CAST(COALESCE(SUM(TOT_INJRY_CNT), 0) AS BIGINT) AS injuries,
       CAST(COALESCE(SUM(DEATH_CNT), 0) AS BIGINT) AS deaths,
       CAST(COUNT(*) FILTER (WHERE VEH_HNR_FL = 'Y') AS BIGINT) AS hit_and_run_rows
FROM crash_units GROUP BY VEH_MAKE_ID
"""


def repeat_vins(units: DataFrame) -> DataFrame:
    """VINs found in two or more distinct crashes, with the number of crashes."""
    return (units.where(F.col("VIN").isNotNull()).select("VIN", "CRASH_ID").distinct()
            .groupBy("VIN").agg(F.count(F.lit(1)).alias("crashes"))
            .where(F.col("crashes") >= 2))


REPEAT_VINS_SQL = """
SELECT VIN, COUNT(DISTINCT CRASH_ID) AS crashes FROM crash_units WHERE VIN IS NOT NULL
GROUP BY VIN HAVING COUNT(DISTINCT CRASH_ID) >= 2
"""


def airbag_injury_outcomes(persons: DataFrame) -> DataFrame:
    """DRIVER rows per airbag status and injury severity, with deaths."""
    return (persons.where(F.col("PRSN_TYPE_ID") == "DRIVER")
            .groupBy("PRSN_AIRBAG_ID", "PRSN_INJRY_SEV_ID")
            .agg(F.count(F.lit(1)).alias("persons"),
                 F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).cast("bigint").alias("deaths")))


AIRBAG_INJURY_OUTCOMES_SQL = """
SELECT PRSN_AIRBAG_ID, PRSN_INJRY_SEV_ID, CAST(COUNT(*) AS BIGINT) AS persons,
       CAST(COALESCE(SUM(DEATH_CNT), 0) AS BIGINT) AS deaths
FROM crash_persons WHERE PRSN_TYPE_ID = 'DRIVER' GROUP BY PRSN_AIRBAG_ID, PRSN_INJRY_SEV_ID
"""


def helmet_injury_outcomes(persons: DataFrame) -> DataFrame:
    """Motorcycle drivers per helmet status: riders, killed and the share killed."""
    return (persons.where(F.col("PRSN_TYPE_ID") == "DRIVER OF MOTORCYCLE TYPE VEHICLE")
            .groupBy("PRSN_HELMET_ID")
            .agg(F.count(F.lit(1)).alias("riders"),
                 F.sum(flag(F.col("PRSN_INJRY_SEV_ID") == "KILLED")).cast("bigint").alias("killed"))
            .withColumn("killed_share", F.col("killed") / F.col("riders")))


HELMET_INJURY_OUTCOMES_SQL = """
SELECT PRSN_HELMET_ID, CAST(COUNT(*) AS BIGINT) AS riders,
       CAST(COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') AS BIGINT) AS killed,
       COUNT(*) FILTER (WHERE PRSN_INJRY_SEV_ID = 'KILLED') / COUNT(*) AS killed_share
FROM crash_persons WHERE PRSN_TYPE_ID = 'DRIVER OF MOTORCYCLE TYPE VEHICLE' GROUP BY PRSN_HELMET_ID
"""


def zip_alcohol_rates(persons: DataFrame) -> DataFrame:
    """Per postal code: person rows, 'Positive' alcohol results and their share."""
    return (persons.where(F.col("DRVR_ZIP").isNotNull())
            .groupBy("DRVR_ZIP")
            .agg(F.count(F.lit(1)).alias("persons"),
                 F.sum(flag(F.col("PRSN_ALC_RSLT_ID") == "Positive")).cast("bigint").alias("positives"))
            .withColumn("positive_share", F.col("positives") / F.col("persons")))


ZIP_ALCOHOL_RATES_SQL = """
SELECT DRVR_ZIP, CAST(COUNT(*) AS BIGINT) AS persons,
       CAST(COUNT(*) FILTER (WHERE PRSN_ALC_RSLT_ID = 'Positive') AS BIGINT) AS positives,
       COUNT(*) FILTER (WHERE PRSN_ALC_RSLT_ID = 'Positive') / COUNT(*) AS positive_share
FROM crash_persons WHERE DRVR_ZIP IS NOT NULL GROUP BY DRVR_ZIP
"""


def _rows_and_distinct(df: DataFrame, group: str, distinct_cols: list[str],
                       rows_name: str, distinct_name: str) -> DataFrame:
    """Rows per ``group`` and distinct ``distinct_cols`` per group, in two stages."""
    fine = df.groupBy(group, *distinct_cols).agg(F.count(F.lit(1)).alias("_n"))
    return (fine.groupBy(group)
            .agg(F.sum("_n").cast("bigint").alias(rows_name), F.count(F.lit(1)).alias(distinct_name)))


def charge_text_counts(charges: DataFrame) -> DataFrame:
    """Per charge text as stored: charge rows and distinct crashes."""
    return _rows_and_distinct(charges, "CHARGE", ["CRASH_ID"], "charges", "crashes")


CHARGE_TEXT_COUNTS_SQL = """
SELECT CHARGE, CAST(COUNT(*) AS BIGINT) AS charges, COUNT(DISTINCT CRASH_ID) AS crashes
FROM unit_charges GROUP BY CHARGE
"""


def damaged_property_counts(damages: DataFrame) -> DataFrame:
    """Per damaged-property text as stored: rows and distinct crashes."""
    return _rows_and_distinct(damages, "DAMAGED_PROPERTY", ["CRASH_ID"], "records", "crashes")


DAMAGED_PROPERTY_COUNTS_SQL = """
SELECT DAMAGED_PROPERTY, CAST(COUNT(*) AS BIGINT) AS records, COUNT(DISTINCT CRASH_ID) AS crashes
FROM crash_damages GROUP BY DAMAGED_PROPERTY
"""


def endorsement_counts(endorsements: DataFrame) -> DataFrame:
    """Per endorsement code: rows and distinct units."""
    return _rows_and_distinct(endorsements, "DRVR_LIC_ENDORS_ID", UNIT_KEY, "row_count", "units")


ENDORSEMENT_COUNTS_SQL = """
SELECT DRVR_LIC_ENDORS_ID, CAST(COUNT(*) AS BIGINT) AS row_count,
       COUNT(DISTINCT (CRASH_ID, UNIT_NBR)) AS units
FROM driver_endorsements GROUP BY DRVR_LIC_ENDORS_ID
"""


def restriction_counts(restrictions: DataFrame) -> DataFrame:
    """Per restriction code: rows and distinct units."""
    return _rows_and_distinct(restrictions, "DRVR_LIC_RESTRIC_ID", UNIT_KEY, "row_count", "units")


RESTRICTION_COUNTS_SQL = """
SELECT DRVR_LIC_RESTRIC_ID, CAST(COUNT(*) AS BIGINT) AS row_count,
       COUNT(DISTINCT (CRASH_ID, UNIT_NBR)) AS units
FROM driver_restrictions GROUP BY DRVR_LIC_RESTRIC_ID
"""


def hit_and_run_licence_classes(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Person rows of hit-and-run crashes per licence class, flagged when counted as valid."""
    in_hnr = persons.join(hit_and_run_crashes(units), "CRASH_ID", "left_semi")
    return (in_hnr.groupBy("DRVR_LIC_CLS_ID").agg(F.count(F.lit(1)).alias("persons"))
            .withColumn("counted_as_valid", F.coalesce(has_valid_licence(), F.lit(False))))


HIT_AND_RUN_LICENCE_CLASSES_SQL = """
SELECT DRVR_LIC_CLS_ID, CAST(COUNT(*) AS BIGINT) AS persons,
       COALESCE(DRVR_LIC_CLS_ID IS NOT NULL
                AND DRVR_LIC_CLS_ID NOT IN ('OTHER/OUT OF STATE', 'UNKNOWN', 'UNLICENSED'), FALSE)
         AS counted_as_valid
FROM crash_persons WHERE CRASH_ID IN (SELECT CRASH_ID FROM crash_units WHERE VEH_HNR_FL = 'Y')
GROUP BY DRVR_LIC_CLS_ID
"""

LATE_AFTER_SECONDS = 30 * 86_400


def late_report_counts(units: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC crash month: unit rows and rows loaded more than 30 days after the crash."""
    late = seconds_between("LOAD_TS", "CRASH_TS") > late_after_seconds
    return (units.groupBy(utc_month("CRASH_TS").alias("month"))
            .agg(F.count(F.lit(1)).alias("unit_rows"), F.sum(flag(late)).cast("bigint").alias("late_rows"))
            .withColumn("late_share", F.col("late_rows") / F.col("unit_rows")))


LATE_REPORT_COUNTS_SQL = """
SELECT strftime(CRASH_TS AT TIME ZONE 'UTC', '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS unit_rows,
       CAST(COUNT(*) FILTER (WHERE epoch_us(LOAD_TS) - epoch_us(CRASH_TS) > 2592000000000) AS BIGINT)
         AS late_rows,
       COUNT(*) FILTER (WHERE epoch_us(LOAD_TS) - epoch_us(CRASH_TS) > 2592000000000) / COUNT(*)
         AS late_share
FROM crash_units GROUP BY 1
"""


# The columns the calendar reports need from each unit's latest version.
CALENDAR_COLUMNS = [*UNIT_KEY, "LOAD_TS", "CRASH_TS", "TOT_INJRY_CNT", "DEATH_CNT"]


def _latest_calendar_rows(units: DataFrame) -> DataFrame:
    """Latest version per unit key, reading only the columns the reports use.

    Rows tied on the greatest LOAD_TS are told apart by the remaining listed
    columns, so the scan reads five columns instead of the whole table.
    """
    return latest_by_key(units.select(*CALENDAR_COLUMNS), UNIT_KEY, "LOAD_TS")


LATEST_CALENDAR_ROWS_SQL = """
SELECT CRASH_ID, UNIT_NBR, LOAD_TS, CRASH_TS, TOT_INJRY_CNT, DEATH_CNT FROM crash_units
QUALIFY ROW_NUMBER() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC, CRASH_TS DESC,
                           TOT_INJRY_CNT DESC NULLS LAST, DEATH_CNT DESC NULLS LAST) = 1
"""


def monthly_crash_counts(units: DataFrame) -> DataFrame:
    """Per UTC crash month of each unit's latest version: crashes, units, injuries, deaths."""
    latest = _latest_calendar_rows(units).withColumn("month", utc_month("CRASH_TS"))
    per_crash = (latest.groupBy("month", "CRASH_ID")
                 .agg(F.count(F.lit(1)).alias("_u"), F.sum("TOT_INJRY_CNT").alias("_i"),
                      F.sum("DEATH_CNT").alias("_d")))
    return (per_crash.groupBy("month")
            .agg(F.count(F.lit(1)).alias("crashes"), F.sum("_u").cast("bigint").alias("units"),
                 F.coalesce(F.sum("_i"), F.lit(0)).cast("bigint").alias("injuries"),
                 F.coalesce(F.sum("_d"), F.lit(0)).cast("bigint").alias("deaths")))


MONTHLY_CRASH_COUNTS_SQL = f"""
WITH latest AS ({LATEST_CALENDAR_ROWS_SQL})
SELECT strftime(CRASH_TS AT TIME ZONE 'UTC', '%Y-%m') AS month,
       COUNT(DISTINCT CRASH_ID) AS crashes, CAST(COUNT(*) AS BIGINT) AS units,
       CAST(COALESCE(SUM(TOT_INJRY_CNT), 0) AS BIGINT) AS injuries,
       CAST(COALESCE(SUM(DEATH_CNT), 0) AS BIGINT) AS deaths
FROM latest GROUP BY 1
"""


def crash_severity_by_hour(units: DataFrame) -> DataFrame:
    """Per UTC weekday (1 = Sunday) and hour of the crash: crashes, units, injuries, deaths.

    Uses the latest version of every unit, so repeats and superseded versions
    do not add. Shows when crashes with injuries and deaths happen.
    """
    latest = _latest_calendar_rows(units)
    day = utc_date("CRASH_TS")
    hour = F.floor(F.pmod(F.unix_seconds("CRASH_TS"), F.lit(86_400)) / 3600).cast("int")
    per_crash = (latest.groupBy(F.dayofweek(day).alias("weekday"), hour.alias("hour"), "CRASH_ID")
                 .agg(F.count(F.lit(1)).alias("_u"), F.sum("TOT_INJRY_CNT").alias("_i"),
                      F.sum("DEATH_CNT").alias("_d")))
    return (per_crash.groupBy("weekday", "hour")
            .agg(F.count(F.lit(1)).alias("crashes"), F.sum("_u").cast("bigint").alias("units"),
                 F.coalesce(F.sum("_i"), F.lit(0)).cast("bigint").alias("injuries"),
                 F.coalesce(F.sum("_d"), F.lit(0)).cast("bigint").alias("deaths")))


CRASH_SEVERITY_BY_HOUR_SQL = f"""
WITH latest AS ({LATEST_CALENDAR_ROWS_SQL})
SELECT CAST(dayofweek(CAST(CRASH_TS AT TIME ZONE 'UTC' AS DATE)) + 1 AS INTEGER) AS weekday,
       CAST(hour(CRASH_TS AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       COUNT(DISTINCT CRASH_ID) AS crashes, CAST(COUNT(*) AS BIGINT) AS units,
       CAST(COALESCE(SUM(TOT_INJRY_CNT), 0) AS BIGINT) AS injuries,
       CAST(COALESCE(SUM(DEATH_CNT), 0) AS BIGINT) AS deaths
FROM latest GROUP BY 1, 2
"""


def repeat_vin_charges(units: DataFrame, charges: DataFrame) -> DataFrame:
    """For VINs found in two or more crashes: those crashes, the ones in which
    the VIN's unit was charged, and the charge rows written against its units.

    Per (VIN, crash) the unit rows are reduced to their keys first, charges are
    counted per unit key, and the two are joined on the unit key.
    """
    vin_units = (units.where(F.col("VIN").isNotNull())
                 .select("VIN", *UNIT_KEY).distinct())
    per_unit = charges.groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("_c"))
    per_crash = (vin_units.join(per_unit, UNIT_KEY, "left")
                 .groupBy("VIN", "CRASH_ID")
                 .agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("_c")))
    return (per_crash.groupBy("VIN")
            .agg(F.count(F.lit(1)).alias("crashes"),
                 F.sum(flag(F.col("_c") > 0)).cast("bigint").alias("charged_crashes"),
                 F.sum("_c").cast("bigint").alias("charges"))
            .where(F.col("crashes") >= 2))


REPEAT_VIN_CHARGES_SQL = """
WITH vu AS (SELECT DISTINCT VIN, CRASH_ID, UNIT_NBR FROM crash_units WHERE VIN IS NOT NULL),
pu AS (SELECT CRASH_ID, UNIT_NBR, COUNT(*) AS c FROM unit_charges GROUP BY CRASH_ID, UNIT_NBR),
pc AS (SELECT vu.VIN, vu.CRASH_ID, COALESCE(SUM(pu.c), 0) AS c FROM vu
       LEFT JOIN pu ON pu.CRASH_ID = vu.CRASH_ID AND pu.UNIT_NBR = vu.UNIT_NBR
       GROUP BY vu.VIN, vu.CRASH_ID)
SELECT VIN, COUNT(*) AS crashes, CAST(COUNT(*) FILTER (WHERE c > 0) AS BIGINT) AS charged_crashes,
       CAST(SUM(c) AS BIGINT) AS charges
FROM pc GROUP BY VIN HAVING COUNT(*) >= 2
"""


def charge_offence_counts(charges: DataFrame) -> DataFrame:
    """Charges per offence, with the spelling variants of a charge text folded.

    offence is ``charge_offence(CHARGE)`` (NULL for a NULL text); charges
    counts rows, crashes the distinct crashes and variants the distinct
    non-NULL stored texts folded into the offence. Crashes and texts are made
    distinct separately, each pre-aggregated in every task before its shuffle.
    """
    nothing = F.lit(0).cast("bigint")
    offence = charge_offence("CHARGE").alias("offence")
    crashes = (charges.groupBy(offence, "CRASH_ID").agg(F.count(F.lit(1)).alias("charges"))
               .select("offence", "charges", F.lit(1).alias("crashes"), nothing.alias("variants")))
    texts = (charges.where("CHARGE IS NOT NULL").select("CHARGE").distinct()
             .select(offence, nothing.alias("charges"), F.lit(0).alias("crashes"), F.lit(1).cast("bigint").alias("variants")))
    return (crashes.unionByName(texts).groupBy("offence")
            .agg(*(F.sum(c).cast("bigint").alias(c) for c in ("charges", "crashes", "variants"))))


CHARGE_OFFENCE_COUNTS_SQL = f"""
WITH t AS (SELECT CRASH_ID, CHARGE, upper(trim(CHARGE)) AS u FROM unit_charges),
q AS (SELECT CRASH_ID, CHARGE,
             CASE WHEN regexp_extract(u, '^"([^"]*)"', 1) <> '' THEN regexp_extract(u, '^"([^"]*)"', 1)
                  ELSE u END AS v FROM t),
o AS (SELECT CRASH_ID, CHARGE,
             trim(regexp_replace(regexp_replace(translate(v, '\u00a0–', ' -'),
                                                '{CHARGE_SUFFIX_PATTERN}', ''), '\\s+', ' ', 'g'))
               AS offence FROM q)
SELECT offence, CAST(COUNT(*) AS BIGINT) AS charges, COUNT(DISTINCT CRASH_ID) AS crashes,
       COUNT(DISTINCT CHARGE) AS variants
FROM o GROUP BY offence
"""
