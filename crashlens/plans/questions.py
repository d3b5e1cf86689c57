"""The analysis questions answered as worded.

The configured analyses count person rows where a question asks about
vehicles or crashes. These variants answer the
questions themselves; they count distinct vehicles (CRASH_ID, UNIT_NBR) or
distinct crashes, so repeated rows and later versions never add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.labels import has_valid_licence, is_licensed, is_motorcycle
from crashlens.operators.ranking import global_rank_band, top_k
from crashlens.operators.sets import having_key, keep_values_in, lacking_key
from crashlens.plans.analyses import top_values
from crashlens.schema import UNIT_KEY


def two_wheelers_charged_count(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Distinct motorcycle VINs whose unit has at least one charge (any text)."""
    moto = units.where(is_motorcycle()).select(*UNIT_KEY, "VIN")
    return having_key(moto, charges, UNIT_KEY).agg(F.count_distinct("VIN").alias("count"))


TWO_WHEELERS_CHARGED_COUNT_SQL = """
SELECT COUNT(DISTINCT u.VIN) AS "count" FROM crash_units u
WHERE contains(u.VEH_BODY_STYL_ID, 'MOTORCYCLE')
  AND EXISTS (SELECT 1 FROM unit_charges c WHERE c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR)
"""


def _drivers_killed_without_airbag(persons: DataFrame) -> DataFrame:
    return persons.where((F.col("PRSN_TYPE_ID") == "DRIVER")
                         & (F.col("PRSN_INJRY_SEV_ID") == "KILLED")
                         & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED"))


def fatal_no_airbag_own_unit_makes(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Makes of the killed drivers' own vehicles where the airbag did not deploy.

    count is the number of distinct vehicles per make; NULL and 'NA' makes are
    left out. A vehicle whose versions disagree on make counts under each.
    """
    vehicles = (units.where(F.col("VEH_MAKE_ID").isNotNull() & (F.col("VEH_MAKE_ID") != "NA"))
                .select(*UNIT_KEY, "VEH_MAKE_ID").distinct())
    own = having_key(vehicles, _drivers_killed_without_airbag(persons), UNIT_KEY)
    counts = own.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, k, "count", "VEH_MAKE_ID")


FATAL_NO_AIRBAG_OWN_UNIT_MAKES_SQL = """
SELECT VEH_MAKE_ID, CAST(COUNT(*) AS BIGINT) AS "count" FROM (
  SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR, u.VEH_MAKE_ID FROM crash_units u
  WHERE u.VEH_MAKE_ID IS NOT NULL AND u.VEH_MAKE_ID <> 'NA'
    AND EXISTS (SELECT 1 FROM crash_persons p WHERE p.CRASH_ID = u.CRASH_ID
                AND p.UNIT_NBR = u.UNIT_NBR AND p.PRSN_TYPE_ID = 'DRIVER'
                AND p.PRSN_INJRY_SEV_ID = 'KILLED' AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'))
GROUP BY VEH_MAKE_ID ORDER BY "count" DESC, VEH_MAKE_ID LIMIT 5
"""


def hit_and_run_licensed_vehicles(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Vehicles that fled whose own driver holds a valid licence (one row, count)."""
    fled = units.where(F.col("VEH_HNR_FL") == "Y").select(*UNIT_KEY).distinct()
    licensed = persons.where(has_valid_licence())
    return having_key(fled, licensed, UNIT_KEY).agg(F.count(F.lit(1)).alias("count"))


HIT_AND_RUN_LICENSED_VEHICLES_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS "count" FROM (
  SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR FROM crash_units u WHERE u.VEH_HNR_FL = 'Y'
    AND EXISTS (SELECT 1 FROM crash_persons p WHERE p.CRASH_ID = u.CRASH_ID
                AND p.UNIT_NBR = u.UNIT_NBR AND p.DRVR_LIC_CLS_ID IS NOT NULL
                AND p.DRVR_LIC_CLS_ID NOT IN ('OTHER/OUT OF STATE', 'UNKNOWN', 'UNLICENSED')))
"""


def top_state_crashes_without_female(persons: DataFrame, k: int = 1) -> DataFrame:
    """Licence state with most crashes in which no person is FEMALE.

    A crash belongs to every non-NULL licence state among its person rows.
    """
    states = (persons.where(F.col("DRVR_LIC_STATE_ID").isNotNull())
              .select("CRASH_ID", "DRVR_LIC_STATE_ID").distinct())
    with_female = persons.where(F.col("PRSN_GNDR_ID") == "FEMALE")
    counts = (lacking_key(states, with_female, ["CRASH_ID"])
              .groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("crashes")))
    return top_k(counts, k, "crashes", "DRVR_LIC_STATE_ID")


TOP_STATE_CRASHES_WITHOUT_FEMALE_SQL = """
SELECT DRVR_LIC_STATE_ID, CAST(COUNT(DISTINCT CRASH_ID) AS BIGINT) AS crashes FROM crash_persons
WHERE DRVR_LIC_STATE_ID IS NOT NULL
  AND CRASH_ID NOT IN (SELECT CRASH_ID FROM crash_persons WHERE PRSN_GNDR_ID = 'FEMALE')
GROUP BY DRVR_LIC_STATE_ID ORDER BY crashes DESC, DRVR_LIC_STATE_ID LIMIT 1
"""


def injury_death_makes_rank_3_to_5(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Makes ranked ``first`` to ``last`` by injuries plus deaths, over all makes.

    NULL and 'NA' makes are left out; NULL counts as 0. Ties share a rank, so
    more than three rows are possible.
    """
    totals = (units.where(F.col("VEH_MAKE_ID").isNotNull() & (F.col("VEH_MAKE_ID") != "NA"))
              .groupBy("VEH_MAKE_ID")
              .agg((F.coalesce(F.sum("TOT_INJRY_CNT"), F.lit(0))
                    + F.coalesce(F.sum("DEATH_CNT"), F.lit(0))).cast("bigint")
                   .alias("Total_injury_count")))
    return (global_rank_band(totals, "Total_injury_count", first, last)
            .select("VEH_MAKE_ID", "Total_injury_count", "rank"))


INJURY_DEATH_MAKES_RANK_3_TO_5_SQL = """
SELECT * FROM (
  SELECT VEH_MAKE_ID, Total_injury_count,
         CAST(RANK() OVER (ORDER BY Total_injury_count DESC) AS INTEGER) AS "rank"
  FROM (SELECT VEH_MAKE_ID,
               CAST(COALESCE(SUM(TOT_INJRY_CNT), 0) + COALESCE(SUM(DEATH_CNT), 0) AS BIGINT)
                 AS Total_injury_count
        FROM crash_units WHERE VEH_MAKE_ID IS NOT NULL AND VEH_MAKE_ID <> 'NA'
        GROUP BY VEH_MAKE_ID))
WHERE "rank" BETWEEN 3 AND 5
"""


def top_alcohol_crash_zips(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """Postal codes by distinct crashes where a unit's first factor mentions ALCOHOL."""
    alcohol_units = units.where(F.col("CONTRIB_FACTR_1_ID").contains("ALCOHOL"))
    zips = (having_key(persons.where(F.col("DRVR_ZIP").isNotNull()), alcohol_units, UNIT_KEY)
            .select("DRVR_ZIP", "CRASH_ID").distinct())
    counts = zips.groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("crashes"))
    return top_k(counts, k, "crashes", "DRVR_ZIP")


TOP_ALCOHOL_CRASH_ZIPS_SQL = """
SELECT p.DRVR_ZIP, CAST(COUNT(DISTINCT p.CRASH_ID) AS BIGINT) AS crashes FROM crash_persons p
WHERE p.DRVR_ZIP IS NOT NULL
  AND EXISTS (SELECT 1 FROM crash_units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
              AND contains(u.CONTRIB_FACTR_1_ID, 'ALCOHOL'))
GROUP BY p.DRVR_ZIP ORDER BY crashes DESC, p.DRVR_ZIP LIMIT 5
"""


def top_speeding_makes_offence_states(charges: DataFrame, units: DataFrame, persons: DataFrame,
                                      k: int = 5, colours: int = 10, states: int = 25) -> DataFrame:
    """Makes with most speeding vehicles among licensed drivers, top colours and
    the plate states with most offences.

    Offences of a state are charge rows paired with unit rows of that state on
    the unit key, computed as products of per-key counts. vehicles counts
    distinct (CRASH_ID, UNIT_NBR) per make; NULL make is left out.
    """
    per_key_charges = charges.groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("_c"))
    per_key_states = (units.where(F.col("VEH_LIC_STATE_ID").isNotNull()
                                  & (F.col("VEH_LIC_STATE_ID") != "NA"))
                      .groupBy(*UNIT_KEY, "VEH_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("_u")))
    offences = (per_key_states.join(per_key_charges, UNIT_KEY)
                .groupBy("VEH_LIC_STATE_ID").agg(F.sum(F.col("_u") * F.col("_c")).alias("_n")))
    top_states = top_k(offences, states, "_n", "VEH_LIC_STATE_ID")
    top_colours = top_values(units, "VEH_COLOR_ID", colours)
    u = keep_values_in(keep_values_in(units.where(F.col("VEH_MAKE_ID").isNotNull()),
                                      "VEH_COLOR_ID", top_colours),
                       "VEH_LIC_STATE_ID", top_states)
    u = having_key(u, charges.where(F.col("CHARGE").contains("SPEED")), UNIT_KEY)
    u = having_key(u, persons.where(is_licensed()), UNIT_KEY)
    counts = (u.select(*UNIT_KEY, "VEH_MAKE_ID").distinct()
              .groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("vehicles")))
    return top_k(counts, k, "vehicles", "VEH_MAKE_ID")


TOP_SPEEDING_MAKES_OFFENCE_STATES_SQL = """
WITH colours AS (
  SELECT VEH_COLOR_ID FROM crash_units WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID ORDER BY COUNT(*) DESC, VEH_COLOR_ID LIMIT 10
), states AS (
  SELECT u.VEH_LIC_STATE_ID FROM unit_charges c
  JOIN crash_units u ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
  WHERE u.VEH_LIC_STATE_ID IS NOT NULL AND u.VEH_LIC_STATE_ID <> 'NA'
  GROUP BY u.VEH_LIC_STATE_ID ORDER BY COUNT(*) DESC, u.VEH_LIC_STATE_ID LIMIT 25
)
SELECT VEH_MAKE_ID, CAST(COUNT(*) AS BIGINT) AS vehicles FROM (
  SELECT DISTINCT u.CRASH_ID, u.UNIT_NBR, u.VEH_MAKE_ID FROM crash_units u
  WHERE u.VEH_MAKE_ID IS NOT NULL
    AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
    AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
    AND EXISTS (SELECT 1 FROM unit_charges c WHERE c.CRASH_ID = u.CRASH_ID
                AND c.UNIT_NBR = u.UNIT_NBR AND contains(c.CHARGE, 'SPEED'))
    AND EXISTS (SELECT 1 FROM crash_persons p WHERE p.CRASH_ID = u.CRASH_ID
                AND p.UNIT_NBR = u.UNIT_NBR AND p.DRVR_LIC_CLS_ID IS NOT NULL
                AND p.DRVR_LIC_CLS_ID <> 'UNLICENSED'))
GROUP BY VEH_MAKE_ID ORDER BY vehicles DESC, VEH_MAKE_ID LIMIT 5
"""


def fatal_crash_makes(units: DataFrame, k: int = 25) -> DataFrame:
    """Makes by distinct crashes in which a unit of that make recorded a death.

    deaths sums DEATH_CNT over distinct (CRASH_ID, UNIT_NBR, DEATH_CNT) of the
    make, so repeated rows do not add. Ties by deaths, then make.
    """
    fatal = (units.where((F.col("DEATH_CNT") > 0) & F.col("VEH_MAKE_ID").isNotNull())
             .select("VEH_MAKE_ID", *UNIT_KEY, "DEATH_CNT").distinct())
    per_crash = (fatal.groupBy("VEH_MAKE_ID", "CRASH_ID")
                 .agg(F.sum("DEATH_CNT").alias("_d")))
    counts = (per_crash.groupBy("VEH_MAKE_ID")
              .agg(F.count(F.lit(1)).alias("crashes"), F.sum("_d").cast("bigint").alias("deaths")))
    return top_k(counts, k, ["crashes", "deaths"], "VEH_MAKE_ID")


FATAL_CRASH_MAKES_SQL = """
SELECT VEH_MAKE_ID, CAST(COUNT(DISTINCT CRASH_ID) AS BIGINT) AS crashes,
       CAST(SUM(DEATH_CNT) AS BIGINT) AS deaths
FROM (SELECT DISTINCT VEH_MAKE_ID, CRASH_ID, UNIT_NBR, DEATH_CNT FROM crash_units
      WHERE DEATH_CNT > 0 AND VEH_MAKE_ID IS NOT NULL)
GROUP BY VEH_MAKE_ID ORDER BY crashes DESC, deaths DESC, VEH_MAKE_ID LIMIT 25
"""
