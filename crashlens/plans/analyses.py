"""The ten configured crash analyses (analysis ids 1 to 10).

Each function takes the tables it needs as DataFrames and returns a lazy
result; nothing is collected. Their definitions are fixed and in places
differ from the question a name suggests (for example, analysis 4 counts
person rows, not vehicles); variants that answer the questions as worded live
in ``crashlens.plans.questions``.

Scale notes. Joins that multiply rows (analyses 3, 7 and 10 count pairs or
triples of rows) are computed from per-key counts: each side is first
aggregated to one row per join key with map-side partial aggregation, the
small aggregated sides are joined, and the pair count is the product of the
counts. The result is identical to counting joined rows, but no join fans
out and a hot crash or unit key is reduced to one row per task before the
shuffle. Top-N value sets (analysis 10) are bounded by N and broadcast.

Each ``*_SQL`` constant states the same result in plain SQL over views named
after the tables, as an independent statement of what the function returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.labels import (contains_all, first_number, has_valid_licence,
                                        informative_body_style, informative_ethnicity,
                                        is_licensed, is_motorcycle)
from crashlens.operators.ranking import rank_within, top_k, top_per_group
from crashlens.operators.sets import keep_values_in, lacking_key
from crashlens.schema import UNIT_KEY

# ---------------------------------------------------------------- analysis 1


def male_fatality_crashes(persons: DataFrame, threshold: int = 1) -> DataFrame:
    """Crashes whose summed deaths of MALE person rows exceed ``threshold``.

    Needs crash_persons: CRASH_ID, PRSN_GNDR_ID, DEATH_CNT. Repeated rows add
    again; a crash whose DEATH_CNT values are all NULL has a NULL total and
    is dropped. Columns: CRASH_ID, total_deaths.
    """
    return (persons.where(F.col("PRSN_GNDR_ID") == "MALE")
            .groupBy("CRASH_ID")
            .agg(F.sum("DEATH_CNT").cast("bigint").alias("total_deaths"))
            .where(F.col("total_deaths") > threshold))


MALE_FATALITY_CRASHES_SQL = """
SELECT CRASH_ID, CAST(SUM(DEATH_CNT) AS BIGINT) AS total_deaths
FROM crash_persons WHERE PRSN_GNDR_ID = 'MALE'
GROUP BY CRASH_ID HAVING SUM(DEATH_CNT) > 1
"""

# ---------------------------------------------------------------- analysis 2


def two_wheeler_count(units: DataFrame) -> DataFrame:
    """Distinct non-NULL VINs among units whose body style mentions MOTORCYCLE.

    Needs crash_units: VIN, VEH_BODY_STYL_ID. One row, column count.
    """
    return (units.where(is_motorcycle())
            .agg(F.count_distinct("VIN").alias("count")))


TWO_WHEELER_COUNT_SQL = """
SELECT COUNT(DISTINCT VIN) AS "count" FROM crash_units
WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE')
"""

# ---------------------------------------------------------------- analysis 3


def fatal_no_airbag_makes(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top makes in crashes where a DRIVER was KILLED and the airbag was NOT DEPLOYED.

    Every qualifying person row is paired with every unit row of the same
    crash having DEATH_CNT = 1 (not necessarily the person's own unit); a
    person with no such unit forms one pair with a NULL make. count is the
    number of pairs per make; the k largest, ties by make (NULL last).
    Needs crash_persons: CRASH_ID, PRSN_TYPE_ID, PRSN_INJRY_SEV_ID,
    PRSN_AIRBAG_ID; crash_units: CRASH_ID, VEH_MAKE_ID, DEATH_CNT.
    """
    drivers = (persons.where((F.col("PRSN_TYPE_ID") == "DRIVER")
                             & (F.col("PRSN_INJRY_SEV_ID") == "KILLED")
                             & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED"))
               .groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("_p")))
    fatal_units = (units.where(F.col("DEATH_CNT") == 1)
                   .groupBy("CRASH_ID", "VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("_u")))
    pairs = (drivers.join(fatal_units, "CRASH_ID", "left")
             .groupBy("VEH_MAKE_ID")
             .agg(F.sum(F.col("_p") * F.coalesce(F.col("_u"), F.lit(1))).cast("bigint").alias("count")))
    return top_k(pairs, k, "count", "VEH_MAKE_ID")


FATAL_NO_AIRBAG_MAKES_SQL = """
SELECT u.VEH_MAKE_ID, CAST(COUNT(*) AS BIGINT) AS "count"
FROM crash_persons p
LEFT JOIN (SELECT * FROM crash_units WHERE DEATH_CNT = 1) u ON p.CRASH_ID = u.CRASH_ID
WHERE p.PRSN_TYPE_ID = 'DRIVER' AND p.PRSN_INJRY_SEV_ID = 'KILLED'
  AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
GROUP BY u.VEH_MAKE_ID
ORDER BY "count" DESC, u.VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""

# ---------------------------------------------------------------- analysis 4


def hit_and_run_crashes(units: DataFrame) -> DataFrame:
    """CRASH_IDs with a unit row that fled (VEH_HNR_FL = 'Y'), each once."""
    return units.where(F.col("VEH_HNR_FL") == "Y").select("CRASH_ID").distinct()


def licensed_hit_and_run_count(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Person rows with a valid licence class in crashes where some unit fled.

    A semi join, so several fleeing units in one crash do not multiply the
    person rows. Needs crash_persons: CRASH_ID, DRVR_LIC_CLS_ID; crash_units:
    CRASH_ID, VEH_HNR_FL. One row, column count.
    """
    licensed = persons.where(has_valid_licence()).select("CRASH_ID")
    return (licensed.join(hit_and_run_crashes(units), "CRASH_ID", "left_semi")
            .agg(F.count(F.lit(1)).alias("count")))


LICENSED_HIT_AND_RUN_COUNT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS "count" FROM crash_persons
WHERE DRVR_LIC_CLS_ID IS NOT NULL
  AND DRVR_LIC_CLS_ID NOT IN ('OTHER/OUT OF STATE', 'UNKNOWN', 'UNLICENSED')
  AND CRASH_ID IN (SELECT CRASH_ID FROM crash_units WHERE VEH_HNR_FL = 'Y')
"""

# ---------------------------------------------------------------- analysis 5


def top_non_female_state(persons: DataFrame, k: int = 1) -> DataFrame:
    """Licence state with the most person rows whose gender is set and not FEMALE.

    Needs crash_persons: PRSN_GNDR_ID, DRVR_LIC_STATE_ID.
    """
    counts = (persons.where(F.col("PRSN_GNDR_ID") != "FEMALE")
              .groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("count")))
    return top_k(counts, k, "count", "DRVR_LIC_STATE_ID")


TOP_NON_FEMALE_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, CAST(COUNT(*) AS BIGINT) AS "count" FROM crash_persons
WHERE PRSN_GNDR_ID <> 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID
ORDER BY "count" DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 1
"""

# ---------------------------------------------------------------- analysis 6


def injury_makes_rank_3_to_5(units: DataFrame, top: int = 5, first_rank: int = 3) -> DataFrame:
    """Makes ranked ``first_rank`` and below among the ``top`` makes by injuries.

    Total_injury_count sums TOT_INJRY_CNT per make (deaths not added). The
    ``top`` makes are cut first (ties by make), and only then ranked, so
    totals 9, 8, 8, 7, 6, 6 give ranks 4 and 5. Needs crash_units:
    VEH_MAKE_ID, TOT_INJRY_CNT.
    """
    totals = (units.groupBy("VEH_MAKE_ID")
              .agg(F.sum("TOT_INJRY_CNT").cast("bigint").alias("Total_injury_count")))
    leaders = top_k(totals, top, "Total_injury_count", "VEH_MAKE_ID")
    return rank_within(leaders, "Total_injury_count").where(F.col("rank") >= first_rank)


INJURY_MAKES_RANK_3_TO_5_SQL = """
WITH t AS (
  SELECT VEH_MAKE_ID, CAST(SUM(TOT_INJRY_CNT) AS BIGINT) AS Total_injury_count
  FROM crash_units GROUP BY VEH_MAKE_ID
  ORDER BY Total_injury_count DESC NULLS LAST, VEH_MAKE_ID ASC NULLS LAST LIMIT 5
), r AS (
  SELECT *, CAST(RANK() OVER (ORDER BY Total_injury_count DESC NULLS LAST) AS INTEGER) AS "rank" FROM t
)
SELECT * FROM r WHERE "rank" >= 3
"""

# ---------------------------------------------------------------- analysis 7


def body_style_ethnicity_counts(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Pairs of a person and a unit on the unit key, per body style and ethnicity.

    Persons with an informative ethnicity, units with an informative body
    style; repeated rows multiply pairs. Counted as the product of per-key
    counts. Needs crash_persons: CRASH_ID, UNIT_NBR, PRSN_ETHNICITY_ID;
    crash_units: CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID.
    """
    p = (persons.where(informative_ethnicity())
         .groupBy(*UNIT_KEY, "PRSN_ETHNICITY_ID").agg(F.count(F.lit(1)).alias("_p")))
    u = (units.where(informative_body_style())
         .groupBy(*UNIT_KEY, "VEH_BODY_STYL_ID").agg(F.count(F.lit(1)).alias("_u")))
    return (u.join(p, UNIT_KEY, "inner")
            .groupBy("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")
            .agg(F.sum(F.col("_p") * F.col("_u")).cast("bigint").alias("count")))


def top_ethnicity_by_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """For each body style, the ethnicities with the largest pair count, ties kept."""
    return top_per_group(body_style_ethnicity_counts(persons, units), "VEH_BODY_STYL_ID", "count")


BODY_STYLE_ETHNICITY_COUNTS_SQL = """
SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, CAST(COUNT(*) AS BIGINT) AS "count"
FROM crash_persons p JOIN crash_units u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN', 'OTHER')
  AND u.VEH_BODY_STYL_ID NOT IN ('NA', 'UNKNOWN', 'NOT REPORTED')
  AND u.VEH_BODY_STYL_ID NOT LIKE 'OTHER%'
GROUP BY u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID
"""

TOP_ETHNICITY_BY_BODY_STYLE_SQL = f"""
WITH c AS ({BODY_STYLE_ETHNICITY_COUNTS_SQL})
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, "count" FROM (
  SELECT *, RANK() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY "count" DESC) AS r FROM c
) WHERE r = 1
"""

# ---------------------------------------------------------------- analysis 8


def top_alcohol_zips(persons: DataFrame, k: int = 5) -> DataFrame:
    """Driver postal codes with the most person rows whose alcohol result is 'Positive'.

    Codes are compared as stored text. Needs crash_persons: PRSN_ALC_RSLT_ID,
    DRVR_ZIP. Columns: DRVR_ZIP, Crashes (the number of person rows).
    """
    counts = (persons.where((F.col("PRSN_ALC_RSLT_ID") == "Positive") & F.col("DRVR_ZIP").isNotNull())
              .groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("Crashes")))
    return top_k(counts, k, "Crashes", "DRVR_ZIP")


TOP_ALCOHOL_ZIPS_SQL = """
SELECT DRVR_ZIP, CAST(COUNT(*) AS BIGINT) AS Crashes FROM crash_persons
WHERE PRSN_ALC_RSLT_ID = 'Positive' AND DRVR_ZIP IS NOT NULL
GROUP BY DRVR_ZIP ORDER BY Crashes DESC, DRVR_ZIP ASC LIMIT 5
"""

# ---------------------------------------------------------------- analysis 9


def severe_damage_crash_ids(units: DataFrame, charges: DataFrame, damages: DataFrame,
                            level: int = 4) -> DataFrame:
    """Crashes with a unit damaged above ``level``, not charged for missing
    insurance, and without any damaged-property row.

    A unit qualifies when the first number in either damage-scale label
    exceeds ``level`` (a label without digits fails quietly) and no charge on
    the same unit contains both 'NO' and 'INSURANCE'. Needs crash_units:
    CRASH_ID, UNIT_NBR, VEH_DMAG_SCL_1_ID, VEH_DMAG_SCL_2_ID; unit_charges:
    CRASH_ID, UNIT_NBR, CHARGE; crash_damages: CRASH_ID. Column: CRASH_ID.
    """
    severe = (units.where((first_number("VEH_DMAG_SCL_1_ID") > level)
                          | (first_number("VEH_DMAG_SCL_2_ID") > level))
              .select(*UNIT_KEY))
    uninsured = charges.where(contains_all("CHARGE", "NO", "INSURANCE")).select(*UNIT_KEY)
    kept = lacking_key(lacking_key(severe, uninsured, UNIT_KEY), damages, ["CRASH_ID"])
    return kept.select("CRASH_ID").distinct()


def insured_severe_damage_count(units: DataFrame, charges: DataFrame, damages: DataFrame,
                                level: int = 4) -> DataFrame:
    """Number of crashes listed by ``severe_damage_crash_ids``. One row, column count."""
    return (severe_damage_crash_ids(units, charges, damages, level)
            .agg(F.count(F.lit(1)).alias("count")))


SEVERE_DAMAGE_CRASH_IDS_SQL = """
SELECT DISTINCT u.CRASH_ID FROM crash_units u
WHERE (TRY_CAST(regexp_extract(u.VEH_DMAG_SCL_1_ID, '[0-9]+', 0) AS INTEGER) > 4
    OR TRY_CAST(regexp_extract(u.VEH_DMAG_SCL_2_ID, '[0-9]+', 0) AS INTEGER) > 4)
  AND NOT EXISTS (SELECT 1 FROM unit_charges c WHERE c.CRASH_ID = u.CRASH_ID
                  AND c.UNIT_NBR = u.UNIT_NBR
                  AND contains(c.CHARGE, 'NO') AND contains(c.CHARGE, 'INSURANCE'))
  AND NOT EXISTS (SELECT 1 FROM crash_damages d WHERE d.CRASH_ID = u.CRASH_ID)
"""

INSURED_SEVERE_DAMAGE_COUNT_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS "count" FROM ({SEVERE_DAMAGE_CRASH_IDS_SQL})
"""

# ---------------------------------------------------------------- analysis 10


def top_values(units: DataFrame, column: str, k: int) -> DataFrame:
    """The k most frequent values of ``column`` over unit rows, NULL and 'NA' excluded."""
    counts = (units.where(F.col(column).isNotNull() & (F.col(column) != "NA"))
              .groupBy(column).agg(F.count(F.lit(1)).alias("_n")))
    return top_k(counts, k, "_n", column)


def speeding_make_counts(charges: DataFrame, units: DataFrame, persons: DataFrame,
                         colours: int = 10, states: int = 25) -> DataFrame:
    """Per make, the number of (unit row, SPEED charge, licensed person) triples.

    Units must have one of the ``colours`` most frequent colours and one of
    the ``states`` most frequent plate states over all unit rows. Triples are
    counted as products of per-unit-key counts of the three sides.
    """
    top_colours = top_values(units, "VEH_COLOR_ID", colours)
    top_states = top_values(units, "VEH_LIC_STATE_ID", states)
    u = keep_values_in(keep_values_in(units, "VEH_COLOR_ID", top_colours),
                       "VEH_LIC_STATE_ID", top_states)
    u = u.groupBy(*UNIT_KEY, "VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("_u"))
    c = (charges.where(F.col("CHARGE").contains("SPEED"))
         .groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("_c")))
    p = (persons.where(is_licensed())
         .groupBy(*UNIT_KEY).agg(F.count(F.lit(1)).alias("_p")))
    return (u.join(c, UNIT_KEY).join(p, UNIT_KEY)
            .groupBy("VEH_MAKE_ID")
            .agg(F.sum(F.col("_u") * F.col("_c") * F.col("_p")).cast("bigint").alias("count")))


def top_speeding_makes_with_counts(charges: DataFrame, units: DataFrame, persons: DataFrame,
                                   k: int = 5) -> DataFrame:
    """The k makes with most speeding triples, with the count kept."""
    return top_k(speeding_make_counts(charges, units, persons), k, "count", "VEH_MAKE_ID")


def top_speeding_makes(charges: DataFrame, units: DataFrame, persons: DataFrame,
                       k: int = 5) -> DataFrame:
    """The k makes with most speeding triples (names only; the count is dropped).

    Needs unit_charges: CRASH_ID, UNIT_NBR, CHARGE; crash_units: CRASH_ID,
    UNIT_NBR, VEH_MAKE_ID, VEH_COLOR_ID, VEH_LIC_STATE_ID; crash_persons:
    CRASH_ID, UNIT_NBR, DRVR_LIC_CLS_ID.
    """
    return top_speeding_makes_with_counts(charges, units, persons, k).select("VEH_MAKE_ID")


TOP_SPEEDING_MAKES_WITH_COUNTS_SQL = """
WITH colours AS (
  SELECT VEH_COLOR_ID FROM crash_units WHERE VEH_COLOR_ID IS NOT NULL AND VEH_COLOR_ID <> 'NA'
  GROUP BY VEH_COLOR_ID ORDER BY COUNT(*) DESC, VEH_COLOR_ID LIMIT 10
), states AS (
  SELECT VEH_LIC_STATE_ID FROM crash_units
  WHERE VEH_LIC_STATE_ID IS NOT NULL AND VEH_LIC_STATE_ID <> 'NA'
  GROUP BY VEH_LIC_STATE_ID ORDER BY COUNT(*) DESC, VEH_LIC_STATE_ID LIMIT 25
)
SELECT u.VEH_MAKE_ID, CAST(COUNT(*) AS BIGINT) AS "count"
FROM crash_units u
JOIN unit_charges c ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR
JOIN crash_persons p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colours)
  AND u.VEH_LIC_STATE_ID IN (SELECT VEH_LIC_STATE_ID FROM states)
  AND contains(c.CHARGE, 'SPEED')
  AND p.DRVR_LIC_CLS_ID IS NOT NULL AND p.DRVR_LIC_CLS_ID <> 'UNLICENSED'
GROUP BY u.VEH_MAKE_ID
ORDER BY "count" DESC, u.VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""

TOP_SPEEDING_MAKES_SQL = f"""
SELECT VEH_MAKE_ID FROM ({TOP_SPEEDING_MAKES_WITH_COUNTS_SQL})
"""
