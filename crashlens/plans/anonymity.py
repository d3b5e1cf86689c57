"""Person records for public release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashlens.plans.versions import latest_by_key
from crashlens.schema import UNIT_KEY
from crashlens.sources.tables import stored

TRAITS = ["PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "age_from", "zip_area"]
#: Given up one after the other by persons whose traits too few others share.
GIVEN_UP = ["zip_area", "PRSN_ETHNICITY_ID", "age_from"]
COLUMNS = [*UNIT_KEY, "PRSN_NBR", "LOAD_TS", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "PRSN_AGE", "DRVR_ZIP", "PRSN_INJRY_SEV_ID"]
#: Persons of one combination that one row is expanded to at a time.
_PART = 100_000


def trait_counts(persons: DataFrame, k: int = 10) -> DataFrame:
    """Persons per combination of traits and injury severity, and whether they are ``released``.

    Ages are known by their decade, postal codes by three digits. Traits are given up
    until at least ``k`` persons share each combination; persons who remain rarer are
    not released. Persons are counted per combination first, so the later steps work on
    few rows.
    """
    keys = [*UNIT_KEY, "PRSN_NBR"]
    values = [c for c in persons.columns if c not in (*keys, "LOAD_TS")]
    merged = persons.where("UNIT_NBR IS NOT NULL").groupBy(*keys, "LOAD_TS").agg(*(F.max(c).alias(c) for c in values))
    code = F.trim("DRVR_ZIP")
    cells = (latest_by_key(merged, keys, "LOAD_TS")
             .select("PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "PRSN_INJRY_SEV_ID",
                     F.when(F.col("PRSN_AGE") >= 0, (F.floor(F.col("PRSN_AGE") / 10) * 10).cast("int")).alias("age_from"),
                     F.when(code.rlike("^[0-9]{5}"), F.substring(code, 1, 3)).alias("zip_area"))
             .groupBy(*TRAITS, "PRSN_INJRY_SEV_ID").agg(F.count(F.lit(1)).alias("persons")))
    sharing = F.sum("persons").over(Window.partitionBy(*TRAITS))
    for trait in GIVEN_UP:
        cells = (cells.withColumn("_sharing", sharing)
                 .withColumn(trait, F.when(F.col("_sharing") >= k, F.col(trait)))
                 .groupBy(*TRAITS, "PRSN_INJRY_SEV_ID").agg(F.sum("persons").alias("persons")))
    return cells.withColumn("released", sharing >= k)


def publish_anonymous_persons(spark: SparkSession, persons: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """Write one row per released person to ``<folder>/persons`` and return them.

    The rows are made from counts and sorted by their values, so neither their order nor
    their files say which persons were in one crash. ``<folder>/report`` holds the
    number of persons released and withheld.
    """
    cells = stored(trait_counts(persons, k), "trait-counts")
    cells.groupBy("released").agg(F.sum("persons").alias("persons")).write.parquet(f"{folder}/report")
    parts = cells.where("released").withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.col("persons") - 1) / _PART))))
    rows = parts.withColumn("_n", F.explode(F.sequence(F.lit(1), F.least(F.lit(_PART), F.col("persons") - F.col("part") * _PART))))
    out = rows.select(*TRAITS, "PRSN_INJRY_SEV_ID")
    out.sortWithinPartitions(*out.columns).write.parquet(f"{folder}/persons")
    return spark.read.schema(out.schema).parquet(f"{folder}/persons")


def _rare_sql(source: str, trait: str) -> str:
    kept = ", ".join(f"CASE WHEN COUNT(*) OVER t >= 10 THEN {c} END AS {c}" if c == trait else c for c in TRAITS)
    return f"SELECT {kept}, PRSN_INJRY_SEV_ID FROM ({source}) WINDOW t AS (PARTITION BY {', '.join(TRAITS)})"


_PERSONS_SQL = """SELECT PRSN_GNDR_ID, PRSN_ETHNICITY_ID, CASE WHEN PRSN_AGE >= 0 THEN CAST(FLOOR(PRSN_AGE / 10) * 10 AS INTEGER) END AS age_from,
  CASE WHEN regexp_matches(TRIM(DRVR_ZIP), '^[0-9]{5}') THEN TRIM(DRVR_ZIP)[1:3] END AS zip_area, PRSN_INJRY_SEV_ID
FROM (SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, LOAD_TS, MAX(PRSN_GNDR_ID) AS PRSN_GNDR_ID, MAX(PRSN_ETHNICITY_ID) AS PRSN_ETHNICITY_ID,
             MAX(PRSN_AGE) AS PRSN_AGE, MAX(DRVR_ZIP) AS DRVR_ZIP, MAX(PRSN_INJRY_SEV_ID) AS PRSN_INJRY_SEV_ID
      FROM crash_persons WHERE UNIT_NBR IS NOT NULL GROUP BY ALL)
QUALIFY ROW_NUMBER() OVER (PARTITION BY CRASH_ID, UNIT_NBR, PRSN_NBR ORDER BY LOAD_TS DESC) = 1"""
ANONYMOUS_PERSONS_SQL = (f"SELECT * FROM ({_rare_sql(_rare_sql(_rare_sql(_PERSONS_SQL, GIVEN_UP[0]), GIVEN_UP[1]), GIVEN_UP[2])}) "
                         f"QUALIFY COUNT(*) OVER (PARTITION BY {', '.join(TRAITS)}) >= 10")
