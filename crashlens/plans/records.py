"""Figures that follow a record through its corrections.

A unit's version at a LOAD_TS is its row loaded then. Where differing rows share the
LOAD_TS, the version has the largest value of each column among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashlens.functions.time import seconds_between, utc_date, utc_month
from crashlens.plans.versions import UNIT_COLUMNS, latest_by_key
from crashlens.schema import UNIT_KEY
from crashlens.sources.tables import stored


def unit_versions(units: DataFrame) -> DataFrame:
    """One row per unit and LOAD_TS with the columns that ``units`` has."""
    keys = [*UNIT_KEY, "LOAD_TS"]
    return units.groupBy(*keys).agg(*(F.max(c).alias(c) for c in units.columns if c not in keys)).select(*units.columns)


def current_units(units: DataFrame) -> DataFrame:
    """The latest version of each unit, with the columns that ``units`` has.

    The greatest pair of LOAD_TS and value is the largest value loaded last, so each
    column is found in the same aggregation.
    """
    latest = [F.max(F.struct("LOAD_TS", F.col(c).alias("value"))).alias(c) for c in units.columns if c not in (*UNIT_KEY, "LOAD_TS")]
    found = units.groupBy(*UNIT_KEY).agg(F.max("LOAD_TS").alias("LOAD_TS"), *latest)
    return found.select(*(c if c in (*UNIT_KEY, "LOAD_TS") else F.col(f"{c}.value").alias(c) for c in units.columns))


_VERSIONS_SQL = "SELECT CRASH_ID, UNIT_NBR, LOAD_TS, {} FROM crash_units GROUP BY CRASH_ID, UNIT_NBR, LOAD_TS".format(
    ", ".join(f"MAX({c}) AS {c}" for c in UNIT_COLUMNS if c not in (*UNIT_KEY, "LOAD_TS")))
_CURRENT_SQL = f"""SELECT * FROM ({_VERSIONS_SQL})
QUALIFY ROW_NUMBER() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC) = 1"""


def unit_history(units: DataFrame) -> DataFrame:
    """Every version of each unit with the time span in which it was the valid one.

    Successive versions that differ in nothing but LOAD_TS are one row. ``valid_to``
    is NULL for the version that is still valid.
    """
    values = [c for c in UNIT_COLUMNS if c not in (*UNIT_KEY, "LOAD_TS")]
    in_order = Window.partitionBy(*UNIT_KEY).orderBy("LOAD_TS")
    row = F.struct(*values)
    return (unit_versions(units.select(*UNIT_COLUMNS))
            .withColumn("_changed", ~row.eqNullSafe(F.lag(row).over(in_order))).where("_changed")
            .withColumn("valid_to", F.lead("LOAD_TS").over(in_order))
            .select(*UNIT_KEY, *values, F.col("LOAD_TS").alias("valid_from"), "valid_to"))


UNIT_HISTORY_SQL = """
WITH v AS ({}), c AS (
  SELECT *, ROW({}) AS r FROM v),
k AS (SELECT *, r IS DISTINCT FROM LAG(r) OVER w OR LAG(LOAD_TS) OVER w IS NULL AS changed FROM c
      WINDOW w AS (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS))
SELECT CRASH_ID, UNIT_NBR, {}, LOAD_TS AS valid_from,
       LEAD(LOAD_TS) OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY LOAD_TS) AS valid_to
FROM k WHERE changed
""".format(_VERSIONS_SQL, *[", ".join(c for c in UNIT_COLUMNS if c not in (*UNIT_KEY, "LOAD_TS"))] * 2)

KNOWN_COLUMNS = ["VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_HNR_FL", "VEH_DMAG_SCL_1_ID", "CONTRIB_FACTR_1_ID"]


def charges_with_unit_as_known(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Every charge beside its unit's latest version loaded no later than the charge.

    A unit has few versions. They are gathered into one row, so that charges are joined
    by the unit alone and pick their version from the list; no charge is compared in a
    join with versions that don't concern it.
    """
    version = F.struct(F.col("LOAD_TS").alias("unit_load_ts"), *KNOWN_COLUMNS)
    known = unit_versions(units.select(*UNIT_KEY, "LOAD_TS", *KNOWN_COLUMNS)).groupBy(*UNIT_KEY).agg(F.collect_list(version).alias("versions"))
    seen = F.array_max(F.filter("versions", lambda v: v["unit_load_ts"] <= F.col("LOAD_TS")))
    columns = charges.columns
    return (charges.join(known, UNIT_KEY, "left").withColumn("seen", seen)
            .select(*columns, *(F.col(f"seen.{c}").alias(c) for c in ["unit_load_ts", *KNOWN_COLUMNS])))


CHARGES_WITH_UNIT_AS_KNOWN_SQL = f"""
WITH v AS ({_VERSIONS_SQL})
SELECT c.CRASH_ID, c.UNIT_NBR, c.PRSN_NBR, c.CHARGE, c.CITATION_NBR, c.LOAD_TS, v.LOAD_TS AS unit_load_ts,
       {", ".join(f"v.{k}" for k in KNOWN_COLUMNS)}
FROM unit_charges c ASOF LEFT JOIN v
  ON v.CRASH_ID = c.CRASH_ID AND v.UNIT_NBR = c.UNIT_NBR AND v.LOAD_TS <= c.LOAD_TS
"""

CUBE_COLUMNS = ["crash_year", "UNIT_DESC_ID", "severity"]


def severity_cube(units: DataFrame) -> DataFrame:
    """Crashes and units by year, unit type and severity, with every subtotal and the grand total.

    Units are first counted per crash and combination. A crash has few combinations.
    They are gathered into one row, which tells by itself in which subtotals the crash
    counts, so that tasks add up the subtotals in parts and no crash is moved for each.
    """
    severity = F.when(F.col("DEATH_CNT") > 0, "FATAL").when(F.col("TOT_INJRY_CNT") > 0, "INJURY").otherwise("NONE")
    cells = (current_units(units).select("CRASH_ID", F.year(utc_date("CRASH_TS")).alias("crash_year"), "UNIT_DESC_ID",
                                         severity.alias("severity"))
             .groupBy("CRASH_ID", *CUBE_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    per_crash = cells.groupBy("CRASH_ID").agg(F.collect_list(F.struct(*CUBE_COLUMNS, "n")).alias("cells"))
    alls = dict(zip(CUBE_COLUMNS, ["all_years", "all_types", "all_severities"]))

    def covering(left_out: int) -> Column:
        """The crash's rows of one subtotal: each once for the crash, then once for the units of each combination."""
        gone = {c: bool(left_out >> i & 1) for i, c in enumerate(CUBE_COLUMNS)}
        flags = [F.lit(gone[c]).alias(a) for c, a in alls.items()]
        kinds = {c: cells.schema[c].dataType for c in CUBE_COLUMNS}

        def row(cell: Column, crashes: Column, units: Column) -> Column:
            values = [(F.lit(None).cast(kinds[c]) if gone[c] else cell[c]).alias(c) for c in CUBE_COLUMNS]
            return F.struct(*flags, *values, crashes.cast("bigint").alias("crashes"), units.cast("bigint").alias("units"))

        return F.concat(F.array_distinct(F.transform("cells", lambda cell: row(cell, F.lit(1), F.lit(0)))),
                        F.transform("cells", lambda cell: row(cell, F.lit(0), cell["n"])))

    rows = per_crash.select(F.explode(F.concat(*map(covering, range(2 ** len(CUBE_COLUMNS))))).alias("row")).select("row.*")
    return (rows.groupBy(*alls.values(), *CUBE_COLUMNS)
            .agg(F.sum("crashes").cast("bigint").alias("crashes"), F.sum("units").cast("bigint").alias("units")))


SEVERITY_CUBE_SQL = f"""
WITH u AS (SELECT CRASH_ID, CAST(YEAR(CRASH_TS AT TIME ZONE 'UTC') AS INTEGER) AS crash_year, UNIT_DESC_ID,
                  CASE WHEN DEATH_CNT > 0 THEN 'FATAL' WHEN TOT_INJRY_CNT > 0 THEN 'INJURY' ELSE 'NONE' END AS severity
           FROM ({_CURRENT_SQL}))
SELECT GROUPING(crash_year) = 1 AS all_years, GROUPING(UNIT_DESC_ID) = 1 AS all_types, GROUPING(severity) = 1 AS all_severities,
       crash_year, UNIT_DESC_ID, severity, COUNT(DISTINCT CRASH_ID) AS crashes, COUNT(*) AS units
FROM u GROUP BY CUBE (crash_year, UNIT_DESC_ID, severity)
"""


def make_harm_ratios(units: DataFrame) -> DataFrame:
    """Each make's injuries and deaths against those expected of units of the same body style and decade.

    Everything follows from sums per make, style and decade, so no unit is joined.
    """
    kinds = ["VEH_BODY_STYL_ID", "decade"]

    def harm(column: str) -> Column:
        return F.sum(F.coalesce(column, F.lit(0))).cast("bigint")

    cells = (current_units(units).withColumn("decade", F.floor(F.col("VEH_MOD_YEAR") / 10))
             .groupBy("VEH_MAKE_ID", *kinds).agg(F.count(F.lit(1)).alias("units"), harm("TOT_INJRY_CNT").alias("injuries"),
                                                 harm("DEATH_CNT").alias("deaths")))
    alike = Window.partitionBy(*kinds)
    means = {c: F.sum(c).over(alike) / F.sum("units").over(alike) for c in ("injuries", "deaths")}
    totals = (cells.select("*", *((F.col("units") * m).alias(f"expected_{c}") for c, m in means.items())).groupBy("VEH_MAKE_ID")
              .agg(*(F.sum(c).alias(c) for c in ("units", "injuries", "deaths", "expected_injuries", "expected_deaths"))))
    ratio = lambda c: F.when(F.col(f"expected_{c}") > 0, F.col(c) / F.col(f"expected_{c}"))
    return totals.withColumns({"injury_ratio": ratio("injuries"), "death_ratio": ratio("deaths")})


MAKE_HARM_RATIOS_SQL = f"""
WITH u AS (SELECT VEH_MAKE_ID, COALESCE(TOT_INJRY_CNT, 0) AS i, COALESCE(DEATH_CNT, 0) AS d,
                  VEH_BODY_STYL_ID AS style, FLOOR(VEH_MOD_YEAR / 10) AS decade FROM ({_CURRENT_SQL})),
e AS (SELECT *, AVG(i) OVER (PARTITION BY style, decade) AS ei, AVG(d) OVER (PARTITION BY style, decade) AS ed FROM u)
SELECT VEH_MAKE_ID, COUNT(*) AS units, CAST(SUM(i) AS BIGINT) AS injuries, CAST(SUM(d) AS BIGINT) AS deaths,
       SUM(ei) AS expected_injuries, SUM(ed) AS expected_deaths,
       SUM(i) / NULLIF(SUM(ei), 0) AS injury_ratio, SUM(d) / NULLIF(SUM(ed), 0) AS death_ratio
FROM e GROUP BY VEH_MAKE_ID
"""

#: Size of a quantile sketch; its ranks are off by less than one in a thousand.
SKETCH_SIZE = 4096


def report_delay_quantiles(spark: SparkSession, units: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of the days from crash to load, per month, year and overall.

    One quantile sketch is stored per month; years and the total are made by merging
    the months' sketches, without reading units again.
    """
    delay = seconds_between("LOAD_TS", "CRASH_TS") / 86_400
    monthly = stored(units.groupBy(utc_month("CRASH_TS").alias("month")).agg(
        F.count(F.lit(1)).alias("unit_rows"), F.kll_sketch_agg_double(delay, SKETCH_SIZE).alias("delays")), "monthly-delays")
    periods = F.explode(F.array(F.col("month"), F.substring("month", 1, 4), F.lit("all"))).alias("period")
    merged = (monthly.select(periods, "unit_rows", "delays").groupBy("period")
              .agg(F.sum("unit_rows").cast("bigint").alias("unit_rows"), F.kll_merge_agg_double("delays", SKETCH_SIZE).alias("delays")))
    return merged.select("period", "unit_rows", *(F.kll_sketch_get_quantile_double("delays", F.lit(q)).alias(name)
                                                  for name, q in (("median_days", 0.5), ("p90_days", 0.9), ("p99_days", 0.99))))
