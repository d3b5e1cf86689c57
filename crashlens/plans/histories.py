"""How crashes hang together through vehicles, and how monthly figures settle over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashlens.functions.labels import is_valid_vin
from crashlens.functions.time import utc_date
from crashlens.operators.components import connected_components
from crashlens.operators.sets import join_group_values
from crashlens.schema import UNIT_KEY
from crashlens.sources.tables import stored


def linked_crash_groups(units: DataFrame) -> DataFrame:
    """Crashes that share vehicles, directly or over other crashes, with their group.

    Every crash of a VIN is linked to the VIN's first crash only, so a VIN in
    very many crashes makes one link for each. Only valid VINs link.
    """
    held = stored(units.where(is_valid_vin("VIN")).select("VIN", "CRASH_ID").distinct(), "vin-crashes")
    shared = stored(held.groupBy("VIN").agg(F.min("CRASH_ID").alias("first"), F.count(F.lit(1)).alias("crashes"))
                    .where("crashes > 1"), "shared-vins")
    links = join_group_values(held, shared, ["VIN"], "crashes").select(F.col("CRASH_ID").alias("a"), F.col("first").alias("b"))
    placed = stored(connected_components(links).select(F.col("node").alias("CRASH_ID"), F.col("component").alias("group_id")),
                    "crash-groups")
    vins = (shared.groupBy(F.col("first").alias("CRASH_ID")).agg(F.count(F.lit(1)).alias("n")).join(placed, "CRASH_ID")
            .groupBy("group_id").agg(F.sum("n").cast("bigint").alias("group_vins")))
    groups = placed.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_crashes")).join(vins, "group_id")
    return (join_group_values(placed, stored(groups, "group-sizes"), ["group_id"], "group_crashes")
            .select("CRASH_ID", "group_id", "group_crashes", "group_vins"))


LINKED_CRASH_GROUPS_SQL = """
WITH RECURSIVE v AS (SELECT DISTINCT VIN, CRASH_ID FROM crash_units WHERE regexp_full_match(VIN, '[0-9A-HJ-NPR-Z]{17}')),
s AS (SELECT VIN, MIN(CRASH_ID) AS first FROM v GROUP BY VIN HAVING COUNT(*) > 1),
e AS (SELECT v.CRASH_ID AS a, s.first AS b FROM v JOIN s ON s.VIN = v.VIN
      UNION SELECT s.first, v.CRASH_ID FROM v JOIN s ON s.VIN = v.VIN),
reached AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM reached r JOIN e ON e.a = r.b),
placed AS (SELECT a AS CRASH_ID, MIN(b) AS group_id FROM reached GROUP BY a)
SELECT p.CRASH_ID, p.group_id, g.n AS group_crashes, w.n AS group_vins FROM placed p
JOIN (SELECT group_id, COUNT(*) AS n FROM placed GROUP BY group_id) g ON g.group_id = p.group_id
JOIN (SELECT group_id, COUNT(*) AS n FROM s JOIN placed q ON q.CRASH_ID = s.first GROUP BY group_id) w
  ON w.group_id = p.group_id
"""


def _month_number(ts: str) -> Column:
    day = utc_date(ts)
    return F.year(day) * 12 + F.month(day) - 1


def _month_name(number: str) -> Column:
    return F.format_string("%04d-%02d", F.floor(F.col(number) / 12), F.col(number) % 12 + 1)


def crash_month_revisions(units: DataFrame) -> DataFrame:
    """The monthly figures as they were known at the end of each month since the first load.

    A unit counts with its latest row loaded by then; where differing rows share
    the latest LOAD_TS, with the largest value of each column. A unit's figures
    are added in the month they became known and taken back in the month a later
    row replaced them, so that no row is repeated for every month it was valid.
    """
    last = units.agg(F.max(_month_number("LOAD_TS"))).first()[0]
    at_once = units.groupBy(*UNIT_KEY, "LOAD_TS").agg(
        F.max(_month_number("CRASH_TS")).alias("crash_month"), F.max("TOT_INJRY_CNT").alias("injuries"),
        F.max("DEATH_CNT").alias("deaths"))
    known = (at_once.groupBy(*UNIT_KEY, _month_number("LOAD_TS").alias("since"))
             .agg(F.max(F.struct("LOAD_TS", "crash_month", "injuries", "deaths")).alias("row"))
             .withColumn("until", F.lead("since").over(Window.partitionBy(*UNIT_KEY).orderBy("since"))))

    def change(month: str, sign: int) -> Column:
        return F.struct(F.col(month).alias("month"), F.lit(sign).alias("units"),
                        (sign * F.coalesce("row.injuries", F.lit(0))).alias("injuries"),
                        (sign * F.coalesce("row.deaths", F.lit(0))).alias("deaths"))

    figures = ["units", "injuries", "deaths"]
    changes = (known.select("CRASH_ID", "row.crash_month", F.explode(F.array(change("since", 1), change("until", -1))).alias("c"))
               .select("CRASH_ID", "crash_month", "c.*").where("month IS NOT NULL")
               .groupBy("CRASH_ID", "crash_month", "month").agg(*(F.sum(c).alias(c) for c in figures)))
    present = F.sum("units").over(Window.partitionBy("CRASH_ID", "crash_month").orderBy("month"))
    entered = (present > 0).cast("int") - (present - F.col("units") > 0).cast("int")
    monthly = (changes.withColumn("crashes", entered).groupBy("crash_month", "month")
               .agg(*(F.sum(c).alias(c) for c in ["crashes", *figures])))
    in_order = Window.partitionBy("crash_month").orderBy("month")
    through = F.coalesce(F.lead("month").over(in_order) - 1, F.lit(last))
    return (monthly.select("crash_month", "month", through.alias("through"),
                           *(F.sum(c).over(in_order).cast("bigint").alias(c) for c in ["crashes", *figures]))
            .where("units > 0").withColumn("report_month", F.explode(F.sequence("month", "through")))
            .select(_month_name("report_month").alias("report_month"), _month_name("crash_month").alias("crash_month"),
                    "crashes", *figures))


CRASH_MONTH_REVISIONS_SQL = """
WITH u AS (SELECT CRASH_ID, UNIT_NBR, LOAD_TS, MAX(CRASH_TS) AS crashed, MAX(TOT_INJRY_CNT) AS i, MAX(DEATH_CNT) AS d
           FROM crash_units GROUP BY CRASH_ID, UNIT_NBR, LOAD_TS),
months AS (SELECT UNNEST(generate_series(date_trunc('month', MIN(LOAD_TS AT TIME ZONE 'UTC')),
                                         date_trunc('month', MAX(LOAD_TS AT TIME ZONE 'UTC')), INTERVAL 1 MONTH)) AS m
           FROM crash_units),
known AS (SELECT m, u.* FROM months JOIN u ON u.LOAD_TS AT TIME ZONE 'UTC' < m + INTERVAL 1 MONTH
          QUALIFY ROW_NUMBER() OVER (PARTITION BY m, CRASH_ID, UNIT_NBR ORDER BY LOAD_TS DESC) = 1)
SELECT strftime(m, '%Y-%m') AS report_month, strftime(crashed AT TIME ZONE 'UTC', '%Y-%m') AS crash_month,
       COUNT(DISTINCT CRASH_ID) AS crashes, COUNT(*) AS units,
       CAST(COALESCE(SUM(i), 0) AS BIGINT) AS injuries, CAST(COALESCE(SUM(d), 0) AS BIGINT) AS deaths
FROM known GROUP BY 1, 2
"""


MEASURES = ["crashes", "units", "injuries", "deaths"]


def project_monthly_figures(units: DataFrame, as_of: str = "2025-01") -> DataFrame:
    """What each crash month will come to once late reports are in, from how earlier months grew.

    Uses what was known by the start of the month ``as_of``. The growth at an age (months
    since the crash month) is the sum of a measure one month later divided by its sum at
    that age, over the crash months seen at both. A month grows by the ages ahead of it, up
    to that of the oldest month. There are only as many rows as pairs of months.
    """
    number = lambda c: F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")
    known = stored(crash_month_revisions(units).where((F.col("report_month") < as_of) & (F.col("report_month") >= F.col("crash_month")))
                   .withColumn("age", number("report_month") - number("crash_month"))
                   .unpivot(["report_month", "crash_month", "age"], MEASURES, "measure", "reported"), "known-figures")
    later = known.select("crash_month", "measure", (F.col("age") - 1).alias("age"), F.col("reported").alias("next"))
    growth = (known.join(later, ["crash_month", "measure", "age"]).groupBy("measure", "age")
              .agg((F.sum("next") / F.nullif(F.sum("reported"), F.lit(0))).alias("growth")))
    last = known.join(known.agg(F.max("report_month").alias("report_month")), "report_month", "left_semi")
    oldest = last.agg(F.max("age")).first()[0]
    ahead = F.explode_outer(F.when(F.col("age") < F.lit(oldest), F.sequence("age", F.lit(oldest) - 1)))
    return (last.select("crash_month", "measure", "reported", ahead.alias("age")).join(growth, ["measure", "age"], "left")
            .groupBy("crash_month", "measure", "reported").agg(F.product(F.coalesce("growth", F.lit(1.0))).alias("factor"))
            .select("crash_month", "measure", "reported", (F.col("reported") * F.col("factor")).alias("projected")))


PROJECT_MONTHLY_FIGURES_SQL = f"""
WITH r AS (SELECT *, date_diff('month', strptime(crash_month, '%Y-%m'), strptime(report_month, '%Y-%m')) AS age
           FROM ({CRASH_MONTH_REVISIONS_SQL}) WHERE report_month < '2025-01' AND report_month >= crash_month),
k AS (UNPIVOT r ON crashes, units, injuries, deaths INTO NAME measure VALUE reported),
g AS (SELECT a.measure, a.age, SUM(b.reported) / NULLIF(SUM(a.reported), 0) AS growth
      FROM k a JOIN k b ON b.measure = a.measure AND b.crash_month = a.crash_month AND b.age = a.age + 1 GROUP BY ALL),
l AS (SELECT * FROM k WHERE report_month = (SELECT MAX(report_month) FROM k))
SELECT crash_month, measure, reported, reported * COALESCE(
         (SELECT PRODUCT(COALESCE(growth, 1)) FROM g WHERE g.measure = l.measure AND g.age >= l.age
          AND g.age < (SELECT MAX(age) FROM l)), 1) AS projected
FROM l
"""
