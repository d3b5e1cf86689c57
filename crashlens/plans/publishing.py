"""Clean current-state copies of the six tables, published together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.snapshots import SnapshotTable
from crashlens.plans.concurrency import map_concurrently
from crashlens.plans.quality import DEPENDENT_KEYS, route_by_unit
from crashlens.plans.versions import latest_by_key
from crashlens.schema import SCHEMAS, UNIT_KEY
from crashlens.session import fresh_dir
from crashlens.sources.csv_files import union_all
from crashlens.sources.tables import dealt_by, read_table, stored

#: Of these tables later rows with the same key replace earlier ones.
VERSION_KEYS = {"crash_units": UNIT_KEY, "crash_persons": [*UNIT_KEY, "PRSN_NBR"]}


def build_current_tables(spark: SparkSession, root: str, published: str) -> DataFrame:
    """Publish the current rows of all six tables, and report what became of every row.

    Of rows that are equal in every column one is left. Rows without a unit (damaged
    property: without a crash) in crash_units go to a quarantine with the table's name and
    the reason. Of units and persons the latest version stays. The rest is current.

    All tables are first written to a new folder. One small write then makes that
    folder the published one, so a stop at any time leaves the six tables that were
    published before. ``current_tables`` names the folder to read.

    Returns table_name, input_rows, repeated_rows, quarantined_rows, superseded_rows
    and current_rows; the last four add up to input_rows.
    """
    folder = fresh_dir(spark, "current-tables")
    units = stored(read_table(spark, root, "crash_units", UNIT_KEY).dropna().distinct(), "unit-keys")
    known = {2: units, 1: stored(units.select("CRASH_ID").distinct(), "crash-keys")}

    def build(table: str) -> DataFrame:
        rows = read_table(spark, root, table)
        keys = DEPENDENT_KEYS.get(table, UNIT_KEY)
        # Equal rows have equal keys, so rows that are dealt by key once meet both their repeats and their unit.
        dealt = dealt_by(rows, keys, rows.count())
        checked = stored(route_by_unit(dealt.dropDuplicates(), units, keys, known[len(keys)]), f"checked-{table}")
        reason = f"no crash_units row with this {' and '.join(keys)}"
        checked.where("NOT accepted").drop("accepted").withColumns({"table_name": F.lit(table), "reason": F.lit(reason)}).write.parquet(
            f"{folder}/quarantined/{table}.parquet")
        accepted = checked.where("accepted").select(*rows.columns)
        if table in VERSION_KEYS:
            accepted = latest_by_key(accepted, VERSION_KEYS[table], "LOAD_TS").select(*rows.columns)
        accepted.write.parquet(f"{folder}/{table}.parquet")
        current = spark.read.schema(rows.schema).parquet(f"{folder}/{table}.parquet")
        n = F.count(F.lit(1))
        counted = rows.agg(n.alias("input_rows")).join(
            checked.agg(n.alias("distinct_rows"), F.count_if("accepted").alias("accepted_rows"))).join(current.agg(n.alias("current_rows")))
        return counted.select(
            F.lit(table).alias("table_name"), "input_rows", (F.col("input_rows") - F.col("distinct_rows")).alias("repeated_rows"),
            (F.col("distinct_rows") - F.col("accepted_rows")).alias("quarantined_rows"),
            (F.col("accepted_rows") - F.col("current_rows")).alias("superseded_rows"), "current_rows")

    report = union_all(map_concurrently(build, SCHEMAS))
    releases = SnapshotTable(spark, published)
    releases.commit(report.withColumn("folder", F.lit(folder)))
    return releases.current().drop("folder")


def current_tables(spark: SparkSession, published: str) -> str:
    """The folder with the published tables, ``<table>.parquet`` each; rejected rows are below ``quarantined``."""
    return SnapshotTable(spark, published).current().first()["folder"]


def _counts_sql(table: str) -> str:
    keys = DEPENDENT_KEYS.get(table, UNIT_KEY)
    known = f"EXISTS (SELECT 1 FROM crash_units u WHERE {' AND '.join(f'u.{k} = t.{k}' for k in keys)})"
    version = f"({', '.join(VERSION_KEYS[table])})" if table in VERSION_KEYS else None
    current = f"COUNT(DISTINCT {version}) FILTER (WHERE known)" if version else "COUNT(*) FILTER (WHERE known)"
    return f"""SELECT '{table}' AS table_name, (SELECT COUNT(*) FROM {table}) AS input_rows,
  (SELECT COUNT(*) FROM {table}) - COUNT(*) AS repeated_rows, COUNT(*) FILTER (WHERE NOT known) AS quarantined_rows,
  COUNT(*) FILTER (WHERE known) - {current} AS superseded_rows, {current} AS current_rows
FROM (SELECT *, {known} AS known FROM (SELECT DISTINCT * FROM {table}) t)"""


BUILD_CURRENT_TABLES_SQL = "\nUNION ALL\n".join(map(_counts_sql, SCHEMAS))
