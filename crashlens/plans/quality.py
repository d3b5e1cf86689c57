"""Data-quality reports and ingest validation of the crash tables.

Nothing here changes values: placeholders are counted, invalid keys are routed
to a quarantine, and conflicting unit rows are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.labels import PLACEHOLDERS, flag, is_valid_vin
from crashlens.plans.concurrency import map_concurrently
from crashlens.schema import UNIT_KEY, schema_of, text_columns
from crashlens.sources.csv_files import union_all
from crashlens.sources.tables import read_table


# Dependent table -> the key by which it refers to crash_units.
DEPENDENT_KEYS: dict[str, list[str]] = {
    "crash_persons": UNIT_KEY,
    "unit_charges": UNIT_KEY,
    "driver_endorsements": UNIT_KEY,
    "driver_restrictions": UNIT_KEY,
    "crash_damages": ["CRASH_ID"],
}


def route_by_unit(rows: DataFrame, units: DataFrame, keys: list[str],
                  known: DataFrame | None = None) -> DataFrame:
    """``rows`` with a boolean ``accepted``: some crash_units row has the same ``keys``.

    ``known`` may give the distinct ``keys`` of crash_units already computed.
    The distinct keys are hash-partitioned on ``keys``; the left join on the
    same keys reuses that partitioning, and a NULL key never matches.
    """
    if known is None:
        known = units.select(*keys).distinct()
    flagged = known.withColumn("_known", F.lit(True))
    return (rows.join(flagged, keys, "left")
            .withColumn("accepted", F.coalesce(F.col("_known"), F.lit(False))).drop("_known"))


def validation_counts(table: str, routed: DataFrame) -> DataFrame:
    return routed.agg(F.lit(table).alias("table_name"),
                      F.coalesce(F.sum(flag(F.col("accepted"))), F.lit(0)).cast("bigint").alias("accepted_rows"),
                      F.coalesce(F.sum(flag(~F.col("accepted"))), F.lit(0)).cast("bigint").alias("quarantined_rows"))


def validate_crash_tables(spark: SparkSession, root: str, out_dir: str | None = None,
                          fmt: str = "parquet") -> DataFrame:
    """Split every dependent table into accepted and quarantined rows.

    With ``out_dir`` each table is written once, partitioned by outcome, to
    ``<out_dir>/<table>/outcome=accepted|quarantined``; quarantined rows carry
    the table name and the reason. The returned counts then come from the
    written tables. Without ``out_dir`` only the counts are computed.
    """
    units = read_table(spark, root, "crash_units", UNIT_KEY, fmt)
    # The distinct unit keys serve every table: computed once and checkpointed
    # to the shared checkpoint folder, which also cuts their lineage.
    known_units = units.select(*UNIT_KEY).distinct().checkpoint()
    known = {2: known_units, 1: known_units.select("CRASH_ID").distinct()}

    def check(item: tuple[str, list[str]]) -> DataFrame:
        table, keys = item
        rows = read_table(spark, root, table, None, fmt)
        routed = route_by_unit(rows, units, keys, known[len(keys)])
        if out_dir is not None:
            reason = ("no crash_units row with this CRASH_ID and UNIT_NBR" if len(keys) == 2
                      else "no crash_units row with this CRASH_ID")
            tagged = (routed.withColumn("outcome", F.when(F.col("accepted"), "accepted")
                                        .otherwise("quarantined"))
                      .withColumn("table_name", F.lit(table))
                      .withColumn("reason", F.when(~F.col("accepted"), F.lit(reason)))
                      .drop("accepted"))
            tagged.write.mode("errorifexists").partitionBy("outcome").parquet(f"{out_dir}/{table}")
            # An empty table leaves no files to take a schema from.
            written = spark.read.schema(tagged.schema).parquet(f"{out_dir}/{table}")
            routed = written.withColumn("accepted", F.col("outcome") == "accepted")
        return validation_counts(table, routed)

    # The tables are written independently, so their jobs are submitted side by side.
    results = map_concurrently(check, list(DEPENDENT_KEYS.items()))
    return union_all(results)


def validate_crash_tables_sql() -> str:
    parts = []
    for table, keys in DEPENDENT_KEYS.items():
        cond = " AND ".join(f"u.{k} = t.{k}" for k in keys)
        parts.append(
            f"SELECT '{table}' AS table_name, "
            f"CAST(COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM crash_units u WHERE {cond})) AS BIGINT)"
            f" AS accepted_rows, "
            f"CAST(COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM crash_units u WHERE {cond}))"
            f" AS BIGINT) AS quarantined_rows FROM {table} t")
    return "\nUNION ALL\n".join(parts)


VALIDATE_CRASH_TABLES_SQL = validate_crash_tables_sql()


def unit_key_conflicts(units: DataFrame) -> DataFrame:
    """Unit keys on two or more rows: their rows and distinct versions.

    Distinct rows are counted in a first aggregation over all columns (which
    spreads a hot key over many tasks), then summed per key.
    """
    cols = schema_of("crash_units").fieldNames()
    per_row = units.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(*UNIT_KEY)
            .agg(F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("row_count") >= 2))


UNIT_KEY_CONFLICTS_SQL = """
SELECT CRASH_ID, UNIT_NBR, CAST(SUM(n) AS BIGINT) AS row_count, COUNT(*) AS versions FROM (
  SELECT CRASH_ID, UNIT_NBR, COUNT(*) AS n FROM crash_units GROUP BY ALL_COLUMNS_PLACEHOLDER)
GROUP BY CRASH_ID, UNIT_NBR HAVING SUM(n) >= 2
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(schema_of("crash_units").fieldNames()))


def _profile_one(df: DataFrame, table: str) -> DataFrame:
    columns = text_columns(table)
    values = df.select(F.explode(F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(1).alias("n")) for c in columns))).alias("v"))
    # Without weight: a table without rows still reports its columns.
    names = df.sparkSession.range(1).select(F.explode(F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("value"), F.lit(0).alias("n"))
        for c in columns))).alias("v"))
    labels = dict(zip(("na", "unknown", "not_reported"), PLACEHOLDERS))
    return (values.unionByName(names).select("v.*").groupBy("column_name")
            .agg(F.sum("n").cast("bigint").alias("row_count"),
                 F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
                 *(F.sum(flag(F.col("value") == label)).cast("bigint").alias(c) for c, label in labels.items()))
            .select(F.lit(table).alias("table_name"), "*"))


def placeholder_profile(units: DataFrame, persons: DataFrame) -> DataFrame:
    """NULLs and exact placeholder labels per text column of units and persons.

    One pass per table: its text columns become rows of column name and value,
    which every task adds up per column name before the shuffle.
    """
    return _profile_one(units, "crash_units").unionByName(_profile_one(persons, "crash_persons"))


def placeholder_profile_sql() -> str:
    parts = []
    for table in ("crash_units", "crash_persons"):
        for c in text_columns(table):
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                f"CAST(COUNT(*) AS BIGINT) AS row_count, "
                f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
                f"CAST(COUNT(*) FILTER (WHERE {c} = 'NA') AS BIGINT) AS na, "
                f"CAST(COUNT(*) FILTER (WHERE {c} = 'UNKNOWN') AS BIGINT) AS unknown, "
                f"CAST(COUNT(*) FILTER (WHERE {c} = 'NOT REPORTED') AS BIGINT) AS not_reported "
                f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


PLACEHOLDER_PROFILE_SQL = placeholder_profile_sql()


def invalid_vins(units: DataFrame) -> DataFrame:
    """Distinct stored VINs that are not 17 digits or capitals other than I, O, Q."""
    return (units.where(F.col("VIN").isNotNull() & ~is_valid_vin())
            .groupBy("VIN").agg(F.count(F.lit(1)).alias("row_count")))


INVALID_VINS_SQL = """
SELECT VIN, CAST(COUNT(*) AS BIGINT) AS row_count FROM crash_units
WHERE VIN IS NOT NULL AND NOT regexp_full_match(VIN, '[0-9A-HJ-NPR-Z]{17}')
GROUP BY VIN
"""
