"""Alerts for vehicles that crash again soon, as unit rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.labels import is_valid_vin
from crashlens.streaming.outputs import read_batches, store_batch
from crashlens.streaming.sources import run_available

_SIGHTINGS = T.StructType([T.StructField("VIN", T.StringType()), T.StructField("CRASH_ID", T.LongType()),
                           T.StructField("CRASH_TS", T.TimestampType())])
_ALERTS = T.StructType([T.StructField("VIN", T.StringType()), T.StructField("first_crash_id", T.LongType()),
                        T.StructField("next_crash_id", T.LongType()), T.StructField("first_crash_ts", T.TimestampType()),
                        T.StructField("next_crash_ts", T.TimestampType())])


def _earliest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("VIN", "CRASH_ID").agg(F.min("CRASH_TS").alias("CRASH_TS"))


def _pairs(new: DataFrame, known: DataFrame, days: int) -> DataFrame:
    """Crashes of one vehicle at most ``days`` apart, one of each pair from ``new``.

    Crashes meet by vehicle and span of time, so one with very many crashes is
    compared only with those near in time.
    """
    width = days * 86_400_000_000
    span = F.floor(F.unix_micros("CRASH_TS") / width)
    a = new.select("VIN", F.struct("CRASH_TS", "CRASH_ID").alias("a"), F.explode(F.sequence(span - 1, span + 1)).alias("span"))
    b = known.select("VIN", F.struct("CRASH_TS", "CRASH_ID").alias("b"), span.alias("span"))
    apart = F.abs(F.unix_micros("a.CRASH_TS") - F.unix_micros("b.CRASH_TS"))
    return (a.join(b, ["VIN", "span"]).where((F.col("a.CRASH_ID") != F.col("b.CRASH_ID")) & (apart <= width))
            .select("VIN", F.least("a", "b").alias("first"), F.greatest("a", "b").alias("next"))
            .select("VIN", F.col("first.CRASH_ID").alias("first_crash_id"), F.col("next.CRASH_ID").alias("next_crash_id"),
                    F.col("first.CRASH_TS").alias("first_crash_ts"), F.col("next.CRASH_TS").alias("next_crash_ts")).distinct())


def run_repeat_crashes(units: DataFrame, state_dir: str, days: int = 30) -> None:
    """Write an alert as soon as both crashes of a vehicle have arrived.

    Every micro-batch stores the crashes of valid VINs that are new, or earlier than known
    so far, and the pairs these make. A crash whose time is corrected is alerted
    again with its new time. Rows are never too late, so all crashes are remembered.
    """
    def alert(df: DataFrame, batch_id: int) -> None:
        spark, folder = df.sparkSession, f"{state_dir}/sightings"
        before = _earliest(read_batches(spark, folder, _SIGHTINGS).where(F.col("batch_id") < batch_id))
        arrived = _earliest(df.where(is_valid_vin()))
        changed = (arrived.join(before.withColumnRenamed("CRASH_TS", "known"), ["VIN", "CRASH_ID"], "left")
                   .where("known IS NULL OR CRASH_TS < known").select("VIN", "CRASH_ID", "CRASH_TS"))
        store_batch(changed, folder, batch_id)
        stored = read_batches(spark, folder, _SIGHTINGS).where(F.col("batch_id") <= batch_id)
        new = stored.where(F.col("batch_id") == batch_id)
        store_batch(_pairs(new, _earliest(stored), days), f"{state_dir}/alerts", batch_id)

    run_available(units.select("VIN", "CRASH_ID", "CRASH_TS").writeStream.foreachBatch(alert), f"{state_dir}/checkpoint")


def repeat_crashes_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """All alerts, without those whose crash times have been corrected since."""
    found = read_batches(spark, f"{state_dir}/alerts", _ALERTS).drop("batch_id")
    times = _earliest(read_batches(spark, f"{state_dir}/sightings", _SIGHTINGS))
    for side in ("first", "next"):
        current = times.select("VIN", F.col("CRASH_ID").alias(f"{side}_crash_id"), F.col("CRASH_TS").alias(f"{side}_crash_ts"))
        found = found.join(current, current.columns, "left_semi")
    return found.select(*_ALERTS.fieldNames())


#: What the alerts are once every row has arrived.
REPEAT_CRASHES_SQL = """
WITH seen AS (
  SELECT VIN, CRASH_ID, MIN(CRASH_TS) AS ts FROM crash_units
  WHERE regexp_full_match(VIN, '[0-9A-HJ-NPR-Z]{17}') GROUP BY VIN, CRASH_ID)
SELECT a.VIN, a.CRASH_ID AS first_crash_id, b.CRASH_ID AS next_crash_id, a.ts AS first_crash_ts, b.ts AS next_crash_ts
FROM seen a JOIN seen b ON a.VIN = b.VIN AND (a.ts < b.ts OR a.ts = b.ts AND a.CRASH_ID < b.CRASH_ID)
  AND b.ts <= a.ts + to_hours(720)
"""
