"""Streaming versions of the crash jobs.

Every job has two halves: ``run_*`` consumes what has arrived on its input
stream(s) and records progress under ``state_dir`` (checkpoint, state store
and outputs), and ``*_result`` reads the current result from ``state_dir``.
Running ``run_*`` again later, or after a stop, continues from the checkpoint.

Running aggregates keep their per-key state in Spark's state store and emit
only the keys a micro-batch changed ("update" mode). Each micro-batch stores its
changes in a folder; the current result is the latest change per key. Results whose
key is coarse (a day, a charge text) are kept per finer key (day and crash,
text and crash) so that distinct crash counts stay exact, and are rolled up
when read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.labels import flag, has_valid_licence, is_motorcycle
from crashlens.functions.time import utc_date
from crashlens.operators.ranking import top_k
from crashlens.operators.snapshots import SnapshotTable
from crashlens.plans.versions import UNIT_COLUMNS, latest_by_key, merge_latest
from crashlens.schema import UNIT_KEY, schema_of
from crashlens.sources.csv_files import union_all
from crashlens.sources.tables import dealt_by
from crashlens.streaming.outputs import read_batches, store_batch
from crashlens.streaming.sources import run_available


def _run_updates(updates: DataFrame, state_dir: str) -> None:
    """Store the changed rows of every micro-batch."""
    def store(df: DataFrame, batch_id: int) -> None:
        store_batch(df, f"{state_dir}/changes", batch_id)

    run_available(updates.writeStream.outputMode("update").foreachBatch(store), f"{state_dir}/checkpoint")


def _current(spark: SparkSession, state_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Latest stored row per key (later micro-batches replace earlier ones)."""
    return latest_by_key(read_batches(spark, f"{state_dir}/changes", schema), keys, "batch_id").drop("batch_id")

# ------------------------------------------------------------------ ingest


def run_ingest_units(units: DataFrame, state_dir: str) -> None:
    """Append arriving unit rows to the Parquet table ``<state_dir>/table``.

    The file sink records every committed micro-batch in its own metadata
    log, so a restart neither loses nor duplicates rows.
    """
    writer = (units.select(*UNIT_COLUMNS).writeStream.format("parquet")
              .outputMode("append").option("path", f"{state_dir}/table"))
    run_available(writer, f"{state_dir}/checkpoint")


def ingested_units(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema(schema_of("crash_units")).parquet(f"{state_dir}/table")

# ------------------------------------------------------------------ upsert


def run_latest_unit_versions(units: DataFrame, state_dir: str) -> None:
    """Upsert every micro-batch of unit rows into ``<state_dir>/table`` by unit key.

    The stored row of a unit is replaced only by one with a later LOAD_TS, so an
    older or equally old late row never replaces it. Merging a micro-batch again
    changes nothing, and readers see the table before or after a merge.
    """
    def upsert(df: DataFrame, batch_id: int) -> None:
        table = SnapshotTable(df.sparkSession, f"{state_dir}/table")
        arrived = latest_by_key(df, UNIT_KEY, "LOAD_TS").select(*UNIT_COLUMNS)
        if table.current_version() is None:
            table.commit(arrived)
        else:
            current = table.current()
            table.commit(merge_latest(current, arrived, UNIT_KEY, "LOAD_TS", current.count()))

    run_available(units.select(*UNIT_COLUMNS).writeStream.foreachBatch(upsert), f"{state_dir}/checkpoint")


def latest_unit_versions_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return SnapshotTable(spark, f"{state_dir}/table").current()

# ------------------------------------------------------------------ analysis 1


def run_male_fatality_crashes(persons: DataFrame, state_dir: str) -> None:
    """Running sum of DEATH_CNT of MALE rows per crash, in the state store."""
    sums = (persons.where(F.col("PRSN_GNDR_ID") == "MALE").groupBy("CRASH_ID")
            .agg(F.sum("DEATH_CNT").cast("bigint").alias("total_deaths")))
    _run_updates(sums, state_dir)


_MALE_SCHEMA = T.StructType([T.StructField("CRASH_ID", T.LongType()),
                             T.StructField("total_deaths", T.LongType())])


def male_fatality_crashes_result(spark: SparkSession, state_dir: str,
                                 threshold: int = 1) -> DataFrame:
    current = _current(spark, state_dir, _MALE_SCHEMA, ["CRASH_ID"])
    return current.where(F.col("total_deaths") > threshold)

# ------------------------------------------------------------------ analysis 2


def run_two_wheeler_count(units: DataFrame, state_dir: str) -> None:
    """Exact distinct motorcycle VINs: the state store remembers every VIN seen."""
    counts = (units.where(is_motorcycle() & F.col("VIN").isNotNull()).select("VIN")
              .dropDuplicates(["VIN"]).groupBy().agg(F.count(F.lit(1)).alias("count")))
    _run_updates(counts.withColumn("_k", F.lit(0)), state_dir)


def two_wheeler_count_result(spark: SparkSession, state_dir: str) -> DataFrame:
    schema = T.StructType([T.StructField("count", T.LongType()), T.StructField("_k", T.IntegerType())])
    current = _current(spark, state_dir, schema, ["_k"])
    return current.agg(F.coalesce(F.max("count"), F.lit(0)).cast("bigint").alias("count"))

# ------------------------------------------------------------------ analysis 4


def run_licensed_hit_and_run_count(persons: DataFrame, units: DataFrame, state_dir: str,
                                   salt_buckets: int = 8) -> None:
    """Analysis 4 over two streams arriving in any order, without a time limit.

    Fleeing units are reduced to their distinct crashes (state: crashes seen
    fleeing), so several fleeing units never multiply a person. A stream-stream
    inner join without a watermark keeps both sides in the state store, so a
    licensed person row is matched whenever its crash's first fleeing unit
    arrives, before or after it, once. Each match (the person row's crash) is
    appended to a file sink exactly once per micro-batch.

    The join is salted against hot crashes: every person row gets a random
    salt in [0, salt_buckets) and each fleeing crash is repeated once per
    salt, so one crash's persons spread over ``salt_buckets`` tasks and state
    partitions while each person still meets exactly one copy of its crash.
    """
    # The join state is stored with its column types; coalescing with a
    # constant pins the columns as non-nullable on every start, including a
    # first start where one stream has no files yet (CRASH_ID is never NULL).
    def pinned(c: Column, name: str) -> Column:
        return F.coalesce(c, F.lit(-1)).alias(name)

    salts = F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
    fled = (units.where(F.col("VEH_HNR_FL") == "Y").select("CRASH_ID")
            .dropDuplicates(["CRASH_ID"]).select("CRASH_ID", salts.alias("_s"))
            .select(pinned(F.col("CRASH_ID"), "CRASH_ID"), pinned(F.col("_s"), "_salt")))
    licensed = persons.where(has_valid_licence()).select(
        pinned(F.col("CRASH_ID"), "CRASH_ID"),
        pinned(F.floor(F.rand() * salt_buckets).cast("int"), "_salt"))
    matches = licensed.join(fled, ["CRASH_ID", "_salt"], "inner").select("CRASH_ID")
    writer = (matches.writeStream.format("parquet").outputMode("append")
              .option("path", f"{state_dir}/matches"))
    run_available(writer, f"{state_dir}/checkpoint")


def licensed_hit_and_run_count_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """The count so far: one stored row per matched person row."""
    matches = spark.read.schema("CRASH_ID long").parquet(f"{state_dir}/matches")
    return matches.agg(F.count(F.lit(1)).alias("count"))


# ------------------------------------------------------------------ daily counts


def run_daily_crash_counts(units: DataFrame, state_dir: str) -> None:
    """Per UTC crash day and crash: unit rows and deaths, late rows included."""
    per_crash = (units.groupBy(utc_date("CRASH_TS").alias("day"), "CRASH_ID")
                 .agg(F.count(F.lit(1)).alias("unit_rows"), F.sum("DEATH_CNT").alias("deaths")))
    _run_updates(per_crash, state_dir)


_DAILY_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("CRASH_ID", T.LongType()),
                              T.StructField("unit_rows", T.LongType()),
                              T.StructField("deaths", T.LongType())])


def daily_crash_counts_result(spark: SparkSession, state_dir: str) -> DataFrame:
    current = _current(spark, state_dir, _DAILY_SCHEMA, ["day", "CRASH_ID"])
    return (current.groupBy("day")
            .agg(F.count(F.lit(1)).alias("crashes"), F.sum("unit_rows").cast("bigint").alias("unit_rows"),
                 F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("deaths")))


def run_daily_crash_counts_watermarked(units: DataFrame, state_dir: str,
                                       lateness: str = "30 days") -> None:
    """Per UTC crash day counts, closed once the watermark passes the day.

    Rows whose crash time is more than ``lateness`` behind the latest crash
    time seen are dropped, and state for closed days is removed, so state
    stays bounded. Two chained window aggregations (per day and crash, then
    per day) keep the distinct crash count exact. Each day is written once,
    when it closes.
    """
    timed = units.withWatermark("CRASH_TS", lateness)
    per_crash = (timed.groupBy(F.window("CRASH_TS", "1 day").alias("w"), "CRASH_ID")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("DEATH_CNT").alias("d")))
    per_day = (per_crash.groupBy(F.window(F.window_time("w"), "1 day").alias("dw"))
               .agg(F.count(F.lit(1)).alias("crashes"), F.sum("n").cast("bigint").alias("unit_rows"),
                    F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("deaths")))
    out = per_day.select(utc_date(F.col("dw.start")).alias("day"), "crashes", "unit_rows", "deaths")
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", f"{state_dir}/days"))
    run_available(writer, f"{state_dir}/checkpoint")


def daily_crash_counts_watermarked_result(spark: SparkSession, state_dir: str) -> DataFrame:
    schema = "day date, crashes long, unit_rows long, deaths long"
    return spark.read.schema(schema).parquet(f"{state_dir}/days")

# ------------------------------------------------------------------ charge texts


def run_charge_text_counts(charges: DataFrame, state_dir: str) -> None:
    per_crash = charges.groupBy("CHARGE", "CRASH_ID").agg(F.count(F.lit(1)).alias("charges"))
    _run_updates(per_crash, state_dir)


def charge_text_counts_result(spark: SparkSession, state_dir: str) -> DataFrame:
    schema = T.StructType([T.StructField("CHARGE", T.StringType()),
                           T.StructField("CRASH_ID", T.LongType()),
                           T.StructField("charges", T.LongType())])
    current = _current(spark, state_dir, schema, ["CHARGE", "CRASH_ID"])
    return (current.groupBy("CHARGE")
            .agg(F.sum("charges").cast("bigint").alias("charges"), F.count(F.lit(1)).alias("crashes")))

# ------------------------------------------------------------------ analysis 8


def run_top_alcohol_zips(persons: DataFrame, state_dir: str) -> None:
    """Running count of 'Positive' rows for every postal code (not only the top five)."""
    counts = (persons.where((F.col("PRSN_ALC_RSLT_ID") == "Positive") & F.col("DRVR_ZIP").isNotNull())
              .groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("Crashes")))
    _run_updates(counts, state_dir)


def top_alcohol_zips_result(spark: SparkSession, state_dir: str, k: int = 5) -> DataFrame:
    schema = T.StructType([T.StructField("DRVR_ZIP", T.StringType()),
                           T.StructField("Crashes", T.LongType())])
    return top_k(_current(spark, state_dir, schema, ["DRVR_ZIP"]), k, "Crashes", "DRVR_ZIP")

# ------------------------------------------------------------------ crash summary


def run_crash_summary(units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame,
                      state_dir: str) -> None:
    """Keep one summary row per crash from four tables that arrive in any order.

    The four streams are one stream of rows that name their table. What has arrived of
    a crash is summed up in the state store, also before its first unit arrives.
    Every micro-batch replaces the rows of the crashes that it changed in
    ``<state_dir>/summary``; merging it again after a stop changes nothing.
    """
    def arrived(rows: DataFrame, source: str) -> DataFrame:
        return rows.select("CRASH_ID", F.lit(source).alias("source"), F.lit(None).cast("int").alias("UNIT_NBR"),
                           F.lit(None).cast("int").alias("DEATH_CNT"), F.lit(None).cast("int").alias("TOT_INJRY_CNT"),
                           F.lit(None).cast("string").alias("VEH_HNR_FL"), F.lit(None).cast("timestamp").alias("CRASH_TS"))

    def of(source: str, value: Column = F.lit(1)) -> Column:
        return F.when(F.col("source") == source, value)

    own = units.select("CRASH_ID", F.lit("units").alias("source"), "UNIT_NBR", "DEATH_CNT", "TOT_INJRY_CNT",
                       "VEH_HNR_FL", "CRASH_TS")
    rows = (own.unionByName(arrived(persons, "persons")).unionByName(arrived(charges, "charges"))
            .unionByName(arrived(damages, "damages")))
    sums = (rows.groupBy("CRASH_ID")
            .agg(F.count(of("units")).alias("unit_rows"),
                 # In a struct, a missing number counts as a unit, too.
                 F.size(F.collect_set(of("units", F.struct("UNIT_NBR")))).cast("bigint").alias("units"),
                 F.count(of("persons")).alias("person_rows"), F.count(of("charges")).alias("charge_rows"),
                 F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).cast("bigint").alias("deaths"),
                 F.coalesce(F.sum("TOT_INJRY_CNT"), F.lit(0)).cast("bigint").alias("injuries"),
                 (F.coalesce(F.max(flag(F.col("VEH_HNR_FL") == "Y")), F.lit(0)) == 1).alias("any_hit_and_run"),
                 (F.count(of("damages")) > 0).alias("has_damaged_property"), F.min("CRASH_TS").alias("first_crash_ts")))

    def merge(df: DataFrame, batch_id: int) -> None:
        table = SnapshotTable(df.sparkSession, f"{state_dir}/summary")
        changed = df.where("unit_rows > 0")
        if table.current_version() is not None:
            current = table.current()
            both = (current.withColumn("_changed", F.lit(0)).unionByName(changed.withColumn("_changed", F.lit(1))))
            changed = latest_by_key(dealt_by(both, ["CRASH_ID"], current.count()), ["CRASH_ID"], "_changed").drop("_changed")
        table.commit(changed)

    run_available(sums.writeStream.outputMode("update").foreachBatch(merge), f"{state_dir}/checkpoint")


def crash_summary_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored summary: one row per crash that has a unit."""
    return SnapshotTable(spark, f"{state_dir}/summary").current()

# ------------------------------------------------------------------ validation


def run_validate_persons(persons: DataFrame, units: DataFrame, state_dir: str) -> None:
    """Route arriving person rows against the stored units table.

    A stream-static left join with the distinct unit keys; each micro-batch
    appends its accepted and its quarantined rows to two separate tables. The
    units table is complete before the stream starts, so its distinct keys are
    computed once and checkpointed instead of being derived in every micro-batch.
    """
    spark = persons.sparkSession
    known = units.select(*UNIT_KEY).distinct().checkpoint().withColumn("_known", F.lit(True))
    routed = persons.join(known, UNIT_KEY, "left")
    columns = schema_of("crash_persons").fieldNames()

    def route(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        store_batch(df.where("_known").select(*columns), f"{state_dir}/accepted", batch_id)
        reason = F.lit("no crash_units row with this CRASH_ID and UNIT_NBR")
        store_batch(df.where("_known IS NULL").select(*columns, reason.alias("reason")), f"{state_dir}/quarantined", batch_id)
        df.unpersist()

    run_available(routed.writeStream.foreachBatch(route), f"{state_dir}/checkpoint")


def validate_persons_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return union_all([read_batches(spark, f"{state_dir}/{outcome}", schema_of("crash_persons"))
                      .agg(F.lit(outcome).alias("outcome"), F.count(F.lit(1)).alias("row_count"))
                      for outcome in ("accepted", "quarantined")])
