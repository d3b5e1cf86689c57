"""Results as files, and tables as offices deliver them."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from crashlens.plans import approx
from crashlens.plans.ingest import load_crash_tables
from crashlens.plans.jobs import ANALYSES, compute_analysis, written_result
from crashlens.plans.quality import DEPENDENT_KEYS, validate_crash_tables
from crashlens.schema import SCHEMAS
from crashlens.sources.csv_files import read_csv_table
from crashlens.sources.tables import read_table
from tests.conftest import rows_of, sf_dir, table


@pytest.mark.parametrize("analysis_id", sorted(ANALYSES))
def test_each_analysis_leaves_one_file_and_replaces_it(spark, scratch, analysis_id):
    config = {"source_path": sf_dir("sf0.001"), "destination_path": scratch}
    for _ in range(2):
        got = written_result(spark, config, analysis_id)
        computed = compute_analysis(spark, sf_dir("sf0.001"), analysis_id)
        assert got.dtypes == computed.dtypes and rows_of(got) == rows_of(computed)
        folder = os.path.join(scratch, f"Analysis {analysis_id}")
        parts = [f for f in os.listdir(folder) if f.startswith("part-")]
        assert len(parts) == 1
        with open(os.path.join(folder, parts[0]), encoding="utf-8") as lines:
            assert lines.readline().strip() == ",".join(computed.columns)


def test_an_analysis_needs_only_its_own_columns(spark, scratch):
    path = os.path.join(scratch, "persons.csv")
    with open(path, "w", encoding="utf-8") as out:  # made-up rows
        out.write("PRSN_GNDR_ID,DEATH_CNT,CRASH_ID\nMALE,2,7\nFEMALE,3,8\n")
    got = compute_analysis(spark, scratch, 1, "csv", tables={"crash_persons": path}, multi_line=False)
    assert rows_of(got) == [(7, 2)]
    with pytest.raises(ValueError, match="crash_unit"):
        compute_analysis(spark, scratch, 1, "csv", tables={"crash_unit": path})


def test_times_of_ordinary_exports_are_kept(spark, scratch):
    texts = ["2024-01-02T03:04:05Z", "2024-01-02 03:04:05", "2024-01-02T03:04:05.000", "2024-01-02T05:04:05.000000+02:00", "soon"]
    with open(os.path.join(scratch, "damages.csv"), "w", encoding="utf-8") as out:  # made-up rows
        out.write("CRASH_ID,DAMAGED_PROPERTY,LOAD_TS\n" + "".join(f"1,FENCE,{t}\n" for t in texts))
    load = read_csv_table(spark, scratch, "crash_damages")
    times = [r[0] for r in load.typed.select(F.date_format("LOAD_TS", "yyyy-MM-dd HH:mm:ss")).collect()]
    assert times == [str(datetime(2024, 1, 2, 3, 4, 5))] * 4 + [None]
    assert load.quarantine.count() == 1


@pytest.mark.parametrize("written", [True, False])
def test_empty_tables_are_validated(spark, scratch, written):
    for name in SCHEMAS:
        rows = [] if name in ("driver_endorsements", "crash_damages") else [{"CRASH_ID": 1, "UNIT_NBR": 1}]
        table(spark, name, rows).write.parquet(os.path.join(scratch, "in", f"{name}.parquet"))
    found = validate_crash_tables(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out") if written else None)
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == {
        t: (0, 0) if t in ("driver_endorsements", "crash_damages") else (1, 0) for t in DEPENDENT_KEYS}


def test_delivered_columns_are_counted(spark, scratch):
    for name in SCHEMAS:
        df = table(spark, name, [])
        df = df.withColumn("NOTE", F.lit("x")) if name == "crash_damages" else df
        df.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    counts = {r["table_name"]: r["column_count"] for r in load_crash_tables(spark, scratch).collect()}
    assert counts["crash_damages"] == 4 and counts["crash_units"] == len(SCHEMAS["crash_units"].fields)


def test_small_groups_are_estimated_within_five_percent(spark):
    groups = spark.range(60_000).select((F.col("id") % 4000).cast("string").alias("VEH_MAKE_ID"),
                                        F.when(F.col("id") < 4000, "").otherwise(F.col("id").cast("string")).alias("VIN"))
    got = approx.approx_distinct_vins_by_make(groups)
    assert got.where(F.abs(F.col("vins_estimate") - 15) > 0.75).count() == 0
    none = spark.createDataFrame([("A", None)], "VEH_MAKE_ID string, VIN string")
    assert rows_of(approx.approx_distinct_vins_by_make(none)) == [("A", 0.0)]


def test_keys_are_made_distinct_before_they_are_sent(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for analysis_id in (4, 9):
            plan = compute_analysis(spark, sf_dir("sf0.001"), analysis_id)._jdf.queryExecution().executedPlan().toString()
            right = plan.split("Left", 1)[1]
            assert "HashAggregate(keys=[CRASH_ID" in right
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
