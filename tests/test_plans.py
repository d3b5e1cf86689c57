"""Physical plans: columns pruned at the scan, no Python in batch plans, no
cartesian products, and broadcasts only of bounded top-N sets."""

import re

import pytest

from crashlens import queries as q
from crashlens.plans.jobs import ANALYSES, compute_analysis
from tests.conftest import sf_dir


def analysis(number):
    """An analysis as it is computed, before its result is written."""
    def compute(spark, root):
        return compute_analysis(spark, root, number)
    compute.__name__ = ANALYSES[number].name
    return compute


BATCH = [analysis(1), analysis(2), analysis(3),
         analysis(4), analysis(5), analysis(6),
         analysis(7), analysis(8), analysis(9),
         analysis(10), q.top_colors_in_top_states, q.top_speeding_makes_offence_states,
         q.injury_death_makes_rank_3_to_5, q.crash_summary, q.person_vehicle_facts,
         q.make_summary, q.monthly_crash_counts, q.unit_key_conflicts, q.placeholder_profile,
         q.fatal_crash_makes, q.top_state_crashes_without_female]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", BATCH, ids=lambda f: f.__name__)
def test_no_python_and_no_cartesian_product(spark, fn):
    plan = _plan(fn(spark, sf_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def _formatted(spark, df):
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scan_reads_only_used_columns_and_pushes_filters(spark):
    text = _formatted(spark, analysis(2)(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<VIN:string,VEH_BODY_STYL_ID:string>" in text
    assert "StringContains(VEH_BODY_STYL_ID,MOTORCYCLE)" in text
    text = _formatted(spark, analysis(8)(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<PRSN_ALC_RSLT_ID:string,DRVR_ZIP:string>" in text
    assert "EqualTo(PRSN_ALC_RSLT_ID,Positive)" in text
    text = _formatted(spark, q.monthly_crash_counts(spark, sf_dir("sf0.001")))
    assert ("ReadSchema: struct<CRASH_ID:bigint,UNIT_NBR:int,TOT_INJRY_CNT:int,DEATH_CNT:int,"
            "CRASH_TS:timestamp,LOAD_TS:timestamp>") in text


def test_only_bounded_sets_are_broadcast_without_size_estimates(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        for fn in (analysis(10), q.top_colors_in_top_states, q.injury_death_makes_rank_3_to_5):
            df = fn(spark, sf_dir("sf0.001"))
            df.collect()
            plan = _plan(df)
            for build in re.findall(r"BroadcastExchange[^\n]*\n((?:[ :|+-]*[^\n]*\n){1,6})", plan):
                assert "TakeOrderedAndProject" in build or "Limit" in build or "Window" in build
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_calendar_results_do_not_depend_on_session_time_zone(spark):
    root = sf_dir("sf0.001")
    jobs = (q.late_report_counts, q.monthly_crash_counts, q.crash_severity_by_hour)
    utc = [sorted(fn(spark, root).collect()) for fn in jobs]
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        other = [sorted(fn(spark, root).collect()) for fn in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other


def test_utc_calendar_helpers_at_boundaries(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from crashlens.functions.time import seconds_between, utc_date, utc_month

    utc = dt.timezone.utc
    instants = [dt.datetime(2023, 12, 31, 23, 59, 59, 999999, tzinfo=utc),
                dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=utc),
                dt.datetime(2024, 3, 10, 10, 30, tzinfo=utc)]
    df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        got = df.select(utc_date("ts").alias("d"), utc_month("ts").alias("m"),
                        seconds_between(F.col("ts"), F.lit(instants[1])).alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(r.d, r.m) for r in got] == [(dt.date(2023, 12, 31), "2023-12"), (dt.date(2024, 1, 1), "2024-01"),
                                         (dt.date(2024, 3, 10), "2024-03")]
    assert [round(r.s, 6) for r in got] == [-0.000001, 0.0, 5999400.0]
