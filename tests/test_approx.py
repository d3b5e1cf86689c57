"""Estimated counts stay within their error bounds of the exact counts."""

from pyspark.sql import functions as F

from crashlens.plans import approx as X
from crashlens.sources.tables import read_table
from tests.conftest import sf_dir


def _within(est, exact, rel):
    return abs(est - exact) <= rel * exact if exact else est == 0


def test_distinct_estimates_within_five_percent(spark):
    units = read_table(spark, sf_dir("sf0.01"), "crash_units")
    persons = read_table(spark, sf_dir("sf0.01"), "crash_persons")
    exact = units.where(F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE")).select("VIN").distinct() \
        .where("VIN IS NOT NULL").count()
    assert _within(X.approx_two_wheeler_count(units).first()[0], exact, 0.05)
    by_state = {r[0]: r[1] for r in persons.groupBy("DRVR_LIC_STATE_ID")
                .agg(F.count_distinct("CRASH_ID")).collect()}
    est = {r[0]: r[1] for r in X.approx_distinct_crashes_by_state(persons).collect()}
    assert est.keys() == by_state.keys()
    assert all(_within(est[k], by_state[k], 0.05) for k in by_state)
    by_make = {r[0]: r[1] for r in units.groupBy("VEH_MAKE_ID").agg(F.count_distinct("VIN")).collect()}
    est = {r[0]: r[1] for r in X.approx_distinct_vins_by_make(units).collect()}
    assert est.keys() == by_make.keys()
    assert all(_within(est[k], by_make[k], 0.05) for k in by_make)


def test_top_makes_band(spark):
    units = read_table(spark, sf_dir("sf0.01"), "crash_units")
    counts = {r[0]: r[1] for r in units.where("VEH_MAKE_ID IS NOT NULL").groupBy("VEH_MAKE_ID").count()
              .collect()}
    total = units.count()
    c10 = sorted(counts.values(), reverse=True)[9]
    got = {r[0]: r[1] for r in X.approx_top_makes(units).collect()}
    assert len(got) == 10
    assert all(_within(v, counts[k], 0.01) for k, v in got.items())
    assert all(k in got for k, v in counts.items() if v > c10 + 0.01 * total)
    assert all(counts[k] >= c10 - 0.01 * total for k in got)
