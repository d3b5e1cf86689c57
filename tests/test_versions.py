"""Repeated rows, latest versions and the atomic upsert of stored units.
Unit rows here are made up for the tests."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from crashlens.operators.snapshots import SnapshotTable
from crashlens.plans import versions as V
from crashlens.sources.tables import read_table
from tests.conftest import rows_of, sf_dir, table

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _unit(crash, unit, make, hours):
    return {"CRASH_ID": crash, "UNIT_NBR": unit, "VEH_MAKE_ID": make, "CRASH_TS": T0,
            "LOAD_TS": T0 + dt.timedelta(hours=hours)}


def test_latest_picks_latest_load_and_collapses_repeats(spark):
    units = table(spark, "crash_units", [_unit(1, 1, "A", 1), _unit(1, 1, "B", 2), _unit(1, 1, "B", 2),
                                         _unit(1, 2, None, 0)])
    got = rows_of(V.latest_unit_versions(units).select("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID"))
    assert got == [(1, 1, "B"), (1, 2, None)]
    assert V.dedupe_units(units).count() == 3


def test_merge_never_replaces_newer_rows_and_is_idempotent(spark):
    target = table(spark, "crash_units", [_unit(1, 1, "OLD", 5), _unit(2, 1, "KEEP", 5)])
    changes = table(spark, "crash_units", [_unit(1, 1, "NEW", 6), _unit(1, 1, "MID", 5),
                                           _unit(2, 1, "STALE", 4), _unit(2, 1, "TIE", 5),
                                           _unit(3, 1, "INSERT", 1)])
    keys = ["CRASH_ID", "UNIT_NBR"]
    merged = V.merge_latest(target, changes, keys, "LOAD_TS")
    assert rows_of(merged.select("CRASH_ID", "VEH_MAKE_ID")) == [(1, "NEW"), (2, "KEEP"), (3, "INSERT")]
    again = V.merge_latest(merged, changes, keys, "LOAD_TS")
    assert rows_of(again) == rows_of(merged)


def test_stored_upsert_equals_latest_over_everything(spark, scratch):
    units = read_table(spark, sf_dir("sf0.001"), "crash_units")
    cut = F.lit(dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc))
    path = os.path.join(scratch, "units_current")
    store = SnapshotTable(spark, path)
    store.commit(V.latest_unit_versions(units.where(F.col("LOAD_TS") < cut)))
    merged = V.merge_units_upsert(spark, path, units.where(F.col("LOAD_TS") >= cut))
    assert rows_of(merged) == rows_of(V.latest_unit_versions(units))
    assert store.current_version() == 2
    rerun = V.merge_units_upsert(spark, path, units.where(F.col("LOAD_TS") >= cut))
    assert rows_of(rerun) == rows_of(merged)


def test_unfinished_version_is_never_read(spark, scratch):
    store = SnapshotTable(spark, scratch)
    store.commit(spark.range(3))
    # A version folder whose write never committed: data files but no _SUCCESS marker.
    os.makedirs(os.path.join(scratch, "v=2"))
    pq.write_table(pa.table({"id": list(range(10))}), os.path.join(scratch, "v=2", "part-0.parquet"))
    assert store.current().count() == 3
    assert store.commit(spark.range(4)) == 3
    assert store.current().count() == 4
