"""Alerts for vehicles that crash again. All rows are made up; each wave is a stop and a restart."""

import datetime as dt
import os

import duckdb

from crashlens.streaming.repeats import REPEAT_CRASHES_SQL, repeat_crashes_result, run_repeat_crashes
from crashlens.streaming.sources import table_stream
from tests.conftest import rows_of, table

T0 = dt.datetime(2024, 1, 1)
A, B = "1HGCM82633A004352", "1HGCM82633A004353"


def test_alerts_over_restarts(spark, scratch):
    waves = [[(A, 1, 0), (A, 1, 0), (A, 2, 30), (B, 3, 0), ("UNKNOWN", 4, 0), ("UNKNOWN", 5, 1), (None, 6, 0)],
             [(A, 2, 30), (A, 7, 31), (B, 8, 40)],
             [(B, 9, 40), (B, 8, 29), (A, 10, -400)]]  # crash 8 turns out to be earlier
    state, land = os.path.join(scratch, "state"), os.path.join(scratch, "land")
    for wave in waves:
        rows = [{"VIN": vin, "CRASH_ID": crash, "UNIT_NBR": 1, "CRASH_TS": T0 + dt.timedelta(days=day), "LOAD_TS": T0}
                for vin, crash, day in wave]
        table(spark, "crash_units", rows).coalesce(1).write.mode("append").parquet(land)
        run_repeat_crashes(table_stream(spark, land, "crash_units", 1), state)
        if wave is waves[0]:
            assert [r["next_crash_id"] for r in repeat_crashes_result(spark, state).collect()] == [2]
    day = {i: T0 + dt.timedelta(days=d) for i, d in [(1, 0), (2, 30), (3, 0), (7, 31), (8, 29), (9, 40)]}
    expected = [(v, a, b, day[a], day[b]) for v, a, b in [(A, 1, 2), (A, 2, 7), (B, 3, 8), (B, 8, 9)]]
    got = [(*r[:3], *(t.replace(tzinfo=None) for t in r[3:])) for r in rows_of(repeat_crashes_result(spark, state))]
    assert got == expected
    with duckdb.connect() as db:
        db.execute("SET timezone = 'UTC'")
        db.execute(f"CREATE VIEW crash_units AS SELECT * FROM '{land}/*.parquet'")
        assert sorted(r[:3] for r in db.execute(REPEAT_CRASHES_SQL).fetchall()) == [r[:3] for r in expected]
