"""Streaming jobs: results after all rows arrived equal the batch jobs, late
and out-of-order rows are handled, and a restart neither loses nor repeats
rows. Rows are made up for the tests and land as Parquet files in waves."""

import datetime as dt
import os

from crashlens.plans import analyses as A
from crashlens.plans import reports as R
from crashlens.plans import versions as V
from crashlens.sources import tables
from crashlens.streaming import jobs as S
from crashlens.streaming.sources import table_stream
from tests.conftest import rows_of, table

T0 = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def _ts(days=0, hours=0):
    return T0 + dt.timedelta(days=days, hours=hours)


def _unit(crash, unit=1, load_days=0, **kw):
    return {"CRASH_ID": crash, "UNIT_NBR": unit, "CRASH_TS": _ts(), "LOAD_TS": _ts(load_days), **kw}


def _person(crash, unit=1, **kw):
    return {"CRASH_ID": crash, "UNIT_NBR": unit, "PRSN_NBR": 1, "LOAD_TS": T0, **kw}


def _waves(spark, scratch, name, waves, run, tables=None):
    """Land each wave (one DataFrame per table, one file each) and run the job after it.

    One file per wave keeps the arrival order of rows fixed: rows of a wave
    arrive together, and waves arrive in order.
    """
    tables = tables or [name]
    state = os.path.join(scratch, "state")
    for wave in waves:
        for t, df in zip(tables, wave):
            if df is not None:
                df.coalesce(1).write.mode("append").parquet(os.path.join(scratch, "land", t))
        streams = [table_stream(spark, os.path.join(scratch, "land", t), t, 1) for t in tables]
        run(*streams, state)
    return state


def test_ingest_restart_keeps_every_row_once(spark, scratch):
    w1 = table(spark, "crash_units", [_unit(1), _unit(1), _unit(2)])
    w2 = table(spark, "crash_units", [_unit(3), _unit(1)])
    state = _waves(spark, scratch, "crash_units", [[w1], [w2], [None]], S.run_ingest_units)
    assert rows_of(S.ingested_units(spark, state)) == rows_of(w1.unionByName(w2))


def test_a_large_table_is_merged_in_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 5)
    w1, w2 = (table(spark, "crash_units", [_unit(c, load_days=d) for c in range(200)]) for d in (0, 1))
    state = _waves(spark, scratch, "crash_units", [[w1], [w2]], S.run_latest_unit_versions)
    got = S.latest_unit_versions_result(spark, state)
    assert len(got.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert rows_of(got) == rows_of(w2)


def test_upsert_ignores_older_late_rows(spark, scratch):
    w1 = table(spark, "crash_units", [_unit(1, load_days=5, VEH_MAKE_ID="NEW"), _unit(2, VEH_MAKE_ID="A")])
    w2 = table(spark, "crash_units", [_unit(1, load_days=1, VEH_MAKE_ID="OLD"),
                                      _unit(2, load_days=2, VEH_MAKE_ID="B"), _unit(3, VEH_MAKE_ID="C")])
    state = _waves(spark, scratch, "crash_units", [[w1], [w2]], S.run_latest_unit_versions)
    got = S.latest_unit_versions_result(spark, state)
    assert rows_of(got) == rows_of(V.latest_unit_versions(w1.unionByName(w2)))
    assert rows_of(got.select("CRASH_ID", "VEH_MAKE_ID")) == [(1, "NEW"), (2, "B"), (3, "C")]


def test_male_fatalities_count_late_rows(spark, scratch):
    w1 = table(spark, "crash_persons", [_person(1, PRSN_GNDR_ID="MALE", DEATH_CNT=1),
                                        _person(2, PRSN_GNDR_ID="MALE", DEATH_CNT=None)])
    w2 = table(spark, "crash_persons", [_person(1, 2, PRSN_GNDR_ID="MALE", DEATH_CNT=1),
                                        _person(2, PRSN_GNDR_ID="MALE", DEATH_CNT=None)])
    state = _waves(spark, scratch, "crash_persons", [[w1], [w2]], S.run_male_fatality_crashes)
    assert rows_of(S.male_fatality_crashes_result(spark, state)) == [(1, 2)]
    assert rows_of(A.male_fatality_crashes(w1.unionByName(w2))) == [(1, 2)]


def test_two_wheelers_remember_seen_vins(spark, scratch):
    w1 = table(spark, "crash_units", [_unit(1, VIN="V1", VEH_BODY_STYL_ID="MOTORCYCLE")])
    w2 = table(spark, "crash_units", [_unit(2, VIN="V1", VEH_BODY_STYL_ID="POLICE MOTORCYCLE"),
                                      _unit(3, VIN="V2", VEH_BODY_STYL_ID="MOTORCYCLE"),
                                      _unit(4, VIN=None, VEH_BODY_STYL_ID="MOTORCYCLE")])
    state = _waves(spark, scratch, "crash_units", [[w1], [w2]], S.run_two_wheeler_count)
    assert rows_of(S.two_wheeler_count_result(spark, state)) == [(2,)]


def test_hit_and_run_matches_persons_arriving_first(spark, scratch):
    persons = table(spark, "crash_persons", [_person(1, DRVR_LIC_CLS_ID="CLASS C"),
                                             _person(1, DRVR_LIC_CLS_ID="CLASS C"),
                                             _person(1, DRVR_LIC_CLS_ID="UNLICENSED"),
                                             _person(2, DRVR_LIC_CLS_ID="CLASS C")])
    units = table(spark, "crash_units", [_unit(1, 1, VEH_HNR_FL="Y"), _unit(1, 2, VEH_HNR_FL="Y"),
                                         _unit(2, 1, VEH_HNR_FL="N")])
    late_person = table(spark, "crash_persons", [_person(1, 3, DRVR_LIC_CLS_ID="NA")])
    none_p, none_u = persons.limit(0), units.limit(0)
    state = _waves(spark, scratch, "hnr", [[persons, none_u], [none_p, units], [late_person, none_u]],
                   S.run_licensed_hit_and_run_count, tables=["crash_persons", "crash_units"])
    expected = A.licensed_hit_and_run_count(persons.unionByName(late_person), units)
    assert rows_of(S.licensed_hit_and_run_count_result(spark, state)) == rows_of(expected) == [(3,)]


def test_daily_counts_update_earlier_days(spark, scratch):
    w1 = table(spark, "crash_units", [_unit(1, DEATH_CNT=1), _unit(1, 2, DEATH_CNT=None)])
    late = {**_unit(2, load_days=300, DEATH_CNT=2), "CRASH_TS": _ts(-200)}
    w2 = table(spark, "crash_units", [late, _unit(1, 3, DEATH_CNT=None)])
    state = _waves(spark, scratch, "crash_units", [[w1], [w2]], S.run_daily_crash_counts)
    got = rows_of(S.daily_crash_counts_result(spark, state))
    assert got == [(_ts(-200).date(), 1, 1, 2), (T0.date(), 1, 3, 1)]


def test_watermarked_counts_drop_rows_behind_the_allowance(spark, scratch):
    w1 = table(spark, "crash_units", [{**_unit(1), "CRASH_TS": _ts(0)},
                                      {**_unit(2), "CRASH_TS": _ts(40)}])
    w2 = table(spark, "crash_units", [{**_unit(3), "CRASH_TS": _ts(1)},
                                      {**_unit(4), "CRASH_TS": _ts(80)}])
    state = _waves(spark, scratch, "crash_units", [[w1], [w2]],
                   lambda s, st: S.run_daily_crash_counts_watermarked(s, st, "30 days"))
    got = rows_of(S.daily_crash_counts_watermarked_result(spark, state))
    assert got == [(_ts(0).date(), 1, 1, 0), (_ts(40).date(), 1, 1, 0)]


def test_charge_texts_and_alcohol_zips_equal_batch(spark, scratch):
    rows = [{"CRASH_ID": i % 3, "UNIT_NBR": 1, "CHARGE": c, "LOAD_TS": T0}
            for i, c in enumerate(["SPEED", " SPEED", None, "SPEED", None, "speed"])]
    first, second = table(spark, "unit_charges", rows[:3]), table(spark, "unit_charges", rows[3:])
    charges = first.unionByName(second)
    state = _waves(spark, os.path.join(scratch, "c"), "unit_charges",
                   [[first], [second]], S.run_charge_text_counts)
    assert rows_of(S.charge_text_counts_result(spark, state)) == rows_of(R.charge_text_counts(charges))
    persons = table(spark, "crash_persons", [
        _person(i, PRSN_ALC_RSLT_ID="Positive", DRVR_ZIP=f"0{i % 7}") for i in range(30)])
    state = _waves(spark, os.path.join(scratch, "p"), "crash_persons", [[persons]],
                   S.run_top_alcohol_zips)
    assert rows_of(S.top_alcohol_zips_result(spark, state)) == rows_of(A.top_alcohol_zips(persons))


def test_validate_persons_routes_against_stored_units(spark, scratch):
    units = table(spark, "crash_units", [_unit(1), _unit(2)])
    persons = table(spark, "crash_persons", [_person(1), _person(1), _person(2, 2),
                                             _person(3), _person(1, None)])
    state = _waves(spark, scratch, "crash_persons", [[persons]],
                   lambda p, st: S.run_validate_persons(p, units, st))
    assert rows_of(S.validate_persons_result(spark, state)) == [("accepted", 2), ("quarantined", 3)]


def test_replayed_micro_batch_is_applied_once(spark, scratch):
    from pyspark.sql import functions as F

    from crashlens.streaming.outputs import store_batch
    from crashlens.streaming.sources import run_available

    rows = [_person(i % 4, PRSN_GNDR_ID="MALE", DEATH_CNT=1) for i in range(12)]
    land = os.path.join(scratch, "land")
    for i in range(3):
        table(spark, "crash_persons", rows[i * 4:(i + 1) * 4]).write.mode("append").parquet(land)
    sums = (table_stream(spark, land, "crash_persons", 1).groupBy("CRASH_ID")
            .agg(F.sum("DEATH_CNT").cast("bigint").alias("total_deaths")))
    stopped = []

    def write_then_stop_once(df, batch_id):
        store_batch(df, os.path.join(scratch, "state", "changes"), batch_id)
        if batch_id == 1 and not stopped:
            stopped.append(batch_id)
            raise RuntimeError("stopped after the output was written")

    def run():
        writer = sums.writeStream.outputMode("update").foreachBatch(write_then_stop_once)
        run_available(writer, os.path.join(scratch, "state", "checkpoint"))

    try:
        run()
    except Exception:
        pass
    assert stopped == [1]
    run()
    got = rows_of(S.male_fatality_crashes_result(spark, os.path.join(scratch, "state"), threshold=0))
    assert got == [(0, 3), (1, 3), (2, 3), (3, 3)]


def test_crash_summary_over_tables_in_any_order(spark, scratch):
    tables = ["crash_units", "crash_persons", "unit_charges", "crash_damages"]
    units = table(spark, "crash_units", [_unit(1, DEATH_CNT=1, VEH_HNR_FL="Y"), _unit(1), _unit(2, 3)])
    persons = table(spark, "crash_persons", [_person(1), _person(1), _person(7)])
    charges = table(spark, "unit_charges", [{"CRASH_ID": 1, "UNIT_NBR": None, "LOAD_TS": T0}])
    damages = table(spark, "crash_damages", [{"CRASH_ID": 2, "LOAD_TS": T0}])
    late = table(spark, "crash_units", [_unit(7, load_days=90, TOT_INJRY_CNT=2)])
    none = [table(spark, t, []) for t in tables]
    state = _waves(spark, scratch, None, [[none[0], persons, none[2], damages], [units, none[1], charges, none[3]],
                                          [late, None, None, None]], S.run_crash_summary, tables)
    want = R.crash_summary(units.unionByName(late), persons, charges, damages)
    assert rows_of(S.crash_summary_result(spark, state)) == rows_of(want)


def test_the_units_table_is_current_after_every_micro_batch(spark, scratch):
    from crashlens.operators.snapshots import SnapshotTable

    waves = [table(spark, "crash_units", [_unit(i, load_days=1), _unit(9, load_days=i, VEH_MAKE_ID=f"M{i}")]) for i in range(3)]
    state = _waves(spark, scratch, "crash_units", [[w] for w in waves], S.run_latest_unit_versions)
    stored = SnapshotTable(spark, os.path.join(state, "table"))
    assert stored.current_version() == 3
    for n in (1, 2, 3):
        rows = spark.read.parquet(os.path.join(state, "table", f"v={n}"))
        assert rows.count() == n + 1 and rows.where("CRASH_ID = 9").first().VEH_MAKE_ID == f"M{n - 1}"


def test_a_micro_batch_of_the_crash_summary_changes_only_its_crashes(spark, scratch):
    tables = ["crash_units", "crash_persons", "unit_charges", "crash_damages"]
    none = [table(spark, t, []) for t in tables]
    first = table(spark, "crash_units", [_unit(1, None), _unit(1, None), _unit(2)])
    second = table(spark, "crash_units", [_unit(1, 2, load_days=3, DEATH_CNT=1)])
    state = _waves(spark, scratch, None, [[first, *none[1:]], [second, None, None, None]], S.run_crash_summary, tables)
    assert not os.path.exists(os.path.join(state, "changes"))  # sums are not kept beside the summary
    got = S.crash_summary_result(spark, state).select("CRASH_ID", "unit_rows", "units", "deaths")
    assert rows_of(got) == [(1, 3, 2, 1), (2, 1, 1, 0)]
