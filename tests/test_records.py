"""Publishing of all tables together, unit histories and what builds on them. All rows are made up."""

import datetime as dt
import itertools
import os
import re

import pytest

from crashlens.plans import publishing as P
from crashlens.plans import records as K
from crashlens.plans.anonymity import COLUMNS, publish_anonymous_persons
from crashlens.plans.histories import project_monthly_figures
from crashlens.plans.quality import route_by_unit
from crashlens.plans.vins import vin_near_matches, with_a_neighbour
from crashlens.sources.tables import read_table
from tests.conftest import TABLES, rows_of, table

T0 = dt.datetime(2024, 1, 1)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def unit(crash, number=1, hours=0, **kw):
    return {"CRASH_ID": crash, "UNIT_NBR": number, "CRASH_TS": T0, "LOAD_TS": at(hours), **kw}


@pytest.fixture()
def folder(spark, scratch):
    person = {"UNIT_NBR": 1, "PRSN_NBR": 1, "LOAD_TS": at(1)}
    rows = {"crash_units": [unit(1), unit(1), unit(1, hours=2, VIN="A"), unit(2)],
            "crash_persons": [{**person, "CRASH_ID": 1}, {**person, "CRASH_ID": 1, "LOAD_TS": at(5)},
                              {**person, "CRASH_ID": 3}, {**person, "CRASH_ID": 2, "UNIT_NBR": None}],
            "unit_charges": [{"CRASH_ID": 1, "UNIT_NBR": 1, "CHARGE": "a", "LOAD_TS": T0}] * 3,
            "crash_damages": [{"CRASH_ID": c, "LOAD_TS": T0} for c in (1, 2, 9)],
            "driver_endorsements": [], "driver_restrictions": [{"CRASH_ID": 2, "UNIT_NBR": 2}]}
    for name in TABLES:
        table(spark, name, rows[name]).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


def test_every_row_is_counted_once_and_a_second_build_removes_nothing(spark, folder):
    published = os.path.join(folder, "published")
    assert rows_of(P.build_current_tables(spark, folder, published)) == [
        ("crash_damages", 3, 0, 1, 0, 2), ("crash_persons", 4, 0, 2, 1, 1), ("crash_units", 4, 1, 0, 1, 2),
        ("driver_endorsements", 0, 0, 0, 0, 0), ("driver_restrictions", 1, 0, 1, 0, 0), ("unit_charges", 3, 2, 0, 0, 1)]
    first = P.current_tables(spark, published)
    rejected = spark.read.parquet(f"{first}/quarantined/crash_persons.parquet")
    assert {(r.CRASH_ID, r.table_name, r.reason) for r in rejected.collect()} == {
        (c, "crash_persons", "no crash_units row with this CRASH_ID and UNIT_NBR") for c in (2, 3)}
    again = P.build_current_tables(spark, first, published).collect()
    assert all(r.input_rows == r.current_rows for r in again)
    assert P.current_tables(spark, published) != first


def test_rows_move_once_to_meet_their_repeats_and_their_unit(spark, folder, monkeypatch):
    seen = []

    def route(rows, *rest):
        seen.append(rows._jdf.queryExecution().executedPlan().toString())
        return route_by_unit(rows, *rest)

    monkeypatch.setattr(P, "route_by_unit", route)
    P.build_current_tables(spark, folder, os.path.join(folder, "published"))
    assert len(seen) == len(TABLES)
    for plan in seen:
        moves = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
        assert moves and all(re.fullmatch(r"CRASH_ID#\d+L?(, UNIT_NBR#\d+)?, \d+", m) for m in moves)


def test_a_stop_midway_leaves_the_old_tables_published(spark, folder, monkeypatch):
    published = os.path.join(folder, "published")
    P.build_current_tables(spark, folder, published)
    before = P.current_tables(spark, published)

    def stop(rows, keys, order):
        raise RuntimeError("stopped")

    monkeypatch.setattr(P, "latest_by_key", stop)
    with pytest.raises(RuntimeError):
        P.build_current_tables(spark, folder, published)
    assert P.current_tables(spark, published) == before
    assert read_table(spark, before, "crash_units").count() == 2


def test_unit_history_has_one_row_per_change(spark):
    units = table(spark, "crash_units", [
        unit(1, hours=0, VIN="A"), unit(1, hours=0, VIN="A"), unit(1, hours=3, VIN="A"), unit(1, hours=5, VIN=None),
        unit(1, hours=6), unit(1, hours=8, VIN="A"), unit(2, hours=1, VIN="B", VEH_MAKE_ID="X"), unit(2, hours=1, VIN="C")])
    history = K.unit_history(units).select("CRASH_ID", "VIN", "VEH_MAKE_ID", "valid_from", "valid_to")
    assert {tuple(r) for r in history.collect()} == {
        (1, "A", None, at(0), at(5)), (1, None, None, at(5), at(8)), (1, "A", None, at(8), None), (2, "C", "X", at(1), None)}


def test_charges_see_no_later_version(spark):
    units = table(spark, "crash_units", [unit(1, hours=2, VEH_MAKE_ID="OLD"), unit(1, hours=4, VEH_MAKE_ID="NEW")])
    charges = table(spark, "unit_charges", [{"CRASH_ID": 1, "UNIT_NBR": n, "LOAD_TS": at(h)} for n, h in
                                            ((1, 1), (1, 2), (1, 3), (1, 3), (1, 9), (None, 9), (2, 9))])
    found = K.charges_with_unit_as_known(charges, units).select("UNIT_NBR", "LOAD_TS", "unit_load_ts", "VEH_MAKE_ID")
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        [(1, at(1), None, None), (1, at(2), at(2), "OLD"), (1, at(3), at(2), "OLD"), (1, at(3), at(2), "OLD"),
         (1, at(9), at(4), "NEW"), (None, at(9), None, None), (2, at(9), None, None)], key=repr)


def test_severity_cube_tells_a_missing_type_from_all_types(spark):
    units = table(spark, "crash_units", [unit(1, 1, DEATH_CNT=1), unit(1, 2, UNIT_DESC_ID="CAR"), unit(2, 1, TOT_INJRY_CNT=2)])
    found = {tuple(r) for r in K.severity_cube(units).collect()}
    assert (True, True, True, None, None, None, 2, 3) in found
    assert (True, False, True, None, None, None, 2, 2) in found
    assert (False, True, False, 2024, None, "FATAL", 1, 1) in found
    assert len(found) == 2 * (1 + 2 + 3 + 3)


def test_harm_is_compared_with_units_alike(spark):
    units = table(spark, "crash_units", [
        unit(i, VEH_MAKE_ID=m, VEH_BODY_STYL_ID=s, VEH_MOD_YEAR=y, TOT_INJRY_CNT=n)
        for i, (m, s, y, n) in enumerate([("A", "VAN", 2011, 3), ("B", "VAN", 2019, 1), ("B", "VAN", 2021, 5), (None, None, None, None)])])
    found = {r.VEH_MAKE_ID: (r.units, r.injuries, r.expected_injuries, r.injury_ratio, r.death_ratio)
             for r in K.make_harm_ratios(units).collect()}
    assert found == {"A": (1, 3, 2.0, 1.5, None), "B": (2, 6, 7.0, pytest.approx(6 / 7), None), None: (1, 0, 0.0, None, None)}


def test_delay_quantiles_of_months_merge_into_years(spark):
    rows = [{"CRASH_TS": dt.datetime(2023 + i % 2, 1 + i % 5, 3), "LOAD_TS": dt.datetime(2023 + i % 2, 1 + i % 5, 3) + dt.timedelta(hours=i)}
            for i in range(3000)]
    found = {r.period: r for r in K.report_delay_quantiles(spark, table(spark, "crash_units", rows)).collect()}
    assert len(found) == 10 + 2 + 1
    for period, r in found.items():
        hours = sorted(i for i, x in enumerate(rows) if period == "all" or x["CRASH_TS"].strftime("%Y-%m").startswith(period))
        assert r.unit_rows == len(hours)
        for got, share in ((r.median_days, 0.5), (r.p90_days, 0.9), (r.p99_days, 0.99)):
            below = sum(h / 24 <= got + 1e-9 for h in hours) / len(hours)
            assert abs(below - share) <= 0.005 + 1 / len(hours)


def test_near_vins_equal_brute_force(spark):
    base = "1HGCM82633A004352"
    vins = [base, base[:8] + "X" + base[9:], base[:8] + "7" + base[9:], base[:-1] + "3", "Z" + base[1:8] + "X" + base[9:],
            base.lower(), base[:-1], None, "2T1BURHE5JC034461"]
    units = table(spark, "crash_units", [unit(i % 4, i, VIN=v) for i, v in enumerate(vins * 3)])
    valid = sorted(v for v in vins if v and len(v) == 17 and v.isupper())
    want = {(a, b, next(i for i in range(17) if a[i] != b[i]) + 1) for a, b in itertools.combinations(valid, 2)
            if sum(x != y for x, y in zip(a, b)) == 1}
    found = vin_near_matches(units).collect()
    assert {tuple(r)[:3] for r in found} == want and len(found) == len(want)
    crashes = {v: len({i % 4 for i, w in enumerate(vins * 3) if w == v}) for v in valid}
    assert all((r.crashes, r.other_crashes) == (crashes[r.VIN], crashes[r.other_VIN]) for r in found)


def test_released_persons_share_their_traits_with_enough_others(spark, scratch):
    def persons(first, n, **kw):
        return [{"CRASH_ID": first + i, "UNIT_NBR": 1, "PRSN_NBR": 1, "LOAD_TS": T0, "PRSN_INJRY_SEV_ID": f"S{i % 2}", **kw} for i in range(n)]

    rows = [*persons(0, 5, PRSN_GNDR_ID="MALE", PRSN_AGE=34, DRVR_ZIP="01234"), *persons(10, 2, PRSN_GNDR_ID="MALE", PRSN_AGE=39, DRVR_ZIP=" 55555-1"),
            *persons(20, 1, PRSN_GNDR_ID="MALE", PRSN_AGE=-1, DRVR_ZIP="UNK"), *persons(30, 2, PRSN_GNDR_ID="FEMALE", PRSN_AGE=34)]
    rows += [{**rows[0], "LOAD_TS": at(-5), "PRSN_GNDR_ID": "FEMALE"}, {**rows[1]}, {**rows[2], "UNIT_NBR": None}]
    found = publish_anonymous_persons(spark, table(spark, "crash_persons", rows).select(*COLUMNS), scratch + "/out", k=3)
    # Two men give up postal area and age and are then like the one who had neither; two women stay rare.
    assert rows_of(found) == [("MALE", None, 30, "012", f"S{i}") for i in (0, 0, 0, 1, 1)] + [("MALE", None, None, None, f"S{i}") for i in (0, 0, 1)]
    assert {(r.released, r.persons) for r in spark.read.parquet(scratch + "/out/report").collect()} == {(True, 8), (False, 2)}


def test_young_months_grow_as_older_ones_did(spark):
    def units(month, loaded, first, n):
        return [{"CRASH_ID": first + i, "UNIT_NBR": 1, "CRASH_TS": dt.datetime(2024, month, 2), "LOAD_TS": dt.datetime(2024, loaded, 5)} for i in range(n)]

    # October has 10 units at first, 15 a month later and 18 at last; November 20 and 30; December 8.
    rows = (units(10, 10, 0, 10) + units(10, 11, 100, 5) + units(10, 12, 200, 3) + units(11, 11, 300, 20) + units(11, 12, 400, 10)
            + units(12, 12, 500, 8))
    found = {(r.crash_month, r.measure): (r.reported, r.projected) for r in project_monthly_figures(table(spark, "crash_units", rows)).collect()}
    assert len(found) == 12
    assert found["2024-10", "units"] == (18, 18.0)
    assert found["2024-11", "crashes"] == (30, pytest.approx(30 * 18 / 15))
    assert found["2024-12", "units"] == (8, pytest.approx(8 * (45 / 30) * (18 / 15)))
    assert found["2024-12", "deaths"] == (0, 0.0)


def test_only_vins_with_a_neighbour_are_compared_as_text(spark):
    near = ["1HGCM82633A004352", "1HGCM82633A004353", "1HGCM82603A004353"]
    vins = spark.createDataFrame([(v, 1) for v in [*near, "2FTRX18W1XCA01234", "1HGCM82644A004399"]], "VIN string, crashes long")
    assert {r.VIN for r in with_a_neighbour(vins).collect()} == set(near)


def test_subtotals_count_a_crash_once_without_moving_it_for_each(spark):
    units = table(spark, "crash_units", [
        unit(1, 1, UNIT_DESC_ID="CAR", DEATH_CNT=1), unit(1, 2, UNIT_DESC_ID="CAR"), unit(1, 3), unit(1, 4, UNIT_DESC_ID="CAR"),
        unit(2, 1, UNIT_DESC_ID="CAR", TOT_INJRY_CNT=2), unit(2, 1, hours=1, UNIT_DESC_ID="CAR")])
    cube = K.severity_cube(units)
    found = {tuple(r)[:6]: (r.crashes, r.units) for r in cube.collect()}
    assert found[True, True, True, None, None, None] == (2, 5)
    assert found[True, False, True, None, "CAR", None] == (2, 4)
    assert found[True, False, True, None, None, None] == (1, 1)
    assert found[True, True, False, None, None, "NONE"] == (2, 4)
    assert found[False, False, False, 2024, "CAR", "NONE"] == (2, 3)
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
