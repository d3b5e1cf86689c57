"""Reports over a few rows with the expected rows written out. All rows are made up for the tests."""

import datetime as dt

from crashlens.plans import histories as H
from crashlens.plans import quality as Q
from crashlens.plans import questions as W
from crashlens.plans import reports as R
from tests.conftest import rows_of, table

VIN_A, VIN_B, VIN_C = "1HGCM82633A004352", "2HGCM82633A004353", "3HGCM82633A004354"


def at(month, day=1, hour=0, year=2024):
    return dt.datetime(year, month, day, hour, tzinfo=dt.timezone.utc)


def U(crash, unit=1, **kw):
    return {"CRASH_ID": crash, "UNIT_NBR": unit, "CRASH_TS": at(1), "LOAD_TS": at(1), **kw}


def P(crash, unit=1, **kw):
    return {"CRASH_ID": crash, "UNIT_NBR": unit, "PRSN_NBR": 1, "LOAD_TS": at(1), **kw}


def test_outcomes_by_airbag_and_helmet(spark):
    persons = table(spark, "crash_persons", [
        P(1, PRSN_TYPE_ID="DRIVER", PRSN_AIRBAG_ID="NA", PRSN_INJRY_SEV_ID="KILLED", DEATH_CNT=1),
        P(1, PRSN_TYPE_ID="DRIVER", PRSN_AIRBAG_ID="NA", PRSN_INJRY_SEV_ID="KILLED", DEATH_CNT=1),
        P(2, PRSN_TYPE_ID="DRIVER", DEATH_CNT=None), P(3, PRSN_TYPE_ID="Driver", DEATH_CNT=1),
        P(4, PRSN_TYPE_ID="DRIVER OF MOTORCYCLE TYPE VEHICLE", PRSN_HELMET_ID="WORN", PRSN_INJRY_SEV_ID="KILLED"),
        P(5, PRSN_TYPE_ID="DRIVER OF MOTORCYCLE TYPE VEHICLE", PRSN_HELMET_ID="WORN"),
        P(6, PRSN_TYPE_ID="DRIVER OF MOTORCYCLE TYPE VEHICLE")])
    assert rows_of(R.airbag_injury_outcomes(persons)) == [("NA", "KILLED", 2, 2), (None, None, 1, 0)]
    assert rows_of(R.helmet_injury_outcomes(persons)) == [("WORN", 2, 1, 0.5), (None, 1, 0, 0.0)]


def test_alcohol_by_postal_code(spark):
    persons = table(spark, "crash_persons", [
        P(1, DRVR_ZIP="01234", PRSN_ALC_RSLT_ID="Positive"), P(1, DRVR_ZIP="01234", PRSN_ALC_RSLT_ID="POSITIVE"),
        P(2, DRVR_ZIP=" 1234"), P(3, PRSN_ALC_RSLT_ID="Positive"), P(2, 2, DRVR_ZIP="01234")])
    units = table(spark, "crash_units", [U(1, CONTRIB_FACTR_1_ID="UNDER INFLUENCE - ALCOHOL"),
                                         U(1, CONTRIB_FACTR_1_ID="UNDER INFLUENCE - ALCOHOL"),
                                         U(2, CONTRIB_FACTR_1_ID="ALCOHOL"), U(2, 2), U(3, CONTRIB_FACTR_1_ID="ALCOHOL")])
    assert rows_of(R.zip_alcohol_rates(persons)) == [(" 1234", 1, 0, 0.0), ("01234", 3, 1, 1 / 3)]
    assert [tuple(r) for r in W.top_alcohol_crash_zips(units, persons).collect()] == [(" 1234", 1), ("01234", 1)]


def test_counts_per_text_and_code(spark):
    damages = table(spark, "crash_damages", [{"CRASH_ID": c, "DAMAGED_PROPERTY": d, "LOAD_TS": at(1)}
                                             for c, d in [(1, "FENCE"), (1, "FENCE"), (2, "FENCE"), (2, None), (3, "fence ")]])
    assert rows_of(R.damaged_property_counts(damages)) == [("FENCE", 3, 2), ("fence ", 1, 1), (None, 1, 1)]
    for name, column, count in (("driver_endorsements", "DRVR_LIC_ENDORS_ID", R.endorsement_counts),
                                ("driver_restrictions", "DRVR_LIC_RESTRIC_ID", R.restriction_counts)):
        codes = table(spark, name, [{"CRASH_ID": c, "UNIT_NBR": u, column: v}
                                    for c, u, v in [(1, 1, "NONE"), (1, 1, "NONE"), (1, 2, "NONE"), (2, 1, None)]])
        assert rows_of(count(codes)) == [("NONE", 3, 2), (None, 1, 1)]


def test_monthly_and_hourly_counts_use_the_latest_version(spark):
    units = table(spark, "crash_units", [
        U(1, TOT_INJRY_CNT=5, LOAD_TS=at(1, 2)), U(1, TOT_INJRY_CNT=2, DEATH_CNT=1, LOAD_TS=at(3)),
        U(1, 2, LOAD_TS=at(1, 31)), U(2, CRASH_TS=at(2, 4, 13), LOAD_TS=at(2, 5)), U(2, CRASH_TS=at(2, 4, 13), LOAD_TS=at(2, 5))])
    assert rows_of(R.monthly_crash_counts(units)) == [("2024-01", 1, 2, 2, 1), ("2024-02", 1, 1, 0, 0)]
    # 1 January 2024 was a Monday, 4 February 2024 a Sunday.
    assert rows_of(R.crash_severity_by_hour(units)) == [(1, 13, 1, 1, 0, 0), (2, 0, 1, 2, 2, 1)]
    # Exactly 30 days after the crash is not late.
    assert rows_of(R.late_report_counts(units)) == [("2024-01", 3, 1, 1 / 3), ("2024-02", 2, 0, 0.0)]


def test_figures_as_they_were_known(spark):
    units = table(spark, "crash_units", [
        U(1, TOT_INJRY_CNT=5), U(1, TOT_INJRY_CNT=2, DEATH_CNT=1, LOAD_TS=at(3)), U(1, TOT_INJRY_CNT=2, DEATH_CNT=1, LOAD_TS=at(3)),
        U(2, CRASH_TS=at(1, 31), LOAD_TS=at(4)), U(1, 2, LOAD_TS=at(4), CRASH_TS=at(2))])
    assert rows_of(H.crash_month_revisions(units)) == [
        ("2024-01", "2024-01", 1, 1, 5, 0), ("2024-02", "2024-01", 1, 1, 5, 0), ("2024-03", "2024-01", 1, 1, 2, 1),
        ("2024-04", "2024-01", 2, 2, 2, 1), ("2024-04", "2024-02", 1, 1, 0, 0)]
    assert rows_of(H.crash_month_revisions(units.limit(0))) == []


def test_vehicles_in_several_crashes(spark):
    units = table(spark, "crash_units", [
        U(1, VIN=VIN_A), U(1, VIN=VIN_A), U(2, VIN=VIN_A), U(2, 2, VIN=VIN_B), U(3, VIN=VIN_B), U(4, VIN=VIN_C),
        U(4, 2, VIN="UNKNOWN"), U(5, VIN="UNKNOWN"), U(6), U(7, VIN=VIN_A.lower())])
    charges = table(spark, "unit_charges", [{"CRASH_ID": 2, "UNIT_NBR": 1, "CHARGE": None, "LOAD_TS": at(1)}] * 2
                    + [{"CRASH_ID": 3, "UNIT_NBR": None, "CHARGE": "SPEEDING", "LOAD_TS": at(1)}])
    assert rows_of(R.repeat_vins(units)) == [(VIN_A, 2), (VIN_B, 2), ("UNKNOWN", 2)]
    assert rows_of(R.repeat_vin_charges(units, charges)) == [(VIN_A, 2, 1, 2), (VIN_B, 2, 0, 0), ("UNKNOWN", 2, 0, 0)]
    assert rows_of(Q.invalid_vins(units)) == [(VIN_A.lower(), 1), ("UNKNOWN", 2)]
    assert rows_of(H.linked_crash_groups(units)) == [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2)]
    assert rows_of(H.linked_crash_groups(units.limit(0))) == []


def test_makes(spark):
    units = table(spark, "crash_units", [
        U(1, VEH_MAKE_ID="FORD", VIN="V1", DEATH_CNT=1, TOT_INJRY_CNT=1, VEH_HNR_FL="Y"),
        U(1, VEH_MAKE_ID="FORD", VIN="V1", DEATH_CNT=1, TOT_INJRY_CNT=1, VEH_HNR_FL="Y"),
        U(2, VEH_MAKE_ID="DODGE", VIN="V2", DEATH_CNT=1), U(3, VEH_MAKE_ID="NA", DEATH_CNT=0), U(4, DEATH_CNT=2)])
    drivers = table(spark, "crash_persons", [
        P(c, PRSN_TYPE_ID="DRIVER", PRSN_INJRY_SEV_ID="KILLED", PRSN_AIRBAG_ID="NOT DEPLOYED") for c in (1, 1, 2, 3, 4)])
    assert rows_of(R.make_summary(units)) == [
        ("DODGE", 1, 1, 0, 1, 0), ("FORD", 2, 1, 2, 2, 2), ("NA", 1, 0, 0, 0, 0), (None, 1, 0, 0, 2, 0)]
    assert [r[0] for r in W.fatal_crash_makes(units).collect()] == ["DODGE", "FORD"]
    assert [tuple(r) for r in W.fatal_no_airbag_own_unit_makes(drivers, units).collect()] == [("DODGE", 1), ("FORD", 1)]


def test_crashes_and_persons_with_their_units(spark):
    units = table(spark, "crash_units", [U(1, DEATH_CNT=1, VEH_HNR_FL="y"), U(1, DEATH_CNT=1, VEH_HNR_FL="Y", VEH_MAKE_ID="FORD"), U(2)])
    persons = table(spark, "crash_persons", [P(1), P(1, None), P(3)])
    charges = table(spark, "unit_charges", [{"CRASH_ID": 1, "UNIT_NBR": 9, "LOAD_TS": at(1)}])
    damages = table(spark, "crash_damages", [{"CRASH_ID": 2, "LOAD_TS": at(1)}] * 2)
    got = R.crash_summary(units, persons, charges, damages).drop("first_crash_ts")
    assert rows_of(got) == [(1, 2, 1, 2, 1, 2, 0, True, False), (2, 1, 1, 0, 0, 0, 0, False, True)]
    facts = R.person_vehicle_facts(persons, units).select("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "VEH_HNR_FL")
    assert rows_of(facts) == [(1, 1, "FORD", "Y"), (1, 1, None, "y"), (1, None, None, None), (3, 1, None, None)]


def test_placeholders_of_tables_with_and_without_rows(spark):
    units = table(spark, "crash_units", [U(1, VEH_MAKE_ID="NA"), U(2, VEH_MAKE_ID="UNKNOWN"), U(3, VEH_MAKE_ID="Unknown"), U(4)])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in Q.placeholder_profile(units, table(spark, "crash_persons", [])).collect()}
    assert got["crash_units", "VEH_MAKE_ID"] == (4, 1, 1, 1, 0)
    assert got["crash_persons", "DRVR_ZIP"] == (0, 0, 0, 0, 0)
