"""Hand-made edge cases for the analyses: ties, NULLs, repeated rows,
placeholders and empty input. All rows are made up for the tests."""

import pytest

from crashlens.plans import analyses as A
from crashlens.plans import exploration as E
from crashlens.plans import questions as W
from crashlens.schema import MissingColumnError, conform
from tests.conftest import rows_of, table


def P(crash, unit=1, **kw):
    return {"CRASH_ID": crash, "UNIT_NBR": unit, "PRSN_NBR": 1, **kw}


def U(crash, unit=1, **kw):
    return {"CRASH_ID": crash, "UNIT_NBR": unit, **kw}


def C(crash, unit=1, charge=None):
    return {"CRASH_ID": crash, "UNIT_NBR": unit, "CHARGE": charge}


def test_male_fatalities_threshold_and_count(spark):
    persons = table(spark, "crash_persons", [
        P(1, PRSN_GNDR_ID="MALE", DEATH_CNT=1),
        P(2, PRSN_GNDR_ID="MALE", DEATH_CNT=1), P(2, 2, PRSN_GNDR_ID="MALE", DEATH_CNT=1),
        P(3, PRSN_GNDR_ID="MALE", DEATH_CNT=2), P(3, 2, PRSN_GNDR_ID="MALE", DEATH_CNT=1),
        P(4, PRSN_GNDR_ID="FEMALE", DEATH_CNT=3),
        P(5, PRSN_GNDR_ID="MALE", DEATH_CNT=None), P(5, 2, PRSN_GNDR_ID="male", DEATH_CNT=5),
    ])
    assert rows_of(A.male_fatality_crashes(persons)) == [(2, 2), (3, 3)]
    assert rows_of(E.male_fatality_crash_count(persons)) == [(1,)]
    assert rows_of(A.male_fatality_crashes(persons, 3)) == []


def test_two_wheelers_exact_label_and_distinct_vin(spark):
    units = table(spark, "crash_units", [
        U(1, VIN="V1", VEH_BODY_STYL_ID="MOTORCYCLE"), U(2, VIN="V1", VEH_BODY_STYL_ID="MOTORCYCLE"),
        U(3, VIN="V2", VEH_BODY_STYL_ID="POLICE MOTORCYCLE"),
        U(4, VIN=None, VEH_BODY_STYL_ID="MOTORCYCLE"),
        U(5, VIN="V3", VEH_BODY_STYL_ID="Motorcycle"),
        U(6, VIN="V4", VEH_BODY_STYL_ID="MOTORCYCLE "),
    ])
    assert rows_of(A.two_wheeler_count(units)) == [(3,)]
    charges = table(spark, "unit_charges", [C(3, 1, None)])
    assert rows_of(W.two_wheelers_charged_count(units, charges)) == [(1,)]


def test_fatal_no_airbag_pairs_by_crash(spark):
    killed = dict(PRSN_TYPE_ID="DRIVER", PRSN_INJRY_SEV_ID="KILLED", PRSN_AIRBAG_ID="NOT DEPLOYED")
    persons = table(spark, "crash_persons", [P(1, 1, **killed), P(1, 2, **killed), P(2, 1, **killed)])
    units = table(spark, "crash_units", [
        U(1, 1, VEH_MAKE_ID="FORD", DEATH_CNT=1), U(1, 2, VEH_MAKE_ID="KIA", DEATH_CNT=1),
        U(2, 1, VEH_MAKE_ID="FORD", DEATH_CNT=2),
    ])
    assert rows_of(A.fatal_no_airbag_makes(persons, units)) == [("FORD", 2), ("KIA", 2), (None, 1)]


def test_licensed_hit_and_run_person_rows(spark):
    persons = table(spark, "crash_persons", [
        P(1, DRVR_LIC_CLS_ID="CLASS C"), P(1, DRVR_LIC_CLS_ID="NA"),
        P(1, DRVR_LIC_CLS_ID="UNKNOWN"), P(1, DRVR_LIC_CLS_ID=None),
        P(2, DRVR_LIC_CLS_ID="CLASS C"),
    ])
    units = table(spark, "crash_units", [U(1, 1, VEH_HNR_FL="Y"), U(1, 2, VEH_HNR_FL="Y"),
                                         U(2, 1, VEH_HNR_FL="N")])
    assert rows_of(A.licensed_hit_and_run_count(persons, units)) == [(2,)]
    assert rows_of(W.hit_and_run_licensed_vehicles(persons, units)) == [(1,)]


def test_top_non_female_state(spark):
    persons = table(spark, "crash_persons", [
        P(1, PRSN_GNDR_ID=g, DRVR_LIC_STATE_ID="S1") for g in ("MALE", "FEMALE", "UNKNOWN", None)
    ] + [P(2, PRSN_GNDR_ID="MALE", DRVR_LIC_STATE_ID="S0"), P(2, PRSN_GNDR_ID="MALE", DRVR_LIC_STATE_ID=None)])
    assert rows_of(A.top_non_female_state(persons)) == [("S1", 2)]


def test_injury_rank_band_cut_before_rank(spark):
    totals = {"A": 9, "B": 8, "C": 8, "D": 7, "E": 6, "F": 6}
    units = table(spark, "crash_units", [U(i, VEH_MAKE_ID=m, TOT_INJRY_CNT=v)
                                         for i, (m, v) in enumerate(totals.items())])
    assert rows_of(A.injury_makes_rank_3_to_5(units)) == [("D", 7, 4), ("E", 6, 5)]
    equal = table(spark, "crash_units", [U(i, VEH_MAKE_ID=m, TOT_INJRY_CNT=3) for i, m in enumerate("ABCDE")])
    assert rows_of(A.injury_makes_rank_3_to_5(equal)) == []


def test_injury_death_rank_over_all_makes_keeps_ties(spark):
    totals = {"A": 9, "B": 8, "C": 7, "D": 7, "E": 6, "F": 5, "G": 1, "NA": 100}
    units = table(spark, "crash_units", [U(i, VEH_MAKE_ID=m, TOT_INJRY_CNT=v - 1, DEATH_CNT=1)
                                         for i, (m, v) in enumerate(totals.items())])
    assert rows_of(W.injury_death_makes_rank_3_to_5(units)) == [
        ("C", 7, 3), ("D", 7, 3), ("E", 6, 5)]


def test_top_ethnicity_keeps_ties(spark):
    persons = table(spark, "crash_persons", [
        P(1, 1, PRSN_ETHNICITY_ID="WHITE"), P(1, 2, PRSN_ETHNICITY_ID="HISPANIC"),
        P(1, 3, PRSN_ETHNICITY_ID="BLACK"), P(1, 4, PRSN_ETHNICITY_ID="NA"),
    ])
    units = table(spark, "crash_units", [
        U(1, 1, VEH_BODY_STYL_ID="VAN"), U(1, 2, VEH_BODY_STYL_ID="VAN"),
        U(1, 3, VEH_BODY_STYL_ID="OTHER (SEE NOTES)"), U(1, 4, VEH_BODY_STYL_ID="VAN"),
    ])
    assert rows_of(A.top_ethnicity_by_body_style(persons, units)) == [
        ("VAN", "HISPANIC", 1), ("VAN", "WHITE", 1)]


def test_alcohol_zips_exact_label_and_text_codes(spark):
    persons = table(spark, "crash_persons", [
        P(1, PRSN_ALC_RSLT_ID="Positive", DRVR_ZIP="01234"),
        P(1, PRSN_ALC_RSLT_ID="Positive", DRVR_ZIP="01234"),
        P(1, PRSN_ALC_RSLT_ID="POSITIVE", DRVR_ZIP="01234"),
        P(2, PRSN_ALC_RSLT_ID="Positive", DRVR_ZIP=" 1234"),
        P(2, PRSN_ALC_RSLT_ID="Positive", DRVR_ZIP=None),
    ])
    assert rows_of(A.top_alcohol_zips(persons)) == [(" 1234", 1), ("01234", 2)]


def test_severe_damage_labels_and_insurance(spark):
    units = table(spark, "crash_units", [
        U(1, VEH_DMAG_SCL_1_ID="DAMAGED 4", VEH_DMAG_SCL_2_ID=None),
        U(2, VEH_DMAG_SCL_1_ID="NO DAMAGE", VEH_DMAG_SCL_2_ID="DAMAGED 5"),
        U(3, VEH_DMAG_SCL_1_ID="NA", VEH_DMAG_SCL_2_ID="NA"),
        U(4, 1, VEH_DMAG_SCL_1_ID="DAMAGED 5"), U(4, 2, VEH_DMAG_SCL_1_ID="DAMAGED 7 HIGHEST"),
    ])
    charges = table(spark, "unit_charges", [C(4, 1, "INSURANCE NOT SHOWN"), C(2, 1, "SPEEDING")])
    no_damages = table(spark, "crash_damages", [])
    assert rows_of(A.insured_severe_damage_count(units, charges, no_damages)) == [(2,)]
    damages = table(spark, "crash_damages", [{"CRASH_ID": 4, "DAMAGED_PROPERTY": "NONE"}])
    assert rows_of(A.severe_damage_crash_ids(units, charges, damages)) == [(2,)]
    both = table(spark, "unit_charges", [C(4, 1, "NO INSURANCE"), C(4, 2, "NOT INSURANCE CARD")])
    assert rows_of(A.insured_severe_damage_count(units, both, damages)) == [(1,)]


def _speeding_units(spark, extra=()):
    rows = []
    for i in range(12):
        for _ in range(12 - i):
            rows.append(U(1000 + len(rows), VEH_COLOR_ID=f"C{i:02d}", VEH_LIC_STATE_ID="S0",
                          VEH_MAKE_ID="FILL"))
    return rows + list(extra)


def test_speeding_makes_multiply_and_respect_top_sets(spark):
    units = table(spark, "crash_units", _speeding_units(spark, [
        U(1, VEH_MAKE_ID="FORD", VEH_COLOR_ID="C00", VEH_LIC_STATE_ID="S0"),
        U(2, VEH_MAKE_ID="KIA", VEH_COLOR_ID="C11", VEH_LIC_STATE_ID="S0"),
    ]))
    charges = table(spark, "unit_charges", [C(1, 1, "SPEEDING"), C(1, 1, "UNSAFE SPEED"),
                                            C(1, 1, "speeding"), C(2, 1, "SPEEDING")])
    persons = table(spark, "crash_persons", [P(1, DRVR_LIC_CLS_ID="CLASS C"),
                                             P(1, DRVR_LIC_CLS_ID="UNKNOWN"),
                                             P(1, DRVR_LIC_CLS_ID="UNLICENSED"),
                                             P(2, DRVR_LIC_CLS_ID="CLASS C")])
    assert rows_of(A.top_speeding_makes_with_counts(charges, units, persons)) == [("FORD", 4)]
    assert rows_of(A.top_speeding_makes(charges, units, persons)) == [("FORD",)]
    assert rows_of(W.top_speeding_makes_offence_states(charges, units, persons)) == [("FORD", 1)]


def test_top_states_keep_null_but_colours_never_match_it(spark):
    persons = table(spark, "crash_persons", [P(i, DRVR_LIC_STATE_ID=None) for i in range(3)]
                    + [P(9, DRVR_LIC_STATE_ID="S1")])
    units = table(spark, "crash_units", [U(1, VEH_LIC_STATE_ID=None, VEH_COLOR_ID="RED"),
                                         U(2, VEH_LIC_STATE_ID="S1", VEH_COLOR_ID=None),
                                         U(3, VEH_LIC_STATE_ID="S1", VEH_COLOR_ID="NA")])
    assert rows_of(E.top_driver_states(persons)) == [("S1", 1), (None, 3)]
    assert rows_of(E.top_colors_in_top_states(persons, units)) == [("NA", 1), (None, 1)]


def test_state_crashes_without_female(spark):
    persons = table(spark, "crash_persons", [
        P(1, PRSN_GNDR_ID="MALE", DRVR_LIC_STATE_ID="S1"), P(1, 2, PRSN_GNDR_ID="FEMALE"),
        P(2, PRSN_GNDR_ID="MALE", DRVR_LIC_STATE_ID="S2"), P(2, 2, PRSN_GNDR_ID="MALE",
                                                              DRVR_LIC_STATE_ID="S2"),
        P(3, PRSN_GNDR_ID=None, DRVR_LIC_STATE_ID="S1"),
    ])
    assert rows_of(W.top_state_crashes_without_female(persons)) == [("S1", 1)]


def test_empty_inputs(spark):
    p, u = table(spark, "crash_persons", []), table(spark, "crash_units", [])
    c, d = table(spark, "unit_charges", []), table(spark, "crash_damages", [])
    assert rows_of(A.two_wheeler_count(u)) == [(0,)]
    assert rows_of(A.licensed_hit_and_run_count(p, u)) == [(0,)]
    assert rows_of(A.insured_severe_damage_count(u, c, d)) == [(0,)]
    assert rows_of(E.male_fatality_crash_count(p)) == [(0,)]
    for df in (A.male_fatality_crashes(p), A.fatal_no_airbag_makes(p, u), A.top_non_female_state(p),
               A.injury_makes_rank_3_to_5(u), A.top_ethnicity_by_body_style(p, u),
               A.top_alcohol_zips(p), A.top_speeding_makes(c, u, p)):
        assert df.count() == 0


def test_missing_column_names_table_and_column(spark):
    df = spark.createDataFrame([(1, "MALE")], "CRASH_ID long, PRSN_GNDR_ID string")
    with pytest.raises(MissingColumnError, match="crash_persons.*DEATH_CNT"):
        conform(df, "crash_persons", ["CRASH_ID", "PRSN_GNDR_ID", "DEATH_CNT"])


def test_results_do_not_depend_on_partitioning(spark):
    persons = table(spark, "crash_persons", [P(i % 7, PRSN_ALC_RSLT_ID="Positive",
                                               DRVR_ZIP=f"{i % 9:05d}") for i in range(200)])
    one = rows_of(A.top_alcohol_zips(persons.repartition(1)))
    many = rows_of(A.top_alcohol_zips(persons.repartition(13)))
    assert one == many


def test_charge_offence_folds_spelling_variants(spark):
    from crashlens.plans import reports as R

    # Made-up charge texts in the spellings the office delivers.
    texts = ["SPEEDING - OVER LIMIT", " speeding - over limit  ", '"SPEEDING - OVER LIMIT" PER OFFICER',
             "SPEEDING - OVER LIMIT #54701", "SPEEDING - OVER LIMIT – SEE SUPPL.",
             "SPEEDING - OVER LIMIT, 2ND OFFENSE", "SPEEDING - OVER LIMIT UNIT 2",
             "SPEEDING - OVER LIMIT (CAFÉ LOT)", "SPEEDING - OVER LIMIT - NO LIGHTS; WITNESS REPORTED",
             "NO  INSURANCE", None]
    charges = table(spark, "unit_charges", [C(i % 3, 1, t) for i, t in enumerate(texts)])
    got = rows_of(R.charge_offence_counts(charges))
    assert got == [("NO INSURANCE", 1, 1, 1), ("SPEEDING - OVER LIMIT", 9, 3, 9), (None, 1, 1, 0)]
