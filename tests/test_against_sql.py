"""Every job with a SQL statement of its result returns the same rows as
DuckDB running that statement over the same tables."""

import math

import duckdb
import pytest

from crashlens import queries as q
from crashlens.plans import analyses as A
from crashlens.plans import anonymity as Y
from crashlens.plans import answers as N
from crashlens.plans import approx as X
from crashlens.plans import exploration as E
from crashlens.plans import histories as H
from crashlens.plans import ingest as I
from crashlens.plans import jobs as J
from crashlens.plans import publishing as P
from crashlens.plans import quality as Q
from crashlens.plans import questions as W
from crashlens.plans import records as K
from crashlens.plans import reports as R
from crashlens.plans import versions as V
from tests.conftest import TABLES, sf_dir

CASES = {
    "male_fatality_crashes": (q.male_fatality_crashes, A.MALE_FATALITY_CRASHES_SQL),
    "two_wheeler_count": (q.two_wheeler_count, A.TWO_WHEELER_COUNT_SQL),
    "fatal_no_airbag_makes": (q.fatal_no_airbag_makes, A.FATAL_NO_AIRBAG_MAKES_SQL),
    "licensed_hit_and_run_count": (q.licensed_hit_and_run_count, A.LICENSED_HIT_AND_RUN_COUNT_SQL),
    "top_non_female_state": (q.top_non_female_state, A.TOP_NON_FEMALE_STATE_SQL),
    "injury_makes_rank_3_to_5": (q.injury_makes_rank_3_to_5, A.INJURY_MAKES_RANK_3_TO_5_SQL),
    "top_ethnicity_by_body_style": (q.top_ethnicity_by_body_style, A.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
    "top_alcohol_zips": (q.top_alcohol_zips, A.TOP_ALCOHOL_ZIPS_SQL),
    "insured_severe_damage_count": (q.insured_severe_damage_count, A.INSURED_SEVERE_DAMAGE_COUNT_SQL),
    "top_speeding_makes": (q.top_speeding_makes, A.TOP_SPEEDING_MAKES_SQL),
    "male_fatality_crash_count": (q.male_fatality_crash_count, E.MALE_FATALITY_CRASH_COUNT_SQL),
    "top_driver_states": (q.top_driver_states, E.TOP_DRIVER_STATES_SQL),
    "top_colors_in_top_states": (q.top_colors_in_top_states, E.TOP_COLORS_IN_TOP_STATES_SQL),
    "two_wheelers_charged_count": (q.two_wheelers_charged_count, W.TWO_WHEELERS_CHARGED_COUNT_SQL),
    "fatal_no_airbag_own_unit_makes": (q.fatal_no_airbag_own_unit_makes,
                                       W.FATAL_NO_AIRBAG_OWN_UNIT_MAKES_SQL),
    "hit_and_run_licensed_vehicles": (q.hit_and_run_licensed_vehicles,
                                      W.HIT_AND_RUN_LICENSED_VEHICLES_SQL),
    "top_state_crashes_without_female": (q.top_state_crashes_without_female,
                                         W.TOP_STATE_CRASHES_WITHOUT_FEMALE_SQL),
    "injury_death_makes_rank_3_to_5": (q.injury_death_makes_rank_3_to_5,
                                       W.INJURY_DEATH_MAKES_RANK_3_TO_5_SQL),
    "top_alcohol_crash_zips": (q.top_alcohol_crash_zips, W.TOP_ALCOHOL_CRASH_ZIPS_SQL),
    "top_speeding_makes_with_counts": (q.top_speeding_makes_with_counts,
                                       A.TOP_SPEEDING_MAKES_WITH_COUNTS_SQL),
    "top_speeding_makes_offence_states": (q.top_speeding_makes_offence_states,
                                          W.TOP_SPEEDING_MAKES_OFFENCE_STATES_SQL),
    "severe_damage_crash_ids": (q.severe_damage_crash_ids, A.SEVERE_DAMAGE_CRASH_IDS_SQL),
    "fatal_crash_makes": (q.fatal_crash_makes, W.FATAL_CRASH_MAKES_SQL),
    "crash_summary": (q.crash_summary, R.CRASH_SUMMARY_SQL),
    "person_vehicle_facts": (q.person_vehicle_facts, R.PERSON_VEHICLE_FACTS_SQL),
    "make_summary": (q.make_summary, R.MAKE_SUMMARY_SQL),
    "repeat_vins": (q.repeat_vins, R.REPEAT_VINS_SQL),
    "body_style_ethnicity_counts": (q.body_style_ethnicity_counts, A.BODY_STYLE_ETHNICITY_COUNTS_SQL),
    "airbag_injury_outcomes": (q.airbag_injury_outcomes, R.AIRBAG_INJURY_OUTCOMES_SQL),
    "helmet_injury_outcomes": (q.helmet_injury_outcomes, R.HELMET_INJURY_OUTCOMES_SQL),
    "zip_alcohol_rates": (q.zip_alcohol_rates, R.ZIP_ALCOHOL_RATES_SQL),
    "charge_text_counts": (q.charge_text_counts, R.CHARGE_TEXT_COUNTS_SQL),
    "damaged_property_counts": (q.damaged_property_counts, R.DAMAGED_PROPERTY_COUNTS_SQL),
    "hit_and_run_licence_classes": (q.hit_and_run_licence_classes, R.HIT_AND_RUN_LICENCE_CLASSES_SQL),
    "endorsement_counts": (q.endorsement_counts, R.ENDORSEMENT_COUNTS_SQL),
    "restriction_counts": (q.restriction_counts, R.RESTRICTION_COUNTS_SQL),
    "late_report_counts": (q.late_report_counts, R.LATE_REPORT_COUNTS_SQL),
    "monthly_crash_counts": (q.monthly_crash_counts, R.MONTHLY_CRASH_COUNTS_SQL),
    "approx_top_makes": (q.approx_top_makes, X.APPROX_TOP_MAKES_SQL),
    "crash_severity_by_hour": (q.crash_severity_by_hour, R.CRASH_SEVERITY_BY_HOUR_SQL),
    "repeat_vin_charges": (q.repeat_vin_charges, R.REPEAT_VIN_CHARGES_SQL),
    "charge_offence_counts": (q.charge_offence_counts, R.CHARGE_OFFENCE_COUNTS_SQL),
    "validate_crash_tables": (q.validate_crash_tables, Q.VALIDATE_CRASH_TABLES_SQL),
    "unit_key_conflicts": (q.unit_key_conflicts, Q.UNIT_KEY_CONFLICTS_SQL),
    "placeholder_profile": (q.placeholder_profile, Q.PLACEHOLDER_PROFILE_SQL),
    "invalid_vins": (q.invalid_vins, Q.INVALID_VINS_SQL),
    "dedupe_units": (q.dedupe_units, V.DEDUPE_UNITS_SQL),
    "latest_unit_versions": (q.latest_unit_versions, V.LATEST_UNIT_VERSIONS_SQL),
    "load_crash_tables": (q.load_crash_tables, I.LOAD_CRASH_TABLES_SQL),
    "charges_csv_round_trip": (q.charges_csv_round_trip, I.CHARGES_CSV_ROUND_TRIP_SQL),
    "run_all_analyses": (q.run_all_analyses, J.RUN_ALL_ANALYSES_SQL),
    "late_row_impact": (q.late_row_impact, N.LATE_ROW_IMPACT_SQL),
    "linked_crash_groups": (q.linked_crash_groups, H.LINKED_CRASH_GROUPS_SQL),
    "crash_month_revisions": (q.crash_month_revisions, H.CRASH_MONTH_REVISIONS_SQL),
    "build_current_crash_tables": (q.build_current_crash_tables, P.BUILD_CURRENT_TABLES_SQL),
    "publish_anonymous_persons": (q.publish_anonymous_persons, Y.ANONYMOUS_PERSONS_SQL),
    "project_monthly_figures": (q.project_monthly_figures, H.PROJECT_MONTHLY_FIGURES_SQL),
    "unit_history": (q.unit_history, K.UNIT_HISTORY_SQL),
    "charges_with_unit_as_known": (q.charges_with_unit_as_known, K.CHARGES_WITH_UNIT_AS_KNOWN_SQL),
    "severity_cube": (q.severity_cube, K.SEVERITY_CUBE_SQL),
    "run_configured_analysis": (q.run_configured_analysis, J.RUN_CONFIGURED_ANALYSIS_SQL),
}


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request):
    folder = sf_dir(request.param)
    return folder, _duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, dataset, name):
    folder, con = dataset
    fn, sql = CASES[name]
    df = fn(spark, folder)
    got = _rows(df.collect())
    res = con.execute(sql)
    want = _rows(res.fetchall())
    assert df.columns == [d[0] for d in res.description]
    assert got == want
