"""Randomly generated small crash tables: every analysis returns what its SQL
statement returns in DuckDB over the same rows. The rows are made up by the
generator, with NULLs, placeholders, case and space variants and repeats."""

import datetime as dt

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashlens.plans import analyses as A
from crashlens.plans import exploration as E
from crashlens.plans import questions as W
from crashlens.plans import reports as R
from crashlens.schema import schema_of
from tests.conftest import table

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def pick(*values):
    return st.sampled_from(list(values))


def ts():
    return st.integers(0, 90 * 24).map(lambda h: T0 + dt.timedelta(hours=h))


keys = st.tuples(st.integers(1, 6), st.integers(1, 3))

unit_row = st.builds(
    lambda k, **kw: {"CRASH_ID": k[0], "UNIT_NBR": k[1], **kw}, keys,
    VIN=pick(None, "V1", "V2", "v1", "UNKNOWN", "1HGCM82633A004352"),
    VEH_BODY_STYL_ID=pick(None, "MOTORCYCLE", "POLICE MOTORCYCLE", "MOTORCYCLE ", "Motorcycle",
                          "VAN", "NA", "OTHER (SEE NOTES)", "NOT REPORTED"),
    VEH_MAKE_ID=pick(None, "FORD", "KIA", "NA", "DODGE"),
    VEH_COLOR_ID=pick(None, "NA", "RED", "BLU", "99"),
    VEH_LIC_STATE_ID=pick(None, "NA", "S1", "S2", "S3"),
    VEH_HNR_FL=pick(None, "Y", "N"),
    VEH_DMAG_SCL_1_ID=pick(None, "DAMAGED 5", "DAMAGED 4", "NA", "NO DAMAGE", "DAMAGED 7 HIGHEST"),
    VEH_DMAG_SCL_2_ID=pick(None, "DAMAGED 6", "INVALID VALUE", "NA"),
    CONTRIB_FACTR_1_ID=pick(None, "UNDER INFLUENCE - ALCOHOL", "NONE"),
    TOT_INJRY_CNT=pick(None, 0, 1, 2), DEATH_CNT=pick(None, 0, 1, 2),
    CRASH_TS=ts(), LOAD_TS=ts())

person_row = st.builds(
    lambda k, unit, **kw: {"CRASH_ID": k[0], "UNIT_NBR": unit, "PRSN_NBR": 1, **kw}, keys,
    st.one_of(st.none(), st.integers(1, 3)),
    PRSN_TYPE_ID=pick(None, "DRIVER", "Driver", "DRIVER OF MOTORCYCLE TYPE VEHICLE", "PEDESTRIAN"),
    PRSN_INJRY_SEV_ID=pick(None, "KILLED", "NOT INJURED", "NA"),
    PRSN_AIRBAG_ID=pick(None, "NOT DEPLOYED", "DEPLOYED, FRONT"),
    PRSN_HELMET_ID=pick(None, "WORN", "NOT WORN"),
    PRSN_ETHNICITY_ID=pick(None, "WHITE", "HISPANIC", "NA", "OTHER"),
    PRSN_GNDR_ID=pick(None, "MALE", "FEMALE", "UNKNOWN"),
    PRSN_ALC_RSLT_ID=pick(None, "Positive", "POSITIVE", "Negative"),
    DRVR_LIC_CLS_ID=pick(None, "CLASS C", "UNLICENSED", "UNKNOWN", "NA", "class c"),
    DRVR_LIC_STATE_ID=pick(None, "S1", "S2", "NA"),
    DRVR_ZIP=pick(None, "01234", " 1234", "78521-0001", "UNK"),
    DEATH_CNT=pick(None, 0, 1), LOAD_TS=ts())

charge_row = st.builds(lambda k, **kw: {"CRASH_ID": k[0], "UNIT_NBR": k[1], **kw}, keys,
                       CHARGE=pick(None, "NO INSURANCE", "SPEEDING", "speeding", " UNSAFE SPEED ",
                                   "INSURANCE NOT SHOWN", "RAN RED LIGHT"),
                       LOAD_TS=ts())

damage_row = st.builds(lambda c, **kw: {"CRASH_ID": c, **kw}, st.integers(1, 6),
                       DAMAGED_PROPERTY=pick(None, "FENCE", "NONE"), LOAD_TS=ts())


def with_repeats(rows):
    return st.lists(rows, max_size=14).map(lambda xs: xs + xs[: len(xs) // 3])


CHECKS = [
    (lambda t: A.male_fatality_crashes(t["crash_persons"]), A.MALE_FATALITY_CRASHES_SQL),
    (lambda t: A.two_wheeler_count(t["crash_units"]), A.TWO_WHEELER_COUNT_SQL),
    (lambda t: A.fatal_no_airbag_makes(t["crash_persons"], t["crash_units"]),
     A.FATAL_NO_AIRBAG_MAKES_SQL),
    (lambda t: A.licensed_hit_and_run_count(t["crash_persons"], t["crash_units"]),
     A.LICENSED_HIT_AND_RUN_COUNT_SQL),
    (lambda t: A.top_non_female_state(t["crash_persons"]), A.TOP_NON_FEMALE_STATE_SQL),
    (lambda t: A.injury_makes_rank_3_to_5(t["crash_units"]), A.INJURY_MAKES_RANK_3_TO_5_SQL),
    (lambda t: A.top_ethnicity_by_body_style(t["crash_persons"], t["crash_units"]),
     A.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
    (lambda t: A.top_alcohol_zips(t["crash_persons"]), A.TOP_ALCOHOL_ZIPS_SQL),
    (lambda t: A.insured_severe_damage_count(t["crash_units"], t["unit_charges"], t["crash_damages"]),
     A.INSURED_SEVERE_DAMAGE_COUNT_SQL),
    (lambda t: A.top_speeding_makes_with_counts(t["unit_charges"], t["crash_units"], t["crash_persons"]),
     A.TOP_SPEEDING_MAKES_WITH_COUNTS_SQL),
    (lambda t: E.top_colors_in_top_states(t["crash_persons"], t["crash_units"]),
     E.TOP_COLORS_IN_TOP_STATES_SQL),
    (lambda t: W.injury_death_makes_rank_3_to_5(t["crash_units"]), W.INJURY_DEATH_MAKES_RANK_3_TO_5_SQL),
    (lambda t: W.top_speeding_makes_offence_states(t["unit_charges"], t["crash_units"],
                                                   t["crash_persons"]),
     W.TOP_SPEEDING_MAKES_OFFENCE_STATES_SQL),
    (lambda t: W.top_state_crashes_without_female(t["crash_persons"]),
     W.TOP_STATE_CRASHES_WITHOUT_FEMALE_SQL),
    (lambda t: W.fatal_crash_makes(t["crash_units"]), W.FATAL_CRASH_MAKES_SQL),
    (lambda t: R.crash_summary(t["crash_units"], t["crash_persons"], t["unit_charges"],
                               t["crash_damages"]), R.CRASH_SUMMARY_SQL),
    (lambda t: R.make_summary(t["crash_units"]), R.MAKE_SUMMARY_SQL),
    (lambda t: R.monthly_crash_counts(t["crash_units"]), R.MONTHLY_CRASH_COUNTS_SQL),
    (lambda t: R.repeat_vin_charges(t["crash_units"], t["unit_charges"]), R.REPEAT_VIN_CHARGES_SQL),
]


def _arrow(name, rows):
    schema = schema_of(name)
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema.fields}
    types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64(),
             "timestamp": pa.timestamp("us", tz="UTC")}
    return pa.table({n: pa.array(v, type=types[schema[n].dataType.simpleString()])
                     for n, v in cols.items()})


def _norm(rows):
    def one(v):
        if getattr(v, "tzinfo", None) is not None:
            return v.replace(tzinfo=None)
        return v
    return sorted((tuple(one(x) for x in r) for r in rows), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(units=with_repeats(unit_row), persons=with_repeats(person_row),
       charges=with_repeats(charge_row), damages=with_repeats(damage_row))
def test_analyses_match_sql_on_random_tables(spark, units, persons, charges, damages):
    data = {"crash_units": units, "crash_persons": persons, "unit_charges": charges,
            "crash_damages": damages}
    frames = {n: table(spark, n, rows) for n, rows in data.items()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    arrow = {n: _arrow(n, rows) for n, rows in data.items()}
    for n, tbl in arrow.items():
        con.register(n, tbl)
    for build, sql in CHECKS:
        got = _norm(build(frames).collect())
        want = _norm(con.execute(sql).fetchall())
        assert got == want, sql
