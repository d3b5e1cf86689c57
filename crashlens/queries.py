"""Named jobs over a folder of crash tables.

Every function takes a SparkSession and the folder holding the tables
(``<root>/<table>.parquet``), reads only the tables and columns it needs, and
returns a lazy DataFrame. Jobs that must write (exports, result folders,
validation outputs) write below the session's shared folder
(``spark.checkpoint.dir``), each run into a new sub-folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans import analyses as A
from crashlens.plans import anonymity as Y
from crashlens.plans import answers as N
from crashlens.plans import approx as X
from crashlens.plans import circumstances as C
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
from crashlens.schema import UNIT_KEY
from crashlens.session import fresh_dir
from crashlens.sources.csv_files import read_csv_table
from crashlens.operators.snapshots import SnapshotTable
from crashlens.sources.tables import read_table, stored, write_table

_P, _U, _C, _D = "crash_persons", "crash_units", "unit_charges", "crash_damages"


def _t(spark: SparkSession, root: str, table: str, *cols: str) -> DataFrame:
    return read_table(spark, root, table, list(cols) if cols else None)


def _written(spark: SparkSession, df: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Write a derived table below the shared folder and return it as stored."""
    path = fresh_dir(spark, name)
    write_table(df, path, keys)
    return spark.read.parquet(path)


def _configured(spark: SparkSession, analysis_id: int, root: str) -> DataFrame:
    """The rows of one analysis as written to the folder ``Analysis <id>`` of a new result root."""
    config = {"source_path": root, "destination_path": fresh_dir(spark, "results")}
    return J.written_result(spark, config, analysis_id)

# ------------------------------------------------------------- configured analyses


def male_fatality_crashes(spark: SparkSession, root: str) -> DataFrame:
    return _configured(spark, 1, root)


def two_wheeler_count(spark: SparkSession, root: str) -> DataFrame:
    return _configured(spark, 2, root)


def fatal_no_airbag_makes(spark: SparkSession, root: str) -> DataFrame:
    return _configured(spark, 3, root)


def licensed_hit_and_run_count(spark: SparkSession, root: str) -> DataFrame:
    return _configured(spark, 4, root)


def top_non_female_state(spark: SparkSession, root: str) -> DataFrame:
    return _configured(spark, 5, root)


def injury_makes_rank_3_to_5(spark: SparkSession, root: str) -> DataFrame:
    return _configured(spark, 6, root)


def top_ethnicity_by_body_style(spark: SparkSession, root: str) -> DataFrame:
    return _configured(spark, 7, root)


def top_alcohol_zips(spark: SparkSession, root: str) -> DataFrame:
    return _configured(spark, 8, root)


def insured_severe_damage_count(spark: SparkSession, root: str) -> DataFrame:
    return _configured(spark, 9, root)


def top_speeding_makes(spark: SparkSession, root: str) -> DataFrame:
    return _configured(spark, 10, root)

# ------------------------------------------------------------- exploration


def male_fatality_crash_count(spark: SparkSession, root: str) -> DataFrame:
    return E.male_fatality_crash_count(_t(spark, root, _P, "CRASH_ID", "PRSN_GNDR_ID", "DEATH_CNT"))


def top_driver_states(spark: SparkSession, root: str) -> DataFrame:
    return E.top_driver_states(_t(spark, root, _P, "DRVR_LIC_STATE_ID"))


def top_colors_in_top_states(spark: SparkSession, root: str) -> DataFrame:
    return E.top_colors_in_top_states(_t(spark, root, _P, "DRVR_LIC_STATE_ID"),
                                      _t(spark, root, _U, "VEH_LIC_STATE_ID", "VEH_COLOR_ID"))

# ------------------------------------------------------------- questions as worded


def two_wheelers_charged_count(spark: SparkSession, root: str) -> DataFrame:
    return W.two_wheelers_charged_count(_t(spark, root, _U, *UNIT_KEY, "VIN", "VEH_BODY_STYL_ID"),
                                        _t(spark, root, _C, *UNIT_KEY))


def fatal_no_airbag_own_unit_makes(spark: SparkSession, root: str) -> DataFrame:
    return W.fatal_no_airbag_own_unit_makes(
        _t(spark, root, _P, *UNIT_KEY, "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_AIRBAG_ID"),
        _t(spark, root, _U, *UNIT_KEY, "VEH_MAKE_ID"))


def hit_and_run_licensed_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return W.hit_and_run_licensed_vehicles(_t(spark, root, _P, *UNIT_KEY, "DRVR_LIC_CLS_ID"),
                                           _t(spark, root, _U, *UNIT_KEY, "VEH_HNR_FL"))


def top_state_crashes_without_female(spark: SparkSession, root: str) -> DataFrame:
    return W.top_state_crashes_without_female(
        _t(spark, root, _P, "CRASH_ID", "PRSN_GNDR_ID", "DRVR_LIC_STATE_ID"))


def injury_death_makes_rank_3_to_5(spark: SparkSession, root: str) -> DataFrame:
    return W.injury_death_makes_rank_3_to_5(
        _t(spark, root, _U, "VEH_MAKE_ID", "TOT_INJRY_CNT", "DEATH_CNT"))


def top_alcohol_crash_zips(spark: SparkSession, root: str) -> DataFrame:
    return W.top_alcohol_crash_zips(_t(spark, root, _U, *UNIT_KEY, "CONTRIB_FACTR_1_ID"),
                                    _t(spark, root, _P, *UNIT_KEY, "DRVR_ZIP"))


def _speeding_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (_t(spark, root, _C, *UNIT_KEY, "CHARGE"),
            _t(spark, root, _U, *UNIT_KEY, "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID"),
            _t(spark, root, _P, *UNIT_KEY, "DRVR_LIC_CLS_ID"))


def top_speeding_makes_with_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.top_speeding_makes_with_counts(*_speeding_inputs(spark, root))


def top_speeding_makes_offence_states(spark: SparkSession, root: str) -> DataFrame:
    return W.top_speeding_makes_offence_states(*_speeding_inputs(spark, root))


def severe_damage_crash_ids(spark: SparkSession, root: str) -> DataFrame:
    return A.severe_damage_crash_ids(
        _t(spark, root, _U, *UNIT_KEY, "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"),
        _t(spark, root, _C, *UNIT_KEY, "CHARGE"), _t(spark, root, _D, "CRASH_ID"))


def fatal_crash_makes(spark: SparkSession, root: str) -> DataFrame:
    return W.fatal_crash_makes(_t(spark, root, _U, *UNIT_KEY, "VEH_MAKE_ID", "DEATH_CNT"))

# ------------------------------------------------------------- reports


def crash_summary(spark: SparkSession, root: str) -> DataFrame:
    """The per-crash summary, written as a table keyed by CRASH_ID."""
    summary = R.crash_summary(
        _t(spark, root, _U, *UNIT_KEY, "DEATH_CNT", "TOT_INJRY_CNT", "VEH_HNR_FL", "CRASH_TS"),
        _t(spark, root, _P, "CRASH_ID"), _t(spark, root, _C, "CRASH_ID"),
        _t(spark, root, _D, "CRASH_ID"))
    return _written(spark, summary, "crash_summary", ["CRASH_ID"])


def person_vehicle_facts(spark: SparkSession, root: str) -> DataFrame:
    """The person-vehicle fact table, written keyed by the unit key."""
    facts = R.person_vehicle_facts(_t(spark, root, _P, *R.PERSON_COLUMNS),
                                   _t(spark, root, _U, *UNIT_KEY, *R.VEHICLE_COLUMNS))
    return _written(spark, facts, "person_vehicle_facts", UNIT_KEY)


def make_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.make_summary(
        _t(spark, root, _U, "VEH_MAKE_ID", "VIN", "TOT_INJRY_CNT", "DEATH_CNT", "VEH_HNR_FL"))


def repeat_vins(spark: SparkSession, root: str) -> DataFrame:
    return R.repeat_vins(_t(spark, root, _U, "VIN", "CRASH_ID"))


def body_style_ethnicity_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.body_style_ethnicity_counts(_t(spark, root, _P, *UNIT_KEY, "PRSN_ETHNICITY_ID"),
                                         _t(spark, root, _U, *UNIT_KEY, "VEH_BODY_STYL_ID"))


def airbag_injury_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return R.airbag_injury_outcomes(
        _t(spark, root, _P, "PRSN_TYPE_ID", "PRSN_AIRBAG_ID", "PRSN_INJRY_SEV_ID", "DEATH_CNT"))


def helmet_injury_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return R.helmet_injury_outcomes(
        _t(spark, root, _P, "PRSN_TYPE_ID", "PRSN_HELMET_ID", "PRSN_INJRY_SEV_ID"))


def zip_alcohol_rates(spark: SparkSession, root: str) -> DataFrame:
    return R.zip_alcohol_rates(_t(spark, root, _P, "DRVR_ZIP", "PRSN_ALC_RSLT_ID"))


def charge_text_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.charge_text_counts(_t(spark, root, _C, "CHARGE", "CRASH_ID"))


def damaged_property_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.damaged_property_counts(_t(spark, root, _D, "DAMAGED_PROPERTY", "CRASH_ID"))


def hit_and_run_licence_classes(spark: SparkSession, root: str) -> DataFrame:
    return R.hit_and_run_licence_classes(_t(spark, root, _P, "CRASH_ID", "DRVR_LIC_CLS_ID"),
                                         _t(spark, root, _U, "CRASH_ID", "VEH_HNR_FL"))


def endorsement_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.endorsement_counts(_t(spark, root, "driver_endorsements"))


def restriction_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.restriction_counts(_t(spark, root, "driver_restrictions"))


def late_report_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.late_report_counts(_t(spark, root, _U, "CRASH_TS", "LOAD_TS"))


def monthly_crash_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_crash_counts(_t(spark, root, _U, *R.CALENDAR_COLUMNS))

# ------------------------------------------------------------- estimates


def approx_two_wheeler_count(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_two_wheeler_count(_t(spark, root, _U, "VIN", "VEH_BODY_STYL_ID"))


def approx_distinct_crashes_by_state(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_distinct_crashes_by_state(_t(spark, root, _P, "CRASH_ID", "DRVR_LIC_STATE_ID"))


def approx_distinct_vins_by_make(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_distinct_vins_by_make(_t(spark, root, _U, "VEH_MAKE_ID", "VIN"))


def approx_top_makes(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_top_makes(_t(spark, root, _U, "VEH_MAKE_ID"))

# ------------------------------------------------------------- quality and versions


def validate_crash_tables(spark: SparkSession, root: str) -> DataFrame:
    return Q.validate_crash_tables(spark, root, out_dir=fresh_dir(spark, "validated"))


def unit_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return Q.unit_key_conflicts(_t(spark, root, _U))


def placeholder_profile(spark: SparkSession, root: str) -> DataFrame:
    return Q.placeholder_profile(_t(spark, root, _U), _t(spark, root, _P))


def invalid_vins(spark: SparkSession, root: str) -> DataFrame:
    return Q.invalid_vins(_t(spark, root, _U, "VIN"))


def dedupe_units(spark: SparkSession, root: str) -> DataFrame:
    """crash_units without exact repeats, written as a table."""
    return _written(spark, V.dedupe_units(_t(spark, root, _U)), "units_deduplicated", UNIT_KEY)


def latest_unit_versions(spark: SparkSession, root: str) -> DataFrame:
    """The current-state units table, one row per unit key, committed atomically."""
    table = SnapshotTable(spark, fresh_dir(spark, "units_current"))
    table.commit(V.latest_unit_versions(_t(spark, root, _U)).sortWithinPartitions(*UNIT_KEY))
    return table.current()

# ------------------------------------------------------------- loading and jobs


def load_crash_tables(spark: SparkSession, root: str) -> DataFrame:
    return I.load_crash_tables(spark, root)


def charges_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Export unit_charges as CSV below the shared folder and read it back by name."""
    folder = fresh_dir(spark, "unit_charges_csv")
    I.export_table_csv(_t(spark, root, _C), folder, _C)
    return read_csv_table(spark, folder, _C).typed


def _job_config(spark: SparkSession, root: str, **extra) -> dict:
    return {"source_path": root, "source_format": "parquet",
            "destination_path": fresh_dir(spark, "analyses"), "mode": "overwrite", **extra}


def run_all_analyses(spark: SparkSession, root: str) -> DataFrame:
    return J.run_all(spark, _job_config(spark, root))


def run_configured_analysis(spark: SparkSession, root: str) -> DataFrame:
    """The configured analysis (id 10 by default) written and read back."""
    return J.run_configured(spark, _job_config(spark, root, analysis_id=10))


def crash_severity_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return R.crash_severity_by_hour(_t(spark, root, _U, *R.CALENDAR_COLUMNS))


def repeat_vin_charges(spark: SparkSession, root: str) -> DataFrame:
    return R.repeat_vin_charges(_t(spark, root, _U, *UNIT_KEY, "VIN"), _t(spark, root, _C, *UNIT_KEY))


def charge_offence_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.charge_offence_counts(_t(spark, root, _C, "CRASH_ID", "CHARGE"))


def late_row_impact(spark: SparkSession, root: str) -> DataFrame:
    """Answers 1 to 10 with and without rows loaded more than 30 days after the crash."""
    every = {t: _t(spark, root, t, *N.columns_used(t)) for t in (_P, _U, _C, _D)}
    first = stored(_t(spark, root, _U, "CRASH_ID", "CRASH_TS").groupBy("CRASH_ID").agg(F.min("CRASH_TS").alias("crashed")),
                   "first-reports")
    timed = {t: _t(spark, root, t, *{*N.columns_used(t), "CRASH_ID", "LOAD_TS"}) for t in every}
    return N.late_row_impact(every, {t: stored(N.on_time(rows, first), f"on-time-{t}") for t, rows in timed.items()})


def linked_crash_groups(spark: SparkSession, root: str) -> DataFrame:
    return H.linked_crash_groups(_t(spark, root, _U, "CRASH_ID", "VIN"))


def crash_month_revisions(spark: SparkSession, root: str) -> DataFrame:
    return H.crash_month_revisions(_t(spark, root, _U, *UNIT_KEY, "CRASH_TS", "LOAD_TS", "TOT_INJRY_CNT", "DEATH_CNT"))


def build_current_crash_tables(spark: SparkSession, root: str) -> DataFrame:
    """Current-state copies of all six tables, published together below the shared folder."""
    return P.build_current_tables(spark, root, fresh_dir(spark, "published-tables"))


def unit_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each unit with its span of validity, written and returned as stored."""
    return _written(spark, K.unit_history(_t(spark, root, _U)), "unit-history", UNIT_KEY)


def charges_with_unit_as_known(spark: SparkSession, root: str) -> DataFrame:
    return K.charges_with_unit_as_known(_t(spark, root, _C), _t(spark, root, _U, *UNIT_KEY, "LOAD_TS", *K.KNOWN_COLUMNS))


def severity_cube(spark: SparkSession, root: str) -> DataFrame:
    return K.severity_cube(_t(spark, root, _U, *UNIT_KEY, "LOAD_TS", "CRASH_TS", "UNIT_DESC_ID", "DEATH_CNT", "TOT_INJRY_CNT"))


def make_harm_ratios(spark: SparkSession, root: str) -> DataFrame:
    return K.make_harm_ratios(_t(spark, root, _U, *UNIT_KEY, "LOAD_TS", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VEH_MOD_YEAR",
                                 "DEATH_CNT", "TOT_INJRY_CNT"))


def report_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return K.report_delay_quantiles(spark, _t(spark, root, _U, "CRASH_TS", "LOAD_TS"))


def publish_anonymous_persons(spark: SparkSession, root: str) -> DataFrame:
    """Person records for public release, written below the shared folder."""
    return Y.publish_anonymous_persons(spark, _t(spark, root, _P, *Y.COLUMNS), fresh_dir(spark, "anonymous-persons"))


def project_monthly_figures(spark: SparkSession, root: str) -> DataFrame:
    return H.project_monthly_figures(_t(spark, root, _U, *UNIT_KEY, "CRASH_TS", "LOAD_TS", "TOT_INJRY_CNT", "DEATH_CNT"))


def frequent_label_sets(spark: SparkSession, root: str) -> DataFrame:
    """Circumstances that at least 5 % of the units with injured or killed people share."""
    return C.frequent_label_sets(_t(spark, root, _U, *UNIT_KEY, *C.UNIT_LABELS, "TOT_INJRY_CNT", "DEATH_CNT"),
                                 _t(spark, root, _P, *UNIT_KEY, *C.PERSON_LABELS))
