"""Batch jobs: run one configured analysis, or all ten, from a folder of tables
into one CSV result folder per analysis.

Configuration (a dict, or a JSON file for the command line)::

    {
      "source_path": "<folder with the tables>",
      "source_format": "parquet",            # or "csv"
      "destination_path": "<output root>",
      "mode": "overwrite",                   # Spark save mode
      "analysis_id": 10,                     # for run_configured
      "multi_line": true,                    # CSV only: values may hold line breaks
      "analyses": {"1": {"threshold": 1,     # optional per-id overrides
                         "tables": {"crash_persons": "<path of its input>"}}}
    }

Each analysis reads only its own tables and only the columns it uses, and
writes ``<destination_path>/Analysis <id>/`` as one CSV part file with a
header. Errors propagate: a failed analysis fails the job (and the command
line exits non-zero) instead of being logged and skipped.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans import analyses as A
from crashlens.plans.concurrency import map_concurrently
from crashlens.sources.csv_files import read_csv_text, union_all, write_csv
from crashlens.sources.tables import read_table

log = logging.getLogger("crashlens.jobs")


@dataclass(frozen=True)
class AnalysisSpec:
    analysis_id: int
    name: str
    app_name: str
    # Table name -> columns the analysis reads, in the order the function takes the tables.
    inputs: dict[str, list[str]]
    compute: Callable[..., DataFrame]
    params: dict = field(default_factory=dict)
    # True when the result has a fixed bound (a count or a top-k); results
    # that grow with the input are written through a shuffle to one file.
    small_result: bool = True


_PERSONS, _UNITS, _CHARGES, _DAMAGES = "crash_persons", "crash_units", "unit_charges", "crash_damages"

ANALYSES: dict[int, AnalysisSpec] = {s.analysis_id: s for s in [
    AnalysisSpec(1, "male_fatality_crashes", "Analysis_1_male_fatality_crashes",
                 {_PERSONS: ["CRASH_ID", "PRSN_GNDR_ID", "DEATH_CNT"]},
                 A.male_fatality_crashes, {"threshold": 1}, small_result=False),
    AnalysisSpec(2, "two_wheeler_count", "Analysis_2_two_wheeler_count",
                 {_UNITS: ["VIN", "VEH_BODY_STYL_ID"]}, A.two_wheeler_count),
    AnalysisSpec(3, "fatal_no_airbag_makes", "Analysis_3_fatal_no_airbag_makes",
                 {_PERSONS: ["CRASH_ID", "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_AIRBAG_ID"],
                  _UNITS: ["CRASH_ID", "VEH_MAKE_ID", "DEATH_CNT"]}, A.fatal_no_airbag_makes),
    AnalysisSpec(4, "licensed_hit_and_run_count", "Analysis_4_licensed_hit_and_run_count",
                 {_PERSONS: ["CRASH_ID", "DRVR_LIC_CLS_ID"], _UNITS: ["CRASH_ID", "VEH_HNR_FL"]},
                 A.licensed_hit_and_run_count),
    AnalysisSpec(5, "top_non_female_state", "Analysis_5_top_non_female_state",
                 {_PERSONS: ["PRSN_GNDR_ID", "DRVR_LIC_STATE_ID"]}, A.top_non_female_state),
    AnalysisSpec(6, "injury_makes_rank_3_to_5", "Analysis_6_injury_makes_rank_3_to_5",
                 {_UNITS: ["VEH_MAKE_ID", "TOT_INJRY_CNT"]}, A.injury_makes_rank_3_to_5),
    AnalysisSpec(7, "top_ethnicity_by_body_style", "Analysis_7_top_ethnicity_by_body_style",
                 {_PERSONS: ["CRASH_ID", "UNIT_NBR", "PRSN_ETHNICITY_ID"],
                  _UNITS: ["CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID"]},
                 A.top_ethnicity_by_body_style, small_result=False),
    AnalysisSpec(8, "top_alcohol_zips", "Analysis_8_top_alcohol_zips",
                 {_PERSONS: ["PRSN_ALC_RSLT_ID", "DRVR_ZIP"]}, A.top_alcohol_zips),
    AnalysisSpec(9, "insured_severe_damage_count", "Analysis_9_insured_severe_damage_count",
                 {_UNITS: ["CRASH_ID", "UNIT_NBR", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"],
                  _CHARGES: ["CRASH_ID", "UNIT_NBR", "CHARGE"], _DAMAGES: ["CRASH_ID"]},
                 A.insured_severe_damage_count),
    AnalysisSpec(10, "top_speeding_makes", "Analysis_10_top_speeding_makes",
                 {_CHARGES: ["CRASH_ID", "UNIT_NBR", "CHARGE"],
                  _UNITS: ["CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID"],
                  _PERSONS: ["CRASH_ID", "UNIT_NBR", "DRVR_LIC_CLS_ID"]},
                 A.top_speeding_makes),
]}


def result_folder(destination: str, analysis_id: int) -> str:
    return f"{destination.rstrip('/')}/Analysis {analysis_id}"


def compute_analysis(spark: SparkSession, source: str, analysis_id: int,
                     fmt: str = "parquet", overrides: dict | None = None,
                     tables: dict[str, str] | None = None, multi_line: bool = True) -> DataFrame:
    """The lazy result of one analysis over the tables in ``source``, or at the paths in ``tables``."""
    spec = ANALYSES[int(analysis_id)]
    tables = tables or {}
    if unknown := sorted(set(tables) - set(spec.inputs)) + sorted(set(overrides or {}) - set(spec.params)):
        raise ValueError(f"analysis {analysis_id} has no setting or table {', '.join(unknown)}")
    frames = [read_table(spark, source, t, cols, fmt, path=tables.get(t), multi_line=multi_line)
              for t, cols in spec.inputs.items()]
    params = {**spec.params, **(overrides or {})}
    return spec.compute(*frames, **params)


def configured_result(spark: SparkSession, config: dict, analysis_id: int) -> DataFrame:
    """The lazy result of one analysis with the inputs and parameters of the configuration."""
    overrides = (config.get("analyses") or {}).get(str(analysis_id), {})
    params = {k: v for k, v in overrides.items() if k not in ("app_name", "tables")}
    return compute_analysis(spark, config["source_path"], analysis_id,
                            config.get("source_format", "parquet"), params, overrides.get("tables"),
                            config.get("multi_line", True))


def run_analysis(spark: SparkSession, config: dict, analysis_id: int, result: DataFrame | None = None) -> str:
    """Compute one analysis (or take its lazy ``result``) and write it as one CSV file; returns the folder."""
    result = configured_result(spark, config, analysis_id) if result is None else result
    folder = result_folder(config["destination_path"], analysis_id)
    write_csv(result, folder, mode=config.get("mode", "overwrite"), single_file=True,
              small_result=ANALYSES[int(analysis_id)].small_result)
    log.info("analysis %s written to %s", analysis_id, folder)
    return folder


def written_result(spark: SparkSession, config: dict, analysis_id: int) -> DataFrame:
    """Run one analysis and return the rows it wrote, in the types it computed."""
    result = configured_result(spark, config, analysis_id)
    rows = read_csv_text(spark, run_analysis(spark, config, analysis_id, result), header=result.columns)
    return rows.select(*(F.col(f.name).cast(f.dataType) for f in result.schema))


def written_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return read_csv_text(spark, folder).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def run_all(spark: SparkSession, config: dict, ids: list[int] | None = None,
            parallel: int = 4) -> DataFrame:
    """Run analyses 1 to 10 (or ``ids``) and report the rows each one wrote.

    The analyses are independent, so up to ``parallel`` of them are submitted
    at once from driver threads; Spark schedules their jobs side by side. If
    any analysis fails, the run fails with its error.
    """
    chosen = ids or sorted(ANALYSES)
    folders = map_concurrently(lambda i: run_analysis(spark, config, i), chosen, parallel)
    rows = []
    for analysis_id, folder in zip(chosen, folders):
        rows.append(written_row_count(spark, folder).select(
            F.lit(analysis_id).cast("int").alias("analysis_id"),
            F.lit(f"Analysis {analysis_id}").alias("folder"), "row_count"))
    return union_all(rows)


def run_configured(spark: SparkSession, config: dict) -> DataFrame:
    """Run the single analysis named by ``config['analysis_id']``; returns its written rows."""
    analysis_id = int(config["analysis_id"])
    folder = run_analysis(spark, config, analysis_id)
    return read_csv_text(spark, folder)


def app_name(config: dict) -> str:
    analysis_id = config.get("analysis_id")
    if analysis_id is None:
        return "crashlens_all_analyses"
    overrides = (config.get("analyses") or {}).get(str(analysis_id), {})
    return overrides.get("app_name", ANALYSES[int(analysis_id)].app_name)


def main(argv: list[str] | None = None) -> int:
    """Command line: ``spark-submit -m crashlens.plans.jobs config.json [--all]``."""
    from crashlens.session import build_session

    parser = argparse.ArgumentParser(prog="crashlens", description="Run crash analyses into CSV result folders.")
    parser.add_argument("config", help="JSON configuration file")
    parser.add_argument("--all", action="store_true", help="run analyses 1 to 10")
    args = parser.parse_args(argv)
    with open(args.config, encoding="utf-8") as fh:
        config = json.load(fh)
    logging.basicConfig(level=logging.INFO)
    spark = build_session(app_name({} if args.all else config))
    try:
        if args.all:
            run_all(spark, config).show(truncate=False)
        else:
            run_configured(spark, config)
    except Exception:
        log.exception("analysis failed")
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())


# What run_all reports: the row count of every analysis, stated with the
# analyses' own SQL.
RUN_ALL_ANALYSES_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS analysis_id, 'Analysis {i}' AS folder, "
    f"CAST((SELECT COUNT(*) FROM ({sql})) AS BIGINT) AS row_count"
    for i, sql in enumerate([
        A.MALE_FATALITY_CRASHES_SQL, A.TWO_WHEELER_COUNT_SQL, A.FATAL_NO_AIRBAG_MAKES_SQL,
        A.LICENSED_HIT_AND_RUN_COUNT_SQL, A.TOP_NON_FEMALE_STATE_SQL,
        A.INJURY_MAKES_RANK_3_TO_5_SQL, A.TOP_ETHNICITY_BY_BODY_STYLE_SQL,
        A.TOP_ALCOHOL_ZIPS_SQL, A.INSURED_SEVERE_DAMAGE_COUNT_SQL, A.TOP_SPEEDING_MAKES_SQL],
        start=1))

# The configured analysis is analysis 10, read back from its CSV file as text.
RUN_CONFIGURED_ANALYSIS_SQL = A.TOP_SPEEDING_MAKES_SQL
