"""CSV source and sink: lossless round trips, binding by header name,
quarantine of unconvertible fields, save modes and result folders."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from crashlens.plans import jobs as J
from crashlens.plans.ingest import export_table_csv, load_crash_tables
from crashlens.schema import MissingColumnError, schema_of
from crashlens.sources.csv_files import bind_text_columns, read_csv_table, read_csv_text, write_csv
from tests.conftest import rows_of, sf_dir, table

UTC = dt.timezone.utc


def test_charges_round_trip_keeps_every_value(spark, scratch):
    # Made-up charge texts with the awkward characters a CSV file has to survive.
    texts = [None, "", "  padded  ", 'say "no"', "a,b", "en–dash nbsp é",
             "two\nlines", "\\N", "speeding 15 over"]
    ts = dt.datetime(2024, 2, 29, 23, 59, 59, 123456, tzinfo=UTC)
    rows = [{"CRASH_ID": i, "UNIT_NBR": 1, "PRSN_NBR": None, "CHARGE": t,
             "CITATION_NBR": None if i % 2 else "", "LOAD_TS": ts} for i, t in enumerate(texts)]
    charges = table(spark, "unit_charges", rows)
    folder = os.path.join(scratch, "charges csv")
    export_table_csv(charges, folder, "unit_charges")
    back = read_csv_table(spark, folder, "unit_charges")
    assert rows_of(back.typed) == rows_of(charges)
    assert back.quarantine.count() == 0


def test_binds_by_header_name_with_extra_and_reordered_columns(spark, scratch):
    df = spark.createDataFrame([("x", "NONE", 7, "2024-01-01T00:00:00.000001Z")],
                               "EXTRA string, DAMAGED_PROPERTY string, CRASH_ID long, LOAD_TS string")
    write_csv(df, os.path.join(scratch, "d"))
    back = read_csv_table(spark, os.path.join(scratch, "d"), "crash_damages").typed
    assert back.columns == ["CRASH_ID", "DAMAGED_PROPERTY", "LOAD_TS"]
    assert rows_of(back) == [(7, "NONE", dt.datetime(2024, 1, 1, 0, 0, 0, 1))]


def test_each_file_is_bound_by_its_own_header(spark, scratch):
    folder = os.path.join(scratch, "two exports")
    os.mkdir(folder)
    # Made-up exports of one table whose columns are in different order.
    for name, text in {"a.csv": "CRASH_ID,DAMAGED_PROPERTY,LOAD_TS\n1,FENCE,2024-01-01T00:00:00Z\n",
                       "b.csv": "LOAD_TS,NOTE,CRASH_ID,DAMAGED_PROPERTY\n2024-01-02 00:00:00,x,2,\"two\nlines\"\n",
                       "c.csv": "CRASH_ID,DAMAGED_PROPERTY,LOAD_TS\n3,,2024-01-03T00:00:00Z\n"}.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    load = read_csv_table(spark, folder, "crash_damages")
    assert sorted(rows_of(load.typed)) == [(1, "FENCE", dt.datetime(2024, 1, 1)), (2, "two\nlines", dt.datetime(2024, 1, 2)),
                                           (3, None, dt.datetime(2024, 1, 3))]
    assert load.quarantine.count() == 0
    with open(os.path.join(folder, "d.csv"), "w", encoding="utf-8") as fh:
        fh.write("CRASH_ID,LOAD_TS\n4,2024-01-04T00:00:00Z\n")
    with pytest.raises(MissingColumnError, match="crash_damages.*DAMAGED_PROPERTY.*d.csv"):
        read_csv_table(spark, folder, "crash_damages")


def test_bad_numbers_are_quarantined_not_raised(spark, scratch):
    # Deliberately broken numeric and timestamp fields, made up for the test.
    df = spark.createDataFrame([("12", "NONE", ""), ("abc", "FENCE", "not a time")],
                               "CRASH_ID string, DAMAGED_PROPERTY string, LOAD_TS string")
    write_csv(df, os.path.join(scratch, "d"))
    load = read_csv_table(spark, os.path.join(scratch, "d"), "crash_damages")
    assert rows_of(load.typed.select("CRASH_ID", "DAMAGED_PROPERTY")) == [(12, "NONE"), (None, "FENCE")]
    bad = rows_of(load.quarantine.select("DAMAGED_PROPERTY", "rejected"))
    assert bad == [("FENCE", {"CRASH_ID": "abc", "LOAD_TS": "not a time"})]


def test_missing_csv_column_is_named(spark, scratch):
    df = spark.createDataFrame([(1, "NONE")], "CRASH_ID long, DAMAGED_PROPERTY string")
    write_csv(df, os.path.join(scratch, "d"))
    with pytest.raises(MissingColumnError, match="crash_damages.*LOAD_TS"):
        read_csv_table(spark, os.path.join(scratch, "d"), "crash_damages")


@pytest.mark.parametrize("mode,factor,fails", [("overwrite", 1, False), ("append", 2, False),
                                               ("ignore", 1, False), ("error", 1, True)])
def test_save_modes(spark, scratch, mode, factor, fails):
    df = spark.range(5).selectExpr("id AS CRASH_ID")
    folder = os.path.join(scratch, mode)
    write_csv(df, folder)
    if fails:
        with pytest.raises(AnalysisException):
            write_csv(df, folder, mode=mode)
    else:
        write_csv(df, folder, mode=mode)
    assert read_csv_text(spark, folder).count() == 5 * factor


@pytest.mark.parametrize("kind,values", [("string", [None, "", "\\N", "\\", "\\\\x", " a ", None]), ("int", [None, 3])])
def test_one_column_keeps_its_nulls(spark, scratch, kind, values):
    df = spark.createDataFrame([(v,) for v in values], f"make {kind}")
    write_csv(df, os.path.join(scratch, "one"))
    back = read_csv_text(spark, os.path.join(scratch, "one"))
    assert rows_of(back.select(back.make.cast(kind))) == rows_of(df)


def test_a_null_among_the_top_makes_is_written_and_counted(spark, scratch):
    makes = [None, None, "FORD"]
    keys = [{"CRASH_ID": i, "UNIT_NBR": 1} for i in range(3)]
    for name, rows in {"crash_units": [{**k, "VEH_MAKE_ID": m, "VEH_COLOR_ID": "WHI", "VEH_LIC_STATE_ID": "Pellanmor"}
                                       for k, m in zip(keys, makes)],
                       "unit_charges": [{**k, "CHARGE": "SPEEDING"} for k in keys],
                       "crash_persons": [{**k, "DRVR_LIC_CLS_ID": "CLASS C"} for k in keys]}.items():
        table(spark, name, rows).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    config = {"source_path": scratch, "destination_path": os.path.join(scratch, "out"), "analysis_id": 10}
    assert rows_of(J.written_result(spark, config, 10)) == [("FORD",), (None,)]
    assert J.run_all(spark, config, [10]).first().row_count == 2


def test_empty_result_writes_header_only_file(spark, scratch):
    df = spark.range(0).selectExpr("id AS CRASH_ID", "id AS total_deaths")
    write_csv(df, os.path.join(scratch, "empty"))
    files = glob.glob(os.path.join(scratch, "empty", "*.csv"))
    assert len(files) == 1
    assert open(files[0], encoding="utf-8").read().strip() == "CRASH_ID,total_deaths"


def test_run_all_writes_one_file_per_analysis(spark, scratch):
    config = {"source_path": sf_dir("sf0.001"), "destination_path": scratch, "mode": "overwrite"}
    summary = {r.analysis_id: r.row_count for r in J.run_all(spark, config).collect()}
    assert sorted(summary) == list(range(1, 11))
    for i in range(1, 11):
        assert len(glob.glob(os.path.join(scratch, f"Analysis {i}", "part-*.csv"))) == 1
    again = {r.analysis_id: r.row_count for r in J.run_all(spark, config).collect()}
    assert again == summary
    header = open(glob.glob(os.path.join(scratch, "Analysis 6", "part-*.csv"))[0]).readline()
    assert header.strip() == "VEH_MAKE_ID,Total_injury_count,rank"


def test_configured_threshold_and_missing_table_fails(spark, scratch):
    config = {"source_path": sf_dir("sf0.001"), "destination_path": scratch, "analysis_id": 1,
              "analyses": {"1": {"threshold": 5}}}
    assert J.run_configured(spark, config).count() == 0
    bad = {**config, "source_path": scratch}
    with pytest.raises(AnalysisException):
        J.run_configured(spark, bad)


def test_load_checks_declared_types(spark, scratch):
    units = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "crash_units.parquet"))
    for t in ["crash_persons", "unit_charges", "crash_damages", "driver_endorsements",
              "driver_restrictions"]:
        src = spark.read.parquet(os.path.join(sf_dir("sf0.001"), f"{t}.parquet"))
        src.write.parquet(os.path.join(scratch, f"{t}.parquet"))
    units.withColumn("UNIT_NBR", units.UNIT_NBR.cast("string")).write.parquet(
        os.path.join(scratch, "crash_units.parquet"))
    with pytest.raises(MissingColumnError, match="crash_units.*UNIT_NBR"):
        load_crash_tables(spark, scratch).collect()


def test_command_line_job_writes_results_and_fails_loudly(scratch):
    import json
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    good = os.path.join(scratch, "good.json")
    with open(good, "w", encoding="utf-8") as fh:
        json.dump({"source_path": sf_dir("sf0.001"), "destination_path": os.path.join(scratch, "out"),
                   "analysis_id": 9}, fh)
    bad = os.path.join(scratch, "bad.json")
    with open(bad, "w", encoding="utf-8") as fh:
        json.dump({"source_path": os.path.join(scratch, "no tables here"),
                   "destination_path": os.path.join(scratch, "out2"), "analysis_id": 9}, fh)
    env = {**os.environ, "PYTHONPATH": repo}
    ok = subprocess.run([sys.executable, "-m", "crashlens.plans.jobs", good], cwd=repo, env=env,
                        capture_output=True, timeout=600)
    assert ok.returncode == 0
    lines = open(glob.glob(os.path.join(scratch, "out", "Analysis 9", "*.csv"))[0]).read().split()
    assert lines[0] == "count" and lines[1].isdigit()
    failed = subprocess.run([sys.executable, "-m", "crashlens.plans.jobs", bad], cwd=repo, env=env,
                            capture_output=True, timeout=600)
    assert failed.returncode == 1


def test_analyses_read_csv_tables_like_parquet(spark, scratch):
    from crashlens.plans.ingest import export_table_csv
    from crashlens.sources.tables import read_table

    root = sf_dir("sf0.001")
    for t in ["crash_units", "crash_persons", "unit_charges", "crash_damages"]:
        export_table_csv(read_table(spark, root, t), os.path.join(scratch, f"{t}.csv"), t)
    for analysis_id in range(1, 11):
        from_csv = J.compute_analysis(spark, scratch, analysis_id, fmt="csv")
        from_parquet = J.compute_analysis(spark, root, analysis_id)
        assert rows_of(from_csv) == rows_of(from_parquet), analysis_id


def test_csv_round_trip_keeps_generated_texts(spark, scratch):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    # Generated texts, made up for the test: quotes, separators, line breaks,
    # surrounding spaces, empty strings and non-ASCII letters.
    alphabet = st.sampled_from(list('ab Z09,"\'\n\r;\t–é \\'))
    texts = st.lists(st.one_of(st.none(), st.text(alphabet, max_size=12)), min_size=1, max_size=12)
    runs = []

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(values=texts)
    def round_trip(values):
        rows = [{"CRASH_ID": i, "DAMAGED_PROPERTY": v,
                 "LOAD_TS": dt.datetime(2024, 1, 1, 0, 0, 0, i, tzinfo=UTC)} for i, v in enumerate(values)]
        damages = table(spark, "crash_damages", rows)
        folder = os.path.join(scratch, f"r{len(runs)}")
        runs.append(folder)
        export_table_csv(damages, folder, "crash_damages")
        back = read_csv_table(spark, folder, "crash_damages")
        assert rows_of(back.typed) == rows_of(damages)
        assert back.quarantine.count() == 0

    round_trip()


def test_each_field_is_converted_once(spark):
    names = schema_of("unit_charges").fieldNames()
    # Made up for the test, with numbers and times that are none.
    rows = [("7", "x1", " ", "theft", "", "soon"), (None, "2", "", None, "x", "2024-05-01 10:00:00"), (" 8 ", None, "3", "x", None, None)]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in names))
    flagged = bind_text_columns(raw, "unit_charges").flagged
    got = flagged.withColumn("LOAD_TS", F.col("LOAD_TS").cast("string")).collect()
    assert [tuple(r) for r in got] == [(7, None, None, "theft", "", None, {"UNIT_NBR": "x1", "LOAD_TS": "soon"}),
                                       (None, 2, None, None, "x", "2024-05-01 10:00:00", None), (8, None, 3, "x", None, None, None)]
    plan = flagged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_cast(") == 4  # one for each column that isn't text
