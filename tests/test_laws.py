"""Relationships that must hold between related jobs on any input."""

import pytest
from pyspark.sql import functions as F

from crashlens import queries as q
from crashlens.plans import analyses as A
from crashlens.sources.tables import read_table
from tests.conftest import sf_dir


def _one(df):
    return df.first()[0]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return sf_dir(request.param)


def test_counts_never_exceed_their_broader_analysis(spark, root):
    assert _one(q.two_wheelers_charged_count(spark, root)) <= _one(q.two_wheeler_count(spark, root))
    assert _one(q.hit_and_run_licensed_vehicles(spark, root)) <= _one(
        q.licensed_hit_and_run_count(spark, root))


def test_male_fatality_count_equals_rows_at_threshold_two(spark, root):
    persons = read_table(spark, root, "crash_persons", ["CRASH_ID", "PRSN_GNDR_ID", "DEATH_CNT"])
    assert _one(q.male_fatality_crash_count(spark, root)) == A.male_fatality_crashes(persons, 2).count()
    sizes = [A.male_fatality_crashes(persons, t).count() for t in (0, 1, 2, 3)]
    assert sizes == sorted(sizes, reverse=True)


def test_severe_damage_ids_match_their_count(spark, root):
    assert q.severe_damage_crash_ids(spark, root).count() == _one(q.insured_severe_damage_count(spark, root))


def test_licence_class_breakdown_sums_to_analysis_four(spark, root):
    valid = (q.hit_and_run_licence_classes(spark, root).where("counted_as_valid")
             .agg(F.coalesce(F.sum("persons"), F.lit(0))))
    assert _one(valid) == _one(q.licensed_hit_and_run_count(spark, root))


def test_top_ethnicity_rows_are_the_largest_counts(spark, root):
    counts = q.body_style_ethnicity_counts(spark, root)
    best = counts.groupBy("VEH_BODY_STYL_ID").agg(F.max("count").alias("count"))
    expected = counts.join(best, ["VEH_BODY_STYL_ID", "count"]).select(
        "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "count")
    got = q.top_ethnicity_by_body_style(spark, root)
    assert sorted(got.collect()) == sorted(expected.collect())


def test_latest_versions_one_row_per_key(spark, root):
    latest = q.latest_unit_versions(spark, root)
    units = read_table(spark, root, "crash_units", ["CRASH_ID", "UNIT_NBR"])
    assert latest.count() == units.distinct().count()


def test_validation_splits_every_row(spark, root):
    for r in q.validate_crash_tables(spark, root).collect():
        total = read_table(spark, root, r.table_name, ["CRASH_ID"]).count()
        assert r.accepted_rows + r.quarantined_rows == total


def test_conflicts_and_dedupe_agree(spark, root):
    units = read_table(spark, root, "crash_units")
    conflicts = q.unit_key_conflicts(spark, root).agg(
        F.coalesce(F.sum(F.col("row_count") - F.col("versions")), F.lit(0)))
    assert units.count() - q.dedupe_units(spark, root).count() == _one(conflicts)
