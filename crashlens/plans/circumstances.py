"""Circumstances that occur together when people are hurt."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.schema import UNIT_KEY
from crashlens.sources.tables import stored

UNIT_LABELS = ["UNIT_DESC_ID", "VEH_BODY_STYL_ID", "CONTRIB_FACTR_1_ID", "VEH_HNR_FL"]
PERSON_LABELS = ["PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_AIRBAG_ID", "PRSN_HELMET_ID", "PRSN_REST_ID", "PRSN_ALC_RSLT_ID"]


def _counted(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("harmful_units").alias("harmful_units"), F.sum("units").alias("units"))


def _labels(columns: list[str]) -> Column:
    """All values of the columns within a group, each with its column's name."""
    def named(column: str) -> Column:
        return F.transform(F.collect_set(column), lambda value: F.concat(F.lit(f"{column}="), value))

    return F.flatten(F.array(*map(named, columns)))


def label_profiles(units: DataFrame, persons: DataFrame) -> DataFrame:
    """How many units have exactly the same labels, and how many of these did harm."""
    harm = F.coalesce(F.greatest("TOT_INJRY_CNT", "DEATH_CNT") > 0, F.lit(False))
    of_units = units.groupBy(*UNIT_KEY).agg(F.max(harm.cast("int")).alias("harmful"), _labels(UNIT_LABELS).alias("own"))
    of_persons = persons.groupBy(*UNIT_KEY).agg(_labels(PERSON_LABELS).alias("others"))
    labels = F.array_sort(F.concat("own", F.coalesce("others", F.array().cast("array<string>"))))
    return (of_units.join(of_persons, UNIT_KEY, "left").groupBy(labels.alias("labels"))
            .agg(F.sum("harmful").alias("harmful_units"), F.count(F.lit(1)).alias("units")))


def frequent_label_sets(units: DataFrame, persons: DataFrame, min_percent: int = 5) -> DataFrame:
    """Sets of two or more labels that at least ``min_percent`` of all harmful units have.

    ``harmful_units`` and ``units`` count those with every label of a set. Sets grow by
    one label at a time, in order, and only frequent ones grow further. Units are
    counted per combination of labels first; after each step, what is left of
    them is merged again where the set and the labels that may follow are the same.
    Without harmful units there are no sets.
    """
    if not 0 < min_percent <= 100:
        raise ValueError(f"min_percent must be above 0 and at most 100, not {min_percent}")
    profiles = stored(label_profiles(units, persons), "label-profiles")
    total = profiles.agg(F.sum("harmful_units")).first()[0] or 0
    frequent = (F.col("harmful_units") > 0) & (F.col("harmful_units") * 100 >= min_percent * total)
    # A unit has few labels, so no more than 100 / min_percent times as many are frequent.
    by_label = _counted(profiles.select(F.explode("labels").alias("label"), "harmful_units", "units"), "label")
    single = [r["label"] for r in by_label.where(frequent).collect()]
    may_follow = F.filter("labels", lambda label: label.isin(single))
    open_sets = profiles.select(F.array().cast("array<string>").alias("labels"), may_follow.alias("rest"), "harmful_units", "units")
    levels = []
    while True:
        grown = (open_sets.select("labels", "rest", F.posexplode("rest").alias("at", "label"), "harmful_units", "units")
                 .select(F.array_append("labels", F.col("label")).alias("labels"),
                         F.expr("slice(rest, at + 2, size(rest))").alias("rest"), "harmful_units", "units"))
        grown = stored(_counted(grown, "labels", "rest"), "grown-label-sets")
        level = stored(_counted(grown, "labels").where(frequent), "frequent-label-sets")
        levels.append(level)
        if level.isEmpty():
            break
        open_sets = grown.where(F.size("rest") > 0).join(level.select("labels"), "labels", "left_semi")
    return reduce(DataFrame.unionByName, levels).where(F.size("labels") > 1)
