"""Frequent sets of labels against counting every subset. All rows are made up."""

import datetime as dt
import itertools
import random

import pytest

from crashlens.plans.circumstances import PERSON_LABELS, UNIT_LABELS, frequent_label_sets
from tests.conftest import table

T0 = dt.datetime(2024, 1, 1)


def brute_force(units, persons, min_percent):
    labels, harmful = {}, set()
    for row in units:
        key = row["CRASH_ID"], row["UNIT_NBR"]
        labels.setdefault(key, set())
        if (row.get("TOT_INJRY_CNT") or 0) > 0 or (row.get("DEATH_CNT") or 0) > 0:
            harmful.add(key)
    for row in [*units, *persons]:
        key = row["CRASH_ID"], row["UNIT_NBR"]
        if key in labels:
            labels[key] |= {f"{c}={row[c]}" for c in [*UNIT_LABELS, *PERSON_LABELS] if row.get(c) is not None}
    counts = {}
    for key, own in labels.items():
        for size in range(2, len(own) + 1):
            for found in itertools.combinations(sorted(own), size):
                hurt, n = counts.get(found, (0, 0))
                counts[found] = hurt + (key in harmful), n + 1
    return {(s, *c) for s, c in counts.items() if c[0] and c[0] * 100 >= min_percent * len(harmful)}


@pytest.mark.parametrize("min_percent", [5, 20, 100])
def test_sets_equal_counting_all_subsets(spark, min_percent):
    draw = random.Random(3)

    def some(columns):
        return {c: draw.choice(["é", "A", "A", "b=1", None]) for c in columns}

    units = [{"CRASH_ID": draw.randrange(25), "UNIT_NBR": draw.choice([1, 2]), "CRASH_TS": T0, "LOAD_TS": T0,
              "TOT_INJRY_CNT": draw.choice([None, 0, 0, 2]), "DEATH_CNT": draw.choice([None, 0, 0, 0, 1]),
              **some(UNIT_LABELS[1:])} for _ in range(45)]
    persons = [{"CRASH_ID": draw.randrange(27), "UNIT_NBR": draw.choice([1, 2, None]), "PRSN_NBR": 1, "LOAD_TS": T0,
                **some(PERSON_LABELS[:3])} for _ in range(40)]
    got = frequent_label_sets(table(spark, "crash_units", units + units[:9]), table(spark, "crash_persons", persons * 2), min_percent)
    rows = [(tuple(r["labels"]), r["harmful_units"], r["units"]) for r in got.collect()]
    assert set(rows) == brute_force(units, persons, min_percent) and len(set(rows)) == len(rows)


def test_without_harm_there_are_no_sets(spark):
    unit = {"CRASH_ID": 1, "UNIT_NBR": 1, "CRASH_TS": T0, "LOAD_TS": T0, "VEH_HNR_FL": "Y", "UNIT_DESC_ID": "A"}
    no_persons = table(spark, "crash_persons", [])
    for rows in ([], [unit]):
        got = frequent_label_sets(table(spark, "crash_units", rows), no_persons)
        assert got.collect() == [] and got.columns == ["labels", "harmful_units", "units"]
    with pytest.raises(ValueError, match="min_percent"):
        frequent_label_sets(table(spark, "crash_units", []), no_persons, 0)
