"""Repeated rows and row versions of crash_units.

Units arrive more than once: exact repeats, and later versions of a unit
(same CRASH_ID and UNIT_NBR, some values changed, later LOAD_TS). These jobs
remove repeats, pick the current version of each unit, and merge newly
arrived rows into a stored current-state table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.snapshots import SnapshotTable
from crashlens.schema import CRASH_UNITS, UNIT_KEY
from crashlens.sources.tables import dealt_by

UNIT_COLUMNS = CRASH_UNITS.fieldNames()


def dedupe_units(units: DataFrame) -> DataFrame:
    """One row per distinct unit row over all columns (NULL equals NULL)."""
    return units.select(*UNIT_COLUMNS).dropDuplicates()


DEDUPE_UNITS_SQL = "SELECT DISTINCT * FROM crash_units"


def latest_by_key(df: DataFrame, keys: list[str], order_col: str,
                  prefer: str | None = None) -> DataFrame:
    """The row with the greatest ``order_col`` per key, all columns kept.

    Written as ``max(struct(order_col, [prefer,] other columns))`` per key: an
    aggregation with map-side partial aggregation, so a key with very many
    rows is reduced in every task before the shuffle instead of being sorted
    in one window partition. Ties on ``order_col`` are broken by ``prefer``
    (larger wins) and then by the remaining values, so the pick is deterministic.
    """
    rest = [c for c in df.columns if c not in keys and c != order_col and c != prefer]
    lead = [order_col] + ([prefer] if prefer else [])
    best = F.max(F.struct(*[F.col(c) for c in lead + rest])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in lead + rest])


def latest_unit_versions(units: DataFrame) -> DataFrame:
    """Current state of each unit: its most recently loaded row (all 20 columns)."""
    return latest_by_key(units.select(*UNIT_COLUMNS), UNIT_KEY, "LOAD_TS").select(*UNIT_COLUMNS)


# Order that picks the same row as latest_by_key: latest LOAD_TS, then the
# greatest remaining values in column order, NULL being the smallest.
LATEST_UNIT_ORDER_SQL = "LOAD_TS DESC, " + ", ".join(
    f"{c} DESC NULLS LAST" for c in UNIT_COLUMNS if c not in (*UNIT_KEY, "LOAD_TS"))

LATEST_UNIT_VERSIONS_SQL = f"""
SELECT * FROM crash_units
QUALIFY ROW_NUMBER() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY {LATEST_UNIT_ORDER_SQL}) = 1
"""


def merge_latest(target: DataFrame, changes: DataFrame, keys: list[str],
                 order_col: str, rows: int | None = None) -> DataFrame:
    """Upsert ``changes`` into ``target`` by ``keys``.

    A new key is inserted; an existing key is replaced by the change with the
    greatest ``order_col`` only when that is strictly later than the target's
    row; on a tie the target row stays. Merging the same changes twice gives
    the same table. If the changes have one row per key, the number of ``rows`` in
    the target may be given; large tables are then merged in more tasks.
    """
    cols = target.columns
    both = (target.select(*cols, F.lit(1).alias("_from_target"))
            .unionByName(changes.select(*cols, F.lit(0).alias("_from_target"))))
    if rows is not None:
        both = dealt_by(both, keys, rows)
    return latest_by_key(both, keys, order_col, prefer="_from_target").select(*cols)


def merge_units_upsert(spark: SparkSession, table_path: str, changes: DataFrame) -> DataFrame:
    """Merge arrived unit rows into the stored current-state table at ``table_path``.

    The stored table is a SnapshotTable: the merge writes a complete new
    version and readers only ever see committed versions, so a stop during the
    merge leaves the previous version in place. Returns the committed result.
    """
    table = SnapshotTable(spark, table_path)
    merged = merge_latest(table.current(), changes.select(*UNIT_COLUMNS), UNIT_KEY, "LOAD_TS")
    table.commit(merged)
    return table.current()
