"""Loading the crash tables: schema checks, CSV ingest and CSV export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.concurrency import map_concurrently
from crashlens.schema import SCHEMAS, schema_of
from crashlens.sources.csv_files import CsvLoad, read_csv_table, union_all, write_csv
from crashlens.sources.tables import delivered_columns, read_table


def load_crash_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Read all six tables with their declared schemas and report their size.

    A declared column that is missing or delivered with another type fails
    the load, naming table and column. One row per table: table_name,
    row_count (repeated rows included), column_count (columns as delivered, undeclared ones too).
    """
    rows = []
    for table in SCHEMAS:
        df = read_table(spark, root, table, None, fmt, strict_types=True)
        rows.append(df.agg(F.lit(table).alias("table_name"),
                           F.count(F.lit(1)).alias("row_count"),
                           F.lit(len(delivered_columns(spark, root, table, fmt))).cast("int").alias("column_count")))
    return union_all(rows)


def export_table_csv(df: DataFrame, path: str, table: str, mode: str = "errorifexists") -> None:
    """Write a crash table as CSV with a header, in as many files as it has partitions."""
    write_csv(df.select(*schema_of(table).fieldNames()), path, mode=mode, single_file=False)


def ingest_csv_table(spark: SparkSession, path: str, table: str) -> CsvLoad:
    """Read a CSV export of ``table`` into its declared types, by header name.

    Returns the typed rows and the quarantine of rows whose numeric or
    timestamp fields did not convert (those fields are NULL in the typed rows).
    """
    return read_csv_table(spark, path, table)


@dataclass
class IngestedTable:
    """An ingested CSV table: its typed rows, and the rows with fields that did not convert."""

    typed: DataFrame
    quarantine: DataFrame


def ingest_csv_tables(spark: SparkSession, folder_by_table: dict[str, str],
                      out_root: str | None = None) -> dict[str, IngestedTable]:
    """Ingest several CSV exports; with ``out_root`` write the typed tables.

    Each table is parsed once and written once, to ``<out_root>/<table>.parquet``:
    the declared columns plus ``rejected``, the raw text of the fields that did
    not convert. The typed table is that table's declared columns, and the
    quarantine is its rows with a ``rejected`` entry, so no second pass over
    the text and no cached copy is needed. Without ``out_root`` the result is lazy.
    """

    def ingest(item: tuple[str, str]) -> IngestedTable:
        table, folder = item
        load = ingest_csv_table(spark, folder, table)
        if out_root is not None:
            path = f"{out_root}/{table}.parquet"
            load.flagged.write.mode("errorifexists").parquet(path)
            load = CsvLoad(table, spark.read.schema(load.flagged.schema).parquet(path))
        return IngestedTable(load.typed, load.quarantine)

    items = list(folder_by_table.items())
    return dict(zip([t for t, _ in items], map_concurrently(ingest, items)))


LOAD_CRASH_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"CAST({len(s.fields)} AS INTEGER) AS column_count FROM {t}" for t, s in SCHEMAS.items())

CHARGES_CSV_ROUND_TRIP_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, CHARGE, CITATION_NBR, LOAD_TS FROM unit_charges
"""
