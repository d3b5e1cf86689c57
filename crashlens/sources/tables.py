"""Reading the crash tables from a folder, bound by column name.

A folder holds one dataset per table, ``<root>/<table>.parquet`` (a file or a
folder of part files) or ``<root>/<table>.csv``. Jobs ask only for the columns
they use, so the Parquet scan reads just those (``ReadSchema`` in the plan)
and a missing column fails early, naming table and column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from crashlens.schema import conform
from crashlens.session import fresh_dir
from crashlens.sources.csv_files import read_csv_table


#: So many rows of a crash table are sorted or deduplicated within a few hundred megabytes.
ROWS_PER_TASK = 500_000


def dealt_by(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``df``, which has about so many ``rows``, partitioned by ``keys``.

    The partitions are the session's number, or more where these would grow too large.
    """
    tasks = -(-rows // ROWS_PER_TASK)
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(tasks, *keys)
    return df.repartition(*keys)


def table_path(root: str, table: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{table}.{fmt}"


def delivered_columns(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> list[str]:
    """The columns a table has as it was delivered."""
    return spark.read.format(fmt).option("header", "true").load(table_path(root, table, fmt)).columns


def read_table(spark: SparkSession, root: str, table: str,
               columns: Iterable[str] | None = None, fmt: str = "parquet",
               strict_types: bool = False, path: str | None = None, multi_line: bool = True) -> DataFrame:
    """Read ``table`` below ``root``, or at ``path``, and bind ``columns`` (default all) by name.

    CSV files whose values hold no line breaks can be read with ``multi_line``
    off, so that large ones are split across tasks.
    """
    columns = None if columns is None else list(columns)
    path = path or table_path(root, table, fmt)
    if fmt == "parquet":
        return conform(spark.read.parquet(path), table, columns, strict_types)
    if fmt == "csv":
        return conform(read_csv_table(spark, path, table, multi_line, columns).typed, table, columns, strict_types)
    raise ValueError(f"unsupported format {fmt!r}; use parquet or csv")


def write_table(df: DataFrame, path: str, keys: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write a derived table as Parquet, rows sorted by ``keys`` within each file.

    Derived tables produced by an aggregation or join on ``keys`` are already
    hash-partitioned on them, so sorting within partitions clusters every key
    in one file and keeps Parquet min/max statistics tight for key lookups,
    without another shuffle.
    """
    out = df.sortWithinPartitions(*keys) if keys else df
    out.write.mode(mode).parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the shared folder and read back.

    Cuts the lineage: what follows a lost executor is read again from shared
    storage, and values that depend on the order of rows stay as written.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
