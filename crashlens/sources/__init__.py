"""Sources and sinks: crash tables in Parquet or CSV folders, CSV result files."""

from crashlens.sources.tables import read_table, table_path
