"""What the micro-batches of a stream write: one Parquet folder ``batch_id=<n>`` each.

A micro-batch that runs again after a stop overwrites its own folder, so its rows are
stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crashlens.sources.files import path_exists


def store_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All stored rows with their ``batch_id``."""
    schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)
