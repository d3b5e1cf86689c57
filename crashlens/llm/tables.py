"""The reading of documents, shared by the operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.session import fresh_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, as ``doc_id`` and ``text``; a NULL text is empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


@contextmanager
def interim(df: DataFrame, purpose: str, bucketed_by: str | None = None) -> Iterator[DataFrame]:
    """``df`` written once below the shared folder, for as long as the block runs.

    Then the new folder that it was written to is removed, so nothing that is computed
    later may read it. If ``bucketed_by`` a key, a join by that key reads the rows where they are.
    """
    spark = df.sparkSession
    name, path = f"interim_{uuid.uuid4().hex}", fresh_dir(spark, purpose)
    try:
        writer = df.write.format("parquet").option("path", path)
        if bucketed_by:
            writer = writer.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), bucketed_by)
        writer.saveAsTable(name)
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def in_buckets(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """``df`` written once below the shared folder and read back, in buckets by ``key``.

    A join by ``key`` then reads these rows where they are, and only the other side moves.
    """
    spark = df.sparkSession
    name = f"bucketed_{uuid.uuid4().hex}"
    (df.write.format("parquet").bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
     .option("path", fresh_dir(spark, purpose)).saveAsTable(name))
    return spark.table(name)
