import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from crashlens.schema import conform, schema_of

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ["crash_units", "crash_persons", "unit_charges", "crash_damages",
          "driver_endorsements", "driver_restrictions"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def sf_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def table(spark, name, rows):
    """A crash table built from dicts; columns not given are NULL."""
    schema = schema_of(name)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return conform(spark.createDataFrame(full, schema), name)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
