"""A Parquet table replaced atomically by writing whole new versions.

Layout: ``<path>/v=<n>/`` holds version n. Spark writes the ``_SUCCESS``
marker only after its job commit, so a version without it is an unfinished
write and is never read. Readers take the highest committed version; a stop
during a write therefore leaves the old table visible, never a mix. Old
versions stay in place for readers that are still using them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.sources.files import list_subdirs, path_exists


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> list[int]:
        found = []
        for name in list_subdirs(self.spark, self.path):
            if name.startswith("v=") and name[2:].isdigit():
                n = int(name[2:])
                if path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                    found.append(n)
        return sorted(found)

    def current_version(self) -> int | None:
        versions = self._versions()
        return versions[-1] if versions else None

    def current(self) -> DataFrame:
        v = self.current_version()
        if v is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        return self.spark.read.parquet(f"{self.path}/v={v}")

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as a new version and return its number.

        The number is one above every version folder present, committed or
        not, so an unfinished earlier attempt is never written into or removed.
        """
        taken = [int(n[2:]) for n in list_subdirs(self.spark, self.path)
                 if n.startswith("v=") and n[2:].isdigit()]
        version = max(taken, default=0) + 1
        df.write.mode("errorifexists").parquet(f"{self.path}/v={version}")
        return version
