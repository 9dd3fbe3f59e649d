"""Stored tables that change all at once.

Each version is written whole into its own folder. Only after every part
is written does a one-row commit record, appended to the table's commit
folder, make it current. Readers take the greatest committed version, so a
run that fails midway leaves the previous version in place, and re-running
it simply writes another version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATA = "data"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.path}/_commits"

    def current_version(self) -> int | None:
        try:
            row = self.spark.read.parquet(self._commits).agg(F.max("version").alias("v")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return None if row is None or row["v"] is None else int(row["v"])

    def _part_path(self, version: int, part: str) -> str:
        return f"{self.path}/v{version:08d}/{part}"

    def read(self, part: str = DATA) -> DataFrame | None:
        version = self.current_version()
        if version is None:
            return None
        return self.spark.read.parquet(self._part_path(version, part))

    def commit(self, parts: dict[str, DataFrame]) -> int:
        """Writes every part as a new version, then makes it current."""
        version = (self.current_version() or 0) + 1
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(self._part_path(version, name))
        record = self.spark.createDataFrame([(version,)], "version long")
        record.coalesce(1).write.mode("append").parquet(self._commits)
        return version

    def upsert(self, rows: DataFrame, latest: Callable[[DataFrame], DataFrame]) -> int:
        """Merges new rows into the stored ones, keeping what `latest` selects per key."""
        current = self.read()
        merged = rows if current is None else current.unionByName(rows.select(*current.columns))
        return self.commit({DATA: latest(merged)})
