"""Intermediate tables in the session's shared folder.

A staged table cuts lineage: when an executor is lost, later steps reread
the files instead of recomputing everything before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import new_work_dir


class Stage:
    """Writes the intermediate tables of one run below one fresh shared folder."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_work_dir(spark, name)
        self._count = 0

    def path(self, name: str) -> str:
        self._count += 1
        return f"{self.folder}/{self._count:03d}-{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return a DataFrame that reads it back."""
        path = self.path(name)
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
