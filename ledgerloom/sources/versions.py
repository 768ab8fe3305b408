"""Versioned tables on plain Parquet: write a new complete version, then commit.

A table is a folder holding ``v=<n>/`` version folders and a ``_commits``
log.  A writer computes the whole new version, writes it to the next
version folder (overwrite, so a retried write after a lost executor or a
crash leaves one clean copy) and only then appends a commit row.  Readers
take the newest committed version, so a half-written version is never
read.  This assumes one writer per table at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.session import run_clock
from ledgerloom.sources.paths import exists as _exists

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("note", T.StringType()),
])




def _commits_path(table: str) -> str:
    return f"{table}/_commits"


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Committed version numbers, oldest first (the log holds one small row per commit)."""
    path = _commits_path(table)
    if not _exists(spark, path):
        return []
    return sorted(r.version for r in spark.read.schema(COMMIT_SCHEMA).parquet(path).select("version").collect())


def latest_version(spark: SparkSession, table: str) -> int | None:
    versions = committed_versions(spark, table)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest committed version, or None when nothing is committed."""
    v = latest_version(spark, table)
    return None if v is None else spark.read.parquet(f"{table}/v={v}")


def read_version(spark: SparkSession, table: str, version: int) -> DataFrame:
    """One committed version of a table."""
    return spark.read.parquet(f"{table}/v={version}")


def publish(spark: SparkSession, root: str, parts: dict[str, int]) -> None:
    """Make the named numbers (table versions, the input covered) the state of the job at ``root``.

    This is the last commit of a run.  A run that dies before it leaves the
    state of the run before, so a rerun takes in the same input again.
    """
    rows = spark.createDataFrame(list(parts.items()), "name string, number long").coalesce(1)
    commit_new_version(spark, f"{root}/published", rows, note="published")


def published(spark: SparkSession, root: str) -> dict[str, int] | None:
    """What the last finished run at ``root`` published, or None before the first."""
    rows = read_latest(spark, f"{root}/published")
    return None if rows is None else {r["name"]: r["number"] for r in rows.collect()}


def commit_new_version(spark: SparkSession, table: str, df: DataFrame, note: str = "",
                       partition_by: list[str] | None = None) -> int:
    """Write ``df`` as the next version and commit it; return the version number."""
    v = latest_version(spark, table)
    nxt = 0 if v is None else v + 1
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/v={nxt}")
    row = spark.createDataFrame([(nxt, run_clock(), note)], COMMIT_SCHEMA)
    row.write.mode("append").parquet(_commits_path(table))
    return nxt


def commit_note(spark: SparkSession, table: str, version: int) -> str | None:
    path = _commits_path(table)
    if not _exists(spark, path):
        return None
    rows = spark.read.schema(COMMIT_SCHEMA).parquet(path).filter(F.col("version") == version).collect()
    return rows[0].note if rows else None
