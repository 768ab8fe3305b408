"""Listing landed files without reading them.

The ``binaryFile`` source lists every file under a root with its path,
length and modification time; as long as ``content`` is not selected the
files are never opened, so a listing of millions of files costs only the
listing itself and is spread over tasks like any scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _strip_scheme(path: str) -> str:
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return path[len(prefix):]
    return path


def relative(path_col, root: str):
    """The part of a listed path after ``root/``."""
    base = _strip_scheme(root).rstrip("/") + "/"
    return F.substring(path_col, F.instr(path_col, F.lit(base)) + F.lit(len(base)), 1 << 20)


def list_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """(path, abs_path, size_bytes, modified_at) of every file under ``root``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(root))
    return files.select(
        relative(F.col("path"), root).alias("path"),
        F.col("path").alias("abs_path"),
        F.col("length").cast("bigint").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
