"""Landed JSON order-event files, split into one document per array element.

Each landed file is one row (``file_name``, ``loaded_at``, ``body``) whose
body holds a top-level JSON array.  ``from_json`` splits the array before its
elements become variants, so only one document has to fit into a variant, not
a whole file.  A cut-off body, or one whose top level is not an array, yields no
documents and is reported by file name instead.  The documents of one file are
produced by the task reading that file, and many files spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: JSON as the standard has it.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def elements(spark: SparkSession, body: Column | str) -> Column:
    """The elements of a top-level JSON array as variants; null if ``body`` is no such array."""
    # One repeated key in an object would else drop its whole file.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.from_json(body, "array<variant>", _STRICT)


def _parsed(files: DataFrame) -> DataFrame:
    return files.select("file_name", "loaded_at", elements(files.sparkSession, "body").alias("_elements"))


def documents(files: DataFrame) -> DataFrame:
    """(file_name, element_index, payload, loaded_at): one row per array element."""
    parsed = _parsed(files)
    exploded = parsed.select("file_name", "loaded_at",
                             F.posexplode("_elements").alias("element_index", "payload"))
    return exploded.select("file_name", F.col("element_index").cast("int"), "payload", "loaded_at")


def unreadable_files(files: DataFrame) -> DataFrame:
    """(file_name, loaded_at) of bodies that do not parse as a top-level JSON array."""
    return _parsed(files).filter(F.col("_elements").isNull()).select("file_name", "loaded_at")
