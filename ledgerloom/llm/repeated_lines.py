"""Removal of boilerplate: lines that spread across many sites.

A HyperLogLog sketch of sites per line hash shows how far each line spreads,
and sketches merge by aggregation, so even a line on every page takes little
memory.  Lines whose estimate is near the threshold get an exact distinct
count.  Everything is built from Spark SQL functions.

The first document with such a line keeps it, so no wording is lost when
whole documents were copied across sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.staging import Stage

#: Sites from which a line counts as boilerplate.
LEAST_SITES = 5
#: Estimates between the threshold divided and multiplied by this get an exact count.
MARGIN = 2
#: Registers of a sketch, as a power of two: a standard error of 6.5 %.
SKETCH_BITS = 8


def remove_spread_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", site: str = "source",
                        least_sites: int = LEAST_SITES) -> DataFrame:
    """``documents`` with boilerplate lines taken out of ``text``, and ``n_removed``.

    A line found on ``least_sites`` sites or more stays only where it occurs
    first, in order of key (nulls first) and position; ``n_removed`` counts
    the lines taken out of a row.  Lines without a visible character are
    never boilerplate.  Null and empty texts stay as they are.  A null site
    is a site of its own.  Exact copies of a row lose the same lines, the
    first one's copies none.  An existing column ``n_removed`` is replaced;
    all others stay.
    """
    stage = Stage(documents.sparkSession, "repeated-lines")
    row = F.xxhash64(F.col(key), F.col(text), F.col(site))
    lines = stage.keep(
        documents.filter(F.col(text).isNotNull())
        .select(F.col(key).alias("id"), F.coalesce(F.col(site).cast("string"), F.lit("\0")).alias("site"),
                row.alias("row"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
        .filter(F.col("line").rlike(r"[^\x00-\x20]"))
        .select("id", "site", "row", "at", F.xxhash64("line").alias("line")), "lines")
    spread = stage.keep(
        lines.groupBy("line").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
            F.min(F.struct("id", "row", "at")).alias("first"))
        .filter(F.col("sites") * MARGIN >= least_sites), "spread")
    unsure = spread.filter(F.col("sites") < least_sites * MARGIN).select("line")
    counted = (lines.join(unsure, "line", "left_semi").select("line", "site").distinct()
               .groupBy("line").agg(F.count(F.lit(1)).alias("exact")))
    boilerplate = (spread.join(counted, "line", "left")
                   .filter(F.coalesce("exact", "sites") >= least_sites).select("line", "first"))
    removed = (lines.join(boilerplate, "line")
               .filter((F.col("row") != F.col("first.row")) | (F.col("at") != F.col("first.at")))
               .groupBy("row").agg(F.collect_set("at").alias("__removed")).withColumnRenamed("row", "__row"))
    every = F.split(text, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.col("__removed"))
    cleaned = F.array_join(F.transform(left, lambda i: F.get(every, i)), "\n")
    return (documents.withColumn("__row", row).join(removed, "__row", "left")
            .withColumns({text: F.when(F.col("__removed").isNull(), F.col(text)).otherwise(cleaned),
                          "n_removed": F.greatest(F.size("__removed"), F.lit(0)).cast("long")})
            .select(*[c for c in documents.columns if c != "n_removed"], "n_removed"))
