"""Bringing clean orders and reports up to date from newly landed files.

``reference_change_refresh`` takes in exports of customers, products and stores
and refreshes the reports that they touch.  ``backfill_restatement`` takes in late
order files and shows what they change per day.  Both keep their tables below one
folder: a rerun takes in only what landed since, and changes nothing if nothing did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import REVENUE_TYPE, line_revenue
from ledgerloom.operators import merge, reports
from ledgerloom.plans.builds import CleanTrack, SqlTrack
from ledgerloom.plans.source_loads import ORDERS, REFERENCE_SOURCES, SourceLoads
from ledgerloom.session import new_work_dir, pin_settings
from ledgerloom.sources import versions
from ledgerloom.sources.tables import RAW_ORDERS_SCHEMA, read_table, with_defaults

#: Output name of each report, and the table that holds it.
_STACKED = {"store": "daily_store_sales", "category": "daily_category_sales", "segment": "segment_sales"}


def with_exports(dimension: DataFrame, exports: DataFrame, key: str) -> DataFrame:
    """``dimension`` with the rows that ``exports`` names last, by file and line, in place of those of the same id."""
    newest = merge.last_per_key(exports.filter(F.col(key).isNotNull()), key, [F.col("file_name"), F.col("line_no")])
    return (dimension.join(newest.select(key), key, "left_anti").select(*dimension.columns)
            .unionByName(newest.select(*dimension.columns)))


def reference_change_refresh(spark: SparkSession, tables_dir: str, landing_root: str,
                             out_dir: str | None = None) -> DataFrame:
    """The store, category and segment reports after all landed exports, stacked.

    The first run on ``out_dir`` builds the reports from the stored dimensions.
    Then, and on every later run, exports landed since are loaded and merged into
    the dimension tables ``customers``, ``products`` and ``stores`` below
    ``dimensions``, and the report groups that changed rows touch are computed
    again, whether or not an order landed.
    """
    pin_settings(spark)
    out = out_dir or new_work_dir(spark, "reference_change_refresh")
    track, loads = SqlTrack(spark, f"{out}/track"), SourceLoads(spark, landing_root, f"{out}/loads", REFERENCE_SOURCES)
    raw = read_table(spark, tables_dir, "raw_orders")
    stored = {name: read_table(spark, tables_dir, name) for name in ("stores", "products", "customers")}
    if track.version("daily_sales") is None:
        track.run(raw, **stored)
        raw = None  # All of its rows are in the reports now.
    loads.run()
    # The newest committed table covers a load; a run that died before it merges the same exports again.
    merged = f"{out}/dimensions"
    covered, last = versions.published(spark, merged), loads.last()
    if covered is None or covered["load"] != last:
        tables = {}
        for source in REFERENCE_SOURCES:
            changed = with_exports(stored[source.table], loads.table(source.table), source.columns[0])
            tables[source.table] = versions.commit_new_version(spark, f"{merged}/{source.table}", changed)
        versions.publish(spark, merged, tables | {"load": last})
        covered = tables
    track.run(raw, **{name: versions.read_version(spark, f"{merged}/{name}", covered[name]) for name in stored})
    columns = ("order_date date, store_id string, store_name string, region string, category string, segment string, "
               "revenue decimal(38,2), order_count bigint, units bigint")
    schema = spark.createDataFrame([], f"report string, {columns}").schema
    store, category, segment = (with_defaults(track.read(table), schema, {"report": F.lit(name)})
                                for name, table in _STACKED.items())
    return store.unionByName(category).unionByName(segment)


def compare_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Clean orders and revenue per day in two versions of the clean table; unreadable dates form one day."""
    both = before.withColumn("_is_after", F.lit(False)).unionByName(after.withColumn("_is_after", F.lit(True)))

    def revenue(side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, line_revenue())), F.lit(0)).cast(REVENUE_TYPE)

    is_after = F.col("_is_after")
    return reports.with_order_date(both).groupBy("order_date").agg(
        F.count_if(~is_after).alias("orders_before"), F.count_if(is_after).alias("orders_after"),
        revenue(~is_after).alias("revenue_before"), revenue(is_after).alias("revenue_after"))


def backfill_restatement(spark: SparkSession, tables_dir: str, landing_root: str, out_dir: str | None = None) -> DataFrame:
    """Orders and revenue per day before and after the last backfill.

    The raw orders are the stored ones and every well-formed line of the order
    files below ``landing_root``, each file appended once.  The clean table is
    refreshed for the order ids of new files.  A run without a new file returns
    the comparison of the run before.
    """
    pin_settings(spark)
    out = out_dir or new_work_dir(spark, "backfill_restatement")
    track, loads = CleanTrack(spark, f"{out}/clean_orders"), SourceLoads(spark, landing_root, f"{out}/raw_orders", [ORDERS])
    raw = read_table(spark, tables_dir, "raw_orders").select(*RAW_ORDERS_SCHEMA.names)
    compared = versions.published(spark, out)
    is_first = compared is None
    if is_first:
        track.refresh(raw)
        first = track.version("clean")
        compared = {"before": first, "after": first}
        versions.publish(spark, out, compared)
    loads.run()
    landed = loads.files().select("file_name", F.col("loaded_at").alias("landed_at"))
    appended = loads.table("orders").join(landed, "file_name").withColumnRenamed("file_name", "source_file")
    appended = with_defaults(appended, raw.schema, {})
    # A first run has just taken in the stored orders.
    track.refresh(appended if is_first else raw.unionByName(appended), added=is_first)
    if track.version("clean") != compared["after"]:
        compared = {"before": compared["after"], "after": track.version("clean")}
        versions.publish(spark, out, compared)
    return compare_days(track.read("clean", compared["before"]), track.read("clean", compared["after"]))
