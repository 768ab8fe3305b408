"""What was true, or known, at an earlier time.

``dimension_history`` keeps dated versions of customers, products and stores,
``point_in_time_sales`` reports sales by the versions that held when each order
was placed, and ``monthly_close_history`` shows what each month end knew about
earlier months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.columns import REVENUE_TYPE, line_revenue, revenue_sum
from ledgerloom.functions.timestamps import order_date, parse_order_time
from ledgerloom.operators import enrich, reports
from ledgerloom.operators.dedup import latest_first_order
from ledgerloom.plans import cleaning, sales
from ledgerloom.plans.source_loads import REFERENCE_SOURCES, SourceLoads
from ledgerloom.session import new_work_dir, pin_settings
from ledgerloom.sources import versions
from ledgerloom.sources.tables import read_table, with_defaults

#: The day of an export, as written in its file name.
_EXPORT_DAY = r"_([0-9]{8})"


def dated_versions(stored: DataFrame, exports: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """(id, valid_from, valid_to, is_current, attributes): one row per stretch of days with equal attributes.

    The stored row of an id holds from the beginning.  Of several exports of an
    id on one day, the last by file and line counts.  Rows without an id are left out.
    """
    row = F.struct(*attributes).alias("row")
    day = F.to_date(F.regexp_extract("file_name", _EXPORT_DAY, 1), "yyyyMMdd").alias("valid_from")
    daily = (exports.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("id"), day)
             .agg(F.max(F.struct("file_name", "line_no", row)).alias("last")).select("id", "valid_from", "last.row"))
    first = enrich.dimension(stored, key, attributes).select(
        F.col(key).alias("id"), F.lit(None).cast("date").alias("valid_from"), row)
    by_day = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first())
    changed = (first.unionByName(daily).withColumn("before", F.lag("row").over(by_day))
               .filter(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("row"))))
    ended = changed.withColumn("valid_to", F.lead("valid_from").over(by_day))
    return ended.select("id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "row.*")


def refresh_histories(spark: SparkSession, tables_dir: str, landing_root: str, out_dir: str) -> dict[str, DataFrame]:
    """Take in exports landed since the last run; return the history of each dimension by table name.

    Histories are published together, after all are written.  A run without new
    exports writes nothing.  An export that lands late takes its place by its day.
    """
    pin_settings(spark)
    loads, root = SourceLoads(spark, landing_root, f"{out_dir}/loads", REFERENCE_SOURCES), f"{out_dir}/history"
    loads.run()
    covered, last = versions.published(spark, root), loads.last()
    if covered is None or covered["load"] != last:
        covered = {"load": last}
        for source in REFERENCE_SOURCES:
            history = dated_versions(read_table(spark, tables_dir, source.table), loads.table(source.table),
                                     source.columns[0], source.columns[1:])
            covered[source.table] = versions.commit_new_version(spark, f"{root}/{source.table}", history)
        versions.publish(spark, root, covered)
    return {s.table: versions.read_version(spark, f"{root}/{s.table}", covered[s.table]) for s in REFERENCE_SOURCES}


def dimension_history(spark: SparkSession, tables_dir: str, landing_root: str, out_dir: str | None = None) -> DataFrame:
    """Every dated version of every customer, product and store, stacked; ``tbl`` names the table."""
    histories = refresh_histories(spark, tables_dir, landing_root, out_dir or new_work_dir(spark, "dimension_history"))
    fields = [T.StructField("tbl", T.StringType()), *histories["customers"].schema.fields[:4]]
    for source in REFERENCE_SOURCES:
        fields += histories[source.table].schema.fields[4:]
    stacked = [with_defaults(h, T.StructType(fields), {"tbl": F.lit(name)}) for name, h in histories.items()]
    return stacked[0].unionByName(stacked[1]).unionByName(stacked[2])


def held_on_order_date(orders: DataFrame, history: DataFrame, key: str, column: str) -> DataFrame:
    """``orders`` with ``column`` of the version of ``key`` that held on ``order_date``; orders without one are dropped."""
    version = history.select(F.col("id").alias("_id"), "valid_from", "valid_to", column)
    begun = F.coalesce(F.col("valid_from") <= F.col("order_date"), F.lit(True))
    going_on = F.coalesce(F.col("valid_to") > F.col("order_date"), F.lit(True))
    return orders.join(version, (F.col(key) == F.col("_id")) & begun & going_on).select(*orders.columns, column)


def point_in_time_sales(spark: SparkSession, tables_dir: str, landing_root: str, out_dir: str | None = None) -> DataFrame:
    """Daily orders, units and revenue by the region, category and segment of the day each order was placed.

    Orders are summed per customer before they meet the customer versions, so a
    customer with many orders joins as a few rows a day.
    """
    histories = refresh_histories(spark, tables_dir, landing_root, out_dir or new_work_dir(spark, "point_in_time_sales"))
    orders = reports.with_order_date(sales.clean_orders_latest(spark, tables_dir)).filter("order_date is not null")
    placed = held_on_order_date(orders, histories["stores"], "store_id", "region")
    placed = held_on_order_date(placed, histories["products"], "product_id", "category")
    summed = placed.groupBy("order_date", "region", "category", "customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), reports.units().alias("units"), revenue_sum().alias("revenue"))
    by_segment = held_on_order_date(summed, histories["customers"], "customer_id", "segment")
    return by_segment.groupBy("order_date", "region", "category", "segment").agg(
        F.sum("order_count").alias("order_count"), F.sum("units").alias("units"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))


def monthly_close_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders and revenue of each order month as every later month end knew them.

    An order counts in the version that was newest among the rows landed before
    the close.  Only the versions that replace another are followed, so the work
    grows with the rows and not with rows times closes.
    """
    pin_settings(spark)
    raw = read_table(spark, tables_dir, "raw_orders")
    close = F.add_months(F.trunc("landed_at", "month"), 1)
    usable = raw.filter(F.col("order_id").isNotNull() & cleaning.positive_quantity() & F.col("product_id").isNotNull())
    newest = latest_first_order(usable, cleaning.KEY, parse_order_time("updated_ts"), cleaning.TIE_COLUMNS)
    monthly = (usable.withColumn("close_date", close)
               .withColumn("_rank", F.row_number().over(Window.partitionBy("order_id", "close_date").orderBy(*newest)))
               .filter("_rank = 1"))
    of_order = Window.partitionBy("order_id")
    ranked = monthly.withColumn("_rank", F.row_number().over(of_order.orderBy(*newest)))
    by_close = of_order.orderBy("close_date")
    best_before = F.min("_rank").over(by_close.rowsBetween(Window.unboundedPreceding, -1))
    state = F.struct(F.trunc(order_date(parse_order_time("order_ts")), "month").alias("order_month"),
                     F.coalesce(line_revenue(), F.lit(0)).cast(REVENUE_TYPE).alias("revenue"))
    taking_over = (ranked.select("order_id", "close_date", "_rank", state.alias("now"), best_before.alias("best"))
                   .filter("best is null or _rank < best").withColumn("before", F.lag("now").over(by_close)))
    steps = taking_over.select("close_date", F.explode(F.array(
        F.struct(F.lit(1).alias("n"), F.col("now").alias("of")),
        F.struct(F.lit(-1).alias("n"), F.col("before").alias("of")))).alias("step")).filter("step.of is not null")
    changes = steps.groupBy("close_date", "step.of.order_month").agg(
        F.sum("step.n").alias("orders"), F.sum(F.col("step.n") * F.col("step.of.revenue")).cast(REVENUE_TYPE).alias("revenue"))

    closes = raw.agg(F.min(close).alias("first"), F.max(close).alias("last")).filter("first is not null").select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("close_date"))
    # A few rows on both sides: months of orders and months of landing.
    unchanged = changes.select("order_month").distinct().crossJoin(closes).select(
        "close_date", "order_month", F.lit(0).cast("long").alias("orders"), F.lit(0).cast(REVENUE_TYPE).alias("revenue"))
    grid = changes.unionByName(unchanged).groupBy("close_date", "order_month").agg(
        F.sum("orders").alias("more"), F.sum("revenue").cast(REVENUE_TYPE).alias("revenue_change"))
    so_far = Window.partitionBy("order_month").orderBy("close_date")
    return grid.select("close_date", "order_month", F.sum("more").over(so_far).alias("orders"),
                       F.sum("revenue_change").over(so_far).cast(REVENUE_TYPE).alias("revenue"), "revenue_change").filter("orders > 0")
