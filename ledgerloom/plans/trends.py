"""Reports on how sales, customers, promotions and landed files develop over time.

All of them read the retail tables and return lazy DataFrames.  Hot keys are
reduced by partial aggregates before any window, so windows see one row per
store and day, customer and month, or file and second, never single orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import REVENUE_TYPE, line_revenue, revenue_sum
from ledgerloom.functions.timestamps import parse_order_time, parse_ts
from ledgerloom.operators import enrich
from ledgerloom.plans import events, sales
from ledgerloom.plans.cleaning import UNKNOWN_CUSTOMER
from ledgerloom.session import pin_settings
from ledgerloom.sources.tables import read_table


def store_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue per store with the sum of its last seven calendar days."""
    daily = sales.daily_sales_by_store_region(spark, tables_dir)
    week = Window.partitionBy("store_id").orderBy(F.unix_date("order_date")).rangeBetween(-6, 0)
    return daily.select("order_date", "store_id", "store_name", "region", "revenue",
                        F.sum("revenue").over(week).cast(REVENUE_TYPE).alias("revenue_7d"))


def _known_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders whose buyer is known."""
    return sales.clean_orders_expect(spark, tables_dir).filter(F.col("customer_id") != UNKNOWN_CUSTOMER)


def customer_first_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and latest clean order of each known customer and the days between them."""
    order = F.struct("order_ts_parsed", "order_id")
    spans = _known_customers(spark, tables_dir).groupBy("customer_id").agg(
        F.min(order).alias("first"), F.max(order).alias("latest"), F.count(F.lit(1)).alias("order_count"))
    return spans.select(
        "customer_id",
        F.col("first.order_id").alias("first_order_id"), F.col("first.order_ts_parsed").alias("first_order_ts"),
        F.col("latest.order_id").alias("latest_order_id"), F.col("latest.order_ts_parsed").alias("latest_order_ts"),
        F.date_diff(F.to_date("latest.order_ts_parsed"), F.to_date("first.order_ts_parsed")).alias("days_between"),
        "order_count")


def customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in later months, and for how much."""
    months = (_known_customers(spark, tables_dir)
              .groupBy("customer_id", F.trunc("order_ts_parsed", "month").alias("month"))
              .agg(revenue_sum().alias("revenue"))
              .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id"))))
    since = F.months_between("month", "cohort_month").cast("int")
    active = months.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))
    # Everyone orders in the month that makes them part of the cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_since", size.alias("cohort_size"), "active_customers", "revenue")


def discount_code_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders and revenue per discount code as written; orders without a code are one group."""
    return sales.clean_orders_expect(spark, tables_dir).groupBy("discount_code").agg(
        F.count(F.lit(1)).alias("order_rows"), revenue_sum().alias("revenue"))


def late_landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from the update of an order row to the landing of its file, per file.

    The 95th percentile is exact: counts per hour of lag find the hour that
    holds it, and only the seconds of that hour are ranked.
    """
    pin_settings(spark)
    lag = F.unix_seconds(F.col("landed_at").cast("timestamp")) - F.unix_seconds(parse_order_time("updated_ts"))
    rows = read_table(spark, tables_dir, "raw_orders").select("source_file", "landed_at", lag.alias("lag"))
    files = rows.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("row_count"), F.count("lag").alias("timed_rows"),
        F.min("lag").alias("min_lag_s"), F.avg("lag").alias("avg_lag_s"), F.max("lag").alias("max_lag_s"))

    seconds = (rows.filter("lag is not null").groupBy("source_file", "lag").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("hour", F.floor(F.col("lag") / 3600)))
    by_hour = Window.partitionBy("source_file").orderBy("hour")
    hours = (seconds.groupBy("source_file", "hour").agg(F.sum("n").alias("hour_rows"))
             .withColumn("through", F.sum("hour_rows").over(by_hour))
             .withColumn("rank", F.expr("(95 * sum(hour_rows) over (partition by source_file) + 99) div 100"))
             .filter("rank <= through and rank > through - hour_rows")
             .select("source_file", "hour", (F.col("rank") - F.col("through") + F.col("hour_rows")).alias("rank")))
    within = Window.partitionBy("source_file").orderBy("lag")
    p95 = (seconds.join(hours, ["source_file", "hour"]).withColumn("through", F.sum("n").over(within))
           .filter("through >= rank").groupBy("source_file").agg(F.min("lag").alias("p95_lag_s")))
    return files.join(p95, "source_file", "left").select(
        "source_file", "landed_at", "row_count", "timed_rows", "min_lag_s", "avg_lag_s", "p95_lag_s", "max_lag_s")


def order_fulfilment_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered and cancelled orders of the event feed per store, with delivery time and cancelled revenue."""
    at = parse_ts("event_ts", events.EVENT_TIME_FORMATS)
    seen = (events.flatten_status_events(spark, tables_dir)
            .select("order_id", F.lower("status").alias("status"), at.alias("at"))
            .filter("order_id is not null and status is not null and at is not null"))

    def first(status: str):
        return F.min(F.when(F.col("status") == status, F.col("at"))).alias(status)

    progress = seen.groupBy("order_id").agg(first("placed"), first("delivered"), first("cancelled"))
    orders = sales.clean_orders_latest(spark, tables_dir).join(progress, "order_id")
    taken = F.unix_seconds("delivered") - F.unix_seconds("placed")
    lost = F.sum(F.when(F.col("cancelled").isNotNull(), line_revenue()))
    per_store = orders.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count("delivered").alias("delivered"), F.count("cancelled").alias("cancelled"),
        F.coalesce(lost, F.lit(0)).cast(REVENUE_TYPE).alias("cancelled_revenue"),
        (F.avg(taken) / 3600).alias("avg_delivery_hours"))
    stores = enrich.dimension(read_table(spark, tables_dir, "stores"), "store_id", sales.STORE_COLUMNS)
    return per_store.join(stores, "store_id").select(
        "store_id", *sales.STORE_COLUMNS, "orders", "delivered", "cancelled", "cancelled_revenue", "avg_delivery_hours")
