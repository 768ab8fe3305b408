"""Grouped revenue reports.

Revenue is always ``sum(quantity * unit_price)`` at the order's own price,
as an exact ``decimal(38,2)``.  A null group value forms a group of its
own.  Each report is one ``groupBy().agg()``: Spark computes a partial
aggregate in every map task before the shuffle, so a group holding a large
share of the rows (one heavy customer, one busy store) is reduced to one
row per task before it moves, and the shuffle carries at most
``tasks x groups`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import exact_mean, revenue_sum
from ledgerloom.functions.timestamps import order_date


def with_order_date(df: DataFrame, parsed: str = "order_ts_parsed", name: str = "order_date") -> DataFrame:
    """Add the UTC calendar date of the parsed order time."""
    return df.withColumn(name, order_date(parsed))


def revenue_report(df: DataFrame, groups: Sequence[str | Column], **extra: Column) -> DataFrame:
    """Revenue per group, plus any further named aggregates."""
    aggs = [revenue_sum().alias("revenue")] + [c.alias(n) for n, c in extra.items()]
    return df.groupBy(*groups).agg(*aggs)


def order_count() -> Column:
    """Rows with a non-null order id."""
    return F.count("order_id")


def units() -> Column:
    """Summed quantity as a bigint."""
    return F.sum("quantity").cast("bigint")


def daily_revenue(orders: DataFrame) -> DataFrame:
    """(order_date, revenue) per calendar day of ``order_ts_parsed``."""
    return revenue_report(with_order_date(orders), ["order_date"])


def daily_store_revenue(orders_with_stores: DataFrame) -> DataFrame:
    """(order_date, store_id, store_name, region, revenue, order_count)."""
    df = with_order_date(orders_with_stores)
    return revenue_report(df, ["order_date", "store_id", "store_name", "region"], order_count=order_count())


def daily_category_revenue(orders_with_products: DataFrame) -> DataFrame:
    """(order_date, category, revenue, units)."""
    df = with_order_date(orders_with_products)
    return revenue_report(df, ["order_date", "category"], units=units())


def segment_revenue(orders_with_customers: DataFrame) -> DataFrame:
    """(segment, revenue, order_count, avg_order_value).

    The mean row value is the exact decimal revenue over the row count, so
    it never depends on the order in which partial sums are combined.
    """
    agg = orders_with_customers.groupBy("segment").agg(
        revenue_sum().alias("revenue"),
        order_count().alias("order_count"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        "segment", "revenue", "order_count",
        exact_mean(F.col("revenue"), F.col("_rows")).alias("avg_order_value"),
    )


def product_revenue(orders_with_products: DataFrame) -> DataFrame:
    """(product_id, product_name, category, revenue)."""
    return revenue_report(orders_with_products, ["product_id", "product_name", "category"])


def customer_revenue(orders_with_customers: DataFrame) -> DataFrame:
    """(customer_id, customer_name, segment, revenue)."""
    return revenue_report(orders_with_customers, ["customer_id", "customer_name", "segment"])
