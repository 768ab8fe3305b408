"""Notebook-track sales queries: cleaned, enriched orders and their reports.

Each query takes the session and the folder holding the retail tables and
returns a lazy DataFrame; nothing is collected.  Reports read the strictly
cleaned orders joined to products and customers (``orders_enriched``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import revenue_sum
from ledgerloom.functions.timestamps import order_date, parse_order_time
from ledgerloom.operators import dedup, enrich, reports
from ledgerloom.plans import cleaning
from ledgerloom.session import pin_settings
from ledgerloom.sources.tables import RAW_ORDER_COLUMNS, read_table

PRODUCT_COLUMNS = ["product_name", "category"]
CUSTOMER_COLUMNS = ["customer_name", "segment", "city"]
STORE_COLUMNS = ["store_name", "region"]


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_settings(spark)
    return read_table(spark, tables_dir, "raw_orders")


def enrich_orders(clean: DataFrame, products: DataFrame, customers: DataFrame,
                  customer_columns: list[str] | None = None) -> DataFrame:
    """Clean orders joined to product name and category and customer details."""
    with_products = enrich.enrich(clean, products, "product_id", PRODUCT_COLUMNS)
    return enrich.enrich(with_products, customers, "customer_id", customer_columns or CUSTOMER_COLUMNS)


def clean_orders_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict policy over every raw order row."""
    return cleaning.clean_strict(_raw(spark, tables_dir))


def clean_orders_expect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expectation policy over every raw order row."""
    clean, _ = cleaning.clean_expect(_raw(spark, tables_dir))
    return clean


def clean_orders_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-version policy over every raw order row."""
    return cleaning.clean_latest(_raw(spark, tables_dir))


def orders_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly cleaned orders with product and customer details (inner joins)."""
    clean = clean_orders_strict(spark, tables_dir)
    return enrich_orders(clean, read_table(spark, tables_dir, "products"), read_table(spark, tables_dir, "customers"))


def daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar day over the enriched orders."""
    return reports.daily_revenue(orders_enriched(spark, tables_dir))


def product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per product over the enriched orders."""
    return reports.product_revenue(orders_enriched(spark, tables_dir))


def customer_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per customer over the enriched orders.

    Orders are summed per customer before the customer join, so a customer
    with a large share of the rows never meets it whole.
    """
    sold = enrich.matched(clean_orders_strict(spark, tables_dir), read_table(spark, tables_dir, "products"), "product_id")
    per_customer = reports.revenue_report(sold, ["customer_id"])
    named = enrich.enrich(per_customer, read_table(spark, tables_dir, "customers"), "customer_id", ["customer_name", "segment"])
    return named.select("customer_id", "customer_name", "segment", "revenue")


def daily_sales_by_store_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and order count per day and store, with store name and region."""
    with_stores = enrich.enrich(orders_enriched(spark, tables_dir), read_table(spark, tables_dir, "stores"),
                                "store_id", STORE_COLUMNS)
    return reports.daily_store_revenue(with_stores)


def daily_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and units per day and category over the enriched orders."""
    return reports.daily_category_revenue(orders_enriched(spark, tables_dir))


def revenue_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, order count and mean row value per segment over the enriched orders."""
    return reports.segment_revenue(orders_enriched(spark, tables_dir))


def revenue_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per store over uncleaned rows with a positive quantity, highest first."""
    raw = _raw(spark, tables_dir).filter(F.col("quantity") > 0)
    return (raw.groupBy("store_id").agg(revenue_sum().alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("store_id").asc_nulls_last()))


def top_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue over uncleaned rows.

    Only rows with a positive quantity and a non-empty product id count.
    The revenue is aggregated per product id before the catalogue join, so
    the join sees one row per product, and the final ``orderBy().limit()``
    runs as a top-k (``TakeOrderedAndProject``), never a full sort.
    """
    raw = _raw(spark, tables_dir).filter((F.col("quantity") > 0) & (F.col("product_id") != ""))
    per_product = raw.groupBy("product_id").agg(revenue_sum().alias("revenue"))
    products = enrich.dimension(read_table(spark, tables_dir, "products"), "product_id", PRODUCT_COLUMNS)
    joined = per_product.join(products, on="product_id", how="inner")
    return (joined.select("product_id", "product_name", "category", "revenue")
            .orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k))


def parse_order_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with order and update times parsed beside the text, and the order date."""
    raw = _raw(spark, tables_dir)
    parsed = parse_order_time("order_ts")
    return raw.select(
        "order_id", "order_ts", "updated_ts",
        parsed.alias("order_ts_parsed"),
        parse_order_time("updated_ts").alias("updated_ts_parsed"),
        order_date(parsed).alias("order_date"),
        "quantity", "unit_price",
    )


def dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest row per order id over every raw row, with a total tie-break."""
    return cleaning.newest_per_order(_raw(spark, tables_dir))


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An arbitrary single row per order id (null one group)."""
    return dedup.keep_one(_raw(spark, tables_dir), "order_id")


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids on more than one raw row, with their row count."""
    return dedup.duplicate_keys(_raw(spark, tables_dir), "order_id")


def duplicate_group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many order ids (null one value) occur on more than one raw row."""
    return dedup.duplicate_group_count(_raw(spark, tables_dir), "order_id")


def duplicate_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row whose non-null order id is shared with another row."""
    return dedup.duplicate_rows(_raw(spark, tables_dir), "order_id")


def orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly cleaned rows whose product or customer is missing from its dimension."""
    clean = clean_orders_strict(spark, tables_dir).select("order_id", "customer_id", "product_id")
    products = read_table(spark, tables_dir, "products")
    customers = read_table(spark, tables_dir, "customers")
    no_product = enrich.orphans(clean, products, "product_id").withColumn("missing", F.lit("product"))
    no_customer = enrich.orphans(clean, customers, "customer_id").withColumn("missing", F.lit("customer"))
    return no_product.unionByName(no_customer)


def distinct_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw product ids (exact text, null one value), row counts and catalogue match."""
    counts = dedup.key_counts(_raw(spark, tables_dir), "product_id", "n")
    flagged = enrich.with_match_flag(counts, read_table(spark, tables_dir, "products"), "product_id", "in_catalogue")
    return flagged.select("product_id", "n", "in_catalogue")


def recent_orders_page(spark: SparkSession, tables_dir: str, page_size: int = 100) -> DataFrame:
    """The first page of raw orders with a readable order time, newest first.

    The sort key is total (time, then order id, then the other columns), so
    the page is the same on every run; ``orderBy().limit()`` plans as a
    top-k that keeps ``page_size`` rows per task.
    """
    raw = _raw(spark, tables_dir).withColumn("order_ts_parsed", parse_order_time("order_ts"))
    readable = raw.filter(F.col("order_ts_parsed").isNotNull())
    order = [F.col("order_ts_parsed").desc(), F.col("order_id").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in RAW_ORDER_COLUMNS if c != "order_id"
    ]
    return readable.orderBy(*order).limit(page_size)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled row count per loaded table, stacked into one result."""
    pin_settings(spark)
    names = ["raw_orders", "customers", "products", "stores", "order_event_files"]
    counts = [read_table(spark, tables_dir, n).agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("tbl"), "n")
              for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
