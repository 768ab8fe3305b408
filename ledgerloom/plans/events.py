"""Order-event queries over the landed JSON order documents.

Documents are flattened with ``posexplode`` into relational rows: one per
line item and one per status event.  Field reads are exact-key, typed
``try_`` reads, so a misspelled key, a quantity written as text or a cut-off
file never fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import revenue_sum
from ledgerloom.functions.json_paths import array_at, int_field, money_field, text_field
from ledgerloom.functions.timestamps import parse_ts
from ledgerloom.operators import enrich
from ledgerloom.session import new_work_dir, pin_settings
from ledgerloom.sources import documents as docs
from ledgerloom.sources.tables import RAW_ORDER_COLUMNS, read_table, write_table

#: Event times are written with a ``T`` and a ``Z``, or with a space.
EVENT_TIME_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss'Z'", "yyyy-MM-dd HH:mm:ss")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_settings(spark)
    return read_table(spark, tables_dir, "order_event_files")


def line_items(documents: DataFrame) -> DataFrame:
    """One row per element of each document's ``line_items`` array."""
    exploded = documents.select(
        "file_name", "element_index",
        text_field(F.col("payload"), "order_id").alias("order_id"),
        text_field(F.col("payload"), "customer_id").alias("customer_id"),
        F.posexplode(array_at(F.col("payload"), "line_items")).alias("item_index", "item"),
    )
    item = F.col("item")
    return exploded.select(
        "file_name", "element_index", F.col("item_index").cast("int"), "order_id", "customer_id",
        text_field(item, "product_id").alias("product_id"),
        int_field(item, "quantity").alias("quantity"),
        money_field(item, "unit_price").alias("unit_price"),
    )


def status_events(documents: DataFrame) -> DataFrame:
    """One row per element of each document's ``status_events`` array; times stay text."""
    exploded = documents.select(
        "file_name", "element_index",
        text_field(F.col("payload"), "order_id").alias("order_id"),
        F.posexplode(array_at(F.col("payload"), "status_events")).alias("event_index", "event"),
    )
    event = F.col("event")
    return exploded.select(
        "file_name", "element_index", F.col("event_index").cast("int"), "order_id",
        text_field(event, "status").alias("status"),
        text_field(event, "event_ts").alias("event_ts"),
    )


def headers(documents: DataFrame) -> DataFrame:
    """Top-level order_id, customer_id and channel of each document, as text."""
    p = F.col("payload")
    return documents.select("file_name", "element_index",
                            text_field(p, "order_id").alias("order_id"),
                            text_field(p, "customer_id").alias("customer_id"),
                            text_field(p, "channel").alias("channel"))


def load_json_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One semi-structured payload row per element of each parseable file."""
    return docs.documents(_files(spark, tables_dir))


def flatten_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line items of every parseable order document."""
    return line_items(docs.documents(_files(spark, tables_dir)))


def flatten_status_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status events of every parseable order document."""
    return status_events(docs.documents(_files(spark, tables_dir)))


def event_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields of every parseable order document."""
    return headers(docs.documents(_files(spark, tables_dir)))


def order_events_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write documents, unreadable files, line items and status events; return line items.

    Documents are written once and both flattenings read that copy, so each
    body is parsed one time.
    """
    out = out_dir or new_work_dir(spark, "order_events_ingest")
    files = _files(spark, tables_dir)
    write_table(docs.documents(files), f"{out}/documents")
    write_table(docs.unreadable_files(files), f"{out}/unreadable_files")
    stored = spark.read.parquet(f"{out}/documents")
    write_table(line_items(stored), f"{out}/line_items")
    write_table(status_events(stored), f"{out}/status_events")
    items = spark.read.parquet(f"{out}/line_items")
    return items.select("file_name", "order_id", "customer_id", "product_id", "quantity", "unit_price")


def event_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and units per product category from the event feed's line items."""
    items = flatten_line_items(spark, tables_dir).filter(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    products = read_table(spark, tables_dir, "products")
    joined = enrich.enrich(items, products, "product_id", ["category"])
    return joined.groupBy("category").agg(revenue_sum().alias("revenue"),
                                         F.sum("quantity").cast("bigint").alias("units"))


def latest_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status per order: the lower-cased status of its latest readable event.

    Ties at the latest time go to the alphabetically last status.  The
    aggregate is ``max_by`` over a (time, status) struct, computed partially
    in every task, so an order with many events is reduced before the
    shuffle.
    """
    events = flatten_status_events(spark, tables_dir).filter(
        F.col("order_id").isNotNull() & F.col("status").isNotNull())
    timed = events.withColumn("status_at", parse_ts("event_ts", EVENT_TIME_FORMATS)).filter(
        F.col("status_at").isNotNull())
    latest = F.max(F.struct(F.col("status_at"), F.lower("status").alias("status")))
    agg = timed.groupBy("order_id").agg(latest.alias("_latest"), F.count(F.lit(1)).alias("n_events"))
    return agg.select("order_id", F.col("_latest.status").alias("status"),
                      F.col("_latest.status_at").alias("status_at"), "n_events")


def event_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null order ids named by the order documents."""
    ids = docs.documents(_files(spark, tables_dir)).select(
        text_field(F.col("payload"), "order_id").alias("order_id"))
    return ids.filter(F.col("order_id").isNotNull()).distinct()


def orders_in_event_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order rows whose order id is named by an order document (semi-join)."""
    raw = read_table(spark, tables_dir, "raw_orders")
    return raw.join(event_order_ids(spark, tables_dir), on="order_id", how="left_semi").select(*RAW_ORDER_COLUMNS)


