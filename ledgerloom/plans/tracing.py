"""Tracing figures and orders between tables that should agree.

``report_lineage`` names the landed files behind every reported figure,
``order_feed_reconciliation`` compares the event feed with the order files, and
``tracked_orders_resync`` repairs the tracked orders from their change feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.columns import REVENUE_TYPE, join_labels, label_if, line_revenue, revenue_sum
from ledgerloom.functions.json_paths import array_at, int_field, money_field, text_field
from ledgerloom.functions.timestamps import order_date
from ledgerloom.operators import enrich
from ledgerloom.plans import changes, events, sales
from ledgerloom.session import new_work_dir, pin_settings, run_clock
from ledgerloom.sources import documents, versions
from ledgerloom.sources.tables import ORDER_COLUMNS, read_table, write_table


def report_lineage(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order rows and revenue per landed file behind each figure of the daily, product and customer reports.

    The files' revenue is added up and compared with the three reports; a
    difference fails the run.
    """
    pin_settings(spark)
    day = F.date_format(order_date("order_ts_parsed"), "yyyy-MM-dd")
    keys = {"daily_sales": day, "product_sales": F.col("product_id"), "customer_sales": F.col("customer_id")}
    figures = F.explode(F.array(*[F.struct(F.lit(name).alias("report"), key.alias("report_key")) for name, key in keys.items()]))
    rows = sales.orders_enriched(spark, tables_dir).select("source_file", "quantity", "unit_price", figures.alias("figure"))
    lineage = rows.groupBy("figure.report", "figure.report_key", "source_file").agg(
        F.count(F.lit(1)).alias("order_rows"), revenue_sum().alias("revenue"))
    path = write_table(lineage, f"{out_dir or new_work_dir(spark, 'report_lineage')}/lineage")
    written = spark.read.parquet(path)

    reported = [
        sales.daily_sales(spark, tables_dir).withColumn("report_key", F.date_format("order_date", "yyyy-MM-dd")),
        sales.product_sales(spark, tables_dir).withColumn("report_key", F.col("product_id")),
        sales.customer_sales(spark, tables_dir).withColumn("report_key", F.col("customer_id"))]
    reported = [df.select(F.lit(name).alias("report"), "report_key", F.col("revenue").alias("figure"))
                for name, df in zip(keys, reported)]
    added = written.groupBy("report", "report_key").agg(F.sum("revenue").alias("added"))
    pairs = added.join(reported[0].unionByName(reported[1]).unionByName(reported[2]), ["report", "report_key"], "full")
    wrong = pairs.filter(~F.col("added").eqNullSafe(F.col("figure"))).select("report", "report_key").first()
    if wrong:
        raise ValueError(f"the files behind {wrong.report} of {wrong.report_key} do not add up to its figure")
    return written


def order_feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order of the event feed with its state in the order files, and both revenues.

    The newest document of an order counts.  ``order_state`` is ``clean``,
    ``rejected`` (landed, but not clean) or ``missing``.
    """
    pin_settings(spark)
    payload = F.col("payload")
    amounts = F.filter(
        F.transform(array_at(payload, "line_items"), lambda item: line_revenue(
            int_field(item, "quantity"), money_field(item, "unit_price")).cast(REVENUE_TYPE)), F.isnotnull)
    total = F.aggregate(amounts, F.lit(0).cast(REVENUE_TYPE), lambda a, b: (a + b).cast(REVENUE_TYPE))
    feed = documents.documents(read_table(spark, tables_dir, "order_event_files")).select(
        text_field(payload, "order_id").alias("order_id"), "loaded_at", "file_name", "element_index",
        text_field(payload, "customer_id").alias("feed_customer"), F.when(F.size(amounts) > 0, total).alias("feed_revenue"))
    newest = (feed.filter("order_id is not null").groupBy("order_id")
              .agg(F.max(F.struct("loaded_at", "file_name", "element_index", "feed_customer", "feed_revenue")).alias("d"))
              .select("order_id", "d.feed_customer", "d.feed_revenue"))
    clean = sales.clean_orders_latest(spark, tables_dir).select(
        "order_id", "customer_id", line_revenue().cast(REVENUE_TYPE).alias("order_revenue"), F.lit(True).alias("is_clean"))
    landed = enrich.with_match_flag(newest, read_table(spark, tables_dir, "raw_orders"), "order_id", "is_landed")
    state = F.when(F.col("is_clean"), "clean").when(F.col("is_landed"), "rejected").otherwise("missing")
    return landed.join(clean, "order_id", "left").select(
        "order_id", state.alias("order_state"),
        F.when(F.col("is_clean"), F.col("feed_customer").eqNullSafe(F.col("customer_id"))).alias("same_customer"),
        "feed_revenue", "order_revenue", (F.col("feed_revenue") - F.col("order_revenue")).cast(REVENUE_TYPE).alias("difference"))


def source_orders(feed: DataFrame) -> DataFrame:
    """(order_id, is_gone, source): each order as the last change of a change feed leaves it."""
    last = F.max(F.struct("changed_at", "change_id", "_action", F.struct(*ORDER_COLUMNS).alias("row")))
    return (feed.filter("order_id is not null").groupBy("order_id").agg(last.alias("last"))
            .select("order_id", (F.col("last._action") == "DELETE").alias("is_gone"), F.col("last.row").alias("source")))


def drifted(tracked: DataFrame, source: DataFrame) -> DataFrame:
    """(order_id, drift, tracked_rows, stale_columns): orders whose tracked rows disagree with ``source``."""
    differs = {c: F.max(~F.col(c).eqNullSafe(F.col(f"source.{c}"))).alias(f"_{c}") for c in ORDER_COLUMNS[1:]}
    per_order = tracked.join(source, "order_id").groupBy("order_id", "is_gone").agg(
        F.count(F.lit(1)).alias("tracked_rows"), *differs.values())
    stale = join_labels([label_if(F.col(f"_{c}"), c) for c in differs])
    drift = (F.when(F.col("is_gone"), "deleted").when(stale != "", "stale").when(F.col("tracked_rows") > 1, "duplicated"))
    return (per_order.select("order_id", drift.alias("drift"), "tracked_rows", stale.alias("stale_columns"))
            .filter("drift is not null")
            .withColumn("stale_columns", F.when(F.col("drift") == "stale", F.col("stale_columns"))))


def tracked_orders_resync(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tracked orders that disagree with their source; the repaired table is committed as ``repaired``.

    The merge of the change feed ignores deletes and some columns, so tracked
    orders drift.  Drifted orders are replaced by their source row, or removed if
    the source deleted them; all other rows stay.  A second check that still finds
    drift fails the run.
    """
    out = out_dir or new_work_dir(spark, "tracked_orders_resync")
    tracked = changes.merge_changes(spark, tables_dir, out)
    source = source_orders(read_table(spark, tables_dir, "order_changes"))
    found = spark.read.parquet(write_table(drifted(tracked, source), f"{out}/drift"))
    now = F.lit(run_clock()).cast("timestamp_ntz")
    renewed = (source.filter("not is_gone").join(found, "order_id", "left_semi").select("source.*")
               .withColumn("last_synced", now).select(*tracked.columns))
    repaired = tracked.join(found, "order_id", "left_anti").select(*tracked.columns).unionByName(renewed)
    version = versions.commit_new_version(spark, f"{out}/repaired", repaired, note="resync")
    left = drifted(versions.read_version(spark, f"{out}/repaired", version), source).first()
    if left:
        raise ValueError(f"order {left.order_id} still differs from its source after the repair")
    return found


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that share an order of the event feed, with how much more often than by chance.

    A basket holds the distinct products of an order, at most the whole
    catalogue.  Equal baskets are counted first, so pairs are made once for each
    different basket.
    """
    products = enrich.dimension(read_table(spark, tables_dir, "products"), "product_id", ["product_name"])
    items = events.flatten_line_items(spark, tables_dir).filter("order_id is not null").select("order_id", "product_id")
    baskets = (enrich.matched(items, products, "product_id").groupBy("order_id")
               .agg(F.sort_array(F.collect_set("product_id")).alias("basket")).groupBy("basket").agg(F.count(F.lit(1)).alias("n")))
    single = baskets.select(F.explode("basket").alias("product_id"), "n").groupBy("product_id").agg(F.sum("n").alias("orders"))
    named = single.join(products, "product_id")
    first = baskets.select("n", "basket", F.posexplode("basket").alias("at", "product_a"))
    pairs = (first.select("n", "product_a", F.explode(F.expr("slice(basket, at + 2, size(basket))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("n").alias("orders_together")))
    every = baskets.agg(F.sum("n").alias("baskets"))  # one row

    def side(name: str) -> DataFrame:
        return named.select(F.col("product_id").alias(f"product_{name}"), F.col("product_name").alias(f"name_{name}"),
                            F.col("orders").alias(f"orders_{name}"))

    lift = F.col("orders_together").cast("double") * F.col("baskets") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(side("a"), "product_a").join(side("b"), "product_b").crossJoin(every).select(
        "product_a", "product_b", "name_a", "name_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
