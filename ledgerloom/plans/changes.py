"""Change feeds, upserts and refreshes of the order tables.

``orders_tracked`` is the target of change merges and ``order_changes`` its
feed: an update is a ``DELETE`` image and an ``INSERT`` image with
``_is_update`` true.  Merges act on ``INSERT`` rows only; per order id the
last one by ``changed_at`` then ``change_id`` wins.  Every merge writes the
merged table as a new complete version and returns that version.

Refreshes keep the latest-version clean table (and a report on it) equal
to a full rebuild while recomputing only the order ids, or the report
groups, that new rows touch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import enrich, merge, reports
from ledgerloom.plans import cleaning
from ledgerloom.plans.sales import STORE_COLUMNS
from ledgerloom.session import as_utc, new_work_dir, pin_settings, run_clock
from ledgerloom.sources import versions
from ledgerloom.sources.tables import ORDER_COLUMNS, RAW_ORDER_COLUMNS, read_table, write_table

#: Columns a change merge updates on a match; ids and dimensions never change.
CHANGE_UPDATE_COLUMNS = ["order_ts", "quantity", "unit_price", "updated_ts"]
TRACKED_COLUMNS = ORDER_COLUMNS + ["last_synced"]


def insert_changes(changes: DataFrame, replays_once: bool = True) -> DataFrame:
    """The winning ``INSERT`` row per order id; rows with a null id all stay.

    With ``replays_once`` replayed copies (same ``change_id``) count once.
    """
    if replays_once:
        changes = changes.dropDuplicates(["change_id"])
    inserts = changes.filter(F.col("_action") == "INSERT")
    return merge.last_per_key(inserts, "order_id", [F.col("changed_at"), F.col("change_id")])


def apply_changes(tracked: DataFrame, changes: DataFrame, synced_at: _dt.datetime,
                  update_columns: list[str] | None = None, replays_once: bool = True) -> DataFrame:
    """Merge the winning inserts of a change feed into the tracked orders."""
    source = insert_changes(changes, replays_once).select(*ORDER_COLUMNS)
    touch = {"last_synced": F.lit(synced_at).cast("timestamp_ntz")}
    return merge.upsert(tracked.select(*TRACKED_COLUMNS), source, "order_id",
                        update_columns=update_columns, insert_columns=ORDER_COLUMNS, set_on_touch=touch)


def _commit_and_read(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    table = out_dir or new_work_dir(spark, name)
    v = versions.commit_new_version(spark, table, df, note=name)
    return spark.read.parquet(f"{table}/v={v}")


def merge_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the change feed's winning inserts: matches take all eight order columns."""
    pin_settings(spark)
    tracked = read_table(spark, tables_dir, "orders_tracked")
    changes = read_table(spark, tables_dir, "order_changes")
    merged = apply_changes(tracked, changes, run_clock(), update_columns=ORDER_COLUMNS[1:], replays_once=False)
    return _commit_and_read(spark, merged, "merge_upsert", out_dir)


def merge_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the change feed: inserts only, four value columns updated, deletes ignored."""
    pin_settings(spark)
    tracked = read_table(spark, tables_dir, "orders_tracked")
    changes = read_table(spark, tables_dir, "order_changes")
    merged = apply_changes(tracked, changes, run_clock(), update_columns=CHANGE_UPDATE_COLUMNS)
    return _commit_and_read(spark, merged, "merge_changes", out_dir)


def pending(changes: DataFrame, consumed_through: _dt.datetime) -> DataFrame:
    """(has_data, n): change rows after the consumed point, replays counted."""
    later = changes.filter(F.col("changed_at") > F.lit(as_utc(consumed_through)).cast("timestamp_ntz"))
    return later.agg(F.count(F.lit(1)).alias("n")).select((F.col("n") > 0).alias("has_data"), "n")


def pending_changes(spark: SparkSession, tables_dir: str, consumed_through: _dt.datetime) -> DataFrame:
    """Whether order changes are waiting after ``consumed_through``, and how many."""
    pin_settings(spark)
    return pending(read_table(spark, tables_dir, "order_changes"), consumed_through)


def merge_pending(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Merge the changes that no earlier run on ``out_dir`` consumed; return (has_data, n), the changes merged.

    The last change consumed is published together with the merged table, so a
    run that dies consumes nothing and no change is merged twice.  With nothing
    waiting, a run only reads the feed.
    """
    pin_settings(spark)
    done = versions.published(spark, out_dir)
    place = F.struct(F.unix_micros(F.col("changed_at").cast("timestamp")).alias("at"), F.col("change_id").alias("id"))
    waiting = read_table(spark, tables_dir, "order_changes")
    if done is not None:
        waiting = waiting.filter(place > F.struct(F.lit(done["changed_at"]).cast("long").alias("at"),
                                                  F.lit(done["change_id"]).cast("long").alias("id")))
    n, last = waiting.agg(F.count(F.lit(1)), F.max(place)).first()
    if n:
        tracked = (read_table(spark, tables_dir, "orders_tracked") if done is None
                   else versions.read_version(spark, f"{out_dir}/tracked", done["tracked"]))
        merged = apply_changes(tracked, waiting, run_clock(), update_columns=CHANGE_UPDATE_COLUMNS)
        version = versions.commit_new_version(spark, f"{out_dir}/tracked", merged, note="merge_pending")
        versions.publish(spark, out_dir, {"tracked": version, "changed_at": last["at"], "change_id": last["id"]})
    return spark.createDataFrame([(n > 0, n)], "has_data boolean, n long")


def landed_before(raw: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    return raw.filter(F.col("landed_at") < F.lit(as_utc(cutoff)).cast("timestamp_ntz"))


def landed_since(raw: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    return raw.filter(F.col("landed_at") >= F.lit(as_utc(cutoff)).cast("timestamp_ntz"))


def change_capture(spark: SparkSession, tables_dir: str, cutoff: _dt.datetime) -> DataFrame:
    """Changes of the latest-version clean table between the cutoff and now."""
    pin_settings(spark)
    raw = read_table(spark, tables_dir, "raw_orders")
    before = cleaning.clean_latest(landed_before(raw, cutoff))
    after = cleaning.clean_latest(raw)
    return merge.change_rows(before, after, "order_id")


def correction_upsert(spark: SparkSession, tables_dir: str, cutoff: _dt.datetime,
                      out_dir: str | None = None) -> DataFrame:
    """Upsert rows landed since ``cutoff`` (newest per order id) into the earlier rows."""
    pin_settings(spark)
    raw = read_table(spark, tables_dir, "raw_orders")
    target = landed_before(raw, cutoff)
    batch = cleaning.newest_per_order(landed_since(raw, cutoff))
    merged = merge.upsert(target, batch, "order_id", update_columns=RAW_ORDER_COLUMNS[1:],
                          insert_columns=RAW_ORDER_COLUMNS)
    return _commit_and_read(spark, merged, "correction_upsert", out_dir)


#: Clean-table rows carry every raw column so later refreshes can break ties.
def _usable(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("order_id").isNotNull() & (F.col("quantity") > 0) & F.col("product_id").isNotNull())


def latest_rows(raw: DataFrame) -> DataFrame:
    """Newest filtered row per order id with all raw columns (the refresh state)."""
    return cleaning.newest_per_order(_usable(raw))


def as_clean_table(state: DataFrame) -> DataFrame:
    """Project the refresh state onto the latest-version clean table."""
    return state.withColumn("order_ts_parsed", cleaning.parse_order_time("order_ts")).select(*cleaning.LATEST_COLUMNS)


def refresh_state(old_state: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Refresh the newest-row state with newly landed rows, touching only their ids.

    The newest row per id over all rows equals the newest over the old
    state's row and the new rows of that id, so only the state rows of the
    ids in ``new_rows`` are read back and recomputed.
    """
    keys = new_rows.select("order_id")
    # All rows of the state are usable.  Said here, so that those to keep and those to renew come from one shuffle.
    old_state = _usable(old_state)
    return merge.refresh_keys(old_state, old_state.unionByName(new_rows), keys, latest_rows, "order_id")


def refresh_clean_table(spark: SparkSession, tables_dir: str, cutoff: _dt.datetime) -> DataFrame:
    """The clean table of rows before ``cutoff``, refreshed with the rows landed since."""
    pin_settings(spark)
    raw = read_table(spark, tables_dir, "raw_orders")
    before = f"{new_work_dir(spark, 'refresh_clean_table')}/before"
    old_state = spark.read.parquet(write_table(latest_rows(landed_before(raw, cutoff)), before))
    return as_clean_table(refresh_state(old_state, landed_since(raw, cutoff)))


def refresh_report_table(spark: SparkSession, tables_dir: str, cutoff: _dt.datetime) -> DataFrame:
    """The daily store report before ``cutoff``, refreshed for the groups new rows touch.

    The states before and after are written once and read back, since every
    step of the refresh needs them.
    """
    pin_settings(spark)
    work = new_work_dir(spark, "refresh_report_table")
    raw = read_table(spark, tables_dir, "raw_orders")
    stores = read_table(spark, tables_dir, "stores")
    new_raw = landed_since(raw, cutoff)
    old_state = spark.read.parquet(write_table(latest_rows(landed_before(raw, cutoff)), f"{work}/before"))
    new_state = spark.read.parquet(write_table(refresh_state(old_state, new_raw), f"{work}/after"))
    old_clean, new_clean = (reports.with_order_date(enrich.enrich(as_clean_table(s), stores, "store_id", STORE_COLUMNS))
                            for s in (old_state, new_state))
    keys = new_raw.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    old_images = old_clean.join(keys, "order_id", "left_semi")
    new_images = new_clean.join(keys, "order_id", "left_semi")
    return merge.refresh_groups(reports.daily_store_revenue(old_clean), old_images, new_images, new_clean,
                                reports.daily_store_revenue, ["order_date", "store_id"])
