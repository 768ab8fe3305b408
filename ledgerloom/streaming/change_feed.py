"""Stream the order change feed into the tracked orders table.

The feed is a folder of Parquet files that grows as changes arrive.  A
Structured Streaming file source reads the files not yet seen (its
checkpoint makes each file be read once across runs), and every
micro-batch is merged into the tracked table inside ``foreachBatch``:

* replayed rows (the same ``change_id`` again, in the same or a later
  batch) count once: a batch is first de-duplicated on ``change_id`` and
  then anti-joined with the log of change ids already applied;
* only ``INSERT`` rows act; per order id the last by ``changed_at`` then
  ``change_id`` wins, and a winner older than the change already applied
  for its id is ignored, so the arrival order of files never matters;
* matched tracked rows take the winner's order time, quantity, price and
  update time, with ``last_synced`` set to the batch's run time; unmatched
  winners are inserted, and every ``INSERT`` with a null order id is added;
* an empty batch (or a run with no new file) merges nothing.

The tracked table is versioned (``ledgerloom.sources.versions``): a batch
writes the merged table as a new version and commits it with its batch id,
so a batch replayed after a crash sees its own commit and does nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators import merge
from ledgerloom.plans.changes import CHANGE_UPDATE_COLUMNS, TRACKED_COLUMNS, insert_changes
from ledgerloom.session import new_work_dir, pin_settings, run_clock
from ledgerloom.sources import versions
from ledgerloom.sources.paths import exists
from ledgerloom.sources.tables import MONEY, ORDER_COLUMNS, read_table, table_stream_path

CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_ts", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("updated_ts", T.StringType()),
    T.StructField("_action", T.StringType()),
    T.StructField("_is_update", T.BooleanType()),
    T.StructField("changed_at", T.TimestampNTZType()),
])
APPLIED_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("change_id", T.LongType()),
])


@dataclass
class ChangeFeedSync:
    """One change-feed folder merged into one versioned tracked table."""

    spark: SparkSession
    feed_root: str
    root: str

    @property
    def table(self) -> str:
        return f"{self.root}/tracked"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def tracked(self) -> DataFrame:
        return versions.read_latest(self.spark, self.table)

    def seed(self, tracked: DataFrame) -> None:
        """Make ``tracked`` version 0 of the table unless the table already exists."""
        if versions.latest_version(self.spark, self.table) is None:
            versions.commit_new_version(self.spark, self.table, tracked.select(*TRACKED_COLUMNS), note="seed")

    def _applied(self, before: int) -> DataFrame:
        """(order_id, changed_at, change_id) of the change applied last per order id, before a batch."""
        table = f"{self.root}/applied"
        for version in reversed(versions.committed_versions(self.spark, table)):
            if int(versions.commit_note(self.spark, table, version).split()[1]) < before:
                return versions.read_version(self.spark, table, version)
        return self.spark.createDataFrame([], APPLIED_SCHEMA)

    def _consumed_ids(self, before: int) -> DataFrame:
        """Changes consumed by the batches before one; what it logged itself in a run that died does not count."""
        path = f"{self.root}/consumed"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], T.StructType([T.StructField("change_id", T.LongType())]))
        return (self.spark.read.schema("change_id bigint, batch bigint").parquet(path)
                .filter(F.col("batch") < before).select("change_id"))

    def _batch_done(self, batch_id: int) -> bool:
        v = versions.latest_version(self.spark, self.table)
        note = versions.commit_note(self.spark, self.table, v) if v is not None else None
        return bool(note and note.startswith("batch ") and int(note.split()[1]) >= batch_id)

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of change rows; a no-op when nothing new is in it."""
        if self._batch_done(batch_id):
            return
        fresh = batch.dropDuplicates(["change_id"]).join(self._consumed_ids(batch_id), "change_id", "left_anti")
        path = f"{self.root}/_batches/{batch_id}"
        fresh.write.mode("overwrite").parquet(path)
        fresh = self.spark.read.schema(CHANGE_SCHEMA).parquet(path)
        if fresh.isEmpty():
            return
        winners = insert_changes(fresh, replays_once=False)
        applied = self._applied(batch_id)
        prior = applied.select("order_id", F.col("changed_at").alias("_a_at"), F.col("change_id").alias("_a_id"))
        newer = (winners.join(prior, "order_id", "left")
                 .filter(F.col("_a_at").isNull()
                         | (F.col("changed_at") > F.col("_a_at"))
                         | ((F.col("changed_at") == F.col("_a_at")) & (F.col("change_id") > F.col("_a_id"))))
                 .select(*winners.columns))
        touch = {"last_synced": F.lit(run_clock()).cast("timestamp_ntz")}
        merged = merge.upsert(self.tracked(), newer.select(*ORDER_COLUMNS), "order_id",
                              update_columns=CHANGE_UPDATE_COLUMNS, insert_columns=ORDER_COLUMNS,
                              set_on_touch=touch)
        new_applied = merge.last_per_key(
            applied.unionByName(newer.filter(F.col("order_id").isNotNull()).select(*APPLIED_SCHEMA.names)),
            "order_id", [F.col("changed_at"), F.col("change_id")])
        fresh.select("change_id").write.mode("overwrite").parquet(f"{self.root}/consumed/batch={batch_id}")
        versions.commit_new_version(self.spark, f"{self.root}/applied", new_applied, note=f"batch {batch_id}")
        versions.commit_new_version(self.spark, self.table, merged, note=f"batch {batch_id}")

    def run(self) -> DataFrame:
        """Consume every change file not yet read, then stop; return the tracked table."""
        feed = self.spark.readStream.schema(CHANGE_SCHEMA).option("maxFileAge", "36500d").parquet(self.feed_root)
        query = (feed.writeStream.foreachBatch(self.merge_batch)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return self.tracked()


def change_feed_sync(spark: SparkSession, tables_dir: str, feed_root: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Merge the changes landed under ``feed_root`` into the tracked orders; return the table.

    ``feed_root`` defaults to the stored ``order_changes`` table.  The first
    run on an ``out_dir`` seeds the table from ``orders_tracked``; later runs
    on it consume only change files landed since.
    """
    pin_settings(spark)
    feed_root = feed_root or table_stream_path(spark, tables_dir, "order_changes")
    sync = ChangeFeedSync(spark, feed_root, out_dir or new_work_dir(spark, "change_feed_sync"))
    sync.seed(read_table(spark, tables_dir, "orders_tracked"))
    return sync.run()
