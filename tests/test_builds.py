import datetime as dt
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F
from ledgerloom.plans import builds
from ledgerloom.plans.changes import CHANGE_UPDATE_COLUMNS
from ledgerloom.streaming.change_feed import ChangeFeedSync
from test_changes import ORDER, brute_force_merge


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_declarative_build_stops_before_writing_when_a_source_is_missing(spark, odd_dir, scratch_dir):
    tables = f"{scratch_dir}/tables"
    os.makedirs(tables)
    for name in ["raw_orders", "products"]:
        shutil.copy(f"{odd_dir}/{name}.parquet", f"{tables}/{name}.parquet")
    out = f"{scratch_dir}/build"
    with pytest.raises(builds.MissingSourceError, match="customers"):
        builds.declarative_orders_build(spark, tables, out_dir=out)
    assert not os.path.exists(out) or not os.listdir(out)


def test_declarative_build_keeps_expectation_counts_and_gate(spark, odd_dir, scratch_dir):
    out = f"{scratch_dir}/build"
    counts = {r.table_name: r.row_count for r in builds.declarative_orders_build(spark, odd_dir, out_dir=out).collect()}
    assert list(counts) == builds.DECLARATIVE_TABLES
    metrics = spark.read.parquet(f"{out}/_run/expectation_metrics")
    assert metrics.count() > 0
    gate = spark.read.parquet(f"{out}/_run/quality_gate")
    assert gate.count() > 0


def test_declarative_build_finds_the_newest_rows_once(spark, odd_dir, scratch_dir, monkeypatch):
    plans, write = [], builds.write_table

    def observed(df, path):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return write(df, path)

    monkeypatch.setattr(builds, "write_table", observed)
    builds.declarative_orders_build(spark, odd_dir, out_dir=f"{scratch_dir}/build")
    # The clean table is written along with its counts; no other table needs the ranked rows again.
    assert plans and not [p for p in plans if "row_number" in p]


def _landed_before(raw, cutoff):
    return raw.filter(F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz"))


def test_change_feed_consumes_each_change_once_across_restarts(spark, odd_dir, scratch_dir):
    tracked_df = spark.read.parquet(f"{odd_dir}/orders_tracked.parquet")
    changes_df = spark.read.parquet(f"{odd_dir}/order_changes.parquet")
    tracked = [r.asDict() for r in tracked_df.collect()]
    feed = [r.asDict() for r in changes_df.orderBy("change_id").collect()]
    ids = sorted({r["change_id"] for r in feed})
    middle = ids[len(ids) // 2]
    feed_root = f"{scratch_dir}/feed"
    sync = ChangeFeedSync(spark, feed_root, f"{scratch_dir}/sync")
    sync.seed(tracked_df)
    first = changes_df.filter(F.col("change_id") < middle)
    first.write.parquet(f"{feed_root}/part=1")
    sync.run()
    changes_df.filter(F.col("change_id") >= middle).write.parquet(f"{feed_root}/part=2")
    # A replayed delivery of the first file: copies that must add nothing.
    first.write.parquet(f"{feed_root}/part=3")
    sync.run()
    before_idle = bag(sync.tracked())
    sync.run()
    assert bag(sync.tracked()) == before_idle

    original = {tuple(t[c] for c in ORDER): t["last_synced"] for t in tracked}
    got = Counter()
    for r in sync.tracked().collect():
        key = tuple(r[c] for c in ORDER)
        got[key + ("old" if original.get(key) == r["last_synced"] else "touched",)] += 1
    want = brute_force_merge(tracked, feed, CHANGE_UPDATE_COLUMNS, replays_once=True)
    assert Counter(k[:-1] for k in got.elements()) == Counter(k[:-1] for k in want.elements())


def test_change_feed_skips_merge_when_nothing_is_pending(spark, odd_dir, scratch_dir):
    tracked_df = spark.read.parquet(f"{odd_dir}/orders_tracked.parquet")
    feed_root = f"{scratch_dir}/feed"
    os.makedirs(feed_root)
    sync = ChangeFeedSync(spark, feed_root, f"{scratch_dir}/sync")
    sync.seed(tracked_df)
    assert bag(sync.run()) == bag(tracked_df.select(*tracked_df.columns))
