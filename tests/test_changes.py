import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from ledgerloom.operators import enrich, merge
from ledgerloom.operators.dedup import with_key_count
from ledgerloom.plans import changes, cleaning
from ledgerloom.plans.sales import STORE_COLUMNS
from ledgerloom.sources import versions

ORDER = ["order_id", "order_ts", "customer_id", "product_id", "store_id", "quantity", "unit_price", "updated_ts"]


def brute_force_merge(tracked, change_rows, update_cols, replays_once):
    if replays_once:
        seen, rows = set(), []
        for r in change_rows:
            if r["change_id"] not in seen:
                seen.add(r["change_id"])
                rows.append(r)
        change_rows = rows
    inserts = [r for r in change_rows if r["_action"] == "INSERT"]
    winners, null_rows = {}, []
    for r in inserts:
        if r["order_id"] is None:
            null_rows.append(r)
        elif r["order_id"] not in winners or (r["changed_at"], r["change_id"]) > (
                winners[r["order_id"]]["changed_at"], winners[r["order_id"]]["change_id"]):
            winners[r["order_id"]] = r
    out, matched = [], set()
    for t in tracked:
        w = winners.get(t["order_id"]) if t["order_id"] is not None else None
        if w is None:
            out.append(tuple(t[c] for c in ORDER) + ("old",))
        else:
            matched.add(t["order_id"])
            out.append(tuple(w[c] if c in update_cols else t[c] for c in ORDER) + ("touched",))
    for k, w in winners.items():
        if k not in matched:
            out.append(tuple(w[c] for c in ORDER) + ("touched",))
    for w in null_rows:
        out.append(tuple(w[c] for c in ORDER) + ("touched",))
    return Counter(out)


@pytest.mark.parametrize("fn,update_cols,replays_once", [
    (changes.merge_changes, changes.CHANGE_UPDATE_COLUMNS, True),
    (changes.merge_upsert, ORDER[1:], False),
])
def test_merge_matches_brute_force(spark, odd_dir, scratch_dir, fn, update_cols, replays_once):
    tracked = [r.asDict() for r in spark.read.parquet(f"{odd_dir}/orders_tracked.parquet").collect()]
    feed = [r.asDict() for r in spark.read.parquet(f"{odd_dir}/order_changes.parquet").orderBy("change_id").collect()]
    before = {tuple(t[c] for c in ORDER): t["last_synced"] for t in tracked}
    merged = fn(spark, odd_dir, out_dir=f"{scratch_dir}/t").collect()
    got = Counter()
    for r in merged:
        key = tuple(r[c] for c in ORDER)
        got[key + ("old" if before.get(key) == r["last_synced"] else "touched",)] += 1
    want = brute_force_merge(tracked, feed, update_cols, replays_once)
    # A row equal to an untouched original is indistinguishable by value; compare values only.
    def strip(c):
        return Counter(k[:-1] for k in c.elements())
    assert strip(got) == strip(want)


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "k string, v int")
    source = spark.createDataFrame([("a", 10), ("c", 30), (None, 40)], "k string, v int")
    once = merge.upsert(target, source, "k")
    twice = merge.upsert(once, source.filter(F.col("k").isNotNull()), "k")
    rows = Counter(tuple(r) for r in once.collect())
    assert rows == Counter({("a", 10): 2, ("b", 2): 1, (None, 3): 1, ("c", 30): 1, (None, 40): 1})
    assert Counter(tuple(r) for r in twice.collect()) == rows


def test_update_to_null_is_kept(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    source = spark.createDataFrame([("a", None)], "k string, v int")
    assert [tuple(r) for r in merge.upsert(target, source, "k").collect()] == [("a", None)]


def test_change_capture_replays_to_after(spark, odd_dir):
    cutoff = dt.datetime(2026, 9, 1)
    rows = changes.change_capture(spark, odd_dir, cutoff).collect()
    raw = spark.read.parquet(f"{odd_dir}/raw_orders.parquet")
    before = {r.order_id: tuple(r) for r in cleaning.clean_latest(changes.landed_before(raw, cutoff)).collect()}
    after = {r.order_id: tuple(r) for r in cleaning.clean_latest(raw).collect()}
    state = dict(before)
    for r in rows:
        if r._action == "DELETE":
            assert state.pop(r.order_id) == tuple(r)[:-2]
    for r in rows:
        if r._action == "INSERT":
            state[r.order_id] = tuple(r)[:-2]
    assert state == after
    assert all(r._is_update == (r.order_id in before and r.order_id in after) for r in rows)


def test_pending_changes(spark, odd_dir):
    row = changes.pending_changes(spark, odd_dir, dt.datetime(2030, 1, 1)).first()
    assert (row.has_data, row.n) == (False, 0)
    row = changes.pending_changes(spark, odd_dir, dt.datetime(2000, 1, 1)).first()
    assert row.has_data and row.n == spark.read.parquet(f"{odd_dir}/order_changes.parquet").count()


def test_pending_changes_are_merged_once(spark, odd_dir, scratch_dir):
    feed = spark.read.parquet(f"{odd_dir}/order_changes.parquet")
    times = sorted(r["changed_at"] for r in feed.select("changed_at").collect())
    middle = times[len(times) // 2]
    spark.read.parquet(f"{odd_dir}/orders_tracked.parquet").write.parquet(f"{scratch_dir}/tables/orders_tracked.parquet")
    path, out = f"{scratch_dir}/tables/order_changes.parquet", f"{scratch_dir}/out"
    first, later = (feed.filter(F.col("changed_at") <= middle), feed.filter(F.col("changed_at") > middle))
    first.write.parquet(path)
    counts = [first.count(), later.count()]
    assert tuple(changes.merge_pending(spark, f"{scratch_dir}/tables", out).first()) == (True, counts[0])
    later.write.mode("append").parquet(path)
    assert tuple(changes.merge_pending(spark, f"{scratch_dir}/tables", out).first()) == (True, counts[1])
    assert tuple(changes.merge_pending(spark, f"{scratch_dir}/tables", out).first()) == (False, 0)
    assert versions.committed_versions(spark, f"{out}/tracked") == [0, 1]
    whole = changes.merge_changes(spark, odd_dir).drop("last_synced")
    got = versions.read_latest(spark, f"{out}/tracked").drop("last_synced")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, whole.collect()))


def test_rows_without_a_key_are_spread(spark):
    rows = spark.range(4_000).select(F.when(F.col("id") < 3_000, None).otherwise(F.col("id") % 500).cast("string").alias("order_id"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        counted = with_key_count(rows, "order_id", "n")
        assert Counter(r["n"] for r in counted.collect()) == {None: 3_000, 2: 1_000}
        places = counted.withColumn("partition", F.spark_partition_id()).collect()
        sizes = Counter(r["partition"] for r in places if r["order_id"] is None)
        assert len(sizes) == 8 and max(sizes.values()) < 600
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_only_counts_of_repeated_keys_are_joined(spark):
    rows = spark.createDataFrame([("a",), ("a",), ("b",), ("",), (None,), (None,)], "order_id string")
    counted = with_key_count(rows, "order_id", "n")
    assert Counter(map(tuple, counted.collect())) == {("a", 2): 2, ("b", 1): 1, ("", 1): 1, (None, None): 2}
    joined = counted._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")[1]
    assert re.search(r"Filter .*n#\d+L > 1\b", joined)
