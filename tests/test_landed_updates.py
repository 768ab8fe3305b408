import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import builds, landed_updates
from ledgerloom.sources import versions
from ledgerloom.sources.tables import RAW_ORDERS_SCHEMA

# Made-up exports: a customer changes segment twice, a store its region, a product its category.
EXPORTS = {
    "customers/customers_1.csv": "customer_id,customer_name,segment,city,created_date\n{c},Ann,Consumer,Ulm,x\n{c},Ann,New segment,Ulm,x\n",
    "products/products_1.csv": "product_id,product_name,category,unit_price,active_flag\n{p},Pen,New category,1.00,TRUE\n",
    "stores/stores_1.csv": "store_id,store_name,region\n{s},Moved,Nowhere\nST-new,New,North\n",
}


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def land(root, name, text):
    path = f"{root}/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)


@pytest.fixture()
def tables(spark, odd_dir):
    return {name: spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("raw_orders", "stores", "products", "customers")}


def test_rows_landing_later_under_a_known_file_are_taken_in(spark, tables, scratch_dir):
    raw = tables.pop("raw_orders")
    track = builds.SqlTrack(spark, f"{scratch_dir}/refreshed")
    track.run(raw.filter(F.xxhash64("order_id", "updated_ts") % 2 == 0), **tables)
    track.run(raw, **tables)
    full = builds.SqlTrack(spark, f"{scratch_dir}/full")
    full.run(raw, **tables)
    for name in [*builds.TRACK_REPORTS, "clean"]:
        assert bag(track.read(name)) == bag(full.read(name)), name


def test_reports_follow_changed_dimensions_though_no_order_landed(spark, odd_dir, tables, scratch_dir):
    raw = tables.pop("raw_orders")
    out, root = f"{scratch_dir}/out", f"{scratch_dir}/landing"
    os.makedirs(root)
    before = bag(landed_updates.reference_change_refresh(spark, odd_dir, root, out))
    ids = raw.groupBy("customer_id", "product_id", "store_id").count().dropna().orderBy(F.col("count").desc(), "product_id").first()
    for name, text in EXPORTS.items():
        land(root, f"reference/{name}", text.format(c=ids["customer_id"], p=ids["product_id"], s=ids["store_id"]))
    after = bag(landed_updates.reference_change_refresh(spark, odd_dir, root, out))
    assert before != after and any("New category" in row for row in after) and any("Nowhere" in row for row in after)
    changed = {name: versions.read_latest(spark, f"{out}/dimensions/{name}") for name in tables}
    full, track = builds.SqlTrack(spark, f"{scratch_dir}/full"), builds.SqlTrack(spark, f"{out}/track")
    full.run(raw, **changed)
    for name in builds.TRACK_REPORTS:
        assert bag(track.read(name)) == bag(full.read(name)), name
    # A customer-free report stays as it was, and a rerun publishes nothing.
    assert track.version("daily_sales") == 0 and track.version("segment_sales") == 1
    published = versions.committed_versions(spark, f"{out}/track/published")
    assert bag(landed_updates.reference_change_refresh(spark, odd_dir, root, out)) == after
    assert versions.committed_versions(spark, f"{out}/track/published") == published


def test_a_backfill_is_appended_once(spark, scratch_dir):
    at = dt.datetime(2026, 1, 5)
    rows = [("O1", "2026-01-01 10:00:00", "C1", "P1", "S1", 1, None, "2026-01-01 10:00:00", None, "f1", at),
            ("O2", "no date", "C1", "P1", "S1", 2, None, "2026-01-01 10:00:00", None, "f1", at)]
    spark.createDataFrame(rows, RAW_ORDERS_SCHEMA).write.parquet(f"{scratch_dir}/tables/raw_orders.parquet")
    header = "order_id,order_ts,customer_id,product_id,store_id,quantity,unit_price,updated_ts\n"
    line = "{},{},C1,P1,S1,{},2.50,{}\n"
    root, out = f"{scratch_dir}/root", f"{scratch_dir}/out"

    def run():
        return {r["order_date"] and r["order_date"].day: tuple(map(float, r[1:])) for r in
                landed_updates.backfill_restatement(spark, f"{scratch_dir}/tables", root, out).collect()}

    newer = line.format("O1", "2026-01-02 10:00:00", 4, "2026-01-03 10:00:00")
    land(root, "landing/a.csv", header + newer + newer + "short,line\n" + line.format("O2", "2026-01-02 10:00:00", 9, "2025-01-01 10:00:00"))
    assert run() == {1: (1, 0, 0, 0), 2: (0, 1, 0, 10), None: (1, 1, 0, 0)}
    clean = versions.committed_versions(spark, f"{out}/clean_orders/clean")
    assert run() == {1: (1, 0, 0, 0), 2: (0, 1, 0, 10), None: (1, 1, 0, 0)}
    assert versions.committed_versions(spark, f"{out}/clean_orders/clean") == clean
    land(root, "landing/b.csv", header + line.format("O3", "2026-01-02 10:00:00", 1, ""))
    assert run() == {2: (1, 2, 10, 12.5), None: (1, 1, 0, 0)}


def test_a_refresh_looks_for_new_rows_once(spark, scratch_dir, monkeypatch):
    rows = [(f"O{i}", "2026-01-01 10:00:00", "C1", "P1", "S1", 1, None, "2026-01-01 10:00:00", None, f"f{i}", dt.datetime(2026, 1, 5))
            for i in range(3)]
    raw, plans, commit = spark.createDataFrame(rows, RAW_ORDERS_SCHEMA), {}, versions.commit_new_version

    def observed(session, table, df, **more):
        plans[os.path.basename(table)] = df._jdf.queryExecution().analyzed().toString()
        return commit(session, table, df, **more)

    track = builds.CleanTrack(spark, f"{scratch_dir}/track")
    track.refresh(raw.filter("source_file != 'f2'"))
    monkeypatch.setattr(versions, "commit_new_version", observed)
    assert track.refresh(raw).count() == 3
    # Files are told apart by row hashes; the tables of new rows don't compute them again.
    assert "xxhash64" in plans["files"]
    assert not [name for name in ("changed", "state", "clean") if "xxhash64" in plans[name]]


def test_a_changed_dimension_takes_one_look_at_the_orders_of_its_groups(spark, tables, scratch_dir, monkeypatch):
    raw, plans, commit = tables.pop("raw_orders"), {}, versions.commit_new_version

    def observed(session, table, df, **more):
        plans[os.path.basename(table)] = df._jdf.queryExecution().optimizedPlan().toString()
        return commit(session, table, df, **more)

    track, full = builds.SqlTrack(spark, f"{scratch_dir}/track"), builds.SqlTrack(spark, f"{scratch_dir}/full")
    track.run(raw, **tables)
    renamed = F.when(F.crc32("customer_id") % 2 == 0, "New segment").otherwise(F.col("segment"))
    tables["customers"] = tables["customers"].withColumn("segment", renamed)
    monkeypatch.setattr(versions, "commit_new_version", observed)
    track.run(None, **tables)
    assert "daily_sales" not in plans and plans["segment_sales"].count("Relation [order_id#") == 1
    full.run(raw, **tables)
    for name in [*builds.TRACK_REPORTS, "clean"]:
        assert bag(track.read(name)) == bag(full.read(name)), name


def test_a_first_backfill_reads_stored_orders_for_the_first_clean_table_only(spark, scratch_dir, monkeypatch):
    # The stored orders hold rows of a file that lands again with another row.
    rows = [(name, "2026-01-01 10:00:00", "C1", "P1", "S1", 1, None, None, None, "landing/a.csv", dt.datetime(2026, 1, 5))
            for name in ("O1", "O1", None)]
    spark.createDataFrame(rows, RAW_ORDERS_SCHEMA).write.parquet(f"{scratch_dir}/tables/raw_orders.parquet")
    land(f"{scratch_dir}/root", "landing/a.csv", "order_id,order_ts,product_id,quantity\nO2,2026-01-01 10:00:00,P1,1\n,,P1,1\n")
    read, commit = {}, versions.commit_new_version

    def observed(session, table, df, **more):
        read.setdefault(os.path.basename(table), []).append(any("raw_orders.parquet" in file for file in df.inputFiles()))
        return commit(session, table, df, **more)

    monkeypatch.setattr(versions, "commit_new_version", observed)
    for _ in range(2):
        result = landed_updates.backfill_restatement(spark, f"{scratch_dir}/tables", f"{scratch_dir}/root", f"{scratch_dir}/out")
        assert [tuple(r)[1:3] for r in result.collect()] == [(1, 2)]
        # The second run finds every file as it was.
        assert read["landed"] == [False] and read["state"] == [True, False]
