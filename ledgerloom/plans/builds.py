"""End-to-end builds of the layered order tables.

Each build writes its layers as Parquet tables under one output folder
(by default a fresh folder under the session's shared checkpoint folder)
and reads every layer back from what it wrote before deriving the next.
Reading back cuts the lineage at each layer: a lost executor recomputes at
most one layer, and each layer is computed once however many later tables
use it.

``batch_medallion_build``   notebook track: bronze copy, strict clean,
                            enriched silver, three gold revenue tables.
``declarative_orders_build`` six dependent tables under the expectation
                            policy, checked sources, expectation metrics
                            and a quality gate after success.
``SqlTrack``                latest-version clean table and four reports,
                            refreshed from newly landed rows and changed
                            dimensions (only touched order ids and report
                            groups are recomputed).
``capstone_reports``        three reports, the rejected-records table and
                            one appended reconciliation row.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators import dedup, enrich, merge, quality, reports
from ledgerloom.plans import changes, cleaning
from ledgerloom.plans.audit import run_log_path
from ledgerloom.plans.sales import PRODUCT_COLUMNS, STORE_COLUMNS, enrich_orders
from ledgerloom.session import new_work_dir, pin_settings, run_clock
from ledgerloom.sources import versions
from ledgerloom.sources.tables import append_table, read_table, table_exists, write_table


class MissingSourceError(RuntimeError):
    """Raised before anything is written when a source table is absent."""


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return spark.read.parquet(path)


def require_sources(spark: SparkSession, tables_dir: str, names: list[str]) -> None:
    missing = [n for n in names if not table_exists(spark, tables_dir, n)]
    if missing:
        raise MissingSourceError(f"source tables missing: {', '.join(missing)}")


# -- notebook track ---------------------------------------------------------

MEDALLION_SOURCES = ["raw_orders", "products", "customers"]


def batch_medallion_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bronze, silver and gold order tables; returns the enriched silver table.

    bronze/orders            raw orders as landed, row for row
    silver/orders_clean      strict cleaning policy
    silver/orders_enriched   clean rows with product and customer details
    gold/daily_sales, gold/product_sales, gold/customer_sales

    Every table is replaced on a rerun, never appended.
    """
    pin_settings(spark)
    require_sources(spark, tables_dir, MEDALLION_SOURCES)
    out = out_dir or new_work_dir(spark, "batch_medallion_build")
    bronze = _write_and_read(spark, read_table(spark, tables_dir, "raw_orders"), f"{out}/bronze/orders")
    clean = _write_and_read(spark, cleaning.clean_strict(bronze), f"{out}/silver/orders_clean")
    enriched = enrich_orders(clean, read_table(spark, tables_dir, "products"),
                             read_table(spark, tables_dir, "customers"))
    enriched = _write_and_read(spark, enriched, f"{out}/silver/orders_enriched")
    write_table(reports.daily_revenue(enriched), f"{out}/gold/daily_sales")
    write_table(reports.product_revenue(enriched), f"{out}/gold/product_sales")
    write_table(reports.customer_revenue(enriched), f"{out}/gold/customer_sales")
    return enriched


# -- declarative track ------------------------------------------------------

DECLARATIVE_TABLES = ["bronze_orders", "silver_orders_clean", "silver_orders_enriched",
                      "gold_daily_sales", "gold_product_sales", "gold_customer_sales"]
DECLARATIVE_CUSTOMER_COLUMNS = ["customer_name", "segment"]


def known_customers(df: DataFrame) -> DataFrame:
    """Rows whose customer id is known to differ from the unknown-customer sentinel."""
    return df.filter(cleaning.known_customer_expectation().passes)


def declarative_gate_rules() -> list[quality.Rule]:
    """What the finished expectation-policy clean table must meet (a null test fails)."""
    return cleaning.expectations() + [
        quality.Rule("valid_date", F.col("order_ts_parsed").isNotNull(), null_fails=True),
        quality.Rule("product_present", F.col("product_id").isNotNull(), null_fails=True),
        quality.Rule("order_id_unique", dedup.is_unique_key(F.col("_id_rows")), null_fails=True),
    ]


def declarative_orders_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the six tables in dependency order; return (table_name, row_count).

    Missing sources stop the run before any table is written.  Rows dropped
    by each expectation are written to ``_run/expectation_metrics``; the
    quality gate runs over the clean table only once every table is written,
    and its result is kept in ``_run/quality_gate``.
    """
    pin_settings(spark)
    require_sources(spark, tables_dir, MEDALLION_SOURCES)
    out = out_dir or new_work_dir(spark, "declarative_orders_build")
    path = {name: f"{out}/{name}" for name in DECLARATIVE_TABLES}

    bronze = _write_and_read(spark, read_table(spark, tables_dir, "raw_orders"), path["bronze_orders"])
    metrics = quality.write_expected(cleaning.newest_to_expect(bronze), cleaning.expectations(), path["silver_orders_clean"])
    clean = spark.read.parquet(path["silver_orders_clean"])
    write_table(metrics, f"{out}/_run/expectation_metrics")
    with_products = enrich.enrich(clean, read_table(spark, tables_dir, "products"), "product_id", PRODUCT_COLUMNS)
    enriched = enrich.enrich(with_products, read_table(spark, tables_dir, "customers"), "customer_id",
                             DECLARATIVE_CUSTOMER_COLUMNS)
    enriched = _write_and_read(spark, known_customers(enriched), path["silver_orders_enriched"])
    write_table(reports.daily_revenue(enriched), path["gold_daily_sales"])
    write_table(reports.product_revenue(enriched), path["gold_product_sales"])
    write_table(reports.customer_revenue(enriched), path["gold_customer_sales"])

    gate = quality.gate(dedup.with_key_count(clean, "order_id", "_id_rows"), declarative_gate_rules())
    gate = _write_and_read(spark, gate, f"{out}/_run/quality_gate")
    quality.enforce_gate(gate)
    return table_counts(spark, path)


def row_counts(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row count of each frame, computed in one job over a union of one-row aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
             for name, df in frames.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["name"]: r["n"] for r in union.collect()}


def table_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table_name, row_count) per written table, stacked in the given order."""
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name, p in paths.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# -- SQL track --------------------------------------------------------------

@dataclass
class CleanTrack:
    """The latest-version clean table, kept current while raw rows land.

    The state is the newest filtered raw row per order id with every raw
    column, so that later rows can break ties.  Beside it stand the row count
    and a sum of row hashes of every source file taken in.  A run takes in,
    whole, the files that are new or differ; rows that it has seen before change
    nothing, since the newest per id wins.  Only the order ids of those files are
    recomputed, which gives what a full rebuild gives.
    """

    spark: SparkSession
    root: str

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, version: int | None = None) -> DataFrame | None:
        """A table as the last finished run left it, or one version of it; None before the first run."""
        done = versions.published(self.spark, self.root)
        if version is None and (done is None or name not in done):
            return None
        return versions.read_version(self.spark, self._table(name), done[name] if version is None else version)

    def version(self, name: str) -> int | None:
        return (versions.published(self.spark, self.root) or {}).get(name)

    def _write(self, name: str, df: DataFrame) -> tuple[int, DataFrame]:
        version = versions.commit_new_version(self.spark, self._table(name), df, note=name)
        return version, versions.read_version(self.spark, self._table(name), version)

    def _refreshed(self, raw: DataFrame, added: bool = False) -> dict[str, int]:
        """Versions of the tables written for new or changed source files; none if there are no such files."""
        row = F.pmod(F.xxhash64(*raw.columns), F.lit(1 << 32))
        # Kept, so that the rows are hashed once.
        files = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), F.sum(row).alias("hashes")).persist()
        try:
            known, old_state, new_raw = self.read("files"), self.read("state"), raw
            done: dict[str, int] = {}
            if known is not None:
                new = files if added else merge.touching(files, known, files.columns, "left_anti")
                if new.isEmpty():
                    return {}
                # Few of all rows are new; written apart, they are looked for once.
                _, new_raw = self._write("landed", raw if added else merge.touching(raw, new, ["source_file"], "left_semi"))
                done["changed"], _ = self._write("changed", new_raw.select("order_id").filter("order_id is not null").distinct())
            state = changes.latest_rows(new_raw) if old_state is None else changes.refresh_state(old_state, new_raw)
            done["state"], state = self._write("state", state)
            done["clean"], _ = self._write("clean", changes.as_clean_table(state))
            if added and known is not None:
                both = known.unionByName(files).groupBy("source_file")
                done["files"], _ = self._write("files", both.agg(F.sum("rows").alias("rows"), F.sum("hashes").alias("hashes")))
            else:
                done["files"], _ = self._write("files", files)
            return done
        finally:
            files.unpersist()

    def refresh(self, raw: DataFrame, added: bool = False) -> DataFrame:
        """Take in what landed since the last run; return the clean table.

        ``raw`` holds all raw rows or, with ``added``, only rows to add to those taken in so far.
        """
        if done := self._refreshed(raw, added):
            versions.publish(self.spark, self.root, done)
        return self.read("clean")


@dataclass(frozen=True)
class _Report:
    """A report of the clean orders, joined to at most one dimension."""

    groups: list[str]
    build: Callable[[DataFrame], DataFrame]
    dimension: str | None = None


#: Per dimension: its key and the columns that reports use.
TRACK_DIMENSIONS = {"stores": ("store_id", STORE_COLUMNS), "products": ("product_id", ["category"]),
                    "customers": ("customer_id", ["segment"])}
TRACK_REPORTS = {
    "daily_sales": _Report(["order_date"], reports.daily_revenue),
    "daily_store_sales": _Report(["order_date", "store_id"], reports.daily_store_revenue, "stores"),
    "daily_category_sales": _Report(["order_date", "category"], reports.daily_category_revenue, "products"),
    "segment_sales": _Report(["segment"], reports.segment_revenue, "customers"),
}


@dataclass
class SqlTrack(CleanTrack):
    """The latest-version clean table and its four reports, kept current.

    A run refreshes the report groups that a changed order falls in, or fell in
    before.  The dimensions are stored as well: where one changed, the groups of
    all orders that refer to the changed rows are refreshed too, even if no order
    landed.  A last commit publishes the versions of all tables together, so a run
    that dies changes nothing.
    """

    @staticmethod
    def build_reports(clean: DataFrame, stores: DataFrame, products: DataFrame,
                      customers: DataFrame) -> dict[str, DataFrame]:
        dimensions = {"stores": stores, "products": products, "customers": customers}
        return {name: report.build(_with_dimension(clean, report, dimensions)) for name, report in TRACK_REPORTS.items()}

    def run(self, raw: DataFrame | None, stores: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
        """Take in what changed in the raw rows and the dimensions; return the daily report.

        ``raw`` is None if no row landed since the last run.
        """
        before = versions.published(self.spark, self.root)
        old_clean = self.read("clean")
        old = {name: self.read(name) for name in TRACK_DIMENSIONS}
        done = {} if raw is None else self._refreshed(raw)
        clean = self.read("clean", done.get("clean"))
        orders = self.read("changed", done["changed"]) if before and done else None
        given, current, moved = {"stores": stores, "products": products, "customers": customers}, dict(old), {}
        for name, (key, columns) in TRACK_DIMENSIONS.items():
            rows = enrich.dimension(given[name], key, columns)
            if old[name] is not None:
                ids = merge.change_rows(old[name], rows, key).select(key).distinct()
                if ids.isEmpty():
                    continue
                moved[name] = ids
            done[name], current[name] = self._write(name, rows)
        for name, report in TRACK_REPORTS.items():
            if before is None:
                built = report.build(_with_dimension(clean, report, current))
            elif orders is None and report.dimension not in moved:
                continue
            else:
                parts = [] if orders is None else [rows.join(orders, "order_id", "left_semi") for rows in (old_clean, clean)]
                if report.dimension in moved:
                    # Orders that did not change are the same in both clean tables.
                    parts.append(clean.join(moved[report.dimension], TRACK_DIMENSIONS[report.dimension][0], "left_semi"))
                groups = _groups_of(functools.reduce(DataFrame.unionByName, parts), report, old, current)
                # A few groups; written apart, they are looked for once, and the planner knows their size.
                _, touched = self._write("touched", groups)
                built = merge.refresh_groups(self.read(name), touched, touched, _with_dimension(clean, report, current),
                                             report.build, report.groups)
            done[name], _ = self._write(name, built)
        if done:
            versions.publish(self.spark, self.root, (before or {}) | done)
        return self.read("daily_sales")


def _with_dimension(clean: DataFrame, report: _Report, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Clean orders with their date and the columns of the report's dimension."""
    if report.dimension:
        clean = enrich.enrich(clean, dimensions[report.dimension], *TRACK_DIMENSIONS[report.dimension])
    return reports.with_order_date(clean)


def _groups_of(orders: DataFrame, report: _Report, old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """The report's groups that clean orders fall in by the old or the new rows of its dimension."""
    orders = reports.with_order_date(orders)
    if report.dimension:
        key, columns = TRACK_DIMENSIONS[report.dimension]
        # Many orders share a day and an id, so these are joined instead of the orders.
        ids = orders.select(*[c for c in orders.columns if c == key or c in report.groups]).distinct()
        orders = enrich.enrich(ids, old[report.dimension].unionByName(new[report.dimension]), key, columns, unique=False)
    return orders.select(*report.groups).distinct()


def _dimensions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "stores"), read_table(spark, tables_dir, "products"),
            read_table(spark, tables_dir, "customers"))


def sql_track_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One run of the SQL track over the raw orders; returns (order_date, revenue).

    Rerunning on the same ``out_dir`` after more rows land takes in only the
    source files that are new or have more rows than in the previous run.
    """
    pin_settings(spark)
    require_sources(spark, tables_dir, ["raw_orders", "stores", "products", "customers"])
    track = SqlTrack(spark, out_dir or new_work_dir(spark, "sql_track_refresh"))
    return track.run(read_table(spark, tables_dir, "raw_orders"), *_dimensions(spark, tables_dir))


# -- capstone ---------------------------------------------------------------

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("source_rows", T.LongType()),
    T.StructField("accepted_rows", T.LongType()),
    T.StructField("rejected_rows", T.LongType()),
    T.StructField("target_rows", T.LongType()),
])


def capstone_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     log_path: str | None = None) -> DataFrame:
    """Write three reports and the rejected records, append one run-log row, return it.

    The counts are taken from the tables as written (one small aggregate
    each), so the log states what the run actually produced.
    """
    pin_settings(spark)
    require_sources(spark, tables_dir, ["raw_orders", "stores", "products", "customers"])
    out = out_dir or new_work_dir(spark, "capstone_reports")
    run_ts = run_clock()
    raw = read_table(spark, tables_dir, "raw_orders")
    stores, products, customers = _dimensions(spark, tables_dir)
    clean = _write_and_read(spark, cleaning.clean_latest(raw), f"{out}/orders_clean")
    built = SqlTrack.build_reports(clean, stores, products, customers)
    for name in ["daily_store_sales", "daily_category_sales", "segment_sales"]:
        write_table(built[name], f"{out}/{name}")
    rejected = _write_and_read(spark, cleaning.rejected_records(raw, run_ts), f"{out}/rejected_records")
    n = row_counts({"source_rows": raw, "accepted_rows": clean, "rejected_rows": rejected})
    row = (run_ts, n["source_rows"], n["accepted_rows"], n["rejected_rows"], n["accepted_rows"])
    log_row = spark.createDataFrame([row], RUN_LOG_SCHEMA)
    append_table(log_row, log_path or run_log_path(spark, "capstone_reports"))
    return log_row

