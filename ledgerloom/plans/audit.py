"""Data-quality queries: profiles, flags, quarantine, waterfalls and run logs.

Counting queries compute all their counts in one aggregation pass
(``count_if`` per check) and stack the single result row into one row per
check, so a profile costs one scan however many checks it has.  Queries
that must leave a record (quarantine tables, run logs) write Parquet under
the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.timestamps import parse_iso_time
from ledgerloom.operators import dedup, enrich, quality, reports
from ledgerloom.plans import cleaning, sales
from ledgerloom.session import checkpoint_root, new_work_dir, pin_settings, run_clock
from ledgerloom.sources.tables import append_table, read_table, write_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_settings(spark)
    return read_table(spark, tables_dir, "raw_orders")


def stacked(one_row: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    """Turn a one-row frame of counts into one (name, value) row per column."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) as ({name_col}, {value_col})")


def run_log_path(spark: SparkSession, name: str) -> str:
    """The append-only run log of one job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerloom/run_logs/{name}"


def quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline quality counts over the raw orders, one row per check."""
    raw = _raw(spark, tables_dir)
    checks = raw.agg(
        F.count_if(parse_iso_time("order_ts").isNull()).alias("bad_order_ts"),
        F.count_if(F.col("updated_ts").isNull()).alias("null_updated_ts"),
        F.count_if(~F.coalesce(F.col("quantity") > 0, F.lit(False))).alias("bad_quantity"),
        F.count_if(F.col("product_id").isNull() | (F.col("product_id") == "")).alias("missing_product_id"),
        F.count_if(F.col("customer_id") == F.lit(cleaning.UNKNOWN_CUSTOMER)).alias("unknown_customer"),
    )
    groups = dedup.duplicate_group_count(raw, "order_id").withColumnRenamed(
        "dup_order_id_groups", "duplicate_order_id_groups")
    names = ["bad_order_ts", "null_updated_ts", "bad_quantity", "missing_product_id", "unknown_customer",
             "duplicate_order_id_groups"]
    return stacked(checks.crossJoin(groups), names, "check", "n")


def validity_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its parsed order time and five rule flags."""
    return cleaning.validity_flags(_raw(spark, tables_dir))


def expect_or_drop(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop raw rows failing any expectation; return failures per expectation.

    The kept rows and the failure counts are both written for the run; the
    counts are returned.
    """
    raw = _raw(spark, tables_dir)
    rules = cleaning.expectations() + [cleaning.known_customer_expectation()]
    out = out_dir or new_work_dir(spark, "expect_or_drop")
    write_table(quality.write_expected(raw, rules, f"{out}/kept"), f"{out}/expectation_metrics")
    return spark.read.parquet(f"{out}/expectation_metrics")


def tag_rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with the comma-joined names of the quarantine rules it fails."""
    return cleaning.tag_rejection_reasons(_raw(spark, tables_dir))


def quarantine_split(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean and quarantine sides of the tagged rows; return quarantine.

    The tagged frame is written once and both sides are read from that copy,
    so the key counts behind the duplicate rule are computed one time.
    """
    out = out_dir or new_work_dir(spark, "quarantine_split")
    write_table(tag_rejection_reasons(spark, tables_dir), f"{out}/tagged")
    tagged = spark.read.parquet(f"{out}/tagged")
    clean, quarantine = quality.split_on_reasons(tagged, "rejection_reasons")
    write_table(clean, f"{out}/clean")
    write_table(quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def recover_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order id among rows whose only fault is a duplicated id."""
    tagged = tag_rejection_reasons(spark, tables_dir)
    return quality.recover_only(tagged, cleaning.DUPLICATE_REASON, key="order_id",
                                tie_columns=cleaning.TIE_COLUMNS)


def rejected_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     processed_at: _dt.datetime | None = None) -> DataFrame:
    """Write and return the raw rows failing any rejection rule, with reasons."""
    out = out_dir or new_work_dir(spark, "rejected_records")
    at = processed_at or run_clock()
    write_table(cleaning.rejected_records(_raw(spark, tables_dir), at), f"{out}/rejected_records")
    return spark.read.parquet(f"{out}/rejected_records")


def rejection_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per exact combination of reasons, most frequent first."""
    rejected = cleaning.rejected_records(_raw(spark, tables_dir), run_clock())
    return quality.reason_histogram(rejected, "rejection_reason", "n")


def rule_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each quarantine rule; a row failing several counts under each."""
    return cleaning.rule_failures(cleaning.validity_flags(_raw(spark, tables_dir)))


WATERFALL_STEPS = ["raw", "invalid_date", "non_positive_quantity", "duplicate_order_id", "missing_product_id"]


def cleaning_waterfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows lost at each strict cleaning step, each row charged to its first failure.

    Three one-row aggregates (raw counts, the deduplicated survivors, the
    product filter) are joined into one row and stacked; only the step rows
    leave the aggregation.
    """
    raw = _raw(spark, tables_dir).withColumn("order_ts_parsed", parse_iso_time("order_ts"))
    date_ok = F.col("order_ts_parsed").isNotNull()
    qty_ok = F.coalesce(F.col("quantity") > 0, F.lit(False))
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(date_ok).alias("invalid_date"),
        F.count_if(date_ok & qty_ok).alias("non_positive_quantity"),
    )
    newest = cleaning.newest_per_order(raw.filter(date_ok).filter(qty_ok))
    after = newest.agg(
        F.count(F.lit(1)).alias("duplicate_order_id"),
        F.count_if(F.col("product_id").isNotNull()).alias("missing_product_id"),
    )
    row = counts.crossJoin(after)
    parts = []
    for i, step in enumerate(WATERFALL_STEPS):
        dropped = "CAST(0 AS BIGINT)" if i == 0 else f"`{WATERFALL_STEPS[i - 1]}` - `{step}`"
        parts.append(f"'{step}', {i}, {dropped}, `{step}`")
    return row.selectExpr(f"stack({len(WATERFALL_STEPS)}, {', '.join(parts)}) as (step, step_no, dropped, remaining)"
                          ).select("step", F.col("step_no").cast("int"), F.col("dropped").cast("bigint"),
                                   F.col("remaining").cast("bigint"))


def join_loss_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows entering and surviving each dimension join of the enrichment."""
    clean = sales.clean_orders_strict(spark, tables_dir)
    products = read_table(spark, tables_dir, "products")
    customers = read_table(spark, tables_dir, "customers")
    with_products = enrich.matched(clean, products, "product_id")
    with_customers = enrich.matched(with_products, customers, "customer_id")
    counts = (clean.agg(F.count(F.lit(1)).alias("p_before"))
              .crossJoin(with_products.agg(F.count(F.lit(1)).alias("p_matched")))
              .crossJoin(with_customers.agg(F.count(F.lit(1)).alias("c_matched"))))
    return counts.selectExpr(
        "stack(2, 'products', p_before, p_matched, 'customers', p_matched, c_matched) as (dim, before, matched)"
    ).withColumn("orphaned", F.col("before") - F.col("matched"))


def _one_row(spark: SparkSession, values: dict, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([tuple(values[f.name] for f in schema.fields)], schema)


RECONCILE_DIFFERENCE_SCHEMA = T.StructType([
    T.StructField("source_rows", T.LongType()),
    T.StructField("accepted_after_cleaning", T.LongType()),
    T.StructField("target_rows", T.LongType()),
    T.StructField("rejected_rows", T.LongType()),
    T.StructField("run_ts", T.TimestampType()),
])


def reconcile_by_difference(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Source, cleaned and enriched counts; rejected is source minus target.

    The three counts run as one job (a join of one-row aggregates); the row
    is appended to the run log and returned.
    """
    raw = _raw(spark, tables_dir)
    counts = (raw.agg(F.count(F.lit(1)).alias("source_rows"))
              .crossJoin(sales.clean_orders_strict(spark, tables_dir).agg(
                  F.count(F.lit(1)).alias("accepted_after_cleaning")))
              .crossJoin(sales.orders_enriched(spark, tables_dir).agg(F.count(F.lit(1)).alias("target_rows"))))
    row = counts.first().asDict()
    row["rejected_rows"] = row["source_rows"] - row["target_rows"]
    row["run_ts"] = run_clock()
    out = _one_row(spark, row, RECONCILE_DIFFERENCE_SCHEMA)
    append_table(out, log_path or run_log_path(spark, "reconcile_by_difference"))
    return out


RECONCILE_COUNT_SCHEMA = T.StructType([
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("source_rows", T.LongType()),
    T.StructField("accepted_rows", T.LongType()),
    T.StructField("rejected_rows", T.LongType()),
    T.StructField("target_rows", T.LongType()),
])


def count_by_count(spark: SparkSession, raw: DataFrame) -> dict:
    """Source, accepted (latest policy) and independently counted rejected rows."""
    counts = (raw.agg(F.count(F.lit(1)).alias("source_rows"))
              .crossJoin(cleaning.clean_latest(raw).agg(F.count(F.lit(1)).alias("accepted_rows")))
              .crossJoin(cleaning.rejected_records(raw, run_clock()).agg(F.count(F.lit(1)).alias("rejected_rows"))))
    row = counts.first().asDict()
    row["target_rows"] = row["accepted_rows"]
    return row


def reconcile_by_count(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Run log row with rejected rows counted on their own and target equal to accepted."""
    row = count_by_count(spark, _raw(spark, tables_dir))
    row["run_ts"] = run_clock()
    out = _one_row(spark, row, RECONCILE_COUNT_SCHEMA)
    append_table(out, log_path or run_log_path(spark, "reconcile_by_count"))
    return out


def gate_rules() -> list[quality.Rule]:
    """Rules the finished strict clean table must meet (a null test fails)."""
    return [
        quality.Rule("order_id_unique", dedup.is_unique_key(F.col("_id_rows")) | F.col("order_id").isNull(),
                     null_fails=True),
        quality.Rule("valid_date", F.col("order_ts_parsed").isNotNull(), null_fails=True),
        quality.Rule("positive_quantity", F.col("quantity") > 0, null_fails=True),
        quality.Rule("product_present", F.col("product_id").isNotNull(), null_fails=True),
    ]


def gate_table(clean: DataFrame) -> DataFrame:
    """(rule, violations, passed) over a strict clean table."""
    counted = dedup.with_key_count(clean, "order_id", "_id_rows")
    return quality.gate(counted, gate_rules())


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-check the strict clean table; raise when any rule has violations."""
    result = gate_table(sales.clean_orders_strict(spark, tables_dir))
    rows = result.collect()
    out = spark.createDataFrame(rows, result.schema)
    quality.enforce_gate(out)
    return out


def parity(a: DataFrame, b: DataFrame, key: str, value: str, tolerance: float = 0.01) -> DataFrame:
    """Keys where two builds differ by more than ``tolerance`` (missing side = 0).

    Keys match null-safely.  Both inputs are reports with one row per key,
    so the full outer join moves report rows only.
    """
    left = a.select(F.col(key).alias("_ka"), F.col(value).alias(f"{value}_a"))
    right = b.select(F.col(key).alias("_kb"), F.col(value).alias(f"{value}_b"))
    joined = left.join(right, left["_ka"].eqNullSafe(right["_kb"]), "full_outer")
    va = F.coalesce(F.col(f"{value}_a"), F.lit(0))
    vb = F.coalesce(F.col(f"{value}_b"), F.lit(0))
    diff = (va - vb).cast(T.DecimalType(38, 2))
    present_a = F.col("_ka").isNotNull() | F.col(f"{value}_a").isNotNull()
    return (joined.select(
        F.when(present_a, F.col("_ka")).otherwise(F.col("_kb")).alias(key),
        F.col(f"{value}_a"), F.col(f"{value}_b"), diff.alias("diff"))
        .filter(F.abs(F.col("diff")) > F.lit(tolerance)))


def result_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates where the strict-track and latest-track daily revenue disagree."""
    a = reports.daily_revenue(sales.orders_enriched(spark, tables_dir))
    b = reports.daily_revenue(sales.clean_orders_latest(spark, tables_dir))
    return parity(a, b, "order_date", "revenue")


def quarantine_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: rows, quarantined, clean and recovered, duplicates judged across files."""
    tagged = tag_rejection_reasons(spark, tables_dir)
    recovered = quality.recover_only(tagged, cleaning.DUPLICATE_REASON, key="order_id",
                                     tie_columns=cleaning.TIE_COLUMNS)
    per_file = tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("rejection_reasons") != "").alias("quarantined"),
    )
    rec = recovered.groupBy("source_file").agg(F.count(F.lit(1)).alias("recovered"))
    return (per_file.join(rec, on="source_file", how="left")
            .select("source_file", "rows", "quarantined",
                    (F.col("rows") - F.col("quarantined")).alias("clean"),
                    F.coalesce(F.col("recovered"), F.lit(0)).cast("bigint").alias("recovered")))
