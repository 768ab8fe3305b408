"""Order cleaning policies and the retail rule sets.

Three cleaning policies are kept side by side because they answer different
questions; the order of their steps matters (a filter before the
deduplication lets an older valid copy win, a filter after it can remove the
order altogether):

``strict``  ISO order times only; drop unreadable dates and non-positive
            quantities; keep the newest row per order id; then require a
            product id.  A null order id is one group, so one such row can
            survive.
``expect``  ISO or slash order times; drop unreadable dates and missing
            products; keep the newest row per order id; then drop rows
            failing the expectations on id, quantity and price.
``latest``  keep rows with an order id, a positive quantity and a product
            id; keep the newest row per order id; unreadable order times
            stay, with a null parsed time.

"Newest" is always the greatest ``updated_ts`` read in either time format,
unreadable or null last, ties going to the row smallest in the other raw
columns in table order, nulls last, so every run picks the same row.
Ids compare as exact text: no trimming, no case folding.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import as_utc
from ledgerloom.functions.columns import join_labels, label_if
from ledgerloom.functions.timestamps import parse_iso_time, parse_order_time
from ledgerloom.operators.dedup import is_unique_key, keep_latest, with_key_count
from ledgerloom.operators.quality import Rule, expect_or_drop, tag_reasons
from ledgerloom.sources.tables import ORDER_COLUMNS, RAW_ORDER_COLUMNS

KEY = "order_id"
#: The customer id the order systems write when the buyer is unknown.
UNKNOWN_CUSTOMER = "C99999"
#: Raw columns other than the key, in table order: the tie-break of "newest".
TIE_COLUMNS = [c for c in RAW_ORDER_COLUMNS if c != KEY]
#: Columns of the latest-version clean table.
LATEST_COLUMNS = ["order_id", "order_ts_parsed"] + ORDER_COLUMNS[2:]


def newest_per_order(df: DataFrame, tie_columns: list[str] | None = None) -> DataFrame:
    """The newest row per order id (null id one group) with a total tie-break."""
    return keep_latest(df, key=KEY, by=parse_order_time("updated_ts"), tie_columns=tie_columns or TIE_COLUMNS)


def positive_quantity() -> Column:
    return F.col("quantity") > 0


def clean_strict(raw: DataFrame) -> DataFrame:
    """The ``strict`` policy; columns: the raw columns plus ``order_ts_parsed``."""
    typed = raw.withColumn("order_ts_parsed", parse_iso_time("order_ts"))
    kept = typed.filter(F.col("order_ts_parsed").isNotNull()).filter(positive_quantity())
    return newest_per_order(kept).filter(F.col("product_id").isNotNull())


def expectations() -> list[Rule]:
    """The expectations of the ``expect`` policy; a null result fails."""
    return [
        Rule("valid_order_id", F.col("order_id").isNotNull(), null_fails=True),
        Rule("positive_quantity", F.col("quantity") > 0, null_fails=True),
        Rule("non_negative_price", F.col("unit_price") >= 0, null_fails=True),
    ]


def known_customer_expectation(sentinel: str = UNKNOWN_CUSTOMER) -> Rule:
    """The customer expectation: the id differs from the unknown-customer sentinel."""
    return Rule("known_customer", F.col("customer_id") != F.lit(sentinel), null_fails=True)


def newest_to_expect(raw: DataFrame) -> DataFrame:
    """The newest rows that the ``expect`` policy holds its expectations against."""
    typed = raw.withColumn("order_ts_parsed", parse_order_time("order_ts"))
    kept = typed.filter(F.col("order_ts_parsed").isNotNull()).filter(F.col("product_id").isNotNull())
    return newest_per_order(kept)


def clean_expect(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``expect`` policy: (clean rows, failed rows per expectation)."""
    return expect_or_drop(newest_to_expect(raw), expectations())


def clean_latest(raw: DataFrame) -> DataFrame:
    """The ``latest`` policy; ``order_ts_parsed`` replaces the raw order time."""
    kept = raw.filter(F.col("order_id").isNotNull() & positive_quantity() & F.col("product_id").isNotNull())
    newest = newest_per_order(kept)
    return newest.withColumn("order_ts_parsed", parse_order_time("order_ts")).select(*LATEST_COLUMNS)


def validity_flags(raw: DataFrame, sentinel: str = UNKNOWN_CUSTOMER) -> DataFrame:
    """Every raw row with ``order_ts_parsed`` and five three-valued rule flags.

    ``is_valid_order_id`` is true only when exactly one row of the whole
    frame holds the (non-null) order id; the count comes from a partial
    aggregate joined back on the id, not a window, so a repeated id never
    gathers all its rows in one task.
    """
    parsed = raw.withColumn("order_ts_parsed", parse_order_time("order_ts"))
    counted = with_key_count(parsed, KEY, "_id_rows")
    return counted.select(
        *parsed.columns,
        F.col("order_ts_parsed").isNotNull().alias("is_valid_date"),
        (F.col("quantity") > 0).alias("is_valid_quantity"),
        F.col("product_id").isNotNull().alias("is_valid_product"),
        (F.col("customer_id") != F.lit(sentinel)).alias("is_valid_customer"),
        is_unique_key(F.col("_id_rows")).alias("is_valid_order_id"),
    )


#: Quarantine rule names, in the order reasons are written, with their flags.
QUARANTINE_FLAGS = [
    ("invalid_date", "is_valid_date"),
    ("invalid_quantity", "is_valid_quantity"),
    ("missing_product_id", "is_valid_product"),
    ("unknown_customer", "is_valid_customer"),
    ("duplicate_order_id", "is_valid_order_id"),
]
DUPLICATE_REASON = "duplicate_order_id"
FLAG_COLUMNS = [flag for _, flag in QUARANTINE_FLAGS]


def quarantine_rules() -> list[Rule]:
    """One rule per flag; a null flag sets no reason."""
    return [Rule(name, F.col(flag), null_fails=False) for name, flag in QUARANTINE_FLAGS]


def tag_rejection_reasons(raw: DataFrame, sentinel: str = UNKNOWN_CUSTOMER) -> DataFrame:
    """Every raw row with ``order_ts_parsed`` and comma-joined ``rejection_reasons``."""
    flagged = validity_flags(raw, sentinel)
    tagged = tag_reasons(flagged, quarantine_rules(), "rejection_reasons")
    return tagged.drop(*FLAG_COLUMNS)


def rule_failures(flagged: DataFrame) -> DataFrame:
    """(rule, n): rows whose flag is false, per quarantine rule, in one pass."""
    aggs = [F.count_if(~F.col(flag)).alias(f"_n{i}") for i, (_, flag) in enumerate(QUARANTINE_FLAGS)]
    pairs = ", ".join(f"'{name}', _n{i}" for i, (name, _) in enumerate(QUARANTINE_FLAGS))
    return flagged.agg(*aggs).selectExpr(f"stack({len(QUARANTINE_FLAGS)}, {pairs}) as (rule, n)")


#: Rules of the rejected-records table, in output order.
def rejection_labels(parsed_ts: Column) -> list[Column]:
    return [
        label_if(F.col("order_id").isNull(), "missing_order_id"),
        label_if(F.col("quantity") <= 0, "invalid_quantity"),
        label_if(F.col("product_id").isNull(), "missing_product_id"),
        label_if(parsed_ts.isNull(), "invalid_date"),
    ]


def rejected_records(raw: DataFrame, processed_at: _dt.datetime | None = None) -> DataFrame:
    """Raw rows failing any of the four rejection rules, with reasons and run time.

    ``processed_at`` is one value for the whole run; it defaults to the
    query's ``current_timestamp()``.
    """
    parsed = parse_order_time("order_ts")
    reasons = join_labels(rejection_labels(parsed))
    at = F.current_timestamp() if processed_at is None else F.lit(as_utc(processed_at)).cast("timestamp")
    tagged = raw.select(*RAW_ORDER_COLUMNS, reasons.alias("rejection_reason"))
    return tagged.filter(F.col("rejection_reason") != "").withColumn("processed_at", at)
