"""Deduplication and duplicate inspection.

Keys compare as exact text; a null key forms one group of its own wherever a
rule says so.  Every operator here is skew-safe: a key holding a large share
of the rows is reduced map-side (partial aggregation, or the partial
``WindowGroupLimit`` Spark inserts for ``row_number() = 1``) before the
shuffle, so no task receives the whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.timestamps import parse_order_time


def latest_first_order(df: DataFrame, key: str, by: Column, tie_columns: Sequence[str] | None = None) -> list[Column]:
    """Sort order 'newest ``by`` first, then smallest other columns, nulls last'."""
    if tie_columns is None:
        tie_columns = [c for c in df.columns if c != key]
    return [by.desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_columns]


def keep_latest(
    df: DataFrame,
    key: str = "order_id",
    by: Column | None = None,
    tie_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the newest row per ``key`` with a total tie-break.

    ``by`` defaults to ``updated_ts`` parsed in either accepted time format;
    unreadable or null times sort last.  Ties go to the row smallest in the
    other columns in table order, nulls last, so the result is repeatable.
    A null key is one group.
    """
    if by is None:
        by = parse_order_time("updated_ts")
    order = latest_first_order(df, key, by, tie_columns)
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def keep_one(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Keep an arbitrary single row per key (exact copies collapse to one)."""
    return df.dropDuplicates([key])


def key_counts(df: DataFrame, key: str = "order_id", name: str = "count") -> DataFrame:
    """Rows per key value, a null key being one value (partial aggregation)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def duplicate_keys(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Key values found on more than one row, with their row count."""
    return key_counts(df, key).filter(F.col("count") > 1)


def duplicate_group_count(df: DataFrame, key: str = "order_id") -> DataFrame:
    """One row: how many key values occur on more than one row."""
    return duplicate_keys(df, key).agg(F.count(F.lit(1)).alias("dup_order_id_groups"))


def with_key_count(df: DataFrame, key: str = "order_id", name: str = "_key_rows") -> DataFrame:
    """Attach the number of rows sharing each non-null key value.

    The counts are a partial aggregate joined back on the key; a null key never
    matches and gets a null count.  Only the counts of repeated keys are joined,
    since a key without one is on a single row.  The join is a plain equi-join, so
    the adaptive executor broadcasts the counts when they are small and splits a
    skewed key's partition when they are not.  Rows without a key differ in a
    second join column, so that they do not meet in one partition.
    """
    repeated = key_counts(df.filter(F.col(key).isNotNull()), key, name).filter(F.col(name) > 1)
    # Always 0, but not a constant, which the planner would drop from the join's keys.
    counts = repeated.withColumn("_spread", F.least(F.col(name), F.lit(0)))
    spread = F.when(F.col(key).isNull(), F.monotonically_increasing_id()).otherwise(0)
    joined = df.withColumn("_spread", spread).join(counts, on=[key, "_spread"], how="left")
    return joined.select(*df.columns, F.when(F.col(key).isNotNull(), F.coalesce(name, F.lit(1))).alias(name))


def is_unique_key(count_col: Column) -> Column:
    """True when exactly one row holds the (non-null) key; false otherwise."""
    return F.coalesce(count_col == 1, F.lit(False))


def duplicate_rows(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Every row whose non-null key is shared with at least one other row."""
    dup = duplicate_keys(df.filter(F.col(key).isNotNull()), key).select(key)
    return df.join(dup, on=key, how="left_semi").select(*df.columns)


def latest_rank_key(by: Column, columns: Sequence[str]) -> Column:
    """A struct whose ascending order is 'newest ``by`` first, then smallest ``columns``, nulls last'.

    ``min`` of this struct per key picks the same row as ``keep_latest``, but
    as a plain aggregate: it combines map-side, and a streaming aggregation
    can keep it in its state store.  Each value is preceded by a null flag so
    nulls sort last; ``by`` is negated so the newest time sorts first.  The
    row's values are fields of the struct under their own names.
    """
    fields = [by.isNull().alias("_by_missing"), (-F.unix_micros(by)).alias("_by_newest")]
    for c in columns:
        fields += [F.col(c).isNull().alias(f"_{c}_missing"), F.col(c).alias(c)]
    return F.struct(*fields)


def newest_rows(df: DataFrame, key: str, by: Column, columns: Sequence[str]) -> DataFrame:
    """The newest row per ``key`` as an aggregate (``key`` plus ``columns``).

    Equal to ``keep_latest`` with the same order; usable on a stream, where
    the state store keeps one ranked struct per key.
    """
    best = df.groupBy(key).agg(F.min(latest_rank_key(by, columns)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in columns])
