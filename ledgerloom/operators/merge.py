"""Upserts, change capture and key- or group-scoped refresh on plain Parquet.

There is no transactional table format here, so a merge computes the new
version of the target as a DataFrame and the caller writes it as a new
complete version (see ``ledgerloom.sources.versions``).

Merges never use ``coalesce`` to pick values: a presence marker from the
source side decides, so an update to null is kept.  Null keys never match.
The target is joined to the source with a plain left join; when the source
batch is small the planner broadcasts it and the (large) target is never
shuffled, and inserts are found by anti-joining the source against the
matched keys only, not against the whole target.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SRC = "_src_present"


def last_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """The last row per non-null key by ``order`` (ascending); null-key rows all stay."""
    from pyspark.sql import Window

    keyed = df.filter(F.col(key).isNotNull())
    w = Window.partitionBy(key).orderBy(*[c.desc_nulls_last() for c in order])
    newest = keyed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    return newest.unionByName(df.filter(F.col(key).isNull()))


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    update_columns: Sequence[str] | None = None,
    insert_columns: Sequence[str] | None = None,
    set_on_touch: dict[str, Column] | None = None,
) -> DataFrame:
    """Merge ``source`` (unique on non-null ``key``) into ``target``.

    Every target row whose key equals a source key takes the source's
    ``update_columns`` (default: every target column present in the source);
    source rows matching no target row are inserted with ``insert_columns``
    (default: all target columns the source has; others null).  Null-key
    source rows are always inserted.  ``set_on_touch`` gives extra column
    values for updated and inserted rows (such as a sync time).
    """
    cols = target.columns
    set_on_touch = set_on_touch or {}
    if update_columns is None:
        update_columns = [c for c in cols if c in source.columns and c != key and c not in set_on_touch]
    if insert_columns is None:
        insert_columns = [c for c in cols if c in source.columns and c not in set_on_touch]
    src_cols = sorted(set(update_columns) | set(insert_columns) - {key})
    src = source.filter(F.col(key).isNotNull()).select(
        key, *[F.col(c).alias(f"_s_{c}") for c in src_cols]).withColumn(_SRC, F.lit(True))
    joined = target.join(src, on=key, how="left")
    hit = F.coalesce(F.col(_SRC), F.lit(False))
    out_cols = []
    for c in cols:
        if c in set_on_touch:
            out_cols.append(F.when(hit, set_on_touch[c]).otherwise(F.col(c)).alias(c))
        elif c in update_columns:
            out_cols.append(F.when(hit, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    updated = joined.select(*out_cols)

    matched_keys = target.select(key).join(src.select(key), on=key, how="left_semi").distinct()
    misses = source.join(matched_keys, on=key, how="left_anti")
    inserted = misses.select(*[
        set_on_touch[c].alias(c) if c in set_on_touch
        else (F.col(c) if c in insert_columns else F.lit(None).cast(target.schema[c].dataType)).alias(c)
        for c in cols
    ])
    return updated.unionByName(inserted)


def change_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Row changes between two snapshots unique on a non-null ``key``.

    A key only in ``after`` gives an ``INSERT``; only in ``before`` a
    ``DELETE``; in both with any column different (null-safe) a ``DELETE``
    of the old image and an ``INSERT`` of the new one, both ``_is_update``.
    One full outer join on the key does it.
    """
    cols = before.columns
    b = before.select(*[F.col(c).alias(f"_b_{c}") for c in cols])
    a = after.select(*[F.col(c).alias(f"_a_{c}") for c in cols])
    j = b.join(a, F.col(f"_b_{key}") == F.col(f"_a_{key}"), "full_outer")
    in_b = F.col(f"_b_{key}").isNotNull()
    in_a = F.col(f"_a_{key}").isNotNull()
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}"))
    j = j.withColumn("_kind", F.when(in_b & in_a, F.when(same, F.lit("same")).otherwise(F.lit("update")))
                     .when(in_a, F.lit("insert")).otherwise(F.lit("delete")))
    changed = j.filter(F.col("_kind") != "same")
    images = F.explode(F.array(
        F.when(F.col("_kind") != "insert",
               F.struct(*[F.col(f"_b_{c}").alias(c) for c in cols], F.lit("DELETE").alias("_action"),
                        (F.col("_kind") == "update").alias("_is_update"))),
        F.when(F.col("_kind") != "delete",
               F.struct(*[F.col(f"_a_{c}").alias(c) for c in cols], F.lit("INSERT").alias("_action"),
                        (F.col("_kind") == "update").alias("_is_update"))),
    ))
    rows = changed.select(images.alias("_row")).filter(F.col("_row").isNotNull())
    return rows.select("_row.*")


def refresh_keys(
    old: DataFrame,
    rows: DataFrame,
    changed_keys: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    key: str,
) -> DataFrame:
    """Recompute only the changed keys of a keyed derived table.

    Old rows of unchanged keys are kept (anti join on the distinct changed
    keys); the changed keys are rebuilt with ``build`` over the input rows of
    those keys only (semi join).  The result equals ``build(rows)`` whenever
    ``build`` is a per-key function, which is what a keyed clean table is.
    """
    keys = changed_keys.select(key).filter(F.col(key).isNotNull()).distinct()
    kept = old.join(keys, on=key, how="left_anti")
    rebuilt = build(rows.join(keys, on=key, how="left_semi"))
    return kept.unionByName(rebuilt.select(*old.columns))


def touching(rows: DataFrame, touched: DataFrame, groups: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join of ``rows`` with the touched groups, null-safe on every group column."""
    t = touched.select(*[F.col(g).alias(f"_t_{g}") for g in groups])
    cond = None
    for g in groups:
        c = F.col(g).eqNullSafe(F.col(f"_t_{g}"))
        cond = c if cond is None else cond & c
    return rows.join(t, cond, how)


def refresh_groups(
    old_report: DataFrame,
    old_images: DataFrame,
    new_images: DataFrame,
    new_rows: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    groups: Sequence[str],
) -> DataFrame:
    """Recompute only the report groups touched by an old or new row image.

    ``old_images`` and ``new_images`` are the input rows of the changed keys
    before and after the change; the groups of both are the touched groups.
    All rows carry the columns ``groups``.
    Touched groups are rebuilt from all ``new_rows`` falling in them; groups
    left empty vanish because they are dropped from the old report and not
    rebuilt.  Groups match null-safely, so a null-date group is refreshed
    like any other.  The touched-group list is small next to the rows, so
    the planner can broadcast it into both the anti and the semi join.
    """
    touched = old_images.select(*groups).union(new_images.select(*groups)).distinct()
    kept = touching(old_report, touched, groups, "left_anti")
    rows_of_touched = touching(new_rows, touched, groups, "left_semi")
    rebuilt = build(rows_of_touched)
    return kept.unionByName(rebuilt.select(*old_report.columns))
