"""Dimension joins: enrichment, orphan listing and join-loss accounting.

Every join is an exact-text equi-join on one key.  Dimension sides are
narrowed to the key and the columns asked for before the join, and made
unique on the key, so a join never multiplies fact rows and the fact's own
columns (such as the order's ``unit_price``) never collide with a
dimension's.  No strategy is forced: the adaptive executor broadcasts a
dimension when its measured size is under the broadcast threshold and
falls back to a sort-merge join when it is not (customers grow with the
data, products and stores do not).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension(dim: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The key and ``columns`` of a dimension, one row per non-null key.

    Dimensions whose copies are identical (such as a customer export with
    repeated rows) collapse to one row per key; the aggregation is partial,
    so a repeated key is reduced before the shuffle.
    """
    narrow = dim.select(key, *columns).filter(F.col(key).isNotNull())
    return narrow.dropDuplicates([key])


def enrich(fact: DataFrame, dim: DataFrame, key: str, columns: Sequence[str], unique: bool = True) -> DataFrame:
    """Inner-join ``fact`` to the named dimension columns on ``key``.

    Fact rows without a match (or with a null key) are dropped.  With
    ``unique`` the dimension is first made one row per key.
    """
    side = dimension(dim, key, columns) if unique else dim.select(key, *columns)
    return fact.join(side, on=key, how="inner").select(*fact.columns, *columns)


def orphans(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose ``key`` equals no dimension key (a null key is an orphan)."""
    keys = dim.select(key).filter(F.col(key).isNotNull()).distinct()
    return fact.join(keys, on=key, how="left_anti").select(*fact.columns)


def matched(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose ``key`` has at least one dimension match."""
    keys = dim.select(key).filter(F.col(key).isNotNull()).distinct()
    return fact.join(keys, on=key, how="left_semi").select(*fact.columns)


def with_match_flag(fact: DataFrame, dim: DataFrame, key: str, flag: str) -> DataFrame:
    """Attach a never-null boolean saying whether ``key`` matches the dimension."""
    keys = dim.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    joined = fact.join(keys, on=key, how="left")
    return joined.select(*fact.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))
