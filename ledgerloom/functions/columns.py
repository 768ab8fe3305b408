"""Small column expressions shared by the retail jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Revenue sums are exact decimals wide enough for any table size.
REVENUE_TYPE = T.DecimalType(38, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity: Column | str = "quantity", price: Column | str = "unit_price") -> Column:
    """Quantity times the order's own unit price: the one per-row arithmetic."""
    return _col(quantity) * _col(price)


def revenue_sum(quantity: Column | str = "quantity", price: Column | str = "unit_price") -> Column:
    """Exact ``sum(quantity * unit_price)`` as ``decimal(38,2)``."""
    return F.sum(line_revenue(quantity, price)).cast(REVENUE_TYPE)


def exact_mean(total: Column, n: Column) -> Column:
    """Mean as a double computed from the exact decimal sum and a row count."""
    return F.when(n > 0, total.cast("double") / n.cast("double"))


def label_if(pred: Column, text: str) -> Column:
    """The literal ``text`` where ``pred`` is true; null when false or null."""
    return F.when(pred, F.lit(text))


def join_labels(labels: Sequence[Column], sep: str = ",") -> Column:
    """Join labels in order, skipping nulls; no label gives the empty string."""
    return F.concat_ws(sep, *labels)
