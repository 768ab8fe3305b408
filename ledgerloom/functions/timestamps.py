"""Timestamp parsing for landed order text.

Order files write times as ``yyyy-MM-dd HH:mm:ss``; files landed later switch
to ``M/d/yyyy H:mm`` (one- or two-digit month, day and hour).  Parsing never
fails a job: text that is not a real calendar time in one of the accepted
formats (30 February, month 13, fractional seconds, a ``T`` or zone letter,
empty text) becomes null.  ``try_to_timestamp`` parses strictly, so no
trimming or lenient rollover happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The ISO-like wall-clock format of order and update times.
ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"
#: The month/day/year format some landing files use instead.
SLASH_FORMAT = "M/d/yyyy H:mm"
#: Accepted order-time formats, tried in this order; the first that parses wins.
ORDER_TIME_FORMATS = (ISO_FORMAT, SLASH_FORMAT)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ts(c: Column | str, formats: Sequence[str] = (ISO_FORMAT,)) -> Column:
    """Parse text with the first matching format; null when none matches."""
    c = _col(c)
    parsed = [F.try_to_timestamp(c, F.lit(fmt)) for fmt in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def parse_order_time(c: Column | str) -> Column:
    """Parse an order or update time in either accepted format."""
    return parse_ts(c, ORDER_TIME_FORMATS)


def parse_iso_time(c: Column | str) -> Column:
    """Parse an order time in the ISO-like format only."""
    return parse_ts(c, (ISO_FORMAT,))


def order_date(parsed: Column | str) -> Column:
    """Calendar date of a parsed time (session zone pinned to UTC)."""
    return F.to_date(_col(parsed))


def hours_before(now: Column | str, hours: int) -> Column:
    """A timestamp shifted back by whole hours, to bound recent-history queries."""
    return F.timestamp_add("HOUR", F.lit(-int(hours)), _col(now))
