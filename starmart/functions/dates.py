"""Date column expressions: tolerant parsing and calendar keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col, strip_ws

# Accepted order-date layouts, tried in this order; the first that yields a
# real calendar date wins.  Each pattern is guarded by a regex so that month
# and day take one or two digits and the year exactly four.
MIXED_DATE_FORMATS: tuple[tuple[str, str], ...] = (
    (r"\d{4}-\d{1,2}-\d{1,2}", "yyyy-M-d"),
    (r"\d{1,2}/\d{1,2}/\d{4}", "M/d/yyyy"),
    (r"[A-Za-z]{3} \d{1,2} \d{4}", "MMM d yyyy"),
    (r"\d{1,2}/\d{1,2}/\d{4}", "d/M/yyyy"),
    (r"[A-Za-z]+ \d{1,2} \d{4}", "MMMM d yyyy"),
    (r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}", "yyyy-M-d H:m:s"),
)


def _try_parse(s: Column, fmt: str) -> Column:
    return F.try_to_timestamp(s, F.lit(fmt)).cast("date")


def parse_mixed_date(c: Column | str) -> Column:
    """Parse a date written in any of :data:`MIXED_DATE_FORMATS`; else null.

    Time of day is dropped.  Impossible dates (``2023-02-30``) give null.
    """
    s = strip_ws(c)
    return F.coalesce(
        *[F.when(s.rlike("^" + rx + r"\z"), _try_parse(s, fmt)) for rx, fmt in MIXED_DATE_FORMATS]
    )


def parse_iso_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` after trimming; anything else gives null."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}\z"), _try_parse(s, "yyyy-MM-dd"))


def date_key(d: Column | str) -> Column:
    """A date as the integer yyyyMMdd."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k: Column | str) -> Column:
    """Inverse of :func:`date_key`."""
    k = _col(k)
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), k % 100)


def clamped_delay(order_date: Column | str, delivery_date: Column | str) -> Column:
    """Days from order to delivery; negative becomes 0, a missing date stays null."""
    d = F.datediff(_col(delivery_date), _col(order_date))
    return F.when(d < 0, F.lit(0)).otherwise(d).cast("int")


def lit_date(d: dt.date) -> Column:
    return F.lit(d).cast("date")
