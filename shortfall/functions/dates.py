"""Date and calendar expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shortfall.functions.text import number


def slash_date(c: Column | str) -> Column:
    """A ``yyyy/M/d`` string as a date; anything else is null."""
    return F.try_to_date(F.col(c) if isinstance(c, str) else c, "yyyy/M/d")


def notice_date(c: Column | str) -> Column:
    """A recall notice date: ``yyyy/M/d``, else ``yyyy-M-d``, else null.

    Each row is tried against both formats on its own, so one odd row never
    changes how the others parse.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.try_to_date(col, "yyyy/M/d"), F.try_to_date(col, "yyyy-M-d"))


def roc_number(c: Column | str) -> Column:
    """A ROC-calendar date such as ``1130315`` read as a number for ordering.

    ROC dates have 6 or 7 digits, so they must never be compared as text.
    """
    return number(c)


def roc_day(value: str | _dt.date) -> int:
    """A calendar day as the ROC number that validity dates use, such as 1150630."""
    day = value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)
    return (day.year - 1911) * 10_000 + day.month * 100 + day.day


def last_roc_day(n: Column) -> Column:
    """The last calendar day whose ROC number is at most ``n``, which needn't be a date itself. Years end at 8911."""
    # least and greatest would take a missing number for the bound
    n = F.when(n.isNotNull(), F.greatest(F.least(F.floor(n), F.lit(70_001_231)), F.lit(0))).cast("int")
    month, day = F.floor(n % 10_000 / 100).cast("int"), n % 100
    first = F.make_date(F.floor(n / 10_000).cast("int") + 1911, F.greatest(F.least(month, F.lit(12)), F.lit(1)), F.lit(1))
    days = F.when(month > 12, 31).when(month < 1, 0).otherwise(F.least(day, F.dayofmonth(F.last_day(first))))
    return F.date_add(first, days - 1)


def first_roc_day(n: Column) -> Column:
    """The first calendar day whose ROC number is at least ``n``."""
    return F.date_add(last_roc_day(F.ceil(n) - 1), 1)


def as_date(value: str | _dt.date) -> Column:
    """A literal date column from ``YYYY-MM-DD`` text or a ``date``."""
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))
