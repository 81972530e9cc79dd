"""Calendar rules as Spark column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations as reports write them, whatever the locale.
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def to_date_value(value: str | dt.date | None) -> dt.date:
    """Turn a date or a text such as ``2025-04-13`` or ``13-Apr-25`` into a ``datetime.date`` (today when None).

    Years of two digits lie between 1970 and 2069.
    """
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    parts = str(value).split("-")
    if len(parts) == 3 and parts[1].title() in MONTHS:
        year = int(parts[2])
        if len(parts[2]) <= 2:
            year += 1900 if year >= 70 else 2000
        return dt.date(year, MONTHS.index(parts[1].title()) + 1, int(parts[0]))
    return dt.date.fromisoformat(str(value))


def sunday_week_start(day: Column) -> Column:
    """First day of the Sunday-to-Saturday week holding ``day``.

    ``dayofweek`` is 1 for Sunday, so stepping back ``dayofweek - 1`` days
    lands on the Sunday. Spark's own ``date_trunc('week')`` starts on Monday.
    """
    return F.date_sub(day, F.dayofweek(day) - 1)


def sunday_week_start_value(day: dt.date) -> dt.date:
    """Python twin of :func:`sunday_week_start` for bounds fixed on the driver."""
    # isoweekday: Monday 1 .. Sunday 7; Sunday must map to 0 days back.
    return day - dt.timedelta(days=day.isoweekday() % 7)


def weeks_back_start(as_of: dt.date, weeks: int) -> dt.date:
    """First day of a trailing window of ``weeks`` weeks ending on ``as_of``.

    The window is ``[as_of - 7 * weeks, as_of]``, both ends included, so a
    52-week window covers 365 days.
    """
    return as_of - dt.timedelta(days=7 * weeks)


def months_before(as_of: dt.date, months: int) -> dt.date:
    """``as_of`` moved back by whole months, clamped to the month's last day."""
    month_index = as_of.year * 12 + (as_of.month - 1) - months
    year, month = divmod(month_index, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(as_of.day, last_day))
