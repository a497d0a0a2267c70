"""Date handling: strict parsing of text times, the reporting window, months.

Order times arrive as text ``YYYY-MM-DD HH:MM:SS`` in local wall-clock time.
A time that is null, malformed or not a real calendar instant has no day and
falls outside every window. The day is cut from the text itself, so the
session time zone can never move an order to another day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_DATETIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_datetime_text(c: Column | str) -> Column:
    """True when ``c`` is exactly ``YYYY-MM-DD HH:MM:SS`` naming a real instant."""
    c = _col(c)
    return c.rlike(_DATETIME_SHAPE) & F.try_to_timestamp(c, F.lit(DATETIME_FORMAT)).isNotNull()


def text_day(c: Column | str) -> Column:
    """The calendar day of a text time, or null when the text is not a valid time."""
    c = _col(c)
    return F.when(is_valid_datetime_text(c), F.substring(c, 1, 10).cast("date"))


def text_hour(c: Column | str) -> Column:
    """The hour (0-23) of a valid text time, else null."""
    c = _col(c)
    return F.when(is_valid_datetime_text(c), F.substring(c, 12, 2).cast("int"))


def text_window_prefilter(c: Column | str, start: dt.date, end: dt.date) -> Column:
    """A string-range predicate implied by ``text_day(c) BETWEEN start AND end``.

    Valid times are fixed-width, so text order is time order. The predicate is
    a plain comparison that Parquet row-group statistics can use, letting the
    scan skip data outside the window before the exact per-row check runs.
    """
    c = _col(c)
    upper = (end + dt.timedelta(days=1)).isoformat()
    return (c >= F.lit(start.isoformat())) & (c < F.lit(upper))


def day_between(day: Column | str, start: dt.date, end: dt.date) -> Column:
    """Inclusive day range with date literals."""
    return _col(day).between(F.lit(start), F.lit(end))


def year_month(day: Column | str) -> list[Column]:
    """``year`` and ``month`` columns of a date."""
    day = _col(day)
    return [F.year(day).alias("year"), F.month(day).alias("month")]


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return _col(year) * 12 + _col(month) - 1


def month_start_of_index(idx: Column | str) -> list[Column]:
    """``year`` and ``month`` columns from a :func:`month_index` value."""
    idx = _col(idx)
    return [
        F.floor(idx / 12).cast("int").alias("year"),
        (F.pmod(idx, F.lit(12)) + 1).cast("int").alias("month"),
    ]
