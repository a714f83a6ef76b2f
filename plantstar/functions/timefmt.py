"""Plant-clock time handling.

Feeds send times as plant wall-clock text without a zone, either
``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss[.fff]``. Everything here is a
built-in Column expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: a space and whole seconds, or a 'T' and an optional
# fraction of up to three digits.
PLANT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}(\.\d{1,3})?)$"

#: The plant clock runs three hours behind UTC (no daylight saving time).
PLANT_UTC_OFFSET_HOURS = 3

#: Default span of the calendar dimension.
CALENDAR_FIRST = _dt.date(2000, 1, 1)
CALENDAR_LAST = _dt.date(2099, 12, 31)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plant_timestamp(c) -> Column:
    """Text → ``timestamp_ntz``; any other layout or an impossible date gives NULL."""
    s = _col(c)
    ok = s.rlike(PLANT_TIME_PATTERN)

    def part(pos: int, n: int) -> Column:
        return F.substring(s, pos, n).cast("int")

    sec = F.substring(s, 18, 6).cast("decimal(16,6)")
    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), sec)
    return F.when(ok, ts)


def clock_text(c) -> Column:
    """``HH:mm:ss`` of a timestamp; the fraction of a second is cut."""
    return F.date_format(_col(c), "HH:mm:ss")


def date_key(c, first: _dt.date = CALENDAR_FIRST, last: _dt.date = CALENDAR_LAST) -> Column:
    """Calendar surrogate key ``yyyyMMdd`` of a timestamp's date, NULL outside the calendar.

    The calendar dimension keys each day by ``yyyyMMdd``, so resolving a date
    key is an expression, not a join.
    """
    d = F.to_date(_col(c))
    key = (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")
    return F.when(d.between(F.lit(first), F.lit(last)), key)


def key_to_date(c) -> Column:
    """Inverse of :func:`date_key`."""
    return F.to_date(_col(c).cast("string"), "yyyyMMdd")


def seconds_of_day(c) -> Column:
    """Whole seconds since midnight (fraction cut)."""
    t = _col(c)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def elapsed_seconds(start, end) -> Column:
    """True elapsed seconds between two ``timestamp_ntz`` values, fractions kept."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / 1e6


def plant_time(value: _dt.datetime) -> Column:
    """A plant-clock constant; unlike a timestamp literal it doesn't depend on the session's time zone."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")
