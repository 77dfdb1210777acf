"""Date and duration expressions on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_end(ts) -> Column:
    """Last calendar day of the timestamp's month (29 February in leap years)."""
    return F.last_day(F.to_date(_col(ts)))


def month_start(ts) -> Column:
    """First calendar day of the timestamp's month."""
    return F.trunc(F.to_date(_col(ts)), "month")


def seconds_between(end, start) -> Column:
    """Signed whole seconds from ``start`` to ``end``; NULL if either is NULL.

    Computed from the calendar-day difference and the time of day of each
    side, which never consult the session time zone, so a daylight saving
    change cannot shift the result by an hour. Fractions truncate toward zero.
    """
    e, s = _col(end), _col(start)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("long")
    diff = days * F.lit(86_400_000_000) + _micros_of_day(e) - _micros_of_day(s)
    whole = F.when(diff >= 0, F.floor(diff / F.lit(1_000_000))) \
        .otherwise(-F.floor(-diff / F.lit(1_000_000)))
    return whole.cast("long")


def _micros_of_day(c: Column) -> Column:
    hm = (F.hour(c) * 3600 + F.minute(c) * 60).cast("long") * F.lit(1_000_000)
    return hm + (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")


def ntz_text(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a zone-less timestamp, without consulting
    the session time zone."""
    return F.substring(_col(c).cast("string"), 1, 19)


def epoch_micros(c) -> Column:
    """Microseconds of a zone-less timestamp since 1970 began, without the session time zone."""
    days = F.datediff(F.to_date(_col(c)), F.lit("1970-01-01").cast("date")).cast("long")
    return days * F.lit(86_400_000_000) + _micros_of_day(_col(c))
