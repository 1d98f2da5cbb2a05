"""Date functions that never depend on the session time zone.

Epoch milliseconds are truncated toward zero to whole seconds (so -999..-1 ms fall on
1970-01-01 and -1000 ms on 1969-12-31) and the calendar date is then computed with integer
arithmetic on days since the epoch.  Ages use the ``yyyymmdd`` difference rule, which gives
completed calendar years with 29 February birthdays ageing on 1 March.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400
_MICROS_PER_DAY = 86400 * 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_div(a: Column, b: int) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, F.lit(b))


def _floor_div(a: Column, b: int) -> Column:
    """Integer division rounding toward negative infinity."""
    return _int_div(a - F.pmod(a, F.lit(b)), b)


def epoch_millis_to_date(millis: Column | str, zone: str | None = "UTC") -> Column:
    """Calendar date, in ``zone``, of ``trunc(millis / 1000)`` seconds after the epoch.

    NULL stays NULL.  ``zone`` ``None`` or ``"UTC"`` uses pure integer arithmetic; other
    zones shift the instant by the zone's offset at that instant (``from_utc_timestamp``
    works on the epoch value and ignores the session zone).
    """
    seconds = _int_div(_col(millis).cast("long"), 1000)
    if zone is None or zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        days = _floor_div(seconds, _SECONDS_PER_DAY)
    else:
        local = F.from_utc_timestamp(F.timestamp_seconds(seconds), F.lit(zone))
        days = _floor_div(F.unix_micros(local), _MICROS_PER_DAY)
    return F.date_from_unix_date(days.try_cast("int"))


def epoch_millis_to_dates(df: DataFrame, cols: Iterable[str], zone: str | None = "UTC") -> DataFrame:
    """Replace epoch-millisecond columns by calendar dates in one projection."""
    return df.withColumns({c: epoch_millis_to_date(c, zone) for c in cols})


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(_col(ts)), _MICROS_PER_DAY).cast("int"))


def _ymd(d: Column) -> Column:
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def age_years(birth: Column | str, as_of: Column | str | _dt.date | None = None) -> Column:
    """Completed calendar years from ``birth`` to ``as_of`` (today when omitted).

    ``-1`` marks a NULL birthdate; a NULL ``as_of`` gives NULL.  The value is the integer part,
    truncated toward zero, of ``(ymd(as_of) - ymd(birth)) / 10000``.
    """
    birth_c = _col(birth)
    if as_of is None:
        as_of_c = F.current_date()
    elif isinstance(as_of, (_dt.date, _dt.datetime)):
        as_of_c = F.lit(as_of.isoformat()[:10]).cast("date")
    elif isinstance(as_of, str) and not as_of.isidentifier():
        as_of_c = F.lit(as_of).cast("date")
    else:
        as_of_c = _col(as_of)
    return (
        F.when(as_of_c.isNull(), F.lit(None).cast("int"))
        .when(birth_c.isNull(), F.lit(-1))
        .otherwise(_int_div(_ymd(as_of_c) - _ymd(birth_c), 10000).cast("int"))
    )
