"""Date, time-zone and month-id expressions over whole columns.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. None depends on the session time zone: instants are handled
through epoch microseconds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
REPORT_ZONE = "America/New_York"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_wall_micros(ts, zone: str = REPORT_ZONE) -> Column:
    """Epoch microseconds of the wall-clock time of instant ``ts`` in ``zone``."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), zone))


def local_date(ts, zone: str = REPORT_ZONE) -> Column:
    """Calendar date of an instant in a named zone, daylight saving included."""
    days = F.floor(local_wall_micros(ts, zone) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_hour(ts, zone: str = REPORT_ZONE) -> Column:
    """Hour of day (0-23) of an instant in a named zone."""
    hours = F.floor(local_wall_micros(ts, zone) / F.lit(MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def utc_midnight(day, plus_days: int = 0) -> Column:
    """The instant 00:00 UTC of ``day + plus_days``."""
    return F.timestamp_seconds((F.unix_date(_col(day)) + F.lit(plus_days)) * F.lit(86_400))


def month_id(day) -> Column:
    """yyyymm month id of a date, as an int."""
    d = _col(day)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_id_year(mid) -> Column:
    """Year part of a yyyymm month id."""
    return _div(_col(mid).cast("int"), 100)


def _div(c: Column, n: int) -> Column:
    return F.floor(c / F.lit(n)).cast("int")


def month_id_month(mid) -> Column:
    """Month part (1-12) of a yyyymm month id."""
    return F.pmod(_col(mid).cast("int"), F.lit(100)).cast("int")


def month_id_minus(mid, n) -> Column:
    """Month id ``n`` calendar months before ``mid``; negative ``n`` moves forward."""
    m = _col(mid).cast("int")
    k = _col(n).cast("int") if not isinstance(n, int) else F.lit(n)
    serial = _div(m, 100) * 12 + F.pmod(m, F.lit(100)) - 1 - k
    return (_div(serial, 12) * 100 + F.pmod(serial, F.lit(12)) + 1).cast("int")


def month_first_day(mid) -> Column:
    """First day of the month named by a yyyymm id."""
    m = _col(mid).cast("int")
    return F.make_date(_div(m, 100), F.pmod(m, F.lit(100)), F.lit(1))


def as_date(value) -> _dt.date:
    """Parse a ``yyyy-mm-dd`` string (or pass a date through)."""
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def previous_month_id(run_date) -> int:
    """Id of the calendar month before the month of ``run_date``."""
    d = as_date(run_date)
    y, m = (d.year, d.month - 1) if d.month > 1 else (d.year - 1, 12)
    return y * 100 + m


def month_start_date(mid: int) -> _dt.date:
    """First day of a yyyymm month id, as a Python date."""
    return _dt.date(mid // 100, mid % 100, 1)


def month_end_date(mid: int) -> _dt.date:
    """Last day of a yyyymm month id, as a Python date."""
    y, m = mid // 100, mid % 100
    nxt = _dt.date(y + (m == 12), m % 12 + 1, 1)
    return nxt - _dt.timedelta(days=1)
