"""Local dates and hours, written as integer column arithmetic.

App logs carry ``ts`` as epoch milliseconds; the shop works in a fixed UTC+8
local time. Converting with integer division instead of time-zone functions
keeps results independent of the session time zone and inside generated code.
Order times are local wall-clock text and are read without any zone shift.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_HOURS = 8
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Order creation times look like 2024-03-10 14:56:49.
ORDER_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
BIRTHDAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _shifted(ms: Column | str, offset_hours: int) -> Column:
    return _col(ms) + F.lit(offset_hours * HOUR_MS)


def local_day_number(ms: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Days since 1970-01-01 in local time, floor-divided, for any sign."""
    x = _shifted(ms, offset_hours)
    return ((x - F.pmod(x, F.lit(DAY_MS))) / F.lit(DAY_MS)).cast("int")


def local_date(ms: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(local_day_number(ms, offset_hours))


def local_hour(ms: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local hour of day, 0 to 23, of an epoch-millisecond instant."""
    x = _shifted(ms, offset_hours)
    return (F.pmod(x, F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("int")


def local_minute_label(ms: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """``yyyy-MM-dd HH:mm`` of an instant in local time."""
    x = _shifted(ms, offset_hours)
    in_day = F.pmod(x, F.lit(DAY_MS))
    hour = (in_day / F.lit(HOUR_MS)).cast("int")
    minute = (F.pmod(in_day, F.lit(HOUR_MS)) / F.lit(60_000)).cast("int")
    return F.concat(local_date(ms, offset_hours).cast("string"), F.lit(" "),
                    F.lpad(hour.cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(minute.cast("string"), 2, "0"))


def arrival_millis(ts: Column | str = "arrival_ts") -> Column:
    """Epoch milliseconds of a timestamp column, whatever the session zone."""
    return F.unix_millis(_col(ts))


def local_day_bounds(day: str | _dt.date, offset_hours: int = LOCAL_OFFSET_HOURS) -> tuple[int, int]:
    """[start, end) epoch milliseconds of one local date.

    Used to put a plain range on ``ts`` so the Parquet reader can skip row
    groups, in addition to the exact date test.
    """
    d = _dt.date.fromisoformat(str(day))
    start = (d - _dt.date(1970, 1, 1)).days * DAY_MS - offset_hours * HOUR_MS
    return start, start + DAY_MS


def local_instant_millis(text: str, offset_hours: int = LOCAL_OFFSET_HOURS) -> int:
    """Epoch milliseconds of a local ``yyyy-MM-dd[ HH:mm[:ss]]`` text."""
    t = _dt.datetime.fromisoformat(text)
    tz = _dt.timezone(_dt.timedelta(hours=offset_hours))
    return int(t.replace(tzinfo=tz).timestamp() * 1000)


def order_time_valid(text: Column | str) -> Column:
    """True when the text is ``yyyy-MM-dd HH:mm:ss`` and a real date and time."""
    t = _col(text)
    hh = F.substring(t, 12, 2).cast("int")
    mm = F.substring(t, 15, 2).cast("int")
    ss = F.substring(t, 18, 2).cast("int")
    return (F.coalesce(t.rlike(ORDER_TIME_PATTERN), F.lit(False))
            & F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd").isNotNull()
            & (hh < 24) & (mm < 60) & (ss < 60))


def order_date(text: Column | str) -> Column:
    """Date of a valid order time as written (no zone shift)."""
    return F.try_to_date(F.substring(_col(text), 1, 10), "yyyy-MM-dd")


def order_hour(text: Column | str) -> Column:
    """Hour of a valid order time as written."""
    return F.substring(_col(text), 12, 2).cast("int")


def strict_date(text: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text as a date; null for any other shape or a non-date."""
    t = _col(text)
    return F.when(t.rlike(BIRTHDAY_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def age_years(birthday: Column | str, as_of: Column | str) -> Column:
    """Whole 365-day periods from birthday to ``as_of``.

    Ages tick a few days before the birthday, because leap days are not
    counted; this matches the age the sale reports have always shown.
    """
    days = F.datediff(_col(as_of), strict_date(birthday))
    return F.floor(days / F.lit(365)).cast("int")


def order_millis(text: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Epoch milliseconds of a valid local ``yyyy-MM-dd HH:mm:ss``, whatever the session's time zone."""
    part = lambda start: F.substring(_col(text), start, 2).cast("long")
    seconds = part(12) * 3600 + part(15) * 60 + part(18)
    return F.unix_date(order_date(text)).cast("long") * DAY_MS + seconds * 1000 - offset_hours * HOUR_MS
