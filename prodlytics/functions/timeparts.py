"""Calendar keys computed from epoch arithmetic.

All keys are UTC and independent of ``spark.sql.session.timeZone``: a timestamp is
turned into microseconds since the epoch and divided, which also keeps the
expressions inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MS_PER_MINUTE = 60_000
MS_PER_DAY = 86_400_000

# English weekday names, Monday first, as date_parts and the time-of-day reports print them.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# English month names, January first.
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August",
          "September", "October", "November", "December"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / MICROS_PER_DAY).cast("int"))


def utc_date_ms(ms) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(_c(ms) / MS_PER_DAY).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(_c(d), "month")


def monday_of(d) -> Column:
    """The Monday on or before a date."""
    d = _c(d)
    return F.date_sub(d, F.weekday(d))


def months_between_starts(a, b) -> Column:
    """Whole calendar months from month ``a`` to month ``b`` (both dates)."""
    a, b = _c(a), _c(b)
    return ((F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)).cast("int")


def weeks_between_mondays(a, b) -> Column:
    """Whole weeks between two Mondays."""
    return F.floor(F.datediff(_c(b), _c(a)) / 7).cast("int")


def week_of_year_key(d) -> Column:
    """``YYYY-WW`` with Monday weeks; days before the first Monday are week 00.

    This is the ``%Y-%W`` key: a week spanning New Year is split in two keys.
    """
    d = _c(d)
    week = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")
    return F.format_string("%04d-%02d", F.year(d), week)


def period_key(d, grain: str) -> Column:
    """Day ``YYYY-MM-DD``, week ``YYYY-WW`` or month ``YYYY-MM`` key of a date."""
    d = _c(d)
    if grain == "day":
        return F.date_format(d, "yyyy-MM-dd")
    if grain == "week":
        return week_of_year_key(d)
    if grain == "month":
        return F.date_format(d, "yyyy-MM")
    raise ValueError(f"unknown grain {grain!r}")


def round_ms_to_minute(ms) -> Column:
    """Epoch milliseconds rounded to the nearest minute, half minutes to the even minute.

    Returned as epoch milliseconds of the minute.
    """
    ms = _c(ms)
    q = F.floor(ms / MS_PER_MINUTE).cast("long")
    r = ms - q * MS_PER_MINUTE
    up = (r > 30_000) | ((r == 30_000) & (F.pmod(q, F.lit(2)) == 1))
    return (q + F.when(up, 1).otherwise(0)) * MS_PER_MINUTE


def minute_timestamp(ms) -> Column:
    """Timestamp of the rounded minute of epoch milliseconds."""
    return F.timestamp_millis(round_ms_to_minute(ms))


def ms_weekday_name(ms) -> Column:
    """English UTC weekday name of epoch milliseconds."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAYS]), F.weekday(utc_date_ms(ms)) + 1)


def ms_time_of_day(ms) -> Column:
    """UTC time of day ``HH:mm:ss`` (to the second) of epoch milliseconds."""
    sec = F.pmod(F.floor(_c(ms) / 1000).cast("long"), F.lit(86_400))
    return F.format_string("%02d:%02d:%02d", (sec / 3600).cast("int"),
                           F.pmod((sec / 60).cast("long"), F.lit(60)).cast("int"),
                           F.pmod(sec, F.lit(60)).cast("int"))


def weekday_name(d) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAYS]), F.weekday(_c(d)) + 1)


def month_name(d) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTHS]), F.month(_c(d)))


def seconds_between(start, end) -> Column:
    """Signed whole seconds from ``start`` to ``end`` (no wrap at a day)."""
    return F.floor((F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / 1_000_000).cast("long")


def utc_wall_clock(ts) -> Column:
    """A timestamp as its UTC wall-clock time (``timestamp_ntz``), whatever the session zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _c(ts).cast("timestamp_ntz"))


def utc_timestamp(value) -> Column:
    """A wall-clock time read as UTC, as a timestamp, whatever the session zone.

    ``value`` is a ``yyyy-MM-dd HH:mm:ss`` string (or a column of them).
    """
    ntz = (F.lit(value) if isinstance(value, str) else _c(value)).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), ntz).cast("timestamp")


def format_utc_ms(ms: int) -> str:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in UTC (a driver-side scalar)."""
    import datetime
    return datetime.datetime.fromtimestamp(ms / 1000, tz=datetime.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
