"""Arithmetic on wall-clock times.

Spark's ``date_trunc`` and ``timestamp_diff`` use the session time zone, so their results shift at
daylight-saving transitions. These functions are independent of time zone and locale.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    datediff,
    expr,
    floor,
    get,
    hour,
    lit,
    month,
    pmod,
    timestamp_add,
    trunc,
    unix_timestamp,
    weekofyear,
    when,
    year,
)

WEEKDAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def as_date(day: date | str) -> Column:
    """Convert a date or yyyy-MM-dd string to a literal. Malformed input raises ``ValueError``."""
    return lit(date.fromisoformat(str(day)).isoformat()).cast("date")


def _interval_since_year_zero(ts: Column) -> Column:
    # No four-digit year precedes this origin, so truncating the interval always rounds down.
    return ts - expr("TIMESTAMP_NTZ'0000-01-01 00:00:00'")


def second_index(ts: Column) -> Column:
    """Return whole seconds since a fixed origin; only differences are meaningful."""
    return _interval_since_year_zero(ts).cast("bigint")


def _minute_index(ts: Column) -> Column:
    def to_calendar_index(value: Column) -> Column:
        return _interval_since_year_zero(value).cast("interval minute").cast("bigint")

    # Unix seconds of a timestamp_ntz avoid calendar arithmetic, but truncate towards the epoch.
    epoch = expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    index_from_seconds = to_calendar_index(epoch) + floor(unix_timestamp(ts) / 60)
    return when(ts >= epoch, index_from_seconds).otherwise(to_calendar_index(ts))


def minutes_between(start: Column, end: Column) -> Column:
    """Count the minute boundaries crossed from start to end: 10:00:50 to 10:10:10 is 10."""
    return _minute_index(end) - _minute_index(start)


def hour_of_day(ts: Column) -> Column:
    """Return the hour, 0 to 23."""
    return hour(ts).cast("bigint")


def hour_start(ts: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return timestamp_add("HOUR", hour(ts), ts.cast("date").cast("timestamp_ntz"))


def weekday_name(weekday: Column) -> Column:
    """Map ``F.weekday`` values (0 to 6) to names ('Mon' to 'Sun')."""
    return get(lit(list(WEEKDAY_NAMES)), weekday)


def iso_week(ts: Column) -> Column:
    """Return the ISO week number, 1 to 53."""
    return weekofyear(ts).cast("bigint")


def week_start(ts: Column, origin: date | str) -> Column:
    """Return the start date of the seven-day period containing ``ts``, aligned to ``origin``."""
    day = ts.cast("date")
    return date_sub(day, pmod(datediff(day, as_date(origin)), lit(7)))


def month_start(ts: Column) -> Column:
    """Return the first date of the month."""
    return trunc(ts.cast("date"), "month")


def month_index(ts: Column) -> Column:
    """Return a calendar month index; consecutive months differ by one."""
    return (year(ts) * 12 + month(ts) - 1).cast("bigint")
