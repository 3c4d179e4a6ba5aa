"""Time-zone independent time arithmetic on TimestampType columns.

Every helper works on epoch microseconds, so results are UTC whatever the
session time zone is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts) -> Column:
    return F.unix_micros(_col(ts))


def floor_to(ts, unit_micros: int) -> Column:
    """Start of the UTC-aligned interval of `unit_micros` that holds `ts`."""
    us = micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_micros)))


def floor_to_second(ts) -> Column:
    return floor_to(ts, MICROS_PER_SECOND)


def utc_hour(ts) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def utc_minute(ts) -> Column:
    return floor_to(ts, MICROS_PER_MINUTE)


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    us = micros(ts)
    # A whole number of days: the division is exact however far the date is.
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts) -> Column:
    return (F.pmod(micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def seconds_between(start, end) -> Column:
    """`end - start` in seconds, with the microsecond fraction."""
    return (micros(end) - micros(start)) / F.lit(float(MICROS_PER_SECOND))


def plus_seconds(ts, seconds) -> Column:
    return F.timestamp_micros(micros(ts) + F.lit(int(seconds * MICROS_PER_SECOND)))
