"""Date and time features in UTC.

They are computed from epoch seconds, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    date_from_unix_date,
    dayname,
    dayofmonth,
    floor,
    get,
    lit,
    month,
    pmod,
    substring,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    year,
)

from cardsift.config import PeriodMap
from cardsift.layout import UNKNOWN_WEEKDAY

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def time_bucket_index(time: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing `time`, counted from the epoch."""
    return floor(unix_seconds(time) / bucket_seconds)


def utc_date(time: Column) -> Column:
    return date_from_unix_date(time_bucket_index(time, SECONDS_PER_DAY).cast("int"))


def utc_hour(time: Column) -> Column:
    return pmod(time_bucket_index(time, SECONDS_PER_HOUR), lit(24)).cast("int")


def utc_month(time: Column) -> Column:
    """Return the month as yyyy-MM."""
    return substring(utc_date(time).cast("string"), 1, 7)


def weekday_name(time: Column) -> Column:
    """Return the weekday (Mon to Sun), or `UNKNOWN_WEEKDAY` for a null timestamp."""
    return coalesce(dayname(utc_date(time)), lit(UNKNOWN_WEEKDAY))


def hour_to_period(hour: Column, periods: PeriodMap) -> Column:
    """Map an hour of the day to its period name, falling back to the default period."""
    period_by_hour = {h: name for name, hours in periods.hours.items() for h in hours}
    period_lookup = array(
        *(lit(period_by_hour.get(h, periods.default)) for h in range(24))
    )
    return coalesce(get(period_lookup, hour), lit(periods.default))


def seconds_between(start: Column, end: Column) -> Column:
    return unix_seconds(end) - unix_seconds(start)


def add_seconds(time: Column, seconds: int) -> Column:
    return timestamp_micros(unix_micros(time) + seconds * 1_000_000)


def next_microsecond(time: Column) -> Column:
    """Return the next timestamp Spark can represent, to turn an inclusive bound into an exclusive one."""
    return timestamp_micros(unix_micros(time) + 1)


def age_in_years(birth_date: Column, as_of_date: Column) -> Column:
    """Return the age on `as_of_date`. A 29 February birthday falls on 1 March in non-leap years."""

    def to_yyyymmdd(date: Column) -> Column:
        return year(date) * 10_000 + month(date) * 100 + dayofmonth(date)

    return floor((to_yyyymmdd(as_of_date) - to_yyyymmdd(birth_date)) / 10_000).cast(
        "int"
    )
