"""Client timestamp parsing and UTC date helpers, all independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from seekerlens.functions.labels import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Spark's cast validates the date and time, but it also accepts "2024" and "2024-1-1".
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d\d\d\d-\d\d-\d\d"
    r"(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
    r"(?:Z|[+-](?:0\d|1[0-4]):[0-5]\d)?)?\z"
)
_MONTH_PREFIX_LEN = len("YYYY-MM")
_MINUTE_PREFIX_LEN = len("YYYY-MM-DD HH:MM")
_SECOND_PREFIX_LEN = len("YYYY-MM-DD HH:MM:SS")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD[ HH:MM[:SS[.fraction]][Z|+HH:MM|-HH:MM]]``, truncating to seconds.

    ``T`` is also accepted as the separator. The time zone defaults to UTC. Other input returns null.
    """
    text = as_column(text)
    has_seconds = text.substr(_MINUTE_PREFIX_LEN + 1, 1) == ":"
    local_time = (
        F.when(F.octet_length(text) == _SECOND_PREFIX_LEN, text)
        .when(has_seconds, text.substr(1, _SECOND_PREFIX_LEN))
        .otherwise(text.substr(1, _MINUTE_PREFIX_LEN))
    )
    epoch_seconds = F.unix_timestamp(
        local_time.try_cast("timestamp_ntz")
    ) - _zone_offset(text)
    return F.timestamp_seconds(F.when(text.rlike(_TIMESTAMP_PATTERN), epoch_seconds))


def _zone_offset(text: Column) -> Column:
    sign = text.substr(-6, 1)
    offset = (
        text.substr(-5, 2).try_cast("int") * HOUR
        + text.substr(-2, 2).try_cast("int") * MINUTE
    )
    too_short = F.octet_length(text) <= _SECOND_PREFIX_LEN
    return (
        F.when(too_short, 0)
        .when(sign == "+", offset)
        .when(sign == "-", -offset)
        .otherwise(0)
    )


def parse_month_prefix(text: ColumnOrName) -> Column:
    """Parse a ``YYYY-MM-`` prefix into the month's start in epoch days, or null if invalid."""
    text = as_column(text)
    has_day = text.substr(_MONTH_PREFIX_LEN + 1, 1) == "-"
    return F.when(
        has_day, F.unix_date(text.substr(1, _MONTH_PREFIX_LEN).try_cast("date"))
    )


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal, treating a naive datetime as UTC."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving time."""
    return F.timestamp_seconds(F.unix_seconds(timestamp) + seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def week_start_date(date: ColumnOrName) -> Column:
    """Return the Monday on or before `date`. This key does not split weeks at a year boundary."""
    return F.date_sub(date, F.weekday(date))


def week_index(timestamp: ColumnOrName) -> Column:
    """Return the number of whole weeks from the Unix epoch to `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / WEEK).cast("int")


def weeks_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole 7-day periods between the dates `start` and `end`."""
    return F.floor(F.datediff(end, start) / 7).cast("int")


def week_label(date: ColumnOrName) -> Column:
    """Format `date` as ``YYYY-WW``, where WW is the number of Mondays in the year to date.

    This is not the ISO week: days before the first Monday are in week 00, so a week that spans
    a year boundary has two labels.
    """
    return _format_year_period(
        date, F.floor((F.dayofyear(date) + 6 - F.weekday(date)) / 7)
    )


def month_label(date: ColumnOrName) -> Column:
    """Format `date` as ``YYYY-MM``."""
    return _format_year_period(date, F.month(date))


def _format_year_period(date: ColumnOrName, period: Column) -> Column:
    # A UTC offset can push a timestamp into year 10000, which lpad to four digits would truncate.
    year = F.lpad(
        F.year(date).cast("string"), F.when(F.year(date) > 9999, 5).otherwise(4), "0"
    )
    return F.concat(year, F.lit("-"), F.lpad(period.cast("string"), 2, "0"))
