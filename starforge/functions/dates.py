"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

from datetime import date, datetime

# Unix timestamps of the first second of year 1 and the last second of year 9999.
MIN_EPOCH_SECOND = -62_135_596_800
MAX_EPOCH_SECOND = 253_402_300_799

_MONTH_DAY_YEAR_PATTERN = r"^ *[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} *\z"


def date_literal(value: date) -> str:
    """Format a Python date as a SQL literal."""
    return f"DATE '{value.isoformat()}'"


def timestamp_literal(value: datetime) -> str:
    """Format a Python datetime as a SQL literal. The datetime must be timezone-aware."""
    if value.tzinfo is None:
        raise ValueError(f"{value} has no time zone")
    return f"TIMESTAMP '{value.isoformat()}'"


def is_epoch_second(seconds: str) -> str:
    """Check whether an epoch seconds value falls within years 1 to 9999."""
    return f"({seconds} BETWEEN {MIN_EPOCH_SECOND} AND {MAX_EPOCH_SECOND})"


def from_epoch_seconds(seconds: str) -> str:
    """Convert epoch seconds to a timestamp, or null if outside years 1 to 9999."""
    return f"timestamp_seconds(if({is_epoch_second(seconds)}, {seconds}, NULL))"


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Return the index of the fixed-width, epoch-aligned bucket that contains the timestamp."""
    return f"floor(unix_seconds({timestamp}) / {bucket_seconds})"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST({time_bucket(timestamp, 86_400)} AS INT))"


def format_utc_timestamp(timestamp: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return f"CAST(timestampadd(SECOND, unix_seconds({timestamp}), {epoch}) AS STRING)"


def parse_month_day_year(text: str) -> str:
    """Parse a date string such as ``3/31/2020``, returning null if it is not a valid date."""
    return f"if({text} RLIKE r'{_MONTH_DAY_YEAR_PATTERN}', try_to_date(trim({text}), 'M/d/yyyy'), NULL)"


def date_key(day: str) -> str:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return f"(year({day}) * 10000L + month({day}) * 100 + dayofmonth({day}))"


def week_start(day: str) -> str:
    """Return the Sunday on or before the given date."""
    return f"date_sub({day}, dayofweek({day}) - 1)"


def sunday_week_of_year(day: str) -> str:
    """Return the week of the year (0 to 53). Unlike ISO weeks, week 1 starts on the first Sunday."""
    return f"((dayofyear({day}) + 7 - dayofweek({day})) div 7)"
