"""Date and time helpers. Timestamps are UTC ``timestamp_ntz``, independent of session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Large enough to cover every four-digit year without overflowing when converted to microseconds.
_MAX_EPOCH_MILLIS = 10**15


def _parse_timestamp(text: ColumnOrName, pattern: str, suffix: str = "") -> Column:
    return F.regexp_extract(text, rf"\A({pattern}){suffix}\z", 1).try_cast(
        "timestamp_ntz"
    )


def scrape_time(text: ColumnOrName) -> Column:
    """Parse ``2024-01-05T10:00:00Z``, with or without milliseconds. Anything else is null."""
    return _parse_timestamp(
        text, rf"{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.[0-9]{{3}})?", "Z"
    )


def parse_message_time(text: ColumnOrName) -> Column:
    """Parse ``2024-01-05 10:00:00 UTC``. Return null for other formats."""
    return _parse_timestamp(text, f"{_DATE_PATTERN} {_TIME_PATTERN}", " UTC")


def parse_crm_time(text: ColumnOrName) -> Column:
    """Parse ``2024-01-05 10:00:00``. Return null for other formats."""
    return _parse_timestamp(text, f"{_DATE_PATTERN} {_TIME_PATTERN}")


def utc_instant(text: str) -> Column:
    """Create a timestamp literal from an ISO date or datetime string."""
    return F.lit(text).cast("timestamp_ntz")


def days(num_days: int) -> Column:
    """Create an interval of whole 24-hour days."""
    return F.expr(f"INTERVAL {int(num_days)} DAYS")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to a later ``end``."""
    return (as_column(end) - as_column(start)).cast("bigint")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional number of 24-hour days from ``start`` to ``end``."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return seconds.cast("double") / SECONDS_PER_DAY


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole 24-hour days from ``start`` to a later ``end``."""
    return F.extract(F.lit("DAY"), as_column(end) - as_column(start))


def epoch_millis_date(millis: ColumnOrName, time_zone: str = "UTC") -> Column:
    """Convert epoch milliseconds to a date in ``time_zone``, or null outside years 1 to 9999."""
    millis = as_column(millis)
    valid_millis = F.when(millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), millis)
    timestamp = utc_instant("1970-01-01") + valid_millis * F.expr(
        "INTERVAL '0.001' SECOND"
    )
    date = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(time_zone), timestamp))
    return F.when(F.year(date).between(1, 9999), date)
