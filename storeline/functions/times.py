"""Timestamp parsing, bucketing and conversion, always in UTC."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Jobs use a fixed as-of time so that runs are reproducible. Pass "now" for the current time.
DEFAULT_AS_OF = "2025-06-30 15:00:00"

_DATETIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
)
_TIMEZONE_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})"
_EPOCH_SECONDS_PATTERN = r"\A[0-9]{10}\z"


def parse_instant(value: datetime | str) -> datetime:
    """Convert a datetime, ISO string or ``"now"`` to an aware datetime. Naive values are UTC."""
    if value == "now":
        return datetime.now(UTC)
    parsed = datetime.fromisoformat(value) if isinstance(value, str) else value
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def parse_timestamp(column: str) -> Column:
    """Parse an ISO timestamp (UTC if it has no offset) or ten-digit epoch seconds; otherwise null.

    The patterns reject partial values that Spark's cast would accept, such as a bare year or time.
    """
    return F.expr(rf"""CASE
            WHEN {column} RLIKE r'{_DATETIME_PATTERN}{_TIMEZONE_PATTERN}\z' THEN try_cast({column} AS timestamp)
            WHEN {column} RLIKE r'{_DATETIME_PATTERN}\z' THEN try_cast({column} || 'Z' AS timestamp)
            WHEN {column} RLIKE r'{_EPOCH_SECONDS_PATTERN}' THEN timestamp_seconds(try_cast({column} AS bigint))
        END""")


def from_millis(millis: str) -> Column:
    """Convert epoch milliseconds to a timestamp; null if out of range."""
    return F.expr(f"timestamp_micros(try_multiply({millis}, 1000))")


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.expr(utc_date_sql(timestamp_col))


def utc_date_sql(timestamp_col: str) -> str:
    """Return the SQL expression for ``utc_date``."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"


def bucket_start(timestamp_col: str, seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket ``[start, start + seconds)``."""
    if seconds <= 0:
        raise ValueError("a bucket must be at least one second long")
    epoch_seconds = f"unix_seconds({timestamp_col})"
    return F.expr(
        f"timestamp_seconds({epoch_seconds} - pmod({epoch_seconds}, {seconds:d}))"
    )


def sliding_window_ends(
    timestamp_col: str, window_seconds: int, slide_seconds: int
) -> Column:
    """Return the end of every window ``(end - window_seconds, end]`` containing the timestamp.

    Spark's ``window`` is start-inclusive and end-exclusive; a trailing window such as "the last
    five minutes" needs the opposite.
    """
    if window_seconds <= 0 or window_seconds % slide_seconds:
        raise ValueError("a window's length must be a positive multiple of its slide")
    epoch_micros = F.unix_micros(timestamp_col)
    slide_micros = slide_seconds * 1_000_000
    first_end = epoch_micros + F.pmod(-epoch_micros, F.lit(slide_micros))
    return F.array(
        *[
            F.timestamp_micros(first_end + n * slide_micros)
            for n in range(window_seconds // slide_seconds)
        ]
    )
