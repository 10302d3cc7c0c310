"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

These expressions are independent of the session time zone, so daylight-saving gaps in the
cluster's time zone cannot shift a terminal's timestamps.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    expr,
    lit,
    pmod,
    unix_timestamp,
    when,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_LOG_TIME_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def timestamp_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from a ``yyyy-MM-dd HH:mm:ss`` string."""
    return lit(text).cast("timestamp_ntz")


def parse_log_time(text: Column) -> Column:
    """Strictly parse ``dd/MM/yyyy HH:mm:ss``, returning null for other formats or invalid dates."""
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    parsed = concat(iso_date, text.substr(11, 9)).try_cast("timestamp_ntz")
    return when(text.rlike(_LOG_TIME_PATTERN), parsed)


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return whole seconds since 1970-01-01 in wall-clock time."""
    return unix_timestamp(timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Inverse of :func:`epoch_seconds`."""
    return timestamp_literal("1970-01-01 00:00:00") + seconds * expr(
        "INTERVAL 1 SECOND"
    )


def ordinal_micros(timestamp: Column) -> Column:
    """Return microseconds since 0001-01-01, a non-negative key that preserves timestamp order."""
    elapsed = timestamp - timestamp_literal("0001-01-01 00:00:00")
    return call_function("div", elapsed, expr("INTERVAL 1 MICROSECOND"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` with both truncated to whole seconds, or null if either is null."""
    return epoch_seconds(end) - epoch_seconds(start)


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))
