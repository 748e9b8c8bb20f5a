"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

``date_trunc``, ``date_format`` and ``unix_timestamp`` convert through the session time zone and
shift timestamps that fall in a daylight saving gap. The functions in this module do not.
"""

from datetime import UTC, datetime
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    make_timestamp_ntz,
    split,
    struct,
    substring,
    translate,
    trunc,
    window,
)

HOUR_SECONDS = 3600
EPOCH = datetime(1970, 1, 1)

# Preserve TIMESTAMP_NTZ microseconds in JSON; the default format truncates to milliseconds.
JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. Plain ``lit`` would apply the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds(count: int) -> Column:
    """Return an interval of ``count`` seconds for timestamp arithmetic and comparisons."""
    return expr(f"INTERVAL {count} SECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18, 6)")


def floor_time(time_col: Column | str, window_seconds: int) -> Column:
    """Floor a timestamp to the start of its ``window_seconds`` window.

    Uses Spark's tumbling window, which is plain integer arithmetic. As with any time window,
    rows with a null timestamp are dropped and a projection can use only one distinct window.
    """
    return window(time_col, f"{window_seconds} seconds")["start"]


def date_of(time_col: str = "event_time") -> Column:
    """Return the calendar date of a timestamp column."""
    return col(time_col).cast("date")


class Grain(Enum):
    """Time granularity for partitioning tables and aggregating ticks."""

    HOUR = "hour"
    DAY = "day"
    MONTH = "month"

    def floor(self, time_col: str) -> Column:
        """Truncate a timestamp to the start of its period."""
        if self is Grain.HOUR:
            return floor_time(time_col, HOUR_SECONDS)
        day = date_of(time_col)
        return (day if self is Grain.DAY else trunc(day, "month")).cast("timestamp_ntz")

    def label(self, time_col: Column) -> Column:
        """Format a timestamp as a period label: ``YYYY_MM_DD_HH``, ``YYYY_MM_DD`` or ``YYYY_MM``."""
        width = {Grain.HOUR: 13, Grain.DAY: 10, Grain.MONTH: 7}[self]
        return translate(substring(time_col.cast("string"), 1, width), "- ", "__")

    def bounds(self, label: Column) -> tuple[Column, Column]:
        """Return the inclusive start and exclusive end timestamps for a period label."""
        parts = split(label, "_").cast("array<int>")
        day = coalesce(get(parts, 2), lit(1))
        hour = coalesce(get(parts, 3), lit(0))
        start = make_timestamp_ntz(parts[0], parts[1], day, hour, lit(0), lit(0))
        return start, start + expr(f"INTERVAL 1 {self.name}")


def enclosing_periods(hour_start_col: str) -> Column:
    """Explode an hour into ``grain`` and ``period_start`` rows for its hour, day and month."""
    period_starts = {
        Grain.HOUR: col(hour_start_col),
        Grain.DAY: Grain.DAY.floor(hour_start_col),
        Grain.MONTH: Grain.MONTH.floor(hour_start_col),
    }
    periods = [
        struct(lit(grain.value).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return inline(array(*periods))
