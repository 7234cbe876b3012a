"""Time arithmetic on epoch milliseconds.

Results are UTC timestamps without a zone, and nothing here depends on the session's zone.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MINUTES_PER_DAY = DAY // MINUTE

# A timestamp is a long of microseconds. A year is left for the windows around the outermost.
MAX_TIMESTAMP_MS = 2**63 // 1_000 - 366 * DAY


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def duration_to_millis(length: timedelta) -> int:
    """A duration in whole milliseconds."""
    return length // timedelta(milliseconds=1)


def floor_to_multiple(value: Column | str, width: int) -> Column:
    """The greatest multiple of `width` at or below an integer, also for negative ones."""
    return _column(value) - F.pmod(value, F.lit(width))


def floor_div(value: Column | str, width: int) -> Column:
    """An integer divided by `width` and rounded down, without passing through a double."""
    return F.call_function("div", floor_to_multiple(value, width), F.lit(width))


def is_valid_epoch_millis(ms: Column | str) -> Column:
    """Whether a timestamp can hold these epoch milliseconds: within 292,000 years of 1970."""
    return _column(ms).between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS)


def millis_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp."""
    return _epoch() + F.expr("INTERVAL '0.001' SECOND") * _column(ms)


def millis_to_date(ms: Column | str) -> Column:
    """The UTC date of epoch milliseconds."""
    return F.date_from_unix_date(floor_div(ms, DAY).cast("int"))


def timestamp_to_millis(time: Column | str) -> Column:
    """A timestamp as epoch milliseconds, the inverse of `to_time`."""
    return ((_column(time) - _epoch()).cast("decimal(19,3)") * 1_000).cast("long")


def timestamp_to_epoch_minute(time: Column | str) -> Column:
    """A timestamp as whole minutes since the epoch."""
    return floor_div((_column(time) - _epoch()).cast("long"), 60)


def epoch_minute_to_timestamp(minute: Column | str) -> Column:
    """Minutes since the epoch as a timestamp."""
    return millis_to_timestamp(_column(minute) * MINUTE)


def explode_periods(minute: Column | str, lengths: Sequence[int]) -> Column:
    """Generator: for each length, `minutes` and the `window_start` of the enclosing period."""

    def period(length: int) -> Column:
        start = epoch_minute_to_timestamp(floor_to_multiple(minute, length))
        return F.struct(F.lit(length).alias("minutes"), start.alias("window_start"))

    return F.inline(F.array(*map(period, lengths)))
