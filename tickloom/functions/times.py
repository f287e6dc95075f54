"""UTC calendar arithmetic that does not depend on the session's time zone."""

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
_UNIT_MS = {"m": HOUR_MS // 60, "h": HOUR_MS, "d": DAY_MS}


def timeframe_ms(timeframe: str) -> int:
    """Convert a bar timeframe such as ``15m``, ``4h`` or ``1d`` to milliseconds."""
    if not re.fullmatch(r"[1-9]\d*[mhd]", timeframe):
        raise ValueError(
            f"a timeframe is written like 15m, 4h or 1d, not {timeframe!r}"
        )
    return int(timeframe[:-1]) * _UNIT_MS[timeframe[-1]]


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal, treating a naive datetime as UTC."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc))


def period_start(epoch_ms: Column, period_ms: int) -> Column:
    """Floor ``epoch_ms`` to a multiple of ``period_ms`` and return it as a timestamp."""
    return F.timestamp_millis(epoch_ms - F.pmod(epoch_ms, F.lit(period_ms)))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the hour in UTC."""
    return period_start(F.unix_millis(timestamp), HOUR_MS)


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_millis(timestamp) / DAY_MS).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's week in UTC."""
    return F.trunc(utc_day(timestamp), "week")


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add ``seconds`` to the timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def explode_range(first: Column, last: Column) -> Column:
    """Generate one row per date or integer from ``first`` to ``last`` inclusive; an empty range yields no rows."""
    return F.explode(F.when(first <= last, F.sequence(first, last)))
