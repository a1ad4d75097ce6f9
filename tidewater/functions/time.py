"""Event-time helpers on epoch-millisecond ``bigint`` columns.

Windows are epoch-aligned and half-open ``[start, start + size)``. Working on integers
keeps bounds exact for negative times and avoids timestamp conversions in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def window_start_ms(ts_ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` that holds ``ts_ms``."""
    t = _c(ts_ms)
    return t - F.pmod(t, F.lit(size_ms).cast("bigint"))


def seconds_to_ms(ts_s: Column | str) -> Column:
    """Epoch seconds to epoch milliseconds; null where the product leaves the bigint range."""
    return F.try_multiply(_c(ts_s), F.lit(1000).cast("bigint"))


def epoch_ms(ts: Column | str) -> Column:
    """A timestamp as epoch milliseconds."""
    return F.unix_millis(_c(ts))


def event_time(ts: Column | str, unit: str = "ms") -> Column:
    """An epoch number as a timestamp, read as seconds (``unit='s'``) or milliseconds."""
    if unit == "s":
        return F.timestamp_seconds(_c(ts))
    if unit == "ms":
        return F.timestamp_millis(_c(ts))
    raise ValueError(f"unsupported time unit {unit!r}")
