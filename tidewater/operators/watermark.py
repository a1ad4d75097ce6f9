"""Event-time watermarks evaluated exactly, row by row in arrival order.

A bounded-disorder watermark shared by all keys is ``max(event time seen so far) - delay``.
The row with arrival position ``seq`` meets the watermark built from every row with a
smaller ``seq`` (of any key). A window ``[start, end)`` closes once a row with event time
``>= end + delay`` has been seen; rows of a closed window are late and dropped. A row
behind the watermark whose window is still open is not late.

The "largest event time seen before this row" is a global running maximum; it is computed
with the two-level block scan of ``ordered_prefix`` so no task sorts the whole stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import window_start_ms
from tidewater.operators.prefix import ordered_prefix

#: Event times further than this from 1970 have no window: its bounds could leave the bigint range.
FURTHEST_MS = 1 << 62


def with_max_seen(df: DataFrame, time_col: str = "ts", order: str = "seq",
                  out: str = "max_seen_ms", span: tuple | None = None,
                  rows_per_block: int | None = None, drop_copies: bool = False) -> DataFrame:
    """Add ``out``: the largest ``time_col`` among rows with a smaller ``order`` (null first).

    With ``drop_copies`` the input may hold records delivered twice (same ``order``); one of
    each is kept, without a separate de-duplication shuffle.
    """
    kwargs = {} if rows_per_block is None else {"rows_per_block": rows_per_block}
    return ordered_prefix(df, time_col, [order], out, op="max", inclusive=False, span=span,
                          drop_copies=drop_copies, **kwargs)


def watermark_trace(df: DataFrame, delay_ms: int, time_col: str = "ts", order: str = "seq",
                    span: tuple | None = None, rows_per_block: int | None = None,
                    drop_copies: bool = False) -> DataFrame:
    """Add ``watermark_ms = max_seen - delay - 1``: the watermark each row met on arrival.

    The ``- 1`` makes the watermark the last millisecond known to be complete, so a window
    is complete when the watermark reaches its last millisecond ``end - 1``.
    """
    seen = with_max_seen(df, time_col, order, span=span, rows_per_block=rows_per_block,
                         drop_copies=drop_copies)
    return seen.withColumn("watermark_ms",
                           F.col("max_seen_ms") - F.lit(delay_ms) - F.lit(1)).drop("max_seen_ms")


def assign_window(df: DataFrame, size_ms: int, time_col: str = "ts") -> DataFrame:
    """Add the epoch-aligned half-open window ``[window_start, window_end)`` of ``time_col``. Rows further than
    ``FURTHEST_MS`` from 1970 have none and are left out."""
    start = window_start_ms(time_col, size_ms)
    return (df.where(F.col(time_col).between(-FURTHEST_MS, FURTHEST_MS)).withColumn("window_start", start)
              .withColumn("window_end", F.col("window_start") + F.lit(size_ms)))


def mark_late(df: DataFrame, size_ms: int, delay_ms: int, time_col: str = "ts",
              order: str = "seq", span: tuple | None = None,
              rows_per_block: int | None = None, drop_copies: bool = False) -> DataFrame:
    """Add window bounds, ``max_seen_ms`` and ``late``: the row's window had closed before
    it arrived (``max_seen_ms >= window_end + delay``)."""
    seen = with_max_seen(assign_window(df, size_ms, time_col), time_col, order, span=span,
                         rows_per_block=rows_per_block, drop_copies=drop_copies)
    late = F.coalesce(F.col("max_seen_ms") >= F.col("window_end") + F.lit(delay_ms),
                      F.lit(False))
    return seen.withColumn("late", late)


def drop_late(df: DataFrame, size_ms: int, delay_ms: int, time_col: str = "ts",
              order: str = "seq", span: tuple | None = None,
              rows_per_block: int | None = None, drop_copies: bool = False) -> DataFrame:
    """The rows a watermarked window keeps (see ``mark_late``)."""
    return mark_late(df, size_ms, delay_ms, time_col, order, span, rows_per_block,
                     drop_copies).where(~F.col("late"))
