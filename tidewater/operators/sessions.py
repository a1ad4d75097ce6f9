"""Gap-based session windows per key.

Sorted by event time, two consecutive rows of a key belong to one session when their times
differ by at most ``gap`` (exactly ``gap`` apart still merge). A session spans
``[first time, last time + gap)``.

``session_window`` in Spark sorts a whole key in one task; a sensor holding a third of the
data would do the same. Here sessions come from two ordered prefix scans cut into blocks of
event time (see ``ordered_prefix``): the previous time of each row gives the session
starts, and a running maximum of start times labels every row with its session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.prefix import (DEFAULT_ROWS_PER_BLOCK, lazy_block_of, lazy_time_width,
                                        ordered_prefix)


def session_windows(rows: DataFrame, gap_ms: int = 10_000, keys: Sequence[str] = ("id",),
                    time_col: str = "ts", tiebreak: str = "seq", value: str = "vc",
                    rows_per_block: int | None = None) -> DataFrame:
    """``(keys..., session_start, session_end, cnt, total)``: one row per session."""
    keys = list(keys)
    width = lazy_time_width(rows, time_col, rows_per_block or DEFAULT_ROWS_PER_BLOCK)
    # One block column for both scans: the second reuses the first's partitioning and sort.
    rows = rows.withColumn("__tblk", lazy_block_of(time_col, width))
    order = [time_col, tiebreak]
    kwargs = {"blocks": ["__tblk"]}
    prev = ordered_prefix(rows, time_col, order, "__prev", op="max", keys=keys,
                          inclusive=False, **kwargs)
    starts = prev.withColumn(
        "__start", F.when(F.col("__prev").isNull()
                          | (F.col(time_col) - F.col("__prev") > F.lit(gap_ms)), F.col(time_col)))
    labelled = ordered_prefix(starts, "__start", order, "session_start", op="max", keys=keys,
                              inclusive=True, **kwargs)
    sessions = labelled.groupBy(*keys, "session_start").agg(
        F.max(time_col).alias("__last"), F.count(F.lit(1)).alias("cnt"),
        F.sum(F.col(value).cast("bigint")).alias("total"))
    return sessions.select(*keys, "session_start",
                           (F.col("__last") + F.lit(gap_ms)).alias("session_end"), "cnt", "total")
