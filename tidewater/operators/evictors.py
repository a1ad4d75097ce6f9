"""Window evictors: aggregate only part of each pane.

Each evictor needs one pane-wide fact (the arrival rank, the newest event time, the last
arrival's level), computed with a window partitioned by the pane. The aggregate after it
groups by the same columns, so Spark keeps the partitioning and the rows shuffle once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.windows import PANE, count_sum


def evict_count(panes: DataFrame, keep: int = 2, order: str = "seq", value: str = "vc",
                pane: Sequence[str] = PANE) -> DataFrame:
    """Count and sum of the last ``keep`` rows of each pane by arrival (largest ``order``)."""
    w = Window.partitionBy(*pane).orderBy(F.col(order).desc())
    kept = panes.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= keep)
    return kept.groupBy(*pane).agg(*count_sum(value))


def evict_time(panes: DataFrame, keep_ms: int = 10_000, time_col: str = "ts",
               value: str = "vc", pane: Sequence[str] = PANE) -> DataFrame:
    """Count and sum of the rows with ``time > (newest time in the pane) - keep_ms``.

    The anchor is the pane's newest row, not the window end, and the bound is strict.
    """
    w = Window.partitionBy(*pane)
    newest = F.max(time_col).over(w)
    kept = panes.withColumn("__newest", newest) \
        .where(F.col(time_col) > F.col("__newest") - F.lit(keep_ms))
    return kept.groupBy(*pane).agg(*count_sum(value))


def evict_delta(panes: DataFrame, threshold: float = 2, order: str = "seq", value: str = "vc",
                pane: Sequence[str] = PANE, delta=None) -> DataFrame:
    """Count and sum after evicting rows whose ``delta(row, last) >= threshold``.

    ``last`` is the pane's last arrival. The default delta is the signed difference
    ``last.value - row.value``, so rows above the last level always stay, and so does the
    last row itself. ``delta`` may be any ``(row_value, last_value) -> Column``.
    """
    w = Window.partitionBy(*pane)
    last = F.max_by(F.col(value), F.col(order)).over(w)
    with_last = panes.withColumn("__last", last)
    fn = delta or (lambda row, lst: lst.cast("double") - row.cast("double"))
    kept = with_last.where(~(fn(F.col(value), F.col("__last")) >= F.lit(threshold)))
    return kept.groupBy(*pane).agg(*count_sum(value))
