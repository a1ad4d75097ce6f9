"""Per-key window aggregates over panes (one key in one window).

Counts and sums are plain grouped aggregates with map-side partial aggregation, so a hot
key's rows are pre-folded before the shuffle. Aggregates that need arrival order inside a
pane (last reading, last two) use one window partitioned by the pane; the following
aggregate reuses that partitioning, so each plan shuffles the rows once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PANE = ("id", "window_start", "window_end")


def count_sum(value: str = "vc") -> list[Column]:
    """``cnt`` rows and ``total``, the 64-bit sum of ``value``."""
    return [F.count(F.lit(1)).alias("cnt"), F.sum(F.col(value).cast("bigint")).alias("total")]


def window_count_sum(panes: DataFrame, value: str = "vc", pane: Sequence[str] = PANE) -> DataFrame:
    """``cnt`` and ``total`` per pane."""
    return panes.groupBy(*pane).agg(*count_sum(value))


def int_avg(total: str = "total", cnt: str = "cnt") -> Column:
    """Integer average truncated toward zero (``-7 div 2 = -3``), as Java's ``/`` on ints.

    Spark's ``div`` truncates toward zero; ``floor`` and ``avg`` would not match.
    """
    return F.expr(f"CAST(`{total}` div `{cnt}` AS INT)")


def window_int_avg(panes: DataFrame, value: str = "vc", pane: Sequence[str] = PANE) -> DataFrame:
    """``avg_vc``: the pane's level sum divided by its count, truncated toward zero."""
    agg = panes.groupBy(*pane).agg(*count_sum(value))
    return agg.select(*pane, int_avg("total", "cnt").alias("avg_vc"))


def pane_summary(panes: DataFrame, value: str = "vc", order: str = "seq",
                 pane: Sequence[str] = PANE) -> DataFrame:
    """Count, sum, extremes, integer average, last value and sum of the last two, per pane.

    "Last" is by arrival order (``order``), not event time.
    """
    w = Window.partitionBy(*pane).orderBy(F.col(order).desc())
    ranked = panes.withColumn("__rank", F.row_number().over(w))
    agg = ranked.groupBy(*pane).agg(
        *count_sum(value),
        F.min(value).alias("min_vc"), F.max(value).alias("max_vc"),
        F.max_by(F.col(value), F.col(order)).alias("last_vc"),
        F.sum(F.when(F.col("__rank") <= 2, F.col(value).cast("bigint"))).alias("last2_total"))
    return agg.select(*pane, "cnt", "total", "min_vc", "max_vc",
                      int_avg("total", "cnt").alias("avg_vc"),
                      "last_vc", "last2_total")
