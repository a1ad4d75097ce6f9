"""Correcting a window report that was published before all readings were in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.windows import PANE


def late_corrections(report: DataFrame, late: DataFrame, value: str = "vc") -> DataFrame:
    """The windows of ``report`` (``id``, bounds, ``cnt``, ``total``) that lost readings to the watermark.

    ``late`` holds the readings dropped, with their window. One row per window with any: the figures sent (0 for a window
    that was never reported) and the complete ones. The report is read only for those windows.
    """
    lost = late.groupBy(*PANE).agg(F.count(F.lit(1)).alias("__n"), F.sum(F.col(value).cast("bigint")).alias("__sum"))
    sent = report.select(*PANE, F.col("cnt").alias("sent_cnt"), F.col("total").alias("sent_total"))
    both = lost.join(sent, list(PANE), "left").na.fill(0, ["sent_cnt", "sent_total"])
    return both.select(*PANE, "sent_cnt", "sent_total", (F.col("sent_cnt") + F.col("__n")).alias("cnt"),
                       (F.col("sent_total") + F.col("__sum")).alias("total"))


def apply_corrections(report: DataFrame, corrections: DataFrame) -> DataFrame:
    """``report`` with the complete figures of the corrected windows, and with those that it lacked."""
    kept = report.join(corrections.select(*PANE), list(PANE), "left_anti")
    return kept.select(*PANE, "cnt", "total").unionByName(corrections.select(*PANE, "cnt", "total"))
