"""The latest known level of every sensor, kept current as readings arrive.

The latest reading by event time wins, ties by arrival position, so neither the order nor the number of deliveries
matters and no ids need remembering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.records import non_null
from tidewater.streaming.keyed_table import KeyedTable
from tidewater.streaming.runtime import run_each


def _table(root: str) -> KeyedTable:
    newest = "struct(ts, seq)"
    return KeyedTable(root, "id string, ts bigint, seq bigint, vc int", ["id"],
                      {"ts": "max(ts)", "seq": f"max_by(seq, {newest})", "vc": f"max_by(vc, {newest})"})


def sensor_status_stream(readings: DataFrame, root: str, checkpoint: str, bounded: bool = True,
                         interval: str = "2 seconds") -> StreamingQuery:
    """Put the readings that have an id, a time and a level into the table under ``root``."""
    table = _table(root)
    return run_each(readings.where(non_null("id", "ts", "vc")).select("id", "ts", "seq", "vc"), table.put, checkpoint, bounded, interval)


def sensor_status(spark: SparkSession, root: str) -> DataFrame:
    """``id``, ``ts`` and ``vc`` of every sensor's latest reading, and ``silent_ms``: how far it lies behind the newest
    reading of all sensors."""
    rows = _table(root).read(spark)
    newest = rows.agg(F.max("ts")).scalar()
    return rows.select("id", "ts", "vc", (newest - F.col("ts")).alias("silent_ms"))
