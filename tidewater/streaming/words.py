"""Word counts over a stream, kept as a keyed table: a micro-batch adds only the words that it holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.words import word_count
from tidewater.streaming.keyed_table import KeyedTable
from tidewater.streaming.runtime import run_each


def _totals(root: str) -> KeyedTable:
    return KeyedTable(root, "word string, cnt bigint", ["word"], {"cnt": "sum(cnt)"})


def word_totals_stream(lines: DataFrame, root: str, checkpoint: str, bounded: bool = True) -> StreamingQuery:
    """Count words across stops and restarts; each micro-batch's counts are added once."""
    totals = _totals(root)
    return run_each(lines, lambda batch, batch_id: totals.put(word_count(batch), batch_id), checkpoint, bounded)


def stored_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each word's total so far."""
    return _totals(root).read(spark)
