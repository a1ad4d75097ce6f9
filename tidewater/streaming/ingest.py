"""Exactly-once landing of a replayable feed into tables, with a quarantine for bad records.

The feed may deliver a record twice, at once or much later, and records may arrive far behind
others. Copies share the record id, so the ids seen are kept, as bitmaps (see ``seen``),
and no time limit decides: every record lands once. Each micro-batch is
split into its outputs (landed rows, quarantined rows) inside ``foreachBatch``, and every
output is written to its own ``epoch=<batch_id>`` folder, so a replayed micro-batch after
a failure or a restart overwrites its own files: no record is lost or repeated whatever
the stop points.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewater.streaming.runtime import read_epochs, run_each, write_epoch
from tidewater.streaming.seen import SeenIds

Selector = Callable[[DataFrame], DataFrame]


def land_feed(stream: DataFrame, outputs: Mapping[str, Selector], checkpoint: str, seen: str, key: str = "seq",
              interval: str = "2 seconds", bounded: bool = True) -> StreamingQuery:
    """Land ``stream`` into the folders of ``outputs`` (folder -> rows to write there), one row for each value of the
    whole-number column ``key``. ``seen`` is the folder that keeps the ids landed so far.

    ``bounded`` runs over the data available now and returns when done; otherwise the query keeps running, with a
    micro-batch every ``interval``.
    """
    ids = SeenIds(seen, key)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = ids.new(batch, batch_id).persist()
        try:
            for folder, select in outputs.items():
                write_epoch(select(rows), folder, batch_id)
        finally:
            rows.unpersist()

    return run_each(stream, write_batch, checkpoint, bounded, interval)


def landed(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """The rows landed in ``folder`` so far, without the bookkeeping ``epoch`` column."""
    df = read_epochs(spark, folder, schema)
    return df.drop("epoch")
