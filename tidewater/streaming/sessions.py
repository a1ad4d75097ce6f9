"""Session windows with a count trigger, as a stream.

Each reading opens the window ``[ts, ts + gap]``. Every open session of its sensor that it touches (bounds inclusive, so
readings exactly ``gap`` apart join) merges with it, and their pending counts add up. The trigger fires early whenever
``every`` readings are pending, and once more, finally, when the session closes. Firings are numbered per session;
merged sessions carry the numbers already used.

* A sensor's open sessions are an ordered set of intervals, so readings may arrive in any order. They are kept in a
  keyed table between micro-batches.
* A session closes when the event-time front has passed its end by ``close_after_ms``. The front is the largest event
  time of all sensors that does not lie ahead of its own arrival, so one wrong clock closes nothing. No reading is
  dropped: one that comes even later than that opens a session again.
* A sensor's readings pass through one task in arrival order, as a stream of small chunks, so that a busy one fits.

At the end of a bounded input, ``session_firings`` adds the final firings of the sessions still open.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.streaming.keyed_table import KeyedTable
from tidewater.streaming.runtime import read_epochs, run_each, ship_by_value, write_epoch
from tidewater.streaming.seen import SeenIds

FIRING = "id string, session_start bigint, session_end bigint, firing int, kind string, cnt bigint, total bigint"
#: Numbers kept for each open session: start, end, readings, level sum, firings so far, readings since the last one.
FIELDS = 6


class Sessions:
    """One sensor's open sessions, in order; no two of them touch."""

    def __init__(self, flat: list[int], gap: int, every: int):
        self.gap, self.every = gap, every
        self.open = [flat[i:i + FIELDS] for i in range(0, len(flat), FIELDS)]
        self.ends = [s[1] for s in self.open]

    def add(self, ts: int, vc: int) -> list[int] | None:
        """Take one reading; returns its session if that fires."""
        new = [ts, ts + self.gap, 1, vc, 0, 1]
        first = last = bisect.bisect_left(self.ends, ts)
        while last < len(self.open) and self.open[last][0] <= ts + self.gap:
            old = self.open[last]
            new = [min(old[0], new[0]), max(old[1], new[1]), *(a + b for a, b in zip(old[2:], new[2:]))]
            last += 1
        if new[5] >= self.every:
            new[4:] = [new[4] + 1, 0]
        self.open[first:last], self.ends[first:last] = [new], [new[1]]
        return new if new[5] == 0 else None

    def close(self, limit: int) -> list[list[int]]:
        """Take out the sessions that end at ``limit`` or before."""
        n = bisect.bisect_right(self.ends, limit)
        closed, self.open, self.ends = self.open[:n], self.open[n:], self.ends[n:]
        return closed


def _scan(gap: int, every: int, limit: int):
    def scanned(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, sessions, out = None, None, []

        def finish() -> None:
            out.extend((own, s[0], s[1], s[4] + 1, "final", s[2], s[3], None, None) for s in sessions.close(limit))
            flat = [x for s in sessions.open for x in s]
            out.append((own, None, None, None, "state", None, None, flat, min(sessions.ends, default=None)))

        for chunk in chunks:
            for key, part in chunk.groupby("id", sort=False):
                if sessions is None or key != own:
                    if sessions is not None:
                        finish()
                    own, kept = key, part["sessions"].iloc[0]
                    sessions = Sessions([] if kept is None else np.asarray(kept).tolist(), gap, every)
                readings = part[part["seq"].notna()]
                for ts, vc in zip(readings["ts"].astype("int64").tolist(), readings["vc"].astype("int64").tolist()):
                    s = sessions.add(ts, vc)
                    if s:
                        out.append((own, s[0], s[1], s[4], "early", s[2], s[3], None, None))
            yield _frame(out)
            out = []
        if sessions is not None:
            finish()
            yield _frame(out)
    return scanned


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["id", "session_start", "session_end", "firing", "kind", "cnt", "total", "sessions", "first_end"],
                         dtype=object)
    whole = ["session_start", "session_end", "firing", "cnt", "total", "first_end"]
    return frame.astype({c: "Int64" for c in whole})


def _open(root: str) -> KeyedTable:
    return KeyedTable(f"{root}/open", "id string, sessions array<bigint>, first_end bigint, batch bigint", ["id"],
                      {"sessions": "max_by(sessions, batch)", "first_end": "max_by(first_end, batch)", "batch": "max(batch)"})


def session_triggers(stream: DataFrame, root: str, checkpoint: str, gap_ms: int = 10_000, every: int = 5,
                     close_after_ms: int = 7_200_000, distinct: str | None = None, bounded: bool = True,
                     interval: str = "2 seconds") -> StreamingQuery:
    """Write the firings of count-triggered sessions per ``id`` to ``root``, from rows of ``seq``, ``arrived_at``, ``id``,
    ``ts`` and ``vc`` without nulls. ``distinct`` names a record id by which copies are dropped."""
    ship_by_value()
    table = _open(root)
    front = KeyedTable(f"{root}/front", "clock int, ts bigint", ["clock"], {"ts": "max(ts)"}, buckets=1)
    seen = SeenIds(f"{root}/seen", distinct) if distinct else None

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (seen.new(batch, batch_id) if seen else batch).persist()
        try:
            sound = rows.where(F.col("ts") <= F.unix_millis("arrived_at"))
            front.put(sound.select(F.lit(0).alias("clock"), "ts"), batch_id)
            newest = front.read(spark, batch_id + 1).first()
            limit = newest["ts"] - close_after_ms if newest and newest["ts"] is not None else -(1 << 62)
            touched = rows.select("id").distinct().withColumn("touched", F.lit(True))
            states = (table.read(spark, batch_id).join(touched, "id", "left").where(F.col("touched") | (F.col("first_end") <= limit))
                      .select("id", F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("bigint").alias("ts"),
                              F.lit(None).cast("int").alias("vc"), "sessions"))
            both = states.unionByName(rows.select("id", "seq", "ts", "vc").withColumn("sessions", F.lit(None).cast("array<bigint>")))
            # A sensor's state has no seq and so comes before its readings.
            fired = (both.repartition("id").sortWithinPartitions("id", F.asc_nulls_first("seq"))
                     .mapInPandas(_scan(gap_ms, every, limit), f"{FIRING}, sessions array<bigint>, first_end bigint"))
            write_epoch(fired, f"{root}/fired", batch_id)
            written = spark.read.parquet(f"{root}/fired/epoch={batch_id}").where("kind = 'state'")
            table.put(written.select("id", "sessions", "first_end", F.lit(batch_id).cast("bigint").alias("batch")), batch_id)
        finally:
            rows.unpersist()

    return run_each(stream, process, checkpoint, bounded, interval)


def session_firings(spark: SparkSession, root: str, include_open: bool = True) -> DataFrame:
    """The firings written so far, and (``include_open``, for a finished bounded input) those of the open sessions."""
    columns = [c.split()[0] for c in FIRING.split(", ")]
    written = read_epochs(spark, f"{root}/fired").where("kind <> 'state'").select(*columns)
    if not include_open:
        return written
    each = F.explode(F.expr(f"transform(sequence(1, size(sessions) DIV {FIELDS}), i -> slice(sessions, int((i - 1) * {FIELDS} + 1), {FIELDS}))"))
    left = _open(root).read(spark).where("size(sessions) > 0").select("id", each.alias("s"))
    s = F.col("s")
    return written.unionByName(left.select("id", s[0].alias("session_start"), s[1].alias("session_end"), (s[4] + 1).cast("int").alias("firing"),
                                           F.lit("final").alias("kind"), s[2].alias("cnt"), s[3].alias("total")))
