"""Change feed to live tables: typed changes, the current table and per-group counts.

Each micro-batch of raw change records:

1. Invalid records (not a change event) go to ``quarantine``.
2. Typed changes of the tracked table go to ``changes`` (copies within the batch removed;
   a copy resent in a later batch is removed when the table is read).
3. The last change of each key in the batch is put into ``current``, a keyed table in which the latest log
   position wins, so replays and resends never undo a later change; deletes leave tombstones.
4. Each key that moved takes 1 from the count of its old group and adds 1 to that of its new one. Only these
   differences are put into ``counts``; no group is ever counted again. The touched groups' new counts are also
   appended to ``changelog``, with their kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.cdc import change_rows, decode_events, log_order
from tidewater.operators.records import distinct_records
from tidewater.streaming.keyed_table import KeyedTable
from tidewater.streaming.runtime import read_epochs, run_each, write_epoch


def _current(root: str, by: str) -> KeyedTable:
    return KeyedTable(f"{root}/current", f"id string, `{by}` string, deleted boolean, "
                      "position struct<phase: int, file: string, pos: bigint, row: int>", ["id"],
                      {by: f"max_by(`{by}`, position)", "deleted": "max_by(deleted, position)", "position": "max(position)"})


def _counts(root: str, by: str) -> KeyedTable:
    return KeyedTable(f"{root}/counts", f"`{by}` string, cnts bigint", [by], {"cnts": "sum(cnts)"})


def cdc_pipeline(stream: DataFrame, root: str, checkpoint: str, db: str = "ops", table: str = "t1", by: str = "name",
                 bounded: bool = True, interval: str = "5 seconds") -> StreamingQuery:
    """Run the change pipeline over ``stream`` (rows of ``feed_offset`` and ``value``)."""
    current, counts = _current(root, by), _counts(root, by)

    def process(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        events = decode_events(distinct_records(df, "feed_offset")).persist()
        changes = change_rows(events, db, table).persist()
        try:
            write_epoch(events.where(~F.col("valid")).select("feed_offset", "value"), f"{root}/quarantine", batch_id)
            write_epoch(changes, f"{root}/changes", batch_id)
            last = changes.groupBy("id").agg(F.max_by(F.struct("op", F.col("after")[by].alias(by)), log_order()).alias("c"),
                                             F.max(log_order()).alias("position"))
            rows = last.select("id", F.col("c")[by].alias(by), (F.col("c.op") == "d").alias("deleted"), "position").persist()
            before = current.read(spark, batch_id, rows)
            moved = (rows.alias("n").join(before.alias("o"), F.col("n.id").eqNullSafe(F.col("o.id")), "left")
                     .where(F.col("o.position").isNull() | (F.col("n.position") > F.col("o.position"))))
            steps = F.array(
                F.struct(F.col(f"o.{by}").alias(by), F.when(~F.col("o.deleted"), -1).otherwise(0).alias("n")),
                F.struct(F.col(f"n.{by}").alias(by), F.when(~F.col("n.deleted"), 1).otherwise(0).alias("n")))
            steps = (moved.select(F.explode(steps).alias("s")).where("s.n <> 0").groupBy(F.col(f"s.{by}").alias(by))
                     .agg(F.sum("s.n").alias("step")).where("step <> 0").persist())
            old = counts.read(spark, batch_id, steps).where("cnts <> 0")
            now = (steps.alias("s").join(old.alias("o"), F.col(f"s.{by}").eqNullSafe(F.col(f"o.{by}")), "left")
                   .select(F.col(f"s.{by}").alias(by), (F.coalesce("o.cnts", F.lit(0)) + F.col("step")).alias("cnts"), F.col("o.cnts").alias("old")))
            kind = F.when(F.col("cnts") == 0, "delete").when(F.col("old").isNull(), "insert").otherwise("update")
            write_epoch(now.select(by, "cnts", kind.alias("kind")), f"{root}/changelog", batch_id)
            current.put(rows, batch_id)
            counts.put(steps.withColumnRenamed("step", "cnts"), batch_id)
            steps.unpersist()
            rows.unpersist()
        finally:
            changes.unpersist()
            events.unpersist()

    return run_each(stream, process, checkpoint, bounded, interval)


def change_table(spark: SparkSession, root: str) -> DataFrame:
    """The ingested changes, one row per change (copies resent across batches removed)."""
    changes = read_epochs(spark, f"{root}/changes").drop("epoch")
    return distinct_records(changes, ["file", "pos", "row", "id"], exact_copies=False)


def current_rows(spark: SparkSession, root: str, by: str = "name") -> DataFrame:
    return _current(root, by).read(spark).where(~F.col("deleted")).select("id", by)


def group_counts(spark: SparkSession, root: str, by: str = "name") -> DataFrame:
    return _counts(root, by).read(spark).where("cnts <> 0")


def changelog(spark: SparkSession, root: str) -> DataFrame:
    return read_epochs(spark, f"{root}/changelog").withColumnRenamed("epoch", "batch_id")
