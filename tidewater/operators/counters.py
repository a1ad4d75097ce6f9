"""Saved per-task counters: redistribution to a new number of tasks, and resumed counting.

A counting job saves one counter per task at each checkpoint. When it restarts with ``n``
tasks, the counters are either dealt out (split: saved task ``s`` goes to ``s mod n``) or
given whole to every task (union: each starts from the checkpoint's total).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.records import distinct_records


def _new_shards(n: int):
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1).cast("int"))).alias("shard")


def reshard_split(saved: DataFrame, n: int, checkpoint: str = "checkpoint_id") -> DataFrame:
    """One row per checkpoint and new shard ``0..n-1``: the sum of counters dealt to it."""
    saved = distinct_records(saved, [checkpoint, "shard"])
    dealt = saved.groupBy(checkpoint, F.pmod(F.col("shard"), F.lit(n)).alias("shard")) \
        .agg(F.sum("cnt").alias("cnt"))
    grid = saved.select(checkpoint).distinct().select(checkpoint, _new_shards(n))
    return (grid.join(dealt, [checkpoint, "shard"], "left")
            .select(checkpoint, F.col("shard").cast("int"),
                    F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt")))


def reshard_union(saved: DataFrame, n: int, checkpoint: str = "checkpoint_id") -> DataFrame:
    """One row per checkpoint and new shard ``0..n-1``: the checkpoint's total."""
    saved = distinct_records(saved, [checkpoint, "shard"])
    totals = saved.groupBy(checkpoint).agg(F.sum("cnt").alias("cnt"))
    return totals.select(checkpoint, _new_shards(n), F.col("cnt").cast("bigint").alias("cnt"))


def restored_starts(saved: DataFrame, n: int, checkpoint: str = "checkpoint_id") -> DataFrame:
    """``(shard, start)`` for shards ``0..n-1`` from the latest checkpoint, dealt out."""
    newest = saved.agg(F.max(checkpoint).alias(checkpoint))
    latest = saved.join(newest, checkpoint, "left_semi")
    split = reshard_split(latest, n, checkpoint)
    return split.select("shard", F.col("cnt").alias("start"))
