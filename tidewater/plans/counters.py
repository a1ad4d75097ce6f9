"""Jobs over ``saved_counters``: counter state saved per task at each checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.counters import reshard_split, reshard_union
from tidewater.sources.tables import read_table

RESHARD_SPLIT_SQL = """
WITH s AS (SELECT DISTINCT checkpoint_id, shard, cnt FROM saved_counters),
g AS (SELECT DISTINCT checkpoint_id, r.shard FROM s, range(2) r(shard))
SELECT g.checkpoint_id, g.shard::INTEGER AS shard, coalesce(sum(s.cnt), 0)::BIGINT AS cnt
FROM g LEFT JOIN s ON s.checkpoint_id = g.checkpoint_id AND s.shard % 2 = g.shard
GROUP BY 1, 2
"""

RESHARD_UNION_SQL = """
WITH s AS (SELECT DISTINCT checkpoint_id, shard, cnt FROM saved_counters),
t AS (SELECT checkpoint_id, sum(cnt)::BIGINT AS cnt FROM s GROUP BY 1)
SELECT checkpoint_id, r.shard::INTEGER AS shard, cnt FROM t, range(2) r(shard)
"""


def counter_reshard_split(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Saved counters dealt out to ``n`` new shards, per checkpoint."""
    return reshard_split(read_table(spark, data_dir, "saved_counters"), n)


def counter_reshard_union(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Every one of ``n`` new shards starts from its checkpoint's total."""
    return reshard_union(read_table(spark, data_dir, "saved_counters"), n)
