"""Custom partitioning by a key function, and how evenly it spreads rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.hashing import masked_partition


def assign_partition(df: DataFrame, n: int, key: str = "id", out: str = "partition") -> DataFrame:
    """Add ``out``: the partition the Java-hash partitioner names for ``key`` (0 for null)."""
    return df.withColumn(out, masked_partition(key, n))


def route_to_partition(df: DataFrame, n: int, key: str = "id",
                       out: str = "partition") -> DataFrame:
    """Physically send every row to partition ``out`` of ``n`` (``repartitionById``)."""
    return assign_partition(df, n, key, out).repartitionById(n, F.col(out))


def partition_spread(df: DataFrame, n: int, key: str = "id",
                     record: str = "seq") -> DataFrame:
    """Per partition ``0..n-1`` (empty ones included): records sent there and distinct keys.

    Records are first counted per key (a partial aggregate, so a hot key is pre-folded), and
    the partitioner's hash, an interpreted per-character fold, then runs once per distinct
    key rather than once per record. The ``n`` partition numbers come from ``range(n)``, a
    parameter-sized table.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__records"))
    per_part = assign_partition(per_key, n, key).select(
        "partition", F.col("__records").alias("readings"),
        F.col(key).isNotNull().cast("bigint").alias("ids"))
    # Empty partitions come from a union with zero rows, not an outer join: a join on the
    # partition would let Catalyst infer a not-null filter on the hash and push it below the
    # aggregates, evaluating the hash once per record again.
    zeros = df.sparkSession.range(n).select(F.col("id").cast("int").alias("partition"),
                                            F.lit(0).cast("bigint").alias("readings"),
                                            F.lit(0).cast("bigint").alias("ids"))
    return (per_part.unionByName(zeros).groupBy("partition")
            .agg(F.sum("readings").cast("bigint").alias("readings"),
                 F.sum("ids").cast("bigint").alias("ids")))

def one_writer_per(df: DataFrame, column: str) -> DataFrame:
    """Send all rows of each value of ``column`` to one task, so each output folder gets one
    writer. With a constant column this is a single global writer; per value it scales
    with the number of values."""
    return df.repartition(F.col(column))
