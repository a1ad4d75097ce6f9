"""Generated sensor readings: ``id`` is the index as text, ``ts`` the clock in epoch
milliseconds and ``vc`` a level in 0..99.

The level is derived from the index and a seed (a hash), not drawn at random, so a task that
is retried produces the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _readings(df: DataFrame, index: str, ts) -> DataFrame:
    level = F.pmod(F.xxhash64(F.col(index), F.lit(0)), F.lit(100)).cast("int")
    return df.select(F.col(index).cast("string").alias("id"), ts.alias("ts"), level.alias("vc"))


def sensor_generate(spark: SparkSession, n: int, start_ms: int, step_ms: int = 100) -> DataFrame:
    """``n`` readings as a bounded table, spread over Spark partitions by ``range``."""
    base = spark.range(n)
    return _readings(base, "id", F.lit(start_ms) + F.col("id") * F.lit(step_ms))


def sensor_generate_stream(spark: SparkSession, rate: int = 10) -> DataFrame:
    """An endless stream of readings at ``rate`` rows per second (the ``rate`` source)."""
    base = spark.readStream.format("rate").option("rowsPerSecond", rate).load()
    return _readings(base, "value", F.unix_millis("timestamp"))
