"""Message topics: Kafka, or a folder-backed topic with the same columns.

``read_topic`` subscribes from the earliest offset under a consumer group and decodes
values as UTF-8 text, dropping keys (a record with no value decodes to null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, servers: str, topic: str, group: str,
               starting: str = "earliest", stream: bool = True) -> DataFrame:
    """``(partition, offset, timestamp, value)`` of a Kafka topic, value as text."""
    reader = spark.readStream if stream else spark.read
    df = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
          .option("subscribe", topic).option("startingOffsets", starting)
          .option("kafka.group.id", group).load())
    return decode_values(df)


def decode_values(messages: DataFrame) -> DataFrame:
    """Kafka-shaped rows with the value decoded as UTF-8 text and the key dropped."""
    keep = [c for c in ("partition", "offset", "timestamp") if c in messages.columns]
    return messages.select(*keep, F.decode(F.col("value"), "UTF-8").alias("value"))
