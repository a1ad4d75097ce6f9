"""Explicit schemas of the tables and events the jobs read. Nothing is inferred from data."""

from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("arrived_at", T.TimestampType(), False),
    T.StructField("id", T.StringType(), True),
    T.StructField("ts", T.LongType(), True),
    T.StructField("vc", T.IntegerType(), True),
])

SENSOR_LINES = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("arrived_at", T.TimestampType(), False),
    T.StructField("feed", T.StringType(), False),
    T.StructField("value", T.StringType(), True),
])

WORD_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("file", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("value", T.StringType(), False),
])

CHANGE_FEED = T.StructType([
    T.StructField("feed_offset", T.LongType(), False),
    T.StructField("value", T.StringType(), True),
])

SAVED_COUNTERS = T.StructType([
    T.StructField("checkpoint_id", T.LongType(), False),
    T.StructField("shard", T.IntegerType(), False),
    T.StructField("cnt", T.LongType(), False),
])

SINK_COMMITS = T.StructType([
    T.StructField("query_name", T.StringType(), False),
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
])

TABLES = {
    "readings": READINGS,
    "sensor_lines": SENSOR_LINES,
    "word_lines": WORD_LINES,
    "change_feed": CHANGE_FEED,
    "saved_counters": SAVED_COUNTERS,
    "sink_commits": SINK_COMMITS,
}

# A row image of the captured table ops.t1: primary key id, nullable name.
ROW_IMAGE = T.StructType([
    T.StructField("id", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
])

# The fields of a Debezium-style change event that the change-data-capture jobs use.
CHANGE_EVENT = T.StructType([
    T.StructField("before", ROW_IMAGE, True),
    T.StructField("after", ROW_IMAGE, True),
    T.StructField("source", T.StructType([
        T.StructField("db", T.StringType(), True),
        T.StructField("table", T.StringType(), True),
        T.StructField("file", T.StringType(), True),
        T.StructField("pos", T.LongType(), True),
        T.StructField("row", T.IntegerType(), True),
        T.StructField("snapshot", T.StringType(), True),
    ]), True),
    T.StructField("op", T.StringType(), True),
    T.StructField("ts_ms", T.LongType(), True),
])

# Kafka-shaped message rows, as the Kafka sink expects them.
MESSAGE = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])
