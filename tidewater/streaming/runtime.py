"""Shared plumbing of the streaming jobs.

* Bounded runs use ``trigger(availableNow=True)``: the query processes what is there, in
  as many micro-batches as the source limits allow, then stops. Running the same job again
  with the same checkpoint resumes where it stopped.
* ``foreachBatch`` outputs are made idempotent by writing each micro-batch into its own
  ``epoch=<batch_id>`` folder with overwrite: a micro-batch that is replayed after a
  failure replaces its own output instead of adding a copy.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
EPOCH = "epoch"


def ship_by_value() -> None:
    """Pickle this package's functions and classes by value, so Python workers can run the
    stateful processors even where the package is not installed (cloudpickle's mechanism
    for modules that exist only on the driver)."""
    cloudpickle.register_pickle_by_value(sys.modules["tidewater"])


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state in RocksDB (needed by ``transformWithStateInPandas``; spills to disk)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


STATE_PARTITIONS_CONF = "spark.tidewater.statePartitions"

#: Shuffle partitions for each core in queries without state, and the size up to which Spark joins small ones: together
#: they bound what one task holds.
PARTITIONS_PER_CORE = 8
JOINED_UP_TO = "16m"

#: Shuffle partitions, at least, for each split in which Spark reads a micro-batch, so that a partition has about 4 MB of
#: input; and how many they may become by that. Up to 200, Spark writes a task's partitions side by side (see
#: ``spark.shuffle.sort.bypassMergeThreshold``); with more it gathers and sorts the task's whole split in memory.
PARTITIONS_PER_SPLIT = 32
SIDE_BY_SIDE = 200


def start(writer: DataStreamWriter, stateful: bool = True, **trigger) -> StreamingQuery:
    """Start ``writer`` with ``trigger``, with its state sized to the cluster.

    A stateful query fixes its number of state partitions (one state store each) from
    ``spark.sql.shuffle.partitions`` when its checkpoint is created, and keeps it across
    restarts. A batch-oriented setting (Spark's default 200, or thousands for large joins)
    would give a stream that many stores; new queries get the cluster's default parallelism
    instead, or ``spark.tidewater.statePartitions`` when set. The session's own setting is
    restored as soon as the query has started (the query keeps its own copy).

    Without state (``stateful=False``) partitions cost little, and a large micro-batch is cut into
    many, so that no task sorts a core's whole share of it.
    """
    spark = writer._spark
    cores = spark.sparkContext.defaultParallelism
    partitions, joined = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    previous = {partitions: spark.conf.get(partitions), joined: spark.conf.get(joined)}
    if stateful:
        wanted = {partitions: spark.conf.get(STATE_PARTITIONS_CONF, None) or str(cores)}
    else:
        wanted = {partitions: str(max(int(previous[partitions]), PARTITIONS_PER_CORE * cores)), joined: JOINED_UP_TO}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        return writer.trigger(**trigger).start()
    finally:
        for name in wanted:
            spark.conf.set(name, previous[name])


def run_available(writer: DataStreamWriter, timeout_s: float | None = None, stateful: bool = True) -> StreamingQuery:
    """Start ``writer`` over the data available now and wait until it has processed it."""
    query = start(writer, stateful, availableNow=True)
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def in_shares(process: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``process``, with shuffle partitions that follow the size of the micro-batch, so that what one task holds does not
    grow with it."""
    def sized(batch: DataFrame, batch_id: int) -> None:
        conf, partitions = batch.sparkSession.conf, "spark.sql.shuffle.partitions"
        previous = conf.get(partitions)
        conf.set(partitions, str(max(int(previous), min(SIDE_BY_SIDE, PARTITIONS_PER_SPLIT * batch.rdd.getNumPartitions()))))
        try:
            process(batch, batch_id)
        finally:
            conf.set(partitions, previous)
    return sized


def run_each(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, bounded: bool = True,
             interval: str = "2 seconds") -> StreamingQuery:
    """Hand every micro-batch of ``stream``, which keeps no state in Spark, to ``process``: over what is available now, or
    every ``interval``."""
    writer = stream.writeStream.foreachBatch(in_shares(process)).option("checkpointLocation", checkpoint)
    return run_available(writer, stateful=False) if bounded else start(writer, stateful=False, processingTime=interval)


def write_epoch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to ``root/epoch=<batch_id>``, replacing a prior attempt."""
    df.write.mode("overwrite").format(fmt).save(f"{root}/{EPOCH}={batch_id}")


def read_epochs(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All micro-batch outputs under ``root`` as one table (``epoch`` is a column)."""
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies in the folder ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(p)]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)
