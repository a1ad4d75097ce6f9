"""Sinks: hourly text folders, part-file compaction, message topics and JDBC tables.

* ``hourly_log_sink`` writes one text line per reading into ``<yyyy-MM-dd HH>`` folders
  named by local arrival hour, as size-bounded ``<prefix>-<batch>-<n>.log`` part files,
  exactly once per micro-batch.
* ``hourly_file_sink`` does the same with Spark's file sink (``bucket=<hour>`` folders,
  Spark's part names): files commit with each checkpoint and are listed in
  ``_spark_metadata``, so readers never see a partial or repeated micro-batch.
* ``roll_parts`` rewrites closed buckets into part files bounded by size and age, with a name
  prefix and a ``.log`` suffix (the file sink cannot name files; this is a batch job over
  closed buckets that writes a separate folder and notes in a manifest which are done).
* Topic sinks write Kafka-shaped rows (``topic, key, value, headers``) with the Kafka sink
  when servers are given, or to a folder-backed topic otherwise.
* JDBC sinks append through ``foreachBatch``; the exactly-once load stages a micro-batch
  and moves it into the target in one transaction together with a ``(query, batch)`` log
  row, skipping batches already logged.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.render import render_sensor
from tidewater.operators.prefix import ordered_prefix
from tidewater.streaming.runtime import path_exists, run_available, run_each, start
from tidewater.streaming.seen import SeenIds

SHANGHAI = "Asia/Shanghai"
HOUR_PATTERN = "yyyy-MM-dd HH"

#: Text files that one task keeps open; with more folders it sorts the lines that are left.
OPEN_FILES = 64


def hour_bucket(ts: str = "arrived_at", zone: str = SHANGHAI, pattern: str = HOUR_PATTERN,
                session_zone: str = "UTC"):
    """The wall-clock hour of an instant in ``zone``, as folder text (24-hour clock).

    ``date_format`` renders in the session time zone, so the instant is first moved to the
    one whose session-zone wall clock reads like ``zone``'s: the folder name does not depend
    on how the session is configured.
    """
    local = F.to_utc_timestamp(F.from_utc_timestamp(F.col(ts), zone), session_zone)
    return F.date_format(local, pattern)


def sensor_text_lines(readings: DataFrame, ts: str = "arrived_at", zone: str = SHANGHAI, keep: Sequence[str] = ()) -> DataFrame:
    """``(bucket, value)``: the reading rendered as a text line and its arrival-hour folder; and the columns ``keep``."""
    session_zone = readings.sparkSession.conf.get("spark.sql.session.timeZone")
    return readings.select(hour_bucket(ts, zone, session_zone=session_zone).alias("bucket"),
                           render_sensor().alias("value"), *keep)


@contextmanager
def _side_by_side(spark: SparkSession) -> Iterator[None]:
    """Writes begun in here keep up to ``OPEN_FILES`` files open for each task and fill them as lines come in, instead of
    sorting a task's lines by folder first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    previous = spark.conf.get(name)
    spark.conf.set(name, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(name, previous)


def hourly_file_sink(lines: DataFrame, path: str, checkpoint: str, bounded: bool = True,
                     interval: str = "2 seconds", max_records_per_file: int | None = None) -> StreamingQuery:
    """Write ``(bucket, value)`` rows as text files under ``path/bucket=<hour>``."""
    writer = (lines.writeStream.format("text").partitionBy("bucket").option("path", path)
              .option("checkpointLocation", checkpoint))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    with _side_by_side(lines.sparkSession):
        return run_available(writer) if bounded else start(writer, processingTime=interval)


def _sized_parts(lines: DataFrame, max_bytes: int, keys: list[str]) -> DataFrame:
    """``lines`` with ``bytes``, ``h`` and ``part``: parts of at most ``max_bytes`` within each of ``keys``.

    A line's part is ``floor(bytes before it / step)``, from an ordered prefix sum (block scan, so a large bucket is
    spread over tasks) in a deterministic order (hash, then text). ``step`` leaves room for the longest line, which may
    start just before a part is full; only lines longer than half of ``max_bytes`` can exceed it. Where all lines of every
    one of ``keys`` fit into a first part, their order decides nothing and the scan is left out.
    """
    sized = lines.withColumns({"bytes": (F.octet_length("value") + 1).cast("bigint"), "h": F.xxhash64("value")})
    each = sized.groupBy(*keys).agg(F.min("h").alias("lo"), F.max("h").alias("hi"), F.count(F.lit(1)).alias("n"),
                                    F.max("bytes").alias("longest"), F.sum("bytes").alias("all"))
    found = each.agg(F.min("lo"), F.max("hi"), F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("longest"), F.lit(1)),
                     F.coalesce(F.max("all"), F.lit(0))).first()
    step = max(-(-max_bytes // 2), max_bytes + 1 - found[3])
    if found[4] <= step:
        return sized.withColumn("part", F.lit(0).cast("long"))
    placed = ordered_prefix(sized, "bytes", ["h", "value"], "upto", op="sum", keys=keys, inclusive=False, span=tuple(found[:3]))
    return placed.withColumn("part", F.floor(F.col("upto") / F.lit(step)).cast("long")).drop("upto")


def _write_parts(parts: DataFrame, staging: str, target: str, name: Callable[[str], str]) -> None:
    """Write the lines of each (bucket, part) by a task of its own, then move them to ``target/<bucket>/<name(part)>``.
    A name that is taken belongs to an earlier attempt with the same lines, and is left alone.

    A task writes its parts side by side as lines come in, so it never sorts a whole part in memory."""
    spark = parts.sparkSession
    with _side_by_side(spark):
        (parts.select("bucket", "part", "value").repartition("bucket", "part")
         .write.mode("overwrite").partitionBy("bucket", "part").text(staging))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(staging).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for bucket in fs.listStatus(path(staging)):
        if not bucket.getPath().getName().startswith("bucket="):
            continue
        folder = path(f"{target}/{bucket.getPath().getName().split('=', 1)[1]}")
        fs.mkdirs(folder)
        for part in fs.listStatus(bucket.getPath()):
            label = unquote(part.getPath().getName().split("=", 1)[1])
            for file in fs.listStatus(part.getPath()):
                to = path(folder, name(label))
                if file.getPath().getName().startswith("part-") and not fs.exists(to) and not fs.rename(file.getPath(), to):
                    raise OSError(f"could not move {file.getPath().toString()} to {to.toString()}")


def hourly_log_sink(lines: DataFrame, path: str, checkpoint: str, prefix: str = "part", suffix: str = ".log",
                    max_bytes: int = 1 << 30, distinct: str | None = None, bounded: bool = True,
                    interval: str = "2 seconds") -> StreamingQuery:
    """Write ``(bucket, value)`` rows as text part files ``path/<bucket>/<prefix>-<batch>-<n><suffix>``, one folder per
    bucket (the local hour, so a part never spans more than an hour) and parts of at most ``max_bytes``, by measured
    size. ``distinct`` names a record id by which copies are dropped.

    Each micro-batch is written to ``path/_staging/epoch=<batch>`` and then moved into the
    bucket folders. A replayed micro-batch writes the same lines again; where its part names
    are already taken it leaves its copy in staging, so readers see every line once.
    """
    seen = SeenIds(f"{path}/_seen", distinct) if distinct else None

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = (seen.new(batch, batch_id) if seen else batch).select("bucket", "value").persist()
        try:
            _write_parts(_sized_parts(rows, max_bytes, ["bucket"]), f"{path}/_staging/epoch={batch_id}", path,
                         lambda part: f"{prefix}-{batch_id}-{part}{suffix}")
        finally:
            rows.unpersist()

    return run_each(lines, write, checkpoint, bounded, interval)


def read_hourly_logs(spark: SparkSession, path: str, prefix: str = "part",
                     suffix: str = ".log") -> DataFrame:
    """The lines of an hourly log folder as ``(bucket, value)``; the bucket is the folder."""
    lines = (spark.read.schema("value string").option("lineSep", "\n")
             .text(f"{path}/*/{prefix}-*{suffix}"))
    folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    return lines.select(F.url_decode(folder).alias("bucket"), "value")


def read_hourly_files(spark: SparkSession, path: str) -> DataFrame:
    """The committed lines of an hourly sink folder as ``(bucket, value, written_at)``, with the time of each file."""
    lines = spark.read.schema("value string, bucket string").text(path)
    return lines.select("bucket", "value", F.col("_metadata.file_modification_time").alias("written_at"))


def roll_parts(spark: SparkSession, lines: DataFrame, dst: str, open_from: str | None = None, max_bytes: int = 1 << 30,
               max_age_s: int = 3600, prefix: str = "part", suffix: str = ".log") -> DataFrame:
    """Rewrite the closed buckets of ``lines`` (``bucket``, ``value``, ``written_at``) into larger part files.

    A bucket is closed if its name comes before ``open_from``, by default the newest bucket there is: that one may still
    get lines and stays untouched. A part has at most ``max_bytes`` (see ``_sized_parts``) and holds lines written
    within ``max_age_s`` seconds. Files are named ``<dst>/<bucket>/<prefix>-<part><suffix>``.

    ``<dst>/_manifest`` lists the parts of every bucket done, written last. A bucket in it is never rewritten, so a second
    run changes nothing; one that was cut short is finished by the next. Returns the manifest: ``bucket``, ``part``, ``bytes``.
    """
    manifest = f"{dst}/_manifest"
    newest = lines.agg(F.max("bucket")).first()[0] if open_from is None else open_from
    closed = lines.where(F.col("bucket") < F.lit(newest))
    done = spark.read.parquet(manifest) if path_exists(spark, manifest) else spark.createDataFrame([], "bucket string, part string, bytes bigint")
    # One row for each hour: sent to the lines, as an hour's lines would all meet in one task.
    closed = closed.join(F.broadcast(done.select("bucket").distinct()), "bucket", "left_anti")
    first = closed.groupBy("bucket").agg(F.min("written_at").alias("__first"))
    age = F.floor((F.unix_seconds("written_at") - F.unix_seconds("__first")) / F.lit(max_age_s)).cast("long")
    aged = closed.join(F.broadcast(first), "bucket").select("bucket", "value", age.alias("age"))
    parts = _sized_parts(aged, max_bytes, ["bucket", "age"]).withColumn("part", F.concat_ws("-", "age", "part")).persist()
    try:
        _write_parts(parts, f"{dst}/_staging/{uuid.uuid4().hex}", dst, lambda part: f"{prefix}-{part}{suffix}")
        parts.groupBy("bucket", "part").agg(F.sum("bytes").alias("bytes")).write.mode("append").parquet(manifest)
    finally:
        parts.unpersist()
    return spark.read.parquet(manifest)


# --- topics -----------------------------------------------------------------------------


def with_record_id(messages: DataFrame, record_id: str) -> DataFrame:
    """Attach a stable record id as a ``record_id`` message header."""
    header = F.struct(F.lit("record_id").alias("key"),
                      F.encode(F.col(record_id).cast("string"), "UTF-8").alias("value"))
    return messages.withColumn("headers", F.array(header))


def topic_sink(messages: DataFrame, checkpoint: str, topic_dir: str | None = None,
               servers: str | None = None, bounded: bool = True,
               interval: str = "2 seconds", options: dict | None = None) -> StreamingQuery:
    """Publish ``(topic, key, value[, headers])`` rows to Kafka (``servers``) or to a
    folder-backed topic (``topic_dir``, exactly-once through the file sink's log)."""
    if servers:
        writer = (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                  .option("checkpointLocation", checkpoint))
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
    else:
        writer = (messages.writeStream.format("parquet").option("path", topic_dir)
                  .option("checkpointLocation", checkpoint))
    if bounded:
        return run_available(writer)
    return start(writer, processingTime=interval)


def read_topic_folder(spark: SparkSession, topic_dir: str) -> DataFrame:
    return spark.read.parquet(topic_dir)


def header_value(name: str):
    """The value of message header ``name`` as text."""
    hit = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(name))
    return F.decode(F.get(hit, 0)["value"], "UTF-8")


# --- JDBC -------------------------------------------------------------------------------


def jdbc_append(batch: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 1000, retries: int = 5, backoff_s: float = 0.2) -> None:
    """Plain batched inserts of one micro-batch, retried up to ``retries`` times.

    A failed attempt may have inserted part of the batch; like the plain sink it models,
    nothing prevents those rows from being inserted again.
    """
    props = {"batchsize": str(batch_size), **(properties or {})}
    for attempt in range(retries + 1):
        try:
            batch.write.mode("append").jdbc(url, table, properties=props)
            return
        except Exception:
            if attempt == retries:
                raise
            time.sleep(backoff_s * (attempt + 1))


def jdbc_append_stream(readings: DataFrame, url: str, table: str, checkpoint: str,
                       properties: dict | None = None, interval: str = "200 milliseconds",
                       bounded: bool = False) -> StreamingQuery:
    """Insert ``(id, ts, vc)`` of every delivered row, flushed every ``interval``."""
    rows = readings.select("id", "ts", "vc")
    writer = (rows.writeStream.foreachBatch(lambda df, _: jdbc_append(df, url, table, properties))
              .option("checkpointLocation", checkpoint))
    return run_available(writer) if bounded else start(writer, processingTime=interval)


def uncommitted_records(readings: DataFrame, commits: DataFrame, query: str,
                        record_id: str = "seq") -> DataFrame:
    """Rows an exactly-once load adds: one per record id, from batches not yet logged as
    committed for ``query`` (log copies count once). The anti join is planned by Spark;
    AQE broadcasts the log only when its measured size is small."""
    logged = commits.where(F.col("query_name") == query).select("batch_id").distinct()
    pending = readings.join(logged, "batch_id", "left_anti")
    return pending.groupBy(record_id).agg(*[F.first(c).alias(c) for c in ("id", "ts", "vc")]) \
        .select(record_id, "id", "ts", "vc")


def jdbc_exactly_once_batch(spark: SparkSession, batch: DataFrame, batch_id: int, url: str,
                            table: str, staging: str, log_table: str, query: str,
                            record_id: str = "seq", properties: dict | None = None) -> None:
    """Apply one micro-batch once: skip it if ``(query, batch_id)`` is logged; otherwise
    write it to ``staging`` in parallel, then in one transaction copy the record ids not yet
    in ``table`` and log the batch. ``staging`` is a table owned by this load: each batch
    replaces its rows."""
    props = properties or {}
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, props.get("user"), props.get("password"))
    try:
        conn.setAutoCommit(False)
        check = conn.prepareStatement(f"SELECT 1 FROM {log_table} WHERE query_name = ? AND batch_id = ?")
        check.setString(1, query)
        check.setLong(2, batch_id)
        if check.executeQuery().next():
            conn.rollback()
            return
        batch.select(record_id, "id", "ts", "vc").write.mode("overwrite").jdbc(
            url, staging, properties={"batchsize": "1000", **props})
        cols = f"{record_id}, id, ts, vc"
        conn.createStatement().executeUpdate(
            f"INSERT INTO {table} ({cols}) SELECT DISTINCT {cols} FROM {staging} s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{record_id} = s.{record_id})")
        log = conn.prepareStatement(f"INSERT INTO {log_table} (query_name, batch_id) VALUES (?, ?)")
        log.setString(1, query)
        log.setLong(2, batch_id)
        log.executeUpdate()
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
