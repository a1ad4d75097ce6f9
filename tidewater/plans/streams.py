"""Streaming forms of the jobs: each reads its table as a stream (files in arrival order),
runs the Structured Streaming job over everything available, and returns what the job
stored. Every run writes to a new folder under ``spark.checkpoint.dir``; running a job
again on the same folder resumes it from its checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.render import window_report
from tidewater.operators import evictors, triggers, windows
from tidewater.operators.cdc import CHANGE_COLUMNS
from tidewater.operators.corrections import apply_corrections, late_corrections
from tidewater.operators.counters import restored_starts
from tidewater.operators.lines import messages, parse_lines, readings_from_lines
from tidewater.operators.prefix import spread
from tidewater.operators.records import non_null
from tidewater.operators.words import tokenize
from tidewater.session import fresh_dir
from tidewater.sources.tables import read_table, read_table_stream
from tidewater.streaming import cdc as cdc_stream
from tidewater.streaming import event_time, sinks
from tidewater.streaming import sessions as session_stream
from tidewater.streaming import status
from tidewater.streaming import words as word_stream
from tidewater.streaming.ingest import land_feed, landed
from tidewater.streaming.runtime import use_rocksdb_state
from tidewater.streaming.stateful import running_apply, running_fold, running_rows

# DuckDB queries stating the expected rows of the sink jobs (Asia/Shanghai is UTC+8 without daylight saving).
HOURLY_FILE_SINK_SQL = r"""
SELECT strftime(arrived_at::TIMESTAMP + INTERVAL 8 HOUR, '%Y-%m-%d %H') AS bucket,
       'WaterSensor{id=''' || coalesce(id, 'null') || ''', ts=' || coalesce(ts::VARCHAR, 'null')
       || ', vc=' || coalesce(vc::VARCHAR, 'null') || '}' AS value
FROM (SELECT DISTINCT seq, arrived_at, id, ts, vc FROM readings)
"""

DATABASE_APPEND_LOAD_SQL = "SELECT id, ts, vc FROM readings"

DATABASE_EXACTLY_ONCE_LOAD_SQL = """
SELECT DISTINCT seq, id, ts, vc FROM readings
WHERE batch_id NOT IN (SELECT batch_id FROM sink_commits WHERE query_name = 'water_sensor_load')
"""


@dataclass
class Run:
    """Folders of one streaming run: checkpoint and outputs."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def out(self, name: str) -> str:
        return f"{self.root}/{name}"


def new_run(spark: SparkSession, job: str) -> Run:
    return Run(fresh_dir(spark, job))


def _dedup(stream: DataFrame, key: str = "seq") -> DataFrame:
    """Drop copies of a record, however late they are sent again. Only the ids seen are kept, in
    RocksDB; no record is ever too late to count."""
    use_rocksdb_state(stream.sparkSession)
    return stream.dropDuplicates([key])


# --- landing --------------------------------------------------------------------------


def land_lines(spark: SparkSession, source: str, run: Run, glob: str | None = None) -> DataFrame:
    """Land a sensor line feed as is, one row per record."""
    stream = read_table_stream(spark, source, "sensor_lines", glob=glob)
    land_feed(stream, {run.out("landed"): lambda df: df}, run.checkpoint, run.out("seen"))
    return landed(spark, run.out("landed")).select("seq", "arrived_at", "feed", "value")


def line_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the sensor line feed exactly once (streaming, resumable)."""
    return land_lines(spark, data_dir, new_run(spark, "line_stream_ingest"))


def land_readings(spark: SparkSession, source: str, run: Run, glob: str | None = None) -> DataFrame:
    """Land complete readings once each; incomplete ones go to the quarantine table."""
    stream = read_table_stream(spark, source, "readings", glob=glob)
    complete = non_null("id", "ts", "vc")
    land_feed(stream, {run.out("landed"): lambda df: df.where(complete),
                       run.out("quarantine"): lambda df: df.where(~complete)}, run.checkpoint, run.out("seen"))
    return landed(spark, run.out("landed")).select("seq", "batch_id", "arrived_at", "id", "ts", "vc")


def readings_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean readings table landed by the streaming ingest."""
    return land_readings(spark, data_dir, new_run(spark, "readings_stream_ingest"))


def sensor_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the line feed as a stream; failing lines go to a quarantine table with their
    seq, raw value and reason, and never stop the job."""
    run = new_run(spark, "sensor_lines_parse")
    stream = read_table_stream(spark, data_dir, "sensor_lines")

    def good(df: DataFrame) -> DataFrame:
        return parse_lines(df).where(F.col("reason").isNull()).select("seq", "id", "ts", "vc")

    def bad(df: DataFrame) -> DataFrame:
        parsed = parse_lines(df, keep=("seq", "value"))
        return parsed.where(F.col("reason").isNotNull()).select("seq", "value", "reason")

    land_feed(stream, {run.out("parsed"): good, run.out("quarantine"): bad}, run.checkpoint, run.out("seen"))
    return landed(spark, run.out("parsed")).select("seq", "id", "ts", "vc")


# --- keyed running state ---------------------------------------------------------------


def _levels(spark: SparkSession, source: str, glob: str | None = None) -> DataFrame:
    return read_table_stream(spark, source, "readings", glob=glob).where(non_null("id", "vc")).select("seq", "id", "vc")


def running_level_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor level total so far for every reading, kept for ever."""
    run = new_run(spark, "running_level_total")
    running_fold(_levels(spark, data_dir), run.root, run.checkpoint, ["id"], "sum", "vc", ["seq"], "running_total", distinct="seq")
    return running_rows(spark, run.root).select("seq", "id", "vc", "running_total")


def running_level_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor highest level so far for every reading, by a running pairwise reduce."""
    run = new_run(spark, "running_level_max")
    running_fold(_levels(spark, data_dir), run.root, run.checkpoint, ["id"], "max", "vc", ["seq"], "running_max", distinct="seq")
    return running_rows(spark, run.root).select("seq", "id", F.col("running_max").cast("int"))


def smooth_levels(spark: SparkSession, source: str, run: Run, weight: float = 0.2, glob: str | None = None) -> DataFrame:
    """One run of the smoothing job over the readings now in ``source``; ``weight`` is that of a new level."""
    running_apply(_levels(spark, source, glob), run.root, run.checkpoint, "id", "vc", "seq",
                  lambda so_far, level: (1 - weight) * so_far + weight * level, "smoothed", distinct="seq")
    return running_rows(spark, run.root).select("seq", "id", "vc", "smoothed")


def sensor_level_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor's level smoothed as readings arrive: four fifths of the value so far, one fifth of the new level."""
    return smooth_levels(spark, data_dir, new_run(spark, "sensor_level_smoothing"))


def keep_status(spark: SparkSession, source: str, run: Run, glob: str | None = None) -> DataFrame:
    """One run of the status job over the readings now in ``source``; returns the table."""
    status.sensor_status_stream(read_table_stream(spark, source, "readings", glob=glob), run.out("status"), run.checkpoint)
    return status.sensor_status(spark, run.out("status"))


def sensor_status_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor's latest known level, and how long the sensor has been silent."""
    return keep_status(spark, data_dir, new_run(spark, "sensor_status_table"))


def _feed_counts(spark: SparkSession, data_dir: str, job: str, initial: DataFrame | None) -> DataFrame:
    run = new_run(spark, job)
    rows = read_table_stream(spark, data_dir, "sensor_lines").select("seq", "feed")
    running_fold(rows, run.root, run.checkpoint, ["feed"], "count", None, ["seq"], "running_cnt", initial, distinct="seq")
    return running_rows(spark, run.root).select("seq", "feed", "running_cnt")


def feed_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records seen so far per feed partition, one stored counter per feed."""
    return _feed_counts(spark, data_dir, "feed_running_count", None)


def running_count_resume(spark: SparkSession, data_dir: str, shards: int = 4) -> DataFrame:
    """Per-feed counting that starts from the latest saved counters, dealt to ``shards``
    shards and restored as initial state before the first record."""
    starts = restored_starts(read_table(spark, data_dir, "saved_counters"), shards)
    initial = starts.select(F.concat(F.lit("feed-"), F.col("shard").cast("string")).alias("feed"),
                            F.col("start").cast("bigint").alias("start"))
    return _feed_counts(spark, data_dir, "running_count_resume", initial)


def count_words_running(spark: SparkSession, source: str, run: Run, glob: str | None = None) -> DataFrame:
    """One run of the running word count over the files now in ``source``."""
    tokens = tokenize(read_table_stream(spark, source, "word_lines", glob=glob), keep=("line_id",))
    running_fold(tokens, run.root, run.checkpoint, ["word"], "count", None, ["line_id", "pos"], "cnt")
    return running_rows(spark, run.root).select("line_id", "pos", "word", "cnt")


def word_count_running_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every token occurrence, its word's running total (bounded stream of lines)."""
    return count_words_running(spark, data_dir, new_run(spark, "word_count_running_stream"))


def word_count_unbounded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word totals by a per-word reduce over a folder that keeps receiving files."""
    return count_words_running(spark, data_dir, new_run(spark, "word_count_unbounded_stream"))


# --- event-time windows ---------------------------------------------------------------

_PANE_OUT = ("id", "window_start", "window_end", "cnt", "total")


def readings_stream(spark: SparkSession, source: str, glob: str | None = None) -> DataFrame:
    stream = read_table_stream(spark, source, "readings", glob=glob)
    return stream.where(non_null("id", "ts", "vc")).select("seq", "id", "ts", "vc")


def lines_stream(spark: SparkSession, source: str, glob: str | None = None) -> DataFrame:
    stream = read_table_stream(spark, source, "sensor_lines", glob=glob)
    return readings_from_lines(stream, keep=("seq",))


def pane_counts(counts: DataFrame) -> DataFrame:
    """Window results that are just each pane's count and level sum."""
    return counts.select(*_PANE_OUT)


def windowed_counts(spark: SparkSession, stream: DataFrame, run: Run, delay_ms: int,
                    size_ms: int = 10_000) -> DataFrame:
    """Count and sum per pane of the rows the exact watermark keeps; windows are written
    once when they close (the remaining ones on read at the end of a bounded input). The
    job keeps per-pane counts, not rows."""
    event_time.event_time_windows(stream, run.out("panes"), run.checkpoint, size_ms, delay_ms,
                                  finish=pane_counts, distinct="seq")
    return event_time.results(spark, run.out("panes"), None, delay_ms, finish=pane_counts)


def readings_window_count_sum_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 10 s window, count and sum of readings a 5 s watermark keeps (stream)."""
    run = new_run(spark, "readings_window_count_sum_watermarked")
    return windowed_counts(spark, readings_stream(spark, data_dir), run, 5_000)


def readings_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late-data side table the watermarked window stream writes."""
    run = new_run(spark, "readings_late_rows")
    event_time.event_time_windows(readings_stream(spark, data_dir), run.out("panes"),
                                  run.checkpoint, 10_000, 5_000, finish=pane_counts, distinct="seq")
    return event_time.late_rows(spark, run.out("panes")) \
        .select("seq", "id", "ts", "window_start", "max_seen_ms")


def _by_pane(stored: DataFrame) -> DataFrame:
    """Stored rows clustered by sensor window, in as many partitions as keep a task's share bounded."""
    return spread(stored, stored.count(), windows.PANE)


def late_window_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The windows of the streamed report that lost readings to its 5 s watermark, with the figures sent and the complete
    ones. The report with these corrections applied is stored beside them."""
    run = new_run(spark, "late_window_corrections")
    windowed_counts(spark, readings_stream(spark, data_dir), run, 5_000).write.parquet(run.out("report"))
    report = _by_pane(spark.read.parquet(run.out("report")))
    late_corrections(report, _by_pane(event_time.late_rows(spark, run.out("panes")))).write.parquet(run.out("corrections"))
    corrections = spark.read.parquet(run.out("corrections"))
    apply_corrections(report, corrections).write.parquet(run.out("corrected"))
    return corrections


def _stream_job(spark: SparkSession, stream: DataFrame, job: str, size_ms: int, delay_ms: int,
                agg=None, finish=None) -> DataFrame:
    run = new_run(spark, job)
    event_time.event_time_windows(stream, run.out("panes"), run.checkpoint, size_ms, delay_ms,
                                  agg, finish=finish, distinct="seq")
    return event_time.results(spark, run.out("panes"), agg, delay_ms, finish=finish)


def _trigger_job(spark: SparkSession, stream: DataFrame, job: str) -> DataFrame:
    """Early firings while windows are open, final firings when they close."""
    run = new_run(spark, job)
    finish = triggers.close_firing_from_counts
    event_time.event_time_windows(stream, run.out("panes"), run.checkpoint, 10_000, 0,
                                  early_every=5, finish=finish, distinct="seq")
    final = event_time.results(spark, run.out("panes"), None, 0, finish=finish)
    early = event_time.early_rows(spark, run.out("panes"))
    return final if early is None else early.unionByName(final)


def readings_trigger_count_or_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-or-close trigger over the readings stream, early rows emitted while open."""
    return _trigger_job(spark, readings_stream(spark, data_dir), "readings_trigger_count_or_close")


def window_event_trigger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-or-close trigger over the parsed line feed, early rows emitted while open."""
    return _trigger_job(spark, lines_stream(spark, data_dir), "window_event_trigger_job")


def window_count_evictor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-two-arrivals evictor over the parsed line feed, no allowed disorder."""
    return _stream_job(spark, lines_stream(spark, data_dir), "window_count_evictor_job",
                       10_000, 0, lambda p: evictors.evict_count(p, 2)).select(*_PANE_OUT)


def window_time_evictor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-seconds-from-newest evictor over 20 s windows of the parsed line feed."""
    return _stream_job(spark, lines_stream(spark, data_dir), "window_time_evictor_job",
                       20_000, 0, lambda p: evictors.evict_time(p, 10_000)).select(*_PANE_OUT)


def window_delta_evictor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delta evictor (threshold 2 below the last arrival) over the parsed line feed."""
    return _stream_job(spark, lines_stream(spark, data_dir), "window_delta_evictor_job",
                       10_000, 0, lambda p: evictors.evict_delta(p, 2)).select(*_PANE_OUT)


def _reports(counts: DataFrame) -> DataFrame:
    return pane_counts(counts).withColumn(
        "report", window_report("window_start", "window_end", "cnt", "total"))


def window_custom_watermark_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report line per pane under the hand-written 5 s watermark (stream)."""
    return _stream_job(spark, lines_stream(spark, data_dir),
                       "window_custom_watermark_report_job", 10_000, 5_000, finish=_reports)


def topic_window_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One keyed report message per sensor window for topic ``ws_report``, published as each
    window closes: the closed-window output of the stream holds the messages, written once
    per micro-batch, so a restart replaces rather than repeats them."""

    def report_messages(panes: DataFrame) -> DataFrame:
        return messages(_reports(panes), "ws_report", value="report", key="id")

    return _stream_job(spark, lines_stream(spark, data_dir), "topic_window_report_stream",
                       10_000, 5_000, finish=report_messages)


# --- change data capture ----------------------------------------------------------------


def run_cdc(spark: SparkSession, source: str, run: Run, glob: str | None = None) -> str:
    """Run the change pipeline over the change feed in ``source``; returns its output root."""
    stream = read_table_stream(spark, source, "change_feed", glob=glob)
    cdc_stream.cdc_pipeline(stream, run.out("cdc"), run.checkpoint)
    return run.out("cdc")


def cdc_change_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed change rows ingested by the change stream (invalid records quarantined)."""
    root = run_cdc(spark, data_dir, new_run(spark, "cdc_change_ingest"))
    return cdc_stream.change_table(spark, root).select(*CHANGE_COLUMNS)


def cdc_upsert_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed target table the change stream keeps merged."""
    root = run_cdc(spark, data_dir, new_run(spark, "cdc_upsert_target"))
    return cdc_stream.current_rows(spark, root)


def cdc_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rows per name, emptied groups deleted, as stored by the change stream."""
    root = run_cdc(spark, data_dir, new_run(spark, "cdc_group_count"))
    return cdc_stream.group_counts(spark, root)


# --- word counts ----------------------------------------------------------------------


def word_count_batch_mode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming word count run over bounded input to completion: final totals only."""
    run = new_run(spark, "word_count_batch_mode_stream")
    lines = read_table_stream(spark, data_dir, "word_lines")
    word_stream.word_totals_stream(lines, run.out("totals"), run.checkpoint)
    return word_stream.stored_totals(spark, run.out("totals"))


def count_words_checkpointed(spark: SparkSession, source: str, run: Run,
                             glob: str | None = None) -> DataFrame:
    """One run of the restartable word count over the files now in ``source``."""
    lines = read_table_stream(spark, source, "word_lines", glob=glob)
    word_stream.word_totals_stream(lines, run.out("totals"), run.checkpoint)
    return word_stream.stored_totals(spark, run.out("totals"))


def word_count_checkpointed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word totals stored by the restartable word count (one run)."""
    return count_words_checkpointed(spark, data_dir, new_run(spark, "word_count_checkpointed"))


# --- sinks ----------------------------------------------------------------------------


def write_hourly_files(spark: SparkSession, source: str, run: Run, glob: str | None = None) -> DataFrame:
    """One run of the hourly text sink over the readings now in ``source``."""
    stream = _dedup(read_table_stream(spark, source, "readings", glob=glob))
    sinks.hourly_file_sink(sinks.sensor_text_lines(stream), run.out("files"), run.checkpoint)
    return sinks.read_hourly_files(spark, run.out("files")).select("bucket", "value")


def write_hourly_logs(spark: SparkSession, source: str, run: Run, glob: str | None = None) -> DataFrame:
    """One run of the hourly log sink (named ``part-<batch>-<n>.log`` files per bucket)."""
    stream = read_table_stream(spark, source, "readings", glob=glob)
    sinks.hourly_log_sink(sinks.sensor_text_lines(stream, keep=["seq"]), run.out("logs"), run.checkpoint, distinct="seq")
    return sinks.read_hourly_logs(spark, run.out("logs"))


def hourly_file_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings as text lines in hourly folders by local arrival hour, read back."""
    return write_hourly_files(spark, data_dir, new_run(spark, "hourly_file_sink"))


def roll_parts_compaction(spark: SparkSession, data_dir: str, max_bytes: int = 1 << 30) -> DataFrame:
    """Sink the readings into hourly folders, then rewrite the closed hours into ``part-<n>.log`` files bounded by size and
    age; the newest hour stays as it is. Returns the bytes per (bucket, part)."""
    run = new_run(spark, "roll_parts_compaction")
    write_hourly_files(spark, data_dir, run)
    return sinks.roll_parts(spark, sinks.read_hourly_files(spark, run.out("files")), run.out("compacted"), max_bytes=max_bytes)


def publish_lines(spark: SparkSession, source: str, run: Run, key: str | None,
                  with_ids: bool = False, dedup: bool = True, skip_null: bool = True,
                  glob: str | None = None) -> DataFrame:
    """One run of the line producer for topic ``ws`` over the files now in ``source``;
    returns what the topic holds."""
    stream = read_table_stream(spark, source, "sensor_lines", glob=glob)
    if dedup:
        stream = _dedup(stream)
    lines = stream.where(F.col("value").isNotNull()) if skip_null else stream
    msgs = messages(lines, "ws", key=key, keep=("seq", "arrived_at"))
    if with_ids:
        msgs = sinks.with_record_id(msgs, "seq")
    msgs = msgs.withColumnRenamed("arrived_at", "timestamp")
    sinks.topic_sink(msgs, run.checkpoint, topic_dir=run.out("topic"))
    return sinks.read_topic_folder(spark, run.out("topic"))


def topic_write_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unkeyed messages on topic ``ws``, one per line, as the topic holds them."""
    topic = publish_lines(spark, data_dir, new_run(spark, "topic_write_values"), None)
    return topic.select("topic", "key", "value")


def topic_write_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages on topic ``ws`` keyed by the first comma-separated field."""
    topic = publish_lines(spark, data_dir, new_run(spark, "topic_write_keyed"), "first_field")
    return topic.select("topic", "key", "value")


def topic_deliver_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """A producer that resends (every copy in the feed is published) tags messages with the
    record id; the consumer drops copies by that id and lands each record once."""
    run = new_run(spark, "topic_deliver_once")
    publish_lines(spark, data_dir, run, None, with_ids=True, dedup=False, skip_null=False)
    consumed = spark.readStream.schema(sinks.read_topic_folder(spark, run.out("topic")).schema) \
        .parquet(run.out("topic"))
    with_id = consumed.select(sinks.header_value("record_id").cast("bigint").alias("record_id"),
                              F.decode("value", "UTF-8").alias("value"))
    land_feed(with_id, {run.out("consumed"): lambda df: df}, run.out("consumer-checkpoint"), run.out("consumer-seen"),
              key="record_id")
    return landed(spark, run.out("consumed")).select("record_id", "value")


def topic_read_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the topic from the earliest offset, value decoded as UTF-8 text.

    The line table stands for the topic (``seq`` is the offset); a Kafka topic is read with
    ``sources.topics.read_topic``.
    """
    run = new_run(spark, "topic_read_earliest")
    stream = read_table_stream(spark, data_dir, "sensor_lines")
    land_feed(stream.select("seq", "value"), {run.out("records"): lambda df: df}, run.checkpoint, run.out("seen"))
    return landed(spark, run.out("records")).select("seq", "value")


def database_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows the plain JDBC sink inserts: every delivered reading, copies included.
    ``sinks.jdbc_append_stream`` performs the inserts against a database."""
    return read_table(spark, data_dir, "readings").select("id", "ts", "vc")


def database_exactly_once_load(spark: SparkSession, data_dir: str,
                               query: str = "water_sensor_load") -> DataFrame:
    """The rows the exactly-once JDBC load adds: each record once, from batches not yet
    logged as committed. ``sinks.jdbc_exactly_once_batch`` applies a micro-batch."""
    readings = read_table(spark, data_dir, "readings")
    commits = read_table(spark, data_dir, "sink_commits")
    return sinks.uncommitted_records(readings, commits, query)


# --- session windows with a count trigger ------------------------------------------------


def session_trigger_early_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-triggered session windows (gap 10 s, every fifth reading) over the readings
    stream: early firings as sessions grow and merge, and each session's final firing."""
    run = new_run(spark, "session_trigger_early_firings")
    stream = read_table_stream(spark, data_dir, "readings").where(non_null("id", "ts", "vc"))
    session_stream.session_triggers(stream.select("seq", "arrived_at", "id", "ts", "vc"), run.out("sessions"), run.checkpoint, distinct="seq")
    return session_stream.session_firings(spark, run.out("sessions"))


# --- processing-time windows -------------------------------------------------------------


def window_avg_processing_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer average level per sensor and 10 s arrival-time window over the parsed line
    feed, as a stream keyed by arrival windows."""
    run = new_run(spark, "window_avg_processing_time_job")
    lines = readings_from_lines(read_table_stream(spark, data_dir, "sensor_lines"), keep=("seq", "arrived_at"))
    event_time.arrival_window_stream(lines, run.out("windows"), run.checkpoint, 10_000, distinct="seq")
    stored = event_time.arrival_window_results(spark, run.out("windows"))
    return stored.select("id", "window_start", "window_end",
                         windows.int_avg("total", "cnt").alias("avg_vc"))


def readings_arrival_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and level sum per sensor and 10 s arrival-time window, as a stream."""
    run = new_run(spark, "readings_arrival_window_counts")
    rows = read_table_stream(spark, data_dir, "readings").where(non_null("id", "vc"))
    event_time.arrival_window_stream(rows, run.out("windows"), run.checkpoint, 10_000, distinct="seq")
    return event_time.arrival_window_results(spark, run.out("windows")) \
        .select("id", "window_start", "window_end", "cnt", "total")
