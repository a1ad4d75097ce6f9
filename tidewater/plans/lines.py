"""Jobs over ``sensor_lines``: a raw ``id,ts,vc`` text feed (a topic or a folder of files).

Rows sharing a ``seq`` are one record delivered twice. ``ts`` in the text is epoch seconds.
The window jobs parse the feed, drop lines whose window the shared watermark had closed,
and aggregate per sensor and window exactly as the reading jobs do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.render import window_report
from tidewater.functions.time import epoch_ms
from tidewater.operators import evictors, triggers, windows
from tidewater.operators.counters import restored_starts
from tidewater.operators.lines import messages, parse_lines, readings_from_lines, reject_report
from tidewater.operators.records import distinct_records
from tidewater.operators.running import running_count
from tidewater.operators.watermark import assign_window, drop_late
from tidewater.sources.tables import read_table

# --- DuckDB queries stating the expected rows ---------------------------------------------

# Java split(","): trailing empty fields dropped; field 2 and 3 are untrimmed integers.
_PARSED = """
SELECT seq, arrived_at, feed, value, f[1] AS id,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS ts,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN try_cast(f[3] AS INTEGER) END AS vc,
       CASE WHEN value IS NULL THEN 0 ELSE len(f) END AS nf
FROM (SELECT DISTINCT seq, arrived_at, feed, value,
             string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM sensor_lines)
"""

_REASONED = f"""
SELECT *, CASE WHEN nf < 3 THEN 'missing_field' WHEN ts IS NULL THEN 'bad_ts'
               WHEN vc IS NULL THEN 'bad_vc' END AS reason FROM ({_PARSED})
"""

_USED = f"SELECT seq, arrived_at, id, ts * 1000 AS ts, vc FROM ({_REASONED}) WHERE reason IS NULL"

SENSOR_LINES_PARSE_SQL = f"SELECT seq, id, ts, vc FROM ({_REASONED}) WHERE reason IS NULL"

SENSOR_LINES_REJECT_REPORT_SQL = f"""
SELECT reason, count(*)::BIGINT AS lines, min(seq) AS example_seq
FROM ({_REASONED}) WHERE reason IS NOT NULL GROUP BY reason
"""


def _marked_lines_sql(size: int) -> str:
    return f"""
    SELECT seq, id, ts, vc,
           ts - (((ts % {size}) + {size}) % {size}) AS window_start,
           ts - (((ts % {size}) + {size}) % {size}) + {size} AS window_end,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS max_seen_ms
    FROM ({_USED})"""


def _kept_lines_sql(size: int, delay: int) -> str:
    return (f"SELECT * FROM ({_marked_lines_sql(size)}) "
            f"WHERE max_seen_ms IS NULL OR max_seen_ms < window_end + {delay}")


WINDOW_AVG_PROCESSING_TIME_SQL = f"""
WITH r AS (SELECT id, vc, epoch_us(arrived_at) // 1000 AS t FROM ({_USED}))
SELECT id, t - (((t % 10000) + 10000) % 10000) AS window_start,
       t - (((t % 10000) + 10000) % 10000) + 10000 AS window_end,
       trunc(sum(vc)::DOUBLE / count(*))::INTEGER AS avg_vc
FROM r GROUP BY 1, 2, 3
"""

WINDOW_COUNT_EVICTOR_SQL = f"""
SELECT id, window_start, window_end, count(*)::BIGINT AS cnt, sum(vc)::BIGINT AS total
FROM (SELECT *, row_number() OVER (PARTITION BY id, window_start ORDER BY seq DESC) AS rn
      FROM ({_kept_lines_sql(10_000, 0)}))
WHERE rn <= 2 GROUP BY id, window_start, window_end
"""

WINDOW_TIME_EVICTOR_SQL = f"""
SELECT id, window_start, window_end, count(*)::BIGINT AS cnt, sum(vc)::BIGINT AS total
FROM (SELECT *, max(ts) OVER (PARTITION BY id, window_start) AS newest
      FROM ({_kept_lines_sql(20_000, 0)}))
WHERE ts > newest - 10000 GROUP BY id, window_start, window_end
"""

WINDOW_DELTA_EVICTOR_SQL = f"""
SELECT id, window_start, window_end, count(*)::BIGINT AS cnt, sum(vc)::BIGINT AS total
FROM (SELECT *, arg_max(vc, seq) OVER (PARTITION BY id, window_start) AS last_vc
      FROM ({_kept_lines_sql(10_000, 0)}))
WHERE NOT (last_vc::BIGINT - vc >= 2) GROUP BY id, window_start, window_end
"""

WINDOW_EVENT_TRIGGER_SQL = f"""
WITH s AS (
  SELECT id, window_start, window_end,
         row_number() OVER (PARTITION BY id, window_start ORDER BY seq) AS i,
         sum(vc) OVER (PARTITION BY id, window_start ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tot,
         count(*) OVER (PARTITION BY id, window_start) AS n
  FROM ({_kept_lines_sql(10_000, 0)}))
SELECT id, window_start, window_end, (i // 5)::INTEGER AS firing, false AS is_final,
       i::BIGINT AS cnt, tot::BIGINT AS total FROM s WHERE i % 5 = 0
UNION ALL
SELECT id, window_start, window_end, (n // 5 + 1)::INTEGER, true, i::BIGINT, tot::BIGINT
FROM s WHERE i = n
"""

_REPORT_PANES = f"""
SELECT id, window_start, window_end, count(*)::BIGINT AS cnt, sum(vc)::BIGINT AS total
FROM ({_kept_lines_sql(10_000, 5_000)}) GROUP BY id, window_start, window_end
"""

WINDOW_CUSTOM_WATERMARK_REPORT_SQL = f"""
SELECT id, window_start, window_end, cnt, total,
       '窗口开始时间：' || window_start || ', 窗口结束时间： ' || window_end || ', 一共有' || cnt
       || '条数据，总水位为：' || total AS report
FROM ({_REPORT_PANES})
"""

TOPIC_WINDOW_REPORT_SQL = f"""
SELECT 'ws_report' AS topic, encode(id) AS key,
       encode('窗口开始时间：' || window_start || ', 窗口结束时间： ' || window_end || ', 一共有'
              || cnt || '条数据，总水位为：' || total) AS value
FROM ({_REPORT_PANES})
"""

TOPIC_READ_EARLIEST_SQL = "SELECT DISTINCT seq, value FROM sensor_lines"

TOPIC_WRITE_VALUES_SQL = """
SELECT 'ws' AS topic, NULL::BLOB AS key, encode(value) AS value
FROM (SELECT DISTINCT seq, value FROM sensor_lines) WHERE value IS NOT NULL
"""

TOPIC_WRITE_KEYED_SQL = """
SELECT 'ws' AS topic,
       encode(CASE WHEN strpos(value, ',') = 0 THEN value
                   ELSE substr(value, 1, strpos(value, ',') - 1) END) AS key,
       encode(value) AS value
FROM (SELECT DISTINCT seq, value FROM sensor_lines) WHERE value IS NOT NULL
"""

TOPIC_DELIVER_ONCE_SQL = "SELECT DISTINCT seq AS record_id, value FROM sensor_lines"

LINE_STREAM_INGEST_SQL = "SELECT DISTINCT seq, arrived_at, feed, value FROM sensor_lines"

FEED_RUNNING_COUNT_SQL = """
SELECT seq, feed, count(*) OVER (PARTITION BY feed ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
       AS running_cnt
FROM (SELECT DISTINCT seq, feed FROM sensor_lines)
"""

RUNNING_COUNT_RESUME_SQL = """
WITH saved AS (SELECT DISTINCT checkpoint_id, shard, cnt FROM saved_counters
               WHERE checkpoint_id = (SELECT max(checkpoint_id) FROM saved_counters)),
starts AS (SELECT shard % 4 AS s, sum(cnt) AS start FROM saved GROUP BY 1),
l AS (SELECT DISTINCT seq, feed FROM sensor_lines)
SELECT l.seq, l.feed,
       (coalesce(st.start, 0) + count(*) OVER (PARTITION BY l.feed ORDER BY l.seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT
         AS running_cnt
FROM l LEFT JOIN starts st ON st.s = try_cast(regexp_extract(l.feed, '^feed-([0-9]+)$', 1) AS INTEGER)
"""

# --- jobs -------------------------------------------------------------------------------

_PANE_OUT = ("id", "window_start", "window_end", "cnt", "total")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_lines")


def _distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_records(_lines(spark, data_dir))


def _used_with_span(spark: SparkSession, data_dir: str, dedup: bool = False):
    """Parsed lines and the span of seq. Without ``dedup`` copies stay in: the watermark
    scan drops them inside its own sort, sparing a de-duplication shuffle."""
    raw = _lines(spark, data_dir)
    lines = distinct_records(raw) if dedup else raw
    used = readings_from_lines(lines, keep=("seq", "arrived_at"))
    return used, (None if dedup else raw.select("seq"))


def sensor_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that parse, as typed readings ``(seq, id, ts, vc)``; ``ts`` as sent."""
    parsed = parse_lines(_distinct_lines(spark, data_dir))
    return parsed.where(F.col("reason").isNull()).select("seq", "id", "ts", "vc")


def sensor_lines_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing lines per reason, with the earliest example."""
    return reject_report(_distinct_lines(spark, data_dir))


def window_avg_processing_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer average level per sensor and 10-second arrival-time window."""
    used, _ = _used_with_span(spark, data_dir, dedup=True)
    timed = assign_window(used.withColumn("arrival_ms", epoch_ms("arrived_at")), 10_000,
                          "arrival_ms")
    return windows.window_int_avg(timed)


def window_count_evictor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pane, count and sum of the last two lines to arrive; late lines dropped."""
    used, span = _used_with_span(spark, data_dir)
    return evictors.evict_count(drop_late(used, 10_000, 0, span=span, drop_copies=True), keep=2).select(*_PANE_OUT)


def window_time_evictor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 20-second pane, count and sum of lines within 10 s of the newest one."""
    used, span = _used_with_span(spark, data_dir)
    return evictors.evict_time(drop_late(used, 20_000, 0, span=span, drop_copies=True), keep_ms=10_000) \
        .select(*_PANE_OUT)


def window_delta_evictor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pane, count and sum after evicting levels 2 or more below the last arrival's."""
    used, span = _used_with_span(spark, data_dir)
    return evictors.evict_delta(drop_late(used, 10_000, 0, span=span, drop_copies=True), threshold=2) \
        .select(*_PANE_OUT)


def window_event_trigger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early firings on every fifth line and a final firing per pane, cumulative."""
    used, span = _used_with_span(spark, data_dir)
    return triggers.count_or_close(drop_late(used, 10_000, 0, span=span, drop_copies=True), every=5)


def _report_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    used, span = _used_with_span(spark, data_dir)
    kept = drop_late(used, 10_000, 5_000, span=span, drop_copies=True)
    return windows.window_count_sum(kept).select(*_PANE_OUT)


def window_custom_watermark_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report line per pane under the hand-written 5-second watermark.

    The watermark ``max_seen - 5000 - 1`` closes a window when it reaches the window's last
    millisecond ``end - 1``, that is when ``max_seen >= end + 5000``.
    """
    panes = _report_panes(spark, data_dir)
    return panes.withColumn("report", window_report("window_start", "window_end", "cnt", "total"))


def topic_window_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One keyed report message per sensor window, for topic ``ws_report`` (batch form)."""
    panes = _report_panes(spark, data_dir)
    reports = panes.withColumn("report", window_report("window_start", "window_end", "cnt", "total"))
    return messages(reports, "ws_report", value="report", key="id")


def topic_read_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the topic from the earliest offset, value decoded as text."""
    return _distinct_lines(spark, data_dir).select("seq", "value")


def topic_write_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unkeyed messages for topic ``ws``, one per non-null line (batch form)."""
    lines = _distinct_lines(spark, data_dir).where(F.col("value").isNotNull())
    return messages(lines, "ws")


def topic_write_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages for topic ``ws`` keyed by the line's first comma-separated field."""
    lines = _distinct_lines(spark, data_dir).where(F.col("value").isNotNull())
    return messages(lines, "ws", key="first_field")


def topic_deliver_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a de-duplicating consumer holds: one row per record id (batch form)."""
    return _distinct_lines(spark, data_dir).select(F.col("seq").alias("record_id"), "value")


def line_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed: one row per record (batch form)."""
    return _distinct_lines(spark, data_dir).select("seq", "arrived_at", "feed", "value")


def feed_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every record, the records its feed partition has seen so far (batch form)."""
    raw = _lines(spark, data_dir)
    rows = distinct_records(raw.select("seq", "feed"))
    counted = running_count(rows, keys=["feed"], span=raw.select("seq"))
    return counted.select("seq", "feed", "running_cnt")


def running_count_resume(spark: SparkSession, data_dir: str, shards: int = 4) -> DataFrame:
    """Per-feed running counts on top of counters restored from the latest checkpoint.

    Feed ``feed-s`` is shard ``s``. The restored table has one row per shard (``shards``
    rows), so broadcasting it is safe at any data size.
    """
    saved = read_table(spark, data_dir, "saved_counters")
    starts = restored_starts(saved, shards)
    raw = _lines(spark, data_dir)
    rows = distinct_records(raw.select("seq", "feed"))
    counted = running_count(rows, keys=["feed"], span=raw.select("seq"))
    shard = F.regexp_extract("feed", r"^feed-([0-9]+)$", 1).try_cast("int")
    joined = counted.withColumn("shard", shard).join(F.broadcast(starts), "shard", "left")
    return joined.select("seq", "feed",
                         (F.coalesce("start", F.lit(0)) + F.col("running_cnt")).alias("running_cnt"))


def ingest_delay_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed partition, how long parsed lines took to arrive: arrival time minus event
    time, in ms. Lines, the largest delay and approximate median and 95th percentile
    (rank error at most 0.01%), all from mergeable aggregates."""
    used = readings_from_lines(_distinct_lines(spark, data_dir), keep=("seq", "arrived_at", "feed"))
    delay = epoch_ms("arrived_at") - F.col("ts")
    return used.groupBy("feed").agg(
        F.count(F.lit(1)).alias("lines"), F.max(delay).alias("max_delay_ms"),
        F.percentile_approx(delay, [0.5, 0.95], 10_000).alias("__q")) \
        .select("feed", "lines", "max_delay_ms", F.col("__q")[0].alias("p50_delay_ms"),
                F.col("__q")[1].alias("p95_delay_ms"))
