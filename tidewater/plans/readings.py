"""Jobs over the ``readings`` table: typed water-level readings as a stream delivered them.

Common rules: rows sharing a ``seq`` are one reading delivered twice; ``ts`` is event time in
epoch milliseconds; ids compare as exact strings; windows are epoch-aligned and half-open;
the watermark is shared by all sensors and advances after every reading in ``seq`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import epoch_ms
from tidewater.operators import evictors, sketches, triggers, windows
from tidewater.operators.partitioning import partition_spread, route_to_partition
from tidewater.operators.prefix import span_of, spread
from tidewater.operators.records import complete_readings, distinct_records, non_null
from tidewater.operators.running import running_max, running_total
from tidewater.operators.sessions import session_windows
from tidewater.operators.watermark import (assign_window, drop_late, mark_late, watermark_trace,
                                            with_max_seen)
from tidewater.sources.tables import read_table

WINDOW_MS = 10_000
DELAY_MS = 5_000

# --- DuckDB queries stating the expected rows ---------------------------------------------

_CLEAN = ("SELECT DISTINCT seq, id, ts, vc FROM readings "
          "WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL")


def _marked_sql(size: int) -> str:
    """Clean readings with window bounds and the largest ts seen before each of them."""
    return f"""
    SELECT seq, id, ts, vc,
           ts - (((ts % {size}) + {size}) % {size}) AS window_start,
           ts - (((ts % {size}) + {size}) % {size}) + {size} AS window_end,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS max_seen_ms
    FROM ({_CLEAN})"""


def _kept_sql(size: int, delay: int) -> str:
    return (f"SELECT * FROM ({_marked_sql(size)}) "
            f"WHERE max_seen_ms IS NULL OR max_seen_ms < window_end + {delay}")


def _count_sum_sql(source: str) -> str:
    return (f"SELECT id, window_start, window_end, count(*)::BIGINT AS cnt, "
            f"sum(vc)::BIGINT AS total FROM ({source}) GROUP BY id, window_start, window_end")


WINDOW_COUNT_SUM_SQL = _count_sum_sql(_marked_sql(WINDOW_MS))

WINDOW_INT_AVG_SQL = f"""
SELECT id, window_start, window_end, trunc(sum(vc)::DOUBLE / count(*))::INTEGER AS avg_vc
FROM ({_marked_sql(WINDOW_MS)}) GROUP BY id, window_start, window_end
"""

WATERMARK_TRACE_SQL = f"SELECT seq, max_seen_ms - {DELAY_MS} - 1 AS watermark_ms FROM ({_marked_sql(WINDOW_MS)})"

LATE_ROWS_SQL = f"""
SELECT seq, id, ts, window_start, max_seen_ms FROM ({_marked_sql(WINDOW_MS)})
WHERE max_seen_ms >= window_end + {DELAY_MS}
"""

WINDOW_COUNT_SUM_WATERMARKED_SQL = _count_sum_sql(_kept_sql(WINDOW_MS, DELAY_MS))

LATE_WINDOW_CORRECTIONS_SQL = f"""
SELECT id, window_start, window_end,
       count(*) FILTER (WHERE NOT late)::BIGINT AS sent_cnt, coalesce(sum(vc) FILTER (WHERE NOT late), 0)::BIGINT AS sent_total,
       count(*)::BIGINT AS cnt, sum(vc)::BIGINT AS total
FROM (SELECT *, coalesce(max_seen_ms >= window_end + {DELAY_MS}, false) AS late FROM ({_marked_sql(WINDOW_MS)}))
GROUP BY id, window_start, window_end HAVING bool_or(late)
"""

SENSOR_STATUS_SQL = f"""
SELECT id, max(ts) AS ts, arg_max(vc, (ts, seq)) AS vc, (SELECT max(ts) FROM ({_CLEAN})) - max(ts) AS silent_ms
FROM ({_CLEAN}) GROUP BY id
"""

ARRIVAL_WINDOW_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT seq, id, vc, epoch_us(arrived_at) // 1000 AS t FROM readings
           WHERE id IS NOT NULL AND vc IS NOT NULL)
SELECT id, t - (((t % 10000) + 10000) % 10000) AS window_start,
       t - (((t % 10000) + 10000) % 10000) + 10000 AS window_end,
       count(*)::BIGINT AS cnt, sum(vc)::BIGINT AS total
FROM r GROUP BY 1, 2, 3
"""

LATE_RATE_SQL = f"""
SELECT id, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE max_seen_ms >= window_end + {DELAY_MS})::BIGINT AS late,
       (count(*) FILTER (WHERE max_seen_ms >= window_end + {DELAY_MS}))::DOUBLE / count(*)
         AS late_share
FROM ({_marked_sql(WINDOW_MS)}) GROUP BY id
"""

EVICT_COUNT_SQL = f"""
SELECT id, window_start, window_end, count(*)::BIGINT AS cnt, sum(vc)::BIGINT AS total
FROM (SELECT *, row_number() OVER (PARTITION BY id, window_start ORDER BY seq DESC) AS rn
      FROM ({_kept_sql(WINDOW_MS, 0)}))
WHERE rn <= 2 GROUP BY id, window_start, window_end
"""

EVICT_TIME_SQL = f"""
SELECT id, window_start, window_end, count(*)::BIGINT AS cnt, sum(vc)::BIGINT AS total
FROM (SELECT *, max(ts) OVER (PARTITION BY id, window_start) AS newest
      FROM ({_kept_sql(20_000, 0)}))
WHERE ts > newest - 10000 GROUP BY id, window_start, window_end
"""

EVICT_DELTA_SQL = f"""
SELECT id, window_start, window_end, count(*)::BIGINT AS cnt, sum(vc)::BIGINT AS total
FROM (SELECT *, arg_max(vc, seq) OVER (PARTITION BY id, window_start) AS last_vc
      FROM ({_kept_sql(WINDOW_MS, 0)}))
WHERE NOT (last_vc::BIGINT - vc >= 2) GROUP BY id, window_start, window_end
"""

TRIGGER_COUNT_OR_CLOSE_SQL = f"""
WITH s AS (
  SELECT id, window_start, window_end,
         row_number() OVER (PARTITION BY id, window_start ORDER BY seq) AS i,
         sum(vc) OVER (PARTITION BY id, window_start ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tot,
         count(*) OVER (PARTITION BY id, window_start) AS n
  FROM ({_kept_sql(WINDOW_MS, 0)}))
SELECT id, window_start, window_end, (i // 5)::INTEGER AS firing, false AS is_final,
       i::BIGINT AS cnt, tot::BIGINT AS total FROM s WHERE i % 5 = 0
UNION ALL
SELECT id, window_start, window_end, (n // 5 + 1)::INTEGER, true, i::BIGINT, tot::BIGINT
FROM s WHERE i = n
"""

PANE_SUMMARY_SQL = f"""
SELECT id, window_start, window_end, count(*)::BIGINT AS cnt, sum(vc)::BIGINT AS total,
       min(vc) AS min_vc, max(vc) AS max_vc,
       trunc(sum(vc)::DOUBLE / count(*))::INTEGER AS avg_vc, arg_max(vc, seq) AS last_vc,
       sum(vc) FILTER (WHERE rn <= 2)::BIGINT AS last2_total
FROM (SELECT *, row_number() OVER (PARTITION BY id, window_start ORDER BY seq DESC) AS rn
      FROM ({_kept_sql(WINDOW_MS, DELAY_MS)}))
GROUP BY id, window_start, window_end
"""

TRIGGER_LATE_REFIRE_SQL = f"""
WITH c AS (
  SELECT *, (max_seen_ms IS NULL OR max_seen_ms < window_end + 5000) AS on_time
  FROM ({_marked_sql(WINDOW_MS)})
  WHERE max_seen_ms IS NULL OR max_seen_ms < window_end + 65000),
s AS (
  SELECT *, row_number() OVER (PARTITION BY id, window_start ORDER BY seq) AS i,
         sum(vc) OVER (PARTITION BY id, window_start ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tot,
         sum(on_time::INTEGER) OVER (PARTITION BY id, window_start) AS n_on
  FROM c)
SELECT id, window_start, window_end, (i // 5)::INTEGER AS firing, 'early' AS kind,
       i::BIGINT AS cnt, tot::BIGINT AS total FROM s WHERE on_time AND i % 5 = 0
UNION ALL
SELECT id, window_start, window_end, (n_on // 5 + 1)::INTEGER, 'final', i::BIGINT, tot::BIGINT
FROM s WHERE on_time AND i = n_on
UNION ALL
SELECT id, window_start, window_end,
       (n_on // 5 + CASE WHEN n_on > 0 THEN 1 ELSE 0 END + i - n_on)::INTEGER, 'late',
       i::BIGINT, tot::BIGINT
FROM s WHERE NOT on_time
"""

SESSION_WINDOW_COUNT_SUM_SQL = f"""
WITH p AS (SELECT *, lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS prev FROM ({_CLEAN})),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 10000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY id ORDER BY ts, seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM p)
SELECT id, min(ts) AS session_start, max(ts) + 10000 AS session_end,
       count(*)::BIGINT AS cnt, sum(vc)::BIGINT AS total
FROM s GROUP BY id, sid
"""

READINGS_STREAM_INGEST_SQL = (
    "SELECT DISTINCT seq, batch_id, arrived_at, id, ts, vc FROM readings "
    "WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL")

_ID_VC = "SELECT DISTINCT seq, id, ts, vc FROM readings WHERE id IS NOT NULL AND vc IS NOT NULL"

SENSOR_LEVEL_REDUCE_SQL = f"""
SELECT id, count(*)::BIGINT AS cnt, sum(vc)::BIGINT AS total, max(vc) AS max_vc
FROM ({_ID_VC}) GROUP BY id
"""

RUNNING_LEVEL_TOTAL_SQL = f"""
SELECT seq, id, vc, sum(vc) OVER (PARTITION BY id ORDER BY seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
       AS running_total FROM ({_ID_VC})
"""

RUNNING_LEVEL_MAX_SQL = f"""
SELECT seq, id, max(vc) OVER (PARTITION BY id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_max
FROM ({_ID_VC})
"""

# Java String.hashCode over UTF-16 code units, sign bit cleared, modulo 4.
_JAVA_PARTITION = """
CASE WHEN id IS NULL OR id = '' THEN 0 ELSE (list_reduce(list_prepend(0::BIGINT, flatten(
  list_transform(string_split(id, ''), lambda c: CASE WHEN unicode(c) > 65535
    THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
    ELSE [unicode(c)] END))), lambda a, u: (a * 31 + u) % 4294967296) % 2147483648) % 4 END
"""

SENSOR_PARTITION_CUSTOM_SQL = f"""
SELECT seq, id, ({_JAVA_PARTITION})::INTEGER AS partition
FROM (SELECT DISTINCT seq, id FROM readings)
"""

SENSOR_PARTITION_COUNTS_SQL = f"""
WITH p AS (SELECT seq, id, ({_JAVA_PARTITION})::INTEGER AS partition
           FROM (SELECT DISTINCT seq, id FROM readings))
SELECT r.partition::INTEGER AS partition, count(p.seq)::BIGINT AS readings,
       count(DISTINCT p.id)::BIGINT AS ids
FROM range(4) r(partition) LEFT JOIN p ON p.partition = r.partition GROUP BY 1
"""

# --- jobs -------------------------------------------------------------------------------


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete readings, one per seq."""
    return complete_readings(_readings(spark, data_dir))


def _arrivals_with_span(spark: SparkSession, data_dir: str):
    """Complete readings as delivered (copies included) and the span of seq. The watermark
    scan drops copies inside its own sort, so these plans need no separate de-duplication.
    The span is read from the raw scan (one column, before any shuffle), which keeps that
    pass cheap."""
    raw = _readings(spark, data_dir)
    rows = raw.where(non_null("id", "ts", "vc")).select("seq", "id", "ts", "vc")
    return rows, raw.select("seq")


def _kept_panes(spark: SparkSession, data_dir: str, size_ms: int, delay_ms: int, keep=drop_late) -> DataFrame:
    """The readings that a watermark keeps, one each, dealt by pane to as many tasks as their number asks for. ``keep=mark_late``
    marks the late ones instead."""
    clean, seqs = _arrivals_with_span(spark, data_dir)
    span = span_of(seqs, "seq")
    return spread(keep(clean, size_ms, delay_ms, span=span, drop_copies=True), span[2], windows.PANE)


_PANE_OUT = ("id", "window_start", "window_end", "cnt", "total")


def readings_window_count_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and level sum per sensor and 10-second event-time window; none dropped."""
    clean = _clean(spark, data_dir)
    return windows.window_count_sum(assign_window(clean, WINDOW_MS)).select(*_PANE_OUT)


def readings_window_int_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer average level per sensor and 10-second window, truncated toward zero."""
    clean = _clean(spark, data_dir)
    return windows.window_int_avg(assign_window(clean, WINDOW_MS))


def readings_watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5-second bounded-disorder watermark each reading met on arrival."""
    clean, span = _arrivals_with_span(spark, data_dir)
    return watermark_trace(clean, DELAY_MS, span=span, drop_copies=True).select("seq", "watermark_ms")


def readings_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose 10-second window a 5-second watermark had closed before they arrived."""
    clean, span = _arrivals_with_span(spark, data_dir)
    marked = mark_late(clean, WINDOW_MS, DELAY_MS, span=span, drop_copies=True)
    return marked.where("late").select("seq", "id", "ts", "window_start", "max_seen_ms")


def readings_window_count_sum_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and window, count and sum of the readings a 5-second watermark keeps."""
    clean, span = _arrivals_with_span(spark, data_dir)
    kept = drop_late(clean, WINDOW_MS, DELAY_MS, span=span, drop_copies=True)
    return windows.window_count_sum(kept).select(*_PANE_OUT)


def readings_arrival_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and level sum per sensor and 10-second processing-time (arrival) window."""
    rows = complete_readings(_readings(spark, data_dir), required=("id", "vc"),
                             columns=("seq", "id", "vc", "arrived_at"))
    timed = rows.withColumn("arrival_ms", epoch_ms("arrived_at"))
    return windows.window_count_sum(assign_window(timed, WINDOW_MS, "arrival_ms")).select(*_PANE_OUT)


def late_rate_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, readings dropped as late by a 5-second watermark and their share."""
    clean, span = _arrivals_with_span(spark, data_dir)
    marked = mark_late(clean, WINDOW_MS, DELAY_MS, span=span, drop_copies=True)
    agg = marked.groupBy("id").agg(F.count(F.lit(1)).alias("readings"),
                                   F.sum(F.col("late").cast("bigint")).alias("late"))
    return agg.select("id", "readings", "late",
                      (F.col("late") / F.col("readings")).cast("double").alias("late_share"))


def readings_evict_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pane, count and sum of the last two readings to arrive (no allowed disorder)."""
    kept = _kept_panes(spark, data_dir, WINDOW_MS, 0)
    return evictors.evict_count(kept, keep=2).select(*_PANE_OUT)


def readings_evict_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 20-second pane, count and sum of readings within 10 s of the newest one."""
    kept = _kept_panes(spark, data_dir, 20_000, 0)
    return evictors.evict_time(kept, keep_ms=10_000).select(*_PANE_OUT)


def readings_evict_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pane, count and sum after evicting levels 2 or more below the last arrival's."""
    kept = _kept_panes(spark, data_dir, WINDOW_MS, 0)
    return evictors.evict_delta(kept, threshold=2).select(*_PANE_OUT)


def readings_trigger_count_or_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early firings every fifth reading and a final firing per pane, cumulative."""
    kept = _kept_panes(spark, data_dir, WINDOW_MS, 0)
    return triggers.count_or_close(kept, every=5)


def readings_pane_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per pane under a 5-second watermark."""
    kept = _kept_panes(spark, data_dir, WINDOW_MS, DELAY_MS)
    return windows.pane_summary(kept)


def trigger_late_refire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-or-close firings with 60 s allowed lateness: late readings fire again at once."""
    marked = _kept_panes(spark, data_dir, WINDOW_MS, DELAY_MS, keep=mark_late)
    return triggers.late_refire(marked, DELAY_MS, 60_000, every=5)


def session_window_count_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, sessions separated by event-time gaps over 10 s, with count and sum."""
    clean = _clean(spark, data_dir)
    return session_windows(clean, gap_ms=10_000)


def _id_vc_readings(spark: SparkSession, data_dir: str, with_span: bool = True):
    raw = _readings(spark, data_dir)
    rows = complete_readings(raw, required=("id", "vc"), columns=("seq", "id", "vc"))
    return rows, (raw.select("seq") if with_span else None)


def sensor_level_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings, level sum and highest level (a grouped fold)."""
    rows, _ = _id_vc_readings(spark, data_dir, with_span=False)
    return rows.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"),
                                  F.sum(F.col("vc").cast("bigint")).alias("total"),
                                  F.max("vc").alias("max_vc"))


def running_level_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every reading, its sensor's level total so far in arrival order (batch form)."""
    rows, span = _id_vc_readings(spark, data_dir)
    return running_total(rows, span=span).select("seq", "id", "vc", "running_total")


def running_level_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every reading, its sensor's highest level so far in arrival order (batch form)."""
    rows, span = _id_vc_readings(spark, data_dir)
    return running_max(rows, span=span).select("seq", "id", "running_max")


def sensor_partition_custom(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Every reading routed to partition ``javaHash(id) & 0x7fffffff % n``."""
    rows = distinct_records(_readings(spark, data_dir).select("seq", "id"))
    return route_to_partition(rows, n).select("seq", "id", "partition")


def sensor_partition_counts(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Readings and distinct sensors per partition of the custom partitioner."""
    rows = distinct_records(_readings(spark, data_dir).select("seq", "id"))
    return partition_spread(rows, n)


def approx_distinct_sensors_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sensors per one-hour event-time window (HLL sketches).

    Copies do not change a distinct count, so no de-duplication shuffle is needed.
    """
    rows = _readings(spark, data_dir).where(non_null("id", "ts")).select("id", "ts")
    hourly = assign_window(rows, 3_600_000)
    return sketches.approx_distinct(hourly, ["window_start", "window_end"], "id",
                                    out="approx_ids")


def approx_level_percentiles_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, exact reading count and approximate median and 95th percentile level."""
    rows, _ = _id_vc_readings(spark, data_dir, with_span=False)
    return sketches.approx_quantiles(rows, ["id"], "vc", [0.5, 0.95], ["p50", "p95"])


def disorder_profile_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each sensor's readings trail the stream's event-time front on arrival: the
    figures to pick a watermark delay from.

    ``lag`` is the largest event time seen before a reading (any sensor) minus the reading's
    own event time; a reading is behind when its lag is positive. Per sensor: readings, how
    many are behind, the largest lag and an approximate 95th percentile of the lags of the
    readings behind (rank error at most 0.01%).
    """
    rows, span = _arrivals_with_span(spark, data_dir)
    seen = with_max_seen(rows, span=span, drop_copies=True)
    lag = F.col("max_seen_ms") - F.col("ts")
    behind = lag > 0
    return seen.groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(behind, 1)).alias("behind"),
        F.max(F.when(behind, lag)).alias("max_lag_ms"),
        F.percentile_approx(F.when(behind, lag), 0.95, 10_000).alias("p95_lag_ms"))


SENSOR_HOURLY_ROLLUP_SQL = """
SELECT id, ts - (((ts % 3600000) + 3600000) % 3600000) AS hour_start,
       count(*)::BIGINT AS cnt, sum(vc)::BIGINT AS total, min(vc) AS min_vc, max(vc) AS max_vc
FROM (SELECT DISTINCT seq, id, ts, vc FROM readings
      WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL)
GROUP BY 1, 2
"""


def sensor_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and event-time hour: readings, level sum and extremes (downsampling for
    dashboards and long-term storage). All partial aggregates, so hot sensors pre-fold."""
    clean = _clean(spark, data_dir)
    hourly = assign_window(clean, 3_600_000)
    return hourly.groupBy("id", F.col("window_start").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(F.col("vc").cast("bigint")).alias("total"),
        F.min("vc").alias("min_vc"), F.max("vc").alias("max_vc"))
