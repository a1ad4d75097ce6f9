"""Jobs that judge water levels: spikes, flood alarms, the level of the whole network, and whether two feeds agree.

Rows sharing a ``seq`` are one record delivered twice; readings without ``id``, ``ts`` or ``vc`` are ignored; late ones count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import levels
from tidewater.operators.lines import parse_lines
from tidewater.operators.records import complete_readings, distinct_records, non_null
from tidewater.sources.tables import read_table

SPIKE_LIMIT = 50
ALARM_MARK = 90
ALL_CLEAR_MARK = 80

# --- DuckDB queries stating the expected rows ---------------------------------------------

_CLEAN = "SELECT DISTINCT seq, id, ts, vc FROM readings WHERE id IS NOT NULL AND ts IS NOT NULL AND vc IS NOT NULL"

SENSOR_LEVEL_DESPIKE_SQL = f"""
WITH n AS (SELECT *, [lag(vc, 2) OVER w, lag(vc) OVER w, vc, lead(vc) OVER w, lead(vc, 2) OVER w] AS five
           FROM ({_CLEAN}) WINDOW w AS (PARTITION BY id ORDER BY ts, seq)),
m AS (SELECT *, CASE WHEN list_count(five) = 5 THEN list_sort(five)[3] END AS median FROM n),
s AS (SELECT *, coalesce(abs(vc::BIGINT - median) > {SPIKE_LIMIT}, false) AS is_spike FROM m)
SELECT seq, id, ts, vc, is_spike, CASE WHEN is_spike THEN median ELSE vc END AS clean_vc FROM s
"""

SENSOR_FLOOD_ALARMS_SQL = f"""
WITH s AS (SELECT *, coalesce(last_value(CASE WHEN vc >= {ALARM_MARK} THEN true WHEN vc < {ALL_CLEAR_MARK} THEN false END IGNORE NULLS)
                              OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS was_on
           FROM ({_CLEAN})),
a AS (SELECT *, sum((vc >= {ALARM_MARK} AND NOT was_on)::INTEGER) OVER (PARTITION BY id ORDER BY ts, seq) AS alarm
      FROM s WHERE was_on OR vc >= {ALARM_MARK})
SELECT arg_min(seq, (ts, seq)) AS start_seq, id, min(ts) AS alarm_start, max(ts) FILTER (WHERE vc < {ALL_CLEAR_MARK}) AS alarm_end,
       count(*) FILTER (WHERE vc >= {ALL_CLEAR_MARK})::BIGINT AS readings, max(vc) AS peak
FROM a GROUP BY id, alarm
"""

NETWORK_LEVEL_OVERVIEW_SQL = f"""
WITH h AS (SELECT vc, ts, ts + (60000 - ((ts % 60000) + 60000) % 60000) % 60000 AS first,
                  lead(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS next_ts FROM ({_CLEAN})),
e AS (SELECT vc, unnest(range(first, least(coalesce(next_ts, ts + 600000), ts + 600000), 60000)) AS minute_ms FROM h)
SELECT minute_ms, count(*)::BIGINT AS sensors, sum(vc)::BIGINT AS total, sum(vc)::DOUBLE / count(*) AS mean_level
FROM e GROUP BY minute_ms
"""

FEED_RECONCILIATION_SQL = f"""
WITH p AS (SELECT seq, f[1] AS id, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS ts,
                  CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN try_cast(f[3] AS INTEGER) END AS vc
           FROM (SELECT DISTINCT seq, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM sensor_lines) WHERE len(f) >= 3),
l AS (SELECT id, (ts::HUGEINT - ((ts % 10) + 10) % 10) AS w, count(*) AS n, sum(vc) AS total
      FROM p WHERE ts IS NOT NULL AND vc IS NOT NULL GROUP BY 1, 2),
r AS (SELECT id, (ts::HUGEINT - ((ts % 10000) + 10000) % 10000) // 1000 AS w, count(*) AS n, sum(vc) AS total FROM ({_CLEAN}) GROUP BY 1, 2),
b AS (SELECT coalesce(l.id, r.id) AS id, l.n AS ln, r.n AS rn, l.total AS lt, r.total AS rt FROM l FULL JOIN r ON l.id = r.id AND l.w = r.w)
SELECT id, count(*) FILTER (WHERE ln = rn AND lt = rt)::BIGINT AS same, count(*) FILTER (WHERE ln <> rn OR lt <> rt)::BIGINT AS different,
       count(*) FILTER (WHERE rn IS NULL)::BIGINT AS only_lines, count(*) FILTER (WHERE ln IS NULL)::BIGINT AS only_readings
FROM b GROUP BY id
"""


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_readings(read_table(spark, data_dir, "readings"))


def sensor_level_despike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading, with levels far from their sensor's neighbouring readings replaced by the median of the five."""
    return levels.despike(_clean(spark, data_dir), SPIKE_LIMIT)


def sensor_flood_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spell in which a sensor's level reached the alarm mark and had not yet fallen below the all-clear mark."""
    return levels.alarm_spells(_clean(spark, data_dir), ALARM_MARK, ALL_CLEAR_MARK)


def network_level_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute, the mean level over all sensors that reported in the last 10 minutes, each counted once."""
    return levels.network_level(read_table(spark, data_dir, "readings").where(non_null("id", "ts", "vc")))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, in how many 10-second windows the raw text feed and the typed readings agree, before one replaces the other."""
    lines = distinct_records(read_table(spark, data_dir, "sensor_lines").select("seq", "value"))
    return levels.reconcile_feeds(parse_lines(lines).where("reason IS NULL"), _clean(spark, data_dir))
