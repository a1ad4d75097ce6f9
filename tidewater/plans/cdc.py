"""Change-data-capture jobs over ``change_feed``: JSON change events of table ``ops.t1``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cdc
from tidewater.session import fresh_dir
from tidewater.sources.tables import read_table

# Typed, de-duplicated changes of ops.t1 in DuckDB.
_CHANGES = """
WITH e AS (
  SELECT j->>'op' AS op,
         CASE WHEN (j->'before') IS NULL OR json_type(j->'before') = 'NULL' THEN NULL
              ELSE {'id': j->'before'->>'id', 'name': j->'before'->>'name'} END AS before,
         CASE WHEN (j->'after') IS NULL OR json_type(j->'after') = 'NULL' THEN NULL
              ELSE {'id': j->'after'->>'id', 'name': j->'after'->>'name'} END AS after,
         j->'source'->>'file' AS file, (j->'source'->>'pos')::BIGINT AS pos,
         (j->'source'->>'row')::INTEGER AS row,
         (j->'source'->>'snapshot') IS DISTINCT FROM 'false' AS is_snapshot,
         (j->>'ts_ms')::BIGINT AS ts_ms, j->'source'->>'db' AS db, j->'source'->>'table' AS tbl
  FROM (SELECT value::JSON AS j FROM change_feed WHERE value IS NOT NULL)
  WHERE json_type(j) = 'OBJECT' AND j->>'op' IN ('r', 'c', 'u', 'd')
    AND json_type(j->'source') = 'OBJECT'),
t AS (SELECT *, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS id
      FROM e WHERE db = 'ops' AND tbl = 't1')
SELECT DISTINCT ON (file, pos, row, id) op, id, before, after, file, pos, row, is_snapshot, ts_ms
FROM t
"""

CDC_CHANGE_INGEST_SQL = _CHANGES

CDC_CURRENT_TABLE_SQL = f"""
WITH c AS ({_CHANGES}),
l AS (SELECT id, arg_max_null(op, (CASE WHEN is_snapshot THEN 0 ELSE 1 END, file, pos, row)) AS op,
             arg_max_null(after.name, (CASE WHEN is_snapshot THEN 0 ELSE 1 END, file, pos, row)) AS name
      FROM c GROUP BY id)
SELECT id, name FROM l WHERE op <> 'd'
"""

CDC_GROUP_COUNT_SQL = f"""
SELECT name, count(*)::BIGINT AS cnts FROM ({CDC_CURRENT_TABLE_SQL}) GROUP BY name
"""

CDC_ROW_HISTORY_SQL = f"""
WITH c AS (SELECT *, CASE WHEN is_snapshot THEN 0 ELSE 1 END AS phase, op <> 'd' AS live, after.name AS name FROM ({_CHANGES})),
p AS (SELECT *, lag(live) OVER w AS was, lag(name) OVER w AS old FROM c WINDOW w AS (PARTITION BY id ORDER BY phase, file, pos, row)),
e AS (SELECT * FROM p WHERE CASE WHEN live THEN NOT coalesce(was, false) OR old IS DISTINCT FROM name ELSE coalesce(was, false) END),
v AS (SELECT *, sum(live::INTEGER) OVER w AS version, lead(ts_ms) OVER w AS valid_to
      FROM e WINDOW w AS (PARTITION BY id ORDER BY phase, file, pos, row))
SELECT id, version::INTEGER AS version, name, ts_ms AS valid_from, valid_to FROM v WHERE live
"""

CDC_FEED_AUDIT_SQL = f"""
WITH c AS (SELECT *, CASE WHEN is_snapshot THEN 0 ELSE 1 END AS phase, CASE WHEN op <> 'd' THEN after END AS image FROM ({_CHANGES})),
p AS (SELECT *, lag(image) OVER (PARTITION BY id ORDER BY phase, file, pos, row) AS was FROM c),
b AS (SELECT file, count(*)::BIGINT AS changes,
             count(*) FILTER (WHERE op <> 'r' AND ((was IS NULL) <> (before IS NULL) OR was.id IS DISTINCT FROM before.id
                                                   OR was.name IS DISTINCT FROM before.name))::BIGINT AS broken
      FROM p GROUP BY file),
r AS (SELECT j->'source'->>'file' AS file, count(DISTINCT feed_offset)::BIGINT AS records
      FROM (SELECT feed_offset, value::JSON AS j FROM change_feed WHERE value IS NOT NULL)
      WHERE (j->>'op') IN ('r', 'c', 'u', 'd') AND (j->'source'->>'db') = 'ops' AND (j->'source'->>'table') = 't1' GROUP BY 1)
SELECT b.file, records, changes, broken FROM b JOIN r ON b.file IS NOT DISTINCT FROM r.file
"""


def _changes(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Typed changes of ops.t1. Without ``distinct`` a change resent at a later offset stays
    in twice, which the current-table fold tolerates (it picks one row per key)."""
    feed = read_table(spark, data_dir, "change_feed")
    return cdc.change_rows(cdc.decode_events(feed), distinct=distinct)


def cdc_change_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed change rows of ``ops.t1``, invalid records and other tables left out (batch form)."""
    return cdc.cdc_columns(_changes(spark, data_dir))


def cdc_current_table(spark: SparkSession, data_dir: str, view: str = "t1_current") -> DataFrame:
    """The current rows of ``ops.t1``, registered as the SQL view ``view``."""
    cdc.current_table(_changes(spark, data_dir, distinct=False)).createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, name FROM `{view}`")


def cdc_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per name in the current table; emptied groups are gone (batch form)."""
    return cdc.group_count(cdc.current_table(_changes(spark, data_dir, distinct=False)))


def cdc_group_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update of the per-name count in log order, with inserts and deletes of groups."""
    return cdc.group_count_changelog(_changes(spark, data_dir))


def cdc_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each row of ``ops.t1``, with the times from which and until which it held."""
    return cdc.row_versions(_changes(spark, data_dir))


def cdc_feed_audit(spark: SparkSession, data_dir: str, broken_path: str | None = None) -> DataFrame:
    """Per log file: feed records, changes of ``ops.t1``, and changes that contradict the one before, which a feed
    without losses never has.

    The contradicting changes are written to ``broken_path`` (by default a new folder under ``spark.checkpoint.dir``),
    each with the image that the previous change left, so that the rows to read again from the database are known.
    """
    path = broken_path or f"{fresh_dir(spark, 'cdc_feed_audit')}/broken_changes"
    cdc.contradictions(_changes(spark, data_dir)).write.parquet(path)
    events = cdc.decode_events(read_table(spark, data_dir, "change_feed"))
    counts = cdc.changes_per_file(cdc.change_rows(events, distinct=False, keep=["feed_offset"]))
    none = F.lit(0).cast("bigint")
    broken = spark.read.parquet(path).groupBy("file").agg(F.count(F.lit(1)).alias("broken"))
    both = counts.withColumn("broken", none).unionByName(
        broken.select("file", none.alias("records"), none.alias("changes"), "broken"))
    return both.groupBy("file").agg(*[F.sum(c).alias(c) for c in ("records", "changes", "broken")])
