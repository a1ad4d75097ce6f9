"""Change-data-capture: typed change rows, current table, grouped counts and their changelog.

A change event carries ``op`` (``r`` snapshot read, ``c`` create, ``u`` update, ``d``
delete), ``before``/``after`` row images and a ``source`` block with the log position
``(file, pos, row)``. Changes of one key apply in log order: snapshot rows first, then by
``file`` as text, ``pos``, ``row``. ``ts_ms`` is not an order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.prefix import ordered_prefix
from tidewater.operators.records import distinct_records
from tidewater.schemas import CHANGE_EVENT

CHANGE_COLUMNS = ("op", "id", "before", "after", "file", "pos", "row", "is_snapshot", "ts_ms")


def decode_events(feed: DataFrame, value: str = "value") -> DataFrame:
    """Parse JSON change events with an explicit schema; add ``valid``.

    A record is valid when it is a JSON object with ``op`` in ``r, c, u, d`` and a
    ``source`` object. Null values (tombstones after deletes) are not events at all.
    """
    ev = feed.where(F.col(value).isNotNull()) \
        .withColumn("__ev", F.from_json(F.col(value), CHANGE_EVENT))
    valid = (F.col("__ev").isNotNull() & F.col("__ev.op").isin("r", "c", "u", "d")
             & F.col("__ev.source").isNotNull())
    return ev.withColumn("valid", F.coalesce(valid, F.lit(False)))


def change_rows(events: DataFrame, db: str = "ops", table: str = "t1",
                distinct: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Typed change rows of table ``db.table``, one per change, with the feed's ``keep`` columns.

    ``id`` is the after image's key, or the before image's for a delete. Events equal in
    ``(file, pos, row, id)`` are one change delivered more than once.
    """
    ev = events.where(F.col("valid") & (F.col("__ev.source.db") == db)
                      & (F.col("__ev.source.table") == table))
    rows = ev.select(
        *keep, F.col("__ev.op").alias("op"),
        F.when(F.col("__ev.op") == "d", F.col("__ev.before.id"))
         .otherwise(F.col("__ev.after.id")).alias("id"),
        F.col("__ev.before").alias("before"), F.col("__ev.after").alias("after"),
        F.col("__ev.source.file").alias("file"), F.col("__ev.source.pos").alias("pos"),
        F.col("__ev.source.row").alias("row"),
        (~F.col("__ev.source.snapshot").eqNullSafe(F.lit("false"))).alias("is_snapshot"),
        F.col("__ev.ts_ms").alias("ts_ms"))
    if not distinct:
        return rows
    return distinct_records(rows, ["file", "pos", "row", "id"], exact_copies=False)


def log_order() -> Column:
    """Sort key of a change in the log: snapshot rows first, then file, pos, row."""
    return F.struct(F.when(F.col("is_snapshot"), 0).otherwise(1).alias("phase"),
                    F.col("file"), F.col("pos"), F.col("row"))


def current_table(changes: DataFrame, key: str = "id") -> DataFrame:
    """``(id, name)`` of every key whose last change in log order is not a delete.

    ``max_by`` over the log-order struct is a partial aggregate: each key's changes are
    folded map-side before the shuffle. A change delivered twice ties with itself, so the
    changes need not be de-duplicated first.
    """
    last = changes.groupBy(key).agg(
        F.max_by(F.struct("op", F.col("after.name").alias("name")), log_order()).alias("last"))
    return last.where(F.col("last.op") != "d").select(key, F.col("last.name").alias("name"))


def group_count(current: DataFrame, by: str = "name") -> DataFrame:
    """Rows per ``by`` value of the current table; a null value is its own group."""
    return current.groupBy(by).agg(F.count(F.lit(1)).alias("cnts"))


def signed_changes(changes: DataFrame, by: str = "name", key: str = "id") -> DataFrame:
    """Retractions and insertions per change: ``(-1, old value)`` for the row it replaces
    and ``(+1, new value)`` for the row it leaves, taken from the key's previous change (not
    from the event's before image, so repeated or partial before images cannot skew counts).
    A change that keeps the value emits nothing.
    """
    w = Window.partitionBy(key).orderBy(log_order())
    prev = (changes.withColumn("__new", F.col("after")[by])
            .withColumn("__prev_op", F.lag("op").over(w))
            .withColumn("__old", F.lag(F.col("after")[by]).over(w)))
    had = F.col("__prev_op").isNotNull() & (F.col("__prev_op") != "d")
    has = F.col("op") != "d"
    same = had & has & F.col("__old").eqNullSafe(F.col("__new"))
    out = F.filter(F.array(
        F.when(had & ~same, F.struct(F.col("__old").alias(by), F.lit(-1).alias("weight"))),
        F.when(has & ~same, F.struct(F.col("__new").alias(by), F.lit(1).alias("weight")))),
        lambda x: x.isNotNull())
    return prev.select("id", "is_snapshot", "file", "pos", "row", F.explode(out).alias("__w")) \
        .select("id", "is_snapshot", "file", "pos", "row", f"__w.{by}", "__w.weight")


def group_count_changelog(changes: DataFrame, by: str = "name",
                          rows_per_block: int | None = None) -> DataFrame:
    """The stream of updates to the per-``by`` count, in log order.

    One row per change that moves a group: the log position, ``by``, ``cnts`` after the
    change and ``kind`` (``insert`` when a group appears, ``update``, or ``delete`` when it
    empties). The snapshot is folded to one update per group. The running count per group
    is an ordered prefix scan whose blocks are the log's files, so a popular group's history
    is spread over many tasks.
    """
    signed = signed_changes(changes, by)
    snap = (signed.where("is_snapshot").groupBy(by)
            .agg(F.sum("weight").alias("weight"), F.min("file").alias("file"),
                 F.min("pos").alias("pos"), F.min("row").alias("row"))
            .select(F.lit(None).cast("string").alias("id"), F.lit(0).alias("phase"),
                    "file", "pos", "row", by, F.col("weight").cast("int").alias("weight")))
    later = signed.where(~F.col("is_snapshot")).select(
        "id", F.lit(1).alias("phase"), "file", "pos", "row", by, "weight")
    steps = snap.unionByName(later).withColumn("__grp", F.coalesce(F.col(by), F.lit(""))) \
        .withColumn("__isnull", F.col(by).isNull())
    counted = ordered_prefix(steps, "weight", ["phase", "file", "pos", "row", "id"], "cnts",
                             op="sum", keys=["__grp", "__isnull"], inclusive=True,
                             blocks=["phase", "file"],
                             **({} if rows_per_block is None else {"rows_per_block": rows_per_block}))
    kind = (F.when(F.col("cnts") == 0, F.lit("delete"))
            .when(F.col("cnts") == F.col("weight"), F.lit("insert")).otherwise(F.lit("update")))
    return counted.select("file", "pos", "row", "id", by, F.col("cnts").cast("bigint"),
                          kind.alias("kind"))


def row_versions(changes: DataFrame, name: str = "name", key: str = "id") -> DataFrame:
    """The history of every row: ``id``, ``version`` (from 1), ``name``, ``valid_from`` and ``valid_to`` (null while it holds).

    A change opens a version unless the open one has the same name; a new version or a delete ends the one before. The times
    are the changes' ``ts_ms``. All three looks at a row's past are scans cut at the log's files, so a row that changes
    all the time is spread over tasks.
    """
    place = ["phase", "file", "pos", "row"]
    group = ["__key", "__null"]
    steps = changes.select(F.when(F.col("is_snapshot"), 0).otherwise(1).alias("phase"), "file", "pos", "row", F.col(key).alias("id"),
                           F.coalesce(key, F.lit("")).alias("__key"), F.col(key).isNull().alias("__null"),
                           (F.col("op") != "d").alias("live"), F.col("after")[name].alias("name"), "ts_ms")
    steps = steps.withColumn("__this", F.struct(*place, "live", "name"))
    steps = ordered_prefix(steps, "__this", place, "__last", keys=group, inclusive=False, blocks=["phase", "file"])
    was = F.coalesce(F.col("__last.live"), F.lit(False))
    opens = F.col("live") & ~(was & F.col("__last.name").eqNullSafe(F.col("name")))
    events = steps.withColumns({"opens": opens.cast("int"), "ends": was & (opens | ~F.col("live"))}).where("opens = 1 OR ends").drop("__this", "__last")
    events = ordered_prefix(events, "opens", place, "version", op="sum", keys=group, blocks=["phase", "file"])
    ends = events.where("ends").select(*group, (F.col("version") - F.col("opens")).alias("version"), F.col("ts_ms").alias("valid_to"))
    return (events.where("opens = 1").join(ends, [*group, "version"], "left")
            .select("id", F.col("version").cast("int"), "name", F.col("ts_ms").alias("valid_from"), "valid_to"))


def contradictions(changes: DataFrame, key: str = "id", name: str = "name") -> DataFrame:
    """The changes whose before image is not what the row's previous change left, with that image as ``left``
    (null: no row). Snapshot reads contradict nothing. A lost change shows up here at the next change of its row.

    The look at the previous change is a scan cut at the log's files, so a row that changes all the time is spread over tasks.
    """
    place = ["phase", "file", "pos", "row"]
    steps = changes.withColumns({
        "phase": F.when(F.col("is_snapshot"), 0).otherwise(1), "__key": F.coalesce(key, F.lit("")), "__null": F.col(key).isNull()})
    steps = steps.withColumn("__this", F.struct(*place, F.when(F.col("op") != "d", F.col("after")).alias("image")))
    steps = ordered_prefix(steps, "__this", place, "__last", keys=["__key", "__null"], inclusive=False, blocks=["phase", "file"])
    left, before = F.col("__last.image"), F.col("before")
    same = (left.isNull() == before.isNull()) & left[key].eqNullSafe(before[key]) & left[name].eqNullSafe(before[name])
    return steps.where((F.col("op") != "r") & ~same).select(*changes.columns, left.alias("left"))


def changes_per_file(rows: DataFrame, record: str = "feed_offset") -> DataFrame:
    """``(file, records, changes)``: the feed records that hold changes of each log file, resent ones included, and the changes."""
    each = rows.groupBy("file", "pos", "row", "id").agg(F.count_distinct(record).alias("records"))
    return each.groupBy("file").agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("changes"))


def cdc_columns(rows: DataFrame, columns: Sequence[str] = CHANGE_COLUMNS) -> DataFrame:
    return rows.select(*columns)


def snapshot_as_changes(table_rows: DataFrame, key: str = "id", name: str = "name",
                        file: str = "", pos: int = 0) -> DataFrame:
    """A table read in full (for example with ``spark.read.jdbc``) as snapshot change rows:
    ``op = 'r'``, the row as the after image, all at one log position ahead of the changes.
    ``unionByName`` with ``change_rows`` gives the snapshot-then-changes feed."""
    image = F.struct(F.col(key).cast("string").alias("id"), F.col(name).cast("string").alias("name"))
    return table_rows.select(
        F.lit("r").alias("op"), F.col(key).cast("string").alias("id"),
        F.lit(None).cast("struct<id:string,name:string>").alias("before"), image.alias("after"),
        F.lit(file).alias("file"), F.lit(pos).cast("bigint").alias("pos"),
        F.lit(0).alias("row"), F.lit(True).alias("is_snapshot"),
        F.lit(None).cast("bigint").alias("ts_ms"))
