"""Level series by event time: spikes against their neighbours, alarm spells, and the level of the whole network.

A sensor's readings are taken by ``ts``, those with equal ``ts`` by ``seq``. Busy sensors are cut into blocks of event time,
so no task sorts all the readings of one sensor. Input rows are complete readings (``seq``, ``id``, ``ts``, ``vc``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.prefix import DEFAULT_ROWS_PER_BLOCK, lazy_block_of, lazy_time_width, ordered_prefix

ORDER = ["ts", "seq"]
MINUTE_MS = 60_000


def _in_blocks(readings: DataFrame, rows_per_block: int) -> DataFrame:
    return readings.withColumn("__blk", lazy_block_of("ts", lazy_time_width(readings, "ts", rows_per_block)))


def with_neighbours(readings: DataFrame, reach: int, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add ``around``: the levels of the ``reach`` readings before and after each reading of a sensor, null where there is none.

    Most readings find their neighbours in their own block. The first and last ``reach`` rows of the blocks look once more
    among themselves: whatever lies next to them in another block is one of these rows too.
    """
    steps = [k for k in range(-reach, reach + 1) if k]
    names = [f"__at{i}" for i in range(len(steps))]

    def look(*keys: str) -> list[Column]:
        series = Window.partitionBy(*keys).orderBy(*ORDER)
        return [F.lead("vc", k).over(series) for k in steps]

    blocks = _in_blocks(readings, rows_per_block)
    found = blocks.select("*", *[c.alias(n) for c, n in zip(look("id", "__blk"), names)])
    at_edge = F.lit(False)
    for name in names:
        at_edge = at_edge | F.col(name).isNull()
    edges = found.where(at_edge).withColumns({n: F.coalesce(n, c) for c, n in zip(look("id"), names)})
    return found.where(~at_edge).unionByName(edges).select(*readings.columns, F.array(*names).alias("around"))


def despike(readings: DataFrame, limit: int, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Add ``is_spike`` and ``clean_vc``: a level over ``limit`` away from the median of itself and two readings on either
    side is a spike, and that median takes its place. Readings without two on either side stay as they are."""
    rows = with_neighbours(readings, 2, rows_per_block)
    whole = ~F.exists("around", lambda x: x.isNull())
    median = F.get(F.sort_array(F.concat("around", F.array("vc"))), 2)
    rows = rows.withColumn("__median", F.when(whole, median))
    spike = F.coalesce(F.abs(F.col("vc").cast("bigint") - F.col("__median")) > limit, F.lit(False))
    return rows.withColumn("is_spike", spike).select(
        *readings.columns, "is_spike", F.when(F.col("is_spike"), F.col("__median")).otherwise(F.col("vc")).alias("clean_vc"))


def alarm_spells(readings: DataFrame, alarm: int, all_clear: int, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """One row per spell from a level of at least ``alarm`` until the next below ``all_clear``; ``alarm_end`` is null while it lasts.

    Only levels outside the two marks switch an alarm, so the last such level before a reading tells whether one is on.
    """
    high, low = F.col("vc") >= alarm, F.col("vc") < all_clear
    switch = F.when(high | low, F.struct(*ORDER, high.alias("on")))
    rows = _in_blocks(readings, rows_per_block).withColumn("__switch", switch)
    rows = ordered_prefix(rows, "__switch", ORDER, "__last", keys=["id"], inclusive=False, blocks=["__blk"])
    was_on = F.coalesce(F.col("__last.on"), F.lit(False))
    rows = rows.where(was_on | high).withColumn("__start", F.when(high & ~was_on, F.struct(*ORDER))).drop("__switch", "__last")
    rows = ordered_prefix(rows, "__start", ORDER, "__alarm", keys=["id"], blocks=["__blk"])
    spells = rows.groupBy("id", "__alarm").agg(F.max(F.when(low, F.col("ts"))).alias("alarm_end"),
                                               F.count(F.when(~low, 1)).alias("readings"), F.max(F.when(~low, F.col("vc"))).alias("peak"))
    return spells.select(F.col("__alarm.seq").alias("start_seq"), "id", F.col("__alarm.ts").alias("alarm_start"),
                         "alarm_end", "readings", "peak")


def network_level(readings: DataFrame, hold_minutes: int = 10) -> DataFrame:
    """Per full minute, how many sensors report and the sum and mean of their latest levels; a level holds for ``hold_minutes``.

    Readings fold to one level per sensor and minute before anything else, so copies and busy sensors cost no more than others.
    """
    ahead = F.pmod(F.lit(MINUTE_MS) - F.pmod("ts", F.lit(MINUTE_MS)), F.lit(MINUTE_MS))
    levels = (readings.withColumn("minute_ms", F.try_add("ts", ahead)).where("minute_ms IS NOT NULL")
              .groupBy("id", "minute_ms").agg(F.max_by("vc", F.struct(*ORDER)).alias("vc")))
    following = F.lead("minute_ms").over(Window.partitionBy("id").orderBy("minute_ms"))
    until_next = F.try_subtract(following, F.col("minute_ms")) / MINUTE_MS
    held = levels.withColumn("__held", F.least(F.lit(hold_minutes), F.coalesce(until_next, F.lit(hold_minutes))).cast("int"))
    each = held.select("vc", "minute_ms", F.explode(F.sequence(F.lit(0), F.col("__held") - 1)).alias("__k"))
    each = each.select(F.try_add("minute_ms", F.col("__k").cast("bigint") * MINUTE_MS).alias("minute_ms"), "vc").where("minute_ms IS NOT NULL")
    sums = each.groupBy("minute_ms").agg(F.count(F.lit(1)).alias("sensors"), F.sum(F.col("vc").cast("bigint")).alias("total"))
    return sums.withColumn("mean_level", F.col("total").cast("double") / F.col("sensors"))


def _window_number(ts: str, size: int) -> Column:
    """Which window of ``size`` holds ``ts``, rounded down for times before 1970 too."""
    return F.expr(f"{ts} div {size} - if({ts} % {size} < 0, 1, 0)")


def reconcile_feeds(lines: DataFrame, readings: DataFrame, window_s: int = 10) -> DataFrame:
    """Per sensor, the event-time windows in which two feeds agree in number and sum of levels, differ, or only one has data.

    ``lines`` carry ``ts`` in seconds, ``readings`` in milliseconds. Both sides go into one grouped fold instead of a join, so
    a busy sensor is folded before the shuffle. Each record must come once.
    """
    def side(rows: DataFrame, size: int, is_line: bool) -> DataFrame:
        return rows.select("id", _window_number("ts", size).alias("w"), F.col("vc").cast("bigint").alias("vc"), F.lit(is_line).alias("is_line"))

    is_line = F.col("is_line")
    windows = side(lines, window_s, True).unionByName(side(readings, window_s * 1000, False)).groupBy("id", "w").agg(
        F.count(F.when(is_line, 1)).alias("n_lines"), F.count(F.when(~is_line, 1)).alias("n_readings"),
        F.sum(F.when(is_line, F.col("vc")).otherwise(-F.col("vc"))).alias("gap"))
    both = (F.col("n_lines") > 0) & (F.col("n_readings") > 0)
    same = (F.col("n_lines") == F.col("n_readings")) & (F.col("gap") == 0)
    return windows.groupBy("id").agg(
        F.count_if(both & same).alias("same"), F.count_if(both & ~same).alias("different"),
        F.count_if(F.col("n_readings") == 0).alias("only_lines"), F.count_if(F.col("n_lines") == 0).alias("only_readings"))
