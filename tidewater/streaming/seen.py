"""Dropping records that a stream delivers again, however much later.

The ids seen are kept as intervals without a gap, in a keyed table: what is stored grows with the gaps between ids, not
with the records, and lies in files, not in memory. A micro-batch looks only at intervals that overlap the range of its
own ids. Record ids are arrival positions, so for new records that is next to nothing, by the files' statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewater.streaming.keyed_table import KeyedTable

#: Intervals are cut at multiples of this, so that ids and intervals can be joined by the range they lie in.
RANGE = 1 << 16


class SeenIds:
    """The ids of whole-number column ``key`` that a stream has delivered so far, kept under ``root``."""

    def __init__(self, root: str, key: str = "seq"):
        self.key = key
        self.table = KeyedTable(root, "range bigint, first bigint, last bigint", ["range", "first"], {"last": "max(last)"})

    def _range(self) -> Column:
        return F.floor(F.col(self.key) / F.lit(float(RANGE))).cast("long")

    def _one_each(self, rows: DataFrame, place: WindowSpec) -> DataFrame:
        """One row for each id, with the range it lies in as ``__range``, and all rows without an id. Those are spread over
        numbers of their own; they sort before any id that shares one, so they hide none."""
        key, below = F.col(self.key), F.col("__below")
        ranged = rows.withColumn("__range", F.coalesce(self._range(), F.monotonically_increasing_id()))
        first = key.isNull() | below.isNull() | (below < key)
        return ranged.withColumn("__below", F.lag(key).over(place)).where(first).drop("__below")

    def _intervals(self, ids: DataFrame, place: WindowSpec) -> DataFrame:
        """``range``, ``first`` and ``last`` of every interval without a gap among ``ids``, which has each id once. Only the
        ids beside a gap are looked at further, in the order they are sorted in already, so a task gathers no groups."""
        key = F.col(self.key)
        near = ids.withColumns({"below": F.lag(key).over(place), "above": F.lead(key).over(place)})
        beside = near.select("__range", self.key, F.coalesce(key - F.col("below") > 1, F.lit(True)).alias("starts"),
                             F.coalesce(F.col("above") - key > 1, F.lit(True)).alias("ends")).where("starts OR ends")
        last = F.when(F.col("ends"), key).otherwise(F.lead(key).over(place))
        return beside.withColumn("last", last).where("starts").select(F.col("__range").alias("range"), key.alias("first"), "last")

    def new(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One row for each id of ``batch`` that no earlier micro-batch had, and note the ids. Rows without an id are
        all kept. A replayed micro-batch gets the same rows again."""
        spark, key = batch.sparkSession, F.col(self.key)
        place = Window.partitionBy("__range").orderBy(self.key)
        ids = batch.select(key.cast("bigint").alias(self.key)).where(key.isNotNull())
        self.table.put(self._intervals(self._one_each(ids, place), place), batch_id, folded=True)
        once = self._one_each(batch, place)
        if batch_id:
            # From what was just noted, as the micro-batch itself would be computed once more.
            span = self.table.changes(spark, batch_id).agg(F.min("first").alias("lo"), F.max("last").alias("hi")).first()
            earlier = self.table.read(spark, batch_id, where=F.lit(False) if span["lo"] is None else
                                      (F.col("last") >= span["lo"]) & (F.col("first") <= span["hi"])).alias("earlier")
            known = (F.col("__range") == F.col("earlier.range")) & key.between(F.col("earlier.first"), F.col("earlier.last"))
            once = once.join(earlier, known, "left_anti")
        return once.drop("__range")
