"""A keyed table that a stream changes a little at a time.

A micro-batch writes only its own changes: run ``run=<b>-<b+1>``, split into buckets by a hash of the key.
Readers merge all runs by key, with an aggregate for each column: a sum for counts, the value at the largest
position for rows of a database, an "or" for bitmaps. After every ``FAN`` runs these are merged into one,
after as many of those again, so a change is rewritten once for each power of ``FAN`` and the runs stay few.

* A replayed micro-batch replaces its own run, so nothing is counted twice; a run counts once its write has
  committed (Spark's ``_SUCCESS`` marker).
* ``read(before=b)`` gives the table as micro-batch ``b`` found it. Merged runs are therefore kept until the next
  micro-batch, when the one that merged them can no longer be replayed.
* ``read(touching=rows)`` opens only the buckets of the keys in ``rows``.
* Only runs that this object wrote itself are ever deleted; those of earlier processes stay, unread.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.prefix import spread

FAN = 8
BUCKET = "__bucket"


@dataclass
class KeyedTable:
    """``schema`` (DDL) lists all columns, ``keys`` those that name a row. ``merge`` gives, for every other
    column, the SQL aggregate that folds its values over the runs. Keys may be null. ``buckets`` must stay as it
    is for the life of a table."""

    root: str
    schema: str
    keys: Sequence[str]
    merge: Mapping[str, str]
    buckets: int = 8
    _written: set[str] = field(default_factory=set)
    _merged: list[tuple[int, str]] = field(default_factory=list)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _files(self, spark: SparkSession):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        return path, path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _runs(self, spark: SparkSession, first: int, last: int, below: int = 1 << 62) -> list[str]:
        """The longest committed runs, of fewer than ``below`` micro-batches, that cover those from ``first`` to
        before ``last``."""
        path, fs = self._files(spark)
        if not fs.exists(path(self.root)):
            return []
        found = []
        for status in fs.listStatus(path(self.root)):
            name = status.getPath().getName()
            if name.startswith("run="):
                a, b = map(int, name[4:].split("-"))
                if first <= a and b <= last and b - a < below and fs.exists(path(status.getPath(), "_SUCCESS")):
                    found.append((a, -b, f"{self.root}/{name}"))
        out, at = [], first
        for a, b, run in sorted(found):
            if a >= at:
                out.append(run)
                at = -b
        return out

    def _read(self, spark: SparkSession, runs: list[str]) -> DataFrame:
        if not runs:
            return spark.createDataFrame([], f"{self.schema}, {BUCKET} int")
        return spark.read.option("basePath", self.root).schema(f"{self.schema}, {BUCKET} int").parquet(*runs)

    def _folded(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*(F.expr(how).alias(c) for c, how in self.merge.items()))

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        run = f"{self.root}/run={first}-{last}"
        # A bucket may hold most of a large micro-batch, so it is cut into several files rather than sorted by one task.
        (rows.withColumn(BUCKET, self._bucket()).hint("rebalance", F.col(BUCKET)).write.mode("overwrite")
         .partitionBy(BUCKET).parquet(run))
        self._written.add(run)

    def put(self, changes: DataFrame, batch_id: int, folded: bool = False) -> None:
        """Add the changes of a micro-batch. Every micro-batch must put some, if only an empty table. ``folded`` says that
        they have one row for each key already."""
        spark = changes.sparkSession
        path, fs = self._files(spark)
        for batch, run in [x for x in self._merged if x[0] < batch_id]:
            fs.delete(path(run), True)
            self._written.discard(run)
            self._merged.remove((batch, run))
        self._write(changes if folded else self._folded(changes), batch_id, batch_id + 1)
        size = FAN
        while (batch_id + 1) % size == 0:
            runs = self._runs(spark, batch_id + 1 - size, batch_id + 1, size)
            self._write(self._folded(self._read(spark, runs)), batch_id + 1 - size, batch_id + 1)
            self._merged += [(batch_id, run) for run in runs if run in self._written]
            size *= FAN

    def changes(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What micro-batch ``batch_id`` has put, while it is being processed."""
        return self._read(spark, [f"{self.root}/run={batch_id}-{batch_id + 1}"])

    def read(self, spark: SparkSession, before: int | None = None, touching: DataFrame | None = None,
             where: Column | None = None) -> DataFrame:
        """One row for each key, as of all micro-batches or those below ``before``; with ``touching``, only
        for the keys in its rows. ``where`` selects among the stored changes, not the merged rows."""
        runs = self._runs(spark, 0, 1 << 62 if before is None else before)
        rows = self._read(spark, runs)
        if where is None and touching is None:
            rows = spread(rows, rows.count(), self.keys)  # the whole table: tasks follow its size
        if where is not None:
            rows = rows.where(where)
        if touching is not None and runs:
            keys = touching.select(*self.keys).distinct()
            found = [r[0] for r in keys.select(self._bucket()).distinct().collect()]
            same = F.lit(True)
            for c in self.keys:
                same = same & F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}"))
            rows = rows.where(F.col(BUCKET).isin(found)).alias("r").join(keys.alias("k"), same, "left_semi")
        return self._folded(rows)
