"""Small helpers shared by the corpus operators: lineage cuts and gapless numbering."""

from __future__ import annotations

import ctypes
import pickle
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import fresh_dir

ROWS_PER_CELL = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder (a file or a folder of part files)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread of shared files, not the work
    that made them, and later steps see one fixed result however often they use it.
    """
    path = fresh_dir(df.sparkSession, f"llm/{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """A table written as ``stored`` does, as ``rows``, that is dropped once a later table has taken its place."""

    def __init__(self, df: DataFrame, purpose: str):
        self._spark, self._path = df.sparkSession, fresh_dir(df.sparkSession, f"llm/{purpose}")
        df.write.parquet(self._path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def shipped(spark: SparkSession, value: object) -> Callable[[], object]:
    """A function that gives tasks ``value``, which is broadcast once. It may be of a class of this
    package even where workers have no copy of it. Its size must not depend on the data's."""
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(packed.value)


def tidy(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``function`` over Arrow batches, which gives free memory back to the system when it is done. Spark goes on using
    a task's Python process, and one that kept its largest size would add to that of every later stage."""
    def run(batches):
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
        if trim:
            trim(0)
    return run


def numbered(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str,
             rows: int, rows_per_cell: int = ROWS_PER_CELL) -> DataFrame:
    """Add ``out``: a number from 0, without gaps, for the rows of each value of ``keys``.

    A plain ``row_number`` would sort all rows of a key in one task. Here the rows are dealt
    into cells by a hash of ``order``; each cell is numbered on its own and starts where the
    cells before it end. ``rows`` is the row count of ``df`` (or a bound on it) and sets the
    number of cells. ``df`` must give the same rows when read twice. Rows that tie in all of
    ``order`` are numbered in any order.
    """
    cells = max(1, -(-rows // rows_per_cell))
    dealt = df.withColumn("__cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    before = Window.partitionBy(*keys).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*keys, "__cell").agg(F.count(F.lit(1)).alias("__n"))
              .select(*keys, "__cell", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    inside = Window.partitionBy(*keys, "__cell").orderBy(*order)
    return (dealt.withColumn("__rn", F.row_number().over(inside))
            .join(starts, [*keys, "__cell"])
            .withColumn(out, F.col("__start") + F.col("__rn") - 1)
            .drop("__cell", "__start", "__rn"))
