"""Parquet tables with explicit schemas, read in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema.

    Columns are selected by name so the scan prunes to what the plan uses and nullable
    flags follow the declared schema.
    """
    schema = TABLES[name]
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


#: Input of a micro-batch for each core: four tasks of Spark's default split size.
BYTES_PER_CORE = 512 << 20


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Read the parquet files of table ``name`` in a folder as a stream, with its declared schema.

    ``glob`` (default ``<name>*.parquet``) says which entries of the folder belong to the
    table; each may be a file or a folder of part files. Files are taken in arrival
    (modification) order. A micro-batch takes ``max_files_per_trigger`` of them or, by default,
    as many bytes as keep all of the cluster's cores busy for a few tasks each.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_CORE * spark.sparkContext.defaultParallelism)
    return reader.parquet(f"{folder}/{glob or f'{name}*.parquet'}")


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """A database table read in parallel over ``partitions`` ranges of ``partition_column``
    (a single connection without one)."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions,
                               properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})
