"""Text files: one row per line, with its file and 1-based line number.

Spark's text reader splits large files across tasks and drops line positions. Line numbers
are rebuilt without a shuffle of the text: within one split the rows keep file order and
``monotonically_increasing_id`` counts them consecutively, and each split's first line
number is the count of lines in the earlier splits of the same file. The split table has
one row per split, so it stays small whatever the data volume; the join back is planned by
Spark (AQE broadcasts it when its measured size allows).

Lines end at ``\\n`` only: carriage returns, tabs and trailing spaces stay in the value,
and an empty line is a row with an empty value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def text_scan(spark: SparkSession, path: str, file_col: str | None = None) -> DataFrame:
    """``(file, line_no, value)`` for every line of the text files under ``path``.

    ``file_col`` names a partition column to report as ``file`` (for folders laid out as
    ``name=<file>/``); by default ``file`` is the file's path.
    """
    schema = "value string" + (f", `{file_col}` string" if file_col else "")
    raw = spark.read.schema(schema).option("lineSep", "\n").text(path)
    rows = raw.select(
        "value", *( [F.col(file_col)] if file_col else []),
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_block_start").alias("__split"),
        F.monotonically_increasing_id().alias("__row"))
    splits = rows.groupBy("__path", "__split").agg(F.count(F.lit(1)).alias("__n"),
                                                   F.min("__row").alias("__first"))
    before = Window.partitionBy("__path").orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("__path", "__split", "__first",
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    numbered = rows.join(starts, ["__path", "__split"])
    line_no = (F.col("__offset") + F.col("__row") - F.col("__first") + 1).cast("int")
    file_out = F.col(file_col) if file_col else F.col("__path")
    return numbered.select(file_out.alias("file"), line_no.alias("line_no"), "value")


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """An endless stream of text lines from a folder that keeps receiving files.

    Files are replayable and taken in arrival order; the checkpoint records which files were
    processed, so a restarted query resumes without losing or repeating lines.
    """
    reader = spark.readStream.schema("value string").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)
