"""Approximate aggregates in bounded memory, all mergeable (partial aggregation first)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, lg_k: int = 14,
                    out: str = "approx") -> DataFrame:
    """HLL estimate of the distinct values of ``column`` per group.

    ``lg_k = 14`` gives a relative standard error near 0.8%; small groups are counted
    exactly by the sketch's list mode. Sketches merge across partitions, so a group's
    memory stays at ``2^lg_k`` registers whatever its size.
    """
    marked = F.concat(F.lit("="), F.col(column).cast("string"))  # the sketch skips empty strings
    agg = df.groupBy(*keys).agg(F.hll_sketch_agg(marked, lg_k).alias("__sk"))
    return agg.select(*keys, F.hll_sketch_estimate("__sk").cast("double").alias(out))


def approx_quantiles(df: DataFrame, keys: Sequence[str], column: str,
                     quantiles: Sequence[float], names: Sequence[str],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group, the exact row count ``n`` and approximate quantiles of ``column``.

    ``percentile_approx`` returns values of the column with a rank error of at most
    ``n / accuracy`` (0.01% by default) and merges across partitions.
    """
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(column), list(quantiles), accuracy).alias("__q"))
    return agg.select(*keys, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(names)])
