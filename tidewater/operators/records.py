"""Record hygiene: copies delivered twice collapse to one; incomplete readings are set aside."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_records(df: DataFrame, key: str | Sequence[str] = "seq",
                     exact_copies: bool = True) -> DataFrame:
    """One row per record id.

    When copies of a record are exact (the feed resends whole records), a row-level
    ``distinct`` is the same as keeping one row per id, and it plans as a hash aggregate
    with map-side partial de-duplication and no sort. Otherwise (``exact_copies=False``)
    one row per id is kept with a grouped ``first``, which Spark evaluates with a sort-based
    aggregate for text columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    if exact_copies or not others:
        return df.distinct()
    agg = df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in others])
    return agg.select(*df.columns)


def non_null(*columns: str) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_readings(readings: DataFrame, required: Sequence[str] = ("id", "ts", "vc"),
                      key: str = "seq", columns: Sequence[str] = ("seq", "id", "ts", "vc")) -> DataFrame:
    """Readings with all ``required`` fields present, one per ``key``, with ``columns``.

    The filter and the projection run before the de-duplication, so the scan reads only
    the needed columns and fewer rows shuffle.
    """
    return distinct_records(readings.where(non_null(*required)).select(*columns), key)
