"""Folds with a user's binary function, for logic no built-in aggregate expresses.

Prefer a built-in aggregate (``sum``, ``max``, ``max_by``...) when one exists: it stays in
the JVM and is pre-folded map-side. These helpers take an associative Python function
``fn(a, b) -> value`` and keep every Python group bounded:

* ``reduce_by_key`` folds each partition's rows per key first (``mapInPandas``), so the
  final per-key fold sees at most one partial per input partition, however hot the key.
* ``running_reduce`` emits, for every row, the fold of its key's values so far in arrival
  order. Rows are cut into blocks of the order column; each (key, block) is folded and
  scanned separately, and the carry from earlier blocks is folded over the block table.
  A key's first row passes through unchanged.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidewater.operators.prefix import DEFAULT_ROWS_PER_BLOCK, lazy_block_of, lazy_width

Fn = Callable[[object, object], object]


def _schema(df: DataFrame, keys: Sequence[str], out: str, out_type: T.DataType,
            extra: Sequence[str] = ()) -> T.StructType:
    fields = [df.schema[k] for k in keys] + [df.schema[c] for c in extra]
    return T.StructType(fields + [T.StructField(out, out_type, True)])


def partial_reduce(df: DataFrame, keys: Sequence[str], value: str, fn: Fn,
                   out: str = "reduced", out_type: T.DataType | None = None) -> DataFrame:
    """Per input partition, one ``(keys..., out)`` row per key: ``fn`` folded over the
    partition's values of that key. No shuffle."""
    keys = list(keys)
    out_type = out_type or df.schema[value].dataType
    partial_schema = _schema(df, keys, out, out_type)

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for batch in batches:
            for key, vals in batch.groupby(keys, dropna=False, sort=False)[value]:
                folded = functools.reduce(fn, vals.tolist())
                acc[key] = fn(acc[key], folded) if key in acc else folded
        rows = [(*(k if isinstance(k, tuple) else (k,)), v) for k, v in acc.items()]
        yield pd.DataFrame(rows, columns=[*keys, out])

    return df.select(*keys, value).mapInPandas(partials, partial_schema)


def reduce_by_key(df: DataFrame, keys: Sequence[str], value: str, fn: Fn,
                  out: str = "reduced", out_type: T.DataType | None = None) -> DataFrame:
    """``(keys..., out)``: ``fn`` folded over each key's values (order not defined)."""
    keys = list(keys)
    stage = partial_reduce(df, keys, value, fn, out, out_type)

    def final(group: pd.DataFrame) -> pd.DataFrame:
        folded = functools.reduce(fn, group[out].tolist())
        return group.head(1).assign(**{out: [folded]})[[*keys, out]]

    return stage.groupBy(*keys).applyInPandas(final, stage.schema)


def running_reduce(df: DataFrame, keys: Sequence[str], value: str, order: str, fn: Fn,
                   out: str = "running", out_type: T.DataType | None = None,
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Every row plus ``out``: ``fn`` folded over its key's values up to and including it,
    in ``order``. ``order`` must be integral and identify rows within a key."""
    keys = list(keys)
    out_type = out_type or df.schema[value].dataType
    width = lazy_width(df, order, rows_per_block,
                       int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
    part = df.withColumn("__blk", lazy_block_of(order, width))

    block_schema = T.StructType([*(df.schema[k] for k in keys), T.StructField("__blk", T.LongType()),
                                 T.StructField("__fold", out_type, True)])

    def fold_block(group: pd.DataFrame) -> pd.DataFrame:
        ordered = group.sort_values(order, kind="stable")
        folded = functools.reduce(fn, ordered[value].tolist())
        return ordered.head(1)[[*keys, "__blk"]].assign(__fold=[folded])

    blocks = part.groupBy(*keys, "__blk").applyInPandas(fold_block, block_schema)

    carry_schema = T.StructType([*(df.schema[k] for k in keys), T.StructField("__blk", T.LongType()),
                                 T.StructField("__carry", out_type, True)])

    def carry(group: pd.DataFrame) -> pd.DataFrame:
        ordered = group.sort_values("__blk", kind="stable")
        carried, acc = [], None
        for v in ordered["__fold"].tolist():
            carried.append(acc)
            acc = v if acc is None else fn(acc, v)
        return ordered[[*keys, "__blk"]].assign(__carry=carried)

    carries = blocks.groupBy(*keys).applyInPandas(carry, carry_schema)
    joined = part.join(carries, [*keys, "__blk"], "left")
    result_schema = T.StructType([*df.schema.fields, T.StructField(out, out_type, True)])
    columns = df.columns

    def scan(group: pd.DataFrame) -> pd.DataFrame:
        ordered = group.sort_values(order, kind="stable")
        acc = ordered["__carry"].iloc[0]
        acc = None if pd.isna(acc) else acc
        running = []
        for v in ordered[value].tolist():
            acc = v if acc is None else fn(acc, v)
            running.append(acc)
        return ordered[columns].assign(**{out: running})

    return joined.groupBy(*keys, "__blk").applyInPandas(scan, result_schema)

