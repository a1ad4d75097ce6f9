"""Ordered prefix aggregates ("so far, in arrival order") without a single-task bottleneck.

A running aggregate written as ``agg(v) OVER (PARTITION BY key ORDER BY seq)`` sorts every
row of a key in one task: one hot sensor, one of four feeds, or the stream-wide watermark
(no key at all) would put a large share of the data on one executor. Instead the order
column is cut into contiguous blocks and the scan runs in two levels:

1. ``groupBy(key, block)`` folds each block to one value (partial aggregation; small).
2. A window over that block table gives each block the fold of all earlier blocks of its
   key (the carry). It holds one row per (key, block), so even a key with a third of the
   data has only ``rows / rows_per_block`` entries here.
3. A window partitioned by ``(key, block)`` scans inside each block, and the carry is joined
   on ``(key, block)``. The join reuses the window's hash partitioning, so only the small
   carry table moves; AQE may broadcast it when its measured size is small.

The only full shuffle is the one that clusters rows by ``(key, block)``; no task ever holds
more than one block of one key. The block width comes from the order column's range and
row count, as a scalar subquery that Spark evaluates once per plan (``lazy_width``), so
blocks hold about ``rows_per_block`` rows whatever the column's values look like (arrival
positions can be sparse and far from zero).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BLOCK = 1 << 18
MAX_BLOCKS = 1 << 22

#: Rows that one task sorts, where the number of rows is known.
ROWS_PER_TASK = 1 << 19

_BLOCK = "__blk"
_CARRY = "__carry"
_WITHIN = "__within"


def span_of(df: DataFrame, column: str) -> tuple[int | None, int | None, int]:
    """(min, max, row count) of ``column``: one small aggregate whose result is three numbers."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"),
                 F.count(F.lit(1)).alias("n")).first()
    return row["lo"], row["hi"], int(row["n"])


def block_width(span: tuple[int | None, int | None, int], rows_per_block: int,
                min_blocks: int = 1) -> int:
    """Width of one block of the order column so that blocks hold about ``rows_per_block`` rows."""
    lo, hi, n = span
    if lo is None or hi is None:
        return 1
    blocks = min(MAX_BLOCKS, max(min_blocks, math.ceil(n / max(1, rows_per_block))))
    return max(1, math.ceil((int(hi) - int(lo) + 1) / blocks))


def spread(df: DataFrame, rows: int, by: Sequence[str]) -> DataFrame:
    """``df``, of about ``rows`` rows, clustered by the columns ``by`` in as many partitions as keep a task's share bounded.
    Where the session's own number of shuffle partitions does, ``df`` is left as it is."""
    wanted = math.ceil(rows / ROWS_PER_TASK)
    if wanted <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")):
        return df
    return df.repartition(wanted, *by)


def lazy_width(source: DataFrame, column: str, rows_per_block: int, min_blocks: int = 1) -> Column:
    """The block width of ``column`` as a scalar subquery over ``source``: the same rule as
    ``block_width``, evaluated once when the plan runs instead of by a separate job."""
    lo, hi, n = F.min(column), F.max(column), F.count(F.lit(1))
    blocks = F.least(F.lit(MAX_BLOCKS), F.greatest(F.lit(min_blocks),
                                                   F.ceil(n / F.lit(max(1, rows_per_block)))))
    width = F.greatest(F.lit(1), F.ceil((hi.cast("double") - lo.cast("double") + 1) / blocks))
    return source.agg(F.coalesce(width, F.lit(1)).cast("long").alias("w")).scalar()


def lazy_time_width(source: DataFrame, column: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> Column:
    """The block width for event times, as a scalar subquery. It comes from the range that holds the middle 98 percent
    of the rows, so a few wild clocks cannot widen the blocks until a busy key's rows all share one."""
    few = int(source.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
    ends = F.percentile_approx(F.col(column), [0.01, 0.99], 1000)
    blocks = F.least(F.lit(MAX_BLOCKS), F.greatest(F.lit(few), F.ceil(F.count(F.lit(1)) / F.lit(max(1, rows_per_block)))))
    width = F.greatest(F.lit(1), F.ceil((ends[1].cast("double") - ends[0].cast("double") + 1) / blocks))
    return source.agg(F.coalesce(width, F.lit(1)).cast("long").alias("w")).scalar()


def lazy_block_of(order_col: str, width: Column) -> Column:
    """Monotone block number for a width known only when the plan runs. Division and floor
    in floating point are monotone, which is all a block number needs."""
    return F.floor(F.col(order_col).cast("double") / width.cast("double")).cast("long")


def block_of(order_col: str, width: int) -> Column:
    """Monotone (non-decreasing) block number of an integral order column.

    Integer division truncates toward zero, which is still non-decreasing, and stays exact
    for values beyond the 53 bits a double holds.
    """
    return F.expr(f"cast(`{order_col}` AS BIGINT) div {int(width)}")


def _fold(op: str, value: str) -> Column:
    if op == "max":
        return F.max(value)
    if op == "min":
        return F.min(value)
    if op == "sum":
        return F.sum(value)
    if op == "count":
        return F.count(F.lit(1))
    raise ValueError(f"unsupported prefix operation {op!r}")


def _carry_fold(op: str, value: str) -> Column:
    # Folding block results: counts add up like sums.
    return _fold("sum" if op == "count" else op, value)


def _combine(op: str, carry: Column, within: Column) -> Column:
    if op == "max":
        return F.greatest(carry, within)
    if op == "min":
        return F.least(carry, within)
    return F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0))


def ordered_prefix(df: DataFrame, value: str | None, order: Sequence[str], out: str,
                   op: str = "max", keys: Sequence[str] = (), inclusive: bool = True,
                   span: tuple[int | None, int | None, int] | DataFrame | None = None,
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                   min_blocks: int | None = None,
                   blocks: Sequence[str] | None = None,
                   drop_copies: bool = False) -> DataFrame:
    """Add ``out``: ``op`` over ``value`` of the rows with the same ``keys`` that come before
    (``inclusive=False``) or up to and including (``inclusive=True``) each row in ``order``.

    ``op`` is ``max``, ``min``, ``sum`` or ``count`` (``value`` is ignored for ``count``).
    ``order`` must identify rows within a key; its first column must be integral and is
    the one cut into blocks. The block width follows from the column's range and row count:
    ``span`` is either ``(min, max, rows)`` when the caller knows them (then large inputs are
    also dealt to more tasks, see ``spread``), or a DataFrame
    holding that column to take them from (for example the raw scan, before any shuffle);
    by default they come from ``df``. A DataFrame span becomes a scalar subquery, so the plan
    stays lazy. Key columns must not be null.
    ``blocks`` names columns that already cut the order into contiguous blocks (values
    that never decrease along ``order``, for example a log file name); then no block width
    is computed, and scans that share the block columns share one partitioning.
    An empty exclusive prefix is null for ``max``/``min`` and 0 for ``sum``/``count``.

    ``drop_copies`` removes rows whose ``order`` repeats the previous row's (records
    delivered twice). Copies sit next to each other after the block sort, so this costs no
    extra shuffle; it is allowed for ``max``/``min`` only, where a copy cannot change a fold.
    """
    if drop_copies and op not in ("max", "min"):
        raise ValueError("drop_copies needs an idempotent fold (max or min)")
    keys = list(keys)
    order = list(order)
    val = value if value is not None else order[0]
    if blocks:
        block_cols = list(blocks)
        part = df
    else:
        lead = order[0]
        if min_blocks is None:
            min_blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8"))
        if isinstance(span, tuple):
            block = block_of(lead, block_width(span, rows_per_block, min_blocks))
        else:
            source = df if span is None else span
            block = lazy_block_of(lead, lazy_width(source, lead, rows_per_block, min_blocks))
        block_cols = [_BLOCK]
        part = df.withColumn(_BLOCK, block)

    folded = part.groupBy(*keys, *block_cols).agg(_fold(op, val).alias(_WITHIN))
    carry_w = (Window.partitionBy(*keys).orderBy(*block_cols)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = folded.select(*keys, *block_cols,
                          _carry_fold(op, _WITHIN).over(carry_w).alias(_CARRY))

    upper = Window.currentRow if inclusive else -1
    inner_w = (Window.partitionBy(*keys, *block_cols).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, upper))
    inner_fold = F.count(F.lit(1)) if op == "count" else _fold(op, val)
    clustered = spread(part, span[2], [*keys, *block_cols]) if isinstance(span, tuple) else part
    scanned = clustered.withColumn(_WITHIN, inner_fold.over(inner_w))
    if drop_copies:
        ordered = Window.partitionBy(*keys, *block_cols).orderBy(*order)
        same = F.lit(True)
        for c in order:
            same = same & F.lag(c).over(ordered).eqNullSafe(F.col(c))
        scanned = scanned.withColumn("__copy", same).where(~F.col("__copy")).drop("__copy")

    joined = scanned.join(carry, on=[*keys, *block_cols], how="left")
    result = joined.withColumn(out, _combine(op, F.col(_CARRY), F.col(_WITHIN)))
    return result.drop(_CARRY, _WITHIN, *([] if blocks else [_BLOCK]))
