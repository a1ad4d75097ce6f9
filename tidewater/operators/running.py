"""Running keyed state in arrival order, in batch form.

For every row: the key's total, maximum or count so far, including the row itself. A key's
first row carries its own value; its last carries the key's final result. These are the
batch equivalents of never-expiring per-key state in a stream, computed with the block scan
of ``ordered_prefix`` so a hot key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidewater.operators.prefix import ordered_prefix


def _kw(rows_per_block):
    return {} if rows_per_block is None else {"rows_per_block": rows_per_block}


def running_total(rows: DataFrame, keys: Sequence[str] = ("id",), value: str = "vc",
                  order: str = "seq", out: str = "running_total", span: tuple | None = None,
                  rows_per_block: int | None = None) -> DataFrame:
    return ordered_prefix(rows, value, [order], out, op="sum", keys=keys, inclusive=True,
                          span=span, **_kw(rows_per_block))


def running_max(rows: DataFrame, keys: Sequence[str] = ("id",), value: str = "vc",
                order: str = "seq", out: str = "running_max", span: tuple | None = None,
                rows_per_block: int | None = None) -> DataFrame:
    """A running pairwise reduce with ``max``: the first row passes through unchanged."""
    return ordered_prefix(rows, value, [order], out, op="max", keys=keys, inclusive=True,
                          span=span, **_kw(rows_per_block))


def running_count(rows: DataFrame, keys: Sequence[str] = ("shard",), order: str = "seq",
                  out: str = "running_cnt", span: tuple | None = None,
                  rows_per_block: int | None = None) -> DataFrame:
    return ordered_prefix(rows, None, [order], out, op="count", keys=keys, inclusive=True,
                          span=span, **_kw(rows_per_block))
