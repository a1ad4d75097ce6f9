"""Dealing documents into shards of near equal size, copies together.

Longest processing time first: groups that must stay together are taken largest first, and
each goes to the shard that holds least so far, found with a heap. The heap runs on the
driver, so what it sees must not grow with the corpus. Groups are therefore first gathered
into bundles by a hash of the text: level 0 takes half of all groups, level 1 a quarter, and so
on, each split over ``BUNDLES`` bundles. There are at most ``LEVELS * BUNDLES`` of them for any
corpus, and the last levels are fine enough to even out the shards. Equal texts have equal
hashes, so a group never leaves its bundle.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import numbered, stored

LEVELS = 14
BUNDLES = 512


def least_loaded(sizes: Sequence[tuple[int, int]], n_shards: int) -> dict[int, int]:
    """Shard of each ``(key, size)``: largest first, each to the least-loaded shard."""
    heap = [(0, shard) for shard in range(n_shards)]
    out = {}
    for key, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        out[key] = shard
        heapq.heappush(heap, (load + size, shard))
    return out


def assign_shards(docs: DataFrame, n_shards: int = 8, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 length plus 1, and shards have near equal sums of it. ``slot``
    numbers a shard's documents from 0 without gaps. A null text counts as empty; documents
    with equal texts (all empty ones too) share a shard; repeated rows and null ids are kept,
    each with a slot of its own. An empty table gives an empty result. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashed = F.xxhash64(text)
    # The number of leading zero bits of the hash: half the groups have 0, a quarter 1, ...
    level = F.lit(LEVELS - 1)
    for i in reversed(range(LEVELS - 1)):
        level = F.when(F.shiftrightunsigned(hashed, 63 - i) == 1, i).otherwise(level)
    digests = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        (level * BUNDLES + F.pmod(hashed, F.lit(BUNDLES))).cast("int").alias("bundle")), "shards")
    bundles = digests.groupBy("bundle").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    shards = least_loaded([(b["bundle"], b["size"]) for b in bundles], n_shards)
    table = docs.sparkSession.createDataFrame(sorted(shards.items()), "bundle int, shard int")
    dealt = digests.join(F.broadcast(table), "bundle").drop("bundle")
    return (numbered(dealt, ["shard"], ["id", "text_crc32", "size"], "slot", sum(b["n"] for b in bundles))
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot"))
