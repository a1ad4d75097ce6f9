"""Hard negatives for contrastive training: vectors of another label that come close to a positive.

1. Anchors are taken in blocks of a fixed size and clustered by direction. A cluster's members lie within
   an angle of its centre, so the centre alone bounds every member's inner product with a vector.
2. Each task goes through its part of the table. For each cluster it sorts the vectors by that bound once,
   highest first, and all members walk this one list. A member stops as soon as the bound of the
   next vector proves that nothing further down could still enter its results.
3. A first pass finds the anchors' positives, a second one the negatives in the score range that each
   positive sets. Tasks send only their best few for each anchor, which are merged.

The table is never shuffled: each block of anchors is sent to it, in memory of a fixed size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import numbered, shipped, stored
from tidewater.session import fresh_dir

#: Anchors of a block, anchors that a cluster aims at, and vectors of a task's list.
ANCHORS, CLUSTER, LIST = 8192, 64, 32_768


@dataclass
class Search:
    """What a block of anchors looks for: for each row of ``vectors`` the ``most`` best scores with vectors
    of the same label (``same``) or of another, where ``least <= 100 * score <= highest``."""

    vectors: np.ndarray
    labels: np.ndarray
    ids: np.ndarray
    least: np.ndarray
    highest: np.ndarray
    same: bool
    most: int
    clusters: list[tuple[np.ndarray, np.ndarray, float]]

    def run(self, lists) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, ids and scores of the best vectors of all ``lists`` of (ids, labels, vectors)."""
        floor = np.full(len(self.ids), -np.inf)  # what a new score must reach
        norms = np.linalg.norm(self.vectors, axis=1)
        found = {}
        for ids, labels, vectors in lists:
            lengths = np.linalg.norm(vectors, axis=1)
            for number, (members, centre, angle) in enumerate(self.clusters):
                away = np.arccos(np.clip(vectors @ centre / np.maximum(lengths, 1e-300), -1, 1))
                bound = lengths * (np.cos(np.maximum(0, away - angle)) + 1e-6)
                order = np.argsort(-bound, kind="stable")
                for first in range(0, len(members), 4 * CLUSTER):
                    own = members[first:first + 4 * CLUSTER]
                    found[number, first] = self._walk(own, ids[order], labels[order], vectors[order], bound[order], norms, floor,
                                                      found.get((number, first), (own[:0], ids[:0], lengths[:0])))
        return tuple(np.concatenate(c) for c in zip(*found.values())) if found else (np.zeros(0, int),) * 3

    def _walk(self, members, ids, labels, vectors, bound, norms, floor, best):
        at, step = 0, 256
        while at < len(ids) and len(members):
            part = slice(at, at + step)
            scores = self.vectors[members] @ vectors[part].T
            fits = (scores >= floor[members, None]) & ((labels[part] == self.labels[members, None]) == self.same)
            fits &= (100 * scores >= self.least[members, None]) & (100 * scores <= self.highest[members, None])
            row, column = np.nonzero(fits & (ids[part] != self.ids[members, None]))
            if len(row):
                best = tuple(np.concatenate(c) for c in zip(best, (members[row], ids[part][column], scores[row, column])))
                order = np.lexsort((best[1], -best[2], best[0]))
                rows = best[0][order]
                starts = np.flatnonzero(np.diff(rows, prepend=-1))
                rank = np.arange(len(rows)) - np.repeat(starts, np.diff(np.append(starts, len(rows))))
                best = tuple(c[order[rank < self.most]] for c in best)
                full = rank == self.most - 1
                floor[rows[full]] = best[2][np.flatnonzero(rank[rank < self.most] == self.most - 1)]
            at, step = at + step, min(4096, 2 * step)
            if at < len(ids):
                reach = norms[members] * bound[at]
                members = members[(reach >= floor[members]) & (100 * reach >= self.least[members])]
        return best


def direction_clusters(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Members, centre (of length 1) and widest angle to it of clusters of about ``CLUSTER`` vectors."""
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)[:, None]
    centres = unit[np.random.default_rng(5).permutation(len(unit))[:-(-len(unit) // CLUSTER)]]
    for _ in range(6):
        nearest = (unit @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        length = np.linalg.norm(sums, axis=1)
        centres = np.where(length[:, None] > 0, sums / np.maximum(length, 1e-300)[:, None], centres)
    nearest = (unit @ centres.T).argmax(1)
    out = []
    for k in np.unique(nearest):
        members = np.flatnonzero(nearest == k)
        out.append((members, centres[k], float(np.arccos(np.clip(unit[members] @ centres[k], -1, 1)).max())))
    return out


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _best(rows: DataFrame, search: Search) -> DataFrame:
    """``query`` (row of the search), ``id``, ``score`` and ``rank`` of what a search finds in all ``rows``."""
    sent = shipped(rows.sparkSession, search)

    def lists(batches):
        held, n = [], 0
        for batch in batches:
            held.append((batch.column("id").to_numpy(), batch.column("label").to_numpy(), _matrix(batch.column("vector"))))
            n += len(batch)
            if n >= LIST:
                yield tuple(np.concatenate(c) for c in zip(*held))
                held, n = [], 0
        if n:
            yield tuple(np.concatenate(c) for c in zip(*held))

    def searched(batches):
        query, ids, scores = sent().run(lists(batches))
        yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int64)), pa.array(ids.astype(np.int64)), pa.array(scores.astype(float))],
                                         ["query", "id", "score"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return (rows.mapInArrow(searched, "query long, id long, score double")
            .withColumn("rank", rank).where(F.col("rank") <= search.most))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows for which ``anchors`` holds are anchors. A score is the inner product with the anchor, in double
    precision; higher ones come first, ties by smaller id. An anchor's positives are its first ``positives``
    other rows of the same label. For each of them, the first ``negatives`` rows of other labels are returned whose
    score is from ``least`` to ``most`` percent of the positive's; there are none where that is negative.

    Rows take no part if their id, label or vector is null, or if the vector is empty or holds a null or
    non-finite number. All others count in full, repeated rows too, but a row is never compared with one
    of its own id. Vectors must have one length. Other columns are ignored; an empty table gives an
    empty result.
    """
    spark = vectors.sparkSession
    sound = F.size(vector_col) > 0
    sound &= ~F.exists(vector_col, lambda x: x.isNull() | ~(F.abs(x.cast("double")) < float("inf")))
    rows = stored(vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor")), "vectors")
    chosen = rows.where("anchor").select("id", "label", "vector")
    n = chosen.count()
    chosen = stored(numbered(chosen, [], ["id"], "n", n), "anchors")
    out = fresh_dir(spark, "llm/negatives")
    for block in range(max(1, -(-n // ANCHORS))):
        some = chosen.where(F.col("n").between(block * ANCHORS, (block + 1) * ANCHORS - 1)).toArrow()
        ids, labels = some.column("id").to_numpy(), some.column("label").to_numpy()
        own = _matrix(some.column("vector")) if len(some) else np.zeros((0, 1))
        free = np.full(len(ids), np.inf)
        clusters = direction_clusters(own) if len(own) else []
        near = _best(rows, Search(own, labels, ids, -free, free, True, positives, clusters)).toArrow()

        # Each positive is a search of its own, in its anchor's cluster.
        anchor, score = near.column("query").to_numpy(), near.column("score").to_numpy()
        mine = [np.flatnonzero(np.isin(anchor, members) & (score >= 0)) for members, _, _ in clusters]
        search = Search(own[anchor], labels[anchor], ids[anchor], least * score, most * score, False, negatives,
                        [(m, centre, angle) for m, (_, centre, angle) in zip(mine, clusters)])
        pairs = pa.table({"query": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": near.column("id"), "positive_score": score})
        (_best(rows, search).join(F.broadcast(spark.createDataFrame(pairs)), "query")
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.parquet(f"{out}/block={block}"))
    return spark.read.parquet(out).drop("block")
