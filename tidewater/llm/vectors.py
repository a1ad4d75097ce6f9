"""Near-duplicate vectors, found on a pruned neighbour graph.

1. Equal vectors of a label are one node with a weight. Each label's nodes are cut into shards
   around centres taken from a bounded sample, and every node joins its ``overlap`` nearest ones.
2. Each shard builds a flat graph: a node's nearest neighbours, robustly pruned, so that a
   neighbour which a closer one already leads to is left out. A node's lists from all its shards
   are united.
3. Each node searches every shard that can hold a vector within range, which its distance to the border
   between two centres tells: greedily from the nearest medoid to its own place, then outwards over all
   neighbours within range. Every link is verified in double precision and counted in its home shard.
4. Recall is audited against all vectors for a sample of queries; below ``least_recall`` more shards
   are searched and the graph is built again with twice the overlap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.tables import stored

#: Nodes that a shard is home to, about. Each is compared with all others of its shard when the graph is built.
SHARD_NODES = 1000
DEGREE = 32
#: Similarity below the threshold at which a search still goes on from a vector.
MARGIN = 0.05
#: Medoids of a shard from which searches start, and visiting nodes that one task takes for each shard.
STARTS = 32
VISITORS = 20_000
#: Shards that a node joins at most, so that a shard stays small enough for one task.
MOST_OVERLAP = 8


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def pruned_graph(vectors: np.ndarray, degree: int = DEGREE, slack: float = 1.2, pool: int = 96) -> list[np.ndarray]:
    """Each unit vector's neighbours: of its ``pool`` nearest and ever fewer of those further away, nearest first,
    those that no chosen neighbour is closer to by the factor ``slack``. The far ones lead out of a tight group."""
    out, n = [], len(vectors) - 1
    ranks = np.unique(np.append(np.arange(min(pool, n)), np.geomspace(pool, n - 1, 64).astype(int) if n > pool else []).astype(int))
    for first in range(0, len(vectors), 512):
        near = vectors[first:first + 512] @ vectors.T
        near[np.arange(len(near)), np.arange(first, first + len(near))] = -2
        for row, some in enumerate(np.argsort(-near, 1, kind="stable")[:, ranks]):
            far = np.sqrt(np.maximum(0, 2 - 2 * near[row, some]))
            between = np.sqrt(np.maximum(0, 2 - 2 * vectors[some] @ vectors[some].T))
            open_, chosen = np.ones(len(some), bool), []
            while open_.any() and len(chosen) < degree:
                at = int(open_.argmax())
                chosen.append(some[at])
                open_ &= slack * between[at] > far
                open_[at] = False
            out.append(np.array(chosen, int))
    return out


def medoids(vectors: np.ndarray, n: int = STARTS) -> np.ndarray:
    """The most central unit vector, then again and again the one that is furthest from all before it."""
    chosen = [int((vectors @ vectors.mean(0)).argmax())]
    near = vectors @ vectors[chosen[0]]
    while len(chosen) < min(n, len(vectors)):
        chosen.append(int(near.argmin()))
        near = np.maximum(near, vectors @ vectors[chosen[-1]])
    return np.array(chosen)


def range_search(vectors: np.ndarray, graph: list[np.ndarray], starts: np.ndarray, target: np.ndarray, least: float,
                 own: int | None = None) -> np.ndarray:
    """The nodes found within ``least`` of ``target``: greedy from the nearest of ``starts``, then outwards.
    ``own`` is the target's own node, if it has one here; it is not returned."""
    near = vectors[starts] @ target
    at, best = starts[near.argmax()], near.max()
    while at != own and len(graph[at]):
        near = vectors[graph[at]] @ target
        if near.max() <= best:
            break
        at, best = graph[at][near.argmax()], near.max()
    seen = np.zeros(len(vectors), bool)
    frontier = np.unique([at] if own is None else [at, own])
    seen[frontier] = True
    found = [np.array([at])] if at != own and best >= least else []
    while len(frontier):
        new = np.unique(np.concatenate([graph[x] for x in frontier])).astype(int)
        new = new[~seen[new]]
        seen[new] = True
        near = vectors[new] @ target
        found.append(new[near >= least])
        frontier = new[near >= least - MARGIN]
    return np.concatenate(found) if found else np.zeros(0, int)


def both_ways(graph: list[np.ndarray]) -> list[np.ndarray]:
    """The graph with every edge in both directions, so that no node is left without a way to it."""
    n = len(graph)
    a, b = np.repeat(np.arange(n), [len(x) for x in graph]), np.concatenate([*graph, np.zeros(0, int)]).astype(int)
    edges = np.unique(np.concatenate([a * n + b, b * n + a]))
    return np.split(edges % n, np.searchsorted(edges, n * np.arange(1, n))) if n else []


def _linked_groups(vectors: np.ndarray, graph: list[np.ndarray], least: float) -> np.ndarray:
    """For each node the first node that links of the graph lead to."""
    a, b = np.repeat(np.arange(len(graph)), [len(x) for x in graph]), np.concatenate([*graph, np.zeros(0, int)]).astype(int)
    close = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= least
    a, b, group = a[close], b[close], np.arange(len(graph))
    while True:
        first = group.copy()
        np.minimum.at(first, group[a], group[b])
        np.minimum.at(first, group[b], group[a])
        first = first[first[group]]
        if (first == group).all():
            return group
        group = first


def _build(table: pa.Table) -> pa.Table:
    ids = table.column("node").to_numpy()
    graph = pruned_graph(_matrix(table.column("vector")))
    return pa.table({"node": ids, "near": pa.array([ids[x] for x in graph], pa.list_(pa.int64()))})


def _search(least: float):
    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("role")  # members of the shard first, then visitors
        ids, vectors, role = table.column("node").to_numpy(), _matrix(table.column("vector")), table.column("role").to_numpy()
        members, weight = int((role < VISITOR).sum()), table.column("weight").to_numpy()
        order = np.argsort(ids[:members])
        graph, inside = [], ids[:members][order]
        for near in table.column("near").to_pylist()[:members]:
            at = np.minimum(np.searchsorted(inside, near), members - 1).astype(int)
            graph.append(order[at[inside[at] == near]])
        graph = both_ways(graph)
        local, starts = vectors[:members], medoids(vectors[:members]) if members else None
        group, counted = _linked_groups(local, graph, least), np.where(role == HOME, weight, 0)
        a, links, linked = [], [], []
        for query in np.flatnonzero(table.column("asks").to_numpy(zero_copy_only=False)) if members else ():
            own = query if query < members else None
            found = range_search(local, graph, starts, vectors[query], least, own)
            if own is None and not len(found):
                continue
            a.append(ids[query])
            links.append(int(counted[found].sum() + (weight[query] - 1 if role[query] == HOME else 0)))
            linked.append(ids[np.unique(group[found if own is None else np.append(found, own)])])
        return pa.table({"node": pa.array(a, pa.int64()), "n_links": pa.array(links, pa.int64()),
                         "linked": pa.array(linked, pa.list_(pa.int64()))})
    return search


def _centres(nodes: DataFrame, sample_rows: int) -> dict[int, np.ndarray]:
    """Each label's shard centres: random members of a sample, moved to the mean of their nearest."""
    sizes = {r["label"]: r["count"] for r in nodes.groupBy("label").count().collect()}
    total, out = sum(sizes.values()), {}
    sample = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < int((1 << 30) * min(1, sample_rows / max(1, total)))).toArrow()
    labels, vectors = sample.column("label").to_numpy(), _matrix(sample.column("vector")) if len(sample) else np.zeros((0, 1))
    for label, size in sizes.items():
        own = vectors[labels == label]
        n = min(len(own), -(-size // SHARD_NODES))
        if n > 1:
            centres = own[np.random.default_rng(7).choice(len(own), n, replace=False)]
            for _ in range(8):
                nearest = (own @ centres.T).argmax(1)
                centres = np.array([own[nearest == k].mean(0) if (nearest == k).any() else centres[k] for k in range(n)])
            out[label] = centres
    return out


#: What a node is to a shard: its home, one that it overlaps, or one that it only searches.
HOME, OVERLAP, VISITOR = range(3)


def _roles(vectors: np.ndarray, centres: np.ndarray, overlap: int, range_: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, shard and role wherever a vector belongs to a shard or can have a vector within ``range_`` there.

    A vector's home is the centre with the largest product, so the border between two homes is a plane, and what
    lies behind it is at least as far away as the plane.
    """
    near = vectors @ centres.T
    rank = np.argsort(np.argsort(-near, 1, kind="stable"), 1)
    home = rank.argmin(1)
    squares = (centres ** 2).sum(1)
    between = np.sqrt(np.maximum(1e-12, squares[home][:, None] + squares - 2 * centres[home] @ centres.T))
    border = (near.max(1)[:, None] - near) / between
    rows, shards = np.nonzero((rank < overlap) | (border <= range_))
    place = rank[rows, shards]
    return rows, shards, np.where(place == 0, HOME, np.where(place < overlap, OVERLAP, VISITOR))


def _graph_links(nodes: DataFrame, centres: dict[int, np.ndarray], overlap: int, reach: float, least: float) -> DataFrame:
    """``node``, ``n_links`` and ``linked`` for each shard that a node searched."""
    range_ = reach * float(np.sqrt(2 - 2 * least))

    def dealt(batches):
        for batch in batches:
            labels, vectors = batch.column("label").to_numpy(), _matrix(batch.column("vector"))
            for label in np.unique(labels):
                own = np.flatnonzero(labels == label)
                for part in np.array_split(own, -(-len(own) * len(centres.get(label, [0])) // 1_000_000)):
                    if label in centres:
                        rows, shards, roles = _roles(vectors[part], centres[label], overlap, range_)
                    else:
                        rows, shards, roles = np.arange(len(part)), np.zeros(len(part), int), np.zeros(len(part), int)
                    out = batch.take(pa.array(part[rows]))
                    yield pa.RecordBatch.from_arrays([*out.columns, pa.array(shards, pa.int64()), pa.array(roles, pa.int32())],
                                                     [*out.schema.names, "shard", "role"])

    schema = nodes.withColumns({"shard": F.lit(0).cast("long"), "role": F.lit(0)}).schema
    rows = stored(nodes.mapInArrow(dealt, schema), "shards")
    members = rows.where(F.col("role") < VISITOR)
    lists = members.groupBy("label", "shard").applyInArrow(_build, "node long, near array<long>")
    united = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    # A shard that many nodes visit is searched in several tasks, each with all of its members.
    tasks = rows.groupBy("label", "shard").agg((1 + F.floor(F.count_if(F.col("role") == VISITOR) / VISITORS)).cast("int").alias("tasks"))
    turn = F.pmod(F.xxhash64("node"), F.col("tasks")).cast("int")
    here = members.join(united, "node").join(tasks, ["label", "shard"]).withColumn("task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)))
    visiting = (rows.where(F.col("role") == VISITOR).join(tasks, ["label", "shard"])
                .withColumns({"near": F.lit(None).cast("array<long>"), "task": turn}))
    return stored(here.unionByName(visiting).withColumn("asks", turn == F.col("task")).drop("tasks")
                  .groupBy("label", "shard", "task").applyInArrow(_search(least), "node long, n_links long, linked array<long>"), "links")


def _recall(nodes: DataFrame, found: DataFrame, least: float, audit_rows: int) -> float:
    """The share of all links of a sample of vectors that the graph found."""
    rank = F.xxhash64("node", F.lit("audit"))
    sample = nodes.orderBy(rank).limit(audit_rows).toArrow()
    if not len(sample):
        return 1.0
    queries, ids, labels = _matrix(sample.column("vector")), sample.column("node").to_numpy(), sample.column("label").to_numpy()

    def counted(batches):
        for batch in batches:
            close = (_matrix(batch.column("vector")) @ queries.T >= least) & (batch.column("label").to_numpy()[:, None] == labels)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(batch.column("weight").to_numpy() @ close)], ["node", "n"])

    true = nodes.mapInArrow(counted, "node long, n long").groupBy("node").agg((F.sum("n") - 1).alias("n"))
    row = true.join(found, "node").agg(F.sum("n").alias("n"), F.sum(F.least("n", "n_links")).alias("found")).first()
    return row["found"] / row["n"] if row["n"] else 1.0


def near_vectors(vectors: DataFrame, least: float = 0.93, overlap: int = 2, least_recall: float = 0.98,
                 sample_rows: int = 50_000, audit_rows: int = 500, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """One row per vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label link at a cosine of ``least`` or more. ``component_id`` is the smallest id
    reachable by links; ``kept`` marks the vectors that carry it. Vectors link with nothing if they or
    their label are null, if they are zero or empty, or hold null or non-finite numbers; so do rows
    with a null id, whose component is null. Repeated rows each keep their row and count as one
    vector; different vectors with one id keep their rows too, and their links may be added up. All vectors of a label must have one length. An empty table gives an empty result.
    """
    double = F.transform(vector_col, lambda x: x.cast("double"))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label"), double.alias("raw"))
    norm = F.sqrt(F.aggregate("raw", F.lit(0.0), lambda a, x: a + x * x))
    sound = F.col("id").isNotNull() & F.col("label").isNotNull() & (norm > 0) & (norm < float("inf"))
    rows = stored(rows.withColumn("norm", F.when(sound, norm)).withColumn(
        "vector", F.when(F.col("norm").isNotNull(), F.transform("raw", lambda x: x / F.col("norm")))).drop("raw", "norm"), "vectors")
    nodes = stored(rows.where("vector IS NOT NULL").groupBy("label", "vector")
                   .agg(F.min("id").cast("long").alias("node"), F.count_distinct("id").alias("weight")), "nodes")
    centres = _centres(nodes, sample_rows)
    reach = 0.5
    while True:
        links = _graph_links(nodes, centres, overlap, reach, least)
        found = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        recall = _recall(nodes, found, least, audit_rows)
        if recall >= least_recall:
            break
        if reach >= 1 and overlap >= min(MOST_OVERLAP, max(map(len, centres.values()), default=1)):
            if recall < 0.9:
                raise RuntimeError(f"the graph finds only {recall:.0%} of the links")
            break
        overlap, reach = min(2 * overlap, MOST_OVERLAP), 1.0
    edges = links.select(F.col("node").alias("a"), F.explode("linked").alias("b"))
    roots = connected_components(edges).withColumnRenamed("id", "node")
    named = (nodes.join(found, "node").join(roots, "node", "left")
             .select("label", "vector", "n_links", F.coalesce("component", "node").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (rows.join(named, ["label", "vector"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.cast("long").alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))
