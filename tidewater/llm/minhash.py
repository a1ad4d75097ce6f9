"""Near-duplicate documents: MinHash by one permutation, then exact links.

1. Every text becomes the set of its word shingles. One hash function orders them; the hash
   range is cut into ``BINS`` bins, and the least hash of each is the signature. An empty bin takes
   the value of the bin that comes first in an order of its own (optimal densification).
   Documents with equal sets are one node from here on, however many copies there are.
2. Bands of ``ROWS`` signature values are bucket keys. Two sets at a similarity of 0.8 miss
   each other in all buckets once in 300,000 cases. Each bucket gives a star of edges around one
   member, not all pairs, and edges between sets whose signatures hardly agree are dropped.
   Members not close to the centre form further stars among themselves until none is left over, so
   two similar sets of a bucket stay connected whatever else the bucket holds.
3. Connected stars make clusters. Only their members' full sets are compared: a search takes a
   member, finds all not yet reached that are similar enough, and goes on from those, so
   a large group of near copies is mostly settled by its first few members. A cluster too
   large for one task is cut into blocks, and each pair of blocks is searched on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.tables import stored, tidy
from tidewater.llm.words import mixed, shingles, slices

BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
#: Share of equal signature values below which a bucket's edge is a chance meeting.
LEAST_AGREEMENT = 0.4
#: From this share on a member needs no star but its centre's. Unequal shares obey the triangle
#: inequality, so whatever agrees with such a member by 0.65 or more has an edge to the centre too. Two
#: sets at a similarity of 0.8 agree by less once in about 500,000 cases.
COVERED_AGREEMENT = 0.75
#: Members of a bucket that are compared with each other at once, and that a task of small buckets aims at.
BLOCK_MEMBERS, TASK_MEMBERS = 4096, 50_000
#: Shingles of a cluster that one task may hold, and that a task of small clusters aims at.
TASK_SHINGLES = 1_000_000

_EDGES = np.array([(i << 64) // BINS for i in range(BINS)], np.uint64)
_ORDER = np.argsort(mixed(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS), 1).argsort(1).astype(np.int16)
_FACTORS = mixed(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The ``BINS`` values of a set given as its sorted distinct hashes (one at least)."""
    at = np.searchsorted(hashes, _EDGES)
    full = np.append(at[1:], len(hashes)) > at
    values = hashes[np.minimum(at, len(hashes) - 1)]
    if not full.all():
        donors, empty = np.flatnonzero(full), np.flatnonzero(~full)
        values[empty] = values[donors[_ORDER[np.ix_(empty, donors)].argmin(1)]]
    return values


def further_stars(marks: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect the members of one bucket as stars around ever new centres would, until each member is close
    to a centre. ``joined`` members are connected already. There are fewer edges than members: only those that
    connect something new are returned, and the search ends when all is connected."""
    root = np.where(joined, joined.argmax(), np.arange(len(marks)))
    left, ones, others = np.arange(len(marks)), [], []
    while len(left) > 1 and (root != root[0]).any():
        agreement = (marks[left[1:]] == marks[left[0]]).mean(1)
        met = np.unique(root[np.append(left[0], left[1:][agreement >= LEAST_AGREEMENT])])
        ones += [met[0]] * (len(met) - 1)
        others += met[1:].tolist()
        root[np.isin(root, met)] = met[0]
        left = left[1:][agreement < COVERED_AGREEMENT]
    return np.array(ones, int), np.array(others, int)


def _starred(table: pa.Table) -> pa.Table:
    """The further stars of each bucket of a task."""
    table = table.sort_by("band")
    bands, keys = table.column("band").to_numpy(), table.column("set_key").to_numpy()
    marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(-1, BINS)
    joined = table.column("close").to_numpy(zero_copy_only=False).astype(bool)
    edges = np.append(np.flatnonzero(np.diff(bands, prepend=bands[0] - 1)), len(bands))
    found = np.concatenate([a + np.stack(further_stars(marks[a:b], joined[a:b])) for a, b in zip(edges, edges[1:])], 1)
    return pa.table({"a": keys[found[0]], "b": keys[found[1]]})


def _sets(texts: pa.Array, size: int):
    """The sorted distinct shingle hashes of each text."""
    for part in slices(texts, lower=True):
        words = part.word_hashes()
        for a, b in zip(part.word_offsets, part.word_offsets[1:]):
            yield np.unique(shingles(words[a:b], size))


def _signed(size: int):
    def signed(batches):
        for batch in batches:
            n, keys, bands, marks = [], [], [], []
            for found in _sets(batch.column("text"), size):
                n.append(len(found))
                if len(found):
                    values = signature(found)
                    keys.append(int(mixed(found + np.uint64(len(found))).sum().view(np.int64)))
                    rows = (values.reshape(BANDS, ROWS) * _FACTORS).sum(1) + np.arange(BANDS, dtype=np.uint64)
                    bands.append(mixed(rows).view(np.int64))
                    marks.append((values & np.uint64(255)).astype(np.uint8).tobytes())
                else:
                    for column in (keys, bands, marks):
                        column.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_hash"), pa.array(n, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                ["id", "text_hash", "n_shingles", "set_key", "bands", "marks"])
    return signed


def reached(flat: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the number of the first set that it is connected to by links.

    ``flat`` holds the sets' items one after the other. Only sets not reached yet are compared."""
    _, flat = np.unique(flat, return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(int(flat.max()) + 1 if len(flat) else 1, bool)
    root = np.full(len(sizes), -1)
    left, items, offsets = np.arange(len(sizes)), flat, starts
    queue: list[int] = []
    while len(left):
        if queue:
            at = queue.pop()
            own = flat[starts[at]:starts[at] + sizes[at]]
            marked[own] = True
            both = np.add.reduceat(marked[items], offsets, dtype=np.int64)
            marked[own] = False
            new = 100 * both >= percent * (sizes[at] + sizes[left] - both)
            root[left[new]] = root[at]
        else:
            new = np.arange(len(left)) == 0
            root[left[0]] = left[0]
        if new.any():
            queue.extend(left[new])
            items = items[np.repeat(~new, sizes[left])]
            left = left[~new]
            offsets = np.cumsum(sizes[left]) - sizes[left]
    return root


def _linked(percent: int):
    def linked(table: pa.Table) -> pa.Table:
        """Links within each cluster of a task, as an edge from each set to one it is connected to."""
        table = table.sort_by("cluster")
        clusters = table.column("cluster").to_numpy()
        keys = table.column("set_key").to_numpy()
        sets = table.column("hashes").combine_chunks()
        if isinstance(sets, pa.ChunkedArray):
            sets = sets.chunk(0)
        sizes = np.diff(sets.offsets.to_numpy())
        flat, ends = sets.flatten().to_numpy(), np.cumsum(sizes)
        edges = np.append(np.flatnonzero(np.diff(clusters, prepend=clusters[0] - 1)), len(clusters))
        out = np.empty(len(keys), np.int64)
        for a, b in zip(edges, edges[1:]):
            out[a:b] = keys[a:b][reached(flat[ends[a] - sizes[a]:ends[b - 1]], sizes[a:b], percent)]
        return pa.table({"a": keys, "b": out})
    return linked


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id``, ``kept`` and
    ``text_hash`` (Spark's ``xxhash64``, to tell rows apart that share an id).

    Two documents are linked if their sets' intersection is at least ``percent`` hundredths of
    their union. ``component_id`` is the smallest id reachable by links, and ``kept`` marks the
    documents that carry it. Words are split at ASCII white space and A-Z is folded; fewer words
    than ``shingle_words`` make one shingle. A null, empty or blank text has no shingles and
    links with nothing. Rows with a null id are not linked: their component is null, and they
    are kept. Repeated rows each keep their row. An empty table gives an empty result; other
    columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    signed = stored(texts.mapInArrow(tidy(_signed(shingle_words)), f"id {kind}, text_hash long, n_shingles long, "
                                     "set_key long, bands array<long>, marks binary"), "signatures")
    sets = signed.where("id IS NOT NULL AND set_key IS NOT NULL")

    # Stars: in each bucket with several sets, edges from one of them to the others.
    members = sets.select("set_key", "bands").dropDuplicates(["set_key"]).select("set_key", F.explode("bands").alias("band"))
    centres = members.groupBy("band").agg(F.min("set_key").alias("a"), F.max("set_key").alias("b")).where("a <> b")
    stars = (members.join(centres.select("band", "a"), "band").where("a <> set_key")
             .groupBy("a", F.col("set_key").alias("b")).agg(F.collect_list("band").alias("bands")))
    marks = sets.groupBy("set_key").agg(F.min("marks").alias("marks"))

    def judged(batches):
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BINS)
                          for c in ("marks_a", "marks_b"))
            agreement = (one == other).mean(1)
            covered = pa.array(agreement >= COVERED_AGREEMENT)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(agreement >= LEAST_AGREEMENT),
                 *(pc.if_else(covered, None, batch.column(c)) for c in ("bands", "marks_b"))], ["a", "b", "close", "bands", "marks"])

    first = stored(stars.join(marks.select(F.col("set_key").alias("a"), F.col("marks").alias("marks_a")), "a")
                   .join(marks.select(F.col("set_key").alias("b"), F.col("marks").alias("marks_b")), "b")
                   .select("a", "b", "bands", "marks_a", "marks_b")
                   .mapInArrow(judged, "a long, b long, close boolean, bands array<long>, marks binary"), "first_stars")

    # Members not close to their bucket's centre: a large rest is cut into blocks, and each pair of blocks compared.
    rest = first.where("bands IS NOT NULL").select(F.explode("bands").alias("band"), F.col("b").alias("set_key"), "marks", "close")
    counts = stored(rest.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "rests")
    tasks = 1 + (counts.agg(F.sum("n")).first()[0] or 0) // TASK_MEMBERS
    blocks = F.ceil(F.col("n") / BLOCK_MEMBERS)
    dealt = (rest.join(counts, "band").withColumns({"blocks": blocks, "block": F.pmod("set_key", blocks)})
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("band"), F.lit(tasks))).otherwise(F.col("band"))
    further = (dealt.groupBy(task.alias("task"), "blocks", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
               .applyInArrow(_starred, "a long, b long"))
    edges = first.where("close").select("a", "b").union(further).distinct()
    clusters = connected_components(edges)

    # Full sets of the clusters' members, one text for each set.
    chosen = (sets.groupBy("set_key").agg(F.min(F.struct("id", "text_hash")).alias("at"), F.max("n_shingles").alias("n"))
              .join(clusters.withColumnsRenamed({"id": "set_key", "component": "cluster"}), "set_key")
              .select("set_key", "cluster", "n", "at.id", "at.text_hash"))
    chosen = stored(chosen, "members")
    weights = chosen.groupBy("cluster").agg(F.sum("n").alias("weight"))
    total = chosen.agg(F.sum("n")).first()[0] or 0
    tasks = max(1, total // TASK_SHINGLES)
    blocks = F.ceil(F.col("weight") / TASK_SHINGLES)
    placed = chosen.join(weights, "cluster").select(
        "id", "text_hash", "set_key", "cluster", blocks.alias("blocks"), F.pmod("set_key", blocks).alias("block"),
        F.when(blocks == 1, F.pmod(F.xxhash64("cluster"), F.lit(tasks))).otherwise(F.col("cluster")).alias("task"))

    def full_sets(batches):
        for batch in batches:
            found = [x.view(np.int64) for x in _sets(batch.column("text"), shingle_words)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.list_(pa.int64()))],
                                             [*batch.schema.names[:-1], "hashes"])

    columns = ["set_key", "cluster", "blocks", "block", "task"]
    hashes = (texts.join(placed, ["id", "text_hash"]).select(*columns, "text")
              .mapInArrow(tidy(full_sets), ", ".join(f"{c} long" for c in columns) + ", hashes array<long>"))
    paired = hashes.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    links = (paired.groupBy("task", "blocks", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
             .applyInArrow(_linked(percent), "a long, b long"))
    found = connected_components(links).withColumnsRenamed({"id": "set_key", "component": "root"})

    ids = (sets.groupBy("set_key").agg(F.min("id").alias("least")).join(found, "set_key", "left")
           .withColumn("root", F.coalesce("root", "set_key")))
    names = ids.groupBy("root").agg(F.min("least").alias("component_id"))
    named = ids.join(names, "root").select("set_key", "component_id")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (signed.select("id", "n_shingles", "set_key", "text_hash").join(named, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
                    "text_hash"))
