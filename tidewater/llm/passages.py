"""Removing passages that occur more than once anywhere in the corpus, byte by byte.

A passage counts from ``length`` bytes on. Equal strings are found on Burrows-Wheeler transforms
by interval expansion, and a first step sees to it that strings which could be equal meet:

1. The least hash among the short substrings of a window of ``length`` bytes is its anchor. Equal
   windows have equal anchors, at the same distance, so windows only need comparing within an
   anchor's bucket. Neighbouring windows share an anchor and are kept as one stretch of text.
2. Stretches that occur twice as a whole are repeated as they are, and are settled by counting.
   Where an anchor has several different stretches, one of each goes on with its bytes.
3. Those are sorted into a transform. Starting from the empty string, intervals are extended
   backwards, breadth first, so the common prefixes of neighbouring suffixes come out by
   increasing length. At ``length`` the search stops: boundaries without a value yet lie between
   suffixes that share at least that much.
   An anchor whose stretches would not fit into one transform, as a passage shared by very many documents has where it
   begins and ends, is settled in parts of any number: a hash of each of its windows is counted instead.
4. Repeated windows are traced back to all their places, united, and cut out.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import Scratch, stored, tidy
from tidewater.llm.words import mixed, slices, text_bytes

#: Anchors have a quarter of the passage length, and at most so many bytes.
ANCHOR_BYTES = 100
#: Bytes of stretches that a task aims at, and that one transform holds at least where there are more.
TASK_BYTES, BLOCK_BYTES = 16 << 20, 1 << 20
#: Bytes of different stretches of one anchor beyond which its windows are counted one by one.
MOST_BYTES = 4 << 20
#: Texts are searched in slices of this size, as a slice needs some 80 times its own.
SLICE_BYTES = 1 << 18
_PLACE_BITS = np.uint64(28)


def _window_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // size) * size, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n - size + 1], ahead[size - 1:n])


def _stretches(length: int):
    names = ["text_hash", "row_hash", "start", "windows", "anchor", "stretch"]
    size = max(1, min(ANCHOR_BYTES, length // 4))

    def found(batches):
        for batch in batches:
            texts, parts = batch.column("text"), []
            for part in slices(texts, limit=SLICE_BYTES):
                n = len(part.data)
                if n < length:
                    continue
                at = np.arange(n - size + 1)
                grams = part.hashes(at, at + size)
                # Upper bits of the hash, then the place: the leftmost of equal ones is taken.
                least = _window_least((grams >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64), length - size + 1)
                anchor = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
                start = np.arange(len(anchor))
                text = np.repeat(np.arange(len(part.offsets) - 1), np.diff(part.offsets))[:len(anchor)]
                start = start[start + length <= part.offsets[text + 1]]
                if not len(start):
                    continue
                new = np.flatnonzero((np.diff(start, prepend=-2) != 1) | (np.diff(anchor[start], prepend=-1) != 0))
                first = start[new]
                windows = np.diff(np.append(new, len(start)))
                place = anchor[first]
                whole = mixed(part.hashes(first, first + windows - 1 + length) + (place - first).astype(np.uint64))
                parts.append((part.start + text[first], first - part.offsets[text[first]], windows, grams[place], whole))
            columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 5
            row = pa.array(columns[0])
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_hash").take(row), batch.column("row_hash").take(row),
                 *(pa.array(np.ascontiguousarray(c).view(np.int64)) for c in columns[1:])], names)
    return found, ", ".join(f"{c} long" for c in names)


def _order(keys: np.ndarray, bits: int) -> np.ndarray:
    """The order of ``keys`` of at most ``bits`` bits. Where a place fits below its key, both are sorted
    as one number, several times faster than ``argsort``."""
    below = len(keys).bit_length()
    if bits + below > 64:
        return np.argsort(keys)
    packed = np.sort(keys << np.uint64(below) | np.arange(len(keys), dtype=np.uint64))
    return (packed & np.uint64((1 << below) - 1)).astype(np.int64)


def repeated_starts(symbols: np.ndarray, length: int) -> np.ndarray:
    """Which positions of ``symbols`` (0 to 256) start a string of ``length`` that also starts elsewhere."""
    n = len(symbols)
    # Suffixes in order of their first symbols, by doubling the sorted length until it exceeds ``length``.
    padded = np.append(symbols, np.zeros(8, np.int64)).astype(np.uint64)
    key, depth, half = np.zeros(n, np.uint64), 4, n.bit_length()
    bits = 9 * depth
    for k in range(depth):
        key = key << np.uint64(9) | padded[k:n + k]
    while True:
        order = _order(key, bits)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        if depth > length or rank[order[-1]] == n - 1:
            break
        later = np.zeros(n, np.int64)
        later[:max(0, n - depth)] = rank[depth:] + 1
        key, depth, bits = (rank.astype(np.uint64) << np.uint64(half)) | later.astype(np.uint64), 2 * depth, 2 * half
    before = symbols[order - 1]
    # Where each suffix's extension by the symbol before it stands in the order.
    extended = np.empty(n, np.int64)
    extended[np.argsort(before.astype(np.uint16), kind="stable")] = np.arange(n)

    # Where the run of equal symbols that each place belongs to stops.
    runs = np.cumsum(np.diff(before, prepend=before[0]) != 0)
    run_stop = np.append(np.flatnonzero(np.diff(before)) + 1, n)[runs]

    apart = np.zeros(n + 1, bool)
    apart[[0, n]] = True
    lows, highs = np.array([0]), np.array([n])
    for _ in range(length):
        # An interval within one run has a single extension, as wide as itself; only others are counted out.
        single = run_stop[lows] >= highs
        moved, kept = extended[lows[single]], (highs - lows)[single]
        lows, widths = lows[~single], (highs - lows)[~single]
        interval = np.repeat(np.arange(len(lows)), widths)
        at = np.arange(len(interval)) + np.repeat(lows - (np.cumsum(widths) - widths), widths)
        _, first, counts = np.unique(interval * 257 + before[at], return_index=True, return_counts=True)
        lows = np.concatenate([moved, extended[at[first]]])
        highs = lows + np.concatenate([kept, counts])
        new = ~apart[highs]
        lows, highs = lows[new], highs[new]
        apart[highs] = True
        if not len(lows):
            break
    same = np.flatnonzero(~apart[1:n]) + 1
    out = np.zeros(n, bool)
    out[order[same]] = True
    out[order[same - 1]] = True
    return out


def _expanded(length: int):
    def expanded(table: pa.Table) -> pa.Table:
        """Repeated parts of the stretches of a task, as byte ranges within each stretch."""
        table = table.sort_by("anchor").combine_chunks()
        anchors, names = table.column("anchor").to_numpy(), table.column("stretch").to_numpy()
        texts = table.column("bytes").to_pylist()
        ends = np.cumsum([len(x) + 1 for x in texts])
        edges = np.append(np.flatnonzero(np.diff(anchors)) + 1, len(anchors))
        rows, starts, stops, first = [], [], [], 0
        for edge in edges:
            if edge < len(anchors) and ends[edge - 1] - (ends[first - 1] if first else 0) < BLOCK_BYTES:
                continue
            lengths = np.array([len(x) for x in texts[first:edge]])
            offsets = np.cumsum(lengths + 1) - lengths - 1
            symbols = np.frombuffer(b"\0".join(texts[first:edge]) + b"\0", np.uint8).astype(np.int64) + 1
            symbols[offsets + lengths] = 0
            repeated = repeated_starts(symbols, length)
            owner = np.repeat(np.arange(len(lengths)), lengths + 1)
            repeated &= np.arange(len(symbols)) - offsets[owner] <= lengths[owner] - length
            runs = np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]]))
            a, b = np.flatnonzero(runs == 1), np.flatnonzero(runs == -1)
            rows.append(first + owner[a])
            starts.append(a - offsets[owner[a]])
            stops.append(b - 1 + length - offsets[owner[a]])
            first = edge
        row = np.concatenate(rows)
        return pa.table({"anchor": anchors[row], "stretch": names[row], "from": np.concatenate(starts), "to": np.concatenate(stops)})
    return expanded


def _window_hashes(length: int):
    def hashed(batches):
        """A hash of every window of the wanted stretches."""
        for batch in batches:
            wanted = batch.column("wanted").to_pylist()
            for part in slices(batch.column("text"), limit=SLICE_BYTES):
                found = [(part.offsets[row] + x["start"], x["windows"], x["anchor"], x["stretch"])
                         for row in range(len(part.offsets) - 1) for x in wanted[part.start + row]]
                if not found:
                    continue
                first, windows, anchor, stretch = (np.array(c, np.int64) for c in zip(*found))
                at = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
                start = np.repeat(first, windows) + at
                columns = np.repeat(anchor, windows), np.repeat(stretch, windows), at, part.hashes(start, start + length).view(np.int64)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor", "stretch", "at", "window"])
    return hashed


def _counted_windows(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Repeated parts of the wanted stretches, found by counting equal windows, as ``anchor, stretch, from, to``."""
    windows = stored(texts.join(wanted, "row_hash").select("text", "wanted").mapInArrow(
        tidy(_window_hashes(length)), "anchor long, stretch long, at long, window long"), "windows")
    again = stored(windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window"), "repeated_windows")
    place = Window.partitionBy("anchor", "stretch").orderBy("at")
    return (windows.join(again, "window").withColumn("run", F.col("at") - F.row_number().over(place))
            .groupBy("anchor", "stretch", "run").agg(F.min("at").alias("from"), (F.max("at") + length).alias("to"))
            .select("anchor", "stretch", "from", "to"))


def repeated_spans(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text_hash`` and ``spans`` (byte ranges, which may overlap) of every text with a repeated passage."""
    texts = docs.select(F.xxhash64(text_col).alias("text_hash"), F.xxhash64(id_col, text_col).alias("row_hash"),
                        F.col(text_col).alias("text")).where(F.octet_length("text") >= length)
    function, schema = _stretches(length)
    all_stretches = Scratch(texts.mapInArrow(tidy(function), schema), "stretches")
    rows = all_stretches.rows
    # Written first: Spark splits a frequent anchor over several tasks only in a join of two plain tables.
    again = stored(rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("stretch").alias("a"), F.max("stretch").alias("b"))
                   .where("n > 1"), "anchors")
    rows = stored(rows.join(again.select("anchor", (F.col("a") != F.col("b")).alias("several")), "anchor"), "anchored")
    all_stretches.drop()
    kinds = stored(rows.groupBy("anchor", "stretch", "several").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row_hash", "start", "windows")).alias("at")), "kinds")

    # One copy of each stretch whose anchor has others too, with its bytes.
    large = stored(kinds.where("several").groupBy("anchor").agg(F.sum(F.col("at.windows") + length).alias("bytes"))
                   .where(F.col("bytes") > MOST_BYTES).select("anchor"), "large_anchors")

    def wanted(some: DataFrame) -> DataFrame:
        return some.groupBy("at.row_hash").agg(F.collect_list(F.struct("anchor", "stretch", "at.start", "at.windows")).alias("wanted"))

    small = kinds.where("several").join(large, "anchor", "left_anti")

    def cut(batches):
        for batch in batches:
            buffer, offsets = text_bytes(batch.column("text"))
            found = [(x["anchor"], x["stretch"], buffer[o + x["start"]:o + x["start"] + x["windows"] - 1 + length].tobytes())
                     for o, wanted in zip(offsets, batch.column("wanted").to_pylist()) for x in wanted]
            columns = zip(*found) if found else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))],
                                             ["anchor", "stretch", "bytes"])

    total = small.agg(F.sum(F.col("at.windows") + length)).first()[0] or 0
    task = F.pmod(F.xxhash64("anchor"), F.lit(1 + total // TASK_BYTES))
    parts = (texts.join(wanted(small), "row_hash").select("text", "wanted").mapInArrow(tidy(cut), "anchor long, stretch long, bytes binary")
             .groupBy(task.alias("task")).applyInArrow(_expanded(length), "anchor long, stretch long, from long, to long"))
    if large.take(1):
        parts = parts.union(_counted_windows(texts, wanted(kinds.where("several").join(large, "anchor")), length))
    whole = kinds.where("n > 1").select("anchor", "stretch", F.lit(0).cast("long").alias("from"),
                                        (F.col("at.windows") - 1 + length).alias("to"))
    once = kinds.where("n = 1").select("anchor", "stretch")
    spans = whole.union(parts.join(once, ["anchor", "stretch"]).select("anchor", "stretch", "from", "to"))
    return (rows.join(spans, ["anchor", "stretch"]).groupBy("text_hash")
            .agg(F.collect_set(F.struct((F.col("start") + F.col("from")).alias("start"),
                                        (F.col("start") + F.col("to")).alias("end"))).alias("spans")))


def united(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((s["start"], s["end"]) for s in spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def long_enough(data: bytes, start: int, end: int, words: int, size: int) -> bool:
    """Whether ``data[start:end]`` has ``size`` bytes, or ``words`` words that it doesn't cut."""
    if end - start >= size:
        return True
    part = data[start:end]
    cut = start > 0 and bool(data[start - 1:start].strip() and part[:1].strip())
    cut += end < len(data) and bool(data[end:end + 1].strip() and part[-1:].strip())
    return len(part.split()) - cut >= words


def drop_passages(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                  keep: tuple[str, ...] = (), least_words: int = 0, least_bytes: int = 0) -> DataFrame:
    """One row per document: ``id_col``, the columns ``keep`` unchanged, ``n_bytes``, ``n_removed``,
    ``n_spans``, ``kept_sha256`` and the remaining ``kept_text``.

    Every byte that a string of ``length`` bytes covers which also starts elsewhere, in this
    document or another, is removed: all its occurrences go. Matches don't cross documents. With
    ``least_words``, a removed span also needs that many whole words or ``least_bytes`` bytes.
    ``kept_sha256`` is that of the remaining bytes; ``kept_text`` leaves out characters of which only
    a part remains. A null text counts as empty, and texts shorter than ``length`` stay whole. Repeated
    rows are copies of each other, so from ``length`` bytes on nothing of them remains. Null ids are
    kept, and an empty table gives an empty result.
    """
    names = [id_col, *keep]

    def cut(batches):
        for batch in batches:
            buffer, offsets = text_bytes(batch.column("text"))
            out = []
            for row, spans in enumerate(batch.column("spans").to_pylist()):
                data, at, kept, spans = buffer[offsets[row]:offsets[row + 1]].tobytes(), 0, [], united(spans or [])
                if least_words:
                    spans = [(a, b) for a, b in spans if long_enough(data, a, b, least_words, least_bytes)]
                for a, b in spans:
                    kept.append(data[at:a])
                    at = b
                rest = b"".join([*kept, data[at:]])
                out.append((len(data), len(data) - len(rest), len(spans), hashlib.sha256(rest).hexdigest(), rest.decode(errors="ignore")))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(names)], *(pa.array(c, t) for c, t in zip(columns, types))],
                [*(f"kept_{i}" for i in range(len(names))), "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    rows = docs.select(*(F.col(c).alias(f"kept_{i}") for i, c in enumerate(names)), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("text_hash"))
    schema = rows.drop("text", "text_hash").withColumns(
        {c: F.lit(0).cast("long") for c in ("n_bytes", "n_removed", "n_spans")} | {c: F.lit("") for c in ("kept_sha256", "kept_text")}).schema
    return (rows.join(repeated_spans(docs, length, id_col, text_col), "text_hash", "left").drop("text_hash")
            .mapInArrow(tidy(cut), schema).withColumnsRenamed({f"kept_{i}": c for i, c in enumerate(names)}))
