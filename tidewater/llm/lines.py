"""Removing lines and sentences that already occurred, in this document or an earlier one.

A unit is a line, cut further where a sentence ends, so that a passage pasted into the middle of
a line is found too. Short units count together with their neighbours: from every unit on, and up
to every unit, the shortest run with enough words is taken, so that a repeated passage is covered from
its first unit to its last, however short they are. Runs are normalised (A-Z folded, signs and
spacing ignored) and hashed; equal digests are grouped over the whole corpus, the occurrence with the
lowest document id and position stays, and the others are cut out of their texts. Offsets refer to
the original text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored
from tidewater.llm.words import WORDS_AND_SIGNS, run_hashes, slices, text_bytes

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?"]] = True


def unit_runs(sizes: np.ndarray, texts: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last unit of the shortest runs of ``min_words`` words or more that start or end at
    each unit, within one text. ``sizes`` are the units' words, one at least."""
    ends = np.cumsum(sizes)
    starts, at = ends - sizes, np.arange(len(sizes))
    last = np.searchsorted(ends, starts + min_words)
    first = np.searchsorted(starts, ends - min_words, "right") - 1
    ahead, behind = last < len(sizes), (first >= 0) & (first < at)
    one, other = np.append(at[ahead], first[behind]), np.append(last[ahead], at[behind])
    inside = texts[one] == texts[other]
    return np.divmod(np.unique(one[inside] * len(sizes) + other[inside]), max(1, len(sizes)))


def text_runs(docs: DataFrame, min_words: int, id_col: str, text_col: str) -> DataFrame:
    """``id, text_hash, start, end, digest, n_words`` of the shortest runs of units with
    ``min_words`` words or more.

    A run reaches to the start of the next unit, so cutting it leaves no gap behind."""
    kind = docs.schema[id_col].dataType.simpleString()

    def found(batches):
        for batch in batches:
            rows, starts, ends, digests, sizes = ([np.zeros(0, np.int64)] for _ in range(5))
            digests[0] = np.zeros(0, np.uint64)
            for part in slices(batch.column("text"), lower=True, kinds=WORDS_AND_SIGNS):
                n = len(part.word_starts)
                if not n:
                    continue
                lines = np.concatenate([[0], np.cumsum(part.data == 0x0A)])[part.word_starts]
                last = part.data[part.word_ends - 1]
                spaced = np.append(part.word_starts[1:] > part.word_ends[:-1], True)
                new = np.ones(n, bool)
                new[1:] = (lines[1:] != lines[:-1]) | (_ENDS[last] & spaced)[:-1]
                new[part.word_offsets[part.word_offsets < n]] = True
                first = np.flatnonzero(new)
                text = np.searchsorted(part.offsets, part.word_starts[first], "right") - 1
                begin = part.word_starts[first]
                until = np.minimum(np.append(begin[1:], len(part.data)), part.offsets[text + 1])
                words = WORDS_AND_SIGNS[part.data[part.word_starts]] == 1
                before = np.concatenate([[0], np.cumsum(words)])
                a, b = before[first], before[np.append(first[1:], n)]
                worded = np.flatnonzero(b > a)
                one, other = (worded[x] for x in unit_runs((b - a)[worded], text[worded], min_words))
                for column, values in ((rows, part.start + text[one]), (starts, begin[one] - part.offsets[text[one]]),
                                       (ends, until[other] - part.offsets[text[one]]), (sizes, b[other] - a[one]),
                                       (digests, run_hashes(part.word_hashes()[words], a[one], b[other]))):
                    column.append(values)
            at = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), batch.column("text_hash").take(at), pa.array(np.concatenate(starts)),
                 pa.array(np.concatenate(ends)), pa.array(np.concatenate(digests).view(np.int64)),
                 pa.array(np.concatenate(sizes))], ["id", "text_hash", "start", "end", "digest", "n_words"])

    return (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
            .mapInArrow(found, f"id {kind}, text_hash long, start long, end long, digest long, n_words long"))


def _joined(spans: list[dict]) -> list[dict]:
    """Sorted spans, those that overlap as one."""
    out: list[dict] = []
    for span in spans:
        if out and span["start"] < out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(span)
    return out


def cut_spans(batches):
    """Over ``id, text, spans`` (sorted): the text without its spans, overlapping ones joined, and their bytes."""
    for batch in batches:
        buffer, offsets = text_bytes(batch.column("text"))
        texts, removed = [], []
        joined = [_joined(spans or []) for spans in batch.column("spans").to_pylist()]
        for row, spans in enumerate(joined):
            data, at, kept = buffer[offsets[row]:offsets[row + 1]].tobytes(), 0, []
            for span in spans:
                kept.append(data[at:span["start"]])
                at = span["end"]
            kept.append(data[at:])
            texts.append(b"".join(kept).decode())
            removed.append(len(data) - len(texts[-1].encode()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(texts, pa.string()), pa.array(joined, batch.schema.field("spans").type), pa.array(removed, pa.int64())],
            ["id", "text", "spans", "n_removed_bytes"])


def drop_repeated_units(docs: DataFrame, min_words: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_removed`` spans, ``n_removed_bytes``, the ``spans`` in
    the original text (byte offsets), and the remaining ``text``.

    A line or sentence goes if it stands in a run of ``min_words`` words or more that an earlier place
    has too; runs that overlap are one span. Repeated passages of fewer words stay. A null text counts as empty. Rows that
    repeat both id and text count as one document and keep the same units; among equal ids with
    different texts the order is that of a hash of the text. Null ids come first. An empty table
    gives an empty result; other columns are ignored.
    """
    units = stored(text_runs(docs, min_words, id_col, text_col), "runs")
    place = F.struct(*(F.col(c).alias(f"first_{c}") for c in ("id", "text_hash", "start")))
    repeated = (units.groupBy("digest", "n_words").agg(F.min(place).alias("at"), F.max(place).alias("last"))
                .where(~F.col("at").eqNullSafe(F.col("last"))).select("digest", "n_words", "at.*"))
    first = F.lit(True)
    for c in ("id", "text_hash", "start"):
        first = first & F.col(c).eqNullSafe(F.col(f"first_{c}"))
    spans = (units.join(repeated, ["digest", "n_words"]).where(~first)
             .groupBy("id", "text_hash")
             .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")))
    a, b = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("text_hash")).alias("a"), spans.alias("b")
    same = F.col("a.id").eqNullSafe(F.col("b.id")) & (F.col("a.text_hash") == F.col("b.text_hash"))
    joined = a.join(b, same, "left").select("a.id", "a.text", "b.spans")
    schema = joined.withColumn("n_removed_bytes", F.lit(0).cast("long")).schema
    return (joined.mapInArrow(cut_spans, schema)
            .select(F.col("id").alias(id_col), F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_removed"),
                    "n_removed_bytes", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"), "text"))
