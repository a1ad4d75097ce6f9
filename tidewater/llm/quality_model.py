"""A quality classifier: logistic regression on hashed word n-grams (runs of signs are words too).

Training follows the regularised leader (FTRL-proximal): one pass of updates over a bounded
sample of labelled texts, each coordinate with its own learning rate, and an L1 term that keeps
unhelpful n-grams at exactly zero. The sample is the only thing that one task sees whole, and
``sample_rows`` bounds it. Scoring is a sparse dot product per text, in parallel over all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import WORDS_AND_SIGNS, mixed, shingles, slices

BITS = 20


@dataclass
class QualityModel:
    """Weights by n-gram slot (the last one is the bias)."""

    weights: np.ndarray
    sizes: tuple[int, ...]


def _slots(words: np.ndarray, sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The slots of a text's n-grams and their values: damped counts, scaled to unit length, so
    that long texts don't outweigh short ones."""
    grams = [mixed(shingles(words, n) + np.uint64(n)) for n in sizes if len(words) >= n]
    if not grams:
        return np.zeros(0, np.int64), np.zeros(0)
    slots, counts = np.unique((np.concatenate(grams) >> np.uint64(64 - BITS)).astype(np.int64), return_counts=True)
    return slots, np.sqrt(counts / counts.sum())


def _features(texts: pa.Array, sizes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for part in slices(texts, kinds=WORDS_AND_SIGNS):
        hashes = part.word_hashes()
        for a, b in zip(part.word_offsets, part.word_offsets[1:]):
            yield _slots(hashes[a:b], sizes)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, sizes: tuple[int, ...], updates: int = 24_000,
                      alpha: float = 10.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.0) -> QualityModel:
    """FTRL-proximal over rows of slots and values, in as many passes as make ``updates`` updates
    (at least one, at most 20)."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(min(20, max(1, updates // max(1, len(rows))))):
        for (slots, values), label in zip(rows, labels):
            at = np.append(slots, 1 << BITS)
            x = np.append(values, 1.0)
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return QualityModel(weights(np.arange((1 << BITS) + 1)).astype(np.float32), sizes)


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
                sample_rows: int = 8000, sizes: tuple[int, ...] = (1, 2)) -> QualityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``id_col``, ``label_col`` of 0 or 1) marks.

    At most ``sample_rows`` labels are used, picked by a hash of their id, so that reruns learn
    the same model; being so few, they are broadcast to the scan of the texts. Rows without a
    label or an id are ignored; without any labelled text every score is 0.5.
    """
    sample = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"),
                      F.xxhash64(F.col(id_col).cast("string"), F.lit("sample")).alias("rank"))
              .orderBy("rank", "label").limit(sample_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")

    def hashed(batches):
        for batch in batches:
            found = list(_features(batch.column("text"), sizes))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x for x, _ in found], pa.list_(pa.int64())),
                 pa.array([x for _, x in found], pa.list_(pa.float64())),
                 batch.column("label"), batch.column("rank")], ["slots", "values", "label", "rank"])

    rows = texts.mapInArrow(hashed, "slots array<long>, values array<double>, label double, rank long").toArrow().sort_by("rank")
    features = [(np.asarray(x.values), np.asarray(y.values)) for x, y in zip(rows.column("slots"), rows.column("values"))]
    return follow_the_leader(features, rows.column("label").to_numpy(), sizes)


def quality_scores(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every row; an empty or null text gets the score of the bias."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.sizes))

    def scored(batches):
        weights, sizes = shared.value
        weights = weights.astype(np.float64)
        for batch in batches:
            out = [weights[slots] @ values for slots, values in _features(batch.column("text"), sizes)]
            scores = 1 / (1 + np.exp(-(np.array(out, float) + weights[-1])))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(scored, f"id {kind}, score double").withColumnRenamed("id", id_col))


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a row is kept from training: one in ``folds``, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))
