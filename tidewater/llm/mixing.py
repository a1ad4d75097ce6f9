"""Mixing documents so that the domains reach target shares of the tokens.

A text need not belong to one domain: a classifier learnt from a labelled table gives each text a
probability for every domain. Each document then gets a rate, how often it should appear, so that
the expected tokens of each domain (rate times tokens times probability) match the targets.
The rates solve a least-squares problem with rates of 0 or more, by projected gradient steps.
A step's gradient is one number per domain, summed over all documents in parallel; a document's
rate follows from its own probabilities and the gradients so far, so no rate is ever stored or sent.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import stored, tidy
from tidewater.llm.words import slices

BITS = 18


@dataclass
class DomainModel:
    """Log-probabilities of hashed words, ``logs[slot, domain]``."""

    domains: list[str]
    logs: np.ndarray


def fit_domains(labelled: DataFrame, domain_col: str, id_col: str = "doc_id", text_col: str = "text",
                sample_rows: int = 300, smoothing: float = 0.1) -> DomainModel:
    """Word frequencies by domain, from at most ``sample_rows`` texts of each, picked by a hash of
    their id. Rows without a domain or an id are ignored."""
    rank = F.row_number().over(Window.partitionBy("domain").orderBy("rank", "id"))
    known = labelled.where(F.col(domain_col).isNotNull() & F.col(id_col).isNotNull())
    sample = (known.select(F.col(id_col).alias("id"), F.col(domain_col).cast("string").alias("domain"),
                           F.xxhash64(F.col(id_col).cast("string"), F.lit("sample")).alias("rank"))
              .withColumn("n", rank).where(F.col("n") <= sample_rows).select("id", "domain"))

    def hashed(batches):
        for batch in batches:
            for part in slices(batch.column("text"), lower=True):
                slots = part.word_hashes() >> np.uint64(64 - BITS)
                text = part.start + np.searchsorted(part.offsets, part.word_starts, "right") - 1
                yield pa.RecordBatch.from_arrays([batch.column("domain").take(pa.array(text)), pa.array(slots.astype(np.int64))],
                                                 ["domain", "slot"])

    counts = (known.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
              .select("domain", "text").mapInArrow(hashed, "domain string, slot long")
              .groupBy("domain", "slot").count()).toPandas()
    domains = sorted(counts["domain"].unique())
    table = np.full((1 << BITS, len(domains)), smoothing)
    table[counts["slot"].to_numpy(int), np.searchsorted(domains, counts["domain"].to_numpy(object)).astype(int)] += counts["count"]
    return DomainModel(domains, np.log(table / table.sum(0)))


def posteriors(texts: pa.Array, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and its probability for each domain. The evidence of ``n`` words counts
    as that of its square root, as words of one text are far from independent; a text without
    words is spread evenly."""
    n, out = np.zeros(len(texts), np.int64), np.zeros((len(texts), logs.shape[1]))
    for part in slices(texts, lower=True):
        here = slice(part.start, part.start + len(part.offsets) - 1)
        n[here] = np.diff(part.word_offsets)
        text = np.searchsorted(part.offsets, part.word_starts, "right") - 1
        found = logs[part.word_hashes() >> np.uint64(64 - BITS)]
        for k in range(logs.shape[1]):
            out[here, k] = np.bincount(text, found[:, k], len(part.offsets) - 1)
    out /= np.sqrt(np.maximum(n, 1))[:, None]
    out = np.exp(out - out.max(1, keepdims=True, initial=-np.inf))
    return n, out / out.sum(1, keepdims=True)


def rates(shares: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Rates after the given gradient steps: from 1 on, and never below 0."""
    out = np.ones(len(shares))
    for step in steps:
        out = np.maximum(0, out - shares @ step)
    return out


def fit_steps(measured: DataFrame, n_domains: int, weights: np.ndarray | None, smoothing: float = 0.7,
              tolerance: float = 1e-3, most: int = 40) -> list[np.ndarray]:
    """Gradient steps until every domain's expected tokens are within ``tolerance`` of its target.

    Without ``weights`` the targets are the present shares to the power ``smoothing``, which lifts
    rare domains. Targets are scaled so that the domain most above its weight keeps its tokens and
    the others grow: mixing repeats documents rather than losing them."""
    def totals(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens of each domain, and how they change with a step in each direction."""
        def summed(batches):
            for batch in batches:
                shares = batch.column("shares").flatten().to_numpy().reshape(-1, n_domains)
                tokens, rate = batch.column("n_tokens").to_numpy(), rates(shares, steps)
                effect = (shares * (tokens * (rate > 0))[:, None]).T @ shares
                sums = np.concatenate([(tokens * rate) @ shares, effect.ravel()])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["k", "tokens"])
        found = measured.mapInArrow(summed, "k long, tokens double").groupBy("k").agg(F.sum("tokens").alias("tokens")).collect()
        out = np.zeros(n_domains * (n_domains + 1))
        for row in found:
            out[row["k"]] = row["tokens"]
        return out[:n_domains], out[n_domains:].reshape(n_domains, n_domains)

    now, effect = totals([])
    start = now
    if not start.sum():
        return []
    weights = start ** smoothing if weights is None else weights
    weights = np.where(start > 0, weights, 0) / weights[start > 0].sum()
    goal = weights * (start[weights > 0] / weights[weights > 0]).max()
    steps: list[np.ndarray] = []
    while len(steps) < most and (np.abs(now - goal) > tolerance * np.maximum(goal, 1)).any():
        # Scaled by the curvature of the squares: domains that the classifier hardly tells apart need long steps.
        steps.append(np.linalg.lstsq(effect, now - goal, rcond=1e-9)[0])
        now, effect = totals(steps)
    if (np.abs(now - goal) > tolerance * np.maximum(goal, 1)).any():
        warnings.warn(f"target shares {goal / goal.sum()} cannot be reached; the nearest found are {now / now.sum()}", stacklevel=2)
    return steps


def mixing_rates(docs: DataFrame, model: DomainModel, weights: Mapping[str, float] | None = None, id_col: str = "doc_id",
                 text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``id_col``, the columns ``keep`` unchanged, ``n_tokens`` (words),
    ``shares`` (domain probabilities in the order of ``model.domains``), ``rate`` and ``copies``.

    ``copies`` is the rate rounded up or down by a hash of the id, so that its mean is the rate.
    ``weights`` gives each domain's target share (absent ones: 0); see ``fit_steps`` for the default.
    Null and empty texts have no tokens and are spread evenly over the domains. A model without
    domains gives every row the rate 1. Repeated rows keep their rows; null ids are kept.
    """
    n_domains = len(model.domains)
    shared = docs.sparkSession.sparkContext.broadcast(model.logs)
    names = [id_col, *keep]
    sent = names if text_col in names else [*names, text_col]

    def measuring(kept: int, text_at: int, steps: list[np.ndarray]):
        def measured(batches):
            for batch in batches:
                n, shares = posteriors(batch.column(text_at), shared.value)
                rate = rates(shares, steps)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:kept], pa.array(n), pa.array(list(shares), pa.list_(pa.float64())), pa.array(rate)],
                    [*(f"kept_{i}" for i in range(kept)), "n_tokens", "shares", "rate"])
        return measured

    added = "n_tokens long, shares array<double>, rate double"
    small = stored(docs.select(text_col).mapInArrow(tidy(measuring(0, 0, [])), added), "shares")
    given = None if weights is None else np.array([float(weights.get(d, 0)) for d in model.domains])
    steps = fit_steps(small.select("n_tokens", "shares"), n_domains, given) if n_domains else []
    rows = docs.select(*(F.col(c).alias(f"kept_{i}") for i, c in enumerate(sent)))
    schema = rows.select([f"kept_{i}" for i in range(len(names))]).withColumns({"n_tokens": F.lit(0).cast("long"), "shares": F.array(F.lit(0.0)),
                                            "rate": F.lit(0.0)}).schema
    chance = F.pmod(F.xxhash64("kept_0", "n_tokens"), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")
    return (rows.mapInArrow(tidy(measuring(len(names), sent.index(text_col), steps)), schema).withColumn("copies", copies.cast("int"))
            .withColumnsRenamed({f"kept_{i}": c for i, c in enumerate(names)}))
