"""Language identification with unigram models over a fixed public vocabulary.

Each language has a probability for every vocabulary piece. A word can be cut into pieces in
many ways; its probability is the sum over all of them, by a forward pass over its bytes. A
text's score is the product over its words, and the answer is the language whose share of all
languages' scores is largest. The piece probabilities come from expectation-maximisation on the
words of a bounded sample of labelled texts; the vocabulary itself is never trained.

Distinct words of a slice of texts are scored together, as arrays, and remembered for the next ones.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import tidy
from tidewater.llm.words import WORDS_AND_SIGNS, Slice, slices

UNKNOWN = "und"
#: Longest piece, and longest stretch of a word scored at once, in bytes; longer words are scored
#: in stretches, since their probability would underflow.
PIECE_BYTES, STRETCH_BYTES = 12, 32
#: Distinct words whose scores a task remembers.
KNOWN_WORDS = 1 << 18


@dataclass
class LanguageModel:
    languages: list[str]
    #: Sorted hashes of the pieces, and in the same order their probability by language. The last
    #: row of ``chances`` is 0 and stands for strings that are no piece.
    pieces: np.ndarray
    chances: np.ndarray


def vocabulary_pieces(path: str) -> list[bytes]:
    """The distinct lower-case pieces of a SentencePiece vocabulary and all single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {bytes([b]) for b in range(256)}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).replace("▁", "").encode().lower()
            if 0 < len(piece) <= PIECE_BYTES:
                found.add(piece)
    return sorted(found)


def _piece_hashes(pieces: list[bytes]) -> np.ndarray:
    data = pa.array([0, *np.cumsum([len(p) for p in pieces])], pa.int32()).buffers()[1]
    texts = pa.StringArray.from_buffers(len(pieces), data, pa.py_buffer(b"".join(pieces)))
    out = [part.quick_hashes(part.offsets[:-1], part.offsets[1:]) for part in slices(texts, lower=True)]
    return np.concatenate(out)


def _stretches(part: Slice, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut byte ranges into stretches: start, length and the range each comes from."""
    n = -(-(ends - starts) // STRETCH_BYTES)
    word = np.repeat(np.arange(len(starts)), n)
    at = starts[word] + STRETCH_BYTES * (np.arange(len(word)) - np.repeat(np.cumsum(n) - n, n))
    return at, np.minimum(ends[word] - at, STRETCH_BYTES), word


class _Index:
    """Finds hashes among sorted ones through a table of their upper bits."""

    BITS = 20

    def __init__(self, hashes: np.ndarray):
        buckets = (hashes >> np.uint64(64 - self.BITS)).astype(np.int64)
        self.first = np.searchsorted(buckets, np.arange(1 << self.BITS)).astype(np.int32)
        self.most = int(np.bincount(buckets).max())
        self.missing = len(hashes)
        self.hashes = np.append(hashes, np.zeros(self.most, np.uint64))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, or ``missing``."""
        at = self.first[hashes >> np.uint64(64 - self.BITS)]
        out = np.where(self.hashes[at] == hashes, at, self.missing)
        for k in range(1, self.most):
            out = np.where(self.hashes[at + k] == hashes, at + k, out)
        return np.minimum(out, self.missing)


def _lattice(part: Slice, index: _Index, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``[end, size, word]``: the piece of that size which ends there, or ``index.missing``."""
    longest = int(lengths.max())
    out = np.full((longest + 1, PIECE_BYTES + 1, len(starts)), index.missing, np.int32)
    for end in range(1, longest + 1):
        some = slice(int(np.searchsorted(lengths, end)), None)
        for size in range(1, min(end, PIECE_BYTES) + 1):
            out[end, size, some] = index.find(part.quick_hashes(starts[some] + end - size, starts[some] + end))
    return out


def _forward(lattice: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """``[end, word, language]``: the probability of a word's first ``end`` bytes, over all cuts."""
    out = np.zeros((lattice.shape[0], lattice.shape[2], chances.shape[1]))
    out[0] = 1
    for end in range(1, len(out)):
        for size in range(1, min(end, PIECE_BYTES) + 1):
            out[end] += out[end - size] * chances[lattice[end, size]]
    return out


def _blocks(lengths: np.ndarray, languages: int) -> Iterator[np.ndarray]:
    """Words by length, so many at once that a block stays in the processor's cache or near it."""
    order, first = np.argsort(lengths, kind="stable"), 0
    most = max(64, (1 << 20) // (STRETCH_BYTES * (languages + PIECE_BYTES)))
    while first < len(order):
        yield order[first:first + most]
        first += most


def fit_pieces(words: list[str], counts: np.ndarray, languages: list[str], pieces: list[bytes],
               rounds: int = 4, smoothing: float = 0.05) -> LanguageModel:
    """Piece probabilities by expectation-maximisation; ``counts[word, language]`` weighs the words."""
    hashes = _piece_hashes(pieces)
    order = np.argsort(hashes)
    hashes, sizes = hashes[order], np.array([len(p) for p in pieces])[order]
    # A start that favours long pieces: each byte halves the chance less than a cut does.
    chances = np.repeat((0.25 ** (1 / sizes) / len(sizes))[:, None], len(languages), 1)
    index, lattices = _Index(hashes), []
    first = 0
    for part in slices(pa.array(words, pa.string()), lower=True):
        at, lengths, word = _stretches(part, part.offsets[:-1], part.offsets[1:])
        for some in _blocks(lengths, len(languages)):
            lattices.append((_lattice(part, index, at[some], lengths[some]), lengths[some], counts[first + word[some]]))
        first += len(part.offsets) - 1
    for _ in range(rounds):
        chances = np.vstack([chances / chances.sum(0), np.zeros(len(languages))])
        expected = np.full_like(chances, smoothing)
        for lattice, lengths, weight in lattices:
            ahead = _forward(lattice, chances)
            behind = np.zeros_like(ahead)
            whole = (lengths, np.arange(len(lengths)))
            behind[whole] = weight / ahead[whole]
            for end in range(len(ahead) - 1, 0, -1):
                for size in range(1, min(end, PIECE_BYTES) + 1):
                    piece = lattice[end, size]
                    flow = behind[end] * chances[piece]
                    behind[end - size] += flow
                    used = flow * ahead[end - size]
                    for k in range(len(languages)):
                        expected[:, k] += np.bincount(piece, used[:, k], len(expected))
        chances = expected[:-1]
    return LanguageModel(languages, hashes, np.vstack([chances / chances.sum(0), np.zeros(len(languages))]))


def fit_languages(docs: DataFrame, vocabulary: str | None = None, lang_col: str = "lang", id_col: str = "doc_id",
                  text_col: str = "text", sample_rows: int = 300) -> LanguageModel:
    """Learn from at most ``sample_rows`` texts of each language, picked by a hash of their id.

    Rows without a language or an id are ignored. ``vocabulary`` is a SentencePiece file, by
    default ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("rank", "id"))
    known = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull())
    sample = (known.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"),
                           F.xxhash64(F.col(id_col).cast("string"), F.lit("sample")).alias("rank"))
              .withColumn("n", rank).where(F.col("n") <= sample_rows).select("id", "lang"))
    words = (known.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
             .select("lang", F.explode(F.split(F.lower("text"), "[^\\p{L}]+")).alias("word"))
             .where(F.col("word") != "").groupBy("lang", "word").count()).toPandas()
    table = words.pivot_table(index="word", columns="lang", values="count", fill_value=0, aggfunc="sum")
    if table.empty:
        return LanguageModel([], np.zeros(0, np.uint64), np.zeros((1, 0)))
    return fit_pieces(list(table.index), table.to_numpy(float), list(table.columns), vocabulary_pieces(path))


class WordScorer:
    """Log-likelihood of words by language. A word met before is looked up by its hash."""

    def __init__(self, pieces: np.ndarray, chances: np.ndarray):
        self.index, self.chances = _Index(pieces), chances
        self.known, self.scores = np.zeros(0, np.uint64), np.zeros((0, chances.shape[1]))

    def word_scores(self, part: Slice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """``[word, language]`` of the byte ranges ``starts:ends``."""
        hashes, first, same = np.unique(part.hashes(starts, ends), return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.known, assume_unique=True)
        if new.any():
            if len(self.known) + new.sum() > KNOWN_WORDS:  # start again from this slice's words
                self.known, self.scores, new = self.known[:0], self.scores[:0], np.ones(len(hashes), bool)
            known = np.append(self.known, hashes[new])
            scores = np.vstack([self.scores, self._scored(part, starts[first[new]], ends[first[new]])])
            order = np.argsort(known)
            self.known, self.scores = known[order], scores[order]
        return self.scores[np.searchsorted(self.known, hashes)[same]]

    def _scored(self, part: Slice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        at, lengths, word = _stretches(part, starts, ends)
        out = np.zeros((len(starts), self.chances.shape[1]))
        for some in _blocks(lengths, self.chances.shape[1]):
            whole = _forward(_lattice(part, self.index, at[some], lengths[some]), self.chances)
            np.add.at(out, word[some], np.log(whole[lengths[some], np.arange(len(some))]))
        return out

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        """``[text, language]``: log-likelihood of each text's words."""
        out = np.zeros((len(texts), self.chances.shape[1]))
        for part in slices(texts, lower=True, kinds=WORDS_AND_SIGNS):
            letters = WORDS_AND_SIGNS[part.data[part.word_starts]] == 1
            starts, ends = part.word_starts[letters], part.word_ends[letters]
            if not len(starts):
                continue
            scores = self.word_scores(part, starts, ends)
            text = np.searchsorted(part.offsets, starts, "right") - 1
            for k in range(self.chances.shape[1]):
                out[part.start:part.start + len(part.offsets) - 1, k] = np.bincount(text, scores[:, k], len(part.offsets) - 1)
        return out


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (the answer's share of all languages) of every row,
    and the columns ``keep`` unchanged.

    A null text, one without a letter, and any text under a model without languages is ``und``
    with score 0. Ties go to the language first in the alphabet. Repeated rows keep their rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.pieces, model.chances))
    names = (id_col, *keep)
    sent = names if text_col in names else (*names, text_col)
    lettered = F.coalesce(F.col(text_col).rlike("\\p{L}"), F.lit(False))
    rows = docs.select(*(F.col(c).alias(f"kept_{i}") for i, c in enumerate(sent)), lettered.alias("lettered"))

    def predicted(batches):
        languages, pieces, chances = shared.value
        scorer = WordScorer(pieces, chances) if languages else None
        for batch in batches:
            known = batch.column("lettered").to_numpy(zero_copy_only=False) & bool(languages)
            if scorer:
                logs = scorer.text_scores(batch.column(sent.index(text_col)))
                best = logs.argmax(1)
                score = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
            else:
                best, score = np.zeros(len(known), int), np.zeros(len(known))
            found = pa.array([languages[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], found, pa.array(np.where(known, score, 0.0))],
                                             [*(f"kept_{i}" for i in range(len(names))), "lang_pred", "score"])

    kept = [f"kept_{i}" for i in range(len(names))]
    schema = rows.select(kept).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    out = rows.mapInArrow(tidy(predicted), schema)
    return out.select(*(F.col(k).alias(c) for k, c in zip(kept, names)), "lang_pred", "score")
