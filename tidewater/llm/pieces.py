"""SentencePiece byte-pair encoding and decoding in numpy, with the ids of the library itself.

1. A text's spaces become "▁", one more goes in front, and the text is cut into words: no piece of a
   vocabulary holds a "▁" after another character. Each word is encoded once and remembered.
2. New words are merged together in rounds. All their symbols lie in one flat array. A round looks up
   the rank of every neighbouring pair, takes each word's least (a segmented minimum), and merges
   that pair wherever the word has it, from the left, in one step. The array is then compacted; words
   without a pair leave it, and the rounds end when none remains.
3. The library merges one pair at a time. A round gives the same result unless the new piece could go
   on merging before its next occurrence does. The vocabulary says for which pieces that can be: of
   those, and of pieces with equal ranks, a round merges only a word's leftmost pair.
4. Decoding gathers the bytes of all ids at once from one table.
"""

from __future__ import annotations

import codecs
import functools
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import shipped, tidy
from tidewater.llm.words import SLICE_BYTES

SPACE = "▁"
#: Characters of words that an encoder remembers before it starts afresh.
REMEMBERED = 3_000_000

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class Spelling:
    """Byte strings by number, joined for many numbers at once."""

    def __init__(self, strings: Sequence[bytes]):
        self.lengths = np.array([len(s) for s in strings], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(strings), np.uint8)

    def join(self, numbers: np.ndarray) -> np.ndarray:
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        return self.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[numbers] - ends + lengths, lengths)]


def slice_rows(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``limit`` bytes each; a longer text is a range of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield first, last
        first = last


def lists(values: np.ndarray, counts: Sequence[int]) -> pa.Array:
    """An Arrow list column whose rows take ``counts`` of the ``values`` each."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts, dtype=np.int64)).astype(np.int32)), pa.array(values))


class PieceModel:
    """The vocabulary of a SentencePiece BPE model with byte fallback, and its merge rules.

    The model must keep texts as they are (no normalisation) apart from a "▁" in front and for spaces.
    """

    def __init__(self, path: str):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(library.get_piece_size())
        self.size = len(ids)
        names = [library.id_to_piece(i) for i in ids]
        kinds = ["control" if library.is_control(i) else "byte" if library.is_byte(i) else "unknown" if library.is_unknown(i)
                 else "piece" for i in ids]
        self.bytes = np.zeros(256, np.int32)
        spelt = []
        for i, (name, kind) in enumerate(zip(names, kinds)):
            if kind == "byte":
                self.bytes[int(name[3:5], 16)] = i
            spelt.append({"control": b"", "byte": bytes([int(name[3:5], 16)]) if kind == "byte" else b"",
                          "unknown": " ⁇ ".encode()}.get(kind, name.replace(SPACE, " ").encode()))
        self.spelling = Spelling(spelt)
        self.opens = np.array([kind == "piece" and name.startswith(SPACE) for name, kind in zip(names, kinds)])

        piece = {name: i for i, (name, kind) in enumerate(zip(names, kinds)) if kind == "piece"}
        self.characters = np.full(0x110000, -1, np.int32)
        for name, i in piece.items():
            if len(name) == 1:
                self.characters[ord(name)] = i
        long = {name: i for name, i in piece.items() if len(name) > 1}
        if any(self.characters[ord(c)] < 0 or (c == SPACE and name.lstrip(SPACE).count(SPACE)) for name in long for c in name):
            raise ValueError("a piece holds a character that is no piece, or a space after another character")
        score = {i: library.get_score(i) for i in long.values()}
        ranks = {s: rank for rank, s in enumerate(sorted(set(score.values()), reverse=True))}
        rank = {i: ranks[s] for i, s in score.items()}
        shared = np.bincount(list(rank.values()), minlength=1) > 1
        self.ranks, self.alone = np.zeros(self.size, np.int64), np.zeros(self.size, bool)
        pairs = {}
        for name, i in long.items():
            self.ranks[i] = rank[i]
            self.alone[i] |= shared[rank[i]]
            for k in range(1, len(name)):
                left, right = piece.get(name[:k]), piece.get(name[k:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = i
                    for part in (left, right):
                        self.alone[part] |= rank.get(part, -1) >= rank[i]
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in sorted(pairs)], np.int64)
        #: Neighbouring characters that some piece holds; all others can be cut apart.
        self.together = np.unique(np.array([int(self.characters[ord(a)]) * self.size + int(self.characters[ord(b)])
                                            for name in long for a, b in zip(name, name[1:])], np.int64))
        held = {c for name in long for c in name}
        single = "".join(c for c in "\t\n" if c not in held)
        self.words = re.compile(f"{SPACE}*[^{SPACE}{single}]+|{SPACE}+" + (f"|[{single}]+" if single else ""))

    def merge(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` one after the other, and how many each has."""
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbols = self.characters[points].astype(np.int64)
        unknown = np.flatnonzero(symbols < 0)
        if len(unknown):  # spelt in bytes, which never merge
            spelt = {c: self.bytes[list(chr(c).encode("utf-8", "surrogatepass"))] for c in np.unique(points[unknown]).tolist()}
            lengths = np.ones(len(symbols), np.int64)
            lengths[unknown] = [len(spelt[c]) for c in points[unknown].tolist()]
            owner = np.repeat(owner, lengths)
            symbols = np.repeat(symbols, lengths)
            symbols[symbols < 0] = np.concatenate([spelt[c] for c in points[unknown].tolist()])
        if not len(symbols):
            return symbols.astype(np.int32), np.zeros(len(words), np.int64)

        place = np.arange(len(symbols))
        joint = _found(self.together, symbols[:-1] * self.size + symbols[1:])[0] & (owner[1:] == owner[:-1])
        part = np.cumsum(np.append(True, ~joint))
        done = []
        while len(symbols):
            known, at = _found(self.pairs, symbols[:-1] * self.size + symbols[1:])
            known &= part[1:] == part[:-1]
            piece = np.where(known, self.merged[at], -1)
            starts = np.flatnonzero(np.diff(part, prepend=part[0] - 1))
            n = len(symbols)
            keys = np.full(n, np.iinfo(np.int64).max)
            keys[:-1][known] = self.ranks[piece[known]] * n + np.flatnonzero(known)
            least = np.minimum.reduceat(keys, starts)
            sizes = np.diff(np.append(starts, n))
            open_ = np.repeat(least < np.iinfo(np.int64).max, sizes)
            done.append((place[~open_], symbols[~open_]))
            # The leftmost pair of each part, and the equal ones to its right that don't overlap.
            first = least[least < np.iinfo(np.int64).max] % n
            wanted = np.full(len(starts), -2)
            wanted[least < np.iinfo(np.int64).max] = np.where(self.alone[piece[first]], -2, piece[first])
            again = np.flatnonzero(piece == np.repeat(wanted, sizes)[:-1])
            run = np.flatnonzero(np.diff(again, prepend=-2) != 1)
            nth = np.arange(len(again)) - np.repeat(run, np.diff(np.append(run, len(again))))
            chosen = np.union1d(first, again[nth % 2 == 0]).astype(np.int64)
            symbols[chosen] = piece[chosen]
            open_[chosen + 1] = False
            symbols, part, place = symbols[open_], part[open_], place[open_]
        places = np.concatenate([p for p, _ in done])
        order = np.argsort(places)
        return (np.concatenate([s for _, s in done])[order].astype(np.int32),
                np.bincount(owner[places], minlength=len(words)))


def _found(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``keys`` the sorted ``table`` holds, and where."""
    if not len(table):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[at] == keys, at


class PieceEncoder:
    """Encodes texts; words met before are looked up."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.known: dict[str, bytes] = {}
        self.remembered = 0

    def words_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit integers."""
        new = list(set(words).difference(self.known))
        if new:
            if self.remembered > REMEMBERED:
                self.known, self.remembered = {}, 0
                new = list(set(words))
            ids, counts = self.model.merge(new)
            data, ends = ids.astype("<i4").tobytes(), 4 * np.cumsum(counts)
            self.known.update(zip(new, (data[b - 4 * n:b] for b, n in zip(ends.tolist(), counts.tolist()))))
            self.remembered += sum(map(len, new))
        return [self.known[w] for w in words]

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text."""
        words = [self.model.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        ids = self.words_ids([w for own in words for w in own])
        ends = np.cumsum([len(own) for own in words])
        return [np.frombuffer(b"".join(ids[end - len(own):end]), "<i4") for own, end in zip(words, ends.tolist())]


def decode(model: PieceModel, ids: np.ndarray, counts: np.ndarray) -> list[str]:
    """The texts whose ids follow each other in ``ids``, ``counts`` of them each.

    The space in front of a text goes; bytes that are not UTF-8 become U+FFFD each."""
    owner = np.repeat(np.arange(len(counts)), counts)
    heard = model.spelling.lengths[ids] > 0  # control ids have no text
    ids, owner = ids[heard], owner[heard]
    data = model.spelling.join(ids).tobytes()
    lengths = np.bincount(owner, model.spelling.lengths[ids], len(counts)).astype(np.int64)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    starts[owner[first]] += model.opens[ids[first]]
    return [data[a:b].decode("utf-8", "each_byte") for a, b in zip(starts.tolist(), ends.tolist())]


@functools.lru_cache(4)
def piece_model(path: str | None = None) -> PieceModel:
    """The model in ``path``, by default the 32,000 pieces in the folder ``TOKENIZER_DIR``."""
    return PieceModel(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_pieces(docs: DataFrame, model: str | None = None, text_col: str = "text", out: str = "piece_ids",
                  decoded: str | None = None) -> DataFrame:
    """``docs`` with the ids of each text in ``out`` in place of ``text_col``, without begin or end ids.
    ``decoded`` names a column for the text that the ids decode to, for use where both are wanted.

    ``model`` is a SentencePiece file (BPE with byte fallback, texts kept as they are). Strings that look like
    control pieces are ordinary text. A null or empty text has no ids. All other columns stay as they are,
    repeated rows too; a column that is already called ``out`` is replaced. An empty table gives an empty
    result. A text is encoded as a whole: a task needs some 50 times the size of its longest text.
    """
    vocabulary = shipped(docs.sparkSession, piece_model(model))
    kept = [c for c in docs.columns if c not in (text_col, out, decoded)]
    rows = docs.select(F.col(text_col).alias("text"), *(F.col(c).alias(f"kept_{i}") for i, c in enumerate(kept)))

    def encoded(batches):
        encoder = PieceEncoder(vocabulary())
        for batch in batches:
            for a, b in slice_rows(batch.column(0)):
                part = batch.slice(a, b - a)
                ids = encoder.encode([t or "" for t in part.column(0).to_pylist()])
                flat, counts = np.concatenate(ids), np.array(list(map(len, ids)))
                texts = [pa.array(decode(encoder.model, flat, counts), pa.string())] if decoded else []
                yield pa.RecordBatch.from_arrays([lists(flat, counts), *part.columns[1:], *texts],
                                                 ["ids", *part.schema.names[1:], *(["decoded"] if decoded else [])])

    schema = rows.withColumn("text", F.array(F.lit(0))).withColumnRenamed("text", "ids")
    schema = schema.withColumn("decoded", F.lit("")).schema if decoded else schema.schema
    return rows.mapInArrow(tidy(encoded), schema).withColumnsRenamed({"ids": out, "decoded": decoded or "decoded"} | {f"kept_{i}": c for i, c in enumerate(kept)})


def decode_pieces(encoded: DataFrame, model: str | None = None, ids_col: str = "piece_ids", out: str = "text") -> DataFrame:
    """``encoded`` with the text of the ids in ``ids_col`` added as ``out``, as the library decodes them.

    Null or empty ids give an empty text. Other columns stay; one that is already called ``out`` is replaced.
    """
    vocabulary = shipped(encoded.sparkSession, piece_model(model))
    kept = [c for c in encoded.columns if c != out]
    rows = encoded.select(F.coalesce(F.col(ids_col), F.array().cast("array<int>")).alias("ids"),
                          *(F.col(c).alias(f"kept_{i}") for i, c in enumerate(kept)))

    def decoded(batches):
        known = vocabulary()
        for batch in batches:
            ids = batch.column(0)
            counts = pc.list_value_length(ids).to_numpy(zero_copy_only=False)
            ends = np.cumsum(counts, dtype=np.int64)
            first = 0
            while first < len(counts):
                before = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES // 4, "right")))
                own = ids.slice(first, last - first).flatten().to_numpy(zero_copy_only=False)
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([pa.array(decode(known, own, counts[first:last]), pa.string()), *part.columns[1:]],
                                                 ["text", *part.schema.names[1:]])
                first = last

    schema = rows.withColumn("ids", F.lit("")).withColumnRenamed("ids", "text").schema
    return rows.mapInArrow(tidy(decoded), schema).withColumnsRenamed({"text": out} | {f"kept_{i}": c for i, c in enumerate(kept)})
