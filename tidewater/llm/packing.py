"""Packing tokenised documents into training sequences of a fixed length, by best fit.

Documents and gaps are kept sorted by size, and lengths are matched to gaps in bulk: all
documents of one length at once, longest first, each into the smallest gap that holds it.
Because lengths never exceed the sequence length, equal documents and equal gaps form runs, and
a sweep works on runs: a document's rank among those of its length says which gap of a run it
gets, so no two documents claim the same one. Gaps shrink, and the next sweep follows. The sweeps
see at most one number per length whatever the size of the corpus, and give the very packing that
one-at-a-time best fit would; ranking documents and placing them run in parallel over all rows.
"""

from __future__ import annotations

import base64
import bisect
import os
import re
import struct
import zlib
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import numbered, stored, tidy

#: Unicode white space. Byte-level BPE never joins a word to the white space after it, so a text
#: can be encoded word by word, each with the white space before it.
WHITE_SPACE = "\t-\r \x85\xa0" + "".join(map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
_WORD = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
CACHED_WORDS = 1_000_000
#: How the vocabulary splits text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordEncoder(dict):
    """Token ids of texts as little-endian 32-bit integers; a repeated word is encoded once.

    ``ranks`` is the content of a file of byte-pair ranks. A text is cut at the strings of ``special``, which
    have the ids given there; other strings that look like special tokens are ordinary text.
    """

    def __init__(self, ranks: bytes, special: Mapping[str, int] | None = None):
        import tiktoken

        by_bytes = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.ids_of = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=by_bytes, special_tokens={}).encode_ordinary
        self.special = {text: struct.pack("<I", i) for text, i in (special or {}).items()}
        self.cuts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if special else None

    def __missing__(self, word: str) -> bytes:
        ids = self.ids_of(word)
        self[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        if self.cuts and self.cuts.search(text):
            return b"".join(self.special.get(part) or b"".join(map(self.__getitem__, _WORD.findall(part)))
                            for part in self.cuts.split(text))
        return b"".join(map(self.__getitem__, _WORD.findall(text)))


#: The vocabulary's own mark between texts; where a text holds it, it is one token.
SPECIAL = {"<|endoftext|>": 50256}


def token_pieces(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", special: Mapping[str, int] = SPECIAL) -> DataFrame:
    """Tokenise each text, end it with ``end_id`` and cut it into pieces of ``capacity`` tokens,
    of which only the first may be shorter: ``id_col, piece, start, length, ids_crc32``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    end = int(end_id).to_bytes(4, "little")
    kind = docs.schema[id_col].dataType.simpleString()

    ranks = docs.sparkSession.sparkContext.broadcast(open(path, "rb").read())

    def cut(batches):
        encoder = WordEncoder(ranks.value, special)
        for batch in batches:
            rows, out = [], []
            for row, text in enumerate(batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                n = len(ids) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    out.append((piece, a, b - a, zlib.crc32(ids[4 * a:4 * b])))
            columns = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())),
                 *(pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64())))],
                ["id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(tidy(cut), f"id {kind}, piece int, start long, length long, ids_crc32 long"))


def best_fit(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, first rank, last rank, sequence, offset, each)``.

    Piece ``r`` of a row goes to sequence ``sequence + (r - first) // each``, at ``offset`` plus
    ``length`` times the remainder. ``counts`` maps each length (1 to ``capacity``) to its pieces.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of sequences (first, how many)
    sizes: list[int] = []
    placed, sequences = [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                bisect.insort(sizes, gap)
            gaps.setdefault(gap, []).append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = gap // length
            full, rest = min(n, left // each), 0
            if full < n:
                rest = left - full * each
            taken = full * each + rest
            placed.append((length, rank, rank + taken - 1, first, capacity - gap, each))
            leave(gap - each * length, first, full)
            if rest:
                leave(gap - rest * length, first + full, 1)
            leave(gap, first + full + bool(rest), n - full - bool(rest))
            rank, left = rank + taken, left - taken
    return placed


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents in sequences of at most ``capacity`` tokens, one row per piece.

    Adds ``sequence_id`` and ``offset`` to the columns of ``token_pieces``. A null or empty text is
    its end mark alone. Repeated rows are packed as often as they occur, null ids too; an empty
    table gives an empty result; other columns of the input are ignored.
    """
    pieces = stored(token_pieces(docs, capacity, tokenizer, 0, id_col, text_col), "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = docs.sparkSession.createDataFrame(
        best_fit(counts, capacity), "at long, first long, last long, sequence long, gap long, each long")
    ranked = numbered(pieces, ["length"], ["id", "piece", "ids_crc32"], "rank", sum(counts.values()))
    nth = F.col("rank") - F.col("first")
    return (ranked.join(F.broadcast(places), (F.col("length") == F.col("at")) & F.col("rank").between(F.col("first"), F.col("last")))
            .select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
                    (F.col("gap") + nth % F.col("each") * F.col("length")).alias("offset")))
