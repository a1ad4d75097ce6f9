"""Aligning the tokens of two vocabularies over the same texts, and how often each pair of ids meets.

Vocabulary A is byte-level BPE, B is SentencePiece BPE. Both see a text as the same bytes, a space in
front included. Where a token of each ends at one byte, the text is cut; between two cuts lies a
group, and the two tokens that end it are linked.

1. For each A id, the B id with the same bytes is looked up once (the identity map). Two tokens of
   equal bytes that end together also start together, so they are a group of their own: such links
   need no pair, only a counter for each A id, in an array as long as the vocabulary.
2. Only the links of irregular groups are counted as pairs. They end together, so one token's bytes end
   with the other's. That bounds the number of different pairs by the vocabularies, whatever the
   corpus: each token has at most as many endings as bytes.
3. The counts are therefore small enough to be sent to every task, which adds them up for each text.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.packing import WHITE_SPACE, WordEncoder
from tidewater.llm.pieces import SPACE, PieceEncoder, PieceModel, Spelling, lists, piece_model, slice_rows
from tidewater.llm.tables import shipped, stored, tidy
from tidewater.llm.words import text_bytes

#: Words whose A ids a task remembers before it starts afresh.
REMEMBERED_WORDS = 200_000


def byte_tokens(path: str) -> list[bytes]:
    """The bytes of each token of a file of byte-pair ranks."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


def identity_map(a_tokens: list[bytes], pieces: PieceModel) -> np.ndarray:
    """For each A id, the B id of the same bytes, or -1. A piece goes before a single byte's id."""
    by_bytes: dict[bytes, int] = {}
    data, spelling = pieces.spelling.data.tobytes(), pieces.spelling
    single = set(pieces.bytes.tolist())
    for i, (start, length) in enumerate(zip(spelling.starts.tolist(), spelling.lengths.tolist())):
        own = data[start:start + length]
        if own and (i not in single or own not in by_bytes):
            by_bytes[own] = i
    return np.array([by_bytes.get(t, -1) for t in a_tokens])


def word_pattern(pieces: PieceModel) -> re.Pattern:
    """Words, each with the white space before it, that neither vocabulary joins to the next one.
    White space that some piece holds after a character (such as ";" and a carriage return) cuts nothing."""
    names = {c for c in WHITE_SPACE if c != " " and pieces.characters[ord(c)] >= 0
             and (pieces.together % pieces.size == pieces.characters[ord(c)]).any()}
    space, joined = re.escape(WHITE_SPACE), re.escape("".join(sorted(names)))
    more = f"(?:[{joined}][{space}]*[^{space}]+)*(?:[{joined}][{space}]*)?" if names else ""
    return re.compile(f"[{space}]*[^{space}]+{more}|[{space}]+")


def align_tokens(docs: DataFrame, tokenizer: str | None = None, model: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text", packed: bool = False) -> DataFrame:
    """One row per document: ``id_col``, the ids ``a_ids`` and ``b_ids``, and the groups in order, as the
    number of tokens that each takes of either (``a_sizes``, ``b_sizes``).

    A encodes a space and the text with the byte-pair ranks in ``tokenizer``, B the text with the
    SentencePiece file ``model``, which adds the space. Strings that look like special tokens are
    ordinary text. A null or empty text has no tokens, nor has one that B does not spell in the
    same bytes (B reads "▁" as a space). Repeated rows and null ids are kept; other columns are ignored;
    an empty table gives an empty result. ``packed`` gives the ids as bytes, and a bit for each token that ends a
    group in place of the sizes: a quarter of the room in files and in memory.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    spark = docs.sparkSession
    pieces = piece_model(model)
    sent = shipped(spark, (pieces, Spelling(byte_tokens(path)).lengths, word_pattern(pieces)))
    ranks = spark.sparkContext.broadcast(open(path, "rb").read())

    def aligned(batches):
        vocabulary, a_lengths, pattern = sent()
        encode_a, encode_b = WordEncoder(ranks.value), PieceEncoder(vocabulary)
        widths = id_bytes(len(a_lengths), vocabulary.size)
        for batch in batches:
            for first, last in slice_rows(batch.column("text")):
                if len(encode_a) > REMEMBERED_WORDS:
                    encode_a.clear()
                part = batch.slice(first, last - first)
                texts = [" " + t if t else "" for t in part.column("text").to_pylist()]
                words = [pattern.findall(t) for t in texts]
                flat = [w for own in words for w in own]
                n_words = np.array([len(own) for own in words])
                a_ids, a_counts = _joined([encode_a[w] for w in flat], n_words)
                b_ids, b_counts = _joined(encode_b.words_ids([w.replace(" ", SPACE) for w in flat]), n_words)

                # Texts that B spells in other bytes lose their tokens.
                data, _ = text_bytes(pa.array(texts, pa.string()))
                spelt, b_lengths = vocabulary.spelling.join(b_ids), vocabulary.spelling.lengths
                if len(spelt) != len(data) or not np.array_equal(spelt, data):
                    ends = np.cumsum(np.bincount(np.repeat(np.arange(len(texts)), b_counts), b_lengths[b_ids], len(texts))).astype(int)
                    same = np.array([spelt[a:b].tobytes() == t.encode() for t, a, b in zip(texts, np.append(0, ends), ends)])
                    a_ids, b_ids = a_ids[np.repeat(same, a_counts)], b_ids[np.repeat(same, b_counts)]
                    a_counts, b_counts = a_counts * same, b_counts * same

                a_ends, b_ends = np.cumsum(a_lengths[a_ids]), np.cumsum(b_lengths[b_ids])
                met = np.zeros((a_ends[-1] if len(a_ends) else 0) + 1, bool)
                met[b_ends] = True
                a_last = np.flatnonzero(met[a_ends])
                b_last = np.searchsorted(b_ends, a_ends[a_last])
                text = np.searchsorted(np.cumsum(a_counts), a_last, "right")
                groups = np.bincount(text, minlength=len(texts))
                if packed:
                    columns = [*_packed(a_ids, a_counts, a_last, widths[0]), *_packed(b_ids, b_counts, b_last, widths[1])]
                    yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", "a", "a_ends", "b", "b_ends"])
                    continue
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), lists(a_ids.astype(np.int32), a_counts), lists(b_ids.astype(np.int32), b_counts),
                     lists(np.diff(a_last, prepend=-1).astype(np.int32), groups),
                     lists(np.diff(b_last, prepend=-1).astype(np.int32), groups)],
                    ["id", "a_ids", "b_ids", "a_sizes", "b_sizes"])

    kind = docs.schema[id_col].dataType.simpleString()
    columns = ("a binary, a_ends binary, b binary, b_ends binary" if packed else
               "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>")
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(tidy(aligned), f"id {kind}, {columns}")
            .withColumnRenamed("id", id_col))


def _joined(words: list[bytes], n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words, and how many each text has."""
    sizes = np.append(0, np.cumsum([len(w) // 4 for w in words], dtype=np.int64))
    ends = np.cumsum(n_words)
    return np.frombuffer(b"".join(words), "<i4"), sizes[ends] - sizes[ends - n_words]


def id_bytes(*vocabularies: int) -> tuple[int, ...]:
    """How many bytes an id of each vocabulary takes when packed."""
    return tuple(2 if n <= 1 << 16 else 4 for n in vocabularies)


def _packed(ids: np.ndarray, counts: np.ndarray, last: np.ndarray, size: int) -> tuple[pa.Array, pa.Array]:
    """Each text's ids as bytes, and a bit for each id that ends a group, from whole bytes on."""
    room = -(-counts // 8) * 8
    place = np.arange(len(ids)) + np.repeat(np.cumsum(room) - room - np.cumsum(counts) + counts, counts)
    bits = np.zeros(room.sum(), np.uint8)
    bits[place[last]] = 1
    return _binary(ids.astype(f"<u{size}").tobytes(), size * counts), _binary(np.packbits(bits).tobytes(), room // 8)


def _binary(data: bytes, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _unpacked(ids: pa.Array, ends: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids, how many each text has, and where those stand that end a group."""
    (lengths, data), (room, bits) = (_bytes(column) for column in (ids, ends))
    counts, room = lengths // size, 8 * room
    used = np.arange(room.sum()) - np.repeat(np.cumsum(room) - room, room) < np.repeat(counts, room)
    return data.view(f"<u{size}").astype(np.int64), counts, np.flatnonzero(np.unpackbits(bits)[used])


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return np.diff(offsets), np.ascontiguousarray(data)


def _parts(batches, size: int = 1 << 19):
    """The batches in slices of about so many bytes of A ids; a longer text is a slice of its own."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("a")).to_numpy(), dtype=np.int64)
        first = 0
        while first < len(ends):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + size, "right")))
            yield batch.slice(first, last - first)
            first = last


def count_links(packed: DataFrame, same: np.ndarray, sizes: tuple[int, int]) -> DataFrame:
    """How often each pair of ids ends a group: ``a``, ``b`` and ``n``, at most one row for each token of a
    vocabulary and each way to end it. ``same`` is the identity map;
    ``sizes`` are the bytes of an A and of a B id in the packed alignment."""
    def counted(batches):
        regular = np.zeros(len(same), np.int64)
        for batch in _parts(batches):
            (a, _, a_last), (b, _, b_last) = (_unpacked(batch.column(c), batch.column(f"{c}_ends"), n) for c, n in zip("ab", sizes))
            a, b = a[a_last], b[b_last]
            alike = same[a] == b
            regular += np.bincount(a[alike], minlength=len(same))
            pairs, n = np.unique(a[~alike] << 32 | b[~alike], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(n)], ["a", "b", "n"])
        a = np.flatnonzero(regular)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(same[a]), pa.array(regular[a])], ["a", "b", "n"])

    return packed.mapInArrow(tidy(counted), "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def token_alignment(docs: DataFrame, tokenizer: str | None = None, model: str | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, its tokens ``n_a`` and ``n_b``, its groups ``n_groups`` and links
    ``n_links``, ``count_sum`` (the corpus-wide counts of its links' pairs, added up), ``n_best`` (its links
    whose count no other pair with that B id exceeds) and ``groups``, such as ``5,7|12;9|3``: the A and
    B ids of each group. See ``align_tokens`` for texts without tokens, whose numbers are 0.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces, a_tokens = piece_model(model), byte_tokens(path)
    same = identity_map(a_tokens, pieces)
    aligned = stored(align_tokens(docs, tokenizer, model, id_col, text_col, packed=True).withColumnRenamed(id_col, "id"), "alignment")
    sizes = id_bytes(len(a_tokens), pieces.size)
    table = count_links(aligned, same, sizes).toArrow()
    a, b, n = (table.column(c).to_numpy().astype(np.int64) for c in ("a", "b", "n"))
    best = np.zeros(pieces.size, np.int64)
    np.maximum.at(best, b, n)
    pairs = a << 32 | b
    order = np.argsort(pairs)
    counts = docs.sparkSession.sparkContext.broadcast((pairs[order], n[order], best))

    # Every id in decimals with each sign that can follow it.
    size = max(len(a_tokens), pieces.size)
    names = Spelling([f"{i}{sign}".encode() for sign in ",|;" for i in range(size)])
    written = shipped(docs.sparkSession, names)

    def scored(batches):
        pairs, n, best = counts.value
        decimals = written()
        for batch in _parts(batches):
            yield one(batch, pairs, n, best, decimals)

    def one(batch, pairs, n, best, decimals):
        (a_ids, a_counts, a_last), (b_ids, b_counts, b_last) = (
            _unpacked(batch.column(c), batch.column(f"{c}_ends"), k) for c, k in zip("ab", sizes))
        count = n[np.searchsorted(pairs, a_ids[a_last] << 32 | b_ids[b_last])] if len(a_last) else np.zeros(0, np.int64)
        text = np.searchsorted(np.cumsum(a_counts), a_last, "right")
        groups = np.bincount(text, minlength=len(a_counts))
        sums, tops = np.zeros(len(groups), np.int64), np.zeros(len(groups), np.int64)
        np.add.at(sums, text, count)
        np.add.at(tops, text, count == best[b_ids[b_last]])

        # A group's A ids, then its B ids; the last of each is followed by "|" or ";".
        a_group = np.searchsorted(a_last, np.arange(len(a_ids)))
        b_group = np.searchsorted(b_last, np.arange(len(b_ids)))
        words = np.zeros(len(a_ids) + len(b_ids), np.int64)
        a_place = np.arange(len(a_ids)) + np.append(0, b_last + 1)[a_group]
        b_place = np.arange(len(b_ids)) + (a_last + 1)[b_group]
        words[a_place], words[b_place] = a_ids, b_ids
        words[a_place[a_last]] += size
        words[b_place[b_last]] += 2 * size
        owner = np.repeat(np.arange(len(groups)), a_counts + b_counts)
        stops = np.cumsum(np.bincount(owner, decimals.lengths[words], len(groups))).astype(np.int64)
        line, starts = decimals.join(words).tobytes().decode(), np.append(0, stops)
        shown = [line[x:y - 1] if y > x else "" for x, y in zip(starts.tolist(), stops.tolist())]
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), *map(pa.array, (a_counts, b_counts, groups, groups, tops, sums)), pa.array(shown, pa.string())],
            ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    kind = docs.schema[id_col].dataType.simpleString()
    columns = ", ".join(f"{c} long" for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"))
    return aligned.mapInArrow(tidy(scored), f"id {kind}, {columns}, groups string").withColumnRenamed("id", id_col)
