"""Hashes of the words of many texts at once, straight from Arrow's string buffers.

A word is a run of bytes without ASCII white space (``0x20``, ``0x09``-``0x0D``). Its hash is a
polynomial over its bytes modulo 2^64, read off a running sum over the whole buffer, so no
Python object is made for a word. Texts are taken in slices of about ``SLICE_BYTES``; a longer
text is a slice of its own, so nothing is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

#: Kinds of bytes: 0 is white space; a word is a longest run of one other kind.
WORDS = np.ones(256, np.uint8)
WORDS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
#: Here ASCII signs are a kind of their own, so that "word!!" gives "word" and "!!".
WORDS_AND_SIGNS = WORDS.copy()
WORDS_AND_SIGNS[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = 2
_AS_IS = np.arange(1, 257, dtype=np.uint64)
_LOWER = _AS_IS.copy()
_LOWER[ord("A"):ord("Z") + 1] += 32


class _Powers:
    """Powers of a number modulo 2^64, grown as longer slices come."""

    def __init__(self, base: np.uint64):
        self.base, self.values = base, np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, SLICE_BYTES + 1), self.base, np.uint64)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits (a bijection)."""
    x = x.copy()
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@dataclass
class Slice:
    """Some whole texts: ``texts[i]`` has the bytes ``offsets[i]:offsets[i+1]`` of ``data`` and
    the words ``word_offsets[i]:word_offsets[i+1]``; ``start`` is the row of the first one."""

    start: int
    data: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray
    word_starts: np.ndarray
    word_ends: np.ndarray
    word_offsets: np.ndarray

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash for each byte range; equal bytes have equal hashes wherever they stand."""
        return mixed(self.quick_hashes(starts, ends))

    def quick_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """As ``hashes``, at less cost: only the upper bits are spread well."""
        return (self.sums[ends] - self.sums[starts]) * _DOWN.upto(len(self.sums))[starts] * _BASE

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.word_starts, self.word_ends)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets in them; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def slices(texts: pa.Array, lower: bool = False, kinds: np.ndarray = WORDS,
           limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of an Arrow string column in slices, with their words and running sums.
    ``lower`` folds A-Z before hashing; ``kinds`` says which bytes make a word."""
    if not len(texts):
        return
    buffer, all_offsets = text_bytes(texts)
    values, first = _LOWER if lower else _AS_IS, 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(all_offsets, all_offsets[first] + limit, "right")) - 1)
        offsets = all_offsets[first:last + 1] - all_offsets[first]
        data = buffer[all_offsets[first]:all_offsets[last]]
        n = len(data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data] * _UP.upto(n + 1)[:n], out=sums[1:])
        kind = kinds[data]
        edge = np.ones(n + 1, bool)
        edge[1:n] = kind[1:] != kind[:-1]
        edge[offsets] = True
        starts = np.flatnonzero(edge[:n] & (kind > 0))
        ends = np.flatnonzero(edge[1:] & (kind > 0)) + 1
        yield Slice(first, data, offsets, sums, starts, ends, np.searchsorted(starts, offsets))
        first = last


def shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; fewer words make one run of them all."""
    n = len(word_hashes)
    if not n:
        return word_hashes
    size = min(size, n)
    out = np.zeros(n - size + 1, np.uint64)
    for k in range(size):
        out = out * _BASE + word_hashes[k:n - size + 1 + k]
    return mixed(out + np.uint64(size))


def run_hashes(word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each run ``starts:ends`` of words."""
    n = len(word_hashes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(word_hashes * _UP.upto(n + 1)[:n], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _DOWN.upto(n + 1)[starts])
