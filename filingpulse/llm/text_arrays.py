"""Words and fingerprints of many texts at once, as numpy arrays over their UTF-8 bytes.

Python tasks get texts as Arrow batches. Reading the bytes in place and working
on all words of many texts together costs a few nanoseconds a byte, where one
Python string for each word would cost a hundred times as much.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once. Temporary arrays take about 60 times as much.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that are true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Everything but space and the control characters from tab to carriage return.
SPACED_WORD = ~byte_table((0x20, 0x20), (0x09, 0x0D))
#: Digits, ASCII letters and every character beyond ASCII.
ALNUM_WORD = byte_table((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Everything but a line feed.
LINE = ~byte_table((0x0A, 0x0A))

_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = np.where(byte_table((0x41, 0x5A)), _AS_IS + 32, _AS_IS).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))
_CODES_LOWER = _CODES[_LOWER]
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, SLICE_BYTES + 2)
        steps = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
        for s in steps:
            s[0] = 1
            np.multiply.accumulate(s, out=s)
        _powers, _inverses = steps
    return _powers, _inverses


@dataclass
class Texts:
    """Texts laid end to end: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sums(self, lower: bool = False) -> np.ndarray:
        """Running sums from which ``hashes`` takes the fingerprint of any stretch."""
        powers, _ = _powers_to(len(self.data))
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.multiply((_CODES_LOWER if lower else _CODES)[self.data], powers[: len(self.data)], out=out[1:])
        np.cumsum(out[1:], out=out[1:])
        return out


def hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of the stretches from start to end (exclusive), whatever their place."""
    _, inverses = _powers_to(len(sums))
    return mix((sums[end] - sums[start]) * inverses[start])


@dataclass
class Words:
    """Words of several texts: word j lies at ``start[j]:end[j]``; text i has the words ``first[i]:first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(texts: Texts, table: np.ndarray = SPACED_WORD) -> Words:
    """Longest stretches of bytes that the table marks, never across two texts."""
    inside = table[texts.data]
    n = len(inside)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(texts) + 1, np.int64))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = texts.offsets[:-1][texts.offsets[:-1] < n]
    begins[edges] = inside[edges]
    edges = edges[edges > 0] - 1
    ends[edges] = inside[edges]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, texts.offsets))


def shingles(words: np.ndarray, first: np.ndarray, k: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of k words, and where each text's runs begin.

    With ``short``, a text of one to k - 1 words gives its whole sequence as its
    one run. ``words`` holds word fingerprints, ``first`` is as in ``Words``.
    """
    counts = np.diff(first)
    runs = np.maximum(counts - k + 1, 0)
    at = np.zeros(len(first), np.int64)
    np.cumsum(np.where((runs == 0) & (counts > 0), 1, runs) if short else runs, out=at[1:])
    value = np.zeros(at[-1], np.uint64)
    place = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], np.diff(at))
    last = np.repeat(first[1:], np.diff(at))
    for i in range(k):
        value *= np.uint64(_BASE)
        if short:
            there = place + i < last
            value[there] += words[place[there] + i]
        else:
            value += words[place + i]
    return mix(value), at


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column; a null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(
    batches: Iterable[pa.RecordBatch], most: int = SLICE_BYTES, fold_case: bool = False
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut Arrow batches into runs of whole rows with about ``most`` bytes of text, a longer text alone.

    With ``fold_case`` the texts are in lower case, letters beyond ASCII included.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index("text"))
        texts = texts_of(pc.utf8_lower(column) if fold_case else column)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(texts.offsets, texts.offsets[at] + most, "right")) - 1)
            low, high = texts.offsets[at], texts.offsets[to]
            yield batch.slice(at, to - at), Texts(texts.data[low:high], texts.offsets[at : to + 1] - low)
            at = to
