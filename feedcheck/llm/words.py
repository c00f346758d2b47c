"""Words of many texts at once, as positions and hashes in one flat buffer.

The operators that look at every word of a corpus read Arrow string columns as bytes: numpy finds
the words of a few thousand texts together, and a word or phrase is known by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled together; only a text that is longer by itself exceeds it.
CHUNK_BYTES = 500_000

_BASE, _STEP = 0x9E3779B97F4A7C15 | 1, 0xD6E8FEB86659FD93

#: Bytes that are not ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False


class Texts(NamedTuple):
    """Some rows' texts: ``data[offsets[i]:offsets[i + 1]]`` is the text of row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in text order: byte ranges, and ``rows[i]:rows[i + 1]`` are the words of row ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def texts_of(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column, some rows at a time; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        last = min(last, len(column))
        own = offsets[first : last + 1]
        yield Texts(first, data[own[0] : own[-1]], own - own[0])
        first = last


def find_words(texts: Texts, is_word: np.ndarray) -> Words:
    """Longest runs of the bytes that ``is_word`` (256 flags) marks, none across two texts."""
    inside = is_word[texts.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = texts.offsets[:-1] < texts.offsets[1:]
    edges = texts.offsets[:-1][full]
    begins[edges] = inside[edges]
    edges = texts.offsets[1:][full] - 1
    ends[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, texts.offsets))


#: For each base, the longest powers computed so far in this process.
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_for(size: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of ``base`` and of its inverse, modulo 2 ** 64."""
    if base not in _powers or len(_powers[base][0]) < size:
        out = []
        for x in (base, pow(base, -1, 2**64)):
            powers = np.full(max(1 << (size - 1).bit_length(), 1 << 16), x, np.uint64)
            powers[0] = 1
            out.append(np.multiply.accumulate(powers))
        _powers[base] = out[0], out[1]
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Hasher:
    """Hashes of ranges of a sequence, each in constant time from sums over its beginning."""

    def __init__(self, values: np.ndarray, base: int = _BASE):
        powers, self._inverse = _powers_for(len(values) + 1, base)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[: len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal ranges get equal hashes; different ones differ but for chance (1 in 2 ** 64)."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))


def hash_words(texts: Texts, words: Words) -> np.ndarray:
    """A 64-bit hash for each word."""
    return Hasher(texts.data)(words.starts, words.ends)


def phrase_starts(rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all runs of ``size`` words within a row, and the row of each."""
    counts = np.maximum(np.diff(rows) - size + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + rows[:-1][row], row


def hash_phrases(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` words from each start, from the words' hashes."""
    return Hasher(hashes, _STEP)(starts, starts + size)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i] .. starts[i] + counts[i] - 1`` of every ``i``, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)
