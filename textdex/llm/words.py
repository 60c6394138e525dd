"""Words, word runs and lines of whole texts as numpy arrays.

A word is a maximal run of characters other than space and tab to carriage
return. These separators are single bytes that never occur inside another
UTF-8 character, so texts are cut on their bytes: one pass over an Arrow
string buffer finds the words of thousands of documents without a Python
object per word.

Hashes are 64 bits wide: a polynomial over the bytes, mixed with the length.
Two different strings of one corpus share a hash with a probability of about
one in 10**19 per compared pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

#: Bytes of text that are taken apart at a time; a longer text makes a slice of its own.
SLICE_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but letters; all other characters count as letters.
_NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class SpanHasher:
    """Hashes of any spans of one byte array, from one running sum."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n), out=self._sums[1:])
        self._inverse = _powers(_INVERSE, n + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        poly = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(poly ^ mix((ends - starts).astype(np.uint64)))


@dataclass
class Slice:
    """Some consecutive texts of a column, taken apart.

    ``first`` is the row of the first text. Text ``i`` covers the bytes
    ``bounds[i]`` to ``bounds[i + 1]`` of ``data`` and the words
    ``word_bounds[i]`` to ``word_bounds[i + 1]``, each given by its first
    byte and the byte after its last. ``hashes`` has the hash of each word,
    ``hasher`` gives those of other spans.
    """

    first: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_bounds: np.ndarray
    hasher: SpanHasher

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hasher(self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def word_rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.word_bounds))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        np.cumprod(known, out=known)
        if n <= SLICE_BYTES + 1:  # powers for a single huge text are not kept
            _POWERS[int(base)] = known
    return known[:n]


def string_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column, nulls as empty texts."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def slices(column: pa.Array, lower: bool = False, letters: bool = False) -> Iterator[Slice]:
    """Take a string column apart, a few megabytes at a time. ``lower`` turns
    A-Z into a-z first; other letters stay. With ``letters``, words end at any
    ASCII character that is no letter."""
    if not len(column):
        return
    data, offsets = string_buffer(column)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        part = data[offsets[row] : offsets[end]]
        yield _cut(row, _LOWER[part] if lower else part, offsets[row : end + 1] - offsets[row], _NO_LETTER if letters else _SPACE)
        row = end


def _cut(first: int, data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> Slice:
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # a text's end also ends its last word
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Slice(first, data, bounds, starts, ends, np.searchsorted(starts, bounds), SpanHasher(data))


def runs(part: Slice, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and the place of each
    run's first word among the slice's words. A text of fewer words, but at
    least one, counts as one run."""
    counts = np.diff(part.word_bounds)
    order = np.arange(len(part.starts))
    left = np.repeat(part.word_bounds[1:], counts) - order  # words from here to the text's end
    full = np.flatnonzero(left >= n)
    out = np.zeros(len(full), dtype=np.uint64)
    for k in range(n):
        out = mix(out * _BASE + part.hashes[full + k])
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        begin, size = part.word_bounds[short], counts[short]
        rest = np.zeros(len(short), dtype=np.uint64)
        for k in range(n - 1):
            more = size > k
            rest[more] = mix(rest[more] * _BASE + part.hashes[begin[more] + k])
        full, out = np.concatenate([full, begin]), np.concatenate([out, mix(rest + size.astype(np.uint64))])
        place = np.argsort(full, kind="stable")
        full, out = full[place], out[place]
    return out, full


def distinct_runs(part: Slice, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of each text: their hashes, ascending within a text,
    and the bounds of each text's share."""
    hashes, first = runs(part, n)
    rows = np.searchsorted(part.word_bounds, first, side="right") - 1
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[new], rows[new]
    return hashes, np.searchsorted(rows, np.arange(len(part) + 1))
