"""Word and window arithmetic over Arrow text columns.

Texts of an Arrow batch lie back to back in one byte buffer.  The functions here
find all words of a slice of rows and hash words, shingles and n-grams with a few
numpy passes over that buffer, so that no Python loop runs per word.  Slices are
bounded in bytes, which bounds memory whatever the batch size.

Hashes are 64-bit polynomial hashes of random per-byte values, finished with a
mixing step.  They are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 of the hash base and of its inverse modulo 2^64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        factors = np.full(size, _BASE)
        factors[0] = 1
        _powers = np.cumprod(factors, dtype=np.uint64)
        factors = np.full(size, _INVERSE)
        factors[0] = 1
        _inverses = np.cumprod(factors, dtype=np.uint64)
    return _powers[:n], _inverses[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span ``values[start:end]``; equal spans get equal hashes."""
    powers, inverses = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def byte_table(pattern_bytes: str | bytes | range | list[int]) -> np.ndarray:
    """A table of 256 booleans, true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(pattern_bytes.encode() if isinstance(pattern_bytes, str) else pattern_bytes)] = True
    return table


#: Space and the control characters from tab to carriage return part words.
WHITE_SPACE = byte_table(b" \t\n\x0b\x0c\r")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Texts:
    """Rows ``first`` to ``first + len(self)`` of a batch as one byte buffer.

    A null text has no bytes.  ``bounds`` holds each row's start, and the end of
    the last row.
    """

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> Texts:
        """The same texts with A to Z in lower case."""
        return Texts(self.first, _LOWER[self.data], self.bounds)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Flagged bytes of each row."""
        return per_row(flags, self.bounds)


def per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds, as int64; empty rows give 0."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[bounds])


def slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of rows of at most ``slice_bytes``, or one longer row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + slice_bytes, "right")) - 1)
        yield Texts(row, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end


@dataclass
class Words:
    """Words of a slice: byte spans, and the first word of each row in ``bounds``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """The row of each word, from 0."""
        return np.repeat(np.arange(len(self.texts)), self.counts())

    def hashes(self) -> np.ndarray:
        return span_hashes(_BYTE_VALUES[self.texts.data], self.starts, self.ends)


def words(texts: Texts, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Longest runs of bytes that are no separators; a word never crosses rows."""
    inside = np.zeros(len(texts.data) + 2, bool)
    np.logical_not(separators[texts.data], out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    # A row that ends within a run parts it.
    cuts = texts.bounds[(texts.bounds > 0) & (texts.bounds < len(texts.data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    starts[cuts] = ends[cuts] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(texts, starts, ends, np.searchsorted(starts, texts.bounds))


def windows(found: Words, size: int, short: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``size`` consecutive words: first word, end word, and bounds by row.

    With ``short``, a row of fewer words but at least one gives its whole sequence.
    """
    counts = found.counts()
    per_text = np.maximum(counts - size + 1, 0)
    if short:
        per_text = np.where((counts > 0) & (per_text == 0), 1, per_text)
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    first = np.arange(bounds[-1]) + np.repeat(found.bounds[:-1] - bounds[:-1], per_text)
    last = np.minimum(first + size, np.repeat(found.bounds[1:], per_text))
    return first, last, bounds


def distinct_by_row(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each row, with their new bounds."""
    values = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    fresh = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=fresh[1:])
    fresh[bounds[:-1][np.diff(bounds) > 0]] = True
    return values[fresh], np.concatenate([[0], np.cumsum(per_row(fresh, bounds))])
