"""Words of whole texts as arrays: positions and 64-bit hashes, without a Python loop per word.

All delimiters are ASCII, so words are found on the UTF-8 bytes of an Arrow
column.  A word's hash is a polynomial over its bytes modulo 2**64, read off
one running sum for the whole chunk; the same trick turns word hashes into
hashes of n consecutive words for any n at the same cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BYTE_STEP = np.uint64(0x9E3779B97F4A7C15 | 5)
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93 | 5)


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scrambles 64-bit hashes so that every output bit depends on every input bit."""
    h = h ^ np.uint64(seed * 0xA0761D6478BD642F % (1 << 64))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """step**i and its inverse for i = 0..n, grown on demand."""

    def __init__(self, step: np.uint64):
        self._step, self._inverse = step, np.uint64(pow(int(step), -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            grown = [np.full(n + n // 4 + 2, s, np.uint64) for s in (self._step, self._inverse)]
            for powers in grown:
                powers[0] = 1
                np.multiply.accumulate(powers, out=powers)
            self.up, self.down = grown
        return self.up, self.down


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_STEP), _Powers(_WORD_STEP)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Words split at white space: everything but the space and the bytes 9 to 13.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Words of letters and digits: 0-9, a-z (after lower-casing) and all beyond ASCII.
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Words:
    """The words of consecutive rows, in order."""

    first_row: int            # of the batch the rows come from
    starts: np.ndarray        # byte positions in data
    ends: np.ndarray
    hashes: np.ndarray        # 64-bit, equal for equal words
    bounds: np.ndarray        # row r holds words bounds[r] to bounds[r + 1]
    data: np.ndarray          # the rows' bytes, lower-cased if asked

    @property
    def rows(self) -> np.ndarray:
        """Row of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def spans_of(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the values from each start up to its end; equal for equal spans anywhere."""
    up, down = _BYTE_POWERS.upto(len(values) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)], dtype=np.uint64)])
    return mix((total[ends] - total[starts]) * down[starts])


def runs_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position; the last n - 1 positions have none."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    up, down = _WORD_POWERS.upto(len(hashes))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:len(hashes)], dtype=np.uint64)])
    return mix((total[n:] - total[:-n]) * down[:len(hashes) - n + 1])


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of whole rows of about ``size`` bytes (a longer row comes alone), each with its first row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    large = pa.types.is_large_string(column.type)
    width = np.int64 if large else np.int32
    offsets = (np.frombuffer(column.buffers()[1], width)[column.offset:column.offset + len(column) + 1]
               if len(column) else np.zeros(1, width))
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, column.slice(row, end - row)
        row = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column's rows, and where each row starts and the last ends; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(column: pa.Array, kept: np.ndarray, lower: bool, first_row: int = 0) -> Words:
    """Words (runs of ``kept`` bytes) of a slice's rows; no word spans two rows."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = np.concatenate([[False], kept[data], [False]])
    change = inside[1:] != inside[:-1]
    joined = offsets[1:-1][inside[offsets[1:-1]] & inside[offsets[1:-1] + 1]]  # rows that meet inside a word
    starts, ends = np.flatnonzero(change & inside[1:]), np.flatnonzero(change & inside[:-1])
    if len(joined):
        joined = np.unique(joined)
        starts, ends = np.sort(np.concatenate([starts, joined])), np.sort(np.concatenate([ends, joined]))
    return Words(first_row, starts, ends, spans_of(_BYTE_VALUES[data], starts, ends), np.searchsorted(starts, offsets), data)
