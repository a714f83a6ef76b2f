"""Vectorised word, shingle and n-gram hashes over Arrow text columns.

Texts are read straight from Arrow's buffers in slices of about a megabyte,
so memory stays flat however many or however long the documents are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer document makes a slice of its own.
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd pseudo-random multipliers, the same in every process."""
    return mix64(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


_BYTE = constants(256, 11)[_LOWER]
_BYTE[_SPACE] = 0
_POWER = constants(4096, 12)


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data, offsets


def slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows ``(first, end, bytes, offsets from 0)`` of about SLICE_BYTES each."""
    data, offsets = text_buffer(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, first + 1), n)
        yield first, end, data[offsets[first]: offsets[end]], offsets[first: end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every white-space separated word (A-Z lower-cased) and the number of words per row."""
    n_rows = len(offsets) - 1
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(n_rows, np.int64)
    word = ~_SPACE[data]
    before = np.empty_like(word)
    before[0], before[1:] = False, word[:-1]
    begins = offsets[:-1]
    before[begins[begins < len(data)]] = False
    starts = np.flatnonzero(word & ~before)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(n_rows, np.int64)
    begin = np.zeros(len(data), np.int64)
    begin[starts[0]:] = np.repeat(starts, np.diff(np.append(starts, len(data))))
    place = np.arange(len(data)) - begin
    # Spaces hash to zero, so whatever follows a word does not change its sum.
    powers = _POWER[place & 4095] + (place >> 12).astype(np.uint64) * np.uint64(2)
    sums = np.add.reduceat(_BYTE[data] * powers, starts)
    counts = np.diff(np.searchsorted(starts, offsets))
    return mix64(sums), counts


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each row's ``size``-word shingles, row by row.

    A row with fewer words has its whole word sequence as one shingle; a row
    without words has none.
    """
    factor = constants(size + 1, 13)
    for _, _, data, offsets in slices(column):
        words, counts = word_hashes(data, offsets)
        n = len(words) - size + 1
        rolled = np.zeros(max(n, 0), np.uint64)
        for j in range(size if n > 0 else 0):
            rolled += words[j: j + n] * factor[j]
        rolled = mix64(rolled)
        at = 0
        for c in counts.tolist():
            if c >= size:
                yield np.unique(rolled[at: at + c - size + 1])
            elif c:
                yield mix64((words[at: at + c] * factor[:c]).sum(keepdims=True) + factor[size: size + 1] * np.uint64(c))
            else:
                yield np.zeros(0, np.uint64)
            at += c
