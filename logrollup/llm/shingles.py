"""Vectorised word shingles of whole Arrow columns.

Words are runs of bytes other than space and the control characters 9 to 13, with A-Z lower-cased.
A shingle is the 64-bit fingerprint of five consecutive words; a text of one to four words has a
single shingle, its whole word sequence. Texts are hashed a few hundred kilobytes at a time, so memory
follows the longest single text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS_PER_SHINGLE = 5
SLICE_BYTES = 400_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1) modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits, one to one."""
    out = values ^ (values >> np.uint64(32))
    for _ in range(2):
        out = out * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out


def _slices(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and text offsets of consecutive texts, SLICE_BYTES at a time; null texts are empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint for each word of the texts in data, and where each text's words begin."""
    word = ~((data == 32) | ((data >= 9) & (data <= 13)))
    before, after = np.empty_like(word), np.empty_like(word)
    if len(data):
        before[0], before[1:] = False, word[:-1]
        after[-1], after[:-1] = False, word[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        before[edges], after[edges - 1] = False, False
    starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    lowered = data.astype(np.uint64)
    lowered += np.where((data >= 65) & (data <= 90), np.uint64(33), np.uint64(1))
    lowered *= _powers_of(_BASE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(lowered, out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data))[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_positions(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the shingle that begins at each of its words (the last four begin none)."""
    factor = _powers_of(_BASE, WORDS_PER_SHINGLE + 1)[1:]
    for data, offsets in _slices(column):
        words, at = word_hashes(data, offsets)
        n = max(0, len(words) - WORDS_PER_SHINGLE + 1)
        shingles = np.zeros(n, np.uint64)
        for i in range(WORDS_PER_SHINGLE):
            shingles += words[i : i + n] * factor[i]
        shingles = mixed(shingles)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if b - a >= WORDS_PER_SHINGLE:
                yield shingles[a : b - WORDS_PER_SHINGLE + 1]
            elif b > a:
                whole = (words[a:b] * factor[: b - a]).sum(dtype=np.uint64)
                yield mixed(np.array([whole + np.uint64(b - a)], np.uint64))
            else:
                yield shingles[:0]


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles in ascending order."""
    for shingles in shingle_positions(column):
        yield np.unique(shingles)
