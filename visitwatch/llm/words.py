"""Vectorised word handling for tasks that receive text as Arrow columns.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``) with A-Z read
as a-z. Words are represented by 64-bit hashes computed over whole buffers with numpy, so no
Python object exists per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_CHUNK = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]


def _powers(base: int) -> np.ndarray:
    out = np.full(_CHUNK, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_MULTIPLIER)
_INVERSES = _powers(pow(_MULTIPLIER, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each row in them; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(table: pa.RecordBatch | pa.Table, text: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each (one row at least),
    which keeps the memory of the numpy steps independent of Spark's batch size."""
    _, offsets = buffers(table.column(text))
    row = 0
    while row < table.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield table.slice(row, end - row)
        row = end


def word_hashes(column: pa.Array | pa.ChunkedArray,
                between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each row the range of its words: row ``i`` owns
    ``hashes[bounds[i]:bounds[i + 1]]``. ``between`` tells which bytes separate words."""
    data, offsets = buffers(column)
    inside = ~between[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = int(np.searchsorted(ends, low + _CHUNK - 1, "right"))
        if j <= i:  # a word longer than a chunk
            word = _LOWER[data[low:ends[i]]].tobytes()
            hashes[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            i += 1
            continue
        sums = np.zeros(ends[j - 1] - low + 1, np.uint64)
        np.cumsum(_VALUES[data[low:ends[j - 1]]] * _POWERS[:len(sums) - 1], out=sums[1:])
        at = starts[i:j] - low
        hashes[i:j] = (sums[ends[i:j] - low] - sums[at]) * _INVERSES[at]
        i = j
    return mix(hashes), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words within a row, with the range of each row. A row with
    fewer words has one shingle of all its words; a row without words has none."""
    counts = np.diff(bounds)
    per_row = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    out_bounds = np.concatenate(([0], np.cumsum(per_row)))
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], per_row)
    left = np.repeat(bounds[1:], per_row) - at
    padded = np.concatenate((hashes, np.zeros(width, np.uint64)))
    out = np.zeros(len(at), np.uint64)
    short = bool((left < width).any())
    for i in range(width):
        part = padded[at + i]
        if short:
            part = np.where(left > i, part, np.uint64(0))
        out = out * np.uint64(_MULTIPLIER) + part
    return mix(out), out_bounds


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each row's range; 0 for an empty one. Integer sums wrap at 64 bits."""
    totals = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values)))
    return totals[bounds[1:]] - totals[bounds[:-1]]
