"""Array helpers for whole texts: word hashes, windows of words and packed columns.

Everything works on the UTF-8 bytes of one text at a time, without a Python loop over
words.  Words are runs of bytes other than the ASCII blanks (space, tab to carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEED = 20_190_531
_TABLE = 1 << 16
_random = np.random.default_rng(_SEED)
_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_NONE, _ZERO = np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_CODES[_BLANK] = 0
with np.errstate(over="ignore"):
    _POWERS = np.cumprod(np.full(_TABLE, 0x9E3779B97F4A7C15, dtype=np.uint64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end byte and 64-bit hash of every word of a text."""
    data = np.frombuffer(text, dtype=np.uint8)
    if not len(data):
        return _NONE, _NONE, _NONE.astype(np.uint64)
    blank = _BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    edges = np.concatenate([_ZERO[int(blank[0]):], edges, _ZERO[int(blank[-1]):] + len(data)])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, _NONE.astype(np.uint64)
    first = starts[0]
    data = data[first:]
    offsets = starts - first
    spans = np.concatenate([offsets[1:], [len(data)]]) - offsets
    place = np.arange(len(data)) - np.repeat(offsets, spans)
    if spans.max() <= _TABLE:
        weights = _POWERS.take(place)
    else:
        weights = _POWERS[place % _TABLE] * (2 * (place // _TABLE) + 1).astype(np.uint64)
    return starts, ends, mixed(np.add.reduceat(_CODES.take(data) * weights, offsets))


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes."""
    count = max(len(hashes) - length + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        total = total * np.uint64(0xA0761D6478BD642F) + hashes[k:k + count]
    return mixed(total)


def group_edges(ordered: np.ndarray, groups: int) -> np.ndarray:
    """Where each of ``groups`` equal ranges of the 64-bit space begins in sorted hashes."""
    limits = [np.uint64(g * 2**64 // groups) for g in range(groups)]
    return np.append(np.searchsorted(ordered, np.array(limits, dtype=np.uint64)), len(ordered))


def packed(values: np.ndarray) -> bytes:
    """The bytes of an array, ordered by significance so that shuffles compress them."""
    values = np.ascontiguousarray(values)
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(data, dtype=np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of a string column; null counts as the empty text."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [text or b"" for text in column.cast(kind).to_pylist()]


def in_parts(batches: Iterator[pa.Array | tuple[pa.Array, ...]], rows: int = 500) -> Iterator[pa.Array | tuple[pa.Array, ...]]:
    """Cut columns, or tuples of columns, into parts of a few rows, so that little is held at once."""
    for batch in batches:
        columns = batch if isinstance(batch, tuple) else (batch,)
        for start in range(0, len(columns[0]), rows):
            part = tuple(column.slice(start, rows) for column in columns)
            yield part if isinstance(batch, tuple) else part[0]


def blocks(batches: Iterator[pa.RecordBatch], limit: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a block hold about ``limit`` bytes, or one long text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        block = (np.cumsum(sizes) - sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
        for first, last in zip(cuts, cuts[1:]):
            yield batch.slice(first, last - first)


def beginnings(text: bytes, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each length, a hash of that many first bytes of every word (of shorter words whole)."""
    starts, ends, _ = words(text)
    data = np.frombuffer(text, dtype=np.uint8)
    sizes, codes, totals = ends - starts, np.zeros(len(starts), dtype=np.uint64), []
    for k in range(max(lengths)):
        place = np.minimum(starts + k, len(data) - 1)
        codes = codes + np.where(k < sizes, _CODES[data[place]] * _POWERS[k], np.uint64(0))
        if k + 1 in lengths:
            totals.append(mixed(codes))
    return totals
