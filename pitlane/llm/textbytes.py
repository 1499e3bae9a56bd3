"""Vectorised work on the UTF-8 bytes of many texts at once.

Tasks receive Arrow batches.  :func:`chunks` cuts a text column into runs of
whole texts of about a megabyte, so memory stays bounded however many rows a
batch holds (a single longer text makes a chunk of its own), and the other
functions work on all bytes of a chunk with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32                       # A-Z
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, at least ``n`` of them."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = max(CHUNK_BYTES + 1, n)
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers so that every output bit depends on all bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Chunk:
    """Bytes of the rows ``first`` .. ``first + len(bounds) - 1`` of a batch;
    text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Runs of whole texts; NULL counts as an empty text."""
    column = column.cast(pa.large_binary()) if pa.types.is_binary(column.type) \
        or pa.types.is_large_binary(column.type) else column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    if column.null_count:
        column = column.fill_null("" if pa.types.is_large_string(column.type) else b"")
    _, where, body = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64, count=n + 1 + column.offset)[column.offset:]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(n, max(start + 1, end))
        yield Chunk(start, data[offsets[start]:offsets[end]],
                    offsets[start:end + 1] - offsets[start])
        start = end


class Fingerprints:
    """Fingerprints of any byte range of a chunk in constant time each."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[data] * _power_table(_BASE, n), out=self.sums[1:])
        self.inverse = _power_table(_BASE_INVERSE, n + 1)

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def windows(self, width: int) -> np.ndarray:
        """Of every range of ``width`` bytes, by its start."""
        n = max(0, len(self.sums) - width)
        return mix((self.sums[width:] - self.sums[:n]) * self.inverse[:n])


def words(chunk: Chunk, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words (runs without white space) in order, and per
    text the position of its first word in that array (one more at the end)."""
    data = LOWER[chunk.data] if lower else chunk.data
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(chunk.rows + 1, np.int64)
    inside = ~SPACE[data]
    first = np.zeros(n + 1, dtype=bool)
    first[chunk.bounds] = True           # a text's first byte (or the end)
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:n]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Fingerprints(data).ranges(begin, end), np.searchsorted(begin, chunk.bounds)


_ORDER = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def shingle_sets(chunk: Chunk, k: int) -> list[np.ndarray]:
    """Per text the sorted fingerprints of its distinct runs of ``k`` words.
    A text of fewer words has one, of all its words; without words none."""
    code, at = words(chunk)
    n = max(0, len(code) - k + 1)
    runs = np.zeros(n, dtype=np.uint64)
    for j in range(k):
        runs += code[j:j + n] * _ORDER[j]
    runs = mix(runs)
    out = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= k:
            own = np.sort(runs[a:b - k + 1])
            keep = np.empty(len(own), dtype=bool)
            keep[0] = True
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            out.append(own[keep])
        elif b > a:
            few = code[a:b] * _ORDER[:b - a]
            out.append(mix(np.array([few.sum() + np.uint64(b - a)], dtype=np.uint64)))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
