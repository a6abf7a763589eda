"""Words and word shingles of many texts at once, as 64-bit hashes in NumPy arrays.

Texts arrive as Arrow string columns, whose bytes lie in one buffer. Word bounds
and hashes are computed over that buffer, a few megabytes at a time, so no Python
object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
_BASE = np.uint64(0x9E3779B97F4A7C55)
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((int(_BASE), pow(int(_BASE), -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Block:
    """Consecutive rows of a text column: row ``first + i`` owns bytes ``bounds[i]:bounds[i + 1]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray
    _sums: dict[bool, np.ndarray] = field(default_factory=dict)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each word, and for each row the index of its first word (one more at the end)."""
        solid = ~_WHITE[self.data]
        edge = np.zeros(len(solid) + 1, bool)
        edge[self.bounds] = True
        joined = solid[1:] & solid[:-1] & ~edge[1:-1]
        starts, ends = solid.copy(), solid.copy()
        starts[1:] &= ~joined
        ends[:-1] &= ~joined
        starts = np.flatnonzero(starts)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
        """A hash of the bytes of each span; with ``fold_case`` A-Z count as a-z."""
        up, down = _power_tables(len(self.data) + 1)
        if fold_case not in self._sums:
            self._sums[fold_case] = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((_BYTE_FOLDED if fold_case else _BYTE)[self.data] * up[:-1], out=self._sums[fold_case][1:])
        sums = self._sums[fold_case]
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The rows of a string column in blocks of about ``block_bytes``; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield Block(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def shingles(block: Block, size: int = 5) -> Iterator[np.ndarray]:
    """For each row of ``block`` its distinct shingles of ``size`` words, hashed and sorted.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    starts, ends, rows = block.words()
    words = block.hashes(starts, ends)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64) * _BASE) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size if len(runs) else 0):
        runs += words[k:k + len(runs)] * weights[k]
    runs = mix(runs)
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if b - a >= size:
            own = np.sort(runs[a:b - size + 1])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))]
        else:
            yield mix(np.array([(words[a:b] * weights[:b - a]).sum() + np.uint64(b - a)], np.uint64)) if b > a else words[:0]
