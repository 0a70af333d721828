"""Vectorized hashes over many texts at once, for use inside Spark tasks.

A polynomial hash with running sums gives the hash of any span of a long
sequence in constant time: the sums up to the span's two ends are subtracted
and divided by the power at its start. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: An odd base has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: Texts are hashed in slices of about this many bytes, to bound memory.
SLICE_BYTES = 1 << 20
#: Low bits of a packed value that hold a position.
POSITION_BITS = 22

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all its bits (SplitMix64's last step)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i below n; grown when needed and then kept."""
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


class Spans:
    """Hashes of any span of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        up, self.down = powers(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:-1], dtype=np.uint64, out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))

    def grams(self, k: int) -> np.ndarray:
        """The hash of every run of k codes."""
        n = max(0, len(self.sums) - k)
        return mix((self.sums[k:] - self.sums[:n]) * self.down[:n] + np.uint64(k))


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive texts of about ``limit`` bytes together: the row number of
    the first, their joined bytes, and where each begins and ends in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def word_codes(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for every word of some joined texts, and the bounds of
    each text in the list of words. ``lower`` takes A-Z as a-z."""
    codes, counts = [], np.zeros(len(bounds), np.int64)
    table = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
    for low, high in _cuts(data, bounds):
        part = data[low:high]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = (part != 32) & ((part < 9) | (part > 13))
        edges = inside[1:] != inside[:-1]
        # A text that ends without a blank ends its last word all the same.
        cuts = bounds[(bounds > low) & (bounds < high)] - low
        cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])
        at = np.flatnonzero(edges)
        starts, ends = at[::2], at[1::2]
        if len(cuts):
            starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
        codes.append(Spans(table[part]).hash(starts, ends))
        counts += np.searchsorted(starts + low, bounds, "left")
    return (np.concatenate(codes) if codes else np.zeros(0, np.uint64)), counts


def _cuts(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Parts of at most a few slices' length, cut at blanks, so that one very
    long text needs no more memory than many short ones."""
    low, most = 0, 4 * SLICE_BYTES
    while low < len(data):
        high = low + most
        if high < len(data):
            look = high
            while look < len(data):
                near = data[look : look + 65536]
                blank = np.flatnonzero((near == 32) | ((near >= 9) & (near <= 13)))
                if len(blank):
                    look += int(blank[0])
                    break
                look += len(near)
            high = look
        yield low, min(high, len(data))
        low = high


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` values, the position of its least one, the
    leftmost of equals. The choice depends on nothing outside the window."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    low = np.uint64((1 << POSITION_BITS) - 1)
    out, step = np.empty(n, np.int64), 1 << (POSITION_BITS - 1)
    for at in range(0, n, step):
        part = values[at : min(at + step, n) + width - 1]
        best = (part & ~low) | np.arange(len(part), dtype=np.uint64)
        covered = 1
        while covered * 2 <= width:
            best = np.minimum(best[:-covered], best[covered:])
            covered *= 2
        if covered < width:
            best = np.minimum(best[: len(best) - (width - covered)], best[width - covered :])
        out[at : at + len(best)] = (best & low).astype(np.int64) + at
    return out


def positions(begin: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """begin, begin + 1, ... for each pair, joined, and the pair each is of."""
    count = np.maximum(count, 0)
    of = np.repeat(np.arange(len(count)), count)
    first = np.cumsum(count) - count
    return np.arange(len(of)) - first[of] + begin[of], of
