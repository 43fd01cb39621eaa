"""Words and their hashes, read from the bytes of Arrow text columns.

Texts are cut into words and hashed as whole columns with numpy: a prefix sum
of per-byte codes times powers of an odd base gives the hash of any span of
bytes in constant time, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = b" \t\n\v\f\r"
#: Every ASCII byte that is neither a letter nor a digit.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())
#: Bytes handled at once, so that the working arrays stay near the CPU's caches.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Words:
    """The words of consecutive texts.

    ``starts``/``ends`` are byte positions in ``data``; text ``i`` has the
    words ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, separators: bytes = WHITESPACE, lower: bool = False):
        is_word = np.ones(256, bool)
        is_word[list(separators)] = False
        inside = is_word[data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        self.data, self.lower = data, lower
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, bounds)
        self._sums: np.ndarray | None = None

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the bytes from ``starts`` to ``ends``."""
        if self._sums is None:
            n = len(self.data)
            codes = (_CODES[_LOWER] if self.lower else _CODES)[self.data]
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(codes * _powers(n, _BASE), out=self._sums[1:])
            self._unshift = _powers(n + 1, _BASE_INVERSE)
        return mix((self._sums[ends] - self._sums[starts]) * self._unshift[starts])

    def hashes(self) -> np.ndarray:
        return self.hash_spans(self.starts, self.ends)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the bounds of its texts; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if column.buffers()[2] is None or len(bounds) < 2:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``size`` bytes:
    first and last row of the run, its bytes and its bounds."""
    data, bounds = text_bytes(column)
    i = 0
    while i < len(bounds) - 1:
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, "right")) - 1)
        yield i, j, data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]
        i = j


def join_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive hashes, by its first position."""
    m = max(0, len(hashes) - n + 1)
    out = np.zeros(m, np.uint64)
    for k, factor in enumerate(_powers(n + 1, _BASE)[1:]):
        out += hashes[k : k + m] * factor
    return mix(out)
