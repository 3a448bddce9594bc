"""64-bit hashes of words, lines and other spans of texts, for whole Arrow batches at once.

The hash of a span is a polynomial in its bytes, read from running sums over
the batch, so its cost does not depend on how spans overlap. Two different
spans get the same hash with a chance of about 2**-64.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Rows are hashed in groups of about this many bytes; a longer row is a group of its own.
GROUP_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def free_memory() -> None:
    """Gives memory that is no longer used back to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def frees_memory(run: Callable) -> Callable:
    """A function for ``mapInArrow`` that gives memory back to the system after its last batch.

    Spark keeps Python workers for later tasks; without this they hold on to the most they ever used.
    """
    def run_and_free(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        free_memory()

    return run_and_free


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits; one-to-one."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd pseudo-random multipliers, the same in every process."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed)) | np.uint64(1)


_BYTES = constants(256, 1)
_FOLDED = _BYTES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(n + n // 4, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers[0], _powers[1]


def span_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[begin:end]`` for every pair of bounds."""
    n = len(values)
    power, inverse = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * power[:n], out=sums[1:])
    return mix((sums[end] - sums[begin]) * inverse[begin])


@dataclass
class TextGroup:
    """Consecutive rows of a text column: their bytes and where each row begins."""

    first_row: int
    bytes: np.ndarray
    rows: np.ndarray  # begin of every row, and the end of the last

    def spaces(self) -> np.ndarray:
        return _SPACES[self.bytes]

    def hashes(self, begin: np.ndarray, end: np.ndarray, fold_case: bool) -> np.ndarray:
        """Hashes of the bytes from ``begin`` to ``end`` (exclusive); ``fold_case`` equates A-Z with a-z."""
        return span_hashes((_FOLDED if fold_case else _BYTES)[self.bytes], begin, end)

    def words(self, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and the number of words before each row (and in all)."""
        space = self.spaces()
        edge = np.zeros(len(space) + 1, bool)
        edge[self.rows] = True
        before, after = edge.copy(), edge
        before[1:] |= space
        after[:-1] |= space
        begin = np.flatnonzero(before[:-1] & ~space)
        end = np.flatnonzero(after[1:] & ~space) + 1
        return self.hashes(begin, end, fold_case), np.searchsorted(begin, self.rows)


def text_groups(texts: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[TextGroup]:
    """The rows of a text column without nulls, in groups of bounded size."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(at, at[row] + group_bytes, side="right")) - 1)
        yield TextGroup(row, data[at[row]:at[last]], at[row:last + 1] - at[row])
        row = last
