"""Seeded pseudo-random numbers that depend only on a row's key.

``rand(seed)`` depends on how rows are partitioned, so a rerun after a lost
executor or on a different cluster could draw differently. A 64-bit hash of
``(seed, key columns)`` is stable under any layout and runs in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """Non-negative 63-bit hash of the seed and the key columns."""
    return F.xxhash64(F.lit(seed), *cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def seeded_uniform_int(seed: int, lo: Column, hi: Column, *cols: Column | str) -> Column:
    """A whole number in ``[lo, hi]`` (both included) chosen by the key's hash."""
    width = hi - lo + F.lit(1)
    return lo + F.pmod(seeded_hash(seed, *cols), width)
