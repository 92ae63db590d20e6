"""Deterministic random values derived from a seed and the row key.

`rand`, `sample` and `randomSplit` depend on row order and partitioning, which can change whenever
a task is retried. Hashing the key avoids this. Values generated with different salts are
independent, even with the same seed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64


def random_bits(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def random_fraction(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_bits(seed, salt, *key_cols), 11) / float(2**53)


def random_index(size: int, seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed integer in [0, `size`)."""
    return pmod(random_bits(seed, salt, *key_cols), lit(size))
