"""Deterministic pseudo-random numbers generated by hashing column values.

Unlike ``rand``, they do not depend on partitioning or row order, so they are reproducible across
task retries and reruns. Different salts produce independent values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, pmod, xxhash64

SEED = 42


def random_long(salt: str, columns: Sequence[str], seed: int = SEED) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    # xxhash64 skips nulls, so without the flags (1, null) and (null, 1) would collide.
    null_flags = [isnull(column) for column in columns]
    return xxhash64(lit(f"{salt}:{seed}"), *columns, *null_flags)


def random_int_below(
    bound: int | Column, salt: str, columns: Sequence[str], seed: int = SEED
) -> Column:
    """Return a uniformly distributed integer from 0 to ``bound - 1``."""
    return pmod(random_long(salt, columns, seed), lit(bound)).cast("int")
