"""Deterministic pseudorandom numbers hashed from row values, so task retries produce the same results."""

from pyspark.sql import Column
from pyspark.sql.functions import ln, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 52


def uniform_draw(*seeds: Column | str) -> Column:
    """Return a uniformly distributed number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*seeds), 64 - _MANTISSA_BITS) + 0.5) / float(
        2**_MANTISSA_BITS
    )


def weighted_draw(weight: Column, *seeds: Column | str) -> Column:
    """Return a positive sampling key that is the minimum of its group with probability proportional to ``weight``."""
    return -ln(uniform_draw(*seeds)) / weight
