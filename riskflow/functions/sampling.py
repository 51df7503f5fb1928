"""Random draws that belong to a row instead of to its position.

``rand`` and ``randomSplit`` draw by position in a partition, so a retried task or another cluster size
can move rows between training and test. A hash of the row's id cannot.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
_MANTISSA_BITS = 53


def uniform(row_id: str, purpose: str, seed: int = SEED) -> Column:
    """A draw from [0, 1) per id. Draws for different purposes are independent of each other."""
    bits = F.xxhash64(F.lit(seed), F.lit(purpose), row_id)
    return F.shiftrightunsigned(bits, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def weighted_choice(draw: Column, shares: Mapping[str | int, float]) -> Column:
    """One of the keys, each with a chance in proportion to its share."""
    total = sum(shares.values())
    limits = accumulate(shares.values())
    options = [
        F.when(draw < limit / total, F.lit(name)) for name, limit in zip(shares, limits)
    ]
    return F.coalesce(*options[:-1], F.lit(list(shares)[-1]))


def md5_bucket(text: Column) -> Column:
    """A bucket from 0 to 99 that any tool can reproduce: the first 8 hex digits of MD5, modulo 100."""
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % 100).cast(
        "int"
    )
