"""Repeatable, salted key hashing for sampling and label assignment.

``h(salt, x)`` is the first 8 hex digits of md5 of the UTF-8 text
``salt + ':' + x`` read as an unsigned integer; ``h('conv', '1') = 3457612188``.
Every copy of a key gets the same value, on any partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_hash(salt: str, key: Column | str) -> Column:
    """First 32 bits of md5(salt:key) as a non-negative bigint; null key gives null."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_bucket(salt: str, key: Column | str, buckets: int = 100) -> Column:
    """``h(salt, key) mod buckets``."""
    return F.pmod(keyed_hash(salt, key), F.lit(buckets))


def percent_threshold(rate: float) -> Decimal:
    """``100 x rate`` computed exactly, so 0.30 gives 30 and not 30.000000000000004."""
    return Decimal(str(rate)) * 100


def weighted_label(
    salt: str, key: Column | str, weights: list[tuple[str, float]]
) -> Column:
    """Label by cumulative weight bands over ``h(salt, key) mod 100``.

    ``weights`` are (label, percent) pairs in band order; the last label takes
    whatever remains, so rounding never leaves a bucket unlabelled.
    """
    bucket = keyed_bucket(salt, key)
    expr = None
    upper = Decimal(0)
    for label, share in weights[:-1]:
        upper += Decimal(str(share))
        cond = bucket < F.lit(float(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    last = F.lit(weights[-1][0])
    return last if expr is None else expr.otherwise(last)
