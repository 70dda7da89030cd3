"""Join helpers for keys that may be null."""

from __future__ import annotations

from pyspark.sql import functions as F


def spread_key(key: str, row_columns: list[str]) -> tuple[F.Column, F.Column]:
    """(join key, flag) for a side whose ``key`` may be null.

    Non-null keys keep their value with flag 0. A null key gets flag 1 and a
    deterministic hash of ``row_columns`` as value, so it matches nothing on
    a side that carries flag 0, and null-key rows spread over shuffle
    partitions instead of all hashing to one.
    """
    missing = F.col(key).isNull()
    value = F.when(missing, F.xxhash64(*[F.col(c) for c in row_columns]).cast("string")).otherwise(
        F.col(key).cast("string")
    )
    return value, missing.cast("int")
