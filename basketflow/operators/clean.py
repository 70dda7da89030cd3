"""Validation and deduplication of decoded events.

The chain is decode -> validate -> (watermark) -> deduplicate, in that order,
so invalid rows never advance a stream's watermark. The same functions serve
batch frames, where nothing is dropped as late, and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketflow.operators.decode import decode_messages


def valid_totals(df: DataFrame, col: str = "cart_total", enabled: bool = True) -> DataFrame:
    """Keep ``col >= 0``; null and negative go, NaN sorts above every number and stays."""
    return df.where(F.col(col) >= 0) if enabled else df


def with_lateness(df: DataFrame, time_col: str, delay: str | None) -> DataFrame:
    """Attach an event-time watermark on streaming frames; batch frames pass through."""
    if delay and df.isStreaming:
        return df.withWatermark(time_col, delay)
    return df


def dedup_events(df: DataFrame, id_col: str, time_col: str) -> DataFrame:
    """One row per (id, event time); null ids or times compare equal.

    Runs as an aggregate with a map-side partial step (sort-based, since rows
    carry nested baskets), so repeated keys collapse before the shuffle and a
    hot key never gathers all its copies in one task. On a watermarked stream
    the watermark evicts the dedup state.
    """
    return df.dropDuplicates([id_col, time_col])


def clean_events(
    messages: DataFrame,
    schema: T.StructType,
    id_col: str,
    time_col: str,
    validate: bool = True,
    delay: str | None = None,
    keep: tuple[str, ...] = (),
    fields: list[str] | None = None,
) -> DataFrame:
    """Decode -> validate totals -> watermark -> deduplicate on (id, time).

    ``fields`` limits the decoded event fields; the id, time and (when
    validating) total are always decoded.
    """
    if fields is not None:
        fields = list(dict.fromkeys([*fields, id_col, time_col, *(["cart_total"] if validate else [])]))
    decoded = decode_messages(messages, schema, keep=keep, fields=fields)
    checked = valid_totals(decoded, enabled=validate)
    return dedup_events(with_lateness(checked, time_col, delay), id_col, time_col)


def earliest_per_key(
    df: DataFrame,
    key: str,
    order: list[Column],
    columns: list[str],
) -> DataFrame:
    """The row with the smallest ``order`` tuple per ``key`` (null key is one group).

    Written as ``min`` over a struct of (order..., row), which Spark aggregates
    partially on the map side: a hot key never gathers its rows in one task.
    """
    payload = F.struct(*[F.col(c) for c in columns]).alias("row")
    ranked = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], payload)
    return df.groupBy(key).agg(F.min(ranked).alias("_best")).select("_best.row.*")


def nulls_last(c: str) -> list[Column]:
    """Sort keys that put null after every value of ``c``."""
    return [F.col(c).isNull(), F.col(c)]


def earliest_orders(decoded_orders: DataFrame, columns: list[str]) -> DataFrame:
    """One row per order_id: smallest order_timestamp (nulls last), then (partition, offset)."""
    valid = valid_totals(decoded_orders)
    order = nulls_last("order_timestamp") + [F.col("partition"), F.col("offset")]
    return earliest_per_key(valid, "order_id", order, columns)


def rejection_reason(
    event_columns: list[str], id_col: str, time_col: str, total_col: str = "cart_total"
) -> Column:
    """First failing check of a decoded order row, or null when it is accepted."""
    unreadable = F.lit(True)
    for c in event_columns:
        unreadable = unreadable & F.col(c).isNull()
    bad_total = F.col(total_col).isNull() | (F.col(total_col) < 0)
    return (
        F.when(unreadable, F.lit("unreadable"))
        .when(F.col(id_col).isNull(), F.lit("missing_id"))
        .when(F.col(time_col).isNull(), F.lit("missing_time"))
        .when(bad_total, F.lit("bad_total"))
    )
