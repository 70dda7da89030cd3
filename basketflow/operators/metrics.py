"""Basket lines and per-minute revenue rollups.

Both rollups group on an epoch-aligned, half-open tumbling window of the order
time (``F.window``), so the same code runs as a batch aggregate or as a
watermarked streaming aggregate; only the window start is output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_FIELDS = ["category", "item_name", "unit_price", "quantity", "subtotal"]


def line_items(
    df: DataFrame,
    keep: tuple[str, ...] = ("order_id", "order_timestamp", "location", "delivery_speed"),
    array: str = "items",
) -> DataFrame:
    """One row per basket line, parent columns in ``keep`` first.

    A null or empty basket gives no row; a null line gives a row of null line
    fields; repeated lines repeat.
    """
    exploded = df.select(*keep, F.explode(array).alias("_line"))
    return exploded.select(*keep, *[F.col(f"_line.{f}").alias(f) for f in LINE_FIELDS])


def tumbling_window(
    df: DataFrame,
    time_col: str,
    width: str,
    keys: list[str],
    aggs: list,
    slide: str | None = None,
    keep_end: bool = False,
) -> DataFrame:
    """Group by ``window(time_col, width[, slide])`` and ``keys``; rows with a null time go."""
    win = F.window(time_col, width, slide) if slide else F.window(time_col, width)
    grouped = df.where(F.col(time_col).isNotNull()).groupBy(win.alias("_w"), *keys).agg(*aggs)
    ends = [F.col("_w.end").alias("window_end")] if keep_end else []
    rest = [c for c in grouped.columns if c != "_w"]
    return grouped.select(F.col("_w.start").alias("window_start"), *ends, *rest)


def revenue_by_location(orders: DataFrame, width: str = "1 minute") -> DataFrame:
    """Per order-time window and location: sum of cart_total, count of non-null order_id."""
    return tumbling_window(
        orders,
        "order_timestamp",
        width,
        ["location"],
        [
            F.sum("cart_total").alias("total_revenue"),
            F.count("order_id").alias("total_orders"),
        ],
    )


def revenue_by_category(orders: DataFrame, width: str = "1 minute") -> DataFrame:
    """Per order-time window and item category: sum of subtotal and of quantity."""
    lines = line_items(orders, keep=("order_timestamp",))
    return tumbling_window(
        lines,
        "order_timestamp",
        width,
        ["category"],
        [
            F.sum("subtotal").alias("category_revenue"),
            F.sum("quantity").cast("bigint").alias("items_sold"),
        ],
    )
