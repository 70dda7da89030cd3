"""Live dashboard reports over recent sales.

Sales are rows of (item, price, order_time); by default one per basket line of
a clean order. A sale is recent when ``order_time > as_of - lookback``
(strict, no upper bound). ``as_of`` defaults to the latest order time in the
data, computed by Spark as a scalar subquery, so reports are repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from basketflow.operators.metrics import line_items

def sales_from_orders(orders: DataFrame) -> DataFrame:
    """One sale per basket line: item_name, subtotal and order_timestamp."""
    lines = line_items(orders, keep=("order_timestamp",))
    return lines.select(
        F.col("item_name").alias("item"),
        F.col("subtotal").alias("price"),
        F.col("order_timestamp").alias("order_time"),
    )


def latest_time(df: DataFrame, col: str) -> Column:
    """Largest ``col`` of ``df`` as a scalar subquery column."""
    return df.select(F.max(col)).scalar()


def _as_of_column(as_of: Column | dt.datetime | str | None, default: Column) -> Column:
    if as_of is None:
        return default
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp")


def recent_rows(
    df: DataFrame,
    time_col: str,
    as_of: Column | dt.datetime | str | None = None,
    lookback: str = "15 minutes",
) -> DataFrame:
    """Rows with ``time_col > as_of - lookback``; no upper bound."""
    ref = _as_of_column(as_of, latest_time(df, time_col))
    return df.where(F.col(time_col) > ref - F.expr(f"INTERVAL {lookback}"))


def item_sales(sales: DataFrame) -> DataFrame:
    """Per item: number of sale rows and their revenue."""
    return sales.groupBy("item").agg(
        F.count(F.lit(1)).alias("total_sales"), F.sum("price").alias("total_revenue")
    )


def sales_kpis(sales: DataFrame) -> DataFrame:
    """Exactly one row: count, revenue (0 when empty) and mean price (0 when empty)."""
    return sales.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.avg("price"), F.lit(0.0)).alias("avg_order_value"),
    )


def top_items(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` items with the highest revenue; ties by item, nulls last; ranked 1..k."""
    ordering = [F.col("total_revenue").desc_nulls_last(), F.col("item").asc_nulls_last()]
    best = item_sales(sales).orderBy(*ordering).limit(k)
    rank = F.row_number().over(Window.orderBy(*ordering)).cast("int")
    return best.select(rank.alias("rank"), "item", "total_sales", "total_revenue")


def sales_snapshot(sales: DataFrame, k: int = 5) -> DataFrame:
    """Top items and headline numbers in one row, as the live endpoint returns them."""
    chart_entry = F.struct(
        F.col("rank"),
        F.struct(
            F.col("item"),
            F.col("total_sales").alias("sales"),
            F.col("total_revenue").alias("revenue"),
        ).alias("entry"),
    )
    chart = top_items(sales, k).agg(F.sort_array(F.collect_list(chart_entry)).alias("_c"))
    chart_col = chart.select(F.transform("_c", lambda e: e["entry"])).scalar()
    stats = sales_kpis(sales)
    return stats.select(
        chart_col.alias("chart"),
        F.struct(
            F.col("total_orders").alias("orders"),
            F.col("total_revenue").alias("revenue"),
            F.col("avg_order_value").alias("avg_order"),
        ).alias("stats"),
    )
