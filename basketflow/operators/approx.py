"""Sketch-based and bounded-state summaries.

Distinct users use HyperLogLog++ and delivery minutes use Spark's percentile
sketch; both merge partial sketches across tasks. Heavy hitters per hour are
exact: a partial aggregate per (hour, item) keeps state bounded by the number
of distinct items, which is cheaper than a frequency sketch here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketflow.functions.time import minutes_between, utc_hour


def distinct_users_approx(carts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct user_id per (hour of cart time, location)."""
    return (
        carts.where(F.col("timestamp").isNotNull())
        .groupBy(utc_hour("timestamp").alias("hour"), "location")
        .agg(F.approx_count_distinct("user_id", rsd).alias("users"))
    )


def delivery_minutes_quantiles(joined: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of order-to-delivery minutes per order speed, with exact n."""
    rows = joined.where(F.col("order_timestamp").isNotNull() & F.col("delivery_timestamp").isNotNull())
    minutes = minutes_between("order_timestamp", "delivery_timestamp")
    q = F.percentile_approx(minutes, [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("order_speed").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "order_speed", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def heavy_hitter_items(lines: DataFrame, share: float = 0.05) -> DataFrame:
    """Per hour, items whose units are at least ``share`` of the hour's units."""
    rows = lines.where(
        F.col("order_timestamp").isNotNull() & F.col("item_name").isNotNull() & F.col("quantity").isNotNull()
    )
    per_item = rows.groupBy(utc_hour("order_timestamp").alias("hour"), "item_name").agg(
        F.sum("quantity").cast("bigint").alias("units")
    )
    with_total = per_item.withColumn("_total", F.sum("units").over(Window.partitionBy("hour")))
    return with_total.where(F.col("units") >= F.lit(share) * F.col("_total")).select("hour", "item_name", "units")
