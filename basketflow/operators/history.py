"""What was known about a cart and its customer when the cart was placed.

A customer's history is a running total over their own carts and orders. It is taken
in two steps, inside each hour and over the hours before, so that a customer with a
large share of all carts never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.time import minutes_between, utc_hour
from basketflow.operators.clean import earliest_per_key, nulls_last

CART_COLUMNS = ["user_id", "cart_time", "location", "discount_code", "cart_total", "lines"]
TOTALS = ["carts", "orders", "revenue"]


def first_carts(decoded_carts: DataFrame) -> DataFrame:
    """One row per named and dated cart: the earliest message of it, by time and then by place in the topic."""
    known = decoded_carts.where((F.col("cart_total") >= 0) & F.col("cart_id").isNotNull() & F.col("timestamp").isNotNull())
    rows = known.withColumn("lines", F.coalesce(F.size("items"), F.lit(0))).withColumnRenamed("timestamp", "cart_time")
    rows = rows.withColumn("lines", F.greatest("lines", F.lit(0)))
    return earliest_per_key(rows, "cart_id", [*nulls_last("cart_time"), F.col("partition"), F.col("offset")], ["cart_id", *CART_COLUMNS])


def _with_own_orders(carts: DataFrame, orders: DataFrame) -> DataFrame:
    """Carts with whether they became an order, and the orders of their own that seem older than they are."""
    made = orders.where(F.col("cart_id").isNotNull()).select(
        "cart_id", F.col("user_id").alias("_buyer"), F.col("order_timestamp").alias("_ordered"), F.col("cart_total").alias("_paid")
    )
    older = (F.col("_buyer") == F.col("user_id")) & (F.col("_ordered") < F.col("cart_time"))
    return carts.join(made, "cart_id", "left").groupBy("cart_id", *CART_COLUMNS).agg(
        (F.count("_paid") > 0).alias("converted"),
        F.count(F.when(older, F.lit(1))).alias("own_orders"),
        F.coalesce(F.sum(F.when(older, F.col("_paid"))), F.lit(0.0)).alias("own_revenue"),
    )


def _customer_history(carts: DataFrame, orders: DataFrame) -> DataFrame:
    """(cart_id, carts, orders, revenue, last_cart) of the customer strictly before each cart."""
    placed = carts.where(F.col("user_id").isNotNull()).select(
        "user_id", "cart_id", F.col("cart_time").alias("time"), F.col("cart_time").alias("last_cart"),
        F.lit(1).alias("carts"), F.lit(0).alias("orders"), F.lit(0.0).alias("revenue"),
    )
    bought = orders.where(F.col("user_id").isNotNull() & F.col("order_timestamp").isNotNull()).select(
        "user_id", F.lit(None).cast("string").alias("cart_id"), F.col("order_timestamp").alias("time"), F.lit(None).cast("timestamp").alias("last_cart"),
        F.lit(0).alias("carts"), F.lit(1).alias("orders"), F.col("cart_total").alias("revenue"),
    )
    events = placed.unionByName(bought).withColumn("hour", utc_hour("time"))
    # Strictly before: equal times are outside the frame.
    within = Window.partitionBy("user_id", "hour").orderBy(F.unix_micros("time")).rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("user_id", "hour").agg(*[F.sum(c).alias(c) for c in TOTALS], F.max("last_cart").alias("last_cart")).select(
        "user_id", "hour", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in TOTALS], F.max("last_cart").over(earlier).alias("_last_cart")
    )
    running = events.select(
        "user_id", "hour", "cart_id", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(c) for c in TOTALS], F.max("last_cart").over(within).alias("last_cart")
    )
    return running.where(F.col("cart_id").isNotNull()).join(hours, ["user_id", "hour"]).select(
        "cart_id", *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in TOTALS], F.coalesce("last_cart", "_last_cart").alias("last_cart")
    )


def conversion_features(decoded_carts: DataFrame, first_orders: DataFrame) -> DataFrame:
    """One row per cart: its content, its customer's past at that moment, and whether it became an order.

    ``first_orders`` holds one row per order. Removing all other carts and orders from
    the cart's time on changes nothing but ``converted``. Carts without a customer have
    no past. Orders made from the cart itself are never part of it.
    """
    carts = first_carts(decoded_carts)
    named = first_orders.where(F.col("order_id").isNotNull())
    rows = _with_own_orders(carts, named).join(_customer_history(carts, named), "cart_id", "left")
    others = F.coalesce("orders", F.lit(0)) - F.col("own_orders")
    revenue = F.when(F.col("own_orders") > 0, F.col("revenue") - F.col("own_revenue")).otherwise(F.coalesce("revenue", F.lit(0.0)))
    return rows.select(
        "cart_id", "user_id", "cart_time", "location", "discount_code", "cart_total", "lines",
        F.coalesce("carts", F.lit(0)).cast("bigint").alias("past_carts"), minutes_between("last_cart", "cart_time").alias("minutes_since_cart"),
        others.cast("bigint").alias("past_orders"), F.when(others == 0, F.lit(0.0)).otherwise(revenue).alias("past_revenue"), "converted",
    )
