"""From order to delivery per store and per order, and the customers worth winning back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.time import utc_hour
from basketflow.operators.clean import nulls_last


def status_history(valid_orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per order and status it reached: when, by which message, and how many messages said so.

    Both inputs are decoded messages with their ``partition`` and ``offset``. The
    earliest dated message counts as the change; resent ones only add to ``reports``.
    Rows without an order_id are left out.
    """

    def reached(rows: DataFrame, status: str, time_col: str) -> DataFrame:
        return rows.where(F.col("order_id").isNotNull()).select(
            "order_id", F.lit(status).alias("status"), F.col(time_col).alias("changed_at"), "partition", "offset"
        )

    events = reached(valid_orders, "Pending", "order_timestamp").unionByName(reached(deliveries, "Delivered", "delivery_timestamp"))
    undated, time = nulls_last("changed_at")
    first = F.min(F.struct(undated.alias("undated"), time.alias("changed_at"), "partition", "offset"))
    return (
        events.groupBy("order_id", "status")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("reports"))
        .select("order_id", "status", "first.changed_at", "first.partition", "first.offset", "reports")
    )


def fulfilment_backlog(first_orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per store and hour: orders taken, completed, and open at the hour's end.

    ``first_orders`` holds one row per order. An order is completed by its earliest
    dated delivery, never before it was taken; hours without either give no row.
    The running total goes over hours, of which a store has few, not over orders.
    """
    taken = first_orders.where(F.col("order_id").isNotNull() & F.col("order_timestamp").isNotNull()).select("order_id", "location", "order_timestamp")
    delivered = deliveries.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min("delivery_timestamp").alias("delivered_at"))
    done = F.when(F.col("delivered_at").isNotNull(), F.greatest("delivered_at", "order_timestamp"))
    moves = taken.join(delivered, "order_id", "left").select(
        "location",
        F.explode(F.array(
            F.struct(F.col("order_timestamp").alias("at"), F.lit(1).alias("taken"), F.lit(0).alias("completed")),
            F.struct(done.alias("at"), F.lit(0).alias("taken"), F.lit(1).alias("completed")),
        )).alias("move"),
    )
    hours = (
        moves.where(F.col("move.at").isNotNull())
        .groupBy("location", utc_hour("move.at").alias("hour"))
        .agg(F.sum("move.taken").alias("taken"), F.sum("move.completed").alias("completed"))
    )
    so_far = Window.partitionBy("location").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hours.withColumn("open_orders", F.sum(F.col("taken") - F.col("completed")).over(so_far))


def lost_carts(carts: DataFrame, orders: DataFrame, first_orders: DataFrame) -> DataFrame:
    """Each customer's latest cart, if nothing was ordered from it or since, with their past orders.

    ``orders`` are all clean orders, ``first_orders`` one row per order. Carts without
    a customer, an id or a time are left out.
    """
    known = carts.where(F.col("user_id").isNotNull() & F.col("cart_id").isNotNull() & F.col("timestamp").isNotNull())
    latest = known.groupBy("user_id").agg(F.max(F.struct(F.col("timestamp").alias("cart_time"), "cart_id", "location", "cart_total")).alias("cart"))
    purchases = first_orders.where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("past_orders"), F.sum("cart_total").alias("past_revenue"), F.max("order_timestamp").alias("_last")
    )
    left = latest.select("user_id", "cart.*").join(orders.select("cart_id"), "cart_id", "left_anti").join(purchases, "user_id", "left")
    return left.where(F.col("_last").isNull() | (F.col("_last") <= F.col("cart_time"))).select(
        "user_id", "cart_id", "cart_time", "location", "cart_total",
        F.coalesce("past_orders", F.lit(0)).alias("past_orders"), F.coalesce("past_revenue", F.lit(0.0)).alias("past_revenue"),
    )
