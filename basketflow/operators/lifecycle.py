"""Joins across the cart -> order -> delivery lifecycle.

Joins are equi-joins on ids. Where a join only feeds an aggregate, each side is
aggregated per id first, so the join moves one row per id instead of every
event, and repeated ids multiply counts arithmetically instead of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.text import to_json_text
from basketflow.functions.time import utc_hour

def abandoned_carts(carts: DataFrame, orders: DataFrame) -> DataFrame:
    """Carts with no order: a left join on cart_id plus ``order_id IS NULL``.

    A cart row yields one row when no order shares its cart_id, one row per
    matching order whose order_id is null, and nothing otherwise; a null
    cart_id never matches. Orders are first reduced to one row per cart_id
    (how many match, how many lack an order_id). Carts join on (key, flag):
    a null cart_id gets flag 1 and a deterministic hash of the row as key, so
    it matches nothing and null-id carts spread over partitions instead of
    piling into one.
    """
    per_cart = (
        orders.where(F.col("cart_id").isNotNull())
        .groupBy(F.col("cart_id").alias("_key"))
        .agg(F.count(F.lit(1)).alias("_matches"), F.count_if(F.col("order_id").isNull()).alias("_null_ids"))
        .withColumn("_flag", F.lit(0))
    )
    missing = F.col("cart_id").isNull()
    keyed = carts.withColumns(
        {
            "_key": F.when(missing, F.xxhash64("user_id", "timestamp", "cart_total").cast("string")).otherwise(F.col("cart_id")),
            "_flag": missing.cast("int"),
        }
    )
    joined = keyed.join(per_cart, ["_key", "_flag"], "left")
    repeats = F.when(F.col("_matches").isNull(), F.lit(1)).otherwise(F.col("_null_ids"))
    kept = joined.where(repeats > 0).withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(1), repeats.cast("int")))
    )
    return kept.select(
        F.col("cart_id"),
        F.col("user_id"),
        F.col("timestamp").alias("cart_time"),
        to_json_text("items").alias("cart_items"),
    )


def abandoned_within(
    carts: DataFrame,
    orders: DataFrame,
    horizon: str = "30 minutes",
    as_of=None,
) -> DataFrame:
    """Carts with no order in [cart time, cart time + ``horizon``], once the horizon has passed.

    The batch twin of the streaming job: a cart is reported when no order
    with its cart_id falls inside the horizon and ``cart time + horizon <=
    as_of`` (all carts when ``as_of`` is None). Orders are few per cart_id,
    so the equi-join on cart_id with a time condition stays narrow; null
    cart ids never match.
    """
    span = F.expr(f"INTERVAL {horizon}")
    o = orders.where(F.col("cart_id").isNotNull() & F.col("order_timestamp").isNotNull()).select(
        F.col("cart_id").alias("_ocart"), F.col("order_timestamp").alias("_ots")
    )
    c = carts.where(F.col("timestamp").isNotNull())
    if as_of is not None:
        c = c.where(F.col("timestamp") + span <= as_of)
    cond = (
        (F.col("cart_id") == F.col("_ocart"))
        & (F.col("_ots") >= F.col("timestamp"))
        & (F.col("_ots") <= F.col("timestamp") + span)
    )
    return c.join(o, cond, "left_anti").select(
        "cart_id", "user_id", F.col("timestamp").alias("cart_time"), "location"
    )


def order_delivery_join(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every clean order paired with every clean delivery of the same order_id."""
    o = orders.where(F.col("order_id").isNotNull()).select(
        "order_id",
        "order_timestamp",
        F.col("delivery_speed").alias("order_speed"),
        "location",
        "cart_total",
    )
    d = deliveries.where(F.col("order_id").isNotNull()).select(
        "order_id", "delivery_timestamp", "delivery_speed"
    )
    return o.join(d, "order_id", "inner")


def delivery_performance(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per delivery hour and the order's speed: mean order-to-delivery minutes, joined rows.

    Equal to aggregating ``order_delivery_join``, but each side is first
    reduced per order_id: the pair sum of (delivery - order) is
    ``n_o * sum_d - n_d * sum_o`` over non-null times, kept exact in decimals.
    """
    micros = "decimal(38,0)"
    o = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id", F.col("delivery_speed").alias("order_speed"))
        .agg(
            F.count(F.lit(1)).alias("o_rows"),
            F.count("order_timestamp").alias("o_timed"),
            F.sum(F.unix_micros("order_timestamp").cast(micros)).alias("o_sum"),
        )
    )
    d = (
        deliveries.where(F.col("order_id").isNotNull())
        .groupBy("order_id", utc_hour("delivery_timestamp").alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("d_rows"),
            F.count("delivery_timestamp").alias("d_timed"),
            F.sum(F.unix_micros("delivery_timestamp").cast(micros)).alias("d_sum"),
        )
    )
    pairs = o.join(d, "order_id").select(
        "window_start",
        F.col("order_speed").alias("delivery_speed"),
        (F.col("o_rows") * F.col("d_rows")).alias("rows"),
        (F.col("o_timed") * F.col("d_timed")).alias("timed"),
        (
            F.col("o_timed").cast(micros) * F.coalesce(F.col("d_sum"), F.lit(0).cast(micros))
            - F.col("d_timed").cast(micros) * F.coalesce(F.col("o_sum"), F.lit(0).cast(micros))
        ).alias("span"),
    )
    return pairs.groupBy("window_start", "delivery_speed").agg(
        (
            F.try_divide(F.sum("span").cast("double"), F.sum("timed").cast("double")) / F.lit(60_000_000.0)
        ).alias("avg_delivery_minutes"),
        F.sum("rows").cast("bigint").alias("completed_deliveries"),
    )


def _stage(time_col: str, speed_col: str = "delivery_speed"):
    return F.struct(
        F.col(time_col).isNull().alias("_n"),
        F.col(time_col).alias("_t"),
        F.col(speed_col).alias("speed"),
    )


def status_updates(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Partial status rows per event: (order_id, order stage, delivery stage)."""
    stage_type = "struct<_n:boolean,_t:timestamp,speed:string>"
    o = orders.where(F.col("order_id").isNotNull()).select(
        "order_id", _stage("order_timestamp").alias("ordered"), F.lit(None).cast(stage_type).alias("delivered")
    )
    d = deliveries.where(F.col("order_id").isNotNull()).select(
        "order_id", F.lit(None).cast(stage_type).alias("ordered"), _stage("delivery_timestamp").alias("delivered")
    )
    return o.unionByName(d)


def fold_status(updates: DataFrame) -> DataFrame:
    """One current row per order_id from any set of status updates.

    The fold takes the earliest stage of each kind, so it is commutative and
    idempotent: replaying, reordering or re-batching updates gives the same table.
    """
    folded = updates.groupBy("order_id").agg(F.min("ordered").alias("o"), F.min("delivered").alias("d"))
    return folded.select(
        "order_id",
        F.when(F.col("d").isNotNull(), F.lit("Delivered")).otherwise(F.lit("Pending")).alias("status"),
        F.col("o._t").alias("ordered_at"),
        F.col("d._t").alias("delivered_at"),
        F.when(F.col("o").isNotNull(), F.col("o.speed")).otherwise(F.col("d.speed")).alias("delivery_speed"),
    )
