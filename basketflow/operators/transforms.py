"""Record transforms of the commerce flow, as deterministic table operators.

Catalog flattening, repricing baskets at catalog prices, repeatable keyed
sampling (which carts convert), label assignment by fixed shares (delivery
speed), and projecting orders and deliveries from their parents. Randomness is
replaced by a salted md5 of the key, so reruns and repartitioning give the same
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.hashing import keyed_bucket, keyed_hash, percent_threshold, weighted_label
from basketflow.functions.text import to_json_text

# Delivery speed shares in percent, in band order.
SPEED_SHARES = [("Standard", 60), ("Prime", 30), ("Urgent", 10)]

# Promised delivery delay in whole minutes by speed, bounds inclusive; any
# other or missing speed takes the Standard range.
DELAY_MINUTES = {"Urgent": (30, 120), "Prime": (720, 2880)}
DEFAULT_DELAY_MINUTES = (4320, 10080)

CONVERSION_RATE = 0.30


def flatten_catalog(catalog: DataFrame) -> DataFrame:
    """One row per product: category, name, price, weight."""
    return catalog.select("category", F.explode("products").alias("_p")).select(
        "category",
        F.col("_p.name").alias("name"),
        F.col("_p.price").alias("price"),
        F.col("_p.weight").alias("weight"),
    )


def basket_lines(carts: DataFrame) -> DataFrame:
    """(cart_id, timestamp, position, item_name, quantity) of usable cart lines."""
    lines = carts.select("cart_id", "timestamp", F.posexplode("items").alias("position", "_l"))
    return lines.select(
        "cart_id",
        "timestamp",
        "position",
        F.col("_l.item_name").alias("item_name"),
        F.col("_l.quantity").alias("quantity"),
    ).where(
        F.col("cart_id").isNotNull()
        & F.col("item_name").isNotNull()
        & (F.col("quantity") >= 1)
    )


def price_baskets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Rebuild baskets at catalog prices: one line per item, cents rounded half away from zero.

    ``lines`` has (cart_id, timestamp, position, item_name, quantity); per cart
    and item the first line in (timestamp, position) order wins. ``products``
    is the flattened catalog. Money is computed in decimals, so subtotals and
    totals are exact to the cent.
    """
    first = (
        lines.groupBy("cart_id", "item_name")
        .agg(
            F.min(
                F.struct(
                    F.col("timestamp").isNull().alias("_n"),
                    F.col("timestamp").alias("_t"),
                    F.col("position").alias("_p"),
                    F.col("quantity").alias("quantity"),
                )
            ).alias("_first")
        )
        .select("cart_id", "item_name", F.col("_first.quantity").alias("quantity"))
    )
    prices = products.select(F.col("name").alias("item_name"), "category", F.col("price").alias("unit_price"))
    priced = first.join(prices, "item_name").withColumn(
        "_sub", F.round(F.col("unit_price").cast("decimal(24,6)") * F.col("quantity"), 2)
    )
    line = F.struct(
        F.col("item_name").alias("_key"),
        F.col("category"),
        F.col("item_name"),
        F.col("unit_price"),
        F.col("quantity"),
        F.col("_sub").cast("double").alias("subtotal"),
    )
    grouped = priced.groupBy("cart_id").agg(
        F.sort_array(F.collect_list(line)).alias("_lines"),
        F.sum("_sub").alias("_total"),
    )
    items = F.transform(
        "_lines",
        lambda e: F.struct(
            e["category"].alias("category"),
            e["item_name"].alias("item_name"),
            e["unit_price"].alias("unit_price"),
            e["quantity"].alias("quantity"),
            e["subtotal"].alias("subtotal"),
        ),
    )
    return grouped.select(
        "cart_id",
        items.alias("items"),
        F.round(F.col("_total"), 2).cast("double").alias("cart_total"),
    )


def keyed_sample(df: DataFrame, key: str, rate: float = CONVERSION_RATE, salt: str = "conv") -> DataFrame:
    """Rows whose non-null key hashes below ``rate``; every copy of a key gets the same decision."""
    threshold = float(percent_threshold(rate))
    return df.where(F.col(key).isNotNull() & (keyed_bucket(salt, key) < F.lit(threshold)))


def assign_speed(key: Column | str, salt: str = "speed") -> Column:
    """Delivery speed by fixed shares over ``h(salt, key) mod 100``."""
    return weighted_label(salt, key, SPEED_SHARES)


def carts_to_orders(carts: DataFrame, lag_seconds: float = 2.0, salt: str = "speed") -> DataFrame:
    """Order events from converting carts: cart fields plus id, time, speed and Pending."""
    lag = F.make_dt_interval(secs=F.lit(lag_seconds))
    return carts.withColumns(
        {
            "order_id": F.concat(F.lit("ord_"), F.col("cart_id")),
            "order_timestamp": F.col("timestamp") + lag,
            "delivery_speed": assign_speed("cart_id", salt),
            "status": F.lit("Pending"),
        }
    )


def delay_minutes(speed: Column, key: Column, salt: str = "eta") -> Column:
    """Whole-minute delay: ``lo + h(salt, key) mod (hi - lo + 1)`` for the speed's range."""
    lo_hi = None
    for name, (lo, hi) in DELAY_MINUTES.items():
        cond = speed == F.lit(name)
        lo_hi = F.when(cond, F.array(F.lit(lo), F.lit(hi))) if lo_hi is None else lo_hi.when(cond, F.array(F.lit(lo), F.lit(hi)))
    lo, hi = DEFAULT_DELAY_MINUTES
    bounds = lo_hi.otherwise(F.array(F.lit(lo), F.lit(hi)))
    span = bounds[1] - bounds[0] + F.lit(1)
    return bounds[0] + F.pmod(keyed_hash(salt, key), span)


def project_deliveries(orders: DataFrame, as_of: Column, salt: str = "eta") -> DataFrame:
    """A delivery per order: order fields, status Delivered, time = order time + delay.

    A missing order time is replaced by ``as_of`` before adding the delay.
    """
    base = F.coalesce(F.col("order_timestamp"), as_of)
    minutes = delay_minutes(F.col("delivery_speed"), F.col("order_id"), salt)
    return orders.where(F.col("order_id").isNotNull()).withColumns(
        {
            "status": F.lit("Delivered"),
            "delivery_timestamp": F.timestamp_add("MINUTE", minutes, base),
        }
    )


def to_messages(df: DataFrame, key_col: str, fallback_key: str = "unknown") -> DataFrame:
    """(key, value) messages: key bytes of ``key_col`` (or a fallback), value the row's JSON.

    Null fields are left out of the JSON and times keep six fraction digits, so
    decoding the value with the declared schema gives back every field.
    """
    key = F.coalesce(F.col(key_col), F.lit(fallback_key)).cast("binary")
    value = to_json_text(F.struct(*[F.col(c) for c in df.columns])).cast("binary")
    return df.select(key.alias("key"), value.alias("value"))
