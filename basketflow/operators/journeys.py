"""Per-cart, per-order and per-customer analytics over the cleaned topics.

Each input is first reduced to one row per id (the earliest cart row per
cart_id, order facts per cart_id, delivery facts per order_id) with a min over
a struct, which Spark aggregates partially before the shuffle. Joins then pair
one row per id with one row per id, so repeated or hot ids never multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketflow.functions.joins import spread_key
from basketflow.session import checkpoint_root
from basketflow.functions.time import MICROS_PER_MINUTE, minutes_between, utc_date, utc_hour, utc_hour_of_day


def _earliest(df: DataFrame, key: str, time_col: str, columns: list[str]) -> DataFrame:
    """One row per non-null ``key``: the row with the smallest ``time_col`` (nulls last)."""
    best = F.min(
        F.struct(
            F.col(time_col).isNull().alias("_n"),
            F.col(time_col).alias("_t"),
            F.struct(*[F.col(c) for c in columns]).alias("row"),
        )
    )
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(best.alias("_b")).select(key, "_b.row.*")


def first_carts(carts: DataFrame, columns: list[str]) -> DataFrame:
    """Per non-null cart_id, ``columns`` of its earliest clean cart row."""
    cols = [c for c in columns if c != "cart_id"]
    return _earliest(carts, "cart_id", "timestamp", cols)


def order_facts(orders: DataFrame) -> DataFrame:
    """Per cart_id: earliest order time with its order_id and speed, and clean order rows."""
    first = F.min(
        F.struct(
            F.col("order_timestamp").isNull().alias("_n"),
            F.col("order_timestamp").alias("ordered_at"),
            F.col("delivery_speed").alias("order_speed"),
            F.col("order_id").alias("order_id"),
        )
    )
    return (
        orders.where(F.col("cart_id").isNotNull())
        .groupBy("cart_id")
        .agg(first.alias("_f"), F.count(F.lit(1)).alias("orders_sent"))
        .select("cart_id", "_f.order_id", "_f.ordered_at", "_f.order_speed", "orders_sent")
    )


def delivery_facts(deliveries: DataFrame) -> DataFrame:
    """Per order_id: earliest delivery time."""
    return (
        deliveries.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("delivery_timestamp").alias("delivered_at"))
    )


LIFECYCLE_COLUMNS = [
    "cart_id",
    "user_id",
    "cart_time",
    "order_id",
    "ordered_at",
    "delivered_at",
    "converted",
    "minutes_to_order",
    "minutes_to_deliver",
    "orders_sent",
]


def cart_journeys(carts: DataFrame, orders: DataFrame, deliveries: DataFrame, extra: list[str] = ()) -> DataFrame:
    """One row per cart through order and delivery, plus the order speed and ``extra`` cart fields."""
    base = first_carts(carts, ["user_id", "timestamp", *extra]).withColumnRenamed("timestamp", "cart_time")
    with_orders = base.join(order_facts(orders), "cart_id", "left")
    # Most carts never convert; their null order_id must not pile into one partition.
    key, flag = spread_key("order_id", ["cart_id"])
    delivered = delivery_facts(deliveries).select(
        F.col("order_id").alias("_dkey"), F.lit(0).alias("_dflag"), "delivered_at"
    )
    joined = with_orders.withColumns({"_dkey": key, "_dflag": flag}).join(delivered, ["_dkey", "_dflag"], "left")
    return joined.select(
        "cart_id",
        "user_id",
        "cart_time",
        "order_id",
        "ordered_at",
        "delivered_at",
        F.col("ordered_at").isNotNull().alias("converted"),
        minutes_between("cart_time", "ordered_at").alias("minutes_to_order"),
        minutes_between("ordered_at", "delivered_at").alias("minutes_to_deliver"),
        F.coalesce(F.col("orders_sent"), F.lit(0)).cast("bigint").alias("orders_sent"),
        "order_speed",
        *extra,
    )


def conversion_by_location_hour(carts: DataFrame, orders: DataFrame) -> DataFrame:
    """Per (hour of cart time, location): carts, converted carts and the rate."""
    first = first_carts(carts, ["location", "timestamp"])
    ordered = orders.where(F.col("cart_id").isNotNull()).select("cart_id").distinct().withColumn("_o", F.lit(True))
    flagged = first.join(ordered, "cart_id", "left")
    out = flagged.groupBy(utc_hour("timestamp").alias("hour"), "location").agg(
        F.count(F.lit(1)).alias("carts"), F.count("_o").alias("converted")
    )
    return out.withColumn("rate", F.col("converted") / F.col("carts"))


MINUTE_BUCKETS = [("0-1", 1), ("1-5", 5), ("5-60", 60)]


def time_to_convert(journeys: DataFrame) -> DataFrame:
    """Per (speed of the first order, minutes bucket): converted carts."""
    m = F.col("minutes_to_order")
    bucket = F.when(m < 0, F.lit("<0"))
    for label, upper in MINUTE_BUCKETS:
        bucket = bucket.when(m < upper, F.lit(label))
    bucket = bucket.otherwise(F.lit(">=60"))
    rows = journeys.where(F.col("converted") & m.isNotNull())
    return rows.groupBy(F.col("order_speed").alias("speed"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("carts")
    )


def pending_orders(orders: DataFrame, deliveries: DataFrame, as_of: Column) -> DataFrame:
    """Orders placed by ``as_of`` with no delivery dated by then; age and projected delivery."""
    first = _earliest(orders, "order_id", "order_timestamp", ["order_timestamp", "delivery_speed"])
    placed = first.where(F.col("order_timestamp") <= as_of)
    dl = (
        deliveries.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("delivery_timestamp").alias("due_at"),
            F.count_if(F.col("delivery_timestamp") <= as_of).alias("_done"),
        )
    )
    joined = placed.join(dl, "order_id", "left").where(F.coalesce(F.col("_done"), F.lit(0)) == 0)
    return joined.select(
        "order_id",
        F.col("order_timestamp").alias("ordered_at"),
        "delivery_speed",
        "due_at",
        minutes_between(F.col("order_timestamp"), as_of).alias("age_minutes"),
    )


def delivery_sla(joined: DataFrame, ranges: dict[str, tuple[int, int]], default: tuple[int, int]) -> DataFrame:
    """Per (order speed, location): deliveries within, below and above the speed's minute range."""
    minutes = minutes_between("order_timestamp", "delivery_timestamp")
    lo = F.lit(float(default[0]))
    hi = F.lit(float(default[1]))
    for speed, (a, b) in ranges.items():
        lo = F.when(F.col("order_speed") == speed, F.lit(float(a))).otherwise(lo)
        hi = F.when(F.col("order_speed") == speed, F.lit(float(b))).otherwise(hi)
    return joined.groupBy("order_speed", "location").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if((minutes >= lo) & (minutes <= hi)).alias("within"),
        F.count_if(minutes < lo).alias("early"),
        F.count_if(minutes > hi).alias("late"),
        F.count_if(minutes.isNull()).alias("unknown"),
    )


def user_order_summary(carts: DataFrame, first_orders: DataFrame) -> DataFrame:
    """Per user_id (null a group): carts, orders, revenue, first and last order, mean value."""
    c = carts.groupBy("user_id").agg(F.count_distinct("cart_id").alias("carts"))
    o = first_orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("cart_total").alias("revenue"),
        F.min("order_timestamp").alias("first_order"),
        F.max("order_timestamp").alias("last_order"),
    )
    joined = c.join(o, c["user_id"].eqNullSafe(o["user_id"]), "full")
    orders_n = F.coalesce(o["orders"], F.lit(0))
    revenue = F.coalesce(o["revenue"], F.lit(0.0))
    return joined.select(
        F.coalesce(c["user_id"], o["user_id"]).alias("user_id"),
        F.coalesce(c["carts"], F.lit(0)).cast("bigint").alias("carts"),
        orders_n.cast("bigint").alias("orders"),
        revenue.alias("revenue"),
        o["first_order"],
        o["last_order"],
        F.when(orders_n > 0, revenue / orders_n).alias("avg_order_value"),
    )


def _buyer_days(first_orders: DataFrame) -> DataFrame:
    """Distinct (user_id, day, location) of orders; reduces a hot user to days x stores rows."""
    return (
        first_orders.where(F.col("user_id").isNotNull() & F.col("order_timestamp").isNotNull())
        .select("user_id", utc_date("order_timestamp").alias("day"), "location")
        .distinct()
    )


def repeat_buyer_share(first_orders: DataFrame) -> DataFrame:
    """Per (day, location): distinct buyers and those who ordered on an earlier day."""
    days = _buyer_days(first_orders)
    firsts = days.groupBy("user_id").agg(F.min("day").alias("_first"))
    marked = days.join(firsts, "user_id")
    out = marked.groupBy("day", "location").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("day") > F.col("_first")).alias("repeat_buyers"),
    )
    return out.withColumn("share", F.col("repeat_buyers") / F.col("buyers"))


def cohort_retention(first_orders: DataFrame) -> DataFrame:
    """Per (first-order day, days since): cohort size, active users and the rate."""
    days = _buyer_days(first_orders).select("user_id", "day").distinct()
    firsts = days.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    sizes = firsts.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        days.join(firsts, "user_id")
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_offset"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return active.join(sizes, "cohort_day").select(
        "cohort_day",
        F.col("day_offset").cast("int"),
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).alias("rate"),
    )


def speed_mix_by_location(first_orders: DataFrame) -> DataFrame:
    """Per (location, speed): orders and share of the location's orders."""
    counts = first_orders.groupBy("location", "delivery_speed").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy("location"))
    return counts.withColumn("share", F.col("orders") / total)


def abandoned_cart_rate(carts: DataFrame, abandoned: DataFrame) -> DataFrame:
    """Per (day, location) of first cart rows: carts, abandoned ones, their value, the rate."""
    first = first_carts(carts, ["location", "timestamp", "cart_total"])
    ids = abandoned.where(F.col("cart_id").isNotNull()).select("cart_id").distinct().withColumn("_a", F.lit(True))
    flagged = first.join(ids, "cart_id", "left")
    out = flagged.groupBy(utc_date("timestamp").alias("day"), "location").agg(
        F.count(F.lit(1)).alias("carts"),
        F.count("_a").alias("abandoned"),
        F.sum(F.when(F.col("_a"), F.col("cart_total"))).alias("abandoned_value"),
    )
    return out.withColumn("rate", F.col("abandoned") / F.col("carts"))


def basket_size_histogram(journeys: DataFrame) -> DataFrame:
    """Per (location, converted, basket lines): carts, units and value."""
    lines = F.when(F.col("items").isNull(), F.lit(0)).otherwise(F.size("items")).cast("int")
    units = F.aggregate("items", F.lit(0).cast("bigint"), lambda acc, l: acc + F.coalesce(l["quantity"], F.lit(0)).cast("bigint"))
    rows = journeys.select("location", "converted", lines.alias("lines"), units.alias("_u"), "cart_total")
    return rows.groupBy("location", "converted", "lines").agg(
        F.count(F.lit(1)).alias("carts"),
        F.coalesce(F.sum("_u"), F.lit(0)).cast("bigint").alias("units"),
        F.sum("cart_total").alias("value"),
    )


def discount_code_usage(carts: DataFrame, first_orders: DataFrame) -> DataFrame:
    """Per (discount_code, app_version) of first cart rows: carts, converted, order revenue, rate."""
    first = first_carts(carts, ["discount_code", "app_version"])
    per_cart = (
        first_orders.where(F.col("cart_id").isNotNull())
        .groupBy("cart_id")
        .agg(F.sum("cart_total").alias("_rev"), F.lit(True).alias("_o"))
    )
    flagged = first.join(per_cart, "cart_id", "left")
    out = flagged.groupBy("discount_code", "app_version").agg(
        F.count(F.lit(1)).alias("carts"),
        F.count("_o").alias("converted"),
        F.sum("_rev").alias("revenue"),
    )
    return out.withColumn("rate", F.col("converted") / F.col("carts"))


def days_per_weekday(rows: DataFrame, time_col: str) -> DataFrame:
    """(weekday, days): how often each weekday occurs from the first to the last UTC date of ``rows``."""
    span = rows.where(F.col(time_col).isNotNull()).agg(F.min(utc_date(time_col)).alias("_lo"), F.max(utc_date(time_col)).alias("_hi"))
    calendar = span.select(F.explode(F.sequence("_lo", "_hi")).alias("_d"))
    return calendar.groupBy((F.weekday("_d") + 1).alias("weekday")).agg(F.count(F.lit(1)).alias("days"))


def store_hour_heatmap(first_orders: DataFrame) -> DataFrame:
    """Per (location, weekday 1=Monday, UTC hour): orders, revenue, and revenue per such day of the whole span."""
    dated = first_orders.where(F.col("order_timestamp").isNotNull())
    weekday = (F.weekday(utc_date("order_timestamp")) + 1).alias("weekday")
    cells = dated.groupBy("location", weekday, utc_hour_of_day("order_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("cart_total").alias("revenue")
    )
    return cells.join(days_per_weekday(dated, "order_timestamp"), "weekday").select(
        "location", "weekday", "hour", "orders", "revenue", (F.col("revenue") / F.col("days")).alias("avg_revenue")
    )


def hourly_activity_profile(carts: DataFrame, first_orders: DataFrame) -> DataFrame:
    """Per (location, weekday 1=Monday, UTC hour): carts, orders and their means per such day."""
    def keyed(df, time_col, name):
        t = F.col(time_col)
        return df.where(t.isNotNull()).select(
            "location",
            (F.weekday(utc_date(t)) + 1).alias("weekday"),
            utc_hour_of_day(t).alias("hour"),
            F.lit(1 if name == "carts" else 0).alias("_c"),
            F.lit(1 if name == "orders" else 0).alias("_o"),
        )

    rows = keyed(carts, "timestamp", "carts").unionByName(keyed(first_orders, "order_timestamp", "orders"))
    counts = rows.groupBy("location", "weekday", "hour").agg(
        F.sum("_c").cast("bigint").alias("carts"), F.sum("_o").cast("bigint").alias("orders")
    )
    out = counts.join(days_per_weekday(carts, "timestamp"), "weekday", "left")
    return out.select(
        "location",
        "weekday",
        "hour",
        "carts",
        "orders",
        (F.col("carts") / F.col("days")).alias("avg_carts"),
        (F.col("orders") / F.col("days")).alias("avg_orders"),
    )


def cart_sessions(
    carts: DataFrame,
    converted_ids: DataFrame,
    gap_minutes: int = 30,
    chunk_minutes: int = 10,
) -> DataFrame:
    """Sessions of each user's carts split by ``gap_minutes`` of inactivity.

    Sessions are found in two levels so one busy user never lands in a single
    task: first within fixed time chunks per user, then chunk sessions are
    stitched per user (at most one per chunk and user), and rows take the id
    of their stitched session.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    rows = carts.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "user_id",
        "cart_id",
        "cart_total",
        F.unix_micros("timestamp").alias("_t"),
        F.floor(F.unix_micros("timestamp") / F.lit(chunk_minutes * MICROS_PER_MINUTE)).alias("_chunk"),
    )
    w1 = Window.partitionBy("user_id", "_chunk").orderBy("_t")
    prev = F.lag("_t").over(w1)
    starts = rows.withColumn("_new", F.when(prev.isNull() | (F.col("_t") - prev >= gap), 1).otherwise(0))
    # The tagged rows feed both the stitching and the final tally; materialise
    # them once in the shared checkpoint folder instead of decoding twice.
    checkpoint_root(carts.sparkSession)
    local = starts.withColumn("_seq", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0))).checkpoint(
        eager=True
    )
    pieces = local.groupBy("user_id", "_chunk", "_seq").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    w2 = Window.partitionBy("user_id").orderBy("_first")
    prev_last = F.lag("_last").over(w2)
    stitched = pieces.withColumn(
        "_join", F.when(prev_last.isNull() | (F.col("_first") - prev_last >= gap), 1).otherwise(0)
    ).withColumn("_sid", F.sum("_join").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    mapping = stitched.select("user_id", "_chunk", "_seq", "_sid")
    conv = converted_ids.select("cart_id").distinct().withColumn("_conv", F.lit(True))
    tagged = local.join(mapping, ["user_id", "_chunk", "_seq"]).join(conv, "cart_id", "left")
    out = tagged.groupBy("user_id", "_sid").agg(
        F.min("_t").alias("_s"),
        F.max("_t").alias("_e"),
        F.count(F.lit(1)).alias("carts"),
        F.sum("cart_total").alias("value"),
        F.count_distinct(F.when(F.col("_conv"), F.col("cart_id"))).alias("converted"),
    )
    return out.select(
        "user_id",
        F.timestamp_micros("_s").alias("session_start"),
        F.timestamp_micros(F.col("_e") + F.lit(gap)).alias("session_end"),
        "carts",
        "value",
        "converted",
    )
