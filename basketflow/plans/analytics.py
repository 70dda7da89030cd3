"""Named jobs for lifecycle, customer, revenue, basket and approximate analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow import schemas
from basketflow.operators import approx, baskets, fulfilment, history, journeys, revenue, transforms
from basketflow.operators.clean import earliest_orders
from basketflow.operators.decode import decode_messages
from basketflow.operators.lifecycle import abandoned_carts as abandoned_rows
from basketflow.operators.lifecycle import order_delivery_join as pair_rows
from basketflow.operators.metrics import line_items
from basketflow.operators.metrics import revenue_by_location as minute_revenue
from basketflow.operators.transforms import DEFAULT_DELAY_MINUTES, DELAY_MINUTES
from basketflow.plans.common import cleaned, kept_table
from basketflow.plans.core import clean_carts, clean_deliveries, clean_orders, first_orders
from basketflow.plans.records import flatten_catalog
from basketflow.session import checkpoint_root, work_dir
from basketflow.sources.lake import write_table
from basketflow.sources.tables import read_messages, read_stores, read_table


def _journeys(spark, tables_dir, extra=()):
    return journeys.cart_journeys(
        cleaned(spark, tables_dir, "carts", ["user_id", *extra]),
        cleaned(spark, tables_dir, "orders", ["cart_id", "delivery_speed"]),
        cleaned(spark, tables_dir, "deliveries", []),
        list(extra),
    )


def order_lifecycle(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """One row per cart through order and delivery, written to the lake and read back."""
    table = _journeys(spark, tables_dir).select(*journeys.LIFECYCLE_COLUMNS)
    target = path or work_dir(spark, "order_lifecycle")
    write_table(table, target)
    return spark.read.parquet(target)


def conversion_by_location_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart-to-order conversion per store and hour of cart time."""
    return journeys.conversion_by_location_hour(clean_carts(spark, tables_dir), clean_orders(spark, tables_dir))


def time_to_convert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from cart to first order, per delivery speed, in fixed buckets."""
    return journeys.time_to_convert(_journeys(spark, tables_dir))


def pending_orders_backlog(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Orders not delivered by ``as_of`` (default: latest order message time)."""
    if as_of is None:
        ref = read_messages(spark, tables_dir, "orders").select(F.max("timestamp")).scalar()
    else:
        ref = F.lit(as_of).cast("timestamp")
    return journeys.pending_orders(clean_orders(spark, tables_dir), clean_deliveries(spark, tables_dir), ref)


def delivery_sla_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promised delivery minutes checked against each speed's range, per speed and store."""
    pairs = pair_rows(clean_orders(spark, tables_dir), clean_deliveries(spark, tables_dir))
    return journeys.delivery_sla(pairs, DELAY_MINUTES, DEFAULT_DELAY_MINUTES)


def user_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: carts, orders, revenue, first and last order."""
    return journeys.user_order_summary(clean_carts(spark, tables_dir), first_orders(spark, tables_dir, ["user_id", "order_id", "order_timestamp", "cart_total"]))


def repeat_buyer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and day, the share of buyers who ordered on an earlier day."""
    return journeys.repeat_buyer_share(first_orders(spark, tables_dir, ["user_id", "order_timestamp", "location"]))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by first-order day and how many order again on each later day."""
    return journeys.cohort_retention(first_orders(spark, tables_dir, ["user_id", "order_timestamp", "location"]))


def speed_mix_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of orders by delivery speed at each store."""
    return journeys.speed_mix_by_location(first_orders(spark, tables_dir, ["location", "delivery_speed"]))


def abandoned_cart_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and day: carts left without an order and their value."""
    carts = clean_carts(spark, tables_dir)
    return journeys.abandoned_cart_rate(carts, abandoned_rows(carts, clean_orders(spark, tables_dir)))


def basket_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carts by store, conversion and number of basket lines, with units and value."""
    return journeys.basket_size_histogram(_journeys(spark, tables_dir, ["location", "items", "cart_total"]))


def discount_code_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per discount code and app version: carts, conversion and revenue."""
    return journeys.discount_code_usage(clean_carts(spark, tables_dir), first_orders(spark, tables_dir, ["cart_id", "cart_total"]))


def hourly_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean carts and orders per weekday and hour, per store."""
    return journeys.hourly_activity_profile(clean_carts(spark, tables_dir), first_orders(spark, tables_dir, ["location", "order_timestamp"]))


def store_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per store, weekday and hour over the whole history."""
    return journeys.store_hour_heatmap(first_orders(spark, tables_dir, ["location", "order_timestamp", "cart_total"]))


def fulfilment_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and hour: orders taken, delivered and still open, to plan packing and couriers."""
    orders = first_orders(spark, tables_dir, ["order_id", "location", "order_timestamp"])
    return fulfilment.fulfilment_backlog(orders, cleaned(spark, tables_dir, "deliveries", []))


def cart_recovery_list(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Customers whose latest cart was left without an order, with its total at current catalog prices.

    The list is written as a table at ``path`` (default: a new folder under the
    checkpoint root) and read back. Only listed carts are priced again.
    """
    checkpoint_root(spark)
    carts = clean_carts(spark, tables_dir)
    purchases = first_orders(spark, tables_dir, ["order_id", "user_id", "order_timestamp", "cart_total"])
    lost = fulfilment.lost_carts(carts, cleaned(spark, tables_dir, "orders", ["cart_id"]), purchases).checkpoint()
    baskets_lost = carts.join(lost.select("cart_id"), "cart_id", "left_semi")
    priced = transforms.price_baskets(transforms.basket_lines(baskets_lost), flatten_catalog(spark, tables_dir))
    listed = lost.join(priced.select("cart_id", F.col("cart_total").alias("current_total")), "cart_id", "left").select(
        "user_id", "cart_id", "cart_time", "location", "cart_total", "current_total", "past_orders", "past_revenue"
    )
    return kept_table(listed, path or work_dir(spark, "cart_recovery"))


def user_cart_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's carts grouped into sessions split by 30 idle minutes."""
    orders = cleaned(spark, tables_dir, "orders", ["cart_id"])
    converted = orders.where(F.col("cart_id").isNotNull() & F.col("order_timestamp").isNotNull()).select("cart_id")
    return journeys.cart_sessions(cleaned(spark, tables_dir, "carts", ["user_id"]), converted)


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order revenue per hour and day, per store and for all stores."""
    return revenue.revenue_rollup(cleaned(spark, tables_dir, "orders", ["location"]))


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily line revenue over every combination of store and category."""
    return revenue.revenue_cube(line_items(clean_orders(spark, tables_dir)))


def revenue_minute_gapfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute revenue per listed store, empty minutes filled with zeros."""
    return revenue.revenue_minute_gapfill(minute_revenue(clean_orders(spark, tables_dir)), read_stores(spark, tables_dir))


def moving_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 15-minute revenue per store at each minute with orders."""
    return revenue.moving_revenue(minute_revenue(clean_orders(spark, tables_dir)))


def store_daily_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores ranked by revenue each day with share and previous day."""
    return revenue.store_daily_rank(clean_orders(spark, tables_dir))


def top_items_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-selling items by line revenue per store."""
    return revenue.top_items_per_location(line_items(clean_orders(spark, tables_dir)))


def revenue_spike_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store minutes far above the store's trailing hour."""
    return revenue.revenue_spikes(minute_revenue(clean_orders(spark, tables_dir)))


def item_pair_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item pairs bought together, with support, confidence and lift."""
    return baskets.item_pair_affinity(baskets.order_baskets(first_orders(spark, tables_dir, ["items"])))


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item sets bought together in at least 1% of orders."""
    return baskets.frequent_itemsets(baskets.order_baskets(first_orders(spark, tables_dir, ["items"])))


def distinct_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per store and hour of cart time."""
    return approx.distinct_users_approx(clean_carts(spark, tables_dir))


def delivery_minutes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of promised delivery minutes per speed."""
    return approx.delivery_minutes_quantiles(pair_rows(clean_orders(spark, tables_dir), clean_deliveries(spark, tables_dir)))


def heavy_hitter_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the items holding at least 5% of units sold."""
    return approx.heavy_hitter_items(line_items(clean_orders(spark, tables_dir)))


def delivery_minutes_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted promised delivery minutes for held-out orders."""
    from basketflow.operators import models

    return models.delivery_minutes_model(pair_rows(clean_orders(spark, tables_dir), clean_deliveries(spark, tables_dir)))


def cart_conversion_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion scores for held-out store carts from a model trained on the rest."""
    from basketflow.operators import models

    return models.cart_conversion_model(_features(spark, tables_dir, "store"))


def app_conversion_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion scores for held-out app carts from a model trained on the other app carts."""
    from basketflow.operators import models

    return models.cart_conversion_model(_features(spark, tables_dir, "app"))


FEEDS = {"store": ("cart_messages", "order_messages"), "app": ("app_cart_messages", "app_order_messages")}


def _features(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    carts, orders = (read_table(spark, tables_dir, name) for name in FEEDS[feed])
    wanted = ["cart_id", "user_id", "order_id", "order_timestamp", "cart_total"]
    first = earliest_orders(decode_messages(orders, schemas.ORDER, fields=wanted), wanted)
    return history.conversion_features(decode_messages(carts, schemas.CART), first)


def conversion_features(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Training table for conversion models, for store and app carts: what was known at each cart's time, and its outcome."""
    both = [_features(spark, tables_dir, feed).select(F.lit(feed).alias("feed"), "*") for feed in FEEDS]
    return kept_table(both[0].unionByName(both[1]), path or work_dir(spark, "conversion_features"))


def item_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five recommended items per customer from purchase history."""
    from basketflow.operators import models

    orders = first_orders(spark, tables_dir, ["order_id", "order_timestamp", "user_id", "location", "items"])
    return models.item_recommendations(line_items(orders, keep=("user_id",)))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers clustered by spend, frequency, recency and basket mix."""
    from basketflow.operators import models

    return models.customer_segments(_journeys(spark, tables_dir), first_orders(spark, tables_dir, ["user_id", "order_timestamp", "cart_total", "items"]))


def store_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast hourly orders per store for the next day."""
    from basketflow.operators import models

    return models.store_demand_forecast(first_orders(spark, tables_dir, ["location", "order_timestamp"]))
