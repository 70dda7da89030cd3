"""Named streaming jobs over replayed message tables.

Each job streams the topic files from the start with its own checkpoint under
the session's checkpoint folder, runs until all available messages are
processed, and returns its sink read back. Kafka deployments pass
``sources.topics.topic_stream`` frames to ``streaming.jobs`` instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow import schemas
from basketflow.functions.time import hour_number, utc_date
from basketflow.operators.lifecycle import abandoned_within
from basketflow.plans.common import cleaned
from basketflow.session import work_dir
from basketflow.sources.lake import lake_merged_scan, partition_values
from basketflow.sources.tables import read_message_stream
from basketflow.streaming import jobs
from basketflow.streaming.publishing import publish_clean
from basketflow.streaming.service import read_serving_table, run_service, table_writer
from basketflow.streaming.sinks import LAKE_HOUR, LAKE_PARTITION, read_append_table, read_keyed_table


def _paths(spark, name):
    root = work_dir(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def _drain(query) -> None:
    query.awaitTermination()


def ingest_live_orders(spark: SparkSession, tables_dir: str, lateness: str = "5 minutes") -> DataFrame:
    """Order messages streamed through validation, watermark and dedup into live_orders."""
    table, ckpt = _paths(spark, "live_orders")
    _drain(jobs.live_orders(read_message_stream(spark, tables_dir, "orders"), table_writer("live_orders", table), ckpt, lateness=lateness))
    return read_serving_table(spark, table).select(*schemas.LIVE_ORDER_COLUMNS)


def ingest_raw_carts(spark: SparkSession, tables_dir: str, lateness: str = "5 minutes") -> DataFrame:
    """Cart messages streamed through validation, watermark and dedup into raw_carts."""
    table, ckpt = _paths(spark, "raw_carts")
    _drain(jobs.raw_carts(read_message_stream(spark, tables_dir, "carts"), table_writer("raw_carts", table), ckpt, lateness=lateness))
    return read_serving_table(spark, table).select(*schemas.RAW_CART_COLUMNS)


def ingest_raw_deliveries(spark: SparkSession, tables_dir: str, lateness: str = "5 minutes") -> DataFrame:
    """Delivery messages streamed through dedup (no validation) into raw_deliveries."""
    table, ckpt = _paths(spark, "raw_deliveries")
    _drain(jobs.raw_deliveries(read_message_stream(spark, tables_dir, "deliveries"), table_writer("raw_deliveries", table), ckpt, lateness=lateness))
    return read_serving_table(spark, table).select(*schemas.RAW_DELIVERY_COLUMNS)


def location_revenue_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue_minute_windows table: one current row per minute and store."""
    table, ckpt = _paths(spark, "revenue_minute_windows")
    _drain(jobs.location_minutes(read_message_stream(spark, tables_dir, "orders"), table_writer("revenue_minute_windows", table), ckpt))
    return read_serving_table(spark, table)


def category_revenue_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue_category_windows table: one current row per minute and category."""
    table, ckpt = _paths(spark, "revenue_category_windows")
    _drain(jobs.category_minutes(read_message_stream(spark, tables_dir, "orders"), table_writer("revenue_category_windows", table), ckpt))
    return read_serving_table(spark, table)


def archive_orders_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders archived as nested Parquet; the lake read back with merged schemas."""
    path, ckpt = _paths(spark, "lake_orders")
    _drain(jobs.archive_lake(read_message_stream(spark, tables_dir, "orders"), "orders", path, ckpt))
    return lake_merged_scan(spark, path).select(*schemas.ORDER_COLUMNS)


def archive_deliveries_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated deliveries archived as nested Parquet; the lake read back."""
    path, ckpt = _paths(spark, "lake_deliveries")
    _drain(jobs.archive_lake(read_message_stream(spark, tables_dir, "deliveries"), "deliveries", path, ckpt))
    return lake_merged_scan(spark, path).select(*schemas.DELIVERY_COLUMNS)


def sliding_revenue_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per store over 5-minute windows sliding every minute, final state."""
    table, ckpt = _paths(spark, "sliding_revenue")
    _drain(jobs.sliding_revenue(read_message_stream(spark, tables_dir, "orders"), table, ckpt))
    return read_keyed_table(spark, table, ["window_start", "window_end", "location"])


def closed_minute_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute store revenue emitted once each minute is closed by the watermark."""
    table, ckpt = _paths(spark, "closed_minute_revenue")
    _drain(jobs.closed_minutes(read_message_stream(spark, tables_dir, "orders"), table, ckpt))
    return read_append_table(spark, table)


def abandoned_carts_stream(spark: SparkSession, tables_dir: str, horizon: str = "30 minutes") -> DataFrame:
    """Carts with no order within the horizon, reported once the horizon has passed.

    The stream reports carts up to the watermark of whichever topic ends first.
    Carts whose horizon ends after that, yet before the orders' own watermark,
    are few and come from a batch pass over that slice of time.
    """
    table, ckpt = _paths(spark, "abandoned_carts")
    carts = read_message_stream(spark, tables_dir, "carts")
    orders = read_message_stream(spark, tables_dir, "orders")
    _drain(jobs.abandoned_carts(carts, orders, table, ckpt, horizon=horizon))
    columns = ["cart_id", "user_id", "cart_time", "location"]
    reported = read_append_table(spark, table).select(*columns)

    carts = cleaned(spark, tables_dir, "carts", ["user_id", "location"])
    orders = cleaned(spark, tables_dir, "orders", ["cart_id"])
    lateness = F.expr(f"INTERVAL {jobs.DEFAULT_LATENESS}")
    carts_end = carts.select(F.max("timestamp") - lateness).scalar()
    orders_end = orders.select(F.max("order_timestamp") - lateness).scalar()
    since = F.least(carts_end, orders_end) - F.expr(f"INTERVAL {horizon}")
    rest = abandoned_within(carts.where(F.col("timestamp") >= since), orders.where(F.col("order_timestamp") >= since), horizon, orders_end)
    seen = reported.select(F.col("cart_id").alias("_id"), F.col("cart_time").alias("_time"))
    unseen = rest.join(seen, F.col("cart_id").eqNullSafe(F.col("_id")) & (F.col("cart_time") == F.col("_time")), "left_anti")
    return reported.unionByName(unseen)


def order_delivery_stream_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders joined to deliveries dated within 8 days, as a stream."""
    table, ckpt = _paths(spark, "order_deliveries")
    orders = read_message_stream(spark, tables_dir, "orders")
    deliveries = read_message_stream(spark, tables_dir, "deliveries")
    _drain(jobs.order_delivery_pairs(orders, deliveries, table, ckpt))
    return read_append_table(spark, table).select(
        "order_id", "order_timestamp", "order_speed", "location", "cart_total", "delivery_timestamp", "delivery_speed"
    )


def dedup_orders_stream_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders deduplicated on order_id alone, as a stream."""
    table, ckpt = _paths(spark, "dedup_orders_by_id")
    _drain(jobs.dedup_orders_by_id(read_message_stream(spark, tables_dir, "orders"), table, ckpt))
    return read_append_table(spark, table).select(*schemas.ORDER_COLUMNS)


def revenue_window_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every running per-minute store total emitted, tagged with its batch id."""
    table, ckpt = _paths(spark, "revenue_changelog")
    _drain(jobs.revenue_changelog(read_message_stream(spark, tables_dir, "orders"), table, ckpt))
    return read_append_table(spark, table, with_batch=True).select(
        F.col("batch_id").cast("bigint").alias("batch_id"), "window_start", "location", "total_revenue", "total_orders"
    )


def commerce_stream_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seven outputs run together once over the available messages; rows per output."""
    root = work_dir(spark, "commerce_service")
    sources = {t: read_message_stream(spark, tables_dir, t) for t in ("carts", "orders", "deliveries")}
    outputs = run_service(sources, root, available_now=True)
    for q in outputs.queries:
        q.awaitTermination()
    outputs.compact(spark)
    return outputs.summary(spark)


def recent_lake_sales(spark: SparkSession, lake_path: str, as_of=None, lookback: str = "15 minutes") -> DataFrame:
    """Sale lines of the recent window read from a date-partitioned order lake.

    Only the date partitions the window can touch are scanned: ``as_of``
    (default: the latest order time in the newest partition) bounds the
    partition filter as well as the exact time filter.
    """
    from basketflow.operators.reports import sales_from_orders

    lake = lake_merged_scan(spark, lake_path)
    if as_of is None:
        newest = max(partition_values(spark, lake_path), default=None)
        ref = lake.where(F.col(LAKE_PARTITION) == F.lit(newest).cast("date")).select(F.max("order_timestamp")).scalar()
    else:
        ref = F.lit(as_of).cast("timestamp")
    start = ref - F.expr(f"INTERVAL {lookback}")
    recent = lake.where((F.col(LAKE_PARTITION) >= utc_date(start)) & (F.col("order_timestamp") > start))
    return sales_from_orders(recent)


def dashboard_from_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live dashboard record computed from the archived order lake, recent partitions only."""
    from basketflow.operators.reports import sales_snapshot

    path, ckpt = _paths(spark, "lake_orders_dashboard")
    _drain(jobs.archive_lake(read_message_stream(spark, tables_dir, "orders"), "orders", path, ckpt))
    return sales_snapshot(recent_lake_sales(spark, path))


def recent_table_sales(spark: SparkSession, path: str, as_of=None, lookback: str = "15 minutes") -> DataFrame:
    """Recent sales from the table that ``live_conversions`` fills; reads only the hours that the window touches."""
    sales = lake_merged_scan(spark, path)
    if as_of is None:
        newest = max(map(int, partition_values(spark, path)), default=None)
        as_of = sales.where(F.col(LAKE_HOUR) == F.lit(newest)).agg(F.max("order_time")).first()[0]
    start = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {lookback}")
    return sales.where((F.col(LAKE_HOUR) >= hour_number(start)) & (F.col("order_time") > start)).drop(LAKE_HOUR)


def live_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sold basket line streamed into the sales table of the live dashboard."""
    path, ckpt = _paths(spark, "live_conversions")
    _drain(jobs.live_sales(read_message_stream(spark, tables_dir, "orders"), path, ckpt))
    return lake_merged_scan(spark, path).drop(LAKE_HOUR)


def cart_sessions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers' cart sessions, each written once it is over: start, end, carts and value."""
    path, ckpt = _paths(spark, "cart_sessions")
    _drain(jobs.cart_sessions(read_message_stream(spark, tables_dir, "carts"), path, ckpt))
    return read_serving_table(spark, path)


def publish_clean_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three topics published clean, every valid event once; the published messages read back."""
    root = work_dir(spark, "clean_topics")
    queries = [publish_clean(read_message_stream(spark, tables_dir, t), t, root, f"{root}/_checkpoints/{t}") for t in jobs.TOPIC_RULES]
    for query in queries:
        query.awaitTermination()
    columns = ["event_id", "event_time", "key", "value"]
    topics = [lake_merged_scan(spark, f"{root}/clean_{t}").select(F.lit(f"clean_{t}").alias("topic"), *columns) for t in jobs.TOPIC_RULES]
    return reduce(DataFrame.unionByName, topics)
