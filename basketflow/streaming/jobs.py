"""Streaming jobs of the commerce flow.

Each job takes raw message streams (Kafka topics in production, replayed
message files elsewhere), cleans them with the batch operators, and writes to
an exactly-once sink with its own checkpoint. Restarting a job on the same
checkpoint resumes where it stopped; a retried micro-batch replaces its own
output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketflow import schemas
from basketflow.functions.text import to_json_text
from basketflow.operators import metrics
from basketflow.operators.clean import clean_events, valid_totals
from basketflow.operators.decode import decode_messages
from basketflow.operators.reports import sales_from_orders
from basketflow.streaming.sinks import LAKE_PARTITION, batch_writer, lake_writer

DEFAULT_LATENESS = "5 minutes"

TOPIC_RULES = {
    "carts": (schemas.CART, "cart_id", "timestamp", True),
    "orders": (schemas.ORDER, "order_id", "order_timestamp", True),
    "deliveries": (schemas.DELIVERY, "order_id", "delivery_timestamp", False),
}


def clean_stream(raw: DataFrame, topic: str, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Decode -> validate (not deliveries) -> watermark -> deduplicate on (id, event time)."""
    schema, id_col, time_col, validate = TOPIC_RULES[topic]
    return clean_events(raw, schema, id_col, time_col, validate=validate, delay=lateness)


SERVING_COLUMNS = {
    "live_orders": schemas.LIVE_ORDER_COLUMNS,
    "raw_carts": schemas.RAW_CART_COLUMNS,
    "raw_deliveries": schemas.RAW_DELIVERY_COLUMNS,
}


def serving_projection(df: DataFrame, table: str) -> DataFrame:
    """The target table's columns: 13 for live_orders, 4 for raw carts and deliveries.

    Other tables (the rollups) pass through unchanged. Projecting before the
    sink lets Spark prune the rest of the decoded event.
    """
    columns = SERVING_COLUMNS.get(table)
    return df.select(*columns) if columns else df


def items_as_json(df: DataFrame) -> DataFrame:
    """Replace the nested basket by its JSON text (null stays null)."""
    return df.withColumn("items", to_json_text("items")) if "items" in df.columns else df


@dataclass
class Trigger:
    """When a query runs: ``every`` a processing-time interval, or all available data once."""

    every: str | None = None

    def apply(self, writer):
        return writer.trigger(processingTime=self.every) if self.every else writer.trigger(availableNow=True)


def _sink(target, transform=None):
    """A ``foreachBatch`` callback for ``target``: a table folder, or a callback of (df, batch_id)."""
    if callable(target):
        if transform is None:
            return target
        return lambda df, batch_id: target(transform(df), batch_id)
    return batch_writer(target, transform)


def _start(df: DataFrame, name: str, checkpoint: str, trigger: Trigger, mode: str, sink) -> StreamingQuery:
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(mode)
    return trigger.apply(writer).foreachBatch(sink).start()


def live_orders(raw_orders: DataFrame, table: str, checkpoint: str, trigger: Trigger = Trigger(), lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Clean orders appended to the live_orders table, baskets as JSON text."""
    rows = serving_projection(clean_stream(raw_orders, "orders", lateness), "live_orders")
    return _start(rows, "live_orders", checkpoint, trigger, "append", _sink(table, items_as_json))


def raw_carts(raw_carts_stream: DataFrame, table: str, checkpoint: str, trigger: Trigger = Trigger(), lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Clean carts (id, user, time, basket JSON) appended to the raw_carts table."""
    rows = serving_projection(clean_stream(raw_carts_stream, "carts", lateness), "raw_carts")
    return _start(rows, "raw_carts", checkpoint, trigger, "append", _sink(table, items_as_json))


def raw_deliveries(raw_deliveries_stream: DataFrame, table: str, checkpoint: str, trigger: Trigger = Trigger(), lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Deduplicated (not validated) deliveries appended to the raw_deliveries table."""
    rows = serving_projection(clean_stream(raw_deliveries_stream, "deliveries", lateness), "raw_deliveries")
    return _start(rows, "raw_deliveries", checkpoint, trigger, "append", _sink(table))


def location_minutes(raw_orders: DataFrame, table: str, checkpoint: str, trigger: Trigger = Trigger(), lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Running per-minute revenue per store; each trigger upserts the changed groups."""
    rows = metrics.revenue_by_location(clean_stream(raw_orders, "orders", lateness))
    return _start(rows, "revenue_minute_windows", checkpoint, trigger, "update", _sink(table))


def category_minutes(raw_orders: DataFrame, table: str, checkpoint: str, trigger: Trigger = Trigger(), lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Running per-minute revenue per item category; each trigger upserts the changed groups."""
    rows = metrics.revenue_by_category(clean_stream(raw_orders, "orders", lateness))
    return _start(rows, "revenue_category_windows", checkpoint, trigger, "update", _sink(table))


def archive_lake(raw: DataFrame, topic: str, path: str, checkpoint: str, trigger: Trigger = Trigger(), lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Clean events appended with nested baskets to a lake that batch jobs may write to as well.

    The lake is divided by the UTC date of the event time, so readers that bound
    the time range prune whole folders.
    """
    schema, _, time_col, _ = TOPIC_RULES[topic]
    rows = clean_stream(raw, topic, lateness).select(*schema.fieldNames())
    return _start(rows, f"lake_{topic}", checkpoint, trigger, "append", lake_writer(path, time_col))


def live_sales(raw_orders: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger(), lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """One (item, price, order_time) row per sold basket line, in a lake divided by hour for the live dashboard."""
    sales = sales_from_orders(clean_stream(raw_orders, "orders", lateness))
    return _start(sales, "live_conversions", checkpoint, trigger, "append", lake_writer(path, "order_time", hourly=True))


def cart_sessions(raw_carts_stream: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger(), idle: str = "30 minutes", lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Each customer's carts grouped into sessions, written once the watermark shows that a session is over.

    Spark keeps one state entry per open session, however many carts it has.
    """
    carts = clean_stream(raw_carts_stream, "carts", lateness).where(F.col("user_id").isNotNull())
    sessions = carts.groupBy("user_id", F.session_window("timestamp", idle).alias("session")).agg(
        F.count(F.lit(1)).alias("carts"), F.sum("cart_total").alias("value")
    )
    rows = sessions.select("user_id", F.col("session.start").alias("session_start"), F.col("session.end").alias("session_end"), "carts", "value")
    return _start(rows, "cart_sessions", checkpoint, trigger, "append", lake_writer(path, "session_start"))


def sliding_revenue(raw_orders: DataFrame, table: str, checkpoint: str, trigger: Trigger = Trigger(), width: str = "5 minutes", slide: str = "1 minute", lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Revenue and orders per store over sliding windows, upserted per trigger."""
    orders = clean_stream(raw_orders, "orders", lateness)
    rows = metrics.tumbling_window(
        orders,
        "order_timestamp",
        width,
        ["location"],
        [F.sum("cart_total").alias("revenue"), F.count("order_id").alias("orders")],
        slide=slide,
        keep_end=True,
    )
    return _start(rows, "sliding_revenue", checkpoint, trigger, "update", _sink(table))


def closed_minutes(raw_orders: DataFrame, table: str, checkpoint: str, trigger: Trigger = Trigger(), lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Per-minute store revenue emitted once, after the watermark closes the minute."""
    rows = metrics.revenue_by_location(clean_stream(raw_orders, "orders", lateness))
    return _start(rows, "closed_minute_revenue", checkpoint, trigger, "append", _sink(table))


def abandoned_carts(
    raw_carts_stream: DataFrame,
    raw_orders: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = Trigger(),
    horizon: str = "30 minutes",
    lateness: str = DEFAULT_LATENESS,
) -> StreamingQuery:
    """Carts with no order within ``horizon`` after the cart, reported once the horizon has passed.

    A watermarked, time-bounded left outer join: both sides keep state only
    for the horizon plus the lateness allowance. The stream that is behind sets
    the watermark, so neither loses rows while the other runs ahead.
    """
    carts = clean_stream(raw_carts_stream, "carts", lateness).select(
        "cart_id", "user_id", F.col("timestamp").alias("cart_time"), "location"
    )
    orders = clean_stream(raw_orders, "orders", lateness).select(
        F.col("cart_id").alias("_ocart"), F.col("order_id").alias("_oid"), F.col("order_timestamp").alias("_ots")
    )
    cond = (
        (F.col("cart_id") == F.col("_ocart"))
        & (F.col("_ots") >= F.col("cart_time"))
        & (F.col("_ots") <= F.col("cart_time") + F.expr(f"INTERVAL {horizon}"))
    )
    rows = carts.join(orders, cond, "left_outer").where(F.col("_ocart").isNull()).select(
        "cart_id", "user_id", "cart_time", "location"
    )
    return _start(rows, "abandoned_carts", checkpoint, trigger, "append", _sink(table))


def order_delivery_pairs(
    raw_orders: DataFrame,
    raw_deliveries_stream: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = Trigger(),
    bound: str = "8 days",
    order_lateness: str = DEFAULT_LATENESS,
    delivery_lateness: str = "8 days",
) -> StreamingQuery:
    """Orders joined to their deliveries dated within ``bound`` after the order."""
    orders = clean_stream(raw_orders, "orders", order_lateness).select(
        "order_id", "order_timestamp", F.col("delivery_speed").alias("order_speed"), "location", "cart_total"
    )
    deliveries = clean_stream(raw_deliveries_stream, "deliveries", delivery_lateness).select(
        F.col("order_id").alias("_did"), "delivery_timestamp", "delivery_speed"
    )
    cond = (
        (F.col("order_id") == F.col("_did"))
        & (F.col("delivery_timestamp") >= F.col("order_timestamp"))
        & (F.col("delivery_timestamp") <= F.col("order_timestamp") + F.expr(f"INTERVAL {bound}"))
    )
    rows = orders.join(deliveries, cond, "inner").drop("_did")
    return _start(rows, "order_deliveries", checkpoint, trigger, "append", _sink(table))


def dedup_orders_by_id(raw_orders: DataFrame, table: str, checkpoint: str, trigger: Trigger = Trigger(), lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Orders deduplicated on order_id alone while the watermark holds the first copy."""
    decoded = valid_totals(decode_messages(raw_orders, schemas.ORDER, keep=()))
    valid = decoded.where(F.col("order_id").isNotNull()).withWatermark("order_timestamp", lateness)
    rows = valid.dropDuplicatesWithinWatermark(["order_id"]).select(*schemas.ORDER_COLUMNS)
    return _start(rows, "dedup_orders_by_id", checkpoint, trigger, "append", _sink(table))


def revenue_changelog(raw_orders: DataFrame, table: str, checkpoint: str, trigger: Trigger = Trigger(), lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Every running per-minute store total each trigger emits, kept with its batch id."""
    return location_minutes(raw_orders, table, checkpoint, trigger, lateness)


def rows_dropped_as_late(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped behind the watermark, over recent progress.

    Spark keeps the last ``spark.sql.streaming.numRecentProgressUpdates``
    progress reports; this sums their ``numRowsDroppedByWatermark``.
    """
    total = 0
    for progress in query.recentProgress:
        for op in progress.stateOperators:
            total += op.numRowsDroppedByWatermark
    return total
