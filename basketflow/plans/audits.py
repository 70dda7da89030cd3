"""Named data-quality jobs over the message tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow import schemas
from basketflow.operators import audit, screening
from basketflow.operators.clean import valid_totals
from basketflow.operators.decode import decode_messages
from basketflow.operators.metrics import line_items
from basketflow.plans.common import cleaned, decoded, kept_table
from basketflow.plans.core import clean_carts, clean_orders
from basketflow.plans.records import flatten_catalog
from basketflow.session import work_dir
from basketflow.sources.tables import MESSAGE_TABLES, read_messages, read_stores
from basketflow.streaming.service import DEFAULT_TRIGGERS, OUTPUT_TOPICS

TIME_COLUMNS = {"carts": "timestamp", "orders": "order_timestamp", "deliveries": "delivery_timestamp"}


def all_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three message tables as one frame."""
    frames = [read_messages(spark, tables_dir, t) for t in MESSAGE_TABLES]
    return reduce(DataFrame.unionByName, frames)


SCHEMAS = {"carts": schemas.CART, "orders": schemas.ORDER, "deliveries": schemas.DELIVERY}


def _decoded_with_topic(spark, tables_dir, keep=("topic",)):
    return [
        (topic, decode_messages(read_messages(spark, tables_dir, topic), schema, keep=keep))
        for topic, schema in SCHEMAS.items()
    ]


def json_field_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which top-level JSON fields each topic's messages carry, how often null or mistyped."""
    return audit.json_field_census(all_messages(spark, tables_dir))


def chaos_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic and fault label."""
    frames = [d.select("topic", "chaos_type", "cart_id", "cart_total") for _, d in _decoded_with_topic(spark, tables_dir)]
    return audit.chaos_type_summary(reduce(DataFrame.unionByName, frames))


def duplicate_message_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message bodies sent more than once per topic, with copies and send times."""
    return audit.duplicate_messages(all_messages(spark, tables_dir))


def topic_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: volume, offsets, times, null keys and values, key skew."""
    return audit.topic_partition_stats(all_messages(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time lag behind send time per topic, in fixed buckets."""
    frames = []
    for topic, schema in SCHEMAS.items():
        msgs = read_messages(spark, tables_dir, topic).withColumnRenamed("timestamp", "sent")
        d = decode_messages(msgs, schema, keep=("topic", "sent"))
        frames.append(d.select("topic", "sent", F.col(TIME_COLUMNS[topic]).alias("event_time")))
    return audit.late_arrival_profile(reduce(DataFrame.unionByName, frames))


def unreadable_messages(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Every message whose value is not a readable JSON object, without the value.

    Whole copies of these messages are kept in a quarantine table at ``path``
    (default: a new folder under the checkpoint root).
    """
    unread = all_messages(spark, tables_dir).where(~audit.readable_object("value"))
    return audit.message_sizes(kept_table(unread, path or work_dir(spark, "unreadable_messages")))


def store_name_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart location texts matched to the store list, exactly and after folding."""
    return audit.store_name_check(clean_carts(spark, tables_dir), read_stores(spark, tables_dir))


def basket_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart messages whose subtotals or total disagree with their own prices."""
    return audit.basket_consistency(decoded(spark, tables_dir, "carts"))


def catalog_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item sold: lines priced off the current catalog price."""
    return audit.catalog_price_drift(line_items(clean_orders(spark, tables_dir)), flatten_catalog(spark, tables_dir))


def late_rows_dropped(spark: SparkSession, tables_dir: str, delay_seconds: int = 300) -> DataFrame:
    """Cart messages a five-minute watermark discards when the topic is read in send order."""
    msgs = read_messages(spark, tables_dir, "carts").withColumnRenamed("timestamp", "sent")
    fields = ["cart_id", "timestamp", "cart_total"]
    events = decode_messages(msgs, schemas.CART, keep=("partition", "offset", "sent"), fields=fields)
    valid = valid_totals(events).where(F.col("timestamp").isNotNull())
    return audit.late_rows(
        valid.select("partition", "offset", "sent", "cart_id", F.col("timestamp").alias("event_time")),
        delay_seconds,
    )


def late_rows_by_topic(spark: SparkSession, tables_dir: str, delay_seconds: int = 300) -> DataFrame:
    """Messages of every topic that a watermark of ``delay_seconds`` discards in send order.

    Carts and orders are validated first (total >= 0); deliveries are not, as
    in their cleaning. Each topic keeps its own high-water mark on its own
    event time, as a separate stream would.
    """
    frames = []
    for topic, schema in SCHEMAS.items():
        msgs = read_messages(spark, tables_dir, topic).withColumnRenamed("timestamp", "sent")
        events = decode_messages(msgs, schema, keep=("partition", "offset", "sent"))
        if topic != "deliveries":
            events = valid_totals(events)
        time_col = TIME_COLUMNS[topic]
        valid = events.where(F.col(time_col).isNotNull()).select(
            "partition", "offset", "sent", "cart_id", F.col(time_col).alias("event_time")
        )
        frames.append(audit.late_rows(valid, delay_seconds).withColumn("topic", F.lit(topic)))
    out = reduce(DataFrame.unionByName, frames)
    return out.select("topic", "partition", "offset", "cart_id", "event_time", "high_water", "lateness_seconds")


def stream_capacity_check(spark: SparkSession, tables_dir: str, cap: int | dict[str, int] = 15_000) -> DataFrame:
    """Per streaming output: the most messages one trigger was offered, and the backlog that ``cap`` leaves."""
    units = {"second": 1, "minute": 60}
    outputs = []
    for name, (topic, _) in OUTPUT_TOPICS.items():
        number, unit = DEFAULT_TRIGGERS[name].split()
        outputs.append((name, topic, int(number) * units[unit.rstrip("s")], cap if isinstance(cap, int) else cap[name]))
    table = spark.createDataFrame(outputs, "output string, topic string, trigger_seconds int, cap long")
    sent = [read_messages(spark, tables_dir, t).select(F.lit(t).alias("topic"), "timestamp") for t in MESSAGE_TABLES]
    return screening.stream_capacity(reduce(DataFrame.unionByName, sent), table)


def fraud_screen(spark: SparkSession, tables_dir: str, minutes: int = 10) -> DataFrame:
    """Customers whose consecutive carts came from different stores within ``minutes``."""
    return screening.store_hops(cleaned(spark, tables_dir, "carts", ["user_id", "location"]), minutes)
