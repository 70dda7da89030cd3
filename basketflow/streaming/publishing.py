"""Publishing clean topics: every valid event once and keyed, everything else in a dead-letter log.

A clean topic is kept as a lake of messages divided by event date. The lake itself
tells which events were published before, however long ago, so a resent event is
found without keeping stream state for ever. Rejected messages keep their bytes,
origin and reason.

``forward`` may send each batch's new messages on, for example to a broker. It runs
before the lake takes them, so a broker gets every message at least once; the lake
holds each exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketflow.functions.text import to_json_text
from basketflow.functions.time import utc_date
from basketflow.operators.audit import readable_object
from basketflow.operators.decode import decode_messages
from basketflow.session import staged
from basketflow.sources.lake import append_lake, missing_rows
from basketflow.sources.manifest import read_manifest
from basketflow.streaming.jobs import TOPIC_RULES, Trigger
from basketflow.streaming.sinks import LAKE_PARTITION, stream_id

ORIGIN = ("topic", "partition", "offset", "sent", "key", "value")
EVENT_KEYS = ["event_id", "event_time"]
MESSAGE_KEYS = {"carts": ("user_id", "cart_id"), "orders": ("order_id",), "deliveries": ("order_id",)}


def _rejection(fields: list[str], validate: bool) -> Column:
    """Why a decoded message is not published; null when it is."""
    nothing = reduce(Column.__and__, [F.col(f"event.{f}").isNull() for f in fields])
    reason = F.when(nothing & ~readable_object("value"), "unreadable")
    total = F.col("event.cart_total")
    return reason.when(total.isNull() | (total < 0), "bad_total") if validate else reason


def clean_messages(raw: DataFrame, topic: str) -> DataFrame:
    """``raw`` messages with their origin, the rejection ``reason`` or null, and the clean message."""
    schema, id_col, time_col, validate = TOPIC_RULES[topic]
    fields = schema.fieldNames()
    decoded = decode_messages(raw.withColumnRenamed("timestamp", "sent"), schema, keep=ORIGIN)
    rows = decoded.select(*ORIGIN, F.struct(*fields).alias("event"))
    key = F.coalesce(*[F.col(f"event.{c}") for c in MESSAGE_KEYS[topic]], F.lit("unknown")).cast("binary")
    return rows.select(
        *ORIGIN, _rejection(fields, validate).alias("reason"), F.col(f"event.{id_col}").alias("event_id"),
        F.col(f"event.{time_col}").alias("event_time"), key.alias("clean_key"), to_json_text("event").cast("binary").alias("clean_value"),
    )


def publish_clean(
    raw: DataFrame,
    topic: str,
    root: str,
    checkpoint: str,
    trigger: Trigger = Trigger(),
    forward: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Stream ``topic`` into ``root/clean_<topic>`` and ``root/dead_letters``; ``root/ledger`` counts each batch.

    The ledger's published, repeated and rejected messages add up to those read.
    """
    clean = f"{root}/clean_{topic}"

    def write(batch: DataFrame, batch_id: int) -> None:
        writer, spark = stream_id(batch), batch.sparkSession
        # Only rejected messages are needed as they came.
        as_sent = {c: F.when(F.col("reason").isNotNull(), F.col(c)) for c in ("key", "value")}
        with staged(batch.withColumns(as_sent), f"clean-{topic}") as rows:
            bad = rows.where(F.col("reason").isNotNull()).select(*ORIGIN, "reason")
            append_lake(bad, f"{root}/dead_letters", "topic", writer, batch_id)
            good = rows.where(F.col("reason").isNull()).select(*EVENT_KEYS, F.col("clean_key").alias("key"), F.col("clean_value").alias("value"))
            good = good.dropDuplicates(EVENT_KEYS).withColumn(LAKE_PARTITION, utc_date("event_time"))
            if read_manifest(spark, clean) is None:
                append_lake(good.limit(0), clean, LAKE_PARTITION)
            new = missing_rows(good, clean, EVENT_KEYS)
            if forward:
                forward(new.select("key", "value"))
            if append_lake(new, clean, LAKE_PARTITION, writer, batch_id):
                read, rejected, published = rows.count(), bad.count(), new.count()
                counts = [(topic, batch_id, read, published, read - rejected - published, rejected)]
                ledger = spark.createDataFrame(counts, "topic string, batch long, read long, published long, repeated long, rejected long")
                append_lake(ledger, f"{root}/ledger", None, writer, batch_id)

    stream = clean_messages(raw, topic).writeStream.queryName(f"clean_{topic}").option("checkpointLocation", checkpoint)
    return trigger.apply(stream).foreachBatch(write).start()
