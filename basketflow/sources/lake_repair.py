"""Repairing a lake after an outage: replay the missed offsets of a topic and add what the lake lacks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.time import utc_date
from basketflow.operators.clean import earliest_per_key, valid_totals
from basketflow.operators.decode import decode_messages
from basketflow.sources.lake import append_lake, missing_rows
from basketflow.streaming.jobs import TOPIC_RULES
from basketflow.streaming.sinks import LAKE_PARTITION

ORIGIN = ["topic", "partition"]


def missed_offsets(messages: DataFrame, start, end) -> DataFrame:
    """(topic, partition, start_offset, end_offset): the offsets that hold every message sent from ``start`` to before ``end``."""
    sent = messages.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
    return sent.groupBy(*ORIGIN).agg(F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset"))


def in_offsets(ranges: list) -> Column:
    """True for messages inside one of ``ranges``, as a filter that reaches the scan."""
    inside = [(F.col("partition") == r.partition) & (F.col("offset") >= r.start_offset) & (F.col("offset") < r.end_offset) for r in ranges]
    return reduce(Column.__or__, inside, F.lit(False))


def replay_topic(messages: DataFrame, topic: str, ranges: DataFrame, lake: str) -> DataFrame:
    """Add to ``lake`` the clean events of ``topic`` that it lacks; one row per replayed partition.

    ``messages`` are those of the topic, of which only the given offsets are read. A
    message is cleaned as the stream that fills the lake does, but is never late. An
    event counts where it was sent first. A second replay adds nothing.
    """
    schema, id_col, time_col, validate = TOPIC_RULES[topic]
    ranges = ranges.where(F.col("topic") == topic).checkpoint()
    replayed = messages.where(in_offsets(ranges.collect()))  # one range per partition of the topic
    events = valid_totals(decode_messages(replayed, schema), enabled=validate)
    columns = ["partition", "offset", *schema.fieldNames()]
    first = earliest_per_key(events, [id_col, time_col], [F.col("partition"), F.col("offset")], columns)
    missing = missing_rows(first.withColumn(LAKE_PARTITION, utc_date(time_col)), lake, [id_col, time_col])
    append_lake(missing.drop("partition", "offset"), lake, LAKE_PARTITION)
    counts = replayed.groupBy("partition").agg(F.count(F.lit(1)).alias("messages"))
    added = missing.groupBy("partition").agg(F.count(F.lit(1)).alias("rows_added"))
    report = ranges.join(counts, "partition", "left").join(added, "partition", "left").fillna(0, ["messages", "rows_added"])
    return report.select(*ORIGIN, "start_offset", "end_offset", "messages", "rows_added")
