"""Kafka topics as streaming sources and sinks.

The reader streams one topic from the earliest offset with a cap on records per
trigger and tolerates lost offsets; the writer publishes keyed JSON messages.
Both need the Kafka connector on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


def topic_stream(
    spark: SparkSession,
    brokers: str,
    topic: str,
    start: str = "earliest",
    max_per_trigger: int | None = 15000,
    fail_on_loss: bool = False,
    min_partitions: int | None = None,
) -> DataFrame:
    """Stream ``topic`` as (key, value, topic, partition, offset, timestamp, ...).

    A topic has far fewer partitions than a cluster has cores; offset ranges
    are split into at least ``min_partitions`` tasks (default: the cluster's
    parallelism) so JSON decoding uses every core.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", start)
        .option("failOnDataLoss", str(fail_on_loss).lower())
        .option("minPartitions", min_partitions or _parallelism(spark))
    )
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
    return reader.load()


def _parallelism(spark: SparkSession) -> int:
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def topic_range(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting: str = "earliest",
    ending: str = "latest",
    min_partitions: int | None = None,
) -> DataFrame:
    """A bounded batch read of a topic's offset range (for backfills)."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("endingOffsets", ending)
        .option("minPartitions", min_partitions or _parallelism(spark))
        .load()
    )


def publish(messages: DataFrame, brokers: str, topic: str, checkpoint: str) -> DataStreamWriter:
    """Stream (key, value) rows to ``topic``; call ``.start()`` on the result."""
    return (
        messages.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
