"""Shared steps of the named jobs: decoded and cleaned topics from a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow import schemas
from basketflow.operators.clean import clean_events
from basketflow.operators.decode import decode_messages
from basketflow.sources.tables import read_messages

TOPIC_SCHEMAS = {
    "carts": schemas.CART,
    "orders": schemas.ORDER,
    "deliveries": schemas.DELIVERY,
}
TOPIC_KEYS = {
    "carts": ("cart_id", "timestamp", True),
    "orders": ("order_id", "order_timestamp", True),
    "deliveries": ("order_id", "delivery_timestamp", False),
}


def decoded(spark: SparkSession, tables_dir: str, topic: str, fields: list[str] | None = None) -> DataFrame:
    """(partition, offset, event fields...) for every message of ``topic``."""
    return decode_messages(read_messages(spark, tables_dir, topic), TOPIC_SCHEMAS[topic], fields=fields)


def cleaned(spark: SparkSession, tables_dir: str, topic: str, fields: list[str] | None = None) -> DataFrame:
    """Validated (carts, orders) and deduplicated event rows of ``topic``.

    ``fields`` limits the decoded fields to what a job reads.
    """
    id_col, time_col, validate = TOPIC_KEYS[topic]
    return clean_events(
        read_messages(spark, tables_dir, topic),
        TOPIC_SCHEMAS[topic],
        id_col,
        time_col,
        validate=validate,
        fields=fields,
    )


def kept_table(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written as a new Parquet table at ``path``, which must not exist yet, and read back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
