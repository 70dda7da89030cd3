"""Clean once, read many times: the cleaned topics as date-partitioned lake tables.

Decoding JSON is the most expensive step of every job. A batch pipeline
decodes, validates and deduplicates each topic once into Parquet partitioned by
the UTC date of its event time; reports and analytics then read the typed
tables, with partition pruning on time-bounded questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.time import utc_date
from basketflow.plans.common import TOPIC_KEYS, cleaned

PARTITION = "event_date"


def build_clean_lake(spark: SparkSession, tables_dir: str, lake_root: str) -> dict[str, str]:
    """Write clean carts, orders and deliveries under ``lake_root``; returns their folders."""
    folders = {}
    for topic, (_, time_col, _) in TOPIC_KEYS.items():
        folder = f"{lake_root.rstrip('/')}/{topic}"
        (
            cleaned(spark, tables_dir, topic)
            .withColumn(PARTITION, utc_date(time_col))
            .write.mode("overwrite")
            .partitionBy(PARTITION)
            .parquet(folder)
        )
        folders[topic] = folder
    return folders


def read_clean(spark: SparkSession, lake_root: str, topic: str, since=None) -> DataFrame:
    """A cleaned topic from the lake, optionally only event dates from ``since`` on."""
    df = spark.read.parquet(f"{lake_root.rstrip('/')}/{topic}")
    if since is not None:
        df = df.where(F.col(PARTITION) >= F.lit(since).cast("date"))
    return df.drop(PARTITION)
