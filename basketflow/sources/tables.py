"""Reading the message tables and reference tables kept as Parquet.

A folder of tables holds one ``<name>.parquet`` per table. Message tables carry
the seven columns a broker consumer sees (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.schemas import MESSAGE

MESSAGE_TABLES = {
    "carts": "cart_messages",
    "orders": "order_messages",
    "deliveries": "delivery_messages",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_messages(spark: SparkSession, tables_dir: str, topic: str, spread_over: int | None = None) -> DataFrame:
    """The message table of one topic (``carts``, ``orders`` or ``deliveries``).

    A table kept as a few unsplittable files scans in as few tasks. With
    ``spread_over`` its raw messages are first hashed over so many partitions by
    their position in the topic.
    """
    messages = read_table(spark, tables_dir, MESSAGE_TABLES[topic])
    return messages.repartition(spread_over, "partition", "offset") if spread_over else messages


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file, asked of the file system that Spark reads it from."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile()


def read_message_stream(spark: SparkSession, tables_dir: str, topic: str, bytes_per_trigger: int = 64 << 30) -> DataFrame:
    """Replay a topic's message table as a stream of files, oldest file first.

    Each micro-batch takes up to ``bytes_per_trigger`` of files, one at least.
    The table may be one file or a folder of files; new files that land later
    are picked up by a running query.
    """
    path = table_path(tables_dir, MESSAGE_TABLES[topic])
    reader = spark.readStream.schema(MESSAGE).option("maxBytesPerTrigger", bytes_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_catalog")


def read_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_locations")
