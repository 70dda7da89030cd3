"""Serving tables and views in the Spark catalog, and reads of served data.

The streaming service keeps each serving table as a lake. In the catalog, an
external table ``<name>_files`` covers all files of a lake, and the view ``<name>``
shows the live ones; a refresh replaces the view in one step, so its readers never
see a row twice or half a write. Two more views are defined over these: carts that
no order claims, and delivery performance per hour and order speed. All statements
are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketflow.sources.manifest import Manifest, read_manifest

TABLE_COLUMNS = {
    "live_orders": (
        "cart_id STRING, user_id STRING, location STRING, timestamp TIMESTAMP, items STRING, "
        "cart_total DOUBLE, chaos_type STRING, discount_code STRING, app_version STRING, "
        "order_id STRING, order_timestamp TIMESTAMP, delivery_speed STRING, status STRING"
    ),
    "raw_deliveries": "order_id STRING, delivery_timestamp TIMESTAMP, delivery_speed STRING, status STRING",
    "raw_carts": "cart_id STRING, user_id STRING, timestamp TIMESTAMP, items STRING",
    "revenue_minute_windows": "window_start TIMESTAMP, location STRING, total_revenue DOUBLE, total_orders BIGINT",
    "revenue_category_windows": "window_start TIMESTAMP, category STRING, category_revenue DOUBLE, items_sold BIGINT",
}

ABANDONED_CARTS_VIEW = """
SELECT cart_id, user_id, timestamp AS cart_time, items AS cart_items
FROM {db}.raw_carts AS cart
WHERE NOT EXISTS (SELECT 1 FROM {db}.live_orders WHERE cart_id = cart.cart_id AND order_id IS NOT NULL)"""

LIVE_DELIVERY_PERFORMANCE_VIEW = """
SELECT date_trunc('HOUR', d.delivery_timestamp) AS window_start, o.delivery_speed,
  avg((unix_micros(d.delivery_timestamp) - unix_micros(o.order_timestamp)) / 60000000.0) AS avg_delivery_minutes,
  count(*) AS completed_deliveries
FROM {db}.live_orders o JOIN {db}.raw_deliveries d ON o.order_id = d.order_id
GROUP BY 1, 2"""


def _live_files(manifest: Manifest, column: str) -> str:
    """SQL that is true for rows of the manifest's folders and files."""
    place = f"concat_ws('/', part, coalesce(CAST({column} AS STRING), '__HIVE_DEFAULT_PARTITION__'))"
    folders, files = [], []
    for path in manifest.paths:
        values = [name.split("=", 1)[-1] for name in path.split("/")]
        (folders if len(values) == 2 else files).append("'" + "/".join(values) + "'")
    found = f"{place} IN ({', '.join(folders or ['NULL'])})"
    return f"{found} OR concat_ws('/', {place}, _metadata.file_name) IN ({', '.join(files)})" if files else found


def serving_tables(spark: SparkSession, database: str, root: str) -> None:
    """Create or refresh the database: five tables over the lakes ``root/<table>``, and the two views."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, columns in TABLE_COLUMNS.items():
        path = f"{root.rstrip('/')}/{name}"
        manifest = read_manifest(spark, path)
        column = manifest.partition.split()[0]
        files = f"{database}.{name}_files"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {files} ({columns}, part STRING, {manifest.partition}) "
            f"USING parquet PARTITIONED BY (part, {column}) LOCATION '{path}'"
        )
        spark.sql(f"MSCK REPAIR TABLE {files} SYNC PARTITIONS")
        names = ", ".join(c.split()[0] for c in columns.split(", "))
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {names} FROM {files} WHERE {_live_files(manifest, column)}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.abandoned_carts AS {ABANDONED_CARTS_VIEW.format(db=database)}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.live_delivery_performance AS "
        f"{LIVE_DELIVERY_PERFORMANCE_VIEW.format(db=database)}"
    )


def serving_scan(
    spark: SparkSession,
    table: str,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 4,
) -> DataFrame:
    """Read a served table: from the catalog, or over JDBC in ``partitions`` parallel ranges."""
    if url is None:
        return spark.table(table)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if partition_column and bounds:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", bounds[0])
            .option("upperBound", bounds[1])
            .option("numPartitions", partitions)
        )
    return reader.load()
