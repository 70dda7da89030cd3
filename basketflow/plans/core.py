"""Named jobs for decoding, cleaning, rollups, lifecycle joins and dashboard reports.

Every job takes a session and a folder of tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow import schemas
from basketflow.functions.text import lenient_utf8
from basketflow.operators import fulfilment, lifecycle, metrics, reports
from basketflow.operators.clean import earliest_orders, rejection_reason, valid_totals
from basketflow.operators.decode import decode_messages
from basketflow.plans.common import cleaned, decoded, kept_table
from basketflow.session import work_dir
from basketflow.sources.lake import lake_merged_scan, merge_lake
from basketflow.sources.tables import read_messages


def decode_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cart message as one typed row; bad input gives null fields, never an error."""
    return decoded(spark, tables_dir, "carts")


def decode_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order message as one typed row."""
    return decoded(spark, tables_dir, "orders")


def decode_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery message as one typed row."""
    return decoded(spark, tables_dir, "deliveries")


def clean_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carts with a valid total, one per (cart_id, timestamp)."""
    return cleaned(spark, tables_dir, "carts")


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with a valid total, one per (order_id, order_timestamp)."""
    return cleaned(spark, tables_dir, "orders")


def clean_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, not validated, one per (order_id, delivery_timestamp)."""
    return cleaned(spark, tables_dir, "deliveries")


def dedup_orders_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One order per order_id, the earliest, so a resent cart counts once."""
    return first_orders(spark, tables_dir, schemas.ORDER_COLUMNS)


def first_orders(spark: SparkSession, tables_dir: str, fields: list[str]) -> DataFrame:
    """The earliest order of each order_id, decoded and shuffled with ``fields`` alone."""
    needed = list(dict.fromkeys([*fields, "order_id", "order_timestamp", "cart_total"]))
    return earliest_orders(decoded(spark, tables_dir, "orders", needed), fields)


def rejected_order_messages(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Order messages that fail decoding or validation, with the first reason and raw text.

    They are written to a quarantine table at ``path`` (default: a new folder
    under the checkpoint root) and read back from it.
    """
    raw = read_messages(spark, tables_dir, "orders")
    events = decode_messages(raw, schemas.ORDER, keep=("partition", "offset", "value"))
    reason = rejection_reason(schemas.ORDER_COLUMNS, "order_id", "order_timestamp")
    rejected = (
        events.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "reason", lenient_utf8("value").alias("raw"))
    )
    return kept_table(rejected, path or work_dir(spark, "rejected_orders"))


def order_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per basket line of each clean order."""
    return metrics.line_items(clean_orders(spark, tables_dir))


def revenue_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and order count per minute of order time and store."""
    orders = cleaned(spark, tables_dir, "orders", ["location", "cart_total"])
    return metrics.revenue_by_location(orders)


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line revenue and units per minute of order time and item category."""
    return metrics.revenue_by_category(cleaned(spark, tables_dir, "orders", ["items"]))


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean carts that no clean order with an order_id claims."""
    return lifecycle.abandoned_carts(
        cleaned(spark, tables_dir, "carts", ["user_id", "items"]),
        cleaned(spark, tables_dir, "orders", ["cart_id"]),
    )


ORDER_PAIR_FIELDS = ["delivery_speed", "location", "cart_total"]


def order_delivery_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean order with every clean delivery of its order_id."""
    return lifecycle.order_delivery_join(
        cleaned(spark, tables_dir, "orders", ORDER_PAIR_FIELDS),
        cleaned(spark, tables_dir, "deliveries", ["delivery_speed"]),
    )


def delivery_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delivery minutes and completed deliveries per delivery hour and order speed."""
    return lifecycle.delivery_performance(
        cleaned(spark, tables_dir, "orders", ["delivery_speed"]),
        cleaned(spark, tables_dir, "deliveries", []),
    )


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sales_from_orders(cleaned(spark, tables_dir, "orders", ["items"]))


def latest_order_time(spark: SparkSession, tables_dir: str):
    """Latest order time of the clean orders, as a scalar subquery.

    Deduplication keeps every (order_id, order_timestamp) pair, so the maximum
    over validated orders is the same and needs no dedup shuffle.
    """
    valid = valid_totals(decoded(spark, tables_dir, "orders", ["order_timestamp", "cart_total"]))
    return reports.latest_time(valid, "order_timestamp")


def recent_sales(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Sale lines of the 15 minutes before ``as_of`` (default: latest clean order time)."""
    ref = latest_order_time(spark, tables_dir) if as_of is None else as_of
    return reports.recent_rows(sales(spark, tables_dir), "order_time", ref)


def item_sales(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per item over recent sales: sale lines and revenue."""
    return reports.item_sales(recent_sales(spark, tables_dir, as_of))


def sales_kpis(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Count, revenue and mean sale value over recent sales; always one row."""
    return reports.sales_kpis(recent_sales(spark, tables_dir, as_of))


def top_items(spark: SparkSession, tables_dir: str, as_of=None, k: int = 5) -> DataFrame:
    """The ``k`` best-selling items by recent revenue."""
    return reports.top_items(recent_sales(spark, tables_dir, as_of), k)


def sales_snapshot(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Top items and headline numbers in one record.

    The recent window is small by definition; it is materialised once so the
    chart and the headline numbers do not each decode the order history.
    """
    from basketflow.session import checkpoint_root

    checkpoint_root(spark)
    recent = recent_sales(spark, tables_dir, as_of).checkpoint(eager=True)
    return reports.sales_snapshot(recent)


def order_status_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current status row per order, merged from order and delivery events.

    Updates land in a changelog keyed by order_id, one folder per batch (a
    retried batch replaces itself), and the current table is the fold of the
    changelog; the fold takes the earliest stage of each kind, so replayed or
    reordered events change nothing.
    """
    from basketflow.streaming.sinks import read_append_table, write_batch

    path = work_dir(spark, "order_status")
    orders = clean_orders(spark, tables_dir)
    deliveries = clean_deliveries(spark, tables_dir)
    from_orders = lifecycle.status_updates(orders, deliveries.limit(0))
    from_deliveries = lifecycle.status_updates(orders.limit(0), deliveries)
    write_batch(from_orders, 0, path)
    write_batch(from_deliveries, 1, path)
    return lifecycle.fold_status(read_append_table(spark, path))


def order_status_history(spark: SparkSession, tables_dir: str, path: str | None = None, buckets: int = 64) -> DataFrame:
    """Every status change of every order, with its time and the message that caused it.

    The history is a table keyed by order and status at ``path`` (default: a new folder
    under the checkpoint root). Messages seen again replace their own rows. ``buckets``
    divide the table by order_id, so a batch rewrites only the parts its orders fall in.
    """
    path = path or work_dir(spark, "order_status_history")
    orders = valid_totals(decoded(spark, tables_dir, "orders", ["order_id", "order_timestamp", "cart_total"]))
    deliveries = decoded(spark, tables_dir, "deliveries", ["order_id", "delivery_timestamp"])
    changes = fulfilment.status_history(orders, deliveries)
    merge_lake(changes.withColumn("bucket", F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")), path, ["order_id", "status"], "bucket")
    return lake_merged_scan(spark, path).select(*changes.columns)
