"""Named jobs for catalog flattening, repricing, sampling and record projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators import transforms
from basketflow.plans.core import clean_carts, clean_orders, latest_order_time
from basketflow.sources.tables import read_catalog


def flatten_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per catalog product with its category, price and popularity weight."""
    return transforms.flatten_catalog(read_catalog(spark, tables_dir))


def price_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean cart's basket rebuilt at current catalog prices."""
    lines = transforms.basket_lines(clean_carts(spark, tables_dir))
    return transforms.price_baskets(lines, flatten_catalog(spark, tables_dir))


def cart_conversion_sample(spark: SparkSession, tables_dir: str, rate: float = 0.30) -> DataFrame:
    """The clean carts that convert: a repeatable 30% sample by cart_id."""
    return transforms.keyed_sample(clean_carts(spark, tables_dir), "cart_id", rate, "conv")


def assign_delivery_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A delivery speed per distinct cart_id, Standard 60%, Prime 30%, Urgent 10%."""
    ids = clean_carts(spark, tables_dir).where(F.col("cart_id").isNotNull()).select("cart_id").distinct()
    return ids.select("cart_id", transforms.assign_speed("cart_id").alias("delivery_speed"))


def carts_to_orders(spark: SparkSession, tables_dir: str, lag_seconds: float = 2.0) -> DataFrame:
    """Order events for the converting carts."""
    return transforms.carts_to_orders(cart_conversion_sample(spark, tables_dir), lag_seconds)


def project_deliveries(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """A projected delivery per clean order; missing order times use ``as_of``.

    ``as_of`` defaults to the latest clean order time.
    """
    orders = clean_orders(spark, tables_dir)
    ref = F.lit(as_of).cast("timestamp") if as_of is not None else latest_order_time(spark, tables_dir)
    return transforms.project_deliveries(orders, ref)


def orders_to_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders as keyed JSON messages, ready to publish."""
    return transforms.to_messages(clean_orders(spark, tables_dir), "order_id")
