"""Invariants: replays change nothing, rollups agree, partitioning does not matter."""

from pyspark.sql import functions as F

from basketflow import schemas
from basketflow.operators import metrics, transforms
from basketflow.operators.clean import clean_events
from basketflow.plans import core, records
from basketflow.sources.tables import read_messages
from tests.helpers import rows


def test_replaying_messages_changes_nothing(spark, odd):
    msgs = read_messages(spark, odd, "orders")
    twice = msgs.unionByName(msgs)
    once = clean_events(msgs, schemas.ORDER, "order_id", "order_timestamp")
    again = clean_events(twice, schemas.ORDER, "order_id", "order_timestamp")
    assert rows(once) == rows(again)
    assert rows(metrics.revenue_by_location(once)) == rows(metrics.revenue_by_location(again))


def test_location_and_category_revenue_agree_on_consistent_baskets(spark, odd):
    orders = core.clean_orders(spark, odd).where(F.col("order_timestamp").isNotNull())
    line_sum = F.aggregate("items", F.lit(0.0), lambda acc, l: acc + F.coalesce(l["subtotal"], F.lit(0.0)))
    consistent = orders.where(
        F.col("items").isNotNull()
        & (F.size(F.filter("items", lambda l: l.isNull() | l["subtotal"].isNull())) == 0)
        & (F.abs(F.col("cart_total") - line_sum) < 0.005)
    )
    by_loc = metrics.revenue_by_location(consistent).agg(F.sum("total_revenue")).first()[0]
    by_cat = metrics.revenue_by_category(consistent).agg(F.sum("category_revenue")).first()[0]
    assert abs(by_loc - by_cat) < 1e-6 * max(1.0, abs(by_loc))


def test_transforms_ignore_partitioning(spark, small):
    carts = core.clean_carts(spark, small)
    catalog = records.flatten_catalog(spark, small)
    a = transforms.price_baskets(transforms.basket_lines(carts), catalog)
    b = transforms.price_baskets(transforms.basket_lines(carts.repartition(13, "user_id")), catalog.repartition(3))
    assert rows(a) == rows(b)
    speeds = lambda df: rows(df.select("cart_id", transforms.assign_speed("cart_id").alias("s")))
    assert speeds(carts) == speeds(carts.repartition(5))
    sample = lambda df: rows(transforms.keyed_sample(df, "cart_id"))
    assert sample(carts) == sample(carts.repartition(11))


def test_clean_lake_feeds_the_same_analytics(spark, small, scratch):
    from basketflow.operators import lifecycle
    from basketflow.plans.lakehouse import build_clean_lake, read_clean

    build_clean_lake(spark, small, scratch)
    orders = read_clean(spark, scratch, "orders")
    deliveries = read_clean(spark, scratch, "deliveries")
    assert rows(orders) == rows(core.clean_orders(spark, small))
    assert rows(metrics.revenue_by_location(orders)) == rows(core.revenue_by_location(spark, small))
    assert rows(lifecycle.delivery_performance(orders, deliveries)) == rows(core.delivery_performance(spark, small))
    one_day = read_clean(spark, scratch, "orders", since="2026-03-04")
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_command_line_runs_a_job(spark, small, scratch):
    from basketflow.__main__ import find_job, main

    out = f"{scratch}/rev"
    assert main(["run", "revenue_by_location", "--tables", small, "--out", out]) == 0
    assert rows(spark.read.parquet(out)) == rows(core.revenue_by_location(spark, small))
    assert find_job("sales_kpis") is core.sales_kpis
