"""Edge cases of reports and of the service's record caps."""

import datetime as dt
from basketflow.operators.lifecycle import delivery_performance
from basketflow.plans import analytics, audits, core
from basketflow.streaming.service import DEFAULT_TRIGGERS, OUTPUT_TOPICS, output_sources

NOON = dt.datetime(2026, 3, 2, 12)


def test_delivery_without_a_time_has_no_mean(spark):
    orders = spark.createDataFrame([("o", NOON, "Prime")], "order_id string, order_timestamp timestamp, delivery_speed string")
    deliveries = spark.createDataFrame([("o", None)], "order_id string, delivery_timestamp timestamp")
    row = delivery_performance(orders, deliveries).first()
    assert row.window_start is None and row.avg_delivery_minutes is None


def test_every_output_keeps_up_with_its_topic():
    """Two outputs of one topic have caps of their own, and none lies below the offered load."""
    opened = output_sources(lambda topic, cap: (topic, cap), caps={"lake_orders": 99_000})
    assert opened["live_orders"] == ("orders", 15_000) and opened["lake_orders"] == ("orders", 99_000)
    offered = {"carts": 625, "orders": 187.5, "deliveries": 187.5}
    for name, every in DEFAULT_TRIGGERS.items():
        number, unit = every.split()
        seconds = int(number) * (60 if unit.startswith("minute") else 1)
        topic, cap = OUTPUT_TOPICS[name]
        assert cap >= 2 * offered[topic] * seconds


def test_quarantined_and_accepted_orders_sum_to_the_input(spark, odd, scratch):
    core.rejected_order_messages(spark, odd, f"{scratch}/rejected")
    accepted = core.decode_orders(spark, odd).where("order_id IS NOT NULL AND order_timestamp IS NOT NULL AND cart_total >= 0")
    assert accepted.count() + spark.read.parquet(f"{scratch}/rejected").count() == core.decode_orders(spark, odd).count()


def test_unreadable_messages_are_kept_whole(spark, odd, scratch):
    listed = audits.unreadable_messages(spark, odd, f"{scratch}/unread")
    kept = spark.read.parquet(f"{scratch}/unread")
    assert kept.count() == listed.count() > 0 and "value" in kept.columns


def test_buyer_share_shuffles_no_baskets(spark, small):
    plan = analytics.repeat_buyer_share(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "item_name" not in plan and "items" not in plan
