"""Status history, backlog and recovery of carts beyond what row-for-row SQL states."""

from pyspark.sql import functions as F

from basketflow.operators import fulfilment
from basketflow.plans import analytics, core
from tests.helpers import rows


def test_replay_adds_no_history(spark, odd, scratch):
    first = rows(core.order_status_history(spark, odd, f"{scratch}/history"))
    assert first and rows(core.order_status_history(spark, odd, f"{scratch}/history")) == first


def test_history_agrees_with_current_status(spark, odd):
    now = {r.order_id: r for r in core.order_status_upsert(spark, odd).collect()}
    changes = {(r.order_id, r.status): r.changed_at for r in core.order_status_history(spark, odd).collect()}
    for key, row in now.items():
        assert changes.get((key, "Pending")) == row.ordered_at and changes.get((key, "Delivered")) == row.delivered_at
        assert ((key, "Delivered") in changes) == (row.status == "Delivered")


def test_backlog_is_never_negative_and_ends_with_open_orders(spark, odd):
    found = analytics.fulfilment_backlog(spark, odd)
    last = {}
    for r in found.orderBy("hour").collect():
        assert r.open_orders >= 0
        last[r.location] = r.open_orders
    dated = core.clean_deliveries(spark, odd).where("delivery_timestamp IS NOT NULL").select("order_id")
    orders = core.dedup_orders_by_id(spark, odd).where("order_id IS NOT NULL AND order_timestamp IS NOT NULL")
    open_orders = orders.join(dated, "order_id", "left_anti").groupBy("location").count()
    assert {k: v for k, v in last.items() if v} == {r[0]: r[1] for r in open_orders.collect()}


def test_only_the_latest_unordered_cart_is_listed(spark):
    time = lambda c: F.col(c).cast("timestamp").alias(c)
    carts = spark.createDataFrame(
        [("a", "c1", "2024-01-01 10:00", "x", 5.0), ("a", "c2", "2024-01-01 11:00", "x", 6.0), ("b", "c3", "2024-01-01 10:00", None, 7.0),
         ("d", "c4", "2024-01-01 10:00", "x", 8.0), (None, "c5", "2024-01-01 10:00", "x", 9.0)],
        "user_id string, cart_id string, timestamp string, location string, cart_total double",
    ).withColumn("timestamp", time("timestamp"))
    orders = spark.createDataFrame(
        [("o1", "a", "c1", "2024-01-01 10:30", 5.0), ("o2", "b", None, "2024-01-01 12:00", 1.0), ("o3", "d", "c4", None, 8.0)],
        "order_id string, user_id string, cart_id string, order_timestamp string, cart_total double",
    ).withColumn("order_timestamp", time("order_timestamp"))
    got = [(r.user_id, r.cart_id, r.past_orders, r.past_revenue) for r in fulfilment.lost_carts(carts, orders, orders).collect()]
    assert got == [("a", "c2", 1, 5.0)]
