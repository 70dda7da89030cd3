"""Edge cases of reports, rollups and joins on small made-up frames."""

import datetime as dt

from pyspark.sql import functions as F

from basketflow import schemas
from basketflow.operators import lifecycle, metrics, reports, transforms

T0 = dt.datetime(2024, 1, 1, 10, 0, 0, tzinfo=dt.timezone.utc)
SALES = "item string, price double, order_time timestamp"


def _sales(spark, rows):
    return spark.createDataFrame(rows, SALES)


def test_recent_window_is_strict_with_no_upper_bound(spark):
    rows = [
        ("edge", 1.0, T0 - dt.timedelta(minutes=15)),
        ("inside", 2.0, T0 - dt.timedelta(minutes=14)),
        ("after", 3.0, T0 + dt.timedelta(minutes=5)),
    ]
    got = {r["item"] for r in reports.recent_rows(_sales(spark, rows), "order_time", T0).collect()}
    assert got == {"inside", "after"}


def test_empty_sales_give_zeros_and_no_top_items(spark):
    empty = _sales(spark, [])
    assert tuple(reports.sales_kpis(empty).first()) == (0, 0.0, 0.0)
    assert reports.top_items(empty).count() == 0
    snap = reports.sales_snapshot(empty).first()
    assert snap["chart"] == [] and tuple(snap["stats"]) == (0, 0.0, 0.0)


def test_tie_at_rank_five_prefers_smaller_item(spark):
    rows = [(name, 10.0, T0) for name in ["f", "e", "d", "c", "b", "a"]]
    got = [r["item"] for r in reports.top_items(_sales(spark, rows)).orderBy("rank").collect()]
    assert got == ["a", "b", "c", "d", "e"]


def test_null_revenue_ranks_last(spark):
    rows = [("x", None, T0), ("y", 1.0, T0)]
    got = [(r["rank"], r["item"]) for r in reports.top_items(_sales(spark, rows)).collect()]
    assert sorted(got) == [(1, "y"), (2, "x")]


def _orders(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDER)


def _order(oid, items, total=10.0, loc="N", speed="Prime", t=T0):
    return (oid[4:], "u", loc, t, items, total, None, None, None, oid, t, speed, "Pending")


def test_empty_baskets_count_in_location_rollup_not_in_category(spark):
    line = ("Toys", "kite", 5.0, 2, 10.0)
    orders = _orders(spark, [_order("ord_a", None), _order("ord_b", []), _order("ord_c", [line])])
    by_loc = metrics.revenue_by_location(orders).first()
    assert by_loc["total_orders"] == 3 and by_loc["total_revenue"] == 30.0
    by_cat = metrics.revenue_by_category(orders).collect()
    assert [(r["category"], r["items_sold"]) for r in by_cat] == [("Toys", 2)]


def test_null_location_and_category_form_groups(spark):
    orders = _orders(spark, [_order("ord_a", [(None, "kite", 1.0, 1, 1.0)], loc=None)])
    assert metrics.revenue_by_location(orders).first()["location"] is None
    assert metrics.revenue_by_category(orders).first()["category"] is None


def test_ninety_seconds_is_one_and_a_half_minutes(spark):
    orders = _orders(spark, [_order("ord_a", None)])
    deliveries = orders.withColumn("delivery_timestamp", F.col("order_timestamp") + F.expr("INTERVAL 90 SECONDS"))
    perf = lifecycle.delivery_performance(orders, deliveries).first()
    assert perf["avg_delivery_minutes"] == 1.5 and perf["completed_deliveries"] == 1


def test_unmatched_sides_are_absent_from_delivery_metrics(spark):
    orders = _orders(spark, [_order("ord_a", None)])
    deliveries = _orders(spark, [_order("ord_b", None)]).withColumn("delivery_timestamp", F.lit(T0))
    assert lifecycle.delivery_performance(orders, deliveries).count() == 0
    assert lifecycle.order_delivery_join(orders, deliveries).count() == 0


def test_null_cart_id_is_always_abandoned(spark):
    carts = spark.createDataFrame(
        [(None, "u1", None, T0, None, 5.0, None, None, None), ("c1", "u2", None, T0, None, 5.0, None, None, None)],
        schemas.CART,
    )
    orders = _orders(spark, [_order("ord_c1", None)])
    got = sorted((r["cart_id"] is None, r["user_id"]) for r in lifecycle.abandoned_carts(carts, orders).collect())
    assert got == [(True, "u1")]


def test_order_without_id_leaves_cart_abandoned_once_per_such_order(spark):
    carts = spark.createDataFrame([("c1", "u", None, T0, None, 5.0, None, None, None)], schemas.CART)
    row = list(_order("ord_c1", None))
    row[9] = None
    orders = _orders(spark, [tuple(row), tuple(row[:10] + [T0 + dt.timedelta(seconds=1)] + row[11:])])
    assert lifecycle.abandoned_carts(carts, orders).count() == 2


def test_unknown_speed_takes_standard_range(spark):
    orders = _orders(spark, [_order("ord_a", None, speed=None), _order("ord_b", None, speed="Rocket")])
    out = transforms.project_deliveries(orders, F.lit(T0))
    minutes = (F.unix_micros("delivery_timestamp") - F.unix_micros("order_timestamp")) / 60e6
    for r in out.select(minutes.alias("m")).collect():
        assert 4320 <= r["m"] <= 10080 and r["m"] == int(r["m"])


def test_missing_order_time_uses_as_of(spark):
    row = list(_order("ord_a", None))
    row[10] = None
    out = transforms.project_deliveries(_orders(spark, [tuple(row)]), F.lit(T0))
    minutes = (F.unix_micros("delivery_timestamp") - F.unix_micros(F.lit(T0))) / 60e6
    assert 720 <= out.select(minutes).first()[0] <= 2880
