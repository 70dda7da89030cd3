"""Conversion features against a walk over each customer's past, on made-up carts and on the tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from basketflow.operators import history, models
from basketflow.plans import analytics

START = dt.datetime(2024, 1, 1, 10)
CART = "cart_id string, user_id string, timestamp timestamp, location string, discount_code string, cart_total double, items array<struct<item_name:string>>, partition int, offset long"
ORDER = "order_id string, cart_id string, user_id string, order_timestamp timestamp, cart_total double"


def made_up(seed, n=250):
    rng = random.Random(seed)
    when = lambda: START + dt.timedelta(minutes=rng.randrange(300)) if rng.random() > 0.03 else None
    carts, orders = [], []
    for i in range(n):
        cart, user = rng.choice([f"c{i}", f"c{i}", f"c{i // 2}", None]), rng.choice(["hot", "hot", f"u{i % 9}", None])
        carts.append((cart, user, when(), "N", None, rng.choice([5.0, 7.5, -50.0, None]), rng.choice([None, [], [("x",), ("y",)]]), i % 3, i))
        if rng.random() < 0.5:
            orders.append((f"o{i}", cart, user, when(), 10.0 + i))
    return carts, orders


def plain_features(carts, orders):
    first = {}
    for r in sorted((c for c in carts if c[0] and c[2] and c[5] is not None and c[5] >= 0), key=lambda c: (c[2], c[7], c[8])):
        first.setdefault(r[0], r)
    out = {}
    for cart, r in first.items():
        past = [c[2] for c in first.values() if r[1] is not None and c[1] == r[1] and c[2] < r[2]]
        bought = [o[4] for o in orders if r[1] is not None and o[2] == r[1] and o[1] != cart and o[3] and o[3] < r[2]]
        gap = (r[2] - max(past)).total_seconds() / 60 if past else None
        out[cart] = (r[1], r[2], len(r[6] or []), len(past), gap, len(bought), sum(bought), any(o[1] == cart for o in orders))
    return out


def features_of(spark, carts, orders):
    found = history.conversion_features(spark.createDataFrame(carts, CART), spark.createDataFrame(orders, ORDER)).collect()
    return {r.cart_id: (r.user_id, r.cart_time, r.lines, r.past_carts, r.minutes_since_cart, r.past_orders, r.past_revenue, r.converted) for r in found}


@pytest.mark.parametrize("seed", [1, 2])
def test_features_equal_a_walk_over_the_past(spark, seed):
    carts, orders = made_up(seed)
    assert features_of(spark, carts, orders) == plain_features(carts, orders)


def test_the_future_changes_nothing_but_the_outcome(spark):
    carts, orders = made_up(3)
    everything = features_of(spark, carts, orders)
    cart = max((c for c, r in everything.items() if r[0] == "hot"), key=lambda c: everything[c][3] % 40)
    now = everything[cart][1]
    known = features_of(spark, [c for c in carts if c[0] == cart or c[2] and c[2] < now], [o for o in orders if o[3] and o[3] < now])
    assert known[cart][:-1] == everything[cart][:-1]


def auc(scored):
    rows = [(r.score, r.converted) for r in scored.collect()]
    good, bad = [s for s, c in rows if c], [s for s, c in rows if not c]
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


def test_app_conversions_are_predictable(spark, small):
    assert auc(analytics.app_conversion_model(spark, small)) > 0.65


def test_a_total_that_is_no_number_does_not_stop_the_model(spark):
    carts, orders = made_up(4)
    carts[0] = ("nan", "hot", START, "N", None, float("nan"), None, 0, 0)
    features = history.conversion_features(spark.createDataFrame(carts, CART), spark.createDataFrame(orders, ORDER))
    row = models.cart_conversion_model(features).agg(F.min("score"), F.max("score")).first()
    assert 0 <= row[0] <= row[1] <= 1


def test_customers_who_never_ordered_are_not_recent_buyers(spark):
    carts = spark.createDataFrame([("a", True), ("a", False), ("b", False)] * 3, "user_id string, converted boolean")
    orders = spark.createDataFrame([("a", START, 5.0, [1]), ("c", START - dt.timedelta(days=2), 5.0, [1, 2])], "user_id string, order_timestamp timestamp, cart_total double, items array<int>")
    found = {r.user_id: r for r in models.customer_segments(carts, orders, k=2).collect()}
    assert {u: r.recency_days for u, r in found.items()} == {"a": 0.0, "b": 2.0, "c": 2.0} and found["c"].carts == 0


def test_forecast_uses_all_days_and_all_hours(spark):
    """Ten made-up days with one order at noon, two on the first day."""
    times = [START.replace(hour=12) + dt.timedelta(days=d) for d in [0, *range(10)]]
    orders = spark.createDataFrame([("N", t) for t in times], "location string, order_timestamp timestamp")
    found = {r.hour_start.hour: r.forecast_orders for r in models.store_demand_forecast(orders).collect()}
    assert found == {h: 1.1 if h == 12 else 0.0 for h in range(24)}
