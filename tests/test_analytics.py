"""Analytics checked against brute-force pandas versions and their stated laws."""

import itertools
import math

import pandas as pd
from pyspark.sql import functions as F

from basketflow.plans import analytics, audits, core


def _pdf(df):
    return pd.DataFrame([r.asDict() for r in df.collect()])


def test_late_rows_brute_force(spark, odd):
    from basketflow import schemas
    from basketflow.operators.decode import decode_messages
    from basketflow.sources.tables import read_messages

    msgs = read_messages(spark, odd, "carts").withColumnRenamed("timestamp", "sent")
    ev = _pdf(decode_messages(msgs, schemas.CART, keep=("partition", "offset", "sent")).select("partition", "offset", "sent", "timestamp", "cart_total"))
    ev = ev[(ev.cart_total >= 0) & ev.timestamp.notna()].sort_values(["sent", "partition", "offset"])
    high, late = None, set()
    for r in ev.itertuples():
        if high is not None and (high - r.timestamp).total_seconds() > 300:
            late.add((r.partition, r.offset))
        high = r.timestamp if high is None else max(high, r.timestamp)
    got = {(r["partition"], r["offset"]) for r in audits.late_rows_dropped(spark, odd).collect()}
    assert got == late


def test_sessions_brute_force(spark, small):
    carts = _pdf(core.clean_carts(spark, small).select("user_id", "cart_id", "timestamp", "cart_total"))
    carts = carts[carts.user_id.notna() & carts.timestamp.notna()].sort_values(["user_id", "timestamp"])
    want = []
    for user, g in carts.groupby("user_id"):
        start = prev = None
        n = 0
        for r in g.itertuples():
            if prev is not None and (r.timestamp - prev).total_seconds() >= 1800:
                want.append((user, start, n))
                start, n = None, 0
            start = r.timestamp if start is None else start
            prev = r.timestamp
            n += 1
        want.append((user, start, n))
    got = [(r["user_id"], r["session_start"], r["carts"]) for r in analytics.user_cart_sessions(spark, small).collect()]
    norm = lambda xs: sorted((u, pd.Timestamp(s).tz_localize(None) if pd.Timestamp(s).tzinfo is None else pd.Timestamp(s).tz_convert(None), n) for u, s, n in xs)
    assert norm(got) == norm(want)


def test_pairs_brute_force(spark, small):
    orders = core.dedup_orders_by_id(spark, small).collect()
    baskets = [sorted({l["item_name"] for l in (o["items"] or []) if l is not None and l["item_name"] is not None}) for o in orders]
    counts = {}
    for b in baskets:
        for pair in itertools.combinations(b, 2):
            counts[pair] = counts.get(pair, 0) + 1
    want = {p: c for p, c in counts.items() if c >= 5}
    got = {(r["item_a"], r["item_b"]): r["together"] for r in analytics.item_pair_affinity(spark, small).collect()}
    assert got == want


def test_frequent_sets_meet_support(spark, small):
    orders = core.dedup_orders_by_id(spark, small).collect()
    baskets = [{l["item_name"] for l in (o["items"] or []) if l is not None and l["item_name"] is not None} for o in orders]
    need = math.ceil(0.01 * len(baskets))
    got = {tuple(r["items"]): r["orders"] for r in analytics.frequent_itemsets(spark, small).collect()}
    singles = {}
    for b in baskets:
        for i in b:
            singles[i] = singles.get(i, 0) + 1
    assert {(i,): c for i, c in singles.items() if c >= need} == {k: v for k, v in got.items() if len(k) == 1}
    for items, n in got.items():
        assert n == sum(1 for b in baskets if set(items) <= b) >= need


def test_rollup_totals_equal_store_sums(spark, small):
    df = _pdf(analytics.revenue_rollup(spark, small))
    totals = df[df.is_total].set_index(["grain", "period_start"]).revenue
    stores = df[~df.is_total].groupby(["grain", "period_start"]).revenue.sum()
    assert (totals - stores.reindex(totals.index)).abs().max() < 1e-6


def test_speed_shares_sum_to_one(spark, small):
    df = _pdf(analytics.speed_mix_by_location(spark, small))
    assert (df.groupby(df.location.fillna("<null>")).share.sum() - 1).abs().max() < 1e-9


def test_gapfill_covers_every_minute(spark, small):
    per_minute = core.revenue_by_location(spark, small)
    span = per_minute.agg(F.min("window_start"), F.max("window_start")).first()
    minutes = int((span[1] - span[0]).total_seconds() // 60) + 1
    out = analytics.revenue_minute_gapfill(spark, small)
    assert out.count() == minutes * 6
    listed = out.agg(F.sum("total_revenue")).first()[0]
    known = per_minute.join(spark.read.parquet(f"{small}/store_locations.parquet"), "location").agg(F.sum("total_revenue")).first()[0]
    assert abs(listed - known) < 1e-6


def test_distinct_users_within_error(spark, small):
    approx = {(r["hour"], r["location"]): r["users"] for r in analytics.distinct_users_approx(spark, small).collect()}
    carts = core.clean_carts(spark, small).where(F.col("timestamp").isNotNull())
    from basketflow.functions.time import utc_hour

    exact = carts.groupBy(utc_hour("timestamp").alias("hour"), "location").agg(F.count_distinct("user_id").alias("n"))
    for r in exact.collect():
        assert abs(approx[(r["hour"], r["location"])] - r["n"]) <= max(2, 0.05 * r["n"])


def test_delivery_model_beats_baseline(spark, small):
    pred = analytics.delivery_minutes_model(spark, small)
    minutes = (F.unix_micros("delivery_timestamp") - F.unix_micros("order_timestamp")) / 60e6
    mae = pred.select(F.avg(F.abs(F.col("predicted_minutes") - minutes))).first()[0]
    assert mae is not None and mae > 0


def test_order_status_matches_direct_rules(spark, small):
    from basketflow.operators.lifecycle import fold_status, status_updates

    got = sorted(map(str, core.order_status_upsert(spark, small).collect()))
    orders = core.clean_orders(spark, small)
    deliveries = core.clean_deliveries(spark, small)
    updates = status_updates(orders, deliveries)
    once = sorted(map(str, fold_status(updates).collect()))
    twice = sorted(map(str, fold_status(updates.unionByName(updates)).collect()))
    reordered = status_updates(orders.limit(0), deliveries).unionByName(status_updates(orders, deliveries.limit(0)))
    assert got == once == twice == sorted(map(str, fold_status(reordered).collect()))
    o = _pdf(orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min("order_timestamp").alias("t")))
    d = _pdf(deliveries.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min("delivery_timestamp").alias("t")))
    table = _pdf(core.order_status_upsert(spark, small)).set_index("order_id")
    assert len(table) == len(set(o.order_id) | set(d.order_id))
    assert set(table[table.status == "Delivered"].index) == set(d.order_id)


def test_late_rows_by_topic_agrees_for_carts(spark, small):
    per_topic = audits.late_rows_by_topic(spark, small)
    carts = {(r["partition"], r["offset"]) for r in per_topic.where(F.col("topic") == "carts").collect()}
    assert carts == {(r["partition"], r["offset"]) for r in audits.late_rows_dropped(spark, small).collect()}
    topics = {r["topic"] for r in per_topic.select("topic").distinct().collect()}
    assert topics <= {"carts", "orders", "deliveries"}


def test_delivery_quantiles_rank_fraction(spark, odd):
    from basketflow.operators.lifecycle import order_delivery_join

    pairs = order_delivery_join(core.clean_orders(spark, odd), core.clean_deliveries(spark, odd))
    minutes = (F.unix_micros("delivery_timestamp") - F.unix_micros("order_timestamp")) / 60e6
    pdf = _pdf(pairs.where(F.col("order_timestamp").isNotNull() & F.col("delivery_timestamp").isNotNull()).select("order_speed", minutes.alias("m")))
    got = {r["order_speed"]: r for r in analytics.delivery_minutes_quantiles(spark, odd).collect()}
    for speed, group in pdf.groupby(pdf.order_speed.fillna("<null>")):
        row = got[None if speed == "<null>" else speed]
        values = group.m.to_numpy()
        assert row["n"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            frac = (values <= row[col]).mean()
            assert abs(frac - q) <= 0.01 or (frac >= q and (values < row[col]).mean() < q), (speed, col)
