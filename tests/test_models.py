"""Model jobs: repeatable splits, output shapes, and the delivery model's error bound."""

import pandas as pd
from pyspark.sql import functions as F

from basketflow.functions.hashing import keyed_bucket
from basketflow.operators.lifecycle import order_delivery_join
from basketflow.plans import analytics, core


def test_delivery_model_within_baseline(spark, small):
    pairs = order_delivery_join(core.clean_orders(spark, small), core.clean_deliveries(spark, small))
    minutes = (F.unix_micros("delivery_timestamp") - F.unix_micros("order_timestamp")) / 60e6
    rows = pairs.where(F.col("order_timestamp").isNotNull() & F.col("delivery_timestamp").isNotNull()).select(
        "order_id", "order_timestamp", "delivery_timestamp", "order_speed", minutes.alias("label"),
        (keyed_bucket("split", F.col("order_id"), 10) == 0).alias("held"),
    )
    pdf = pd.DataFrame([r.asDict() for r in rows.collect()])
    train, test = pdf[~pdf.held], pdf[pdf.held]
    medians = train.groupby(train.order_speed.fillna("<null>")).label.median()
    baseline = (test.label - test.order_speed.fillna("<null>").map(medians).fillna(train.label.median())).abs().mean()
    pred = pd.DataFrame([r.asDict() for r in analytics.delivery_minutes_model(spark, small).collect()])
    assert len(pred) == len(test) and pred.predicted_minutes.notna().all()
    merged = pred.merge(test, on=["order_id", "order_timestamp", "delivery_timestamp"])
    mae = (merged.predicted_minutes - merged.label).abs().mean()
    assert mae <= 1.05 * baseline


def test_conversion_scores_cover_held_out_carts(spark, small):
    scored = analytics.cart_conversion_model(spark, small)
    row = scored.agg(F.min("score"), F.max("score"), F.count("*")).first()
    assert 0.0 <= row[0] <= row[1] <= 1.0 and row[2] > 0
    ids = {r[0] for r in scored.select("cart_id").collect()}
    held = core.clean_carts(spark, small).where(keyed_bucket("split", F.col("cart_id"), 10) == 0)
    assert ids <= {r[0] for r in held.select("cart_id").collect()}


def test_recommendations_rank_at_most_five(spark, small):
    recs = analytics.item_recommendations(spark, small)
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("top"))
    assert per_user.where((F.col("n") > 5) | (F.col("top") > 5)).count() == 0
    assert recs.count() > 0


def test_segments_assign_every_customer(spark, small):
    seg = analytics.customer_segments(spark, small)
    users = core.clean_carts(spark, small).where(F.col("user_id").isNotNull()).select("user_id").distinct()
    assert seg.select("user_id").distinct().count() == users.count()
    assert seg.select("segment").distinct().count() <= 4


def test_forecast_covers_next_day(spark, small):
    fc = analytics.store_demand_forecast(spark, small)
    last = core.dedup_orders_by_id(spark, small).select(F.max("order_timestamp")).first()[0]
    hours = fc.select("hour_start").distinct().collect()
    assert all(h[0].date() > last.date() for h in hours)
    assert fc.where(F.col("forecast_orders") < 0).count() == 0


def test_dense_index_numbers_each_value_once(spark):
    from basketflow.operators.models import dense_index

    values = spark.createDataFrame([(f"u{i % 37}",) for i in range(500)] + [(None,)], "user_id string").repartition(7)
    ids = dense_index(values, "user_id", "ix").collect()
    assert sorted(r["ix"] for r in ids) == list(range(37))
    assert len({r["user_id"] for r in ids}) == 37
