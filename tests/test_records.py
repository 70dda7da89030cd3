"""Record transforms: hashing, repricing, sampling, projection and message encoding."""

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from basketflow import schemas
from basketflow.functions.hashing import keyed_hash
from basketflow.operators import transforms
from basketflow.operators.decode import decode_messages
from basketflow.plans import core, records


def test_keyed_hash_known_value(spark):
    assert spark.range(1).select(keyed_hash("conv", F.lit("1"))).first()[0] == 3457612188


def test_sample_keeps_every_copy_together(spark, small):
    kept = records.cart_conversion_sample(spark, small)
    carts = core.clean_carts(spark, small)
    ids = kept.select("cart_id").distinct()
    assert carts.join(ids, "cart_id").count() == kept.count()
    share = ids.count() / carts.where(F.col("cart_id").isNotNull()).select("cart_id").distinct().count()
    assert 0.2 < share < 0.4


def test_price_baskets_rounding(spark):
    lines = spark.createDataFrame(
        [("c1", None, 0, "b", 3), ("c1", None, 1, "a", 1), ("c1", None, 2, "a", 2), ("c2", None, 0, "zzz", 1)],
        "cart_id string, timestamp timestamp, position int, item_name string, quantity int",
    )
    products = spark.createDataFrame(
        [("X", "a", 2.675, 1), ("Y", "b", 0.125, 1)], "category string, name string, price double, weight int"
    )
    got = transforms.price_baskets(lines, products).collect()
    assert len(got) == 1
    row = got[0]
    assert [l["item_name"] for l in row["items"]] == ["a", "b"]
    assert row["items"][0]["subtotal"] == 2.68
    assert row["items"][1]["subtotal"] == float(Decimal("0.375").quantize(Decimal("0.01"), ROUND_HALF_UP))
    assert row["cart_total"] == 3.06


def test_delivery_delay_in_range(spark, small):
    out = records.project_deliveries(spark, small)
    minutes = (F.unix_micros("delivery_timestamp") - F.unix_micros("order_timestamp")) / 60e6
    bad = out.where(F.col("order_timestamp").isNotNull()).where(
        ((F.col("delivery_speed") == "Urgent") & ~minutes.between(30, 120))
        | ((F.col("delivery_speed") == "Prime") & ~minutes.between(720, 2880))
        | (~F.coalesce(F.col("delivery_speed").isin("Urgent", "Prime"), F.lit(False)) & ~minutes.between(4320, 10080))
    )
    assert bad.count() == 0


def test_messages_round_trip(spark, odd):
    msgs = records.orders_to_messages(spark, odd)
    framed = msgs.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0).cast("bigint"))
    back = decode_messages(framed, schemas.ORDER).drop("partition", "offset")
    assert sorted(map(str, back.collect())) == sorted(map(str, core.clean_orders(spark, odd).collect()))
    keys = sorted(r[0].decode() for r in msgs.select("key").collect())
    ids = sorted((r[0] or "unknown") for r in core.clean_orders(spark, odd).select("order_id").collect())
    assert keys == ids
