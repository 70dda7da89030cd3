"""Decoding never fails and keeps what can be kept, on made-up messages."""

import datetime as dt

from pyspark.sql import functions as F

from basketflow import schemas
from basketflow.operators.clean import valid_totals
from basketflow.operators.decode import decode_messages

# Made-up cart messages covering each kind of damage.
GOOD = b'{"cart_id": "c1", "user_id": "u1", "location": "North", "timestamp": "2026-03-02T10:00:08.250000", "items": [{"category": "Toys", "item_name": "kite", "unit_price": 50.0, "quantity": 2, "subtotal": 100.0}], "cart_total": 100}'
MESSAGES = [
    (0, GOOD),
    (1, b'{"cart_id": "c2", "timestamp": "2026-03-02 10:00:08", "extra": 1, "cart_total": "12.50"}'),
    (2, b'{"cart_id": "c3", "timestamp": "not a time", "items": [{"item_name": "kite", "quantity": "2", "subtotal": 3}]}'),
    (3, b'{"cart_id": "c4", "timestamp": "2026-03-02T10:00:08", "items": [{"category": "Toys", "item_name": "kite"'),
    (4, b"[]"),
    (5, b"null"),
    (6, b""),
    (7, b'{"cart_id": "c\xff5"}'),
    (8, None),
    (9, b"ERROR 2026-03-02 connection reset by peer"),
    (10, b'{"cart_id": "a"} trailing'),
    (11, b'{"cart_id": "a"} {"cart_id": "b"}'),
    (12, b'{"cart_id": "a"}, {"cart_id": "b"}'),
    (13, b"{'cart_id': 'a'}"),
    (14, b"""{"cart_id": "a", 'user_id': 'b'}"""),
]


def _frame(spark):
    return spark.createDataFrame(
        [(p, v) for p, v in MESSAGES], "partition int, value binary"
    ).withColumn("offset", F.col("partition").cast("bigint"))


def test_one_row_per_message(spark):
    out = decode_messages(_frame(spark), schemas.CART)
    assert out.count() == len(MESSAGES)
    assert out.columns == ["partition", "offset", *schemas.CART_COLUMNS]


def test_field_rules(spark):
    got = {r["partition"]: r for r in decode_messages(_frame(spark), schemas.CART).collect()}
    assert got[0]["cart_total"] == 100.0
    assert got[0]["timestamp"].replace(tzinfo=None) == dt.datetime(2026, 3, 2, 10, 0, 8, 250000)
    assert got[1]["cart_id"] == "c2" and got[1]["cart_total"] is None
    assert got[1]["timestamp"] is not None
    assert got[2]["timestamp"] is None
    line = got[2]["items"][0]
    assert line["quantity"] is None and line["subtotal"] == 3.0 and line["item_name"] == "kite"


def test_unreadable_messages_are_all_null(spark):
    got = {r["partition"]: r for r in decode_messages(_frame(spark), schemas.CART).collect()}
    for p in range(3, len(MESSAGES)):
        assert all(got[p][c] is None for c in schemas.CART_COLUMNS), p


def test_totals_filter_keeps_zero_and_nan(spark):
    df = spark.createDataFrame([(0.0,), (-50.0,), (None,), (float("nan"),), (3.5,)], "cart_total double")
    kept = sorted(str(r[0]) for r in valid_totals(df).collect())
    assert kept == ["0.0", "3.5", "nan"]


# Made-up messages with values of the wrong type, beside fields that must survive.
MISTYPED = [
    ('{"cart_id": true, "user_id": "u"}', {"cart_id": None, "user_id": "u"}),
    ('{"cart_id": {"a": 1}, "user_id": ["x"], "location": "North"}', {"cart_id": None, "user_id": None, "location": "North"}),
    ('{"cart_id": "true", "user_id": "{x", "location": "7"}', {"cart_id": "true", "user_id": "{x", "location": "7"}),
    ('{"cart_id": "a", "timestamp": 5}', {"cart_id": "a", "timestamp": None}),
    ('{"cart_id": "a", "timestamp": "12:30:00"}', {"cart_id": "a", "timestamp": None}),
    ('{"cart_id": "a", "timestamp": "2026"}', {"cart_id": "a", "timestamp": None}),
    ('{"cart_id": "a", "timestamp": "2026-13-02T10:00:00"}', {"cart_id": "a", "timestamp": None}),
    ('{"cart_id": "a", "cart_total": "NaN"}', {"cart_id": "a", "cart_total": None}),
    ('{"cart_id": "a", "cart_total": "12.5", "user_id": 7.5}', {"cart_id": "a", "cart_total": None}),
    ('{"cart_id": "a", "cart_total": 12, "discount_code": null, "location": "a\\u0001false\\u0001"}', {"cart_total": 12.0, "discount_code": None, "location": "a\x01false\x01"}),
    ('{"cart_id": "a", "items": {"quantity": 1}}', {"cart_id": "a", "items": None}),
]


def test_values_of_the_wrong_type_are_null_alone(spark):
    df = spark.createDataFrame([(i, text.encode()) for i, (text, _) in enumerate(MISTYPED)], "partition int, value binary")
    got = {r["partition"]: r for r in decode_messages(df, schemas.CART, keep=("partition",)).collect()}
    for i, (_, want) in enumerate(MISTYPED):
        assert {name: got[i][name] for name in want} == want, MISTYPED[i]


def test_a_basket_keeps_its_good_lines(spark):
    text = b'{"cart_id": "a", "items": [5, {"category": true, "item_name": "kite", "quantity": 2}, null, {"item_name": 3, "unit_price": "Infinity", "subtotal": 1.25}, "x"]}'
    df = spark.createDataFrame([(text,)], "value binary")
    for schema, name in ((schemas.CART, "3"), (schemas.ORDER, None)):
        items = decode_messages(df, schema, keep=()).first()["items"]
        assert items == [None, (None, "kite", None, 2, None), None, (None, name, None, None, 1.25), None]


def test_only_carts_may_write_texts_as_numbers(spark):
    df = spark.createDataFrame([(b'{"cart_id": 7, "user_id": "-7e3", "location": "ok"}',)], "value binary")
    assert decode_messages(df, schemas.CART, keep=()).first()[:3] == ("7", "-7e3", "ok")
    assert decode_messages(df, schemas.ORDER, keep=()).first()[:3] == (None, "-7e3", "ok")
