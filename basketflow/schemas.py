"""Declared schemas of the three event records and of broker messages.

Schemas are fixed and declared, never inferred: a missing field decodes as
null, an unknown field is ignored, and a mistyped field is null while its
siblings survive.
"""

from pyspark.sql import types as T

# One basket line inside an event.
ITEM = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("subtotal", T.DoubleType()),
    ]
)
ITEMS = T.ArrayType(ITEM)

CART_FIELDS = [
    T.StructField("cart_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("items", ITEMS),
    T.StructField("cart_total", T.DoubleType()),
    T.StructField("chaos_type", T.StringType()),
    T.StructField("discount_code", T.StringType()),
    T.StructField("app_version", T.StringType()),
]
ORDER_EXTRA = [
    T.StructField("order_id", T.StringType()),
    T.StructField("order_timestamp", T.TimestampType()),
    T.StructField("delivery_speed", T.StringType()),
    T.StructField("status", T.StringType()),
]
DELIVERY_EXTRA = [T.StructField("delivery_timestamp", T.TimestampType())]

# Three separate objects: an order is a cart plus four fields, a delivery an
# order plus one.
CART = T.StructType(list(CART_FIELDS))
ORDER = T.StructType(CART_FIELDS + ORDER_EXTRA)
DELIVERY = T.StructType(CART_FIELDS + ORDER_EXTRA + DELIVERY_EXTRA)

CART_COLUMNS = CART.fieldNames()
ORDER_COLUMNS = ORDER.fieldNames()
DELIVERY_COLUMNS = DELIVERY.fieldNames()

# A broker message as a consumer receives it.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Fields that an order row carries in the serving table and lake.
LIVE_ORDER_COLUMNS = ORDER_COLUMNS
RAW_CART_COLUMNS = ["cart_id", "user_id", "timestamp", "items"]
RAW_DELIVERY_COLUMNS = ["order_id", "delivery_timestamp", "delivery_speed", "status"]
