"""DuckDB SQL that states what several jobs return, used to test them.

Each constant runs over views named like the tables (``cart_messages``,
``order_messages``, ``delivery_messages``, ``product_catalog``,
``store_locations``). The JSON decoding is written out in SQL from the same
rules the Spark decoder follows: a field of the wrong JSON type is null, a
value that is not a JSON object gives all-null fields.
"""

from __future__ import annotations

_STRING = "string"
_DOUBLE = "double"
_INT = "int"
_TIME = "time"
_ITEMS = "items"

CART_FIELDS = [
    ("cart_id", _STRING),
    ("user_id", _STRING),
    ("location", _STRING),
    ("timestamp", _TIME),
    ("items", _ITEMS),
    ("cart_total", _DOUBLE),
    ("chaos_type", _STRING),
    ("discount_code", _STRING),
    ("app_version", _STRING),
]
ORDER_FIELDS = CART_FIELDS + [
    ("order_id", _STRING),
    ("order_timestamp", _TIME),
    ("delivery_speed", _STRING),
    ("status", _STRING),
]
DELIVERY_FIELDS = ORDER_FIELDS + [("delivery_timestamp", _TIME)]

_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"
_INT_TYPES = "('BIGINT', 'UBIGINT', 'HUGEINT')"


def _field(doc: str, name: str, kind: str) -> str:
    path = f"'$.\"{name}\"'"
    jt = f"json_type({doc}, {path})"
    text = f"json_extract_string({doc}, {path})"
    if kind == _STRING:
        return f"CASE WHEN {jt} = 'VARCHAR' THEN {text} END"
    if kind == _DOUBLE:
        return f"CASE WHEN {jt} IN {_NUMBER_TYPES} THEN TRY_CAST({text} AS DOUBLE) END"
    if kind == _INT:
        return f"CASE WHEN {jt} IN {_INT_TYPES} THEN TRY_CAST({text} AS INTEGER) END"
    if kind == _TIME:
        return f"CASE WHEN {jt} = 'VARCHAR' THEN TRY_CAST({text} AS TIMESTAMP) END"
    if kind == _ITEMS:
        line = ", ".join(
            f"'{n}': {_field('e', n, k)}"
            for n, k in [
                ("category", _STRING),
                ("item_name", _STRING),
                ("unit_price", _DOUBLE),
                ("quantity", _INT),
                ("subtotal", _DOUBLE),
            ]
        )
        return (
            f"CASE WHEN {jt} = 'ARRAY' THEN list_transform("
            f"CAST(json_extract({doc}, {path}) AS JSON[]), "
            f"lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN {{{line}}} END) END"
        )
    raise ValueError(kind)


def decode_sql(table: str, fields: list[tuple[str, str]]) -> str:
    """SELECT partition, offset and the declared fields of every message of ``table``."""
    cols = ",\n  ".join(f'{_field("doc", n, k)} AS "{n}"' for n, k in fields)
    return f"""
SELECT "partition", "offset",
  {cols}
FROM (
  SELECT "partition", "offset",
    CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS doc
  FROM (SELECT "partition", "offset", TRY(decode(value)) AS txt FROM {table})
)"""


DECODE_CARTS_SQL = decode_sql("cart_messages", CART_FIELDS)
DECODE_ORDERS_SQL = decode_sql("order_messages", ORDER_FIELDS)
DECODE_DELIVERIES_SQL = decode_sql("delivery_messages", DELIVERY_FIELDS)


def _names(fields):
    return ", ".join(f'"{n}"' for n, _ in fields)


def _clean(decode: str, fields, id_col: str, time_col: str, validate: bool) -> str:
    where = "WHERE cart_total >= 0" if validate else ""
    return f"""
SELECT {_names(fields)} FROM (
  SELECT *, row_number() OVER (PARTITION BY "{id_col}", "{time_col}" ORDER BY "partition", "offset") AS rn
  FROM ({decode}) {where}
) WHERE rn = 1"""


CLEAN_CARTS_SQL = _clean(DECODE_CARTS_SQL, CART_FIELDS, "cart_id", "timestamp", True)
CLEAN_ORDERS_SQL = _clean(DECODE_ORDERS_SQL, ORDER_FIELDS, "order_id", "order_timestamp", True)
CLEAN_DELIVERIES_SQL = _clean(
    DECODE_DELIVERIES_SQL, DELIVERY_FIELDS, "order_id", "delivery_timestamp", False
)

DEDUP_ORDERS_BY_ID_SQL = f"""
SELECT {_names(ORDER_FIELDS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id
      ORDER BY order_timestamp ASC NULLS LAST, "partition", "offset") AS rn
  FROM ({DECODE_ORDERS_SQL}) WHERE cart_total >= 0
) WHERE rn = 1"""

ORDER_LINE_ITEMS_SQL = f"""
SELECT order_id, order_timestamp, location, delivery_speed,
  l.category AS category, l.item_name AS item_name, l.unit_price AS unit_price,
  l.quantity AS quantity, l.subtotal AS subtotal
FROM (SELECT *, unnest(items) AS l FROM ({CLEAN_ORDERS_SQL}))"""

REVENUE_BY_LOCATION_SQL = f"""
SELECT date_trunc('minute', order_timestamp) AS window_start, location,
  sum(cart_total) AS total_revenue, count(order_id) AS total_orders
FROM ({CLEAN_ORDERS_SQL}) WHERE order_timestamp IS NOT NULL
GROUP BY ALL"""

REVENUE_BY_CATEGORY_SQL = f"""
SELECT date_trunc('minute', order_timestamp) AS window_start, category,
  sum(subtotal) AS category_revenue, CAST(sum(quantity) AS BIGINT) AS items_sold
FROM ({ORDER_LINE_ITEMS_SQL}) WHERE order_timestamp IS NOT NULL
GROUP BY ALL"""

ABANDONED_CARTS_SQL = f"""
SELECT c.cart_id, c.user_id, c."timestamp" AS cart_time, to_json(c.items)::VARCHAR AS cart_items
FROM ({CLEAN_CARTS_SQL}) c LEFT JOIN ({CLEAN_ORDERS_SQL}) o ON c.cart_id = o.cart_id
WHERE o.order_id IS NULL"""

ORDER_DELIVERY_JOIN_SQL = f"""
SELECT o.order_id, o.order_timestamp, o.delivery_speed AS order_speed, o.location,
  o.cart_total, d.delivery_timestamp, d.delivery_speed
FROM ({CLEAN_ORDERS_SQL}) o JOIN ({CLEAN_DELIVERIES_SQL}) d ON o.order_id = d.order_id"""

DELIVERY_PERFORMANCE_SQL = f"""
SELECT date_trunc('hour', delivery_timestamp) AS window_start, order_speed AS delivery_speed,
  avg(epoch_us(delivery_timestamp) - epoch_us(order_timestamp)) / 60000000.0 AS avg_delivery_minutes,
  count(*) AS completed_deliveries
FROM ({ORDER_DELIVERY_JOIN_SQL}) GROUP BY ALL"""

_SALES = f"""
SELECT item_name AS item, subtotal AS price, order_timestamp AS order_time
FROM ({ORDER_LINE_ITEMS_SQL})"""

RECENT_SALES_SQL = f"""
SELECT * FROM ({_SALES})
WHERE order_time > (SELECT max(order_timestamp) FROM ({CLEAN_ORDERS_SQL})) - INTERVAL 15 MINUTE"""

ITEM_SALES_SQL = f"""
SELECT item, count(*) AS total_sales, sum(price) AS total_revenue
FROM ({RECENT_SALES_SQL}) GROUP BY item"""

SALES_KPIS_SQL = f"""
SELECT count(*) AS total_orders, coalesce(sum(price), 0) AS total_revenue,
  coalesce(avg(price), 0) AS avg_order_value
FROM ({RECENT_SALES_SQL})"""

TOP_ITEMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, item ASC NULLS LAST) AS INTEGER) AS rank,
  item, total_sales, total_revenue
FROM ({ITEM_SALES_SQL})
ORDER BY total_revenue DESC NULLS LAST, item ASC NULLS LAST LIMIT 5"""

REJECTED_ORDER_MESSAGES_SQL = f"""
SELECT d."partition", d."offset",
  CASE WHEN {" AND ".join(f'd."{n}" IS NULL' for n, _ in ORDER_FIELDS)} THEN 'unreadable'
       WHEN d.order_id IS NULL THEN 'missing_id'
       WHEN d.order_timestamp IS NULL THEN 'missing_time'
       ELSE 'bad_total' END AS reason
FROM ({DECODE_ORDERS_SQL}) d
WHERE d.order_id IS NULL OR d.order_timestamp IS NULL OR d.cart_total IS NULL OR d.cart_total < 0"""

FLATTEN_CATALOG_SQL = """
SELECT category, p.name AS name, p.price AS price, p.weight AS weight
FROM (SELECT category, unnest(products) AS p FROM product_catalog)"""

CHAOS_TYPE_SUMMARY_SQL = f"""
SELECT topic, chaos_type, count(*) AS messages, count(cart_id) AS readable,
  count(*) FILTER (WHERE cart_total < 0) AS negative_total
FROM (
  SELECT 'carts' AS topic, chaos_type, cart_id, cart_total FROM ({DECODE_CARTS_SQL})
  UNION ALL SELECT 'orders', chaos_type, cart_id, cart_total FROM ({DECODE_ORDERS_SQL})
  UNION ALL SELECT 'deliveries', chaos_type, cart_id, cart_total FROM ({DECODE_DELIVERIES_SQL})
) GROUP BY ALL"""

_ALL_MESSAGES = """(
  SELECT * FROM cart_messages UNION ALL SELECT * FROM order_messages
  UNION ALL SELECT * FROM delivery_messages)"""

TOPIC_PARTITION_STATS_SQL = f"""
WITH m AS (SELECT * FROM {_ALL_MESSAGES}),
per_key AS (SELECT topic, "partition", key, count(*) AS n FROM m WHERE key IS NOT NULL GROUP BY ALL)
SELECT s.topic, s."partition", s.messages, s.min_offset, s.max_offset, s.first_sent, s.last_sent,
  s.null_keys, s.null_values, coalesce(k.distinct_keys, 0) AS distinct_keys,
  coalesce(k.top, 0) / s.messages AS top_key_share
FROM (
  SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
    min("timestamp") AS first_sent, max("timestamp") AS last_sent,
    count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS null_values
  FROM m GROUP BY ALL
) s LEFT JOIN (
  SELECT topic, "partition", count(*) AS distinct_keys, max(n) AS top FROM per_key GROUP BY ALL
) k USING (topic, "partition")"""

DUPLICATE_MESSAGE_AUDIT_SQL = f"""
SELECT topic, md5(value) AS value_md5, count(*) AS copies, min("timestamp") AS first_sent,
  max("timestamp") AS last_sent, count(DISTINCT "partition") AS partitions
FROM {_ALL_MESSAGES} WHERE value IS NOT NULL
GROUP BY topic, value HAVING count(*) >= 2"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH e AS (
  SELECT 'carts' AS topic, m."timestamp" AS sent, d."timestamp" AS event_time
  FROM cart_messages m JOIN ({DECODE_CARTS_SQL}) d USING ("partition", "offset")
  UNION ALL
  SELECT 'orders', m."timestamp", d.order_timestamp
  FROM order_messages m JOIN ({DECODE_ORDERS_SQL}) d USING ("partition", "offset")
  UNION ALL
  SELECT 'deliveries', m."timestamp", d.delivery_timestamp
  FROM delivery_messages m JOIN ({DECODE_DELIVERIES_SQL}) d USING ("partition", "offset")
), l AS (
  SELECT topic, event_time,
    (epoch_us(timezone('UTC', sent)) - epoch_us(event_time)) / 1e6 AS lag FROM e
)
SELECT topic,
  CASE WHEN event_time IS NULL THEN 'null' WHEN lag < 0 THEN '<0' WHEN lag < 60 THEN '0-1m'
       WHEN lag < 300 THEN '1-5m' WHEN lag < 3600 THEN '5-60m' WHEN lag < 21600 THEN '1-6h'
       ELSE '>=6h' END AS bucket,
  count(*) AS messages, max(lag) AS max_lag_seconds
FROM l GROUP BY ALL"""

SPEED_MIX_BY_LOCATION_SQL = f"""
SELECT location, delivery_speed, orders, orders / sum(orders) OVER (PARTITION BY location) AS share
FROM (SELECT location, delivery_speed, count(*) AS orders
      FROM ({DEDUP_ORDERS_BY_ID_SQL}) GROUP BY location, delivery_speed)"""


def _earliest_sql(source: str, key: str, time_col: str, columns: str, tie: str = "") -> str:
    """One row per non-null key: smallest time (nulls last), then ``tie`` order."""
    extra = f", {tie}" if tie else ""
    return f"""
SELECT {key}, {columns} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY "{time_col}" ASC NULLS LAST{extra}) AS rn
  FROM ({source}) WHERE {key} IS NOT NULL
) WHERE rn = 1"""


def _h(salt: str, x: str) -> str:
    return f"('0x' || substr(md5('{salt}:' || {x}), 1, 8))::BIGINT"


FIRST_CARTS_SQL = _earliest_sql(
    CLEAN_CARTS_SQL, "cart_id", "timestamp",
    'user_id, location, "timestamp", items, cart_total, discount_code, app_version',
)
_ORDER_FIRST_PER_CART = _earliest_sql(
    CLEAN_ORDERS_SQL, "cart_id", "order_timestamp",
    "order_id, order_timestamp, delivery_speed", "delivery_speed ASC NULLS FIRST, order_id ASC NULLS FIRST",
)
_ORDERS_PER_CART = f"SELECT cart_id, count(*) AS orders_sent FROM ({CLEAN_ORDERS_SQL}) WHERE cart_id IS NOT NULL GROUP BY cart_id"
_DELIVERED = f"SELECT order_id, min(delivery_timestamp) AS delivered_at FROM ({CLEAN_DELIVERIES_SQL}) WHERE order_id IS NOT NULL GROUP BY order_id"

ORDER_LIFECYCLE_SQL = f"""
WITH j AS (
  SELECT c.cart_id, c.user_id, c."timestamp" AS cart_time, o.order_id,
    o.order_timestamp AS ordered_at, d.delivered_at, coalesce(n.orders_sent, 0) AS orders_sent
  FROM ({FIRST_CARTS_SQL}) c
  LEFT JOIN ({_ORDER_FIRST_PER_CART}) o ON c.cart_id = o.cart_id
  LEFT JOIN ({_ORDERS_PER_CART}) n ON c.cart_id = n.cart_id
  LEFT JOIN ({_DELIVERED}) d ON o.order_id = d.order_id
)
SELECT cart_id, user_id, cart_time, order_id, ordered_at, delivered_at, ordered_at IS NOT NULL AS converted,
  (epoch_us(ordered_at) - epoch_us(cart_time)) / 60000000.0 AS minutes_to_order,
  (epoch_us(delivered_at) - epoch_us(ordered_at)) / 60000000.0 AS minutes_to_deliver,
  orders_sent::BIGINT AS orders_sent
FROM j"""

CONVERSION_BY_LOCATION_HOUR_SQL = f"""
WITH o AS (SELECT DISTINCT cart_id FROM ({CLEAN_ORDERS_SQL}) WHERE cart_id IS NOT NULL)
SELECT date_trunc('hour', c."timestamp") AS hour, c.location, count(*) AS carts,
  count(o.cart_id) AS converted, count(o.cart_id) / count(*) AS rate
FROM ({FIRST_CARTS_SQL}) c LEFT JOIN o ON c.cart_id = o.cart_id GROUP BY ALL"""

TIME_TO_CONVERT_SQL = f"""
WITH j AS (
  SELECT o.delivery_speed AS speed,
    (epoch_us(o.order_timestamp) - epoch_us(c."timestamp")) / 60000000.0 AS m
  FROM ({FIRST_CARTS_SQL}) c JOIN ({_ORDER_FIRST_PER_CART}) o ON c.cart_id = o.cart_id
  WHERE o.order_timestamp IS NOT NULL AND c."timestamp" IS NOT NULL
)
SELECT speed, CASE WHEN m < 0 THEN '<0' WHEN m < 1 THEN '0-1' WHEN m < 5 THEN '1-5'
                   WHEN m < 60 THEN '5-60' ELSE '>=60' END AS bucket, count(*) AS carts
FROM j GROUP BY ALL"""

PENDING_ORDERS_BACKLOG_SQL = f"""
WITH a AS (SELECT timezone('UTC', max("timestamp")) AS t FROM order_messages),
o AS ({_earliest_sql(CLEAN_ORDERS_SQL, "order_id", "order_timestamp", "order_timestamp, delivery_speed")}),
d AS (
  SELECT order_id, min(delivery_timestamp) AS due_at,
    count(*) FILTER (WHERE delivery_timestamp <= (SELECT t FROM a)) AS done
  FROM ({CLEAN_DELIVERIES_SQL}) WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT o.order_id, o.order_timestamp AS ordered_at, o.delivery_speed, d.due_at,
  (epoch_us((SELECT t FROM a)) - epoch_us(o.order_timestamp)) / 60000000.0 AS age_minutes
FROM o LEFT JOIN d ON o.order_id = d.order_id
WHERE o.order_timestamp <= (SELECT t FROM a) AND coalesce(d.done, 0) = 0"""

DELIVERY_SLA_CHECK_SQL = f"""
WITH m AS (
  SELECT order_speed, location,
    (epoch_us(delivery_timestamp) - epoch_us(order_timestamp)) / 60000000.0 AS minutes,
    CASE order_speed WHEN 'Urgent' THEN 30 WHEN 'Prime' THEN 720 ELSE 4320 END AS lo,
    CASE order_speed WHEN 'Urgent' THEN 120 WHEN 'Prime' THEN 2880 ELSE 10080 END AS hi
  FROM ({ORDER_DELIVERY_JOIN_SQL})
)
SELECT order_speed, location, count(*) AS deliveries,
  count(*) FILTER (WHERE minutes >= lo AND minutes <= hi) AS within,
  count(*) FILTER (WHERE minutes < lo) AS early, count(*) FILTER (WHERE minutes > hi) AS late,
  count(*) FILTER (WHERE minutes IS NULL) AS unknown
FROM m GROUP BY ALL"""

USER_ORDER_SUMMARY_SQL = f"""
WITH c AS (SELECT user_id, count(DISTINCT cart_id) AS carts FROM ({CLEAN_CARTS_SQL}) GROUP BY user_id),
o AS (
  SELECT user_id, count(*) AS orders, sum(cart_total) AS revenue,
    min(order_timestamp) AS first_order, max(order_timestamp) AS last_order
  FROM ({DEDUP_ORDERS_BY_ID_SQL}) GROUP BY user_id
)
SELECT coalesce(c.user_id, o.user_id) AS user_id, coalesce(c.carts, 0) AS carts,
  coalesce(o.orders, 0) AS orders, coalesce(o.revenue, 0) AS revenue, o.first_order, o.last_order,
  CASE WHEN coalesce(o.orders, 0) > 0 THEN coalesce(o.revenue, 0) / o.orders END AS avg_order_value
FROM c FULL JOIN o ON c.user_id IS NOT DISTINCT FROM o.user_id"""

_BUYER_DAYS = f"""
SELECT DISTINCT user_id, order_timestamp::DATE AS day, location FROM ({DEDUP_ORDERS_BY_ID_SQL})
WHERE user_id IS NOT NULL AND order_timestamp IS NOT NULL"""

REPEAT_BUYER_SHARE_SQL = f"""
WITH b AS ({_BUYER_DAYS}), f AS (SELECT user_id, min(day) AS first_day FROM b GROUP BY user_id)
SELECT b.day, b.location, count(*) AS buyers, count(*) FILTER (WHERE b.day > f.first_day) AS repeat_buyers,
  count(*) FILTER (WHERE b.day > f.first_day) / count(*) AS share
FROM b JOIN f ON b.user_id = f.user_id GROUP BY ALL"""

COHORT_RETENTION_SQL = f"""
WITH b AS (SELECT DISTINCT user_id, day FROM ({_BUYER_DAYS})),
f AS (SELECT user_id, min(day) AS cohort_day FROM b GROUP BY user_id),
z AS (SELECT cohort_day, count(*) AS cohort_size FROM f GROUP BY cohort_day)
SELECT f.cohort_day, (b.day - f.cohort_day)::INTEGER AS day_offset, z.cohort_size, count(*) AS active,
  count(*) / z.cohort_size AS rate
FROM b JOIN f ON b.user_id = f.user_id JOIN z ON f.cohort_day = z.cohort_day
GROUP BY f.cohort_day, day_offset, z.cohort_size"""

ABANDONED_CART_RATE_SQL = f"""
WITH a AS (SELECT DISTINCT cart_id FROM ({ABANDONED_CARTS_SQL}) WHERE cart_id IS NOT NULL)
SELECT c."timestamp"::DATE AS day, c.location, count(*) AS carts, count(a.cart_id) AS abandoned,
  sum(CASE WHEN a.cart_id IS NOT NULL THEN c.cart_total END) AS abandoned_value,
  count(a.cart_id) / count(*) AS rate
FROM ({FIRST_CARTS_SQL}) c LEFT JOIN a ON c.cart_id = a.cart_id GROUP BY ALL"""

BASKET_SIZE_HISTOGRAM_SQL = f"""
WITH conv AS (SELECT DISTINCT cart_id FROM ({CLEAN_ORDERS_SQL}) WHERE cart_id IS NOT NULL AND order_timestamp IS NOT NULL)
SELECT c.location, conv.cart_id IS NOT NULL AS converted, coalesce(len(c.items), 0)::INTEGER AS lines,
  count(*) AS carts,
  coalesce(sum(coalesce(list_sum(list_transform(c.items, lambda x: coalesce(x.quantity, 0))), 0)), 0)::BIGINT AS units,
  sum(c.cart_total) AS value
FROM ({FIRST_CARTS_SQL}) c LEFT JOIN conv ON c.cart_id = conv.cart_id GROUP BY ALL"""

DISCOUNT_CODE_USAGE_SQL = f"""
WITH o AS (SELECT cart_id, sum(cart_total) AS rev FROM ({DEDUP_ORDERS_BY_ID_SQL}) WHERE cart_id IS NOT NULL GROUP BY cart_id)
SELECT c.discount_code, c.app_version, count(*) AS carts, count(o.cart_id) AS converted,
  sum(o.rev) AS revenue, count(o.cart_id) / count(*) AS rate
FROM ({FIRST_CARTS_SQL}) c LEFT JOIN o ON c.cart_id = o.cart_id GROUP BY ALL"""

HOURLY_ACTIVITY_PROFILE_SQL = f"""
WITH r AS (
  SELECT location, isodow("timestamp") AS weekday, hour("timestamp") AS hour, 1 AS c, 0 AS o
  FROM ({CLEAN_CARTS_SQL}) WHERE "timestamp" IS NOT NULL
  UNION ALL
  SELECT location, isodow(order_timestamp), hour(order_timestamp), 0, 1
  FROM ({DEDUP_ORDERS_BY_ID_SQL}) WHERE order_timestamp IS NOT NULL
),
span AS (SELECT min("timestamp")::DATE AS lo, max("timestamp")::DATE AS hi FROM ({CLEAN_CARTS_SQL})),
cal AS (
  SELECT isodow(d) AS weekday, count(*) AS days
  FROM (SELECT unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d FROM span)
  GROUP BY 1
),
g AS (SELECT location, weekday, hour, sum(c)::BIGINT AS carts, sum(o)::BIGINT AS orders FROM r GROUP BY ALL)
SELECT g.location, g.weekday::INTEGER AS weekday, g.hour::INTEGER AS hour, g.carts, g.orders,
  g.carts / cal.days AS avg_carts, g.orders / cal.days AS avg_orders
FROM g LEFT JOIN cal ON g.weekday = cal.weekday"""

REVENUE_ROLLUP_SQL = f"""
WITH t AS (SELECT * FROM ({CLEAN_ORDERS_SQL}) WHERE order_timestamp IS NOT NULL),
g AS (
  SELECT 'hour' AS grain, date_trunc('hour', order_timestamp)::TIMESTAMP AS period_start, location, cart_total, order_id FROM t
  UNION ALL
  SELECT 'day', date_trunc('day', order_timestamp)::TIMESTAMP, location, cart_total, order_id FROM t
)
SELECT grain, period_start, location, false AS is_total, sum(cart_total) AS revenue, count(order_id) AS orders
FROM g GROUP BY grain, period_start, location
UNION ALL
SELECT grain, period_start, NULL, true, sum(cart_total), count(order_id) FROM g GROUP BY grain, period_start"""

_CUBE_LINES = f"""
SELECT order_timestamp::DATE AS day, location, category, subtotal, quantity
FROM ({ORDER_LINE_ITEMS_SQL}) WHERE order_timestamp IS NOT NULL"""

REVENUE_CUBE_SQL = f"""
WITH l AS ({_CUBE_LINES})
SELECT day, location, category, false AS all_locations, false AS all_categories,
  sum(subtotal) AS revenue, sum(quantity)::BIGINT AS units, count(*) AS lines FROM l GROUP BY day, location, category
UNION ALL SELECT day, location, NULL, false, true, sum(subtotal), sum(quantity)::BIGINT, count(*) FROM l GROUP BY day, location
UNION ALL SELECT day, NULL, category, true, false, sum(subtotal), sum(quantity)::BIGINT, count(*) FROM l GROUP BY day, category
UNION ALL SELECT day, NULL, NULL, true, true, sum(subtotal), sum(quantity)::BIGINT, count(*) FROM l GROUP BY day"""

REVENUE_MINUTE_GAPFILL_SQL = f"""
WITH r AS ({REVENUE_BY_LOCATION_SQL}),
m AS (SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS window_start FROM r)
SELECT m.window_start, s.location, coalesce(r.total_revenue, 0) AS total_revenue,
  coalesce(r.total_orders, 0)::BIGINT AS total_orders
FROM m CROSS JOIN store_locations s
LEFT JOIN r ON r.window_start = m.window_start AND r.location = s.location"""

MOVING_REVENUE_SQL = f"""
WITH r AS ({REVENUE_BY_LOCATION_SQL})
SELECT a.window_start, a.location, sum(b.total_revenue) AS moving_revenue, sum(b.total_orders)::BIGINT AS moving_orders
FROM r a JOIN r b ON a.location IS NOT DISTINCT FROM b.location
  AND b.window_start > a.window_start - INTERVAL 15 MINUTE AND b.window_start <= a.window_start
GROUP BY a.window_start, a.location"""

STORE_DAILY_RANK_SQL = f"""
WITH d AS (
  SELECT order_timestamp::DATE AS day, location, sum(cart_total) AS revenue
  FROM ({CLEAN_ORDERS_SQL}) WHERE order_timestamp IS NOT NULL GROUP BY ALL
)
SELECT a.day, a.location, a.revenue,
  dense_rank() OVER (PARTITION BY a.day ORDER BY a.revenue DESC NULLS LAST)::INTEGER AS rank,
  a.revenue / sum(a.revenue) OVER (PARTITION BY a.day) AS share, b.revenue AS prev_revenue
FROM d a LEFT JOIN d b ON b.day = a.day - 1 AND b.location IS NOT DISTINCT FROM a.location"""

TOP_ITEMS_PER_LOCATION_SQL = f"""
WITH p AS (
  SELECT location, item_name, sum(subtotal) AS revenue, sum(quantity)::BIGINT AS units
  FROM ({ORDER_LINE_ITEMS_SQL}) GROUP BY ALL
)
SELECT location, rank, item_name, revenue, units FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY revenue DESC NULLS LAST, item_name ASC NULLS LAST)::INTEGER AS rank
  FROM p
) WHERE rank <= 3"""

STORE_NAME_CHECK_SQL = f"""
WITH t AS (SELECT location, count(*) AS carts FROM ({CLEAN_CARTS_SQL}) GROUP BY location)
SELECT t.location, t.carts, coalesce(bool_or(s.location = t.location), false) AS exact,
  min(CASE WHEN lower(trim(t.location)) = lower(trim(s.location)) THEN s.location END) AS store
FROM t CROSS JOIN store_locations s GROUP BY t.location, t.carts"""

CATALOG_PRICE_DRIFT_SQL = f"""
SELECT l.item_name, c.price AS catalog_price, count(*) AS lines,
  count(*) FILTER (WHERE l.unit_price IS NOT NULL AND c.price IS NOT NULL AND l.unit_price <> c.price) AS off_price_lines,
  min(l.unit_price) AS min_price, max(l.unit_price) AS max_price, c.price IS NOT NULL AS known
FROM ({ORDER_LINE_ITEMS_SQL}) l LEFT JOIN ({FLATTEN_CATALOG_SQL}) c ON l.item_name = c.name
GROUP BY l.item_name, c.price"""

BASKET_CONSISTENCY_CHECK_SQL = f"""
WITH s AS (
  SELECT "partition", "offset", cart_id, cart_total,
    len(list_filter(items, lambda x: x.unit_price IS NOT NULL AND x.quantity IS NOT NULL
        AND x.subtotal IS NOT NULL AND abs(x.subtotal - x.unit_price * x.quantity) > 0.005))::INTEGER AS line_mismatches,
    coalesce(list_sum(list_transform(items, lambda x: coalesce(x.subtotal, 0.0))), 0.0) AS computed_total
  FROM ({DECODE_CARTS_SQL}) WHERE items IS NOT NULL
)
SELECT "partition", "offset", cart_id, line_mismatches, computed_total, cart_total,
  (cart_total IS NULL OR abs(cart_total - computed_total) > 0.005) AS total_mismatch
FROM s WHERE line_mismatches > 0 OR cart_total IS NULL OR abs(cart_total - computed_total) > 0.005"""

UNREADABLE_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", TRY(decode(key)) AS key, octet_length(value)::INTEGER AS size_bytes
FROM {_ALL_MESSAGES}
WHERE value IS NULL OR TRY(decode(value)) IS NULL OR NOT json_valid(TRY(decode(value)))
   OR json_type(TRY(decode(value))) <> 'OBJECT'"""

_SPEED = "CASE WHEN {b} < 60 THEN 'Standard' WHEN {b} < 90 THEN 'Prime' ELSE 'Urgent' END"

ASSIGN_DELIVERY_SPEED_SQL = f"""
SELECT cart_id, {_SPEED.format(b=_h("speed", "cart_id") + " % 100")} AS delivery_speed
FROM (SELECT DISTINCT cart_id FROM ({CLEAN_CARTS_SQL}) WHERE cart_id IS NOT NULL)"""

CART_CONVERSION_SAMPLE_SQL = f"""
SELECT * FROM ({CLEAN_CARTS_SQL}) WHERE cart_id IS NOT NULL AND {_h("conv", "cart_id")} % 100 < 30"""

CARTS_TO_ORDERS_SQL = f"""
SELECT *, 'ord_' || cart_id AS order_id, "timestamp" + INTERVAL 2 SECOND AS order_timestamp,
  {_SPEED.format(b=_h("speed", "cart_id") + " % 100")} AS delivery_speed, 'Pending' AS status
FROM ({CART_CONVERSION_SAMPLE_SQL})"""

PROJECT_DELIVERIES_SQL = f"""
WITH o AS (SELECT * FROM ({CLEAN_ORDERS_SQL}) WHERE order_id IS NOT NULL),
a AS (SELECT max(order_timestamp) AS t FROM ({CLEAN_ORDERS_SQL})),
r AS (
  SELECT *,
    CASE delivery_speed WHEN 'Urgent' THEN 30 WHEN 'Prime' THEN 720 ELSE 4320 END AS lo,
    CASE delivery_speed WHEN 'Urgent' THEN 120 WHEN 'Prime' THEN 2880 ELSE 10080 END AS hi
  FROM o
)
SELECT {", ".join(f'"{n}"' for n, _ in ORDER_FIELDS if n != "status")}, 'Delivered' AS status,
  coalesce(order_timestamp, (SELECT t FROM a)) + (lo + {_h("eta", "order_id")} % (hi - lo + 1)) * INTERVAL 1 MINUTE AS delivery_timestamp
FROM r"""

ORDER_STATUS_UPSERT_SQL = f"""
WITH o AS ({_earliest_sql(CLEAN_ORDERS_SQL, "order_id", "order_timestamp", "order_timestamp, delivery_speed", "delivery_speed ASC NULLS FIRST")}),
d AS ({_earliest_sql(CLEAN_DELIVERIES_SQL, "order_id", "delivery_timestamp", "delivery_timestamp, delivery_speed", "delivery_speed ASC NULLS FIRST")})
SELECT coalesce(o.order_id, d.order_id) AS order_id,
  CASE WHEN d.order_id IS NOT NULL THEN 'Delivered' ELSE 'Pending' END AS status,
  o.order_timestamp AS ordered_at, d.delivery_timestamp AS delivered_at,
  CASE WHEN o.order_id IS NOT NULL THEN o.delivery_speed ELSE d.delivery_speed END AS delivery_speed
FROM o FULL JOIN d ON o.order_id = d.order_id"""

REVENUE_SPIKE_MINUTES_SQL = f"""
WITH r AS ({REVENUE_BY_LOCATION_SQL}),
s AS (
  SELECT a.window_start, a.location, a.total_revenue,
    coalesce(sum(b.total_revenue), 0) / 60.0 AS mean,
    coalesce(sum(b.total_revenue * b.total_revenue), 0) / 60.0 AS m2
  FROM r a LEFT JOIN r b ON a.location IS NOT DISTINCT FROM b.location
    AND b.window_start >= a.window_start - INTERVAL 60 MINUTE AND b.window_start < a.window_start
  GROUP BY a.window_start, a.location, a.total_revenue
),
z AS (SELECT *, sqrt(greatest(m2 - mean * mean, 0)) AS std FROM s)
SELECT window_start, location, total_revenue, mean, std, (total_revenue - mean) / std AS z
FROM z WHERE std > 0 AND total_revenue > mean + 3 * std"""

_KIND = """CASE field
  WHEN 'items' THEN 'ARRAY' WHEN 'cart_total' THEN 'NUMBER'
  WHEN 'cart_id' THEN 'VARCHAR' WHEN 'user_id' THEN 'VARCHAR' WHEN 'location' THEN 'VARCHAR'
  WHEN 'timestamp' THEN 'VARCHAR' WHEN 'chaos_type' THEN 'VARCHAR' WHEN 'discount_code' THEN 'VARCHAR'
  WHEN 'app_version' THEN 'VARCHAR' WHEN 'order_id' THEN 'VARCHAR' WHEN 'order_timestamp' THEN 'VARCHAR'
  WHEN 'delivery_speed' THEN 'VARCHAR' WHEN 'status' THEN 'VARCHAR' WHEN 'delivery_timestamp' THEN 'VARCHAR'
END"""

JSON_FIELD_CENSUS_SQL = f"""
WITH t AS (SELECT topic, TRY(decode(value)) AS txt FROM {_ALL_MESSAGES}),
o AS (SELECT topic, txt::JSON AS doc FROM t WHERE json_valid(txt) AND json_type(txt) = 'OBJECT'),
k AS (SELECT topic, doc, unnest(list_distinct(json_keys(doc))) AS field FROM o),
v AS (
  SELECT topic, field, {_KIND} AS expected,
    CASE WHEN json_type(doc, '$."' || field || '"') IN {_NUMBER_TYPES} THEN 'NUMBER'
         ELSE json_type(doc, '$."' || field || '"') END AS actual
  FROM k
)
SELECT topic, field, count(*) AS messages, count(*) FILTER (WHERE actual = 'NULL') AS null_values,
  count(*) FILTER (WHERE expected IS NOT NULL AND actual <> 'NULL' AND actual <> expected) AS wrong_type
FROM v GROUP BY ALL"""

LATE_ROWS_DROPPED_SQL = f"""
WITH v AS (
  SELECT d."partition", d."offset", d.cart_id, d."timestamp" AS event_time, timezone('UTC', m."timestamp") AS sent
  FROM ({DECODE_CARTS_SQL}) d JOIN cart_messages m USING ("partition", "offset")
  WHERE d.cart_total >= 0 AND d."timestamp" IS NOT NULL
),
h AS (
  SELECT *, max(event_time) OVER (ORDER BY sent, "partition", "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
  FROM v
)
SELECT "partition", "offset", cart_id, event_time, high_water,
  (epoch_us(high_water) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM h WHERE (epoch_us(high_water) - epoch_us(event_time)) / 1e6 > 300"""

_BASKETS = f"""
SELECT row_number() OVER () AS oid, list_distinct(list_filter(list_transform(coalesce(items, []), lambda x: x.item_name), lambda y: y IS NOT NULL)) AS basket
FROM ({DEDUP_ORDERS_BY_ID_SQL})"""

ITEM_PAIR_AFFINITY_SQL = f"""
WITH b AS ({_BASKETS}),
i AS (SELECT oid, unnest(basket) AS item FROM b),
n AS (SELECT count(*) AS n FROM b),
single AS (SELECT item, count(*) AS c FROM i GROUP BY item),
p AS (SELECT x.item AS item_a, y.item AS item_b, count(*) AS together
      FROM i x JOIN i y ON x.oid = y.oid AND x.item < y.item GROUP BY ALL HAVING count(*) >= 5)
SELECT p.item_a, p.item_b, p.together, p.together / n.n AS support, p.together / sa.c AS confidence_ab,
  p.together * n.n / (sa.c * sb.c) AS lift
FROM p JOIN single sa ON p.item_a = sa.item JOIN single sb ON p.item_b = sb.item CROSS JOIN n"""

HEAVY_HITTER_ITEMS_SQL = f"""
WITH u AS (
  SELECT date_trunc('hour', order_timestamp) AS hour, item_name, sum(quantity)::BIGINT AS units
  FROM ({ORDER_LINE_ITEMS_SQL})
  WHERE order_timestamp IS NOT NULL AND item_name IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
)
SELECT hour, item_name, units FROM (SELECT *, sum(units) OVER (PARTITION BY hour) AS total FROM u)
WHERE units >= 0.05 * total"""

USER_CART_SESSIONS_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_CARTS_SQL}) WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
conv AS (SELECT DISTINCT cart_id FROM ({CLEAN_ORDERS_SQL}) WHERE cart_id IS NOT NULL AND order_timestamp IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL OR "timestamp" - lag("timestamp") OVER w >= INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new_session
  FROM c WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp")
),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT s.user_id, min(s."timestamp") AS session_start, max(s."timestamp") + INTERVAL 30 MINUTE AS session_end,
  count(*) AS carts, sum(s.cart_total) AS value, count(DISTINCT conv.cart_id) AS converted
FROM s LEFT JOIN conv ON s.cart_id = conv.cart_id GROUP BY s.user_id, s.sid"""

INGEST_LIVE_ORDERS_SQL = f"""
SELECT cart_id, user_id, location, "timestamp", to_json(items)::VARCHAR AS items, cart_total, chaos_type,
  discount_code, app_version, order_id, order_timestamp, delivery_speed, status
FROM ({CLEAN_ORDERS_SQL})"""

INGEST_RAW_CARTS_SQL = f"""
SELECT cart_id, user_id, "timestamp", to_json(items)::VARCHAR AS items FROM ({CLEAN_CARTS_SQL})"""

INGEST_RAW_DELIVERIES_SQL = f"""
SELECT order_id, delivery_timestamp, delivery_speed, status FROM ({CLEAN_DELIVERIES_SQL})"""

SLIDING_REVENUE_STREAM_SQL = f"""
WITH o AS (SELECT * FROM ({CLEAN_ORDERS_SQL}) WHERE order_timestamp IS NOT NULL),
w AS (
  SELECT date_trunc('minute', order_timestamp) - k * INTERVAL 1 MINUTE AS window_start, location, cart_total, order_id
  FROM o CROSS JOIN range(0, 5) AS t(k)
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, location,
  sum(cart_total) AS revenue, count(order_id) AS orders
FROM w GROUP BY ALL"""

CLOSED_MINUTE_REVENUE_SQL = f"""
WITH r AS ({REVENUE_BY_LOCATION_SQL}),
wm AS (SELECT max(order_timestamp) - INTERVAL 5 MINUTE AS w FROM ({CLEAN_ORDERS_SQL}))
SELECT r.* FROM r WHERE r.window_start + INTERVAL 1 MINUTE <= (SELECT w FROM wm)"""

ORDER_DELIVERY_STREAM_JOIN_SQL = f"""
SELECT * FROM ({ORDER_DELIVERY_JOIN_SQL})
WHERE delivery_timestamp >= order_timestamp AND delivery_timestamp <= order_timestamp + INTERVAL 8 DAY"""

ARCHIVE_ORDERS_LAKE_SQL = CLEAN_ORDERS_SQL
ARCHIVE_DELIVERIES_LAKE_SQL = CLEAN_DELIVERIES_SQL
LOCATION_REVENUE_MINUTES_SQL = REVENUE_BY_LOCATION_SQL
CATEGORY_REVENUE_MINUTES_SQL = REVENUE_BY_CATEGORY_SQL

PRICE_BASKETS_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_CARTS_SQL}) WHERE cart_id IS NOT NULL AND items IS NOT NULL),
l AS (
  SELECT cart_id, "timestamp", i AS position, items[i].item_name AS item_name, items[i].quantity AS quantity
  FROM c, LATERAL (SELECT unnest(range(1, len(items) + 1)) AS i)
),
u AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cart_id, item_name ORDER BY "timestamp" ASC NULLS LAST, position) AS rn
    FROM l WHERE item_name IS NOT NULL AND quantity >= 1
  ) WHERE rn = 1
),
p AS (
  SELECT u.cart_id, u.item_name, f.category, f.price AS unit_price, u.quantity,
    round(f.price::DECIMAL(24, 6) * u.quantity, 2) AS sub
  FROM u JOIN ({FLATTEN_CATALOG_SQL}) f ON u.item_name = f.name
)
SELECT cart_id,
  list({{'category': category, 'item_name': item_name, 'unit_price': unit_price, 'quantity': quantity,
        'subtotal': sub::DOUBLE}} ORDER BY item_name) AS items,
  round(sum(sub), 2)::DOUBLE AS cart_total
FROM p GROUP BY cart_id"""

SALES_SNAPSHOT_SQL = f"""
SELECT
  (SELECT coalesce(list({{'item': item, 'sales': total_sales, 'revenue': total_revenue}} ORDER BY rank), [])
   FROM ({TOP_ITEMS_SQL})) AS chart,
  (SELECT {{'orders': total_orders, 'revenue': total_revenue, 'avg_order': avg_order_value}}
   FROM ({SALES_KPIS_SQL})) AS stats"""


def _late_sql(table: str, decode: str, time_col: str, validate: bool, topic: str) -> str:
    where = f'd.cart_total >= 0 AND d."{time_col}" IS NOT NULL' if validate else f'd."{time_col}" IS NOT NULL'
    return f"""
SELECT '{topic}' AS topic, "partition", "offset", cart_id, event_time, high_water,
  (epoch_us(high_water) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM (
  SELECT d."partition", d."offset", d.cart_id, d."{time_col}" AS event_time,
    max(d."{time_col}") OVER (ORDER BY m."timestamp", d."partition", d."offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
  FROM ({decode}) d JOIN {table} m USING ("partition", "offset") WHERE {where}
) WHERE (epoch_us(high_water) - epoch_us(event_time)) / 1e6 > 300"""


LATE_ROWS_BY_TOPIC_SQL = (
    _late_sql("cart_messages", DECODE_CARTS_SQL, "timestamp", True, "carts")
    + " UNION ALL "
    + _late_sql("order_messages", DECODE_ORDERS_SQL, "order_timestamp", True, "orders")
    + " UNION ALL "
    + _late_sql("delivery_messages", DECODE_DELIVERIES_SQL, "delivery_timestamp", False, "deliveries")
)

ORDER_STATUS_HISTORY_SQL = f"""
WITH e AS (
  SELECT order_id, 'Pending' AS status, order_timestamp AS t, "partition", "offset" FROM ({DECODE_ORDERS_SQL}) WHERE cart_total >= 0
  UNION ALL
  SELECT order_id, 'Delivered', delivery_timestamp, "partition", "offset" FROM ({DECODE_DELIVERIES_SQL})
)
SELECT order_id, status, t AS changed_at, "partition", "offset", reports FROM (
  SELECT *, count(*) OVER (PARTITION BY order_id, status) AS reports,
    row_number() OVER (PARTITION BY order_id, status ORDER BY t ASC NULLS LAST, "partition", "offset") AS rn
  FROM e WHERE order_id IS NOT NULL
) WHERE rn = 1"""

STORE_HOUR_HEATMAP_SQL = f"""
WITH o AS (SELECT * FROM ({DEDUP_ORDERS_BY_ID_SQL}) WHERE order_timestamp IS NOT NULL),
d AS (
  SELECT isodow(day) AS weekday, count(*) AS days
  FROM (SELECT unnest(generate_series(min(order_timestamp)::DATE, max(order_timestamp)::DATE, INTERVAL 1 DAY)) AS day FROM o) GROUP BY 1
)
SELECT location, weekday, hour(order_timestamp) AS hour, count(*) AS orders, sum(cart_total) AS revenue, sum(cart_total) / any_value(days) AS avg_revenue
FROM o JOIN d ON isodow(order_timestamp) = weekday GROUP BY 1, 2, 3"""

FULFILMENT_BACKLOG_SQL = f"""
WITH o AS (
  SELECT location, order_timestamp AS t0, greatest(order_timestamp, (
    SELECT min(delivery_timestamp) FROM ({CLEAN_DELIVERIES_SQL}) d WHERE d.order_id = f.order_id
  )) AS latest, EXISTS (
    SELECT 1 FROM ({CLEAN_DELIVERIES_SQL}) d WHERE d.order_id = f.order_id AND delivery_timestamp IS NOT NULL
  ) AS done
  FROM ({DEDUP_ORDERS_BY_ID_SQL}) f WHERE order_id IS NOT NULL AND order_timestamp IS NOT NULL
),
h AS (
  SELECT location, date_trunc('hour', t0) AS hour FROM o UNION SELECT location, date_trunc('hour', latest) FROM o WHERE done
)
SELECT h.location, h.hour,
  count(*) FILTER (date_trunc('hour', t0) = h.hour) AS taken,
  count(*) FILTER (done AND date_trunc('hour', latest) = h.hour) AS completed,
  count(*) FILTER (date_trunc('hour', t0) <= h.hour AND NOT (done AND date_trunc('hour', latest) <= h.hour)) AS open_orders
FROM h JOIN o ON h.location IS NOT DISTINCT FROM o.location GROUP BY h.location, h.hour"""

CART_RECOVERY_LIST_SQL = f"""
WITH p AS (SELECT * FROM ({DEDUP_ORDERS_BY_ID_SQL}) WHERE order_id IS NOT NULL),
c AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" DESC, cart_id DESC) AS rn
  FROM ({CLEAN_CARTS_SQL}) WHERE user_id IS NOT NULL AND cart_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT user_id, cart_id, "timestamp" AS cart_time, location, cart_total,
  (SELECT b.cart_total FROM ({PRICE_BASKETS_SQL}) b WHERE b.cart_id = c.cart_id) AS current_total,
  (SELECT count(*) FROM p WHERE p.user_id = c.user_id) AS past_orders,
  coalesce((SELECT sum(p.cart_total) FROM p WHERE p.user_id = c.user_id), 0) AS past_revenue
FROM c WHERE rn = 1
  AND NOT EXISTS (SELECT 1 FROM ({CLEAN_ORDERS_SQL}) o WHERE o.cart_id = c.cart_id)
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = c.user_id AND p.order_timestamp > c."timestamp")"""
