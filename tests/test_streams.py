"""Streaming semantics on a made-up order feed delivered one file per micro-batch."""

import datetime as dt
import json
import os

from basketflow.schemas import MESSAGE
from basketflow.streaming import jobs
from basketflow.streaming.sinks import read_append_table, read_keyed_table, write_batch

DAY = "2024-01-01T"


def _order(oid, time, location, total):
    return {"order_id": oid, "order_timestamp": DAY + time, "location": location, "cart_total": total}


# Made-up order events: duplicates, a corrupt total, unreadable text, a late row.
STEPS = [
    [_order("o1", "10:00:10", "N", 100), _order("o1", "10:00:10", "N", 100), _order("o2", "10:00:50", "N", 30), _order("o3", "10:00:20", "S", -50), "{oops"],
    [_order("o2", "10:00:50.004", "N", 30), _order("o4", "10:01:00", "S", 0)],
    [_order("o5", "10:20:00", "N", 15)],
    [_order("o6", "10:16:00", "N", 20)],
    [_order("o7", "10:02:00", "N", 999)],
]


def _write_step(spark, folder, step, events):
    offset = step * 100
    rows = []
    for i, e in enumerate(events):
        text = e if isinstance(e, str) else json.dumps(e)
        rows.append((b"k", text.encode(), "orders", 0, offset + i, dt.datetime(2024, 1, 1, 12, 0, step), 0))
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def _t(hm):
    return dt.datetime.fromisoformat(DAY + hm)


def _as_tuples(df):
    return sorted(
        (r["window_start"].replace(tzinfo=None), r["location"], r["total_revenue"], r["total_orders"]) for r in df.collect()
    )


def test_update_mode_script(spark, scratch):
    feed, table, ckpt = (os.path.join(scratch, x) for x in ("feed", "table", "ckpt"))
    _write_step(spark, feed, 0, STEPS[0])
    source = spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", 1).parquet(feed)
    query = jobs.location_minutes(source, table, ckpt, jobs.Trigger("200 milliseconds"))
    try:
        query.processAllAvailable()
        for step, events in enumerate(STEPS[1:], start=1):
            _write_step(spark, feed, step, events)
            query.processAllAvailable()
    finally:
        query.stop()
    emitted = _as_tuples(read_append_table(spark, table))
    assert emitted == sorted(
        [
            (_t("10:00"), "N", 130.0, 2),
            (_t("10:00"), "N", 160.0, 3),
            (_t("10:01"), "S", 0.0, 1),
            (_t("10:20"), "N", 15.0, 1),
            (_t("10:16"), "N", 20.0, 1),
        ]
    )
    current = _as_tuples(read_keyed_table(spark, table, ["window_start", "location"]))
    assert current == sorted(
        [(_t("10:00"), "N", 160.0, 3), (_t("10:01"), "S", 0.0, 1), (_t("10:20"), "N", 15.0, 1), (_t("10:16"), "N", 20.0, 1)]
    )


def test_restart_adds_nothing(spark, scratch):
    feed, table, ckpt = (os.path.join(scratch, x) for x in ("feed", "table", "ckpt"))
    for step, events in enumerate(STEPS[:3]):
        _write_step(spark, feed, step, events)

    def run():
        source = spark.readStream.schema(MESSAGE).parquet(feed)
        jobs.live_orders(source, table, ckpt).awaitTermination()
        return sorted(map(str, read_append_table(spark, table).collect()))

    first = run()
    assert len(first) == 5
    assert run() == first


def test_retried_batch_replaces_itself(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_batch(df, 7, scratch)
    write_batch(df, 7, scratch)
    assert read_append_table(spark, scratch).count() == 2


def test_stream_equals_batch(spark, small):
    from basketflow.plans import core, streams

    got = sorted(map(str, streams.ingest_raw_deliveries(spark, small, lateness="8 days").collect()))
    want = sorted(map(str, core.clean_deliveries(spark, small).select("order_id", "delivery_timestamp", "delivery_speed", "status").collect()))
    assert got == want


def test_abandoned_stream_against_rule(spark, small):
    import pandas as pd

    from basketflow.plans import core, streams

    carts = pd.DataFrame([r.asDict() for r in core.clean_carts(spark, small).select("cart_id", "timestamp").collect()])
    orders = pd.DataFrame([r.asDict() for r in core.clean_orders(spark, small).select("cart_id", "order_timestamp").collect()])
    carts = carts[carts.timestamp.notna()]
    horizon = pd.Timedelta(minutes=30)
    watermark = orders.order_timestamp.max() - pd.Timedelta(minutes=5)
    by_cart = orders.dropna().groupby("cart_id").order_timestamp.apply(list).to_dict()

    def abandoned(r):
        times = by_cart.get(r.cart_id, []) if isinstance(r.cart_id, str) else []
        return not any(r.timestamp <= t <= r.timestamp + horizon for t in times)

    flagged = carts[carts.apply(abandoned, axis=1)]
    must = {(c, t) for c, t in zip(flagged.cart_id, flagged.timestamp) if t + horizon <= watermark}
    allowed = {(c, t) for c, t in zip(flagged.cart_id, flagged.timestamp)}
    got = [(r["cart_id"], pd.Timestamp(r["cart_time"])) for r in streams.abandoned_carts_stream(spark, small).collect()]
    got_set = {(c, t.tz_localize("UTC") if t.tzinfo is None and carts.timestamp.dt.tz is not None else t) for c, t in got}
    assert must <= got_set
    assert got_set <= allowed


def test_orders_behind_the_carts_still_claim_them(spark, scratch):
    """Made-up carts arrive an hour of event time ahead of the orders."""
    carts, orders, table, ckpt = (os.path.join(scratch, x) for x in ("carts", "orders", "table", "ckpt"))
    cart = [{"cart_id": c, "timestamp": DAY + t, "cart_total": 1} for c, t in [("c1", "10:00:00"), ("c2", "10:00:05"), ("c3", "11:30:00")]]
    claim = [_order(o, t, "N", 1) | {"cart_id": c} for o, c, t in [("o0", "c0", "09:50:00"), ("o1", "c1", "10:00:02"), ("o3", "c3", "11:30:02")]]
    _write_step(spark, carts, 0, cart)
    _write_step(spark, orders, 0, claim[:1])
    sources = [spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", 1).parquet(f) for f in (carts, orders)]
    query = jobs.abandoned_carts(*sources, table, ckpt, jobs.Trigger("200 milliseconds"))
    try:
        query.processAllAvailable()
        for step in (1, 2):
            _write_step(spark, orders, step, claim[step : step + 1])
            query.processAllAvailable()
    finally:
        query.stop()
    assert [r["cart_id"] for r in read_append_table(spark, table).collect()] == ["c2"]


def test_serving_tables_and_views(spark, small, scratch):
    from pyspark.sql import functions as F

    from basketflow.operators.lifecycle import delivery_performance
    from basketflow.plans import core
    from basketflow.sources.serving import serving_tables
    from basketflow.sources.tables import read_message_stream
    from basketflow.streaming.service import run_service

    sources = {t: read_message_stream(spark, small, t) for t in ("carts", "orders", "deliveries")}
    out = run_service(sources, scratch, available_now=True, delivery_lateness="8 days")
    for q in out.queries:
        q.awaitTermination()
    serving_tables(spark, "serving_test", scratch)
    serving_tables(spark, "serving_test", scratch)
    assert spark.table("serving_test.live_orders").count() == core.clean_orders(spark, small).count()
    view = spark.table("serving_test.abandoned_carts")
    assert view.count() == core.abandoned_carts(spark, small).count()
    perf = spark.table("serving_test.live_delivery_performance")
    want = delivery_performance(core.clean_orders(spark, small), core.clean_deliveries(spark, small))
    assert perf.agg(F.sum("completed_deliveries")).first()[0] == want.agg(F.sum("completed_deliveries")).first()[0]


def test_jdbc_sink_exactly_once(spark, small, scratch):
    from basketflow.plans import core
    from basketflow.sources.serving import serving_scan
    from basketflow.sources.tables import read_message_stream
    from basketflow.streaming.sinks import jdbc_append, jdbc_writer

    # An in-process database that lives only inside this test's JVM.
    url = "jdbc:derby:memory:served;create=true"
    types = "cart_id VARCHAR(64), order_id VARCHAR(80), location VARCHAR(64), delivery_speed VARCHAR(16)"
    sink = jdbc_writer(url, "live_orders", column_types=types)
    source = read_message_stream(spark, small, "orders")
    jobs.live_orders(source, sink, os.path.join(scratch, "ckpt")).awaitTermination()
    served = serving_scan(spark, "live_orders", url=url)
    want = core.clean_orders(spark, small)
    assert served.count() == want.count()
    assert sorted(r[0] for r in served.select("order_id").collect() if r[0]) == sorted(
        r[0] for r in want.select("order_id").collect() if r[0]
    )
    stream = served.first()["stream_id"]
    first_batch = served.where("batch_id = 0").drop("batch_id", "stream_id")
    again = spark.createDataFrame(first_batch.collect(), first_batch.schema)
    jdbc_append(again, 0, url, "live_orders", stream, column_types=types)
    assert serving_scan(spark, "live_orders", url=url).count() == want.count()
    jdbc_append(again.limit(1), 0, url, "live_orders", "another stream", column_types=types)
    assert serving_scan(spark, "live_orders", url=url).count() == want.count() + 1


def test_append_mode_script_emits_closed_minutes_once(spark, scratch):
    feed, table, ckpt = (os.path.join(scratch, x) for x in ("feed", "table", "ckpt"))
    _write_step(spark, feed, 0, STEPS[0])
    source = spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", 1).parquet(feed)
    query = jobs.closed_minutes(source, table, ckpt, jobs.Trigger("200 milliseconds"))
    try:
        query.processAllAvailable()
        for step, events in enumerate(STEPS[1:], start=1):
            _write_step(spark, feed, step, events)
            query.processAllAvailable()
    finally:
        query.stop()
    assert _as_tuples(read_append_table(spark, table)) == [(_t("10:00"), "N", 160.0, 3), (_t("10:01"), "S", 0.0, 1)]


def test_id_only_dedup_keeps_first_copy(spark, scratch):
    feed, table, ckpt = (os.path.join(scratch, x) for x in ("feed", "table", "ckpt"))
    _write_step(spark, feed, 0, STEPS[0])
    source = spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", 1).parquet(feed)
    query = jobs.dedup_orders_by_id(source, table, ckpt, jobs.Trigger("200 milliseconds"))
    try:
        query.processAllAvailable()
        for step, events in enumerate(STEPS[1:], start=1):
            _write_step(spark, feed, step, events)
            query.processAllAvailable()
    finally:
        query.stop()
    got = sorted((r["order_id"], r["order_timestamp"].replace(tzinfo=None)) for r in read_append_table(spark, table).collect())
    assert got == [
        ("o1", _t("10:00:10")),
        ("o2", _t("10:00:50")),
        ("o4", _t("10:01:00")),
        ("o5", _t("10:20:00")),
        ("o6", _t("10:16:00")),
    ]


def test_late_row_is_counted(spark, scratch):
    feed, table, ckpt = (os.path.join(scratch, x) for x in ("feed", "table", "ckpt"))
    _write_step(spark, feed, 0, STEPS[0])
    source = spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", 1).parquet(feed)
    query = jobs.live_orders(source, table, ckpt, jobs.Trigger("200 milliseconds"))
    try:
        query.processAllAvailable()
        for step, events in enumerate(STEPS[1:], start=1):
            _write_step(spark, feed, step, events)
            query.processAllAvailable()
        assert jobs.rows_dropped_as_late(query) == 1
    finally:
        query.stop()
    assert "o7" not in {r["order_id"] for r in read_append_table(spark, table).collect()}


def test_batch_abandoned_within_horizon_matches_stream_rule(spark, small):
    from pyspark.sql import functions as F

    from basketflow.operators.lifecycle import abandoned_within
    from basketflow.plans import core, streams

    orders = core.clean_orders(spark, small)
    watermark = orders.select(F.max("order_timestamp") - F.expr("INTERVAL 5 MINUTES")).first()[0]
    batch = abandoned_within(core.clean_carts(spark, small), orders, as_of=F.lit(watermark))
    stream = streams.abandoned_carts_stream(spark, small)
    key = lambda df: {(r["cart_id"], r["cart_time"]) for r in df.select("cart_id", "cart_time").collect()}
    assert key(batch) <= key(stream)


def test_keyed_snapshot_keeps_current_rows(spark, scratch):
    from basketflow.streaming.sinks import snapshot_keyed_table

    def batch(rows, bid):
        write_batch(spark.createDataFrame(rows, "k string, v double"), bid, scratch)

    batch([("a", 1.0), ("b", 1.0)], 0)
    batch([("a", 2.0)], 1)
    assert snapshot_keyed_table(spark, scratch, ["k"]) == 1
    batch([("b", 3.0), ("c", 1.0)], 2)
    batch([("b", 3.0), ("c", 1.0)], 2)
    got = sorted(tuple(r) for r in read_keyed_table(spark, scratch, ["k"]).collect())
    assert got == [("a", 2.0), ("b", 3.0), ("c", 1.0)]
    assert snapshot_keyed_table(spark, scratch, ["k"]) == 2
    assert sorted(tuple(r) for r in read_keyed_table(spark, scratch, ["k"]).collect()) == got


def test_service_runs_on_triggers_and_resumes(spark, small, scratch):
    import time

    from basketflow.sources.tables import read_message_stream
    from basketflow.streaming.service import run_service

    def start():
        sources = {t: read_message_stream(spark, small, t) for t in ("carts", "orders", "deliveries")}
        triggers = {name: "1 second" for name in ("live_orders", "revenue_minute_windows", "revenue_category_windows", "raw_deliveries", "raw_carts", "lake_orders", "lake_deliveries")}
        return run_service(sources, scratch, triggers=triggers)

    first = start()
    deadline = time.time() + 120
    while time.time() < deadline and any(q.lastProgress is None for q in first.queries):
        time.sleep(1)
    for q in first.queries:
        q.processAllAvailable()
    first.stop()
    counts = {r["output"]: r["rows"] for r in first.summary(spark).collect()}
    second = start()
    for q in second.queries:
        q.processAllAvailable()
    second.stop()
    assert {r["output"]: r["rows"] for r in second.summary(spark).collect()} == counts
    assert counts["live_orders"] > 0 and counts["raw_carts"] > 0
