"""Stream outputs kept as lakes: the sales table, cart sessions and published topics."""

import datetime as dt
import glob

from pyspark.sql import Window
from pyspark.sql import functions as F

from basketflow import schemas
from basketflow.operators.decode import decode_messages
from basketflow.operators.reports import sales_snapshot
from basketflow.plans import analytics, core, streams
from basketflow.session import work_dir
from basketflow.sources.lake import append_lake, lake_merged_scan
from basketflow.sources.manifest import read_manifest
from basketflow.sources.tables import read_message_stream, read_messages
from basketflow.streaming import jobs
from basketflow.streaming.publishing import publish_clean
from tests.helpers import rows


def split_feed(spark, tables, topic, folder):
    """The topic's messages as three files in the order they were sent, one file a batch."""
    messages = read_messages(spark, tables, topic)
    third = F.ntile(3).over(Window.orderBy("timestamp", "partition", "offset"))
    for n in (1, 2, 3):
        messages.withColumn("third", third).where(F.col("third") == n).drop("third").coalesce(1).write.mode("append").parquet(folder)
    return lambda: spark.readStream.schema(schemas.MESSAGE).option("maxFilesPerTrigger", 1).parquet(folder)


def test_the_sales_table_answers_the_dashboard(spark, small, scratch):
    table, ckpt = f"{scratch}/sales", f"{scratch}/ckpt"
    for _ in range(2):  # a restart adds nothing
        jobs.live_sales(read_message_stream(spark, small, "orders"), table, ckpt).awaitTermination()
        assert lake_merged_scan(spark, table).count() == core.order_line_items(spark, small).count()
    assert rows(sales_snapshot(streams.recent_table_sales(spark, table))) == rows(core.sales_snapshot(spark, small))
    when = dt.datetime(2026, 3, 3, 12, tzinfo=dt.timezone.utc)
    assert rows(streams.recent_table_sales(spark, table, when)) == rows(core.recent_sales(spark, small, as_of=when))


def test_a_new_checkpoint_leaves_earlier_rows_alone(spark, small, scratch):
    for turn in (1, 2):
        jobs.archive_lake(read_message_stream(spark, small, "orders"), "orders", f"{scratch}/lake", f"{scratch}/ckpt{turn}").awaitTermination()
        assert lake_merged_scan(spark, f"{scratch}/lake").count() == turn * core.clean_orders(spark, small).count()
    assert len(read_manifest(spark, f"{scratch}/lake").batches) == 2


def test_a_backfill_into_a_streamed_lake_is_visible(spark, small, scratch):
    jobs.archive_lake(read_message_stream(spark, small, "orders"), "orders", f"{scratch}/lake", f"{scratch}/ckpt").awaitTermination()
    lake = lake_merged_scan(spark, f"{scratch}/lake")
    append_lake(lake.limit(1).withColumn("order_id", F.lit("made-up")), f"{scratch}/lake", "event_date")
    assert lake_merged_scan(spark, f"{scratch}/lake").count() == lake.count() + 1


def test_streamed_sessions_equal_the_batch_ones(spark, small, scratch):
    """Over kept carts, with a restart between batches, and as far as the watermark closes sessions."""
    source = split_feed(spark, small, "carts", f"{scratch}/feed")
    for _ in range(2):
        jobs.cart_sessions(source(), f"{scratch}/sessions", f"{scratch}/ckpt", lateness="6 hours").awaitTermination()
    found = rows(lake_merged_scan(spark, f"{scratch}/sessions").drop("event_date"))
    end = core.clean_carts(spark, small).select(F.max("timestamp") - F.expr("INTERVAL 6 HOURS")).first()[0]
    batch = analytics.user_cart_sessions(spark, small).drop("converted")
    assert found == rows(batch.where(F.col("session_end") <= F.lit(end))) and found


def test_published_topics_hold_every_valid_event_once(spark, odd, scratch):
    source = split_feed(spark, odd, "orders", f"{scratch}/feed")
    sent = []
    for _ in range(2):
        publish_clean(source(), "orders", scratch, f"{scratch}/ckpt", forward=lambda new: sent.append(new.count())).awaitTermination()
    clean = lake_merged_scan(spark, f"{scratch}/clean_orders")
    want = core.clean_orders(spark, odd)
    assert rows(clean.select("event_id", "event_time")) == rows(want.select("order_id", "order_timestamp"))
    back = decode_messages(clean, schemas.ORDER, keep=("event_id",))
    assert back.where(~F.col("event_id").eqNullSafe(F.col("order_id")) | (F.col("cart_total") < 0)).isEmpty()
    ledger = lake_merged_scan(spark, f"{scratch}/ledger").agg(*[F.sum(c) for c in ("read", "published", "repeated", "rejected")]).first()
    assert ledger[0] == sum(ledger[1:]) == read_messages(spark, odd, "orders").count() and ledger[1] == clean.count() == sum(sent)
    dead = lake_merged_scan(spark, f"{scratch}/dead_letters")
    assert dead.count() == ledger[3] and {r.reason for r in dead.select("reason").distinct().collect()} == {"unreadable", "bad_total"}
    origin = ["partition", "offset", "key", "value"]
    assert dead.select(*origin).join(read_messages(spark, odd, "orders").select(*origin), origin, "left_anti").where("value is not null and key is not null").isEmpty()


def test_a_published_batch_is_not_cached(spark, odd, scratch):
    cached = spark._jsc.getPersistentRDDs
    before, during = len(cached()), []
    stream = read_message_stream(spark, odd, "orders")
    publish_clean(stream, "orders", scratch, f"{scratch}/ckpt", forward=lambda new: during.append(len(cached()))).awaitTermination()
    assert during and max(during) <= before
    assert not glob.glob(f"{work_dir(spark, 'clean-orders').rsplit('-', 1)[0]}-*")


def test_all_topics_publish(spark, small):
    found = {r.topic: r["count"] for r in streams.publish_clean_topics(spark, small).groupBy("topic").count().collect()}
    assert found == {f"clean_{t}": getattr(core, f"clean_{t}")(spark, small).count() for t in ("carts", "orders", "deliveries")}


def test_the_service_fills_a_database_and_the_sales_table(spark, small, scratch):
    """An in-process database that lives only inside this test's JVM."""
    from basketflow.__main__ import database_targets
    from basketflow.sources.serving import serving_scan
    from basketflow.streaming.service import run_service

    url = "jdbc:derby:memory:service;create=true"
    sources = {t: read_message_stream(spark, small, t) for t in jobs.TOPIC_RULES}
    outputs = run_service(sources, scratch, available_now=True, targets=database_targets(url, None), sales=True)
    for query in outputs.queries:
        query.awaitTermination()
    assert serving_scan(spark, "raw_carts", url=url).count() == core.clean_carts(spark, small).count()
    assert serving_scan(spark, "revenue_minute_windows", url=url).count() >= core.revenue_by_location(spark, small).count()
    assert lake_merged_scan(spark, f"{scratch}/live_conversions").count() == core.order_line_items(spark, small).count()
