"""Jobs compared row for row with the DuckDB statements that state their results."""

import pytest

from basketflow.plans import core
from basketflow.plans import reference_sql as sql
from tests.helpers import duck, rows, sql_rows

CASES = [
    ("decode_carts", sql.DECODE_CARTS_SQL),
    ("decode_orders", sql.DECODE_ORDERS_SQL),
    ("decode_deliveries", sql.DECODE_DELIVERIES_SQL),
    ("clean_carts", sql.CLEAN_CARTS_SQL),
    ("clean_orders", sql.CLEAN_ORDERS_SQL),
    ("clean_deliveries", sql.CLEAN_DELIVERIES_SQL),
    ("dedup_orders_by_id", sql.DEDUP_ORDERS_BY_ID_SQL),
    ("order_line_items", sql.ORDER_LINE_ITEMS_SQL),
    ("revenue_by_location", sql.REVENUE_BY_LOCATION_SQL),
    ("revenue_by_category", sql.REVENUE_BY_CATEGORY_SQL),
    ("abandoned_carts", sql.ABANDONED_CARTS_SQL),
    ("order_delivery_join", sql.ORDER_DELIVERY_JOIN_SQL),
    ("delivery_performance", sql.DELIVERY_PERFORMANCE_SQL),
    ("recent_sales", sql.RECENT_SALES_SQL),
    ("item_sales", sql.ITEM_SALES_SQL),
    ("sales_kpis", sql.SALES_KPIS_SQL),
    ("top_items", sql.TOP_ITEMS_SQL),
]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, folder, name, statement):
    tables = request.getfixturevalue(folder)
    got = rows(getattr(core, name)(spark, tables))
    want = sql_rows(duck(tables), statement)
    assert got == want


MORE = [
    ("flatten_catalog", sql.FLATTEN_CATALOG_SQL),
    ("chaos_type_summary", sql.CHAOS_TYPE_SUMMARY_SQL),
    ("topic_partition_stats", sql.TOPIC_PARTITION_STATS_SQL),
    ("duplicate_message_audit", sql.DUPLICATE_MESSAGE_AUDIT_SQL),
    ("late_arrival_profile", sql.LATE_ARRIVAL_PROFILE_SQL),
    ("speed_mix_by_location", sql.SPEED_MIX_BY_LOCATION_SQL),
    ("order_lifecycle", sql.ORDER_LIFECYCLE_SQL),
    ("conversion_by_location_hour", sql.CONVERSION_BY_LOCATION_HOUR_SQL),
    ("time_to_convert", sql.TIME_TO_CONVERT_SQL),
    ("pending_orders_backlog", sql.PENDING_ORDERS_BACKLOG_SQL),
    ("delivery_sla_check", sql.DELIVERY_SLA_CHECK_SQL),
    ("user_order_summary", sql.USER_ORDER_SUMMARY_SQL),
    ("repeat_buyer_share", sql.REPEAT_BUYER_SHARE_SQL),
    ("cohort_retention", sql.COHORT_RETENTION_SQL),
    ("abandoned_cart_rate", sql.ABANDONED_CART_RATE_SQL),
    ("basket_size_histogram", sql.BASKET_SIZE_HISTOGRAM_SQL),
    ("discount_code_usage", sql.DISCOUNT_CODE_USAGE_SQL),
    ("hourly_activity_profile", sql.HOURLY_ACTIVITY_PROFILE_SQL),
    ("revenue_rollup", sql.REVENUE_ROLLUP_SQL),
    ("revenue_cube", sql.REVENUE_CUBE_SQL),
    ("revenue_minute_gapfill", sql.REVENUE_MINUTE_GAPFILL_SQL),
    ("moving_revenue", sql.MOVING_REVENUE_SQL),
    ("store_daily_rank", sql.STORE_DAILY_RANK_SQL),
    ("top_items_per_location", sql.TOP_ITEMS_PER_LOCATION_SQL),
    ("store_name_check", sql.STORE_NAME_CHECK_SQL),
    ("catalog_price_drift", sql.CATALOG_PRICE_DRIFT_SQL),
    ("basket_consistency_check", sql.BASKET_CONSISTENCY_CHECK_SQL),
    ("unreadable_messages", sql.UNREADABLE_MESSAGES_SQL),
    ("assign_delivery_speed", sql.ASSIGN_DELIVERY_SPEED_SQL),
    ("cart_conversion_sample", sql.CART_CONVERSION_SAMPLE_SQL),
    ("carts_to_orders", sql.CARTS_TO_ORDERS_SQL),
    ("project_deliveries", sql.PROJECT_DELIVERIES_SQL),
    ("order_status_upsert", sql.ORDER_STATUS_UPSERT_SQL),
    ("revenue_spike_minutes", sql.REVENUE_SPIKE_MINUTES_SQL),
    ("json_field_census", sql.JSON_FIELD_CENSUS_SQL),
    ("late_rows_dropped", sql.LATE_ROWS_DROPPED_SQL),
    ("item_pair_affinity", sql.ITEM_PAIR_AFFINITY_SQL),
    ("heavy_hitter_items", sql.HEAVY_HITTER_ITEMS_SQL),
    ("user_cart_sessions", sql.USER_CART_SESSIONS_SQL),
    ("ingest_live_orders", sql.INGEST_LIVE_ORDERS_SQL),
    ("ingest_raw_carts", sql.INGEST_RAW_CARTS_SQL),
    ("ingest_raw_deliveries", sql.INGEST_RAW_DELIVERIES_SQL),
    ("sliding_revenue_stream", sql.SLIDING_REVENUE_STREAM_SQL),
    ("closed_minute_revenue", sql.CLOSED_MINUTE_REVENUE_SQL),
    ("order_delivery_stream_join", sql.ORDER_DELIVERY_STREAM_JOIN_SQL),
    ("archive_orders_lake", sql.ARCHIVE_ORDERS_LAKE_SQL),
    ("archive_deliveries_lake", sql.ARCHIVE_DELIVERIES_LAKE_SQL),
    ("location_revenue_minutes", sql.LOCATION_REVENUE_MINUTES_SQL),
    ("category_revenue_minutes", sql.CATEGORY_REVENUE_MINUTES_SQL),
    ("price_baskets", sql.PRICE_BASKETS_SQL),
    ("sales_snapshot", sql.SALES_SNAPSHOT_SQL),
    ("order_status_history", sql.ORDER_STATUS_HISTORY_SQL),
    ("store_hour_heatmap", sql.STORE_HOUR_HEATMAP_SQL),
    ("fulfilment_backlog", sql.FULFILMENT_BACKLOG_SQL),
    ("cart_recovery_list", sql.CART_RECOVERY_LIST_SQL),
    ("late_rows_by_topic", sql.LATE_ROWS_BY_TOPIC_SQL),
    ("dashboard_from_lake", sql.SALES_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("name,statement", MORE, ids=[c[0] for c in MORE])
def test_more_match_sql(spark, odd, name, statement):
    from basketflow.plans import analytics, audits, records, streams

    job = next(getattr(m, name) for m in (core, records, audits, analytics, streams) if hasattr(m, name))
    assert rows(job(spark, odd)) == sql_rows(duck(odd), statement)


def test_rejected_orders_match_sql(spark, odd):
    got = [r[:3] for r in rows(core.rejected_order_messages(spark, odd))]
    want = sql_rows(duck(odd), sql.REJECTED_ORDER_MESSAGES_SQL)
    assert got == want


ZONED = ["revenue_by_location", "revenue_rollup", "revenue_cube", "hourly_activity_profile", "cohort_retention", "late_arrival_profile", "store_daily_rank"]


@pytest.mark.parametrize("name", ZONED)
def test_results_do_not_depend_on_session_zone(spark, small, name):
    from basketflow.plans import analytics, audits

    job = next(getattr(m, name) for m in (core, audits, analytics) if hasattr(m, name))
    statement = getattr(sql, name.upper() + "_SQL")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = rows(job(spark, small))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == sql_rows(duck(small), statement)
