"""Physical plans: no Python on the data path, one JSON parse per message, pruned scans."""

import pytest

from basketflow.plans import analytics, core

JOBS = [
    core.clean_orders,
    core.revenue_by_location,
    core.revenue_by_category,
    core.abandoned_carts,
    core.delivery_performance,
    core.top_items,
    core.dedup_orders_by_id,
    analytics.user_cart_sessions,
    analytics.revenue_rollup,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_on_data_path(spark, small, job):
    plan = _plan(job(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_messages_parsed_once(spark, small):
    plan = core.clean_orders(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    filter_lines = [ln for ln in plan.splitlines() if "Filter" in ln]
    assert not any("from_json" in ln for ln in filter_lines)


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(core.revenue_by_location(spark, small))
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln]
    assert scans and all("key" not in ln.split("ReadSchema:")[-1] for ln in scans)


def test_delivery_performance_aggregates_before_joining(spark, small):
    plan = _plan(core.delivery_performance(spark, small))
    join_at = min(i for i, ln in enumerate(plan.splitlines()) if "Join" in ln)
    below = "\n".join(plan.splitlines()[join_at:])
    assert "HashAggregate" in below or "SortAggregate" in below


def test_abandoned_carts_scans_each_topic_once(spark, small):
    plan = _plan(core.abandoned_carts(spark, small))
    assert sum("FileScan parquet" in ln for ln in plan.splitlines()) == 2
