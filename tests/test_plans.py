"""Physical plans: no Python evaluation, filters reach the scans."""

from __future__ import annotations

import pytest

from storepulse.plans import activity, alerts, ingest, reports, revenue, search
from storepulse.sources.tables import scan_day

BATCH_QUERIES = [
    activity.dau_total, activity.dau_hourly, activity.new_devices, activity.new_device_count,
    activity.new_devices_per_day, activity.device_first_seen, activity.unseen_devices,
    activity.stage_counts, activity.dau_approx, alerts.coupon_only_users, alerts.suspect_devices,
    alerts.coupon_alert_backfill, alerts.coupon_alerts_arrival_time, revenue.gmv_total,
    revenue.gmv_hourly, revenue.order_rejects, revenue.orders, reports.realtime_total,
    reports.hourly_compare, reports.daily_totals_all_dates, reports.hourly_all_dates,
    
     search.keyword_match,
    search.rank_hits, search.page_hits, search.search_facets_by_keyword, ingest.log_rejects,
    ingest.stamped_logs, ingest.change_records, ingest.user_dimension_from_changes,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", BATCH_QUERIES, ids=[f.__name__ for f in BATCH_QUERIES])
def test_no_python_in_plans(spark, sf0001, fn):
    plan = _plan(fn(spark, sf0001))
    for node in ("PythonUDF", "EvalPython", "ArrowEvalPython", "BatchEvalPython", "MapInPandas",
                 "FlatMapGroupsInPandas"):
        assert node not in plan


def test_single_day_reads_push_a_time_range(spark, sf0001):
    plan = _plan(activity.dau_total(spark, sf0001))
    assert "PushedFilters: [IsNotNull(mid), IsNotNull(ts), GreaterThanOrEqual(ts," in plan
    assert "ReadSchema: struct<mid:string,ts:bigint>" in plan


def test_sale_search_reads_orders_of_the_day_by_prefix(spark, sf0001):
    plan = _plan(search.match_total(spark, sf0001))
    assert "StringStartsWith(create_time,2024-03-10 )" in plan


def test_value_reports_read_few_order_columns(spark, sf0001):
    plan = _plan(revenue.gmv_total(spark, sf0001))
    assert "consignee" not in plan and "order_comment" not in plan


def test_day_scans_prune_partitions(spark, sf0001, tmp_path):
    path = str(tmp_path / "daily")
    activity.daily_active_table(spark, sf0001).write.partitionBy("log_date").parquet(path)
    plan = _plan(scan_day(spark, path, "log_date", "2024-03-10"))
    assert "PartitionFilters: [isnotnull(log_date" in plan and "2024-03-10" in plan
