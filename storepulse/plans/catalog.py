"""Names of the ready-made queries, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans import activity, alerts, ingest, reports, revenue, search, stored, streams

Query = Callable[..., DataFrame]

QUERIES: dict[str, Query] = {
    # device activity
    "dau_total": activity.dau_total,
    "dau_hourly": activity.dau_hourly,
    "dau_approx": activity.dau_approx,
    "new_devices": activity.new_devices,
    "new_device_count": activity.new_device_count,
    "new_devices_per_day": activity.new_devices_per_day,
    "device_first_seen": activity.device_first_seen,
    "unseen_devices": activity.unseen_devices,
    "stage_counts": activity.stage_counts,
    # order value and reports
    "gmv_total": revenue.gmv_total,
    "gmv_hourly": revenue.gmv_hourly,
    "order_rejects": revenue.order_rejects,
    "realtime_total": reports.realtime_total,
    "hourly_compare": reports.hourly_compare,
    "daily_totals_all_dates": reports.daily_totals_all_dates,
    "hourly_all_dates": reports.hourly_all_dates,
    # alerts
    "coupon_only_users": alerts.coupon_only_users,
    "suspect_devices": alerts.suspect_devices,
    "coupon_alerts_arrival_time": alerts.coupon_alerts_arrival_time,
    "keyword_match": search.keyword_match,
    "match_total": search.match_total,
    "gender_facet": search.gender_facet,
    "age_facet": search.age_facet,
    "age_shares": search.age_shares,
    "gender_shares": search.gender_shares,
    "rank_hits": search.rank_hits,
    "page_hits": search.page_hits,
    "sale_search": search.sale_search,
    "search_facets_by_keyword": search.search_facets_by_keyword,
    # ingestion
    "log_rejects": ingest.log_rejects,
    "user_dimension_from_changes": ingest.user_dimension_from_changes,
    # live jobs run to completion over the landed feeds
    "log_ingest": streams.log_ingest,
    "change_ingest": streams.change_ingest,
    "change_ingest_with_user_updates": streams.change_ingest_with_user_updates,
    "daily_active_job": streams.daily_active_job,
    "daily_active_arrival_order": streams.daily_active_arrival_order,
    "dau_stream_counts": streams.dau_stream_counts,
    "dau_counts_bounded": streams.dau_counts_bounded,
    "order_store_job": streams.order_store_job,
    "user_dimension_job": streams.user_dimension_job,
    "coupon_alert_job": streams.coupon_alert_job,
    "sale_detail_job": streams.sale_detail_job,
    # stored tables
    "dashboard_from_feeds": stored.dashboard_from_feeds,
    "compact_stored_tables": stored.compact_stored_tables,
    "daily_active_batch_metrics": stored.daily_active_batch_metrics,
    # audits and audience
    "device_retention": activity.device_retention,
    "late_data_restatement": reports.late_data_restatement,
    "alert_retractions": alerts.alert_retractions,
    "coupon_rings": alerts.coupon_rings,
    "sales_from_changes": stored.sales_from_changes,
    "feed_health": reports.feed_health,
    "orders_after_coupon": alerts.orders_after_coupon,
}


def run(spark: SparkSession, name: str, data_dir: str, **params) -> DataFrame:
    """Build one query by name; ``params`` are its keyword parameters (day, keyword, ...)."""
    if name not in QUERIES:
        raise KeyError(f"unknown query {name!r}; known: {', '.join(sorted(QUERIES))}")
    return QUERIES[name](spark, data_dir, **params)
