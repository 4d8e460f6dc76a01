"""Activity queries against the SQL that states their results and their laws."""

from __future__ import annotations

import pytest
from comparison import assert_same, duck_rows

from storepulse.plans import activity as q


CASES = [
    ("dau_total", q.dau_total, q.DAU_TOTAL_SQL),
    ("dau_hourly", q.dau_hourly, q.DAU_HOURLY_SQL),
    ("new_devices", q.new_devices, q.NEW_DEVICES_SQL),
    ("new_device_count", q.new_device_count, q.NEW_DEVICE_COUNT_SQL),
    ("new_devices_per_day", q.new_devices_per_day, q.NEW_DEVICES_PER_DAY_SQL),
    ("device_first_seen", q.device_first_seen, q.DEVICE_FIRST_SEEN_SQL),
    ("unseen_devices", q.unseen_devices, q.UNSEEN_DEVICES_SQL),
    ("stage_counts", q.stage_counts, q.STAGE_COUNTS_SQL),
    ("daily_active_table", q.daily_active_table, q.DAILY_ACTIVE_SQL),
    ("daily_active_arrival_table", q.daily_active_arrival_table, q.DAILY_ACTIVE_ARRIVAL_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, fn, sql):
    assert_same(fn(spark, odd), odd, sql, allow_empty=True)


def test_hours_sum_to_total(spark, sf001):
    total = q.dau_total(spark, sf001).first()["dau"]
    hours = sum(r["devices"] for r in q.dau_hourly(spark, sf001).collect())
    assert total == hours > 0
    assert q.new_device_count(spark, sf001).first()["new_mid"] <= total


def test_dau_approx_within_bound(spark, sf001):
    exact = dict(duck_rows(sf001, q.DAU_BY_DATE_SQL))
    est = {r["log_date"].isoformat(): r["dau_estimate"] for r in q.dau_approx(spark, sf001).collect()}
    assert set(est) == {d.isoformat() for d in exact}
    errors = [abs(est[d.isoformat()] - n) / n for d, n in exact.items()]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_new_devices_per_day_sums_to_devices(spark, sf001):
    per_day = sum(r["devices"] for r in q.new_devices_per_day(spark, sf001).collect())
    (n,), = duck_rows(sf001, "SELECT count(DISTINCT mid) FROM startup_log WHERE mid IS NOT NULL AND ts IS NOT NULL")
    assert per_day == n
