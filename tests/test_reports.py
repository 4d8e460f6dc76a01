"""Dashboard reports against the SQL that states their results and their laws."""

from __future__ import annotations

import pytest
from comparison import assert_same

from storepulse.plans import activity as a
from storepulse.plans import reports as q

CASES = [
    ("realtime_total", q.realtime_total, q.REALTIME_TOTAL_SQL),
    ("hourly_compare", q.hourly_compare, q.HOURLY_COMPARE_SQL),
    ("daily_totals_all_dates", q.daily_totals_all_dates, q.DAILY_TOTALS_ALL_DATES_SQL),
    ("hourly_all_dates", q.hourly_all_dates, q.HOURLY_ALL_DATES_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, fn, sql):
    assert_same(fn(spark, odd), odd, sql, allow_empty=True)


def test_day_without_data(spark, sf001):
    rows = {r["id"]: r["value"] for r in q.realtime_total(spark, sf001, "2030-01-01").collect()}
    assert rows == {"dau": 0, "new_mid": 0, "order_amount": None}
    assert q.hourly_compare(spark, sf001, "2030-01-01").count() == 0


def test_daily_laws(spark, sf001):
    rows = q.daily_totals_all_dates(spark, sf001).collect()
    assert all(r["new_mid"] <= r["dau"] for r in rows)
    distinct = sum(r["devices"] for r in a.new_devices_per_day(spark, sf001).collect())
    assert sum(r["new_mid"] for r in rows) == distinct
