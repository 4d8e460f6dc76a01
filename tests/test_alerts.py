"""Coupon alerts against the SQL that states their results, plus small hand-made cases."""

from __future__ import annotations

import pytest

from storepulse.operators import alerts as al
from storepulse.sources.tables import event_log


SCHEMA = "seq long, arrival_ts timestamp, mid string, uid string, evid string, itemid string, ts long"
T0 = 1_710_000_000_000  # a minute boundary


def _log(spark, rows):
    import datetime as dt
    arr = dt.datetime(2024, 3, 10)
    return spark.createDataFrame([(i, arr, *r) for i, r in enumerate(rows)], SCHEMA)


def test_three_users_fire_in_thirty_windows_and_six_minutes(spark):
    log = _log(spark, [("d", u, "coupon", "7", T0 + 1000 * k) for k, u in ((1, "1"), (2, "2"), (3, "3"))])
    events = al.alert_events(log)
    only = al.coupon_only_users(events)
    assert al.suspect_devices(only).count() == 30
    assert al.coupon_alerts(log).count() == 6


def test_a_click_by_a_qualifying_user_clears_the_alert(spark):
    rows = [("d", u, "coupon", "7", T0 + 1000 * k) for k, u in ((1, "1"), (2, "2"), (3, "3"))]
    rows.append(("d", "3", "clickItem", "8", T0 + 4000))
    assert al.coupon_alerts(_log(spark, rows)).count() == 0


def test_a_fourth_user_browsing_does_not_clear_it(spark):
    rows = [("d", u, "coupon", "7", T0 + 1000 * k) for k, u in ((1, "1"), (2, "2"), (3, "3"))]
    rows.append(("d", "4", "clickItem", "8", T0 + 4000))
    out = al.coupon_alerts(_log(spark, rows)).collect()
    assert len(out) == 6
    assert all(r["uids"] == ["1", "2", "3"] and "clickItem" not in r["events"] for r in out)


def test_one_user_alone_never_fires(spark):
    rows = [("d", "1", "coupon", "7", T0 + 1000 * k) for k in range(3)]
    assert al.coupon_alerts(_log(spark, rows)).count() == 0


def test_case_and_spaces_make_another_action(spark):
    rows = [("d", u, ev, "7", T0 + 1000 * k)
            for k, (u, ev) in enumerate((("1", "coupon"), ("2", "Coupon"), ("3", "coupon ")))]
    assert al.coupon_alerts(_log(spark, rows)).count() == 0


def test_a_run_of_windows_stays_one_row_until_users_are_counted(spark):
    log = _log(spark, [("d", u, "coupon", "7", T0 + 1000 * k) for k, u in ((1, "1"), (2, "2"), (3, None))])
    runs = al.coupon_only_users(al.alert_events(log), each_window=False)
    assert [r["last"] - r["first"] + 1 for r in runs.collect()] == [30] * 3
    assert al.alerted_users(runs).count() == 6 * 3


def test_evidence_is_gathered_without_clicks(spark, sf0001):
    """Clicks never belong to an alert, so they are not shuffled with the events that may."""
    plan = al.coupon_alerts(event_log(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "Not(EqualNullSafe(evid,clickItem))" in plan


def test_events_without_account_or_action_and_copies_count_as_before(spark):
    rows = [("d", u, "coupon", "7", T0 + 1000 * k) for k, u in enumerate(("1", "2", None))]
    log = _log(spark, [*rows, ("d", None, None, None, T0 + 5000), (None, "4", "coupon", "7", T0), ("d", "5", "coupon", "7", None)])
    out = al.coupon_alerts(log.union(log)).collect()
    assert len(out) == 6
    assert all(r["uids"] == ["1", "2"] and r["events"] == ["coupon"] * 3 + [None] for r in out)
