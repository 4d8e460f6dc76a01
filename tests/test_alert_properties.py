"""Coupon-only windows against a brute-force enumeration on random small inputs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storepulse.operators import alerts as al

SCHEMA = "seq long, arrival_ts timestamp, mid string, uid string, evid string, itemid string, ts long"
T0 = 1_710_000_000_000

event = st.tuples(
    st.sampled_from(["d1", "d2"]),
    st.sampled_from(["1", "2", None]),
    st.sampled_from(["coupon", "clickItem", "addCart", "Coupon"]),
    st.integers(min_value=0, max_value=900_000),
)


def brute_force(rows):
    """Every window start that holds an event, checked one by one."""
    out = {}
    users = defaultdict(list)
    for mid, uid, evid, off in rows:
        users[(mid, uid)].append((T0 + off, evid))
    for (mid, uid), evs in users.items():
        starts = {((t // 10_000) - k) * 10_000 for t, _ in evs for k in range(30)}
        for s in starts:
            inside = [e for t, e in evs if s <= t < s + 300_000]
            coupons = inside.count("coupon")
            if coupons and "clickItem" not in inside:
                out[(s, mid, uid)] = coupons
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=25))
def test_coupon_only_windows_match_brute_force(spark, rows):
    at = dt.datetime(2024, 3, 10)
    df = spark.createDataFrame([(i, at, m, u, e, "7", T0 + off) for i, (m, u, e, off) in enumerate(rows)],
                               SCHEMA)
    got = {(r["window_start"], r["mid"], r["uid"]): r["coupons"]
           for r in al.coupon_only_users(al.alert_events(df)).collect()}
    assert got == brute_force(rows)


def test_windows_across_spans_of_the_history_match_brute_force(spark):
    """The history is searched span by span; a window may reach into the next one."""
    span = al.SPAN_PANES * al.PANE_MS
    border, draw = (T0 // span + 1) * span - T0, random.Random(7)
    rows = [(mid, uid, draw.choice(["coupon", "coupon", "clickItem", "addCart"]), border + draw.randrange(-700_000, 700_000))
            for mid in ("d1", "d2") for uid in ("1", "2", None) for _ in range(12)]
    log = spark.createDataFrame([(i, dt.datetime(2024, 3, 10), m, u, e, "7", T0 + off) for i, (m, u, e, off) in enumerate(rows)], SCHEMA)
    got = al.coupon_only_users(al.alert_events(log.union(log))).collect()
    assert len(got) == len(brute_force(rows))
    assert {(r["window_start"], r["mid"], r["uid"]): r["coupons"] for r in got} == brute_force(rows)


def test_the_nearest_click_is_not_sought_through_the_whole_history(spark):
    log = spark.createDataFrame([(1, dt.datetime(2024, 3, 10), "d1", "1", "coupon", "7", T0)], SCHEMA)
    plan = al.coupon_only_users(al.alert_events(log))._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(mid" in plan and "unboundedfollowing" not in plan


def test_a_longer_log_is_dealt_over_more_tasks(spark, monkeypatch):
    rows = [(i, None, f"d{i % 7}", str(i % 5), "coupon", "1", T0 + i * 1000) for i in range(200)]
    log = spark.createDataFrame(rows, SCHEMA)
    assert al.event_tasks(log) is None
    expected = sorted(map(str, al.coupon_alerts(log).collect()))
    monkeypatch.setattr(al, "EVENTS_PER_TASK", 10)
    tasks = al.event_tasks(log)
    assert tasks == 20
    assert al.coupon_only_users(al.alert_events(log), tasks=tasks).rdd.getNumPartitions() == 20
    assert expected and sorted(map(str, al.coupon_alerts(log, tasks=tasks).collect())) == expected


def test_alerts_look_for_coupon_windows_once(spark):
    log = spark.createDataFrame([(i, None, "d", str(i), "coupon", "1", T0 + i) for i in range(3)], SCHEMA)
    plan = al.coupon_alerts(log)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("specifiedwindowframe(RangeFrame, currentrow$(), 29") == 1
