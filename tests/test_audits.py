"""Audits and audience reports: queries against their SQL, and made-up cases with known answers."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from comparison import assert_same

from storepulse import schemas
from storepulse.operators import alerts as al
from storepulse.operators import sales as sal
from storepulse.operators.health import feed_health
from storepulse.plans import alerts, reports


def test_rings_follow_chains(spark):
    chain = [(f"a{i}", f"m{i}", [str(i), str(i + 1)]) for i in range(40)]
    rows = [*chain, ("b", "m1", ["x", "y"]), ("c", "m9", []), ("d", "m7", ["x"])]
    found = {r["uid"]: tuple(r)[1:] for r in al.coupon_rings(spark.createDataFrame(rows, "alert_id string, mid string, uids array<string>")).collect()}
    assert found == {str(i): ("0", 41, 40) for i in range(41)} | {"x": ("x", 2, 2), "y": ("x", 2, 2)}


def test_a_large_basket_spreads_over_blocks(spark):
    rows = [("big", f"{i:03d}") for i in range(120)] + [("small", "000"), ("small", "001"), ("small", "001"), ("small", None), ("one", "001")]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in sal.bought_together(spark.createDataFrame(rows, "order_id string, sku_id string"), block=10).collect()}
    assert len(found) == 120 * 119 // 2
    assert found["000", "001"] == (2, 2, 3) and found["001", "119"] == (1, 3, 1)


def _event(seq, uid, second, evid="coupon", late=0):
    at = dt.datetime(2024, 3, 10, 1, 0, second % 60, tzinfo=dt.timezone.utc)
    row = {"seq": seq, "mid": "m", "uid": uid, "evid": evid, "itemid": "i", "ts": int(at.timestamp() * 1000),
           "arrival_ts": at + dt.timedelta(seconds=late)}
    return tuple(row.get(f.name) for f in schemas.EVENT.fields)


@pytest.mark.parametrize("late,outcome", [
    ([], set()),
    ([_event(9, "u1", 5, "clickItem", 3600)], {"retracted"}),  # two users are left
    ([_event(9, "u4", 5, "coupon", 3600)], {"changed"}),  # a fourth one joins
    ([_event(9, "u1", 5, "addCart", 3600)], set()),  # counted from the start
])
def test_late_events_change_alerts(spark, late, outcome):
    """Made-up coupons of three accounts on one device, then one late event."""
    rows = [_event(i, f"u{i}", 2) for i in (1, 2, 3)] + late
    found = al.alert_retractions(spark.createDataFrame(rows, schemas.EVENT)).collect()
    assert {r["outcome"] for r in found} == outcome
    assert all((r["final_ts"] is None) == (r["outcome"] == "retracted") for r in found)


def test_late_events_matter_only_around_them(spark, tmp_path):
    """Made-up events over an hour of two devices, some without device, account, action or time, a fifth of them late."""
    draw, start = random.Random(5), int(dt.datetime(2024, 3, 9, 15, 30, tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = []
    for seq in range(500):
        ts = start + draw.randrange(3_600_000)
        late = draw.choice([0] * 8 + [200, 3600])
        row = {"seq": seq, "mid": draw.choice(["a"] * 9 + ["b"] * 5 + [None]), "uid": draw.choice(["1", "2", "3", "4", "5", "6", None]),
               "evid": draw.choice(["coupon"] * 6 + ["clickItem", "addCart", None]), "itemid": str(seq % 9), "ts": draw.choice([ts] * 20 + [None]),
               "arrival_ts": dt.datetime.fromtimestamp(ts / 1000 + late, dt.timezone.utc)}
        rows += [tuple(row.get(f.name) for f in schemas.EVENT.fields)] * draw.choice([1, 1, 1, 2])
    spark.createDataFrame(rows, schemas.EVENT).write.parquet(str(tmp_path / "event_log.parquet"))
    found = alerts.alert_retractions(spark, str(tmp_path))
    assert_same(found, str(tmp_path), alerts.ALERT_RETRACTIONS_SQL)
    assert found.inputFiles() == []  # the log isn't read again for each search


def test_silence_is_found_within_and_between_minutes(spark):
    """Made-up arrivals: a gap inside a minute on one date, one across minutes on the next."""
    at = lambda day, ms: dt.datetime(2024, 3, day, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)
    times = [at(9, 0), at(9, 40_500), at(9, 60_100), at(10, 0), at(10, 59_000), at(10, 200_000), at(10, 200_000), at(11, 5)]
    users = spark.createDataFrame([(i, t, str(i % 7)) for i, t in enumerate(times)], "seq long, arrival_ts timestamp, id string")
    none = [spark.createDataFrame([], s) for s in (schemas.STARTUP, schemas.EVENT, schemas.BY_TABLE["order_info"], schemas.BY_TABLE["order_detail"])]
    found = {r["arrival_date"].day: (r["records"], r["repeats"], r["late"], r["longest_silence_ms"]) for r in feed_health(*none, users).collect()}
    assert found == {9: (3, 0, None, 40_500), 10: (4, 0, None, 141_000), 11: (1, 1, None, 0)}


def test_last_coupon_before_an_order(spark):
    """Made-up coupons around three orders: in the same moment, exactly a day before, and too old."""
    noon = int(dt.datetime(2024, 3, 10, 4, tzinfo=dt.timezone.utc).timestamp() * 1000)  # 12:00 local time
    day = 86_400_000
    taken = [("a", noon - 5), ("a", noon), ("a", noon + 1), ("b", noon - day), ("c", noon - day - 1)]
    log = spark.createDataFrame([(i, "m", u, "coupon", str(i), t) for i, (u, t) in enumerate(taken)], "seq long, mid string, uid string, evid string, itemid string, ts long")
    orders = spark.createDataFrame([(u, u, 1.0, "2024-03-10 12:00:00") for u in "abc"], "id string, user_id string, total_amount double, create_time string")
    alerts_of = spark.createDataFrame([("m", ["a", "x"], noon + 300_000), ("m", ["b"], noon - day)], "mid string, uids array<string>, ts long")
    found = {r["order_id"]: (r["coupon_item"], r["alerted"]) for r in al.orders_after_coupon(orders, log, alerts_of).collect()}
    assert found == {"a": ("1", True), "b": ("3", False)}


def test_rings_search_for_the_alerts_once(spark, tmp_path):
    spark.createDataFrame([("a", "d1", ["1", "2"])], "alert_id string, mid string, uids array<string>").write.parquet(str(tmp_path / "alerts"))
    rings = al.coupon_rings(spark.read.parquet(str(tmp_path / "alerts")))
    assert rings.inputFiles() == []  # made from what was stored
    assert sorted(tuple(r) for r in rings.collect()) == [("1", "1", 2, 1), ("2", "1", 2, 1)]
