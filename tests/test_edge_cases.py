"""Hand-made edge cases for the column expressions and the sale join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storepulse.functions.clock import age_years, local_date, local_hour, local_minute_label, order_time_valid
from storepulse.functions.money import to_amount
from storepulse.functions.text import mask_phone, tokens
from storepulse.operators import revenue as rev
from storepulse.operators import sales as sal

UTC = dt.timezone.utc


def test_local_date_and_hour_turn_at_local_midnight(spark):
    df = spark.createDataFrame([(1704124799999,), (1704124800000,)], "ts long")
    rows = df.select(local_date("ts").alias("d"), local_hour("ts").alias("h"),
                     local_minute_label("ts").alias("m")).collect()
    assert [(r["d"], r["h"]) for r in rows] == [(dt.date(2024, 1, 1), 23), (dt.date(2024, 1, 2), 0)]
    assert [r["m"] for r in rows] == ["2024-01-01 23:59", "2024-01-02 00:00"]


def test_local_time_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1710000000000,)], "ts long")
    before = df.select(local_date("ts"), local_hour("ts")).first()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = df.select(local_date("ts"), local_hour("ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == (dt.date(2024, 3, 10), 0)


def test_phone_masking(spark):
    # Made-up phone numbers for the test.
    values = ["13800001234", "1234567", "123456", "138-0000-1234", None, "tel:13800001234"]
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = [r[0] for r in df.select(mask_phone("p")).collect()]
    assert got == ["138****1234", "123****4567", "123456", "138-0000-1234", None, "tel:138****1234"]


def test_ages_count_whole_365_day_periods(spark):
    df = spark.createDataFrame([("2004-01-07",), ("2004-01-08",), ("2004/01/07",), ("unknown",), (None,)],
                               "b string")
    got = [r[0] for r in df.select(age_years("b", F.lit(dt.date(2024, 1, 2)))).collect()]
    assert got == [20, 19, None, None, None]


def test_order_times_and_amounts(spark):
    rows = [("2024-03-10 14:56:49", " 179.57"), ("2024-02-30 10:00:00", "1"), ("2024-03-10", "1"),
            ("2024/03/10 10:00:00", "1"), ("0000-00-00 00:00:00", "1"), ("2024-03-10 24:00:00", "1"),
            ("2024-03-10 10:00:00", "1e3"), ("2024-03-10 10:00:00", "180"), ("2024-03-10 10:00:00", "-5.5")]
    df = spark.createDataFrame(rows, "t string, a string")
    out = df.select(order_time_valid("t").alias("ok"), to_amount("a").alias("amt")).collect()
    assert [r["ok"] for r in out] == [True, False, False, False, False, False, True, True, True]
    assert [None if r["amt"] is None else float(r["amt"]) for r in out] == \
        [179.57, 1.0, 1.0, 1.0, 1.0, 1.0, None, 180.0, -5.5]


def test_tokens_fold_case_and_split_han(spark):
    df = spark.createDataFrame([("Red  WIDGET,手机x ＡＢ-c3",)], "s string")
    assert df.select(tokens("s")).first()[0] == ["red", "widget", "手", "机", "x", "ａｂ", "c3"]


ORDER_SCHEMA = ("seq long, arrival_ts timestamp, id string, province_id string, consignee string, "
                "order_comment string, consignee_tel string, order_status string, payment_way string, "
                "user_id string, img_url string, total_amount string, expire_time string, "
                "delivery_address string, create_time string, operate_time string, tracking_no string, "
                "parent_order_id string, out_trade_no string, trade_body string")
LINE_SCHEMA = ("seq long, arrival_ts timestamp, id string, order_id string, sku_name string, sku_id string, "
               "order_price string, img_url string, sku_num string")
USER_SCHEMA = "seq long, arrival_ts timestamp, id string, login_name string, user_level string, birthday string, gender string"
T0 = dt.datetime(2024, 3, 10, 2, 0, 0, tzinfo=UTC)


def _order(spark, rows):
    full = [(seq, at, oid, None, None, None, None, status, None, uid, None, amount, None, None,
             "2024-03-10 10:00:00", None, None, None, None, None)
            for seq, at, oid, status, uid, amount in rows]
    return spark.createDataFrame(full, ORDER_SCHEMA)


def _lines(spark, rows):
    return spark.createDataFrame([(seq, at, lid, oid, "red widget", "9", "1.00", None, "2")
                                  for seq, at, lid, oid in rows], LINE_SCHEMA)


def test_join_tolerance_is_inclusive_600_seconds(spark):
    orders = _order(spark, [(1, T0, "o1", "1001", "7", "10.10")])
    s = dt.timedelta(seconds=1)
    lines = _lines(spark, [(2, T0 - 200 * s, "a", "o1"), (3, T0 + 600 * s, "b", "o1"),
                           (4, T0 + 601 * s, "c", "o1"), (5, T0, "d", "o9")])
    users = spark.createDataFrame([], USER_SCHEMA)
    got = {r["order_detail_id"]: r for r in sal.sale_details(orders, lines, users).collect()}
    assert set(got) == {"a", "b"}
    assert got["a"]["user_age"] == 0 and got["a"]["user_gender"] is None
    back = {r["order_detail_id"] for r in sal.sale_details(orders, lines, users, tolerance_s=None).collect()}
    assert back == {"a", "b", "c"}


def test_early_line_and_two_late_lines_give_three_rows(spark):
    s = dt.timedelta(seconds=1)
    orders = _order(spark, [(10, T0, "o1", "1001", "7", "10.10")])
    lines = _lines(spark, [(1, T0 - 100 * s, "a", "o1"), (11, T0 + s, "b", "o1"), (12, T0 + 2 * s, "c", "o1"),
                           (13, T0 + 3 * s, "c", "o1")])
    users = spark.createDataFrame([(1, T0, "7", "x", "3", "2004-01-07", "F")], USER_SCHEMA)
    rows = sal.sale_details(orders, lines, users).collect()
    assert sorted(r["order_detail_id"] for r in rows) == ["a", "b", "c"]
    assert {r["user_gender"] for r in rows} == {"F"}


def test_redelivered_order_counts_once_whatever_its_status(spark):
    s = dt.timedelta(seconds=1)
    orders = _order(spark, [(1, T0, "1", "1001", "7", "10.10"), (2, T0 + s, "1", "1001", "7", "10.10"),
                            (3, T0, "2", "1003", "8", "20.20")])
    total = rev.gmv_total(rev.order_amounts(orders), "2024-03-10").first()["gmv"]
    assert float(total) == 30.30
    assert rev.order_table(orders).count() == 2


def test_order_times_and_amounts_are_exact(spark):
    from storepulse.functions.clock import order_time_valid
    from storepulse.functions.money import amount_valid

    times = spark.createDataFrame([("2024-03-10 14:56:49",), ("2024-03-10 14:56:49\n",)], "t string")
    assert [r[0] for r in times.select(order_time_valid("t")).collect()] == [True, False]
    amounts = spark.createDataFrame([("9" * 16 + ".99",), ("9" * 17,), ("0" * 9 + "1" * 16,)], "a string")
    assert [r[0] for r in amounts.select(amount_valid("a")).collect()] == [True, False, True]


def test_log_bodies_with_text_after_the_object_are_rejected(spark):
    import datetime as dt

    from storepulse.operators.ingest import log_rejects

    bodies = ['{"a":1} trailing', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}', '[1]', ' {"a":1} ']
    raw = spark.createDataFrame([(i, dt.datetime(2024, 1, 1), b) for i, b in enumerate(bodies)],
                                "log_id long, received_at timestamp, body string")
    found = {r["log_id"]: r["reason"] for r in log_rejects(raw).collect()}
    assert found == {0: "not_json", 1: "not_json", 2: "not_json", 4: "not_object"}
