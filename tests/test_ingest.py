"""Log stamping and routing, change routing and flattening."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from comparison import assert_same, duck_rows

from storepulse.operators import ingest as ing
from storepulse.plans import ingest as q


def _json_rows(df):
    return sorted((r[0], r[1], r[2], json.dumps(json.loads(r[3]), sort_keys=True)) for r in df.collect())


def _duck_json_rows(data_dir, sql):
    return sorted((r[0], r[1], r[2], json.dumps(json.loads(r[3]), sort_keys=True)) for r in duck_rows(data_dir, sql))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_change_records_match_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert _json_rows(q.change_records(spark, d)) == _duck_json_rows(d, q.CHANGE_RECORDS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_change_records_with_user_updates_match_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    got = sorted((r[0], r[1], r[2], r[3], json.dumps(json.loads(r[4]), sort_keys=True))
                 for r in q.change_records_with_user_updates(spark, d).collect())
    want = sorted((r[0], r[1], r[2], r[3], json.dumps(json.loads(r[4]), sort_keys=True))
                  for r in duck_rows(d, q.CHANGE_RECORDS_WITH_USER_UPDATES_SQL))
    assert got == want and got


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_user_dimension_from_changes_matches_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(q.user_dimension_from_changes(spark, d), d, q.USER_DIMENSION_FROM_CHANGES_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_log_rejects_match_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(q.log_rejects(spark, d), d, q.LOG_REJECTS_SQL)


def test_every_log_is_stamped_or_rejected_once(spark, sf001):
    good = q.stamped_logs(spark, sf001)
    bad = q.log_rejects(spark, sf001)
    ids = [r[0] for r in good.select("log_id").collect()] + [r[0] for r in bad.select("log_id").collect()]
    (n,), = duck_rows(sf001, "SELECT count(*) FROM raw_logs")
    assert len(ids) == len(set(ids)) == n


def test_stamp_replaces_client_time_and_routes_by_exact_type(spark):
    at = dt.datetime(2024, 3, 10, 1, 2, 3, tzinfo=dt.timezone.utc)
    # Made-up log bodies for the test, some deliberately broken or not objects.
    bodies = [
        '{"type":"event","ts":"123","evid":"coupon","itemid":37,"extra":{"a":[1,2]}}',
        '{"type":"Event","mid":"m"}',
        '{"mid":"m"}',
        '{"type":null}',
        '[1,2]', '"x"', 'null', '{"type":"event"', '', '   ',
    ]
    raw = spark.createDataFrame([(i, at, b) for i, b in enumerate(bodies)],
                                "log_id long, received_at timestamp, body string")
    out = {r["log_id"]: r for r in ing.stamp_and_route(raw).collect()}
    assert set(out) == {0, 1, 2, 3}
    assert [out[i]["topic"] for i in range(4)] == ["event", "startup", "startup", "startup"]
    v = json.loads(out[0]["value"])
    assert v["ts"] == int(at.timestamp() * 1000) and v["itemid"] == 37 and v["extra"] == {"a": [1, 2]}
    assert out[0]["log_date"] == dt.date(2024, 3, 10)
    reasons = {r["log_id"]: r["reason"] for r in ing.log_rejects(raw).collect()}
    assert reasons == {4: "not_object", 5: "not_object", 6: "not_object", 7: "not_json",
                       8: "empty", 9: "empty"}


def test_change_routing_rules(spark):
    def img(vals):
        return [(n, k, v) for n, row in enumerate(vals) for k, v in row.items()]

    rows = [
        (1, "ROWDATA", "shop", "order_info", "INSERT", img([{"id": "1", "total_amount": "10.5"}, {"id": "2", "total_amount": None}])),
        (2, "ROWDATA", "shop", "order_info", "UPDATE", img([{"id": "1"}])),
        (3, "ROWDATA", "shop", "user_info", "UPDATE", img([{"id": "9", "gender": "F"}])),
        (4, "ROWDATA", "shop", "order_info", "DELETE", img([{"id": "1"}])),
        (5, "ROWDATA", "shop", "coupon_info", "INSERT", img([{"id": "1"}])),
        (6, "ROWDATA", "shop_audit", "order_info", "INSERT", img([{"id": "1"}])),
        (7, "TRANSACTIONBEGIN", "shop", "", None, []),
    ]
    arr = dt.datetime(2024, 3, 10)
    df = spark.createDataFrame(
        [(s, arr, *r) for s, *r in rows],
        "seq long, arrival_ts timestamp, entry_type string, db_name string, table_name string, "
        "operation string, row_images array<struct<row_no int, name string, value string>>")
    plain = ing.change_records(df).collect()
    assert sorted((r["seq"], r["row_no"]) for r in plain) == [(1, 0), (1, 1)]
    second = json.loads([r for r in plain if r["row_no"] == 1][0]["value"])
    assert second == {"id": "2", "total_amount": None}
    with_updates = ing.change_records(df, user_updates=True).collect()
    assert sorted(r["seq"] for r in with_updates) == [1, 1, 3]
