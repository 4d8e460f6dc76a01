"""Stored tables: compaction, reads of single dates, the dashboard served from them, and jobs fed in any order."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import re
import shutil
from collections import Counter, defaultdict

import pytest
from comparison import duck_rows, normalize
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.operators import ingest as ing
from storepulse.operators import sales as sal
from storepulse.plans import activity as qa
from storepulse.plans import alerts as qal
from storepulse.plans import ingest as qi
from storepulse.plans import revenue as qr
from storepulse.plans import stored, streams
from storepulse.sources.feeds import read_file_feed
from storepulse.sources.sinks import BatchLog, KeyedTable
from storepulse.sources.tables import read_table
from storepulse.streaming import jobs

ONCE = {"availableNow": True}
SQL = {"daily_active": qa.DAILY_ACTIVE_SQL, "orders": qr.ORDER_TABLE_SQL, "alerts": qal.COUPON_ALERTS_SQL}


def _rows(table: KeyedTable) -> list[tuple]:
    return normalize(table.read().collect())


def test_compaction_moves_keys_and_can_be_repeated(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["id"], "day", ["seq"], live="alive")

    def put(batch, *rows):
        table.upsert(spark.createDataFrame([(i, dt.date(2024, 3, d), s, a) for i, d, s, a in rows], "id int, day date, seq int, alive boolean"), batch)

    assert table.read() is None and table.compact() is None
    put(0, (1, 1, 1, True), (2, 1, 1, True), (3, 2, 1, True))
    put(1, (1, 2, 5, True), (2, 1, 2, False))  # the first moves to another date, the second is withdrawn
    table.compact()
    stored_rows = sorted((r["id"], r["day"].day) for r in table.raw().collect())
    assert stored_rows == [(1, 2), (3, 2)]
    before, generation = _rows(table), table._generation()
    table.compact()
    assert (_rows(table), table._generation()) == (before, generation)
    # The job goes on: an old delivery on the old date must not win, a new one moves the key back.
    put(2, (1, 1, 3, True), (3, 1, 9, True))
    assert [r["id"] for r in table.read_dates("2024-03-01").collect()] == [3]
    assert [r["id"] for r in table.read_dates("2024-03-02").collect()] == [1]
    # An interrupted run leaves a generation without its mark of completion.
    shutil.copytree(tmp_path / "t/current/1-1", tmp_path / "t/current/2-2", ignore=shutil.ignore_patterns("_SUCCESS"))
    before = _rows(table)
    table.compact()
    assert _rows(table) == before and table._generation() == (2, 2) and table.raw().count() == 2


def test_one_date_is_read_from_its_folder(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["id"], "day", ["seq"])
    table.upsert(spark.range(100).selectExpr("id", "date_add(date'2024-03-01', int(id % 10)) day", "id seq"), 0)
    table.compact()
    plan = table.read_dates("2024-03-04")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and table.read_dates("2024-03-04").count() == 10


def _dashboard(data_dir: str) -> dict:
    """The expected dashboard, in plain Python from the raw bodies and row images."""
    first, value = {}, defaultdict(decimal.Decimal)
    for body, ms in duck_rows(data_dir, "SELECT body, epoch_ms(received_at) FROM raw_logs"):
        try:
            log = json.loads(body)
        except (TypeError, ValueError):
            continue
        if isinstance(log, dict) and log.get("type") != "event" and log.get("mid") is not None:
            local = dt.datetime.fromtimestamp(ms / 1000, dt.timezone(dt.timedelta(hours=8)))
            key = (local.date(), str(log["mid"]))
            first[key] = min(first.get(key, local), local)
    orders = {}
    for seq, row_no, topic, text in duck_rows(data_dir, qi.CHANGE_RECORDS_SQL):
        row = json.loads(text)
        if topic != "order_info" or row.get("id") is None:
            continue
        try:
            created = dt.datetime.strptime(row["create_time"], "%Y-%m-%d %H:%M:%S")
            amount = decimal.Decimal(row["total_amount"].strip())
        except (ValueError, TypeError, KeyError, AttributeError, decimal.InvalidOperation):
            continue
        if len(row["create_time"]) == 19 and amount == round(amount, 2) and "e" not in row["total_amount"].lower():
            orders[row["id"]] = max(orders.get(row["id"], (-1, -1)), (seq, row_no, created, amount))
    for *_, created, amount in orders.values():
        value[created.date(), created.hour] += amount
    days = {d for d, _ in first} | {d for d, _ in value}
    earliest = {}
    for day, mid in sorted(first):
        earliest.setdefault(mid, day)
    return {d: (sum(1 for k in first if k[0] == d), sum(1 for x in earliest.values() if x == d),
                sum((v for k, v in value.items() if k[0] == d), decimal.Decimal(0)) if any(k[0] == d for k in value) else None,
                {str(h): n for h, n in sorted(Counter(t.hour for k, t in first.items() if k[0] == d).items())},
                {str(k[1]): v for k, v in sorted(value.items()) if k[0] == d}) for d in days}


def test_dashboard_from_raw_feeds_survives_redelivery(spark, sf0001, tmp_path):
    def report():
        active, orders = stored.dashboard_jobs(spark, streams.feed(spark, sf0001, "raw_logs"), streams.feed(spark, sf0001, "db_changes"), str(tmp_path))
        rows = stored.rep.dashboard(active.read(), orders.read()).withColumn("hours", F.map_keys("dau_by_hour")).collect()
        assert all(r["hours"] == sorted(r["hours"], key=int) for r in rows)
        return {r["log_date"]: tuple(r)[1:-1] for r in rows}

    found = report()
    assert found == _dashboard(sf0001)
    for job in ("logs", "changes", "active", "orders"):  # as if each job had ended before it noted its last batch
        commits = tmp_path / "ck" / job / "commits"
        for name in (".0.crc", "0"):
            os.remove(commits / name)
    assert report() == found


def _order(seq, minute, id_="o1", amount="5.00"):
    return {"seq": seq, "arrival_ts": dt.datetime(2024, 3, 10, 0, 0) + dt.timedelta(minutes=minute), "id": id_, "total_amount": amount,
            "create_time": "2024-03-10 08:00:00", "user_id": "u1"}


def _line(seq, minute, id_, order="o1", price="1.00"):
    return {"seq": seq, "arrival_ts": dt.datetime(2024, 3, 10, 0, 0) + dt.timedelta(minutes=minute), "id": id_, "order_id": order, "order_price": price}


@pytest.mark.parametrize("backwards", [False, True])
def test_sale_job_keeps_pairs_of_any_delay(spark, tmp_path, backwards):
    """Made-up pairs hours apart, each half of a pair in a batch of its own."""
    orders = [[_order(i, -300 * i, f"o{i}")] for i in range(3)] + [[]] * 3
    lines = [[]] * 3 + [[_line(i, -300 * i + 10, f"l{i}", f"o{i}"), _line(9 + i, -300 * i + 11, f"far{i}", f"o{i}")] for i in range(3)]
    table = jobs.sale_table(spark, str(tmp_path / "t"))
    for n, (o, ln) in enumerate(list(zip(orders, lines, strict=True))[:: -1 if backwards else 1]):
        for rows, name, schema in ((o, "order_feed", schemas.ORDER), (ln, "line_feed", schemas.DETAIL)):
            filled = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
            spark.createDataFrame(filled, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        query = jobs.sale_detail_job(
            read_file_feed(spark, str(tmp_path / "order_feed"), schemas.ORDER), read_file_feed(spark, str(tmp_path / "line_feed"), schemas.DETAIL),
            lambda: None, table, BatchLog(spark, str(tmp_path / "o"), ["arrival_date"]), BatchLog(spark, str(tmp_path / "l"), ["arrival_date"]),
            BatchLog(spark, str(tmp_path / "r")), str(tmp_path / "ck"), trigger=ONCE)
        query.awaitTermination()
        assert query.exception() is None, n
    assert sorted(r["order_detail_id"] for r in table.read().collect()) == ["l0", "l1", "l2"]


def test_unmatched_lines_follow_valid_deliveries(spark):
    def rows(schema, *found):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in found], schema)

    orders = rows(schemas.ORDER, _order(1, 0), _order(2, 0, "bad", "much"))
    lines = rows(schemas.DETAIL, _line(1, 1, "unreadable", price="x"), _line(2, 1, "late", price="x"), _line(3, 20, "late"),
                 _line(4, 1, "fine", price="x"), _line(5, 2, "fine"), _line(6, 1, "rejected", "bad"), _line(7, 1, "orphan", "none"))
    found = {r["order_detail_id"]: (r["reason"], r["gap_seconds"]) for r in sal.unmatched_details(orders, lines).collect()}
    assert found == {"unreadable": ("bad_price", None), "late": ("too_far", 1200), "rejected": ("order_rejected", None), "orphan": ("no_order", None)}


def test_repeated_field_names_are_no_reason_to_reject(spark):
    raw = spark.createDataFrame([(1, dt.datetime(2024, 3, 10), '{"a":1,"a":2}')], schemas.RAW_LOG)
    assert ing.log_rejects(raw).count() == 0
    assert json.loads(ing.stamp_and_route(raw).first()["value"])["a"] == 2


JOBS = [streams.log_ingest, streams.change_ingest, streams.change_ingest_with_user_updates, streams.daily_active_job, streams.daily_active_arrival_order,
        streams.dau_stream_counts, streams.order_store_job, streams.user_dimension_job, streams.coupon_alert_job, streams.sale_detail_job,
        stored.dashboard_from_feeds, stored.sales_from_changes]


def test_empty_feeds_give_empty_tables(spark, sf0001, tmp_path):
    for name in schemas.BY_TABLE:
        read_table(spark, sf0001, name).where(F.lit(False)).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in JOBS:
        assert job(spark, str(tmp_path)).collect() == [], job.__name__


def _readable(text, pattern):
    return re.fullmatch(pattern, (text or "").strip(" \t\n\r\f\v")) is not None


def test_first_load_of_sales_from_changes(spark, sf0001, tmp_path):
    images = defaultdict(dict)
    for seq, row_no, topic, text in sorted(duck_rows(sf0001, qi.CHANGE_RECORDS_SQL)):
        row, amount = json.loads(text), r"-?[0-9]+(\.[0-9]{1,2})?"
        valid = {"order_info": re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", row.get("create_time") or "") and _readable(row.get("total_amount"), amount),
                 "order_detail": _readable(row.get("order_price"), amount), "user_info": True}[topic]
        if valid and row.get("id") is not None and not (row.get("create_time") or "").startswith("0000"):
            images[topic][row["id"]] = row
    expected = {}
    for line in images["order_detail"].values():
        order = images["order_info"].get(line.get("order_id"))
        if order:
            buyer = images["user_info"].get(order.get("user_id"), {})
            expected[line["id"]] = (order["id"], order["create_time"], buyer.get("gender"), buyer.get("user_level"), decimal.Decimal(line["order_price"].strip()))
    for _ in range(2):  # a rerun gives the same table
        rows = stored.sales_from_changes(spark, sf0001, str(tmp_path)).collect()
        assert {r["order_detail_id"]: (r["order_id"], r["create_time"], r["user_gender"], r["user_level"], r["sku_price"]) for r in rows} == expected
        assert len(rows) == len(expected) > 0


def test_large_batches_are_cut_into_several_files(spark, tmp_path, monkeypatch):
    columns = [(F.col("id") if f.name == "seq" else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.EVENT]
    spark.range(60).select(*columns).write.parquet(str(tmp_path / "event_log.parquet"))
    for size, files in ((1000, 3), (5, 12)):
        monkeypatch.setattr(stored, "ROWS_PER_FILE", size)
        path = tmp_path / f"feed{size}"
        stored.cut_feed(spark, str(tmp_path), "event_log", str(path), 3)
        assert len(list(path.glob("*.parquet"))) == files
        assert sorted(r.seq for r in spark.read.parquet(str(path)).collect()) == list(range(60))
