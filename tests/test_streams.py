"""Streaming jobs: final tables equal their batch form, across batches and restarts."""

from __future__ import annotations

import json
import os

import pytest
from comparison import assert_same, duck_rows, normalize
from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.operators import activity as act
from storepulse.operators import ingest as ing
from storepulse.plans import activity as qa
from storepulse.plans import alerts as qal
from storepulse.plans import revenue as qr
from storepulse.plans import streams as st
from storepulse.sources.feeds import read_file_feed
from storepulse.sources.sinks import BatchLog
from storepulse.sources.tables import read_table
from storepulse.streaming import jobs

ONCE = {"availableNow": True}


def test_daily_active_job(spark, sf001):
    assert_same(st.daily_active_job(spark, sf001), sf001, qa.DAILY_ACTIVE_SQL)


def test_daily_active_arrival_order(spark, sf001):
    assert_same(st.daily_active_arrival_order(spark, sf001), sf001, qa.DAILY_ACTIVE_ARRIVAL_SQL)


def test_dau_stream_counts(spark, sf001):
    assert_same(st.dau_stream_counts(spark, sf001), sf001, qa.DAU_BY_DATE_SQL)


def test_order_store_job(spark, sf001):
    assert_same(st.order_store_job(spark, sf001), sf001, qr.ORDER_TABLE_SQL)


def test_coupon_alert_job(spark, sf001):
    assert_same(st.coupon_alert_job(spark, sf001), sf001, qal.COUPON_ALERTS_SQL)


def test_log_ingest_equals_batch(spark, sf001):
    got = st.log_ingest(spark, sf001)
    want = ing.stamp_and_route(read_table(spark, sf001, "raw_logs"))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_change_ingest_equals_batch(spark, sf001):
    from storepulse.plans import ingest as qi
    got = sorted((r[0], r[1], r[2], json.loads(r[3])) for r in st.change_ingest(spark, sf001).collect())
    want = sorted((r[0], r[1], r[2], json.loads(r[3])) for r in duck_rows(sf001, qi.CHANGE_RECORDS_SQL))
    assert got == want and got


def _replay(spark, sf001, name, folder, parts):
    """Split a landed table by seq into ``parts`` files, in arrival order."""
    df = read_table(spark, sf001, name)
    bounds = df.selectExpr(f"percentile_approx(seq, array({','.join(str(i / parts) for i in range(1, parts))}))").first()[0]
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("seq") <= edges[i + 1])
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed_folder(tmp_path, spark, sf001, name, parts=3):
    src = tmp_path / f"{name}_parts"
    feed = tmp_path / f"{name}_feed"
    feed.mkdir()
    paths = _replay(spark, sf001, name, str(src), parts)
    return paths, str(feed)


def _land(path, feed, i):
    for f in os.listdir(path):
        if f.endswith(".parquet"):
            os.link(os.path.join(path, f), os.path.join(feed, f"{i:03d}-{f}"))


def test_daily_active_across_batches_and_restart(spark, sf001, tmp_path):
    paths, feed = _feed_folder(tmp_path, spark, sf001, "startup_log")
    table = jobs.daily_active_table(spark, str(tmp_path / "table"))
    rejects, metrics = BatchLog(spark, str(tmp_path / "rej")), BatchLog(spark, str(tmp_path / "met"))
    ck = str(tmp_path / "ck")
    for i, p in enumerate(paths):
        _land(p, feed, i)
        stream = read_file_feed(spark, feed, schemas.STARTUP, max_files_per_trigger=1)
        q = jobs.daily_active_job(stream, table, rejects, metrics, ck, trigger=ONCE)
        q.awaitTermination()
        assert q.exception() is None
    assert_same(table.read().select(*act.DAILY_ACTIVE_COLUMNS), sf001, qa.DAILY_ACTIVE_SQL)
    m = metrics.read().collect()
    assert len(m) == len(paths)
    assert all(r["new"] <= r["in_batch"] <= r["read"] for r in m)
    (pairs,), = duck_rows(sf001, "SELECT count(*) FROM (" + qa.DAILY_ACTIVE_SQL + ")")
    assert sum(r["new"] for r in m) >= pairs


def test_dau_counts_across_batches_and_restart(spark, sf001, tmp_path):
    paths, feed = _feed_folder(tmp_path, spark, sf001, "startup_log")
    counts = jobs.dau_count_table(spark, str(tmp_path / "counts"))
    ck = str(tmp_path / "ck")
    for i, p in enumerate(paths):
        _land(p, feed, i)
        q = jobs.dau_count_job(read_file_feed(spark, feed, schemas.STARTUP, max_files_per_trigger=1), counts,
                               BatchLog(spark, str(tmp_path / "seen"), ["log_date"]), ck, ONCE)
        q.awaitTermination()
        assert q.exception() is None
    assert_same(counts.read().select("log_date", "dau"), sf001, qa.DAU_BY_DATE_SQL)


def test_coupon_alerts_across_batches_with_late_events(spark, sf001, tmp_path):
    paths, feed = _feed_folder(tmp_path, spark, sf001, "event_log", parts=3)
    alerts = jobs.alert_table(spark, str(tmp_path / "alerts"))
    history = BatchLog(spark, str(tmp_path / "events"), partition_by=["log_date"])
    rejects = BatchLog(spark, str(tmp_path / "rej"))
    for i, p in enumerate(paths):
        _land(p, feed, i)
    q = jobs.coupon_alert_job(read_file_feed(spark, feed, schemas.EVENT, max_files_per_trigger=1), history, alerts, rejects,
                              str(tmp_path / "ck"), trigger=ONCE)
    q.awaitTermination()
    assert q.exception() is None
    final = alerts.read().where("fired").drop("fired")
    assert_same(final.select("alert_id", "mid", "uids", "item_ids", "events", "ts", "alert_date"),
                sf001, qal.COUPON_ALERTS_SQL)


def _rerun_last_batch(checkpoint: str) -> None:
    """Drop the last commit marker so the next start runs that micro-batch again."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)


def _rows(df):
    return normalize(df.collect())


def test_redelivered_batch_leaves_tables_unchanged(spark, sf001, tmp_path):
    paths, feed = _feed_folder(tmp_path, spark, sf001, "startup_log", parts=2)
    for i, p in enumerate(paths):
        _land(p, feed, i)
    table = jobs.daily_active_table(spark, str(tmp_path / "table"))
    counts = jobs.dau_count_table(spark, str(tmp_path / "counts"))
    rejects, metrics = BatchLog(spark, str(tmp_path / "rej")), BatchLog(spark, str(tmp_path / "met"))
    ck_a, ck_c = str(tmp_path / "ck_a"), str(tmp_path / "ck_c")

    def run():
        qa_ = jobs.daily_active_job(read_file_feed(spark, feed, schemas.STARTUP, max_files_per_trigger=1),
                                    table, rejects, metrics, ck_a, trigger=ONCE)
        qc_ = jobs.dau_count_job(read_file_feed(spark, feed, schemas.STARTUP, max_files_per_trigger=1),
                                 counts, BatchLog(spark, str(tmp_path / "seen"), ["log_date"]), ck_c, ONCE)
        for q in (qa_, qc_):
            q.awaitTermination()
            assert q.exception() is None

    run()
    before_table, before_counts = _rows(table.read()), _rows(counts.read())
    _rerun_last_batch(ck_a)
    _rerun_last_batch(ck_c)
    run()
    assert _rows(table.read()) == before_table
    assert _rows(counts.read()) == before_counts
    assert_same(counts.read().select("log_date", "dau"), sf001, qa.DAU_BY_DATE_SQL)


def test_redelivered_alert_batch_adds_no_alert(spark, sf001, tmp_path):
    paths, feed = _feed_folder(tmp_path, spark, sf001, "event_log", parts=2)
    for i, p in enumerate(paths):
        _land(p, feed, i)
    alerts = jobs.alert_table(spark, str(tmp_path / "alerts"))
    history = BatchLog(spark, str(tmp_path / "events"), partition_by=["log_date"])
    rejects = BatchLog(spark, str(tmp_path / "rej"))
    ck = str(tmp_path / "ck")

    def run():
        q = jobs.coupon_alert_job(read_file_feed(spark, feed, schemas.EVENT, max_files_per_trigger=1),
                                  history, alerts, rejects, ck, trigger=ONCE)
        q.awaitTermination()
        assert q.exception() is None

    run()
    before = _rows(alerts.read().where("fired"))
    _rerun_last_batch(ck)
    run()
    assert _rows(alerts.read().where("fired")) == before
    assert_same(alerts.read().where("fired").select("alert_id", "mid", "uids", "item_ids", "events", "ts",
                                                    "alert_date"), sf001, qal.COUPON_ALERTS_SQL)


def test_keyed_table_retry_and_snapshot(spark, tmp_path):
    import datetime as dt
    table = jobs.daily_active_table(spark, str(tmp_path / "t"))
    schema = ("mid string, uid string, appid string, area string, os string, ch string, type string, "
              "vs string, ts long, seq long, log_date date, log_hour int")
    day = dt.date(2024, 3, 10)
    first = spark.createDataFrame([("m", "2", None, None, None, None, None, None, 50, 1, day, 0)], schema)
    better = spark.createDataFrame([("m", "1", None, None, None, None, None, None, 40, 2, day, 0)], schema)
    table.upsert(first, 0)
    table.upsert(better, 1)
    table.upsert(better, 1)  # a retried batch replaces its own folder
    rows = table.read().collect()
    assert len(rows) == 1 and rows[0]["ts"] == 40 and rows[0]["uid"] == "1"
    snap = table.snapshot(str(tmp_path / "snap"), dates=["2024-03-10"])
    assert [r["ts"] for r in snap.collect()] == [40]


def test_two_batches_of_hand_made_startups(spark, tmp_path):
    import datetime as dt

    def ms(day, hh, mm):
        t = dt.datetime(2024, 1, day, hh, mm, tzinfo=dt.timezone(dt.timedelta(hours=8)))
        return int(t.timestamp() * 1000)

    arrived = dt.datetime(2024, 1, 2, 12, 0)
    first = [(1, "a", ms(1, 23, 59)), (2, "a", ms(2, 9, 30)), (3, "a", ms(2, 9, 5)), (4, "b", ms(2, 0, 0))]
    second = [(5, "a", ms(2, 8, 59)), (6, "c", ms(2, 10, 0))]
    feed = tmp_path / "feed"
    for i, rows in enumerate((first, second)):
        df = spark.createDataFrame(
            [(seq, arrived, mid, "u", "app", "n", "ios", "store", "startup", "1", ts) for seq, mid, ts in rows],
            schemas.STARTUP)
        df.coalesce(1).write.parquet(str(feed / f"b{i}"))
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(2):
        _land(str(feed / f"b{i}"), str(landing), i)

    hours = {}
    for mode in ("earliest", "arrival"):
        table = jobs.daily_active_table(spark, str(tmp_path / f"t_{mode}"), mode)
        q = jobs.daily_active_job(read_file_feed(spark, str(landing), schemas.STARTUP, max_files_per_trigger=1),
                                  table, BatchLog(spark, str(tmp_path / f"r_{mode}")),
                                  BatchLog(spark, str(tmp_path / f"m_{mode}")), str(tmp_path / f"ck_{mode}"),
                                  mode=mode, trigger=ONCE)
        q.awaitTermination()
        assert q.exception() is None
        day2 = table.read().where(F.col("log_date") == dt.date(2024, 1, 2)).collect()
        hours[mode] = sorted(r["log_hour"] for r in day2)
    assert hours == {"earliest": [0, 8, 10], "arrival": [0, 9, 10]}


def test_dau_counts_over_several_batches(spark, sf001, tmp_path):
    paths, feed = _feed_folder(tmp_path, spark, sf001, "startup_log", parts=2)
    for i, p in enumerate(paths):
        _land(p, feed, i)
    counts = jobs.dau_count_table(spark, str(tmp_path / "counts"))
    q = jobs.dau_count_job(read_file_feed(spark, feed, schemas.STARTUP, max_files_per_trigger=1), counts,
                           BatchLog(spark, str(tmp_path / "seen"), ["log_date"]), str(tmp_path / "ck"), ONCE)
    q.awaitTermination()
    assert q.exception() is None
    assert_same(counts.read().select("log_date", "dau"), sf001, qa.DAU_BY_DATE_SQL)


def test_dau_counts_include_very_late_startups(spark, tmp_path):
    import datetime as dt

    def ms(day):
        return int(dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone(dt.timedelta(hours=8))).timestamp() * 1000)

    arrived = dt.datetime(2024, 1, 10, 12)
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, rows in enumerate(([(1, "a", ms(10)), (2, "b", ms(10))], [(3, "c", ms(1)), (4, "d", ms(10))])):
        df = spark.createDataFrame([(seq, arrived, mid, "u", None, None, None, None, "startup", None, ts)
                                    for seq, mid, ts in rows], schemas.STARTUP)
        df.coalesce(1).write.parquet(str(tmp_path / f"b{i}"))
        _land(str(tmp_path / f"b{i}"), str(landing), i)
    counts = jobs.dau_count_table(spark, str(tmp_path / "counts"))
    q = jobs.dau_count_job(read_file_feed(spark, str(landing), schemas.STARTUP, max_files_per_trigger=1),
                           counts, BatchLog(spark, str(tmp_path / "seen"), ["log_date"]), str(tmp_path / "ck"), ONCE)
    q.awaitTermination()
    assert q.exception() is None
    got = {r["log_date"]: r["dau"] for r in counts.read().collect()}
    assert got == {dt.date(2024, 1, 10): 3, dt.date(2024, 1, 1): 1}


def test_alert_job_survives_a_first_batch_without_good_events(spark, tmp_path):
    import datetime as dt

    arrived, start = dt.datetime(2024, 1, 2, 12), 1_704_168_000_000
    names = schemas.EVENT.fieldNames()
    landing = tmp_path / "landing"
    landing.mkdir()
    bad = [dict(seq=1, arrival_ts=arrived, mid=None, uid="a", evid="coupon", ts=start)]
    good = [dict(seq=i, arrival_ts=arrived, mid="m", uid=f"u{i}", evid="coupon", ts=start + i) for i in (2, 3, 4)]
    for i, rows in enumerate((bad, good)):
        df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.EVENT)
        df.coalesce(1).write.parquet(str(tmp_path / f"b{i}"))
        _land(str(tmp_path / f"b{i}"), str(landing), i)
    alerts = jobs.alert_table(spark, str(tmp_path / "alerts"))
    q = jobs.coupon_alert_job(read_file_feed(spark, str(landing), schemas.EVENT, max_files_per_trigger=1),
                              BatchLog(spark, str(tmp_path / "events"), ["log_date"]), alerts,
                              BatchLog(spark, str(tmp_path / "rejects")), str(tmp_path / "ck"), trigger=ONCE)
    q.awaitTermination()
    assert q.exception() is None
    assert {r["mid"] for r in alerts.read().where("fired").collect()} == {"m"}


@pytest.mark.parametrize("keep_days", [0, 3, 1000])
def test_bounded_counts_take_startups_of_any_age_once(spark, tmp_path, keep_days):
    import datetime as dt

    def ms(day):
        return int(dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone(dt.timedelta(hours=8))).timestamp() * 1000)

    # Days and devices of each batch: old days come back after newer ones, with known and with new devices.
    batches = [[(10, "a"), (2, "a"), (10, "b"), (10, "a")], [(20, "a"), (20, "b"), (19, "c")],
               [(2, "a"), (2, "c"), (10, "b"), (10, "c"), (20, "a"), (None, "a"), (20, None)], [(2, "c"), (10, "a"), (21, "a")]]
    arrived, landing = dt.datetime(2024, 1, 22), tmp_path / "landing"
    landing.mkdir()
    for i, rows in enumerate(batches):
        df = spark.createDataFrame([(10 * i + k, arrived, mid, "u", None, None, None, None, "startup", None, day and ms(day))
                                    for k, (day, mid) in enumerate(rows)], schemas.STARTUP)
        df.coalesce(1).write.parquet(str(tmp_path / f"b{i}"))
        _land(str(tmp_path / f"b{i}"), str(landing), i)
    counts, checkpoint = jobs.dau_count_table(spark, str(tmp_path / "counts")), str(tmp_path / "ck")
    for redelivered in (False, True):
        if redelivered:
            _rerun_last_batch(checkpoint)
        q = jobs.bounded_dau_count_job(read_file_feed(spark, str(landing), schemas.STARTUP, max_files_per_trigger=1), counts,
                                       BatchLog(spark, str(tmp_path / "seen"), ["log_date"]), checkpoint, keep_days, ONCE)
        st.finish(q)
        expected = {(day, mid) for rows in batches for day, mid in rows if day and mid}
        assert {r["log_date"].day: r["dau"] for r in counts.read().collect()} == {
            day: sum(d == day for d, _ in expected) for day, _ in expected}
    # The state holds no day further back than asked for.
    state = spark.read.format("statestore").load(checkpoint).select(F.explode("value.groupState.days").alias("day"), "value.groupState.latest")
    assert state.where(F.col("day") < F.col("latest") - keep_days).count() == 0 < state.count()


def test_redelivered_late_click_still_withdraws_its_alerts(spark, tmp_path):
    import datetime as dt

    arrived, start = dt.datetime(2024, 1, 2, 12), 1_704_168_000_000
    names = schemas.EVENT.fieldNames()
    landing = tmp_path / "landing"
    landing.mkdir()
    coupons = [dict(seq=i, mid=mid, uid=f"u{i % 3}", evid="coupon", ts=start + i) for i, mid in enumerate(["m"] * 3 + ["n"] * 3)]
    # A late click withdraws the alerts of one device; another device gets its first ones.
    later = [dict(seq=6, mid="m", uid="u0", evid="clickItem", ts=start + 9)] + [
        dict(seq=i, mid="o", uid=f"u{i}", evid="coupon", ts=start + i) for i in (7, 8, 9)]
    for i, rows in enumerate((coupons, later)):
        df = spark.createDataFrame([tuple((r | {"arrival_ts": arrived}).get(n) for n in names) for r in rows], schemas.EVENT)
        df.coalesce(1).write.parquet(str(tmp_path / f"b{i}"))
        _land(str(tmp_path / f"b{i}"), str(landing), i)
    alerts = jobs.alert_table(spark, str(tmp_path / "alerts"))
    ck = str(tmp_path / "ck")

    def run():
        q = jobs.coupon_alert_job(read_file_feed(spark, str(landing), schemas.EVENT, max_files_per_trigger=1),
                                  BatchLog(spark, str(tmp_path / "events"), ["log_date"]), alerts,
                                  BatchLog(spark, str(tmp_path / "rejects")), ck, trigger=ONCE)
        q.awaitTermination()
        assert q.exception() is None
        return {r["mid"] for r in alerts.read().where("fired").collect()}

    assert run() == {"n", "o"}
    _rerun_last_batch(ck)
    assert run() == {"n", "o"}
