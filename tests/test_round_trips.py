"""Round trips: stamped logs and flattened changes decode back to typed rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storepulse import schemas
from storepulse.functions.json import encode, hour_map, json_field
from storepulse.operators import ingest as ing
from storepulse.operators.reports import hourly_maps
from storepulse.plans import reports
from storepulse.sources.tables import read_table, scan_day


def test_stamped_event_logs_decode_to_event_rows(spark, sf001):
    stamped = (ing.stamp_and_route(read_table(spark, sf001, "raw_logs"))
               .withColumnRenamed("ts", "stamp_ts"))
    events = ing.decode_records(stamped.where("topic = 'event'"), schemas.EVENT)
    assert events.where(F.col("reason").isNotNull()).count() == 0
    wrong = events.where(F.col("type").isNull() | (F.col("type") != "event"))
    assert wrong.count() == 0
    # The decoded time is the receive time the log was stamped with.
    assert events.where(~F.col("ts").eqNullSafe(F.col("stamp_ts"))).count() == 0
    assert events.count() == stamped.where("topic = 'event'").count() > 0


def test_quoted_and_bare_numbers_both_decode(spark):
    # Made-up order records for the test; the last one is deliberately truncated.
    rows = spark.createDataFrame([('{"id":"1","total_amount":"349.0"}',), ('{"id":2,"total_amount":37}',),
                                  ('{"id":"3"',)], "value string")
    out = {r["id"]: r for r in ing.decode_records(rows, schemas.ORDER).collect()}
    assert out["1"]["total_amount"] == "349.0" and out["2"]["total_amount"] == "37"
    assert [r["reason"] for r in ing.decode_records(rows, schemas.ORDER).collect()].count("not_object") == 1


def test_flattened_changes_decode_to_user_rows(spark, sf001):
    records = ing.change_records(read_table(spark, sf001, "db_changes"))
    users = ing.decode_records(records.where("topic = 'user_info'"), schemas.USER)
    assert users.count() > 0
    assert users.where(F.col("id").isNull()).count() == 0


def test_json_helpers(spark):
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    row = df.select(encode("k", "v").alias("j")).first()
    assert row["j"] == '{"k":"a","v":1}'
    assert df.select(json_field(encode("k", "v"), "k")).first()[0] == "a"
    hours = spark.createDataFrame([("x", 0, 3), ("x", 13, 5)], "g string, h int, n int")
    m = hours.groupBy("g").agg(hour_map("h", "n").alias("m")).first()["m"]
    assert m == {"0": 3, "13": 5}


def test_hourly_maps_and_scan_day(spark, sf001, tmp_path):
    maps = {(r["metric"], r["day"]): r["hours"] for r in hourly_maps(reports.hourly_compare(spark, sf001)).collect()}
    assert sum(maps[("dau", "today")].values()) > 0
    table = reports.daily_totals_all_dates(spark, sf001)
    path = str(tmp_path / "totals")
    table.write.partitionBy("log_date").parquet(path)
    one = scan_day(spark, path, "log_date", "2024-03-10")
    assert [r["log_date"] for r in one.collect()] == [dt.date(2024, 3, 10)]
    assert scan_day(spark, path, "log_date", "2024-03-10", earlier=True).count() == 7
