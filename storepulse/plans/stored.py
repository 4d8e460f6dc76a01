"""The stored tables in use: the dashboard that is served from them, and their maintenance.

Both run the live jobs over landed feeds (everything present, then stop) and
leave their tables in a new folder under the session's checkpoint root.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse import schemas
from storepulse.functions.clock import arrival_millis, local_date
from storepulse.operators import activity as act
from storepulse.operators import reports as rep
from storepulse.operators import revenue as rev
from storepulse.operators import sales as sal
from storepulse.operators.ingest import STARTUP_TOPIC, change_records, decode_records
from storepulse.plans.backfills import overwrite_partitions
from storepulse.plans.streams import AVAILABLE_NOW, feed, finish, stored_or_empty
from storepulse.session import run_folder
from storepulse.sources.feeds import read_file_feed
from storepulse.sources.sinks import BatchLog, KeyedTable
from storepulse.sources.tables import db_changes, order_info, read_table, startup_log
from storepulse.streaming import jobs

STARTUP_RECORD = T.StructType([f for f in schemas.STARTUP.fields if f.name not in ("seq", "arrival_ts")])
ORDER_RECORD = T.StructType([f for f in schemas.ORDER.fields if f.name not in ("seq", "arrival_ts")])
#: What a message has beside its topic and text: its place in the feed that it came from.
MESSAGE = "topic string, value string"
#: Rows in a file of a feed that is cut into batches, so that several tasks read a large batch.
ROWS_PER_FILE = 250_000


def dashboard_jobs(spark: SparkSession, raw_logs: DataFrame, changes: DataFrame, root: str) -> tuple[KeyedTable, KeyedTable]:
    """Run raw logs and database changes through to the tables that the dashboard reads; return these.

    Both streams are routed and published as messages of topic and text. The startup
    and order topics are read back as typed records; what can't be decoded is kept
    apart with the reason. Called again with the same ``root``, every job goes on from
    its checkpoint, and a batch that is delivered again changes nothing.
    """
    logs, rows = (BatchLog(spark, f"{root}/{name}", ["topic"]) for name in ("log_messages", "change_messages"))
    finish(
        jobs.log_ingest_job(raw_logs, logs, BatchLog(spark, f"{root}/archive", ["log_date"], "text"),
                            BatchLog(spark, f"{root}/log_rejects"), f"{root}/ck/logs", AVAILABLE_NOW),
        jobs.change_ingest_job(changes, rows, f"{root}/ck/changes", trigger=AVAILABLE_NOW))

    def records(messages: BatchLog, topic: str, place: str, schema: T.StructType) -> DataFrame:
        sent = read_file_feed(spark, messages.path, T.DataType.fromDDL(f"{place}, {MESSAGE}"))
        return decode_records(sent.where(F.col("topic") == topic).drop("topic"), schema)

    startups = records(logs, STARTUP_TOPIC, "log_id long", STARTUP_RECORD).withColumnRenamed("log_id", "seq")
    orders = records(rows, "order_info", "seq long, row_no int", ORDER_RECORD)
    active = jobs.daily_active_table(spark, f"{root}/active")
    order_table = jobs.order_table(spark, f"{root}/orders", ["seq", "row_no"])
    finish(
        jobs.quarantine_job(startups, BatchLog(spark, f"{root}/startup_rejects"), f"{root}/ck/startup_rejects", "startup_rejects", AVAILABLE_NOW),
        jobs.quarantine_job(orders, BatchLog(spark, f"{root}/order_record_rejects"), f"{root}/ck/order_rejects", "order_rejects", AVAILABLE_NOW),
        jobs.daily_active_job(startups.where("reason IS NULL").drop("reason"), active, BatchLog(spark, f"{root}/unusable_startups"),
                              BatchLog(spark, f"{root}/metrics"), f"{root}/ck/active", trigger=AVAILABLE_NOW),
        jobs.order_store_job(orders.where("reason IS NULL").drop("reason"), order_table, BatchLog(spark, f"{root}/unusable_orders"),
                             f"{root}/ck/orders", AVAILABLE_NOW))
    return active, order_table


def dashboard_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and hour maps of every date, from raw app logs and database changes by way of the stored tables."""
    active, orders = dashboard_jobs(spark, feed(spark, data_dir, "raw_logs"), feed(spark, data_dir, "db_changes"), run_folder(spark, "dashboard"))
    return rep.dashboard(
        stored_or_empty(active.read(), lambda: act.first_startups(act.startups(startup_log(spark, data_dir)))),
        stored_or_empty(orders.read(), lambda: rev.order_table(order_info(spark, data_dir))))


def cut_feed(spark: SparkSession, data_dir: str, name: str, path: str, batches: int) -> DataFrame:
    """A landed table as a stream of several batches, by way of files in ``path``; a longer one has more files in each batch."""
    rows = read_table(spark, data_dir, name)
    files = max(1, math.ceil(rows.count() / (batches * ROWS_PER_FILE)))
    rows.repartitionByRange(batches * files, "seq").write.mode("overwrite").parquet(path)
    return read_file_feed(spark, path, schemas.BY_TABLE[name], max_files_per_trigger=files)


def fill_tables(spark: SparkSession, data_dir: str, root: str, batches: int = 3) -> dict[str, KeyedTable]:
    """The tables of the four live jobs, each filled from its whole feed in several batches."""
    def cut(name: str) -> DataFrame:
        return cut_feed(spark, data_dir, name, f"{root}/feeds/{name}", batches)

    def log(name: str, *parts: str) -> BatchLog:
        return BatchLog(spark, f"{root}/{name}", parts)

    tables = {
        "daily_active": jobs.daily_active_table(spark, f"{root}/daily_active"),
        "orders": jobs.order_table(spark, f"{root}/orders"),
        "sales": jobs.sale_table(spark, f"{root}/sales"),
        "alerts": jobs.alert_table(spark, f"{root}/alerts"),
    }
    users, orders = jobs.user_table(spark, f"{root}/users"), cut("order_info")
    finish(
        jobs.user_dimension_job(cut("user_info"), users, f"{root}/ck/users", AVAILABLE_NOW),
        jobs.daily_active_job(cut("startup_log"), tables["daily_active"], log("startup_rejects"), log("metrics"), f"{root}/ck/active", trigger=AVAILABLE_NOW),
        jobs.order_store_job(orders, tables["orders"], log("order_rejects"), f"{root}/ck/orders", AVAILABLE_NOW))
    finish(
        jobs.sale_detail_job(orders, cut("order_detail"), users.read, tables["sales"], log("order_history", "arrival_date"),
                             log("line_history", "arrival_date"), log("line_rejects"), f"{root}/ck/sales", trigger=AVAILABLE_NOW),
        jobs.coupon_alert_job(cut("event_log"), log("events", "log_date"), tables["alerts"], log("event_rejects"), f"{root}/ck/alerts", trigger=AVAILABLE_NOW))
    return tables


def compact_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored for each date of the live tables once they were compacted."""
    counts = [spark.createDataFrame([], "table_name string, partition_date date, row_count bigint")]
    for name, table in fill_tables(spark, data_dir, run_folder(spark, "compaction")).items():
        table.compact()
        rows = table.raw()
        if rows is not None:
            counts.append(rows.groupBy(F.lit(name).alias("table_name"), F.col(table.partition_by).alias("partition_date")).agg(F.count("*").alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


def daily_active_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the daily active job reports of each batch when the startups of one arrival date at a time are replayed."""
    root, log = run_folder(spark, "batch_metrics"), startup_log(spark, data_dir)
    landed = log.withColumn("arrival_date", local_date(arrival_millis("arrival_ts")))
    landed.hint("rebalance", F.col("arrival_date")).write.partitionBy("arrival_date").parquet(f"{root}/landed")
    landed = spark.read.parquet(f"{root}/landed")
    table, metrics = jobs.daily_active_table(spark, f"{root}/table"), BatchLog(spark, f"{root}/metrics")
    for day, in landed.select("arrival_date").distinct().orderBy("arrival_date").collect():  # a row for each date
        landed.where(F.col("arrival_date") == F.lit(day)).select(*log.columns).write.mode("append").parquet(f"{root}/feed")
        finish(jobs.daily_active_job(read_file_feed(spark, f"{root}/feed", schemas.STARTUP), table, BatchLog(spark, f"{root}/rejects"),
                                     metrics, f"{root}/checkpoint", trigger=AVAILABLE_NOW))
    stored = stored_or_empty(metrics.read(), lambda: spark.createDataFrame([], "last_arrival timestamp, read long, in_batch long, new long"))
    return stored.select(local_date(arrival_millis("last_arrival")).alias("batch_date"), "read", "in_batch", F.col("new").alias("changed"))


DAILY_ACTIVE_BATCH_METRICS_SQL = """
WITH r AS (SELECT *, DATE '1970-01-01' + CAST((epoch_ms(arrival_ts) + 28800000) // 86400000 AS INTEGER) AS b,
                  DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) AS d FROM startup_log),
f AS (SELECT b, d, mid, ts, uid, seq, row_number() OVER (PARTITION BY b, d, mid ORDER BY ts, uid NULLS LAST, seq) AS rn
      FROM r WHERE mid IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT b, row_number() OVER (PARTITION BY d, mid ORDER BY ts, uid NULLS LAST, seq, b) AS best_of_all,
             d, mid, ts, uid, seq FROM f WHERE rn = 1),
c AS (SELECT x.b, count(*) AS n FROM g x WHERE NOT EXISTS (
        SELECT 1 FROM g y WHERE y.d = x.d AND y.mid = x.mid AND y.b < x.b AND y.best_of_all < x.best_of_all) GROUP BY x.b),
i AS (SELECT b, count(*) AS n FROM g GROUP BY b),
n AS (SELECT b, count(*) AS n FROM r GROUP BY b)
SELECT n.b AS batch_date, n.n AS read, coalesce(i.n, 0) AS in_batch, coalesce(c.n, 0) AS changed
FROM n LEFT JOIN i ON i.b = n.b LEFT JOIN c ON c.b = n.b
"""


def sales_from_changes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """First load of the sale table from the change feed alone: routed, decoded, joined and stored in one run.

    Of several valid images with one id the latest change counts, whenever it
    arrived. Unreadable orders and lines are kept beside the table with the reason.
    A rerun into the same ``root`` gives the same table.
    """
    root = root or run_folder(spark, "sales_from_changes")
    change_records(db_changes(spark, data_dir)).write.mode("overwrite").partitionBy("topic").parquet(f"{root}/messages")
    messages = spark.read.schema(f"seq long, row_no int, {MESSAGE}").parquet(f"{root}/messages")

    def images(topic: str) -> DataFrame:
        feed_schema = schemas.BY_TABLE[topic]
        record = T.StructType([f for f in feed_schema.fields if f.name not in ("seq", "arrival_ts")])
        rows = decode_records(messages.where(F.col("topic") == topic).drop("topic"), record).where("reason IS NULL AND id IS NOT NULL")
        return rows.withColumn("seq", F.struct("seq", "row_no")).withColumn("arrival_ts", F.lit(None).cast("timestamp")).drop("row_no", "reason")

    orders, lines = images("order_info"), images("order_detail")
    rev.order_rejects(orders).write.mode("overwrite").parquet(f"{root}/order_rejects")
    sal.line_rejects(lines).write.mode("overwrite").parquet(f"{root}/line_rejects")
    rows = sal.sale_details(orders, lines, images("user_info"), tolerance_s=None)
    dates = rev.valid_order_deliveries(orders).select("create_date")
    return stored_or_empty(overwrite_partitions(rows, f"{root}/sales", "dt", dates) if not rows.isEmpty() else None, lambda: rows)
