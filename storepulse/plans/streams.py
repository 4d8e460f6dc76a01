"""The streaming jobs run to completion over the landed feeds.

Each function starts a job on a landed table read as a stream
(``availableNow``: everything present, then stop), writes its tables in a new
folder under the session's checkpoint root, and returns the job's final
table. A live deployment calls the same ``storepulse.streaming.jobs``
functions with a Kafka or file feed and the default 10-second trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storepulse import schemas
from storepulse.operators import activity as act
from storepulse.operators import alerts as al
from storepulse.operators import ingest as ing
from storepulse.operators import revenue as rev
from storepulse.operators import sales as sal
from storepulse.operators.activity import DAILY_ACTIVE_COLUMNS
from storepulse.session import run_folder
from storepulse.sources.feeds import read_landed_stream
from storepulse.sources.sinks import BatchLog
from storepulse.sources.tables import db_changes, event_log, order_detail, order_info, raw_logs, startup_log, user_info
from storepulse.streaming import jobs

AVAILABLE_NOW = {"availableNow": True}


def finish(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise err


def feed(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    return read_landed_stream(spark, data_dir, name, schemas.BY_TABLE[name], files_per_batch)


def stored_or_empty(rows: DataFrame | None, in_batch: Callable[[], DataFrame]) -> DataFrame:
    """What a job has stored; if that is nothing, no rows with the columns of the same table made in batch."""
    return in_batch().limit(0) if rows is None else rows


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamped and routed app logs, after archiving them per local date."""
    root = run_folder(spark, "log_ingest")
    feeds = BatchLog(spark, f"{root}/feeds", partition_by=["topic"])
    archive = BatchLog(spark, f"{root}/archive", partition_by=["log_date"], fmt="text")
    rejects = BatchLog(spark, f"{root}/rejects")
    finish(jobs.log_ingest_job(feed(spark, data_dir, "raw_logs"), feeds, archive, rejects,
                                f"{root}/checkpoint", AVAILABLE_NOW))
    stored = stored_or_empty(feeds.read(), lambda: ing.stamp_and_route(raw_logs(spark, data_dir)))
    return stored.select("log_id", "topic", "ts", "log_date", "value")


def change_ingest(spark: SparkSession, data_dir: str, user_updates: bool = False) -> DataFrame:
    """Flattened row changes per topic from the database change feed."""
    root = run_folder(spark, "change_ingest")
    feeds = BatchLog(spark, f"{root}/feeds", partition_by=["topic"])
    finish(jobs.change_ingest_job(feed(spark, data_dir, "db_changes"), feeds, f"{root}/checkpoint",
                                   user_updates, AVAILABLE_NOW))
    stored = stored_or_empty(feeds.read(), lambda: ing.change_records(db_changes(spark, data_dir)))
    out = stored.select("seq", "row_no", "topic", "operation", "value")
    return out if user_updates else out.drop("operation")


def change_ingest_with_user_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change routing job with user updates kept."""
    return change_ingest(spark, data_dir, user_updates=True)


def _daily_active(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    root = run_folder(spark, f"daily_active_{mode}")
    table = jobs.daily_active_table(spark, f"{root}/table", mode)
    finish(jobs.daily_active_job(feed(spark, data_dir, "startup_log"), table,
                                  BatchLog(spark, f"{root}/rejects"), BatchLog(spark, f"{root}/metrics"),
                                  f"{root}/checkpoint", mode, AVAILABLE_NOW))
    pick = act.first_startups if mode == "earliest" else act.first_arrivals
    return stored_or_empty(table.read(), lambda: pick(act.startups(startup_log(spark, data_dir))))


def daily_active_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily active table as the streaming job leaves it."""
    return _daily_active(spark, data_dir, "earliest").select(*DAILY_ACTIVE_COLUMNS)


def daily_active_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily active table under the first-to-arrive rule."""
    cols = [c for c in DAILY_ACTIVE_COLUMNS if c not in ("log_date", "log_hour")] + ["seq", "log_date", "log_hour"]
    return _daily_active(spark, data_dir, "arrival").select(*cols)


def _dau_counts(spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery], **options) -> DataFrame:
    root = run_folder(spark, "dau_counts")
    counts = jobs.dau_count_table(spark, f"{root}/counts")
    seen = BatchLog(spark, f"{root}/seen", partition_by=["log_date"])
    finish(job(feed(spark, data_dir, "startup_log"), counts, seen, f"{root}/checkpoint", trigger=AVAILABLE_NOW, **options))
    stored = stored_or_empty(counts.read(), lambda: act.startups(startup_log(spark, data_dir)).groupBy("log_date").agg(F.count("*").alias("dau")))
    return stored.select("log_date", F.col("dau").cast("long").alias("dau"))


def dau_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices per date, as the streaming count table holds them."""
    return _dau_counts(spark, data_dir, jobs.dau_count_job)


def dau_counts_bounded(spark: SparkSession, data_dir: str, keep_days: int = 3) -> DataFrame:
    """Active devices per date, from a stream that remembers ``keep_days`` days and looks older ones up."""
    return _dau_counts(spark, data_dir, jobs.bounded_dau_count_job, keep_days=keep_days)


def order_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned order table as the streaming job leaves it."""
    root = run_folder(spark, "order_store")
    table = jobs.order_table(spark, f"{root}/table")
    finish(jobs.order_store_job(feed(spark, data_dir, "order_info"), table,
                                 BatchLog(spark, f"{root}/rejects"), f"{root}/checkpoint", AVAILABLE_NOW))
    return stored_or_empty(table.read(), lambda: rev.order_table(order_info(spark, data_dir))).select(*rev.ORDER_TABLE_COLUMNS)


def user_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension as the streaming job leaves it."""
    root = run_folder(spark, "user_dimension")
    table = jobs.user_table(spark, f"{root}/table")
    finish(jobs.user_dimension_job(feed(spark, data_dir, "user_info"), table, f"{root}/checkpoint",
                                    AVAILABLE_NOW))
    return stored_or_empty(table.read(), lambda: sal.user_dimension(user_info(spark, data_dir))).select(*sal.USER_COLUMNS, "seq")


def coupon_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coupon alert table as the streaming job leaves it."""
    root = run_folder(spark, "coupon_alerts")
    alerts = jobs.alert_table(spark, f"{root}/alerts")
    history = BatchLog(spark, f"{root}/events", partition_by=["log_date"])
    finish(jobs.coupon_alert_job(feed(spark, data_dir, "event_log"), history, alerts,
                                  BatchLog(spark, f"{root}/rejects"), f"{root}/checkpoint",
                                  trigger=AVAILABLE_NOW))
    stored = stored_or_empty(alerts.read(), lambda: al.coupon_alerts(event_log(spark, data_dir)).withColumn("fired", F.lit(True)))
    return stored.where("fired").select("alert_id", "mid", "uids", "item_ids", "events", "ts", "alert_date")


def sale_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale table as the streaming join leaves it, with buyers from the stored user dimension."""
    root = run_folder(spark, "sale_detail")
    users, table = jobs.user_table(spark, f"{root}/users"), jobs.sale_table(spark, f"{root}/table")
    finish(jobs.user_dimension_job(feed(spark, data_dir, "user_info"), users, f"{root}/users_checkpoint", AVAILABLE_NOW))
    orders, lines = (BatchLog(spark, f"{root}/{name}", ["arrival_date"]) for name in ("orders", "lines"))
    finish(jobs.sale_detail_job(
        feed(spark, data_dir, "order_info"), feed(spark, data_dir, "order_detail"), users.read, table,
        orders, lines, BatchLog(spark, f"{root}/line_rejects"), f"{root}/checkpoint", trigger=AVAILABLE_NOW))
    in_batch = lambda: sal.sale_details(order_info(spark, data_dir), order_detail(spark, data_dir), user_info(spark, data_dir))
    return stored_or_empty(table.read(), in_batch).select(*sal.SALE_COLUMNS)
