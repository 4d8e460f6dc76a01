"""Device activity: daily active devices, first startups and new devices.

A device is active on a local date when it has a startup with a device id and
a time on that date. Devices are counted, not users: a shared kiosk used by
hundreds of accounts counts once.

All per-device work is written as aggregations (``min`` of a struct) rather
than window functions, so each task reduces its rows per key before the
shuffle; a device holding a large share of all rows costs one partial row per
task, not one shuffle row per startup.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.clock import (
    HOUR_MS,
    LOCAL_OFFSET_HOURS,
    arrival_millis,
    local_date,
    local_day_bounds,
    local_hour,
)
from storepulse.schemas import STARTUP_FIELDS

DAILY_ACTIVE_COLUMNS = STARTUP_FIELDS + ["ts", "log_date", "log_hour"]


def startups(log: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Startups with a device and a time, dated by local date and hour."""
    return (log.where(F.col("mid").isNotNull() & F.col("ts").isNotNull())
            .withColumn("log_date", local_date("ts", offset_hours))
            .withColumn("log_hour", local_hour("ts", offset_hours)))


def on_day(log: DataFrame, day: str | _dt.date, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Startups of one local date, as a plain range on ``ts`` the scan can use."""
    start, end = local_day_bounds(day, offset_hours)
    return log.where((F.col("ts") >= start) & (F.col("ts") < end))


def before_day(log: DataFrame, day: str | _dt.date, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    start, _ = local_day_bounds(day, offset_hours)
    return log.where(F.col("ts") < start)


def up_to_day(log: DataFrame, day: str | _dt.date, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    _, end = local_day_bounds(day, offset_hours)
    return log.where(F.col("ts") < end)


def _earliest_key() -> list[Column]:
    # Earliest time, then the smallest user id as text with nulls last, then
    # the smallest sequence number.
    return [F.col("ts"), F.col("uid").isNull(), F.col("uid"), F.col("seq")]


def _pick_min(df: DataFrame, keys: list[str], order: list[Column], fields: list[str]) -> DataFrame:
    """One whole row per key: the row with the smallest ``order``."""
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(f).alias(f) for f in fields])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{f}").alias(f) for f in fields])


def first_startups(starts: DataFrame) -> DataFrame:
    """The daily active table: per (log_date, mid) the earliest startup, whole.

    Ties on time go to the smallest user id (nulls last), then the smallest
    ``seq``, so reruns and streams keep the same row.
    """
    fields = [f for f in STARTUP_FIELDS if f != "mid"] + ["ts", "log_hour"]
    picked = _pick_min(starts, ["log_date", "mid"], _earliest_key(), fields)
    return picked.select(*DAILY_ACTIVE_COLUMNS)


def first_arrivals(starts: DataFrame) -> DataFrame:
    """Per (log_date, mid) the first startup to arrive (smallest ``seq``)."""
    fields = [f for f in STARTUP_FIELDS if f != "mid"] + ["ts", "seq", "log_hour"]
    picked = _pick_min(starts, ["log_date", "mid"], [F.col("seq")], fields)
    return picked.select(*STARTUP_FIELDS, "ts", "seq", "log_date", "log_hour")


def dau_total(starts: DataFrame, day: str) -> DataFrame:
    """Distinct devices with a startup on ``day``; 0 when none."""
    return (on_day(starts, day)
            .agg(F.count_distinct("mid").alias("dau"))
            .select(F.lit(day).cast("date").alias("log_date"), "dau"))


def device_first_ts(starts: DataFrame) -> DataFrame:
    """Per (log_date, mid) the smallest ``ts``."""
    return starts.groupBy("log_date", "mid").agg(F.min("ts").alias("first_ts"))


def dau_hourly(starts: DataFrame, day: str) -> DataFrame:
    """Devices of ``day`` counted by the local hour of their first startup."""
    firsts = on_day(starts, day).groupBy("mid").agg(F.min("ts").alias("first_ts"))
    return (firsts.groupBy(local_hour("first_ts").alias("log_hour"))
            .agg(F.count("*").alias("devices")))


def new_devices(starts: DataFrame, day: str) -> DataFrame:
    """Devices active on ``day`` and on no earlier date, with their first ``ts``.

    A device's first startup up to the end of ``day`` falls on ``day`` exactly
    when it has none before; one aggregation answers both tests.
    """
    start, _ = local_day_bounds(day)
    firsts = up_to_day(starts, day).groupBy("mid").agg(F.min("ts").alias("first_ts"))
    return firsts.where(F.col("first_ts") >= start)


def new_device_count(starts: DataFrame, day: str) -> DataFrame:
    return (new_devices(starts, day).agg(F.count("*").alias("new_mid"))
            .select(F.lit(day).cast("date").alias("log_date"), "new_mid"))


def new_devices_per_day(starts: DataFrame) -> DataFrame:
    """For every date, the devices whose first ever startup falls on it."""
    firsts = starts.groupBy("mid").agg(F.min("ts").alias("first_ts"))
    return (firsts.groupBy(local_date("first_ts").alias("first_date"))
            .agg(F.count("*").alias("devices")))


def device_first_seen(starts: DataFrame) -> DataFrame:
    """Per device: first time, its date, the user of that startup, active days.

    The first level reduces every device to one row per active date, so a
    device with millions of startups enters the second shuffle a few dozen
    times.
    """
    first_of_day = starts.groupBy("mid", "log_date").agg(
        F.min(F.struct(F.col("ts").alias("ts"), F.col("uid").isNull().alias("nu"),
                       F.col("uid").alias("uid"))).alias("f"))
    per_device = first_of_day.groupBy("mid").agg(
        F.min("f").alias("f"), F.count("*").alias("active_days"))
    return per_device.select(
        "mid", F.col("f.ts").alias("first_ts"), local_date("f.ts").alias("first_date"),
        F.col("f.uid").alias("first_uid"), "active_days")


def unseen_devices(starts: DataFrame, cutoff_ms: int) -> DataFrame:
    """Startups arriving at or after ``cutoff_ms`` whose (date, device) is not recorded.

    Recorded pairs are those of startups that arrived earlier. Copies of a
    startup (same ``seq``) count once; several new startups of one pair all
    stay.
    """
    arrival = arrival_millis("arrival_ts")
    recorded = (starts.where(arrival < cutoff_ms)
                .select("log_date", "mid").distinct())
    batch = (starts.where(arrival >= cutoff_ms)
             .select("seq", "mid", "log_date", "ts").dropDuplicates(["seq"]))
    return batch.join(recorded, ["log_date", "mid"], "left_anti").select("seq", "mid", "log_date", "ts")


def stage_counts(log: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Rows per arrival hour as read, valid, after in-batch and history dedup.

    Batches are the local hours of ``arrival_ts``; with a whole-hour offset
    these start on UTC hour boundaries. ``new`` counts the (date, device)
    pairs whose earliest arriving valid startup is in that hour.
    """
    arrival = arrival_millis("arrival_ts")
    hour_start = arrival - F.pmod(arrival, F.lit(HOUR_MS))
    valid = F.col("mid").isNotNull() & F.col("ts").isNotNull()
    rows = log.select("seq", "mid", "ts", hour_start.alias("batch_ms"), valid.alias("valid"))

    per_seq = rows.groupBy("batch_ms", "seq").agg(F.max(F.col("valid").cast("int")).alias("valid"))
    read = per_seq.groupBy("batch_ms").agg(F.count("*").alias("read"),
                                           F.sum("valid").cast("long").alias("valid"))

    pairs = (rows.where("valid")
             .select("batch_ms", "mid", local_date("ts", offset_hours).alias("log_date"))
             .distinct())
    in_batch = pairs.groupBy("batch_ms").agg(F.count("*").alias("in_batch"))
    new = (pairs.groupBy("log_date", "mid").agg(F.min("batch_ms").alias("batch_ms"))
           .groupBy("batch_ms").agg(F.count("*").alias("new")))

    return (read.join(in_batch, "batch_ms", "left").join(new, "batch_ms", "left")
            .select(F.timestamp_millis("batch_ms").alias("batch_hour"), "read", "valid",
                    F.coalesce("in_batch", F.lit(0)).cast("long").alias("in_batch"),
                    F.coalesce("new", F.lit(0)).cast("long").alias("new")))


def dau_approx(starts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct devices per date with a HyperLogLog sketch.

    Each date keeps one sketch of ``2 ** lg_config_k`` registers (16 KB at
    14, relative error about 0.8%), whatever the number of devices; task
    sketches are merged, so the estimate does not depend on row order or
    partitioning. Small dates are counted exactly by the sketch's list mode.
    """
    return (starts.groupBy("log_date")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("mid", lg_config_k)).cast("double")
                 .alias("dau_estimate")))


def active_pairs(starts: DataFrame) -> DataFrame:
    """Distinct (log_date, mid) pairs."""
    return starts.select("log_date", "mid").distinct()


def hourly_first_startups(starts: DataFrame) -> DataFrame:
    """(log_date, hour, devices): devices by the hour of their first startup of each date."""
    return (device_first_ts(starts)
            .groupBy("log_date", local_hour("first_ts").alias("hour"))
            .agg(F.count("*").alias("dau")))


def device_retention(starts: DataFrame) -> DataFrame:
    """Per first active date and days since, the devices active again and their share of the cohort.

    Every device is reduced to one row for each active date first.
    """
    days = active_pairs(starts)
    cohorts = days.groupBy("mid").agg(F.min("log_date").alias("first_date"))
    back = (days.join(cohorts, "mid")
            .groupBy("first_date", F.datediff("log_date", "first_date").alias("day_offset"))
            .agg(F.count("*").alias("devices")))
    size = cohorts.groupBy("first_date").agg(F.count("*").alias("size"))
    return back.join(size, "first_date").select(
        "first_date", "day_offset", "devices", (F.col("devices") / F.col("size")).alias("share"))
