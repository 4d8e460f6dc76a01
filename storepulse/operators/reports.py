"""The dashboard reports: daily totals and hourly comparisons.

Reports stack small aggregates (one row per date or hour) by union, never by
joining one-row results to each other; the per-date backfills join aggregates
that are already one row per date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.clock import DAY_MS, HOUR_MS, LOCAL_OFFSET_HOURS, arrival_millis, local_day_bounds, local_hour
from storepulse.functions.json import hour_map
from storepulse.functions.money import TOTAL_TYPE
from storepulse.operators import activity as act
from storepulse.operators import revenue as rev

TOTAL_LABELS = {"dau": "Active devices", "new_mid": "New devices", "order_amount": "Order value"}


def _labelled(df: DataFrame, position: int, key: str, value: str) -> DataFrame:
    return df.select(F.lit(position).cast("int").alias("position"), F.lit(key).alias("id"),
                     F.lit(TOTAL_LABELS[key]).alias("name"),
                     F.col(value).cast(TOTAL_TYPE).alias("value"))


def realtime_total(starts: DataFrame, order_rows: DataFrame, day: str) -> DataFrame:
    """Active devices, new devices and order value of one date, as three rows."""
    return (_labelled(act.dau_total(starts, day), 1, "dau", "dau")
            .unionByName(_labelled(act.new_device_count(starts, day), 2, "new_mid", "new_mid"))
            .unionByName(_labelled(rev.gmv_total(order_rows, day), 3, "order_amount", "gmv")))


def hourly_compare(starts: DataFrame, order_rows: DataFrame, day: str) -> DataFrame:
    """Devices by hour of first startup and order value by hour, for a date and the day before."""
    today = _dt.date.fromisoformat(day)
    yesterday = today - _dt.timedelta(days=1)
    start, _ = local_day_bounds(yesterday)
    _, end = local_day_bounds(today)
    label = F.when(F.col("d") == F.lit(today), "today").otherwise("yesterday")

    firsts = (starts.where((F.col("ts") >= start) & (F.col("ts") < end))
              .groupBy(F.col("log_date").alias("d"), "mid").agg(F.min("ts").alias("first_ts")))
    dau = (firsts.groupBy("d", local_hour("first_ts").alias("hour")).agg(F.count("*").alias("v"))
           .select(F.lit("dau").alias("metric"), label.alias("day"), "hour",
                   F.col("v").cast(TOTAL_TYPE).alias("value")))

    days = [F.lit(today), F.lit(yesterday)]
    gmv = (order_rows.where(F.col("create_date").isin(*days))
           .groupBy(F.col("create_date").alias("d"), F.col("create_hour").alias("hour"))
           .agg(F.sum("total_amount").alias("v"))
           .select(F.lit("order_amount").alias("metric"), label.alias("day"), "hour",
                   F.col("v").cast(TOTAL_TYPE).alias("value")))
    return dau.unionByName(gmv)


def daily_totals_all_dates(starts: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Active devices, new devices and order value for every local date."""
    pairs = act.active_pairs(starts)
    dau = pairs.groupBy("log_date").agg(F.count("*").alias("dau"))
    new = (pairs.groupBy("mid").agg(F.min("log_date").alias("log_date"))
           .groupBy("log_date").agg(F.count("*").alias("new_mid")))
    gmv = rev.gmv_by_date(order_rows).withColumnRenamed("create_date", "log_date")
    out = dau.join(new, "log_date", "full_outer").join(gmv, "log_date", "full_outer")
    return out.select("log_date", F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
                      F.coalesce("new_mid", F.lit(0)).cast("long").alias("new_mid"),
                      F.col("order_amount").cast(TOTAL_TYPE).alias("order_amount"))


def hourly_all_dates(starts: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Devices by hour of first startup and order value by hour, every date."""
    dau = act.hourly_first_startups(starts)
    gmv = rev.gmv_by_hour(order_rows).withColumnRenamed("create_date", "log_date")
    out = dau.join(gmv, ["log_date", "hour"], "full_outer")
    return out.select("log_date", "hour", F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
                      F.col("order_amount").cast(TOTAL_TYPE).alias("order_amount"))


def dashboard(active: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Totals and hour maps of every date, from the stored first startups and orders.

    ``active`` has a row for each device and date (log_date, mid, log_hour),
    ``order_rows`` one for each order (create_date, create_hour, total_amount). The
    maps lead from an hour to active devices (by their first startup) and to order
    value; a date with only one of the two has an empty map for the other.
    """
    firsts = (active.groupBy("mid").agg(F.min("log_date").alias("log_date"))
              .groupBy("log_date").agg(F.count("*").alias("new_mid")))
    devices = active.groupBy("log_date", F.col("log_hour").alias("hour")).agg(F.count("*").alias("n"))
    devices = devices.groupBy("log_date").agg(F.sum("n").alias("dau"), hour_map("hour", "n").alias("dau_by_hour"))
    value = rev.gmv_by_hour(order_rows).groupBy(F.col("create_date").alias("log_date")).agg(
        F.sum("order_amount").alias("order_amount"), hour_map("hour", "order_amount").alias("amount_by_hour"))
    out = devices.join(firsts, "log_date", "left").join(value, "log_date", "full_outer")
    none = F.create_map()
    return out.select(
        "log_date", F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
        F.coalesce("new_mid", F.lit(0)).cast("long").alias("new_mid"),
        F.col("order_amount").cast(TOTAL_TYPE).alias("order_amount"),
        F.coalesce("dau_by_hour", none.cast("map<string,bigint>")).alias("dau_by_hour"),
        F.coalesce("amount_by_hour", none.cast("map<string,decimal(38,2)>")).alias("amount_by_hour"))


def hourly_maps(hourly: DataFrame) -> DataFrame:
    """The report's map form: per (metric, day) an object of hour to value."""
    return hourly.groupBy("metric", "day").agg(hour_map("hour", "value").alias("hours"))


def late_data_restatement(starts: DataFrame, order_deliveries: DataFrame) -> DataFrame:
    """Each date's active devices and order value as known at its end, beside the final figures.

    What was known is what had arrived before the next local midnight. So an order
    whose later delivery changed its amount, or moved it to another date, counts at
    the close of a date as its latest delivery by then.
    """
    def closed(day: str, arrival: str) -> Column:
        end = (F.unix_date(day) + 1).cast("long") * DAY_MS - LOCAL_OFFSET_HOURS * HOUR_MS
        return F.col(arrival) < end

    seen = starts.groupBy("log_date", "mid").agg(F.min(arrival_millis("arrival_ts")).alias("arrival"))
    devices = seen.groupBy("log_date").agg(
        F.count_if(closed("log_date", "arrival")).alias("dau_at_close"), F.count("*").alias("dau"))

    valid = rev.valid_order_deliveries(order_deliveries).where("id IS NOT NULL").select(
        "id", "seq", arrival_millis("arrival_ts").alias("arrival"), "create_date", "total_amount")
    # For each date that some delivery puts an order on, its latest delivery in the end and at the close.
    dates = valid.select("id", F.col("create_date").alias("log_date")).distinct()
    latest = lambda column, known: F.max_by(column, F.when(known, F.col("seq")))
    in_time = closed("log_date", "arrival")
    orders = valid.join(dates, "id").groupBy("id", "log_date").agg(
        latest("create_date", F.lit(True)).alias("date"), latest("total_amount", F.lit(True)).alias("amount"),
        latest("create_date", in_time).alias("date_then"), latest("total_amount", in_time).alias("amount_then"))
    value = orders.groupBy("log_date").agg(
        F.sum(F.when(F.col("date_then") == F.col("log_date"), F.col("amount_then"))).alias("amount_at_close"),
        F.sum(F.when(F.col("date") == F.col("log_date"), F.col("amount"))).alias("order_amount"),
        F.count_if(F.col("date") == F.col("log_date")).alias("orders"))
    # A date that all its orders have left in the end has no order.
    value = value.where("orders > 0 OR amount_at_close IS NOT NULL")
    return devices.join(value, "log_date", "full_outer").select(
        "log_date", F.coalesce("dau_at_close", F.lit(0)).alias("dau_at_close"), F.coalesce("dau", F.lit(0)).alias("dau"),
        F.col("amount_at_close").cast(TOTAL_TYPE).alias("amount_at_close"), F.col("order_amount").cast(TOTAL_TYPE).alias("order_amount"))
