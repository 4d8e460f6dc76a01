"""Daily health of the input feeds: volume, repeats, unusable and late records, silences."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.clock import local_date, order_date, order_time_valid
from storepulse.operators.revenue import order_valid
from storepulse.operators.sales import line_checks

MINUTE_US = 60_000_000


def _records(feed: str, rows: DataFrame, key: str, unusable: Column, own_date: Column | None) -> DataFrame:
    """The columns that the report needs of each record; ``own_date`` is the date it belongs to, if it has one."""
    arrived = F.unix_micros("arrival_ts")
    day = local_date(F.floor(arrived / 1000))
    late = F.lit(None).cast("int") if own_date is None else F.coalesce(own_date < day, F.lit(False)).cast("int")
    return rows.select(F.lit(feed).alias("feed"), day.alias("arrival_date"), arrived.alias("at"), "seq",
                       F.col(key).cast("string").alias("key"), unusable.cast("int").alias("unusable"), late.alias("late"))


def longest_silences(records: DataFrame) -> DataFrame:
    """The longest gap between successive arrivals of each feed and date, in milliseconds.

    Gaps are first taken within each minute and then between the minutes that have
    records, so no task sorts more than a minute of a feed or 1,440 rows of a date.
    """
    day = ["feed", "arrival_date"]
    minute = F.floor(F.col("at") / MINUTE_US).alias("minute")
    arrivals = records.select(*day, minute, "at").distinct()
    before = F.lag("at").over(Window.partitionBy(*day, "minute").orderBy("at"))
    minutes = (arrivals.withColumn("gap", F.col("at") - before).groupBy(*day, "minute")
               .agg(F.max("gap").alias("gap"), F.min("at").alias("first"), F.max("at").alias("last")))
    between = F.col("first") - F.lag("last").over(Window.partitionBy(*day).orderBy("minute"))
    longest = F.max(F.greatest("gap", "between", F.lit(0)))
    return (minutes.withColumn("between", between).groupBy(*day)
            .agg(F.floor(longest / 1000).cast("long").alias("longest_silence_ms")))


def feed_health(startups: DataFrame, events: DataFrame, orders: DataFrame, lines: DataFrame, users: DataFrame) -> DataFrame:
    """One row per feed and local arrival date.

    A log record repeats another with the same ``seq``; any other record repeats an
    earlier one with the same id, whatever its date. Lines and users belong to no
    date of their own, so they are never late and have null there.
    """
    no_source = F.col("mid").isNull() | F.col("ts").isNull()
    written = F.when(order_time_valid("create_time"), order_date("create_time"))
    records = reduce(DataFrame.union, [
        _records("startup", startups, "seq", no_source, local_date("ts")),
        _records("event", events, "seq", no_source, local_date("ts")),
        _records("order", orders, "id", ~F.coalesce(order_valid(), F.lit(False)), written),
        _records("line", line_checks(lines), "id", ~F.col("price_ok"), None),
        _records("user", users, "id", F.lit(False), None),
    ])
    day = ["feed", "arrival_date"]
    counts = records.groupBy(*day).agg(F.count("*").alias("records"), F.sum("unusable").alias("unusable"), F.sum("late").alias("late"))
    firsts = records.groupBy("feed", "key").agg(F.min_by("arrival_date", "seq").alias("arrival_date"))
    firsts = firsts.groupBy(*day).agg(F.count("*").alias("firsts"))
    repeats = (F.col("records") - F.coalesce("firsts", F.lit(0))).alias("repeats")
    return (counts.join(firsts, day, "left").join(longest_silences(records), day)
            .select(*day, "records", repeats, "unusable", "late", "longest_silence_ms"))
