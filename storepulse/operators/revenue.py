"""Order cleaning and gross order value.

An order delivery is valid when its creation time reads as local
``yyyy-MM-dd HH:mm:ss`` and its amount is a plain decimal. Valid deliveries
become one row per order id (the latest delivery), with the phone masked and
the creation date and hour split out; invalid ones go to a rejects output with
the reason, instead of stopping the job.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.clock import order_date, order_hour, order_time_valid
from storepulse.functions.money import TOTAL_TYPE, amount_valid, to_amount
from storepulse.functions.text import mask_phone
from storepulse.schemas import ORDER_FIELDS

ORDER_TABLE_COLUMNS = ORDER_FIELDS + ["create_date", "create_hour"]


def latest_per_key(df: DataFrame, keys: list[str], fields: list[str],
                   order: list[Column] | None = None) -> DataFrame:
    """One whole row per key: the one with the largest ``order`` (default ``seq``).

    Written as ``max`` of a struct, so each task keeps one candidate per key
    before the shuffle.
    """
    order = order if order is not None else [F.col("seq")]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                      *[F.col(f).alias(f) for f in fields])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{f}").alias(f) for f in fields])


def with_order_checks(orders: DataFrame) -> DataFrame:
    """Adds ``time_ok``, ``amount_ok`` and the reject ``reason`` of each delivery."""
    time_ok = order_time_valid("create_time")
    amount_ok = amount_valid("total_amount")
    return (orders.withColumn("time_ok", time_ok).withColumn("amount_ok", amount_ok)
            .withColumn("reason", F.when(~F.col("time_ok"), "bad_time")
                        .when(~F.col("amount_ok"), "bad_amount")))


def order_rejects(orders: DataFrame) -> DataFrame:
    """Every delivery whose creation time or amount cannot be read, with the reason."""
    return (with_order_checks(orders).where(F.col("reason").isNotNull())
            .select("seq", "id", "create_time", "total_amount", "reason"))


def order_valid() -> Column:
    """Whether a delivery's creation time and amount can be read."""
    return order_time_valid("create_time") & amount_valid("total_amount")


def valid_order_deliveries(orders: DataFrame) -> DataFrame:
    """All valid deliveries, typed: amount as decimal, creation date and hour."""
    return (orders.where(order_valid())
            .withColumn("total_amount", to_amount("total_amount"))
            .withColumn("create_date", order_date("create_time"))
            .withColumn("create_hour", order_hour("create_time")))


def order_table(orders: DataFrame) -> DataFrame:
    """The cleaned order table: one row per valid order id, latest delivery.

    Phone numbers are masked; every other column passes unchanged.
    """
    valid = valid_order_deliveries(orders).withColumn("consignee_tel", mask_phone("consignee_tel"))
    fields = [f for f in ORDER_TABLE_COLUMNS if f != "id"]
    return latest_per_key(valid, ["id"], fields).select(*ORDER_TABLE_COLUMNS)


def order_amounts(orders: DataFrame) -> DataFrame:
    """(id, total_amount, create_date, create_hour) of each valid order's latest delivery.

    The narrow form the value reports need: only four columns are read, and
    ``max_by`` over fixed-width values runs as a hash aggregation with a
    partial step before the shuffle. ``seq`` is unique per delivery, so the
    pick is deterministic.
    """
    valid = valid_order_deliveries(orders)
    return valid.groupBy("id").agg(
        *[F.max_by(c, "seq").alias(c) for c in ("total_amount", "create_date", "create_hour")])


def created_on(orders: DataFrame, *days: str) -> DataFrame:
    """All deliveries of orders that have any delivery created on one of ``days``.

    The ids are found with a prefix test that the scan can skip on, so the rest
    of the order history never reaches the choice of latest deliveries.
    """
    on_day = reduce(or_, (F.col("create_time").startswith(f"{day} ") for day in days))
    return orders.join(orders.where(on_day).select("id").distinct(), "id", "left_semi")


def gmv_total(order_rows: DataFrame, day: str) -> DataFrame:
    """Sum of order totals created on ``day``, whatever their status; null if none."""
    return (order_rows.where(F.col("create_date") == F.lit(day).cast("date"))
            .agg(F.sum("total_amount").cast(TOTAL_TYPE).alias("gmv"))
            .select(F.lit(day).cast("date").alias("create_date"), "gmv"))


def gmv_hourly(order_rows: DataFrame, day: str) -> DataFrame:
    """Order value of ``day`` by creation hour; hours without orders are absent."""
    return (order_rows.where(F.col("create_date") == F.lit(day).cast("date"))
            .groupBy("create_hour")
            .agg(F.sum("total_amount").cast(TOTAL_TYPE).alias("gmv")))


def gmv_by_date(order_rows: DataFrame) -> DataFrame:
    return (order_rows.groupBy("create_date")
            .agg(F.sum("total_amount").cast(TOTAL_TYPE).alias("order_amount")))


def gmv_by_hour(order_rows: DataFrame) -> DataFrame:
    return (order_rows.groupBy("create_date", F.col("create_hour").alias("hour"))
            .agg(F.sum("total_amount").cast(TOTAL_TYPE).alias("order_amount")))
