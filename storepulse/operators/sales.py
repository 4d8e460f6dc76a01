"""The wide sale table: order lines joined to their orders, plus the buyer.

Order lines carry no time of their own, so a line is paired with its order
when both arrive within a tolerance of each other (600 s in the live job).
The buyer's gender, level and age come from the user dimension, the latest
record per user id. An unknown buyer keeps the sale with null gender and
level and age 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.clock import age_years, arrival_millis, local_date, order_date, order_time_valid
from storepulse.functions.money import amount_valid, to_amount
from storepulse.operators.revenue import latest_per_key, valid_order_deliveries
from storepulse.session import checkpoint_root

SALE_COLUMNS = ["order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
                "user_gender", "user_age", "user_level", "sku_price", "sku_name", "dt"]
USER_COLUMNS = ["id", "login_name", "user_level", "birthday", "gender"]
DEFAULT_TOLERANCE_S = 600


def user_dimension(users: DataFrame) -> DataFrame:
    """The last record received for each user id (highest ``seq``), taken whole."""
    fields = [c for c in USER_COLUMNS if c != "id"] + ["seq"]
    return latest_per_key(users, ["id"], fields).select(*USER_COLUMNS, "seq")


def line_checks(lines: DataFrame) -> DataFrame:
    """Adds ``price_ok`` and the reject ``reason`` of each order line delivery."""
    ok = amount_valid("order_price")
    return lines.withColumn("price_ok", ok).withColumn("reason", F.when(~ok, "bad_price"))


def line_rejects(lines: DataFrame) -> DataFrame:
    return (line_checks(lines).where(F.col("reason").isNotNull())
            .select("seq", "id", "order_id", "order_price", "reason"))


def valid_line_deliveries(lines: DataFrame) -> DataFrame:
    return (lines.where(amount_valid("order_price"))
            .withColumn("sku_price", to_amount("order_price")))


def _order_side(orders: DataFrame) -> DataFrame:
    return orders.select(
        F.col("id").alias("order_id"), "order_status", "create_time", "user_id",
        F.col("create_date").alias("dt"), F.col("seq").alias("o_seq"),
        arrival_millis("arrival_ts").alias("o_arr"))


def _line_side(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("id").alias("order_detail_id"), F.col("order_id").alias("l_order_id"),
        "sku_id", "sku_name", "sku_price", F.col("seq").alias("l_seq"),
        arrival_millis("arrival_ts").alias("l_arr"))


def pair_sales(order_deliveries: DataFrame, line_deliveries: DataFrame,
               tolerance_s: int | None = DEFAULT_TOLERANCE_S) -> DataFrame:
    """One row per line id paired with its valid order, and the ``seq`` of both, without the buyer.

    With a tolerance, a line qualifies when some delivery of it arrives within
    ``tolerance_s`` seconds (inclusive, either side) of some valid delivery of
    its order; the pair with the latest order and line deliveries is kept.
    With ``tolerance_s=None`` the latest valid line and order are joined
    whatever their arrival, as a backfill does.
    """
    o = _order_side(valid_order_deliveries(order_deliveries))
    ln = _line_side(valid_line_deliveries(line_deliveries))
    if tolerance_s is None:
        o = latest_per_key(o, ["order_id"], [c for c in o.columns if c != "order_id"],
                           order=[F.col("o_seq")])
        ln = latest_per_key(ln, ["order_detail_id"],
                            [c for c in ln.columns if c != "order_detail_id"],
                            order=[F.col("l_seq")])
        cond = ln["l_order_id"] == o["order_id"]
    else:
        tol = tolerance_s * 1000
        cond = ((ln["l_order_id"] == o["order_id"])
                & (ln["l_arr"] >= o["o_arr"] - tol) & (ln["l_arr"] <= o["o_arr"] + tol))
    joined = ln.join(o, cond, "inner")
    fields = ["order_id", "order_status", "create_time", "user_id", "sku_id",
              "sku_price", "sku_name", "dt", "o_seq", "l_seq"]
    if tolerance_s is None:
        # Both sides are already one row per key, so each line joins once.
        return joined.select("order_detail_id", *fields)
    return latest_per_key(joined, ["order_detail_id"], fields,
                          order=[F.col("o_seq"), F.col("l_seq")])


def enrich_users(sales: DataFrame, dimension: DataFrame, as_of: str = "dt",
                 user_key: str = "user_id") -> DataFrame:
    """Adds ``user_gender``, ``user_level`` and ``user_age`` from the dimension.

    Unknown users get null gender and level and age 0; a known user with an
    unreadable birthday gets a null age. The dimension is one row per id, so
    the left join keeps every sale exactly once; a buyer holding a large share
    of the sales is a skewed key on the sales side only, which adaptive
    execution splits.
    """
    dim = dimension.select(F.col("id").alias("_uid"), F.col("gender").alias("user_gender"),
                           "user_level", "birthday")
    joined = sales.join(dim, sales[user_key] == dim["_uid"], "left")
    age = F.when(F.col("_uid").isNull(), F.lit(0)).otherwise(age_years("birthday", as_of))
    return joined.withColumn("user_age", age).drop("_uid", "birthday")


def sale_details(order_deliveries: DataFrame, line_deliveries: DataFrame, users: DataFrame,
                 tolerance_s: int | None = DEFAULT_TOLERANCE_S) -> DataFrame:
    """The wide sale table, one row per order line."""
    pairs = pair_sales(order_deliveries, line_deliveries, tolerance_s)
    return enrich_users(pairs, user_dimension(users)).select(*SALE_COLUMNS)


def sale_user_enrich(order_deliveries: DataFrame, users: DataFrame) -> DataFrame:
    """Each order (valid time, latest delivery) with its buyer's gender, level and age."""
    timed = order_deliveries.where(order_time_valid("create_time"))
    latest = latest_per_key(timed, ["id"], ["user_id", "create_time"])
    orders = latest.select(F.col("id").alias("order_id"), "user_id",
                           order_date("create_time").alias("order_date"))
    return (enrich_users(orders, user_dimension(users), as_of="order_date")
            .select("order_id", "user_id", "order_date", "user_gender", "user_level", "user_age"))


def pair_orders(order_deliveries: DataFrame, line_deliveries: DataFrame) -> DataFrame:
    """Full outer pairing of order ids and line ids, with a match status.

    Every order id and every line id appears; a line takes the order id of its
    first delivery (lowest ``seq``).
    """
    orders = order_deliveries.select(F.col("id").alias("o_id")).distinct()
    firsts = latest_per_key(line_deliveries, ["id"], ["order_id"], order=[-F.col("seq")])
    lines = firsts.select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("l_order_id"))
    # Lines without an order match nothing; in the join they would all meet in one task.
    named, nameless = lines.where("l_order_id IS NOT NULL"), lines.where("l_order_id IS NULL")
    joined = named.join(orders, named["l_order_id"] == orders["o_id"], "full_outer")
    joined = joined.unionByName(nameless.withColumn("o_id", F.lit(None).cast("string")))
    status = (F.when(F.col("o_id").isNull(), "detail_only")
              .when(F.col("order_detail_id").isNull(), "order_only")
              .otherwise("matched"))
    return joined.select(F.coalesce("o_id", "l_order_id").alias("order_id"),
                         "order_detail_id", status.alias("status"))


def lines_within(order_deliveries: DataFrame, line_deliveries: DataFrame,
                 tolerance_s: int = DEFAULT_TOLERANCE_S) -> DataFrame:
    """(order id, line id) pairs arriving within the tolerance, with the smallest gap.

    All deliveries count, valid or not.
    """
    o = order_deliveries.select(F.col("id").alias("order_id"), arrival_millis("arrival_ts").alias("o_arr"))
    ln = line_deliveries.select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("l_order_id"),
                                arrival_millis("arrival_ts").alias("l_arr"))
    tol = tolerance_s * 1000
    cond = ((ln["l_order_id"] == o["order_id"])
            & (ln["l_arr"] >= o["o_arr"] - tol) & (ln["l_arr"] <= o["o_arr"] + tol))
    return (ln.join(o, cond, "inner")
            .groupBy("order_id", "order_detail_id")
            .agg(F.min(F.abs(F.col("l_arr") - F.col("o_arr"))).alias("gap_ms")))


def unmatched_details(order_deliveries: DataFrame, line_deliveries: DataFrame,
                      tolerance_s: int = DEFAULT_TOLERANCE_S) -> DataFrame:
    """Order lines with no valid delivery within the tolerance of a valid order delivery.

    These are the lines that never reach the sale table. The reason is the first
    that applies: ``no_order`` (no such order id), ``order_rejected`` (the order
    never had a valid delivery), ``bad_price`` (no delivery of the line has a
    readable price), else ``too_far`` with the smallest arrival gap between valid
    deliveries in whole seconds.
    """
    all_ids = order_deliveries.select(F.col("id").alias("o_id")).distinct()
    valid = valid_order_deliveries(order_deliveries).select(
        F.col("id").alias("v_id"), arrival_millis("arrival_ts").alias("o_arr"))
    lines = line_checks(line_deliveries).select(
        F.col("id").alias("order_detail_id"), "order_id", "price_ok", "seq",
        arrival_millis("arrival_ts").alias("l_arr"))

    gaps = (lines.where("price_ok").join(valid, F.col("order_id") == F.col("v_id"), "inner")
            .groupBy("order_detail_id")
            .agg(F.min(F.abs(F.col("l_arr") - F.col("o_arr"))).alias("gap")))
    per_line = lines.groupBy("order_detail_id").agg(
        F.min(F.struct("seq", "order_id")).alias("first"),
        F.max(F.col("price_ok").cast("int")).alias("price_ok"))
    per_line = per_line.select("order_detail_id", F.col("first.order_id").alias("order_id"), "price_ok")

    tol = tolerance_s * 1000
    has_order = F.col("o_id").isNotNull()
    has_valid = F.col("valid_order").isNotNull()
    reason = (F.when(~has_order, "no_order")
              .when(~has_valid, "order_rejected")
              .when(F.col("price_ok") == 0, "bad_price")
              .otherwise("too_far"))
    valid_ids = valid.select(F.col("v_id").alias("valid_order")).distinct()
    out = (per_line.join(gaps, "order_detail_id", "left")
           .join(all_ids, per_line["order_id"] == all_ids["o_id"], "left")
           .join(valid_ids, per_line["order_id"] == valid_ids["valid_order"], "left")
           .where(F.col("gap").isNull() | (F.col("gap") > tol))
           .withColumn("reason", reason))
    gap_s = F.when(F.col("reason") == "too_far", F.floor(F.col("gap") / 1000).cast("long"))
    return out.select("order_detail_id", "order_id", "reason", gap_s.alias("gap_seconds"))


def sale_details_on(order_deliveries: DataFrame, line_deliveries: DataFrame, users: DataFrame,
                    day: str, tolerance_s: int | None = DEFAULT_TOLERANCE_S) -> DataFrame:
    """The sale rows of one date, reading only the orders that can land on it.

    Orders with any delivery created on ``day`` are found with a prefix test
    the Parquet scan can use; only they and their lines enter the joins. The
    rows are the same as filtering the whole table on ``dt``.
    """
    ids = (order_deliveries.where(F.col("create_time").startswith(f"{day} "))
           .select("id").distinct())
    orders = order_deliveries.join(ids, "id", "left_semi")
    lines = line_deliveries.join(ids.withColumnRenamed("id", "order_id"), "order_id", "left_semi")
    return (sale_details(orders, lines, users, tolerance_s)
            .where(F.col("dt") == F.lit(day).cast("date")))


def bought_together(baskets: DataFrame, block: int = 500) -> DataFrame:
    """Pairs of items that share an order, with the orders that hold both and each.

    ``baskets`` has order_id and sku_id. A basket is cut into blocks of about
    ``block`` items, and each two blocks meet on their own, so the pairs of a very
    large basket spread over many tasks. Every pair of different items is returned.
    """
    items = baskets.where("order_id IS NOT NULL AND sku_id IS NOT NULL").select("order_id", "sku_id").distinct()
    counts = items.groupBy("sku_id").agg(F.count("*").alias("n"))
    sizes = items.groupBy("order_id").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 0")
    cut = items.join(sizes, "order_id").withColumn("mine", F.pmod(F.hash("sku_id"), F.col("blocks")))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = cut.select("order_id", F.col("sku_id").alias("item_a"), F.col("mine").alias("i"), others.alias("j"))
    right = cut.select("order_id", F.col("sku_id").alias("item_b"), others.alias("i"), F.col("mine").alias("j"))
    pairs = (left.join(right, ["order_id", "i", "j"]).where("item_a < item_b")
             .groupBy("item_a", "item_b").agg(F.count("*").alias("orders_both")))
    of = lambda item: counts.select(F.col("sku_id").alias(f"item_{item}"), F.col("n").alias(f"orders_{item}"))
    return pairs.join(of("a"), "item_a").join(of("b"), "item_b").select("item_a", "item_b", "orders_both", "orders_a", "orders_b")


def item_conversion(events: DataFrame, sales: DataFrame) -> DataFrame:
    """Per date and item, the accounts that clicked it, put it in the cart and bought it.

    ``sales`` has dt, sku_id and user_id. Each account is reduced to one row per date
    and item before accounts are counted, so a popular item doesn't meet in one task.
    """
    seen = events.where("itemid IS NOT NULL AND uid IS NOT NULL AND ts IS NOT NULL AND evid IN ('clickItem', 'addCart')").select(
        local_date("ts").alias("log_date"), F.col("itemid").alias("item_id"), F.col("uid").alias("account"), F.col("evid").alias("act"))
    bought = sales.where("sku_id IS NOT NULL AND user_id IS NOT NULL").select(
        F.col("dt").alias("log_date"), F.col("sku_id").alias("item_id"), F.col("user_id").alias("account"), F.lit("buy").alias("act"))
    did = lambda act: F.max(F.col("act") == act)
    accounts = seen.union(bought).groupBy("log_date", "item_id", "account").agg(
        did("clickItem").alias("clicked"), did("addCart").alias("carted"), did("buy").alias("bought"))
    return accounts.groupBy("log_date", "item_id").agg(
        F.count_if("clicked").alias("clickers"), F.count_if("carted").alias("carters"), F.count_if("bought").alias("buyers"))


def _best_offers(top: int):
    """Scores one block of items for one part of the buyers; leaves each buyer's ``top`` and what may equal the last of them."""
    def score(owned, ties):
        import numpy as np
        import pandas as pd

        code, skus = pd.factorize(ties["sku_id"])
        ends = np.cumsum(np.bincount(code, minlength=len(skus)))
        rows = {sku: slice(start, end) for sku, start, end in zip(skus, np.r_[0, ends], ends)}
        order = np.argsort(code, kind="stable")
        column, items = pd.factorize(ties["item_id"])
        column, tie, place = column[order], ties["tie"].to_numpy()[order], {item: i for i, item in enumerate(items)}
        users, offers, scores = [], [], []
        for user, skus in owned.groupby("user_id", sort=False)["sku_id"]:
            total = np.zeros(len(items))
            for at in map(rows.get, skus):
                if at is not None:
                    total[column[at]] += tie[at]
            total[[place[sku] for sku in skus if sku in place]] = 0
            found = np.flatnonzero(total)
            if len(found) > top:
                # Scores are compared to six decimals, so what is this close may still come first.
                found = found[total[found] >= np.partition(total[found], -top)[-top] - 2e-6]
            users += [user] * len(found)
            offers.append(found)
            scores.append(total[found])
        at = np.concatenate(offers) if offers else np.array([], dtype=int)
        return pd.DataFrame({"user_id": pd.Series(users, dtype=object), "item_id": np.asarray(items, dtype=object)[at],
                             "score": np.concatenate(scores) if scores else np.array([], dtype=float)})

    return score


def buyer_recommendations(sales: DataFrame, pairs: DataFrame, top: int = 10, buyer_rows: int = 100_000, tie_rows: int = 1_000_000) -> DataFrame:
    """The ``top`` items to offer each buyer in ``sales`` (user_id, sku_id): user_id, rank, item_id and score.

    ``pairs`` are those of ``bought_together``. An item scores the sum of its ties to
    all items that the buyer has, where a tie is the orders with both items over the
    geometric mean of the orders with each. Equal scores (to six decimals) go by item id.

    A buyer of popular items has nearly every other item as a candidate. So candidates
    are scored where they are found and never stored: buyers are dealt into parts with
    about ``buyer_rows`` of their items, offered items into blocks with about
    ``tie_rows`` ties, and each part meets each block in a task of its own.
    """
    checkpoint_root(sales.sparkSession)
    owned = sales.where("user_id IS NOT NULL AND sku_id IS NOT NULL").select("user_id", "sku_id").distinct().checkpoint()
    tie = (F.col("orders_both") / F.sqrt(F.col("orders_a") * F.col("orders_b"))).alias("tie")
    pairs = pairs.select("item_a", "item_b", tie).checkpoint()
    ties = pairs.toDF("sku_id", "item_id", "tie").union(pairs.select("item_b", "item_a", "tie"))
    parts, blocks = owned.count() // buyer_rows + 1, ties.count() // tie_rows + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    buyers = owned.select(dealt("user_id", parts).alias("part"), every(blocks).alias("block"), "user_id", "sku_id")
    offered = ties.select(every(parts).alias("part"), dealt("item_id", blocks).alias("block"), "sku_id", "item_id", "tie")
    scored = buyers.groupBy("part", "block").cogroup(offered.groupBy("part", "block")).applyInPandas(
        _best_offers(top), "user_id string, item_id string, score double").withColumn("score", F.round("score", 6))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("user_id", "rank", "item_id", "score")
