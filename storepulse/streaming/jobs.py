"""The long-running jobs as Structured Streaming queries.

Every job reads one or two feeds, keeps its offsets (and any state) in its
own checkpoint, and writes through idempotent sinks, so a restart or a
redelivered micro-batch leaves the tables unchanged. Jobs take the source
stream and sink objects as arguments; ``storepulse.plans.streams`` wires
them to the landed tables.

- ``log_ingest_job``: stamp, archive per local date, route to two feeds.
- ``change_ingest_job``: filter the change feed and flatten rows per topic.
- ``daily_active_job``: first startup per device and local date.
- ``dau_count_job``: active devices per date, kept current in a small table.
- ``bounded_dau_count_job``: the same counts, from state that holds recent days only.
- ``order_store_job``: cleaned orders, one row per id, plus rejects.
- ``user_dimension_job``: the latest record per user id.
- ``coupon_alert_job``: coupon-abuse alerts, exact for late events.
- ``sale_detail_job``: order lines joined to orders within 600 s, plus buyer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from storepulse import schemas
from storepulse.functions.clock import HOUR_MS, LOCAL_OFFSET_HOURS, local_date
from storepulse.functions.money import amount_valid
from storepulse.functions.text import mask_phone
from storepulse.operators import activity as act
from storepulse.operators import alerts as al
from storepulse.operators import ingest as ing
from storepulse.operators import revenue as rev
from storepulse.operators import sales as sal
from storepulse.session import checkpoint_root
from storepulse.sources.sinks import BatchLog, KeyedTable

LIVE_TRIGGER = {"processingTime": "10 seconds"}


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           name: str, trigger: dict | None) -> StreamingQuery:
    # Handlers cut lineage with checkpoint(); make sure the shared folder is set.
    checkpoint_root(stream.sparkSession)
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint).queryName(name))
    return writer.trigger(**(trigger or LIVE_TRIGGER)).start()


def _distinct_values(df: DataFrame, column: str) -> list:
    # Only used for date columns of one micro-batch: a handful of values.
    return [r[0] for r in df.select(column).distinct().collect() if r[0] is not None]


# --- app logs --------------------------------------------------------------


def log_ingest_job(raw_stream: DataFrame, feeds: BatchLog, archive: BatchLog, rejects: BatchLog,
                   checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Stamp and route collector logs; archive them as JSON lines per local date.

    ``feeds`` is partitioned by topic, ``archive`` is a text table
    partitioned by ``log_date``; non-object bodies go to ``rejects``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is read once per output rather than cached: for file
        # and Kafka sources a re-read of the same offsets is cheaper than
        # building an in-memory copy of every column.
        rejects.append(ing.log_rejects(batch), batch_id)
        stamped = ing.stamp_and_route(batch)
        feeds.append(stamped, batch_id)
        archive.append(stamped.select("value", "log_date"), batch_id)

    return _start(raw_stream, handle, checkpoint, "log_ingest", trigger)


def quarantine_job(records: DataFrame, rejects: BatchLog, checkpoint: str, name: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep the records of a topic that could not be decoded, with the reason."""
    return _start(records.where("reason IS NOT NULL"), rejects.append, checkpoint, name, trigger)


def change_ingest_job(change_stream: DataFrame, feeds: BatchLog, checkpoint: str,
                      user_updates: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Route the database change feed: one JSON record per changed row, per topic."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        feeds.append(ing.change_records(batch, user_updates), batch_id)

    return _start(change_stream, handle, checkpoint, "change_ingest", trigger)


# --- device activity ------------------------------------------------------

def daily_active_table(spark, path: str, mode: str = "earliest") -> KeyedTable:
    """Keyed by (log_date, mid); the smallest ordering of the mode survives."""
    if mode == "arrival":
        order = [F.col("seq")]
    else:
        order = [F.col("ts"), F.col("uid").isNull(), F.col("uid"), F.col("seq")]
    return KeyedTable(spark, path, ["log_date", "mid"], partition_by="log_date", order=order, keep="min")


def _better(new: DataFrame, current: DataFrame, mode: str) -> DataFrame:
    """Rows of ``new`` whose key is absent from ``current`` or that beat its row."""
    cur = current.select("log_date", "mid", F.col("ts").alias("c_ts"), F.col("uid").alias("c_uid"),
                         F.col("seq").alias("c_seq"))
    joined = new.join(cur, ["log_date", "mid"], "left")
    if mode == "arrival":
        better = F.col("seq") < F.col("c_seq")
    else:
        mine = F.struct(F.col("ts"), F.col("uid").isNull(), F.col("uid"), F.col("seq"))
        theirs = F.struct(F.col("c_ts"), F.col("c_uid").isNull(), F.col("c_uid"), F.col("c_seq"))
        better = mine < theirs
    return joined.where(F.col("c_seq").isNull() | better).drop("c_ts", "c_uid", "c_seq")


def daily_active_job(startup_stream: DataFrame, table: KeyedTable, rejects: BatchLog,
                     metrics: BatchLog, checkpoint: str, mode: str = "earliest",
                     trigger: dict | None = None) -> StreamingQuery:
    """Record the first startup of each device and local date.

    ``mode="earliest"`` keeps the smallest ``ts`` (then uid, then seq), so late
    startups repair the table; ``mode="arrival"`` keeps the first to arrive.
    Each batch reports rows read, rows left after in-batch dedup and rows
    that changed the table.
    """
    spark = startup_stream.sparkSession
    fields = act.STARTUP_FIELDS + ["ts", "seq", "log_date", "log_hour"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrival = F.max("arrival_ts") if "arrival_ts" in batch.columns else F.lit(None).cast("timestamp")
        read, last_arrival = batch.agg(F.count("*"), arrival).first()
        bad = batch.where(F.col("mid").isNull() | F.col("ts").isNull())
        rejects.append(bad.withColumn("reason", F.when(F.col("mid").isNull(), "no_device")
                                      .otherwise("no_time")), batch_id)
        # Copies of a startup share every field, so picking the minimum
        # needs no separate pass to remove them.
        starts = act.startups(batch)
        pick = act.first_arrivals if mode == "arrival" else _first_with_seq
        firsts = pick(starts).select(*fields).persist()
        in_batch = firsts.count()
        dates = _distinct_values(firsts, "log_date")
        current = table.raw() if dates else None
        if current is not None:
            # Only the stored rows of this batch's keys are merged; the
            # date filter prunes folders before the key semi-join.
            # A retried batch is compared with the batches before it, not with itself.
            stored = current.where(F.col("log_date").isin(*dates) & (F.col("_batch") < batch_id)).join(
                firsts.select("log_date", "mid"), ["log_date", "mid"], "left_semi")
            # Cut the lineage to the table before writing into it.
            changed = _better(firsts, table.merge(stored), mode)
            changed = changed.checkpoint(eager=True)
            new = changed.count()
        else:
            changed, new = firsts, in_batch
        table.upsert(changed, batch_id)
        metrics.append(spark.createDataFrame([(int(batch_id), read, in_batch, new, last_arrival)],
                                             "batch long, read long, in_batch long, new long, last_arrival timestamp"),
                       batch_id)
        firsts.unpersist()

    return _start(startup_stream, handle, checkpoint, f"daily_active_{mode}", trigger)


def _first_with_seq(starts: DataFrame) -> DataFrame:
    """Earliest startup per (log_date, mid), keeping ``seq`` for later merges."""
    order = [F.col("ts"), F.col("uid").isNull(), F.col("uid"), F.col("seq")]
    fields = [f for f in act.STARTUP_FIELDS if f != "mid"] + ["ts", "seq", "log_hour"]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(f) for f in fields])
    best = starts.groupBy("log_date", "mid").agg(F.min(packed).alias("b"))
    return best.select("log_date", "mid", *[F.col(f"b.{f}").alias(f) for f in fields])


def dau_count_job(startup_stream: DataFrame, counts: KeyedTable, seen: BatchLog, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Active devices per local date, upserted after every batch.

    ``seen`` holds the (date, device) pairs counted so far, by date. A batch
    reads those of its own dates and adds only new pairs, so the query keeps no
    state and a late startup counts whatever its delay. A retried batch looks
    only at earlier batches, so it never counts twice.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        pairs = act.startups(batch).select("log_date", "mid").distinct()
        dates = _distinct_values(pairs, "log_date")
        if not dates:
            return
        known = seen.before(batch_id)
        if known is not None:
            known = known.where(F.col("log_date").isin(*dates))
            pairs = pairs.join(known, ["log_date", "mid"], "left_anti")
        fresh = pairs.checkpoint(eager=True)
        _add_to_counts(counts, fresh, batch_id)
        seen.append(fresh, batch_id)

    return _start(startup_stream, handle, checkpoint, "dau_counts", trigger)


def _add_to_counts(counts: KeyedTable, fresh: DataFrame, batch_id: int) -> None:
    """Add newly counted (date, device) pairs to the stored counts, as earlier batches left them."""
    totals = fresh.groupBy("log_date").agg(F.count("*").alias("dau"))
    stored = counts.raw()
    if stored is not None:
        before = counts.merge(stored.where(F.col("_batch") < batch_id)).withColumnRenamed("dau", "had")
        totals = (totals.join(before, "log_date", "left")
                  .select("log_date", (F.coalesce("had", F.lit(0)) + F.col("dau")).alias("dau")))
    counts.upsert(totals.checkpoint(eager=True), batch_id)


def newly_active(starts: DataFrame, keep_days: int, groups: int = 64) -> DataFrame:
    """Stream of (log_date, mid, certain): device days not in the state, which holds ``keep_days`` days back from the latest.

    ``certain`` is false for days that the state has given up: such a pair may have
    been counted before. Devices are dealt over ``groups`` by hash, and each group
    forgets old days by the latest date that it has seen itself, so the state grows
    neither with the number of past days nor with repeated startups. More groups
    make each one's state smaller.
    """
    def remember(key, batches, state):
        import pandas as pd

        latest, days, mids = state.get if state.exists else (None, [], [])
        known, incoming = set(zip(days, mids)), set()
        for rows in batches:
            incoming.update(zip(rows["day"].tolist(), rows["mid"].tolist()))
        oldest = None if latest is None else latest - keep_days
        new = sorted(incoming - known)
        latest = max([day for day, _ in incoming] + ([] if latest is None else [latest]))
        kept = [pair for pair in known | incoming if pair[0] >= latest - keep_days]
        state.update((latest, [day for day, _ in kept], [mid for _, mid in kept]))
        yield pd.DataFrame({"day": [day for day, _ in new], "mid": [mid for _, mid in new],
                            "certain": [oldest is None or day >= oldest for day, _ in new]})

    pairs = starts.select(F.pmod(F.xxhash64("mid"), F.lit(groups)).alias("group"), F.unix_date("log_date").alias("day"), "mid")
    found = pairs.groupBy("group").applyInPandasWithState(
        remember, "day int, mid string, certain boolean", "latest int, days array<int>, mids array<string>",
        "append", GroupStateTimeout.NoTimeout)
    return found.select(F.date_from_unix_date("day").alias("log_date"), "mid", "certain")


def bounded_dau_count_job(startup_stream: DataFrame, counts: KeyedTable, seen: BatchLog, checkpoint: str,
                          keep_days: int = 3, trigger: dict | None = None) -> StreamingQuery:
    """Active devices per local date, with state for the last ``keep_days`` days only.

    Startups of recent days are told apart by the state alone. Those of older days
    are looked up among the stored pairs of their own dates (``seen``, by date) and
    correct the stored counts, so the table doesn't depend on ``keep_days`` or on
    how the stream is cut into batches.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        found = batch.persist()
        late = found.where("NOT certain").drop("certain")
        dates = _distinct_values(late, "log_date")
        known = seen.before(batch_id) if dates else None
        if known is not None:
            late = late.join(known.where(F.col("log_date").isin(*dates)), ["log_date", "mid"], "left_anti")
        fresh = found.where("certain").drop("certain").union(late).checkpoint(eager=True)
        if not fresh.isEmpty():
            _add_to_counts(counts, fresh, batch_id)
            seen.append(fresh, batch_id)
        found.unpersist()

    return _start(newly_active(act.startups(startup_stream), keep_days), handle, checkpoint, "bounded_dau_counts", trigger)


def dau_count_table(spark, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["log_date"])


# --- orders, users and sales ------------------------------------------------


def order_store_job(order_stream: DataFrame, table: KeyedTable, rejects: BatchLog,
                    checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Clean orders and upsert one row per id (latest delivery); quarantine the rest.

    The table's own order decides which delivery is the latest: ``seq``, and
    ``row_no`` where one record of the feed held several orders.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rejects.append(rev.order_rejects(batch), batch_id)
        valid = rev.valid_order_deliveries(batch).withColumn("consignee_tel", mask_phone("consignee_tel"))
        latest = [c for c in ("seq", "row_no") if c in batch.columns]
        rows = rev.latest_per_key(valid.where("id IS NOT NULL"), ["id"],
                                  [c for c in rev.ORDER_TABLE_COLUMNS if c != "id"] + latest, [F.col(c) for c in latest])
        table.upsert(rows, batch_id)

    return _start(order_stream, handle, checkpoint, "order_store", trigger)


def order_table(spark, path: str, order: Sequence[str] = ("seq",)) -> KeyedTable:
    # The latest delivery wins even if it moved the order to another date.
    return KeyedTable(spark, path, ["id"], partition_by="create_date", order=order, keep="max")


def user_dimension_job(user_stream: DataFrame, table: KeyedTable, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep the last record received for each user id."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(sal.user_dimension(batch), batch_id)

    return _start(user_stream, handle, checkpoint, "user_dimension", trigger)


def user_table(spark, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["id"], order=["seq"], keep="max")


def sale_table(spark, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["order_detail_id"], partition_by="dt",
                      order=["o_seq", "l_seq"], keep="max")


SALE_ORDER_FIELDS = ["seq", "arrival_ts", "id", "order_status", "create_time", "user_id", "total_amount"]
SALE_LINE_FIELDS = ["seq", "arrival_ts", "id", "order_id", "sku_id", "sku_name", "order_price"]


def sale_detail_job(order_stream: DataFrame, line_stream: DataFrame, users: Callable[[], DataFrame | None],
                    table: KeyedTable, orders: BatchLog, lines: BatchLog, line_rejects: BatchLog,
                    checkpoint: str, tolerance_s: int = sal.DEFAULT_TOLERANCE_S,
                    trigger: dict | None = None) -> StreamingQuery:
    """Join order lines to orders arriving within ``tolerance_s`` and add the buyer.

    Valid deliveries are kept in ``orders`` and ``lines``, partitioned by
    ``arrival_date``. Each batch pairs the orders that it touches again, from what
    arrived on its dates and the tolerance around them. So the query keeps no state,
    and a pair is found in whichever order and however late its batches come.
    ``users`` gives the current user dimension (or ``None`` before its first row)
    and is called in every batch.
    """
    kinds = order_stream.withColumn("is_order", F.lit(True)).unionByName(
        line_stream.withColumn("is_order", F.lit(False)), allowMissingColumns=True)
    arrival_date = F.col("arrival_ts").cast("date")
    reach = F.expr(f"INTERVAL {int(tolerance_s)} SECONDS")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_lines = batch.where(~F.col("is_order")).select(*line_stream.columns)
        line_rejects.append(sal.line_rejects(new_lines), batch_id)
        valid = [(orders, batch.where("is_order").where(rev.order_valid()).select(*SALE_ORDER_FIELDS), "id"),
                 (lines, new_lines.where(amount_valid("order_price")).select(*SALE_LINE_FIELDS), "order_id")]
        for history, rows, _ in valid:
            history.append(rows.withColumn("arrival_date", arrival_date), batch_id)
        edges = F.explode(F.array((F.col("arrival_ts") - reach).cast("date"), (F.col("arrival_ts") + reach).cast("date")))
        dates = _distinct_values(batch.select(edges.alias("arrival_date")), "arrival_date")
        touched = valid[0][1].select(F.col("id").alias("touched")).union(valid[1][1].select("order_id")).distinct()
        known = []
        for history, rows, key in valid:
            stored = history.read()
            if stored is None:  # no pair without an order and a line
                return
            near = stored.where(F.col("arrival_date").isin(*dates))
            known.append(near.join(touched, F.col(key) == F.col("touched"), "left_semi").select(*rows.columns))
        pairs = sal.pair_sales(*known, tolerance_s)
        dimension = users()
        if dimension is None:
            dimension = batch.sparkSession.createDataFrame([], schemas.USER)
        # Only the buyers of this batch are resolved, not the whole dimension.
        buyers = pairs.select(F.col("user_id").alias("id")).where(F.col("id").isNotNull()).distinct()
        rows = sal.enrich_users(pairs, sal.user_dimension(dimension.join(buyers, "id", "left_semi")))
        table.upsert(rows.select(*sal.SALE_COLUMNS, "o_seq", "l_seq"), batch_id)

    return _start(kinds, handle, checkpoint, "sale_detail", trigger)


# --- coupon alerts ------------------------------------------------------------


def _hour_ranges(hours: list[int]) -> list[tuple[int, int]]:
    """Sorted hour numbers (epoch hours) merged into [start, end) millisecond ranges."""
    ranges: list[tuple[int, int]] = []
    for h in hours:
        if ranges and ranges[-1][1] == h * HOUR_MS:
            ranges[-1] = (ranges[-1][0], (h + 1) * HOUR_MS)
        else:
            ranges.append((h * HOUR_MS, (h + 1) * HOUR_MS))
    return ranges


def _any_range(c, ranges: list[tuple[int, int]]):
    """``c`` within any of the ranges, as a balanced OR so deep lists stay shallow."""
    terms = [(c >= lo) & (c < hi) for lo, hi in ranges] or [F.lit(False)]
    while len(terms) > 1:
        terms = [terms[i] | terms[i + 1] if i + 1 < len(terms) else terms[i]
                 for i in range(0, len(terms), 2)]
    return terms[0]


def alert_table(spark, path: str) -> KeyedTable:
    # The alert id names its minute, so the date is part of the key; keeping it
    # among the keys lets a date filter on the merged table prune folders.
    return KeyedTable(spark, path, ["alert_date", "alert_id"], partition_by="alert_date", live="fired")


def coupon_alert_job(event_stream: DataFrame, history: BatchLog, alerts: KeyedTable,
                     rejects: BatchLog, checkpoint: str, min_users: int = 3,
                     trigger: dict | None = None) -> StreamingQuery:
    """Raise coupon alerts; exact for events of any delay.

    Each batch appends its events to the event history (partitioned by local
    date, sorted by time within files), then searches these and the earlier
    events of the same devices around them, reading only the hours that hold
    them. Of what it finds, the alerts that its events can change are stored.
    Alerts that stop firing (a late click) are written as retracted, so the
    table always equals a batch run over everything seen so far.
    """
    fields = ["seq", "mid", "uid", "evid", "itemid", "ts"]
    bucket = F.floor(F.col("ts") / al.BUCKET_MS).cast("long").alias("bucket")

    def handle(batch: DataFrame, batch_id: int) -> None:
        bad = batch.where(F.col("mid").isNull() | F.col("ts").isNull())
        rejects.append(bad.withColumn("reason", F.when(F.col("mid").isNull(), "no_device")
                                      .otherwise("no_time")), batch_id)
        good = (batch.where(F.col("mid").isNotNull() & F.col("ts").isNotNull())
                .select(*fields).withColumn("log_date", local_date("ts")))
        earlier, stored = history.before(batch_id), alerts.raw()
        # Sorted by time inside each file, so a time range skips row groups.
        history.append(good.sortWithinPartitions("log_date", "ts"), batch_id)
        # Read back from there: the feed would be read with all its columns each time.
        events = history.batch(batch_id)
        if events is None or events.isEmpty():
            return
        events, tasks = events.select(*fields), al.event_tasks(events)
        if earlier is None and stored is None:
            alerts.upsert(al.coupon_alerts(events, min_users, tasks=tasks).withColumn("fired", F.lit(True)), batch_id)
            return

        active = events.select("mid", bucket).distinct().persist()

        def around(first: int, last: int) -> DataFrame:
            reach = F.sequence(F.col("bucket") + first, F.col("bucket") + last)
            return active.select("mid", F.explode(reach).alias("bucket")).distinct()

        # An event can change alerts of its own bucket and the next one. These
        # depend on the events of their buckets and of the one before.
        touched, near = around(0, 1), around(-1, 1)
        # A batch of fresh events reads the last hour or two, a late event adds
        # only its own hours. Date folders are pruned and the ranges skip row
        # groups of the time-sorted files.
        start = F.col("bucket") * al.BUCKET_MS
        times = near.select(F.floor(start / HOUR_MS).cast("long"), local_date(start)).distinct().collect()
        hours, dates = sorted({hour for hour, _ in times}), sorted({date for _, date in times})
        if earlier is not None:
            earlier = earlier.where(F.col("log_date").isin(*dates)).where(_any_range(F.col("ts"), _hour_ranges(hours)))
            earlier = earlier.select(*fields, bucket).join(near, ["mid", "bucket"], "left_semi").select(*fields).persist()
            events = events.union(earlier)
        changes = (al.coupon_alerts(events, min_users, tasks=tasks).withColumn("bucket", bucket)
                   .join(touched, ["mid", "bucket"], "left_semi").drop("bucket").withColumn("fired", F.lit(True)))
        if stored is not None:
            # A retried batch is compared with the batches before it, not with itself.
            known = stored.where(F.col("alert_date").isin(*dates) & (F.col("_batch") < batch_id))
            held = (alerts.merge(known.select("alert_date", "alert_id", "mid", "ts", "fired", "_batch")).where("fired")
                    .withColumn("bucket", bucket).join(touched, ["mid", "bucket"], "left_semi")
                    .select("alert_date", "alert_id", F.col("mid").alias("held_mid"), F.col("ts").alias("held_ts")))
            # Cut the lineage to the alert table before writing into it. What is
            # held but not found again is retracted.
            changes = changes.join(held.checkpoint(eager=True), ["alert_date", "alert_id"], "full").select(
                "alert_id", F.coalesce("mid", "held_mid").alias("mid"), "uids", "item_ids", "events",
                F.coalesce("ts", "held_ts").alias("ts"), "alert_date", F.col("fired").isNotNull().alias("fired"))
        alerts.upsert(changes, batch_id)
        active.unpersist()
        if earlier is not None:
            earlier.unpersist()

    return _start(event_stream, handle, checkpoint, "coupon_alerts", trigger)
