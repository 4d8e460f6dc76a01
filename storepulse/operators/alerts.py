"""Coupon-abuse alerts: several accounts on one device take coupons without
viewing any item within five minutes.

Windows are five minutes long and start every ten seconds, so each event lies
in 30 windows. Rather than copying every event into 30 windows, events are
first reduced to 10-second panes per (device, user); only coupon panes are then
spread, and only over the windows that hold no click and no earlier coupon.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.clock import arrival_millis, local_date, local_minute_label, order_millis
from storepulse.functions.graph import connected_groups
from storepulse.session import checkpoint_root

PANE_MS = 10_000
WINDOW_MS = 300_000
MINUTE_MS = 60_000
#: Six minutes, a tenth of an hour: an event bears on no alert further ahead than the next such stretch.
BUCKET_MS = WINDOW_MS + MINUTE_MS
#: Six hours: the stretch of a user's history that is searched at once.
SPAN_PANES = 2_160
#: A longer log is dealt over more tasks, so that each sorts about this many events.
EVENTS_PER_TASK = 1_000_000
COUPON = "coupon"
CLICK = "clickItem"


def alert_events(log: DataFrame, time: Column | None = None) -> DataFrame:
    """Events with a device and a time, with their 10-second pane.

    ``time`` defaults to ``ts``; pass ``arrival_millis("arrival_ts")`` to run
    the rule on arrival time. Copies of an event (same ``seq``) are still
    present; each step below counts them once.
    """
    t = F.col("ts") if time is None else time
    return (log.select("seq", "mid", "uid", "evid", "itemid", t.alias("t"))
            .where(F.col("mid").isNotNull() & F.col("t").isNotNull())
            .withColumn("pane", F.floor(F.col("t") / PANE_MS).cast("long")))


def _panes_per_window() -> int:
    return WINDOW_MS // PANE_MS


def event_tasks(log: DataFrame) -> int | None:
    """Tasks that a long log needs; ``None`` if the session's number of shuffle partitions is enough."""
    tasks = math.ceil(log.count() / EVENTS_PER_TASK)
    return tasks if tasks > int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def _dealt(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` over ``tasks`` tasks, if a number is given."""
    return rows.repartition(tasks, *keys) if tasks else rows


def coupon_only_users(events: DataFrame, coupon: str = COUPON, click: str = CLICK, tasks: int | None = None,
                      each_window: bool = True) -> DataFrame:
    """(window_start, mid, uid, coupons) for users with a coupon and no click.

    A null uid is one user. Action names are compared exactly.

    Events are first reduced to one row per (device, user, 10-second pane);
    copies of an event (same ``seq``) count once. A window starting at pane ``w``
    covers panes ``w`` to ``w + 29``. It is found from its first coupon pane ``p``:
    with the click panes ``a <= p`` and ``b >= p`` and the coupon pane ``q < p`` that
    are nearest, these are the windows from ``max(p - 29, a + 1, q + 1)`` to
    ``min(p, b - 30)``. So no window is made twice, and none has to be merged.
    Without ``each_window``, such a run of windows stays one row (mid, uid, first, last),
    with the numbers of its first and last window, in panes.

    Time is cut into spans, and panes within reach of another span are looked at
    there too. A task sorts one span of a user at a time, however long the history.
    ``tasks`` (see ``event_tasks``) keeps what a task holds the same for a longer log.
    """
    n = _panes_per_window()
    reach, pane = n - 1, F.col("pane")
    span = lambda p: F.floor(p / SPAN_PANES).cast("long")
    acts = events.where(F.col("evid").isin(coupon, click)).select(
        "mid", "uid", "seq", "evid", "pane", F.explode(F.sequence(span(pane - reach), span(pane + reach))).alias("span"))
    dealt = acts.repartition(*([tasks] if tasks else []), "mid", "uid", "span")
    panes = (dealt.groupBy("mid", "uid", "span", "pane")
             .agg(F.max(F.col("evid") == coupon).alias("took"), F.max(F.col("evid") == click).alias("clicked"),
                  F.count_distinct(F.when(F.col("evid") == coupon, F.col("seq"))).alias("coupons")))
    took, clicked = F.when(F.col("took"), pane), F.when(F.col("clicked"), pane)
    by_span = Window.partitionBy("mid", "uid", "span").orderBy("pane")
    ahead = by_span.rangeBetween(0, reach)
    nearest = panes.select(
        "mid", "uid", "span", "pane", "took",
        F.max(clicked).over(by_span.rowsBetween(Window.unboundedPreceding, 0)).alias("a"),
        F.min(clicked).over(ahead).alias("b"),
        F.max(took).over(by_span.rowsBetween(Window.unboundedPreceding, -1)).alias("q"),
        F.collect_list(F.when(F.col("took"), F.struct("pane", "coupons"))).over(ahead).alias("next"))
    # greatest and least pass over nulls: no such click or coupon.
    lo = F.greatest(pane - reach, F.col("a") + 1, F.col("q") + 1)
    hi = F.least(pane, F.col("b") - n)
    runs = nearest.where(F.col("took") & (F.col("span") == span(pane)) & (lo <= hi)).select(
        "mid", "uid", lo.alias("first"), hi.alias("last"), "next")
    if not each_window:
        return runs.drop("next")
    windows = runs.select("mid", "uid", "next", F.explode(F.sequence("first", "last")).alias("w"))
    coupons = F.aggregate("next", F.lit(0).cast("long"), lambda total, at: total + F.when(at["pane"] < F.col("w") + n, at["coupons"]).otherwise(0))
    return windows.select((F.col("w") * PANE_MS).alias("window_start"), "mid", "uid", coupons.alias("coupons"))


def suspect_devices(only: DataFrame, min_users: int = 3) -> DataFrame:
    """(window_start, mid, users) with at least ``min_users`` coupon-only users.

    The windows that start in one minute are counted side by side in one row.
    """
    start = F.col("window_start")
    offsets = range(0, MINUTE_MS, PANE_MS)
    counts = only.groupBy("mid", F.floor(start / MINUTE_MS).cast("long").alias("minute")).agg(
        *[F.count_if(F.pmod(start, F.lit(MINUTE_MS)) == ms).alias(f"at_{ms}") for ms in offsets])
    each = F.explode(F.array(*[F.struct((F.col("minute") * MINUTE_MS + ms).alias("window_start"), F.col(f"at_{ms}").alias("users")) for ms in offsets]))
    return counts.select("mid", each.alias("s")).select("s.window_start", "mid", "s.users").where(F.col("users") >= min_users)


def alerted_users(only: DataFrame, min_users: int = 3, tasks: int | None = None) -> DataFrame:
    """(window_start, mid, uid) for the users in ``only`` whose windows raise an alert.

    ``only`` has runs of windows (see ``coupon_only_users``). Per device and local minute
    of window end, an alert is raised by the latest-ending window with at least
    ``min_users`` users. A run is cut by minute, not into single windows, and the
    windows of a minute are counted side by side where their users are brought
    together once, so ``only`` isn't computed again to look them up.
    """
    panes = MINUTE_MS // PANE_MS
    # Windows last whole minutes, so those that start in one minute end in one, too.
    minute = lambda pane: F.floor(pane / panes).cast("long")
    cut = only.select("mid", "uid", "first", "last", F.explode(F.sequence(minute(F.col("first")), minute(F.col("last")))).alias("minute"))
    together = cut.repartition(*([tasks] if tasks else []), "mid", "minute")
    in_run = lambda window: window.between(F.col("first"), F.col("last"))
    starts = [F.col("minute") * panes + i for i in range(panes)]
    same_minute = Window.partitionBy("mid", "minute")
    # greatest passes over nulls: windows of too few users.
    latest = F.greatest(*[F.when(F.count_if(in_run(w)).over(same_minute) >= min_users, w) for w in starts])
    return together.withColumn("latest", latest).where(in_run(F.col("latest"))).select(
        (F.col("latest") * PANE_MS).alias("window_start"), "mid", "uid")


def alert_evidence(events: DataFrame, users: DataFrame, coupon: str = COUPON, click: str = CLICK, tasks: int | None = None) -> DataFrame:
    """The alert rows of the windows in ``users`` (see ``alerted_users``), built from these users only.

    Time is cut into stretches as long as a window, so a window lies in two of them
    at most. Windows and events are joined on (device, user, stretch), where an event
    meets only the few windows around it. Clicks are left out beforehand, since these
    users have none in their windows. Events may have a column ``since``: the first
    window (by its number, in panes) that knew them.
    """
    n = _panes_per_window()
    window = ["mid", "window_start"]
    first_pane = (F.col("window_start") / PANE_MS).cast("long")
    stretch = lambda pane: F.floor(pane / n).cast("long")
    placed = users.select(
        "mid", F.struct("uid").alias("user"), "window_start", first_pane.alias("first"),  # a struct, since a null uid is one user, too
        F.explode(F.sequence(stretch(first_pane), stretch(first_pane + (n - 1)))).alias("stretch"))
    placed = _dealt(placed, tasks, "mid", "user", "stretch")
    since = ["since"] if "since" in events.columns else []
    # All events are shuffled here, so only with what can't be worked out afterwards.
    others = events.where(~F.col("evid").eqNullSafe(click)).select(
        "mid", F.struct("uid").alias("user"), stretch(F.col("pane")).alias("stretch"), "t", "evid", "itemid", "seq", *since)
    pane = F.floor(F.col("t") / PANE_MS)
    hits = placed.join(others, ["mid", "user", "stretch"]).where(pane.between(F.col("first"), F.col("first") + (n - 1)))
    if since:
        hits = hits.where(F.col("since") <= F.col("first"))
    hits = hits.select("mid", "window_start", "user.uid", "t", "evid", "itemid", "seq")
    # Copies of an event are equal structs, so array_distinct keeps one.
    order = F.struct(F.col("t").alias("t"), F.col("uid").isNotNull().alias("has_uid"),
                     F.col("uid").alias("uid"), F.col("evid").alias("evid"), F.col("seq").alias("seq"))
    grouped = _dealt(hits, tasks, *window).groupBy(*window).agg(
        F.array_sort(F.collect_set("uid")).alias("uids"),
        F.array_sort(F.collect_set(F.when(F.col("evid") == coupon, F.col("itemid")))).alias("item_ids"),
        F.array_sort(F.array_distinct(F.collect_list(order))).alias("_events"))
    end = F.col("window_start") + WINDOW_MS
    minute_start = F.floor(end / MINUTE_MS) * MINUTE_MS
    return grouped.select(
        F.concat(local_minute_label(minute_start), F.lit("_"), F.col("mid")).alias("alert_id"),
        "mid", "uids", "item_ids",
        F.transform("_events", lambda e: e["evid"]).alias("events"),
        end.cast("long").alias("ts"),
        local_date(minute_start).alias("alert_date"))


def coupon_alerts(log: DataFrame, min_users: int = 3, time: Column | None = None, tasks: int | None = None) -> DataFrame:
    """All coupon alerts of an event log, at most one per device and minute.

    ``tasks``: see ``event_tasks``.
    """
    events = alert_events(log, time)
    only = coupon_only_users(events, tasks=tasks, each_window=False)
    return alert_evidence(events, alerted_users(only, min_users, tasks), tasks=tasks)


def coupon_alerts_on_arrival(log: DataFrame, min_users: int = 3) -> DataFrame:
    """The same rule with windows on arrival time, for feeds whose event times are not trusted."""
    return coupon_alerts(log, min_users, time=arrival_millis("arrival_ts"), tasks=event_tasks(log))


def _same_user(left: DataFrame, right: DataFrame, *columns: str) -> Column:
    same = (left["mid"] == right["mid"]) & left["uid"].eqNullSafe(right["uid"])
    for c in columns:
        same = same & (left[c] == right[c])
    return same


def coupon_only_when_raised(events: DataFrame, tasks: int | None = None) -> DataFrame:
    """The runs of windows of ``coupon_only_users``, from what each window knew when it ended.

    ``events`` has ``since``, the first window that knew the event. Few events are
    late, so the usual search runs on those in time. Windows of late coupons are
    added unless an item was clicked in time, and windows of late clicks taken out.
    """
    n = _panes_per_window()
    acts = events.where(F.col("evid").isin(COUPON, CLICK))
    in_time, late = acts.where(F.col("since") <= F.col("pane") - (n - 1)), acts.where(
        (F.col("since") > F.col("pane") - (n - 1)) & (F.col("since") <= F.col("pane")))
    only = coupon_only_users(in_time, tasks=tasks).select((F.col("window_start") / PANE_MS).cast("long").alias("w"), "mid", "uid")
    spread = late.select("mid", "uid", "evid", F.explode(F.sequence("since", "pane")).alias("w")).distinct()
    late_coupons, late_clicks = spread.where(F.col("evid") == COUPON), spread.where(F.col("evid") == CLICK)
    clicks = in_time.where(F.col("evid") == CLICK)
    clicks = clicks.join(late_coupons, _same_user(clicks, late_coupons), "left_semi")
    clicked = clicks.select("mid", "uid", F.explode(F.sequence(F.col("pane") - (n - 1), F.col("pane"))).alias("w"))
    added = late_coupons.join(clicked, _same_user(late_coupons, clicked, "w"), "left_anti").select("w", "mid", "uid")
    both = only.union(added).distinct()
    left = both.join(late_clicks, _same_user(both, late_clicks, "w"), "left_anti")
    return left.select("mid", "uid", F.col("w").alias("first"), F.col("w").alias("last"))


def alert_retractions(log: DataFrame, grace_s: int = 10, min_users: int = 3) -> DataFrame:
    """Alerts that a late click or coupon changed or withdrew after they were raised.

    A window is judged twice: by all events, and without the coupons and clicks that
    arrived more than ``grace_s`` seconds after its end. Only alerts near such a late
    event can differ, so the log is searched only around these.
    """
    first = F.floor(F.col("ts") / PANE_MS).cast("long") - _panes_per_window()
    known = F.ceil((arrival_millis("arrival_ts") - (grace_s * 1000 + WINDOW_MS)) / PANE_MS).cast("long")
    marked = log.where(F.col("mid").isNotNull() & F.col("ts").isNotNull()).select(
        "seq", "mid", "uid", "evid", "itemid", "ts", F.floor(F.col("ts") / BUCKET_MS).cast("long").alias("bucket"),
        F.when(F.col("evid").isin(COUPON, CLICK) & (known > first + 1), known).alias("since"))
    # A late event can change alerts of its own bucket and the next one, and these
    # depend on the events of their buckets and of the one before.
    near = marked.where("since IS NOT NULL").select("mid", F.explode(F.sequence(F.col("bucket") - 1, F.col("bucket") + 1)).alias("bucket")).distinct()
    checkpoint_root(log.sparkSession)
    # Only the few buckets are held in memory; the log passes by unsorted. What is
    # found is stored, since each search below would read the log again.
    around = marked.join(near.hint("shuffle_hash"), ["mid", "bucket"], "left_semi").drop("bucket").checkpoint()
    tasks = event_tasks(around)
    final = coupon_alerts(around, min_users, tasks=tasks)
    events = around.select("seq", "mid", "uid", "evid", "itemid", F.col("ts").alias("t"),
                           (first + _panes_per_window()).alias("pane"), F.coalesce("since", first).alias("since"))
    only = coupon_only_when_raised(events, tasks)
    raised = alert_evidence(events, alerted_users(only, min_users, tasks), tasks=tasks)
    content = ["ts", "uids", "item_ids", "events"]
    final = final.select("alert_id", F.struct(*content).alias("final"))
    both = raised.select("alert_id", "mid", "alert_date", F.struct(*content).alias("raised")).join(final, "alert_id", "left")
    return both.where(~F.col("raised").eqNullSafe(F.col("final"))).select(
        "alert_id", "mid", "alert_date", F.when(F.col("final").isNull(), "retracted").otherwise("changed").alias("outcome"),
        F.col("raised.ts").alias("raised_ts"), F.col("raised.uids").alias("raised_uids"),
        F.col("final.ts").alias("final_ts"), F.col("final.uids").alias("final_uids"))


def coupon_rings(alerts: DataFrame) -> DataFrame:
    """uid, ring_id, accounts and devices of every account in ``alerts`` (alert_id, mid, uids).

    Accounts that an alert names together belong to one ring, and so do rings that
    share an account. A ring is named after its smallest account.
    """
    checkpoint_root(alerts.sparkSession)
    # Stored, since the alerts would be searched for again with each use.
    named = (alerts.select("mid", F.array_min("uids").alias("first"), F.explode("uids").alias("uid"))
             .where("uid IS NOT NULL").distinct().checkpoint())
    rings = connected_groups(named.select(F.col("uid").alias("a"), F.col("first").alias("b")))
    sizes = rings.groupBy("group").agg(F.count("*").alias("accounts"))
    devices = (named.join(rings, named["uid"] == rings["id"]).select("group", "mid").distinct()
               .groupBy("group").agg(F.count("*").alias("devices")))
    return (rings.join(sizes, "group").join(devices, "group")
            .select(F.col("id").alias("uid"), F.col("group").alias("ring_id"), "accounts", "devices"))


def orders_after_coupon(orders: DataFrame, log: DataFrame, alerts: DataFrame, hours: int = 24) -> DataFrame:
    """Orders whose buyer took a coupon at most ``hours`` before, with the last such coupon.

    ``orders`` is the cleaned order table and ``alerts`` has mid, uids and ts.
    ``alerted`` tells whether the coupon lies in the window of an alert that names
    the buyer. Time is cut into spans of ``hours``: the coupon sought is the last
    one before the order in its own span, or else the last of the span before, so
    no task sorts more than one span of an account.
    """
    span_ms = hours * 60 * MINUTE_MS
    span = F.floor(F.col("t") / span_ms).alias("span")
    coupon = F.struct(F.col("ts").alias("coupon_ts"), "seq", F.col("mid").alias("coupon_mid"), F.col("itemid").alias("coupon_item"))
    taken = (log.where((F.col("evid") == COUPON) & F.col("mid").isNotNull() & F.col("uid").isNotNull() & F.col("ts").isNotNull())
             .select("uid", F.col("ts").alias("t"), coupon.alias("coupon")))
    placed = orders.where("user_id IS NOT NULL").select(F.col("user_id").alias("uid"), order_millis("create_time").alias("t"), F.struct("id", "total_amount").alias("order"))
    both = taken.withColumn("order", F.lit(None).cast(placed.schema["order"].dataType)).unionByName(
        placed.withColumn("coupon", F.lit(None).cast(taken.schema["coupon"].dataType))).withColumn("span", span)
    # A coupon taken in the very moment of the order counts, so coupons come first.
    so_far = Window.partitionBy("uid", "span").orderBy("t", F.col("order").isNotNull(), "coupon.seq").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("same_span", F.last("coupon", ignorenulls=True).over(so_far)).where("order IS NOT NULL")
    last = taken.select("uid", (span + 1).alias("span"), "coupon").groupBy("uid", "span").agg(F.max("coupon").alias("span_before"))
    found = (found.join(last, ["uid", "span"], "left").withColumn("coupon", F.coalesce("same_span", "span_before"))
             .where(F.col("coupon.coupon_ts") >= F.col("t") - span_ms)
             .select("order.*", "uid", "coupon.*", F.floor(F.col("coupon.coupon_ts") / PANE_MS).alias("pane")))
    first = F.floor((F.col("ts") - WINDOW_MS) / PANE_MS)
    suspected = (alerts.select(F.col("mid").alias("coupon_mid"), F.explode("uids").alias("uid"), first.alias("first"))
                 .select("coupon_mid", "uid", F.explode(F.sequence("first", F.col("first") + (_panes_per_window() - 1))).alias("pane"))
                 .distinct().withColumn("alerted", F.lit(True)))
    return found.join(suspected, ["coupon_mid", "uid", "pane"], "left").select(
        F.col("id").alias("order_id"), F.col("uid").alias("user_id"), "total_amount", "coupon_ts", "coupon_mid", "coupon_item",
        F.coalesce("alerted", F.lit(False)).alias("alerted"))
