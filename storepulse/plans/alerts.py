"""Ready-made coupon alert queries over the landed event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import alerts as al
from storepulse.operators import revenue as rev
from storepulse.plans.revenue import ORDER_TABLE_SQL
from storepulse.sources.tables import event_log, order_info


def coupon_only_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per five-minute window and device, users with a coupon and no item click."""
    log = event_log(spark, data_dir)
    return al.coupon_only_users(al.alert_events(log), tasks=al.event_tasks(log))


COUPON_ONLY_USERS_SQL = """
WITH ev AS (SELECT DISTINCT seq, mid, uid, evid, ts FROM event_log WHERE mid IS NOT NULL AND ts IS NOT NULL),
w AS (SELECT mid, uid, evid, unnest(range(ts // 10000 - 29, ts // 10000 + 1)) AS w FROM ev),
g AS (SELECT w * 10000 AS window_start, mid, uid,
             count(*) FILTER (WHERE evid = 'coupon') AS coupons,
             count(*) FILTER (WHERE evid = 'clickItem') AS clicks
      FROM w GROUP BY ALL)
SELECT window_start, mid, uid, coupons FROM g WHERE coupons > 0 AND clicks = 0
"""


def suspect_devices(spark: SparkSession, data_dir: str, min_users: int = 3) -> DataFrame:
    """Windows in which at least ``min_users`` coupon-only users share a device."""
    log = event_log(spark, data_dir)
    only = al.coupon_only_users(al.alert_events(log), tasks=al.event_tasks(log))
    return al.suspect_devices(only, min_users)


SUSPECT_DEVICES_SQL = """
WITH ev AS (SELECT DISTINCT seq, mid, uid, evid, ts FROM event_log WHERE mid IS NOT NULL AND ts IS NOT NULL),
w AS (SELECT mid, uid, evid, unnest(range(ts // 10000 - 29, ts // 10000 + 1)) AS w FROM ev),
g AS (SELECT w * 10000 AS window_start, mid, uid,
             count(*) FILTER (WHERE evid = 'coupon') AS coupons,
             count(*) FILTER (WHERE evid = 'clickItem') AS clicks
      FROM w GROUP BY ALL)
SELECT window_start, mid, count(*) AS users FROM g WHERE coupons > 0 AND clicks = 0
GROUP BY window_start, mid HAVING count(*) >= 3
"""


def coupon_alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """All coupon alerts recomputed in batch over the whole event history."""
    log = event_log(spark, data_dir)
    return al.coupon_alerts(log, tasks=al.event_tasks(log))


def coupon_alerts_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coupon alerts with windows on arrival time instead of event time."""
    return al.coupon_alerts_on_arrival(event_log(spark, data_dir)).drop("alert_date")


COUPON_ALERTS_SQL = """
WITH ev AS (SELECT DISTINCT seq, mid, uid, evid, itemid, ts AS t FROM event_log
            WHERE mid IS NOT NULL AND ts IS NOT NULL),
w AS (SELECT mid, uid, evid, unnest(range(t // 10000 - 29, t // 10000 + 1)) AS w FROM ev),
g AS (SELECT w, mid, uid,
             count(*) FILTER (WHERE evid = 'coupon') AS coupons,
             count(*) FILTER (WHERE evid = 'clickItem') AS clicks
      FROM w GROUP BY ALL),
cu AS (SELECT w, mid, uid FROM g WHERE coupons > 0 AND clicks = 0),
s AS (SELECT mid, w FROM cu GROUP BY mid, w HAVING count(*) >= 3),
th AS (SELECT mid, max(w) AS w FROM s GROUP BY mid, (w * 10000 + 300000) // 60000),
q AS (SELECT cu.mid, cu.uid, cu.w FROM cu JOIN th ON cu.mid = th.mid AND cu.w = th.w),
e AS (SELECT q.mid, q.w, ev.uid, ev.evid, ev.itemid, ev.t FROM q JOIN ev
        ON ev.mid = q.mid AND ev.uid IS NOT DISTINCT FROM q.uid
       AND ev.t >= q.w * 10000 AND ev.t < q.w * 10000 + 300000),
a AS (SELECT mid, w,
             make_timestamp(((w * 10000 + 300000) // 60000 * 60000 + 28800000) * 1000) AS local_minute,
             coalesce(list_sort(list_distinct(list(uid))), []) AS uids,
             coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon'))), []) AS item_ids,
             list(evid ORDER BY t, uid NULLS FIRST, evid) AS events
      FROM e GROUP BY mid, w)
SELECT strftime(local_minute, '%Y-%m-%d %H:%M') || '_' || mid AS alert_id, mid, uids, item_ids, events,
       w * 10000 + 300000 AS ts, CAST(local_minute AS DATE) AS alert_date
FROM a
"""

COUPON_ALERTS_ARRIVAL_SQL = """
WITH ev AS (SELECT DISTINCT seq, mid, uid, evid, itemid, epoch_ms(arrival_ts) AS t FROM event_log
            WHERE mid IS NOT NULL),
w AS (SELECT mid, uid, evid, unnest(range(t // 10000 - 29, t // 10000 + 1)) AS w FROM ev),
g AS (SELECT w, mid, uid,
             count(*) FILTER (WHERE evid = 'coupon') AS coupons,
             count(*) FILTER (WHERE evid = 'clickItem') AS clicks
      FROM w GROUP BY ALL),
cu AS (SELECT w, mid, uid FROM g WHERE coupons > 0 AND clicks = 0),
s AS (SELECT mid, w FROM cu GROUP BY mid, w HAVING count(*) >= 3),
th AS (SELECT mid, max(w) AS w FROM s GROUP BY mid, (w * 10000 + 300000) // 60000),
q AS (SELECT cu.mid, cu.uid, cu.w FROM cu JOIN th ON cu.mid = th.mid AND cu.w = th.w),
e AS (SELECT q.mid, q.w, ev.uid, ev.evid, ev.itemid, ev.t FROM q JOIN ev
        ON ev.mid = q.mid AND ev.uid IS NOT DISTINCT FROM q.uid
       AND ev.t >= q.w * 10000 AND ev.t < q.w * 10000 + 300000),
a AS (SELECT mid, w,
             make_timestamp(((w * 10000 + 300000) // 60000 * 60000 + 28800000) * 1000) AS local_minute,
             coalesce(list_sort(list_distinct(list(uid))), []) AS uids,
             coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon'))), []) AS item_ids,
             list(evid ORDER BY t, uid NULLS FIRST, evid) AS events
      FROM e GROUP BY mid, w)
SELECT strftime(local_minute, '%Y-%m-%d %H:%M') || '_' || mid AS alert_id, mid, uids, item_ids, events,
       w * 10000 + 300000 AS ts
FROM a
"""


def alert_retractions(spark: SparkSession, data_dir: str, grace_s: int = 10) -> DataFrame:
    """Alerts that late clicks or coupons changed or withdrew after they were first raised."""
    return al.alert_retractions(event_log(spark, data_dir), grace_s)


ALERT_RETRACTIONS_SQL = """
WITH ev AS (SELECT DISTINCT seq, mid, uid, evid, itemid, ts AS t, epoch_ms(arrival_ts) AS a FROM event_log
            WHERE mid IS NOT NULL AND ts IS NOT NULL),
k AS (SELECT *, unnest(range(t // 10000 - 29, t // 10000 + 1)) AS w FROM ev),
wv AS (SELECT 0 AS raised, * FROM k
       UNION ALL SELECT 1, * FROM k WHERE evid NOT IN ('coupon', 'clickItem') OR evid IS NULL OR a <= w * 10000 + 310000),
cu AS (SELECT raised, w, mid, uid FROM wv GROUP BY ALL
       HAVING count(*) FILTER (WHERE evid = 'coupon') > 0 AND count(*) FILTER (WHERE evid = 'clickItem') = 0),
s AS (SELECT raised, mid, w FROM cu GROUP BY raised, mid, w HAVING count(*) >= 3),
th AS (SELECT raised, mid, max(w) AS w FROM s GROUP BY raised, mid, (w * 10000 + 300000) // 60000),
e AS (SELECT wv.* FROM th JOIN cu ON cu.raised = th.raised AND cu.mid = th.mid AND cu.w = th.w
      JOIN wv ON wv.raised = cu.raised AND wv.mid = cu.mid AND wv.w = cu.w AND wv.uid IS NOT DISTINCT FROM cu.uid),
x AS (SELECT raised, mid, w, make_timestamp(((w * 10000 + 300000) // 60000 * 60000 + 28800000) * 1000) AS m,
             coalesce(list_sort(list_distinct(list(uid))), []) AS uids,
             coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon'))), []) AS item_ids,
             list(evid ORDER BY t, uid NULLS FIRST, evid) AS events
      FROM e GROUP BY raised, mid, w)
SELECT strftime(r.m, '%Y-%m-%d %H:%M') || '_' || r.mid AS alert_id, r.mid, CAST(r.m AS DATE) AS alert_date,
       CASE WHEN f.mid IS NULL THEN 'retracted' ELSE 'changed' END AS outcome,
       r.w * 10000 + 300000 AS raised_ts, r.uids AS raised_uids, f.w * 10000 + 300000 AS final_ts, f.uids AS final_uids
FROM (SELECT * FROM x WHERE raised = 1) r LEFT JOIN (SELECT * FROM x WHERE raised = 0) f ON f.mid = r.mid AND f.m = r.m
WHERE f.mid IS NULL OR f.w <> r.w OR f.uids <> r.uids OR f.item_ids <> r.item_ids OR f.events <> r.events
"""


def coupon_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts behind coupon alerts, grouped by appearing in the same ones."""
    log = event_log(spark, data_dir)
    return al.coupon_rings(al.coupon_alerts(log, tasks=al.event_tasks(log)))


def orders_after_coupon(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Orders that followed a coupon of their buyer, and whether an alert names that coupon's taker."""
    log = event_log(spark, data_dir)
    return al.orders_after_coupon(rev.order_table(order_info(spark, data_dir)), log, al.coupon_alerts(log, tasks=al.event_tasks(log)), hours)


ORDERS_AFTER_COUPON_SQL = "WITH orders AS (" + ORDER_TABLE_SQL + "), alerts AS (" + COUPON_ALERTS_SQL + """),
o AS (SELECT *, epoch_ms(CAST(create_time AS TIMESTAMP)) - 28800000 AS t FROM orders),
c AS (SELECT DISTINCT seq, mid, uid, itemid, ts FROM event_log
      WHERE evid = 'coupon' AND mid IS NOT NULL AND uid IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT o.id, o.user_id, o.total_amount, c.*, row_number() OVER (PARTITION BY o.id ORDER BY c.ts DESC, c.seq DESC) AS rn
      FROM o JOIN c ON o.user_id = c.uid AND c.ts BETWEEN o.t - 86400000 AND o.t)
SELECT id AS order_id, user_id, total_amount, ts AS coupon_ts, mid AS coupon_mid, itemid AS coupon_item,
       EXISTS (SELECT 1 FROM alerts a WHERE a.mid = p.mid AND list_contains(a.uids, p.uid) AND p.ts >= a.ts - 300000 AND p.ts < a.ts) AS alerted
FROM p WHERE rn = 1
"""
