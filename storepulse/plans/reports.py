"""Ready-made dashboard reports over the startup log and the order feed."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import activity as act
from storepulse.operators import health
from storepulse.operators import reports as rep
from storepulse.operators import revenue as rev
from storepulse.plans.common import DEFAULT_DAY
from storepulse.plans.revenue import ORDER_REJECTS_SQL
from storepulse.plans.sales import LINE_REJECTS_SQL
from storepulse.sources.tables import event_log, order_detail, order_info, startup_log, user_info


def _inputs(spark: SparkSession, data_dir: str, *days: str) -> tuple[DataFrame, DataFrame]:
    """Startups, and the order amounts of ``days`` (none given: of all dates)."""
    orders = order_info(spark, data_dir)
    return act.startups(startup_log(spark, data_dir)), rev.order_amounts(rev.created_on(orders, *days) if days else orders)


def realtime_total(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Active devices, new devices and order value of the date, as three rows."""
    return rep.realtime_total(*_inputs(spark, data_dir, day), day)


def hourly_compare(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Hourly active devices and order value for the date and the day before."""
    return rep.hourly_compare(*_inputs(spark, data_dir, day, str(date.fromisoformat(day) - timedelta(days=1))), day)


def daily_totals_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily totals for every date."""
    return rep.daily_totals_all_dates(*_inputs(spark, data_dir))


def hourly_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly active devices and order value for every date."""
    return rep.hourly_all_dates(*_inputs(spark, data_dir))


_ORDERS_CTE = r"""
o AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM order_info
    WHERE regexp_matches(create_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
      AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
      AND regexp_matches(regexp_replace(total_amount, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]{1,2})?$'))
  WHERE rn = 1),
ov AS (SELECT CAST(substr(create_time, 1, 10) AS DATE) AS d, CAST(substr(create_time, 12, 2) AS INTEGER) AS h,
              CAST(regexp_replace(total_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) AS amt FROM o),
s AS (SELECT mid, ts, DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) AS d
      FROM startup_log WHERE mid IS NOT NULL AND ts IS NOT NULL),
"""

REALTIME_TOTAL_SQL = "WITH " + _ORDERS_CTE + """
x AS (SELECT 1)
SELECT 1 AS position, 'dau' AS id, 'Active devices' AS name,
       CAST((SELECT count(DISTINCT mid) FROM s WHERE d = DATE '2024-03-10') AS DECIMAL(38,2)) AS value
UNION ALL
SELECT 2, 'new_mid', 'New devices',
       CAST((SELECT count(DISTINCT mid) FROM s WHERE d = DATE '2024-03-10'
             AND mid NOT IN (SELECT mid FROM s WHERE d < DATE '2024-03-10')) AS DECIMAL(38,2))
UNION ALL
SELECT 3, 'order_amount', 'Order value',
       CAST((SELECT sum(amt) FROM ov WHERE d = DATE '2024-03-10') AS DECIMAL(38,2))
"""

HOURLY_COMPARE_SQL = "WITH " + _ORDERS_CTE + """
f AS (SELECT d, mid, min(ts) AS t FROM s WHERE d IN (DATE '2024-03-10', DATE '2024-03-09') GROUP BY d, mid)
SELECT 'dau' AS metric, CASE WHEN d = DATE '2024-03-10' THEN 'today' ELSE 'yesterday' END AS day,
       CAST(((t + 28800000) % 86400000) // 3600000 AS INTEGER) AS hour, CAST(count(*) AS DECIMAL(38,2)) AS value
FROM f GROUP BY 2, 3
UNION ALL
SELECT 'order_amount', CASE WHEN d = DATE '2024-03-10' THEN 'today' ELSE 'yesterday' END, h,
       CAST(sum(amt) AS DECIMAL(38,2))
FROM ov WHERE d IN (DATE '2024-03-10', DATE '2024-03-09') GROUP BY 2, 3
"""

DAILY_TOTALS_ALL_DATES_SQL = "WITH " + _ORDERS_CTE + """
p AS (SELECT DISTINCT d, mid FROM s),
a AS (SELECT d, count(*) AS dau FROM p GROUP BY d),
n AS (SELECT d, count(*) AS new_mid FROM (SELECT mid, min(d) AS d FROM p GROUP BY mid) GROUP BY d),
g AS (SELECT d, CAST(sum(amt) AS DECIMAL(38,2)) AS order_amount FROM ov GROUP BY d),
ds AS (SELECT d FROM a UNION SELECT d FROM g)
SELECT ds.d AS log_date, coalesce(dau, 0) AS dau, coalesce(new_mid, 0) AS new_mid, order_amount
FROM ds LEFT JOIN a USING (d) LEFT JOIN n USING (d) LEFT JOIN g USING (d)
"""

HOURLY_ALL_DATES_SQL = "WITH " + _ORDERS_CTE + """
f AS (SELECT d, mid, min(ts) AS t FROM s GROUP BY d, mid),
a AS (SELECT d, CAST(((t + 28800000) % 86400000) // 3600000 AS INTEGER) AS h, count(*) AS dau FROM f GROUP BY 1, 2),
g AS (SELECT d, h, CAST(sum(amt) AS DECIMAL(38,2)) AS order_amount FROM ov GROUP BY d, h),
k AS (SELECT d, h FROM a UNION SELECT d, h FROM g)
SELECT k.d AS log_date, k.h AS hour, coalesce(dau, 0) AS dau, order_amount
FROM k LEFT JOIN a USING (d, h) LEFT JOIN g USING (d, h)
"""


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the live dashboard was off at the end of each date."""
    return rep.late_data_restatement(act.startups(startup_log(spark, data_dir)), order_info(spark, data_dir))


LATE_DATA_RESTATEMENT_SQL = r"""
WITH s AS (SELECT mid, epoch_ms(arrival_ts) AS a, DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) AS d
           FROM startup_log WHERE mid IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT id, seq, epoch_ms(arrival_ts) AS a, CAST(substr(create_time, 1, 10) AS DATE) AS d,
             CAST(regexp_replace(total_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) AS amt
      FROM order_info
      WHERE id IS NOT NULL
        AND regexp_matches(create_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
        AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
        AND regexp_matches(regexp_replace(total_amount, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]{1,2})?$')),
days AS (SELECT d, (epoch_ms(CAST(d AS TIMESTAMP)) + 86400000 - 28800000) AS e FROM (SELECT d FROM s UNION SELECT d FROM v)),
u AS (SELECT days.d, count(DISTINCT mid) FILTER (WHERE a < e) AS dau_at_close, count(DISTINCT mid) AS dau
      FROM days JOIN s ON s.d = days.d GROUP BY days.d),
c AS (SELECT days.d, v.id, arg_max(v.d, seq) AS od, arg_max(amt, seq) AS amt FROM days JOIN v ON v.a < days.e GROUP BY 1, 2),
cs AS (SELECT d, sum(amt) AS x FROM c WHERE od = d GROUP BY d),
f AS (SELECT id, arg_max(d, seq) AS d, arg_max(amt, seq) AS amt FROM v GROUP BY id),
fs AS (SELECT d, sum(amt) AS x FROM f GROUP BY d)
SELECT days.d AS log_date, coalesce(dau_at_close, 0) AS dau_at_close, coalesce(dau, 0) AS dau,
       CAST(cs.x AS DECIMAL(38,2)) AS amount_at_close, CAST(fs.x AS DECIMAL(38,2)) AS order_amount
FROM days LEFT JOIN u ON u.d = days.d LEFT JOIN cs ON cs.d = days.d LEFT JOIN fs ON fs.d = days.d
WHERE u.d IS NOT NULL OR cs.d IS NOT NULL OR fs.d IS NOT NULL
"""


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, repeats, unusable and late ones and the longest silence of each feed and arrival date."""
    return health.feed_health(*(table(spark, data_dir) for table in (startup_log, event_log, order_info, order_detail, user_info)))


FEED_HEALTH_SQL = "WITH bad_order AS (" + ORDER_REJECTS_SQL + "), bad_line AS (" + LINE_REJECTS_SQL + r"""),
r AS (
  SELECT 'startup' AS feed, arrival_ts, seq, CAST(seq AS VARCHAR) AS k, mid IS NULL OR ts IS NULL AS bad, make_timestamp((ts + 28800000) * 1000) AS own FROM startup_log
  UNION ALL SELECT 'event', arrival_ts, seq, CAST(seq AS VARCHAR), mid IS NULL OR ts IS NULL, make_timestamp((ts + 28800000) * 1000) FROM event_log
  UNION ALL SELECT 'order', arrival_ts, seq, id, seq IN (SELECT seq FROM bad_order),
         CASE WHEN regexp_matches(create_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN try_strptime(create_time, '%Y-%m-%d %H:%M:%S') END FROM order_info
  UNION ALL SELECT 'line', arrival_ts, seq, id, seq IN (SELECT seq FROM bad_line), NULL FROM order_detail
  UNION ALL SELECT 'user', arrival_ts, seq, id, false, NULL FROM user_info),
d AS (SELECT *, epoch_us(arrival_ts) AS us, CAST(make_timestamp(epoch_us(arrival_ts) + 28800000000) AS DATE) AS day,
             row_number() OVER (PARTITION BY feed, k ORDER BY seq) > 1 AS again FROM r),
g AS (SELECT *, us - lag(us) OVER (PARTITION BY feed, day ORDER BY us) AS gap FROM d)
SELECT feed, day AS arrival_date, count(*) AS records, count(*) FILTER (WHERE again) AS repeats, count(*) FILTER (WHERE bad) AS unusable,
       CASE WHEN feed NOT IN ('line', 'user') THEN count(*) FILTER (WHERE CAST(own AS DATE) < day) END AS late,
       CAST(coalesce(max(gap), 0) // 1000 AS BIGINT) AS longest_silence_ms
FROM g GROUP BY feed, day
"""
