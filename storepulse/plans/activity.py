"""Ready-made activity queries over the landed startup log.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. The SQL
constants state the same results in plain SQL over the input tables; the
tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.functions.clock import local_instant_millis
from storepulse.operators import activity as act
from storepulse.plans.common import DEFAULT_CUTOFF, DEFAULT_DAY
from storepulse.sources.tables import startup_log


def _starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.startups(startup_log(spark, data_dir))


def dau_total(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Distinct devices with a startup on the local date; 0 when none."""
    return act.dau_total(_starts(spark, data_dir), day)


DAU_TOTAL_SQL = """
SELECT DATE '2024-03-10' AS log_date, count(DISTINCT mid) AS dau
FROM startup_log
WHERE mid IS NOT NULL AND ts IS NOT NULL
  AND DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) = DATE '2024-03-10'
"""


def dau_hourly(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Devices of the local date counted by the hour of their first startup."""
    return act.dau_hourly(_starts(spark, data_dir), day)


DAU_HOURLY_SQL = """
WITH firsts AS (
  SELECT mid, min(ts) AS first_ts FROM startup_log
  WHERE mid IS NOT NULL AND ts IS NOT NULL
    AND DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) = DATE '2024-03-10'
  GROUP BY mid)
SELECT CAST(((first_ts + 28800000) % 86400000) // 3600000 AS INTEGER) AS log_hour,
       count(*) AS devices
FROM firsts GROUP BY 1
"""


def new_devices(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Devices active on the date and on no earlier date, with their first time."""
    return act.new_devices(_starts(spark, data_dir), day)


NEW_DEVICES_SQL = """
WITH s AS (
  SELECT mid, ts, DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) AS d
  FROM startup_log WHERE mid IS NOT NULL AND ts IS NOT NULL)
SELECT mid, min(ts) AS first_ts FROM s
WHERE d = DATE '2024-03-10'
  AND mid NOT IN (SELECT mid FROM s WHERE d < DATE '2024-03-10')
GROUP BY mid
"""


def new_device_count(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """How many devices were first seen on the date."""
    return act.new_device_count(_starts(spark, data_dir), day)


NEW_DEVICE_COUNT_SQL = """
WITH s AS (
  SELECT mid, DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) AS d
  FROM startup_log WHERE mid IS NOT NULL AND ts IS NOT NULL)
SELECT DATE '2024-03-10' AS log_date,
       count(DISTINCT mid) FILTER (WHERE mid NOT IN (SELECT mid FROM s WHERE d < DATE '2024-03-10')) AS new_mid
FROM s WHERE d = DATE '2024-03-10'
"""


def new_devices_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every date, the devices whose first ever startup falls on it."""
    return act.new_devices_per_day(_starts(spark, data_dir))


NEW_DEVICES_PER_DAY_SQL = """
WITH f AS (SELECT mid, min(ts) AS t FROM startup_log
           WHERE mid IS NOT NULL AND ts IS NOT NULL GROUP BY mid)
SELECT DATE '1970-01-01' + CAST((t + 28800000) // 86400000 AS INTEGER) AS first_date,
       count(*) AS devices
FROM f GROUP BY 1
"""


def device_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: first time, its date, the user of that startup, active days."""
    return act.device_first_seen(_starts(spark, data_dir))


DEVICE_FIRST_SEEN_SQL = """
WITH s AS (SELECT mid, uid, ts,
                  DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) AS d
           FROM startup_log WHERE mid IS NOT NULL AND ts IS NOT NULL),
agg AS (SELECT mid, min(ts) AS first_ts, count(DISTINCT d) AS active_days FROM s GROUP BY mid)
SELECT a.mid, a.first_ts,
       DATE '1970-01-01' + CAST((a.first_ts + 28800000) // 86400000 AS INTEGER) AS first_date,
       (SELECT min(s.uid) FROM s WHERE s.mid = a.mid AND s.ts = a.first_ts) AS first_uid,
       a.active_days
FROM agg a
"""


def unseen_devices(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Startups arriving from the cut-off on whose (date, device) was not yet recorded."""
    return act.unseen_devices(_starts(spark, data_dir), local_instant_millis(cutoff))


UNSEEN_DEVICES_SQL = """
WITH s AS (SELECT DISTINCT seq, mid, ts, epoch_ms(arrival_ts) AS arr,
                  DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) AS log_date
           FROM startup_log WHERE mid IS NOT NULL AND ts IS NOT NULL),
rec AS (SELECT DISTINCT log_date, mid FROM s WHERE arr < 1710000000000)
SELECT seq, mid, log_date, ts FROM s
WHERE arr >= 1710000000000
  AND NOT EXISTS (SELECT 1 FROM rec WHERE rec.log_date = s.log_date AND rec.mid = s.mid)
"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour: rows read, valid, distinct (date, device) and new pairs."""
    return act.stage_counts(startup_log(spark, data_dir))


STAGE_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT seq, mid, ts,
                  epoch_ms(arrival_ts) - epoch_ms(arrival_ts) % 3600000 AS b
           FROM startup_log),
v AS (SELECT b, mid, DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) AS d
      FROM r WHERE mid IS NOT NULL AND ts IS NOT NULL),
reads AS (SELECT b, count(*) AS read,
                 count(*) FILTER (WHERE mid IS NOT NULL AND ts IS NOT NULL) AS valid
          FROM r GROUP BY b),
inb AS (SELECT b, count(*) AS in_batch FROM (SELECT DISTINCT b, d, mid FROM v) GROUP BY b),
nw AS (SELECT b, count(*) AS new FROM (SELECT d, mid, min(b) AS b FROM v GROUP BY d, mid) GROUP BY b)
SELECT make_timestamp(reads.b * 1000) AS batch_hour, read, valid,
       coalesce(in_batch, 0) AS in_batch, coalesce(new, 0) AS new
FROM reads LEFT JOIN inb USING (b) LEFT JOIN nw USING (b)
"""


def dau_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate active devices per date, from a fixed-size sketch."""
    return act.dau_approx(_starts(spark, data_dir))


def daily_active_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily active table rebuilt in batch from the whole startup history."""
    return act.first_startups(_starts(spark, data_dir))


DAILY_ACTIVE_SQL = """
WITH s AS (SELECT DISTINCT seq, mid, uid, appid, area, os, ch, type, vs, ts,
                  DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) AS log_date,
                  CAST(((ts + 28800000) % 86400000) // 3600000 AS INTEGER) AS log_hour
           FROM startup_log WHERE mid IS NOT NULL AND ts IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY log_date, mid
                                   ORDER BY ts, uid ASC NULLS LAST, seq) AS rn FROM s)
SELECT mid, uid, appid, area, os, ch, type, vs, ts, log_date, log_hour FROM r WHERE rn = 1
"""


def daily_active_arrival_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active rows under the first-to-arrive rule, in batch."""
    return act.first_arrivals(_starts(spark, data_dir))


DAILY_ACTIVE_ARRIVAL_SQL = """
WITH s AS (SELECT DISTINCT seq, mid, uid, appid, area, os, ch, type, vs, ts,
                  DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) AS log_date,
                  CAST(((ts + 28800000) % 86400000) // 3600000 AS INTEGER) AS log_hour
           FROM startup_log WHERE mid IS NOT NULL AND ts IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY seq) AS rn FROM s)
SELECT mid, uid, appid, area, os, ch, type, vs, ts, seq, log_date, log_hour FROM r WHERE rn = 1
"""


DAU_BY_DATE_SQL = """
SELECT DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) AS log_date,
       count(DISTINCT mid) AS dau
FROM startup_log WHERE mid IS NOT NULL AND ts IS NOT NULL GROUP BY 1
"""


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many devices of each first active date come back on every later day."""
    return act.device_retention(act.startups(startup_log(spark, data_dir)))


DEVICE_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT mid, DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) AS d
           FROM startup_log WHERE mid IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT mid, min(d) AS f FROM d GROUP BY mid),
n AS (SELECT f, count(*) AS n FROM f GROUP BY f),
b AS (SELECT f.f, CAST(d.d - f.f AS INTEGER) AS o, count(*) AS c FROM d JOIN f ON d.mid = f.mid GROUP BY 1, 2)
SELECT b.f AS first_date, b.o AS day_offset, b.c AS devices, b.c / CAST(n.n AS DOUBLE) AS share FROM b JOIN n ON b.f = n.f
"""
