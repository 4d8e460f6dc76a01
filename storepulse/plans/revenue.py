"""Ready-made order queries: the cleaned order table, rejects and order value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import revenue as rev
from storepulse.plans.common import DEFAULT_DAY
from storepulse.sources.tables import order_info


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned order table rebuilt in batch from all order deliveries."""
    return rev.order_table(order_info(spark, data_dir))


ORDER_TABLE_SQL = r"""
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
  FROM order_info
  WHERE regexp_matches(create_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_matches(regexp_replace(total_amount, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]{1,2})?$'))
SELECT id, province_id, consignee, order_comment,
       regexp_replace(consignee_tel, '(\w{3})\w*(\w{4})', '\1****\2', 'g') AS consignee_tel,
       order_status, payment_way, user_id, img_url,
       CAST(regexp_replace(total_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) AS total_amount,
       expire_time, delivery_address, create_time, operate_time, tracking_no, parent_order_id,
       out_trade_no, trade_body,
       CAST(substr(create_time, 1, 10) AS DATE) AS create_date,
       CAST(substr(create_time, 12, 2) AS INTEGER) AS create_hour
FROM v WHERE rn = 1
"""


def order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order deliveries whose creation time or amount cannot be read, with the reason."""
    return rev.order_rejects(order_info(spark, data_dir))


ORDER_REJECTS_SQL = r"""
WITH c AS (
  SELECT seq, id, create_time, total_amount,
         coalesce(regexp_matches(create_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                  AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS time_ok,
         coalesce(regexp_matches(regexp_replace(total_amount, '^\s+|\s+$', '', 'g'),
                                 '^-?[0-9]+(\.[0-9]{1,2})?$'), false) AS amount_ok
  FROM order_info)
SELECT seq, id, create_time, total_amount,
       CASE WHEN NOT time_ok THEN 'bad_time' ELSE 'bad_amount' END AS reason
FROM c WHERE NOT (time_ok AND amount_ok)
"""


def gmv_total(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Order value created on the date, whatever the status; null when none."""
    return rev.gmv_total(rev.order_amounts(rev.created_on(order_info(spark, data_dir), day)), day)


GMV_TOTAL_SQL = r"""
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
  FROM order_info
  WHERE regexp_matches(create_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_matches(regexp_replace(total_amount, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]{1,2})?$'))
SELECT DATE '2024-03-10' AS create_date,
       CAST(sum(CAST(regexp_replace(total_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS gmv
FROM v WHERE rn = 1 AND CAST(substr(create_time, 1, 10) AS DATE) = DATE '2024-03-10'
"""


def gmv_hourly(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Order value of the date by creation hour."""
    return rev.gmv_hourly(rev.order_amounts(rev.created_on(order_info(spark, data_dir), day)), day)


GMV_HOURLY_SQL = r"""
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
  FROM order_info
  WHERE regexp_matches(create_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_matches(regexp_replace(total_amount, '^\s+|\s+$', '', 'g'), '^-?[0-9]+(\.[0-9]{1,2})?$'))
SELECT CAST(substr(create_time, 12, 2) AS INTEGER) AS create_hour,
       CAST(sum(CAST(regexp_replace(total_amount, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS gmv
FROM v WHERE rn = 1 AND CAST(substr(create_time, 1, 10) AS DATE) = DATE '2024-03-10'
GROUP BY 1
"""
