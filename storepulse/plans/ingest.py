"""Ready-made ingestion queries, in batch over the landed raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators import ingest as ing
from storepulse.sources.tables import db_changes, raw_logs


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected log bodies that are not JSON objects, with the reason."""
    return ing.log_rejects(raw_logs(spark, data_dir))


def stamped_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected logs stamped with their receive time and routed, in batch."""
    return ing.stamp_and_route(raw_logs(spark, data_dir))


def change_records(spark: SparkSession, data_dir: str, user_updates: bool = False) -> DataFrame:
    """Flattened rows of routed database changes, one JSON record each."""
    out = ing.change_records(db_changes(spark, data_dir), user_updates)
    return out if user_updates else out.drop("operation")


def change_records_with_user_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened routed changes, with user updates kept."""
    return change_records(spark, data_dir, user_updates=True)


def user_dimension_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension built from the change feed: latest image per id."""
    return ing.user_dimension_from_changes(db_changes(spark, data_dir))


CHANGE_RECORDS_SQL = """
WITH e AS (SELECT * FROM db_changes
           WHERE entry_type = 'ROWDATA' AND db_name = 'shop' AND operation = 'INSERT'
             AND table_name IN ('order_info', 'order_detail', 'user_info')),
i AS (SELECT seq, table_name, unnest(row_images) AS img FROM e)
SELECT seq, img.row_no AS row_no, table_name AS topic,
       to_json(map_from_entries(list({'k': img.name, 'v': img.value} ORDER BY img.name, img.value))) AS value
FROM i GROUP BY seq, img.row_no, table_name
"""

CHANGE_RECORDS_WITH_USER_UPDATES_SQL = """
WITH e AS (SELECT * FROM db_changes
           WHERE entry_type = 'ROWDATA' AND db_name = 'shop'
             AND ((table_name IN ('order_info', 'order_detail') AND operation = 'INSERT')
               OR (table_name = 'user_info' AND operation IN ('INSERT', 'UPDATE')))),
i AS (SELECT seq, table_name, operation, unnest(row_images) AS img FROM e)
SELECT seq, img.row_no AS row_no, table_name AS topic, operation,
       to_json(map_from_entries(list({'k': img.name, 'v': img.value} ORDER BY img.name, img.value))) AS value
FROM i GROUP BY seq, img.row_no, table_name, operation
"""

USER_DIMENSION_FROM_CHANGES_SQL = """
WITH e AS (SELECT * FROM db_changes
           WHERE entry_type = 'ROWDATA' AND db_name = 'shop' AND table_name = 'user_info'
             AND operation IN ('INSERT', 'UPDATE')),
i AS (SELECT seq, unnest(row_images) AS img FROM e),
r AS (SELECT seq, img.row_no AS row_no,
             max(img.value) FILTER (WHERE img.name = 'id') AS id,
             max(img.value) FILTER (WHERE img.name = 'login_name') AS login_name,
             max(img.value) FILTER (WHERE img.name = 'user_level') AS user_level,
             max(img.value) FILTER (WHERE img.name = 'birthday') AS birthday,
             max(img.value) FILTER (WHERE img.name = 'gender') AS gender
      FROM i GROUP BY seq, img.row_no),
k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_no DESC) AS rn
      FROM r WHERE id IS NOT NULL)
SELECT id, login_name, user_level, birthday, gender, seq, row_no FROM k WHERE rn = 1
"""

LOG_REJECTS_SQL = r"""
SELECT log_id, CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS received_at, body,
       CASE WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN 'empty'
            WHEN NOT json_valid(body) THEN 'not_json'
            ELSE 'not_object' END AS reason
FROM raw_logs
WHERE body IS NULL OR regexp_matches(body, '^\s*$') OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'
"""
