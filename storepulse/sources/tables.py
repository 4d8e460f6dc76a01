"""Readers for the landed input tables.

Each table is Parquet under one folder, one file or folder per table name.
Reading with the declared schema (instead of inferring it) selects only the
columns a job uses, so the scan reads no other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table with its declared feed schema.

    Columns not in the schema (for example the user feed's names and e-mail)
    are not read at all.
    """
    schema = schemas.BY_TABLE.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def startup_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "startup_log")


def event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_log")


def order_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_info")


def order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_detail")


def user_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_info")


def raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_logs")


def db_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "db_changes")


def scan_day(spark: SparkSession, path: str, date_column: str, day: str,
             earlier: bool = False) -> DataFrame:
    """One date of a date-partitioned stored table, or every earlier date.

    The test is on the partition column, so only the matching folders are
    listed and read.
    """
    table = spark.read.parquet(path)
    d = F.lit(day).cast("date")
    return table.where(F.col(date_column) < d if earlier else F.col(date_column) == d)
