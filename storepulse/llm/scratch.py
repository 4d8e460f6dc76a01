"""Intermediate tables in the folder that a cluster's machines share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_folder(spark: SparkSession) -> str:
    """A path for a new folder below ``spark.checkpoint.dir``.

    If that setting is absent, a session on one machine gets a temporary
    folder; any other session is refused, since its machines would not see
    each other's files.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        shared = tempfile.mkdtemp(prefix="storepulse-")
    return f"{shared.rstrip('/')}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df``, written as Parquet and read again.

    The result doesn't depend on earlier steps, survives lost executors, and has
    a known size, by which Spark chooses between a broadcast and a shuffled join.
    """
    path = scratch_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
