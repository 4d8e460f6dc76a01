"""Streaming readers for the feeds the jobs consume.

A feed is either a Kafka topic of JSON strings or a folder of landed files
with the feed schema (``seq``, ``arrival_ts`` and the record fields). Both
give a streaming DataFrame with the same columns, so jobs do not care which.
The Kafka path needs the Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.sources.tables import table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_landed_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed Parquet table read as a stream, with an explicit schema.

    A table stored as a folder is streamed file by file; a table stored as a
    single file is streamed from its folder with a file-name filter.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def read_file_feed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of feed files (Parquet or JSON lines) read as a stream."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def read_kafka_feed(spark: SparkSession, servers: str, topic: str, schema: T.StructType,
                    starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic of JSON records, decoded with all-string fields.

    The record's timestamp becomes ``arrival_ts``; its offset is ``seq``,
    which orders records within one partition (key user records by id).
    Each query keeps its own offsets in its checkpoint.
    """
    fields = [f for f in schema.fields if f.name not in ("seq", "arrival_ts")]
    # Decode every field as text: quoted and bare numbers both survive, and
    # typing is a try_cast that yields null instead of failing the batch.
    body = T.StructType([T.StructField(f.name, T.StringType()) for f in fields])
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    decoded = raw.select(F.col("offset").alias("seq"), F.col("timestamp").alias("arrival_ts"),
                         F.from_json(F.col("value").cast("string"), body).alias("r"))
    return decoded.select("seq", "arrival_ts",
                          *[F.col(f"r.{f.name}").try_cast(f.dataType).alias(f.name) for f in fields])
