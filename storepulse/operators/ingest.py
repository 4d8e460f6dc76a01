"""Ingestion: app logs from the collector and row changes of the shop database.

App logs arrive as raw JSON bodies. Each body that is a JSON object is
stamped with its receive time (replacing any client ``ts``) and routed: a
``type`` of exactly ``event`` goes to the event feed, anything else, a
missing type included, to the startup feed. Other bodies are quarantined
with a reason instead of failing the job.

Database changes arrive as entries holding the after-images of the rows they
touched. Inserted orders, order lines and users (and, optionally, user
updates) are kept, and every touched row becomes one JSON object for its
table's feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions.clock import local_date
from storepulse.operators.revenue import latest_per_key

EVENT_TOPIC = "event"
STARTUP_TOPIC = "startup"
SHOP_DB = "shop"
ROUTED_TABLES = ("order_info", "order_detail", "user_info")


def _body_object() -> Column:
    # A JSON object as a map of field name to JSON value; null for anything else.
    return F.expr("try_variant_get(try_parse_json(body), '$', 'map<string,variant>')")


def classify_logs(raw: DataFrame) -> DataFrame:
    """Adds ``_fields`` (the body's fields) and ``reason`` (null for a good body)."""
    # An object may repeat a field name; the last one counts.
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value. Text after it breaks one of these two wrappers, or adds an element.
    listed = F.expr("try_variant_get(try_parse_json(concat('[', body, ']')), '$', 'array<variant>')")
    parsed = F.when(F.expr("try_parse_json(concat('{\"v\":', body, '}'))").isNotNull() & (F.size(listed) == 1), F.lit(True))
    reason = (F.when(F.col("body").isNull() | F.col("body").rlike(r"^\s*$"), "empty")
              .when(parsed.isNull(), "not_json")
              .when(F.col("_fields").isNull(), "not_object"))
    return raw.withColumn("_fields", _body_object()).withColumn("reason", reason)


def log_rejects(raw: DataFrame) -> DataFrame:
    """Bodies that are not JSON objects, with ``empty``, ``not_json`` or ``not_object``."""
    return (classify_logs(raw).where(F.col("reason").isNotNull())
            .select("log_id", "received_at", "body", "reason"))


def stamp_and_route(raw: DataFrame) -> DataFrame:
    """(log_id, topic, ts, log_date, value) for every body that is a JSON object.

    ``ts`` is the receive time in epoch milliseconds; the value keeps every
    other field of the body unchanged and adds ``ts`` as a number.
    """
    good = classify_logs(raw).where(F.col("reason").isNull())
    ts = F.unix_millis("received_at")
    kept = F.map_filter("_fields", lambda k, v: k != F.lit("ts"))
    stamped = F.map_concat(kept, F.create_map(F.lit("ts"), F.expr("parse_json(cast(unix_millis(received_at) as string))")))
    type_text = F.expr("try_variant_get(_fields['type'], '$', 'string')")
    topic = F.when(F.coalesce(type_text == F.lit(EVENT_TOPIC), F.lit(False)), EVENT_TOPIC).otherwise(STARTUP_TOPIC)
    return good.select("log_id", topic.alias("topic"), ts.alias("ts"),
                       local_date(ts).alias("log_date"), F.to_json(stamped).alias("value"))


def decode_records(values: DataFrame, schema: T.StructType, value: str = "value") -> DataFrame:
    """Typed rows from JSON record text, plus ``reason`` for records that fail.

    Every field is decoded as text first: a quoted ``"349.0"`` and a bare
    ``37`` both survive, where decoding straight to a number would turn the
    quoted form into null. Fields are then typed with ``try_cast``; fields the
    schema does not name are ignored. Columns of ``values`` other than the
    text column are kept.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    parsed = F.from_json(F.col(value), as_text)
    is_object = F.expr(f"try_variant_get(try_parse_json({value}), '$', 'map<string,variant>')").isNotNull()
    keep = [c for c in values.columns if c != value and c not in schema.fieldNames()]
    return values.select(
        *keep,
        *[parsed[f.name].try_cast(f.dataType).alias(f.name) for f in schema.fields],
        F.when(~F.coalesce(is_object, F.lit(False)), "not_object").alias("reason"))


def route_changes(changes: DataFrame, user_updates: bool = False, database: str = SHOP_DB) -> DataFrame:
    """Row-data entries of the shop database that insert into a routed table.

    With ``user_updates`` user UPDATEs are kept too; deletes never are.
    Names are compared exactly.
    """
    insert = F.col("operation") == "INSERT"
    user_ok = insert | (F.col("operation") == "UPDATE") if user_updates else insert
    op_ok = F.when(F.col("table_name") == "user_info", user_ok).otherwise(insert)
    return (changes.where((F.col("entry_type") == "ROWDATA") & (F.col("db_name") == database)
                          & F.col("table_name").isin(*ROUTED_TABLES) & op_ok)
            .withColumn("topic", F.col("table_name")))


def flatten_changes(routed: DataFrame) -> DataFrame:
    """One row per (entry, row_no): the row's columns as a name-to-text map.

    Images are exploded and regrouped by (seq, row_no); an entry touching
    many rows spreads over many tasks instead of being rebuilt in one row.
    Columns are kept in name order, so the JSON text is reproducible.
    """
    images = routed.select("seq", "topic", "operation", F.explode("row_images").alias("img"))
    return (images.groupBy("seq", F.col("img.row_no").alias("row_no"))
            .agg(F.first("topic").alias("topic"), F.first("operation").alias("operation"),
                 F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col("img.name"), F.col("img.value")))))
                 .alias("columns")))


def change_records(changes: DataFrame, user_updates: bool = False) -> DataFrame:
    """(seq, row_no, topic, operation, value) with the row as a JSON object of strings."""
    flat = flatten_changes(route_changes(changes, user_updates))
    return flat.select("seq", "row_no", "topic", "operation", F.to_json("columns").alias("value"))


def user_dimension_from_changes(changes: DataFrame) -> DataFrame:
    """The user dimension straight from the change feed: latest image per user id."""
    flat = flatten_changes(route_changes(changes, user_updates=True)
                           .where(F.col("table_name") == "user_info"))
    images = flat.select("seq", "row_no",
                         *[F.col("columns").getItem(c).alias(c)
                           for c in ("id", "login_name", "user_level", "birthday", "gender")])
    images = images.where(F.col("id").isNotNull())
    return latest_per_key(images, ["id"], ["login_name", "user_level", "birthday", "gender", "seq", "row_no"],
                          order=[F.col("seq"), F.col("row_no")])
