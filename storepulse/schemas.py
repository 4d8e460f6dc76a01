"""Schemas of the feeds, as they arrive on the wire.

Every text field is a string, even ids, prices and quantities: decoding with
all-string fields keeps quoted and bare numbers alike, and typing happens in
one place with ``try_cast``. ``seq`` and ``arrival_ts`` come from the feed.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()


def _strings(names: list[str]) -> list[T.StructField]:
    return [T.StructField(n, _S) for n in names]


FEED_FIELDS = [T.StructField("seq", T.LongType()), T.StructField("arrival_ts", T.TimestampType())]

STARTUP_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs"]
EVENT_FIELDS = ["mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid"]
ORDER_FIELDS = ["id", "province_id", "consignee", "order_comment", "consignee_tel",
                "order_status", "payment_way", "user_id", "img_url", "total_amount",
                "expire_time", "delivery_address", "create_time", "operate_time",
                "tracking_no", "parent_order_id", "out_trade_no", "trade_body"]
DETAIL_FIELDS = ["id", "order_id", "sku_name", "sku_id", "order_price", "img_url", "sku_num"]
USER_FIELDS = ["id", "login_name", "user_level", "birthday", "gender"]

STARTUP = T.StructType(FEED_FIELDS + _strings(STARTUP_FIELDS) + [T.StructField("ts", T.LongType())])
EVENT = T.StructType(FEED_FIELDS + _strings(EVENT_FIELDS) + [T.StructField("ts", T.LongType())])
ORDER = T.StructType(FEED_FIELDS + _strings(ORDER_FIELDS))
DETAIL = T.StructType(FEED_FIELDS + _strings(DETAIL_FIELDS))
# The user feed carries more columns (names, phone, e-mail); they are ignored.
USER = T.StructType(FEED_FIELDS + _strings(USER_FIELDS))

RAW_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", _S),
])

ROW_IMAGE = T.StructType([
    T.StructField("row_no", T.IntegerType()),
    T.StructField("name", _S),
    T.StructField("value", _S),
])
CHANGE = T.StructType(FEED_FIELDS + [
    T.StructField("entry_type", _S),
    T.StructField("db_name", _S),
    T.StructField("table_name", _S),
    T.StructField("operation", _S),
    T.StructField("row_images", T.ArrayType(ROW_IMAGE)),
])

BY_TABLE = {
    "startup_log": STARTUP,
    "event_log": EVENT,
    "order_info": ORDER,
    "order_detail": DETAIL,
    "user_info": USER,
    "raw_logs": RAW_LOG,
    "db_changes": CHANGE,
}
