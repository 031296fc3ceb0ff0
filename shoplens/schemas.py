"""Explicit schemas of every table the jobs read or write.

Schemas are fixed and positional; nothing is inferred.  Times carry no
zone (``timestamp_ntz``) so that calendar days do not depend on the
session time zone.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SHOP_COLUMNS = (
    "shop_id",
    "city_name",
    "location_id",
    "per_pay",
    "score",
    "comment_cnt",
    "shop_level",
    "cate_1_name",
    "cate_2_name",
    "cate_3_name",
)

SHOPS = StructType(
    [
        StructField("shop_id", LongType()),
        StructField("city_name", StringType()),
        StructField("location_id", StringType()),
        StructField("per_pay", IntegerType()),
        StructField("score", IntegerType()),
        StructField("comment_cnt", IntegerType()),
        StructField("shop_level", IntegerType()),
        StructField("cate_1_name", StringType()),
        StructField("cate_2_name", StringType()),
        StructField("cate_3_name", StringType()),
    ]
)

# Payments and page views share one layout: who, where, when.
EVENTS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("shop_id", LongType()),
        StructField("ts", TimestampNTZType()),
    ]
)

GOODS = StructType(
    [
        StructField("goods_id", LongType()),
        StructField("cat_id", IntegerType()),
        StructField("price", IntegerType()),
        StructField("status", IntegerType()),
    ]
)

# A raw text drop: one row per line, line_id being the line's position.
TEXT_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("line", StringType()),
    ]
)

# A message of the payment topic, as a Kafka source delivers it once
# key and value are cast to text.
MESSAGES = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampNTZType()),
    ]
)

COUNTERS = StructType(
    [
        StructField("key", StringType()),
        StructField("value", LongType()),
        StructField("updated_at", TimestampNTZType()),
    ]
)

# Names of the tables in a data folder and the schema each is read with.
TABLE_SCHEMAS = {
    "shop_info": SHOPS,
    "user_pay": EVENTS,
    "user_view": EVENTS,
    "goods": GOODS,
    "shop_file": TEXT_LINES,
    "view_file": TEXT_LINES,
    "pay_file": TEXT_LINES,
    "pay_messages": MESSAGES,
    "counter_store": COUNTERS,
}
