"""The payment topic: publish payments as messages, read them back as a stream.

A message is keyed by user id; its value is ``shop_id,yyyy-MM-dd HH:mm:ss``.
The transport is a Spark source or sink format: ``kafka`` on a cluster,
or a file format (Parquet) holding the same columns, which also serves
to replay a topic dump.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.parsing import field, split_fields, strict_long, strict_timestamp
from shoplens.schemas import MESSAGES

PAYMENT_TOPIC = "user_pay"
REASON = "reason"


def payment_messages(payments: DataFrame) -> DataFrame:
    """(key, value) per payment: user id as text; shop id, comma, time.

    A NULL user id gives a NULL key; a NULL shop id or time becomes empty
    text in its place, so the comma always separates two fields.  Times are
    written as they stand, without the session's time zone.
    """
    value = F.concat(
        F.coalesce(F.col("shop_id").cast("string"), F.lit("")),
        F.lit(","),
        F.coalesce(F.substring(F.col("ts").cast("string"), 1, 19), F.lit("")),
    )
    return payments.select(F.col("user_id").cast("string").alias("key"), value.alias("value"))


def publish(
    messages: DataFrame,
    fmt: str = "kafka",
    topic: str = PAYMENT_TOPIC,
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Write (key, value) messages to the topic, one message per row.

    Every task writes its own partition of the rows: there is no global
    order, which counting does not need.  The Kafka sink is at-least-once,
    so a retried task may publish some messages twice.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        messages.write.format("kafka").option("topic", topic).options(**opts).save()
    else:
        messages.withColumn("topic", F.lit(topic)).write.mode("append").format(fmt).options(
            **opts
        ).save(path)


def read_topic(
    spark: SparkSession,
    fmt: str = "kafka",
    topic: str = PAYMENT_TOPIC,
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The topic as a stream of messages with text key and value.

    A new query starts from the earliest offset; once it has a checkpoint
    it resumes where it stopped.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        raw = (
            spark.readStream.format("kafka")
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .options(**opts)
            .load()
        )
        return raw.select(
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "topic",
            "partition",
            "offset",
            F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        )
    return spark.readStream.schema(MESSAGES).format(fmt).options(**opts).load(path)


def _reason(n: Column, shop_id: Column, ts: Column) -> Column:
    return (
        F.when(F.col("value").isNull(), F.lit("empty"))
        .when(n != 2, F.lit("field_count"))
        .when(shop_id.isNull(), F.lit("shop_id"))
        .when(ts.isNull(), F.lit("ts"))
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message: partition, offset, user_id, shop_id, ts, value, reason.

    The value must split into exactly two fields, blanks around each
    ignored: a 64-bit decimal shop id and a real time
    ``yyyy-MM-dd HH:mm:ss`` with an optional ``.0``.  ``reason`` is NULL for
    a well-formed message and names the first problem otherwise.  The key
    gives user_id, NULL when it is missing or not an integer.
    """
    fields = split_fields(F.col("value"))
    shop_id = strict_long(field(fields, 0))
    ts = strict_timestamp(field(fields, 1))
    return messages.select(
        "partition",
        "offset",
        strict_long(F.col("key")).alias("user_id"),
        shop_id.alias("shop_id"),
        ts.alias("ts"),
        "value",
        _reason(F.size(fields), shop_id, ts).alias(REASON),
    )


def well_formed(decoded: DataFrame) -> DataFrame:
    """Decoded payments: partition, offset, user_id, shop_id, ts."""
    return decoded.where(F.col(REASON).isNull()).select(
        "partition", "offset", "user_id", "shop_id", "ts"
    )
