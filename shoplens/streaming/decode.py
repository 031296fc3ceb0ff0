"""Decode the payment topic into payment rows, setting malformed messages aside.

One streaming query reads the topic once and writes every message,
decoded, to a Parquet file sink partitioned by ``status``: ``ok`` for
well-formed payments and ``refused`` for the quarantine, which keeps the
partition, offset, raw value and reason.  The file sink commits each
batch exactly once through its own log, so a batch run again after a
failure is never written twice, and readers of the folder see committed
batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources.topic import REASON, decode_messages

STATUS = "status"
OK = "ok"
REFUSED = "refused"
DECODED = f"partition int, offset long, user_id long, shop_id long, ts timestamp_ntz, value string, {REASON} string, {STATUS} string"
DECODED_COLUMNS = ["partition", "offset", "user_id", "shop_id", "ts"]


def start_decode(
    messages: DataFrame,
    out_path: str,
    checkpoint: str,
    trigger: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Decode every message into ``out_path``, well-formed and refused apart."""
    decoded = decode_messages(messages).withColumn(
        STATUS, F.when(F.col(REASON).isNull(), F.lit(OK)).otherwise(F.lit(REFUSED))
    )
    writer = (
        decoded.writeStream.format("parquet")
        .partitionBy(STATUS)
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def follow_decoded(spark: SparkSession, out_path: str) -> DataFrame:
    """A stream of every message decoded into ``out_path``, as ``decode_messages`` gives them."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out_path)
    # The stream may start before the first message is there.
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return spark.readStream.schema(DECODED).parquet(out_path).drop(STATUS)


def read_decoded(spark: SparkSession, out_path: str) -> DataFrame:
    """Every decoded payment committed so far: partition, offset, user_id, shop_id, ts."""
    return spark.read.parquet(out_path).where(F.col(STATUS) == OK).select(*DECODED_COLUMNS)


def read_refused(spark: SparkSession, out_path: str) -> DataFrame:
    """The quarantine: partition, offset, value and reason of each refused message."""
    return (
        spark.read.parquet(out_path)
        .where(F.col(STATUS) == REFUSED)
        .select("partition", "offset", "value", REASON)
    )
