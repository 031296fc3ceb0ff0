"""Live payment counters per shop and per city.

The payment topic is read once, by a query that decodes every message into a
Parquet folder, refused ones apart (``decode``).  The counters follow that folder:
each payment is looked up in a snapshot of the shop table taken when the job
first starts, and one stateful count keeps both counter families:
``jiaoyi+<shop_id>`` per shop and ``交易+<city_name>`` per city, shops
missing from the table (or without a city) under ``交易+未知``.  Totals
count every arrival, replays included, and never expire, so no watermark
applies; state holds one row per counter key.

The counts are aggregated partially within each micro-batch before the
shuffle, so a hot shop costs one row per task.  Totals go out in update
mode: each trigger writes only the keys that changed, as absolute values,
so re-running a batch after a failure writes the same totals again.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shoplens.operators.events import MAX_BROADCAST_SHOPS, fits_broadcast
from shoplens.operators.shops import UNKNOWN
from shoplens.schemas import SHOPS
from shoplens.sources.tables import read_if_written
from shoplens.sources.topic import well_formed
from shoplens.streaming.client_sink import ClientSink
from shoplens.streaming.decode import follow_decoded, start_decode
from shoplens.streaming.store import KeyedStore

# Counter key prefixes, both meaning "transaction": per shop, and per city.
SHOP_PREFIX = "jiaoyi+"
CITY_PREFIX = "交易+"
LIVE_TRIGGER = "10 seconds"


# The lookup columns of the shop snapshot.
LOOKUP = StructType([SHOPS["shop_id"], SHOPS["city_name"]])


def _chosen_version(spark: SparkSession, marker: str) -> str | None:
    chosen = read_if_written(spark, marker, "path string")
    return None if chosen is None else chosen.agg(F.min("path")).first()[0]


def write_once(spark: SparkSession, base: str, write: Callable[[str], None]) -> str:
    """Write a dataset once under ``base`` and return the folder of the complete copy.

    The data goes to a fresh ``v=<id>`` folder; only after that write has
    committed is the folder recorded in ``<base>_ready``.  A start that
    died half way never recorded its folder, so the next start writes a
    new one instead of trusting a partial copy.  Nothing is deleted.
    """
    chosen = _chosen_version(spark, f"{base}_ready")
    if chosen:
        return chosen
    version = f"{base.rstrip('/')}/v={uuid.uuid4().hex}"
    write(version)
    spark.createDataFrame([(version,)], "path string").write.mode("append").parquet(f"{base}_ready")
    return _chosen_version(spark, f"{base}_ready")


def shop_snapshot(shops: DataFrame, path: str) -> str:
    """Take the (shop_id, city_name) lookup once; returns the folder holding it.

    Taking the snapshot once keeps every batch of one job, before and
    after a restart, on the same cities.
    """
    def write(folder: str) -> None:
        shops.select("shop_id", "city_name").write.mode("errorifexists").parquet(folder)

    return write_once(shops.sparkSession, path, write)


def _bucketed_lookup(spark: SparkSession, snapshot: DataFrame, path: str) -> DataFrame:
    """The snapshot as a table bucketed by shop_id, written once beside it.

    Each micro-batch then reads the snapshot bucket by bucket and shuffles
    only its own stream rows into the same buckets; the large static side
    is never shuffled again.  The bucket count is the shuffle partition
    count, which the state of the job fixes for the life of its checkpoint.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def table_name(folder: str) -> str:
        return "shoplens_lookup_" + hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]

    def write(folder: str) -> None:
        snapshot.write.bucketBy(buckets, "shop_id").sortBy("shop_id").mode("errorifexists").option(
            "path", folder
        ).saveAsTable(table_name(folder))

    folder = write_once(spark, f"{path.rstrip('/')}_by_shop_{buckets}", write)
    name = table_name(folder)
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE {name} (shop_id BIGINT, city_name STRING) USING parquet "
            f"CLUSTERED BY (shop_id) SORTED BY (shop_id) INTO {buckets} BUCKETS "
            f"LOCATION '{folder}'"
        )
    return spark.table(name)


def lookup_side(
    spark: SparkSession, snapshot_path: str, max_broadcast_rows: int | None = MAX_BROADCAST_SHOPS
) -> DataFrame:
    """The snapshot at ``snapshot_path`` prepared for the per-batch join.

    Streaming micro-batches run without adaptive execution, so nothing
    re-plans the join at runtime: the snapshot is counted once, here, and
    broadcast only under the bound.  A larger snapshot is bucketed by
    shop_id so that batches join it without shuffling it.
    """
    snapshot = spark.read.schema(LOOKUP).parquet(snapshot_path)
    if fits_broadcast(snapshot, max_broadcast_rows):
        return F.broadcast(snapshot)
    return _bucketed_lookup(spark, snapshot, snapshot_path)


def with_city(payments: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each payment with its shop's city; unknown shop, NULL or empty city as 未知."""
    city = F.col("city_name")
    return payments.join(lookup, "shop_id", "left").withColumn(
        "city_name", F.when(city.isNull() | (city == ""), F.lit(UNKNOWN)).otherwise(city)
    )


def counter_updates(
    decoded: DataFrame,
    lookup: DataFrame,
    shop_prefix: str = SHOP_PREFIX,
    city_prefix: str = CITY_PREFIX,
) -> DataFrame:
    """Running (key, value) over both counter families from one read of the stream."""
    payments = with_city(well_formed(decoded), lookup)
    keys = F.array(
        F.concat(F.lit(shop_prefix), F.col("shop_id").cast("string")),
        F.concat(F.lit(city_prefix), F.col("city_name")),
    )
    return (
        payments.select(F.explode(keys).alias("key"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("value"))
    )


def shop_counts(decoded: DataFrame) -> DataFrame:
    """Running (shop_id, payments) over well-formed messages, unknown shops included."""
    return well_formed(decoded).groupBy("shop_id").agg(F.count(F.lit(1)).alias("payments"))


def city_counts(decoded: DataFrame, lookup: DataFrame) -> DataFrame:
    """Running (city_name, payments), each payment's city looked up in the shop snapshot."""
    return (
        with_city(well_formed(decoded), lookup)
        .groupBy("city_name")
        .agg(F.count(F.lit(1)).alias("payments"))
    )


def start_upserts(
    updates: DataFrame,
    store: KeyedStore | ClientSink,
    checkpoint: str,
    trigger: str | None = LIVE_TRIGGER,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Run a running aggregate in update mode, upserting changed totals into ``store``.

    ``store`` is anything with ``upsert(changed_rows, batch_id)``: a
    ``KeyedStore`` table, or a ``ClientSink`` for a caller's key-value client.
    """
    upsert = store.writer(checkpoint) if isinstance(store, KeyedStore) else store.upsert
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


# Value layouts of the three stores the counters can feed.
COUNTER_SCHEMA = StructType([StructField("key", StringType()), StructField("value", LongType())])
SHOP_COUNT_SCHEMA = StructType(
    [StructField("shop_id", LongType()), StructField("payments", LongType())]
)
CITY_COUNT_SCHEMA = StructType(
    [StructField("city_name", StringType()), StructField("payments", LongType())]
)


def run_payment_counters(
    messages: DataFrame,
    shops: DataFrame,
    state_dir: str,
    store: KeyedStore | None = None,
    trigger: str | None = LIVE_TRIGGER,
    available_now: bool = False,
) -> tuple[list[StreamingQuery], KeyedStore]:
    """The live job: decode the topic once, and count its payments per shop and per city.

    ``state_dir`` (shared storage) holds the shop snapshot, the checkpoints, the
    decoded messages with the refused ones (``decode.read_refused``) and, unless
    ``store`` is given, the counter store.  Restarting with the same ``state_dir``
    resumes without double counting.  With ``available_now`` the messages there
    are decoded before this returns, and the counters end when all are counted.
    """
    snapshot_path = shop_snapshot(shops, f"{state_dir}/shop_snapshot")
    snapshot = lookup_side(messages.sparkSession, snapshot_path)
    store = store or KeyedStore(f"{state_dir}/counters", ["key"], COUNTER_SCHEMA)
    decoded = f"{state_dir}/messages"
    decoding = start_decode(messages, decoded, f"{state_dir}/checkpoints/messages", trigger, available_now)
    if available_now:
        decoding.awaitTermination()
    counters = start_upserts(
        counter_updates(follow_decoded(messages.sparkSession, decoded), snapshot),
        store,
        f"{state_dir}/checkpoints/counters",
        trigger,
        available_now,
    )
    return [decoding, counters], store
