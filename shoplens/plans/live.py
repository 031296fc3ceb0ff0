"""Live jobs over the payment topic: publish, decode and count.

In a data folder the topic is the ``pay_messages`` table, read as a file
stream in place of Kafka.  Each job here runs its streaming query until
every available message is processed (``availableNow``) and returns the
totals it wrote; ``shoplens.streaming.counters.run_payment_counters`` runs
the same job continuously on a 10-second trigger.  State lives in a
fresh folder under ``spark.checkpoint.dir`` for each run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import reports
from shoplens.session import new_run_path, work_path
from shoplens.sources import tables, topic
from shoplens.sources.warehouse import Warehouse
from shoplens.streaming import counters, decode, hourly
from shoplens.streaming.landing import run_landing
from shoplens.streaming.store import KeyedStore

MESSAGES_TABLE = "pay_messages"


def _message_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The topic table of a data folder, one file or a folder of files, as a stream of messages."""
    options = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    # A stream takes the path of a single file only as a pattern.
    path = tables.table_path(data_dir, MESSAGES_TABLE).removesuffix("t") + "[t]"
    return topic.read_topic(spark, fmt="parquet", path=path, options=options)


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()


def publish_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every payment as a (key, value) message; return the messages written."""
    path = new_run_path(spark, "publish_payments") + "/topic"
    topic.publish(
        topic.payment_messages(tables.payments(spark, data_dir)), fmt="parquet", path=path
    )
    return spark.read.parquet(path).select("key", "value")


PUBLISH_PAYMENTS_SQL = """
SELECT CAST(user_id AS VARCHAR) AS key,
       COALESCE(CAST(shop_id AS VARCHAR), '') || ',' || COALESCE(strftime(ts, '%Y-%m-%d %H:%M:%S'), '')
         AS value
FROM user_pay
"""


def decode_pay_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic from the earliest offset and decode each message into a payment row."""
    run = new_run_path(spark, "decode_pay_messages")
    query = decode.start_decode(
        _message_stream(spark, data_dir), f"{run}/decoded", f"{run}/checkpoint", available_now=True
    )
    _await([query])
    return decode.read_decoded(spark, f"{run}/decoded")


# Well-formed messages: two fields, a 64-bit shop id and a real time.
_DECODED_SQL = r"""
WITH m AS (SELECT partition, "offset", key, string_split(value, ',') AS f FROM pay_messages),
d AS (
  SELECT partition, "offset", len(f) AS n,
    CASE WHEN regexp_matches(trim(key), '^-?[0-9]+$') THEN TRY_CAST(trim(key) AS BIGINT) END
      AS user_id,
    CASE WHEN regexp_matches(trim(f[1]), '^-?[0-9]+$') THEN TRY_CAST(trim(f[1]) AS BIGINT) END
      AS shop_id,
    CASE WHEN regexp_matches(trim(f[2]),
                             '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.0)?$')
         THEN TRY_CAST(trim(f[2]) AS TIMESTAMP) END AS ts
  FROM m),
ok AS (SELECT partition, "offset", user_id, shop_id, ts FROM d
       WHERE n = 2 AND shop_id IS NOT NULL AND ts IS NOT NULL),
city AS (
  SELECT ok.*, CASE WHEN s.city_name IS NULL OR s.city_name = '' THEN '未知' ELSE s.city_name END
                 AS city_name
  FROM ok LEFT JOIN shop_info s ON ok.shop_id = s.shop_id)
"""

DECODE_PAY_MESSAGES_SQL = _DECODED_SQL + "SELECT * FROM ok"


def stream_shop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running payments per shop over the topic, shops unknown to the shop table included."""
    run = new_run_path(spark, "stream_shop_counts")
    store = KeyedStore(f"{run}/store", ["shop_id"], counters.SHOP_COUNT_SCHEMA)
    decoded = topic.decode_messages(_message_stream(spark, data_dir))
    query = counters.start_upserts(
        counters.shop_counts(decoded), store, f"{run}/checkpoint", available_now=True
    )
    _await([query])
    return store.read(spark, with_updated_at=False)


STREAM_SHOP_COUNTS_SQL = _DECODED_SQL + "SELECT shop_id, COUNT(*) AS payments FROM ok GROUP BY 1"


def stream_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running payments per city, each shop looked up in a snapshot of the shop table."""
    run = new_run_path(spark, "stream_city_counts")
    store = KeyedStore(f"{run}/store", ["city_name"], counters.CITY_COUNT_SCHEMA)
    snapshot = counters.shop_snapshot(tables.shops(spark, data_dir), f"{run}/shop_snapshot")
    decoded = topic.decode_messages(_message_stream(spark, data_dir))
    query = counters.start_upserts(
        counters.city_counts(decoded, counters.lookup_side(spark, snapshot)),
        store,
        f"{run}/checkpoint",
        available_now=True,
    )
    _await([query])
    return store.read(spark, with_updated_at=False)


STREAM_CITY_COUNTS_SQL = (
    _DECODED_SQL + "SELECT city_name, COUNT(*) AS payments FROM city GROUP BY 1"
)


def stream_payment_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live job over every available message: shop and city counters in the keyed store."""
    run = new_run_path(spark, "stream_payment_counters")
    queries, store = counters.run_payment_counters(
        _message_stream(spark, data_dir), tables.shops(spark, data_dir), run, available_now=True
    )
    _await(queries)
    return store.read(spark, with_updated_at=False)


STREAM_PAYMENT_COUNTERS_SQL = (
    _DECODED_SQL
    + """
SELECT 'jiaoyi+' || CAST(shop_id AS VARCHAR) AS key, COUNT(*) AS value FROM ok GROUP BY 1
UNION ALL
SELECT '交易+' || city_name, COUNT(*) FROM city GROUP BY 1
"""
)


def live_payments_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every available message in a new payment warehouse; report payments per shop and day from it."""
    run = new_run_path(spark, "live_payments_to_warehouse")
    payments = Warehouse(spark, f"{run}/warehouse").tables["payments"]
    payments.replace(tables.payments(spark, data_dir).withColumn("line_id", F.lit(None).cast("long")))
    _await(run_landing(_message_stream(spark, data_dir), payments, run, available_now=True))
    return reports.shop_period_counts(payments.read(), "day")


LIVE_PAYMENTS_TO_WAREHOUSE_SQL = (
    _DECODED_SQL
    + """
SELECT shop_id, CAST(ts AS DATE) AS day, COUNT(*) AS total
FROM (SELECT shop_id, ts FROM ok UNION ALL SELECT shop_id, ts FROM user_pay)
WHERE shop_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
"""
)


def live_payments_vs_usual(spark: SparkSession, data_dir: str, live_day: dt.date = dt.date(2021, 9, 1)) -> DataFrame:
    """Live payments of ``live_day`` per shop and hour beside the mean of that weekday and hour in the four weeks before."""
    run = new_run_path(spark, "live_payments_vs_usual")
    queries, store = hourly.run_hour_counts(_message_stream(spark, data_dir), live_day, run, available_now=True)
    _await(queries)
    return hourly.beside_usual(store.read(spark, with_updated_at=False), tables.payments(spark, data_dir), live_day)


LIVE_PAYMENTS_VS_USUAL_SQL = (
    _DECODED_SQL
    + """
, l AS (SELECT shop_id, date_trunc('hour', ts) AS hour, COUNT(*) AS payments FROM ok WHERE CAST(ts AS DATE) = '2021-09-01' GROUP BY 1, 2),
u AS (SELECT shop_id, TIMESTAMP '2021-09-01' + to_hours(hour(ts)) AS hour, COUNT(*) / 4 AS usual FROM user_pay
      WHERE shop_id IS NOT NULL AND CAST(ts AS DATE) IN ('2021-08-25', '2021-08-18', '2021-08-11', '2021-08-04') GROUP BY 1, 2)
SELECT shop_id, hour, COALESCE(payments, 0) AS payments, COALESCE(usual, 0) AS usual FROM l FULL JOIN u USING (shop_id, hour)
"""
)


def counter_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter store after the live job's totals are upserted into its earlier state.

    Keys the job produces take the job's absolute totals; every other
    key keeps its old value and time.
    """
    run = new_run_path(spark, "counter_store_upsert")
    store = KeyedStore(f"{run}/store", ["key"], counters.COUNTER_SCHEMA)
    store.seed(tables.read_table(spark, data_dir, "counter_store"))
    queries, store = counters.run_payment_counters(
        _message_stream(spark, data_dir),
        tables.shops(spark, data_dir),
        run,
        store=store,
        available_now=True,
    )
    _await(queries)
    return store.read(spark)


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live counter values beside a batch recount of the same topic, with the difference.

    The live job runs over every available message; the recount reads the
    topic as a table with the same decoding and the same shop snapshot.  A
    healthy job shows a difference of 0 on every key.
    """
    run = new_run_path(spark, "counter_reconciliation")
    queries, store = counters.run_payment_counters(
        _message_stream(spark, data_dir), tables.shops(spark, data_dir), run, available_now=True
    )
    _await(queries)
    snapshot = counters.shop_snapshot(tables.shops(spark, data_dir), f"{run}/shop_snapshot")
    batch = counters.counter_updates(
        topic.decode_messages(tables.read_table(spark, data_dir, MESSAGES_TABLE)),
        counters.lookup_side(spark, snapshot),
    )
    live = store.read(spark, with_updated_at=False)
    joined = live.withColumnRenamed("value", "live").join(
        batch.withColumnRenamed("value", "batch"), "key", "full"
    )
    live_col = F.coalesce(F.col("live"), F.lit(0).cast("bigint"))
    batch_col = F.coalesce(F.col("batch"), F.lit(0).cast("bigint"))
    return joined.select(
        "key",
        live_col.alias("live"),
        batch_col.alias("batch"),
        (live_col - batch_col).alias("difference"),
    )


COUNTER_RECONCILIATION_SQL = (
    _DECODED_SQL
    + """
, c AS (
  SELECT 'jiaoyi+' || CAST(shop_id AS VARCHAR) AS key, COUNT(*) AS value FROM ok GROUP BY 1
  UNION ALL
  SELECT '交易+' || city_name, COUNT(*) FROM city GROUP BY 1)
SELECT key, value AS live, value AS batch, CAST(0 AS BIGINT) AS difference FROM c
"""
)


def run_live_counters(
    spark: SparkSession,
    data_dir: str,
    bootstrap_servers: str,
    state_dir: str | None = None,
    topic_name: str = topic.PAYMENT_TOPIC,
    trigger: str = counters.LIVE_TRIGGER,
    kafka_options: dict[str, str] | None = None,
):
    """Run the live counters continuously against a Kafka topic.

    The state folder is stable (by default ``shoplens/live_counters`` under
    the checkpoint folder), so a restart resumes from the checkpoint without
    double counting, and the shop snapshot taken on first start is reused.
    Set ``maxOffsetsPerTrigger`` in ``kafka_options`` to bound each batch.
    Returns the running queries and the counter store.
    """
    options = {"kafka.bootstrap.servers": bootstrap_servers, **(kafka_options or {})}
    messages = topic.read_topic(spark, "kafka", topic_name, options=options)
    state = state_dir or work_path(spark, "live_counters")
    return counters.run_payment_counters(
        messages, tables.shops(spark, data_dir), state, trigger=trigger
    )
