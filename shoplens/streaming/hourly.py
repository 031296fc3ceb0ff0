"""Live payments per shop and hour beside the usual level of that weekday and hour.

The topic is decoded once, refused messages apart (``decode``).  A stateful count
follows the decoded payments and keeps the totals of one day per shop and hour in a
keyed store, which can be read at any time.  Totals are absolute, so a batch that
runs again after a failure changes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from shoplens.sources.topic import well_formed
from shoplens.streaming.counters import LIVE_TRIGGER, start_upserts
from shoplens.streaming.decode import follow_decoded, start_decode
from shoplens.streaming.store import KeyedStore

HOUR_COUNTS = StructType(
    [StructField("shop_id", LongType()), StructField("hour", TimestampNTZType()), StructField("payments", LongType())]
)
# The same weekday of the last four weeks.
USUAL_DAYS = (7, 14, 21, 28)


def _within(day: dt.date) -> Column:
    at = lambda d: F.lit(str(d)).cast("timestamp_ntz")
    return (F.col("ts") >= at(day)) & (F.col("ts") < at(day + dt.timedelta(1)))


def _hour_on(day: dt.date) -> Column:
    """The start of the hour of ``ts``, moved to ``day``."""
    return F.lit(str(day)).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour("ts"))


def hour_counts(payments: DataFrame, day: dt.date) -> DataFrame:
    """(shop_id, hour, payments) of one day."""
    rows = payments.where(_within(day) & F.col("shop_id").isNotNull())
    return rows.groupBy("shop_id", _hour_on(day).alias("hour")).agg(F.count("*").alias("payments"))


def run_hour_counts(
    messages: DataFrame, day: dt.date, state_dir: str, trigger: str | None = LIVE_TRIGGER, available_now: bool = False
) -> tuple[list[StreamingQuery], KeyedStore]:
    """Count the topic's payments of ``day`` per shop and hour; a restart with the same ``state_dir`` resumes."""
    store = KeyedStore(f"{state_dir}/hours", ["shop_id", "hour"], HOUR_COUNTS)
    decoded = f"{state_dir}/messages"
    decoding = start_decode(messages, decoded, f"{state_dir}/checkpoints/messages", trigger, available_now)
    if available_now:
        decoding.awaitTermination()
    counts = hour_counts(well_formed(follow_decoded(messages.sparkSession, decoded)), day)
    counting = start_upserts(counts, store, f"{state_dir}/checkpoints/hours", trigger, available_now)
    return [decoding, counting], store


def beside_usual(live: DataFrame, payments: DataFrame, day: dt.date) -> DataFrame:
    """(shop_id, hour, payments, usual): ``live`` counts of ``day`` beside the mean of the four weeks before.

    A shop that is usually busy at an hour has a row for it with 0 payments while it is silent.
    """
    earlier = reduce(or_, [_within(day - dt.timedelta(d)) for d in USUAL_DAYS])
    usual = payments.where(earlier & F.col("shop_id").isNotNull()).groupBy("shop_id", _hour_on(day).alias("hour"))
    usual = usual.agg((F.count("*") / len(USUAL_DAYS)).alias("usual"))
    return live.join(usual, ["shop_id", "hour"], "full").select(
        "shop_id", "hour", F.coalesce("payments", F.lit(0).cast("long")).alias("payments"), F.coalesce("usual", F.lit(0.0)).alias("usual")
    )
