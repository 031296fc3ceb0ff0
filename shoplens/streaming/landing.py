"""Land decoded payments in the warehouse while reports read it.

Each micro-batch is one load of the warehouse's payments, named for the stream
and the batch.  A batch that runs again after a failure finds its load there
and adds nothing, and readers see a batch's payments whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources.table_log import TableLog
from shoplens.sources.topic import well_formed
from shoplens.streaming.decode import follow_decoded, start_decode
from shoplens.streaming.store import stream_id

LANDING_TRIGGER = "1 minute"
# Batches between two merges of the small files that batches leave.
COMPACT_EVERY = 60


def start_landing(
    spark: SparkSession,
    decoded: str,
    payments: TableLog,
    checkpoint: str,
    trigger: str | None = LANDING_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Add every well-formed payment of the folder ``decoded`` to the table ``payments``."""

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = well_formed(batch).withColumn("line_id", F.lit(None).cast("long"))
        payments.append(rows, f"{stream_id(spark, checkpoint)}-{batch_id}")
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            payments.compact()

    writer = follow_decoded(spark, decoded).writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    trigger_args = {"availableNow": True} if available_now else {"processingTime": trigger}
    return writer.trigger(**trigger_args).start()


def run_landing(
    messages: DataFrame, payments: TableLog, state_dir: str, trigger: str | None = LANDING_TRIGGER, available_now: bool = False
) -> list[StreamingQuery]:
    """Decode the topic once, set malformed messages aside and land the payments.

    ``state_dir`` holds the decoded messages (``decode.read_refused`` gives the
    refused ones) and the checkpoints, from which a restart resumes.
    """
    decoded = f"{state_dir}/messages"
    decoding = start_decode(messages, decoded, f"{state_dir}/checkpoints/messages", trigger, available_now)
    if available_now:
        decoding.awaitTermination()
    landing = start_landing(messages.sparkSession, decoded, payments, f"{state_dir}/checkpoints/landing", trigger, available_now)
    return [decoding, landing]
