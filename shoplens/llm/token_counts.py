"""Running token totals by source, language and tokenizer version.

The totals are never recounted.  Every batch of changes is summed into signed
deltas: an insert adds its document and tokens, a delete takes them away, and a
revised count does both.  A batch's deltas count once a commit names them, and a
batch number is committed once, so repeating a batch changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.encoding import encoder, slices

GROUP = ["source", "lang", "tokenizer"]
DELTAS = "source string, lang string, tokenizer string, documents long, tokens long, batch long, attempt string"


def counted(docs: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """Tokens per document: ``doc_id``, ``source``, ``lang``, ``tokenizer``, ``tokens``; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(tokenizer_path) as words:
            for batch in batches:
                for rows in slices(batch, "text"):
                    sizes = np.diff(words.encode(rows.column("text"))[1])
                    yield pa.RecordBatch.from_arrays([*rows.columns[:3], pa.array(sizes)], ["doc_id", "source", "lang", "tokens"])

    made = docs.select(F.col("doc_id").cast("long"), "source", "lang", "text").mapInArrow(count, "doc_id long, source string, lang string, tokens long")
    return made.withColumn("tokenizer", F.lit(version))


def signed(before: DataFrame | None = None, after: DataFrame | None = None) -> DataFrame:
    """Changes from counted rows: those in ``before`` no longer hold, those in ``after`` do from now on.

    Inserts have only ``after``, deletes only ``before``; revised counts have both.
    """
    sides = [(before, -1), (after, 1)]
    rows = [df.select(*GROUP, F.lit(sign).alias("documents"), (sign * F.col("tokens")).alias("tokens")) for df, sign in sides if df is not None]
    return rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])


class TokenTotals:
    """A store of committed deltas in a shared folder, with one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _commits(self) -> DataFrame:
        return self._read("commits", "batch long, attempt string")

    def commit(self, batch: int, changes: DataFrame) -> bool:
        """Add the changes of a batch; returns False, changing nothing, if the batch is committed already."""
        if not self._commits().where(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        deltas = changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        deltas = deltas.withColumns({"batch": F.lit(batch).cast("long"), "attempt": F.lit(attempt)})
        deltas.write.mode("append").parquet(f"{self.path}/deltas")
        done = self.spark.range(1).select(F.lit(batch).cast("long").alias("batch"), F.lit(attempt).alias("attempt"))
        done.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens of each group that has any; null sources and languages are groups too."""
        deltas = self._read("deltas", DELTAS).join(self._commits(), ["batch", "attempt"], "left_semi")
        sums = deltas.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents <> 0 OR tokens <> 0")
