"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import jobs

STAGES = [
    ("quality rules", jobs.keep_good),
    ("exact dedup", jobs.keep_one_copy),
    ("n-gram Jaccard join", jobs.keep_one_of_similar),
    ("mixing sources to target weights", jobs.mix_sources),
    ("packing", jobs.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each one's result is stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = jobs.stored(stage(spark, docs, sf_dir), jobs.run_path(spark, "pipeline"))
    return STAGES[-1][1](spark, docs, sf_dir)
