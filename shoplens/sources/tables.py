"""Read the typed tables of a data folder.

A data folder holds one Parquet dataset per table, named
``<table>.parquet``.  Tables are read with their explicit schema so that
no footer needs to be sampled for inference and column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplens.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet folder at ``path``, or None if there is none yet; other read errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def shops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_info")


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_pay")


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_view")


def goods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "goods")
