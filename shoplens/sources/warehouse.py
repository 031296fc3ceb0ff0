"""The warehouse: shops, payments and page views that outlive the jobs that load them.

Its three tables are kept by commit logs (see ``table_log``).  Loads add to the
payments and views under a name of their own, so repeating one changes nothing.
Payments and views are kept in months, and files are sorted by shop, so reports
on some days or one shop open few files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplens.schemas import EVENTS, SHOPS
from shoplens.session import work_path
from shoplens.sources.table_log import LOAD, TableLog

# Rows from a text drop keep the number of their line; it is NULL for others.
FACTS = StructType([*EVENTS.fields, StructField("line_id", LongType())])
TABLES = {"shops": SHOPS, "payments": FACTS, "views": FACTS}


class DuplicateKeyError(ValueError):
    """Raised when a table that must be keyed holds a key twice."""


def assert_unique(df: DataFrame, key: str) -> None:
    """Raise if any value of ``key`` occurs twice; one small aggregation job.

    A repeated shop id would multiply every joined count, so the shop
    table is checked before it is written.
    """
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{key} {dup[0][key]!r} occurs {dup[0]['n']} times")


class Warehouse:
    """The tables ``shops``, ``payments`` and ``views`` under one shared folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.path = path or work_path(spark, "warehouse")
        self.spark = spark
        self.tables = {
            name: TableLog(spark, f"{self.path}/{name}", schema, "ts" if schema is FACTS else None) for name, schema in TABLES.items()
        }

    def start(self, shops: DataFrame, payments: DataFrame, views: DataFrame) -> None:
        """Make these rows the contents of the three tables, each in one step."""
        assert_unique(shops, "shop_id")
        self.tables["shops"].replace(shops)
        for name, events in (("payments", payments), ("views", views)):
            self.tables[name].replace(events.withColumn("line_id", F.lit(None).cast("long")))

    def read(self, name: str, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
        """A table's current rows, from the files of the given days alone (both included)."""
        return self.tables[name].read(first_day, last_day).drop(LOAD, "line_id")

    def name_views(self, first_day: dt.date | None = None, last_day: dt.date | None = None) -> None:
        """Name the current tables ``shops``, ``payments`` and ``views`` for SQL in this session."""
        self.read("shops").createOrReplaceTempView("shops")
        for name in ("payments", "views"):
            self.read(name, first_day, last_day).createOrReplaceTempView(name)


def write_table(df: DataFrame, name: str, base_path: str) -> str:
    """Write ``df`` to a new folder under ``base_path`` and point the catalog's table ``name`` at it.

    An existing table switches in one step, and its earlier folder stays.
    """
    spark, version = df.sparkSession, f"{base_path.rstrip('/')}/v={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    if spark.catalog.tableExists(name):
        quoted = ".".join(f"`{part}`" for part in name.split("."))
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=version, source="parquet")
    return version
