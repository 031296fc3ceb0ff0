"""Names for tables and views: the job database and ad hoc SQL views."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

DATABASE = "shoplens"


def ensure_database(spark: SparkSession, location: str, name: str = DATABASE) -> str:
    """Create the database the jobs write their tables to, if missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def register_views(
    tables: dict[str, DataFrame], cache: Iterable[str] = ()
) -> dict[str, DataFrame]:
    """Name each frame as a temporary view for ``spark.sql``; persist those in ``cache``.

    Caching suits a small dimension that many queries join to; the large
    fact tables stay uncached and are read with pushdown each time.
    """
    cached = set(cache)
    out = {}
    for name, df in tables.items():
        if name in cached:
            df = df.persist()
        df.createOrReplaceTempView(name)
        out[name] = df
    return out
