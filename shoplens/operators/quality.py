"""Data checks: report suspicious rows, remove nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_events(payments: DataFrame, views: DataFrame, shops: DataFrame) -> DataFrame:
    """(source, shop_id, events) for shop ids missing from the shop table.

    Events are counted per (source, shop) first, so the anti-join sees one
    row per shop id instead of every event.
    """

    def per_shop(df: DataFrame, source: str) -> DataFrame:
        return (
            df.where(F.col("shop_id").isNotNull())
            .groupBy("shop_id")
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.lit(source).alias("source"), "shop_id", "events")
        )

    counts = per_shop(payments, "payments").unionByName(per_shop(views, "views"))
    return counts.join(shops.select("shop_id"), "shop_id", "left_anti").select(
        "source", "shop_id", "events"
    )


def duplicate_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Each distinct row occurring at least twice, with its number of copies.

    Grouping treats NULL as equal to NULL, so rows that are NULL in the
    same columns and equal elsewhere are copies of each other.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) >= 2)
    )
