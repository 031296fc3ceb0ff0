"""Operators on the shop table: cleaning, filters and popularity."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.scoring import (
    DEFAULT_MAX_PAY,
    popularity,
    popularity_numerator,
)
from shoplens.schemas import SHOP_COLUMNS

# The label of a missing level-3 category, and of a missing city in counters.
UNKNOWN = "未知"


def clean_shops(shops: DataFrame) -> DataFrame:
    """Default missing spend and rating to 0 and a missing level-3 category to 未知.

    No other column gets a default; text is neither trimmed nor case-folded.
    """
    cate_3 = F.col("cate_3_name")
    cleaned = {
        "per_pay": F.coalesce(F.col("per_pay"), F.lit(0)),
        "score": F.coalesce(F.col("score"), F.lit(0)),
        "cate_3_name": F.when(cate_3.isNull() | (cate_3 == ""), F.lit(UNKNOWN)).otherwise(cate_3),
    }
    return shops.select(*[cleaned.get(c, F.col(c)).alias(c) for c in SHOP_COLUMNS])


def shop_predicate(
    cities: Iterable[str] | None = None,
    cate_2: str | None = None,
    cate_3: str | None = None,
) -> Column:
    """City list and category equality, compared exactly as stored."""
    cond = F.lit(True)
    if cities is not None:
        cond = cond & F.col("city_name").isin(list(cities))
    if cate_2 is not None:
        cond = cond & (F.col("cate_2_name") == cate_2)
    if cate_3 is not None:
        cond = cond & (F.col("cate_3_name") == cate_3)
    return cond


def filter_shops(
    shops: DataFrame,
    cities: Iterable[str] | None = None,
    cate_2: str | None = None,
    cate_3: str | None = None,
) -> DataFrame:
    """Shops in the given cities and categories; None means any."""
    return shops.where(shop_predicate(cities, cate_2, cate_3))


def max_per_pay(shops: DataFrame) -> DataFrame:
    """One row: the highest average spend, NULL if no shop has one."""
    return shops.agg(F.max("per_pay").alias("max_per_pay"))


def _max_pay_column(shops: DataFrame, max_pay: int | None) -> Column:
    if max_pay is not None:
        return F.lit(max_pay)
    # The highest cleaned spend over all shops, as a scalar subquery that
    # runs once; a table without spend scales by 0.
    return F.coalesce(shops.select(F.max(F.coalesce("per_pay", F.lit(0)))).scalar(), F.lit(0))


def with_popularity(
    shops: DataFrame,
    max_pay: int | None = DEFAULT_MAX_PAY,
    numerator_col: str | None = None,
) -> DataFrame:
    """Clean the shops and add ``popularity``.

    ``max_pay=None`` divides the spend term by the highest spend over all
    shops, taken before any filter.  ``numerator_col`` also keeps the exact
    integer numerator, for ranking without rounding.
    """
    cleaned = clean_shops(shops)
    m = _max_pay_column(shops, max_pay)
    out = cleaned.withColumn("popularity", popularity(F.col("score"), F.col("per_pay"), m))
    if numerator_col:
        out = out.withColumn(numerator_col, popularity_numerator(F.col("score"), F.col("per_pay"), m))
    return out


def spend_bands(shops: DataFrame, width: int = 5) -> DataFrame:
    """(cate_2_name, band_low, band_high, shops, avg_score) per category and spend band.

    A band holds the spends band_low to band_high (``width`` values each,
    starting at 0).  Shops without spend or category are left out; the
    rating is averaged with a missing rating as 0.
    """
    band_low = (F.floor(F.col("per_pay") / width) * width).cast("int")
    return (
        shops.where(F.col("per_pay").isNotNull() & F.col("cate_2_name").isNotNull())
        .groupBy("cate_2_name", band_low.alias("band_low"))
        .agg(
            F.count(F.lit(1)).alias("shops"),
            F.avg(F.coalesce(F.col("score"), F.lit(0))).alias("avg_score"),
        )
        .select(
            "cate_2_name",
            "band_low",
            (F.col("band_low") + (width - 1)).alias("band_high"),
            "shops",
            "avg_score",
        )
    )


def categories(shops: DataFrame, level: int = 2) -> DataFrame:
    """The distinct categories of one level, exactly as stored (NULL included)."""
    name = f"cate_{level}_name"
    return shops.select(name).distinct()
