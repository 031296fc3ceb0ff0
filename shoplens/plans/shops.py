"""Shop-table jobs: cleaning, category filter, popularity and summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import forecast
from shoplens.operators import shops as shop_ops
from shoplens.sources import tables

# The level-3 category the category filter selects by default: milk tea.
MILK_TEA = "奶茶"

# Cleaning as SQL: missing spend and rating 0, missing level-3 category 未知.
_CLEAN_SHOPS_SQL = """
WITH clean AS (
  SELECT shop_id, city_name, location_id, COALESCE(per_pay, 0) AS per_pay,
         COALESCE(score, 0) AS score, comment_cnt, shop_level, cate_1_name, cate_2_name,
         CASE WHEN cate_3_name IS NULL OR cate_3_name = '' THEN '未知' ELSE cate_3_name END
           AS cate_3_name
  FROM shop_info)
"""


def clean_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop table with missing spend and rating as 0 and missing level-3 category as 未知."""
    return shop_ops.clean_shops(tables.shops(spark, data_dir))


CLEAN_SHOPS_SQL = _CLEAN_SHOPS_SQL + "SELECT * FROM clean"


def shops_in_category(spark: SparkSession, data_dir: str, cate_3: str = MILK_TEA) -> DataFrame:
    """All columns of the shops of one level-3 category, as stored."""
    return shop_ops.filter_shops(tables.shops(spark, data_dir), cate_3=cate_3)


SHOPS_IN_CATEGORY_SQL = "SELECT * FROM shop_info WHERE cate_3_name = '奶茶'"


def shop_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned shop with its popularity, spend out of 20."""
    return shop_ops.with_popularity(tables.shops(spark, data_dir))


SHOP_POPULARITY_SQL = (
    _CLEAN_SHOPS_SQL + "SELECT *, (140 * score + 15 * per_pay) / 1000.0 AS popularity FROM clean"
)


def shop_popularity_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop popularity with spend divided by the highest spend over all shops."""
    scored = shop_ops.with_popularity(tables.shops(spark, data_dir), max_pay=None)
    return scored.select("shop_id", "city_name", "popularity")


SHOP_POPULARITY_SCALED_SQL = (
    _CLEAN_SHOPS_SQL
    + """
, m AS (SELECT CAST(MAX(per_pay) AS BIGINT) AS m FROM clean)
SELECT shop_id, city_name,
       CASE WHEN m.m = 0 THEN 7 * score / 50.0
            ELSE CAST(7 * score * m.m + 15 * per_pay AS DOUBLE) / (50 * m.m) END AS popularity
FROM clean, m
"""
)


def max_per_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the highest average spend per customer over all shops."""
    return shop_ops.max_per_pay(tables.shops(spark, data_dir))


MAX_PER_PAY_SQL = "SELECT MAX(per_pay) AS max_per_pay FROM shop_info"


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct level-2 categories of all shops."""
    return shop_ops.categories(tables.shops(spark, data_dir), level=2)


DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT cate_2_name FROM shop_info"


def category_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shops per level-2 category and spend band of 5, with their average rating."""
    return shop_ops.spend_bands(tables.shops(spark, data_dir))


CATEGORY_PRICE_BANDS_SQL = """
SELECT cate_2_name, CAST(floor(per_pay / 5) * 5 AS INTEGER) AS band_low,
       CAST(floor(per_pay / 5) * 5 + 4 AS INTEGER) AS band_high, COUNT(*) AS shops,
       AVG(COALESCE(score, 0)) AS avg_score
FROM shop_info WHERE per_pay IS NOT NULL AND cate_2_name IS NOT NULL
GROUP BY 1, 2, 3
"""


def shop_payment_forecast(spark: SparkSession, data_dir: str, first_day: dt.date = dt.date(2021, 8, 18)) -> DataFrame:
    """Expected payments of each shop per day for two weeks from ``first_day``, learned from earlier ones."""
    return forecast.payment_forecast(tables.payments(spark, data_dir), tables.shops(spark, data_dir), first_day)
