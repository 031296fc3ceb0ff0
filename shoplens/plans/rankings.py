"""Ranking jobs: shops by popularity, views and turnover; goods by price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import ranking
from shoplens.sources import tables

# City and category names the preset rankings select, as stored in the data.
BEIJING, SHANGHAI, GUANGZHOU, SHENZHEN, NANJING, HANGZHOU = (
    "北京",
    "上海",
    "广州",
    "深圳",
    "南京",
    "杭州",
)
MILK_TEA = "奶茶"  # level-3 category
CHINESE_FOOD = "中餐"  # level-2 category
HOT_POT = "火锅"  # level-2 category

FOUR_CITIES = (BEIJING, SHANGHAI, GUANGZHOU, SHENZHEN)

# Cleaned shops with the exact popularity numerator (popularity x 1000).
_SCORED_SHOPS_SQL = """
WITH clean AS (
  SELECT shop_id, city_name, cate_2_name,
         CASE WHEN cate_3_name IS NULL OR cate_3_name = '' THEN '未知' ELSE cate_3_name END
           AS cate_3_name,
         COALESCE(per_pay, 0) AS per_pay, COALESCE(score, 0) AS score,
         140 * COALESCE(score, 0) + 15 * COALESCE(per_pay, 0) AS num
  FROM shop_info)
"""


def _ranked_shops_sql(where: str, k: int, columns: str) -> str:
    return (
        _SCORED_SHOPS_SQL
        + f"""
SELECT {columns} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY city_name ORDER BY num DESC, shop_id) AS INTEGER)
              AS rank
  FROM clean WHERE {where}) WHERE rank <= {k}
"""
    )


def top_milk_tea_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most popular milk-tea shops in each of 北京, 上海, 广州 and 深圳."""
    top = ranking.top_shops(tables.shops(spark, data_dir), 5, FOUR_CITIES, cate_3=MILK_TEA)
    return top.select("shop_id", "rank", "city_name", "cate_3_name").orderBy("city_name", "rank")


TOP_MILK_TEA_SHOPS_SQL = _ranked_shops_sql(
    "city_name IN ('北京', '上海', '广州', '深圳') AND cate_3_name = '奶茶'",
    5,
    "shop_id, rank, city_name, cate_3_name",
)


def top_chinese_food_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most popular Chinese-food shops in each of 北京, 上海, 广州 and 深圳."""
    top = ranking.top_shops(tables.shops(spark, data_dir), 5, FOUR_CITIES, cate_2=CHINESE_FOOD)
    return top.select("shop_id", "rank", "city_name", "cate_2_name").orderBy("city_name", "rank")


TOP_CHINESE_FOOD_SHOPS_SQL = _ranked_shops_sql(
    "city_name IN ('北京', '上海', '广州', '深圳') AND cate_2_name = '中餐'",
    5,
    "shop_id, rank, city_name, cate_2_name",
)


def top_shops_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most popular shops of any category in 北京, 南京, 杭州 and 深圳."""
    cities = (BEIJING, NANJING, HANGZHOU, SHENZHEN)
    top = ranking.top_shops(tables.shops(spark, data_dir), 5, cities)
    return top.select("shop_id", "rank", "city_name", "per_pay", "score").orderBy(
        "city_name", "rank"
    )


TOP_SHOPS_BY_CITY_SQL = _ranked_shops_sql(
    "city_name IN ('北京', '南京', '杭州', '深圳')",
    5,
    "shop_id, rank, city_name, per_pay, score",
)


def top_hot_pot_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most popular hot-pot shops in each of 北京, 上海 and 广州."""
    cities = (BEIJING, SHANGHAI, GUANGZHOU)
    top = ranking.top_shops(tables.shops(spark, data_dir), 10, cities, cate_2=HOT_POT)
    return top.select("shop_id", "rank", "city_name", "cate_2_name").orderBy("city_name", "rank")


TOP_HOT_POT_SHOPS_SQL = _ranked_shops_sql(
    "city_name IN ('北京', '上海', '广州') AND cate_2_name = '火锅'",
    10,
    "shop_id, rank, city_name, cate_2_name",
)


def top_shops_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shop with fewer than five strictly more popular shops in its city."""
    top = ranking.top_shops(tables.shops(spark, data_dir), 5, ties=True)
    return top.select("shop_id", "city_name", "popularity").orderBy(F.desc_nulls_last("city_name"), "shop_id")


def top_viewed_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most viewed shops with their city and average spend."""
    return ranking.top_viewed_shops(
        tables.page_views(spark, data_dir), tables.shops(spark, data_dir), 50
    )


TOP_VIEWED_SHOPS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY COUNT(*) DESC, s.shop_id) AS INTEGER) AS rank,
         s.shop_id, s.city_name, COALESCE(s.per_pay, 0) AS per_pay, COUNT(*) AS views
  FROM user_view v JOIN shop_info s ON v.shop_id = s.shop_id
  GROUP BY s.shop_id, s.city_name, s.per_pay) WHERE rank <= 50
"""


def top_viewed_shops_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most viewed shops in each city."""
    return ranking.top_viewed_shops_by_city(
        tables.page_views(spark, data_dir), tables.shops(spark, data_dir), 10
    )


TOP_VIEWED_SHOPS_BY_CITY_SQL = """
SELECT city_name, rank, shop_id, views FROM (
  SELECT s.city_name, s.shop_id, COUNT(*) AS views,
         CAST(row_number() OVER (PARTITION BY s.city_name ORDER BY COUNT(*) DESC, s.shop_id)
              AS INTEGER) AS rank
  FROM user_view v JOIN shop_info s ON v.shop_id = s.shop_id
  GROUP BY s.city_name, s.shop_id) WHERE rank <= 10
"""

_TURNOVER_SQL = """
WITH t AS (
  SELECT s.shop_id, s.city_name, COUNT(*) * COALESCE(s.per_pay, 0) AS turnover,
         COUNT(DISTINCT CAST(p.ts AS DATE)) AS active_days
  FROM user_pay p JOIN shop_info s ON p.shop_id = s.shop_id
  WHERE p.ts IS NOT NULL
  GROUP BY s.shop_id, s.city_name, s.per_pay),
a AS (SELECT *, CAST(turnover AS DOUBLE) / active_days AS avg_daily_turnover FROM t)
"""


def top_daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten shops with the highest average daily turnover, with their turnover."""
    return ranking.top_daily_turnover(
        tables.payments(spark, data_dir), tables.shops(spark, data_dir), 10
    )


TOP_DAILY_TURNOVER_SQL = (
    _TURNOVER_SQL
    + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg_daily_turnover DESC, shop_id) AS INTEGER) AS rank,
         shop_id, CAST(turnover AS BIGINT) AS turnover, active_days, avg_daily_turnover
  FROM a) WHERE rank <= 10
"""
)


def top_turnover_shops_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten shops with the highest average daily turnover within each city."""
    return ranking.top_turnover_shops_by_city(
        tables.payments(spark, data_dir), tables.shops(spark, data_dir), 10
    )


TOP_TURNOVER_SHOPS_BY_CITY_SQL = (
    _TURNOVER_SQL
    + """
SELECT city_name, rank, shop_id, avg_daily_turnover FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY city_name
                                    ORDER BY avg_daily_turnover DESC, shop_id) AS INTEGER) AS rank
  FROM a) WHERE rank <= 10
"""
)


def top_goods_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three dearest items in each goods category."""
    top = ranking.top_goods(tables.goods(spark, data_dir), 3)
    return top.select("goods_id", "cat_id", "price", "rank")


TOP_GOODS_BY_PRICE_SQL = """
SELECT goods_id, cat_id, price, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY cat_id ORDER BY price DESC, goods_id) AS INTEGER)
              AS rank FROM goods) WHERE rank <= 3
"""


def cheapest_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four cheapest items in each goods category, with their rank."""
    top = ranking.top_goods(tables.goods(spark, data_dir), 4, ascending=True)
    return top.select("goods_id", "cat_id", "price", "status", "rank")


CHEAPEST_GOODS_SQL = """
SELECT goods_id, cat_id, price, status, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY cat_id ORDER BY price, goods_id) AS INTEGER)
              AS rank FROM goods) WHERE rank < 5
"""

_GOODS_COLUMNS = ("goods_id", "cat_id", "price", "status")


def top_goods_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with fewer than two dearer items in their category, by category then price."""
    top = ranking.top_goods(tables.goods(spark, data_dir), 2, ties=True)
    return top.select(*_GOODS_COLUMNS).orderBy(F.asc("cat_id"), F.desc("price"), "goods_id")


def top_goods_price_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The items of top_goods_with_ties in one overall descending price order."""
    top = ranking.top_goods(tables.goods(spark, data_dir), 2, ties=True)
    return top.select(*_GOODS_COLUMNS).orderBy(F.desc("price"), "goods_id")


def top_active_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active items with fewer than two dearer active items in their category."""
    top = ranking.top_goods(tables.goods(spark, data_dir), 2, ties=True, active_only=True)
    return top.select(*_GOODS_COLUMNS).orderBy(F.asc("cat_id"), F.desc("price"), "goods_id")


def top_active_goods_join_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active-items ranking without an order.

    Pairing every item with each dearer item of its category would be
    quadratic in a category's size; counting items per price answers the same question.
    """
    top = ranking.top_goods(tables.goods(spark, data_dir), 2, ties=True, active_only=True)
    return top.select(*_GOODS_COLUMNS)
