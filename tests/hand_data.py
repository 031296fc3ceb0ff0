"""Hand-sized tables with known answers, built from raw comma text.

Shops 2 and 3 tie; shop 4 has no rating and an empty last field; shop 5
has no spend; shop 6 has nine fields.  Payments cross midnight, repeat a
row and name an unknown shop (99).  Views fall in week 27 of two years
and in week 53 across New Year, one with a ``.0`` suffix.  Goods tie on
price and put an inactive item at the top of each category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import GOODS
from shoplens.sources.text_drops import parse_event_lines, parse_shop_lines

SHOP_LINES = [
    "1,北京,10,20,5,3,2,美食,休闲茶饮,奶茶",
    "2,北京,11,10,4,0,1,美食,休闲茶饮,奶茶",
    "3,北京,12,10,4,7,1,美食,休闲茶饮,奶茶",
    "4,上海,13,15,,,0,美食,火锅,",
    "5,上海,14,,3,1,0,美食,中餐,川菜",
    "6,杭州,15,5,2,1,0,购物,超市",
]

PAYMENT_LINES = [
    "100,1,2015-12-31 23:59:59",
    "101,1,2016-01-01 00:00:00",
    "101,1,2016-01-01 00:00:00",
    "102,2,2016-01-01 12:00:00",
    "103,4,2016-01-04 08:00:00",
    "104,5,2016-01-04 09:00:00",
    "105,99,2016-01-04 10:00:00",
]

VIEW_LINES = [
    "100,1,2015-07-01 10:00:00",
    "100,1,2015-12-31 10:00:00",
    "101,1,2016-01-01 10:00:00.0",
    "102,1,2016-07-06 10:00:00",
    "103,4,2016-01-01 11:00:00",
    "104,6,2016-01-01 12:00:00",
    "105,99,2016-01-01 13:00:00",
    "106,99,2016-01-01 14:00:00",
]

GOODS_ROWS = [
    (1, 1, 90, 0),
    (2, 1, 80, 1),
    (3, 1, 80, 1),
    (4, 1, 70, 1),
    (5, 1, 60, 1),
    (6, 2, 50, 0),
    (7, 2, 40, 1),
    (8, 2, 30, 1),
]


def lines(spark: SparkSession, texts: list[str]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), "line_id bigint, line string")


def shops(spark: SparkSession) -> DataFrame:
    return parse_shop_lines(lines(spark, SHOP_LINES)).rows.drop("line_id")


def payments(spark: SparkSession) -> DataFrame:
    return parse_event_lines(lines(spark, PAYMENT_LINES)).rows.select("user_id", "shop_id", "ts")


def views(spark: SparkSession) -> DataFrame:
    return parse_event_lines(lines(spark, VIEW_LINES)).rows.select("user_id", "shop_id", "ts")


def goods(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(GOODS_ROWS, GOODS)
