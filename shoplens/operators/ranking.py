"""Rankings of shops and goods, overall and within groups.

Rankings without ties number rows 1, 2, 3 with an id as the tie-break: one
window function followed by a filter on a literal bound.  Spark turns that
pair into a ``WindowGroupLimit`` that also runs before the shuffle, so each
map task forwards at most ``k`` rows per group.

Rankings with ties keep every row with fewer than ``k`` strictly better rows.
Any share of a group may be tied, so its rows are never gathered: rows are
counted per value, and the table is filtered by the few values that qualify.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.scoring import DEFAULT_MAX_PAY
from shoplens.operators.events import count_per_shop, count_per_shop_day
from shoplens.operators.shops import shop_predicate, with_popularity


def top_k_per_group(
    df: DataFrame,
    k: int,
    partition_by: Sequence[str | Column],
    order_by: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Rows with rank <= k within each group (the whole frame if no group).

    ``order_by`` must end in a unique key, so that the result does not depend
    on the order rows arrive in.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(k))


def top_k_with_ties(df: DataFrame, k: int, group: str, value: str, ascending: bool = False) -> DataFrame:
    """Rows with fewer than ``k`` strictly better ones in their group, with ``rank``.

    The highest ``value`` is best, or the lowest if ``ascending``.  Rows without
    a group form one group.
    """
    by_value = Window.partitionBy(group).orderBy(F.asc(value) if ascending else F.desc(value))
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_rows"))
    # Every value has a row at least, so only the k best values can qualify.
    best = counts.withColumn("_nth", F.row_number().over(by_value)).where(F.col("_nth") <= F.lit(k))
    better = F.sum("_rows").over(by_value.rowsBetween(Window.unboundedPreceding, -1))
    ranked = best.withColumn("rank", (F.coalesce(better, F.lit(0)) + 1).cast("int")).where(F.col("rank") <= F.lit(k))
    qualifying = ranked.select(F.struct(group, value, "rank").alias("_best"))
    same = F.col(group).eqNullSafe(F.col("_best")[group]) & F.col(value).eqNullSafe(F.col("_best")[value])
    return df.join(qualifying, same).select(*df.columns, F.col("_best.rank").alias("rank"))


def top_shops(
    shops: DataFrame,
    k: int,
    cities: Iterable[str] | None = None,
    cate_2: str | None = None,
    cate_3: str | None = None,
    ties: bool = False,
    max_pay: int | None = DEFAULT_MAX_PAY,
) -> DataFrame:
    """The ``k`` most popular shops per city after cleaning, with ``rank``.

    Popularity is ranked on its exact integer numerator.  The score uses
    every shop's spend for ``max_pay=None`` before the filter applies.
    """
    scored = with_popularity(shops, max_pay=max_pay, numerator_col="_num")
    candidates = scored.where(shop_predicate(cities, cate_2, cate_3))
    if ties:
        return top_k_with_ties(candidates, k, "city_name", "_num").drop("_num")
    return top_k_per_group(candidates, k, ["city_name"], [F.desc("_num"), F.asc("shop_id")]).drop("_num")


def top_goods(
    goods: DataFrame,
    k: int,
    ties: bool = False,
    active_only: bool = False,
    ascending: bool = False,
) -> DataFrame:
    """The ``k`` dearest (or cheapest) items per category, with ``rank``.

    ``active_only`` removes inactive items before ranking, so they neither
    qualify nor push others down.
    """
    if active_only:
        goods = goods.where(F.col("status") == 1)
    if ties:
        return top_k_with_ties(goods, k, "cat_id", "price", ascending)
    price = F.asc("price") if ascending else F.desc("price")
    return top_k_per_group(goods, k, ["cat_id"], [price, F.asc("goods_id")])


def top_viewed_shops(views: DataFrame, shops: DataFrame, k: int = 50) -> DataFrame:
    """(rank, shop_id, city_name, per_pay, views) of the ``k`` most viewed known shops.

    Views are counted per shop before the join, and the join comes before
    the limit, so unknown shops take no place.
    """
    counts = count_per_shop(views, "views")
    joined = counts.join(
        shops.select("shop_id", "city_name", F.coalesce(F.col("per_pay"), F.lit(0)).alias("per_pay")),
        "shop_id",
    )
    ranked = top_k_per_group(joined, k, [], [F.desc("views"), F.asc("shop_id")])
    return ranked.select("rank", "shop_id", "city_name", "per_pay", "views").orderBy("rank")


def top_viewed_shops_by_city(views: DataFrame, shops: DataFrame, k: int = 10) -> DataFrame:
    """(city_name, rank, shop_id, views): the ``k`` most viewed known shops per city."""
    counts = count_per_shop(views, "views")
    joined = counts.join(shops.select("shop_id", "city_name"), "shop_id")
    ranked = top_k_per_group(joined, k, ["city_name"], [F.desc("views"), F.asc("shop_id")])
    return ranked.select("city_name", "rank", "shop_id", "views")


def shop_turnover(payments: DataFrame, shops: DataFrame) -> DataFrame:
    """Per known shop with dated payments: payments, turnover, active days and their ratio.

    turnover = payments x per_pay (missing as 0); active_days = distinct
    days with a payment.  Counting per (shop, day) first makes the
    distinct-day count a plain row count and absorbs hot shops.
    """
    per_shop = count_per_shop_day(payments, "n").groupBy("shop_id").agg(
        F.sum("n").alias("payments"), F.count(F.lit(1)).alias("active_days")
    )
    spend = shops.select(
        "shop_id", "city_name", F.coalesce(F.col("per_pay"), F.lit(0)).alias("per_pay")
    )
    turnover = F.col("payments") * F.col("per_pay")
    return per_shop.join(spend, "shop_id").select(
        "shop_id",
        "city_name",
        "payments",
        turnover.alias("turnover"),
        "active_days",
        (turnover.cast("double") / F.col("active_days").cast("double")).alias("avg_daily_turnover"),
    )


def top_daily_turnover(payments: DataFrame, shops: DataFrame, k: int = 10) -> DataFrame:
    """(rank, shop_id, turnover, active_days, avg_daily_turnover) of the best ``k`` shops."""
    ranked = top_k_per_group(
        shop_turnover(payments, shops), k, [], [F.desc("avg_daily_turnover"), F.asc("shop_id")]
    )
    return ranked.select("rank", "shop_id", "turnover", "active_days", "avg_daily_turnover").orderBy(
        "rank"
    )


def top_turnover_shops_by_city(payments: DataFrame, shops: DataFrame, k: int = 10) -> DataFrame:
    """(city_name, rank, shop_id, avg_daily_turnover): the best ``k`` shops per city."""
    ranked = top_k_per_group(
        shop_turnover(payments, shops),
        k,
        ["city_name"],
        [F.desc("avg_daily_turnover"), F.asc("shop_id")],
    )
    return ranked.select("city_name", "rank", "shop_id", "avg_daily_turnover")
