"""Spend, traffic and category reports over payments, page views and shops.

Spend is an estimate: payments carry no amount, so each payment is worth
its shop's average spend per customer (``per_pay``, missing as 0).
Reports grouped by shop attributes go through
``shoplens.operators.events.rollup_by_shop``, which broadcasts a shop
table of counted, bounded size and otherwise counts events per shop
before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import (
    day_of,
    iso_week_of,
    iso_year_of,
    month_of,
)
from shoplens.functions.scoring import category_score, category_score_numerator
from shoplens.operators.events import (
    MAX_BROADCAST_SHOPS,
    PAYMENTS,
    VIEWS,
    activity_per_shop,
    activity_per_shop_day,
    fits_broadcast,
    rollup_by_shop,
    sum_tags,
    tag_events,
)
from shoplens.operators.shops import UNKNOWN


def _spend(shops: DataFrame) -> DataFrame:
    """shop_id with its non-NULL spend and the columns reports group by."""
    return shops.select(
        "shop_id",
        "city_name",
        "cate_2_name",
        F.coalesce(F.col("per_pay"), F.lit(0)).alias("per_pay"),
    )


def enrich(
    events: DataFrame,
    shops: DataFrame,
    columns: tuple[str, ...] = ("city_name", "cate_2_name", "per_pay"),
    how: str = "inner",
    max_broadcast_rows: int | None = MAX_BROADCAST_SHOPS,
) -> DataFrame:
    """Attach shop columns to each event; with ``how="inner"`` unknown shops drop out.

    Every event row is kept, so nothing can be counted first.  A shop
    table under the counted bound is broadcast and the join happens on the
    map side.  A larger one is joined by shuffling both sides on shop_id;
    adaptive execution then splits the partition of a hot shop into
    several tasks (``spark.sql.adaptive.skewJoin.enabled``).
    """
    side = shops.select(
        "shop_id",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) if c == "per_pay" else F.col(c) for c in columns],
    )
    if fits_broadcast(side, max_broadcast_rows):
        side = F.broadcast(side)
    return events.join(side, "shop_id", how).select(*events.columns, *columns)


def _payments_n(payments: DataFrame, period: str | None = None) -> DataFrame:
    """Payments of a known shop id as (shop_id, [day | month,] n=1).

    With a ``period`` only dated payments count.
    """
    cond = F.col("shop_id").isNotNull()
    cols = ["shop_id"]
    if period:
        key = {"day": day_of, "month": month_of}[period]
        cond = cond & F.col("ts").isNotNull()
        cols.append(key(F.col("ts")).alias(period))
    return payments.where(cond).select(*cols, F.lit(1).alias("n"))


def _spend_sum() -> dict[str, Column]:
    return {"spend": F.sum(F.col("n") * F.col("per_pay"))}


def city_spend(payments: DataFrame, shops: DataFrame) -> DataFrame:
    """(city_name, spend): per_pay summed over the payments of each city's shops."""
    side = _spend(shops).select("shop_id", "city_name", "per_pay")
    return rollup_by_shop(_payments_n(payments), side, ["city_name"], _spend_sum())


def city_daily_spend(payments: DataFrame, shops: DataFrame) -> DataFrame:
    """(city_name, day, spend) over payments with a time."""
    side = _spend(shops).select("shop_id", "city_name", "per_pay")
    return rollup_by_shop(
        _payments_n(payments, "day"), side, ["city_name", "day"], _spend_sum(), ("day",)
    )


def city_category_spend(payments: DataFrame, shops: DataFrame) -> DataFrame:
    """(city_name, cate_2_name, spend); NULL city or category is a value of its own."""
    return rollup_by_shop(
        _payments_n(payments), _spend(shops), ["city_name", "cate_2_name"], _spend_sum()
    )


def city_monthly_spend(payments: DataFrame, shops: DataFrame) -> DataFrame:
    """(city_name, month, spend) over payments with a time, month as ``yyyy-MM``."""
    side = _spend(shops).select("shop_id", "city_name", "per_pay")
    return rollup_by_shop(
        _payments_n(payments, "month"), side, ["city_name", "month"], _spend_sum(), ("month",)
    )


def city_hourly_payments(payments: DataFrame, shops: DataFrame) -> DataFrame:
    """(city_name, hour, payments): dated payments of known shops per city and hour of day (0-23)."""
    dated = payments.where(F.col("shop_id").isNotNull() & F.col("ts").isNotNull()).select(
        "shop_id", F.hour(F.col("ts")).alias("hour"), F.lit(1).alias("n")
    )
    return rollup_by_shop(
        dated,
        shops.select("shop_id", "city_name"),
        ["city_name", "hour"],
        {PAYMENTS: F.sum("n")},
        ("hour",),
    )


def shop_weekday_activity(payments: DataFrame, views: DataFrame) -> DataFrame:
    """(shop_id, weekday, payments, views), weekday 1 = Monday to 7 = Sunday.

    Shows each shop's weekly rhythm (weekend peaks) over all of its dated
    events; shops missing from the shop table are included.
    """
    weekday = F.weekday(F.col("ts")) + 1
    tagged = tag_events(payments, views, "shop_id", weekday.alias("weekday")).where(
        F.col("shop_id").isNotNull() & F.col("weekday").isNotNull()
    )
    return sum_tags(tagged, "shop_id", "weekday")


def repeat_customers(payments: DataFrame) -> DataFrame:
    """(shop_id, customers, repeat_customers, repeat_rate) over payments with a known user.

    A customer is a user with a payment at the shop; a repeat customer has
    two or more.  Payments are first counted per (shop, user), which map-side
    aggregation keeps small for a hot shop, and then per shop.
    """
    per_user = (
        payments.where(F.col("shop_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("shop_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counted = per_user.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("n") >= 2).alias("repeat_customers"),
    )
    return counted.withColumn(
        "repeat_rate", F.col("repeat_customers").cast("double") / F.col("customers").cast("double")
    )


def monthly_retention(payments: DataFrame) -> DataFrame:
    """(shop_id, month, customers, retained, retention_rate) per shop and month.

    customers = users with a payment at the shop that month; retained =
    those of them who pay at the same shop again in the next calendar
    month.  Payments are first reduced to one row per (shop, user, month)
    on the map side; a window over each (shop, user) pair then looks at
    the next month it paid in.  A window group holds one row per distinct
    month, so it is bounded by the calendar however hot the shop or user,
    and visits are never joined.  ``retained`` and its rate are NULL for a month
    that no payment of any shop follows in the next one, such as the newest.
    """
    visits = (
        payments.where(
            F.col("shop_id").isNotNull() & F.col("user_id").isNotNull() & F.col("ts").isNotNull()
        )
        .groupBy("shop_id", "user_id", F.trunc(F.to_date("ts"), "month").alias("first_day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    next_month = F.lead("first_day").over(
        Window.partitionBy("shop_id", "user_id").orderBy("first_day")
    )
    per_month = visits.select(
        "shop_id",
        "first_day",
        F.coalesce(next_month == F.add_months("first_day", 1), F.lit(False)).alias("came_back"),
    )
    counted = per_month.groupBy("shop_id", "first_day").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("came_back")).alias("came_back"),
    )
    # One row per calendar month, from the times alone.
    followed = (
        payments.select(F.add_months(F.trunc(F.to_date("ts"), "month"), -1).alias("first_day"))
        .distinct()
        .withColumn("followed", F.lit(True))
    )
    counted = counted.join(followed, "first_day", "left").withColumn("retained", F.when(F.col("followed"), F.col("came_back")))
    return counted.select(
        "shop_id",
        F.date_format("first_day", "yyyy-MM").alias("month"),
        "customers",
        "retained",
        (F.col("retained").cast("double") / F.col("customers").cast("double")).alias("retention_rate"),
    )


def daily_counts(events: DataFrame) -> DataFrame:
    """(day, total) over all shops, known or not; rows without a time are left out."""
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(day_of(F.col("ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("total"))
    )


def daily_activity(payments: DataFrame, views: DataFrame) -> DataFrame:
    """(day, payments, views); a missing side is 0, a day with neither is absent."""
    tagged = tag_events(payments, views, day_of(F.col("ts")).alias("day")).where(
        F.col("day").isNotNull()
    )
    return sum_tags(tagged, "day")


def city_traffic(payments: DataFrame, views: DataFrame, shops: DataFrame) -> DataFrame:
    """(city_name, day, payments, views, spend) for known shops; a missing side is 0, an unknown spend too."""
    tagged = tag_events(payments, views, "shop_id", day_of(F.col("ts")).alias("day"))
    return rollup_by_shop(
        tagged.where(F.col("shop_id").isNotNull() & F.col("day").isNotNull()),
        shops.select("shop_id", "city_name", F.coalesce("per_pay", F.lit(0)).cast("bigint").alias("per_pay")),
        ["city_name", "day"],
        {**_activity_sums(), "spend": F.sum(F.col(PAYMENTS) * F.col("per_pay"))},
        event_keys=("day",),
    )


def shop_daily_activity(payments: DataFrame, views: DataFrame) -> DataFrame:
    """(shop_id, day, payments, views) over all shop ids, known to the shop table or not."""
    return activity_per_shop_day(payments, views)


def shop_period_counts(events: DataFrame, period: str = "day") -> DataFrame:
    """(shop_id, day|month, total) over all shops: the base series for charts."""
    if period == "day":
        key = day_of(F.col("ts")).alias("day")
    elif period == "month":
        key = month_of(F.col("ts")).alias("month")
    else:
        raise ValueError(f"unknown period {period!r}")
    return (
        events.where(F.col("shop_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("shop_id", key)
        .agg(F.count(F.lit(1)).alias("total"))
    )


def _activity_sums() -> dict[str, Column]:
    return {PAYMENTS: F.sum(PAYMENTS), VIEWS: F.sum(VIEWS)}


def _tagged(payments: DataFrame, views: DataFrame, dated_only: bool = False) -> DataFrame:
    """Events of a known shop id as (shop_id, [day,] payments, views) with 0/1 flags."""
    if dated_only:
        tagged = tag_events(payments, views, "shop_id", day_of(F.col("ts")).alias("day"))
        return tagged.where(F.col("shop_id").isNotNull() & F.col("day").isNotNull())
    return tag_events(payments, views, "shop_id").where(F.col("shop_id").isNotNull())


def _categorised(shops: DataFrame, *cols: str) -> DataFrame:
    """Shops with a level-2 category, with the columns a category report groups by."""
    return shops.where(F.col("cate_2_name").isNotNull()).select("shop_id", *cols)


def shop_conversion(payments: DataFrame, views: DataFrame, shops: DataFrame) -> DataFrame:
    """Every shop with its payments, views and payments per view (NULL without views)."""
    counts = activity_per_shop(payments, views)
    joined = shops.select("shop_id").join(counts, "shop_id", "left")
    p = F.coalesce(F.col(PAYMENTS), F.lit(0).cast("bigint"))
    v = F.coalesce(F.col(VIEWS), F.lit(0).cast("bigint"))
    return joined.select(
        "shop_id",
        p.alias(PAYMENTS),
        v.alias(VIEWS),
        F.when(v > 0, p.cast("double") / v.cast("double")).alias("conversion"),
    )


def category_activity(payments: DataFrame, views: DataFrame, shops: DataFrame) -> DataFrame:
    """(cate_2_name, payments, views) for categories with both kinds of event."""
    per_category = rollup_by_shop(
        _tagged(payments, views),
        _categorised(shops, "cate_2_name"),
        ["cate_2_name"],
        _activity_sums(),
    )
    return per_category.where((F.col(PAYMENTS) > 0) & (F.col(VIEWS) > 0))


def category_popularity(
    payments: DataFrame, views: DataFrame, shops: DataFrame, k: int | None = None
) -> DataFrame:
    """(cate_2_name, score), score = 0.3 x payments + 0.7 x views, highest first.

    With ``k`` only the best ``k`` categories are kept, with their ``rank``.
    """
    activity = category_activity(payments, views, shops).select(
        "cate_2_name",
        category_score_numerator(F.col(PAYMENTS), F.col(VIEWS)).alias("_num"),
        category_score(F.col(PAYMENTS), F.col(VIEWS)).alias("score"),
    )
    if k is None:
        return activity.orderBy(F.desc("_num"), "cate_2_name").select("cate_2_name", "score")
    w = Window.orderBy(F.desc("_num"), F.asc("cate_2_name"))
    return (
        activity.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("rank", "cate_2_name", "score")
        .orderBy("rank")
    )


def category_daily_activity(payments: DataFrame, views: DataFrame, shops: DataFrame) -> DataFrame:
    """(cate_2_name, day, payments, views) over known shops with a category."""
    return rollup_by_shop(
        _tagged(payments, views, dated_only=True),
        _categorised(shops, "cate_2_name"),
        ["cate_2_name", "day"],
        _activity_sums(),
        ("day",),
    )


def city_category_popularity(payments: DataFrame, views: DataFrame, shops: DataFrame) -> DataFrame:
    """Category scores within each city, ranked per city (1, 2, 3, no ties)."""
    pairs = rollup_by_shop(
        _tagged(payments, views),
        _categorised(shops, "city_name", "cate_2_name"),
        ["city_name", "cate_2_name"],
        _activity_sums(),
    ).where((F.col(PAYMENTS) > 0) & (F.col(VIEWS) > 0))
    w = Window.partitionBy("city_name").orderBy(
        F.desc(category_score_numerator(F.col(PAYMENTS), F.col(VIEWS))), F.asc("cate_2_name")
    )
    return pairs.select(
        "city_name",
        "cate_2_name",
        PAYMENTS,
        VIEWS,
        category_score(F.col(PAYMENTS), F.col(VIEWS)).alias("score"),
        F.row_number().over(w).alias("rank"),
    )


def city_payment_counts(payments: DataFrame, shops: DataFrame) -> DataFrame:
    """(city_name, payments) with unknown shops and cities under 未知."""
    city = F.col("city_name")
    known = F.when(city.isNull() | (city == ""), F.lit(UNKNOWN)).otherwise(city)
    return rollup_by_shop(
        _payments_n(payments),
        shops.select("shop_id", "city_name"),
        [known.alias("city_name")],
        {PAYMENTS: F.sum("n")},
        how="left",
    )


# Time grains of shop_traffic and the key columns each yields.
GRAINS = ("day", "week", "iso_week", "month")


def shop_traffic(events: DataFrame, shop_id: int | None = None, grain: str = "day") -> DataFrame:
    """Events of one shop (or every shop) per day, week number, ISO week or month.

    ``week`` is the ISO week number alone, so the same week of different
    years is added together; ``iso_week`` keeps the ISO year apart.
    Rows come in the usual order of each report: newest day or month
    first, and the busiest week number first.
    """
    cond = F.col("ts").isNotNull()
    if shop_id is not None:
        cond = cond & (F.col("shop_id") == F.lit(shop_id).cast("bigint"))
    else:
        cond = cond & F.col("shop_id").isNotNull()
    ts = F.col("ts")
    if grain == "day":
        keys, order = [day_of(ts).alias("day")], [F.desc("day")]
    elif grain == "week":
        keys, order = [iso_week_of(ts).alias("week")], [F.desc("total"), F.asc("week")]
    elif grain == "iso_week":
        keys = [iso_year_of(ts).alias("iso_year"), iso_week_of(ts).alias("iso_week")]
        order = [F.asc("iso_year"), F.asc("iso_week")]
    elif grain == "month":
        keys, order = [month_of(ts).alias("month")], [F.desc("month")]
    else:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    counted = events.where(cond).groupBy("shop_id", *keys).agg(F.count(F.lit(1)).alias("total"))
    if shop_id is not None:
        return counted.orderBy(*order)
    return counted.orderBy("shop_id", *order)


def busiest_days(events: DataFrame, shop_id: int, k: int | None = None) -> DataFrame:
    """(rank, shop_id, day, total): one shop's days, busiest first.

    A shop has at most one row per calendar day, so ranking them in one
    partition is bounded by the calendar, not by the data.
    """
    days = shop_traffic(events, shop_id, "day")
    w = Window.orderBy(F.desc("total"), F.asc("day"))
    ranked = days.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("rank", "shop_id", "day", "total").orderBy("rank")


def shop_event_days(events: DataFrame, shop_id: int) -> DataFrame:
    """(shop_id, day): one row per dated event of the shop, duplicates kept."""
    return events.where(
        (F.col("shop_id") == F.lit(shop_id).cast("bigint")) & F.col("ts").isNotNull()
    ).select("shop_id", day_of(F.col("ts")).alias("day"))
