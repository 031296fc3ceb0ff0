"""Reports on customers: profiles, value scores, activity, and how views turn into payments.

A user may have very many rows at one shop, so rows are first counted per user and
shop, which Spark does before it shuffles them.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.calendar import day_of
from shoplens.operators.events import MAX_BROADCAST_SHOPS, PAYMENTS, VIEWS, fits_broadcast, tag_events
from shoplens.session import tasks_for

# Parts into which each pass of ``order_statistics`` cuts a range.
PARTS = 4096


def _with_shop(rows: DataFrame, shops: DataFrame, how: str, max_broadcast_rows: int | None = MAX_BROADCAST_SHOPS) -> DataFrame:
    return rows.join(F.broadcast(shops) if fits_broadcast(shops, max_broadcast_rows) else shops, "shop_id", how)


def user_profiles(payments: DataFrame, views: DataFrame, shops: DataFrame) -> DataFrame:
    """One row per user: payments, views, shops paid at, spend, first and last payment, favourite category.

    Unknown shops count as shops but add no spend.  The favourite is the level-2
    category with most payments, the first by name of several.
    """
    paid_at = F.when(F.col(PAYMENTS) == 1, F.col("ts"))
    events = tag_events(payments, views, "user_id", "shop_id", "ts").where(F.col("user_id").isNotNull())
    per_shop = events.groupBy("user_id", "shop_id").agg(
        F.sum(PAYMENTS).alias(PAYMENTS), F.sum(VIEWS).alias(VIEWS), F.min(paid_at).alias("first"), F.max(paid_at).alias("last")
    )
    joined = _with_shop(per_shop, shops.select("shop_id", "per_pay", "cate_2_name"), "left")
    spend = F.col(PAYMENTS) * F.coalesce(F.col("per_pay"), F.lit(0))
    per_category = joined.groupBy("user_id", "cate_2_name").agg(
        F.sum(PAYMENTS).alias(PAYMENTS),
        F.sum(VIEWS).alias(VIEWS),
        F.count_if((F.col(PAYMENTS) > 0) & F.col("shop_id").isNotNull()).alias("shops"),
        F.sum(spend).alias("spend"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    named = F.when(F.col("cate_2_name").isNotNull() & (F.col(PAYMENTS) > 0), F.struct(-F.col(PAYMENTS), "cate_2_name"))
    return per_category.groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in (PAYMENTS, VIEWS, "shops", "spend")],
        F.min("first").alias("first_payment"),
        F.max("last").alias("last_payment"),
        F.min(named)["cate_2_name"].alias("favourite_category"),
    )


def order_statistics(rows: DataFrame, value: Column | list[Column], places: list[int]) -> list[int] | list[list[int]]:
    """The whole numbers at these places, from 0, of all values in ascending order; exact, without sorting them.

    Each pass counts the values in the parts of a range and goes on in the part that
    holds the place, so only the counts of a few thousand parts leave the cluster.
    Several values share the passes over the rows, and each gets a list of its own.
    """
    if isinstance(value, Column):
        return order_statistics(rows, [value], places)[0]
    values = rows.select(F.array(*[v.cast("long") for v in value]).alias("v"))
    ends = values.agg(*[end(F.col("v")[i]) for i in range(len(value)) for end in (F.min, F.max)]).first()
    # Of each value and place: the range that holds it, and its place there.
    found = {(i, place): (ends[2 * i], ends[2 * i + 1], place) for i in range(len(value)) for place in places}
    while ranges := sorted({(i, low, high) for (i, _), (low, high, _) in found.items() if low < high}):
        widths = [(high - low) // PARTS + 1 for _, low, high in ranges]
        part = lambda i, low, high, width: F.when(F.col("v")[i].between(low, high), F.expr(f"(v[{i}] - {low}L) div {width}L"))
        parts = F.posexplode(F.array(*[part(*r, width) for r, width in zip(ranges, widths, strict=True)])).alias("range", "part")
        counts = [[] for _ in ranges]
        for at, n, count in sorted(map(tuple, values.select(parts).where("part IS NOT NULL").groupBy("range", "part").count().collect())):
            counts[at].append((n, count))
        for key, (low, high, place) in found.items():
            if low < high:
                at = ranges.index((key[0], low, high))
                for n, count in counts[at]:
                    if place < count:
                        found[key] = (low + n * widths[at], min(high, low + (n + 1) * widths[at] - 1), place)
                        break
                    place -= count
    return [[found[i, place][0] for place in places] for i in range(len(value))]


def customer_value_scores(profiles: DataFrame) -> DataFrame:
    """Score each user with a dated payment from 1 to 5 by recency, frequency and spend against all others.

    A score is 1 and the whole part of 5 x the share of users who are strictly
    worse.  ``profiles`` has the columns of ``user_profiles`` and is read several times.
    """
    users = profiles.where(F.col("last_payment").isNotNull())
    # Microseconds since 1970, whatever the session's time zone.
    moment = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', last_payment)")
    count = users.count()
    # More than k-1 users are worse exactly where the k-th value is: score q + 1 needs q / 5 of all users.
    places = [-(-q * count // 5) - 1 for q in range(1, 5)]

    values = [moment, F.col(PAYMENTS), F.col("spend")]
    limits = order_statistics(users, values, places) if count else [[]] * 3
    above = lambda value, some: sum((F.when(value > limit, 1).otherwise(0) for limit in some), F.lit(1)).cast("int")
    scores = map(above, values, limits)
    return users.select(
        "user_id",
        "last_payment",
        PAYMENTS,
        "spend",
        *[score.alias(name) for score, name in zip(scores, ("recency", "frequency", "money"), strict=True)],
    )


def active_customers(payments: DataFrame, shops: DataFrame) -> DataFrame:
    """(city_name, day, customers_1d, customers_7d, customers_30d): distinct customers up to and with each day.

    A customer counts from a day of payment until the span after it ends or the
    next such day begins, so arrivals less departures, added up over the days, give
    the distinct customers without listing anyone for every day.
    """
    tasks = tasks_for(payments.sparkSession, payments.count())
    dated = payments.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select("user_id", "shop_id", day_of(F.col("ts")).alias("day"))
    placed = _with_shop(dated, shops.select("shop_id", "city_name"), "inner").select("city_name", "user_id", "day")
    # Dealt by day first, so that payments of one user don't meet in one task before they are made distinct.
    days = placed.repartition(tasks, "user_id", "day").distinct().repartition(tasks, "city_name", "user_id")
    own = Window.partitionBy("city_name", "user_id").orderBy("day")
    days = days.withColumn("next", F.lead("day").over(own))
    spans = {"customers_7d": 7, "customers_30d": 30}
    moves = [F.struct(F.col("day").alias("at"), F.lit(1).alias("customers_1d"), *[F.lit(1).alias(s) for s in spans])]
    for name, length in spans.items():
        leaves = F.least(F.date_add("day", length), F.coalesce("next", F.date_add("day", length)))
        moves.append(F.struct(leaves.alias("at"), F.lit(0).alias("customers_1d"), *[F.lit(-1 if s == name else 0).alias(s) for s in spans]))
    moved = days.select("city_name", F.explode(F.array(*moves)).alias("move")).select("city_name", "move.*")
    per_day = moved.groupBy("city_name", "at").agg(*[F.sum(c).alias(c) for c in ("customers_1d", *spans)])
    so_far = Window.partitionBy("city_name").orderBy("at")
    return per_day.select(
        "city_name", F.col("at").alias("day"), "customers_1d", *[F.sum(s).over(so_far).alias(s) for s in spans]
    ).where("customers_1d > 0")


def view_to_pay_lag(payments: DataFrame, views: DataFrame) -> DataFrame:
    """Per shop, the seconds from a user's last view of it to their payment there, as a distribution.

    A view at the very moment of the payment counts.  Payments without an earlier
    view have no lag.  Quartiles are lags that occur.
    """
    complete = F.col("user_id").isNotNull() & F.col("shop_id").isNotNull() & F.col("ts").isNotNull()
    events = tag_events(payments, views, "user_id", "shop_id", "ts").where(complete)
    counted = events.groupBy("user_id", "shop_id", "ts").agg(F.sum(PAYMENTS).alias("n"), F.max(VIEWS).alias("viewed"))
    visits = Window.partitionBy("user_id", "shop_id").orderBy("ts")
    seen = F.last(F.when(F.col("viewed") == 1, F.col("ts")), ignorenulls=True).over(visits)
    lag = F.expr("timestampdiff(SECOND, seen, ts)").alias("lag")
    lags = counted.withColumn("seen", seen).where("n > 0").groupBy("shop_id", lag).agg(F.sum("n").alias("n"))
    order = Window.partitionBy("shop_id").orderBy("lag")
    known = F.when(F.col("lag").isNotNull(), F.col("n")).otherwise(0)
    ranked = lags.withColumn("n_known", known).withColumn("upto", F.sum("n_known").over(order))
    ranked = ranked.withColumn("all_known", F.sum("n_known").over(Window.partitionBy("shop_id")))
    reached = lambda q: F.min(F.when((F.col("lag").isNotNull()) & (100 * F.col("upto") >= q * F.col("all_known")), F.col("lag")))
    return ranked.groupBy("shop_id").agg(
        F.sum("n").alias(PAYMENTS),
        F.sum("n_known").alias("payments_after_view"),
        F.min("lag").alias("min_lag"),
        reached(25).alias("p25_lag"),
        reached(50).alias("median_lag"),
        reached(75).alias("p75_lag"),
        F.max("lag").alias("max_lag"),
    )


def at_days(rows: DataFrame, shop_days: DataFrame, how: str, max_broadcast_rows: int | None = MAX_BROADCAST_SHOPS) -> DataFrame:
    """``rows`` of (shop_id, day, ...) at the days listed per shop in ``shop_days``, by a left_semi join, or the others, by left_anti.

    ``shop_days`` has one row per shop, (shop_id, days), so it is small enough to be
    sent to every task even if most shops are in it.
    """
    listed = shop_days.select(F.col("shop_id").alias("listed_id"), "days")
    listed = F.broadcast(listed) if fits_broadcast(listed, max_broadcast_rows) else listed
    return rows.join(listed, (F.col("shop_id") == F.col("listed_id")) & F.array_contains("days", F.col("day")), how)


def shop_traffic_by_day(payments: DataFrame, views: DataFrame, shop_days: DataFrame | None = None) -> DataFrame:
    """(shop_id, day, payments, views, customers, visitors), the last two counting distinct known users.

    With ``shop_days``, as ``at_days`` takes them, only these days of these shops are counted.
    """
    key = ["shop_id", "day"]
    events = tag_events(payments, views, "shop_id", day_of(F.col("ts")).alias("day"), "user_id")
    events = events.where(F.col("shop_id").isNotNull() & F.col("day").isNotNull())
    if shop_days is not None:
        events = at_days(events, shop_days, "left_semi")
    # Shuffled once for both counts; a busy shop is divided by its days.
    events = events.repartition(tasks_for(payments.sparkSession, payments.count() + views.count()), *key)
    per_user = events.groupBy(*key, "user_id").agg(F.sum(PAYMENTS).alias(PAYMENTS), F.sum(VIEWS).alias(VIEWS))
    known = F.col("user_id").isNotNull()
    return per_user.groupBy(*key).agg(
        F.sum(PAYMENTS).alias(PAYMENTS),
        F.sum(VIEWS).alias(VIEWS),
        F.count_if(known & (F.col(PAYMENTS) > 0)).alias("customers"),
        F.count_if(known & (F.col(VIEWS) > 0)).alias("visitors"),
    )
