"""Forecast payments per shop and day.

A shop keeps its share of all recent payments, while their number follows the
platform's weekly trend and its pattern over the week.  Shares are steadier than a
shop's own weekdays, as most shops have few payments a day.
"""

from __future__ import annotations

import datetime as dt
from statistics import linear_regression

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.calendar import day_of
from shoplens.operators.events import count_per_shop

HISTORY_WEEKS = 8


def _day_factors(totals: dict[dt.date, int], start: dt.date, weeks: int, days: int) -> list[float]:
    """Expected payments of each coming day as a share of all those since ``start``."""
    count = [[totals.get(start + dt.timedelta(7 * w + d), 0) for d in range(7)] for w in range(weeks)]
    levels = [sum(week) for week in count]
    slope, base = linear_regression(range(weeks), levels) if weeks > 1 else (0.0, levels[0])
    every = sum(levels)
    by_weekday = [sum(week[d] for week in count) / every for d in range(7)]
    return [max(0.0, base + slope * (weeks + k // 7)) * by_weekday[k % 7] / every for k in range(days)]


def payment_forecast(payments: DataFrame, shops: DataFrame, first_day: dt.date, days: int = 14) -> DataFrame:
    """(shop_id, day, payments): the expected payments of every shop on each day from ``first_day`` on.

    Learns from the payments of the eight weeks before ``first_day`` alone.  If the
    table begins later, the weeks without any payment don't count.  Rows without shop
    or time are left out; a shop without payments is expected to have none.
    """
    start = first_day - dt.timedelta(7 * HISTORY_WEEKS)
    at = lambda day: F.lit(str(day)).cast("timestamp_ntz")
    recent = payments.where((F.col("ts") >= at(start)) & (F.col("ts") < at(first_day)) & F.col("shop_id").isNotNull())
    # One row per day of eight weeks.
    totals = {r.day: r["count"] for r in recent.groupBy(day_of(F.col("ts")).alias("day")).count().collect()}
    factors = [0.0] * days
    if totals:
        weeks = HISTORY_WEEKS - (min(totals) - start).days // 7
        start = first_day - dt.timedelta(7 * weeks)
        factors = _day_factors(totals, start, weeks, days)
    ahead = F.array(*[F.struct(F.lit(first_day + dt.timedelta(k)).alias("day"), F.lit(f).alias("factor")) for k, f in enumerate(factors)])
    known = shops.select("shop_id").join(count_per_shop(recent, "recent"), "shop_id", "left")
    return known.select("shop_id", "recent", F.explode(ahead).alias("next")).select(
        "shop_id", "next.day", (F.coalesce("recent", F.lit(0)) * F.col("next.factor")).alias("payments")
    )
