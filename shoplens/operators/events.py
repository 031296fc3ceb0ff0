"""Building blocks over payments and page views.

Payments carry no amount and no key: a row is one payment, and identical
rows count as separate payments.  Reports therefore count rows.

A hot shop may hold a third of all events, so no report shuffles raw
events by shop before they are aggregated.  Either the shop table is
small enough (counted, against a fixed bound) to be broadcast, and the
join happens on the map side before the partial aggregation; or events
are first counted per shop (or per shop and day), which Spark does with
a partial aggregation on the map side, so the hot shop shrinks to one
row per task before any shuffle and the join sees one row per shop.
``rollup_by_shop`` makes that choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.calendar import day_of

PAYMENTS = "payments"
VIEWS = "views"


def tag_events(payments: DataFrame, views: DataFrame, *columns: str | Column) -> DataFrame:
    """Both event tables in one frame, with 0/1 columns ``payments`` and ``views``.

    One scan of each table and one later aggregation replace two
    aggregations and a join.  ``columns`` are computed on both sides.
    """

    def side(df: DataFrame, is_payment: bool) -> DataFrame:
        return df.select(
            *columns,
            F.lit(1 if is_payment else 0).alias(PAYMENTS),
            F.lit(0 if is_payment else 1).alias(VIEWS),
        )

    return side(payments, True).unionByName(side(views, False))


def sum_tags(tagged: DataFrame, *keys: str | Column) -> DataFrame:
    """Payments and views per key, as bigint counts."""
    return tagged.groupBy(*keys).agg(
        F.sum(PAYMENTS).cast("bigint").alias(PAYMENTS),
        F.sum(VIEWS).cast("bigint").alias(VIEWS),
    )


def activity_per_shop(payments: DataFrame, views: DataFrame) -> DataFrame:
    """(shop_id, payments, views) over all rows of known shop id, NULL ts included."""
    tagged = tag_events(payments, views, "shop_id").where(F.col("shop_id").isNotNull())
    return sum_tags(tagged, "shop_id")


def activity_per_shop_day(payments: DataFrame, views: DataFrame) -> DataFrame:
    """(shop_id, day, payments, views) over rows with shop id and time."""
    tagged = tag_events(payments, views, "shop_id", day_of(F.col("ts")).alias("day")).where(
        F.col("shop_id").isNotNull() & F.col("day").isNotNull()
    )
    return sum_tags(tagged, "shop_id", "day")


def count_per_shop(events: DataFrame, name: str = "events", dated_only: bool = False) -> DataFrame:
    """(shop_id, name): rows per known shop id; ``dated_only`` drops NULL times."""
    cond = F.col("shop_id").isNotNull()
    if dated_only:
        cond = cond & F.col("ts").isNotNull()
    return events.where(cond).groupBy("shop_id").agg(F.count(F.lit(1)).alias(name))


def count_per_shop_day(events: DataFrame, name: str = "events") -> DataFrame:
    """(shop_id, day, name): rows per shop and calendar day, unknown time and shop left out."""
    return (
        events.where(F.col("shop_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("shop_id", day_of(F.col("ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias(name))
    )


# Largest shop table, in rows, that reports broadcast to every task.  Only
# the few columns a report needs are broadcast (an id, a name or two and a
# number), so this bound keeps the broadcast to some tens of MB.
MAX_BROADCAST_SHOPS = 2_000_000


def fits_broadcast(shops: DataFrame, max_rows: int | None = MAX_BROADCAST_SHOPS) -> bool:
    """Whether the shop side is small enough to broadcast, by counting its rows.

    One metadata-only count job; ``max_rows=None`` never broadcasts.
    """
    return max_rows is not None and shops.count() <= max_rows


def rollup_by_shop(
    events: DataFrame,
    shops: DataFrame,
    keys: list[str | Column],
    sums: dict[str, Column],
    event_keys: tuple[str, ...] = (),
    how: str = "inner",
    max_broadcast_rows: int | None = MAX_BROADCAST_SHOPS,
) -> DataFrame:
    """Aggregate events by attributes of their shop, choosing the join by the shop table's size.

    ``events`` has ``shop_id``, the ``event_keys`` and count columns (0/1 per
    row, or counts); ``sums`` are aggregates over the joined rows, such as
    ``F.sum(F.col("n") * F.col("per_pay"))``, which mean the same whether a
    row is one event or a per-shop count.

    A shop table under the bound is broadcast and joined to the events
    first: no shuffle happens before the partial aggregation, and a hot
    shop never meets a shuffle.  A larger table is joined after the events
    are counted per shop (and event key), which shrinks the joined side to
    one row per shop and key whatever the skew.
    """
    count_cols = [c for c in events.columns if c not in ("shop_id", *event_keys)]
    if fits_broadcast(shops, max_broadcast_rows):
        joined = events.join(F.broadcast(shops), "shop_id", how)
    else:
        counted = events.groupBy("shop_id", *event_keys).agg(
            *[F.sum(c).alias(c) for c in count_cols]
        )
        joined = counted.join(shops, "shop_id", how)
    return joined.groupBy(*keys).agg(*[expr.alias(name) for name, expr in sums.items()])
