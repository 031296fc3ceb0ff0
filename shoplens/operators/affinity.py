"""Shops that share customers, and what to recommend from them.

A large set of shops is cut into slices, and each pair of slices is a row of its own:
no task lists all pairs of one busy customer.  Rows that are shuffled carry numbers of
customers, from which similarities are worked out where they are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.events import MAX_BROADCAST_SHOPS, fits_broadcast
from shoplens.session import ROWS_PER_TASK, tasks_for

# Shops of a customer that meet in one row; at most the square of it in pairs.
SLICE = 256
COMMON, EITHER = "common_customers", "either_customers"
# Rows of two ids that take the room of one with a list of shops.
LIST_WEIGHT = 2


def _share() -> Column:
    """Common customers among those of either shop, in 2^62 parts, which tells any two fractions of up to two billion customers apart."""
    high = f"shiftleft({COMMON}, 31)"
    return F.expr(f"shiftleft({high} div {EITHER}, 31) + shiftleft({high} % {EITHER}, 31) div {EITHER}").alias("share")


def customer_shops(payments: DataFrame, shops: DataFrame, max_broadcast_rows: int | None = MAX_BROADCAST_SHOPS) -> DataFrame:
    """(user_id, shops): the known shops where each user has paid, ascending and once each."""
    tasks = tasks_for(payments.sparkSession, payments.count())
    paid = payments.where(F.col("user_id").isNotNull()).select("user_id", "shop_id").repartition(tasks, "user_id", "shop_id").distinct()
    ids = shops.select("shop_id")
    known = paid.join(F.broadcast(ids) if fits_broadcast(ids, max_broadcast_rows) else ids, "shop_id", "left_semi")
    return known.repartition(tasks, "user_id").groupBy("user_id").agg(F.sort_array(F.collect_list("shop_id")).alias("shops"))


def _common_customers(customers: DataFrame, tasks: int) -> DataFrame:
    """(a, b, common_customers) for every pair of shops a < b with a common customer."""
    last = F.floor((F.size("shops") - 1) / SLICE).cast("int")
    part = lambda i: F.slice("shops", F.col(i) * SLICE + 1, F.lit(SLICE))
    rows = customers.where(F.size("shops") > 1).select("shops", F.explode(F.sequence(F.lit(0), last)).alias("i"), last.alias("last"))
    rows = rows.select("shops", "i", F.explode(F.sequence("i", "last")).alias("j"))
    # Customers with the same shops are counted as one.
    rows = rows.groupBy(part("i").alias("left"), part("j").alias("right")).agg(F.count("*").alias("customers"))
    # With a number given, few bytes that make many pairs are not merged into few tasks.
    rows = rows.repartition(tasks, "left", "right").select(F.explode("left").alias("a"), "right", "customers")
    pairs = rows.select("a", F.explode("right").alias("b"), "customers").where("a < b")
    return pairs.groupBy("a", "b").agg(F.sum("customers").alias(COMMON))


def similar_shops(customers: DataFrame, k: int = 10, max_broadcast_rows: int | None = MAX_BROADCAST_SHOPS) -> DataFrame:
    """Per shop the ``k`` shops with the largest share of common customers among the customers of either.

    ``customers`` comes from ``customer_shops`` and is read several times, so pass a
    stored table.  Ties are judged on the exact fraction; the smaller id comes first
    of equal ones.
    """
    sizes = customers.select(F.explode("shops").alias("shop_id")).groupBy("shop_id").agg(F.count("*").alias("size"))
    if fits_broadcast(sizes, max_broadcast_rows):
        sizes = F.broadcast(sizes)
    n = F.size("shops").cast("long")
    tasks = tasks_for(customers.sparkSession, customers.agg(F.sum(n * (n - 1))).first()[0] or 0)
    pairs = _common_customers(customers, tasks)
    for side in "ab":
        pairs = pairs.join(sizes.select(F.col("shop_id").alias(side), F.col("size").alias(f"{side}_size")), side)
    pairs = pairs.select("a", "b", COMMON, (F.col("a_size") + F.col("b_size") - F.col(COMMON)).alias(EITHER))
    way = lambda a, b: F.struct(F.col(a).alias("shop_id"), F.col(b).alias("similar_shop_id"))
    both = pairs.select(F.explode(F.array(way("a", "b"), way("b", "a"))).alias("way"), COMMON, EITHER).select("way.*", COMMON, EITHER)
    best = Window.partitionBy("shop_id").orderBy(F.desc("share"), "similar_shop_id")
    ranked = both.repartition(tasks, "shop_id").withColumn("share", _share()).withColumn("rank", F.row_number().over(best))
    similarity = (F.col(COMMON) / F.col(EITHER)).alias("similarity")
    return ranked.where(F.col("rank") <= k).select("shop_id", "rank", "similar_shop_id", COMMON, similarity, EITHER)


def _join_lists(paid: DataFrame, listed: DataFrame, rows: int) -> DataFrame:
    """Rows of (user_id, shop_id) with the list of their shop; the rows of a busy shop are dealt over several tasks."""
    tasks = tasks_for(paid.sparkSession, LIST_WEIGHT * rows)
    parts = F.ceil(LIST_WEIGHT * F.count("*") / ROWS_PER_TASK).cast("int").alias("parts")
    busy = F.broadcast(paid.groupBy("shop_id").agg(parts).where("parts > 1"))
    last = F.coalesce("parts", F.lit(1)) - 1
    part = F.pmod(F.xxhash64("user_id"), last + 1).cast("int")
    paid = paid.join(busy, "shop_id", "left").select("user_id", "shop_id", part.alias("part"))
    listed = listed.join(busy, "shop_id", "left").withColumn("part", F.explode(F.sequence(F.lit(0), last))).drop("parts")
    key = ["shop_id", "part"]
    return paid.repartition(tasks, *key).join(listed.repartition(tasks, *key), key, "left").drop("part")


def recommendations(customers: DataFrame, similar: DataFrame, k: int = 10, max_broadcast_rows: int | None = MAX_BROADCAST_SHOPS) -> DataFrame:
    """Per user the ``k`` shops that most of their shops are similar to, leaving out those where they have paid.

    ``similar`` comes from ``similar_shops``.  Both are read several times, so pass
    stored tables.  A user of one shop gets the shops similar to it, in their order.
    """
    one = customers.where(F.size("shops") == 1).select("user_id", F.col("shops")[0].alias("shop_id"))
    nearest = similar.where(F.col("rank") <= k).select("shop_id", "rank", "similar_shop_id", "similarity")
    of_one = one.join(nearest, "shop_id").select("user_id", "rank", F.col("similar_shop_id").alias("shop_id"), F.lit(1).cast("long").alias("votes"), "similarity")

    votes = {"similar_shop_id": "long", COMMON: "int", EITHER: "int"}
    listed = similar.groupBy("shop_id").agg(F.collect_list(F.struct(*votes)).alias("listed"))
    # Arrays of plain numbers take half the room of an array of structs.
    listed = listed.select("shop_id", *[F.col(f"listed.{c}").cast(f"array<{t}>").alias(c) for c, t in votes.items()])
    several = customers.where(F.size("shops") > 1)
    rows = several.agg(F.sum(F.size("shops"))).first()[0] or 0
    # Each shop brings about ten votes, which are kept in a table and then sorted.
    tasks = tasks_for(customers.sparkSession, 20 * rows)
    paid = lambda users: users.select("user_id", F.explode("shops").alias("shop_id"))
    if fits_broadcast(similar, max_broadcast_rows):
        # Lists are many times larger than the ids of users and shops, so users are dealt into tasks before they get them.
        per_shop = paid(several.repartition(tasks, "user_id")).join(F.broadcast(listed), "shop_id", "left")
    else:
        per_shop = _join_lists(paid(several), listed, rows).repartition(tasks, "user_id")
    # The shop itself leads its list, among no customers, to mark where the user has paid.
    first = {"similar_shop_id": F.col("shop_id"), COMMON: F.lit(0), EITHER: F.lit(0)}
    lists = [F.concat(F.array(first[c]), F.coalesce(c, F.array().cast(f"array<{t}>"))).alias(c) for c, t in votes.items()]
    voted = per_shop.select("user_id", *lists).select("user_id", F.inline(F.arrays_zip(*votes)))
    voted = voted.select("user_id", "similar_shop_id", *[F.col(c).cast("long").alias(c) for c in (COMMON, EITHER)])
    given = F.col(EITHER) > 0
    counted = voted.groupBy("user_id", "similar_shop_id").agg(
        F.count("*").alias("votes"),
        F.max(F.when(given, _share())).alias("share"),
        F.max(F.when(given, F.col(COMMON) / F.col(EITHER))).alias("similarity"),
        F.min(EITHER).alias("least"),
    )
    best = Window.partitionBy("user_id").orderBy(F.desc("votes"), F.desc("share"), "similar_shop_id")
    ranked = counted.where("least > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return of_one.unionByName(ranked.select("user_id", "rank", F.col("similar_shop_id").alias("shop_id"), "votes", "similarity"))
