"""Lasting tables derived from the warehouse: daily shop traffic, and every version of each shop.

Both are kept up to date drop by drop.  A drop changes a table once, however
often it is delivered, and later sessions find the tables under the warehouse's folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType, StructField, StructType

from shoplens.operators.customers import at_days, shop_traffic_by_day
from shoplens.plans import loads
from shoplens.schemas import SHOP_COLUMNS, SHOPS
from shoplens.session import work_path
from shoplens.sources import tables, text_drops
from shoplens.sources.table_log import LOAD, MONTH, TableLog
from shoplens.sources.warehouse import Warehouse

COUNTS = ("payments", "views", "customers", "visitors")
TRAFFIC = StructType([SHOPS["shop_id"], StructField("day", DateType()), *[StructField(c, LongType()) for c in COUNTS]])
VALUES = [c for c in SHOP_COLUMNS if c != "shop_id"]
VERSIONS = StructType(
    [
        SHOPS["shop_id"],
        StructField("version", IntegerType()),
        StructField("line_id", LongType()),
        StructField("is_current", BooleanType()),
        *[SHOPS[c] for c in VALUES],
    ]
)


def traffic_table(spark: SparkSession) -> TableLog:
    """The lasting summary of each shop's payments, views, customers and visitors per day."""
    return TableLog(spark, work_path(spark, "warehouse", "shop_traffic"), TRAFFIC, "day")


def start_traffic(spark: SparkSession) -> None:
    """Make the summary anew from all payments and views of the warehouse."""
    warehouse = Warehouse(spark)
    traffic_table(spark).replace(shop_traffic_by_day(warehouse.read("payments"), warehouse.read("views")))


def add_drop_to_traffic(spark: SparkSession, lines: DataFrame, drop: str, table: str, *others: tuple[DataFrame, str, str]) -> None:
    """Add a drop to the warehouse's ``table`` and renew the summary of the shops and days it has rows of.

    Distinct users can't be added up, so each of these shops is counted again on these
    days, late ones too.  Only their months' files are read, and files of other months stay.
    With ``others``, more drops as (lines, drop, table), the summary is renewed once for all.
    """
    drops = [(lines, drop, table), *others]
    added = reduce(DataFrame.unionByName, [loads.add_event_drop(spark, *one) for one in drops])
    touched = added.groupBy("shop_id").agg(F.collect_set(F.to_date("ts")).alias("days"))
    months = [r[0] for r in added.select(MONTH).distinct().collect()]
    warehouse = Warehouse(spark)
    payments, views = (warehouse.tables[name].read().where(F.col(MONTH).isin(months)) for name in ("payments", "views"))
    anew = shop_traffic_by_day(payments, views, touched)
    ids = [loads.drop_id(lines, drop) for lines, drop, _ in drops]
    traffic_table(spark).renew(ids, months, lambda old: at_days(old, touched, "left_anti").unionByName(anew))


def refresh_shop_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the warehouse and its traffic summary from the tables, then bring both up to date with two drops."""
    loads.load_warehouse(spark, data_dir).collect()
    start_traffic(spark)
    names = (("pay_file", "payments"), ("view_file", "views"))
    payments, views = ((tables.read_table(spark, data_dir, drop), drop, table) for drop, table in names)
    add_drop_to_traffic(spark, *payments, views)
    return traffic_table(spark).read().drop(LOAD, MONTH)


REFRESH_SHOP_TRAFFIC_SQL = f"""
WITH e AS (
  SELECT user_id, shop_id, ts, 1 AS pay FROM user_pay UNION ALL SELECT user_id, shop_id, ts, 0 FROM user_view
  UNION ALL SELECT user_id, shop_id, ts, 1 FROM ({loads.LOAD_PAYMENT_FILE_SQL})
  UNION ALL SELECT user_id, shop_id, ts, 0 FROM ({loads.LOAD_VIEW_FILE_SQL}))
SELECT shop_id, CAST(ts AS DATE) AS day, COUNT(*) FILTER (pay = 1) AS payments, COUNT(*) FILTER (pay = 0) AS views,
       COUNT(DISTINCT user_id) FILTER (pay = 1) AS customers, COUNT(DISTINCT user_id) FILTER (pay = 0) AS visitors
FROM e WHERE shop_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
"""


def with_new_versions(history: DataFrame, line_rows: DataFrame) -> DataFrame:
    """``history`` with a version for each parsed line that changes its shop, in the order of the lines.

    A line changes its shop if any column differs from the shop's version before it.
    """
    values = F.struct(*VALUES)
    touched = line_rows.select("shop_id").distinct()
    base = history.where("is_current").join(touched, "shop_id", "left_semi")
    rows = base.select("shop_id", "version", F.lit(None).cast("long").alias("line_id"), values.alias("now"), F.lit(0).alias("new"))
    rows = rows.unionByName(line_rows.select("shop_id", F.lit(0).alias("version"), "line_id", values.alias("now"), F.lit(1).alias("new")))
    order = Window.partitionBy("shop_id").orderBy("line_id")  # the version before the drop has none and comes first
    rows = rows.withColumn("new", F.when(F.lag("now").over(order).eqNullSafe(F.col("now")), 0).otherwise(F.col("new")))
    # Versions go on from that of the shop before the drop.
    rows = rows.withColumn("version", (F.max("version").over(Window.partitionBy("shop_id")) + F.sum("new").over(order)).cast("int"))
    added = rows.where("new = 1")
    last = F.col("version") == F.max("version").over(Window.partitionBy("shop_id"))
    added = added.select("shop_id", "version", "line_id", last.alias("is_current"), "now.*")
    changed = added.select("shop_id").distinct().withColumn("changed", F.lit(True))
    kept = history.join(changed, "shop_id", "left").withColumn("is_current", F.col("is_current") & F.col("changed").isNull())
    return kept.drop("changed").unionByName(added)


def shop_history_table(spark: SparkSession) -> TableLog:
    """The lasting table of all versions of all shops."""
    return TableLog(spark, work_path(spark, "warehouse", "shop_history"), VERSIONS)


def add_drop_to_history(spark: SparkSession, lines: DataFrame) -> None:
    """Add the versions that a shop drop brings; refused lines are set aside and change nothing."""
    table, load = shop_history_table(spark), loads.drop_id(lines, "shop_file")
    if not table.has_load(load):
        parsed = text_drops.parse_shop_lines(lines)
        loads.quarantine(parsed, spark, "shop_file")
        table.merge(load, lambda history: with_new_versions(history, parsed.rows))


def shop_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each shop: its row of the shop table, then each line of the drop that changes it."""
    first = tables.shops(spark, data_dir).withColumns(
        {"version": F.lit(1), "line_id": F.lit(None).cast("long"), "is_current": F.lit(True)}
    )
    shop_history_table(spark).replace(first)
    add_drop_to_history(spark, tables.read_table(spark, data_dir, "shop_file"))
    return shop_history_table(spark).read().drop(LOAD)


SHOP_HISTORY_SQL = f"""
WITH r AS (SELECT CAST(NULL AS BIGINT) AS line_id, * FROM shop_info UNION ALL SELECT * FROM ({loads.LOAD_SHOP_FILE_SQL})),
c AS (SELECT *, row(city_name, location_id, per_pay, score, comment_cnt, shop_level, cate_1_name, cate_2_name, cate_3_name) AS now FROM r),
p AS (SELECT *, lag(now) OVER w AS before, row_number() OVER w AS nth FROM c WINDOW w AS (PARTITION BY shop_id ORDER BY line_id NULLS FIRST)),
v AS (SELECT *, CAST(row_number() OVER (PARTITION BY shop_id ORDER BY nth) AS INTEGER) AS version FROM p
      WHERE nth = 1 OR now IS DISTINCT FROM before)
SELECT shop_id, version, line_id, version = MAX(version) OVER (PARTITION BY shop_id) AS is_current, city_name, location_id,
       per_pay, score, comment_cnt, shop_level, cate_1_name, cate_2_name, cate_3_name
FROM v
"""
