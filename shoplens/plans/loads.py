"""Loading jobs: raw drops into typed tables, the warehouse, and ad hoc SQL views.

Jobs that write keep their tables in the ``shoplens`` database, stored
under the folder named by ``spark.checkpoint.dir`` (shared storage on a
cluster), and refused lines in a quarantine folder of each run beside
them.  Payments, views and shops go to the lasting warehouse
(``shoplens.sources.warehouse``).  Each job returns the rows it wrote, read back
from storage.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators import ranking, reports
from shoplens.schemas import SHOP_COLUMNS
from shoplens.session import work_path
from shoplens.sources import tables, text_drops, warehouse
from shoplens.sources.catalog import ensure_database, register_views
from shoplens.sources.text_drops import Parsed
from shoplens.sources.warehouse import Warehouse


def _database(spark: SparkSession) -> str:
    return ensure_database(spark, work_path(spark, "warehouse"))


def quarantine(parsed: Parsed, spark: SparkSession, drop: str) -> str:
    """Write a drop's refused lines (line_id, line, reason) to a folder of this run."""
    path = work_path(spark, "quarantine", drop, uuid.uuid4().hex)
    parsed.rejects.write.mode("errorifexists").parquet(path)
    return path


def load_shop_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw shop drop into typed rows; quarantine malformed lines; write a table."""
    parsed = text_drops.parse_shop_lines(tables.read_table(spark, data_dir, "shop_file"))
    quarantine(parsed, spark, "shop_file")
    db = _database(spark)
    name = f"{db}.shop_file_rows"
    warehouse.write_table(parsed.rows, name, work_path(spark, "warehouse", "shop_file_rows"))
    return spark.table(name)


# Statement of the shop-line rules: 9 or 10 fields, strict numbers, empty as NULL.
_SHOP_LINES_SQL = r"""
WITH l AS (
  SELECT line_id, string_split(regexp_replace(line, '^\x{FEFF}', ''), ',') AS f FROM shop_file),
f AS (
  SELECT line_id, len(f) AS n, f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4, f[5] AS f5,
         f[6] AS f6, f[7] AS f7, f[8] AS f8, f[9] AS f9, CASE WHEN len(f) = 10 THEN f[10] END AS f10
  FROM l),
t AS (
  SELECT line_id, n,
    CASE WHEN regexp_matches(trim(f1), '^-?[0-9]+$') THEN TRY_CAST(trim(f1) AS BIGINT) END AS shop_id,
    NULLIF(f2, '') AS city_name, NULLIF(f3, '') AS location_id,
    CASE WHEN regexp_matches(trim(f4), '^-?[0-9]+$') THEN TRY_CAST(trim(f4) AS INTEGER) END AS per_pay,
    CASE WHEN regexp_matches(trim(f5), '^-?[0-9]+$') THEN TRY_CAST(trim(f5) AS INTEGER) END AS score,
    CASE WHEN regexp_matches(trim(f6), '^-?[0-9]+$') THEN TRY_CAST(trim(f6) AS INTEGER) END AS comment_cnt,
    CASE WHEN regexp_matches(trim(f7), '^-?[0-9]+$') THEN TRY_CAST(trim(f7) AS INTEGER) END AS shop_level,
    NULLIF(f8, '') AS cate_1_name, NULLIF(f9, '') AS cate_2_name, NULLIF(f10, '') AS cate_3_name,
    trim(f4) = '' AS e4, trim(f5) = '' AS e5, trim(f6) = '' AS e6, trim(f7) = '' AS e7
  FROM f),
shop_rows AS (
  SELECT line_id, shop_id, city_name, location_id, per_pay, score, comment_cnt, shop_level,
         cate_1_name, cate_2_name, cate_3_name
  FROM t
  WHERE n IN (9, 10) AND shop_id IS NOT NULL
    AND (per_pay IS NOT NULL OR e4) AND (score IS NOT NULL OR e5)
    AND (comment_cnt IS NOT NULL OR e6) AND (shop_level IS NOT NULL OR e7))
"""

LOAD_SHOP_FILE_SQL = _SHOP_LINES_SQL + "SELECT * FROM shop_rows"


def upsert_shop_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the warehouse's shop table from ``shop_info`` and merge the shop drop into it."""
    Warehouse(spark).tables["shops"].replace(tables.shops(spark, data_dir))
    return merge_shop_drop(spark, tables.read_table(spark, data_dir, "shop_file"))


def merge_shop_drop(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Merge a drop's lines into the warehouse's shop table by shop_id, newest line winning.

    Readers see the table before or after the merge.  Drops add up: each one
    starts from what the last one left.  Repeating a drop changes nothing.
    """
    warehouse, load = Warehouse(spark), drop_id(lines, "shop_file")
    if not warehouse.tables["shops"].has_load(load):
        parsed = text_drops.parse_shop_lines(lines)
        quarantine(parsed, spark, "shop_file")
        warehouse.tables["shops"].merge(load, lambda shops: merge_shops(shops, parsed.rows))
    return warehouse.read("shops")


def merge_shops(current: DataFrame, line_rows: DataFrame) -> DataFrame:
    """Current shops, each replaced by its newest parsed line where one exists."""
    latest = text_drops.latest_shops(line_rows)
    kept = current.join(latest.select("shop_id"), "shop_id", "left_anti")
    return kept.select(*SHOP_COLUMNS).unionByName(latest.select(*SHOP_COLUMNS))


UPSERT_SHOP_FILE_SQL = (
    _SHOP_LINES_SQL
    + """
, latest AS (
  SELECT * EXCLUDE (line_id) FROM shop_rows
  QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY line_id DESC) = 1)
SELECT * FROM latest
UNION ALL
SELECT * FROM shop_info WHERE shop_id NOT IN (SELECT shop_id FROM latest)
"""
)


def drop_id(lines: DataFrame, drop: str) -> str:
    """A drop's identity: its table name and a digest of its lines, in any order.

    Loading the same lines again finds this id and adds nothing, and new
    lines delivered to an old path get another id.
    """
    total = [F.sum(F.xxhash64("line_id", "line", F.lit(seed)).cast("decimal(38,0)")) for seed in (1, 2)]
    state = lines.agg(F.count("*"), *total).first()
    return f"{drop}-{hashlib.sha1(repr(tuple(map(str, state))).encode()).hexdigest()[:16]}"


def add_event_drop(spark: SparkSession, lines: DataFrame, drop: str, table: str) -> DataFrame:
    """Add a drop's well-formed lines to the warehouse's ``payments`` or ``views``; returns them as stored.

    Refused lines are set aside.  Repeating a drop adds nothing.
    """
    stored, load = Warehouse(spark).tables[table], drop_id(lines, drop)
    if not stored.has_load(load):
        parsed = text_drops.parse_event_lines(lines)
        quarantine(parsed, spark, drop)
        stored.append(parsed.rows, load)
    return stored.read(load=load).select("line_id", "user_id", "shop_id", "ts", "month")


def load_view_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the page-view drop and add it to the warehouse's views, which are kept in months."""
    return add_event_drop(spark, tables.read_table(spark, data_dir, "view_file"), "view_file", "views")


def load_payment_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the payment drop and add it to the warehouse's payments, which are kept in months."""
    return add_event_drop(spark, tables.read_table(spark, data_dir, "pay_file"), "pay_file", "payments")


def _event_lines_sql(table: str) -> str:
    """A subquery of the well-formed event lines of ``table``, typed, with their month."""
    return rf"""
SELECT line_id, user_id, shop_id, ts, strftime(ts, '%Y-%m') AS month FROM (
  SELECT line_id, len(f) AS n,
    CASE WHEN regexp_matches(trim(f[1]), '^-?[0-9]+$') THEN TRY_CAST(trim(f[1]) AS BIGINT) END
      AS user_id,
    CASE WHEN regexp_matches(trim(f[2]), '^-?[0-9]+$') THEN TRY_CAST(trim(f[2]) AS BIGINT) END
      AS shop_id,
    CASE WHEN regexp_matches(trim(f[3]),
                             '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.0)?$')
         THEN TRY_CAST(trim(f[3]) AS TIMESTAMP) END AS ts
  FROM (SELECT line_id, string_split(line, ',') AS f FROM {table}))
WHERE n = 3 AND user_id IS NOT NULL AND shop_id IS NOT NULL AND ts IS NOT NULL
"""


LOAD_VIEW_FILE_SQL = _event_lines_sql("view_file")
LOAD_PAYMENT_FILE_SQL = _event_lines_sql("pay_file")


def view_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job end to end: parse the shop and view drops, report the 50 most viewed shops.

    Both drops are parsed with explicit schemas, their refused lines are
    quarantined, and the parsed tables are named ``parsed_shops`` and
    ``parsed_views`` for ad hoc SQL.
    """
    shop_lines = text_drops.parse_shop_lines(tables.read_table(spark, data_dir, "shop_file"))
    view_lines = text_drops.parse_event_lines(tables.read_table(spark, data_dir, "view_file"))
    quarantine(shop_lines, spark, "shop_file")
    quarantine(view_lines, spark, "view_file")
    shops = text_drops.latest_shops(shop_lines.rows)
    register_views({"parsed_shops": shops, "parsed_views": view_lines.rows})
    return ranking.top_viewed_shops(view_lines.rows, shops, 50)


VIEW_REPORT_FROM_FILES_SQL = (
    _SHOP_LINES_SQL
    + """
, shops AS (
  SELECT * EXCLUDE (line_id) FROM shop_rows
  QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY line_id DESC) = 1),
views AS ("""
    + _event_lines_sql("view_file")
    + """)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY COUNT(*) DESC, s.shop_id) AS INTEGER) AS rank,
         s.shop_id, s.city_name, COALESCE(s.per_pay, 0) AS per_pay, COUNT(*) AS views
  FROM views v JOIN shops s ON v.shop_id = s.shop_id
  GROUP BY s.shop_id, s.city_name, s.per_pay) WHERE rank <= 50
"""
)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the shop, payment and view warehouse tables; report each table's row count.

    Payments and views are kept in months, NULL times apart.  Shop ids are
    checked to be unique first.  Counts are read back from the written tables.
    """
    warehouse = Warehouse(spark)
    warehouse.start(tables.shops(spark, data_dir), tables.payments(spark, data_dir), tables.page_views(spark, data_dir))
    counts = [
        warehouse.read(name).agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in warehouse.tables
    ]
    return reduce(DataFrame.unionByName, counts)


LOAD_WAREHOUSE_SQL = """
SELECT 'shops' AS table_name, COUNT(*) AS rows FROM shop_info
UNION ALL SELECT 'payments', COUNT(*) FROM user_pay
UNION ALL SELECT 'views', COUNT(*) FROM user_view
"""

def nightly_warehouse_run(
    spark: SparkSession, data_dir: str, first_day: dt.date = dt.date(2021, 8, 15), last_day: dt.date = dt.date(2021, 8, 31)
) -> DataFrame:
    """The nightly job on a new warehouse: load the tables, merge the three drops, report the days' traffic per city."""
    load_warehouse(spark, data_dir).collect()
    return merge_drops_and_report(spark, data_dir, first_day, last_day)


def merge_drops_and_report(spark: SparkSession, data_dir: str, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Merge a folder's three drops into the lasting warehouse; report traffic and spend per city and day.

    The report covers the given days, both included, and opens only their
    months' files.  Repeating the drops changes nothing.
    """
    merge_shop_drop(spark, tables.read_table(spark, data_dir, "shop_file"))
    load_payment_file(spark, data_dir)
    load_view_file(spark, data_dir)
    warehouse = Warehouse(spark)
    payments, views = (warehouse.read(name, first_day, last_day) for name in ("payments", "views"))
    return reports.city_traffic(payments, views, warehouse.read("shops"))


NIGHTLY_WAREHOUSE_RUN_SQL = f"""
WITH merged AS ({UPSERT_SHOP_FILE_SQL}),
pays AS (SELECT shop_id, ts FROM user_pay UNION ALL SELECT shop_id, ts FROM ({LOAD_PAYMENT_FILE_SQL})),
views AS (SELECT shop_id, ts FROM user_view UNION ALL SELECT shop_id, ts FROM ({LOAD_VIEW_FILE_SQL})),
events AS (SELECT *, 1 AS pay FROM pays UNION ALL SELECT *, 0 FROM views)
SELECT city_name, CAST(ts AS DATE) AS day, CAST(SUM(pay) AS BIGINT) AS payments,
       CAST(SUM(1 - pay) AS BIGINT) AS views, CAST(SUM(pay * COALESCE(per_pay, 0)) AS BIGINT) AS spend
FROM events JOIN merged USING (shop_id)
WHERE ts >= DATE '2021-08-15' AND ts < DATE '2021-09-01'
GROUP BY 1, 2
"""

# An ad hoc question over the named views: page views per city of known shops.
AD_HOC_SQL = """
SELECT s.city_name, COUNT(*) AS views
FROM user_view v JOIN shop_info s ON v.shop_id = s.shop_id
GROUP BY s.city_name
"""


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name shop_info (cached), user_pay and user_view for ad hoc SQL, and run one query."""
    register_views(
        {
            "shop_info": tables.shops(spark, data_dir),
            "user_pay": tables.payments(spark, data_dir),
            "user_view": tables.page_views(spark, data_dir),
        },
        cache=["shop_info"],
    )
    return spark.sql(AD_HOC_SQL)


SQL_OVER_VIEWS_SQL = AD_HOC_SQL


def drop_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check: refused lines per raw drop and reason, to watch the quality of feeds."""
    parses = {
        "shop_file": text_drops.parse_shop_lines(tables.read_table(spark, data_dir, "shop_file")),
        "view_file": text_drops.parse_event_lines(tables.read_table(spark, data_dir, "view_file")),
        "pay_file": text_drops.parse_event_lines(tables.read_table(spark, data_dir, "pay_file")),
    }
    parts = [
        parsed.rejects.select(F.lit(drop).alias("drop"), text_drops.REASON)
        for drop, parsed in parses.items()
    ]
    rejects = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rejects.groupBy("drop", text_drops.REASON).agg(F.count(F.lit(1)).alias("lines"))


def _event_reasons_sql(table: str) -> str:
    return rf"""
SELECT '{table}' AS drop,
  CASE WHEN len(f) <> 3 THEN 'field_count'
       WHEN NOT coalesce(regexp_matches(trim(f[1]), '^-?[0-9]+$'), false)
            OR TRY_CAST(trim(f[1]) AS BIGINT) IS NULL THEN 'user_id'
       WHEN NOT coalesce(regexp_matches(trim(f[2]), '^-?[0-9]+$'), false)
            OR TRY_CAST(trim(f[2]) AS BIGINT) IS NULL THEN 'shop_id'
       WHEN NOT coalesce(regexp_matches(trim(f[3]),
                 '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.0)?$'), false)
            OR TRY_CAST(trim(f[3]) AS TIMESTAMP) IS NULL THEN 'ts'
  END AS reason
FROM (SELECT string_split(line, ',') AS f FROM {table})
"""


DROP_REJECTS_SQL = (
    _SHOP_LINES_SQL
    + """
, shop_reasons AS (
  SELECT 'shop_file' AS drop,
    CASE WHEN n NOT IN (9, 10) THEN 'field_count' WHEN shop_id IS NULL THEN 'shop_id'
         WHEN per_pay IS NULL AND NOT coalesce(e4, false) THEN 'per_pay'
         WHEN score IS NULL AND NOT coalesce(e5, false) THEN 'score'
         WHEN comment_cnt IS NULL AND NOT coalesce(e6, false) THEN 'comment_cnt'
         WHEN shop_level IS NULL AND NOT coalesce(e7, false) THEN 'shop_level' END AS reason
  FROM t),
all_reasons AS (
  SELECT * FROM shop_reasons
  UNION ALL """
    + _event_reasons_sql("view_file")
    + " UNION ALL "
    + _event_reasons_sql("pay_file")
    + """)
SELECT drop, reason, COUNT(*) AS lines FROM all_reasons WHERE reason IS NOT NULL GROUP BY 1, 2
"""
)


def late_drop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check: well-formed drop lines from months before the drop's newest month.

    Such lines land in older month partitions of the warehouse, so this
    tells which partitions a drop backfills and by how many rows.  Lines
    are counted per month first, in one pass over the drop; the newest
    month is then found among those few rows (one per calendar month).
    """
    parts = []
    for drop in ("view_file", "pay_file"):
        rows = text_drops.parse_event_lines(tables.read_table(spark, data_dir, drop)).rows
        per_month = rows.groupBy("month").agg(F.count(F.lit(1)).alias("lines"))
        newest = F.max("month").over(Window.partitionBy())
        parts.append(
            per_month.withColumn("newest", newest)
            .where(F.col("month") < F.col("newest"))
            .select(F.lit(drop).alias("drop"), "month", "lines")
        )
    return parts[0].unionByName(parts[1])


LATE_DROP_LINES_SQL = f"""
WITH v AS ({_event_lines_sql("view_file")}),
     p AS ({_event_lines_sql("pay_file")})
SELECT 'view_file' AS drop, month, COUNT(*) AS lines FROM v
WHERE month < (SELECT MAX(month) FROM v) GROUP BY month
UNION ALL
SELECT 'pay_file', month, COUNT(*) FROM p
WHERE month < (SELECT MAX(month) FROM p) GROUP BY month
"""
