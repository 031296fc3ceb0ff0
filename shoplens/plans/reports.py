"""Spend, traffic, category and data-check reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import quality, reports
from shoplens.sources import tables

# The shop whose traffic the single-shop reports follow by default.
DEFAULT_SHOP = 1197


def city_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated total spend per city, each payment worth its shop's average spend."""
    return reports.city_spend(tables.payments(spark, data_dir), tables.shops(spark, data_dir))


CITY_SPEND_SQL = """
SELECT s.city_name, CAST(SUM(COALESCE(s.per_pay, 0)) AS BIGINT) AS spend
FROM user_pay p JOIN shop_info s ON p.shop_id = s.shop_id
GROUP BY s.city_name
"""


def city_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated spend per city per calendar day."""
    return reports.city_daily_spend(tables.payments(spark, data_dir), tables.shops(spark, data_dir))


CITY_DAILY_SPEND_SQL = """
SELECT s.city_name, CAST(p.ts AS DATE) AS day, CAST(SUM(COALESCE(s.per_pay, 0)) AS BIGINT) AS spend
FROM user_pay p JOIN shop_info s ON p.shop_id = s.shop_id
WHERE p.ts IS NOT NULL
GROUP BY s.city_name, CAST(p.ts AS DATE)
"""


def city_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated spend per city and level-2 category."""
    return reports.city_category_spend(
        tables.payments(spark, data_dir), tables.shops(spark, data_dir)
    )


CITY_CATEGORY_SPEND_SQL = """
SELECT s.city_name, s.cate_2_name, CAST(SUM(COALESCE(s.per_pay, 0)) AS BIGINT) AS spend
FROM user_pay p JOIN shop_info s ON p.shop_id = s.shop_id
GROUP BY s.city_name, s.cate_2_name
"""


def daily_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per calendar day over all shops."""
    return reports.daily_counts(tables.payments(spark, data_dir))


DAILY_PAYMENTS_SQL = """
SELECT CAST(ts AS DATE) AS day, COUNT(*) AS total
FROM user_pay WHERE ts IS NOT NULL GROUP BY CAST(ts AS DATE)
"""


def daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per calendar day over all shops."""
    return reports.daily_counts(tables.page_views(spark, data_dir))


DAILY_VIEWS_SQL = """
SELECT CAST(ts AS DATE) AS day, COUNT(*) AS total
FROM user_view WHERE ts IS NOT NULL GROUP BY CAST(ts AS DATE)
"""


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and page views side by side per calendar day."""
    return reports.daily_activity(
        tables.payments(spark, data_dir), tables.page_views(spark, data_dir)
    )


DAILY_ACTIVITY_SQL = """
WITH p AS (SELECT CAST(ts AS DATE) AS day, COUNT(*) AS n FROM user_pay
           WHERE ts IS NOT NULL GROUP BY 1),
     v AS (SELECT CAST(ts AS DATE) AS day, COUNT(*) AS n FROM user_view
           WHERE ts IS NOT NULL GROUP BY 1)
SELECT COALESCE(p.day, v.day) AS day, COALESCE(p.n, 0) AS payments, COALESCE(v.n, 0) AS views
FROM p FULL OUTER JOIN v ON p.day = v.day
"""


def shop_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and page views per shop per calendar day, unknown shops included."""
    return reports.shop_daily_activity(
        tables.payments(spark, data_dir), tables.page_views(spark, data_dir)
    )


SHOP_DAILY_ACTIVITY_SQL = """
WITH p AS (SELECT shop_id, CAST(ts AS DATE) AS day, COUNT(*) AS n FROM user_pay
           WHERE ts IS NOT NULL AND shop_id IS NOT NULL GROUP BY 1, 2),
     v AS (SELECT shop_id, CAST(ts AS DATE) AS day, COUNT(*) AS n FROM user_view
           WHERE ts IS NOT NULL AND shop_id IS NOT NULL GROUP BY 1, 2)
SELECT COALESCE(p.shop_id, v.shop_id) AS shop_id, COALESCE(p.day, v.day) AS day,
       COALESCE(p.n, 0) AS payments, COALESCE(v.n, 0) AS views
FROM p FULL OUTER JOIN v ON p.shop_id = v.shop_id AND p.day = v.day
"""


def shop_daily_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per shop per calendar day, the base series for traffic charts."""
    return reports.shop_period_counts(tables.payments(spark, data_dir), "day")


SHOP_DAILY_PAYMENTS_SQL = """
SELECT shop_id, CAST(ts AS DATE) AS day, COUNT(*) AS total FROM user_pay
WHERE ts IS NOT NULL AND shop_id IS NOT NULL GROUP BY 1, 2
"""


def shop_payments_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per shop per calendar month."""
    return reports.shop_period_counts(tables.payments(spark, data_dir), "month")


SHOP_PAYMENTS_MONTHLY_SQL = """
SELECT shop_id, strftime(ts, '%Y-%m') AS month, COUNT(*) AS total FROM user_pay
WHERE ts IS NOT NULL AND shop_id IS NOT NULL GROUP BY 1, 2
"""


def shop_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shop's payments, page views and payments per view."""
    return reports.shop_conversion(
        tables.payments(spark, data_dir),
        tables.page_views(spark, data_dir),
        tables.shops(spark, data_dir),
    )


SHOP_CONVERSION_SQL = """
WITH p AS (SELECT shop_id, COUNT(*) AS n FROM user_pay GROUP BY 1),
     v AS (SELECT shop_id, COUNT(*) AS n FROM user_view GROUP BY 1)
SELECT s.shop_id, COALESCE(p.n, 0) AS payments, COALESCE(v.n, 0) AS views,
       CASE WHEN COALESCE(v.n, 0) > 0 THEN CAST(COALESCE(p.n, 0) AS DOUBLE) / v.n END AS conversion
FROM shop_info s LEFT JOIN p ON s.shop_id = p.shop_id LEFT JOIN v ON s.shop_id = v.shop_id
"""

# Payments and views per level-2 category of known shops, both sides present.
_CATEGORY_COUNTS_SQL = """
WITH p AS (SELECT s.cate_2_name, COUNT(*) AS n FROM user_pay e JOIN shop_info s
           ON e.shop_id = s.shop_id WHERE s.cate_2_name IS NOT NULL GROUP BY 1),
     v AS (SELECT s.cate_2_name, COUNT(*) AS n FROM user_view e JOIN shop_info s
           ON e.shop_id = s.shop_id WHERE s.cate_2_name IS NOT NULL GROUP BY 1),
     c AS (SELECT p.cate_2_name, p.n AS payments, v.n AS views
           FROM p JOIN v ON p.cate_2_name = v.cate_2_name)
"""


def category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and page views per level-2 category, for categories with both."""
    return reports.category_activity(
        tables.payments(spark, data_dir),
        tables.page_views(spark, data_dir),
        tables.shops(spark, data_dir),
    )


CATEGORY_ACTIVITY_SQL = _CATEGORY_COUNTS_SQL + "SELECT cate_2_name, payments, views FROM c"


def category_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category popularity, 0.3 per payment plus 0.7 per view, highest first, no limit."""
    return reports.category_popularity(
        tables.payments(spark, data_dir),
        tables.page_views(spark, data_dir),
        tables.shops(spark, data_dir),
    )


CATEGORY_POPULARITY_SQL = (
    _CATEGORY_COUNTS_SQL
    + "SELECT cate_2_name, (3 * payments + 7 * views) / 10.0 AS score FROM c ORDER BY score DESC"
)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most popular level-2 categories with their rank."""
    return reports.category_popularity(
        tables.payments(spark, data_dir),
        tables.page_views(spark, data_dir),
        tables.shops(spark, data_dir),
        k=10,
    )


TOP_CATEGORIES_SQL = (
    _CATEGORY_COUNTS_SQL
    + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY 3 * payments + 7 * views DESC, cate_2_name) AS INTEGER)
           AS rank,
         cate_2_name, (3 * payments + 7 * views) / 10.0 AS score
  FROM c) WHERE rank <= 10
"""
)


def category_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and page views per level-2 category per calendar day."""
    return reports.category_daily_activity(
        tables.payments(spark, data_dir),
        tables.page_views(spark, data_dir),
        tables.shops(spark, data_dir),
    )


CATEGORY_DAILY_ACTIVITY_SQL = """
WITH e AS (SELECT shop_id, ts, 1 AS p, 0 AS v FROM user_pay
           UNION ALL SELECT shop_id, ts, 0, 1 FROM user_view)
SELECT s.cate_2_name, CAST(e.ts AS DATE) AS day,
       CAST(SUM(e.p) AS BIGINT) AS payments, CAST(SUM(e.v) AS BIGINT) AS views
FROM e JOIN shop_info s ON e.shop_id = s.shop_id
WHERE e.ts IS NOT NULL AND s.cate_2_name IS NOT NULL
GROUP BY 1, 2
"""


def city_category_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category popularity within each city, ranked per city."""
    return reports.city_category_popularity(
        tables.payments(spark, data_dir),
        tables.page_views(spark, data_dir),
        tables.shops(spark, data_dir),
    )


CITY_CATEGORY_POPULARITY_SQL = """
WITH e AS (SELECT shop_id, 1 AS p, 0 AS v FROM user_pay
           UNION ALL SELECT shop_id, 0, 1 FROM user_view),
     c AS (SELECT s.city_name, s.cate_2_name, CAST(SUM(e.p) AS BIGINT) AS payments,
                  CAST(SUM(e.v) AS BIGINT) AS views
           FROM e JOIN shop_info s ON e.shop_id = s.shop_id
           WHERE s.cate_2_name IS NOT NULL GROUP BY 1, 2
           HAVING SUM(e.p) > 0 AND SUM(e.v) > 0)
SELECT city_name, cate_2_name, payments, views, (3 * payments + 7 * views) / 10.0 AS score,
       CAST(row_number() OVER (PARTITION BY city_name
                               ORDER BY 3 * payments + 7 * views DESC, cate_2_name) AS INTEGER)
         AS rank
FROM c
"""


def city_payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per city with unknown shops under 未知, to reconcile the live counters."""
    return reports.city_payment_counts(
        tables.payments(spark, data_dir), tables.shops(spark, data_dir)
    )


CITY_PAYMENT_COUNTS_SQL = """
SELECT CASE WHEN s.city_name IS NULL OR s.city_name = '' THEN '未知' ELSE s.city_name END
         AS city_name,
       COUNT(*) AS payments
FROM user_pay p LEFT JOIN shop_info s ON p.shop_id = s.shop_id
WHERE p.shop_id IS NOT NULL
GROUP BY 1
"""


def enrich_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment of a known shop with the shop's city, category and spend."""
    return reports.enrich(tables.payments(spark, data_dir), tables.shops(spark, data_dir))


ENRICH_PAYMENTS_SQL = """
SELECT p.user_id, p.shop_id, p.ts, s.city_name, s.cate_2_name, COALESCE(s.per_pay, 0) AS per_pay
FROM user_pay p JOIN shop_info s ON p.shop_id = s.shop_id
"""


def shop_views_daily(spark: SparkSession, data_dir: str, shop_id: int = DEFAULT_SHOP) -> DataFrame:
    """Page views of one shop per calendar day, newest day first."""
    return reports.shop_traffic(tables.page_views(spark, data_dir), shop_id, "day")


SHOP_VIEWS_DAILY_SQL = """
SELECT shop_id, CAST(ts AS DATE) AS day, COUNT(*) AS total FROM user_view
WHERE shop_id = 1197 AND ts IS NOT NULL GROUP BY 1, 2 ORDER BY day DESC
"""


def shop_views_weekly(spark: SparkSession, data_dir: str, shop_id: int = DEFAULT_SHOP) -> DataFrame:
    """Page views of one shop per ISO week number, years added together."""
    return reports.shop_traffic(tables.page_views(spark, data_dir), shop_id, "week")


SHOP_VIEWS_WEEKLY_SQL = """
SELECT shop_id, CAST(weekofyear(ts) AS INTEGER) AS week, COUNT(*) AS total FROM user_view
WHERE shop_id = 1197 AND ts IS NOT NULL GROUP BY 1, 2 ORDER BY total DESC
"""


def shop_views_iso_weekly(
    spark: SparkSession, data_dir: str, shop_id: int = DEFAULT_SHOP
) -> DataFrame:
    """Page views of one shop per ISO year and week."""
    return reports.shop_traffic(tables.page_views(spark, data_dir), shop_id, "iso_week")


SHOP_VIEWS_ISO_WEEKLY_SQL = """
SELECT shop_id, CAST(isoyear(ts) AS INTEGER) AS iso_year, CAST(weekofyear(ts) AS INTEGER) AS iso_week,
       COUNT(*) AS total
FROM user_view WHERE shop_id = 1197 AND ts IS NOT NULL GROUP BY 1, 2, 3
"""


def shop_views_monthly(
    spark: SparkSession, data_dir: str, shop_id: int = DEFAULT_SHOP
) -> DataFrame:
    """Page views of one shop per calendar month, newest month first."""
    return reports.shop_traffic(tables.page_views(spark, data_dir), shop_id, "month")


SHOP_VIEWS_MONTHLY_SQL = """
SELECT shop_id, strftime(ts, '%Y-%m') AS month, COUNT(*) AS total FROM user_view
WHERE shop_id = 1197 AND ts IS NOT NULL GROUP BY 1, 2 ORDER BY month DESC
"""


def shop_busiest_days(spark: SparkSession, data_dir: str, shop_id: int = DEFAULT_SHOP) -> DataFrame:
    """The days with the most page views of one shop, busiest first."""
    return reports.busiest_days(tables.page_views(spark, data_dir), shop_id)


SHOP_BUSIEST_DAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY COUNT(*) DESC, CAST(ts AS DATE)) AS INTEGER) AS rank,
       shop_id, CAST(ts AS DATE) AS day, COUNT(*) AS total
FROM user_view WHERE shop_id = 1197 AND ts IS NOT NULL GROUP BY 2, 3 ORDER BY rank
"""


def shop_view_days(spark: SparkSession, data_dir: str, shop_id: int = DEFAULT_SHOP) -> DataFrame:
    """The day of every page view of one shop, one row per view."""
    return reports.shop_event_days(tables.page_views(spark, data_dir), shop_id)


SHOP_VIEW_DAYS_SQL = """
SELECT shop_id, CAST(ts AS DATE) AS day FROM user_view WHERE shop_id = 1197 AND ts IS NOT NULL
"""


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check: events naming a shop missing from the shop table, per shop id."""
    return quality.orphan_events(
        tables.payments(spark, data_dir),
        tables.page_views(spark, data_dir),
        tables.shops(spark, data_dir),
    )


ORPHAN_EVENTS_SQL = """
SELECT 'payments' AS source, shop_id, COUNT(*) AS events FROM user_pay
WHERE shop_id IS NOT NULL AND shop_id NOT IN (SELECT shop_id FROM shop_info) GROUP BY shop_id
UNION ALL
SELECT 'views', shop_id, COUNT(*) FROM user_view
WHERE shop_id IS NOT NULL AND shop_id NOT IN (SELECT shop_id FROM shop_info) GROUP BY shop_id
"""


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check: payment rows occurring more than once, with their number of copies."""
    return quality.duplicate_rows(tables.payments(spark, data_dir))


DUPLICATE_PAYMENTS_SQL = """
SELECT user_id, shop_id, ts, COUNT(*) AS copies FROM user_pay
GROUP BY user_id, shop_id, ts HAVING COUNT(*) >= 2
"""



def city_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated spend per city per calendar month, for month-on-month comparison."""
    return reports.city_monthly_spend(
        tables.payments(spark, data_dir), tables.shops(spark, data_dir)
    )


CITY_MONTHLY_SPEND_SQL = """
SELECT s.city_name, strftime(p.ts, '%Y-%m') AS month,
       CAST(SUM(COALESCE(s.per_pay, 0)) AS BIGINT) AS spend
FROM user_pay p JOIN shop_info s ON p.shop_id = s.shop_id
WHERE p.ts IS NOT NULL
GROUP BY 1, 2
"""


def shop_weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and page views per shop and weekday (1 = Monday), the weekly rhythm."""
    return reports.shop_weekday_activity(
        tables.payments(spark, data_dir), tables.page_views(spark, data_dir)
    )


SHOP_WEEKDAY_ACTIVITY_SQL = """
WITH e AS (SELECT shop_id, ts, 1 AS p, 0 AS v FROM user_pay
           UNION ALL SELECT shop_id, ts, 0, 1 FROM user_view)
SELECT shop_id, CAST(isodow(ts) AS INTEGER) AS weekday,
       CAST(SUM(p) AS BIGINT) AS payments, CAST(SUM(v) AS BIGINT) AS views
FROM e WHERE shop_id IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
"""


def shop_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and repeat customers per shop, a loyalty measure."""
    return reports.repeat_customers(tables.payments(spark, data_dir))


SHOP_REPEAT_CUSTOMERS_SQL = """
WITH u AS (SELECT shop_id, user_id, COUNT(*) AS n FROM user_pay
           WHERE shop_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2)
SELECT shop_id, COUNT(*) AS customers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CAST(COUNT(*) FILTER (WHERE n >= 2) AS DOUBLE) / COUNT(*) AS repeat_rate
FROM u GROUP BY 1
"""


def shop_monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per shop and month, and how many of them pay there again the next month."""
    return reports.monthly_retention(tables.payments(spark, data_dir))


SHOP_MONTHLY_RETENTION_SQL = """
WITH v AS (SELECT DISTINCT shop_id, user_id, date_trunc('month', ts)::DATE AS m FROM user_pay
           WHERE shop_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL),
r AS (SELECT a.shop_id, a.m, COUNT(*) AS customers,
             CASE WHEN a.m + INTERVAL 1 MONTH IN (SELECT date_trunc('month', ts)::DATE FROM user_pay) THEN COUNT(b.user_id) END AS retained
      FROM v a LEFT JOIN v b
        ON a.shop_id = b.shop_id AND a.user_id = b.user_id AND b.m = a.m + INTERVAL 1 MONTH
      GROUP BY a.shop_id, a.m)
SELECT shop_id, strftime(m, '%Y-%m') AS month, customers, retained,
       CAST(retained AS DOUBLE) / customers AS retention_rate
FROM r
"""


def city_hourly_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per city and hour of day, the daily load curve of each city."""
    return reports.city_hourly_payments(
        tables.payments(spark, data_dir), tables.shops(spark, data_dir)
    )


CITY_HOURLY_PAYMENTS_SQL = """
SELECT s.city_name, CAST(hour(p.ts) AS INTEGER) AS hour, COUNT(*) AS payments
FROM user_pay p JOIN shop_info s ON p.shop_id = s.shop_id
WHERE p.ts IS NOT NULL
GROUP BY 1, 2
"""
