"""Customer reports over a data folder, each with a DuckDB statement of its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import affinity, customers
from shoplens.session import new_run_path
from shoplens.sources import tables


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per user: activity, estimated spend, first and last payment, favourite category."""
    return customers.user_profiles(tables.payments(spark, data_dir), tables.page_views(spark, data_dir), tables.shops(spark, data_dir))


USER_PROFILES_SQL = """
WITH p AS (SELECT p.*, s.per_pay, s.cate_2_name FROM user_pay p LEFT JOIN shop_info s USING (shop_id) WHERE user_id IS NOT NULL),
a AS (SELECT user_id, COUNT(*) AS payments, COUNT(DISTINCT shop_id) AS shops,
             CAST(SUM(COALESCE(per_pay, 0)) AS BIGINT) AS spend, MIN(ts) AS first_payment, MAX(ts) AS last_payment
      FROM p GROUP BY 1),
v AS (SELECT user_id, COUNT(*) AS views FROM user_view WHERE user_id IS NOT NULL GROUP BY 1),
f AS (SELECT user_id, cate_2_name FROM p WHERE cate_2_name IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY COUNT(*) DESC, cate_2_name) = 1)
SELECT user_id, COALESCE(payments, 0) AS payments, COALESCE(views, 0) AS views, COALESCE(shops, 0) AS shops,
       COALESCE(spend, 0) AS spend, first_payment, last_payment, cate_2_name AS favourite_category
FROM a FULL JOIN v USING (user_id) LEFT JOIN f USING (user_id)
"""


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on how recently, how often and for how much they pay."""
    profiles = user_profiles(spark, data_dir).where("last_payment IS NOT NULL")
    path = new_run_path(spark, "customer_value_scores")
    profiles.write.parquet(path)
    return customers.customer_value_scores(spark.read.schema(profiles.schema).parquet(path))


def _score_sql(value: str) -> str:
    return f"CAST(1 + (5 * (rank() OVER (ORDER BY {value}) - 1)) // COUNT(*) OVER () AS INTEGER)"


CUSTOMER_VALUE_SCORES_SQL = f"""
WITH u AS ({USER_PROFILES_SQL})
SELECT user_id, last_payment, payments, spend, {_score_sql('last_payment')} AS recency,
       {_score_sql('payments')} AS frequency, {_score_sql('spend')} AS money
FROM u WHERE last_payment IS NOT NULL
"""


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers of each city per day, over the last 7 days and over the last 30."""
    return customers.active_customers(tables.payments(spark, data_dir), tables.shops(spark, data_dir))


ACTIVE_CUSTOMERS_SQL = """
WITH a AS (SELECT DISTINCT city_name, user_id, CAST(ts AS DATE) AS day FROM user_pay JOIN shop_info USING (shop_id)
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
d AS (SELECT DISTINCT city_name, day FROM a)
SELECT d.city_name, d.day, COUNT(DISTINCT CASE WHEN a.day = d.day THEN user_id END) AS customers_1d,
       COUNT(DISTINCT CASE WHEN a.day > d.day - 7 THEN user_id END) AS customers_7d, COUNT(DISTINCT user_id) AS customers_30d
FROM d JOIN a ON a.city_name IS NOT DISTINCT FROM d.city_name AND a.day <= d.day AND a.day > d.day - 30
GROUP BY 1, 2
"""


def shop_view_to_pay_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop, how long after the same user's last view of the shop its payments come."""
    return customers.view_to_pay_lag(tables.payments(spark, data_dir), tables.page_views(spark, data_dir))


SHOP_VIEW_TO_PAY_LAG_SQL = """
WITH v AS (SELECT DISTINCT user_id, shop_id, ts FROM user_view WHERE user_id IS NOT NULL AND shop_id IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT user_id, shop_id, ts FROM user_pay WHERE user_id IS NOT NULL AND shop_id IS NOT NULL AND ts IS NOT NULL),
l AS (SELECT p.shop_id, CAST(floor((epoch_us(p.ts) - epoch_us(v.ts)) / 1000000) AS BIGINT) AS lag
      FROM p ASOF LEFT JOIN v ON p.user_id = v.user_id AND p.shop_id = v.shop_id AND p.ts >= v.ts)
SELECT shop_id, COUNT(*) AS payments, COUNT(lag) AS payments_after_view, MIN(lag) AS min_lag, quantile_disc(lag, 0.25) AS p25_lag,
       quantile_disc(lag, 0.5) AS median_lag, quantile_disc(lag, 0.75) AS p75_lag, MAX(lag) AS max_lag
FROM l GROUP BY 1
"""


def _stored(rows: DataFrame, job: str) -> DataFrame:
    path = new_run_path(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _customer_shops(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return _stored(affinity.customer_shops(tables.payments(spark, data_dir), tables.shops(spark, data_dir)), job)


def similar_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each shop, the ten shops whose customers overlap most with its own."""
    return affinity.similar_shops(_customer_shops(spark, data_dir, "similar_shops")).drop(affinity.EITHER)


SIMILAR_SHOPS_SQL = """
WITH c AS (SELECT DISTINCT user_id, shop_id FROM user_pay SEMI JOIN shop_info USING (shop_id) WHERE user_id IS NOT NULL),
n AS (SELECT shop_id, COUNT(*) AS n FROM c GROUP BY 1),
p AS (SELECT a.shop_id, b.shop_id AS other, COUNT(*) AS common FROM c a JOIN c b ON a.user_id = b.user_id AND a.shop_id <> b.shop_id GROUP BY 1, 2),
s AS (SELECT p.shop_id, other, common, common / (a.n + b.n - common) AS similarity FROM p JOIN n a ON a.shop_id = p.shop_id JOIN n b ON b.shop_id = other)
SELECT shop_id, CAST(row_number() OVER (PARTITION BY shop_id ORDER BY similarity DESC, other) AS INTEGER) AS rank,
       other AS similar_shop_id, common AS common_customers, similarity
FROM s QUALIFY rank <= 10
"""


def shop_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, ten shops to recommend next, drawn from those most similar to where they have paid."""
    sets = _customer_shops(spark, data_dir, "shop_recommendations")
    return affinity.recommendations(sets, _stored(affinity.similar_shops(sets), "shop_recommendations"))


SHOP_RECOMMENDATIONS_SQL = f"""
WITH c AS (SELECT DISTINCT user_id, shop_id FROM user_pay WHERE user_id IS NOT NULL),
s AS ({SIMILAR_SHOPS_SQL}),
v AS (SELECT c.user_id, s.similar_shop_id AS shop_id, COUNT(*) AS votes, MAX(similarity) AS similarity FROM c JOIN s USING (shop_id) GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, similarity DESC, shop_id) AS INTEGER) AS rank,
       shop_id, votes, similarity
FROM v ANTI JOIN c USING (user_id, shop_id) QUALIFY rank <= 10
"""
