"""Reports and shop operators on hand-sized data with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators import quality, reports, shops as shop_ops
from tests import hand_data


@pytest.fixture(scope="module")
def data(spark):
    return (
        hand_data.payments(spark).cache(),
        hand_data.views(spark).cache(),
        hand_data.shops(spark).cache(),
    )


def test_clean_shops_defaults_only_spend_rating_and_level_3(data):
    _, _, shops = data
    rows = {r.shop_id: r for r in shop_ops.clean_shops(shops).collect()}
    assert (rows[4].score, rows[4].cate_3_name) == (0, "未知")
    assert rows[5].per_pay == 0
    assert rows[6].cate_3_name == "未知"
    assert rows[4].comment_cnt is None  # no default for other columns


def test_popularity_spend_out_of_20(data):
    _, _, shops = data
    got = {r.shop_id: r.popularity for r in shop_ops.with_popularity(shops).collect()}
    assert got == pytest.approx({1: 1.0, 2: 0.71, 3: 0.71, 4: 0.225, 5: 0.42, 6: 0.355})


def test_popularity_scaled_by_highest_spend(spark):
    df = spark.createDataFrame(
        [(1, "a", 10, 5), (2, "a", 5, 0), (3, "b", None, None)],
        "shop_id bigint, city_name string, per_pay int, score int",
    )
    full = df.selectExpr(
        "shop_id", "city_name", "'1' AS location_id", "per_pay", "score", "0 AS comment_cnt",
        "0 AS shop_level", "'x' AS cate_1_name", "'y' AS cate_2_name", "NULL AS cate_3_name",
    )
    got = {r.shop_id: r.popularity for r in shop_ops.with_popularity(full, max_pay=None).collect()}
    assert got == pytest.approx({1: 1.0, 2: 0.15, 3: 0.0})
    zero = full.where("shop_id = 3")
    assert shop_ops.with_popularity(zero, max_pay=None).first().popularity == 0.0


def test_city_spend(data):
    payments, _, shops = data
    got = dict(reports.city_spend(payments, shops).collect())
    assert got == {"北京": 70, "上海": 15}


def test_daily_payments_split_at_midnight(data):
    payments, _, _ = data
    got = dict(reports.daily_counts(payments).collect())
    assert got == {dt.date(2015, 12, 31): 1, dt.date(2016, 1, 1): 3, dt.date(2016, 1, 4): 3}


def test_daily_activity_zero_for_missing_side(data):
    payments, views, _ = data
    got = {r.day: (r.payments, r.views) for r in reports.daily_activity(payments, views).collect()}
    assert got[dt.date(2015, 7, 1)] == (0, 1)
    assert got[dt.date(2016, 1, 4)] == (3, 0)
    assert got[dt.date(2016, 1, 1)] == (3, 5)


def test_category_popularity_needs_both_kinds_of_event(data):
    payments, views, shops = data
    df = reports.category_popularity(payments, views, shops)
    assert [tuple(r) for r in df.collect()] == [("休闲茶饮", 4.0), ("火锅", 1.0)]
    top = reports.category_popularity(payments, views, shops, k=1).collect()
    assert [tuple(r) for r in top] == [(1, "休闲茶饮", 4.0)]


def test_weeks_merge_years_and_iso_weeks_keep_them(data):
    _, views, _ = data
    weekly = {r.week: r.total for r in reports.shop_traffic(views, 1, "week").collect()}
    assert weekly == {53: 2, 27: 2}
    iso = {
        (r.iso_year, r.iso_week): r.total
        for r in reports.shop_traffic(views, 1, "iso_week").collect()
    }
    assert iso == {(2016, 27): 1, (2015, 53): 2, (2015, 27): 1}


def test_daily_and_monthly_traffic_come_newest_first(data):
    _, views, _ = data
    days = [r.day for r in reports.shop_traffic(views, 1, "day").collect()]
    assert days == sorted(days, reverse=True)
    months = [r.month for r in reports.shop_traffic(views, 1, "month").collect()]
    assert months == ["2016-07", "2016-01", "2015-12", "2015-07"]


def test_busiest_days_rank_by_total_then_day(data):
    _, views, _ = data
    rows = reports.busiest_days(views, 1).collect()
    assert [r.rank for r in rows] == [1, 2, 3, 4]
    assert [r.day for r in rows] == sorted(r.day for r in rows)  # all totals are 1


def test_traffic_totals_agree_across_grains(data):
    _, views, _ = data
    totals = [
        sum(r.total for r in reports.shop_traffic(views, 1, grain).collect())
        for grain in ("day", "week", "iso_week", "month")
    ]
    assert len(set(totals)) == 1


def test_city_payment_counts_put_unknown_shops_under_unknown(data):
    payments, _, shops = data
    got = dict(reports.city_payment_counts(payments, shops).collect())
    assert got == {"北京": 4, "上海": 2, "未知": 1}


def test_shop_conversion_covers_every_shop(data):
    payments, views, shops = data
    got = {r.shop_id: tuple(r)[1:] for r in reports.shop_conversion(payments, views, shops).collect()}
    assert got[1] == (3, 4, 0.75)
    assert got[3] == (0, 0, None)
    assert got[5] == (1, 0, None)
    assert 99 not in got


def test_orphan_events_and_duplicates(data):
    payments, views, shops = data
    orphans = {(r.source, r.shop_id): r.events for r in quality.orphan_events(payments, views, shops).collect()}
    assert orphans == {("payments", 99): 1, ("views", 99): 2}
    dups = [tuple(r) for r in quality.duplicate_rows(payments).collect()]
    assert dups == [(101, 1, dt.datetime(2016, 1, 1), 2)]


def test_duplicate_rows_treat_null_as_equal(spark):
    df = spark.createDataFrame(
        [(1, None, None), (1, None, None), (2, 3, None)], "user_id bigint, shop_id bigint, ts timestamp_ntz"
    )
    assert [tuple(r) for r in quality.duplicate_rows(df).collect()] == [(1, None, None, 2)]


def test_enrich_drops_unknown_shops_and_defaults_spend(data):
    payments, _, shops = data
    rows = reports.enrich(payments, shops).collect()
    assert len(rows) == 6
    assert {r.shop_id: r.per_pay for r in rows}[5] == 0


@pytest.mark.parametrize("how", ["inner", "left"])
def test_both_join_strategies_agree(data, how):
    from pyspark.sql import functions as F

    from shoplens.operators.events import rollup_by_shop, tag_events

    payments, views, shops = data
    tagged = tag_events(payments, views, "shop_id", F.to_date("ts").alias("day")).where(
        F.col("shop_id").isNotNull()
    )
    side = shops.select("shop_id", "city_name", F.coalesce("per_pay", F.lit(0)).alias("per_pay"))
    sums = {
        "payments": F.sum("payments"),
        "views": F.sum("views"),
        "spend": F.sum(F.col("payments") * F.col("per_pay")),
    }
    results = [
        sorted(
            (
                tuple(r)
                for r in rollup_by_shop(
                    tagged, side, ["city_name", "day"], sums, ("day",), how, max_rows
                ).collect()
            ),
            key=repr,
        )
        for max_rows in (None, 0, 1000)
    ]
    assert results[0] == results[1] == results[2]
    assert any(r[0] is None for r in results[0]) == (how == "left")


def test_empty_inputs_give_empty_results(spark):
    from shoplens.operators import quality, ranking
    from shoplens.schemas import EVENTS, GOODS, SHOPS

    no_events = spark.createDataFrame([], EVENTS)
    no_shops = spark.createDataFrame([], SHOPS)
    for df in [
        reports.city_spend(no_events, no_shops),
        reports.city_daily_spend(no_events, no_shops),
        reports.daily_activity(no_events, no_events),
        reports.category_popularity(no_events, no_events, no_shops),
        reports.category_popularity(no_events, no_events, no_shops, k=10),
        reports.city_category_popularity(no_events, no_events, no_shops),
        reports.shop_conversion(no_events, no_events, no_shops),
        reports.busiest_days(no_events, 1197),
        reports.monthly_retention(no_events),
        quality.orphan_events(no_events, no_events, no_shops),
        quality.duplicate_rows(no_events),
        ranking.top_viewed_shops(no_events, no_shops),
        ranking.top_daily_turnover(no_events, no_shops),
        ranking.top_shops(no_shops, 5, ["北京"]),
        ranking.top_goods(spark.createDataFrame([], GOODS), 3),
    ]:
        assert df.collect() == []
    assert shop_ops.max_per_pay(no_shops).collect()[0].max_per_pay is None
    assert shop_ops.with_popularity(no_shops, max_pay=None).collect() == []


def test_monthly_retention_is_unknown_without_a_following_month(spark):
    rows = [(1, 7, "2021-06-30 10:00:00"), (2, 7, "2021-06-01 10:00:00"), (1, 7, "2021-07-01 10:00:00"), (3, 8, "2021-06-02 10:00:00")]
    payments = spark.createDataFrame(rows, "user_id bigint, shop_id bigint, ts string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    got = {(r.shop_id, r.month): (r.customers, r.retained, r.retention_rate) for r in reports.monthly_retention(payments).collect()}
    assert got == {(7, "2021-06"): (2, 1, 0.5), (7, "2021-07"): (1, None, None), (8, "2021-06"): (1, 0, 0.0)}
