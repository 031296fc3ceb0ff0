"""Customer reports and lasting summaries on hand-made rows with known answers."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from shoplens import session
from shoplens.operators import customers
from shoplens.plans import loads, summaries
from shoplens.schemas import SHOPS
from shoplens.sources.text_drops import parse_event_lines
from tests import hand_data


def events(spark, *texts):
    return parse_event_lines(hand_data.lines(spark, list(texts))).rows.select("user_id", "shop_id", "ts")


def test_profiles_count_unknown_shops_and_choose_the_first_of_tied_categories(spark):
    pays = events(spark, "1,4,2016-01-02 00:00:00", "1,5,2016-01-01 00:00:00", "1,99,2016-01-03 00:00:00", "2,99,2016-01-01 00:00:00")
    got = {r.user_id: r for r in customers.user_profiles(pays, hand_data.views(spark).where("user_id < 102"), hand_data.shops(spark)).collect()}
    one = got[1]
    assert (one.payments, one.views, one.shops, one.spend, str(one.first_payment), one.favourite_category) == (3, 0, 3, 15, "2016-01-01 00:00:00", "中餐")
    assert (got[2].spend, got[2].favourite_category) == (0, None)
    assert (got[100].payments, got[100].views, got[100].last_payment, got[100].favourite_category) == (0, 2, None, None)


@pytest.mark.parametrize("values", [[7], [3, 3, 3, 9], [-(2**40), 5, 2**40, 5, 0], random.Random(3).choices(range(-50_000, 50_000), k=999)])
def test_order_statistics_equal_those_of_a_sort(spark, values):
    places = sorted({0, len(values) // 3, len(values) - 1})
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert customers.order_statistics(rows, F.col("v"), places) == [sorted(values)[p] for p in places]


def test_order_statistics_of_several_values_share_their_passes(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(2**40), rng.randrange(-9, 9), None if i % 5 == 0 else rng.randrange(10**6)) for i in range(300)]
    table = spark.createDataFrame(rows, "a long, b long, c long")
    places = [0, 59, 120, 239]

    def found_and_jobs(group, value):
        spark.sparkContext.setJobGroup(group, group)
        found = customers.order_statistics(table, value, places)
        return found, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    found, jobs = found_and_jobs("several values", [F.col(c) for c in "abc"])
    assert found == [[sorted(r[k] for r in rows if r[k] is not None)[p] for p in places] for k in range(3)]
    assert (found[0], jobs) == found_and_jobs("widest value", F.col("a"))


@pytest.mark.parametrize("count", [1, 4, 13])
def test_scores_are_fifths_of_users_who_are_worse(spark, count):
    rng = random.Random(count)
    rows = [(i, rng.randrange(6), rng.randrange(3), f"2020-01-0{rng.randrange(1, 9)} 10:00:00") for i in range(count)]
    users = spark.createDataFrame(rows, "user_id long, payments long, spend long, t string").withColumn("last_payment", F.col("t").cast("timestamp_ntz"))
    score = lambda k, row: 1 + 5 * sum(other[k] < row[k] for other in rows) // count
    got = {r.user_id: (r.recency, r.frequency, r.money) for r in customers.customer_value_scores(users).collect()}
    assert got == {r[0]: (score(3, r), score(1, r), score(2, r)) for r in rows}


def test_active_customers_count_once_in_each_span(spark):
    pays = events(spark, "1,1,2020-01-01 10:00:00", "1,2,2020-01-01 11:00:00", "1,1,2020-01-05 10:00:00", "2,1,2020-01-08 10:00:00", "1,1,2020-02-04 00:00:00", "1,4,2020-01-05 00:00:00", "3,99,2020-01-05 00:00:00")
    got = sorted((r.city_name, str(r.day), *r[2:]) for r in customers.active_customers(pays, hand_data.shops(spark)).collect())
    assert got == [
        ("上海", "2020-01-05", 1, 1, 1), ("北京", "2020-01-01", 1, 1, 1), ("北京", "2020-01-05", 1, 1, 1),
        ("北京", "2020-01-08", 1, 2, 2), ("北京", "2020-02-04", 1, 1, 2),
    ]


def test_lags_start_at_the_last_view_before_the_payment(spark):
    pays = events(spark, "1,1,2020-01-01 10:00:00", "1,1,2020-01-01 10:00:10", "1,1,2020-01-01 10:00:10", "2,1,2020-01-01 09:00:00", "1,2,2020-01-01 10:00:00")
    views = events(spark, "1,1,2020-01-01 10:00:00", "1,1,2020-01-01 09:59:00", "2,1,2020-01-01 09:00:01")
    got = sorted(tuple(r) for r in customers.view_to_pay_lag(pays, views).collect())
    assert got == [(1, 4, 3, 0, 0, 10, 10, 10), (2, 1, 0, None, None, None, None, None)]


def test_traffic_summary_is_the_same_in_any_order_of_drops(spark, scratch):
    hand_data.shops(spark).write.parquet(f"{scratch}/shop_info.parquet")
    hand_data.payments(spark).write.parquet(f"{scratch}/user_pay.parquet")
    hand_data.views(spark).write.parquet(f"{scratch}/user_view.parquet")
    drops = [("payments", ["100,1,2015-12-31 10:00:00", "7,1,2016-01-01 10:00:00"]), ("views", ["9,1,2016-01-01 10:00:00", "x"]), ("payments", ["101,1,2016-01-01 00:00:00"])]
    seen = []
    for order in (drops, [*drops[::-1], drops[1]]):
        loads.load_warehouse(spark, scratch).collect()
        summaries.start_traffic(spark)
        untouched = {f for f in summaries.traffic_table(spark).read().inputFiles() if "2015-07" in f}
        for table, texts in order:
            summaries.add_drop_to_traffic(spark, hand_data.lines(spark, texts), table, table)
        rows = summaries.traffic_table(spark.newSession()).read()
        assert untouched and untouched <= set(rows.inputFiles())
        seen.append(sorted((r.shop_id, str(r.day), r.payments, r.views, r.customers, r.visitors) for r in rows.collect()))
    assert seen[0] == seen[1]
    assert (1, "2016-01-01", 4, 2, 2, 2) in seen[0] and (1, "2015-12-31", 2, 1, 1, 1) in seen[0]


def test_drops_that_come_together_renew_the_traffic_summary_once(spark, scratch):
    # Made up for the test: a view without a user, repeated payments, a refused line, and a day that only one drop has.
    first = spark.sql("SELECT CAST(NULL AS LONG) AS user_id, 1L AS shop_id, TIMESTAMP_NTZ '2016-01-01 10:00:00' AS ts")
    hand_data.shops(spark).write.parquet(f"{scratch}/shop_info.parquet")
    for table in ("user_pay", "user_view"):
        first.write.parquet(f"{scratch}/{table}.parquet")
    texts = {"pay_file": ["7,1,2016-01-01 10:00:00"] * 2 + ["8,2,2016-02-01 10:00:00"], "view_file": ["7,1,2016-01-01 11:00:00", "x"]}
    for drop, lines in texts.items():
        hand_data.lines(spark, lines).write.parquet(f"{scratch}/{drop}.parquet")
    rows = summaries.refresh_shop_traffic(spark, scratch)
    table = summaries.traffic_table(spark)
    number = table.state().number
    assert {(r.shop_id, str(r.day), *r[2:]) for r in rows.collect()} == {(1, "2016-01-01", 3, 2, 1, 1), (2, "2016-02-01", 1, 0, 1, 0)}
    for drop, name in (("view_file", "views"), ("pay_file", "payments")):
        summaries.add_drop_to_traffic(spark, hand_data.lines(spark, texts[drop]), drop, name)
    assert table.state().number == number  # each drop is known by itself
    summaries.start_traffic(spark)
    number = table.state().number
    drops = [(hand_data.lines(spark, texts[d]), d, t) for d, t in (("pay_file", "payments"), ("view_file", "views"))]
    summaries.add_drop_to_traffic(spark, *drops[0], drops[1])
    assert table.state().number == number + 1


def test_traffic_is_shuffled_once_and_counted_at_chosen_days_alone(spark):
    pays = events(spark, "1,1,2020-01-01 10:00:00", "1,1,2020-01-01 11:00:00", "2,1,2020-01-02 10:00:00", "1,2,2020-01-01 10:00:00")
    views = events(spark, "3,1,2020-01-01 10:00:00", "3,2,2020-01-02 10:00:00")
    plan = customers.shop_traffic_by_day(pays, views)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    chosen = spark.sql("SELECT 1L AS shop_id, array(DATE '2020-01-01', DATE '2020-01-05') AS days")
    counted = lambda rows: {(r.shop_id, str(r.day), *r[2:]) for r in rows.collect()}
    assert counted(customers.shop_traffic_by_day(pays, views, chosen)) == {(1, "2020-01-01", 2, 1, 1, 1)}
    others = {(1, "2020-01-02", 1, 0, 1, 0), (2, "2020-01-01", 1, 0, 1, 0), (2, "2020-01-02", 0, 1, 0, 1)}
    for bound in (10, None):
        assert counted(customers.at_days(customers.shop_traffic_by_day(pays, views), chosen, "left_anti", bound)) == others


def test_history_keeps_each_change_and_one_current_version(spark, scratch):
    old = (1, "a", None, 1, 1, 1, 1, "x", "y", None)
    spark.createDataFrame([old, (2, *old[1:])], SHOPS).write.parquet(f"{scratch}/shop_info.parquet")
    line = lambda shop, city: f"{shop},{city},,1,1,1,1,x,y"
    hand_data.lines(spark, [line(1, "a"), line(1, "b"), line(1, "b"), "bad", line(1, "a"), line(3, "c")]).write.parquet(f"{scratch}/shop_file.parquet")
    rows = lambda df: sorted(((r.shop_id, r.version, r.line_id, r.is_current, r.city_name) for r in df.collect()), key=lambda r: r[:2])
    first = rows(summaries.shop_history(spark, scratch))
    assert first == [(1, 1, None, False, "a"), (1, 2, 1, False, "b"), (1, 3, 4, True, "a"), (2, 1, None, True, "a"), (3, 1, 5, True, "c")]
    again = hand_data.lines(spark, [line(1, "a"), line(3, "d")])
    for _ in range(2):
        summaries.add_drop_to_history(spark, again)
    table = summaries.shop_history_table(spark.newSession()).read()
    assert rows(table) == [*first[:4], (3, 1, 5, False, "c"), (3, 2, 1, True, "d")]


def test_more_payments_are_dealt_into_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    shops = spark.createDataFrame([(1, "a")], "shop_id long, city_name string")
    for rows in (100, 200):
        payments = spark.range(rows).selectExpr("id AS user_id", "1L AS shop_id", "TIMESTAMP_NTZ '2021-03-01' AS ts")
        plan = customers.active_customers(payments, shops)._jdf.queryExecution().toString()
        assert re.search(rf"hashpartitioning\(city_name#\d+, user_id#\d+L, {rows // 10}\)", plan)
