"""Raw drops are told apart by their lines, and times keep their wall clock."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions.parsing import strict_timestamp
from shoplens.plans import loads, rankings
from shoplens.schemas import SHOPS
from shoplens.sources.topic import payment_messages
from shoplens.sources.warehouse import Warehouse


@pytest.mark.parametrize("job, table", [(loads.load_view_file, "view_file"), (loads.load_payment_file, "pay_file")])
def test_new_lines_at_an_old_path_are_loaded(spark, scratch, job, table):
    def deliver(lines):
        spark.createDataFrame(list(enumerate(lines)), "line_id long, line string").write.mode("overwrite").parquet(f"{scratch}/{table}.parquet")
        return sorted((r.user_id, r.ts) for r in job(spark, scratch).collect())

    first = deliver([f"1,6,2021-08-01 10:00:00"])
    second = deliver(["2,7,2021-08-02 11:00:00", "3,7,2021-08-02 12:00:00"])
    assert first == [(1, dt.datetime(2021, 8, 1, 10))]
    assert second == [(2, dt.datetime(2021, 8, 2, 11)), (3, dt.datetime(2021, 8, 2, 12))]
    assert deliver(["2,7,2021-08-02 11:00:00", "3,7,2021-08-02 12:00:00"]) == second


def test_times_that_daylight_saving_skips_are_published_unchanged(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT 1L user_id, 2L shop_id, TIMESTAMP_NTZ '2021-03-14 02:30:00' ts")
        assert payment_messages(row).first().value == "2,2021-03-14 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_time_before_a_line_end_is_refused(spark):
    texts = spark.createDataFrame([("2021-01-01 10:00:00\x85",), ("2021-01-01 10:00:00",)], "t string")
    assert [r[0] is None for r in texts.select(strict_timestamp(F.col("t"))).collect()] == [True, False]


def test_goods_with_ties(spark, scratch):
    goods = [(1, 1, 9, 1), (2, 1, 9, 1), (3, 1, 8, 1), (4, 2, 5, 1), (5, 2, 4, 1), (6, 2, 4, 0), (7, 2, 3, 1)]
    spark.createDataFrame(goods, "goods_id long, cat_id int, price int, status int").write.parquet(f"{scratch}/goods.parquet")
    ids = lambda job: sorted(r.goods_id for r in job(spark, scratch).collect())
    assert ids(rankings.top_goods_with_ties) == [1, 2, 4, 5, 6]
    assert ids(rankings.top_goods_price_order) == [1, 2, 4, 5, 6]
    prices = [r.price for r in rankings.top_goods_price_order(spark, scratch).collect()]
    assert prices == [9, 9, 5, 4, 4]


def test_shop_drops_add_up_and_are_found_by_later_sessions(spark, scratch):
    shops = [(i, "old", "1", 1, 1, 1, 1, "a", "b", "c") for i in (1, 2, 3)]
    spark.createDataFrame(shops, SHOPS).write.parquet(f"{scratch}/shop_info.parquet")
    drop = lambda line: spark.createDataFrame([(0, line)], "line_id long, line string")
    drop("1,first,1,1,1,1,1,a,b,c").write.parquet(f"{scratch}/shop_file.parquet")
    loads.upsert_shop_file(spark, scratch)
    loads.merge_shop_drop(spark, drop("2,second,1,1,1,1,1,a,b,c"))
    loads.merge_shop_drop(spark, drop("1,first,1,1,1,1,1,a,b,c"))
    loads.merge_shop_drop(spark, drop("1,newer,1,1,1,1,1,a,b,c"))
    # A drop that comes again doesn't bring back what a later one changed.
    loads.merge_shop_drop(spark, drop("1,first,1,1,1,1,1,a,b,c"))
    found = Warehouse(spark.newSession()).read("shops").collect()
    assert {r.shop_id: r.city_name for r in found} == {1: "newer", 2: "second", 3: "old"}
