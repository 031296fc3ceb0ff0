"""The warehouse: loads count once, readers see whole tables, reports open few files."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shoplens.plans import loads
from shoplens.sources.text_drops import parse_event_lines
from shoplens.sources.warehouse import Warehouse
from tests import hand_data

TEXTS = ["1,2,2021-08-15 10:00:00", "1,2,2021-08-15 10:00:00", "3,4,2021-07-01 00:00:00"]


def events(spark, texts=TEXTS):
    return parse_event_lines(hand_data.lines(spark, texts)).rows


def months(df):
    return sorted((r.month or "", r["count"]) for r in df.groupBy("month").count().collect())


def test_loaded_drops_are_in_the_reports_of_their_days(spark, scratch):
    for name, texts in (("shop_file", ["1,上海,10,30,5,3,2,美食,休闲茶饮,奶茶"]), ("pay_file", ["9,1,2016-01-01 10:00:00", "bad"]), ("view_file", TEXTS)):
        hand_data.lines(spark, texts).write.parquet(f"{scratch}/{name}.parquet")
    hand_data.shops(spark).write.parquet(f"{scratch}/shop_info.parquet")
    hand_data.payments(spark).write.parquet(f"{scratch}/user_pay.parquet")
    hand_data.views(spark).write.parquet(f"{scratch}/user_view.parquet")
    days = dt.date(2016, 1, 1), dt.date(2016, 1, 3)
    report = lambda df: sorted((r.city_name, r.payments, r.views, r.spend) for r in df.collect())
    first = report(loads.nightly_warehouse_run(spark, scratch, *days))
    # Shop 1 moved to 上海 and costs 30; two payments were there, one came by file.
    assert first == [("上海", 3, 2, 90), ("北京", 1, 0, 10), ("杭州", 0, 1, 0)]
    assert report(loads.merge_drops_and_report(spark, scratch, *days)) == first
    views = Warehouse(spark.newSession()).read("views")
    assert views.count() == len(hand_data.VIEW_LINES) + len(TEXTS)
