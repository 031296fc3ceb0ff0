"""Strict parsing of raw lines: what is accepted, what is set aside and why."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplens.functions import strict_int, strict_long, strict_timestamp
from shoplens.sources.text_drops import latest_shops, parse_event_lines, parse_shop_lines
from tests import hand_data


def _one(spark, expr, text):
    return spark.createDataFrame([(text,)], "s string").select(expr(F.col("s")).alias("v")).first().v


def test_strict_numbers(spark):
    assert _one(spark, strict_long, " 42 ") == 42
    assert _one(spark, strict_long, "-7") == -7
    assert _one(spark, strict_long, "+7") is None
    assert _one(spark, strict_long, "s123") is None
    assert _one(spark, strict_long, "9223372036854775808") is None
    assert _one(spark, strict_int, "2147483648") is None
    assert _one(spark, strict_long, "") is None
    assert _one(spark, strict_long, None) is None


def test_strict_timestamps(spark):
    assert _one(spark, strict_timestamp, "2021-08-30 08:51:27.0") == dt.datetime(2021, 8, 30, 8, 51, 27)
    assert _one(spark, strict_timestamp, " 2021-08-30 08:51:27 ") == dt.datetime(2021, 8, 30, 8, 51, 27)
    for bad in ["2021-02-30 10:00:00", "2021-13-01 10:00:00", "null", "", "2021/08/30 10:00:00",
                "2021", "2021-08-30 08:51:27.5", "2021-8-30 08:51:27"]:
        assert _one(spark, strict_timestamp, bad) is None, bad


def test_shop_lines(spark):
    # Malformed lines below are made up for the test.
    texts = hand_data.SHOP_LINES + [
        "7,北京,16,5,2,1,0,美食",  # 8 fields
        "8,北京,16,5,2,1,0,美食,火锅,奶茶,营业中",  # 11 fields
        "s9,北京,16,5,2,1,0,美食,火锅,奶茶",
        "10,北京,16,N/A,2,1,0,美食,火锅,奶茶",
        ",北京,16,5,2,1,0,美食,火锅,奶茶",
        "",
        "\ufeff11, 上海 ,17, 9 ,3,1,0,美食,火锅,",
    ]
    parsed = parse_shop_lines(hand_data.lines(spark, texts))
    rows = {r.shop_id: r for r in parsed.rows.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 11]
    assert rows[6].cate_3_name is None and rows[6].cate_2_name == "超市"
    assert rows[4].score is None and rows[4].cate_3_name is None
    assert rows[11].city_name == " 上海 " and rows[11].per_pay == 9
    reasons = {r.line_id: r.reason for r in parsed.rejects.collect()}
    assert reasons == {6: "field_count", 7: "field_count", 8: "shop_id", 9: "per_pay",
                       10: "shop_id", 11: "field_count"}


def test_event_lines(spark):
    # Lines made up for the test, most of them deliberately malformed.
    texts = [
        "1,2,2021-08-15 10:00:00",
        " 1 , 2 ,2021-08-15 10:00:00.0",
        "u1,2,2021-08-15 10:00:00",
        "1,,2021-08-15 10:00:00",
        "1,2,2021-02-30 10:00:00",
        "1,2",
        "1,2,3,2021-08-15 10:00:00",
        "",
    ]
    parsed = parse_event_lines(hand_data.lines(spark, texts))
    rows = parsed.rows.orderBy("line_id").collect()
    assert [(r.line_id, r.month) for r in rows] == [(0, "2021-08"), (1, "2021-08")]
    assert parsed.rejects.count() == 6


def test_latest_line_wins(spark):
    texts = ["1,北京,1,5,5,0,0,a,b,c", "1,上海,1,,5,0,0,a,b,c", "2,北京,1,5,5,0,0,a,b,c"]
    latest = {r.shop_id: r for r in latest_shops(parse_shop_lines(hand_data.lines(spark, texts)).rows).collect()}
    assert latest[1].city_name == "上海" and latest[1].per_pay is None
    assert latest[2].city_name == "北京"


def test_file_readers_fail_drop_or_quarantine(spark, scratch):
    import pytest

    from shoplens.sources.text_drops import MalformedLinesError, read_event_file, read_shop_file

    path = f"{scratch}/views.txt"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("1,2,2021-08-15 10:00:00\n1,2,2021-02-30 10:00:00\n3,4,2021-08-16 10:00:00.0\n")
    with pytest.raises(MalformedLinesError):
        read_event_file(spark, path)
    assert read_event_file(spark, path, on_error="drop").count() == 2
    parsed = read_event_file(spark, path, on_error="quarantine")
    assert [r.reason for r in parsed.rejects.collect()] == ["ts"]
    shop_path = f"{scratch}/shops.txt"
    with open(shop_path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(hand_data.SHOP_LINES) + "\n")
    shops = read_shop_file(spark, shop_path)
    ids = [r.shop_id for r in shops.orderBy("line_id").collect()]
    assert ids == [1, 2, 3, 4, 5, 6]
