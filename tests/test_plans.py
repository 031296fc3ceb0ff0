"""Physical plans: filters reach the scan, rankings limit early, no Python per row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.plans import live, loads, rankings, reports, shops
from tests.conftest import DATA_ROOT

DATA = str(DATA_ROOT / "sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [rankings.top_goods_by_price, rankings.top_milk_tea_shops, rankings.top_turnover_shops_by_city,
     rankings.top_viewed_shops_by_city, rankings.top_goods_with_ties, rankings.top_shops_with_ties,
     rankings.top_active_goods],
)
def test_rankings_limit_before_the_shuffle(spark, job):
    assert "WindowGroupLimit" in _plan(job(spark, DATA))


def test_single_shop_filter_reaches_the_scan(spark):
    plan = _plan(reports.shop_views_daily(spark, DATA))
    assert "EqualTo(shop_id,1197)" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(reports.daily_payments(spark, DATA))
    assert "ReadSchema: struct<ts:timestamp_ntz>" in plan


def test_small_shop_tables_are_broadcast_before_any_shuffle(spark):
    plan = _plan(reports.city_daily_spend(spark, DATA))
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1  # only the final (city, day) groups


def test_large_shop_tables_meet_per_shop_counts(spark):
    from shoplens.operators import events as ev
    from shoplens.sources import tables

    pays = ev.count_per_shop(tables.payments(spark, DATA), "n").drop("n")
    side = tables.shops(spark, DATA).select("shop_id", "city_name")
    rows = pays.select("shop_id", F.lit(1).alias("n"))
    df = ev.rollup_by_shop(rows, side, ["city_name"], {"n": F.sum("n")}, max_broadcast_rows=0)
    plan = _plan(df)
    join_at = min(i for i in (plan.find("BroadcastHashJoin"), plan.find("SortMergeJoin")) if i >= 0)
    assert "partial_sum" in plan[join_at:]  # events summed per shop below the join


@pytest.mark.parametrize(
    "job",
    [reports.city_spend, reports.category_popularity, rankings.top_viewed_shops,
     shops.shop_popularity_scaled, loads.view_report_from_files, live.publish_payments],
)
def test_no_python_rows(spark, job):
    plan = _plan(job(spark, DATA))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert node not in plan


def test_global_top_k_takes_ordered_rows(spark):
    assert "TakeOrderedAndProject" in _plan(rankings.top_viewed_shops(spark, DATA))


def test_warehouse_refuses_repeated_shop_ids(spark):
    from shoplens.sources.warehouse import DuplicateKeyError, assert_unique

    df = spark.createDataFrame([(1,), (2,), (1,)], "shop_id bigint")
    with pytest.raises(DuplicateKeyError):
        assert_unique(df, "shop_id")
    assert_unique(df.distinct(), "shop_id")
