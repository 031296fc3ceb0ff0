"""One shop holding a third of all events: results stay whole and work is split."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import functions as F

from shoplens.operators import ranking, reports


@contextmanager
def conf(spark, **settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _data(spark):
    # Shop 1 takes every third event; the rest spread over 500 shops.
    events = spark.range(0, 60_000).select(
        (F.col("id") % 97).alias("user_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 500 + 2).alias("shop_id"),
        (F.lit("2021-01-01 00:00:00").cast("timestamp_ntz") + F.make_interval(secs=F.col("id") * 60)).alias("ts"),
    )
    shops = spark.range(1, 600).select(
        F.col("id").alias("shop_id"),
        F.when(F.col("id") % 2 == 0, "北京").otherwise("上海").alias("city_name"),
        F.lit("1").alias("location_id"),
        (F.col("id") % 20).cast("int").alias("per_pay"),
        (F.col("id") % 6).cast("int").alias("score"),
        F.lit(0).alias("comment_cnt"),
        F.lit(0).alias("shop_level"),
        F.lit("美食").alias("cate_1_name"),
        F.lit("火锅").alias("cate_2_name"),
        F.lit(None).cast("string").alias("cate_3_name"),
    )
    return events, shops


def test_row_level_join_splits_the_hot_shop(spark):
    events, shops = _data(spark)
    with conf(
        spark,
        **{
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        df = reports.enrich(events, shops, max_broadcast_rows=None)
        assert len(df.collect()) == 60_000
        plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "isSkewJoin=true" in plan or "skew=true" in plan


def test_reports_stay_whole_under_skew(spark):
    events, shops = _data(spark)
    for max_rows in (None, 10**6):
        spend = dict(
            reports.city_spend(events, shops).collect()
            if max_rows
            else reports.rollup_by_shop(
                events.select("shop_id", F.lit(1).alias("n")),
                shops.select("shop_id", "city_name", "per_pay"),
                ["city_name"],
                {"spend": F.sum(F.col("n") * F.col("per_pay"))},
                max_broadcast_rows=None,
            ).collect()
        )
        want = events.join(shops, "shop_id").groupBy("city_name").agg(F.sum("per_pay")).collect()
        assert spend == {r[0]: r[1] for r in want}
    top = ranking.top_viewed_shops(events, shops, 3).collect()
    assert top[0].shop_id == 1 and top[0].views == 20_000
