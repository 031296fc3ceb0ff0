"""Round trips through the warehouse and a database keep rows and text intact."""

from __future__ import annotations

import uuid

import pytest
from shoplens.sources import warehouse
from tests import hand_data
from tests.conftest import DATA_ROOT


def _url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_new_versions_switch_the_table_and_keep_the_old_files(spark, scratch):
    name = f"shops_{uuid.uuid4().hex[:8]}"
    shops = hand_data.shops(spark)
    first = warehouse.write_table(shops, name, f"{scratch}/shops")
    second = warehouse.write_table(shops.where("shop_id < 3"), name, f"{scratch}/shops")
    assert first != second
    assert spark.table(name).count() == 2
    assert spark.read.parquet(first).count() == 6  # the earlier version is still readable


def test_rerunning_drop_jobs_adds_no_second_copy(spark):
    from shoplens.plans import loads

    odd = str(DATA_ROOT / "odd")
    first = sorted(tuple(r) for r in loads.load_view_file(spark, odd).collect())
    again = sorted(tuple(r) for r in loads.load_view_file(spark, odd).collect())
    assert first == again
    merged = sorted(loads.upsert_shop_file(spark, odd).collect(), key=repr)
    remerged = sorted(loads.upsert_shop_file(spark, odd).collect(), key=repr)
    assert merged == remerged
    assert len({r.shop_id for r in merged}) == len(merged)


def test_drops_from_two_folders_are_both_loaded(spark):
    from shoplens.plans import loads

    small = loads.load_payment_file(spark, str(DATA_ROOT / "sf0.001")).count()
    odd = loads.load_payment_file(spark, str(DATA_ROOT / "odd")).count()
    assert small == spark.read.parquet(str(DATA_ROOT / "sf0.001" / "pay_file.parquet")).count() - (
        loads.text_drops.parse_event_lines(
            spark.read.parquet(str(DATA_ROOT / "sf0.001" / "pay_file.parquet"))
        ).rejects.count()
    )
    assert odd > 0 and loads.load_payment_file(spark, str(DATA_ROOT / "sf0.001")).count() == small


def test_late_drop_lines_counts_only_months_before_the_newest(spark, scratch):
    from shoplens.plans import loads

    # Made-up drops: views with two late months, payments all in one month.
    views = ["1,2,2021-08-30 10:00:00", "1,2,2021-08-31 10:00:00", "3,4,2021-07-01 00:00:00",
             "3,4,2021-06-30 23:59:59", "3,4,2021-06-01 00:00:00", "bad"]
    pays = ["1,2,2021-08-30 10:00:00", "5,6,2021-08-01 00:00:00"]
    folder = f"{scratch}/data"
    hand_data.lines(spark, views).write.parquet(f"{folder}/view_file.parquet")
    hand_data.lines(spark, pays).write.parquet(f"{folder}/pay_file.parquet")
    got = sorted(tuple(r) for r in loads.late_drop_lines(spark, folder).collect())
    assert got == [("view_file", "2021-06", 2), ("view_file", "2021-07", 1)]
