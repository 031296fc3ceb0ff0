"""Rankings: tie rules, fixed answers, and brute-force equivalence."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.operators import ranking
from shoplens.schemas import GOODS
from tests import hand_data


def _ids(df, col):
    return sorted(r[col] for r in df.collect())


def test_top_milk_tea_shops_break_ties_by_id(spark):
    shops = hand_data.shops(spark)
    top = ranking.top_shops(shops, 2, ["北京", "上海", "广州", "深圳"], cate_3="奶茶")
    assert [(r.shop_id, r.rank) for r in top.orderBy("rank").collect()] == [(1, 1), (2, 2)]
    tied = ranking.top_shops(shops, 2, ["北京"], cate_3="奶茶", ties=True)
    assert _ids(tied, "shop_id") == [1, 2, 3]


def test_goods_rankings(spark):
    goods = hand_data.goods(spark)
    cheapest = ranking.top_goods(goods, 4, ascending=True).orderBy("cat_id", "rank")
    assert [r.goods_id for r in cheapest.collect()] == [5, 4, 2, 3, 8, 7, 6]
    with_ties = ranking.top_goods(goods, 2, ties=True)
    assert _ids(with_ties, "goods_id") == [1, 2, 3, 6, 7]
    active = ranking.top_goods(goods, 2, ties=True, active_only=True)
    assert _ids(active, "goods_id") == [2, 3, 7, 8]  # dense ranks would add 4


def test_top_viewed_shops_ignore_unknown_shops(spark):
    top = ranking.top_viewed_shops(hand_data.views(spark), hand_data.shops(spark), 2)
    assert [(r.rank, r.shop_id, r.views) for r in top.collect()] == [(1, 1, 4), (2, 4, 1)]


def test_top_daily_turnover(spark):
    top = ranking.top_daily_turnover(hand_data.payments(spark), hand_data.shops(spark), 10)
    got = [(r.shop_id, r.avg_daily_turnover) for r in top.collect()]
    assert got == [(1, 30.0), (4, 15.0), (2, 10.0), (5, 0.0)]


goods_rows = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 6), st.sampled_from([0, 1, None])),
    min_size=0,
    max_size=30,
)


@settings(max_examples=12, deadline=None)
@given(rows=goods_rows, k=st.integers(1, 3))
def test_rank_form_equals_counting_form(spark, rows, k):
    data = [(i, cat, price, status) for i, (cat, price, status) in enumerate(rows)]
    df = spark.createDataFrame(data, GOODS)
    for active_only in (False, True):
        pool = [r for r in data if not active_only or r[3] == 1]
        want = sorted(
            r[0]
            for r in pool
            if sum(1 for b in pool if b[1] == r[1] and b[2] > r[2]) < k
        )
        got = _ids(ranking.top_goods(df, k, ties=True, active_only=active_only), "goods_id")
        assert got == want


@settings(max_examples=12, deadline=None)
@given(rows=goods_rows, k=st.integers(1, 3))
def test_row_number_form_equals_sorted_prefix(spark, rows, k):
    data = [(i, cat, price, status) for i, (cat, price, status) in enumerate(rows)]
    df = spark.createDataFrame(data, GOODS)
    want = set()
    for cat in {r[1] for r in data}:
        members = sorted((r for r in data if r[1] == cat), key=lambda r: (-r[2], r[0]))
        want |= {(r[0], n + 1) for n, r in enumerate(members[:k])}
    got = {(r.goods_id, r.rank) for r in ranking.top_goods(df, k).collect()}
    assert got == want
