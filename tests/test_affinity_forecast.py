"""Shops that share customers, recommendations and forecasts, beside plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re
from fractions import Fraction

import pytest

from shoplens import session
from shoplens.operators import affinity, forecast
from shoplens.plans import shops as shop_jobs
from shoplens.sources import tables
from tests.conftest import DATA_ROOT

DAY = dt.date(2021, 3, 1)


def _expected(sets, k):
    """For each shop its ``k`` most similar ones, and for each user the next ones."""
    who = {}
    for user, shops in sets.items():
        for shop in shops:
            who.setdefault(shop, set()).add(user)
    similar = {}
    for a in who:
        shares = {b: Fraction(len(who[a] & who[b]), len(who[a] | who[b])) for b in who if b != a and who[a] & who[b]}
        similar[a] = sorted(shares.items(), key=lambda s: (-s[1], s[0]))[:k]
    chosen = {}
    for user, shops in sets.items():
        votes = {}
        for shop in shops:
            for other, share in similar[shop]:
                if other not in shops:
                    votes.setdefault(other, []).append(share)
        best = sorted(votes, key=lambda s: (-len(votes[s]), -max(votes[s]), s))[:k]
        chosen[user] = [(s, len(votes[s])) for s in best]
    return similar, chosen


@pytest.mark.parametrize("slice_size, bound", [(affinity.SLICE, 1000), (3, None)])
def test_similar_shops_and_recommendations(spark, monkeypatch, slice_size, bound):
    monkeypatch.setattr(affinity, "SLICE", slice_size)
    monkeypatch.setattr(affinity, "ROWS_PER_TASK", 10)  # busy shops have more customers
    rng = random.Random(5)
    # User 0 has paid everywhere; many have only been to shop 1.
    rows = [(0, s) for s in range(1, 21)] + [(u, 1) for u in range(100, 140)]
    rows += [(rng.randrange(1, 40), min(rng.randrange(1, 24), rng.randrange(1, 24))) for _ in range(200)]
    sets = {}
    for user, shop in rows:
        if shop <= 20:
            sets.setdefault(user, set()).add(shop)
    payments = spark.createDataFrame([*rows, *rows[:30], (None, 2), (5, None)], "user_id long, shop_id long")
    customers = affinity.customer_shops(payments, spark.range(1, 22).toDF("shop_id").where("shop_id < 21"), bound)
    assert {r.user_id: r.shops for r in customers.collect()} == {u: sorted(s) for u, s in sets.items()}
    similar, chosen = _expected(sets, 4)
    found = affinity.similar_shops(customers, 4, bound)
    got = {}
    for r in found.orderBy("shop_id", "rank").collect():
        got.setdefault(r.shop_id, []).append((r.similar_shop_id, pytest.approx(r.similarity)))
        assert r.rank == len(got[r.shop_id])
    assert got == {a: [(b, float(s)) for b, s in best] for a, best in similar.items() if best}
    got = {}
    for r in affinity.recommendations(customers, found, 4, bound).orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append((r.shop_id, r.votes))
    assert got == {u: best for u, best in chosen.items() if best}


def test_recommendations_deal_users_by_id_not_by_their_shops(spark):
    # Keyed by all their shops, users would send the whole list with each of its shops.
    customers = spark.createDataFrame([(1, [1, 2, 3]), (2, [1, 2]), (3, [3])], "user_id long, shops array<long>")
    plan = affinity.recommendations(customers, affinity.similar_shops(customers))._jdf.queryExecution().toString()
    assert "hashpartitioning(user_id#" in plan and "hashpartitioning(shops#" not in plan


def test_users_are_dealt_into_tasks_before_they_get_lists_of_shops(spark):
    customers = spark.createDataFrame([(1, [1, 2, 3]), (2, [1, 2]), (3, [3])], "user_id long, shops array<long>")
    found = affinity.similar_shops(customers)
    plan = affinity.recommendations(customers, spark.createDataFrame(found.collect(), found.schema))._jdf.queryExecution().executedPlan().toString()
    dealt = re.search(r"Exchange hashpartitioning\(user_id.*\n(.*)", plan)[1]
    assert "shops#" in dealt and affinity.COMMON not in dealt


def test_more_pairs_of_shops_are_dealt_into_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    for shops in (10, 20):
        customers = spark.createDataFrame([(1, [*range(shops)])], "user_id long, shops array<long>")
        plan = affinity.similar_shops(customers)._jdf.queryExecution().toString()
        assert re.search(rf"hashpartitioning\(shop_id#\d+L, {shops * (shops - 1) // 10}\)", plan)


def _days(spark, counts):
    """Payments at shop 1: ``counts`` gives their number by days from ``DAY``."""
    rows = [(1, 1, str(DAY + dt.timedelta(d))) for d, n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "user_id long, shop_id long, t string").selectExpr("user_id", "shop_id", "CAST(t AS TIMESTAMP_NTZ) AS ts")


@pytest.mark.parametrize("weeks", [1, 3, 8, 10])
def test_forecast_repeats_a_steady_week(spark, weeks):
    week = [5, 0, 1, 1, 2, 9, 9]
    past = {-7 * w - 7 + d: n for w in range(weeks) for d, n in enumerate(week)}
    shops = spark.createDataFrame([(1,), (2,)], "shop_id long")
    for later in ({}, {0: 50, 3: 7}):
        got = {(r.shop_id, (r.day - DAY).days): r.payments for r in forecast.payment_forecast(_days(spark, past | later), shops, DAY).collect()}
        assert got == {(s, d): pytest.approx(week[d % 7] if s == 1 else 0) for s in (1, 2) for d in range(14)}


def test_forecast_without_history_expects_nothing(spark):
    got = forecast.payment_forecast(_days(spark, {0: 3}), spark.createDataFrame([(1,)], "shop_id long"), DAY).collect()
    assert [r.payments for r in got] == [0.0] * 14


def test_forecast_beats_repeating_the_last_week(spark):
    folder, first = str(DATA_ROOT / "sf0.01"), dt.date(2021, 8, 18)
    counts = {}
    for r in tables.payments(spark, folder).where("shop_id IS NOT NULL AND ts >= '2021-08-11'").collect():
        counts[r.shop_id, r.ts.date()] = counts.get((r.shop_id, r.ts.date()), 0) + 1
    ours = naive = 0.0
    for r in shop_jobs.shop_payment_forecast(spark, folder).collect():
        actual = counts.get((r.shop_id, r.day), 0)
        last = first - dt.timedelta(7 - (r.day - first).days % 7)
        ours += (r.payments - actual) ** 2
        naive += (counts.get((r.shop_id, last), 0) - actual) ** 2
    assert ours <= 0.6 * naive
