"""Popularity scores as exact fractions.

A shop's popularity is 0.7 x score/5 + 0.3 x per_pay/M, the rating out
of 5 and the average spend out of M (20 by default).  Written over the
common denominator 50 x M it is (7 x score x M + 15 x per_pay) / (50 x M):
an integer numerator, so ranks and ties are judged exactly, and one
division that rounds once.  A category scores 0.3 per payment plus 0.7
per view, (3 x payments + 7 x views) / 10.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_MAX_PAY = 20


def popularity_numerator(score: Column, per_pay: Column, max_pay: Column) -> Column:
    """7 x score x M + 15 x per_pay; with M = 0 the spend term is dropped."""
    score = score.cast("bigint")
    per_pay = per_pay.cast("bigint")
    max_pay = max_pay.cast("bigint")
    return F.when(max_pay == 0, 7 * score).otherwise(7 * score * max_pay + 15 * per_pay)


def popularity_denominator(max_pay: Column) -> Column:
    max_pay = max_pay.cast("bigint")
    return F.when(max_pay == 0, F.lit(50).cast("bigint")).otherwise(50 * max_pay)


def popularity(score: Column, per_pay: Column, max_pay: Column | int = DEFAULT_MAX_PAY) -> Column:
    """0.7 x score/5 + 0.3 x per_pay/M as a double, divided once."""
    m = max_pay if isinstance(max_pay, Column) else F.lit(max_pay)
    return popularity_numerator(score, per_pay, m).cast("double") / popularity_denominator(m).cast(
        "double"
    )


def category_score_numerator(payments: Column, views: Column) -> Column:
    """3 x payments + 7 x views."""
    return 3 * payments.cast("bigint") + 7 * views.cast("bigint")


def category_score(payments: Column, views: Column) -> Column:
    """0.3 x payments + 0.7 x views as a double, divided once."""
    return category_score_numerator(payments, views).cast("double") / F.lit(10.0)
