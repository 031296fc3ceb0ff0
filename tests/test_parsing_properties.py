"""The Spark parsers agree with a plain statement of the rules on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions import strict_long, strict_timestamp
from shoplens.sources.text_drops import parse_event_lines
from tests import hand_data

INT64 = (-(2**63), 2**63 - 1)


def expected_long(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"-?[0-9]+", t):
        return None
    value = int(t)
    return value if INT64[0] <= value <= INT64[1] else None


def expected_time(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.0)?", t):
        return None
    try:
        return dt.datetime.strptime(t[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


number_text = st.one_of(
    st.integers(-(2**70), 2**70).map(str),
    st.text(alphabet="0123456789-+ .s", max_size=8),
    st.integers(0, 999).map(lambda n: f"  {n} "),
    st.none(),
)
time_text = st.one_of(
    st.datetimes(dt.datetime(1971, 1, 1), dt.datetime(2037, 12, 31)).map(
        lambda d: d.strftime("%Y-%m-%d %H:%M:%S")
    ),
    st.tuples(
        st.integers(1990, 2030), st.integers(0, 14), st.integers(0, 32),
        st.integers(0, 25), st.integers(0, 61), st.sampled_from(["", ".0", ".5", " "]),
    ).map(lambda p: f"{p[0]:04d}-{p[1]:02d}-{p[2]:02d} {p[3]:02d}:{p[4]:02d}:{p[4]:02d}{p[5]}"),
    st.sampled_from(["null", "", "2021/08/01 10:00:00", "2021-8-1 10:00:00", "2021"]),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(number_text, time_text), min_size=1, max_size=60))
def test_strict_parsers_match_the_rules(spark, pairs):
    df = spark.createDataFrame(pairs, "n string, t string")
    got = [
        (r.v, r.w)
        for r in df.select(strict_long(F.col("n")).alias("v"), strict_timestamp(F.col("t")).alias("w")).collect()
    ]
    assert got == [(expected_long(n), expected_time(t)) for n, t in pairs]


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.tuples(number_text, number_text, time_text).map(
                lambda p: ",".join("" if x is None else x for x in p)
            ),
            st.text(alphabet="0123456789, -:", max_size=30),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_event_lines_match_the_rules(spark, texts):
    parsed = parse_event_lines(hand_data.lines(spark, texts))
    got = {r.line_id: (r.user_id, r.shop_id, r.ts) for r in parsed.rows.collect()}
    want = {}
    for i, text in enumerate(texts):
        fields = text.split(",")
        if len(fields) != 3:
            continue
        row = (expected_long(fields[0]), expected_long(fields[1]), expected_time(fields[2]))
        if None not in row:
            want[i] = row
    assert got == want
    assert parsed.rejects.count() == len(texts) - len(want)
