"""Live counters: totals equal batch totals however the stream is split or restarted."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.plans import live
from shoplens.schemas import MESSAGES
from shoplens.sources import topic
from shoplens.sources.text_drops import parse_event_lines
from shoplens.sources.warehouse import Warehouse
from shoplens.streaming import counters, decode, hourly
from shoplens.streaming.landing import run_landing
from shoplens.streaming.store import KeyedStore
from tests import hand_data


def _write_messages(spark, folder, name, rows, first_offset=0):
    """Write (key, value) pairs as one topic file."""
    data = [
        (k, v, "user_pay", 0, first_offset + i, None) for i, (k, v) in enumerate(rows)
    ]
    spark.createDataFrame(data, MESSAGES).coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/{name}"
    )


def _stream(spark, folder):
    return topic.read_topic(
        spark, fmt="parquet", path=folder,
        options={"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"},
    )


def _run(spark, folder, state, shops):
    queries, store = counters.run_payment_counters(_stream(spark, folder), shops, state, available_now=True)
    for q in queries:
        q.awaitTermination()
    return {r.key: r.value for r in store.read(spark).collect()}


def test_three_then_five_payments_total_eight(spark, scratch):
    topic_dir, state = f"{scratch}/topic", f"{scratch}/state"
    shops = hand_data.shops(spark)
    _write_messages(spark, topic_dir, "a", [("1", "7,2021-09-01 00:00:01")] * 3)
    assert _run(spark, topic_dir, state, shops)["jiaoyi+7"] == 3
    _write_messages(spark, topic_dir, "b", [("1", "7,2021-09-01 00:00:02")] * 5, first_offset=3)
    got = _run(spark, topic_dir, state, shops)  # restart from the checkpoint
    assert got["jiaoyi+7"] == 8
    assert got["交易+未知"] == 8


def test_the_topic_table_may_be_a_folder_of_files(spark, scratch):
    rows = [("1", f"{shop},2021-09-01 00:00:01", "user_pay", 0, shop, None) for shop in (7, 8)]
    spark.createDataFrame(rows, MESSAGES).repartition(2, "offset").write.parquet(f"{scratch}/pay_messages.parquet")
    _write_messages(spark, scratch, "other.parquet", [("3", "9,2021-09-01 00:00:01")])
    assert {(r.offset, r.shop_id) for r in live.decode_pay_messages(spark, scratch).collect()} == {(7, 7), (8, 8)}


def test_replayed_batch_leaves_totals_unchanged(spark, scratch):
    topic_dir, state = f"{scratch}/topic", f"{scratch}/state"
    shops = hand_data.shops(spark)
    _write_messages(spark, topic_dir, "a", [("1", "1,2021-09-01 00:00:01")] * 3)
    _write_messages(spark, topic_dir, "b", [("1", "1,2021-09-01 00:00:02")] * 5, first_offset=3)
    first = _run(spark, topic_dir, state, shops)
    # Lose the commit of the last batch, as a crash after the write would:
    # the restarted query runs that batch again with the same id.
    commits = sorted(glob.glob(f"{state}/checkpoints/counters/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    again = _run(spark, topic_dir, state, shops)
    assert first == again == {"jiaoyi+1": 8, "交易+北京": 8}


def test_split_stream_matches_batch_totals(spark, scratch):
    topic_dir, state = f"{scratch}/topic", f"{scratch}/state"
    shops = hand_data.shops(spark)
    pays = hand_data.payments(spark)
    messages = topic.payment_messages(pays).collect()
    # Add malformed values and a replay; made up for the test.
    extra = [("1", ""), (None, "4,2016-01-04 08:00:00"), ("2", "shop1,2016-01-01 00:00:00"),
             ("3", " 5 ,2016-01-04 09:00:00.0"), ("4", "5,2016-02-30 09:00:00")]
    rows = [(m.key, m.value) for m in messages] + extra
    for i in range(0, len(rows), 3):
        _write_messages(spark, topic_dir, f"part{i:03d}", rows[i:i + 3], first_offset=i)
    got = _run(spark, topic_dir, state, shops)
    assert got == {
        "jiaoyi+1": 3, "jiaoyi+2": 1, "jiaoyi+4": 2, "jiaoyi+5": 2, "jiaoyi+99": 1,
        "交易+北京": 4, "交易+上海": 4, "交易+未知": 1,
    }
    quarantined = decode.read_refused(spark, f"{state}/messages").select("offset", "reason").collect()
    assert sorted(r.reason for r in quarantined) == ["field_count", "shop_id", "ts"]


def test_shop_and_city_counts_agree(spark, scratch):
    topic_dir = f"{scratch}/topic"
    shops = hand_data.shops(spark)
    rows = [(m.key, m.value) for m in topic.payment_messages(hand_data.payments(spark)).collect()]
    for i in range(0, len(rows), 2):
        _write_messages(spark, topic_dir, f"p{i}", rows[i:i + 2], first_offset=i)
    snapshot = counters.shop_snapshot(shops, f"{scratch}/snapshot")
    results = {}
    for name, build, keys, schema in [
        ("shop", lambda d: counters.shop_counts(d), ["shop_id"], counters.SHOP_COUNT_SCHEMA),
        ("city", lambda d: counters.city_counts(d, counters.lookup_side(spark, snapshot, 0)),
         ["city_name"], counters.CITY_COUNT_SCHEMA),
    ]:
        store = KeyedStore(f"{scratch}/{name}", keys, schema)
        decoded = topic.decode_messages(_stream(spark, topic_dir))
        q = counters.start_upserts(build(decoded), store, f"{scratch}/ckpt_{name}", available_now=True)
        q.awaitTermination()
        results[name] = {r[0]: r[1] for r in store.read(spark, with_updated_at=False).collect()}
    assert results["shop"] == {1: 3, 2: 1, 4: 1, 5: 1, 99: 1}
    assert results["city"] == {"北京": 4, "上海": 2, "未知": 1}
    assert sum(results["shop"].values()) == sum(results["city"].values())


def test_store_keeps_untouched_keys_and_replaces_written_ones(spark, scratch):
    store = KeyedStore(f"{scratch}/store", ["key"], counters.COUNTER_SCHEMA)
    base = spark.createDataFrame(
        [("jiaoyi+1", 100, None), ("北京", 5, None)], "key string, value bigint, updated_at timestamp_ntz"
    )
    store.seed(base)
    batch = spark.createDataFrame([("jiaoyi+1", 3), ("jiaoyi+2", 1)], "key string, value bigint")
    store.upsert(batch, 0)
    store.upsert(batch, 0)  # the same batch again
    got = {r.key: r.value for r in store.read(spark).collect()}
    assert got == {"jiaoyi+1": 3, "jiaoyi+2": 1, "北京": 5}


def test_decode_writes_rows_and_quarantine(spark, scratch):
    topic_dir = f"{scratch}/topic"
    _write_messages(spark, topic_dir, "a", [("7", "1,2021-09-01 00:00:01"), ("x", "2,2021-09-01 00:00:01"), ("8", "")])
    q = decode.start_decode(_stream(spark, topic_dir), f"{scratch}/out", f"{scratch}/ckpt", available_now=True)
    q.awaitTermination()
    rows = decode.read_decoded(spark, f"{scratch}/out").orderBy("offset").collect()
    assert [(r.offset, r.user_id, r.shop_id) for r in rows] == [(0, 7, 1), (1, None, 2)]
    bad = decode.read_refused(spark, f"{scratch}/out").select("offset", "value", "reason").collect()
    assert [tuple(r) for r in bad] == [(2, "", "field_count")]


@pytest.mark.parametrize("user_id, shop_id, ts, value", [
    (1, 2, None, "2,"), (None, None, None, ","),
])
def test_publish_fills_missing_fields_with_empty_text(spark, user_id, shop_id, ts, value):
    df = spark.createDataFrame([(user_id, shop_id, ts)], "user_id bigint, shop_id bigint, ts timestamp_ntz")
    row = topic.payment_messages(df).first()
    assert row.value == value
    assert row.key == (None if user_id is None else str(user_id))
    assert F is not None


class FileClient:
    """A made-up key-value client for the test: one JSON file per write."""

    def __init__(self, folder):
        self.folder = folder

    def set_many(self, items):
        import json
        import uuid

        with open(f"{self.folder}/{uuid.uuid4().hex}.json", "w", encoding="utf-8") as fh:
            json.dump(items, fh, ensure_ascii=False)

    def close(self):
        pass


def test_client_sink_writes_absolute_totals(spark, scratch):
    import functools
    import json

    from shoplens.streaming.client_sink import ClientSink

    sink = ClientSink(functools.partial(FileClient, scratch), chunk=2)
    changed = spark.createDataFrame([("jiaoyi+1", 3), ("交易+北京", 4), ("jiaoyi+2", 1)], "key string, value bigint")
    sink.upsert(changed, 0)
    sink.upsert(changed, 0)
    merged = {}
    for path in glob.glob(f"{scratch}/*.json"):
        with open(path, encoding="utf-8") as fh:
            merged.update(json.load(fh))
    assert merged == {"jiaoyi+1": 3, "交易+北京": 4, "jiaoyi+2": 1}


def test_a_new_checkpoint_replaces_the_totals_of_the_old_one(spark, scratch):
    topic_dir = f"{scratch}/topic"
    store = KeyedStore(f"{scratch}/store", ["shop_id"], counters.SHOP_COUNT_SCHEMA)

    def run(checkpoint):
        counts = counters.shop_counts(topic.decode_messages(_stream(spark, topic_dir)))
        counters.start_upserts(counts, store, f"{scratch}/{checkpoint}", available_now=True).awaitTermination()
        return {r.shop_id: r.payments for r in store.read(spark).collect()}

    for i in range(3):
        _write_messages(spark, topic_dir, f"a{i}", [("7", "1,2021-09-01 00:00:01")], first_offset=i)
        assert run("first") == {1: i + 1}
    _write_messages(spark, topic_dir, "b", [("8", "1,2021-09-01 00:00:02")], first_offset=3)
    assert run("second") == {1: 4}  # its batch 0 comes after batch 2 of the first
    assert run("second") == {1: 4}


def test_store_compaction_keeps_values(spark, scratch):
    store = KeyedStore(f"{scratch}/store", ["key"], counters.COUNTER_SCHEMA, compact_every=2)
    store.seed(spark.createDataFrame([("old", 7, None)], "key string, value bigint, updated_at timestamp_ntz"))
    batches = [[("a", 1)], [("a", 2), ("b", 1)], [("b", 5)], [("c", 1)], [("a", 9)]]
    for batch_id, rows in enumerate(batches):
        store.upsert(spark.createDataFrame(rows, "key string, value bigint"), batch_id)
    assert os.path.isdir(f"{scratch}/store/_compacted/batch_id=2")
    assert os.path.isdir(f"{scratch}/store/_compacted/batch_id=4")
    store.upsert(spark.createDataFrame([("a", 9)], "key string, value bigint"), 4)  # a replay
    store.compact(spark, 4)
    got = {r.key: r.value for r in store.read(spark).collect()}
    assert got == {"old": 7, "a": 9, "b": 5, "c": 1}


def test_store_reads_list_no_batches_before_the_snapshot(spark, scratch):
    store = KeyedStore(f"{scratch}/store", ["key"], counters.COUNTER_SCHEMA, compact_every=2)
    for batch_id in range(6):
        store.upsert(spark.createDataFrame([("a", batch_id), (f"k{batch_id}", 1)], "key string, value bigint"), batch_id)
    files = store.read(spark).inputFiles()
    assert {f.rpartition("batch_id=")[2].partition("/")[0] for f in files} == {"4", "5"}
    # Folders before the snapshot can go, as an operator may decide: no read looks at them.
    for old in ("start", "2"):
        os.rename(f"{scratch}/store/after={old}", f"{scratch}/gone-{old}")
    assert {r.key: r.value for r in store.read(spark).collect()} == {"a": 5, **{f"k{i}": 1 for i in range(6)}}


def test_the_topic_is_read_by_one_query(spark, scratch):
    _write_messages(spark, f"{scratch}/topic", "a", [("1", "7,2021-09-01 00:00:01"), ("1", "bad")])
    queries, _ = counters.run_payment_counters(_stream(spark, f"{scratch}/topic"), hand_data.shops(spark), f"{scratch}/state", available_now=True)
    for q in queries:
        q.awaitTermination()
    sources = [s.description for q in queries for s in q.lastProgress.sources]
    assert [f"{scratch}/topic" in s for s in sources] == [True, False]


def _forget_last_commit(checkpoint):
    """Lose the commit of a stream's last batch, as a crash after the write would."""
    last = max(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(last)
    if os.path.exists(f"{os.path.dirname(last)}/.{os.path.basename(last)}.crc"):
        os.remove(f"{os.path.dirname(last)}/.{os.path.basename(last)}.crc")


def test_landed_payments_are_in_the_warehouse_once(spark, scratch):
    payments = Warehouse(spark, f"{scratch}/warehouse").tables["payments"]

    def run():
        for q in run_landing(_stream(spark, f"{scratch}/topic"), payments, f"{scratch}/state", available_now=True):
            q.awaitTermination()
        return sorted(((r.user_id, r.shop_id, str(r.ts)) for r in payments.read().collect()), key=repr)

    # Made-up messages: a replay, a late payment and a malformed one.
    _write_messages(spark, f"{scratch}/topic", "a", [("1", "7,2021-09-01 00:00:01")] * 2 + [("2", "x")])
    first = run()
    assert first == [(1, 7, "2021-09-01 00:00:01")] * 2
    _write_messages(spark, f"{scratch}/topic", "b", [(None, "8,2021-08-01 00:00:02")], first_offset=3)
    assert run() == [*first, (None, 8, "2021-08-01 00:00:02")]
    _forget_last_commit(f"{scratch}/state/checkpoints/landing")
    assert run() == [*first, (None, 8, "2021-08-01 00:00:02")]
    assert [r.offset for r in decode.read_refused(spark, f"{scratch}/state/messages").collect()] == [2]


def test_decode_resumes_after_a_stop(spark, scratch):
    topic_dir = f"{scratch}/topic"
    args = (f"{scratch}/out", f"{scratch}/ckpt")
    _write_messages(spark, topic_dir, "a", [("7", "1,2021-09-01 00:00:01")] * 2)
    decode.start_decode(_stream(spark, topic_dir), *args, available_now=True).awaitTermination()
    _write_messages(spark, topic_dir, "b", [("8", "2,2021-09-01 00:00:02")], first_offset=2)
    decode.start_decode(_stream(spark, topic_dir), *args, available_now=True).awaitTermination()
    rows = decode.read_decoded(spark, args[0]).orderBy("offset").collect()
    assert [(r.offset, r.shop_id) for r in rows] == [(0, 1), (1, 1), (2, 2)]  # each message once


def test_hours_beside_their_usual_level_after_a_restart(spark, scratch):
    day = dt.date(2021, 9, 1)
    usual = ["1,7,2021-08-25 10:59:59"] * 3 + ["1,7,2021-08-04 10:00:00", "1,8,2021-08-18 23:00:00", "1,7,2021-08-26 10:00:00", "1,7,2021-07-28 10:00:00"]
    payments = parse_event_lines(hand_data.lines(spark, usual)).rows.select("user_id", "shop_id", "ts")

    def run():
        queries, store = hourly.run_hour_counts(_stream(spark, f"{scratch}/topic"), day, f"{scratch}/state", available_now=True)
        for q in queries:
            q.awaitTermination()
        rows = hourly.beside_usual(store.read(spark, with_updated_at=False), payments, day).collect()
        return sorted((r.shop_id, r.hour.hour, r.payments, r.usual) for r in rows if r.hour.date() == day)

    _write_messages(spark, f"{scratch}/topic", "a", [("1", "7,2021-09-01 10:00:00"), ("1", "7,2021-08-31 23:59:59"), ("1", "x7,2021-09-01 10:00:00")])
    assert run() == [(7, 10, 1, 1.0), (8, 23, 0, 0.25)]
    _write_messages(spark, f"{scratch}/topic", "b", [(None, "7,2021-09-01 10:30:00"), ("1", "9,2021-09-01 00:00:00")], first_offset=3)
    assert run() == run() == [(7, 10, 2, 1.0), (8, 23, 0, 0.25), (9, 0, 1, 0.0)]
    assert [(r.offset, r.value) for r in decode.read_refused(spark, f"{scratch}/state/messages").collect()] == [(2, "x7,2021-09-01 10:00:00")]


def test_large_snapshots_are_bucketed_and_reused(spark, scratch):
    shops = hand_data.shops(spark)
    snapshot = counters.shop_snapshot(shops, f"{scratch}/snapshot")
    assert counters.shop_snapshot(shops.limit(1), f"{scratch}/snapshot") == snapshot  # taken once
    first = counters.lookup_side(spark, snapshot, max_broadcast_rows=0)
    again = counters.lookup_side(spark, snapshot, max_broadcast_rows=0)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = hand_data.payments(spark).join(first, "shop_id", "left")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "Bucketed: true" in plan
    assert sorted(first.collect()) == sorted(again.collect()) == sorted(
        shops.select("shop_id", "city_name").collect()
    )


@settings(max_examples=4, deadline=None)
@given(cuts=st.lists(st.integers(1, 11), min_size=0, max_size=4, unique=True))
def test_any_split_into_batches_gives_batch_totals(spark, cuts):
    import tempfile

    scratch = tempfile.mkdtemp(prefix="shoplens-split-")
    shops = hand_data.shops(spark)
    rows = [(m.key, m.value) for m in topic.payment_messages(hand_data.payments(spark)).collect()]
    # Extra messages made up for the test: one more for shop 4, one malformed, one unknown shop.
    rows += [("9", "4,2016-01-04 08:00:00"), ("9", "x,2016-01-04 08:00:00"), ("9", "99,2016-01-05 08:00:00")]
    bounds = [0, *sorted(c for c in cuts if c < len(rows)), len(rows)]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        if hi > lo:
            _write_messages(spark, f"{scratch}/topic", f"part{i:02d}", rows[lo:hi], first_offset=lo)
    got = _run(spark, f"{scratch}/topic", f"{scratch}/state", shops)
    assert got == {
        "jiaoyi+1": 3, "jiaoyi+2": 1, "jiaoyi+4": 2, "jiaoyi+5": 1, "jiaoyi+99": 2,
        "交易+北京": 4, "交易+上海": 3, "交易+未知": 2,
    }


def test_a_half_written_snapshot_is_not_trusted(spark, scratch):
    shops = hand_data.shops(spark)
    # A start that died after writing data but before recording it.
    shops.limit(2).select("shop_id", "city_name").write.parquet(f"{scratch}/snapshot/v=dead")
    folder = counters.shop_snapshot(shops, f"{scratch}/snapshot")
    assert not folder.endswith("v=dead")
    assert spark.read.parquet(folder).count() == 6


def test_an_unrecorded_compaction_is_not_read(spark, scratch):
    store = KeyedStore(f"{scratch}/store", ["key"], counters.COUNTER_SCHEMA, compact_every=None)
    store.upsert(spark.createDataFrame([("a", 1), ("b", 2)], "key string, value bigint"), 0)
    store.upsert(spark.createDataFrame([("a", 3)], "key string, value bigint"), 1)
    # A compaction that died after writing part of its rows, before recording itself.
    spark.createDataFrame([("a", 3, None)], "key string, value bigint, updated_at timestamp_ntz").write.parquet(
        f"{scratch}/store/_compacted/batch_id=1"
    )
    assert {r.key: r.value for r in store.read(spark).collect()} == {"a": 3, "b": 2}
    store.compact(spark, 1)
    assert {r.key: r.value for r in store.read(spark).collect()} == {"a": 3, "b": 2}


def test_counter_store_upsert_replaces_produced_keys_and_keeps_the_rest(spark):
    from shoplens.plans import live
    from shoplens.sources import tables
    from tests.conftest import DATA_ROOT

    odd = str(DATA_ROOT / "odd")
    produced = {r.key: r.value for r in live.stream_payment_counters(spark, odd).collect()}
    before = {r.key: (r.value, r.updated_at) for r in tables.read_table(spark, odd, "counter_store").collect()}
    after = {r.key: (r.value, r.updated_at) for r in live.counter_store_upsert(spark, odd).collect()}
    assert set(after) == set(before) | set(produced)
    for key, (value, updated_at) in after.items():
        if key in produced:
            assert value == produced[key]
            assert updated_at is not None
        else:
            assert (value, updated_at) == before[key]
