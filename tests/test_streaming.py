"""Streaming jobs: same answer as their SQL statements, whatever the arrival order and restarts."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_for
from racefold.sources.tables import read
from racefold.streaming import change_feed as cf
from racefold.streaming import load_state as ls


@pytest.mark.parametrize("which", ["base_small", "base_odd"])
def test_load_state_stream_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(ls.streaming_load_state_job(spark, base), duck_for(base), ls.STREAMING_LOAD_STATE_SQL)


@pytest.mark.parametrize("which", ["base_small", "base_odd"])
def test_change_feed_stream_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(cf.streaming_change_feed_job(spark, base), duck_for(base), cf.STREAMING_CHANGE_FEED_SQL)


@pytest.mark.parametrize("slice_seconds", [1, 600, 86400 * 400])
def test_change_feed_slices_do_not_change_the_answer(spark, base_small, slice_seconds):
    pts = cf.catalogue_points(read(spark, base_small, "raw_payload"))
    assert_same(cf.changes_from_points(pts, slice_seconds), duck_for(base_small), cf.STREAMING_CHANGE_FEED_SQL)


def _scrambled_files(spark, base, folder, parts=6):
    """Write the payloads as several files whose order does not follow fetch time."""
    raw = read(spark, base, "raw_payload")
    bucket = F.pmod(F.xxhash64("source_event_id", "fetched_at", "body"), F.lit(parts))
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i}.parquet")
        raw.filter(bucket == i).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _stage(spark, src_paths, dest):
    for p in src_paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(dest)


def test_streams_survive_a_restart(spark, base_small, tmp_path):
    parts = _scrambled_files(spark, base_small, str(tmp_path / "parts"))
    incoming = str(tmp_path / "incoming")
    _stage(spark, parts[:3], incoming)

    gate_root, feed_root = str(tmp_path / "gate"), str(tmp_path / "feed")
    for _ in range(2):
        # first run sees half the files; the second resumes from the checkpoints after the rest arrive
        q1 = ls.run_load_state_stream(spark, incoming, f"{gate_root}/snap", f"{gate_root}/ckpt", max_files=1)
        q2 = cf.run_points_stream(spark, incoming, f"{feed_root}/points", f"{feed_root}/ckpt", max_files=1)
        q1.awaitTermination()
        q2.awaitTermination()
        if parts:
            # compact the log between the two runs; reads then start from the base
            assert ls.compact_log(spark, f"{gate_root}/snap") is not None
        _stage(spark, parts[3:], incoming)
        parts = []

    con = duck_for(base_small)
    state = ls.load_state(ls.stored_state(read(spark, base_small, "source_record")),
                          ls.latest_snapshot(spark, f"{gate_root}/snap"))
    assert_same(state, con, ls.STREAMING_LOAD_STATE_SQL)
    feed = cf.changes_from_points(spark.read.parquet(f"{feed_root}/points"))
    assert_same(feed, con, cf.STREAMING_CHANGE_FEED_SQL)
    assert len(ls.committed_batches(spark, f"{gate_root}/snap")) >= 2


def _item(stock, final=None, regular=None, product=1):
    """A made-up catalogue payload for the test."""
    price = {"minimum_price": {"final_price": {"value": final}, "regular_price": {"value": regular}}}
    return json.dumps({"item": {"event_product": product, "stock_status": stock, "price_range": price}})


def test_change_feed_odd_rows(spark):
    t = dt.datetime(2026, 5, 1, 12, 0, 0)
    h = dt.timedelta(hours=1)
    rows = [
        # listing a: late row between two others, an exact repeat, equal times with different bodies
        ("catalogrun", "a", t, _item("IN_STOCK", 100)),
        ("catalogrun", "a", t + 3 * h, _item("IN_STOCK", 120)),
        ("catalogrun", "a", t + 3 * h, _item("IN_STOCK", 120)),
        ("catalogrun", "a", t + 2 * h, _item("OUT_OF_STOCK", 100)),
        ("catalogrun", "a", t + 4 * h, _item("OUT_OF_STOCK", 0, 90)),
        ("catalogrun", "a", t + 4 * h, _item("IN_STOCK", None, 95)),
        # listing b: null price in the middle breaks the price comparison; a non-product is skipped
        ("catalogrun", "b", t, _item("IN_STOCK", 50)),
        ("catalogrun", "b", t + h, _item("IN_STOCK", 0)),
        ("catalogrun", "b", t + 2 * h, _item("IN_STOCK", 70)),
        ("catalogrun", "b", t + 30 * h, _item("OUT_OF_STOCK", 70, product=0)),
        # malformed and other sources are skipped
        ("catalogrun", "c", t, "{not json"),
        ("shoprace", "a", t + 5 * h, _item("OUT_OF_STOCK", 1)),
    ]
    df = spark.createDataFrame(rows, "source string, source_event_id string, fetched_at timestamp, body string")
    got = sorted(tuple(r) for r in cf.changes_from_points(cf.catalogue_points(df), 3600).collect())
    # order of listing a: t(open,100) t+2h(sold_out,100) t+3h(open,120) t+4h body-ordered:
    # '..."IN_STOCK"...' < '..."OUT_OF_STOCK"...' so (open,95) then (sold_out,90)
    want = sorted([
        ("a", "registration_status", "open", "sold_out", t + 2 * h),
        ("a", "registration_status", "sold_out", "open", t + 3 * h),
        ("a", "price", "100.00", "120.00", t + 3 * h),
        ("a", "price", "120.00", "95.00", t + 4 * h),
        ("a", "registration_status", "open", "sold_out", t + 4 * h),
        ("a", "price", "95.00", "90.00", t + 4 * h),
    ])
    assert got == want
