"""Streaming jobs: batches arriving over two runs from one checkpoint give the whole-table answer."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetlens.plans import risk
from fleetlens.sources.tables import read_table
from fleetlens.streaming import feed, feed_sql
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import tables


def _split_feed(spark, base, folder):
    """Write the feed as two arrivals; copies of one observation may fall in different arrivals."""
    geo = read_table(spark, base, "geolocation").withColumn("_r", F.rand(seed=7))
    first = geo.filter(F.col("_r") < 0.5).drop("_r")
    second = geo.filter(F.col("_r") >= 0.5).drop("_r")
    # The second arrival is written in reverse sequence order, so late rows come after later ones.
    return first.repartition(3), second.orderBy(F.col("event_seq").desc()).coalesce(2), folder


def _run_twice(spark, scratch, start):
    base = tables("odd")
    first, second, source = _split_feed(spark, base, os.path.join(scratch, "feed"))
    first.write.parquet(source)
    out1 = start(feed.read_feed(spark, source, max_files_per_trigger=1))
    second.write.mode("append").parquet(source)
    out2 = start(feed.read_feed(spark, source, max_files_per_trigger=1))
    return base, out1, out2


def test_ingest_dedups_across_batches_and_restarts(spark, scratch_dir):
    ckpt = os.path.join(scratch_dir, "ckpt")

    def start(stream):
        return feed.ingest(spark, stream, f"{scratch_dir}/obs", f"{scratch_dir}/bad", ckpt)

    base, _, result = _run_twice(spark, scratch_dir, start)
    _, expected = duckdb_rows(base, feed_sql.GEOLOCATION_STREAM_INGEST_SQL)
    assert_same_rows([tuple(r) for r in result.observations.collect()], expected, "observations")
    _, bad = duckdb_rows(base, feed_sql.GEOLOCATION_QUARANTINE_SQL)
    assert_same_rows([tuple(r) for r in result.quarantine.collect()], bad, "quarantine")


def test_running_driver_risk_counts_copies_once(spark, scratch_dir):
    ckpt = os.path.join(scratch_dir, "ckpt")

    def start(stream):
        return feed.running_driver_risk(spark, stream, f"{scratch_dir}/state", ckpt)

    base, _, result = _run_twice(spark, scratch_dir, start)
    _, expected = duckdb_rows(base, feed_sql.STREAMING_DRIVER_RISK_SQL)
    assert_same_rows([tuple(r) for r in result.collect()], expected, "driver risk")


def test_running_last_location_ignores_late_rows(spark, scratch_dir):
    ckpt = os.path.join(scratch_dir, "ckpt")

    def start(stream):
        return feed.running_last_location(spark, stream, f"{scratch_dir}/state", ckpt)

    base, _, result = _run_twice(spark, scratch_dir, start)
    batch = risk.last_location(read_table(spark, base, "geolocation"))
    assert_same_rows([tuple(r) for r in result.collect()], [tuple(r) for r in batch.collect()], "last location")


def test_rerun_without_new_files_changes_nothing(spark, scratch_dir):
    ckpt = os.path.join(scratch_dir, "ckpt")
    source = os.path.join(scratch_dir, "feed")
    read_table(spark, tables("sf0.001"), "geolocation").repartition(2).write.parquet(source)
    first = feed.running_driver_risk(spark, feed.read_feed(spark, source), f"{scratch_dir}/state", ckpt).collect()
    again = feed.running_driver_risk(spark, feed.read_feed(spark, source), f"{scratch_dir}/state", ckpt).collect()
    assert sorted(first) == sorted(again)


def test_streams_keep_state_in_rocksdb_and_leave_the_session_alone(spark, scratch_dir):
    before = spark.conf.get(feed.STATE_STORE_KEY, None)
    source = feed.feed_source(spark, tables("sf0.001"))
    feed.running_driver_risk(spark, source, f"{scratch_dir}/state", f"{scratch_dir}/checkpoint")
    assert spark.conf.get(feed.STATE_STORE_KEY, None) == before
    with open(f"{scratch_dir}/checkpoint/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()


def test_state_is_read_from_the_latest_snapshot_on(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(feed, "SNAPSHOT_EVERY", 3)
    ckpt, state = os.path.join(scratch_dir, "ckpt"), f"{scratch_dir}/state"
    base, _, result = _run_twice(spark, scratch_dir, lambda stream: feed.running_driver_risk(spark, stream, state, ckpt))
    _, expected = duckdb_rows(base, feed_sql.STREAMING_DRIVER_RISK_SQL)
    assert_same_rows([tuple(r) for r in result.collect()], expected, "driver risk")
    # Five files came as five batches; the snapshot before batch 3 stands for the first three.
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "(batch#" in plan and ">= 3)" in plan and os.path.exists(f"{state}/snapshots/before=3")
    # A snapshot whose batch never reached the log is not trusted.
    spark.createDataFrame([("A7", -1)], feed.DRIVER_RISK_STATE).write.parquet(f"{state}/snapshots/before=9")
    again = feed.current_state(spark, state, feed.DRIVER_RISK_STATE)
    assert_same_rows([tuple(r) for r in again.collect()], expected, "driver risk")
