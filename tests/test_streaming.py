"""Streaming operators on small made-up files: lateness, append-once windows, restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loglens import workspace
from loglens.schema import REQUEST_SCHEMA
from loglens.streaming import requests as rs
from loglens.streaming import sinks

T0 = dt.datetime(2026, 6, 1, 0, 0, tzinfo=dt.timezone.utc)


def _at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _row(ts_min, received_min, status=200, service="a"):
    # A made-up request row: event time and arrival time in minutes after T0.
    return (_at(ts_min), service, "/x", "GET", status, 10.0, 1, "r1", "u1", "agent", _at(received_min))


def _deliver(spark, folder, rows):
    spark.createDataFrame(rows, REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _minutes(df):
    """(minutes after T0 of the window start, requests, errors), sorted."""
    start = (F.unix_seconds("window_start") - F.lit(int(T0.timestamp()))) / 60
    return sorted(tuple(r) for r in df.select(start.cast("int"), "requests", "errors").collect())


def test_timeline_emits_final_windows_once_and_skips_late_rows(spark):
    src = workspace.new_folder(spark, "test-stream-src")
    out = workspace.new_folder(spark, "test-stream-out")
    ckpt = workspace.new_folder(spark, "test-stream-ckpt")

    def run():
        stream = spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        sinks.run_append(rs.error_timeline_stream(stream), out, ckpt)

    # Minute 0 and 1 traffic, received promptly.
    _deliver(spark, src, [_row(0.2, 0.25), _row(0.8, 0.9, 503), _row(1.5, 1.6)])
    run()
    assert spark.read.parquet(out).count() == 0  # nothing is final yet
    # Later traffic moves the watermark past minutes 0 and 1; one row arrives 15 minutes
    # after its event time and must count nowhere.
    _deliver(spark, src, [_row(14.0, 14.1), _row(1.2, 16.2), _row(14.5, 14.6, 500)])
    _deliver(spark, src, [_row(14.9, 15.0)])
    run()
    got = _minutes(spark.read.parquet(out))
    assert got == [(0, 2, 1), (1, 1, 0)]
    # A restart with nothing new changes nothing; the open minute 14 stays unwritten.
    run()
    assert _minutes(spark.read.parquet(out)) == got


def test_late_rows_side_output(spark):
    src = workspace.new_folder(spark, "test-late-src")
    out = workspace.new_folder(spark, "test-late-out")
    ckpt = workspace.new_folder(spark, "test-late-ckpt")
    _deliver(spark, src, [_row(1.0, 1.1), _row(1.0, 11.5), _row(2.0, 12.0)])
    stream = spark.readStream.schema(REQUEST_SCHEMA).parquet(src)
    sinks.run_append(rs.late_rows(stream), out, ckpt)
    late = spark.read.parquet(out).orderBy("delay_s").collect()
    # Exactly 10 minutes is on time; 10.5 minutes is late.
    assert [round(r.delay_s, 3) for r in late] == [630.0]


def test_running_counts_changelog_keeps_latest(spark):
    src = workspace.new_folder(spark, "test-counts-src")
    out = workspace.new_folder(spark, "test-counts-out")
    ckpt = workspace.new_folder(spark, "test-counts-ckpt")

    def run():
        stream = spark.readStream.schema(REQUEST_SCHEMA).parquet(src)
        sinks.run_changelog(rs.service_health_counts_stream(stream), out, ckpt)

    _deliver(spark, src, [_row(1, 1, 200, "a"), _row(2, 2, 503, "a"), _row(2, 2, 404, None)])
    run()
    _deliver(spark, src, [_row(3, 3, 200, "a"), _row(300, 301, 429, None)])  # no row is late here
    run()
    got = {(r.service, r.region): (r.requests, r.server_errors, r.client_errors)
           for r in sinks.latest_per_key(spark, out, ["service", "region"]).collect()}
    assert got == {("a", "r1"): (3, 1, 0), (None, "r1"): (2, 0, 2)}


def test_long_running_trigger(spark):
    src = workspace.new_folder(spark, "test-live-src")
    out = workspace.new_folder(spark, "test-live-out")
    ckpt = workspace.new_folder(spark, "test-live-ckpt")
    _deliver(spark, src, [_row(0.2, 0.25), _row(0.8, 0.9, 503)])
    _deliver(spark, src, [_row(14.0, 14.1)])
    stream = spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    query = sinks.run_append(rs.error_timeline_stream(stream), out, ckpt, available_now=False, interval="1 second")
    try:
        assert query.isActive
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert _minutes(spark.read.parquet(out)) == [(0, 2, 1)]
