"""Jobs that publish files: the batch report job, sinks, partitioned publishing, upserts
and incremental ingest."""

from __future__ import annotations

import glob
import os

import pytest

from pyspark.sql import functions as F

from loglens import queries as q
from loglens import workspace
from loglens.operators import ingest, reports
from loglens.functions.times import utc_date
from loglens.plans import hourly, incremental, publish
from loglens.sinks.jsonl import write_sharded_jsonl
from loglens.sources import tables
from loglens.sources.jsonl import read_jsonl_lines, read_jsonl_requests
from tests.oracle import assert_same_rows, spark_rows


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _same(a, b):
    ca, ra = spark_rows(a)
    cb, rb = spark_rows(b)
    assert ca == cb
    assert sorted(map(repr, ra)) == sorted(map(repr, rb))


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_publish_log_reports_tables(spark, request, folder):
    sf01 = request.getfixturevalue(folder)
    out = workspace.new_folder(spark, "test-publish")
    lines = tables.access_lines(spark, sf01)
    summary = publish.publish_log_reports(spark, lines, out).first()
    acct = q.row_accounting(spark, sf01).first()
    for c in ("physical_lines", "rows_parsed", "rows_rejected", "blank_lines", "unaccounted", "reject_rate_pct"):
        assert summary[c] == acct[c]
    accepted = q.accepted_requests(spark, sf01)
    expected = {
        "endpoint_stats": reports.endpoint_stats(accepted),
        "error_timeline": reports.error_timeline(accepted),
        "service_health": reports.service_health(accepted),
        "top_users": reports.top_users(accepted),
    }
    for name, df in expected.items():
        written = spark.read.parquet(f"{out}/{name}")
        _same(written, df)
        assert summary[f"{name}_rows"] == written.count()
    _same(spark.read.parquet(f"{out}/quarantined_lines"), q.quarantined_lines(spark, sf01))
    # A second run replaces every output instead of appending.
    again = publish.publish_log_reports(spark, lines, out).first()
    assert again == summary
    assert spark.read.parquet(f"{out}/top_users").count() == summary.top_users_rows


def test_stopped_run_is_redone_whole(spark, sf001):
    out = workspace.new_folder(spark, "test-resume")
    lines = tables.access_lines(spark, sf001)
    assert publish.publish_log_reports(spark, lines, out, stop_after="error_timeline") is None
    assert not os.path.exists(_local(f"{out}/run_summary"))
    summary = publish.publish_log_reports(spark, lines, out).first()
    published = spark.read.json(f"{out}/run_summary").first()
    assert published.recovered_partial_run is True
    clean = workspace.new_folder(spark, "test-clean")
    assert publish.publish_log_reports(spark, lines, clean).first() == summary
    for name in publish.REPORT_TABLES + ("quarantined_lines",):
        _same(spark.read.parquet(f"{out}/{name}"), spark.read.parquet(f"{clean}/{name}"))


def test_write_report_parquet_replaces(spark, sf01):
    assert_same_rows(q.write_report_parquet(spark, sf01), sf01, reports.ERROR_TIMELINE_HOURLY_SQL)


def test_run_summary_round_trip(spark, sf01):
    got = q.write_run_summary(spark, sf01).first()
    assert got == q.row_accounting(spark, sf01).first()


def test_sharded_jsonl_round_trip(spark, sf01, odd_dir):
    for d in (sf01, odd_dir):
        events = tables.request_events(spark, d)
        for codec, suffix in (("gzip", ".txt.gz"), ("none", ".txt")):
            out = workspace.new_folder(spark, "test-jsonl")
            write_sharded_jsonl(events, out, shards=8, compression=codec)
            files = glob.glob(os.path.join(_local(out), "part-*"))
            assert len(files) == 8 and all(f.endswith(suffix) for f in files)
            back = read_jsonl_requests(spark, out)
            assert_same_rows(back, d, "SELECT * FROM request_events")
            lines = read_jsonl_lines(spark, out)
            assert lines.count() == events.count()
            assert lines.where(F.col("line").contains('":null')).count() == 0


def test_small_partitions_fill_all_json_files_alike(spark):
    rows = spark.range(0, 24, 1, 24).select(F.col("id"), F.lit("é\n").alias("text"))
    out = workspace.new_folder(spark, "test-jsonl")
    write_sharded_jsonl(rows, out, shards=8)
    files = [open(f, encoding="utf-8").read().splitlines() for f in glob.glob(os.path.join(_local(out), "part-*"))]
    assert [len(lines) for lines in files] == [3] * 8
    assert sorted(line for lines in files for line in lines) == sorted(f'{{"id":{i},"text":"é\\n"}}' for i in range(24))


def test_hourly_partitions_republish_one_date(spark, sf01):
    got = q.publish_hourly_partitions(spark, sf01)
    assert_same_rows(got, sf01, hourly.HOURLY_PARTITIONS_SQL)
    out = workspace.new_folder(spark, "test-hourly")
    events = tables.request_events(spark, sf01)
    hourly.publish_hourly_partitions(events, out)
    before = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(_local(out), "event_date=*", "*.parquet"))}
    day = "2026-06-02"
    hourly.publish_hourly_partitions(events.where(utc_date("ts") == F.lit(day).cast("date")), out)
    after = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(_local(out), "event_date=*", "*.parquet"))}
    untouched = {p for p in before if f"event_date={day}" not in p}
    assert untouched and all(after.get(p) == before[p] for p in untouched)
    assert not any(f"event_date={day}" in p for p in set(before) & set(after))
    assert_same_rows(hourly.read_hourly_partitions(spark, out), sf01, hourly.HOURLY_PARTITIONS_SQL)


def test_merge_is_an_idempotent_upsert(spark, sf01, odd_dir):
    for d in (sf01, odd_dir):
        assert_same_rows(q.merge_hourly_endpoint_counts(spark, d), d, hourly.HOURLY_ENDPOINT_COUNTS_SQL)
    out = workspace.new_folder(spark, "test-merge")
    events = tables.request_events(spark, sf01)
    assert hourly.merge_hourly_counts(spark, out, events, "all") is True
    assert hourly.merge_hourly_counts(spark, out, events, "all") is False
    assert hourly.current_version(spark, out) == 0


def test_incremental_ingest_matches_one_pass(spark, sf01):
    _same(q.incremental_line_ingest(spark, sf01), q.accepted_requests(spark, sf01))
    state = workspace.new_folder(spark, "test-incremental")
    lines = tables.access_lines(spark, sf01)
    assert incremental.ingest_new_shards(spark, lines, state) == 4
    assert incremental.ingest_new_shards(spark, lines, state) == 0
    _same(incremental.committed_rows(spark, state, "quarantine"), q.quarantined_lines(spark, sf01))


def test_stopped_incremental_run_is_redone(spark, sf01):
    """A run that wrote its rows but not its commit is redone without duplicates."""
    state = workspace.new_folder(spark, "test-incremental-stop")
    lines = tables.access_lines(spark, sf01)
    first = lines.where(F.col("shard").endswith("00000.jsonl"))
    incremental.ingest_new_shards(spark, first, state)
    # Leave a second batch half-done: its accepted rows are written but never committed.
    partial = ingest.accepted_records(ingest.classify(lines)).withColumn("batch", F.lit(1))
    partial.write.mode("append").partitionBy("batch").parquet(f"{state}/accepted")
    first_only = ingest.accepted_records(ingest.classify(first)).count()
    assert incremental.committed_rows(spark, state).count() == first_only
    incremental.ingest_new_shards(spark, lines, state)
    _same(incremental.committed_rows(spark, state), q.accepted_requests(spark, sf01))


def test_job_over_files_numbers_quarantine_from_positions(spark):
    """Reading files by position gives the same outputs as reading numbered lines."""
    from loglens.plans import corpus
    from loglens.sources.jsonl import read_jsonl_positions

    root = workspace.new_folder(spark, "test-files")
    # A made-up corpus with a raised share of broken lines.
    corpus.synthesize_log_corpus(spark, 20000, f"{root}/raw", shards=3, malformed_rate=0.05)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")  # several splits per file
    try:
        by_pos = publish.publish_log_reports(spark, read_jsonl_positions(spark, f"{root}/raw"), f"{root}/a").first()
        by_no = publish.publish_log_reports(spark, read_jsonl_lines(spark, f"{root}/raw"), f"{root}/b").first()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert by_pos == by_no
    assert by_pos.physical_lines == 20000
    _same(spark.read.parquet(f"{root}/a/quarantined_lines"), spark.read.parquet(f"{root}/b/quarantined_lines"))
    lines = read_jsonl_lines(spark, f"{root}/raw")
    _same(spark.read.parquet(f"{root}/a/quarantined_lines"), ingest.quarantined_records(ingest.classify(lines)))


def test_repeated_run_over_the_same_input_changes_no_file(spark, sf001):
    out = workspace.new_folder(spark, "test-repeat")
    lines = tables.access_lines(spark, sf001)

    def files():
        return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{_local(out)}/**", recursive=True)}

    first = publish.publish_log_reports(spark, lines, out, input_id="day-1").first()
    before = files()
    assert publish.publish_log_reports(spark, lines, out, input_id="day-1").first() == first
    assert files() == before
    assert publish.publish_log_reports(spark, lines, out, input_id="day-1", top_k=3).first().top_users_rows == 3
