"""Audited releases of the report tables, and the job over landed files."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from loglens import queries as q
from loglens import workspace
from loglens.operators import reports
from loglens.plans import publish, release
from loglens.sources import read_jsonl_lines, read_jsonl_positions, tables
from tests import linecheck
from tests.oracle import spark_rows


def rows_of(df):
    return sorted(map(repr, spark_rows(df)[1]))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_checks_equal_a_plain_count(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    lines = [r.line for r in tables.access_lines(spark, tables_dir).select("line").collect()]
    accepted = [linecheck.first_object(line) for line in lines if linecheck.classify(line) == "accepted"]
    errors = sum(o["status"] >= 500 for o in accepted)
    users = len({linecheck.text_of(o.get("user_id")) for o in accepted})
    expected = {"lines": len(lines), "top_users_rows": min(users, 1000), "percentile_order": 0}
    for table in ("endpoint_stats", "error_timeline", "service_health"):
        expected |= {f"{table}_requests": len(accepted), f"{table}_errors": errors}
    checks = q.audit_log_reports(spark, tables_dir)
    assert checks.columns == ["check_name", "expected", "actual", "passed"]
    assert {tuple(r) for r in checks.collect()} == {(name, n, n, True) for name, n in expected.items()}


def test_only_a_build_that_passes_is_released(spark, sf001):
    out = workspace.new_folder(spark, "test-release")
    lines = tables.access_lines(spark, sf001)
    assert release.released_table(spark, out, "top_users") is None
    first = lines.where("line_no % 2 = 0")
    assert all(r.passed for r in release.audit_and_release(spark, first, out).collect())
    released = {name: rows_of(release.released_table(spark, out, name)) for name in publish.REPORT_TABLES}

    def without_a_row(accepted):
        built = publish.report_tables(accepted)
        worst = built["error_timeline"].agg(F.max("requests")).first()[0]
        return {**built, "error_timeline": built["error_timeline"].where(F.col("requests") < worst)}

    failed = release.audit_and_release(spark, lines, out, without_a_row)
    assert {r.check_name for r in failed.collect() if not r.passed} >= {"error_timeline_requests"}
    assert {name: rows_of(release.released_table(spark, out, name)) for name in publish.REPORT_TABLES} == released

    release.audit_and_release(spark, lines, out)
    accepted = q.accepted_requests(spark, sf001)
    assert rows_of(release.released_table(spark, out, "service_health")) == rows_of(reports.service_health(accepted))


def test_percentiles_out_of_order_fail_the_audit(spark, sf001):
    out = workspace.new_folder(spark, "test-release")

    def swapped(accepted):
        built = publish.report_tables(accepted)
        return {**built, "endpoint_stats": built["endpoint_stats"].withColumn("p50_ms", F.lit(float("nan")))}

    checks = {r.check_name: r for r in release.audit_and_release(spark, tables.access_lines(spark, sf001), out, swapped).collect()}
    assert [name for name, r in checks.items() if not r.passed] == ["percentile_order"]
    assert release.released_table(spark, out, "endpoint_stats") is None


def test_no_lines_pass_with_empty_tables(spark, sf001):
    out = workspace.new_folder(spark, "test-release")
    checks = release.audit_and_release(spark, tables.access_lines(spark, sf001).where("false"), out).collect()
    assert len(checks) == 9 and all(r.passed and r.expected == 0 for r in checks)


@pytest.fixture
def landed(tmp_path):
    """Made-up log files: nested folders, gzip, carriage returns inside and at the end of lines, blank lines, no last line feed."""
    good = '{"ts":"2026-06-01T00:00:00Z","status":200,"service":"é"}'
    texts = {
        "raw/a b/2026-06-01/one.jsonl": "".join(f"{good}\n\n{{cut {i}\n" for i in range(400)),
        "raw/two+2.jsonl": f"{good}\r\n\r\nlone\rreturn\r\n\n{good}\n{{no end",
        "raw/three.jsonl.gz": "".join(f"[{i}]\n{good}\n" for i in range(300)),
        "raw/empty.jsonl": "",
    }
    for name, text in texts.items():
        path = tmp_path / "landed" / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_bytes(gzip.compress(text.encode()) if name.endswith(".gz") else text.encode())
    lines = [(name, i, line) for name, text in texts.items() for i, line in enumerate(text.split("\n")[: len(text.split("\n")) - (not text or text.endswith("\n"))], 1)]
    return str(tmp_path / "landed"), lines


@pytest.mark.parametrize("split_bytes", [300, 7001, 128 << 20])
def test_files_are_read_alike_however_they_are_split(spark, landed, split_bytes):
    folder, lines = landed
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        found = read_jsonl_lines(spark, folder)
        assert sorted(tuple(r) for r in found.collect()) == sorted(lines)
        out = workspace.new_folder(spark, "test-files")
        summary = publish.publish_log_reports(spark, read_jsonl_positions(spark, folder), out).first()
        quarantine = spark.read.parquet(f"{out}/quarantined_lines").select("shard", "line_no", "raw_line", "reason").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    reasons = [(*line, linecheck.classify(line[2])) for line in lines]
    assert sorted(map(tuple, quarantine)) == sorted(r for r in reasons if r[3] not in ("accepted", "blank"))
    assert summary.physical_lines == len(lines) and summary.rows_parsed == sum(r[3] == "accepted" for r in reasons)
