"""Physical-plan properties that keep the queries cheap at scale, and report invariants."""

from __future__ import annotations

import math
import re

from loglens import queries as q
from loglens.operators import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_report_scans_are_pruned_and_filtered(spark, sf01):
    plan = _plan(q.endpoint_stats(spark, sf01))
    assert "PushedFilters: [IsNotNull(ts), IsNotNull(status)]" in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "user_agent" not in schema and "received_at" not in schema and "region" not in schema


def test_reports_run_without_python(spark, sf01):
    for query in (q.endpoint_stats, q.error_timeline, q.service_health, q.top_users, q.accepted_requests,
                  q.user_sessions, q.route_traffic, q.incident_impact, q.endpoint_stats_exact):
        plan = _plan(query(spark, sf01))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, query.__name__


def test_top_users_is_a_top_k(spark, sf01):
    assert "TakeOrderedAndProject" in _plan(q.top_users(spark, sf01))


def test_slowest_requests_limit_each_task_before_the_shuffle(spark, sf01):
    plan = _plan(q.slowest_requests_per_endpoint(spark, sf01))
    # A partial WindowGroupLimit below the exchange keeps at most k rows per endpoint per task.
    below_exchange = plan.split("Exchange", 1)[1]
    assert "WindowGroupLimit" in below_exchange


def test_catalog_filters_rows_by_broadcast_before_aggregating(spark, sf01):
    plan = _plan(q.route_traffic(spark, sf01))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_declared_incidents_join_by_broadcast(spark, sf01):
    # The requests meet the incidents where they are read; only the counts by incident are joined after a shuffle.
    plan = _plan(q.incident_impact(spark, sf01))
    assert "BroadcastHashJoin [service" in plan
    assert "SortMergeJoin [service" not in plan


def test_one_json_parse_per_line(spark, sf01):
    for query in (q.accepted_requests, q.quarantined_lines, q.row_accounting, q.scan_jsonl_logs):
        assert _optimized(query(spark, sf01)).count("from_json") == 1, query.__name__


def test_heavy_hitters_scan_once(spark, sf01):
    plan = _plan(q.heavy_hitter_users_approx(spark, sf01))
    assert plan.count("FileScan") == 1 and plan.count("MapInPandas") == 1


def test_report_invariants(spark, sf01):
    accepted = q.accepted_requests(spark, sf01)
    parsed = q.row_accounting(spark, sf01).first().rows_parsed
    es = reports.endpoint_stats(accepted).collect()
    et = reports.error_timeline(accepted).collect()
    sh = reports.service_health(accepted).collect()
    for rows in (es, et, sh):
        assert sum(r.requests for r in rows) == parsed
    errors = sum(r.errors for r in es)
    assert errors == sum(r.errors for r in et) == sum(r.server_errors for r in sh)
    for r in es:
        if r.p50_ms is not None:
            ordered = [math.inf if math.isnan(v) else v for v in (r.p50_ms, r.p95_ms, r.p99_ms)]
            assert ordered == sorted(ordered), r  # Spark orders NaN above every number


def test_classification_is_exhaustive(spark, sf01):
    """Every line gets exactly one reason from the fixed list."""
    got = q.classify_lines(spark, sf01)
    assert got.count() == q.count_physical_lines(spark, sf01).first().physical_lines
    reasons = {r.reason for r in got.select("reason").distinct().collect()}
    assert reasons <= {"accepted", "blank", "malformed", "missing_ts", "missing_status", "bad_ts"}
    assert got.groupBy("shard", "line_no").count().where("count > 1").count() == 0


def test_running_sums_match_a_sequential_cumulative_sum(spark):
    import random

    from pyspark.sql import functions as F

    from loglens.operators.prefix import running_sums_from_top

    rnd = random.Random(3)
    # Made-up (key, amount) pairs with distinct keys, spread over several partitions.
    rows = [(i * 7 % 1009, rnd.randint(0, 50)) for i in range(1009)]
    df = spark.createDataFrame(rows, "k int, v long").repartition(5)
    got = {r.k: r.v_running for r in running_sums_from_top(df, "k", ["v"]).collect()}
    acc, want = 0, {}
    for k, v in sorted(rows, key=lambda kv: -kv[0]):
        acc += v
        want[k] = acc
    assert got == want
