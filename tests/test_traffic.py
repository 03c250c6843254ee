"""Traffic and incident queries against expected-result SQL; approximate ones against exact bounds."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from loglens import queries as q
from loglens.operators import incidents, traffic
from loglens.sources import tables
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (q.status_flags, traffic.STATUS_FLAGS_SQL),
    (q.status_code_breakdown, traffic.STATUS_CODE_BREAKDOWN_SQL),
    (q.agent_traffic, traffic.AGENT_TRAFFIC_SQL),
    (q.distinct_users_per_service, traffic.DISTINCT_USERS_PER_SERVICE_SQL),
    (q.latency_histogram, traffic.LATENCY_HISTOGRAM_SQL),
    (q.late_arrivals, traffic.LATE_ARRIVALS_SQL),
    (q.slowest_requests_per_endpoint, traffic.SLOWEST_REQUESTS_PER_ENDPOINT_SQL),
    (q.deduplicate_requests, traffic.DEDUPLICATE_REQUESTS_SQL),
    (q.key_skew_report, traffic.KEY_SKEW_REPORT_SQL),
    (q.user_sessions, traffic.USER_SESSIONS_SQL),
    (q.route_traffic, traffic.ROUTE_TRAFFIC_SQL),
    (q.unknown_route_traffic, traffic.UNKNOWN_ROUTE_TRAFFIC_SQL),
    (q.incident_windows, incidents.INCIDENT_WINDOWS_SQL),
    (q.undeclared_error_spikes, incidents.UNDECLARED_ERROR_SPIKES_SQL),
    (q.incident_impact, incidents.INCIDENT_IMPACT_SQL),
    (q.error_rate_zscores, incidents.ERROR_RATE_ZSCORES_SQL),
    (q.tune_error_rate_threshold, incidents.TUNE_ERROR_RATE_THRESHOLD_SQL),
    (q.latency_baseline_outliers, incidents.LATENCY_BASELINE_OUTLIERS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf01, query, sql):
    assert_same_rows(query(spark, sf01), sf01, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


def _exact_users(tables_dir):
    _, rows = duck_rows(tables_dir, traffic.DISTINCT_USERS_PER_SERVICE_SQL)
    return {r[0]: (r[1], r[2]) for r in rows}


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_approx_distinct_users_within_bounds(spark, request, folder):
    d = request.getfixturevalue(folder)
    exact = _exact_users(d)
    got = {r.service: (r.requests, r.approx_users) for r in q.distinct_users_per_service_approx(spark, d).collect()}
    assert set(got) == set(exact)
    for svc, (req, users) in exact.items():
        assert got[svc][0] == req
        allowed = 0.1 * users if users >= 1000 else max(0.1 * users, 20)
        assert abs(got[svc][1] - users) <= allowed


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_heavy_hitters_against_exact_counts(spark, request, folder):
    d = request.getfixturevalue(folder)
    _, rows = duck_rows(d, "SELECT user_id, count(*) FROM request_events "
                           "WHERE ts IS NOT NULL AND status IS NOT NULL GROUP BY user_id")
    n = sum(c for _, c in rows)
    exact = {u: c for u, c in rows if u is not None}
    got = {r.user_id: r.est_requests for r in q.heavy_hitter_users_approx(spark, d).collect()}
    assert None not in got
    for u, c in exact.items():
        if c >= 0.01 * n:
            assert u in got
    for u, est in got.items():
        assert exact[u] >= 0.005 * n
        assert abs(est - exact[u]) <= 0.001 * n


def _check_rank(values, v, p, slack):
    """v must be a value whose rank among sorted values is within slack of ceil(p * n)."""
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    assert ranks, v
    assert min(abs(r - target) for r in ranks) <= slack


def test_region_percentiles_rank_error(spark, sf01):
    _, rows = duck_rows(sf01, "SELECT region, latency_ms FROM request_events "
                              "WHERE ts IS NOT NULL AND status IS NOT NULL AND latency_ms IS NOT NULL")
    by_region: dict = {}
    for reg, lat in rows:
        by_region.setdefault(reg, []).append(lat)
    for r in q.latency_percentiles_by_region_approx(spark, sf01).collect():
        vals = sorted(by_region[r.region])
        assert r.p50_ms <= r.p90_ms <= r.p99_ms
        for p, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            _check_rank(vals, v, p, len(vals) / 100)


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_daily_sketch_rollup_rank_error(spark, request, folder):
    d = request.getfixturevalue(folder)
    _, rows = duck_rows(d, "SELECT endpoint, latency_ms FROM request_events WHERE ts IS NOT NULL AND status IS NOT NULL")
    by_ep: dict = {}
    for ep, lat in rows:
        by_ep.setdefault(ep, []).append(lat)
    got = q.daily_latency_sketch_rollup(spark, d).collect()
    assert {r.endpoint for r in got} == set(by_ep)
    for r in got:
        vals = sorted(v for v in by_ep[r.endpoint] if v is not None)
        assert r.requests == len(by_ep[r.endpoint])
        if not vals:
            assert r.p50_ms is None and r.p99_ms is None
            continue
        for p, v in ((0.5, r.p50_ms), (0.99, r.p99_ms)):
            _check_rank(vals, v, p, len(vals) / 100)


def test_incident_classifier_separates_held_out_minutes(spark, sf1):
    """Trained on the first two days, the model ranks the third day's incident minutes
    above normal ones (rank AUC), at a scale with enough requests per minute."""
    scored = q.incident_minute_classifier(spark, sf1)
    held = [(r.incident_score, r.label) for r in scored.where("NOT in_training").collect()]
    pos = [s for s, lab in held if lab == 1]
    neg = [s for s, lab in held if lab == 0]
    assert pos and neg
    # Rank-based AUC on minutes the model never saw.
    ranked = sorted(held)
    rank_sum = sum(i + 1 for i, (_, lab) in enumerate(ranked) if lab == 1)
    auc = (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    assert auc > 0.7, auc


def test_incident_classifier_without_training_minutes_gives_no_scores(spark, sf001):
    events, declared = tables.request_events(spark, sf001), tables.incidents(spark, sf001)
    scored = incidents.incident_minute_classifier(events, declared, dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc))
    assert scored.count() > 0
    assert scored.where("incident_score IS NOT NULL OR in_training").isEmpty()


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
@pytest.mark.parametrize("query,sql", [(q.error_budget_burn, traffic.ERROR_BUDGET_BURN_SQL),
                                       (q.region_latency_skew, traffic.REGION_LATENCY_SKEW_SQL),
                                       (q.endpoint_latency_hourly_exact, traffic.ENDPOINT_LATENCY_HOURLY_EXACT_SQL),
                                       (q.error_budget_burn_sliding, traffic.ERROR_BUDGET_BURN_SLIDING_SQL)],
                         ids=["error_budget_burn", "region_latency_skew", "endpoint_latency_hourly_exact",
                              "error_budget_burn_sliding"])
def test_service_level_views_match_sql(spark, request, folder, query, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(query(spark, d), d, sql)


def test_daily_sketches_rank_nan_above_numbers(spark):
    import datetime as dt

    from loglens.operators import sketches

    day = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    # Made-up latencies over two days for one endpoint; one of them is NaN.
    rows = [(day + dt.timedelta(days=i % 2, minutes=i), 200, "/x", float(v))
            for i, v in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 9, float("nan")])]
    df = spark.createDataFrame(rows, "ts timestamp, status int, endpoint string, latency_ms double")
    got = sketches.merge_latency_sketches(sketches.daily_latency_sketches(df)).first()
    assert got.requests == 10
    assert got.p50_ms == 5.0
    assert math.isnan(got.p99_ms)
