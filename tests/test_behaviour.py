"""Concurrency, retries, hourly surges and incident drivers against SQL and brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from loglens import queries as q
from loglens.operators import concurrency, incidents, retries, traffic
from tests.oracle import assert_same_rows, spark_rows

START = dt.datetime(2026, 6, 1, 22, tzinfo=dt.timezone.utc)
EVENTS = "ts timestamp, service string, endpoint string, method string, status int, latency_ms double, user_id string"
CASES = [
    (q.peak_concurrency, concurrency.PEAK_CONCURRENCY_SQL),
    (q.retries_after_errors, retries.RETRIES_AFTER_ERRORS_SQL),
    (q.traffic_surges_and_drops, traffic.TRAFFIC_SURGES_AND_DROPS_SQL),
    (q.incident_drivers, incidents.INCIDENT_DRIVERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, query, sql, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables_dir), tables_dir, sql)


def test_peaks_with_requests_that_run_for_days(spark):
    """Most rows belong to one service; some last for days, end as others start, or share a moment."""
    rng = random.Random(2)
    lasting = [0.0004, 0.0005, 0.0015, 1.0, 250.0, 3_600_000.0, 2 * 86_400_000.0, 1e300]
    rows = [(START + dt.timedelta(microseconds=1000 * rng.randint(0, 20_000_000)), "one" if rng.random() < 0.8 else "two", rng.choice(lasting)) for _ in range(500)]
    rows += [(START, "one", 1000.0)] * 3 + [(START + dt.timedelta(seconds=1), "one", 1.0)]
    left_out = [(START, "one", None), (START, "one", 0.0), (START, "one", -5.0), (START, "one", float("nan")), (START, "one", float("inf")), (None, "one", 1.0), (START, None, 1.0)]
    events = spark.createDataFrame([(ts, s, "/", "GET", 200, ms, "u") for ts, s, ms in rows + left_out], EVENTS)

    lasts = {0.0004: 1, 0.0005: 1, 0.0015: 2, 1e300: 10**17}
    spans = [(ts, s, lasts.get(ms, round(ms * 1000))) for ts, s, ms in rows]
    peaks = {}
    for ts, service, _ in spans:
        running = sum(s == service and other <= ts and (ts - other) // dt.timedelta(microseconds=1) < micros for other, s, micros in spans)
        hour = ts.replace(minute=0, second=0, microsecond=0)
        n, best, at = peaks.get((service, hour), (0, 0, ts))
        peaks[service, hour] = (n + 1, *max((best, at), (running, ts), key=lambda p: (p[0], -p[1].timestamp())))
    naive = lambda t: t.replace(tzinfo=None)
    expected = sorted((s, naive(h), n, best, naive(at)) for (s, h), (n, best, at) in peaks.items())
    assert sorted(spark_rows(concurrency.peak_concurrency(events))[1]) == expected


def test_retries_at_the_edges_of_the_window(spark):
    """A probe that fails all the time, repeated deliveries, and retries after exactly 0 and 60 seconds."""
    rng = random.Random(3)
    rows = [(rng.choice([0, 60, 59.999999, 60.000001, rng.uniform(0, 400)]) + rng.choice([0, 60, 120]), rng.choice(["a", "b", None]), rng.choice([200, 404, 500, 503]), "probe" if rng.random() < 0.7 else f"u{rng.randint(1, 9)}") for _ in range(600)]
    rows += rows[:50]
    made = {(START + dt.timedelta(microseconds=round(at * 1e6)), service, "/x", "GET", status, 1.0, user) for at, service, status, user in rows}
    ordered = [(START + dt.timedelta(microseconds=round(at * 1e6)), service, "/x", "GET", status, 1.0, user) for at, service, status, user in rows]
    expected = {}
    for ts, service, *_, status, _, user in made:
        if status >= 500:
            after = [r[4] for r in made if r[6] == user and dt.timedelta(0) < r[0] - ts <= dt.timedelta(seconds=60)]
            found = expected.setdefault(service, [0, 0, 0])
            for k, true in enumerate([True, bool(after), any(s < 500 for s in after)]):
                found[k] += true
    got = {r.service: [r.failures, r.retried, r.recovered] for r in retries.retries_after_errors(spark.createDataFrame(ordered, EVENTS)).collect()}
    assert got == expected


def test_drivers_add_up_to_the_impact(spark, sf01):
    impact = {r.incident_id: (r.requests, r.errors) for r in q.incident_impact(spark, sf01).collect() if r.requests}
    sums = q.incident_drivers(spark, sf01).groupBy("incident_id", "dimension").agg({"requests": "sum", "errors": "sum"}).collect()
    assert len(sums) == 4 * len(impact)
    assert all((r["sum(requests)"], r["sum(errors)"]) == impact[r.incident_id] for r in sums)


def test_later_days_change_no_expectation(spark):
    hours = [(day, hour, service) for day in range(4) for hour in (1, 2) for service in ("steady", "late") if service == "steady" or day > 1]
    rows = [(START + dt.timedelta(days=d, hours=h, minutes=m), s, "/", "GET", 200, 1.0, "u") for d, h, s in hours for m in range(d + 1)]
    before = spark_rows(traffic.traffic_surges_and_drops(spark.createDataFrame([r for r in rows if r[0] < START + dt.timedelta(days=3)], EVENTS)))[1]
    after = spark_rows(traffic.traffic_surges_and_drops(spark.createDataFrame(rows, EVENTS)))[1]
    assert set(before) < set(after) and len(after) == 16
    assert {(r[0].day, r[0].hour): r[2:4] for r in after if r[1] == "late"} == {
        (1 + d, 23): (max(0, d - 1) and d + 1, expected) for d, expected in enumerate([None, 0.0, 0.0, 1.0])
    } | {(2 + d, 0): (max(0, d - 1) and d + 1, expected) for d, expected in enumerate([None, 0.0, 0.0, 1.0])}
