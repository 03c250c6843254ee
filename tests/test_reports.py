"""Report queries against expected-result SQL, plus the hand-checked golden table."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from loglens import queries as q
from loglens.functions.numeric import mean_half_up
from loglens.operators import reports
from tests.oracle import assert_same_rows

CASES = [
    (q.endpoint_stats, reports.ENDPOINT_STATS_SQL),
    (q.endpoint_stats_exact, reports.ENDPOINT_STATS_EXACT_SQL),
    (q.error_timeline, reports.ERROR_TIMELINE_SQL),
    (q.error_timeline_hourly, reports.ERROR_TIMELINE_HOURLY_SQL),
    (q.error_timeline_sliding, reports.ERROR_TIMELINE_SLIDING_SQL),
    (q.service_health, reports.SERVICE_HEALTH_SQL),
    (q.service_health_exact, reports.SERVICE_HEALTH_EXACT_SQL),
    (q.service_health_rollup, reports.SERVICE_HEALTH_ROLLUP_SQL),
    (q.top_users, reports.TOP_USERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf01, query, sql):
    assert_same_rows(query(spark, sf01), sf01, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)


def test_report_order(spark, sf01):
    """Row order is part of the report; the multiset checks above cannot see it."""
    assert_same_rows(q.endpoint_stats(spark, sf01), sf01, reports.ENDPOINT_STATS_SQL, ordered=True)
    assert_same_rows(q.top_users(spark, sf01), sf01, reports.TOP_USERS_SQL, ordered=True)
    assert_same_rows(q.top_users_25(spark, sf01), sf01, reports.TOP_USERS_25_SQL, ordered=True)


def _t(clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat("2024-01-01T" + clock + "+00:00")


def _golden(spark):
    t = _t
    # Six made-up request rows covering window and status boundaries, nulls and ties.
    rows = [
        (t("00:00:00"), "a", "/x", "GET", 200, 10.0, 1048576, "r1", "u1"),
        (t("00:00:59.999"), "a", "/x", "GET", 500, 40.0, 524288, "r1", "u1"),
        (t("00:01:00"), "a", "/x", "GET", 499, 20.0, 524288, "r1", "u2"),
        (t("00:01:30"), "a", "/x", "GET", 399, 30.0, 0, "r2", "u2"),
        (t("00:01:45"), "b", "/y", "POST", 400, None, None, "r1", "u3"),
        (t("00:03:00"), "b", "/y", "POST", 503, 5.0, 131072, "r1", None),
    ]
    schema = ("ts timestamp, service string, endpoint string, method string, status int, "
              "latency_ms double, bytes bigint, region string, user_id string")
    return spark.createDataFrame(rows, schema)


def test_golden_endpoint_stats(spark):
    got = [tuple(r) for r in reports.endpoint_stats(_golden(spark)).collect()]
    assert got == [
        ("/x", "GET", 4, 1, 25.0, 20.0, 40.0, 40.0, 2.0, 25.0),
        ("/y", "POST", 2, 1, 5.0, 5.0, 5.0, 5.0, 0.1, 50.0),
    ]


def test_golden_exact_percentiles(spark):
    got = reports.endpoint_stats_exact(_golden(spark)).collect()[0]
    assert got.p50_ms == pytest.approx(25.0)
    assert got.p95_ms == pytest.approx(38.5)
    assert got.p99_ms == pytest.approx(39.7)


def test_golden_error_timeline(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        got = [(r.window_start.strftime("%H:%M"), r.service, r.requests, r.errors, r.error_rate_pct)
               for r in reports.error_timeline(_golden(spark)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    assert got == [
        ("00:03", "b", 1, 1, 100.0),
        ("00:00", "a", 2, 1, 50.0),
        ("00:01", "a", 2, 0, 0.0),
        ("00:01", "b", 1, 0, 0.0),
    ]


def test_golden_service_health_and_top_users(spark):
    health = [tuple(r) for r in reports.service_health(_golden(spark)).collect()]
    assert health == [("a", "r1", 3, 1, 1, 40.0), ("b", "r1", 2, 1, 1, 5.0), ("a", "r2", 1, 0, 0, 30.0)]
    users = [tuple(r) for r in reports.top_users(_golden(spark)).collect()]
    assert users == [("u1", 2, 1, 1.5), ("u2", 2, 0, 0.5), ("u3", 1, 0, None), (None, 1, 1, 0.13)]


def test_top_users_cut_prefers_smaller_ids(spark):
    # Made-up users tied on request count.
    df = spark.createDataFrame(
        [Row(user_id=u, status=200, bytes=1) for u in ["b", "a", "c", None, "a", "b", "c", None]]
    )
    got = [r.user_id for r in reports.top_users(df, limit=3).collect()]
    assert got == ["a", "b", "c"]


def test_exact_percentiles_of_a_hot_group_spread_over_partitions(spark):
    import numpy as np

    from loglens.operators.quantiles import exact_percentiles

    rng = np.random.default_rng(7)
    hot = rng.lognormal(3.0, 1.0, 40000).round(3)
    # Made-up values: one group holding nearly all rows, a small group with ties, a null
    # key and a group whose values are all null.
    rows = [("hot", float(v)) for v in hot] + [("small", v) for v in (1.0, 2.0, 2.0, 10.0)]
    rows += [(None, 5.0), (None, 7.0), ("empty", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(6)
    got = {r.k: r for r in exact_percentiles(df, ["k"], "v", [0.5, 0.95, 0.99], ["p50", "p95", "p99"]).collect()}
    assert set(got) == {"hot", "small", None}
    for key, vals in (("hot", hot), ("small", [1.0, 2.0, 2.0, 10.0]), (None, [5.0, 7.0])):
        want = np.percentile(np.array(vals), [50, 95, 99])
        assert [got[key].p50, got[key].p95, got[key].p99] == pytest.approx(list(want), rel=1e-12)
    counted = df.groupBy("k", "v").count().repartitionByRange(8, "k", "v")
    spread = counted.where("k = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
    assert spread > 1


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_exact_percentiles_do_not_depend_on_exchange_reuse(spark, sf1, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        columns = ["endpoint", "method", "p50_ms", "p95_ms", "p99_ms"]
        want = f"SELECT {', '.join(columns)} FROM ({reports.ENDPOINT_STATS_EXACT_SQL})"
        assert_same_rows(q.endpoint_stats_exact(spark, sf1).select(columns), sf1, want)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_means_round_exact_ties_up(spark):
    """Ties of the decimal mean, which sums of doubles can miss, and values that aren't finite."""
    nan, inf = float("nan"), float("inf")
    cases = {
        "tie": ([0.01, 0.02] * 500, 0.02),
        "tie of many": ([48.43] * 1001 + [48.44] * 1001, 48.44),
        "negative tie": ([-0.01, -0.02], -0.02),
        "below a tie": ([0.0] * 3 + [0.0199], 0.0),
        "NaN": ([1.0, nan], nan),
        "infinite": ([1.0, inf], inf),
        "huge": ([1e30, 3e30], 2e30),
        "nulls": ([None, 1.115], 1.12),
        "nothing": ([None], None),
    }
    rows = [(name, v) for name, (values, _) in cases.items() for v in values]
    df = spark.createDataFrame(rows, "name string, v double").repartition(7)
    found = {r.name: r.mean for r in df.groupBy("name").agg(mean_half_up("v", 2).alias("mean")).collect()}
    assert repr(found) == repr({name: cases[name][1] for name in found}) and set(found) == set(cases)
