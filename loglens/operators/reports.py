"""The published report tables over valid request rows.

Each function takes request rows that already carry an event time ``ts`` (timestamp)
and a ``status`` (see ``sources.valid_requests``) and returns an ordered report.
Counts are bigint, measures double. Group keys are compared as stored: case, white
space, query strings and Unicode are kept, and null is a group of its own. Grouped
measures use partial aggregation, so a hot key is combined map-side before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.numeric import mean_half_up, pct_half_up
from loglens.functions.stats import nan_flag, percentile_sketch, restore_nan
from loglens.functions.times import epoch_bucket_start, sliding_counts
from loglens.operators.joins import join_on_keys
from loglens.operators.quantiles import exact_percentiles

MIB = 1048576
# Sketch accuracy of the approximate percentiles: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000
TOP_USERS_LIMIT = 1000


def _errors() -> Column:
    return F.count(F.when(F.col("status") >= 500, 1))


def _client_errors() -> Column:
    return F.count(F.when(F.col("status").between(400, 499), 1))


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def _endpoint_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("endpoint", "method").agg(
        F.count(F.lit(1)).alias("requests"),
        _errors().alias("errors"),
        mean_half_up("latency_ms", 2).alias("mean_latency_ms"),
        F.round(F.sum("bytes") / MIB, 1).alias("mb_served"),
    )


_ENDPOINT_COLUMNS = [
    "endpoint", "method", "requests", "errors", "mean_latency_ms",
    "p50_ms", "p95_ms", "p99_ms", "mb_served", "error_rate_pct",
]


def endpoint_stats(df: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per endpoint and method: volume, 5xx count and rate, mean and approximate
    p50/p95/p99 latency, MiB served; busiest first.

    The three percentiles share one sketch per group.
    """
    pct = percentile_sketch("latency_ms", [0.5, 0.95, 0.99], accuracy)
    g = df.groupBy("endpoint", "method").agg(
        F.count(F.lit(1)).alias("requests"),
        _errors().alias("errors"),
        mean_half_up("latency_ms", 2).alias("mean_latency_ms"),
        pct.alias("_p"),
        nan_flag("latency_ms").alias("_nan"),
        F.round(F.sum("bytes") / MIB, 1).alias("mb_served"),
    )
    def p(i: int) -> Column:
        return F.round(restore_nan(F.col("_p")[i], F.col("_nan")), 2)

    return (
        g.withColumns({
            "p50_ms": p(0),
            "p95_ms": p(1),
            "p99_ms": p(2),
            "error_rate_pct": pct_half_up("errors", "requests", 3),
        })
        .select(*_ENDPOINT_COLUMNS)
        .orderBy(F.col("requests").desc(), *_asc("endpoint", "method"))
    )


def endpoint_stats_exact(df: DataFrame) -> DataFrame:
    """endpoint_stats with exact, linearly interpolated, unrounded percentiles."""
    counts = _endpoint_counts(df)
    pcts = exact_percentiles(df, ["endpoint", "method"], "latency_ms", [0.5, 0.95, 0.99],
                             ["p50_ms", "p95_ms", "p99_ms"])
    return (
        join_on_keys(counts, pcts, ["endpoint", "method"], "left")
        .withColumn("error_rate_pct", pct_half_up("errors", "requests", 3))
        .select(*_ENDPOINT_COLUMNS)
        .orderBy(F.col("requests").desc(), *_asc("endpoint", "method"))
    )


def error_timeline(df: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Requests, 5xx and 5xx rate per service per tumbling event-time window aligned to
    the epoch; empty windows give no row. Highest rate first."""
    g = df.groupBy(epoch_bucket_start("ts", window_seconds).alias("window_start"), "service").agg(
        F.count(F.lit(1)).alias("requests"), _errors().alias("errors")
    )
    return (
        g.withColumn("error_rate_pct", pct_half_up("errors", "requests", 2))
        .select("window_start", "service", "requests", "errors", "error_rate_pct")
        .orderBy(F.col("error_rate_pct").desc(), *_asc("window_start", "service"))
    )


def error_timeline_sliding(df: DataFrame, length: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Error rate per service over sliding windows; each row counts in every window that
    holds it (length / slide of them)."""
    g = sliding_counts(df, "service", {"requests": F.count(F.lit(1)), "errors": _errors()}, length, slide)
    return (
        g.select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "service",
            "requests",
            "errors",
            pct_half_up("errors", "requests", 2).alias("error_rate_pct"),
        )
        .orderBy(*_asc("window_start", "service"))
    )


def service_health(df: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per service and region: requests, 5xx, 4xx and approximate p95 latency; no subtotals."""
    g = df.groupBy("service", "region").agg(
        F.count(F.lit(1)).alias("requests"),
        _errors().alias("server_errors"),
        _client_errors().alias("client_errors"),
        percentile_sketch("latency_ms", 0.95, accuracy).alias("_p95"),
        nan_flag("latency_ms").alias("_nan"),
    )
    return g.select(
        "service", "region", "requests", "server_errors", "client_errors",
        F.round(restore_nan(F.col("_p95"), F.col("_nan")), 2).alias("p95_ms"),
    ).orderBy(F.col("requests").desc(), *_asc("service", "region"))


def service_health_exact(df: DataFrame) -> DataFrame:
    """service_health with an exact, linearly interpolated, unrounded p95."""
    counts = df.groupBy("service", "region").agg(
        F.count(F.lit(1)).alias("requests"),
        _errors().alias("server_errors"),
        _client_errors().alias("client_errors"),
    )
    p95 = exact_percentiles(df, ["service", "region"], "latency_ms", [0.95], ["p95_ms"])
    return (
        join_on_keys(counts, p95, ["service", "region"], "left")
        .select("service", "region", "requests", "server_errors", "client_errors", "p95_ms")
        .orderBy(F.col("requests").desc(), *_asc("service", "region"))
    )


def service_health_rollup(df: DataFrame) -> DataFrame:
    """Health counts per (service, region), per service and in total, with grouping_level
    telling a subtotal's null from a null key."""
    g = df.rollup("service", "region").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("requests"),
        _errors().alias("server_errors"),
        _client_errors().alias("client_errors"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("service_region"))
        .when(F.col("_gid") == 1, F.lit("service"))
        .otherwise(F.lit("total"))
    )
    return (
        g.select(level.alias("grouping_level"), "service", "region", "requests", "server_errors",
                 "client_errors", "_gid")
        .orderBy("_gid", *_asc("service", "region"))
        .drop("_gid")
    )


def top_users(df: DataFrame, limit: int = TOP_USERS_LIMIT) -> DataFrame:
    """The ``limit`` busiest users (null user_id, anonymous traffic, is one group) with 5xx
    count and MiB. Ties at the cut go to the smaller user_id, null last."""
    g = df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("requests"),
        _errors().alias("errors"),
        F.round(F.sum("bytes") / MIB, 2).alias("mb"),
    )
    return g.orderBy(F.col("requests").desc(), F.col("user_id").asc_nulls_last()).limit(limit)


# ---- expected-result SQL (DuckDB) over the request_events table, used to test the reports ----
# Rates are rounded half up with integer arithmetic, as in pct_half_up; latencies are rounded
# half up on their decimal value (35.675 gives 35.68), as Spark's round does; buckets are taken
# on epoch microseconds so the result does not depend on the time zone setting.

_VALID = "FROM request_events WHERE ts IS NOT NULL AND status IS NOT NULL"

# Mean of latencies with up to six decimals, rounded half up in whole numbers; of NaN or infinite ones in floating point.
_MICROS = "sum(CASE WHEN isfinite(latency_ms) THEN round(latency_ms * 1000000)::HUGEINT END)"
_MEAN = f"""CASE WHEN bool_and(isfinite(latency_ms))
            THEN sign({_MICROS}) * ((200 * abs({_MICROS}) + 1000000 * count(latency_ms)) // (2000000 * count(latency_ms))) / 100.0
            ELSE round(avg(latency_ms), 2) END"""

ENDPOINT_STATS_SQL = f"""
SELECT endpoint, method, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status >= 500)::BIGINT AS errors,
       {_MEAN} AS mean_latency_ms,
       round((quantile_disc(latency_ms, 0.5))::DECIMAL(38,9), 2)::DOUBLE AS p50_ms,
       round((quantile_disc(latency_ms, 0.95))::DECIMAL(38,9), 2)::DOUBLE AS p95_ms,
       round((quantile_disc(latency_ms, 0.99))::DECIMAL(38,9), 2)::DOUBLE AS p99_ms,
       round(sum(bytes) / 1048576.0, 1) AS mb_served,
       ((200000 * count(*) FILTER (WHERE status >= 500) + count(*)) // (2 * count(*))) / 1000.0 AS error_rate_pct
{_VALID}
GROUP BY endpoint, method
ORDER BY requests DESC, endpoint NULLS LAST, method NULLS LAST
"""

ENDPOINT_STATS_EXACT_SQL = f"""
SELECT endpoint, method, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status >= 500)::BIGINT AS errors,
       {_MEAN} AS mean_latency_ms,
       quantile_cont(latency_ms, 0.5) AS p50_ms,
       quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms,
       round(sum(bytes) / 1048576.0, 1) AS mb_served,
       ((200000 * count(*) FILTER (WHERE status >= 500) + count(*)) // (2 * count(*))) / 1000.0 AS error_rate_pct
{_VALID}
GROUP BY endpoint, method
ORDER BY requests DESC, endpoint NULLS LAST, method NULLS LAST
"""


def _timeline_sql(seconds: int) -> str:
    return f"""
SELECT to_timestamp((epoch_us(ts) // {seconds * 1_000_000}) * {seconds}) AS window_start, service,
       count(*)::BIGINT AS requests, count(*) FILTER (WHERE status >= 500)::BIGINT AS errors,
       ((20000 * count(*) FILTER (WHERE status >= 500) + count(*)) // (2 * count(*))) / 100.0 AS error_rate_pct
{_VALID}
GROUP BY 1, service
ORDER BY error_rate_pct DESC, window_start NULLS LAST, service NULLS LAST
"""


ERROR_TIMELINE_SQL = _timeline_sql(60)
ERROR_TIMELINE_HOURLY_SQL = _timeline_sql(3600)

ERROR_TIMELINE_SLIDING_SQL = f"""
WITH r AS (
  SELECT (epoch_us(ts) // 60000000) * 60 AS minute_s, service, status {_VALID}
), w AS (
  SELECT minute_s - 60 * k AS start_s, service, status FROM r, range(0, 5) t(k)
)
SELECT to_timestamp(start_s) AS window_start, to_timestamp(start_s + 300) AS window_end, service,
       count(*)::BIGINT AS requests, count(*) FILTER (WHERE status >= 500)::BIGINT AS errors,
       ((20000 * count(*) FILTER (WHERE status >= 500) + count(*)) // (2 * count(*))) / 100.0 AS error_rate_pct
FROM w GROUP BY start_s, service
ORDER BY window_start NULLS LAST, service NULLS LAST
"""

SERVICE_HEALTH_SQL = f"""
SELECT service, region, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status >= 500)::BIGINT AS server_errors,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499)::BIGINT AS client_errors,
       round((quantile_disc(latency_ms, 0.95))::DECIMAL(38,9), 2)::DOUBLE AS p95_ms
{_VALID}
GROUP BY service, region
ORDER BY requests DESC, service NULLS LAST, region NULLS LAST
"""

SERVICE_HEALTH_EXACT_SQL = f"""
SELECT service, region, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status >= 500)::BIGINT AS server_errors,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499)::BIGINT AS client_errors,
       quantile_cont(latency_ms, 0.95) AS p95_ms
{_VALID}
GROUP BY service, region
ORDER BY requests DESC, service NULLS LAST, region NULLS LAST
"""

SERVICE_HEALTH_ROLLUP_SQL = f"""
SELECT CASE grouping(service, region) WHEN 0 THEN 'service_region' WHEN 1 THEN 'service' ELSE 'total' END
         AS grouping_level,
       service, region, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status >= 500)::BIGINT AS server_errors,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499)::BIGINT AS client_errors
{_VALID}
GROUP BY ROLLUP (service, region)
ORDER BY grouping(service, region), service NULLS LAST, region NULLS LAST
"""

TOP_USERS_SQL = f"""
SELECT user_id, count(*)::BIGINT AS requests, count(*) FILTER (WHERE status >= 500)::BIGINT AS errors,
       round(sum(bytes) / 1048576.0, 2) AS mb
{_VALID}
GROUP BY user_id
ORDER BY requests DESC, user_id NULLS LAST
LIMIT 1000
"""

TOP_USERS_25_SQL = TOP_USERS_SQL.replace("LIMIT 1000", "LIMIT 25")
