"""Traffic breakdowns over the typed request feed.

Inputs are request rows (``sources.request_events``); each function states which rows
it counts. Keys are compared as stored and null keys form their own group unless a
function says otherwise. Hot keys (an uptime probe sending a tenth of all rows, a
route taking a quarter) are combined map-side by partial aggregation, and the only
per-key windows run over already aggregated rows or behind a per-task top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.flags import with_status_flags
from loglens.functions.numeric import half_up_ratio, pct_half_up
from loglens.functions.text import route_path
from loglens.functions.times import epoch_bucket_index, hour_start, seconds_between, sliding_counts, utc_date
from loglens.operators.joins import join_on_keys
from loglens.operators.quantiles import exact_percentiles

SESSION_GAP_SECONDS = 30 * 60
LATE_AFTER_SECONDS = 10 * 60
SKEW_COLUMNS = ["service", "endpoint", "method", "region", "user_id"]


def _errors() -> Column:
    return F.count(F.when(F.col("status") >= 500, 1))


def _present(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def status_flags(events: DataFrame) -> DataFrame:
    """Every request row, unchanged, plus is_error (5xx) and is_client_error (4xx)."""
    return with_status_flags(events)


def status_code_breakdown(events: DataFrame) -> DataFrame:
    """Requests per (service, status) and each code's share of its service's traffic."""
    g = _present(events, "ts", "status").groupBy("service", "status").agg(F.count(F.lit(1)).alias("requests"))
    total = F.sum("requests").over(Window.partitionBy("service"))
    return g.select("service", "status", "requests", pct_half_up("requests", total, 3).alias("share_pct"))


def agent_traffic(events: DataFrame) -> DataFrame:
    """Requests, distinct users and server errors per user-agent string."""
    return _present(events, "ts", "status").groupBy("user_agent").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("user_id").alias("users"),
        _errors().alias("errors"),
    )


def distinct_users_per_service(events: DataFrame) -> DataFrame:
    """Requests and exact distinct non-null users per service."""
    return _present(events, "ts", "status").groupBy("service").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("user_id").alias("users")
    )


def latency_histogram(events: DataFrame) -> DataFrame:
    """Requests per endpoint in power-of-two millisecond latency buckets.

    bucket_ms is 0 below 1 ms (negatives included), else the largest power of two not
    above the latency. The logarithm is corrected by one step where floating point
    lands on the wrong side of a power of two.
    """
    lat = F.col("latency_ms")
    guess = F.pow(F.lit(2.0), F.floor(F.log2(lat)))
    bucket = (
        F.when(F.isnan(lat), lat)
        .when(lat < 1, F.lit(0.0))
        .when(guess > lat, guess / 2)
        .when(guess * 2 <= lat, guess * 2)
        .otherwise(guess)
    )
    return (
        _present(events, "ts", "status", "latency_ms")
        .groupBy("endpoint", bucket.alias("bucket_ms"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def late_arrivals(events: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC hour and service: rows, rows received more than ``late_after_seconds``
    after their event time, and the largest such delay in seconds."""
    delay = seconds_between("received_at", "ts")
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) > F.lit(late_after_seconds * 1_000_000)
    return _present(events, "ts").groupBy(hour_start("ts").alias("hour_start"), "service").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.max(F.when(late, delay)).alias("max_delay_s"),
    )


def slowest_requests_per_endpoint(events: DataFrame, k: int = 10) -> DataFrame:
    """The k slowest requests of each endpoint, ranked 1..k.

    Order: latency descending, then ts ascending, then user_id ascending with null last.
    The rank filter lets Spark keep only k rows per endpoint in each task before the
    shuffle, so a hot endpoint sends k rows per task, not all its rows.
    """
    w = Window.partitionBy("endpoint").orderBy(
        F.col("latency_ms").desc(), F.col("ts").asc(), F.col("user_id").asc_nulls_last()
    )
    return (
        _present(events, "ts", "status", "latency_ms")
        .select("endpoint", "ts", "latency_ms", "status", "user_id")
        .withColumn("latency_rank", F.row_number().over(w))
        .where(F.col("latency_rank") <= k)
        .select("endpoint", "latency_rank", "ts", "latency_ms", "status", "user_id")
    )


def deduplicate_requests(events: DataFrame) -> DataFrame:
    """One row per distinct request row over all columns; nulls compare equal."""
    return events.dropDuplicates()


def key_skew_report(events: DataFrame, columns: Sequence[str] = SKEW_COLUMNS) -> DataFrame:
    """For each grouping column: non-null rows, distinct values, the most frequent value
    (ties to the smallest in byte order), its rows and share.

    The columns are unpivoted so the table is scanned once; counts per (column, value)
    are combined map-side, and the final per-column step sees one row per value.
    """
    columns = list(columns)
    long = events.select(*[F.col(c).cast("string") for c in columns]).unpivot(
        [], columns, "column_name", "value"
    )
    counted = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_column = counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("top_value"),
        F.max("n").alias("top_rows"),
    )
    names = events.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(F.broadcast(per_column), "column_name", "left")
        .select(
            "column_name",
            F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
            F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
            "top_value",
            F.col("top_rows").cast("long").alias("top_rows"),
            pct_half_up("top_rows", "row_count", 3).alias("top_share_pct"),
        )
    )


def user_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each user's requests into sessions broken by more than ``gap_seconds`` of silence.

    Two requests in the same epoch-aligned bucket of ``gap_seconds`` are less than a gap
    apart, so a bucket never splits a session. Rows are first reduced to one row per
    (user, bucket), which spreads even a hot user over many tasks; sessions are then
    chained over those bucket rows per user, and distinct endpoints are counted by
    joining (user, bucket, endpoint) rows to their session.
    """
    width = gap_seconds * 1_000_000
    rows = _present(events, "ts", "status", "user_id").withColumn("_b", epoch_bucket_index("ts", gap_seconds))
    buckets = rows.groupBy("user_id", "_b").agg(
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        _errors().alias("_e"),
    )
    w = Window.partitionBy("user_id").orderBy("_b")
    gap = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(w))
    starts = F.when(gap.isNull() | (gap > F.lit(width)), 1).otherwise(0)
    chained = buckets.withColumn("_new", starts).withColumn(
        "_s", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    sessions = chained.groupBy("user_id", "_s").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_n").alias("requests"),
        F.sum("_e").alias("errors"),
    )
    endpoint_buckets = rows.where(F.col("endpoint").isNotNull()).select("user_id", "_b", "endpoint").distinct()
    endpoints = (
        endpoint_buckets.join(chained.select("user_id", "_b", "_s"), ["user_id", "_b"])
        .select("user_id", "_s", "endpoint")
        .distinct()
        .groupBy("user_id", "_s")
        .agg(F.count(F.lit(1)).alias("endpoints"))
    )
    return sessions.join(endpoints, ["user_id", "_s"], "left").select(
        "user_id",
        "session_start",
        "session_end",
        F.col("requests").cast("long").alias("requests"),
        F.col("errors").cast("long").alias("errors"),
        F.coalesce("endpoints", F.lit(0)).cast("long").alias("endpoints"),
    )


def _request_paths(events: DataFrame) -> DataFrame:
    return _present(events, "ts", "status", "endpoint").withColumn("path", route_path("endpoint"))


def route_traffic(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests, 5xx and last event time per catalogued route; routes without traffic get 0, 0, null.

    Rows are filtered to catalogued paths by a semi-join before the
    aggregation, so the shuffle carries at most one partial row per route per task.
    """
    known = catalog.select(F.col("endpoint").alias("path")).distinct()
    per_path = (
        _request_paths(events)
        .join(known, "path", "left_semi")
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("requests"), _errors().alias("errors"), F.max("ts").alias("last_seen"))
    )
    return catalog.join(per_path, catalog["endpoint"] == per_path["path"], "left").select(
        "route_id",
        catalog["endpoint"],
        "service",
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
        "last_seen",
    )


def unknown_route_traffic(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests, 404s and distinct users per path that no catalogued route (retired ones
    included) matches, such as scanners probing for files."""
    known = catalog.select(F.col("endpoint").alias("path")).distinct()
    return (
        _request_paths(events)
        .join(known, "path", "left_anti")
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("status") == 404, 1)).alias("not_found"),
            F.countDistinct("user_id").alias("users"),
        )
    )


# ---- expected-result SQL (DuckDB) over request_events and route_catalog, used in tests ----

_VALID = "request_events WHERE ts IS NOT NULL AND status IS NOT NULL"
_PATH = ("CASE WHEN length(split_part(endpoint, '?', 1)) > 1 AND split_part(endpoint, '?', 1) LIKE '%/' "
         "THEN left(split_part(endpoint, '?', 1), length(split_part(endpoint, '?', 1)) - 1) "
         "ELSE split_part(endpoint, '?', 1) END")

STATUS_FLAGS_SQL = """
SELECT *, (status >= 500)::INTEGER AS is_error, (status BETWEEN 400 AND 499)::INTEGER AS is_client_error
FROM request_events
"""

STATUS_CODE_BREAKDOWN_SQL = f"""
WITH g AS (SELECT service, status, count(*)::BIGINT AS requests FROM {_VALID} GROUP BY service, status)
SELECT service, status, requests,
       ((200000 * requests + sum(requests) OVER (PARTITION BY service))
        // (2 * sum(requests) OVER (PARTITION BY service))) / 1000.0 AS share_pct
FROM g
"""

AGENT_TRAFFIC_SQL = f"""
SELECT user_agent, count(*)::BIGINT AS requests, count(DISTINCT user_id)::BIGINT AS users,
       count(*) FILTER (WHERE status >= 500)::BIGINT AS errors
FROM {_VALID} GROUP BY user_agent
"""

DISTINCT_USERS_PER_SERVICE_SQL = f"""
SELECT service, count(*)::BIGINT AS requests, count(DISTINCT user_id)::BIGINT AS users
FROM {_VALID} GROUP BY service
"""

LATENCY_HISTOGRAM_SQL = f"""
SELECT endpoint, CASE WHEN latency_ms < 1 THEN 0.0 ELSE pow(2, floor(log2(latency_ms))) END AS bucket_ms,
       count(*)::BIGINT AS requests
FROM {_VALID} AND latency_ms IS NOT NULL GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = """
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour_start, service,
       count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 600000000)::BIGINT AS late_rows,
       max(CASE WHEN epoch_us(received_at) - epoch_us(ts) > 600000000
                THEN (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 END) AS max_delay_s
FROM request_events WHERE ts IS NOT NULL GROUP BY 1, 2
"""

SLOWEST_REQUESTS_PER_ENDPOINT_SQL = f"""
SELECT endpoint, latency_rank, ts, latency_ms, status, user_id FROM (
  SELECT endpoint, ts, latency_ms, status, user_id,
         row_number() OVER (PARTITION BY endpoint ORDER BY latency_ms DESC, ts ASC, user_id ASC NULLS LAST)::INTEGER
           AS latency_rank
  FROM {_VALID} AND latency_ms IS NOT NULL)
WHERE latency_rank <= 10
"""

DEDUPLICATE_REQUESTS_SQL = "SELECT DISTINCT * FROM request_events"

KEY_SKEW_REPORT_SQL = """
WITH long AS (
  UNPIVOT (SELECT service, endpoint, method, region, user_id FROM request_events)
  ON service, endpoint, method, region, user_id INTO NAME column_name VALUE value
), c AS (
  SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT column_name, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_values,
       arg_min(value, (-n, value)) AS top_value, max(n)::BIGINT AS top_rows,
       ((200000 * max(n) + sum(n)) // (2 * sum(n))) / 1000.0 AS top_share_pct
FROM c GROUP BY column_name
"""

# Sessionization the direct way, one window over each user's rows, to check the bucketed plan.
USER_SESSIONS_SQL = f"""
WITH r AS (
  SELECT user_id, ts, status, endpoint,
         CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts)) > 1800000000
              THEN 1 ELSE 0 END AS new_session
  FROM {_VALID} AND user_id IS NOT NULL
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY ts
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM r
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status >= 500)::BIGINT AS errors, count(DISTINCT endpoint)::BIGINT AS endpoints
FROM s GROUP BY user_id, sid
"""

ROUTE_TRAFFIC_SQL = f"""
WITH p AS (SELECT {_PATH} AS path, status, ts FROM {_VALID} AND endpoint IS NOT NULL)
SELECT c.route_id, c.endpoint, c.service, count(p.path)::BIGINT AS requests,
       count(*) FILTER (WHERE p.status >= 500)::BIGINT AS errors, max(p.ts) AS last_seen
FROM route_catalog c LEFT JOIN p ON p.path = c.endpoint
GROUP BY c.route_id, c.endpoint, c.service
"""

UNKNOWN_ROUTE_TRAFFIC_SQL = f"""
WITH p AS (SELECT {_PATH} AS path, status, user_id FROM {_VALID} AND endpoint IS NOT NULL)
SELECT path, count(*)::BIGINT AS requests, count(*) FILTER (WHERE status = 404)::BIGINT AS not_found,
       count(DISTINCT user_id)::BIGINT AS users
FROM p WHERE path NOT IN (SELECT endpoint FROM route_catalog)
GROUP BY path
"""


# ---- service-level views -------------------------------------------------------------

AVAILABILITY_TARGET_PPM = 999_000  # 99.9% of requests without a server error


def error_budget_burn(events: DataFrame, target_ppm: int = AVAILABILITY_TARGET_PPM) -> DataFrame:
    """Per service and UTC date: requests, 5xx, availability and the share of the day's
    error budget spent (100 = exactly the budget the availability target allows)."""
    allowed_ppm = 1_000_000 - target_ppm
    g = _present(events, "ts", "status").groupBy("service", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), _errors().alias("server_errors")
    )
    ok = F.col("requests") - F.col("server_errors")
    return g.select(
        "service", "day", "requests", "server_errors",
        pct_half_up(ok, "requests", 3).alias("availability_pct"),
        half_up_ratio("server_errors", "requests", 2, factor=100 * 1_000_000 // allowed_ppm).alias("budget_spent_pct"),
    )


def region_latency_skew(events: DataFrame) -> DataFrame:
    """Per endpoint and region: exact p95 latency against the endpoint's p95 over all
    regions, to find slow edges. ratio = region p95 / endpoint p95 (null when either is
    null or the endpoint p95 is 0)."""
    rows = _present(events, "ts", "status")
    by_region = exact_percentiles(rows, ["endpoint", "region"], "latency_ms", [0.95], ["p95_ms"])
    overall = exact_percentiles(rows, ["endpoint"], "latency_ms", [0.95], ["endpoint_p95_ms"])
    counts = rows.groupBy("endpoint", "region").agg(F.count(F.lit(1)).alias("requests"))
    joined = join_on_keys(join_on_keys(counts, by_region, ["endpoint", "region"], "left"), overall, ["endpoint"], "left")
    ratio = F.when(F.col("endpoint_p95_ms") != 0, F.col("p95_ms") / F.col("endpoint_p95_ms"))
    return joined.select("endpoint", "region", "requests", "p95_ms", "endpoint_p95_ms", ratio.alias("ratio"))


ERROR_BUDGET_BURN_SQL = """
SELECT service, CAST(to_timestamp((epoch_us(ts) // 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*)::BIGINT AS requests, count(*) FILTER (WHERE status >= 500)::BIGINT AS server_errors,
       ((200000 * (count(*) - count(*) FILTER (WHERE status >= 500)) + count(*)) // (2 * count(*))) / 1000.0
         AS availability_pct,
       ((20000000 * count(*) FILTER (WHERE status >= 500) + count(*)) // (2 * count(*))) / 100.0 AS budget_spent_pct
FROM request_events WHERE ts IS NOT NULL AND status IS NOT NULL
GROUP BY 1, 2
"""

REGION_LATENCY_SKEW_SQL = """
WITH r AS (SELECT * FROM request_events WHERE ts IS NOT NULL AND status IS NOT NULL),
e AS (SELECT endpoint, quantile_cont(latency_ms, 0.95) AS endpoint_p95_ms FROM r GROUP BY endpoint),
g AS (SELECT endpoint, region, count(*)::BIGINT AS requests, quantile_cont(latency_ms, 0.95) AS p95_ms
      FROM r GROUP BY endpoint, region)
SELECT g.endpoint, g.region, g.requests, g.p95_ms, e.endpoint_p95_ms,
       CASE WHEN e.endpoint_p95_ms <> 0 THEN g.p95_ms / e.endpoint_p95_ms END AS ratio
FROM g LEFT JOIN e ON g.endpoint IS NOT DISTINCT FROM e.endpoint
"""


def endpoint_latency_hourly_exact(events: DataFrame) -> DataFrame:
    """Per endpoint and UTC hour: requests and exact p50/p95/p99 latency (interpolated),
    for latency regressions that a whole-period view hides."""
    rows = _present(events, "ts", "status").withColumn("hour_start", hour_start("ts"))
    pcts = exact_percentiles(rows, ["endpoint", "hour_start"], "latency_ms", [0.5, 0.95, 0.99],
                             ["p50_ms", "p95_ms", "p99_ms"])
    counts = rows.groupBy("endpoint", "hour_start").agg(F.count(F.lit(1)).alias("requests"))
    return join_on_keys(counts, pcts, ["endpoint", "hour_start"], "left").select(
        "endpoint", "hour_start", "requests", "p50_ms", "p95_ms", "p99_ms"
    )


def error_budget_burn_sliding(
    events: DataFrame, length: str = "6 hours", slide: str = "1 hour", target_ppm: int = AVAILABILITY_TARGET_PPM
) -> DataFrame:
    """Per service, over windows of ``length`` sliding every ``slide``: requests, 5xx and the
    burn rate, the 5xx share divided by the share the availability target allows (1.0
    spends the budget exactly as fast as it accrues)."""
    allowed_ppm = 1_000_000 - target_ppm
    measures = {"requests": F.count(F.lit(1)), "server_errors": _errors()}
    g = sliding_counts(_present(events, "ts", "status"), "service", measures, length, slide)
    return g.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "service", "requests",
        "server_errors",
        half_up_ratio("server_errors", "requests", 3, factor=1_000_000 // allowed_ppm).alias("burn_rate"),
    )


ENDPOINT_LATENCY_HOURLY_EXACT_SQL = """
SELECT endpoint, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour_start, count(*)::BIGINT AS requests,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms
FROM request_events WHERE ts IS NOT NULL AND status IS NOT NULL
GROUP BY 1, 2
"""

ERROR_BUDGET_BURN_SLIDING_SQL = """
WITH r AS (
  SELECT (epoch_us(ts) // 3600000000) * 3600 AS hour_s, service, status
  FROM request_events WHERE ts IS NOT NULL AND status IS NOT NULL
), w AS (SELECT hour_s - 3600 * k AS start_s, service, status FROM r, range(0, 6) t(k))
SELECT to_timestamp(start_s) AS window_start, to_timestamp(start_s + 21600) AS window_end, service,
       count(*)::BIGINT AS requests, count(*) FILTER (WHERE status >= 500)::BIGINT AS server_errors,
       ((2000000 * count(*) FILTER (WHERE status >= 500) + count(*)) // (2 * count(*))) / 1000.0 AS burn_rate
FROM w GROUP BY start_s, service
"""


def traffic_surges_and_drops(events: DataFrame) -> DataFrame:
    """Every service's requests in every UTC hour that has traffic, against the mean of the same
    hour of earlier days, hours of silence included.

    score is the departure in units of the expected count's square root; it and expected are
    null where no earlier day has that hour. Only earlier days are looked at, so later traffic
    never changes a row.
    """
    counts = _present(events, "ts", "status", "service").groupBy(hour_start("ts").alias("hour_start"), "service").agg(F.count("*").alias("requests"))
    # The report holds every pair of an hour and a service, so the pairs are its size and no detour.
    grid = counts.select("hour_start").distinct().crossJoin(counts.select("service").distinct())
    filled = grid.join(counts, ["hour_start", "service"], "left").withColumn("requests", F.coalesce("requests", F.lit(0)))
    hour_of_day = F.pmod(epoch_bucket_index("hour_start", 3600), F.lit(24))
    earlier = Window.partitionBy("service", hour_of_day).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    score = (F.col("requests") - F.col("expected")) / F.sqrt(F.greatest("expected", F.lit(1.0)))
    return filled.withColumn("expected", F.avg("requests").over(earlier)).withColumn("score", score).select("hour_start", "service", "requests", "expected", "score")


TRAFFIC_SURGES_AND_DROPS_SQL = """
WITH counts AS (
  SELECT date_trunc('hour', ts) AS hour_start, service, count(*) AS requests FROM request_events
  WHERE ts IS NOT NULL AND status IS NOT NULL AND service IS NOT NULL GROUP BY 1, 2
), filled AS (
  SELECT h.hour_start, s.service, coalesce(c.requests, 0)::BIGINT AS requests
  FROM (SELECT DISTINCT hour_start FROM counts) h CROSS JOIN (SELECT DISTINCT service FROM counts) s
  LEFT JOIN counts c ON c.hour_start = h.hour_start AND c.service = s.service
), expected AS (
  SELECT *, avg(requests) OVER (PARTITION BY service, hour(hour_start) ORDER BY hour_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS expected
  FROM filled
)
SELECT *, (requests - expected) / sqrt(greatest(expected, 1)) AS score FROM expected
"""
