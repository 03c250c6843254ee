"""Live reports over a stream of request rows arriving in received_at order.

Lateness is measured per row: a row whose received_at is more than the allowance after
its ts is late, counts in no window and goes to the late-row side output instead. The
windowed reports also set a watermark of the same allowance on ts, which bounds their
state: a window is emitted once, in append mode, when the watermark passes its end,
and its state is dropped. Because rows arrive in received_at order and never before
their ts, every on-time row is still ahead of the watermark when it arrives, so the
watermark drops nothing the lateness rule counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.numeric import pct_half_up
from loglens.functions.stats import nan_flag, percentile_sketch, restore_nan
from loglens.functions.times import seconds_between

LATENESS_SECONDS = 600


def _delay_micros() -> Column:
    return F.unix_micros("received_at") - F.unix_micros("ts")


def _valid(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("ts").isNotNull() & F.col("status").isNotNull())


def on_time_rows(stream: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Rows with ts and status that reached the collector within the allowance."""
    return _valid(stream).where(_delay_micros() <= F.lit(lateness_seconds * 1_000_000))


def late_rows(stream: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """The rows on_time_rows leaves out for lateness, unchanged, plus delay_s in seconds."""
    return (
        _valid(stream)
        .where(_delay_micros() > F.lit(lateness_seconds * 1_000_000))
        .withColumn("delay_s", seconds_between("received_at", "ts"))
    )


def _watermarked(stream: DataFrame, lateness_seconds: int) -> DataFrame:
    return on_time_rows(stream, lateness_seconds).withWatermark("ts", f"{lateness_seconds} seconds")


def error_timeline_stream(
    stream: DataFrame, window: str = "1 minute", lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Requests, 5xx and rate per service per tumbling event-time window, emitted once
    per window when final (append mode)."""
    g = _watermarked(stream, lateness_seconds).groupBy(F.window("ts", window).alias("w"), "service").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") >= 500, 1)).alias("errors"),
    )
    return g.select(
        F.col("w.start").alias("window_start"), "service", "requests", "errors",
        pct_half_up("errors", "requests", 2).alias("error_rate_pct"),
    )


def endpoint_p95_stream(
    stream: DataFrame, window: str = "5 minutes", lateness_seconds: int = LATENESS_SECONDS, accuracy: int = 1000
) -> DataFrame:
    """Requests and approximate p95 latency per endpoint per tumbling window (rank error at
    most n / accuracy), emitted once per window when final."""
    g = _watermarked(stream, lateness_seconds).groupBy(F.window("ts", window).alias("w"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        percentile_sketch("latency_ms", 0.95, accuracy).alias("_p95"),
        nan_flag("latency_ms").alias("_nan"),
    )
    return g.select(
        F.col("w.start").alias("window_start"), "endpoint", "requests",
        restore_nan(F.col("_p95"), F.col("_nan")).alias("p95_ms"),
    )


def service_health_counts_stream(stream: DataFrame) -> DataFrame:
    """Running requests, 5xx and 4xx per (service, region); no row is dropped for lateness,
    so this runs in update mode without a watermark (state is one row per key)."""
    return _valid(stream).groupBy("service", "region").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") >= 500, 1)).alias("server_errors"),
        F.count(F.when(F.col("status").between(400, 499), 1)).alias("client_errors"),
    )


# ---- expected-result SQL (DuckDB) for the final results once the whole table has streamed ----

_ON_TIME = ("FROM request_events WHERE ts IS NOT NULL AND status IS NOT NULL "
            "AND epoch_us(received_at) - epoch_us(ts) <= 600000000")

STREAM_ERROR_TIMELINE_SQL = f"""
SELECT to_timestamp((epoch_us(ts) // 60000000) * 60) AS window_start, service,
       count(*)::BIGINT AS requests, count(*) FILTER (WHERE status >= 500)::BIGINT AS errors,
       ((20000 * count(*) FILTER (WHERE status >= 500) + count(*)) // (2 * count(*))) / 100.0 AS error_rate_pct
{_ON_TIME}
GROUP BY 1, 2
"""

STREAM_ENDPOINT_P95_SQL = f"""
SELECT to_timestamp((epoch_us(ts) // 300000000) * 300) AS window_start, endpoint, count(*)::BIGINT AS requests,
       quantile_disc(latency_ms, 0.95) AS p95_ms
{_ON_TIME}
GROUP BY 1, 2
"""

STREAM_LATE_ROW_CAPTURE_SQL = """
SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 AS delay_s
FROM request_events WHERE ts IS NOT NULL AND status IS NOT NULL
  AND epoch_us(received_at) - epoch_us(ts) > 600000000
"""

STREAM_SERVICE_HEALTH_COUNTS_SQL = """
SELECT service, region, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE status >= 500)::BIGINT AS server_errors,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499)::BIGINT AS client_errors
FROM request_events WHERE ts IS NOT NULL AND status IS NOT NULL
GROUP BY service, region
"""
