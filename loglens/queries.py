"""Ready-to-run queries over a log warehouse folder.

Each function takes a SparkSession and the folder holding the tables (one
``<table>.parquet`` dataset each, see ``loglens.sources.tables``) and returns a
DataFrame; nothing is collected to the driver. Queries that publish files write
under the session's checkpoint folder (``loglens.workspace``).
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import workspace
from loglens.functions.times import utc_date
from loglens.operators import concurrency, incidents, ingest, reports, retries, sketches, traffic
from loglens.operators import lines as lines_ops
from loglens.plans import corpus, hourly, incremental, publish, release, replay
from loglens.sinks import jsonl as jsonl_sink
from loglens.sinks import summary as summary_sink
from loglens.sinks.parquet import write_table
from loglens.sources import jsonl as jsonl_source
from loglens.sources import tables


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.valid_requests(tables.request_events(spark, tables_dir))


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.classify(tables.access_lines(spark, tables_dir))


# ---- report tables over the typed request feed -------------------------------------

def endpoint_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per endpoint and method: volume, server errors and rate, mean and approximate
    p50/p95/p99 latency, MiB served."""
    return reports.endpoint_stats(_requests(spark, tables_dir))


def endpoint_stats_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """endpoint_stats with exact, interpolated, unrounded percentiles."""
    return reports.endpoint_stats_exact(_requests(spark, tables_dir))


def error_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, server errors and rate per service per one-minute window, highest rate first."""
    return reports.error_timeline(_requests(spark, tables_dir), 60)


def error_timeline_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error timeline with one-hour windows."""
    return reports.error_timeline(_requests(spark, tables_dir), 3600)


def error_timeline_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error rate per service over five-minute windows sliding every minute."""
    return reports.error_timeline_sliding(_requests(spark, tables_dir))


def service_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and region: requests, server and client errors, approximate p95."""
    return reports.service_health(_requests(spark, tables_dir))


def service_health_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """service_health with an exact p95."""
    return reports.service_health_exact(_requests(spark, tables_dir))


def service_health_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service health with per-service subtotals and a grand total."""
    return reports.service_health_rollup(_requests(spark, tables_dir))


def top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1,000 busiest users with server errors and MiB served."""
    return reports.top_users(_requests(spark, tables_dir))


# ---- raw line ingest ----------------------------------------------------------------

def classify_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with exactly one reason."""
    return ingest.classify_lines(tables.access_lines(spark, tables_dir))


def scan_jsonl_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tolerant read of the lines against the fixed schema, raw text kept for bad lines."""
    return ingest.scan_records(_classified(spark, tables_dir))


def accepted_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid request records from raw lines with parsed time and status flags."""
    return ingest.accepted_records(_classified(spark, tables_dir))


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines with raw text and reason."""
    return ingest.quarantined_records(_classified(spark, tables_dir))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time text of readable lines and the instant it names (null if invalid)."""
    return ingest.event_time_texts(_classified(spark, tables_dir))


def count_physical_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of physical lines, blank and repeated lines included."""
    return tables.access_lines(spark, tables_dir).agg(F.count(F.lit(1)).alias("physical_lines"))


def row_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines reconciled with accepted, rejected and blank lines."""
    return ingest.row_accounting(_classified(spark, tables_dir))


def accounting_by_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line accounting per landed shard."""
    return ingest.accounting_by_shard(_classified(spark, tables_dir))


# ---- traffic breakdowns ----------------------------------------------------------------

def status_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request row with 0/1 server- and client-error flags."""
    return traffic.status_flags(tables.request_events(spark, tables_dir))


def status_code_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per service and status code with each code's share of the service."""
    return traffic.status_code_breakdown(tables.request_events(spark, tables_dir))


def agent_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic, distinct users and server errors per user-agent string."""
    return traffic.agent_traffic(tables.request_events(spark, tables_dir))


def distinct_users_per_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users per service."""
    return traffic.distinct_users_per_service(tables.request_events(spark, tables_dir))


def distinct_users_per_service_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per service in one bounded-memory pass."""
    return sketches.distinct_users_per_service_approx(tables.request_events(spark, tables_dir))


def heavy_hitter_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users sending at least 1% of requests, with estimated counts, in bounded memory."""
    return sketches.heavy_hitter_users_approx(tables.request_events(spark, tables_dir))


def latency_percentiles_by_region_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 latency per region."""
    return sketches.latency_percentiles_by_region_approx(tables.request_events(spark, tables_dir))


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency per endpoint in power-of-two millisecond buckets."""
    return traffic.latency_histogram(tables.request_events(spark, tables_dir))


def key_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent value and its share for each grouping key."""
    return traffic.key_skew_report(tables.request_events(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests reaching the collector over ten minutes late, per service and hour."""
    return traffic.late_arrivals(tables.request_events(spark, tables_dir))


def slowest_requests_per_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten slowest requests of each endpoint."""
    return traffic.slowest_requests_per_endpoint(tables.request_events(spark, tables_dir))


def deduplicate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request rows with collector re-deliveries removed."""
    return traffic.deduplicate_requests(tables.request_events(spark, tables_dir))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user sessions split by more than thirty minutes of silence."""
    return traffic.user_sessions(tables.request_events(spark, tables_dir))


def route_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per catalogued route, including routes that received none."""
    return traffic.route_traffic(tables.request_events(spark, tables_dir), tables.route_catalog(spark, tables_dir))


def unknown_route_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests to paths the route catalog does not know."""
    return traffic.unknown_route_traffic(
        tables.request_events(spark, tables_dir), tables.route_catalog(spark, tables_dir)
    )


# ---- incidents and latency baselines ---------------------------------------------------

# The request feed covers 2026-06-01 to 2026-06-04 UTC; the first two days train baselines.
TRAINING_CUTOFF = dt.datetime(2026, 6, 3, tzinfo=dt.timezone.utc)


def peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most requests each service handles at the same moment, per hour."""
    return concurrency.peak_concurrency(tables.request_events(spark, tables_dir))


def retries_after_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often users repeat a request after a server error, and whether that works."""
    return retries.retries_after_errors(tables.request_events(spark, tables_dir))


def traffic_surges_and_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly requests of each service against the same hour of earlier days."""
    return traffic.traffic_surges_and_drops(tables.request_events(spark, tables_dir))


def incident_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detected error incidents: runs of hot five-minute windows per service."""
    return incidents.incident_windows(tables.request_events(spark, tables_dir))


def undeclared_error_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detected incidents that no declared incident overlaps."""
    detected = incidents.incident_windows(tables.request_events(spark, tables_dir))
    return incidents.undeclared_error_spikes(detected, tables.incidents(spark, tables_dir))


def incident_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic and error rate during each declared incident against the hour before."""
    return incidents.incident_impact(tables.request_events(spark, tables_dir), tables.incidents(spark, tables_dir))


def incident_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What produced each declared incident's errors beyond its share of traffic."""
    return incidents.incident_drivers(tables.request_events(spark, tables_dir), tables.incidents(spark, tables_dir))


def error_rate_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each service minute's error rate scored against the service's previous hour."""
    return incidents.error_rate_zscores(tables.request_events(spark, tables_dir))


def tune_error_rate_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error-rate threshold that best separates declared-incident windows."""
    return incidents.tune_error_rate_threshold(
        tables.request_events(spark, tables_dir), tables.incidents(spark, tables_dir)
    )


def incident_minute_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident likelihood per service minute from a model trained on the first two days."""
    return incidents.incident_minute_classifier(
        tables.request_events(spark, tables_dir), tables.incidents(spark, tables_dir), TRAINING_CUTOFF
    )


def latency_baseline_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests above each endpoint's p99 baseline of the first two days, per later hour."""
    return incidents.latency_baseline_outliers(tables.request_events(spark, tables_dir), TRAINING_CUTOFF)


# ---- jobs that publish files ------------------------------------------------------------
# Each run writes under a fresh folder of the session's shared checkpoint folder and
# returns what it published, read back.

# Requests received before this instant form the first upsert batch, the rest the second.
MERGE_SPLIT = dt.datetime(2026, 6, 3, tzinfo=dt.timezone.utc)


def publish_log_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch job over the landed lines; returns its run summary's counts."""
    out = workspace.new_folder(spark, "log-reports")
    return publish.publish_log_reports(spark, tables.access_lines(spark, tables_dir), out)


def audit_log_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report tables built aside, checked as written and released together; returns the checks."""
    out = workspace.new_folder(spark, "audited-reports")
    return release.audit_and_release(spark, tables.access_lines(spark, tables_dir), out)


def write_report_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly error timeline written twice to one folder, then read back: a rerun replaces."""
    out = workspace.new_folder(spark, "error-timeline-hourly")
    report = reports.error_timeline(_requests(spark, tables_dir), 3600)
    write_table(report, out)
    write_table(report, out)
    return spark.read.parquet(out)


def write_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line accounting written as a JSON run summary with timings and settings, read back."""
    t0 = time.time()
    out = workspace.new_folder(spark, "run-summary")
    counts = ingest.row_accounting(_classified(spark, tables_dir)).first().asDict()
    elapsed = time.time() - t0
    summary_sink.write_run_summary(spark, out, counts, elapsed, elapsed, {"row_accounting": elapsed})
    return summary_sink.read_run_summary(spark, out).select(*summary_sink.SUMMARY_COUNTS, "reject_rate_pct")


def write_sharded_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request rows written as 8 gzip JSON-lines files and read back."""
    out = workspace.new_folder(spark, "requests-jsonl")
    jsonl_sink.write_sharded_jsonl(tables.request_events(spark, tables_dir), out, shards=8, compression="gzip")
    return jsonl_source.read_jsonl_requests(spark, out)


def daily_latency_sketch_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-endpoint latency sketches stored, then merged into multi-day percentiles."""
    out = workspace.new_folder(spark, "latency-sketches")
    daily = sketches.daily_latency_sketches(tables.request_events(spark, tables_dir))
    write_table(daily, out, partition_by=["day"])
    return sketches.merge_latency_sketches(spark.read.schema(daily.schema).parquet(out))


def publish_hourly_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly endpoint traffic published per event date, the first date then republished."""
    out = workspace.new_folder(spark, "hourly-endpoint-traffic")
    events = tables.request_events(spark, tables_dir)
    hourly.publish_hourly_partitions(events, out)
    first_day = tables.valid_requests(events).agg(F.min(utc_date("ts"))).first()[0]
    if first_day is not None:
        hourly.publish_hourly_partitions(events.where(utc_date("ts") == F.lit(first_day)), out)
    return hourly.read_hourly_partitions(spark, out)


def merge_hourly_endpoint_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts built from the first batch of received rows, then upserted with the
    second batch twice (the repeat is a no-op)."""
    out = workspace.new_folder(spark, "hourly-endpoint-counts")
    events = tables.request_events(spark, tables_dir)
    early = F.col("received_at") < F.lit(MERGE_SPLIT)
    hourly.merge_hourly_counts(spark, out, events.where(early), "received-before-split")
    hourly.merge_hourly_counts(spark, out, events.where(~early), "received-after-split")
    hourly.merge_hourly_counts(spark, out, events.where(~early), "received-after-split")
    return hourly.read_hourly_counts(spark, out)


def incremental_line_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed shards ingested over several runs as they land, with a repeated run; returns
    the typed table of accepted lines."""
    state = workspace.new_folder(spark, "incremental-ingest")
    lines = tables.access_lines(spark, tables_dir)
    landed = F.unix_micros("landed_at")
    # A shard has landed when its last line has; until then none of it is taken.
    shards = lines.groupBy("shard").agg(F.max(landed).alias("landed"))
    cuts = shards.agg(F.percentile_approx("landed", [1 / 3, 2 / 3], 1000)).first()[0] or []
    for cut in list(cuts) + list(cuts[-1:]):
        complete = shards.where(F.col("landed") <= cut).select("shard")
        incremental.ingest_new_shards(spark, lines.join(complete, "shard", "left_semi"), state)
    incremental.ingest_new_shards(spark, lines, state)
    return incremental.committed_rows(spark, state, "accepted")


def replay_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request rows recovered from rejected lines by repairs that need no guess. All lines are
    ingested first; the replay is repeated, which adds nothing."""
    state = workspace.new_folder(spark, "quarantine-replay")
    incremental.ingest_new_shards(spark, tables.access_lines(spark, tables_dir), state)
    replay.replay_quarantine(spark, state)
    replay.replay_quarantine(spark, state)
    return incremental.recovered_rows(spark, state)


# ---- raw line reports ------------------------------------------------------------------

def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines shipped more than once and where their copies landed."""
    return lines_ops.duplicate_line_report(tables.access_lines(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys of raw lines: known or not, how often null, how often wrong-typed."""
    return lines_ops.schema_drift_report(tables.access_lines(spark, tables_dir))


# ---- corpus generation -----------------------------------------------------------------
# The generators make as many rows as the request feed holds, so their work grows with it.

def _feed_size(spark: SparkSession, tables_dir: str) -> int:
    return tables.request_events(spark, tables_dir).count()


def synthesize_log_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole generator job: a corpus as large as the request feed, written as 8 gzip
    JSON-lines files and read back with each line's reason."""
    out = workspace.new_folder(spark, "synthetic-corpus")
    corpus.synthesize_log_corpus(spark, _feed_size(spark, tables_dir), out, shards=8, compression="gzip")
    return ingest.classify(corpus.corpus_lines(spark, out)).select("shard", "line_no", "line", "reason")


# ---- service-level views ---------------------------------------------------------------

def shard_landing_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after its last event each landed shard arrived."""
    return ingest.shard_landing_delay(_classified(spark, tables_dir))


def error_budget_burn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily availability and error-budget use per service against a 99.9% target."""
    return traffic.error_budget_burn(tables.request_events(spark, tables_dir))


def region_latency_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's exact p95 latency per endpoint against the endpoint's overall p95."""
    return traffic.region_latency_skew(tables.request_events(spark, tables_dir))


def endpoint_latency_hourly_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact p50/p95/p99 latency per endpoint per UTC hour."""
    return traffic.endpoint_latency_hourly_exact(tables.request_events(spark, tables_dir))


def error_budget_burn_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error-budget burn rate per service over six-hour windows sliding every hour."""
    return traffic.error_budget_burn_sliding(tables.request_events(spark, tables_dir))


def top_users_25(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 busiest users; a small cut that can fall inside a tie of request counts,
    where the smaller user_id wins (null last)."""
    return reports.top_users(_requests(spark, tables_dir), 25)
