"""Incident detection and incident analytics.

Request rows are first reduced to one row per (service, time window); every later
step (runs of hot windows, baselines, threshold search, model training) works on
those window rows, whose number grows with the time span and the services, not
with traffic. Reports that need an incident's own rows meet them by service and hour, so
a request is only compared with incidents of its hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.numeric import pct_half_up
from loglens.functions.stats import percentile_sketch
from loglens.functions.times import epoch_bucket_index, hour_start
from loglens.operators.joins import join_on_keys
from loglens.operators.prefix import running_sums_from_top
from loglens.operators.quantiles import exact_percentiles
from loglens.workspace import shared_root

_US = 1_000_000
DRIVER_DIMENSIONS = ["endpoint", "method", "region", "user_agent"]


def _valid(events: DataFrame, *extra: str) -> DataFrame:
    cond = F.col("ts").isNotNull() & F.col("status").isNotNull()
    for c in extra:
        cond = cond & F.col(c).isNotNull()
    return events.where(cond)


def _errors() -> Column:
    return F.count(F.when(F.col("status") >= 500, 1))


def _bucket_time(index: Column, seconds: int) -> Column:
    return F.timestamp_micros(index * F.lit(seconds * _US))


def service_windows(events: DataFrame, seconds: int) -> DataFrame:
    """Requests and 5xx per (service, tumbling window index) over rows with ts, status and service."""
    return (
        _valid(events, "service")
        .groupBy("service", epoch_bucket_index("ts", seconds).alias("_b"))
        .agg(F.count(F.lit(1)).alias("requests"), _errors().alias("errors"))
    )


def incident_windows(
    events: DataFrame, seconds: int = 300, min_errors: int = 3, min_share: tuple[int, int] = (1, 5)
) -> DataFrame:
    """Runs of consecutive hot windows per service.

    A (service, window) is hot with at least ``min_errors`` 5xx rows making up at least
    min_share[0] / min_share[1] of its rows (compared in integers). Hot windows that
    follow each other without a gap form one incident: started_at is the first window's
    start, ended_at the last window's end.
    """
    num, den = min_share
    hot = service_windows(events, seconds).where(
        (F.col("errors") >= min_errors) & (F.col("errors") * den >= F.col("requests") * num)
    )
    run = F.col("_b") - F.row_number().over(Window.partitionBy("service").orderBy("_b"))
    runs = hot.withColumn("_run", run).groupBy("service", "_run").agg(
        F.min("_b").alias("_first"),
        F.max("_b").alias("_last"),
        F.count(F.lit(1)).alias("windows"),
        F.sum("requests").cast("long").alias("requests"),
        F.sum("errors").cast("long").alias("errors"),
    )
    return runs.select(
        "service",
        _bucket_time(F.col("_first"), seconds).alias("started_at"),
        _bucket_time(F.col("_last") + 1, seconds).alias("ended_at"),
        "windows",
        "requests",
        "errors",
        pct_half_up("errors", "requests", 2).alias("error_rate_pct"),
    )


def _declared(incidents: DataFrame) -> DataFrame:
    return incidents.select(
        "incident_id",
        F.col("service").alias("_i_service"),
        F.col("started_at").alias("_i_start"),
        F.col("ended_at").alias("_i_end"),
    )


def _overlaps(start: Column, end: Column) -> Column:
    """[start, end) overlaps a declared [started_at, ended_at); a null end never closes."""
    return (F.col("_i_start") < end) & (F.col("_i_end").isNull() | (F.col("_i_end") > start))


def undeclared_error_spikes(detected: DataFrame, incidents: DataFrame) -> DataFrame:
    """Detected incidents that no declared incident of the same service overlaps."""
    cond = (detected["service"] == F.col("_i_service")) & _overlaps(detected["started_at"], detected["ended_at"])
    return detected.join(_declared(incidents), cond, "left_anti")


def requests_of_incidents(events: DataFrame, incidents: DataFrame, before_seconds: int = 0) -> DataFrame:
    """Valid request rows of each incident's service, from ``before_seconds`` before its start
    until its end, with incident_id and _i_start; once for each incident that holds them."""
    rows = _valid(events, "service").withColumn("_hour", hour_start("ts"))
    starts = F.col("_i_start") - F.expr(f"INTERVAL {before_seconds} SECONDS")
    not_over = lambda at: F.col("_i_end").isNull() | (at < F.col("_i_end"))
    # Hours with traffic, at most one row each per service, bound incidents that never end.
    hours = rows.select("service", "_hour").distinct()
    in_hour = (F.col("service") == F.col("_i_service")) & (F.col("_hour") > starts - F.expr("INTERVAL 1 HOUR")) & not_over(F.col("_hour"))
    spans = hours.join(_declared(incidents), in_hour).select("service", "_hour", "incident_id", "_i_start", "_i_end")
    return rows.join(spans, ["service", "_hour"]).where((F.col("ts") >= starts) & not_over(F.col("ts"))).drop("_hour", "_i_end")


def incident_drivers(events: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per declared incident and value of endpoint, method, region and user_agent: requests and
    5xx during the incident, and their shares of the incident's, to see what produced the errors
    beyond its share of traffic. Null is a value of its own; without errors their share is null."""
    dimensions = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DRIVER_DIMENSIONS])
    failed = (F.col("status") >= 500).alias("failed")
    values = requests_of_incidents(events, incidents).select("incident_id", failed, F.explode(dimensions).alias("of"))
    counts = values.groupBy("incident_id", "of.dimension", "of.value").agg(F.count("*").alias("requests"), F.count_if("failed").alias("errors"))
    # Every dimension holds each request once, so one of them gives the incident's totals.
    totals = counts.where(F.col("dimension") == DRIVER_DIMENSIONS[1]).groupBy("incident_id").agg(
        F.sum("requests").alias("_requests"), F.sum("errors").alias("_errors")
    )
    share = lambda part, whole: F.when(F.col(whole) > 0, 100 * F.col(part) / F.col(whole))
    return counts.join(totals, "incident_id").select(
        "incident_id", "dimension", "value", "requests", "errors",
        share("requests", "_requests").alias("request_share_pct"),
        share("errors", "_errors").alias("error_share_pct"),
    )


def incident_impact(events: DataFrame, incidents: DataFrame, before_seconds: int = 3600) -> DataFrame:
    """Per declared incident: traffic and 5xx rate of its service during the incident and
    in the hour before."""
    during = F.col("ts") >= F.col("_i_start")
    err = F.col("status") >= 500
    agg = requests_of_incidents(events, incidents, before_seconds).groupBy("incident_id").agg(
        F.count(F.when(during, 1)).alias("requests"),
        F.count(F.when(during & err, 1)).alias("errors"),
        F.count(F.when(~during, 1)).alias("baseline_requests"),
        F.count(F.when(~during & err, 1)).alias("_b_errors"),
    )
    out = incidents.join(agg, "incident_id", "left").select(
        "incident_id",
        "service",
        "severity",
        F.coalesce("requests", F.lit(0)).alias("requests"),
        F.coalesce("errors", F.lit(0)).alias("errors"),
        F.coalesce("baseline_requests", F.lit(0)).alias("baseline_requests"),
        F.coalesce("_b_errors", F.lit(0)).alias("_b_errors"),
    )
    return out.select(
        "incident_id", "service", "severity", "requests", "errors",
        pct_half_up("errors", "requests", 2).alias("error_rate_pct"),
        "baseline_requests",
        pct_half_up("_b_errors", "baseline_requests", 2).alias("baseline_error_rate_pct"),
    )


def error_rate_zscores(events: DataFrame, seconds: int = 60, history: int = 60, min_windows: int = 10) -> DataFrame:
    """Score each service window by how far its 5xx rate departs from the same service's
    windows of the previous ``history`` windows (population mean and deviation, needing
    at least ``min_windows`` of them)."""
    wins = service_windows(events, seconds).withColumn("rate", F.col("errors") / F.col("requests"))
    past = Window.partitionBy("service").orderBy("_b").rangeBetween(-history, -1)
    n = F.count("rate").over(past)
    mean = F.when(n >= min_windows, F.avg("rate").over(past))
    std = F.when(n >= min_windows, F.stddev_pop("rate").over(past))
    scored = wins.select(
        _bucket_time(F.col("_b"), seconds).alias("window_start"), "service", "requests", "rate",
        mean.alias("baseline_mean"), std.alias("baseline_std"),
    )
    return scored.withColumn(
        "z",
        F.when(F.col("baseline_std") > 0, (F.col("rate") - F.col("baseline_mean")) / F.col("baseline_std")),
    )


def labeled_windows(events: DataFrame, incidents: DataFrame, seconds: int = 300) -> DataFrame:
    """Service windows with their 5xx rate and label 1 when a declared incident of the
    same service overlaps the window."""
    wins = service_windows(events, seconds)
    start = _bucket_time(F.col("_b"), seconds)
    end = _bucket_time(F.col("_b") + 1, seconds)
    cond = (F.col("service") == F.col("_i_service")) & _overlaps(start, end)
    return (
        wins.join(_declared(incidents), cond, "left")
        .groupBy("service", "_b", "requests", "errors")
        .agg(F.max(F.col("incident_id").isNotNull().cast("int")).alias("label"))
        .withColumn("rate", F.col("errors") / F.col("requests"))
    )


def tune_error_rate_threshold(events: DataFrame, incidents: DataFrame, seconds: int = 300) -> DataFrame:
    """The 5xx-rate threshold among observed rates that best separates declared-incident
    windows from the rest by F1 (ties to the smallest threshold), with its precision and
    recall. Windows are first reduced to one row per distinct rate; running TP and FP
    counts over the rates in descending order are taken bucket by bucket of rates, so no
    step holds all of these rows in one task."""
    lab = labeled_windows(events, incidents, seconds)
    totals = lab.agg(F.count(F.lit(1)).alias("windows"), F.coalesce(F.sum("label"), F.lit(0)).cast("long").alias("positives"))
    by_rate = lab.groupBy("rate").agg(
        F.sum("label").cast("long").alias("_pos"), (F.count(F.lit(1)) - F.sum("label")).cast("long").alias("_neg")
    )
    # Windows at or above each threshold, counted over rates in descending order.
    cum = running_sums_from_top(by_rate, "rate", ["_pos", "_neg"]).select(
        "rate", F.col("_pos_running").alias("tp"), F.col("_neg_running").alias("fp")
    )
    # totals is one row: every threshold row takes P from it.
    one_row = totals.select(F.lit(1).alias("_k"), F.col("positives").alias("p"))
    cum = cum.withColumn("_k", F.lit(1)).join(F.broadcast(one_row), "_k").drop("_k")
    f1 = (2 * F.col("tp")) / (2 * F.col("tp") + F.col("fp") + (F.col("p") - F.col("tp")))
    best = (
        cum.where(F.col("p") > 0)
        .select(
            F.col("rate").alias("threshold"),
            f1.alias("f1"),
            (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision_score"),
            (F.col("tp") / F.col("p")).alias("recall_score"),
        )
        .orderBy(F.col("f1").desc(), F.col("threshold").asc())
        .limit(1)
    )
    # Both sides hold at most one row.
    return totals.withColumn("_k", F.lit(1)).join(F.broadcast(best.withColumn("_k", F.lit(1))), "_k", "left").select(
        "threshold", "f1", "precision_score", "recall_score", "windows", "positives"
    )


def minute_features(
    events: DataFrame, incidents: DataFrame, train_before: dt.datetime | None = None, seconds: int = 60
) -> DataFrame:
    """Per (service, minute): traffic, 5xx and 4xx rates, latency level, the 5xx rate over the
    minutes up to this one, whether the minute is before ``train_before`` (``in_training``),
    and the label 'a declared incident of the service overlaps this minute'.

    Features are known by the end of their minute: none looks ahead, and a service's
    typical latency is that of its training minutes.

    Context rates come from windows over each service's minute rows (a few thousand rows
    per service and day), never over request rows.
    """
    rows = _valid(events, "service")
    wins = rows.groupBy("service", epoch_bucket_index("ts", seconds).alias("_b")).agg(
        F.count(F.lit(1)).alias("requests"),
        _errors().alias("_errors"),
        F.count(F.when(F.col("status").between(400, 499), 1)).alias("_client"),
        percentile_sketch("latency_ms", 0.95, 1000).alias("_p95"),
    )
    # A minute holding a NaN latency sketches to +Infinity; as a feature it counts as unknown.
    wins = wins.withColumn("p95_ms", F.coalesce(F.when(F.col("_p95") < F.lit(float("inf")), F.col("_p95")), F.lit(0.0)))
    series = Window.partitionBy("service").orderBy("_b")

    def rate_over(minutes: int) -> Column:
        frame = series.rangeBetween(1 - minutes, 0)
        return F.sum("_errors").over(frame) / F.sum("requests").over(frame)

    start = _bucket_time(F.col("_b"), seconds)
    end = _bucket_time(F.col("_b") + 1, seconds)
    in_training = F.lit(True) if train_before is None else start < F.lit(train_before)
    typical_p95 = F.percentile_approx(F.when(in_training, F.col("p95_ms")), 0.5, 1000).over(Window.partitionBy("service"))
    feats = wins.select(
        "service", "_b", "requests",
        (F.col("_errors") / F.col("requests")).alias("error_rate"),
        (F.col("_client") / F.col("requests")).alias("client_error_rate"),
        "p95_ms",
        rate_over(5).alias("error_rate_5m"),
        rate_over(15).alias("error_rate_15m"),
        rate_over(60).alias("error_rate_60m"),
        F.coalesce(F.when(typical_p95 > 0, F.col("p95_ms") / typical_p95), F.lit(1.0)).alias("p95_vs_typical"),
        in_training.alias("in_training"),
    )
    cond = (F.col("service") == F.col("_i_service")) & _overlaps(start, end)
    keys = [c for c in feats.columns]
    labeled = (
        feats.join(_declared(incidents), cond, "left")
        .groupBy(*keys)
        .agg(F.max(F.col("incident_id").isNotNull().cast("double")).alias("label"))
    )
    return labeled.select(start.alias("window_start"), *[c for c in keys if c != "_b"], "label")


FEATURES = ["log_requests", "error_rate", "client_error_rate", "log_p95", "error_rate_5m",
            "error_rate_15m", "error_rate_60m", "p95_vs_typical"]


def incident_minute_classifier(
    events: DataFrame, incidents: DataFrame, train_before: dt.datetime | None = None
) -> DataFrame:
    """Train a logistic-regression incident classifier on service-minute features and
    score every minute.

    Minutes before ``train_before`` (all minutes when None) train the model; every
    minute is scored, with ``in_training`` telling the two apart so held-out quality can
    be read from the output. Training runs as distributed MLlib jobs over minute rows,
    which are computed once and kept in the shared checkpoint folder. Without training
    minutes there is no model, and all scores are null.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = minute_features(events, incidents, train_before).withColumns({
        "log_requests": F.log1p(F.col("requests").cast("double")),
        "log_p95": F.log1p(F.greatest(F.col("p95_ms"), F.lit(0.0))),
    })
    shared_root(events.sparkSession)
    feats = feats.checkpoint()
    output = ["window_start", "service", "requests", "error_rate", "client_error_rate", "p95_ms",
              "error_rate_15m", F.col("label").cast("int").alias("label"), "in_training"]
    training = feats.where("in_training")
    if training.isEmpty():
        return feats.select(*output, F.lit(None).cast("double").alias("incident_score"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="label", maxIter=100, regParam=0.001),
    ]).fit(training)
    return model.transform(feats).select(*output, F.element_at(vector_to_array("probability"), 2).alias("incident_score"))


def latency_baseline_outliers(events: DataFrame, split_at: dt.datetime) -> DataFrame:
    """Per endpoint, an exact p99 latency baseline from rows before ``split_at``, and per
    (endpoint, UTC hour) of later rows the requests above it.

    Later rows are counted per (endpoint, hour, latency) before they meet the baselines, so
    a busy endpoint brings no more rows to the join than it has distinct latencies.
    """
    rows = _valid(events)
    cut = F.lit(split_at)
    baseline = exact_percentiles(rows.where(F.col("ts") < cut), ["endpoint"], "latency_ms", [0.99],
                                 ["baseline_p99_ms"])
    later = rows.where(F.col("ts") >= cut).groupBy("endpoint", hour_start("ts").alias("hour_start"), "latency_ms")
    joined = join_on_keys(later.agg(F.count(F.lit(1)).alias("_n")), baseline, ["endpoint"], "left")
    above = F.col("latency_ms").isNotNull() & F.col("baseline_p99_ms").isNotNull() & (
        F.col("latency_ms") > F.col("baseline_p99_ms")
    )
    return joined.groupBy("endpoint", "hour_start").agg(
        F.first("baseline_p99_ms").alias("baseline_p99_ms"),
        F.sum("_n").alias("requests"),
        F.sum(F.when(above, F.col("_n")).otherwise(0)).alias("over_baseline"),
    )


# ---- expected-result SQL (DuckDB) over request_events and incidents, used in tests ----

_WINDOWS_5M = """
SELECT service, epoch_us(ts) // 300000000 AS b, count(*) AS requests, count(*) FILTER (WHERE status >= 500) AS errors
FROM request_events WHERE ts IS NOT NULL AND status IS NOT NULL AND service IS NOT NULL GROUP BY 1, 2
"""

INCIDENT_WINDOWS_SQL = f"""
WITH w AS ({_WINDOWS_5M}),
hot AS (SELECT *, b - row_number() OVER (PARTITION BY service ORDER BY b) AS run
        FROM w WHERE errors >= 3 AND errors * 5 >= requests)
SELECT service, to_timestamp(min(b) * 300) AS started_at, to_timestamp((max(b) + 1) * 300) AS ended_at,
       count(*)::BIGINT AS windows, sum(requests)::BIGINT AS requests, sum(errors)::BIGINT AS errors,
       ((20000 * sum(errors) + sum(requests)) // (2 * sum(requests))) / 100.0 AS error_rate_pct
FROM hot GROUP BY service, run
"""

UNDECLARED_ERROR_SPIKES_SQL = f"""
WITH d AS ({INCIDENT_WINDOWS_SQL})
SELECT * FROM d WHERE NOT EXISTS (
  SELECT 1 FROM incidents i WHERE i.service = d.service AND i.started_at < d.ended_at
    AND (i.ended_at IS NULL OR i.ended_at > d.started_at))
"""

INCIDENT_IMPACT_SQL = """
SELECT i.incident_id, i.service, i.severity,
       count(*) FILTER (WHERE r.ts >= i.started_at)::BIGINT AS requests,
       count(*) FILTER (WHERE r.ts >= i.started_at AND r.status >= 500)::BIGINT AS errors,
       CASE WHEN count(*) FILTER (WHERE r.ts >= i.started_at) > 0 THEN
         ((20000 * count(*) FILTER (WHERE r.ts >= i.started_at AND r.status >= 500) + count(*) FILTER (WHERE r.ts >= i.started_at))
          // (2 * count(*) FILTER (WHERE r.ts >= i.started_at))) / 100.0 END AS error_rate_pct,
       count(*) FILTER (WHERE r.ts < i.started_at)::BIGINT AS baseline_requests,
       CASE WHEN count(*) FILTER (WHERE r.ts < i.started_at) > 0 THEN
         ((20000 * count(*) FILTER (WHERE r.ts < i.started_at AND r.status >= 500) + count(*) FILTER (WHERE r.ts < i.started_at))
          // (2 * count(*) FILTER (WHERE r.ts < i.started_at))) / 100.0 END AS baseline_error_rate_pct
FROM incidents i LEFT JOIN request_events r
  ON r.service = i.service AND r.ts IS NOT NULL AND r.status IS NOT NULL
 AND r.ts >= i.started_at - INTERVAL 60 MINUTE AND (i.ended_at IS NULL OR r.ts < i.ended_at)
GROUP BY i.incident_id, i.service, i.severity
"""

INCIDENT_DRIVERS_SQL = """
WITH during AS (
  SELECT i.incident_id, r.* FROM incidents i JOIN request_events r ON r.service = i.service
  WHERE r.status IS NOT NULL AND r.ts >= i.started_at AND (i.ended_at IS NULL OR r.ts < i.ended_at)
), totals AS (
  SELECT incident_id, count(*) AS requests, count(*) FILTER (WHERE status >= 500) AS errors FROM during GROUP BY 1
), counts AS (
  SELECT incident_id, 'endpoint' AS dimension, endpoint AS value, count(*) AS requests, count(*) FILTER (WHERE status >= 500) AS errors FROM during GROUP BY 1, 3
  UNION ALL SELECT incident_id, 'method', method, count(*), count(*) FILTER (WHERE status >= 500) FROM during GROUP BY 1, 3
  UNION ALL SELECT incident_id, 'region', region, count(*), count(*) FILTER (WHERE status >= 500) FROM during GROUP BY 1, 3
  UNION ALL SELECT incident_id, 'user_agent', user_agent, count(*), count(*) FILTER (WHERE status >= 500) FROM during GROUP BY 1, 3
)
SELECT incident_id, dimension, value, c.requests::BIGINT AS requests, c.errors::BIGINT AS errors,
       100 * c.requests / t.requests AS request_share_pct, CASE WHEN t.errors > 0 THEN 100 * c.errors / t.errors END AS error_share_pct
FROM counts c JOIN totals t USING (incident_id)
"""

ERROR_RATE_ZSCORES_SQL = """
WITH w AS (
  SELECT service, epoch_us(ts) // 60000000 AS m, count(*)::BIGINT AS requests,
         count(*) FILTER (WHERE status >= 500) / count(*) AS rate
  FROM request_events WHERE ts IS NOT NULL AND status IS NOT NULL AND service IS NOT NULL GROUP BY 1, 2
), b AS (
  SELECT *, count(rate) OVER h AS n, avg(rate) OVER h AS mu, stddev_pop(rate) OVER h AS sd FROM w
  WINDOW h AS (PARTITION BY service ORDER BY m RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING)
)
SELECT to_timestamp(m * 60) AS window_start, service, requests, rate,
       CASE WHEN n >= 10 THEN mu END AS baseline_mean, CASE WHEN n >= 10 THEN sd END AS baseline_std,
       CASE WHEN n >= 10 AND sd > 0 THEN (rate - mu) / sd END AS z
FROM b
"""

TUNE_ERROR_RATE_THRESHOLD_SQL = f"""
WITH w AS ({_WINDOWS_5M}),
lab AS (
  SELECT w.*, w.errors / w.requests AS rate,
         CASE WHEN EXISTS (SELECT 1 FROM incidents i WHERE i.service = w.service
                             AND i.started_at < to_timestamp((w.b + 1) * 300)
                             AND (i.ended_at IS NULL OR i.ended_at > to_timestamp(w.b * 300))) THEN 1 ELSE 0 END
           AS label
  FROM w
), t AS (SELECT DISTINCT rate AS threshold FROM lab),
s AS (
  SELECT t.threshold, count(*) FILTER (WHERE l.rate >= t.threshold AND l.label = 1) AS tp,
         count(*) FILTER (WHERE l.rate >= t.threshold AND l.label = 0) AS fp,
         count(*) FILTER (WHERE l.rate < t.threshold AND l.label = 1) AS fn
  FROM t, lab l GROUP BY t.threshold
), best AS (
  SELECT threshold, 2 * tp / (2 * tp + fp + fn) AS f1, tp / (tp + fp) AS precision_score,
         tp / (tp + fn) AS recall_score
  FROM s WHERE tp + fn > 0 ORDER BY f1 DESC, threshold ASC LIMIT 1
)
SELECT best.threshold, best.f1, best.precision_score, best.recall_score,
       (SELECT count(*) FROM lab)::BIGINT AS windows, (SELECT sum(label) FROM lab)::BIGINT AS positives
FROM (SELECT 1) one LEFT JOIN best ON true
"""

LATENCY_BASELINE_OUTLIERS_SQL = """
WITH r AS (SELECT * FROM request_events WHERE ts IS NOT NULL AND status IS NOT NULL),
base AS (SELECT endpoint, quantile_cont(latency_ms, 0.99) AS baseline_p99_ms
         FROM r WHERE ts < TIMESTAMPTZ '2026-06-03 00:00:00+00' GROUP BY endpoint)
SELECT r.endpoint, to_timestamp((epoch_us(r.ts) // 3600000000) * 3600) AS hour_start,
       any_value(base.baseline_p99_ms) AS baseline_p99_ms, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE r.latency_ms > base.baseline_p99_ms)::BIGINT AS over_baseline
FROM r LEFT JOIN base ON r.endpoint IS NOT DISTINCT FROM base.endpoint
WHERE r.ts >= TIMESTAMPTZ '2026-06-03 00:00:00+00'
GROUP BY 1, 2
"""
