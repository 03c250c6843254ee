"""Bounded-memory summaries: distinct counts, heavy hitters and mergeable quantile sketches."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.stats import nan_as_inf, nan_flag, percentile_sketch, restore_nan
from loglens.functions.times import utc_date

# Relative standard error of the HyperLogLog++ distinct counts (about 12 KB per group).
DISTINCT_RSD = 0.01
# Accuracy of the region percentiles: rank error at most n / 1000.
REGION_PERCENTILE_ACCURACY = 1000
# KLL sketch size: normalized rank error well under 0.5% at this k.
KLL_K = 2000


def _valid(events: DataFrame) -> DataFrame:
    return events.where(F.col("ts").isNotNull() & F.col("status").isNotNull())


def distinct_users_per_service_approx(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Requests (exact) and approximate distinct users per service in one pass."""
    return _valid(events).groupBy("service").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
    )


def latency_percentiles_by_region_approx(
    events: DataFrame, accuracy: int = REGION_PERCENTILE_ACCURACY
) -> DataFrame:
    """Requests and approximate p50, p90, p99 latency per region (rank error <= n / accuracy).

    All three come from one sketch per group, so they are ordered p50 <= p90 <= p99.
    """
    g = _valid(events).groupBy("region").agg(
        F.count(F.lit(1)).alias("requests"),
        percentile_sketch("latency_ms", [0.5, 0.9, 0.99], accuracy).alias("_p"),
        nan_flag("latency_ms").alias("_nan"),
    )
    return g.select(
        "region", "requests",
        *[restore_nan(F.col("_p")[i], F.col("_nan")).alias(n) for i, n in enumerate(("p50_ms", "p90_ms", "p99_ms"))],
    )


# ---- heavy hitters -------------------------------------------------------------------

def _misra_gries(counters: int):
    """Per task: a Misra-Gries summary of the user column with at most ``counters`` entries.

    Each Arrow batch is counted exactly and merged into the running summary; when the
    summary grows past 4 x counters it is pruned by subtracting the (counters + 1)-th
    largest count. Merging and pruning keep every estimate within rows_seen /
    (counters + 1) below the true count, and memory stays bounded whatever the data.
    The task also reports how many rows it saw, under kind 'total'.
    """

    def prune(s: pd.Series) -> pd.Series:
        if len(s) <= counters:
            return s
        cut = s.nlargest(counters + 1).iloc[-1]
        s = s - cut
        return s[s > 0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            counts = pdf["user_id"].value_counts(dropna=True)
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > 4 * counters:
                summary = prune(summary)
        summary = prune(summary)
        yield pd.DataFrame({
            "kind": ["user"] * len(summary) + ["total"],
            "user_id": list(summary.index.astype(str)) + [None],
            "cnt": list(summary.values.astype("int64")) + [rows],
        })

    return run


def heavy_hitter_users_approx(events: DataFrame, share: float = 0.01, counters: int = 1000) -> DataFrame:
    """Users sending at least ``share`` of all valid requests, with estimated counts.

    Each task summarises its rows with ``counters`` Misra-Gries counters; summaries are
    merged by adding counters per user (a shuffle of at most ``counters`` rows per task)
    and pruned once more by the (counters + 1)-th largest sum. With N rows, every
    estimate lies in [c - N / (counters + 1), c], so reporting users whose estimate
    reaches (share - 1 / (counters + 1)) x N returns every user at or above the share
    and none below share - 2 / (counters + 1). Null user ids are never reported.
    """
    summaries = _valid(events).select("user_id").mapInPandas(
        _misra_gries(counters), "kind string, user_id string, cnt long"
    )
    merged = summaries.groupBy("kind", "user_id").agg(F.sum("cnt").alias("cnt"))
    # The total row counts every row, so it is never below a user's counter: the
    # counters + 2 largest rows hold it and the counters + 1 largest users. Bounded by
    # construction, so the final window runs over at most counters + 2 rows.
    small = merged.orderBy(F.col("cnt").desc(), F.col("kind").desc(), "user_id").limit(counters + 2)
    everything = Window.partitionBy()
    is_user = F.col("kind") == "user"
    n_total = F.max(F.when(~is_user, F.col("cnt"))).over(everything)
    kept = F.count(F.when(is_user, 1)).over(everything)
    cut = F.when(kept > counters, F.min(F.when(is_user, F.col("cnt"))).over(everything)).otherwise(F.lit(0))
    est = small.select("kind", "user_id", (F.col("cnt") - cut).alias("est_requests"), n_total.alias("_n"))
    threshold = (F.lit(share) - F.lit(1.0 / (counters + 1))) * F.col("_n")
    return est.where(is_user & (F.col("est_requests") > 0) & (F.col("est_requests") >= threshold)).select(
        "user_id", F.col("est_requests").cast("long").alias("est_requests")
    )


# ---- mergeable daily latency sketches --------------------------------------------------

def daily_latency_sketches(events: DataFrame, k: int = KLL_K) -> DataFrame:
    """One KLL latency sketch per (UTC date, endpoint), with the exact request count.

    The sketch sees NaN as +Infinity (it would skip NaN otherwise), and has_nan records
    whether the day held one, so merged percentiles rank NaN above every number.
    """
    return _valid(events).groupBy(utc_date("ts").alias("day"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.kll_sketch_agg_double(nan_as_inf("latency_ms"), k).alias("latency_sketch"),
        nan_flag("latency_ms").alias("has_nan"),
    )


def merge_latency_sketches(daily: DataFrame, percentiles: tuple[float, ...] = (0.5, 0.99)) -> DataFrame:
    """Merge stored daily sketches per endpoint into multi-day percentiles, without request rows."""
    merged = daily.groupBy("endpoint").agg(
        F.sum("requests").cast("long").alias("requests"),
        F.kll_merge_agg_double("latency_sketch").alias("_s"),
        F.sum(F.kll_sketch_get_n_double("latency_sketch")).alias("_n"),
        F.max("has_nan").alias("_nan"),
    )
    cols = [
        F.when(
            F.col("_n") > 0, restore_nan(F.kll_sketch_get_quantile_double("_s", F.lit(p)), F.col("_nan"))
        ).alias(f"p{int(round(p * 100))}_ms")
        for p in percentiles
    ]
    return merged.select("endpoint", "requests", *cols)
