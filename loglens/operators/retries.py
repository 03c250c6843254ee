"""Requests that users repeat after a server error.

Whether a failure is retried depends only on the next request like it, and on the next one
that succeeds. Both are running minima over later rows, so no failure is paired with its
retries. Time is cut into buckets as long as the retry window: what follows a failure within
the window lies in its own bucket or the next one, and of the next bucket only the first
request and the first success can matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.times import floor_div
from loglens.operators.traffic import deduplicate_requests

RETRY_SECONDS = 60
_SAME = ["user_id", "method", "endpoint"]


def retries_after_errors(events: DataFrame, within_seconds: int = RETRY_SECONDS) -> DataFrame:
    """Per service: failures (status >= 500), those retried, and those with a retry that works.

    A retry has the failure's user_id, method and endpoint as stored, any service, and comes
    after it by at most ``within_seconds``. Rows without ts, status or one of these keys are
    left out; rows identical in every column count once. A null service is a group of its own.
    """
    width = within_seconds * 1_000_000
    present = deduplicate_requests(events).dropna(subset=["ts", "status", *_SAME])
    at, worked = F.col("at"), F.col("worked")
    requests = present.select(*_SAME, "service", F.unix_micros("ts").alias("at"), (F.col("status") < 500).alias("worked"))
    requests = requests.withColumn("bucket", floor_div(at, width))
    firsts = requests.groupBy(*_SAME, "bucket").agg(F.min(at).alias("first"), F.min(F.when(worked, at)).alias("first_worked"))
    seen_before = firsts.select(
        *_SAME,
        F.lit(None).cast("string").alias("service"),
        (F.col("bucket") - 1).alias("bucket"),
        F.explode(F.array("first", "first_worked")).alias("at"),
        F.col("first_worked"),
    ).where(at.isNotNull()).withColumn("worked", at.eqNullSafe(F.col("first_worked"))).drop("first_worked")

    rows = requests.withColumn("own", F.lit(True)).unionByName(seen_before.withColumn("own", F.lit(False)))
    later = Window.partitionBy(*_SAME, "bucket").orderBy(at.desc()).rangeBetween(Window.unboundedPreceding, -1)
    followed = rows.withColumns({"next": F.min(at).over(later), "next_worked": F.min(F.when(worked, at)).over(later)})
    failures = followed.where(F.col("own") & ~worked)
    return failures.groupBy("service").agg(
        F.count("*").alias("failures"),
        F.count_if(F.col("next") <= at + width).alias("retried"),
        F.count_if(F.col("next_worked") <= at + width).alias("recovered"),
    )


RETRIES_AFTER_ERRORS_SQL = """
WITH requests AS (
  SELECT DISTINCT * FROM request_events
  WHERE ts IS NOT NULL AND status IS NOT NULL AND user_id IS NOT NULL AND method IS NOT NULL AND endpoint IS NOT NULL
), failures AS (SELECT row_number() OVER () AS id, * FROM requests WHERE status >= 500
), retries AS (
  SELECT f.id, min(r.status) < 500 AS recovered
  FROM failures f JOIN requests r ON r.user_id = f.user_id AND r.method = f.method AND r.endpoint = f.endpoint
   AND r.ts > f.ts AND r.ts <= f.ts + INTERVAL 60 SECOND
  GROUP BY f.id
)
SELECT service, count(*)::BIGINT AS failures, count(r.id)::BIGINT AS retried, count(*) FILTER (WHERE recovered)::BIGINT AS recovered
FROM failures f LEFT JOIN retries r ON r.id = f.id GROUP BY service
"""
