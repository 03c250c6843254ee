"""How many requests are in flight at once.

Every request is two events: it starts, and it ends. A running sum of starts minus ends gives
the requests in flight at any moment. To take that sum in parallel, time is cut into seconds:
each second's events are summed in order by themselves, and start from what the seconds and
hours before it left running. Requests that last for hours or days are carried along that way
without a row for each hour they span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.times import floor_div

_SECOND = 1_000_000
_HOUR = 3600 * _SECOND
#: Latencies beyond this many milliseconds (over 3,000 years) outlast any log alike.
_LONGEST = 1e14


def duration_micros(latency_ms: Column) -> Column:
    """Milliseconds as whole microseconds, rounded half up in decimal, at least one."""
    exact = F.least(latency_ms, F.lit(_LONGEST)).cast("decimal(38,18)")
    return F.greatest(F.lit(1), (F.round(exact, 3).cast("decimal(20,3)") * 1000).cast("long"))


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Per service and UTC hour in which a request starts: requests, the most of the service's
    requests in flight at the start of one of them, and the first moment with that many.

    A request counts from its ts until latency_ms later, that moment excluded. Rows without ts,
    status, service or a finite latency above 0 are left out; repeated rows count each time.
    """
    latency = F.col("latency_ms")
    timed = events.where("ts IS NOT NULL AND status IS NOT NULL AND service IS NOT NULL").where((latency > 0) & (latency < float("inf")))
    start = F.unix_micros("ts")
    both = F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change")),
        F.struct((start + duration_micros(latency)).alias("at"), F.lit(-1).alias("change")),
    )
    change = F.col("change")
    changes = timed.select("service", F.explode(both).alias("event")).select("service", "event.*")
    changes = changes.withColumns({"hour": floor_div(F.col("at"), _HOUR), "second": floor_div(F.col("at"), _SECOND)})
    moments = changes.groupBy("service", "hour", "second", "at").agg(F.sum(change).alias("change"), F.count_if(change > 0).alias("starts"))

    # What is running when a second begins: at most one row for each second, and one for each hour.
    seconds = changes.groupBy("service", "hour", "second").agg(F.sum(change).alias("change"))
    hours = seconds.groupBy("service", "hour").agg(F.sum(change).alias("change"))
    carried = hours.select("service", "hour", _before("change", "hour", "service").alias("carried"))
    running = seconds.join(carried, ["service", "hour"])
    running = running.select("service", "hour", "second", (F.col("carried") + _before("change", "second", "service", "hour")).alias("running"))

    within = Window.partitionBy("service", "hour", "second").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = moments.withColumn("in_second", F.sum(change).over(within)).where("starts > 0").join(running, ["service", "hour", "second"])
    peak = F.max(F.struct((F.col("running") + F.col("in_second")).alias("in_flight"), (-F.col("at")).alias("earlier"))).alias("peak")
    return counted.groupBy("service", "hour").agg(F.sum("starts").alias("requests"), peak).select(
        "service",
        F.timestamp_micros(F.col("hour") * _HOUR).alias("hour_start"),
        "requests",
        F.col("peak.in_flight").alias("peak_in_flight"),
        F.timestamp_micros(-F.col("peak.earlier")).alias("peak_at"),
    )


def _before(value: str, order: str, *keys: str) -> Column:
    """Sum of ``value`` over the earlier rows with the same keys, 0 for the first."""
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(earlier), F.lit(0))


PEAK_CONCURRENCY_SQL = """
WITH timed AS (
  SELECT service, epoch_us(ts) AS started,
         greatest(1, (round(latency_ms::DECIMAL(28,9), 3) * 1000)::BIGINT) AS lasted
  FROM request_events
  WHERE ts IS NOT NULL AND status IS NOT NULL AND service IS NOT NULL AND latency_ms > 0 AND isfinite(latency_ms)
), moments AS (
  SELECT service, moment, sum(change) AS change, count(*) FILTER (WHERE change > 0) AS starts
  FROM (SELECT service, started AS moment, 1 AS change FROM timed
        UNION ALL SELECT service, started + lasted, -1 FROM timed) GROUP BY service, moment
), running AS (
  SELECT service, moment, starts, sum(change) OVER (PARTITION BY service ORDER BY moment) AS in_flight FROM moments
)
SELECT service, to_timestamp((moment // 3600000000) * 3600) AS hour_start, sum(starts)::BIGINT AS requests,
       max(in_flight)::BIGINT AS peak_in_flight, make_timestamptz(arg_max(moment, in_flight * 10000000000000000::HUGEINT - moment)) AS peak_at
FROM running WHERE starts > 0 GROUP BY service, moment // 3600000000
"""
