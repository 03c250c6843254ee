"""Hourly endpoint traffic: a date-partitioned published table and a keyed upsert.

Both reduce request rows to one row per (hour_start, service, endpoint) with requests,
5xx count and byte sum; keys are kept as stored and null is a key value of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.times import hour_start, utc_date
from loglens.sinks.parquet import read_table_or_none, write_table

KEYS = ["hour_start", "service", "endpoint"]


def hourly_endpoint_counts(events: DataFrame) -> DataFrame:
    """Requests, 5xx and bytes per (UTC hour, service, endpoint) over rows with ts and status."""
    return (
        events.where(F.col("ts").isNotNull() & F.col("status").isNotNull())
        .groupBy(hour_start("ts").alias("hour_start"), "service", "endpoint")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("status") >= 500, 1)).alias("errors"),
            F.sum("bytes").alias("bytes"),
        )
    )


# ---- date-partitioned publishing ---------------------------------------------------

def publish_hourly_partitions(events: DataFrame, path: str) -> None:
    """Publish hourly endpoint traffic partitioned by UTC event date.

    Only the dates present in ``events`` are replaced; other dates stay as they are, so
    republishing one day's rows rewrites that day's partition alone.
    """
    counts = hourly_endpoint_counts(events).withColumn("event_date", utc_date("hour_start"))
    write_table(counts, path, partition_by=["event_date"], replace_partitions=True)


def read_hourly_partitions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("event_date", *KEYS, "requests", "errors", "bytes")


# ---- keyed upsert ------------------------------------------------------------------

def _snapshot(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/data/version={version}"


def _applied(spark: SparkSession, path: str) -> DataFrame | None:
    return read_table_or_none(spark, f"{path.rstrip('/')}/log")


def current_version(spark: SparkSession, path: str) -> int | None:
    """Newest committed version of the table, or None before the first merge."""
    log = _applied(spark, path)
    if log is None:
        return None
    v = log.agg(F.max("version")).first()[0]
    return None if v is None else int(v)


def read_hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    """The table as of its newest committed version."""
    v = current_version(spark, path)
    if v is None:
        raise ValueError(f"no committed version under {path}")
    return spark.read.parquet(_snapshot(path, v))


def merge_hourly_counts(spark: SparkSession, path: str, events: DataFrame, batch_id: str) -> bool:
    """Upsert the hourly counts of ``events`` into the table at ``path`` under ``batch_id``.

    Counts of an existing key are added to its row, new keys are inserted. Each merge
    writes a new version of the table next to the old one and then appends one row to
    the version log naming the version and every batch applied so far; readers use the
    newest logged version, so a merge that stops before its log row leaves the table
    as it was. A batch id already in the log is a no-op, so merging the same batch
    twice changes nothing. Returns whether the batch was applied.

    Where a table format with MERGE INTO (Delta Lake, Apache Iceberg) is on the
    classpath, the same upsert is one MERGE statement keyed on (hour_start, service,
    endpoint) with null-safe key equality; this version needs only Parquet.
    """
    log = _applied(spark, path)
    applied: list[str] = []
    version = None
    if log is not None:
        last = log.orderBy(F.col("version").desc()).limit(1).collect()
        if last:
            version, applied = int(last[0].version), list(last[0].batches)
    if batch_id in applied:
        return False

    incoming = hourly_endpoint_counts(events)
    if version is None:
        merged = incoming
    else:
        current = spark.read.parquet(_snapshot(path, version))
        old = current.select(*[F.col(c).alias(f"_old_{c}") for c in KEYS + ["requests", "errors", "bytes"]])
        # Null-safe keys: a null service or endpoint is a key value of its own. A key present
        # on one side only takes its value from that side.
        cond = None
        for k in KEYS:
            c = F.col(f"_old_{k}").eqNullSafe(F.col(k))
            cond = c if cond is None else cond & c
        joined = old.join(incoming, cond, "full_outer")
        matched_old = F.col("_old_requests").isNotNull()
        merged = joined.select(
            *[F.when(matched_old, F.col(f"_old_{k}")).otherwise(F.col(k)).alias(k) for k in KEYS],
            (F.coalesce("_old_requests", F.lit(0)) + F.coalesce("requests", F.lit(0))).alias("requests"),
            (F.coalesce("_old_errors", F.lit(0)) + F.coalesce("errors", F.lit(0))).alias("errors"),
            F.when(F.col("_old_bytes").isNull(), F.col("bytes"))
            .when(F.col("bytes").isNull(), F.col("_old_bytes"))
            .otherwise(F.col("_old_bytes") + F.col("bytes"))
            .alias("bytes"),
        )
    new_version = 0 if version is None else version + 1
    write_table(merged, _snapshot(path, new_version))
    entry = spark.createDataFrame(
        [(new_version, applied + [batch_id], uuid.uuid4().hex)], "version long, batches array<string>, commit string"
    )
    entry.write.mode("append").parquet(f"{path.rstrip('/')}/log")
    return True



# ---- expected-result SQL (DuckDB) over request_events, used in tests ----

HOURLY_ENDPOINT_COUNTS_SQL = """
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour_start, service, endpoint,
       count(*)::BIGINT AS requests, count(*) FILTER (WHERE status >= 500)::BIGINT AS errors,
       sum(bytes)::BIGINT AS bytes
FROM request_events WHERE ts IS NOT NULL AND status IS NOT NULL
GROUP BY 1, 2, 3
"""

HOURLY_PARTITIONS_SQL = f"""
SELECT CAST(to_timestamp((epoch_us(hour_start) // 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS event_date,
       *
FROM ({HOURLY_ENDPOINT_COUNTS_SQL})
"""
