"""Parquet tables of a log warehouse folder.

A warehouse folder holds one Parquet dataset per table, named ``<table>.parquet``:
``access_lines`` (one row per landed physical line), ``request_events`` (the typed
request feed), ``incidents`` (declared incidents) and ``route_catalog`` (known
routes). Reads are lazy, so Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines: shard, line_no, landed_at, line."""
    return read_table(spark, tables_dir, "access_lines")


def request_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request feed: the ten log fields with a timestamp ts, plus received_at."""
    return read_table(spark, tables_dir, "request_events")


def incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared incidents: incident_id, service, started_at, ended_at, severity, title."""
    return read_table(spark, tables_dir, "incidents")


def route_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known routes: route_id, endpoint, service, owner, added_at, retired_at."""
    return read_table(spark, tables_dir, "route_catalog")


def valid_requests(events: DataFrame) -> DataFrame:
    """Request rows that carry both an event time and a status; reports count only these."""
    return events.where(F.col("ts").isNotNull() & F.col("status").isNotNull())
