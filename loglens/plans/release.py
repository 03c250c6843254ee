"""Release report tables only after an audit, all of them at one moment.

A build writes its tables to a folder of its own, where no reader looks. The tables are then
read back and checked against the lines they were built from. Only if every check passes is
one row appended to the table of releases, which names the build that readers use. That row
arrives as one file, so readers see either all tables of the earlier release or all of the new
one. A build that fails its audit, or stops part-way, stays aside and changes nothing.

    <output>/builds/<build>/lines        every classified line
    <output>/builds/<build>/<table>      the report tables
    <output>/builds/<build>/checks       the audit's result
    <output>/releases                    number, build
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import ingest
from loglens.operators.reports import TOP_USERS_LIMIT
from loglens.plans.publish import report_tables, staged_lines
from loglens.schema import ACCEPTED, BLANK, FIELD_NAMES, REJECT_REASONS
from loglens.sinks.parquet import read_table_or_none, write_table

CHECKS_SCHEMA = "check_name string, expected bigint, actual bigint, passed boolean"


def audit_and_release(
    spark: SparkSession,
    lines: DataFrame,
    output_dir: str,
    build_tables: Callable[[DataFrame], Mapping[str, DataFrame]] = report_tables,
) -> DataFrame:
    """Build the report tables from ``lines`` (shard, line_no, line), audit and release them.

    ``build_tables`` makes the tables from the accepted rows. Returns one row per check:
    check_name, expected, actual and passed.
    """
    build = uuid.uuid4().hex
    folder = f"{output_dir.rstrip('/')}/builds/{build}"
    write_table(staged_lines(ingest.classify(lines)), f"{folder}/lines")
    staged = spark.read.parquet(f"{folder}/lines")
    accepted = staged.where(F.col("reason") == ACCEPTED)
    tables = build_tables(accepted.select(*FIELD_NAMES))
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(lambda name: write_table(tables[name], f"{folder}/{name}"), tables))

    found = audit(lines, staged, {name: spark.read.parquet(f"{folder}/{name}") for name in tables})
    checks = [(name, expected, actual, expected == actual) for name, (expected, actual) in found.items()]
    write_table(spark.createDataFrame(checks, CHECKS_SCHEMA).coalesce(1), f"{folder}/checks")
    if all(passed for *_, passed in checks):
        _release(spark, output_dir, build)
    return spark.read.schema(CHECKS_SCHEMA).parquet(f"{folder}/checks")


def audit(lines: DataFrame, staged: DataFrame, tables: Mapping[str, DataFrame]) -> dict[str, tuple[int, int]]:
    """Expected and actual value of each check: ``lines`` against their classified form, and that against the tables."""
    reason = F.col("reason")
    accepted = reason == ACCEPTED
    classes = _numbers(
        staged,
        accepted=F.count_if(accepted),
        rejected=F.count_if(reason.isin(REJECT_REASONS)),
        blank=F.count_if(reason == BLANK),
        errors=F.count_if(accepted & (F.col("status") >= 500)),
    )
    found = {"lines": (lines.count(), classes["accepted"] + classes["rejected"] + classes["blank"])}
    for name, errors in (("endpoint_stats", "errors"), ("error_timeline", "errors"), ("service_health", "server_errors")):
        written = _numbers(tables[name], requests=F.sum("requests"), errors=F.sum(errors))
        found[f"{name}_requests"] = (classes["accepted"], written["requests"])
        found[f"{name}_errors"] = (classes["errors"], written["errors"])
    # A distinct null counts as a user, and no more users than the table may hold are looked up.
    users = staged.where(accepted).select("user_id").distinct().limit(TOP_USERS_LIMIT).count()
    found["top_users_rows"] = (users, tables["top_users"].count())
    disordered = (F.col("p50_ms") > F.col("p95_ms")) | (F.col("p95_ms") > F.col("p99_ms"))
    found["percentile_order"] = (0, tables["endpoint_stats"].where(disordered).count())
    return found


def released_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame | None:
    """A report table as last released, or None before the first release."""
    releases = read_table_or_none(spark, f"{output_dir.rstrip('/')}/releases")
    last = None if releases is None else releases.orderBy(F.desc("number"), F.desc("build")).first()
    return None if last is None else spark.read.parquet(f"{output_dir.rstrip('/')}/builds/{last.build}/{name}")


def _release(spark: SparkSession, output_dir: str, build: str) -> None:
    path = f"{output_dir.rstrip('/')}/releases"
    earlier = read_table_or_none(spark, path)
    number = 1 if earlier is None else earlier.agg(F.max("number")).first()[0] + 1
    write_table(spark.createDataFrame([(number, build)], "number bigint, build string").coalesce(1), path, mode="append")


def _numbers(df: DataFrame, **measures: Column) -> dict[str, int]:
    """Aggregates over all rows, with nothing to add up as 0."""
    row = df.agg(*[F.coalesce(measure, F.lit(0)).alias(name) for name, measure in measures.items()]).first()
    return {name: int(value) for name, value in row.asDict().items()}
