"""Recover quarantined lines whose fault can be repaired without guessing.

A replay works on the state folder of the incremental ingest. It repairs the quarantined lines,
classifies them again and writes those now accepted aside. One row appended to ``replays`` then
moves them: readers of the accepted rows and of the quarantine both go by that table, so a line
is never in both or in neither. A replay that stops before this row has changed nothing, and one
that finds nothing to recover adds nothing. Run one replay at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import ingest
from loglens.plans.incremental import committed_rows, state_paths
from loglens.schema import ACCEPTED_COLUMNS
from loglens.sinks.parquet import write_table

_SPACE = r"[ \t\r\n]*"
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def repaired_line(line: Column) -> Column:
    """The line with its object taken out of a one-element array, and with numbers in quotes unquoted.

    Only status, latency_ms and bytes are unquoted, and only where the text is one JSON number.
    A line with neither fault is returned as it is.
    """
    # What follows a line's object is ignored when it is read, so the closing bracket can stay.
    wrapped = line.rlike(rf"^{_SPACE}\[{_SPACE}\{{") & (F.size(F.from_json(line, "array<string>", ingest.JSON_OPTIONS)) == 1)
    line = F.when(wrapped, F.regexp_replace(line, rf"^{_SPACE}\[", "")).otherwise(line)
    return F.regexp_replace(line, rf'("(?:status|latency_ms|bytes)"{_SPACE}:{_SPACE})"({_NUMBER})"', "$1$2")


def recoverable(quarantined: DataFrame) -> DataFrame:
    """Accepted request rows of the quarantined lines (shard, line_no, raw_line) that a repair makes valid."""
    repaired = quarantined.select("shard", "line_no", repaired_line(F.col("raw_line")).alias("line"))
    return ingest.accepted_records(ingest.classify(repaired)).select(*ACCEPTED_COLUMNS)


def replay_quarantine(spark: SparkSession, state_dir: str) -> int:
    """Move the recoverable lines of a state folder from quarantine to the accepted rows; returns their number.

    A replay is recorded even if it recovers nothing.
    """
    paths = state_paths(state_dir)
    replay = uuid.uuid4().hex
    found = recoverable(committed_rows(spark, state_dir, "quarantine")).withColumn("replay", F.lit(replay))
    write_table(found, paths["recovered"], partition_by=["replay"], mode="append")
    n_rows = spark.read.schema(found.schema).parquet(paths["recovered"]).where(F.col("replay") == replay).count()
    write_table(spark.createDataFrame([(replay,)], "replay string").coalesce(1), paths["replays"], mode="append")
    return n_rows
