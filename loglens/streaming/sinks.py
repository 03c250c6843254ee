"""Sinks and runners for the streaming reports.

``run_append`` writes finished windows to a Parquet file sink, whose own commit log
makes each window land exactly once across restarts. ``run_changelog`` keeps running
aggregates: every micro-batch writes the keys it changed under its batch id (replacing
that batch's partition on a rerun), and ``latest_per_key`` reads each key's newest
values. ``run_foreach_batch`` hands each micro-batch to an idempotent writer.
By default the runners process what is available and stop (``availableNow``), which
suits scheduled runs; with ``available_now=False`` they start a long-running query on a
processing-time trigger and return it. Either way they resume from the checkpoint
folder when started again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.sinks.parquet import write_table


def _start(writer, available_now: bool, interval: str) -> StreamingQuery:
    if not available_now:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_append(
    stream: DataFrame, path: str, checkpoint: str, name: str | None = None,
    available_now: bool = True, interval: str = "1 minute",
) -> StreamingQuery:
    """Append finished rows to the Parquet table at ``path``."""
    w = stream.writeStream.format("parquet").outputMode("append").option("path", path)
    w = w.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return _start(w, available_now, interval)


def run_changelog(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Write the keys each micro-batch updated, tagged and partitioned by batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), path,
                    partition_by=["batch_id"], replace_partitions=True)

    w = stream.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(w, available_now, interval)


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Each key's row from the newest batch that updated it (null keys included)."""
    log = spark.read.parquet(path)
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("batch_id").desc()))
    return log.withColumn("_n", newest).where(F.col("_n") == 1).drop("_n", "batch_id")


def run_foreach_batch(
    stream: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str,
    available_now: bool = True, interval: str = "1 minute",
) -> StreamingQuery:
    """Hand every micro-batch to ``writer`` (which must be idempotent per batch id)."""
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    return _start(w, available_now, interval)
