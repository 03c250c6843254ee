"""Streaming ingest of landed log lines: classification as lines arrive, and live
per-shard accounting. Event time plays no part: no line is dropped for being late."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators import ingest
from loglens.schema import ACCEPTED_COLUMNS
from loglens.sinks.parquet import write_table


def shard_accounting_stream(lines: DataFrame) -> DataFrame:
    """Running line accounting per shard (update mode; state is one row per shard)."""
    counts = ingest.classify(lines).groupBy("shard").agg(
        F.max("landed_at").alias("landed_at"), *ingest.accounting_measures()
    )
    return ingest.with_reconciliation(counts).select(
        "shard", "landed_at", "physical_lines", "rows_parsed", "rows_rejected", "blank_lines", "reject_rate_pct"
    )


def ingest_batch_writer(accepted_path: str, quarantine_path: str):
    """A foreachBatch function that classifies a micro-batch once and writes its accepted
    rows and its quarantine, each partitioned by batch id.

    Writing replaces only the batch's own partition, so a micro-batch that Spark runs
    again after a restart overwrites its earlier attempt instead of adding to it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = ingest.classify(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tag = F.lit(batch_id).cast("long").alias("batch_id")
            write_table(ingest.accepted_records(classified).select(*ACCEPTED_COLUMNS, tag), accepted_path,
                        partition_by=["batch_id"], replace_partitions=True, mode="overwrite")
            write_table(ingest.quarantined_records(classified).select("*", tag), quarantine_path,
                        partition_by=["batch_id"], replace_partitions=True, mode="overwrite")
        finally:
            classified.unpersist()

    return write
