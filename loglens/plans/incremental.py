"""Incremental ingest of landed shards, run after run.

A state folder holds three tables, each partitioned by run number ``batch``:

``accepted``    typed request rows of accepted lines (the accepted_requests columns);
``quarantine``  rejected lines with raw text and reason;
``processed``   the shard names each run took, written last as the run's commit.

A run takes the shards whose names no committed run recorded, classifies their lines
once, and writes its batch of all three tables, replacing only its own batch partition.
A rerun after a completed run finds no new shard and writes nothing; a run that stopped
before its commit is redone under the same batch number and replaces its partial
partitions, so no row is ever written twice.

Replays of the quarantine (``loglens.plans.replay``) keep two more tables there:

``recovered``   request rows of repaired lines, partitioned by ``replay``;
``replays``     the replays that count, written last.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import ingest
from loglens.schema import ACCEPTED_COLUMNS
from loglens.sinks.parquet import read_table_or_none, write_table


def state_paths(state_dir: str) -> dict[str, str]:
    """Folder of each table of a state folder."""
    root = state_dir.rstrip("/")
    return {name: f"{root}/{name}" for name in ("accepted", "quarantine", "processed", "recovered", "replays")}


def ingest_new_shards(spark: SparkSession, lines: DataFrame, state_dir: str) -> int:
    """Ingest the shards of ``lines`` not processed before; returns the number of new shards."""
    paths = state_paths(state_dir)
    processed = read_table_or_none(spark, paths["processed"])
    if processed is None:
        batch, new_lines = 0, lines
    else:
        last = processed.agg(F.max("batch")).first()[0]
        batch = 0 if last is None else int(last) + 1
        done = processed.select("shard").distinct()
        new_lines = lines.join(done, "shard", "left_anti")

    classified = ingest.classify(new_lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        shards = classified.select("shard").distinct()
        n_shards = shards.count()
        if n_shards == 0:
            return 0
        tag = F.lit(batch).alias("batch")
        write_table(ingest.accepted_records(classified).select(*ACCEPTED_COLUMNS, tag), paths["accepted"],
                    partition_by=["batch"], replace_partitions=True)
        write_table(ingest.quarantined_records(classified).select("*", tag), paths["quarantine"],
                    partition_by=["batch"], replace_partitions=True)
        write_table(shards.select("shard", tag), paths["processed"], partition_by=["batch"],
                    replace_partitions=True)
        return n_shards
    finally:
        classified.unpersist()


def committed_rows(spark: SparkSession, state_dir: str, table: str = "accepted") -> DataFrame:
    """Rows of ``table`` from committed runs only (a partial batch of a stopped run is left out).

    Lines that a replay recovered are among the accepted rows and no longer in the quarantine.
    """
    paths = state_paths(state_dir)
    shape = _accepted_shape(spark) if table == "accepted" else ingest.quarantined_records(_no_lines(spark))
    processed = read_table_or_none(spark, paths["processed"])
    if processed is None:
        return shape
    rows = spark.read.schema(shape.withColumn("batch", F.lit(0)).schema).parquet(paths[table])
    rows = rows.join(processed.select("batch").distinct(), "batch", "left_semi").drop("batch")
    recovered = recovered_rows(spark, state_dir)
    return rows.unionByName(recovered) if table == "accepted" else rows.join(recovered, ["shard", "line_no"], "left_anti")


def recovered_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Request rows that completed replays recovered; none before the first replay."""
    paths, shape = state_paths(state_dir), _accepted_shape(spark)
    replays = read_table_or_none(spark, paths["replays"])
    if replays is None:
        return shape
    stored = spark.read.schema(shape.withColumn("replay", F.lit("")).schema).parquet(paths["recovered"])
    return stored.join(replays, "replay", "left_semi").drop("replay")


def _no_lines(spark: SparkSession) -> DataFrame:
    """No classified line: a run that accepted (or rejected) none leaves no file to read the columns from."""
    return ingest.classify(spark.createDataFrame([], "shard string, line_no long, landed_at timestamp, line string"))


def _accepted_shape(spark: SparkSession) -> DataFrame:
    return ingest.accepted_records(_no_lines(spark)).select(*ACCEPTED_COLUMNS)
