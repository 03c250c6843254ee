"""The corpus generator job: seeded synthetic requests rendered as JSON lines, with a
small share of broken lines, written as a set number of plain or gzip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import synth
from loglens.sources.jsonl import read_jsonl_lines


def synthesize_log_corpus(
    spark: SparkSession,
    n: int,
    path: str,
    shards: int = 8,
    compression: str = "none",
    malformed_rate: float = synth.MALFORMED_RATE,
    seed: int = synth.SEED,
) -> None:
    """Write n generated log lines to ``shards`` files under ``path``, in id order.

    Each file is written by one task from its own contiguous stretch of ids, line after line,
    so event time runs forward within a file and from one file to the next, as a collector
    writes it, and nothing has to be sorted or held. Every line is a function of its id and
    the seed, so the corpus is the same at any cluster size.
    """
    lines = generated_lines(spark, n, shards, malformed_rate, seed)
    lines.write.mode("overwrite").option("compression", compression).text(path)


def generated_lines(
    spark: SparkSession, n: int, shards: int, malformed_rate: float = synth.MALFORMED_RATE, seed: int = synth.SEED
) -> DataFrame:
    """The corpus in column ``value``, with a partition for each file and lines in id order."""
    requests = synth.synth_requests(spark, n, seed, partitions=shards)
    return synth.rendered_lines(requests, malformed_rate, seed).select(F.col("line").alias("value"))


def corpus_lines(spark: SparkSession, path: str) -> DataFrame:
    """The written corpus read back as (shard, line_no, line)."""
    return read_jsonl_lines(spark, path)
