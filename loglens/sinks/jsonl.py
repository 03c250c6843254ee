"""Sharded JSON-lines sink for request rows."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.times import iso_utc_text


def request_json_lines(df: DataFrame) -> DataFrame:
    """One JSON object per row in column ``value``; null fields are left out, and
    timestamps become ISO-8601 UTC text with six fraction digits and Z, so no precision
    is lost and the text does not depend on the session time zone."""
    fields = [
        iso_utc_text(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).alias("value"))


def write_sharded_jsonl(df: DataFrame, path: str, shards: int = 8, compression: str = "none") -> None:
    """Write every row as one JSON line into exactly ``shards`` files (when there are at
    least that many rows), plain or gzip, replacing earlier content of ``path``.

    Rows are dealt in turn, which spreads them evenly over the shards whatever the key skew.
    Lines travel to the task that writes their file in compressed packs.
    """
    codec = {"none": "none", "gzip": "gzip"}[compression]
    (
        request_json_lines(df)
        .mapInPandas(_packs(shards), "shard int, lines binary")
        .repartitionById(shards, F.col("shard"))
        .select("lines")
        .mapInPandas(_unpacked, "value string")
        .write.mode("overwrite")
        .option("compression", codec)
        .text(path)
    )


def _packs(shards: int):
    """Each batch's lines dealt to the shards, one compressed pack for each."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Tasks begin at different shards, so that small ones don't all fill the first.
        first = TaskContext.get().partitionId()
        for batch in batches:
            dealt = [((first + k) % shards, batch["value"].iloc[k::shards]) for k in range(min(shards, len(batch)))]
            yield pd.DataFrame([(s, zlib.compress("\n".join(lines).encode())) for s, lines in dealt], columns=["shard", "lines"])
            first += len(batch)

    return of


def _unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lines in batch["lines"]:
            yield pd.DataFrame({"value": zlib.decompress(lines).decode().split("\n")})
