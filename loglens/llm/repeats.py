"""Repeated passages: bytes that a string occurring elsewhere covers, removed from every text.

A suffix array over all texts would bring equal strings together, but would have to move
every suffix. Strings of one length are all that is asked for, so equal ones are matched by
64-bit hashes instead; no suffix is sorted. A sparse sample of positions, like that of a
difference cover, says which parts of the texts have to be compared.

The sample is chosen by content: each string of `length` bytes has one sampled position in
it, the start of its smallest `SEED`-byte hash. Equal strings thus have equal samples at
equal offsets, which is what a difference cover is for, from a seventieth of all positions.
Neighbouring strings with the same sample form a stretch. Where a whole stretch occurs
twice, all its strings are repeated, and copies of any length are settled by one hash.
Stretches that share a sample but differ, such as those around an edit, go to the bucket of
that sample, where their strings are hashed and compared. One task holds a whole bucket in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.columns import whole_text
from loglens.workspace import new_folder

LENGTH = 200
SEED = 50

_MULTIPLIER = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_PLACE_BITS = 30
#: A fixed random 64-bit number for each byte.
_BYTES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, kept_text (binary, UTF-8), n_bytes, n_removed, n_spans, kept_sha256.

    A byte goes if a string of `length` bytes that also starts elsewhere, in any text, covers
    it; strings are judged on the input. A null text equals an empty one, and texts shorter
    than `length` stay whole. Removal may cut a character, hence the binary column. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", whole_text(F.col("text")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    sample = rows.select("row", "text").mapInPandas(_stretches(length), "row long, start int, n int, seed long, name long")
    by_seed = Window.partitionBy("seed")
    ranked = sample.withColumns(
        {
            "copies": F.count("*").over(Window.partitionBy("seed", "name")),
            "differ": F.min("name").over(by_seed) != F.max("name").over(by_seed),
            "copy": F.row_number().over(Window.partitionBy("seed", "name").orderBy("row", "start")),
        }
    ).where("copies > 1 OR differ")
    folder = new_folder(spark, "stretches")
    ranked.write.parquet(folder)
    ranked = spark.read.schema(ranked.schema).parquet(folder)

    # One copy of each stretch is enough to compare it with those that differ.
    tied = ranked.where("differ AND copy = 1").groupBy("row").agg(F.collect_list(F.struct("start", "n", "seed", "copies")).alias("tied"))
    cut = rows.select("row", "text").dropDuplicates(["row"]).join(tied, "row").mapInPandas(_contents(length), "row long, start int, seed long, copies long, content binary")
    found = cut.repartition("seed").sortWithinPartitions("seed").mapInPandas(_compared(length), "row long, start int, n int")

    repeated = ranked.where("copies > 1").select("row", "start", "n").unionByName(found)
    spans = repeated.groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    kept = rows.join(spans, "row", "left").select("doc_id", _removed(length, F.col("text"), F.col("spans")).alias("kept"))
    return kept.select("doc_id", "kept.*")


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of each string of `length` bytes, by its start."""
    return _mixed(_Sums(data).between(np.arange(len(data) - length + 1), length))


class _Sums:
    """Running sums of a text's bytes times powers of one multiplier, from which any substring's hash follows."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(data) >= len(self.powers):
            size = 2 * len(data)
            _Sums.powers = _powers(_MULTIPLIER, size)
            _Sums.inverses = _powers(pow(_MULTIPLIER, -1, 2**64), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * self.powers[: len(data)], out=self.sums[1:])

    def between(self, start: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.inverses[start]


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and number of the strings of each stretch, the hash of their common sample, and a name for the whole stretch."""
    sums, seed = _Sums(data), min(SEED, length)
    seeds = _mixed(sums.between(np.arange(len(data) - seed + 1), seed))
    # The place in the low bits picks the leftmost of equal hashes.
    least = (seeds >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(len(seeds), dtype=np.uint64)
    span, width = 1, length - seed + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    chosen = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    start = np.flatnonzero(np.diff(chosen, prepend=-1))
    n = np.diff(start, append=len(chosen))
    place = chosen[start]
    name = _mixed(sums.between(start, n + length - 1) + _mixed((n * 2 * length + place - start).astype(np.uint64)))
    return start, n, seeds[place], name


def _stretches(length: int):
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for row, text in zip(batch["row"], batch["text"], strict=True):
                data = np.frombuffer(text.encode(), np.uint8)
                if len(data) >= length:
                    start, n, seed, name = stretches(data, length)
                    parts.append((np.full(len(start), row), start, n, seed.view(np.int64), name.view(np.int64)))
            if parts:
                yield pd.DataFrame(dict(zip(("row", "start", "n", "seed", "name"), map(np.concatenate, zip(*parts, strict=True)), strict=True)))

    return of


def _contents(length: int):
    """The bytes of the stretches that are tied with others."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for row, text, tied in zip(batch["row"], batch["text"], batch["tied"], strict=True):
                data = text.encode()
                parts += [(row, t["start"], t["seed"], t["copies"], data[t["start"] : t["start"] + t["n"] + length - 1]) for t in tied]
            yield pd.DataFrame(parts, columns=["row", "start", "seed", "copies", "content"])

    return of


def _compared(length: int):
    """Strings that occur in two places among the stretches of a bucket. Rows come sorted by bucket."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            open_bucket = batch["seed"] == batch["seed"].iloc[-1] if len(batch) else []
            rest = batch[open_bucket]
            yield _repeated(batch[~open_bucket] if len(batch) else batch, length)
        if rest is not None:
            yield _repeated(rest, length)

    return of


def _repeated(tied: pd.DataFrame, length: int) -> pd.DataFrame:
    if not len(tied):
        return pd.DataFrame({"row": [], "start": [], "n": []}).astype({"row": "int64", "start": "int32", "n": "int32"})
    hashes = [window_hashes(np.frombuffer(c, np.uint8), length) for c in tied["content"]]
    sizes = np.array([len(h) for h in hashes])
    _, place, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    which = np.repeat(np.arange(len(tied)), sizes)
    start = tied["start"].to_numpy()[which] + np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # Stretches that occur as a whole elsewhere are settled already.
    found = np.flatnonzero((counts[place] > 1) & (tied["copies"].to_numpy() == 1)[which])
    first = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (np.diff(which[found], prepend=-1) != 0))
    return pd.DataFrame({"row": tied["row"].to_numpy()[which[found[first]]], "start": start[found[first]], "n": np.diff(first, append=len(found))})


def _removed(length: int, text: Column, spans: Column) -> Column:
    @F.pandas_udf("kept_text binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def of(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for content, ranges in zip(texts, found, strict=True):
            data, kept, end, spans, removed = content.encode(), [], 0, 0, 0
            for start, n in sorted((r["start"], r["n"]) for r in ranges) if ranges is not None else ():
                last = start + n + length - 1
                if start > end or not spans:
                    kept.append(data[end:start])
                    spans += 1
                    end = start
                removed += max(0, last - end)
                end = max(end, last)
            left = b"".join([*kept, data[end:]])
            rows.append((left, len(data), removed, spans, sha256(left).hexdigest()))
        return pd.DataFrame(rows, columns=["kept_text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return of(text, spans)
