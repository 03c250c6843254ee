"""Benchmark passages in documents: a prefix-filtered join with exact checks.

An item is cut into windows of consecutive words. A document that holds a window holds all
its shingles, so one necessary shingle, the rarest, is enough to find every candidate. The
necessary shingles are first looked up in a bitmap of fixed size, which leaves few of a
document's positions to join. Of the candidates, position and length rule out those whose
window would stick out of the document, and the words themselves decide.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
#: Words of a shingle; a window of fewer words is one shingle.
SHINGLE_WORDS = 3
#: Log2 of the bitmap's bits.
BITMAP_BITS = 18

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark_overlap(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of docs (doc_id, text) on its overlap with items (item_id, text).

    Returns doc_id, n_words, n_hit (words inside any occurring window), n_items, item_ids
    (sorted as strings) and contaminated. A null or empty text has no words and hits
    nothing; an item without words has no window. Rows with one doc_id, or none, stay
    apart. Other columns are ignored.
    """
    needed = necessary_shingles(items, window_words)
    bitmap, sizes = shingle_bitmap(needed)
    reach = window_words - 1

    def shingles_at(i: Column) -> list[Column]:
        at = [F.get("words", i + k) for k in range(SHINGLE_WORDS)]
        return [F.when(at[n - 1].isNotNull(), F.xxhash64(*at[:n])) for n in sizes]

    def place(i: Column) -> Column:
        """What is joined of a position: its shingles and the words that a window over it can hold."""
        begin = F.greatest(i - reach, F.lit(0))
        return F.struct(i.alias("pos"), begin.alias("from"), F.slice("words", begin + 1, F.lit(2 * reach + 1)).alias("near"), F.array_compact(F.array(*shingles_at(i), F.when(i == 0, F.xxhash64("row")))).alias("shingles"))

    # Only positions in the bitmap leave the document's row, and the first one, so that every document reaches the result.
    def leaves(i: Column) -> Column:
        return reduce(or_, (_in_bitmap(bitmap, s) for s in shingles_at(i)), i == 0)

    worded = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("words")).withColumn("n_words", F.size("words"))
    positions = F.filter(F.sequence(F.lit(0), F.greatest(F.col("n_words") - 1, F.lit(0))), leaves)
    kept = worded.select("row", "doc_id", "n_words", F.explode(F.transform(positions, place)).alias("place")).select("row", "doc_id", "n_words", "place.*")
    candidates = kept.withColumn("shingle", F.explode("shingles")).drop("shingles").join(needed, "shingle", "left")
    start = F.col("pos") - F.col("offset")
    holds = (start >= 0) & (F.slice("near", F.greatest(start - F.col("from"), F.lit(0)) + 1, F.size("window")) == F.col("window"))
    hit = F.when(holds, F.struct(start.alias("start"), (start + F.size("window")).alias("end")))
    by_doc = candidates.select("row", "doc_id", "n_words", hit.alias("hit"), F.when(holds, F.col("item_id")).alias("item_id")).distinct().groupBy("row", "doc_id")
    found_in = by_doc.agg(F.max("n_words").cast("long").alias("n_words"), F.sort_array(F.collect_set("hit")).alias("hits"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    n_hit = _covered("hits")
    return found_in.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"), "item_ids", (n_hit > 0).alias("contaminated"))


def words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    split = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _SEPARATORS)
    return F.array_remove(split, "")


def necessary_shingles(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, window, shingle, offset): each window of the items with its rarest shingle and where it begins in it."""
    worded = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window_words - 1), F.lit(1)))
    windows = worded.select("item_id", "words", F.explode(starts).alias("start")).select("item_id", F.slice("words", F.col("start"), window_words).alias("window")).distinct()
    offsets = F.sequence(F.lit(0), F.greatest(F.size("window") - SHINGLE_WORDS, F.lit(0)))
    placed = windows.select("item_id", "window", F.explode(offsets).alias("offset"))
    at = [F.get("window", F.col("offset") + k) for k in range(SHINGLE_WORDS)]
    hashed = F.when(F.size("window") == 1, F.xxhash64(at[0])).when(F.size("window") == 2, F.xxhash64(*at[:2])).otherwise(F.xxhash64(*at))
    placed = placed.withColumn("shingle", hashed)
    counts = placed.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = F.min(F.struct("n", "shingle", "offset")).alias("rarest")
    return placed.join(counts, "shingle").groupBy("item_id", "window").agg(rarest).select("item_id", "window", "rarest.shingle", "rarest.offset")


def shingle_bitmap(needed: DataFrame) -> tuple[Column, list[int]]:
    """Constant array of longs with a bit set for each necessary shingle, of a size that doesn't depend on the items; the shingles' lengths."""
    bit = F.shiftrightunsigned("shingle", 64 - BITMAP_BITS)
    mask = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(shingle, {64 - BITMAP_BITS}) & 63 as int))")
    size = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    cells = needed.groupBy(F.shiftright(bit, 6).cast("int").alias("cell")).agg(F.bit_or(mask), F.collect_set(size))
    table, sizes = [0] * (1 << (BITMAP_BITS - 6)), set()
    for cell, bits, lengths in cells.collect():
        table[cell] = bits
        sizes.update(lengths)
    return F.from_json(F.lit(str(table)), "array<bigint>"), sorted(sizes)


def _in_bitmap(bitmap: Column, shingle: Column) -> Column:
    bit = F.shiftrightunsigned(shingle, 64 - BITMAP_BITS)
    return F.coalesce(F.getbit(F.get(bitmap, F.shiftright(bit, 6).cast("int")), bit.bitwiseAND(63).cast("int")) == 1, F.lit(False))


def _covered(hits: str) -> Column:
    """Words covered by an array of (start, end) sorted by start."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    add = lambda done, hit: F.struct((done["n"] + F.greatest(hit["end"] - F.greatest(hit["start"], done["end"]), F.lit(0))).alias("n"), F.greatest(done["end"], hit["end"]).alias("end"))
    return F.aggregate(hits, start, add, lambda done: done["n"].cast("long"))
