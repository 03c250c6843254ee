"""Near duplicates by the shingles that texts share, found through bottom-k sketches.

A text's set is its distinct runs of five words. One hash function orders all shingles; a
text's sketch retains the smallest hashes of its set. Inverted lists over retained values
propose pairs, the sketch of their union estimates how similar they are, and the full sets
decide.

Texts with the same set are one node throughout, so groups of copies cost nothing. Lists
are kept by four retained values at once, the smallest of four slices of the hash range:
one common passage then doesn't bring all its documents together. First every text is
compared with the most central one it shares a list with, which connects most groups at once
however large they are. Then texts that are still in different groups are compared: with the
centres of their other lists, and with a few random members of each list.

What is left is looked for by rare text, in two steps. In any fixed order of shingles, two linked
texts share one among the first quarter of each. The first step takes an order with the shingles last
that many of all texts hold, and only names texts that may have a link to another group.
Short texts are listed by all of their first quarter. Of long texts the first halves have at least
two fifths in common, so the smallest 32 hashes of each half share one but for a chance below one in
a million. Of these texts, those stay whose sketch is largely found in other groups. The second step
counts all their shingles and joins by the exact order. What no other group holds can't link a text,
so a text with too much of its own meets nobody, and the place of a shingle bounds the size of the
sets that can be linked through it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.components import connected_components
from loglens.workspace import new_folder

SHINGLE_WORDS = 5
#: Two texts are linked from this share of common shingles on, in percent.
MIN_PERCENT = 75
SKETCH_SIZE = 64
#: Lists of each text, and retained values that name a list.
LISTS, VALUES = 32, 4
#: Members of a random block. Comparing within blocks connects large groups, so that few pairs are left apart for the whole lists.
BLOCK = 4
#: Members of a long list that one group of rows holds when whole lists are compared.
PART = 1024
#: Sets are joined by classes of size, each reaching this factor further than the one before.
SIZE_STEP = 1.05
#: In how many texts common shingles are at least, and how many of them have a place of their own in the order.
COMMON_IN, COMMON_SHINGLES = 3, 2**18
#: Sets up to this size are short. Larger ones retain this many hashes of their rarer half.
SHORT_SET, RETAINED = 128, 32
#: Estimates vary around the true share; below this one, a pair at the limit is a chance in a million.
MIN_ESTIMATE = 0.5
#: Least part of a sketch that other groups hold. A text with a link to one has 75% there on average, and less than this once in a hundred million.
MIN_FOUND_ELSEWHERE = 0.4
REMEMBERED_WORDS = 100_000
#: Rows that a Python worker gets at once where texts are sketched or compared.
TEXTS_AT_ONCE = 1_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_shingles, component_id, kept.

    component_id is the smallest doc_id that links reach. A null text, one without words and
    a row without doc_id are linked with nothing. Where a doc_id stands on different texts, one
    of them is compared for all. Other columns are ignored.
    """
    sketched = docs.select("doc_id", sketch(F.col("text"), common_shingles(docs)).alias("sketch")).select("doc_id", "sketch.*")
    sketches = _written(sketched, "sketches")
    kept = [F.first("n_shingles").alias("size"), *[F.first(name).alias(name) for name in ("lists", "smallest", "rarest", "retained")]]
    nodes = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("signature").agg(F.min("doc_id").alias("id"), *kept)
    nodes = _written(nodes, "nodes")

    # Most texts share no list with another; from here on, only the others are read.
    lists = _written(shared_lists(nodes), "lists")
    listed = lists.select("id").distinct()
    smallest = _written(nodes.join(listed, "id").select("id", "smallest"), "smallest")
    texts = _texts(docs, listed)
    confirm = lambda pairs: _written(linked_pairs(likely_pairs(pairs, smallest), texts), "links")

    # One comparison for each text links most of a group; after that, only pairs that would join what is still apart matter.
    central = _written(central_pairs(lists), "central")
    links = confirm(most_central(central))
    groups = _written(connected_components(links), "groups")
    links = links.unionByName(confirm(centres_apart(central, groups)))
    groups = _written(connected_components(links), "groups")
    links = links.unionByName(confirm(block_pairs_apart(lists, groups)))
    groups = _written(connected_components(links), "groups")

    between = _written(texts_between(_grouped(rare_lists(nodes), groups)), "between")
    between = _written(found_elsewhere(between.join(nodes.select("id", "smallest"), "id")), "elsewhere")
    shared = ordered_shingles(_texts(docs, between.select("id")).join(between, "id"))
    likely = likely_pairs(all_pairs_apart(_written(shared, "shared")), nodes.select("id", "smallest"))
    compared = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    links = links.unionByName(_written(linked_pairs(likely, _texts(docs, compared)), "links"))
    groups = connected_components(links)

    component = nodes.join(groups, "id", "left").select("signature", F.coalesce("component_id", "id").alias("component_id"))
    named = sketches.where("doc_id IS NOT NULL AND n_shingles > 0").join(component, "signature").select("doc_id", "n_shingles", "component_id")
    alone = sketches.where("doc_id IS NULL OR n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return named.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def shared_lists(nodes: DataFrame) -> DataFrame:
    """(list, id, size, n) for the lists that n > 1 of the nodes (id, size, lists) are in."""
    entries = nodes.select("id", "size", F.explode("lists").alias("list"))
    return entries.join(entries.groupBy("list").agg(F.count("*").alias("n")).where("n > 1"), "list")


def rare_lists(nodes: DataFrame) -> DataFrame:
    """(list, id, size) for the rare shingles that the nodes are listed by."""
    return nodes.select("id", "size", F.explode(F.concat("rarest", "retained")).alias("list"))


def texts_between(lists: DataFrame) -> DataFrame:
    """Distinct (id, size, own) of the texts in lists that hold more than one group."""
    return lists.join(_in_several_groups(lists), "list").select("id", "size", "own").distinct()


def found_elsewhere(sketched: DataFrame) -> DataFrame:
    """(id, size, own) of the texts (id, size, own, smallest) whose sketches texts of other groups hold to a large part."""

    @F.pandas_udf("array<long>")
    def hashes(smallest: pd.Series) -> pd.Series:
        return smallest.map(lambda held: np.frombuffer(held, np.uint32).astype(np.int64))

    entries = sketched.select("id", "size", "own", F.explode(hashes("smallest")).alias("list"))
    found = entries.join(_in_several_groups(entries), "list").groupBy("id", "size", "own").agg(F.count("*").alias("found"))
    return found.where(F.col("found") >= MIN_FOUND_ELSEWHERE * F.least("size", F.lit(SKETCH_SIZE))).select("id", "size", "own")


def ordered_shingles(texts: DataFrame) -> DataFrame:
    """(list, id, size, own, left) for the shingles by which a text (id, text, size, own) can be linked with another group.

    The order is by how many of the texts hold a shingle, rarest first. `left` is how many shingles
    from this one on other groups hold too: no text of these that shares this one first can share more.
    """
    found = _written(texts.select("id", "size", "own", F.explode(_all_shingles(F.col("text"))).alias("list")), "shingles")
    from_last = Window.partitionBy("id").orderBy(F.desc("n"), "list")
    placed = found.join(_in_several_groups(found), "list").withColumn("left", F.row_number().over(from_last).cast("long"))
    return placed.where(100 * F.col("left") >= MIN_PERCENT * F.col("size")).drop("n")


def _in_several_groups(entries: DataFrame) -> DataFrame:
    """(list, n) of the lists with members of more than one group."""
    counts = entries.groupBy("list").agg(F.count("*").alias("n"), F.min("own").alias("first"), F.max("own").alias("last"))
    return counts.where("first <> last").select("list", "n")


def central_pairs(lists: DataFrame) -> DataFrame:
    """Distinct (id, centre, weight): each text with the members whose lists are longest in the lists it is in, of sizes that allow a link."""
    weights = lists.groupBy("id").agg(F.sum("n").alias("weight"))
    centres = lists.join(weights, "id").groupBy("list").agg(F.max(F.struct("weight", "id", "size")).alias("of_list"))
    met = lists.join(centres, "list").where((F.col("id") != F.col("of_list.id")) & similar_size(F.col("size"), F.col("of_list.size")))
    return met.select("id", F.col("of_list.id").alias("centre"), "of_list.weight").distinct()


def most_central(central: DataFrame) -> DataFrame:
    """Distinct pairs a < b of each text and the heaviest of its centres."""
    return _ordered(central.groupBy("id").agg(F.max(F.struct("weight", "centre")).alias("best")).select("id", "best.centre"))


def centres_apart(central: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct pairs a < b of the texts and centres that are in different groups."""
    own, other = groups.toDF("id", "own"), groups.toDF("centre", "other")
    placed = central.join(own, "id", "left").join(other, "centre", "left")
    return _ordered(placed.where(F.coalesce("own", "id") != F.coalesce("other", "centre")))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()


def block_pairs_apart(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct pairs a < b that meet in a random block of a list, are in different groups and of sizes that allow a link."""
    block = F.pmod(F.xxhash64("id", "list"), F.ceil(F.col("n") / BLOCK)).alias("block")
    grouped = _grouped(lists, groups).select("list", block, "id", "size", "own")
    met = grouped.toDF("list", "block", "a", "size_a", "own_a").join(grouped.toDF("list", "block", "b", "size_b", "own_b"), ["list", "block"])
    return met.where("a < b AND own_a <> own_b").where(similar_size(F.col("size_a"), F.col("size_b"))).select("a", "b").distinct()


def all_pairs_apart(shared: DataFrame) -> DataFrame:
    """Distinct pairs a < b that share a shingle, are in different groups and can have enough in common.

    One of such a pair is outside the largest group of the shingle's list. So those outside are
    compared with the members of sizes that they can be linked with, which are dealt over parts
    where a list is long.
    """
    by_group = shared.groupBy("list", "own").agg(F.count("*").alias("members"))
    largest = F.max(F.struct("members", "own"))["own"].alias("largest")
    mixed = by_group.groupBy("list").agg(largest, F.ceil(F.sum("members") / PART).alias("parts"), F.count("*").alias("n_groups")).where("n_groups > 1")
    members = _written(shared.join(mixed, "list").withColumn("outside", F.col("own") != F.col("largest")), "members")
    # Linked sets share at least this part of their summed size, and at most what is left of both.
    most = (100 + MIN_PERCENT) * F.col("left") / MIN_PERCENT - F.col("size")
    classes = F.explode(F.sequence(_size_class(F.col("size") * MIN_PERCENT / 100), _size_class(most))).alias("class")
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    ends = lambda end: [F.col(name).alias(f"{name}_{end}") for name in ("size", "left", "own")]
    outside = members.where("outside").drop("outside").select("*", classes).select("list", "class", part, F.col("id").alias("a"), *ends("a"))
    dealt = members.select("list", _size_class(F.col("size")).alias("class"), F.pmod(F.xxhash64("id"), "parts").alias("part"), F.col("id").alias("b"), *ends("b"), "outside")
    enough = (100 + MIN_PERCENT) * F.least("left_a", "left_b") >= MIN_PERCENT * (F.col("size_a") + F.col("size_b"))
    met = outside.join(dealt, ["list", "class", "part"]).where("own_a <> own_b AND (a < b OR NOT outside)").where(enough)
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _size_class(size: Column) -> Column:
    return F.floor(F.log(size) / np.log(SIZE_STEP).item())


def _grouped(lists: DataFrame, groups: DataFrame) -> DataFrame:
    return lists.join(groups, "id", "left").withColumn("own", F.coalesce("component_id", "id"))


def similar_size(first: Column, second: Column) -> Column:
    """Whether sets of these sizes can share enough: at best, the smaller one is part of the larger."""
    return 100 * F.least(first, second) >= MIN_PERCENT * F.greatest(first, second)


def likely_pairs(pairs: DataFrame, smallest: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose sketches make a link likely."""
    sketched = pairs.join(smallest.toDF("a", "sketch_a"), "a").join(smallest.toDF("b", "sketch_b"), "b")
    return _written(sketched.where(estimate(F.col("sketch_a"), F.col("sketch_b")) >= MIN_ESTIMATE).select("a", "b"), "likely")


def linked_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose full sets share enough."""
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.where(linked(F.col("text_a"), F.col("text_b"))).select("a", "b")


def _texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, text) of the documents with these ids, one text for each."""
    return _written(docs.select(F.col("doc_id").alias("id"), "text").join(ids, "id").dropDuplicates(["id"]), "texts")


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Hashes of the shingles that many of all texts hold, the most frequent last.

    Texts are counted by batches, and what only one text of a batch holds isn't passed on. That can
    put a shingle in an earlier place of the order, but links are found in any order.
    """
    counts = docs.select("text").mapInPandas(_repeated_shingles, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_IN)
    most = counts.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toPandas()
    return most["shingle"].to_numpy(np.int64)[::-1].view(np.uint64)


def _repeated_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The shingles that several texts of a batch hold, and how many do."""
    hashes = _WordHashes()
    for batch in batches:
        held = bytearray()
        for text in batch["text"]:
            held += shingles(text, hashes).tobytes()
        # Sorted in place: copies of a whole batch's shingles would take more memory than its texts.
        found = np.frombuffer(held, np.uint64)
        found.sort()
        again = np.concatenate([[False], found[1:] == found[:-1], [False]])
        first, last = np.flatnonzero(again[1:] & ~again[:-1]), np.flatnonzero(again[:-1] & ~again[1:])
        yield pd.DataFrame({"shingle": found[first].view(np.int64), "n": last - first + 1})


def _all_shingles(text: Column) -> Column:
    @F.pandas_udf("array<long>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = _WordHashes()
        for texts in batches:
            yield pd.Series([shingles(t, hashes).view(np.int64) for t in texts])

    return of(text)


def sketch(text: Column, common: np.ndarray) -> Column:
    """Struct of a text's set size, a digest of the set, the lists it is in, the upper halves of its
    smallest hashes, and the rare shingles that it is listed by: the rarest ones of a short text, those retained of a long one."""
    by_hash = np.argsort(common)
    place = common[by_hash], by_hash

    @F.pandas_udf("n_shingles long, signature string, lists array<long>, smallest binary, rarest array<long>, retained array<long>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for texts in batches:
            rows = []
            for found in (shingles(t, hashes) for t in texts):
                rows.append((*_sketch(found), *(part.view(np.int64) for part in _rare(found, *place))))
            yield pd.DataFrame(rows, columns=["n_shingles", "signature", "lists", "smallest", "rarest", "retained"])

    return of(text)


def _rare(found: np.ndarray, common: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of a set if it is short, and those retained if it is long; `common` is sorted and `rank` is their order.

    Sets just above the limit have both, since they can be linked with short ones.
    """
    if len(common) and len(found):
        at = np.searchsorted(common, found).clip(max=len(common) - 1)
        found = found[np.argsort(np.where(common[at] == found, rank[at] + 1, 0), kind="stable")]
    needed = len(found) - -(-MIN_PERCENT * len(found) // 100) + 1
    rarest = found[: needed if MIN_PERCENT * len(found) <= 100 * SHORT_SET else 0]
    retained = np.sort(found[: len(found) // 2])[:RETAINED] if len(found) > SHORT_SET else found[:0]
    # Mixed once more, so that the two kinds of lists stay apart.
    return rarest, retained * _MIX


def estimate(first: Column, second: Column) -> Column:
    """Share of the smallest hashes of the union of two sets that both hold."""

    @F.pandas_udf("double")
    def of(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_estimate(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")

    return of(first, second)


def linked(first: Column, second: Column) -> Column:
    """Whether the full sets of two texts share enough."""

    @F.pandas_udf("boolean")
    def of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hashes = _WordHashes()
        for a, b in batches:
            yield pd.Series([_linked(shingles(x, hashes), shingles(y, hashes)) for x, y in zip(a, b, strict=True)], dtype="bool")

    return of(first, second)


def shingles(text: str | None, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of five words; of all its words if they are fewer."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    length = min(SHINGLE_WORDS, len(ids))
    mixed = np.full(len(ids) - length + 1, length, np.uint64)
    for k in range(length):
        mixed = (mixed ^ ids[k : k + len(mixed)]) * _MIX
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed)


def _sketch(found: np.ndarray) -> tuple[int, str, list[int], bytes]:
    lists = _lists(found).view(np.int64).tolist() if len(found) else []
    smallest = (found[:SKETCH_SIZE] >> np.uint64(32)).astype(np.uint32).tobytes()
    return len(found), xxhash.xxh3_128_hexdigest(found.tobytes()), lists, smallest


def _estimate(a: bytes, b: bytes) -> float:
    merged = np.sort(np.concatenate([np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)]))
    repeated = merged[1:] == merged[:-1]
    place = 1 + np.cumsum(~repeated)
    size = min(SKETCH_SIZE, int(place[-1]))
    return float((repeated & (place <= size)).sum() / size)


def _linked(a: np.ndarray, b: np.ndarray) -> bool:
    if not len(a) or not len(b):
        return False
    merged = np.sort(np.concatenate([a, b]))
    common = int((merged[1:] == merged[:-1]).sum())
    return 100 * common >= MIN_PERCENT * (len(merged) - common)


def _lists(found: np.ndarray) -> np.ndarray:
    """Names of the lists of a non-empty sorted set: each from the smallest hashes of some slices of the hash range."""
    slices = LISTS * VALUES
    width = np.uint64(2**64 // slices)
    first = np.searchsorted(found, np.arange(slices, dtype=np.uint64) * width)
    held = np.append(found, np.uint64(0))[first]
    held = np.where((first < len(found)) & (held // width == np.arange(slices, dtype=np.uint64)), held, np.uint64(0)).reshape(LISTS, VALUES)
    names = np.arange(LISTS, dtype=np.uint64)
    for k in range(VALUES):
        names = (names ^ held[:, k]) * _MIX
        names ^= names >> np.uint64(29)
    return names[held.any(axis=1)]


class _WordHashes(dict):
    """Hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def _written(df: DataFrame, label: str) -> DataFrame:
    """The same rows, kept in the shared folder: later steps read them there, also after an executor is lost."""
    folder = new_folder(df.sparkSession, label)
    with _small_batches(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Until the end, Python workers get few rows at once: executors and workers both hold a batch's whole texts, for pairs two columns of them."""
    before = spark.conf.get(_BATCH)
    if not 0 < int(before) <= TEXTS_AT_ONCE:
        spark.conf.set(_BATCH, TEXTS_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(_BATCH, before)
