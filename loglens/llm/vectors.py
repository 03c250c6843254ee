"""Near duplicates among embedding vectors, found through the order of their nearest pivots.

Pivots are vectors of the table itself, a sample spread out so that no two are close. Each
vector is described by the pivots nearest to it, and similar vectors have most of them in
common. Inverted lists hold the vectors by three of their nearest pivots, so that two
vectors meet in a list exactly if they share at least three; their cosine then decides.

A large group of copies has a pivot in its middle. Vectors within half the linking angle of
one pivot are all linked with each other, so such a ball is counted, not compared pair by
pair. No two balls are near enough for links between them. The other vectors around a ball
are compared with its members.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.components import connected_components
from loglens.llm.storage import written

#: Two vectors are linked from this cosine on.
MIN_COSINE = 0.95
#: Nearest pivots that describe a vector, and how many of them two vectors must share to be compared.
NEAREST, SHARED = 7, 3
#: The sample that pivots come from: SAMPLE_BASE + SAMPLE_GROWTH * sqrt(rows), MAX_SAMPLE at most.
SAMPLE_BASE, SAMPLE_GROWTH, MAX_SAMPLE = 64, 4, 16_384

_ANGLE = math.acos(MIN_COSINE)
#: Cosines at half the linking angle (the radius of a ball), one and a half of it (as far as links to a ball reach) and twice it.
_IN_BALL, _AROUND_BALL, _APART = math.cos(_ANGLE / 2) + 1e-9, math.cos(_ANGLE * 1.5) - 1e-9, math.cos(_ANGLE * 2) - 1e-9


@dataclass(frozen=True)
class Pivots:
    """Unit vectors by number of components; each pivot's number is its place over all of them."""

    by_length: dict[int, tuple[int, np.ndarray]]
    count: int


def near_vectors(vectors: DataFrame) -> DataFrame:
    """One row per row of `vectors` (vec_id, embedding): vec_id, n_links, component_id, kept.

    n_links counts the other rows within reach, component_id is the smallest vec_id that
    links reach. Vectors that are null, empty or zero or hold null or non-finite components,
    and rows without vec_id, are linked with nothing; so are vectors of different lengths.
    Rows that repeat a vec_id are vectors of their own. Other columns are ignored.
    """
    named = vectors.select("vec_id", F.when(usable(F.col("embedding")) & F.col("vec_id").isNotNull(), F.col("embedding")).alias("embedding"))
    pivots = fit(named)
    numbered = named.select(F.monotonically_increasing_id().alias("row"), "*", described(pivots, F.col("embedding")).alias("at"))
    rows = written(numbered.select("row", "vec_id", "embedding", "at.*"), "vectors")

    pairs = pairs_in_lists(rows).unionByName(pairs_around_balls(rows))
    links = written(linked(written(pairs, "pairs"), rows), "links")

    # At most one row for each pivot.
    node = F.struct("vec_id", "row")  # the smallest one reachable names the group
    balls = rows.where("ball IS NOT NULL").groupBy("ball").agg(F.min(node).alias("lowest"), F.count("*").alias("size"))
    nodes = rows.join(F.broadcast(balls), "ball", "left").select("row", F.coalesce("lowest", node).alias("node"))
    ends = links.join(nodes.toDF("a", "node_a"), "a").join(nodes.toDF("b", "node_b"), "b")
    groups = connected_components(written(ends.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")), "ends"))
    groups = groups.select(F.col("id.row").alias("row"), F.col("component_id.vec_id").alias("group"))
    of_balls = balls.select("ball", "size", "lowest.*").join(groups, "row", "left").select("ball", "size", F.coalesce("group", "vec_id").alias("of_ball"))

    counts = links.select(F.explode(F.array("a", "b")).alias("row")).groupBy("row").agg(F.count("*").alias("met"))
    found = rows.select("row", "vec_id", "ball").join(F.broadcast(of_balls), "ball", "left").join(groups, "row", "left").join(counts, "row", "left")
    n_links = F.coalesce(F.col("size") - 1, F.lit(0)) + F.coalesce("met", F.lit(0))
    component = F.coalesce("of_ball", "group", "vec_id")
    return found.select("vec_id", n_links.alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: all components are finite numbers and one isn't zero. Never null."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit(vectors: DataFrame) -> Pivots:
    """Pivots from a sample of the vectors, none within twice the linking angle of another."""
    usable_ones = vectors.where("embedding IS NOT NULL")
    rows = usable_ones.count()
    wanted = min(SAMPLE_BASE + SAMPLE_GROWTH * math.isqrt(rows), MAX_SAMPLE)
    sample = usable_ones.sample(fraction=min(1.0, wanted / max(rows, 1)), seed=11).select("embedding").toPandas()["embedding"]
    by_length, count = {}, 0
    for length, same in sample.groupby(sample.map(len)):
        units = _units(same)
        spread = np.ones(len(units), bool)
        for i in range(len(units)):
            if spread[i]:
                spread[i + 1 :] &= units[i + 1 :] @ units[i] < _APART
        by_length[length] = (count, units[spread])
        count += int(spread.sum())
    return Pivots(by_length, count)


def described(pivots: Pivots, vector: Column) -> Column:
    """Struct of where a vector lies: the pivot whose ball it is in, else the balls around it and the lists it is in."""

    @F.pandas_udf("ball int, around array<int>, lists array<long>")
    def describe(vectors: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"ball": None, "around": None, "lists": None}, index=vectors.index, dtype=object)
        present = vectors.dropna()
        for length, same in present.groupby(present.map(len)):
            first, units = pivots.by_length.get(length, (0, np.empty((0, length))))
            for part in np.array_split(np.arange(len(same)), len(same) // 1024 + 1):
                rows = _describe(_units(same.iloc[part]) @ units.T, first, pivots.count, length)
                found.loc[same.index[part]] = pd.DataFrame(rows, index=same.index[part], columns=found.columns, dtype=object)
        return found

    return describe(vector)


def _describe(cosines: np.ndarray, first: int, count: int, length: int) -> list[tuple]:
    """(ball, around, lists) of each row of cosines with the pivots that are numbered from `first` on."""
    if cosines.shape[1] < SHARED:
        # So few vectors of this length that all of them are compared.
        lists = np.full((len(cosines), 1), -length)
    else:
        nearest = np.sort(np.argsort(-cosines, axis=1, kind="stable")[:, :NEAREST], axis=1) + first
        lists = np.zeros((len(cosines), math.comb(nearest.shape[1], SHARED)), np.int64)
        for place in np.array(list(combinations(range(nearest.shape[1]), SHARED))).T:
            lists = lists * count + nearest[:, place]
    rows = []
    for row, own in zip(cosines, lists, strict=True):
        best = int(row.argmax()) if len(row) else -1
        if best >= 0 and row[best] >= _IN_BALL:
            rows.append((first + best, [], []))
        else:
            rows.append((None, (first + np.flatnonzero(row >= _AROUND_BALL)).tolist(), own))
    return rows


def pairs_in_lists(rows: DataFrame) -> DataFrame:
    """Distinct pairs a < b of the rows outside balls that are in one list, so share enough of their nearest pivots."""
    entries = rows.select("row", F.explode("lists").alias("list"))
    shared = entries.withColumn("n", F.count("*").over(Window.partitionBy("list"))).where("n > 1").drop("n")
    shared = written(shared, "lists")
    return shared.toDF("a", "list").join(shared.toDF("b", "list"), "list").where("a < b").select("a", "b").distinct()


def pairs_around_balls(rows: DataFrame) -> DataFrame:
    """Pairs of a row outside balls and each member of the balls around it."""
    around = rows.select(F.col("row").alias("a"), F.explode("around").alias("ball"))
    return around.join(rows.select(F.col("row").alias("b"), "ball"), "ball").select("a", "b")


def linked(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of rows whose cosine is high enough."""

    @F.pandas_udf("boolean")
    def close(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series([len(x) == len(y) and _cosine(x, y) >= MIN_COSINE for x, y in zip(first, second, strict=True)], dtype=bool)

    vectors = rows.select("row", "embedding")
    both = pairs.join(vectors.toDF("a", "vector_a"), "a").join(vectors.toDF("b", "vector_b"), "b")
    return both.where(close("vector_a", "vector_b")).select("a", "b")


def _cosine(x: np.ndarray, y: np.ndarray) -> float:
    # Scaling first keeps the squares of very large and very small components in range.
    x, y = (v.astype(np.float64) / np.abs(v).max() for v in (x, y))
    return float(x @ y / math.sqrt((x @ x) * (y @ y)))


def _units(vectors: pd.Series) -> np.ndarray:
    stacked = np.stack(vectors.to_list()).astype(np.float64)
    stacked /= np.abs(stacked).max(axis=1, keepdims=True)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)
