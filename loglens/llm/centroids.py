"""Clusters of embedding vectors around centroids, in exact integer arithmetic.

Every vector's distances to a few fixed pivots are stored once. In each round the difference
between a vector's and a centroid's distance to the same pivot is a lower bound of their own
distance (the triangle inequality). Only centroids that these bounds leave in the running get
their exact distance computed. A round sends back one sum for each cluster and component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.storage import written

COMPONENTS = 64
#: Components are multiplied by this before they are rounded down.
SCALE = 1024
CENTROIDS, ROUNDS = 8, 10
#: Scaled components stay below this, so that squared distances fit 64-bit integers.
LIMIT = 2**27


@dataclass(frozen=True)
class Centroids:
    """Integer centroids, and the pivots that distances are stored for, one row each."""

    places: np.ndarray
    pivots: np.ndarray


def clusters(vectors: DataFrame) -> DataFrame:
    """Nearest centroid of each row of `vectors` (vec_id, embedding) after ROUNDS rounds.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256.
    Vectors of another length than COMPONENTS, with null or non-finite components or with one
    of LIMIT / SCALE = 131,072 or more are left out. Rows without vec_id join clusters but never
    start one. With fewer vectors than centroids there are as many clusters as vectors. Other
    columns are ignored.
    """
    kept = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")))
    starts = np.array([integers(pd.Series([row.embedding]))[0] for row in first_vectors(kept)], np.int64).reshape(-1, COMPONENTS)
    found = Centroids(starts, starts)
    rows = written(kept.withColumn("to_pivots", pivot_distances(found.pivots, F.col("embedding"))), "pivot-distances")
    for _ in range(ROUNDS if len(starts) else 0):
        found = Centroids(moved(rows, found), found.pivots)

    assigned = written(rows.select("vec_id", nearest(found, F.col("embedding"), F.col("to_pivots")).alias("at")).select("vec_id", "at.*"), "clusters")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # CENTROIDS rows
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    digests = [(i, sha256(",".join(map(str, place.tolist())).encode()).hexdigest()) for i, place in enumerate(found.places)]
    digests = vectors.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    about = inertia.join(F.broadcast(digests), "cluster").join(F.broadcast(total))
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def usable(vector: Column) -> Column:
    """Whether a vector has the right length and only components in range."""
    in_range = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < LIMIT, F.lit(False)))
    return F.coalesce((F.size(vector) == COMPONENTS) & in_range, F.lit(False))


def first_vectors(vectors: DataFrame) -> list:
    """The vectors that clusters start from: those whose hashed ids come first."""
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return vectors.where("vec_id IS NOT NULL").orderBy(order, "embedding").limit(CENTROIDS).collect()


def integers(vectors: pd.Series) -> np.ndarray:
    """Scaled vectors, rounded down, one row each."""
    stacked = np.array(vectors.to_list(), np.float64).reshape(-1, COMPONENTS)
    return np.floor(stacked * SCALE).astype(np.int64)


def pivot_distances(pivots: np.ndarray, vector: Column) -> Column:
    """Array of a vector's distances to the pivots."""

    @F.pandas_udf("array<double>")
    def measure(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(_distances(integers(vectors), pivots)))

    return measure(vector)


def nearest(centroids: Centroids, vector: Column, to_pivots: Column) -> Column:
    """Struct (cluster, distance) of a vector's nearest centroid, the first of equally near ones."""

    @F.pandas_udf("cluster int, distance long")
    def assign(vectors: pd.Series, stored: pd.Series) -> pd.DataFrame:
        cluster, distance = assignment(integers(vectors), np.array(stored.to_list()), centroids)
        return pd.DataFrame({"cluster": cluster, "distance": distance})

    return assign(vector, to_pivots)


def assignment(points: np.ndarray, to_pivots: np.ndarray, centroids: Centroids) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each point and its squared distance; exact distances only where the bounds don't rule a centroid out."""
    places = centroids.places
    bounds = np.abs(to_pivots[:, None, :] - _distances(places, centroids.pivots)[None]).max(axis=2)
    cluster = bounds.argmin(axis=1)
    distance = ((points - places[cluster]) ** 2).sum(axis=1)
    for number, place in enumerate(places):
        # The margin covers the rounding of square roots.
        open_ones = np.flatnonzero((bounds[:, number] <= np.sqrt(distance) + 1e-3) & (cluster != number))
        exact = ((points[open_ones] - place) ** 2).sum(axis=1)
        closer = (exact < distance[open_ones]) | ((exact == distance[open_ones]) & (number < cluster[open_ones]))
        cluster[open_ones[closer]], distance[open_ones[closer]] = number, exact[closer]
    return cluster, distance


def moved(rows: DataFrame, centroids: Centroids) -> np.ndarray:
    """The centroids after one round: each at the mean of its vectors, rounded down; those without vectors stay."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(len(centroids.places), np.int64)
        totals = np.zeros_like(centroids.places)
        for batch in batches:
            if len(batch):
                points = integers(batch["embedding"])
                cluster, _ = assignment(points, np.array(batch["to_pivots"].to_list()), centroids)
                counts += np.bincount(cluster, minlength=len(counts))
                np.add.at(totals, cluster, points)
        yield pd.DataFrame({"cluster": np.arange(len(counts)), "n": counts, "total": list(totals)})

    by_task = rows.select("embedding", "to_pivots").mapInPandas(sums, "cluster int, n long, total array<long>")
    # Wide sums: those of all tasks need not fit 64 bits.
    total = F.array(*[F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(COMPONENTS)])
    places = centroids.places.copy()
    for row in by_task.groupBy("cluster").agg(F.sum("n").alias("n"), total.alias("total")).where("n > 0").collect():
        places[row.cluster] = [int(component) // row.n for component in row.total]
    return places


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of every point to every pivot."""
    found = np.empty((len(points), len(pivots)))
    for i, pivot in enumerate(pivots):
        found[:, i] = np.sqrt(((points - pivot) ** 2).sum(axis=1))
    return found
