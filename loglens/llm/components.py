"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.workspace import new_folder


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every end of the links (a, b); component_id is the smallest id reachable.

    Each round ties every node's larger neighbours and then every node itself to the
    smallest id around it, until each component is a star. Rounds grow with the logarithm
    of the graph's size. Every round is written to the shared folder, so a lost executor
    costs one round at most.
    """
    edges = _written(links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low")).distinct())
    seen = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("id", "low").cast("decimal(38,0)"))).first()) != seen:
        seen = state
        both = edges.unionByName(edges.select(F.col("low").alias("id"), F.col("id").alias("low")))
        around = both.groupBy("id").agg(F.least("id", F.min("low")).alias("least"))
        larger = both.where("low > id").join(around, "id").select(F.col("low").alias("id"), F.col("least").alias("low"))
        tied = larger.unionByName(around.select("id", F.col("least").alias("low"))).where("id <> low").distinct()
        lowest = tied.groupBy("id").agg(F.min("low").alias("least"))
        smaller = tied.join(lowest, "id").select(F.col("low").alias("id"), F.col("least").alias("low"))
        edges = _written(smaller.unionByName(lowest.select("id", F.col("least").alias("low"))).where("id <> low").distinct())
    stars = edges.select("id", F.col("low").alias("component_id"))
    return stars.unionByName(stars.select(F.col("component_id").alias("id"), "component_id").distinct())


def _written(df: DataFrame) -> DataFrame:
    folder = new_folder(df.sparkSession, "components")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
