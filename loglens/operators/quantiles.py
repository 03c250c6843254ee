"""Exact, linearly interpolated percentiles computed as a distributed job.

Spark's ``percentile`` aggregate keeps every distinct value of a group in one hash map
in one task, and a window over a group's values puts the whole group in one task too;
neither survives a group holding a large share of the rows. Here no step holds a whole
group:

1. values are counted per (group, value), so repeated values collapse before they are
   shuffled and a hot group spreads over many tasks;
2. those counts are summed per narrow bucket of values, and running totals over a
   group's buckets name the few that hold a wanted rank;
3. only the values in these buckets are ranked, and the two around each rank are picked.

A value's bucket depends on the value alone, so the steps agree however Spark plans,
repeats or reuses them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.numeric import order_bucket


def _pname(p: float) -> str:
    return f"p{str(p).replace('.', '_')}"


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, percentiles: Sequence[float], names: Sequence[str] | None = None
) -> DataFrame:
    """keys + one column per percentile, linearly interpolated like ``quantile_cont``.

    For a group's n non-null values sorted as v[0..n-1] and h = (n - 1) * p, the result
    is v[floor(h)] + (h - floor(h)) * (v[floor(h) + 1] - v[floor(h)]), or v[n - 1] when
    h = n - 1. Groups whose values are all null are left out. Null keys form their own
    group. NaN sorts above every number, as in Spark's ordering.
    """
    names = list(names or [_pname(p) for p in percentiles])
    keys = list(keys)
    # One struct key per group: structs compare null fields as equal, so a null key is a
    # group of its own and the join below is a plain equi-join.
    g = F.struct(*[F.col(k) for k in keys]).alias("_g")
    counted = df.where(F.col(value).isNotNull()).groupBy(g, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    counted = counted.withColumn("_b", order_bucket("_v"))

    # 0-based ranks: a row or bucket holds those from _first up to, but not including, _first + _c.
    def holds(rank: Column) -> Column:
        return (F.col("_first") <= rank) & (rank < F.col("_first") + F.col("_c"))

    lower = [F.floor((F.col("_n") - 1) * F.lit(p)) for p in percentiles]
    group = Window.partitionBy("_g")
    buckets = counted.groupBy("_g", "_b").agg(F.sum("_c").alias("_c")).select(
        "_g", "_b", "_c",
        F.sum("_c").over(group).alias("_n"),
        (F.sum("_c").over(group.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_c")).alias("_first"),
    )
    wanted = buckets.where(reduce(or_, [holds(r) | holds(r + 1) for r in lower]))
    in_bucket = Window.partitionBy("_g", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.join(wanted.select("_g", "_b", "_n", F.col("_first").alias("_before")), ["_g", "_b"]).withColumn(
        "_first", F.col("_before") + F.sum("_c").over(in_bucket) - F.col("_c")
    )

    aggs = [F.max("_n").alias("_n")]
    for name, rank in zip(names, lower):
        aggs.append(F.max(F.when(holds(rank), F.col("_v"))).alias(f"_lo_{name}"))
        aggs.append(F.max(F.when(holds(rank + 1), F.col("_v"))).alias(f"_hi_{name}"))
    picked = ranked.groupBy("_g").agg(*aggs)
    outs = []
    for name, p in zip(names, percentiles):
        h = (F.col("_n") - 1) * F.lit(p)
        frac = h - F.floor(h)
        lo_v, hi_v = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        outs.append(F.when(frac == 0, lo_v).otherwise(lo_v + frac * (hi_v - lo_v)).alias(name))
    return picked.select(*[F.col(f"_g.{k}").alias(k) for k in keys], *outs)
