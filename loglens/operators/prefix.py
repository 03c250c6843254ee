"""Running totals over a global order, computed without a single-task window.

A window with an ORDER BY but no PARTITION BY sends every row to one task. Instead the
rows are cut into narrow buckets of the ordering value, each bucket takes running totals
of its own rows, and the small table of bucket totals is prefix-summed to give each
bucket its starting offset. A row's bucket depends on its value alone, so both steps
agree however Spark plans, repeats or reuses them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.numeric import order_bucket


def running_sums_from_top(df: DataFrame, order: str, values: Sequence[str]) -> DataFrame:
    """``df`` with ``<value>_running``: the sum of ``value`` over this row and all rows with
    a larger number in column ``order``. Numbers in ``order`` must be distinct, not null."""
    rows = df.withColumn("_b", order_bucket(order))
    within = Window.partitionBy("_b").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    # One row per bucket: some ten thousand at most for numbers up to a million.
    above = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_b").agg(*[F.sum(v).alias(f"_all_{v}") for v in values])
    offsets = totals.select("_b", *[F.coalesce(F.sum(f"_all_{v}").over(above), F.lit(0)).alias(f"_above_{v}") for v in values])
    running = [(F.col(f"_above_{v}") + F.sum(v).over(within)).alias(f"{v}_running") for v in values]
    return rows.join(offsets, "_b").select(*df.columns, *running)
