"""Approximate percentiles that rank NaN the way Spark's ordering does.

Spark orders NaN above every number, and a percentile is defined by ranks in that
order. The percentile sketch cannot compare NaN, so with a NaN in a group its answer
would depend on the order rows arrive in. The sketch therefore sees NaN as +Infinity,
which has the same rank among finite values, and a +Infinity answer from a group that
holds a NaN is reported as NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_as_inf(value: Column | str) -> Column:
    v = _col(value)
    return F.when(F.isnan(v), F.lit(_INF)).otherwise(v)


def percentile_sketch(value: Column | str, percentiles: float | Sequence[float], accuracy: int) -> Column:
    """Aggregate: approximate percentile(s) of ``value`` with NaN ranked above all numbers."""
    ps = list(percentiles) if isinstance(percentiles, (list, tuple)) else percentiles
    return F.percentile_approx(nan_as_inf(value), ps, accuracy)


def nan_flag(value: Column | str) -> Column:
    """Aggregate: 1 when the group holds a NaN value, else 0 (null for no non-null values)."""
    return F.max(F.isnan(_col(value)).cast("int"))


def restore_nan(result: Column, flag: Column) -> Column:
    """Map a +Infinity percentile of a group that holds a NaN back to NaN."""
    return F.when((result == F.lit(_INF)) & (flag == 1), F.lit(float("nan"))).otherwise(result)
