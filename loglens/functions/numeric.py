"""Exact rounding of count ratios and means.

Rates such as ``100 * errors / requests`` are published rounded half up. Doing
the division in floating point first can turn an exact tie such as 0.125 into
0.12499999 and round it the wrong way, so the ratio is rounded with integer
arithmetic on the counts and only the final result becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_ratio(num: Column | str, den: Column | str, decimals: int, factor: int = 1) -> Column:
    """factor * num / den rounded half up to ``decimals`` places; num >= 0, den > 0.

    Null when either side is null or den is not positive.
    """
    n, d = _col(num).cast("long"), _col(den).cast("long")
    scale = 10 ** decimals
    # floor((2 * factor * scale * n + d) / (2 * d)): the numerator is a 64-bit integer, and
    # dividing two decimal(20,0) values keeps 18 fraction digits, enough to floor exactly.
    q = F.floor((n * (2 * factor * scale) + d).cast("decimal(20,0)") / (d * 2).cast("decimal(20,0)"))
    return F.when(d > 0, q.cast("double") / F.lit(float(scale)))


def pct_half_up(num: Column | str, den: Column | str, decimals: int) -> Column:
    """100 * num / den rounded half up to ``decimals`` places."""
    return half_up_ratio(num, den, decimals, factor=100)


def mean_half_up(value: Column | str, decimals: int) -> Column:
    """Aggregate: mean of the non-null values, rounded half up (away from zero) to ``decimals`` places.

    Values are added up as decimals with nine places, so neither the order of rows nor an
    exact tie depends on floating point. A group with NaN, infinite or huge values (from
    10^19 on), which no such decimal holds, gets the rounded floating-point mean.
    """
    v = _col(value)
    exact = v.try_cast("decimal(28,9)")
    n, total = F.count(v), F.sum(exact).cast("decimal(32,9)")
    scale = 10 ** decimals
    # Integral division of decimals is exact, where a quotient would be cut after a few digits.
    steps = F.call_function("div", F.abs(total) * F.lit(2 * scale) + n, n * 2)
    rounded = F.signum(total.cast("double")) * steps / F.lit(float(scale))
    return F.when(n == 0, F.lit(None)).when(F.count(exact) == n, rounded).otherwise(F.round(F.avg(v), decimals))


def order_bucket(value: Column | str) -> Column:
    """A bucket number that never falls as the value rises: about a thousandth of the value
    wide, and of width a thousandth around zero. NaN has a bucket of its own, the last."""
    x = (F.col(value) if isinstance(value, str) else value).cast("double")
    return F.rint(F.signum(x) * F.log1p(F.abs(x)) * F.lit(1024.0))
