"""Event-time parsing, formatting and bucketing that never depend on the session time zone.

Spark formats and truncates timestamps in the session zone. Reports here are defined
in UTC, so every helper works on epoch micro- or seconds instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T' or one space, time, optional 1-6 fraction digits,
# optional zone as Z, +hh:mm or -hh:mm. No zone means UTC.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

_MICROS = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_instant(text: Column | str) -> Column:
    """The instant an ISO-8601 text names, or null when the text is not a valid time.

    Text must match ISO_INSTANT_PATTERN and name a real calendar time (month 13,
    hour 25 or 30 February give null, never an error). An offset is applied; text
    without a zone is read as UTC whatever the session zone is.
    """
    t = _col(text)
    zoned = F.when(t.rlike(_ZONE_SUFFIX), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_INSTANT_PATTERN), zoned.try_cast("timestamp"))


def floor_div(x: Column, n: int) -> Column:
    """Exact floor(x / n) for a long x and a positive int n."""
    return ((x - F.pmod(x, F.lit(n))) / F.lit(n)).cast("long")


def iso_utc_text(ts: Column | str) -> Column:
    """Format an instant as 'yyyy-MM-ddTHH:mm:ss.ffffffZ' in UTC, keeping every microsecond."""
    us = F.unix_micros(_col(ts))
    secs = floor_div(us, _MICROS)
    frac = F.pmod(us, F.lit(_MICROS))
    day = floor_div(secs, 86400)
    sod = F.pmod(secs, F.lit(86400))
    return F.when(
        us.isNotNull(),
        F.format_string(
            "%sT%02d:%02d:%02d.%06dZ",
            F.date_from_unix_date(day.cast("int")).cast("string"),
            floor_div(sod, 3600).cast("int"),
            F.pmod(floor_div(sod, 60), F.lit(60)).cast("int"),
            F.pmod(sod, F.lit(60)).cast("int"),
            frac.cast("int"),
        ),
    )


def epoch_bucket_index(ts: Column | str, seconds: int) -> Column:
    """Index of the epoch-aligned bucket of ``seconds`` that holds ts (exact integer floor)."""
    return floor_div(F.unix_micros(_col(ts)), seconds * _MICROS)


def epoch_bucket_start(ts: Column | str, seconds: int) -> Column:
    """Start of the half-open bucket of ``seconds`` that holds ts, aligned to 1970-01-01 UTC."""
    us = F.unix_micros(_col(ts))
    width = seconds * _MICROS
    return F.timestamp_micros(floor_div(us, width) * F.lit(width))


def hour_start(ts: Column | str) -> Column:
    """ts truncated to its UTC hour."""
    return epoch_bucket_start(ts, 3600)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(ts)), 86400 * _MICROS).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds, with microsecond fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(_MICROS))


def sliding_counts(df: DataFrame, key: str, measures: Mapping[str, Column], length: str, slide: str) -> DataFrame:
    """Counts per ``key`` and sliding window ``w`` (start, end) of the rows' ``ts``.

    Rows are counted once per ``slide``, then these few counts are added up in every window
    that holds them; ``length`` is a multiple of ``slide``.
    """
    steps = df.groupBy(F.window("ts", slide).alias("step"), key).agg(*[m.alias(name) for name, m in measures.items()])
    windows = F.window("step_start", length, slide).alias("w")
    return steps.withColumn("step_start", F.col("step.start")).groupBy(windows, key).agg(*[F.sum(name).alias(name) for name in measures])
