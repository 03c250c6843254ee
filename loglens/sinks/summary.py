"""Run summary sink: one JSON object with a run's line accounting, timings and settings.

The object is written through Spark, so it lands on any filesystem Spark can write,
and a new summary replaces the previous one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUMMARY_COUNTS = ["physical_lines", "rows_parsed", "rows_rejected", "blank_lines", "unaccounted"]

SUMMARY_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in SUMMARY_COUNTS]
    + [
        T.StructField("reject_rate_pct", T.DoubleType()),
        T.StructField("read_seconds", T.DoubleType()),
        T.StructField("total_seconds", T.DoubleType()),
        T.StructField("rows_per_second", T.LongType()),
        T.StructField("shuffle_partitions", T.LongType()),
        T.StructField("cores", T.StringType()),
        T.StructField("stage_seconds", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("table_rows", T.MapType(T.StringType(), T.LongType())),
        T.StructField("run_id", T.StringType()),
        T.StructField("recovered_partial_run", T.BooleanType()),
        T.StructField("settings", T.MapType(T.StringType(), T.StringType())),
    ]
)


def write_run_summary(
    spark: SparkSession,
    path: str,
    accounting: Mapping[str, object],
    read_seconds: float,
    total_seconds: float,
    stage_seconds: Mapping[str, float],
    table_rows: Mapping[str, int] | None = None,
    run_id: str | None = None,
    recovered_partial_run: bool = False,
    settings: Mapping[str, str | None] | None = None,
) -> None:
    """Write one summary object to ``path`` (a folder holding one JSON file), replacing any
    earlier summary. rows_per_second is accepted rows over total seconds, truncated."""
    conf = spark.conf
    parsed = int(accounting["rows_parsed"])
    row = {
        **{c: int(accounting[c]) for c in SUMMARY_COUNTS},
        "reject_rate_pct": float(accounting["reject_rate_pct"]),
        "read_seconds": round(float(read_seconds), 2),
        "total_seconds": round(float(total_seconds), 2),
        "rows_per_second": int(parsed / total_seconds) if total_seconds > 0 else 0,
        "shuffle_partitions": int(conf.get("spark.sql.shuffle.partitions")),
        "cores": str(spark.sparkContext.defaultParallelism),
        "stage_seconds": {k: round(float(v), 2) for k, v in stage_seconds.items()},
        "table_rows": {k: int(v) for k, v in (table_rows or {}).items()},
        "run_id": run_id,
        "recovered_partial_run": bool(recovered_partial_run),
        "settings": dict(settings or {}),
    }
    spark.createDataFrame([row], SUMMARY_SCHEMA).coalesce(1).write.mode("overwrite").json(path)


def read_run_summary(spark: SparkSession, path: str) -> DataFrame:
    """The summary object at ``path`` as a one-row DataFrame."""
    return spark.read.schema(SUMMARY_SCHEMA).json(path)
