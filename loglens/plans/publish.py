"""The batch job: landed log lines in, report tables, quarantine and run summary out.

Steps, in order:

1. ``classify``: every line is parsed once, classified and written to a staging table
   (typed fields for accepted lines, raw text and reason for rejected ones, key and
   reason alone for blank ones). The staging table cuts the lineage: later steps read
   Parquet columns instead of re-parsing JSON, and a lost executor costs a re-read of
   staged files, not of the raw corpus. The line accounting is a count per reason over
   the staged reason column.
2. ``endpoint_stats``, ``error_timeline``, ``service_health``, ``top_users`` and
   ``quarantined_lines``: four reports over the accepted rows and the rejected lines
   with raw text and reason, each written as its own Parquet table. They are
   independent Spark jobs over the staging table and are submitted together.
3. ``run_summary``: counts, timings and settings as one JSON object, written last.

Input lines either carry ``line_no`` (a table of landed lines) or their split position
``_block``/``_pos`` (files read with ``sources.read_jsonl_positions``). In the second
case only the quarantined lines are numbered, from positions kept in the staging
table, so the line text is read once and never shuffled.

Every output is replaced as a whole, so rerunning the job over the same input after a
stop at any point leaves exactly what one uninterrupted run writes. A run records that
it started; a later run that finds a start without a matching summary knows the
previous run stopped part-way and says so in its summary. Where the caller names the
version of its input, a repeat of a completed run changes nothing.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import ingest, reports
from loglens.schema import ACCEPTED, BLANK, FIELD_NAMES, LOG_FIELDS, REJECT_REASONS
from loglens.sinks.parquet import read_table_or_none, write_table
from loglens.sinks.summary import SUMMARY_COUNTS, read_run_summary, write_run_summary
from loglens.sources.jsonl import number_lines, split_offsets

REPORT_TABLES = ("endpoint_stats", "error_timeline", "service_health", "top_users")
STEPS = ("classify",) + REPORT_TABLES + ("quarantined_lines", "run_summary")
POSITIONS = ["_block", "_pos"]


def staged_lines(classified: DataFrame, keep_positions: bool = False) -> DataFrame:
    """Every line in the staging layout: typed fields for accepted lines, raw text for
    rejects, and only key and reason for blank lines.

    With ``keep_positions`` lines are keyed by their split position instead of line_no,
    so line numbers can be derived from the staging table alone.
    """
    accepted = F.col("reason") == F.lit(ACCEPTED)
    cols = []
    for name, dtype in LOG_FIELDS:
        value = F.col("_ts") if name == "ts" else ingest.record_field(name).cast(dtype)
        cols.append(F.when(accepted, value).alias(name))
    keys = ["shard", *POSITIONS] if keep_positions else ["shard", "line_no"]
    return classified.select(
        *keys,
        "reason",
        *cols,
        F.when(F.col("reason").isin(REJECT_REASONS), F.col("line")).alias("raw_line"),
    )


def report_tables(accepted: DataFrame, window_seconds: int = 60, top_k: int = 1000) -> dict[str, DataFrame]:
    """The four reports over accepted request rows, by table name."""
    return {
        "endpoint_stats": reports.endpoint_stats(accepted),
        "error_timeline": reports.error_timeline(accepted, window_seconds),
        "service_health": reports.service_health(accepted),
        "top_users": reports.top_users(accepted, top_k),
    }


def _quarantine(stage: DataFrame, numbered: bool) -> DataFrame:
    rejected = stage.where(F.col("reason").isin(REJECT_REASONS))
    if not numbered:
        rejected = number_lines(rejected.select("shard", *POSITIONS, "raw_line", "reason"),
                                split_offsets(stage.select("shard", *POSITIONS)))
    return rejected.select("shard", "line_no", "raw_line", "reason")


def _previous_run_stopped(spark: SparkSession, out: str) -> bool:
    started = read_table_or_none(spark, f"{out}/_run")
    if started is None:
        return False
    published = read_table_or_none(spark, f"{out}/run_summary", fmt="json")
    summary = [] if published is None else read_run_summary(spark, f"{out}/run_summary").select("run_id").collect()
    started_ids = {r.run_id for r in started.select("run_id").collect()}
    return not summary or summary[0].run_id not in started_ids


def _published_settings(spark: SparkSession, out: str) -> dict[str, str | None] | None:
    """Input version and settings of the completed run in ``out``, if there is one."""
    if read_table_or_none(spark, f"{out}/run_summary", fmt="json") is None:
        return None
    return read_run_summary(spark, f"{out}/run_summary").first().settings


def _timed_write(df: DataFrame, path: str) -> tuple[int, float]:
    t = time.time()
    write_table(df, path)
    rows = df.sparkSession.read.parquet(path).count()
    return rows, time.time() - t


def _accounting(stage: DataFrame) -> dict[str, int]:
    """Line counts per class from the staged reason column (at most six rows)."""
    by_reason = {r["reason"]: int(r["n"]) for r in stage.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {
        "physical_lines": sum(by_reason.values()),
        "rows_parsed": by_reason.get(ACCEPTED, 0),
        "rows_rejected": sum(by_reason.get(r, 0) for r in REJECT_REASONS),
        "blank_lines": by_reason.get(BLANK, 0),
    }


def publish_log_reports(
    spark: SparkSession,
    lines: DataFrame,
    output_dir: str,
    window_seconds: int = 60,
    top_k: int = 1000,
    stop_after: str | None = None,
    input_id: str | None = None,
) -> DataFrame | None:
    """Run the job over ``lines`` into ``output_dir``.

    Returns the summary read back as one row: the line accounting and the row count of
    each report table. ``stop_after`` names a step after which the job ends early, with
    no summary (and None returned), as an operator does when a run is cut short.

    ``input_id`` names the version of the input, such as a date or a snapshot number. If
    ``output_dir`` already holds a completed run for the same version and settings, its
    summary is returned and no file changes.
    """
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"unknown step {stop_after!r}; steps are {STEPS}")
    numbered = "line_no" in lines.columns
    if not numbered and not set(POSITIONS) <= set(lines.columns):
        raise ValueError("lines need line_no, or _block and _pos from read_jsonl_positions")
    out = output_dir.rstrip("/")
    run_id = uuid.uuid4().hex
    recovered = _previous_run_stopped(spark, out)
    settings = {"input_id": input_id, "window_seconds": str(window_seconds), "top_k": str(top_k)}
    if input_id is not None and stop_after is None and not recovered and _published_settings(spark, out) == settings:
        return summary_row(spark, out)

    t0 = time.time()
    stage_seconds: dict[str, float] = {}
    write_table(staged_lines(ingest.classify(lines), keep_positions=not numbered), f"{out}/_staging/classified_lines")
    stage = spark.read.parquet(f"{out}/_staging/classified_lines")
    stage_seconds["classify"] = read_seconds = time.time() - t0
    # Mark the run as started before the first published table changes (staging is not
    # published), so a later run can tell that this one stopped part-way.
    spark.range(1).select(F.lit(run_id).alias("run_id")).write.mode("overwrite").parquet(f"{out}/_run")
    if stop_after == "classify":
        return None

    accepted = stage.where(F.col("reason") == F.lit(ACCEPTED)).select(*FIELD_NAMES)
    outputs = report_tables(accepted, window_seconds, top_k)
    outputs["quarantined_lines"] = _quarantine(stage, numbered)
    table_rows: dict[str, int] = {}
    if stop_after in outputs:
        # Stopping part-way: write in step order up to the named step.
        for name in STEPS[1:STEPS.index(stop_after) + 1]:
            table_rows[name], stage_seconds[name] = _timed_write(outputs[name], f"{out}/{name}")
        return None
    # The accounting only has to be ready for the summary, so it runs beside the writes.
    with ThreadPoolExecutor(max_workers=len(outputs) + 1) as pool:
        counted = pool.submit(_accounting, stage)
        futures = {name: pool.submit(_timed_write, df, f"{out}/{name}") for name, df in outputs.items()}
        for name, fut in futures.items():
            table_rows[name], stage_seconds[name] = fut.result()
        counts = counted.result()

    physical = int(counts["physical_lines"])
    parsed, rejected, blank = int(counts["rows_parsed"]), int(counts["rows_rejected"]), int(counts["blank_lines"])
    summary = {
        "physical_lines": physical,
        "rows_parsed": parsed,
        "rows_rejected": rejected,
        "blank_lines": blank,
        "unaccounted": physical - parsed - rejected - blank,
        "reject_rate_pct": _rate(rejected + blank, max(physical, 1)),
    }
    write_run_summary(
        spark, f"{out}/run_summary", summary, read_seconds, time.time() - t0, stage_seconds,
        {k: v for k, v in table_rows.items() if k in REPORT_TABLES},
        run_id=run_id, recovered_partial_run=recovered, settings=settings,
    )
    return summary_row(spark, out)


def _rate(num: int, den: int) -> float:
    """100 * num / den rounded half up to 3 decimals, in integers."""
    return ((200000 * num + den) // (2 * den)) / 1000.0


def summary_row(spark: SparkSession, output_dir: str) -> DataFrame:
    """The published summary as one row of counts, with each report table's row count."""
    s = read_run_summary(spark, f"{output_dir.rstrip('/')}/run_summary")
    return s.select(
        *SUMMARY_COUNTS,
        "reject_rate_pct",
        *[F.col("table_rows")[t].cast("long").alias(f"{t}_rows") for t in REPORT_TABLES],
    )
