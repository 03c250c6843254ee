"""Line classification: the single pass that turns raw lines into typed rows.

Each line is parsed once with ``from_json`` against the fixed ten-field schema and
receives exactly one reason, the first that holds:

``blank``           empty, or only spaces, tabs and carriage returns;
``malformed``       after leading white space the line is not one complete JSON object
                    (arrays included), or status is not a 32-bit JSON integer, latency_ms
                    is neither a JSON number nor the string "NaN", or bytes is not a 64-bit
                    JSON integer;
``missing_ts``      ts absent or null;
``missing_status``  status absent or null;
``bad_ts``          ts is not an ISO-8601 time naming a real instant;
``accepted``        otherwise.

Text after the object, unknown keys and other keys' values are ignored; keys are
case-sensitive. Accepted rows, the quarantine, the tolerant scan and the line
accounting are all projections or aggregates of the classified frame, so a job that
needs several of them still parses every line once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.flags import client_error_flag, server_error_flag
from loglens.functions.numeric import pct_half_up
from loglens.functions.text import is_blank_line
from loglens.functions.times import parse_iso_instant
from loglens.schema import (
    ACCEPTED,
    BAD_TS,
    BLANK,
    CORRUPT_COLUMN,
    FIELD_NAMES,
    MALFORMED,
    MISSING_STATUS,
    MISSING_TS,
    PARSE_SCHEMA,
    REJECT_REASONS,
    TEXT_FIELDS,
)

# Strict JSON: no single quotes, comments, unquoted names or leading zeros.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
}

_REC = "_rec"
_TS = "_ts"


def _special_latency_is_invalid(line: Column, latency: Column) -> Column:
    """The JSON reader also takes the strings "Infinity"/"-Infinity" and a bare NaN token as
    doubles. Only a JSON number or the string "NaN" is valid, so the raw value is looked up
    for the rare rows whose latency parsed as NaN or infinite, and only for those."""
    raw = F.get_json_object(line, "$.latency_ms")
    return (
        F.when(F.isnan(latency), F.coalesce(raw != F.lit("NaN"), F.lit(True)))
        .when(latency.isin(float("inf"), float("-inf")), F.coalesce(~raw.startswith('"'), F.lit(True)))
        .otherwise(F.lit(False))
    )


def _holds_bare_special(line: Column) -> Column:
    """Whether the object holds a bare NaN or Infinity token anywhere, which isn't JSON. Only
    lines with such a word are looked at; listing an object's keys fails on the token."""
    named = line.contains("NaN") | line.contains("Infinity") | line.contains("INF")
    return F.when(named, F.json_object_keys(line).isNull()).otherwise(F.lit(False))


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Append the parsed record as struct column ``_rec``.

    The parse sits inside a generator so that later filters on its fields cannot be
    pushed below it and re-run the JSON parser once per referenced field.
    """
    rec = F.from_json(F.col(line_col), PARSE_SCHEMA, JSON_OPTIONS)
    return lines.select("*", F.explode(F.array(rec)).alias(_REC))


def reason_column(line_col: str = "line") -> Column:
    """The classification reason of a parsed line (requires ``_rec`` and ``_ts``)."""
    line = F.col(line_col)
    rec = F.col(_REC)
    starts_with_object = line.rlike(r"^[ \t\r\n]*\{")
    malformed = (
        ~starts_with_object
        | rec[CORRUPT_COLUMN].isNotNull()
        | _special_latency_is_invalid(line, rec["latency_ms"])
        | _holds_bare_special(line)
    )
    return (
        F.when(is_blank_line(line), F.lit(BLANK))
        .when(malformed, F.lit(MALFORMED))
        .when(rec["ts"].isNull(), F.lit(MISSING_TS))
        .when(rec["status"].isNull(), F.lit(MISSING_STATUS))
        .when(F.col(_TS).isNull(), F.lit(BAD_TS))
        .otherwise(F.lit(ACCEPTED))
    )


def classify(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every input row with its parsed record ``_rec``, its event time ``_ts`` (the instant
    the ts text names, or null) and its ``reason``.

    Input rows keep all their columns; no row is dropped or added. The event time is
    parsed once and shared by the reason and the typed output.
    """
    parsed = parse_lines(lines, line_col)
    with_ts = parsed.withColumn(_TS, parse_iso_instant(F.col(f"{_REC}.ts")))
    return with_ts.withColumn("reason", reason_column(line_col))


def classify_lines(lines: DataFrame) -> DataFrame:
    """shard, line_no, reason for every line."""
    return classify(lines).select("shard", "line_no", "reason")


def record_field(name: str, line_col: str = "line") -> Column:
    """A field of a parsed line. A JSON number in a text field gives the number as written:
    the parser turns 2.50 into 2.5 and 1e3 into 1000.0, so such values are looked up."""
    value = F.col(f"{_REC}.{name}")
    if name not in TEXT_FIELDS:
        return value
    numbers = F.regexp_extract_all(line_col, F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    # A nested object can hold the same key; the number that was parsed is the one with its value.
    written = F.get(F.filter(numbers, lambda n: n.try_cast("double") == value.try_cast("double")), F.lit(0))
    return F.when(value.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?\z"), F.coalesce(written, value)).otherwise(value)


def scan_records(classified: DataFrame) -> DataFrame:
    """Tolerant scan of non-blank lines: the ten fields as read (ts as text) and ``corrupt``.

    A malformed line has all ten fields null and corrupt = its text; otherwise corrupt
    is null and each field holds the object's value for its key.
    """
    bad = F.col("reason") == F.lit(MALFORMED)
    fields = [F.when(~bad, record_field(n)).alias(n) for n in FIELD_NAMES]
    return classified.where(F.col("reason") != F.lit(BLANK)).select(
        "shard", "line_no", *fields, F.when(bad, F.col("line")).alias("corrupt")
    )


def accepted_records(classified: DataFrame) -> DataFrame:
    """Accepted lines as typed request rows keyed by shard and line_no.

    ts becomes the instant its text names; is_error and is_client_error flag 5xx and 4xx.
    """
    fields = [(F.col(_TS) if n == "ts" else record_field(n)).alias(n) for n in FIELD_NAMES]
    return (
        classified.where(F.col("reason") == F.lit(ACCEPTED))
        .select("shard", "line_no", *fields)
        .withColumns({
            "is_error": server_error_flag("status"),
            "is_client_error": client_error_flag("status"),
        })
    )


def quarantined_records(classified: DataFrame) -> DataFrame:
    """Rejected lines with their raw text and reason; blank and accepted lines are left out."""
    return classified.where(F.col("reason").isin(REJECT_REASONS)).select(
        "shard", "line_no", F.col("line").alias("raw_line"), "reason"
    )


def event_time_texts(classified: DataFrame) -> DataFrame:
    """For every line whose ts text was read (not blank, not malformed), the text and its instant."""
    ts_text = record_field("ts")
    return classified.where(
        ~F.col("reason").isin(BLANK, MALFORMED) & ts_text.isNotNull()
    ).select("shard", "line_no", ts_text.alias("ts_text"), F.col(_TS).alias("ts"))


def accounting_measures() -> list[Column]:
    """Aggregate expressions of the line accounting over a classified frame."""
    reason = F.col("reason")
    return [
        F.count(F.lit(1)).alias("physical_lines"),
        F.count(F.when(reason == ACCEPTED, 1)).alias("rows_parsed"),
        F.count(F.when(reason.isin(REJECT_REASONS), 1)).alias("rows_rejected"),
        F.count(F.when(reason == BLANK, 1)).alias("blank_lines"),
    ]


def with_reconciliation(counts: DataFrame, denominator_floor: int = 1) -> DataFrame:
    """Add unaccounted and reject_rate_pct to a frame of accounting counts.

    unaccounted = physical - parsed - rejected - blank, each counted with its own predicate,
    so a line no class claims shows up here. The rate divides by max(physical, floor).
    """
    den = F.greatest(F.col("physical_lines"), F.lit(denominator_floor))
    return counts.withColumns({
        "unaccounted": F.col("physical_lines") - F.col("rows_parsed") - F.col("rows_rejected") - F.col("blank_lines"),
        "reject_rate_pct": F.coalesce(
            pct_half_up(F.col("rows_rejected") + F.col("blank_lines"), den, 3), F.lit(0.0)
        ),
    })


def row_accounting(classified: DataFrame) -> DataFrame:
    """One row reconciling physical lines with accepted, rejected and blank lines."""
    counts = classified.agg(*accounting_measures())
    return with_reconciliation(counts).select(
        "physical_lines", "rows_parsed", "rows_rejected", "blank_lines", "unaccounted", "reject_rate_pct"
    )


def accounting_by_shard(classified: DataFrame) -> DataFrame:
    """Line accounting and reject rate per landed shard, to find bad files."""
    counts = classified.groupBy("shard").agg(F.max("landed_at").alias("landed_at"), *accounting_measures())
    return with_reconciliation(counts).select(
        "shard", "landed_at", "physical_lines", "rows_parsed", "rows_rejected", "blank_lines", "reject_rate_pct"
    )


def shard_landing_delay(classified: DataFrame) -> DataFrame:
    """Per landed shard: lines, accepted lines, the first and last event time among them,
    and how long after its last event the shard landed (seconds; null without events)."""
    accepted = F.col("reason") == F.lit(ACCEPTED)
    g = classified.groupBy("shard").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("physical_lines"),
        F.count(F.when(accepted, 1)).alias("rows_parsed"),
        F.min(F.when(accepted, F.col(_TS))).alias("first_event"),
        F.max(F.when(accepted, F.col(_TS))).alias("last_event"),
    )
    delay = (F.unix_micros("landed_at") - F.unix_micros("last_event")) / F.lit(1_000_000.0)
    return g.withColumn("landing_delay_s", delay)
