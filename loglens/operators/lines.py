"""Reports over raw landed lines: re-shipped copies and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import is_blank_line
from loglens.schema import FIELD_NAMES


def duplicate_line_report(lines: DataFrame) -> DataFrame:
    """Every non-blank line text held by two or more rows: copies, distinct shards, and the
    smallest shard name (byte order).

    Grouping by the full text would shuffle every line. Instead a first pass counts
    (64-bit hash, length) keys, which moves a few bytes per distinct line; only lines
    whose key occurs twice or more are then grouped by their exact text, so a hash
    collision cannot merge different lines.
    """
    text = lines.where(~is_blank_line("line")).select("shard", "line")
    keyed = text.withColumns({"_h": F.xxhash64("line"), "_len": F.length("line")})
    repeated = keyed.groupBy("_h", "_len").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    keyed = keyed.join(repeated.select("_h", "_len"), ["_h", "_len"], "left_semi")
    return (
        keyed.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("shard").alias("shards"),
            F.min("shard").alias("first_shard"),
        )
        .where(F.col("copies") >= 2)
    )


# ---- schema drift ---------------------------------------------------------------------

KNOWN_KEYS = set(FIELD_NAMES)
_TEXT_KEYS = [k for k in FIELD_NAMES if k not in ("status", "latency_ms", "bytes")]

# Strict JSON for the key scan: a bare NaN token or single quotes make the line invalid.
_OBJECT_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def top_level_values(lines: DataFrame) -> DataFrame:
    """One row per (line, top-level key) of every line that begins with one complete JSON
    object: key_name and the value as a variant, which keeps the JSON type of the token
    as written (integer, decimal or exponent number, string, boolean, null, object,
    array). A key repeated in one object keeps its last value, as JSON readers do.
    """
    obj = F.from_json(F.col("line"), "map<string,variant>", _OBJECT_OPTIONS)
    entries = F.map_entries(obj)
    # Drop an entry when the same key comes again later in the object. Repeated keys are
    # rare, so the pairwise scan runs only for objects whose key count shows a repeat.
    last_only = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(1))),
                               lambda later: later["key"] == e["key"])
        | (i == F.size(entries) - 1),
    )
    repeats = F.size(F.array_distinct(F.map_keys(obj))) < F.size(obj)
    return lines.select(F.explode(F.when(repeats, last_only).otherwise(entries)).alias("_e")).select(
        F.col("_e.key").alias("key_name"), F.col("_e.value").alias("value")
    )


def schema_drift_report(lines: DataFrame) -> DataFrame:
    """Per top-level key seen in lines that begin with one complete JSON object: how many
    lines carry it, whether the schema knows it, how often it is null, and how often a
    known key carries a value of the wrong JSON type (text keys not a string, status
    not an integer within 32 bits, latency_ms neither a number nor "NaN", bytes not an
    integer within 64 bits).

    One JVM parse per line; the counts combine map-side by key name.
    """
    kv = top_level_values(lines)
    v, key = F.col("value"), F.col("key_name")
    kind = F.schema_of_variant(v)
    is_null = F.is_variant_null(v)
    is_string = kind == F.lit("STRING")
    is_int64 = kind == F.lit("BIGINT")
    is_int32 = is_int64 & F.try_variant_get(v, "$", "int").isNotNull()
    is_number = is_int64 | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    is_nan_text = is_string & (F.try_variant_get(v, "$", "string") == F.lit("NaN"))
    wrong = (
        F.when(key.isin(_TEXT_KEYS), ~is_string)
        .when(key == "status", ~is_int32)
        .when(key == "latency_ms", ~(is_number | is_nan_text))
        .when(key == "bytes", ~is_int64)
        .otherwise(F.lit(False))
    ) & ~is_null
    counts = kv.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_null, 1)).alias("null_lines"),
        F.count(F.when(wrong, 1)).alias("wrong_type_lines"),
    )
    return counts.select(
        "key_name", key.isin(sorted(KNOWN_KEYS)).alias("known"), "lines", "null_lines", "wrong_type_lines"
    )


# ---- expected-result SQL (DuckDB) over access_lines, used in tests ----

DUPLICATE_LINE_REPORT_SQL = r"""
SELECT line, count(*)::BIGINT AS copies, count(DISTINCT shard)::BIGINT AS shards, min(shard) AS first_shard
FROM access_lines WHERE NOT regexp_full_match(line, '[ \t\r]*')
GROUP BY line HAVING count(*) >= 2
"""
