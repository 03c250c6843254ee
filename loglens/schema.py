"""Fixed schemas and the vocabulary of line classification."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of one JSON log object, in the order they are published.
LOG_FIELDS: list[tuple[str, T.DataType]] = [
    ("ts", T.StringType()),
    ("service", T.StringType()),
    ("endpoint", T.StringType()),
    ("method", T.StringType()),
    ("status", T.IntegerType()),
    ("latency_ms", T.DoubleType()),
    ("bytes", T.LongType()),
    ("region", T.StringType()),
    ("user_id", T.StringType()),
    ("user_agent", T.StringType()),
]

LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOG_FIELDS])
FIELD_NAMES = [n for n, _ in LOG_FIELDS]
TEXT_FIELDS = [n for n, t in LOG_FIELDS if isinstance(t, T.StringType)]

# Name of the parser's column that keeps the raw text of an unparseable line.
CORRUPT_COLUMN = "_corrupt_record"
PARSE_SCHEMA = T.StructType(LOG_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)])

# Typed request rows as the edge collectors write them.
REQUEST_SCHEMA = T.StructType(
    [T.StructField("ts", T.TimestampType(), True)]
    + [T.StructField(n, t, True) for n, t in LOG_FIELDS[1:]]
    + [T.StructField("received_at", T.TimestampType(), True)]
)

# One physical line of a landed log file.
LINE_SCHEMA = T.StructType([
    T.StructField("shard", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("landed_at", T.TimestampType(), True),
    T.StructField("line", T.StringType(), False),
])

# Reasons a line can receive; the first that holds wins, in this order.
BLANK = "blank"
MALFORMED = "malformed"
MISSING_TS = "missing_ts"
MISSING_STATUS = "missing_status"
BAD_TS = "bad_ts"
ACCEPTED = "accepted"
REASONS = [BLANK, MALFORMED, MISSING_TS, MISSING_STATUS, BAD_TS, ACCEPTED]
REJECT_REASONS = [MALFORMED, MISSING_TS, MISSING_STATUS, BAD_TS]

# Columns of an accepted request row, keyed by its landed position.
ACCEPTED_COLUMNS = ["shard", "line_no"] + FIELD_NAMES + ["is_error", "is_client_error"]
