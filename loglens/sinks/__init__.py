"""Writers for report tables, run summaries and JSON-lines corpora."""

from loglens.sinks.jsonl import write_sharded_jsonl
from loglens.sinks.parquet import read_table_or_none, write_table
from loglens.sinks.summary import SUMMARY_COUNTS, read_run_summary, write_run_summary

__all__ = [
    "SUMMARY_COUNTS",
    "read_run_summary",
    "read_table_or_none",
    "write_run_summary",
    "write_sharded_jsonl",
    "write_table",
]
