"""Readers for the tables and files the jobs consume."""

from loglens.sources.jsonl import (
    number_lines,
    read_jsonl_lines,
    read_jsonl_positions,
    read_jsonl_requests,
    split_offsets,
)
from loglens.sources.tables import (
    access_lines,
    incidents,
    read_table,
    request_events,
    route_catalog,
    valid_requests,
)

__all__ = [
    "access_lines",
    "incidents",
    "number_lines",
    "read_jsonl_lines",
    "read_jsonl_positions",
    "read_jsonl_requests",
    "read_table",
    "request_events",
    "route_catalog",
    "split_offsets",
    "valid_requests",
]
