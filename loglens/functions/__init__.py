"""Column expressions shared by the operators. All are built-in Spark expressions."""

from loglens.functions.flags import client_error_flag, server_error_flag, with_status_flags
from loglens.functions.numeric import half_up_ratio, pct_half_up
from loglens.functions.text import is_blank_line, route_path
from loglens.functions.times import (
    epoch_bucket_start,
    hour_start,
    iso_utc_text,
    parse_iso_instant,
    seconds_between,
    utc_date,
)

__all__ = [
    "client_error_flag",
    "server_error_flag",
    "with_status_flags",
    "half_up_ratio",
    "pct_half_up",
    "is_blank_line",
    "route_path",
    "epoch_bucket_start",
    "hour_start",
    "iso_utc_text",
    "parse_iso_instant",
    "seconds_between",
    "utc_date",
]
