"""HTTP status flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def server_error_flag(status: Column | str = "status") -> Column:
    """1 when the status is 500 or above (no upper bound), 0 otherwise, null for a null status."""
    s = F.col(status) if isinstance(status, str) else status
    return (s >= 500).cast("int")


def client_error_flag(status: Column | str = "status") -> Column:
    """1 when 400 <= status <= 499 (429 and 499 included), 0 otherwise, null for a null status."""
    s = F.col(status) if isinstance(status, str) else status
    return s.between(400, 499).cast("int")


def with_status_flags(df: DataFrame, status: str = "status") -> DataFrame:
    """Append is_error and is_client_error to every row, leaving other columns unchanged."""
    return df.withColumns({
        "is_error": server_error_flag(status),
        "is_client_error": client_error_flag(status),
    })
