"""Text predicates and normalizations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank_line(line: Column | str = "line") -> Column:
    """True when a line is empty or holds only spaces, tabs and carriage returns."""
    return _col(line).rlike(r"^[ \t\r]*\z")


def route_path(endpoint: Column | str = "endpoint") -> Column:
    """The path a request addressed: the endpoint up to the first '?', with one trailing
    '/' removed unless the path is just '/'."""
    path = F.substring_index(_col(endpoint), "?", 1)
    return F.when(
        (F.length(path) > 1) & path.endswith("/"), F.left(path, F.length(path) - 1)
    ).otherwise(path)
