"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold number of a document: CRC-32 of its id as text, modulo `folds`; a null id counts as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def whole_text(text: Column) -> Column:
    """The text, with null as the empty string."""
    return F.coalesce(text, F.lit(""))
