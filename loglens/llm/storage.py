"""Intermediate results of the text operators in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loglens.workspace import new_folder


def written(df: DataFrame, label: str) -> DataFrame:
    """The same rows, kept in the shared folder: later steps read them there, also after an executor is lost."""
    folder = new_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
