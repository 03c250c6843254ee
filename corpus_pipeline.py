"""Prepare a text corpus for training: remove what shouldn't be learned from, then tokenize.

`run` applies the stages in order to the documents of a folder of tables. Each stage takes
the rows that the one before it kept, and its result is written to the shared folder
before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import bpe, contamination, exact, near, toxicity
from loglens.llm.columns import fold
from loglens.llm.storage import written
from loglens.sources import read_table

#: Column with a row's unique number, by which stages decide: a doc_id can be null or stand on several rows.
ROW = "row_number_in_stage"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the labels (those outside its held-out quarter) finds not toxic."""
    sample = toxicity.training_sample(docs.where(fold(F.col("doc_id"), 4) != 2), read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(toxicity.fit(sample), F.col("text")) < toxicity.THRESHOLD)


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space."""
    rows = _numbered(docs)
    # Of equally long texts the smallest doc_id stays, null last; the number tells rows with one doc_id apart.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    dropped = exact.exact_duplicates(rows.select(key.alias("doc_id"), "text")).where("NOT kept")
    return _without(rows, dropped.select(f"doc_id.{ROW}"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    rows = _numbered(docs)
    return _without(rows, near.near_duplicates(_by_number(rows)).where("NOT kept").select(F.col("doc_id").alias(ROW)))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    rows = _numbered(docs)
    found = contamination.benchmark_overlap(_by_number(rows), read_table(spark, sf_dir, "benchmark"))
    return _without(rows, found.where("contaminated").select(F.col("doc_id").alias(ROW)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to. The vocabulary is in the folder that TOKENIZER_DIR names."""
    vocabulary = bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return docs.select("doc_id", bpe.encoded(vocabulary, F.col("text")).alias("encoded")).select("doc_id", "encoded.*")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_duplicates", remove_exact_duplicates),
    ("near_duplicates", remove_near_duplicates),
    ("contamination", remove_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the last one's rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows with a unique number each, which every later read repeats: that of their Parquet file and their place in it.

    Rows that don't come from such files are written first, so that the texts of a stage needn't be copied to be numbered.
    """
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias(f"{ROW}_file"), F.col("_metadata.row_index").alias(ROW))
    except AnalysisException:
        return _numbered(written(docs, "numbered"))
    files = sorted(row[0] for row in placed.select(f"{ROW}_file").distinct().collect())
    first = docs.sparkSession.createDataFrame([(file, i << 40) for i, file in enumerate(files)], f"{ROW}_file string, {ROW}_first long")
    return placed.join(F.broadcast(first), f"{ROW}_file").withColumn(ROW, F.col(f"{ROW}_first") + F.col(ROW)).drop(f"{ROW}_first", f"{ROW}_file")


def _by_number(rows: DataFrame) -> DataFrame:
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered rows whose number isn't among the dropped ones, without the number.

    The dropped numbers are written first, so that their size is known: where they are few, they go to the texts, which stay in place.
    """
    return rows.join(written(dropped, "dropped"), ROW, "left_anti").drop(ROW)
