"""The text operators applied to a folder of tables: one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import alignment, bpe, centroids, contamination, exact, language, main_text, near, personal_data, repeats, toxicity, vectors
from loglens.llm.columns import fold
from loglens.sources import read_table


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language.fit(language.training_sample(docs.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predicted_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = toxicity.fit(toxicity.training_sample(docs.where(~held_out), read_table(spark, tables_dir, "labels")))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count and digests of every document's encoding and of the text it decodes to.

    The vocabulary is `word_bpe_49k.json` of the folder that TOKENIZER_DIR names, unless a path is given.
    """
    vocabulary = bpe.load_vocabulary(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", bpe.encoding_digests(vocabulary, F.col("text")).alias("found")).select("doc_id", "found.*")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of those found by pattern alone."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    by_pattern = F.filter("found", lambda s: s["kind"].isin(*personal_data.PATTERN_KINDS))
    kinds = F.col("found.kind")
    counts = [F.size(F.array_remove(kinds, kind)) for kind in personal_data.KINDS]
    counts = [(F.size(kinds) - rest).cast("long").alias(f"n_{kind}") for rest, kind in zip(counts, personal_data.KINDS, strict=True)]
    base, more = counts[: len(personal_data.PATTERN_KINDS)], counts[len(personal_data.PATTERN_KINDS) :]
    return found.select("doc_id", *base, F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"), *more)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    pages = read_table(spark, tables_dir, "pages")
    text = pages.select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return text.withColumn("n_chars", F.char_length("text").cast("long"))


def document_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts that each document belongs to, and whether it stays."""
    return exact.exact_duplicates(read_table(spark, tables_dir, "documents"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items whose passages each document holds, and how many of its words they cover."""
    found = contamination.benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    digest = F.sha2(F.array_join("item_ids", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest.alias("items_sha256"), "contaminated")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near copies that each document belongs to, and whether it stays."""
    return near.near_duplicates(read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 200 bytes that also occur elsewhere are removed."""
    return repeats.without_repeats(read_table(spark, tables_dir, "documents")).drop("kept_text")


def vector_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of similar vectors that each embedding belongs to, how many it is linked with, and whether it stays."""
    return vectors.near_vectors(read_table(spark, tables_dir, "embeddings"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding of the usual length, and how tight the clusters are."""
    return centroids.clusters(read_table(spark, tables_dir, "embeddings"))


def document_token_alignment(spark: SparkSession, tables_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in every document.

    The vocabularies are `byte_bpe_50k.json` and `piece_bpe_32k.model` of the folder that TOKENIZER_DIR names, unless another is given.
    """
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = alignment.Tokenizers(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return alignment.alignment(read_table(spark, tables_dir, "documents"), tokenizers)
