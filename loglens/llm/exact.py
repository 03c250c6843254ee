"""Exact duplicates: texts that are equal once white space is removed.

Work goes by digest. A Misra-Gries sketch over all digests names the frequent ones; their
groups are counted exactly in one pass that combines before it shuffles, and the few winners
are broadcast, so rows of large groups are settled where they are read. Only the remaining
digests, none of which is frequent, are shuffled and settled by a window over their group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.columns import whole_text
from loglens.workspace import new_folder

#: Most digests taken as frequent, and counters of the sketch that finds them: every digest
#: with over 1/1,000 of the rows is found.
FREQUENT_DIGESTS = 1024
SKETCH_COUNTERS = 8192


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the one with the most code points before normalisation stays, then the
    one with the smallest doc_id, null last. A null text equals an empty one. One row of each
    group is kept, also where its doc_id stands on several rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "text-digests")
    digests = docs.select("doc_id", F.char_length(whole_text(F.col("text"))).alias("n_chars"), text_digest(F.col("text")).alias("text_sha256"), F.monotonically_increasing_id().alias("row"))
    digests.write.parquet(folder)
    rows = spark.read.schema(digests.schema).parquet(folder)

    sketched = rows.agg(F.expr(f"approx_top_k(text_sha256, {FREQUENT_DIGESTS}, {SKETCH_COUNTERS})").alias("top"))
    frequent = sketched.select(F.explode("top.item").alias("text_sha256"))
    # Both broadcasts hold at most FREQUENT_DIGESTS rows.
    counted = rows.join(F.broadcast(frequent), "text_sha256").groupBy("text_sha256")
    winners = counted.agg(F.min(_preference()).alias("best"), F.count("*").alias("group_size")).where("group_size > 1")
    settled = rows.join(F.broadcast(winners), "text_sha256", "left")
    large = settled.where(F.col("group_size").isNotNull())

    group = Window.partitionBy("text_sha256")
    rest = settled.where(F.col("group_size").isNull()).withColumns({"best": F.min(_preference()).over(group), "group_size": F.count("*").over(group)})
    return large.unionByName(rest).select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 without its ASCII white space."""
    return F.sha2(F.regexp_replace(whole_text(text), r"[\x20\x09-\x0D]+", "").cast("binary"), 256)


def _preference() -> Column:
    """Smallest for the row of a group that stays."""
    return F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
