"""JSON-lines files on any Spark filesystem, plain or gzip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.times import parse_iso_instant
from loglens.schema import REQUEST_SCHEMA


def read_jsonl_positions(spark: SparkSession, path: str) -> DataFrame:
    """One row per physical line under ``path``, folders within it included, with its place
    in the input: shard (the file's path below ``path``; all of it where ``path`` is a glob or
    the file itself), _block (start of the file split it was read from), _pos (its position
    among the rows of its task, increasing along the split) and line.

    Only a line feed ends a line and is not part of the text; a carriage return stays in it.
    Every line is kept, blank ones included. Gzip files are decompressed transparently.
    """
    files = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    root = _path_on_filesystem(spark, path) + "/"
    # The path is percent-encoded, but a plus sign in it stands for itself.
    file_path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    start = F.locate(root, file_path)
    below = F.when(start > 0, F.substring(file_path, start + len(root), F.char_length(file_path))).otherwise(file_path)
    return files.select(
        below.alias("shard"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )


def _path_on_filesystem(spark: SparkSession, path: str) -> str:
    """The absolute path that ``path`` names, without the file system's scheme and host."""
    given = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = given.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.makeQualified(given).toUri().getPath().rstrip("/")


def split_offsets(positions: DataFrame) -> DataFrame:
    """Per file split: its first position and the number of lines in the file's earlier
    splits. One row per split, so the table is small next to the lines it numbers."""
    splits = positions.groupBy("shard", "_block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return splits.select(
        "shard", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )


def number_lines(rows: DataFrame, offsets: DataFrame) -> DataFrame:
    """Replace _block and _pos of ``rows`` by the 1-based line number within the file.

    A task reads its file splits in order, so a line's number is its offset within its
    split plus the lines of the file's earlier splits; no line text is moved. The offsets
    table has one row per split, so it is sent to the rows.
    """
    joined = rows.join(F.broadcast(offsets), ["shard", "_block"])
    line_no = (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("long")
    return joined.withColumn("line_no", line_no).drop("_block", "_pos", "_first", "_before")


def read_jsonl_lines(spark: SparkSession, path: str, with_line_numbers: bool = True) -> DataFrame:
    """One row per physical line under ``path``: shard (file), line_no (1-based), line.

    Numbering reads the files once more to count lines per split (inside the same query,
    so counts and lines always come from the same listing and splits); the line text
    itself is never shuffled.
    """
    raw = read_jsonl_positions(spark, path)
    if not with_line_numbers:
        return raw.select("shard", "line")
    return number_lines(raw, split_offsets(raw)).select("shard", "line_no", "line")


def request_json_schema() -> T.StructType:
    """Schema for reading request rows back from JSON: times arrive as ISO text."""
    return T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampType) else f.dataType, True)
        for f in REQUEST_SCHEMA.fields
    ])


def read_jsonl_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read request rows written as JSON lines back into the typed request schema."""
    df = spark.read.schema(request_json_schema()).option("mode", "FAILFAST").json(path)
    return df.select([
        parse_iso_instant(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in REQUEST_SCHEMA.fields
    ])
