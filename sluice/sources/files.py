"""Text and whole-file folders, as batch scans or watched streams.

Text folders give one row per line with the file's path.  Whole-file folders
give one row per file with ``path, modified_ts, content`` -- the same shape as
the ``landing_files`` table -- so every file operator accepts either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.joins import broadcast_if_small
from sluice.session import checkpoint_root


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` (a file, folder or glob): ``path, line``.

    Lines end at LF, CR or CRLF; the end mark is not kept.
    """
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("path"),
                                        F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines as in :func:`read_text_lines`, numbered from 1 within their file: ``path, line_no, line``.

    Several tasks may read one large file in blocks.  A first pass counts the
    lines of each block, so that a line's number is the count of all blocks
    before its own plus its place there.
    """
    checkpoint_root(spark)
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    blocks = lines.groupBy("path", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("lines").over(earlier), F.lit(0))
    starts = blocks.select("path", "block", (before + 1 - F.col("first")).alias("shift")).checkpoint()
    return (lines.join(broadcast_if_small(starts), ["path", "block"])
            .select("path", (F.col("row") + F.col("shift")).alias("line_no"), "line"))


# A file is new until it has been read, however old its time stamp is.
ANY_AGE = "36500d"

# Columns of Spark's binary-file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _whole_files(df: DataFrame) -> DataFrame:
    return df.select(F.col("path"), F.col("modificationTime").alias("modified_ts"), F.col("content"))


def read_whole_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Every file matching ``pattern`` as one row: ``path, modified_ts, content``."""
    return _whole_files(spark.read.format("binaryFile").load(pattern))


def watch_whole_files(spark: SparkSession, pattern: str, max_files_per_trigger: int | None = None,
                      max_file_age: str = ANY_AGE) -> DataFrame:
    """Stream of each new file matching ``pattern``, read once at first sight.

    ``max_file_age`` leaves out files that are this much older than the newest
    one seen, and lets the checkpoint forget their names.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reader = reader.option("maxFileAge", max_file_age)
    return _whole_files(reader.load(pattern))


def write_text_lines(df: DataFrame, column: str, output_dir: str, overwrite: bool = False) -> None:
    """Write one text line per row of ``column`` into ``output_dir`` (sharded files)."""
    writer = df.select(F.col(column).alias("value")).write
    writer = writer.mode("overwrite" if overwrite else "errorifexists")
    writer.text(output_dir)
