"""Plain text files: one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path``, with the file it came from.

    Columns: ``file_name`` and ``line``. Files are split across tasks by size, so
    this scales to large inputs; use :func:`scan_numbered_lines` when per-file line
    numbers are needed.
    """
    return (spark.read.option("recursiveFileLookup", True).text(path)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")))


def number_lines(lines: DataFrame) -> DataFrame:
    """Add 1-based per-file ``line_no`` to lines read with Spark's text reader.

    ``lines`` must carry ``file_name``, ``__block`` (the byte offset where the input
    split starts, ``_metadata.file_block_start``) and ``__seq`` (a read-order id). A
    line's number is the count of lines in the earlier splits of its file plus its
    place in its own split, so a file of any size is numbered without ever being held
    by one task: each window covers one split, and the offsets come from one row per
    split.
    """
    in_split = Window.partitionBy("file_name", "__block").orderBy("__seq")
    indexed = lines.withColumn("__idx", F.row_number().over(in_split))
    splits = lines.groupBy("file_name", "__block").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("file_name").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "__block", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__off"))
    numbered = indexed.join(offsets, ["file_name", "__block"])
    return numbered.withColumn("line_no", (F.col("__off") + F.col("__idx")).cast("int")) \
        .drop("__block", "__seq", "__idx", "__off")


def scan_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of every file under ``path`` with ``file_name``, 1-based ``line_no`` and a ``line_id``.

    Files are read in splits like any text input; see :func:`number_lines`.
    """
    raw = (spark.read.option("recursiveFileLookup", True).text(path)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("__block"),
                   F.monotonically_increasing_id().alias("__seq"), F.col("value").alias("line")))
    numbered = number_lines(raw)
    return numbered.select(F.xxhash64("file_name", "line_no").alias("line_id"), "file_name", "line_no", "line")
