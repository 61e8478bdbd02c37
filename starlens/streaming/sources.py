"""Streaming sources over landing folders.

Files are picked up as they appear, in sub-folders too; ``max_files`` bounds how
many a micro-batch takes, which bounds the work of each batch. Schemas are
explicit: a streaming file source never infers them, and folder names are never
read as extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens import schemas


def conversion_stream(spark: SparkSession, landing: str, max_files: int = 1) -> DataFrame:
    """Conversion rows from Parquet files landing under ``landing``."""
    return (spark.readStream.schema(schemas.CONVERSION_FACTS).option("maxFilesPerTrigger", max_files)
            .option("recursiveFileLookup", True).parquet(landing))


def text_line_stream(spark: SparkSession, landing: str, max_files: int = 1) -> DataFrame:
    """Corpus lines (``line_id``, ``file_name``, ``line_no``, ``line``) from Parquet files."""
    return (spark.readStream.schema(schemas.TEXT_LINES).option("maxFilesPerTrigger", max_files)
            .option("recursiveFileLookup", True).parquet(landing))


def landed_line_stream(spark: SparkSession, landing: str, max_files: int = 1) -> DataFrame:
    """Lines of text files landing under ``landing``: ``file_name``, split offset ``__block`` and ``line``.

    A file always falls into a single micro-batch, so per-file line numbers can be
    computed inside each batch (see :func:`starlens.sources.text.number_lines`).
    """
    lines = (spark.readStream.format("text").option("maxFilesPerTrigger", max_files)
             .option("recursiveFileLookup", True).load(landing))
    return lines.select(F.col("_metadata.file_path").alias("file_name"),
                        F.col("_metadata.file_block_start").alias("__block"), F.col("value").alias("line"))
