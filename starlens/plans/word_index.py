"""A stored index of the corpus: in which files and lines each word stands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.text import clean_words
from starlens.plans.text import CLEAN_WORDS_SQL
from starlens.session import work_folder
from starlens.sources.sinks import write_table
from starlens.tables import read_table


def word_index(lines: DataFrame) -> DataFrame:
    """``word, file_name, occurrences, line_nos``: one row per cleaned word and file, its lines in ascending order."""
    words = lines.select("file_name", "line_no", F.explode(clean_words("line")).alias("word"))
    return words.groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("occurrences"),
                                                  F.array_sort(F.collect_set("line_no")).alias("line_nos"))


def write_word_index(lines: DataFrame, path: str) -> DataFrame:
    """Write the index into the new folder ``path`` in the order of words, so that a look-up skips most of it."""
    ordered = word_index(lines).repartitionByRange("word", "file_name").sortWithinPartitions("word", "file_name")
    return lines.sparkSession.read.parquet(write_table(ordered, path))


def find_lines(index: DataFrame, text: str) -> DataFrame:
    """``file_name, line_no`` of every line that has all words of ``text``, from the index alone.

    ``text`` is cleaned as the corpus was. A text without any word is an error.
    """
    words = index.sparkSession.range(1).select(F.array_distinct(clean_words(F.lit(text)))).first()[0]
    if not words:
        raise ValueError(f"no word to look up in {text!r}")
    places = index.where(F.col("word").isin(words)).select("file_name", F.explode("line_nos").alias("line_no"))
    return places.groupBy("file_name", "line_no").count().where(F.col("count") == len(words)).select("file_name", "line_no")


def run_corpus_inverted_index(spark: SparkSession, base: str) -> DataFrame:
    return write_word_index(read_table(spark, base, "text_lines"), work_folder(spark, "word-index"))


CORPUS_INVERTED_INDEX_SQL = f"""
SELECT word, file_name, count(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT file_name, line_no, unnest({CLEAN_WORDS_SQL}) AS word FROM text_lines) GROUP BY word, file_name
"""
