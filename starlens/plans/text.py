"""Word counts, top-k words and corpus profiles over ``text_lines``.

Lines are tokenised with column expressions (``split`` and ``filter`` on arrays)
and exploded; counts use Spark's partial aggregation, so a very frequent word is
reduced on every partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.text import WORD_ALPHABET, clean_words, is_blank, raw_tokens
from starlens.operators.sketches import frequent_items
from starlens.operators.topk import checked_k, top_k, top_k_per_group
from starlens.tables import read_table

# Default thresholds of the word count: words of at least five characters seen
# at least ten times.
MIN_LENGTH = 5
MIN_COUNT = 10


def normalize_tokens(lines: DataFrame, alphabet: str = WORD_ALPHABET) -> DataFrame:
    """One row per cleaned token occurrence: line id, 1-based position, token, length."""
    exploded = lines.select("line_id", F.posexplode(clean_words("line", alphabet)).alias("pos", "token"))
    return exploded.select("line_id", (F.col("pos") + 1).cast("int").alias("position"), "token",
                           F.length("token").cast("int").alias("token_length"))


def _words(lines: DataFrame, tokens: Column, *keep: str) -> DataFrame:
    return lines.select(*keep, F.explode(tokens).alias("word"))


def word_counts(lines: DataFrame, min_length: int = MIN_LENGTH, alphabet: str = WORD_ALPHABET) -> DataFrame:
    """Occurrences of every cleaned word with at least ``min_length`` characters."""
    words = _words(lines, clean_words("line", alphabet)).where(F.length("word") >= min_length)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def word_frequency(lines: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                   alphabet: str = WORD_ALPHABET) -> DataFrame:
    """Cleaned words of at least ``min_length`` characters seen at least ``min_count`` times."""
    return word_counts(lines, min_length, alphabet).where(F.col("word_count") >= min_count)


def word_frequency_by_file(lines: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Cleaned word counts per file with the corpus-wide thresholds."""
    words = _words(lines, clean_words("line"), "file_name").where(F.length("word") >= min_length)
    return (words.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("word_count"))
            .where(F.col("word_count") >= min_count))


def corpus_file_keywords(lines: DataFrame, min_length: int = MIN_LENGTH, k: int = 10) -> DataFrame:
    """The ``k`` words of each file that set it apart: frequent there and rare among the files.

    A word's score is its count in the file times ``ln(files / files with the word)``, rounded to 6 decimals; ties go
    to the smaller word (UTF-8 bytes). Words found in every file are never listed, and are dropped before the join
    that brings file counts and word counts together.
    """
    total = lines.select("file_name").distinct().count()
    words = _words(lines, clean_words("line"), "file_name").where(F.length("word") >= min_length)
    counts = words.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("word_count"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("file_count")).where(F.col("file_count") < total)
    score = F.round(F.col("word_count") * F.log(F.lit(float(total)) / F.col("file_count")), 6)
    scored = counts.join(spread, "word").withColumn("score", score).where("score > 0")
    best = top_k_per_group(scored, ["file_name"], [F.desc("score"), F.asc("word")], k, salt_col="word")
    return best.select("file_name", F.col("rank").cast("int").alias("rank"), "word", "word_count", "file_count", "score")


def token_counts(lines: DataFrame, tokens: Column, *keys: str) -> DataFrame:
    return _words(lines, tokens, *keys).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("word_count"))


def top_k_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent raw tokens, ties by UTF-8 bytes of the token, ranked."""
    k = checked_k(k)
    counts = token_counts(lines, raw_tokens("line"))
    ranked = top_k(counts, [F.desc("word_count"), F.asc("word")], k)
    return ranked.select(F.col("rank").cast("int"), "word", "word_count")


def top_k_words_normalized(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent cleaned words (no thresholds), ranked."""
    k = checked_k(k)
    counts = token_counts(lines, clean_words("line"))
    ranked = top_k(counts, [F.desc("word_count"), F.asc("word")], k)
    return ranked.select(F.col("rank").cast("int"), "word", "word_count")


def top_k_words_per_file(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent raw tokens of each file, ranked within the file."""
    k = checked_k(k)
    counts = token_counts(lines, raw_tokens("line"), "file_name")
    ranked = top_k_per_group(counts, ["file_name"], [F.desc("word_count"), F.asc("word")], k, salt_col="word")
    return ranked.select("file_name", F.col("rank").cast("int"), "word", "word_count")


def corpus_line_stats(lines: DataFrame) -> DataFrame:
    """Lines, blank lines, raw tokens and the most tokens on one line, per file."""
    per_line = lines.select("file_name", is_blank("line").alias("blank"),
                            F.size(raw_tokens("line")).cast("long").alias("tokens"))
    return per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("blank"), 1)).alias("blank_lines"),
        F.sum("tokens").alias("token_count"),
        F.max("tokens").alias("max_line_tokens"))


def word_document_frequency(lines: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Files, lines and occurrences of every cleaned word of at least ``min_length`` characters.

    Occurrences are first counted per (word, line), one row per word and line, and
    only then reduced per word, so no distinct set is built per word.
    """
    words = _words(lines, clean_words("line"), "line_id", "file_name").where(F.length("word") >= min_length)
    per_line = words.groupBy("word", "line_id", "file_name").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("word").agg(
        F.count_distinct("file_name").alias("file_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("n").alias("word_count"))


def approx_distinct_words(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct cleaned words per file and (file_name null) for the corpus.

    DataSketches HLL sketches of ``2**lg_k`` buckets (about 0.8% relative standard
    error by default, exact for small counts) are built per file and merged for the
    corpus row. A file without words still gets a row, with 0.
    """
    words = lines.select("file_name", F.explode_outer(clean_words("line")).alias("word"))
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("long")
    return words.rollup("file_name").agg(F.coalesce(sketch, F.lit(0).cast("long")).alias("distinct_words"))


def approx_top_k_words(lines: DataFrame, eps: float = 0.0001) -> DataFrame:
    """Frequent raw tokens with estimated counts, in memory bounded by ``1 / eps`` counters.

    Every token seen more than ``eps * N`` times (``N`` tokens in all) is returned,
    with an estimate between its true count minus ``eps * N`` and its true count.
    """
    k = max(int(round(1 / eps)) - 1, 1)
    tokens = lines.select(F.explode(raw_tokens("line")).alias("word"))
    found = frequent_items(tokens, "word", k)
    return found.select(F.col("item").alias("word"), "estimated_count")


# ------------------------------------------------------------ table-reading jobs


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines")


def run_corpus_file_keywords(spark: SparkSession, base: str) -> DataFrame:
    return corpus_file_keywords(read_table(spark, base, "text_lines"))


def run_word_frequency(spark: SparkSession, base: str) -> DataFrame:
    return word_frequency(_lines(spark, base))


def run_word_frequency_by_file(spark: SparkSession, base: str) -> DataFrame:
    return word_frequency_by_file(_lines(spark, base))


def run_top_k_words(spark: SparkSession, base: str) -> DataFrame:
    return top_k_words(_lines(spark, base))


def run_top_k_words_normalized(spark: SparkSession, base: str) -> DataFrame:
    return top_k_words_normalized(_lines(spark, base))


def run_top_k_words_per_file(spark: SparkSession, base: str) -> DataFrame:
    return top_k_words_per_file(_lines(spark, base))


def run_normalize_tokens(spark: SparkSession, base: str) -> DataFrame:
    return normalize_tokens(_lines(spark, base))


def run_corpus_line_stats(spark: SparkSession, base: str) -> DataFrame:
    return corpus_line_stats(_lines(spark, base))


def run_word_document_frequency(spark: SparkSession, base: str) -> DataFrame:
    return word_document_frequency(_lines(spark, base))


def run_approx_distinct_words(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_words(_lines(spark, base))


def run_approx_top_k_words(spark: SparkSession, base: str) -> DataFrame:
    return approx_top_k_words(_lines(spark, base))



# ----------------------------------------------- expected results as DuckDB SQL

# Cleaned words of a line and raw tokens of a line, as DuckDB list expressions.
CLEAN_WORDS_SQL = "list_filter(string_split(regexp_replace(lower(line), '[^a-z0-9àçéèê ]', ' ', 'g'), ' '), lambda x: x <> '')"
_RAW = "list_filter(regexp_split_to_array(line, '[ \\t\\n\\r\\f\\v]+'), lambda x: x <> '')"

NORMALIZE_TOKENS_SQL = """
SELECT line_id, CAST(position AS INTEGER) AS position, token, CAST(length(token) AS INTEGER) AS token_length
FROM (SELECT line_id, unnest(toks) AS token, unnest(range(1, len(toks) + 1)) AS position
      FROM (SELECT line_id, """ + CLEAN_WORDS_SQL + """ AS toks FROM text_lines))
"""

CORPUS_FILE_KEYWORDS_SQL = """
WITH c AS (SELECT file_name, word, count(*) AS word_count
           FROM (SELECT file_name, unnest(""" + CLEAN_WORDS_SQL + """) AS word FROM text_lines) WHERE length(word) >= 5 GROUP BY ALL),
s AS (SELECT *, round(word_count * ln((SELECT count(DISTINCT file_name) FROM text_lines) / file_count), 6) AS score
      FROM (SELECT *, count(*) OVER (PARTITION BY word) AS file_count FROM c))
SELECT file_name, CAST(rank AS INTEGER) AS rank, word, word_count, file_count, score
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS rank FROM s WHERE score > 0) WHERE rank <= 10
"""

WORD_FREQUENCY_SQL = """
SELECT word, count(*) AS word_count
FROM (SELECT unnest(""" + CLEAN_WORDS_SQL + """) AS word FROM text_lines)
WHERE length(word) >= 5 GROUP BY word HAVING count(*) >= 10
"""

WORD_FREQUENCY_BY_FILE_SQL = """
SELECT file_name, word, count(*) AS word_count
FROM (SELECT file_name, unnest(""" + CLEAN_WORDS_SQL + """) AS word FROM text_lines)
WHERE length(word) >= 5 GROUP BY file_name, word HAVING count(*) >= 10
"""

TOP_K_WORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY word_count DESC, word) AS INTEGER) AS rank, word, word_count
FROM (SELECT word, count(*) AS word_count FROM (SELECT unnest(""" + _RAW + """) AS word FROM text_lines)
      GROUP BY word)
ORDER BY word_count DESC, word LIMIT 10
"""

TOP_K_WORDS_NORMALIZED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY word_count DESC, word) AS INTEGER) AS rank, word, word_count
FROM (SELECT word, count(*) AS word_count FROM (SELECT unnest(""" + CLEAN_WORDS_SQL + """) AS word FROM text_lines)
      GROUP BY word)
ORDER BY word_count DESC, word LIMIT 10
"""

TOP_K_WORDS_PER_FILE_SQL = """
SELECT file_name, rank, word, word_count FROM (
  SELECT file_name, word, word_count,
         CAST(row_number() OVER (PARTITION BY file_name ORDER BY word_count DESC, word) AS INTEGER) AS rank
  FROM (SELECT file_name, word, count(*) AS word_count
        FROM (SELECT file_name, unnest(""" + _RAW + """) AS word FROM text_lines) GROUP BY file_name, word))
WHERE rank <= 10
"""

CORPUS_LINE_STATS_SQL = """
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (WHERE NOT regexp_matches(line, '[^ \\t\\n\\r\\f\\v]')) AS blank_lines,
       CAST(sum(len(""" + _RAW + """)) AS BIGINT) AS token_count,
       CAST(max(len(""" + _RAW + """)) AS BIGINT) AS max_line_tokens
FROM text_lines GROUP BY file_name
"""

WORD_DOCUMENT_FREQUENCY_SQL = """
SELECT word, count(DISTINCT file_name) AS file_count, count(DISTINCT line_id) AS line_count, count(*) AS word_count
FROM (SELECT file_name, line_id, unnest(""" + CLEAN_WORDS_SQL + """) AS word FROM text_lines)
WHERE length(word) >= 5 GROUP BY word
"""
