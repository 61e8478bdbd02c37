"""Ingest jobs over the landed feed lines (``feed_lines``): typed rows and their quarantine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.session import work_folder
from starlens.sources.feeds import (CONVERSION_SCHEMA, REJECT_COLUMNS, SNAPSHOT_SCHEMA, classify_conversion_lines,
                                    classify_snapshot_lines)
from starlens.tables import read_table

# For each feed: how its lines are parsed, and the columns of a valid row.
FEEDS = {
    "conversions": (classify_conversion_lines, CONVERSION_SCHEMA),
    "snapshots": (classify_snapshot_lines, SNAPSHOT_SCHEMA),
}


def save_feed(lines: DataFrame, feed: str, path: str, *partitions: str) -> None:
    """Parse the lines of one feed once into the new table ``path``: valid rows and, in a partition beside them, invalid lines.

    ``lines`` has ``line_id``, ``feed``, ``file_name``, ``line_no`` and ``line``. Blank lines and headers are left out.
    ``partitions`` are columns by which the table is partitioned further.
    """
    classify, _ = FEEDS[feed]
    # Only invalid lines keep their text.
    outcomes = classify(lines).where("status <> 'skipped'").withColumn("line", F.when(F.col("status") == "rejected", F.col("line")))
    rows = outcomes.hint("rebalance", *partitions) if partitions else outcomes
    rows.write.mode("errorifexists").partitionBy("status", *partitions).parquet(path)


def valid_rows(spark: SparkSession, feed: str, *paths: str) -> DataFrame:
    """The typed rows that :func:`save_feed` saved."""
    schema = FEEDS[feed][1]
    return _saved(spark, "accepted", feed, paths).select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def invalid_lines(spark: SparkSession, feed: str, *paths: str) -> DataFrame:
    """The lines that :func:`save_feed` set aside, unchanged, with ``field_count`` or ``bad_value`` as ``reason``."""
    return _saved(spark, "rejected", feed, paths).select(REJECT_COLUMNS)


def _saved(spark: SparkSession, status: str, feed: str, paths: tuple[str, ...]) -> DataFrame:
    """Rows of one status; the schema is stated, as tables without rows or with one kind of row tell no types."""
    columns = {f.name: f.dataType.simpleString() for f in FEEDS[feed][1]}
    columns |= {"line_id": "bigint", "feed": "string", "line": "string", "reason": "string", "status": "string"}
    reader = spark.read.schema(", ".join(f"{name} {kind}" for name, kind in columns.items()))
    tables = [reader.parquet(path) for path in paths]
    return reduce(DataFrame.unionByName, tables).where(F.col("status") == status)


def _save_lines_of(spark: SparkSession, base: str, feed: str, *partitions: str) -> str:
    path = work_folder(spark, f"feed-{feed}")
    save_feed(read_table(spark, base, "feed_lines").where(F.col("feed") == feed), feed, path, *partitions)
    return path


def run_ingest_conversion_feed(spark: SparkSession, base: str) -> DataFrame:
    """The valid conversion rows, read back from the table they were saved in."""
    return valid_rows(spark, "conversions", _save_lines_of(spark, base, "conversions"))


def run_ingest_snapshot_feed(spark: SparkSession, base: str) -> DataFrame:
    """The valid snapshot rows, read back from a table partitioned by snapshot date."""
    return valid_rows(spark, "snapshots", _save_lines_of(spark, base, "snapshots", "snapshot_date"))


def run_feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The invalid lines of both feeds, read back from beside the valid rows."""
    conversions, snapshots = [invalid_lines(spark, feed, _save_lines_of(spark, base, feed)) for feed in FEEDS]
    return conversions.unionByName(snapshots)


# ----------------------------------------------- expected results as DuckDB SQL

# Common table expressions that classify every landed line: ``c`` has one row per line
# with its typed fields and ``outcome`` (skipped, accepted, field_count, bad_value).
CONVERSION_LINE_OUTCOMES_SQL = r"""
WITH l AS (
  SELECT line_id, feed, file_name, line_no, line, string_split(line, ',') AS f
  FROM feed_lines WHERE feed = 'conversions'),
p AS (
  SELECT *, len(f) AS n, coalesce(f[12] <> '', false) AS spare,
         regexp_full_match(line, '[ \t\n\r\f\v]*') OR coalesce(upper(trim(f[1])) = 'CONVERSION_ID', false) AS skip
  FROM l),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS conversion_id,
    CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS time_id,
    CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS date_id,
    CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS user_id,
    f[4] = '' AS no_user,
    CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS pin_id,
    CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS campaign_id,
    CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS merchant_id,
    CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS category_id,
    f[9] AS event_type_id,
    CASE WHEN spare THEN (CASE WHEN regexp_full_match(f[10], '-?[0-9]+') AND regexp_full_match(f[11], '[0-9]{1,2}')
                               THEN TRY_CAST(f[10] || '.' || f[11] AS DECIMAL(18, 2)) END)
         WHEN regexp_full_match(f[10], '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(f[10] AS DECIMAL(18, 2))
    END AS conversion_value,
    CASE WHEN spare THEN (CASE WHEN regexp_full_match(f[12], '-?[0-9]+') THEN TRY_CAST(f[12] AS BIGINT) END)
         WHEN regexp_full_match(f[11], '-?[0-9]+') THEN TRY_CAST(f[11] AS BIGINT)
    END AS conversion_count
  FROM p),
c AS (
  SELECT *, CASE WHEN skip THEN 'skipped'
                 WHEN n <> 12 THEN 'field_count'
                 WHEN conversion_id IS NULL OR time_id IS NULL OR date_id IS NULL OR pin_id IS NULL
                   OR campaign_id IS NULL OR merchant_id IS NULL OR category_id IS NULL
                   OR conversion_value IS NULL OR conversion_count IS NULL
                   OR (user_id IS NULL AND NOT coalesce(no_user, false)) THEN 'bad_value'
                 ELSE 'accepted' END AS outcome
  FROM t)
"""

INGEST_CONVERSION_FEED_SQL = CONVERSION_LINE_OUTCOMES_SQL + """
SELECT file_name, line_no, conversion_id, time_id, date_id, user_id, pin_id, campaign_id, merchant_id,
       category_id, event_type_id, conversion_value, conversion_count
FROM c WHERE outcome = 'accepted'
"""

SNAPSHOT_LINE_OUTCOMES_SQL = r"""
WITH l AS (
  SELECT line_id, feed, file_name, line_no, line, string_split(line, ',') AS f
  FROM feed_lines WHERE feed = 'snapshots'),
p AS (
  SELECT *, len(f) AS n, coalesce(f[8] <> '', false) AS spare,
         regexp_full_match(line, '[ \t\n\r\f\v]*') OR coalesce(upper(trim(f[1])) = 'DATE_ID', false) AS skip
  FROM l),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS date_id,
    CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS campaign_id,
    CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS category_id,
    CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS merchant_id,
    CASE WHEN spare THEN (CASE WHEN regexp_full_match(f[5], '-?[0-9]+') AND regexp_full_match(f[6], '[0-9]{1,2}')
                               THEN TRY_CAST(f[5] || '.' || f[6] AS DECIMAL(18, 2)) END)
         WHEN regexp_full_match(f[5], '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(f[5] AS DECIMAL(18, 2))
    END AS total_revenue,
    CASE WHEN spare THEN (CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END)
         WHEN regexp_full_match(f[6], '-?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT)
    END AS total_conversions,
    CASE WHEN spare THEN (CASE WHEN regexp_full_match(f[8], '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                               THEN CAST(try_strptime(f[8], '%d/%m/%Y') AS DATE) END)
         WHEN regexp_full_match(f[7], '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(f[7], '%d/%m/%Y') AS DATE)
    END AS snapshot_date
  FROM p),
c AS (
  SELECT *, CASE WHEN skip THEN 'skipped'
                 WHEN n <> 8 THEN 'field_count'
                 WHEN date_id IS NULL OR campaign_id IS NULL OR category_id IS NULL OR merchant_id IS NULL
                   OR total_revenue IS NULL OR total_conversions IS NULL OR snapshot_date IS NULL THEN 'bad_value'
                 ELSE 'accepted' END AS outcome
  FROM t)
"""

INGEST_SNAPSHOT_FEED_SQL = SNAPSHOT_LINE_OUTCOMES_SQL + """
SELECT file_name, line_no, date_id, campaign_id, category_id, merchant_id, total_revenue, total_conversions,
       snapshot_date
FROM c WHERE outcome = 'accepted'
"""

FEED_REJECTS_SQL = """
SELECT * FROM (""" + CONVERSION_LINE_OUTCOMES_SQL + """
  SELECT line_id, feed, file_name, line_no, line, outcome AS reason FROM c
  WHERE outcome IN ('field_count', 'bad_value'))
UNION ALL
SELECT * FROM (""" + SNAPSHOT_LINE_OUTCOMES_SQL + """
  SELECT line_id, feed, file_name, line_no, line, outcome AS reason FROM c
  WHERE outcome IN ('field_count', 'bad_value'))
"""
