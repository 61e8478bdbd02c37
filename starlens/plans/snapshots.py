"""The pre-aggregated conversion snapshot: building it, reading it and checking it.

A snapshot row holds the revenue and row count of one day, campaign, category and
merchant as of a ``snapshot_date``. A group may be restated in several snapshots,
so summing across snapshots double counts; the ``latest_*`` and ``reconcile_*``
jobs count only the latest restatement of each group.

The snapshot table is stored partitioned by ``snapshot_date``; writing one date
replaces only that partition (dynamic partition overwrite), so reruns give the
same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.plans.conversions import dedupe_conversion_facts
from starlens.tables import read_table

SNAPSHOT_KEYS = ["date_id", "campaign_id", "category_id", "merchant_id"]
SNAPSHOT_COLUMNS = SNAPSHOT_KEYS + ["total_revenue", "total_conversions", "snapshot_date"]
# Default snapshot date of the snapshot build and refresh.
DEFAULT_SNAPSHOT_DATE = "2025-12-11"


def _as_date(value: str | dt.date):
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def rollup_facts(facts: DataFrame) -> DataFrame:
    """Facts rolled up per day, campaign, category and merchant (null keys group together)."""
    return facts.groupBy(*SNAPSHOT_KEYS).agg(
        F.sum("conversion_value").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_conversions"))


def build_snapshot(facts: DataFrame, snapshot_date: str | dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Snapshot rows of all facts (redeliveries included), stamped with ``snapshot_date``."""
    return rollup_facts(facts).withColumn("snapshot_date", _as_date(snapshot_date))


def as_snapshot_table_rows(rows: DataFrame) -> DataFrame:
    """Snapshot rows in the stored table's column order and types."""
    return rows.select(F.col("date_id").cast("int"), F.col("campaign_id").cast("long"),
                       F.col("category_id").cast("long"), F.col("merchant_id").cast("long"),
                       F.col("total_revenue").cast("decimal(28,2)"), F.col("total_conversions").cast("long"),
                       F.col("snapshot_date").cast("date"))


def write_snapshot_partition(snapshot_rows: DataFrame, table_path: str) -> None:
    """Write snapshot rows into a table partitioned by ``snapshot_date``.

    Only the partitions present in ``snapshot_rows`` are replaced; other dates stay
    as they are, and writing the same rows again gives the same table.
    """
    (as_snapshot_table_rows(snapshot_rows).hint("rebalance", "snapshot_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(table_path))


def read_snapshot_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*SNAPSHOT_COLUMNS)


def refresh_snapshot_partition(spark: SparkSession, facts: DataFrame, table_path: str,
                               snapshot_date: str | dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Replace one snapshot date of a stored snapshot table with freshly built rows."""
    write_snapshot_partition(build_snapshot(facts, snapshot_date), table_path)
    return read_snapshot_table(spark, table_path)


def snapshot_revenue_by_merchant(snapshot: DataFrame) -> DataFrame:
    """Snapshot revenue per merchant over every snapshot row, as stored (restatements re-summed)."""
    return snapshot.groupBy("merchant_id").agg(F.sum("total_revenue").alias("merchant_revenue"))


def snapshot_engagement_by_campaign(snapshot: DataFrame) -> DataFrame:
    """Snapshot conversions per campaign over every snapshot row."""
    return snapshot.groupBy("campaign_id").agg(F.sum("total_conversions").alias("campaign_engagement"))


def latest_snapshot_rows(snapshot: DataFrame) -> DataFrame:
    """Rows carrying the greatest ``snapshot_date`` of their group; ties all kept.

    A group has at most a handful of restatements, so the per-group window is small.
    """
    w = Window.partitionBy(*SNAPSHOT_KEYS)
    return (snapshot.withColumn("__latest", F.max("snapshot_date").over(w))
            .where(F.col("snapshot_date") == F.col("__latest")).drop("__latest"))


def latest_snapshot_revenue_by_merchant(snapshot: DataFrame) -> DataFrame:
    """Merchant revenue and conversions counting only each group's latest snapshot."""
    return latest_snapshot_rows(snapshot).groupBy("merchant_id").agg(
        F.sum("total_revenue").alias("merchant_revenue"),
        F.sum("total_conversions").alias("merchant_conversions"))


def snapshot_totals_by_date(snapshot: DataFrame) -> DataFrame:
    """Rows, distinct groups, totals and day range of each snapshot taken."""
    group_key = F.struct(*[F.col(c) for c in SNAPSHOT_KEYS])
    return snapshot.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(group_key).alias("groups"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("total_conversions").alias("total_conversions"),
        F.min("date_id").alias("first_day"),
        F.max("date_id").alias("last_day"))


def reconcile_snapshot_with_facts(snapshot: DataFrame, facts: DataFrame) -> DataFrame:
    """Merchant days where the latest snapshot and the deduplicated facts disagree."""
    snap = latest_snapshot_rows(snapshot).groupBy("merchant_id", "date_id").agg(
        F.sum("total_revenue").alias("snapshot_revenue"),
        F.sum("total_conversions").alias("snapshot_conversions"))
    current = dedupe_conversion_facts(facts, ["merchant_id", "date_id", "conversion_value"])
    fact = current.groupBy("merchant_id", "date_id").agg(
        F.sum("conversion_value").alias("fact_revenue"),
        F.count(F.lit(1)).alias("fact_conversions"))
    both = snap.join(fact, ["merchant_id", "date_id"], "full_outer")
    zero = F.lit(0).cast("decimal(28,2)")
    s_rev = F.coalesce(F.col("snapshot_revenue"), zero)
    f_rev = F.coalesce(F.col("fact_revenue"), zero)
    s_cnt = F.coalesce(F.col("snapshot_conversions"), F.lit(0).cast("long"))
    f_cnt = F.coalesce(F.col("fact_conversions"), F.lit(0).cast("long"))
    return (both.select("merchant_id", "date_id", s_rev.alias("snapshot_revenue"), f_rev.alias("fact_revenue"),
                        (s_rev - f_rev).alias("revenue_diff"), s_cnt.alias("snapshot_conversions"),
                        f_cnt.alias("fact_conversions"))
            .where((F.col("revenue_diff") != 0) | (F.col("snapshot_conversions") != F.col("fact_conversions"))))


# ------------------------------------------------------------ table-reading jobs


def run_build_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return build_snapshot(read_table(spark, base, "conversion_facts"))


def run_snapshot_revenue_by_merchant(spark: SparkSession, base: str) -> DataFrame:
    return snapshot_revenue_by_merchant(read_table(spark, base, "conversion_snapshot"))


def run_snapshot_engagement_by_campaign(spark: SparkSession, base: str) -> DataFrame:
    return snapshot_engagement_by_campaign(read_table(spark, base, "conversion_snapshot"))


def run_latest_snapshot_revenue_by_merchant(spark: SparkSession, base: str) -> DataFrame:
    return latest_snapshot_revenue_by_merchant(read_table(spark, base, "conversion_snapshot"))


def run_snapshot_totals_by_date(spark: SparkSession, base: str) -> DataFrame:
    return snapshot_totals_by_date(read_table(spark, base, "conversion_snapshot"))


def run_reconcile_snapshot_with_facts(spark: SparkSession, base: str) -> DataFrame:
    return reconcile_snapshot_with_facts(read_table(spark, base, "conversion_snapshot"),
                                         read_table(spark, base, "conversion_facts"))


# ----------------------------------------------- expected results as DuckDB SQL

BUILD_SNAPSHOT_SQL = """
SELECT date_id, campaign_id, category_id, merchant_id, sum(conversion_value) AS total_revenue,
       count(*) AS total_conversions, DATE '2025-12-11' AS snapshot_date
FROM conversion_facts GROUP BY date_id, campaign_id, category_id, merchant_id
"""

SNAPSHOT_REVENUE_BY_MERCHANT_SQL = """
SELECT merchant_id, sum(total_revenue) AS merchant_revenue FROM conversion_snapshot GROUP BY merchant_id
"""

SNAPSHOT_ENGAGEMENT_BY_CAMPAIGN_SQL = """
SELECT campaign_id, CAST(sum(total_conversions) AS BIGINT) AS campaign_engagement
FROM conversion_snapshot GROUP BY campaign_id
"""

LATEST_SNAPSHOT_ROWS_SQL = """
SELECT * FROM (
  SELECT *, max(snapshot_date) OVER (PARTITION BY date_id, campaign_id, category_id, merchant_id) AS latest
  FROM conversion_snapshot)
WHERE snapshot_date = latest
"""

LATEST_SNAPSHOT_REVENUE_BY_MERCHANT_SQL = """
SELECT merchant_id, sum(total_revenue) AS merchant_revenue,
       CAST(sum(total_conversions) AS BIGINT) AS merchant_conversions
FROM (""" + LATEST_SNAPSHOT_ROWS_SQL + """) GROUP BY merchant_id
"""

SNAPSHOT_TOTALS_BY_DATE_SQL = """
WITH g AS (
  SELECT snapshot_date, count(*) AS groups FROM (
    SELECT DISTINCT snapshot_date, date_id, campaign_id, category_id, merchant_id FROM conversion_snapshot)
  GROUP BY snapshot_date)
SELECT s.snapshot_date, count(*) AS rows, any_value(g.groups) AS groups, sum(s.total_revenue) AS total_revenue,
       CAST(sum(s.total_conversions) AS BIGINT) AS total_conversions, min(s.date_id) AS first_day,
       max(s.date_id) AS last_day
FROM conversion_snapshot s JOIN g ON s.snapshot_date = g.snapshot_date
GROUP BY s.snapshot_date
"""

RECONCILE_SNAPSHOT_WITH_FACTS_SQL = """
WITH snap AS (
  SELECT merchant_id, date_id, sum(total_revenue) AS snapshot_revenue,
         CAST(sum(total_conversions) AS BIGINT) AS snapshot_conversions
  FROM (""" + LATEST_SNAPSHOT_ROWS_SQL + """) GROUP BY merchant_id, date_id),
facts AS (
  SELECT merchant_id, date_id, sum(conversion_value) AS fact_revenue, count(*) AS fact_conversions
  FROM (SELECT *, row_number() OVER (PARTITION BY conversion_id ORDER BY ingest_ts DESC) AS rn
        FROM conversion_facts) WHERE rn = 1
  GROUP BY merchant_id, date_id),
both_sides AS (
  SELECT coalesce(s.merchant_id, f.merchant_id) AS merchant_id, coalesce(s.date_id, f.date_id) AS date_id,
         coalesce(s.snapshot_revenue, 0) AS snapshot_revenue, coalesce(f.fact_revenue, 0) AS fact_revenue,
         coalesce(s.snapshot_conversions, 0) AS snapshot_conversions,
         coalesce(f.fact_conversions, 0) AS fact_conversions
  FROM snap s FULL OUTER JOIN facts f ON s.merchant_id = f.merchant_id AND s.date_id = f.date_id)
SELECT merchant_id, date_id, snapshot_revenue, fact_revenue, snapshot_revenue - fact_revenue AS revenue_diff,
       snapshot_conversions, fact_conversions
FROM both_sides
WHERE snapshot_revenue <> fact_revenue OR snapshot_conversions <> fact_conversions
"""

REFRESH_SNAPSHOT_PARTITION_SQL = """
SELECT date_id, campaign_id, category_id, merchant_id, total_revenue, total_conversions, snapshot_date
FROM conversion_snapshot WHERE snapshot_date <> DATE '2025-12-11'
UNION ALL
""" + BUILD_SNAPSHOT_SQL
