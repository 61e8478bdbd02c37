"""The conversion and snapshot reports straight from landed files.

Each landed line is parsed once. Valid rows are saved as typed tables, invalid lines beside them with a
reason, and all reports read the saved tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.plans import conversions, snapshots
from starlens.plans.feeds import INGEST_CONVERSION_FEED_SQL, INGEST_SNAPSHOT_FEED_SQL, save_feed, valid_rows
from starlens.session import work_folder
from starlens.sources.feeds import read_landed_lines
from starlens.sources.sinks import write_table
from starlens.tables import read_table

# For each report: its two key columns (or one), its revenue and its quantity.
REPORT_COLUMNS = {
    "merchant": ("merchant_name", "country", "total_revenue", None),
    "category_campaign": ("category_name", "campaign_name", "total_revenue", "conversion_count"),
    "cohort": ("country", "cohort_month", "total_revenue", "distinct_users"),
    "snapshot_merchant": ("merchant_id", None, "merchant_revenue", None),
    "snapshot_campaign": ("campaign_id", None, None, "campaign_engagement"),
}


def write_landed_reports(conversion_lines: DataFrame, snapshot_lines: DataFrame, dims: dict[str, DataFrame], output: str,
                         lo: int | None = conversions.MERCHANT_REPORT_LO,
                         hi: int | None = conversions.MERCHANT_REPORT_HI) -> dict[str, str]:
    """Run all five reports over landed lines; each is a table of its own under the new folder ``output``.

    ``dims`` has ``merchant_dim``, ``category_dim``, ``campaign_dim`` and ``user_dim``; ``lo`` and ``hi`` bound the merchant
    report. Re-sent files count again, as they do in the ingest. Returns the path of each report.
    """
    spark = conversion_lines.sparkSession
    for feed, lines in (("conversions", conversion_lines), ("snapshots", snapshot_lines)):
        save_feed(lines, feed, f"{output}/{feed}")
    return write_reports(valid_rows(spark, "conversions", f"{output}/conversions"),
                         valid_rows(spark, "snapshots", f"{output}/snapshots"), dims, output, lo, hi)


def write_reports(facts: DataFrame, snapshot: DataFrame, dims: dict[str, DataFrame], output: str, lo: int | None,
                  hi: int | None) -> dict[str, str]:
    """Write all five reports over typed conversion and snapshot rows; returns the path of each."""
    reports = {
        "merchant": conversions.merchant_revenue_report(facts, dims["merchant_dim"], lo, hi),
        "category_campaign": conversions.category_campaign_report(facts, dims["category_dim"], dims["campaign_dim"]),
        "cohort": conversions.cohort_country_report(facts, dims["user_dim"]),
        "snapshot_merchant": snapshots.snapshot_revenue_by_merchant(snapshot),
        "snapshot_campaign": snapshots.snapshot_engagement_by_campaign(snapshot),
    }
    return {name: write_table(report, f"{output}/report_{name}") for name, report in reports.items()}


def landed_reports_job(spark: SparkSession, landing: str, dimensions: str, output: str, lo: int | None = None,
                       hi: int | None = None) -> dict[str, str]:
    """All reports from ``landing/conversions`` and ``landing/snapshots`` with the Parquet tables of ``dimensions``."""
    lines = [read_landed_lines(spark, f"{landing}/{feed}", feed) for feed in ("conversions", "snapshots")]
    return write_landed_reports(*lines, report_dimensions(spark, dimensions), output, lo, hi)


def report_dimensions(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in ("merchant_dim", "category_dim", "campaign_dim", "user_dim")}


def all_reports(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """``report, name, detail, total_revenue, quantity``: one row per row of each saved report."""
    out = None
    for report, path in paths.items():
        name, detail, revenue, quantity = REPORT_COLUMNS[report]
        rows = spark.read.parquet(path).select(
            F.lit(report).alias("report"), F.col(name).cast("string").alias("name"),
            (F.col(detail) if detail else F.lit(None)).cast("string").alias("detail"),
            (F.col(revenue) if revenue else F.lit(None)).cast("decimal(28,2)").alias("total_revenue"),
            (F.col(quantity) if quantity else F.lit(None)).cast("bigint").alias("quantity"))
        out = rows if out is None else out.unionByName(rows)
    return out


def run_reports_from_landed_files(spark: SparkSession, base: str) -> DataFrame:
    """All reports over the landed lines of the ``feed_lines`` table."""
    lines = read_table(spark, base, "feed_lines")
    paths = write_landed_reports(lines.where("feed = 'conversions'"), lines.where("feed = 'snapshots'"),
                                 report_dimensions(spark, base), work_folder(spark, "landed-reports"))
    return all_reports(spark, paths)


def _report_sql(report: str, sql: str) -> str:
    name, detail, revenue, quantity = REPORT_COLUMNS[report]
    return (f"SELECT '{report}' AS report, CAST({name} AS VARCHAR) AS name, CAST({detail or 'NULL'} AS VARCHAR) AS detail, "
            f"CAST({revenue or 'NULL'} AS DECIMAL(28,2)) AS total_revenue, CAST({quantity or 'NULL'} AS BIGINT) AS quantity "
            f"FROM ({sql})")


REPORTS_FROM_LANDED_FILES_SQL = (
    f"WITH conversion_facts AS ({INGEST_CONVERSION_FEED_SQL}), conversion_snapshot AS ({INGEST_SNAPSHOT_FEED_SQL}) "
    + " UNION ALL ".join(_report_sql(report, sql) for report, sql in {
        "merchant": conversions.MERCHANT_REVENUE_REPORT_SQL,
        "category_campaign": conversions.CATEGORY_CAMPAIGN_REPORT_SQL,
        "cohort": conversions.COHORT_COUNTRY_REPORT_SQL,
        "snapshot_merchant": snapshots.SNAPSHOT_REVENUE_BY_MERCHANT_SQL,
        "snapshot_campaign": snapshots.SNAPSHOT_ENGAGEMENT_BY_CAMPAIGN_SQL}.items()))
