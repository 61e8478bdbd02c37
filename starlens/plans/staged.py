"""Multi-stage jobs with saved intermediates, and table-maintenance jobs.

A stage writes its output into a fresh attempt folder and then records that folder
in a small commit marker. A stage whose marker exists is never run again; an
attempt that stopped half-way has no marker and is simply never read, and the
rerun writes a new attempt. So a job stopped at any point and started again gives
exactly the result of an uninterrupted run, without counting a row twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.operators import keyed_table
from starlens.operators.dedupe import latest_per_key
from starlens.plans import conversions, snapshots
from starlens.plans.jobs import category_campaign_line
from starlens.session import checkpoint_root, read_marker, rename_path, work_folder, write_marker
from starlens.sources.keyed_text import read_keyed_text, write_keyed_text
from starlens.tables import read_table


def committed_stage(spark: SparkSession, stage_dir: str) -> str | None:
    """Folder of the committed attempt of a stage, or None when the stage is not done."""
    name = read_marker(spark, f"{stage_dir}/_COMMITTED")
    return f"{stage_dir}/{name.strip()}" if name else None


def run_stage(spark: SparkSession, stage_dir: str, build: Callable[[], DataFrame],
              write: Callable[[DataFrame, str], None] | None = None) -> str:
    """Run one stage unless it is already committed; returns the committed folder.

    ``build()`` returns the stage's DataFrame; ``write(df, path)`` stores it (Parquet
    by default). The marker is written to a temporary name and renamed into place,
    so it appears whole or not at all.
    """
    done = committed_stage(spark, stage_dir)
    if done:
        return done
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    path = f"{stage_dir}/{attempt}"
    df = build()
    if write is None:
        df.write.mode("errorifexists").parquet(path)
    else:
        write(df, path)
    tmp_marker = f"{stage_dir}/_COMMITTED.{attempt}.tmp"
    write_marker(spark, tmp_marker, attempt)
    if not rename_path(spark, tmp_marker, f"{stage_dir}/_COMMITTED"):
        raise RuntimeError(f"could not commit stage {stage_dir}")
    return path


def staged_merchant_report(spark: SparkSession, facts: DataFrame, merchants: DataFrame, work_dir: str,
                           lo: int | None = conversions.MERCHANT_REPORT_LO,
                           hi: int | None = conversions.MERCHANT_REPORT_HI) -> DataFrame:
    """Merchant revenue report in two resumable stages under ``work_dir``.

    Stage one saves the merchant join rows (Parquet keeps commas, tabs and pipes in
    names intact); stage two reads only that intermediate, filters the date range and
    sums per merchant name and country into its own folder.
    """
    joined = run_stage(spark, f"{work_dir}/stage1_join",
                       lambda: conversions.join_conversion_merchant(facts, merchants))
    report = run_stage(spark, f"{work_dir}/stage2_report",
                       lambda: conversions.revenue_by_merchant_name(spark.read.parquet(joined), lo, hi))
    return spark.read.parquet(report)


def staged_category_campaign_report(spark: SparkSession, facts: DataFrame, categories: DataFrame,
                                    campaigns: DataFrame, work_dir: str) -> dict[str, str]:
    """Category-campaign report as three resumable stages under ``work_dir``.

    Stage one saves the category join rows (category name, campaign id, value);
    stage two reads only that intermediate and adds campaign names; stage three sums
    per category and campaign name. Returns the folder of each stage.
    """
    first = run_stage(spark, f"{work_dir}/stage1_category",
                      lambda: conversions.join_conversion_category(facts, categories))
    second = run_stage(spark, f"{work_dir}/stage2_campaign",
                       lambda: conversions.join_conversion_category_campaign(spark.read.parquet(first), campaigns))
    report = run_stage(spark, f"{work_dir}/stage3_report", lambda: spark.read.parquet(second)
                       .groupBy("category_name", "campaign_name")
                       .agg(F.sum("conversion_value").alias("total_revenue"),
                            F.count(F.lit(1)).alias("conversion_count")))
    return {"category": first, "campaign": second, "report": report}


def staged_cohort_report(spark: SparkSession, facts: DataFrame, users: DataFrame, work_dir: str) -> dict[str, str]:
    """Cohort-country report in two resumable stages: the saved user join rows, then the report."""
    joined = run_stage(spark, f"{work_dir}/stage1_users", lambda: conversions.join_conversion_user(facts, users))
    report = run_stage(spark, f"{work_dir}/stage2_report", lambda: spark.read.parquet(joined)
                       .groupBy("country", "cohort_month")
                       .agg(F.count_distinct("user_id").alias("distinct_users"),
                            F.sum("conversion_value").alias("total_revenue")))
    return {"users": joined, "report": report}


def export_category_campaign_lines(report: DataFrame, path: str) -> None:
    """Write category-campaign report rows as labelled key/measure text lines into a new folder."""
    report.select(category_campaign_line(report).alias("value")).write.mode("errorifexists").text(path)


USER_KEY_SCHEMA = [("user_id", "bigint"), ("cohort_month", "string"), ("country", "string")]
USER_VALUE_SCHEMA = [("conversion_value", "decimal(18,2)")]


def keyed_text_round_trip(spark: SparkSession, user_rows: DataFrame, path: str) -> DataFrame:
    """Write user join rows as ``user_id|cohort_month|country<TAB>value`` and read them back typed."""
    write_keyed_text(user_rows, [c for c, _ in USER_KEY_SCHEMA], [c for c, _ in USER_VALUE_SCHEMA], path)
    return read_keyed_text(spark, path, USER_KEY_SCHEMA, USER_VALUE_SCHEMA)


def write_deduplicated_facts(facts: DataFrame, path: str) -> DataFrame:
    """Write the current state of each conversion into a new table and return it."""
    conversions.dedupe_conversion_facts(facts).write.mode("errorifexists").parquet(path)
    return facts.sparkSession.read.parquet(path)


def build_snapshot_table(spark: SparkSession, facts: DataFrame, table_path: str,
                         snapshot_date: str = snapshots.DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Build the snapshot of ``snapshot_date`` into a table partitioned by snapshot date.

    Only that date's partition is replaced, so rerunning gives the same table.
    """
    snapshots.write_snapshot_partition(snapshots.build_snapshot(facts, snapshot_date), table_path)
    stored = snapshots.read_snapshot_table(spark, table_path)
    return stored.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))


def ingest_day(ts_col: str = "ingest_ts"):
    """``yyyyMMdd`` key of the UTC calendar day of a timestamp, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int"))
    return F.date_format(day, "yyyyMMdd").cast("int")


def merge_conversion_batches(spark: SparkSession, arrivals: DataFrame, target: str,
                             batch_col: str = "batch") -> DataFrame:
    """Merge arrival batches, in batch order, into a keyed conversion table; returns the table.

    ``arrivals`` carries a ``batch_col`` (for example the ingest day). Batches before
    the last one recorded as merged are skipped; that one is merged again, because more
    of its rows may have arrived since. The rest are merged in one job, each as its own
    partition of the keyed table together with what the partition held, so merging a
    batch twice changes nothing and a batch may come in parts. A row replaces the stored version of its id when its ``ingest_ts`` is
    greater or equal (a later batch wins a tie); within a batch the greatest
    ``ingest_ts`` wins. The last merged batch is recorded afterwards, so a restart
    resumes after it.
    """
    progress = f"{target}/_last_merged_batch"
    last = read_marker(spark, progress)
    pending = arrivals
    if last is not None:
        stored = (keyed_table.read_batches(spark, f"{target}/versions").where(F.col(keyed_table.BATCH) == int(last))
                  .withColumnRenamed(keyed_table.BATCH, batch_col))
        # Saved first, as the partition it comes from is written again below.
        checkpoint_root(spark)
        pending = arrivals.where(F.col(batch_col) >= int(last)).unionByName(stored.select(arrivals.columns).checkpoint())
    newest = pending.agg(F.max(batch_col).alias("b")).first()["b"]
    if newest is not None:
        latest = latest_per_key(pending, ["conversion_id", batch_col], "ingest_ts")
        # Rebalance on the batch column: each batch's rows go to few tasks (few files per
        # partition), and adaptive execution splits a large batch into advisory-size files.
        versions = latest.withColumnRenamed(batch_col, keyed_table.BATCH).hint("rebalance", keyed_table.BATCH)
        (versions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(keyed_table.BATCH).parquet(f"{target}/versions"))
        write_marker(spark, progress, str(int(newest)))
    return keyed_table.read_latest(spark, f"{target}/versions", "conversion_id", "ingest_ts")


# ------------------------------------------------------------ table-reading jobs


def run_join_conversion_merchant(spark: SparkSession, base: str) -> DataFrame:
    """The merchant join rows, saved as the intermediate of the merchant report."""
    work = work_folder(spark, "merchant-join")
    path = run_stage(spark, f"{work}/stage1_join", lambda: conversions.run_join_conversion_merchant(spark, base))
    return spark.read.parquet(path)


def _category_stages(spark: SparkSession, base: str) -> dict[str, str]:
    return staged_category_campaign_report(spark, read_table(spark, base, "conversion_facts"),
                                           read_table(spark, base, "category_dim"),
                                           read_table(spark, base, "campaign_dim"),
                                           work_folder(spark, "category-campaign"))


def run_join_conversion_category(spark: SparkSession, base: str) -> DataFrame:
    """The first-leg rows, read back from the saved intermediate."""
    work = work_folder(spark, "category-join")
    path = run_stage(spark, f"{work}/stage1_category", lambda: conversions.run_join_conversion_category(spark, base))
    return spark.read.parquet(path)


def run_join_conversion_category_campaign(spark: SparkSession, base: str) -> DataFrame:
    """The second-leg rows: built from the saved first leg and saved in turn."""
    return spark.read.parquet(_category_stages(spark, base)["campaign"])


def run_join_conversion_user(spark: SparkSession, base: str) -> DataFrame:
    """The user join rows, saved as the intermediate of the cohort report."""
    stages = staged_cohort_report(spark, read_table(spark, base, "conversion_facts"),
                                  read_table(spark, base, "user_dim"), work_folder(spark, "cohort"))
    return spark.read.parquet(stages["users"])


def run_staged_merchant_report(spark: SparkSession, base: str) -> DataFrame:
    return staged_merchant_report(spark, read_table(spark, base, "conversion_facts"),
                                  read_table(spark, base, "merchant_dim"), work_folder(spark, "staged-merchant"))


def run_export_category_campaign_lines(spark: SparkSession, base: str) -> DataFrame:
    report = conversions.run_category_campaign_report(spark, base)
    path = work_folder(spark, "category-campaign-lines")
    export_category_campaign_lines(report, path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def run_keyed_text_round_trip(spark: SparkSession, base: str) -> DataFrame:
    rows = conversions.run_join_conversion_user(spark, base)
    return keyed_text_round_trip(spark, rows, work_folder(spark, "user-rows-keyed"))


def run_refresh_snapshot_partition(spark: SparkSession, base: str) -> DataFrame:
    """Copy the stored snapshot into a partitioned table, then refresh one date in place."""
    table = work_folder(spark, "snapshot-table")
    stored = snapshots.as_snapshot_table_rows(read_table(spark, base, "conversion_snapshot"))
    stored.hint("rebalance", "snapshot_date").write.mode("errorifexists").partitionBy("snapshot_date").parquet(table)
    return snapshots.refresh_snapshot_partition(spark, read_table(spark, base, "conversion_facts"), table)


def run_upsert_conversion_facts(spark: SparkSession, base: str) -> DataFrame:
    facts = read_table(spark, base, "conversion_facts")
    arrivals = facts.withColumn("batch", ingest_day())
    merged = merge_conversion_batches(spark, arrivals, work_folder(spark, "conversion-table"))
    return merged.select(*facts.columns)


def run_write_deduplicated_facts(spark: SparkSession, base: str) -> DataFrame:
    return write_deduplicated_facts(read_table(spark, base, "conversion_facts"), work_folder(spark, "conversions"))


def run_build_snapshot_table(spark: SparkSession, base: str) -> DataFrame:
    return build_snapshot_table(spark, read_table(spark, base, "conversion_facts"), work_folder(spark, "snapshot"))





# ----------------------------------------------- expected results as DuckDB SQL

# Empty text reads back as null, as the format cannot tell them apart.
KEYED_TEXT_ROUND_TRIP_SQL = """
SELECT u.user_id, nullif(u.cohort_month, '') AS cohort_month, nullif(u.country, '') AS country, f.conversion_value
FROM conversion_facts f JOIN user_dim u ON f.user_id = u.user_id
"""

# One labelled line per category-campaign report row.
EXPORT_CATEGORY_CAMPAIGN_LINES_SQL = """
SELECT category_name || '|' || campaign_name || chr(9) || 'total_revenue='
       || coalesce(CAST(CAST(total_revenue AS DECIMAL(28, 2)) AS VARCHAR), 'null')
       || chr(9) || 'conversion_count=' || CAST(conversion_count AS VARCHAR) AS line
FROM (""" + conversions.CATEGORY_CAMPAIGN_REPORT_SQL + """)
"""
