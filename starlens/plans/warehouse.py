"""The nightly run: new landed files into typed tables, then all reports over them.

The warehouse folder holds one folder per run that found new files, with their valid rows, their invalid lines and a log of
the files. A run counts once its commit marker is in place, so one that stopped halfway leaves nothing that later runs read, and
starting it again loads the same files once. Reports belong to a number of runs; they are written when that many have been
committed and not again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.plans.conversions import MONEY_SUM
from starlens.plans.feeds import CONVERSION_LINE_OUTCOMES_SQL, FEEDS, SNAPSHOT_LINE_OUTCOMES_SQL, invalid_lines, save_feed, valid_rows
from starlens.plans.landed import report_dimensions, write_reports
from starlens.plans.staged import committed_stage, run_stage
from starlens.session import work_folder
from starlens.sources.feeds import is_data_line, read_landed_lines
from starlens.tables import read_table

LOG = ("feed string, file_name string, status string, data_lines bigint, rows_loaded bigint, rows_rejected bigint, "
       f"revenue {MONEY_SUM}, content string")
AMOUNTS = {"conversions": "conversion_value", "snapshots": "total_revenue"}
FILE = ["feed", "file_name"]


def committed_runs(spark: SparkSession, warehouse: str) -> list[str]:
    """Folders of the finished runs, oldest first."""
    runs: list[str] = []
    while run := committed_stage(spark, f"{warehouse}/runs/{len(runs)}"):
        runs.append(run)
    return runs


def file_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row per file of all finished runs: whether it was loaded or a copy, its lines, rows and revenue."""
    runs = committed_runs(spark, warehouse)
    return spark.read.schema(LOG).parquet(*[f"{run}/files" for run in runs]) if runs else spark.createDataFrame([], LOG)


def _content(lines: DataFrame) -> DataFrame:
    """Per file its first ``line_id``, its number of data lines and ``content``, which files with the same numbered lines share.

    ``content`` adds up four parts of a SHA-256 digest of each line and its number, so a large file is never in one task.
    """
    digest = F.sha2(F.concat_ws(":", "line_no", "line"), 256)
    parts = [F.conv(F.substring("digest", 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)") for i in range(4)]
    # A line that is there twice counts once.
    per_line = lines.select(*FILE, "line_id", digest.alias("digest"), is_data_line("feed", "line").cast("long").alias("data")).groupBy(
        *FILE, "digest").agg(F.min("line_id").alias("first"), F.sum("data").alias("data"))
    return per_line.groupBy(*FILE).agg(F.min("first").alias("first"), F.sum("data").alias("data_lines"),
                                       F.concat_ws("-", F.count(F.lit(1)), *[F.sum(p) for p in parts]).alias("content"))


def _save_run(lines: DataFrame, known: DataFrame, path: str) -> None:
    """Load the files of ``lines`` that are no copy of a ``known`` one or of an earlier one among them."""
    spark = lines.sparkSession
    _content(lines).write.parquet(f"{path}/contents")
    files = spark.read.parquet(f"{path}/contents")
    earliest = files.groupBy("feed", "content").agg(F.min(F.struct("first", "file_name"))["file_name"].alias("original"))
    loaded_before = known.select("feed", "content").distinct().withColumn("before", F.lit(True))
    status = F.when(F.col("before").isNull() & (F.col("file_name") == F.col("original")), "loaded").otherwise("copy")
    judged = files.join(earliest, ["feed", "content"]).join(loaded_before, ["feed", "content"], "left").withColumn("status", status)
    new = lines.join(judged.where("status = 'loaded'").select(FILE), FILE, "left_semi")
    counts = None
    for feed, amount in AMOUNTS.items():
        save_feed(new.where(F.col("feed") == feed), feed, f"{path}/{feed}")
        valid = valid_rows(spark, feed, f"{path}/{feed}").select("file_name", F.lit(1).alias("ok"), F.col(amount).alias("amount"))
        invalid = invalid_lines(spark, feed, f"{path}/{feed}").select("file_name", F.lit(0).alias("ok"), F.lit(None).cast("decimal(18,2)").alias("amount"))
        per_file = valid.unionByName(invalid).groupBy(F.lit(feed).alias("feed"), "file_name").agg(
            F.sum("ok").alias("rows_loaded"), F.sum(1 - F.col("ok")).alias("rows_rejected"), F.sum("amount").cast(MONEY_SUM).alias("revenue"))
        counts = per_file if counts is None else counts.unionByName(per_file)
    (judged.join(counts, FILE, "left").fillna(0, ["rows_loaded", "rows_rejected"])
     .select([name.split()[0] for name in LOG.split(", ")]).write.parquet(f"{path}/files"))


def load_new_files(lines: DataFrame, warehouse: str) -> None:
    """Load each file that no finished run has seen; files with the lines of an earlier one are noted as copies.

    ``lines`` has ``line_id``, ``feed`` (``conversions`` or ``snapshots``), ``file_name``, ``line_no`` and ``line``; files land in the order of their
    smallest ``line_id``, or of their names if it is null. Other feeds are ignored. Without new files nothing is written.
    """
    spark = lines.sparkSession
    known = file_log(spark, warehouse)
    new = lines.where(F.col("feed").isin(*FEEDS)).join(known.select(FILE), FILE, "left_anti")
    if not new.isEmpty():
        run_stage(spark, f"{warehouse}/runs/{len(committed_runs(spark, warehouse))}", lambda: new,
                  lambda rows, path: _save_run(rows, known.where("status = 'loaded'"), path))


def refresh_reports(spark: SparkSession, warehouse: str, dims: dict[str, DataFrame], lo: int | None = None, hi: int | None = None) -> str | None:
    """Write the reports over all loaded rows, unless they are there; returns their folder, or None before the first load."""
    runs = committed_runs(spark, warehouse)
    if not runs:
        return None
    facts, snapshot = [valid_rows(spark, feed, *[f"{run}/{feed}" for run in runs]) for feed in FEEDS]
    return run_stage(spark, f"{warehouse}/reports/{len(runs)}", lambda: facts,
                     lambda rows, path: write_reports(rows, snapshot, dims, path, lo, hi) and None)


def nightly_run(spark: SparkSession, landing: str, dimensions: str, warehouse: str) -> str | None:
    """Load new files of ``landing/conversions`` and ``landing/snapshots`` and refresh the reports; returns the reports' folder.

    ``dimensions`` holds the dimension tables as Parquet. Files that earlier runs have seen are not opened again.
    """
    seen = {row.file_name for row in file_log(spark, warehouse).select("file_name").toLocalIterator()}
    new = []
    for feed in FEEDS:
        landed = spark.read.option("recursiveFileLookup", True).text(f"{landing}/{feed}").inputFiles()
        if files := [path for path in landed if path not in seen]:
            new.append(read_landed_lines(spark, files, feed))
    if new:
        load_new_files(reduce(DataFrame.unionByName, new), warehouse)
    return refresh_reports(spark, warehouse, report_dimensions(spark, dimensions))


def run_nightly_warehouse_run(spark: SparkSession, base: str) -> DataFrame:
    """The log of the files in ``feed_lines`` after one run over it."""
    warehouse = work_folder(spark, "warehouse")
    load_new_files(read_table(spark, base, "feed_lines"), warehouse)
    refresh_reports(spark, warehouse, report_dimensions(spark, base))
    return file_log(spark, warehouse).drop("content")


def _outcomes_sql(outcomes: str, amount: str) -> str:
    return f"SELECT * FROM ({outcomes} SELECT feed, file_name, line_id, line_no, line, outcome, {amount} AS amount FROM c)"


NIGHTLY_WAREHOUSE_RUN_SQL = f"""
WITH o AS ({_outcomes_sql(CONVERSION_LINE_OUTCOMES_SQL, 'conversion_value')}
           UNION ALL {_outcomes_sql(SNAPSHOT_LINE_OUTCOMES_SQL, 'total_revenue')}),
f AS (SELECT feed, file_name, min(line_id) AS first, list_sort(list(DISTINCT {{'n': line_no, 'line': line}})) AS lines,
             count(*) FILTER (outcome <> 'skipped') AS data_lines, count(*) FILTER (outcome = 'accepted') AS good,
             sum(amount) FILTER (outcome = 'accepted') AS amount FROM o GROUP BY feed, file_name),
s AS (SELECT *, row_number() OVER (PARTITION BY feed, lines ORDER BY first) = 1 AS new FROM f)
SELECT feed, file_name, CASE WHEN new THEN 'loaded' ELSE 'copy' END AS status, data_lines, CASE WHEN new THEN good ELSE 0 END AS rows_loaded,
       CASE WHEN new THEN data_lines - good ELSE 0 END AS rows_rejected, CAST(CASE WHEN new THEN amount END AS DECIMAL(28,2)) AS revenue
FROM s
"""
