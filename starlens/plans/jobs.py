"""File-to-file jobs: read input folders, run a report, write its output folder.

Every job writes into a folder that must not exist yet (a run folder named with
the start time, or an explicit new folder), so a rerun never overwrites an earlier
result. Inputs are read with explicit schemas. Run one from the command line::

    python -m starlens.plans.jobs merchant-report --facts F --merchants M \\
        --out OUT/merchant- --lo 20251201 --hi 20251207
"""

from __future__ import annotations

import argparse
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens import schemas
from starlens.plans import conversions, retail, snapshots, text
from starlens.plans.landed import landed_reports_job
from starlens.sources.delimited import scan_csv, scan_pipe_table
from starlens.sources.feeds import (accepted_conversions, accepted_snapshots, classify_conversion_lines,
                                    classify_snapshot_lines, ingest_conversion_folder, ingest_snapshot_folder,
                                    read_landed_lines)
from starlens.sources.keyed_text import keyed_line, labelled_measures, money_text, write_keyed_text
from starlens.sources.order_lines import ingest_unquoted_order_lines
from starlens.sources.sinks import run_folder, write_lines
from starlens.sources.text import scan_text_lines


def read_input(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """An input table: Parquet files, or comma-separated files with a header and ``schema``.

    Format ``landed`` is for conversion and snapshot files as they land, with a spare last field and
    decimal-comma amounts; their valid lines are taken and the amounts repaired.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "landed" and schema == schemas.CONVERSION_FACTS:
        return accepted_conversions(classify_conversion_lines(read_landed_lines(spark, path, "conversions")))
    if fmt == "landed" and schema == schemas.CONVERSION_SNAPSHOT:
        return accepted_snapshots(classify_snapshot_lines(read_landed_lines(spark, path, "snapshots")))
    if fmt == "csv":
        return scan_csv(spark, path, schema)
    raise ValueError(f"unknown input format {fmt!r}")


def merchant_report_job(spark: SparkSession, facts_path: str, merchants_path: str, out_prefix: str,
                        lo: int | None = None, hi: int | None = None, fmt: str = "parquet") -> str:
    """Merchant revenue report for ``[lo, hi]`` written as key/value lines to a new run folder."""
    facts = read_input(spark, facts_path, schemas.CONVERSION_FACTS, fmt)
    merchants = read_input(spark, merchants_path, schemas.MERCHANT_DIM, "csv" if fmt == "landed" else fmt)
    report = conversions.merchant_revenue_report(facts, merchants, lo, hi)
    out = run_folder(out_prefix)
    write_keyed_text(report, ["merchant_name", "country"], ["total_revenue"], out,
                     value_text={"total_revenue": money_text("total_revenue")})
    return out


def category_campaign_job(spark: SparkSession, input_folder: str, output_folder: str,
                          fmt: str = "parquet") -> str:
    """Category-campaign report as ``category|campaign<TAB>total_revenue=..<TAB>conversion_count=..`` lines.

    ``input_folder`` holds ``conversion_facts``, ``category_dim`` and ``campaign_dim``.
    """
    def table(name: str, schema: str) -> DataFrame:
        path = f"{input_folder}/{name}" + (".parquet" if fmt == "parquet" else "")
        return read_input(spark, path, schema, fmt)

    report = conversions.category_campaign_report(table("conversion_facts", schemas.CONVERSION_FACTS),
                                                  table("category_dim", schemas.CATEGORY_DIM),
                                                  table("campaign_dim", schemas.CAMPAIGN_DIM))
    return write_lines(report, category_campaign_line(report), output_folder)


def category_campaign_line(report: DataFrame) -> F.Column:
    """The labelled line of a category-campaign report row; names with a delimiter fail."""
    measures = labelled_measures({"total_revenue": money_text("total_revenue"),
                                  "conversion_count": F.col("conversion_count").cast("string")})
    key = keyed_line(report, ["category_name", "campaign_name"], [], "|", "\t")
    return F.concat(key, measures)


def cohort_report_job(spark: SparkSession, input_folder: str, out_prefix: str) -> str:
    """Cohort-country report written as Parquet to a new run folder."""
    report = conversions.cohort_country_report(spark.read.parquet(f"{input_folder}/conversion_facts.parquet"),
                                               spark.read.parquet(f"{input_folder}/user_dim.parquet"))
    out = run_folder(out_prefix)
    report.write.mode("errorifexists").parquet(out)
    return out


def customer_orders_job(spark: SparkSession, customers_path: str, orders_path: str, out_prefix: str) -> str:
    """Customer-order join over headerless pipe files; ``customer_name<TAB>order_comment`` lines in a run folder."""
    customers = scan_pipe_table(spark, customers_path, schemas.SHOP_CUSTOMERS)
    orders = scan_pipe_table(spark, orders_path, schemas.SHOP_ORDERS)
    pairs = retail.join_customer_orders(customers, orders)
    out = run_folder(out_prefix)
    line = F.concat_ws("\t", F.col("customer_name"), F.col("order_comment"))
    return write_lines(pairs, line, out)


def word_frequency_job(spark: SparkSession, input_folder: str, out_prefix: str, min_length: int = 5,
                       min_count: int = 10, started: float | None = None) -> str:
    """Word frequency of the text files under ``input_folder``; ``word<TAB>count`` lines.

    The output folder is ``out_prefix`` plus the start time in epoch seconds; the job
    fails when it already exists.
    """
    lines = scan_text_lines(spark, input_folder)
    counts = text.word_frequency(lines, min_length, min_count)
    out = run_folder(out_prefix, started if started is not None else time.time())
    return write_lines(counts, F.concat_ws("\t", "word", F.col("word_count").cast("string")), out)


def top_k_words_job(spark: SparkSession, input_folder: str, output_folder: str, k) -> str:
    """The ``k`` most frequent raw tokens of the files under ``input_folder``, in rank order.

    ``k`` must be an integer (text of one is accepted); ``k <= 0`` is read as 1.
    """
    ranked = text.top_k_words(scan_text_lines(spark, input_folder), k)
    line = F.concat_ws("\t", F.col("word"), F.col("word_count").cast("string"))
    return write_lines(ranked.coalesce(1), line, output_folder)


def profit_by_customer_job(spark: SparkSession, orders_path: str, output_folder: str) -> str:
    """Profit per customer from order-line files with a header and quoted commas."""
    lines = scan_csv(spark, orders_path, schemas.STORE_ORDERS)
    report = retail.profit_by_customer(lines)
    return write_lines(report, F.concat_ws("\t", "customer_id", F.col("total_profit").cast("string")),
                       output_folder)


def snapshot_revenue_job(spark: SparkSession, snapshot_folder: str, output_folder: str, fmt: str = "csv") -> str:
    """Snapshot revenue per merchant from files with a header each, landed files or a Parquet table."""
    rows = read_input(spark, snapshot_folder, schemas.CONVERSION_SNAPSHOT, fmt)
    report = snapshots.snapshot_revenue_by_merchant(rows)
    line = F.concat_ws("\t", F.col("merchant_id").cast("string"),
                       F.coalesce(money_text("merchant_revenue"), F.lit("null")))
    return write_lines(report, line, output_folder)


def order_basket_job(spark: SparkSession, orders_path: str, out_prefix: str) -> str:
    """Basket summary, one ``order_id<TAB>distinct_products|total_quantity`` line per order, in a run folder."""
    summary = retail.order_basket_summary(scan_csv(spark, orders_path, schemas.STORE_ORDERS))
    out = run_folder(out_prefix)
    write_keyed_text(summary, ["order_id"], ["distinct_products", "total_quantity"], out)
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starlens.plans.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    m = sub.add_parser("merchant-report")
    m.add_argument("--facts", required=True)
    m.add_argument("--merchants", required=True)
    m.add_argument("--out", required=True)
    m.add_argument("--lo", type=int)
    m.add_argument("--hi", type=int)
    m.add_argument("--format", default="parquet", choices=["csv", "landed", "parquet"])
    c = sub.add_parser("category-campaign")
    c.add_argument("input")
    c.add_argument("output")
    h = sub.add_parser("cohort-report")
    h.add_argument("input")
    h.add_argument("out_prefix")
    j = sub.add_parser("customer-orders")
    j.add_argument("customers")
    j.add_argument("orders")
    j.add_argument("out_prefix")
    w = sub.add_parser("word-frequency")
    w.add_argument("input")
    w.add_argument("out_prefix")
    w.add_argument("--min-length", type=int, default=5)
    w.add_argument("--min-count", type=int, default=10)
    t = sub.add_parser("top-k-words")
    t.add_argument("input")
    t.add_argument("output")
    t.add_argument("k")
    p = sub.add_parser("profit-by-customer")
    p.add_argument("orders")
    p.add_argument("output")
    s = sub.add_parser("snapshot-revenue")
    s.add_argument("snapshots")
    s.add_argument("output")
    s.add_argument("--format", default="csv", choices=["csv", "landed", "parquet"])
    b = sub.add_parser("order-basket")
    b.add_argument("orders")
    b.add_argument("out_prefix")
    for name in ("ingest-conversions", "ingest-snapshots"):
        g = sub.add_parser(name)
        g.add_argument("landing")
        g.add_argument("output")
    v = sub.add_parser("validate-orders")
    v.add_argument("orders")
    v.add_argument("accepted")
    v.add_argument("rejected")
    r = sub.add_parser("landed-reports")
    r.add_argument("landing")
    r.add_argument("dimensions")
    r.add_argument("output")
    r.add_argument("--lo", type=int)
    r.add_argument("--hi", type=int)
    n = sub.add_parser("nightly-run")
    n.add_argument("landing")
    n.add_argument("dimensions")
    n.add_argument("warehouse")
    u = sub.add_parser("ingest-unquoted-orders")
    u.add_argument("orders")
    u.add_argument("accepted")
    u.add_argument("rejected")
    args = parser.parse_args(argv)

    from starlens.session import build_session

    spark = build_session()
    if args.job == "merchant-report":
        out = merchant_report_job(spark, args.facts, args.merchants, args.out, args.lo, args.hi, args.format)
    elif args.job == "category-campaign":
        out = category_campaign_job(spark, args.input, args.output)
    elif args.job == "cohort-report":
        out = cohort_report_job(spark, args.input, args.out_prefix)
    elif args.job == "customer-orders":
        out = customer_orders_job(spark, args.customers, args.orders, args.out_prefix)
    elif args.job == "word-frequency":
        out = word_frequency_job(spark, args.input, args.out_prefix, args.min_length, args.min_count)
    elif args.job == "top-k-words":
        out = top_k_words_job(spark, args.input, args.output, args.k)
    elif args.job == "profit-by-customer":
        out = profit_by_customer_job(spark, args.orders, args.output)
    elif args.job == "order-basket":
        out = order_basket_job(spark, args.orders, args.out_prefix)
    elif args.job == "ingest-conversions":
        out = str(ingest_conversion_folder(spark, args.landing, args.output))
    elif args.job == "ingest-snapshots":
        out = str(ingest_snapshot_folder(spark, args.landing, args.output))
    elif args.job == "validate-orders":
        retail.ingest_store_orders_validated(scan_csv(spark, args.orders, schemas.STORE_ORDERS), args.accepted,
                                             args.rejected)
        out = args.accepted
    elif args.job == "landed-reports":
        out = "\n".join(landed_reports_job(spark, args.landing, args.dimensions, args.output, args.lo, args.hi).values())
    elif args.job == "nightly-run":
        from starlens.plans.warehouse import nightly_run  # it builds on the jobs above

        out = nightly_run(spark, args.landing, args.dimensions, args.warehouse)
    elif args.job == "ingest-unquoted-orders":
        ingest_unquoted_order_lines(spark, args.orders, args.accepted, args.rejected)
        out = args.accepted
    else:
        out = snapshot_revenue_job(spark, args.snapshots, args.output, args.format)
    print(out)


if __name__ == "__main__":
    main()
