"""File-to-file jobs: inputs in text layouts or Parquet, outputs in new folders. Rows are made up for the tests."""

import glob
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from starlens.plans import conversions, jobs, staged
from starlens.tables import read_table
from tests.test_edge_cases import write_text


def read_lines(folder):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_merchant_report_job_writes_a_new_run_folder(spark, sf001, scratch_dir):
    out = jobs.merchant_report_job(spark, f"{sf001}/conversion_facts.parquet", f"{sf001}/merchant_dim.parquet",
                                   os.path.join(scratch_dir, "merchant-"), 20251201, 20251207)
    lines = read_lines(out)
    expected = conversions.run_merchant_revenue_report(spark, sf001).collect()
    assert len(lines) == len(expected) > 0
    assert all("\t" in line for line in lines)


def test_category_campaign_lines_read_back_to_the_report(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "lines")
    jobs.category_campaign_job(spark, sf001, out)
    back = set()
    for line in read_lines(out):
        key, measures = line.split("\t", 1)
        category, campaign = key.split("|", 1)
        revenue, count = [m.split("=", 1)[1] for m in measures.split("\t")]
        back.add((category, campaign, None if revenue == "null" else Decimal(revenue), int(count)))
    report = conversions.run_category_campaign_report(spark, sf001).collect()
    assert back == {tuple(r) for r in report}


def test_category_campaign_lines_fail_on_a_name_with_a_delimiter(spark, scratch_dir):
    report = spark.createDataFrame([("A|B", "C", Decimal("1.00"), 1)],
                                   "category_name string, campaign_name string, total_revenue decimal(28,2), "
                                   "conversion_count bigint")
    with pytest.raises(Exception, match="A\\|B"):
        staged.export_category_campaign_lines(report, os.path.join(scratch_dir, "bad"))


def test_customer_orders_job_reads_pipe_files(spark, scratch_dir):
    cust = os.path.join(scratch_dir, "customers")
    orders = os.path.join(scratch_dir, "orders")
    write_text(cust, "customers.tbl", "1|Shopper#1|addr|3|11-111|10.00|BUILDING| hi |\n"
                                      "2|Shopper#2|addr|4|22-222|-5.00|MACHINERY|x|\n")
    write_text(orders, "orders.tbl", "10|1|O|100.00|2025-01-01|1-URGENT|Clerk#1|0| first order |\n"
                                     "11|9|O|50.00|2025-01-02|2-HIGH|Clerk#2|0|orphan|\n"
                                     "12|1|F|70.00|2025-01-03|3-MEDIUM|Clerk#3|0|second|\n")
    out = jobs.customer_orders_job(spark, cust, orders, os.path.join(scratch_dir, "join-"))
    assert sorted(read_lines(out)) == ["Shopper#1\t first order ", "Shopper#1\tsecond"]


def test_word_frequency_job_fails_if_its_run_folder_exists(spark, scratch_dir):
    corpus = os.path.join(scratch_dir, "corpus")
    write_text(corpus, "a.txt", ("Bonjour, article! " * 10 + "\n") + "\n")
    prefix = os.path.join(scratch_dir, "wordcount-")
    out = jobs.word_frequency_job(spark, corpus, prefix, started=1_765_000_000)
    assert sorted(read_lines(out)) == ["article\t10", "bonjour\t10"]
    with pytest.raises(PySparkException):
        jobs.word_frequency_job(spark, corpus, prefix, started=1_765_000_000)


def test_top_k_words_job_writes_ranked_lines(spark, scratch_dir):
    corpus = os.path.join(scratch_dir, "corpus")
    write_text(corpus, "a.txt", "b a c b a c d\n")
    out = jobs.top_k_words_job(spark, corpus, os.path.join(scratch_dir, "topk"), "2")
    assert read_lines(out) == ["a\t2", "b\t2"]


def test_profit_job_reads_quoted_commas(spark, sf001, scratch_dir):
    orders = os.path.join(scratch_dir, "orders")
    read_table(spark, sf001, "store_orders").coalesce(1).write.option("header", True).csv(orders)
    out = jobs.profit_by_customer_job(spark, orders, os.path.join(scratch_dir, "profit"))
    got = {}
    for line in read_lines(out):
        customer, profit = line.split("\t")
        got[customer] = None if profit == "" else Decimal(profit)
    expected = {r.customer_id: r.total_profit for r in
                read_table(spark, sf001, "store_orders").groupBy("customer_id").sum("profit")
                .withColumnRenamed("sum(profit)", "total_profit").collect()}
    assert got == expected


def test_snapshot_job_skips_the_header_of_each_file(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "snapshots")
    header = "date_id,campaign_id,category_id,merchant_id,total_revenue,total_conversions,snapshot_date\n"
    write_text(folder, "a.csv", header + "20250101,1,1,7,10.50,2,2025-01-02\n")
    write_text(folder, "b.csv", header + "20250101,1,1,7,1.25,1,2025-01-03\n20250101,1,1,8,3,1,2025-01-03\n")
    out = jobs.snapshot_revenue_job(spark, folder, os.path.join(scratch_dir, "out"))
    assert sorted(read_lines(out)) == ["7\t11.75", "8\t3.00"]


def test_landed_snapshots_keep_their_cents(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landed")
    header = "DATE_ID,CAMPAIGN_ID,CATEGORY_ID,MERCHANT_ID,TOTAL_REVENUE,TOTAL_CONVERSIONS,SNAPSHOT_DATE,\n"
    write_text(folder, "a.csv", header + "20250101,1,1,7,10,50,2,02/01/2025\n20250101,1,2,7,3,1,02/01/2025,\n")
    out = jobs.snapshot_revenue_job(spark, folder, os.path.join(scratch_dir, "out"), "landed")
    assert read_lines(out) == ["7\t13.50"]
    table = jobs.ingest_snapshot_folder(spark, folder, os.path.join(scratch_dir, "table"))["accepted"]
    assert read_lines(jobs.snapshot_revenue_job(spark, table, os.path.join(scratch_dir, "again"), "parquet")) == ["7\t13.50"]
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        jobs.snapshot_revenue_job(spark, folder, os.path.join(scratch_dir, "shifted"))


def test_snapshot_builds_replace_only_their_own_date(spark, sf001, scratch_dir):
    from starlens.plans import snapshots

    facts = read_table(spark, sf001, "conversion_facts")
    table = os.path.join(scratch_dir, "snapshot")
    snapshots.write_snapshot_partition(snapshots.build_snapshot(facts, "2025-12-10"), table)
    first = staged.build_snapshot_table(spark, facts, table, "2025-12-11").collect()
    before = Counter(snapshots.read_snapshot_table(spark, table).collect())
    again = staged.build_snapshot_table(spark, facts, table, "2025-12-11").collect()
    after = Counter(snapshots.read_snapshot_table(spark, table).collect())
    assert before == after and Counter(first) == Counter(again)
    dates = {r.snapshot_date.isoformat() for r in snapshots.read_snapshot_table(spark, table).collect()}
    assert dates == {"2025-12-10", "2025-12-11"}


def test_validated_order_lines_go_to_two_tables(spark, sf001, scratch_dir):
    from starlens.plans import retail

    lines = read_table(spark, sf001, "store_orders")
    ok, bad = os.path.join(scratch_dir, "ok"), os.path.join(scratch_dir, "bad")
    retail.ingest_store_orders_validated(lines, ok, bad)
    accepted, rejected = spark.read.parquet(ok), spark.read.parquet(bad)
    assert accepted.count() + rejected.count() == lines.select("row_id").distinct().count()
    assert rejected.where("reject_reason IS NULL").count() == 0
    assert accepted.where("status <> 'ok'").count() == 0


def test_staged_category_campaign_report_matches_the_direct_report(spark, sf001, scratch_dir):
    stages = staged.staged_category_campaign_report(
        spark, read_table(spark, sf001, "conversion_facts"), read_table(spark, sf001, "category_dim"),
        read_table(spark, sf001, "campaign_dim"), os.path.join(scratch_dir, "cc"))
    staged_rows = Counter(spark.read.parquet(stages["report"]).collect())
    assert staged_rows == Counter(conversions.run_category_campaign_report(spark, sf001).collect())


def test_cohort_report_job_writes_the_report_to_a_run_folder(spark, sf001, scratch_dir):
    out = jobs.cohort_report_job(spark, sf001, os.path.join(scratch_dir, "cohort-"))
    assert os.path.basename(out).startswith("cohort-")
    written = Counter(spark.read.parquet(out).collect())
    assert written == Counter(conversions.run_cohort_country_report(spark, sf001).collect())


def test_order_basket_job_writes_one_line_per_order(spark, sf001, scratch_dir):
    orders = os.path.join(scratch_dir, "orders")
    read_table(spark, sf001, "store_orders").write.option("header", True).csv(orders)
    out = jobs.order_basket_job(spark, orders, os.path.join(scratch_dir, "basket-"))
    lines = read_lines(out)
    from starlens.plans import retail

    expected = {r.order_id: (r.distinct_products, r.total_quantity)
                for r in retail.run_order_basket_summary(spark, sf001).collect()}
    got = {}
    for line in lines:
        order_id, values = line.split("\t")
        distinct, quantity = values.split("|")
        got[order_id] = (int(distinct), int(quantity))
    assert got == expected
