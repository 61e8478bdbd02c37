"""Laws that tie the reports together, on made-up tables with complete, unique dimensions."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from starlens.plans import conversions, snapshots
from starlens.plans.quality import cross_report_totals
from starlens.plans.staged import staged_merchant_report
from starlens.sources import keyed_text
from tests.test_edge_cases import FACT_DDL, fact, write_text


def _tables(spark):
    rows = []
    for i in range(60):
        rows.append(fact(i, date_id=20250101 + i % 28, user=i % 7, campaign=i % 3, merchant=i % 5, category=i % 4,
                         value=None if i % 11 == 0 else f"{(i * 37) % 500}.{i % 100:02d}"))
    rows.append(rows[5])                                                    # a redelivered row
    facts = spark.createDataFrame(rows, FACT_DDL)
    merchants = spark.createDataFrame([(m, f"M{m}", "FR") for m in range(5)],
                                      "merchant_id bigint, merchant_name string, country string")
    categories = spark.createDataFrame([(c, f"C{c}") for c in range(4)], "category_id bigint, category_name string")
    campaigns = spark.createDataFrame([(c, f"K{c}", Decimal(1000)) for c in range(3)],
                                      "campaign_id bigint, campaign_name string, budget decimal(18,2)")
    users = spark.createDataFrame([(u, "2024-01", "FR") for u in range(7)],
                                  "user_id bigint, cohort_month string, country string")
    return facts, merchants, categories, campaigns, users


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_reports_agree_on_total_revenue_and_rows(spark):
    facts, merchants, categories, campaigns, users = _tables(spark)
    total = _total(facts, "conversion_value")
    merchant = conversions.merchant_revenue_report(facts, merchants, None, None)
    category = conversions.category_campaign_report(facts, categories, campaigns)
    cohort = conversions.cohort_country_report(facts, users)
    snapshot = snapshots.build_snapshot(facts)
    assert _total(merchant, "total_revenue") == _total(category, "total_revenue") == total
    assert _total(cohort, "total_revenue") == _total(snapshots.snapshot_revenue_by_merchant(snapshot),
                                                     "merchant_revenue") == total
    assert _total(category, "conversion_count") == facts.count()
    assert _total(snapshots.snapshot_engagement_by_campaign(snapshot), "campaign_engagement") == facts.count()
    gaps = {r.report: r.revenue_gap for r in
            cross_report_totals(facts, merchants, categories, campaigns, users, snapshot).collect()}
    assert set(gaps.values()) == {Decimal("0.00")}


def test_staged_report_equals_the_direct_report(spark, scratch_dir):
    facts, merchants, *_ = _tables(spark)
    staged = staged_merchant_report(spark, facts, merchants, os.path.join(scratch_dir, "w"), 20250105, 20250120)
    direct = conversions.merchant_revenue_report(facts, merchants, 20250105, 20250120)
    assert sorted(staged.collect()) == sorted(direct.collect())


def test_keyed_text_separator_variants_can_be_read(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "variants")
    # Made-up intermediate lines in the two older layouts: comma-tab and two tabs.
    write_text(folder, "part-0", "Sports|3001,\t12.50\nHome|3002\t\t7\n")
    df = keyed_text.read_keyed_text(spark, folder, [("category", "string"), ("campaign_id", "bigint")],
                                    [("value", "decimal(18,2)")], key_sep=",?\t+")
    assert sorted(df.collect()) == [("Home", 3002, Decimal("7.00")), ("Sports", 3001, Decimal("12.50"))]
