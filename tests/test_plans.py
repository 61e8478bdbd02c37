"""Physical plans: filters reach the scan, fixed dimensions are broadcast, no Python rows, no cartesian products."""

import pytest

from starlens.plans import conversions, cube, retail, text


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    conversions.run_merchant_revenue_report, conversions.run_category_campaign_report,
    conversions.run_cohort_country_report, conversions.run_daily_merchant_revenue,
    retail.run_order_basket_summary, retail.run_join_customer_orders, text.run_word_frequency,
    text.run_top_k_words,
])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_date_filter_and_column_pruning_reach_the_fact_scan(spark, sf001):
    plan = plan_of(conversions.run_merchant_revenue_report(spark, sf001))
    assert "PushedFilters: [IsNotNull(date_id), GreaterThanOrEqual(date_id,20251201)" in plan
    scan = [line for line in plan.splitlines() if "conversion_facts" in line][0]
    assert "ReadSchema: struct<date_id:int,merchant_id:bigint,conversion_value:decimal(18,2)>" in scan


def test_fixed_dimensions_are_broadcast(spark, sf001):
    plan = plan_of(conversions.run_category_campaign_report(spark, sf001))
    assert plan.count("BroadcastExchange") >= 2


def test_word_counts_aggregate_before_the_shuffle(spark, sf001):
    plan = plan_of(text.run_word_frequency(spark, sf001))
    assert "partial_count" in plan


def test_top_k_does_not_sort_everything(spark, sf001):
    plan = plan_of(text.run_top_k_words(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_sorted_lines_come_out_in_position_order(spark, sf001, tmp_path):
    df = retail.run_sort_order_lines_by_sales_desc(spark, sf001)
    rows = df.collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert all((a.sales, -a.row_id) >= (b.sales, -b.row_id) for a, b in zip(rows, rows[1:]))
    out = str(tmp_path / "sorted")
    df.write.parquet(out)
    import glob

    import pyarrow.parquet as pq
    positions = []
    for path in sorted(glob.glob(f"{out}/part-*.parquet")):
        positions.extend(pq.read_table(path).column("position").to_pylist())
    assert positions == list(range(1, len(rows) + 1))


def test_reports_agree_when_the_dimensions_are_too_large_to_broadcast(spark, sf001, monkeypatch):
    from collections import Counter

    broadcast = {name: Counter(job(spark, sf001).collect()) for name, job in (
        ("merchant", conversions.run_merchant_revenue_report),
        ("category", conversions.run_category_campaign_report))}
    monkeypatch.setattr(conversions, "DEFAULT_BROADCAST_ROWS", 0)
    merchant = conversions.run_merchant_revenue_report(spark, sf001)
    category = conversions.run_category_campaign_report(spark, sf001)
    assert "partial_sum" in plan_of(merchant)
    assert Counter(merchant.collect()) == broadcast["merchant"]
    assert Counter(category.collect()) == broadcast["category"]


def test_the_cube_multiplies_sums_by_its_groupings_and_not_the_rows_of_each_user(spark, sf001):
    expands = [line for line in plan_of(cube.run_conversion_cube(spark, sf001)).splitlines() if "Expand " in line]
    assert len(expands) == 1 and "user_id" not in expands[0]
