"""Approximate jobs stay within their stated error against exact counts over the test tables."""

import math

from pyspark.sql import functions as F

from starlens.functions.text import clean_words, raw_tokens
from starlens.plans import conversions, text
from starlens.tables import read_table


def test_frequent_tokens_keep_the_count_guarantee(spark, sf001):
    lines = read_table(spark, sf001, "text_lines")
    eps = 0.001
    approx = {r.word: r.estimated_count for r in text.approx_top_k_words(lines, eps).collect()}
    exact_df = lines.select(F.explode(raw_tokens("line")).alias("word")).groupBy("word").count()
    exact = {r.word: r["count"] for r in exact_df.collect()}
    n = sum(exact.values())
    assert len(approx) <= 1 / eps
    for word, count in exact.items():
        if count > eps * n:
            assert word in approx
    for word, estimate in approx.items():
        assert exact[word] - eps * n <= estimate <= exact[word]


def test_distinct_word_estimates_are_close(spark, sf001):
    lines = read_table(spark, sf001, "text_lines")
    approx = {r.file_name: r.distinct_words for r in text.approx_distinct_words(lines).collect()}
    words = lines.select("file_name", F.explode(clean_words("line")).alias("w"))
    exact = {r.file_name: r.n for r in words.groupBy("file_name").agg(F.count_distinct("w").alias("n")).collect()}
    exact[None] = words.select("w").distinct().count()
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= (0.05 if n >= 1000 else 0.10) * n


def test_distinct_user_estimates_are_close(spark, sf001):
    facts, users = read_table(spark, sf001, "conversion_facts"), read_table(spark, sf001, "user_dim")
    exact = {(r.country, r.cohort_month): r.distinct_users
             for r in conversions.cohort_country_report(facts, users).collect()}
    for r in conversions.approx_distinct_users_by_cohort(facts, users).collect():
        n = exact[(r.country, r.cohort_month)]
        assert abs(r.approx_users - n) <= max(0.05 * n if n >= 1000 else 0.10 * n, 2 if n < 1000 else 0)


def test_quantiles_are_within_one_percent_in_rank(spark, sf001):
    facts = read_table(spark, sf001, "conversion_facts")
    got = {r.merchant_id: r for r in conversions.approx_revenue_quantiles_by_merchant(facts).collect()}
    values = (facts.where((F.upper(F.trim("event_type_id")) == "PURCHASE") & (F.col("conversion_value") > 0))
              .groupBy("merchant_id").agg(F.sort_array(F.collect_list("conversion_value")).alias("v")).collect())
    for row in values:
        v, n = row.v, len(row.v)
        assert got[row.merchant_id].purchases == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = getattr(got[row.merchant_id], name)
            ranks = [i + 1 for i, x in enumerate(v) if x == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
