"""Reports over the ad-conversion star schema.

The fact table ``conversion_facts`` holds one row per delivered event, redeliveries
included. The dimensions ``merchant_dim``, ``category_dim`` and ``campaign_dim`` are
fixed in size, so their narrow projections are broadcast after a bounded size
check; ``user_dim`` grows with the data, so its join is left to Spark's planner
(sort-merge with skew splitting, or a run-time broadcast when it is small).

Joins have bag semantics: a key repeated in a dimension multiplies its facts and
null keys never match. Sums skip nulls and are null for an all-null group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.columns import (MICROS_PER_DAY, MICROS_PER_HOUR, date_from_key, lag_micros,
                                        month_index, month_of_key, normalized_event_type, ratio)
from starlens.operators.cooccurrence import item_pair_counts
from starlens.operators.dedupe import latest_per_key
from starlens.operators.joins import DEFAULT_BROADCAST_ROWS, has_at_most, join_dimension
from starlens.operators.joins import join_many_to_many as bag_join
from starlens.operators.topk import top_k
from starlens.tables import read_table

# Type of a sum of money amounts (what Spark gives for a sum of decimal(18,2)); sums of
# partial sums are cast back to it.
MONEY_SUM = "decimal(28,2)"

# Default date bounds of the merchant report (first week of December 2025).
MERCHANT_REPORT_LO = 20251201
MERCHANT_REPORT_HI = 20251207


def filter_date_range(df: DataFrame, lo: int | None = None, hi: int | None = None,
                      column: str = "date_id") -> DataFrame:
    """Rows with ``lo <= column <= hi``; an absent bound is unbounded."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(column) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(column) <= F.lit(hi))
    return df if lo is None and hi is None else df.where(cond)


# --------------------------------------------------------------------------- joins


def join_conversion_merchant(facts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Merchant name and country for every fact row, with its date and value."""
    dim = merchants.select("merchant_id", "merchant_name", "country")
    joined = join_dimension(facts.select("merchant_id", "date_id", "conversion_value"), dim, "merchant_id")
    return joined.select("merchant_name", "country", "date_id", "conversion_value")


def join_conversion_category(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Category name for every fact row, keeping the campaign key for the next leg."""
    dim = categories.select("category_id", "category_name")
    joined = join_dimension(facts.select("category_id", "campaign_id", "conversion_value"), dim, "category_id")
    return joined.select("category_name", "campaign_id", "conversion_value")


def join_conversion_category_campaign(first_leg: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Second leg of the star join: campaign names for the category-tagged rows."""
    dim = campaigns.select("campaign_id", "campaign_name")
    joined = join_dimension(first_leg, dim, "campaign_id")
    return joined.select("category_name", "campaign_name", "conversion_value")


def join_conversion_user(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Cohort month and country of each converting user, with the user id and value."""
    dim = users.select("user_id", "cohort_month", "country")
    joined = facts.select("user_id", "conversion_value").join(dim, "user_id")
    return joined.select("user_id", "cohort_month", "country", "conversion_value")


def join_conversions_campaigns(facts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Bag join of facts with campaign rows whose key may repeat on both sides."""
    joined = bag_join(facts.select("conversion_id", "campaign_id", "conversion_value"),
                      campaigns.select("campaign_id", "campaign_name", "budget"), "campaign_id")
    return joined.select("conversion_id", "campaign_id", "conversion_value", "campaign_name", "budget")


# ------------------------------------------------------------------------- reports


def revenue_by_merchant_name(merchant_rows: DataFrame, lo: int | None = None,
                             hi: int | None = None) -> DataFrame:
    """Sum of value per merchant name and country over merchant-joined rows in a date range."""
    rows = filter_date_range(merchant_rows, lo, hi)
    return rows.groupBy("merchant_name", "country").agg(F.sum("conversion_value").alias("total_revenue"))


def merchant_revenue_report(facts: DataFrame, merchants: DataFrame, lo: int | None = MERCHANT_REPORT_LO,
                            hi: int | None = MERCHANT_REPORT_HI) -> DataFrame:
    """Revenue per merchant name and country for facts dated in ``[lo, hi]``.

    Merchants sharing a name and country merge into one row. The date filter is
    applied to the facts first, so it reaches the Parquet scan. When the merchant
    projection passes the size check it is broadcast and the facts are joined on the
    map side and summed once (partially, before the only shuffle); otherwise the
    facts are first summed per merchant id, so the shuffled join sees one row per
    merchant. Either way each matching dimension row takes the id's whole sum.
    """
    in_range = filter_date_range(facts, lo, hi).select("merchant_id", "conversion_value")
    dim = merchants.select("merchant_id", "merchant_name", "country")
    if has_at_most(dim, DEFAULT_BROADCAST_ROWS):
        rows = in_range.join(F.broadcast(dim), "merchant_id")
        return rows.groupBy("merchant_name", "country").agg(F.sum("conversion_value").alias("total_revenue"))
    per_id = in_range.groupBy("merchant_id").agg(F.sum("conversion_value").alias("revenue"))
    joined = per_id.join(dim, "merchant_id")
    return joined.groupBy("merchant_name", "country").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"))


def category_campaign_report(facts: DataFrame, categories: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Revenue and joined-row count per category name and campaign name.

    With both dimension projections under the size bound, the facts meet them in two
    map-side broadcast joins and are summed once. Otherwise the facts are first
    reduced to one row per (category id, campaign id) with their sum and row count,
    and the joins run on those few rows. A campaign id exported twice multiplies its
    sums and counts, as the row-level bag join does.
    """
    cats = categories.select("category_id", "category_name")
    camps = campaigns.select("campaign_id", "campaign_name")
    if has_at_most(cats, DEFAULT_BROADCAST_ROWS) and has_at_most(camps, DEFAULT_BROADCAST_ROWS):
        rows = (facts.select("category_id", "campaign_id", "conversion_value")
                .join(F.broadcast(cats), "category_id").join(F.broadcast(camps), "campaign_id"))
        return rows.groupBy("category_name", "campaign_name").agg(
            F.sum("conversion_value").alias("total_revenue"), F.count(F.lit(1)).alias("conversion_count"))
    per_ids = facts.groupBy("category_id", "campaign_id").agg(
        F.sum("conversion_value").alias("revenue"), F.count(F.lit(1)).alias("rows"))
    joined = per_ids.join(cats, "category_id").join(camps, "campaign_id")
    return joined.groupBy("category_name", "campaign_name").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("rows").cast("long").alias("conversion_count"))


def _per_user(facts: DataFrame) -> DataFrame:
    """One row per non-null user id with the sum of its values (partial aggregation before the shuffle)."""
    return (facts.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.sum("conversion_value").alias("revenue")))


def cohort_country_report(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct converting users and their revenue per user country and cohort month.

    Facts are summed per user before the join, so the join and the distinct count
    handle one row per user instead of one per event; a user exported twice still
    contributes once per dimension row.
    """
    dim = users.select("user_id", "cohort_month", "country")
    joined = _per_user(facts).join(dim, "user_id")
    return joined.groupBy("country", "cohort_month").agg(
        F.count_distinct("user_id").alias("distinct_users"),
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"))


def approx_distinct_users_by_cohort(facts: DataFrame, users: DataFrame, lg_k: int = 14) -> DataFrame:
    """Cohort report with an HLL sketch estimate of distinct users.

    Each group keeps a DataSketches HLL sketch of ``2**lg_k`` buckets (relative
    standard error about ``1.04 / sqrt(2**lg_k)``, 0.8% by default; small groups are
    counted exactly). Sketches merge across partitions, so memory per group stays
    fixed however many users a group holds.
    """
    dim = users.select("user_id", "cohort_month", "country")
    joined = _per_user(facts).join(dim, "user_id")
    return joined.groupBy("country", "cohort_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("long").alias("approx_users"),
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"))


def top_merchants_by_revenue(facts: DataFrame, merchants: DataFrame, lo: int | None = 20250101,
                             hi: int | None = 20251231, k: int = 20) -> DataFrame:
    """The ``k`` merchants with the highest revenue in ``[lo, hi]``, ranked."""
    dim = merchants.select("merchant_id", "merchant_name", "country")
    per_merchant = (filter_date_range(facts, lo, hi).groupBy("merchant_id")
                    .agg(F.sum("conversion_value").alias("revenue"))
                    .where(F.col("revenue").isNotNull()))
    known = join_dimension(per_merchant, dim, "merchant_id")
    ranked = top_k(known, [F.desc("revenue"), F.asc("merchant_id")], k)
    return ranked.select(F.col("rank").cast("int"), "merchant_id", "merchant_name", "country", "revenue")


def revenue_by_country_month(facts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Monthly revenue, rows and distinct merchants per merchant country.

    Facts are summed per (merchant, month) first; the join and the distinct count
    then see one row per merchant and month.
    """
    per = (facts.withColumn("month", month_of_key("date_id")).groupBy("merchant_id", "month")
           .agg(F.sum("conversion_value").alias("revenue"), F.count(F.lit(1)).alias("rows")))
    rows = join_dimension(per, merchants.select("merchant_id", "country"), "merchant_id")
    return rows.groupBy("country", "month").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
        F.sum("rows").cast("long").alias("conversions"),
        F.count_distinct("merchant_id").alias("merchants"))


FUNNEL_STEPS = ("PAGE_VISIT", "ADD_TO_CART", "CHECKOUT", "PURCHASE")


def campaign_funnel(facts: DataFrame) -> DataFrame:
    """Distinct users per campaign reaching each funnel step, and the visit-to-purchase rate.

    Facts are first reduced to distinct (campaign, user, step) triples, so a
    campaign's users are counted with four conditional counts over small rows.
    """
    step = normalized_event_type("event_type_id")
    triples = (facts.select("campaign_id", "user_id", step.alias("step"))
               .where(F.col("campaign_id").isNotNull() & F.col("user_id").isNotNull()
                      & F.col("step").isin(*FUNNEL_STEPS))
               .distinct())
    counts = triples.groupBy("campaign_id").agg(
        F.count(F.when(F.col("step") == "PAGE_VISIT", 1)).alias("visitors"),
        F.count(F.when(F.col("step") == "ADD_TO_CART", 1)).alias("carters"),
        F.count(F.when(F.col("step") == "CHECKOUT", 1)).alias("checkouts"),
        F.count(F.when(F.col("step") == "PURCHASE", 1)).alias("purchasers"))
    return counts.withColumn("purchase_rate", ratio(F.col("purchasers"), F.col("visitors")))


def campaign_budget_pacing(facts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Revenue of each campaign row inside its active dates, against its budget.

    Facts are summed per campaign and day first (a few rows per campaign-day), and
    only those daily sums meet the campaign rows and their date windows.
    """
    daily = (facts.groupBy("campaign_id", "date_id")
             .agg(F.sum("conversion_value").alias("day_revenue"))
             .withColumn("day", date_from_key("date_id")))
    dim_cols = campaigns.columns
    days = daily.select(F.col("campaign_id").alias("__cid"), "day", "day_revenue")
    in_window = ((F.col("campaign_id") == F.col("__cid")) & (F.col("day") >= F.col("start_date"))
                 & (F.col("end_date").isNull() | (F.col("day") <= F.col("end_date"))))
    joined = campaigns.join(days, in_window, "left")
    per_row = joined.groupBy(*dim_cols).agg(
        F.coalesce(F.sum("day_revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue_in_window"))
    return per_row.select("campaign_id", "status", "budget", "revenue_in_window",
                          ratio(F.col("revenue_in_window"), F.col("budget")).alias("budget_share"))


def user_cohorts(users: DataFrame) -> DataFrame:
    """One row per user: the ``yyyy-MM`` of their earliest signup date."""
    return (users.groupBy("user_id").agg(F.min("signup_date").alias("signup_date"))
            .select("user_id", F.date_format("signup_date", "yyyy-MM").alias("cohort_month"),
                    month_index(F.col("signup_date")).alias("__cohort_index")))


def cohort_monthly_activity(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Retention grid: distinct active users per signup cohort and month offset.

    Facts are reduced to distinct (user, month) pairs before they meet the
    one-row-per-user cohort table, so each pair is counted once.
    """
    cohorts = user_cohorts(users)
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (facts.where(F.col("user_id").isNotNull())
              .select("user_id", month_index(date_from_key("date_id")).alias("__month")).distinct())
    activity = (active.join(cohorts, "user_id")
                .withColumn("month_offset", (F.col("__month") - F.col("__cohort_index")).cast("int"))
                .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_users")))
    return activity.join(sizes, "cohort_month").select("cohort_month", "month_offset", "active_users",
                                                        "cohort_size")


def user_first_conversion(facts: DataFrame) -> DataFrame:
    """Each user's first purchase (earliest event, then smallest id, then latest arrival)."""
    purchases = facts.where((normalized_event_type("event_type_id") == "PURCHASE") & F.col("user_id").isNotNull())
    first = F.min(F.struct(F.col("event_ts"), F.col("conversion_id"), (-F.unix_micros("ingest_ts")).alias("neg"),
                           F.col("merchant_id"), F.col("conversion_value")))
    per_user = purchases.groupBy("user_id").agg(first.alias("f"),
                                                F.count_distinct("conversion_id").alias("purchase_count"))
    return per_user.select("user_id", F.col("f.event_ts").alias("first_purchase_ts"),
                           F.col("f.merchant_id").alias("merchant_id"),
                           F.col("f.conversion_value").alias("conversion_value"), "purchase_count")


def event_type_profile(facts: DataFrame) -> DataFrame:
    """Rows, raw spellings and value per normalised event type."""
    return (facts.withColumn("event_type", normalized_event_type("event_type_id"))
            .groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("event_type_id").alias("raw_variants"),
                 F.sum("conversion_value").alias("total_value")))


def late_arrivals_by_merchant_day(facts: DataFrame) -> DataFrame:
    """Rows arriving more than a day after the event, per merchant and event day."""
    lag = lag_micros("ingest_ts", "event_ts")
    late = facts.where(lag > F.lit(MICROS_PER_DAY)).withColumn("__lag", lag)
    return late.groupBy("merchant_id", "date_id").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.sum("conversion_value").alias("late_revenue"),
        F.floor(F.max("__lag") / F.lit(MICROS_PER_HOUR)).cast("long").alias("max_lag_hours"))


def conversions_outside_campaign_window(facts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Fact rows credited to a campaign on a day outside one of its rows' active dates."""
    dim = campaigns.select("campaign_id", "start_date", "end_date")
    joined = join_dimension(facts.select("conversion_id", "campaign_id", "date_id", "conversion_value"),
                            dim, "campaign_id")
    day = date_from_key("date_id")
    outside = (day < F.col("start_date")) | (F.col("end_date").isNotNull() & (day > F.col("end_date")))
    return joined.where(outside).select("conversion_id", "campaign_id", "date_id", "start_date", "end_date",
                                        "conversion_value")


def merchant_namesakes(merchants: DataFrame) -> DataFrame:
    """Merchant names shared by several merchant ids in one country.

    The merchant dimension is fixed in size, so the id list of a group is bounded.
    """
    return (merchants.groupBy("merchant_name", "country")
            .agg(F.count_distinct("merchant_id").alias("merchant_ids"),
                 F.sort_array(F.collect_set("merchant_id")).alias("id_list"))
            .where(F.col("merchant_ids") > 1))


def merchant_shared_users(facts: DataFrame, min_shared: int = 5) -> DataFrame:
    """Merchant pairs whose conversions share at least ``min_shared`` distinct users, with Jaccard.

    Shared-user counts come from blocked matrix products over the user-merchant
    incidence (see :mod:`starlens.operators.cooccurrence`); the union size is
    ``users(a) + users(b) - shared``.
    """
    incidence = facts.select("user_id", "merchant_id").where(F.col("user_id").isNotNull())
    shared = item_pair_counts(incidence, "user_id", "merchant_id").where(F.col("shared") >= min_shared)
    sizes = incidence.distinct().groupBy("merchant_id").agg(F.count(F.lit(1)).alias("users"))
    a = sizes.select(F.col("merchant_id").alias("item_a"), F.col("users").alias("users_a"))
    b = sizes.select(F.col("merchant_id").alias("item_b"), F.col("users").alias("users_b"))
    joined = shared.join(a, "item_a").join(b, "item_b")
    union = F.col("users_a") + F.col("users_b") - F.col("shared")
    return joined.select(F.col("item_a").alias("merchant_a"), F.col("item_b").alias("merchant_b"),
                         F.col("shared").cast("long").alias("shared_users"),
                         (F.col("shared") / union).cast("double").alias("jaccard"))


# ------------------------------------------------------------- deduplicated facts


def dedupe_conversion_facts(facts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current state of each conversion: the latest arrival (greatest ``ingest_ts``) per id.

    ``columns`` narrows the result (and the shuffle) to what a caller needs; the id
    and ``ingest_ts`` are always kept.
    """
    if columns is not None:
        keep = ["conversion_id"] + [c for c in facts.columns if c in columns and c not in ("conversion_id",
                                                                                          "ingest_ts")]
        facts = facts.select(*keep, "ingest_ts")
    return latest_per_key(facts, "conversion_id", "ingest_ts")


def daily_merchant_revenue(facts: DataFrame) -> DataFrame:
    """Revenue, rows and distinct users per merchant and day over deduplicated facts."""
    current = dedupe_conversion_facts(facts, ["merchant_id", "date_id", "conversion_value", "user_id"])
    return current.groupBy("merchant_id", "date_id").agg(
        F.sum("conversion_value").alias("revenue"),
        F.count(F.lit(1)).alias("conversions"),
        F.count_distinct("user_id").alias("distinct_users"))


# -------------------------------------------------------------- approximate stats


def approx_revenue_quantiles_by_merchant(facts: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p90 and p99 of positive purchase values per merchant.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a hot
    merchant is summarised on every partition before the shuffle. Its rank error is
    at most ``n / accuracy``.
    """
    purchases = facts.where((normalized_event_type("event_type_id") == "PURCHASE")
                            & F.col("conversion_value").isNotNull() & (F.col("conversion_value") > 0))
    q = F.percentile_approx("conversion_value", [0.5, 0.9, 0.99], accuracy)
    per = purchases.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("purchases"), q.alias("q"))
    return per.select("merchant_id", "purchases",
                      F.col("q")[0].cast("decimal(18,2)").alias("p50"),
                      F.col("q")[1].cast("decimal(18,2)").alias("p90"),
                      F.col("q")[2].cast("decimal(18,2)").alias("p99"))


# ------------------------------------------------------------ table-reading jobs


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def run_join_conversion_merchant(spark: SparkSession, base: str) -> DataFrame:
    return join_conversion_merchant(_t(spark, base, "conversion_facts"), _t(spark, base, "merchant_dim"))


def run_join_conversion_category(spark: SparkSession, base: str) -> DataFrame:
    return join_conversion_category(_t(spark, base, "conversion_facts"), _t(spark, base, "category_dim"))


def run_join_conversion_category_campaign(spark: SparkSession, base: str) -> DataFrame:
    first = run_join_conversion_category(spark, base)
    return join_conversion_category_campaign(first, _t(spark, base, "campaign_dim"))


def run_join_conversion_user(spark: SparkSession, base: str) -> DataFrame:
    return join_conversion_user(_t(spark, base, "conversion_facts"), _t(spark, base, "user_dim"))


def run_join_many_to_many(spark: SparkSession, base: str) -> DataFrame:
    return join_conversions_campaigns(_t(spark, base, "conversion_facts"), _t(spark, base, "campaign_dim"))


FILTER_LO = 20250101
FILTER_HI = 20250331


def run_filter_date_range(spark: SparkSession, base: str) -> DataFrame:
    facts = _t(spark, base, "conversion_facts").select(
        "conversion_id", "date_id", "user_id", "campaign_id", "merchant_id", "category_id", "event_type_id",
        "conversion_value", "ingest_ts")
    return filter_date_range(facts, FILTER_LO, FILTER_HI)


def run_merchant_revenue_report(spark: SparkSession, base: str) -> DataFrame:
    return merchant_revenue_report(_t(spark, base, "conversion_facts"), _t(spark, base, "merchant_dim"))


def run_category_campaign_report(spark: SparkSession, base: str) -> DataFrame:
    return category_campaign_report(_t(spark, base, "conversion_facts"), _t(spark, base, "category_dim"),
                                    _t(spark, base, "campaign_dim"))


def run_cohort_country_report(spark: SparkSession, base: str) -> DataFrame:
    return cohort_country_report(_t(spark, base, "conversion_facts"), _t(spark, base, "user_dim"))


def run_approx_distinct_users_by_cohort(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_users_by_cohort(_t(spark, base, "conversion_facts"), _t(spark, base, "user_dim"))


def run_top_merchants_by_revenue(spark: SparkSession, base: str) -> DataFrame:
    return top_merchants_by_revenue(_t(spark, base, "conversion_facts"), _t(spark, base, "merchant_dim"))


def run_revenue_by_country_month(spark: SparkSession, base: str) -> DataFrame:
    return revenue_by_country_month(_t(spark, base, "conversion_facts"), _t(spark, base, "merchant_dim"))


def run_campaign_funnel(spark: SparkSession, base: str) -> DataFrame:
    return campaign_funnel(_t(spark, base, "conversion_facts"))


def run_campaign_budget_pacing(spark: SparkSession, base: str) -> DataFrame:
    return campaign_budget_pacing(_t(spark, base, "conversion_facts"), _t(spark, base, "campaign_dim"))


def run_cohort_monthly_activity(spark: SparkSession, base: str) -> DataFrame:
    return cohort_monthly_activity(_t(spark, base, "conversion_facts"), _t(spark, base, "user_dim"))


def run_user_first_conversion(spark: SparkSession, base: str) -> DataFrame:
    return user_first_conversion(_t(spark, base, "conversion_facts"))


def run_event_type_profile(spark: SparkSession, base: str) -> DataFrame:
    return event_type_profile(_t(spark, base, "conversion_facts"))


def run_late_arrivals_by_merchant_day(spark: SparkSession, base: str) -> DataFrame:
    return late_arrivals_by_merchant_day(_t(spark, base, "conversion_facts"))


def run_conversions_outside_campaign_window(spark: SparkSession, base: str) -> DataFrame:
    return conversions_outside_campaign_window(_t(spark, base, "conversion_facts"), _t(spark, base, "campaign_dim"))


def run_merchant_namesakes(spark: SparkSession, base: str) -> DataFrame:
    return merchant_namesakes(_t(spark, base, "merchant_dim"))


def run_merchant_shared_users(spark: SparkSession, base: str) -> DataFrame:
    return merchant_shared_users(_t(spark, base, "conversion_facts"))


def run_dedupe_conversion_facts(spark: SparkSession, base: str) -> DataFrame:
    return dedupe_conversion_facts(_t(spark, base, "conversion_facts"))


def run_daily_merchant_revenue(spark: SparkSession, base: str) -> DataFrame:
    return daily_merchant_revenue(_t(spark, base, "conversion_facts"))


def run_approx_revenue_quantiles_by_merchant(spark: SparkSession, base: str) -> DataFrame:
    return approx_revenue_quantiles_by_merchant(_t(spark, base, "conversion_facts"))


# ----------------------------------------------- expected results as DuckDB SQL
# Each constant states a job's result over the tables registered as views under
# their own names; the tests compare the Spark job with it.

JOIN_CONVERSION_MERCHANT_SQL = """
SELECT m.merchant_name, m.country, f.date_id, f.conversion_value
FROM conversion_facts f JOIN merchant_dim m ON f.merchant_id = m.merchant_id
"""

JOIN_CONVERSION_CATEGORY_SQL = """
SELECT c.category_name, f.campaign_id, f.conversion_value
FROM conversion_facts f JOIN category_dim c ON f.category_id = c.category_id
"""

JOIN_CONVERSION_CATEGORY_CAMPAIGN_SQL = """
SELECT c.category_name, k.campaign_name, f.conversion_value
FROM conversion_facts f JOIN category_dim c ON f.category_id = c.category_id
JOIN campaign_dim k ON f.campaign_id = k.campaign_id
"""

JOIN_CONVERSION_USER_SQL = """
SELECT u.user_id, u.cohort_month, u.country, f.conversion_value
FROM conversion_facts f JOIN user_dim u ON f.user_id = u.user_id
"""

JOIN_MANY_TO_MANY_SQL = """
SELECT f.conversion_id, f.campaign_id, f.conversion_value, k.campaign_name, k.budget
FROM conversion_facts f JOIN campaign_dim k ON f.campaign_id = k.campaign_id
"""

FILTER_DATE_RANGE_SQL = """
SELECT conversion_id, date_id, user_id, campaign_id, merchant_id, category_id, event_type_id,
       conversion_value, ingest_ts
FROM conversion_facts WHERE date_id BETWEEN 20250101 AND 20250331
"""

MERCHANT_REVENUE_REPORT_SQL = """
SELECT m.merchant_name, m.country, sum(f.conversion_value) AS total_revenue
FROM conversion_facts f JOIN merchant_dim m ON f.merchant_id = m.merchant_id
WHERE f.date_id BETWEEN 20251201 AND 20251207
GROUP BY m.merchant_name, m.country
"""

CATEGORY_CAMPAIGN_REPORT_SQL = """
SELECT c.category_name, k.campaign_name, sum(f.conversion_value) AS total_revenue,
       count(*) AS conversion_count
FROM conversion_facts f JOIN category_dim c ON f.category_id = c.category_id
JOIN campaign_dim k ON f.campaign_id = k.campaign_id
GROUP BY c.category_name, k.campaign_name
"""

COHORT_COUNTRY_REPORT_SQL = """
SELECT u.country, u.cohort_month, count(DISTINCT u.user_id) AS distinct_users,
       sum(f.conversion_value) AS total_revenue
FROM conversion_facts f JOIN user_dim u ON f.user_id = u.user_id
GROUP BY u.country, u.cohort_month
"""

TOP_MERCHANTS_BY_REVENUE_SQL = """
WITH r AS (
  SELECT f.merchant_id, sum(f.conversion_value) AS revenue
  FROM conversion_facts f
  WHERE f.date_id BETWEEN 20250101 AND 20251231
    AND EXISTS (SELECT 1 FROM merchant_dim m WHERE m.merchant_id = f.merchant_id)
  GROUP BY f.merchant_id HAVING sum(f.conversion_value) IS NOT NULL),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY r.revenue DESC, r.merchant_id) AS INTEGER) AS rank,
         r.merchant_id, m.merchant_name, m.country, r.revenue
  FROM r JOIN merchant_dim m ON m.merchant_id = r.merchant_id)
SELECT * FROM ranked WHERE rank <= 20
"""

REVENUE_BY_COUNTRY_MONTH_SQL = """
SELECT m.country, substr(CAST(f.date_id AS VARCHAR), 1, 4) || '-' || substr(CAST(f.date_id AS VARCHAR), 5, 2) AS month,
       sum(f.conversion_value) AS revenue, count(*) AS conversions, count(DISTINCT f.merchant_id) AS merchants
FROM conversion_facts f JOIN merchant_dim m ON f.merchant_id = m.merchant_id
GROUP BY 1, 2
"""

CAMPAIGN_FUNNEL_SQL = """
WITH t AS (
  SELECT DISTINCT campaign_id, user_id, upper(trim(event_type_id)) AS step FROM conversion_facts
  WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL
    AND upper(trim(event_type_id)) IN ('PAGE_VISIT', 'ADD_TO_CART', 'CHECKOUT', 'PURCHASE')),
c AS (
  SELECT campaign_id,
         count(*) FILTER (WHERE step = 'PAGE_VISIT') AS visitors,
         count(*) FILTER (WHERE step = 'ADD_TO_CART') AS carters,
         count(*) FILTER (WHERE step = 'CHECKOUT') AS checkouts,
         count(*) FILTER (WHERE step = 'PURCHASE') AS purchasers
  FROM t GROUP BY campaign_id)
SELECT *, CASE WHEN visitors = 0 THEN NULL ELSE CAST(purchasers AS DOUBLE) / visitors END AS purchase_rate FROM c
"""

CAMPAIGN_BUDGET_PACING_SQL = """
SELECT c.campaign_id, c.status, c.budget,
       CAST(coalesce(sum(f.conversion_value), 0) AS DECIMAL(28, 2)) AS revenue_in_window,
       CASE WHEN c.budget = 0 THEN NULL
            ELSE CAST(coalesce(sum(f.conversion_value), 0) AS DOUBLE) / CAST(c.budget AS DOUBLE) END AS budget_share
FROM campaign_dim c LEFT JOIN conversion_facts f
  ON f.campaign_id = c.campaign_id
 AND strptime(CAST(f.date_id AS VARCHAR), '%Y%m%d')::DATE >= c.start_date
 AND (c.end_date IS NULL OR strptime(CAST(f.date_id AS VARCHAR), '%Y%m%d')::DATE <= c.end_date)
GROUP BY c.campaign_id, c.advertiser_id, c.campaign_name, c.objective, c.start_date, c.end_date, c.budget,
         c.bid_strategy, c.targeting_summary, c.status, c.placement_type
"""

COHORT_MONTHLY_ACTIVITY_SQL = """
WITH u AS (SELECT user_id, min(signup_date) AS s FROM user_dim GROUP BY user_id),
c AS (SELECT user_id, strftime(s, '%Y-%m') AS cohort_month, year(s) * 12 + month(s) AS ci FROM u),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
f AS (SELECT user_id, strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE AS d FROM conversion_facts),
a AS (SELECT c.cohort_month, CAST(year(f.d) * 12 + month(f.d) - c.ci AS INTEGER) AS month_offset,
             count(DISTINCT f.user_id) AS active_users
      FROM f JOIN c ON f.user_id = c.user_id GROUP BY 1, 2)
SELECT a.cohort_month, a.month_offset, a.active_users, sizes.cohort_size
FROM a JOIN sizes ON a.cohort_month = sizes.cohort_month
"""

USER_FIRST_CONVERSION_SQL = """
WITH p AS (SELECT * FROM conversion_facts
           WHERE upper(trim(event_type_id)) = 'PURCHASE' AND user_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_ts, conversion_id, ingest_ts DESC,
                                   merchant_id, conversion_value) AS rn FROM p),
n AS (SELECT user_id, count(DISTINCT conversion_id) AS purchase_count FROM p GROUP BY user_id)
SELECT r.user_id, r.event_ts AS first_purchase_ts, r.merchant_id, r.conversion_value, n.purchase_count
FROM r JOIN n ON r.user_id = n.user_id WHERE r.rn = 1
"""

EVENT_TYPE_PROFILE_SQL = """
SELECT upper(trim(event_type_id)) AS event_type, count(*) AS row_count,
       count(DISTINCT event_type_id) AS raw_variants, sum(conversion_value) AS total_value
FROM conversion_facts GROUP BY 1
"""

LATE_ARRIVALS_BY_MERCHANT_DAY_SQL = """
SELECT merchant_id, date_id, count(*) AS late_rows, sum(conversion_value) AS late_revenue,
       CAST(floor(max(epoch_us(ingest_ts) - epoch_us(event_ts)) / 3600000000) AS BIGINT) AS max_lag_hours
FROM conversion_facts
WHERE epoch_us(ingest_ts) - epoch_us(event_ts) > 86400000000
GROUP BY merchant_id, date_id
"""

CONVERSIONS_OUTSIDE_CAMPAIGN_WINDOW_SQL = """
SELECT f.conversion_id, f.campaign_id, f.date_id, k.start_date, k.end_date, f.conversion_value
FROM conversion_facts f JOIN campaign_dim k ON f.campaign_id = k.campaign_id
WHERE strptime(CAST(f.date_id AS VARCHAR), '%Y%m%d')::DATE < k.start_date
   OR (k.end_date IS NOT NULL AND strptime(CAST(f.date_id AS VARCHAR), '%Y%m%d')::DATE > k.end_date)
"""

MERCHANT_NAMESAKES_SQL = """
SELECT merchant_name, country, count(DISTINCT merchant_id) AS merchant_ids,
       list(DISTINCT merchant_id ORDER BY merchant_id) AS id_list
FROM merchant_dim GROUP BY merchant_name, country HAVING count(DISTINCT merchant_id) > 1
"""

MERCHANT_SHARED_USERS_SQL = """
WITH p AS (SELECT DISTINCT merchant_id, user_id FROM conversion_facts WHERE user_id IS NOT NULL),
n AS (SELECT merchant_id, count(*) AS users FROM p GROUP BY merchant_id),
s AS (SELECT a.merchant_id AS merchant_a, b.merchant_id AS merchant_b, count(*) AS shared_users
      FROM p a JOIN p b ON a.user_id = b.user_id AND a.merchant_id < b.merchant_id
      GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT s.merchant_a, s.merchant_b, s.shared_users,
       CAST(s.shared_users AS DOUBLE) / (na.users + nb.users - s.shared_users) AS jaccard
FROM s JOIN n na ON na.merchant_id = s.merchant_a JOIN n nb ON nb.merchant_id = s.merchant_b
"""

DEDUPE_CONVERSION_FACTS_SQL = """
SELECT conversion_id, time_id, date_id, user_id, pin_id, campaign_id, merchant_id, category_id, event_type_id,
       conversion_value, conversion_count, event_ts, ingest_ts
FROM (SELECT *, row_number() OVER (
        PARTITION BY conversion_id
        ORDER BY ingest_ts DESC, time_id DESC NULLS LAST, date_id DESC NULLS LAST, user_id DESC NULLS LAST,
                 pin_id DESC NULLS LAST, campaign_id DESC NULLS LAST, merchant_id DESC NULLS LAST,
                 category_id DESC NULLS LAST, event_type_id DESC NULLS LAST, conversion_value DESC NULLS LAST,
                 conversion_count DESC NULLS LAST, event_ts DESC NULLS LAST) AS rn
      FROM conversion_facts)
WHERE rn = 1
"""

DAILY_MERCHANT_REVENUE_SQL = """
WITH d AS (""" + DEDUPE_CONVERSION_FACTS_SQL + """)
SELECT merchant_id, date_id, sum(conversion_value) AS revenue, count(*) AS conversions,
       count(DISTINCT user_id) AS distinct_users
FROM d GROUP BY merchant_id, date_id
"""
