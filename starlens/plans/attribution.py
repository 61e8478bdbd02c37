"""Which campaigns lead to purchases: booked campaigns next to those the users visited last.

A purchase is matched with the latest visit before it without ordering a user's whole history in one
task: events are ordered within one day of one user, and a table with one row per user and active day
carries the latest visit on to later days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.columns import normalized_event_type
from starlens.plans.conversions import DEDUPE_CONVERSION_FACTS_SQL, MONEY_SUM, dedupe_conversion_facts
from starlens.tables import read_table


def last_touches(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """``purchases`` with ``last_touch``, the ``campaign_id`` of the same user's latest visit up to that moment.

    Both have ``user_id``, ``event_ts`` and ``campaign_id``. Of visits at the same time the smallest campaign
    counts; visits without a user or campaign don't. A purchase without such a visit has a null ``last_touch``.
    """
    day = F.to_date("event_ts")
    known = visits.where("user_id is not null and campaign_id is not null").select(
        "user_id", "event_ts", F.col("campaign_id").alias("_visited"), F.lit(False).alias("_bought"))
    events = known.unionByName(purchases.withColumn("_bought", F.lit(True)), allowMissingColumns=True).withColumn("_day", day)
    without_user = events.where("user_id is null").withColumn("last_touch", F.lit(None).cast("bigint"))
    # Visits come before purchases of the same time, and the smallest campaign last among them.
    in_day = (Window.partitionBy("user_id", "_day").orderBy("event_ts", "_bought", F.desc("_visited"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    touched = events.where("user_id is not null").withColumn("_today", F.last("_visited", ignorenulls=True).over(in_day))
    days = events.where("user_id is not null").groupBy("user_id", "_day").agg(
        F.max(F.when(~F.col("_bought"), F.struct("event_ts", (-F.col("_visited")).alias("least")))).alias("_latest"))
    earlier = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("user_id", "_day", (-F.last("_latest", ignorenulls=True).over(earlier)["least"]).alias("_before"))
    matched = (touched.where("_bought").join(before, ["user_id", "_day"])
               .withColumn("last_touch", F.coalesce("_today", "_before")))
    columns = [*purchases.columns, "last_touch"]
    return matched.select(columns).unionByName(without_user.select(columns))


def last_touch_attribution(facts: DataFrame) -> DataFrame:
    """Purchases and revenue per campaign, as booked and as attributed to the campaign visited last.

    Works on the latest version of each conversion. One row per campaign that is booked on a purchase or is its
    last touch, null included, so both pairs of columns have the same totals.
    """
    events = dedupe_conversion_facts(facts, ["user_id", "event_ts", "campaign_id", "event_type_id", "conversion_value"])
    kind = normalized_event_type("event_type_id")
    visits = events.where(kind == "PAGE_VISIT").select("user_id", "event_ts", "campaign_id")
    purchases = events.where(kind == "PURCHASE").select("user_id", "event_ts", "campaign_id", "conversion_value")
    value = F.coalesce("conversion_value", F.lit(0).cast("decimal(18,2)"))
    none = F.lit(0).cast("decimal(18,2)")
    credits = last_touches(visits, purchases).select(F.inline(F.array(
        F.struct(F.col("campaign_id"), F.lit(1).alias("booked"), value.alias("booked_value"), F.lit(0).alias("led"), none.alias("led_value")),
        F.struct(F.col("last_touch").alias("campaign_id"), F.lit(0).alias("booked"), none.alias("booked_value"), F.lit(1).alias("led"),
                 value.alias("led_value")))))
    return credits.groupBy("campaign_id").agg(
        F.sum("booked").alias("booked_purchases"), F.sum("booked_value").cast(MONEY_SUM).alias("booked_revenue"),
        F.sum("led").alias("attributed_purchases"), F.sum("led_value").cast(MONEY_SUM).alias("attributed_revenue"))


def run_last_touch_attribution(spark: SparkSession, base: str) -> DataFrame:
    return last_touch_attribution(read_table(spark, base, "conversion_facts"))


LAST_TOUCH_ATTRIBUTION_SQL = f"""
WITH e AS (SELECT *, upper(trim(event_type_id)) AS kind FROM ({DEDUPE_CONVERSION_FACTS_SQL})),
v AS (SELECT user_id, event_ts, min(campaign_id) AS campaign_id FROM e
      WHERE kind = 'PAGE_VISIT' AND user_id IS NOT NULL AND campaign_id IS NOT NULL GROUP BY ALL),
p AS (SELECT e.campaign_id AS booked, v.campaign_id AS led, coalesce(e.conversion_value, 0) AS value
      FROM (SELECT * FROM e WHERE kind = 'PURCHASE') e
      ASOF LEFT JOIN v ON e.user_id = v.user_id AND e.event_ts >= v.event_ts)
SELECT campaign_id, CAST(sum(b) AS BIGINT) AS booked_purchases, CAST(sum(b * value) AS DECIMAL(28,2)) AS booked_revenue,
       CAST(sum(1 - b) AS BIGINT) AS attributed_purchases, CAST(sum((1 - b) * value) AS DECIMAL(28,2)) AS attributed_revenue
FROM (SELECT booked AS campaign_id, 1 AS b, value FROM p UNION ALL SELECT led, 0, value FROM p) GROUP BY campaign_id
"""
