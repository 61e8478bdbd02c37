"""Daily revenue forecasts: a straight trend for each merchant times the weekday pattern of all of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.tables import read_table

HORIZON_DAYS = 28
LEAST_DAYS = 56  # a merchant with a shorter history gets its mean instead of a trend


def daily_purchases(visits: DataFrame) -> DataFrame:
    """``merchant_id, day, revenue`` of the purchases in the visit log; days without one have no row."""
    return (visits.where("event_type = 'PURCHASE'").groupBy("merchant_id", F.to_date("event_ts").alias("day"))
            .agg(F.sum("order_value").cast("double").alias("revenue")))


def revenue_forecast(daily: DataFrame, horizon: int = HORIZON_DAYS, until: dt.date | None = None) -> DataFrame:
    """``merchant_id, date_id, forecast_revenue`` for the ``horizon`` days after ``until``, or after the last day in the data.

    Takes ``merchant_id, day, revenue`` and uses nothing later than ``until``. A merchant's trend is the least-squares line
    through its daily revenue from its first day on, days without a row counting as 0, and never falls below 0. It comes from sums over
    the rows there are, so no calendar is built. Weekday factors are those of all merchants together.
    """
    known = daily if until is None else daily.where(F.col("day") <= F.lit(until))
    last = known.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    weekday = known.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("revenue").alias("r")).collect()
    total = sum(r["r"] or 0.0 for r in weekday)
    factors = {r["weekday"]: 7 * (r["r"] or 0.0) / total for r in weekday} if total > 0 else dict.fromkeys(range(7), 1.0)
    # Days are counted back from the last one (0), so each merchant's days are 0 to n - 1.
    back = F.date_diff(F.lit(last), "day").cast("double")
    sums = known.groupBy("merchant_id").agg((F.max(back) + 1).alias("n"), F.sum("revenue").alias("y"),
                                            F.sum(F.col("revenue") * back).alias("ty"))
    middle = (F.col("n") - 1) / 2
    spread = F.col("n") * (F.col("n") * F.col("n") - 1) / 12
    slope = F.when(F.col("n") >= LEAST_DAYS, (F.col("ty") - middle * F.col("y")) / spread).otherwise(0.0)
    ahead = (sums.select("merchant_id", (F.col("y") / F.col("n")).alias("mean"), slope.alias("slope"), middle.alias("middle"),
                         F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"))
             .withColumn("day", F.date_add(F.lit(last), F.col("ahead"))))
    factor = F.element_at(F.array(*[F.lit(float(factors.get(d, 0.0))) for d in range(7)]), F.weekday("day") + 1)
    trend = F.greatest(F.lit(0.0), F.col("mean") - F.col("slope") * (F.col("ahead") + F.col("middle")))
    return ahead.select("merchant_id", F.date_format("day", "yyyyMMdd").cast("int").alias("date_id"),
                        (trend * factor).alias("forecast_revenue"))


def run_revenue_forecast_by_merchant(spark: SparkSession, base: str) -> DataFrame:
    """Each merchant's revenue from campaign visits for the next four weeks."""
    return revenue_forecast(daily_purchases(read_table(spark, base, "visit_events")))
