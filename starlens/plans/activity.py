"""Daily, weekly and monthly active users of each merchant.

A user counts once in a window however many of its days they were active on. Instead of comparing each day with the days
before it, every active day of a user says when the user enters and leaves each window; running sums of these
changes are the numbers of active users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.functions.columns import MICROS_PER_DAY
from starlens.tables import read_table

# Lengths of the windows in days, the longest last.
WINDOWS = (1, 7, 28)


def rolling_active_users(facts: DataFrame) -> DataFrame:
    """``merchant_id, day, active_1d, active_7d, active_28d`` for every day on which ``active_28d`` is at least 1.

    Days are UTC days of ``event_ts`` and end with the latest one of the whole table. Rows without a user only count for
    that. No task holds more than the distinct days of one user or one merchant.
    """
    number = F.floor(F.unix_micros("event_ts") / F.lit(MICROS_PER_DAY)).cast("int")
    active = facts.where("user_id is not null").groupBy("merchant_id", "user_id").agg(F.array_sort(F.collect_set(number)).alias("days"))
    longest = WINDOWS[-1]
    stays = active.select("merchant_id", F.posexplode("days").alias("i", "day"), "days").select(
        "merchant_id", "day", F.coalesce(F.try_element_at("days", F.col("i") + 2), F.col("day") + longest).alias("next"))
    # The user enters all windows on the active day, and leaves each when it has passed or the next active day takes over.
    changes = [F.struct(F.col("day"), *[F.lit(1).alias(f"c{w}") for w in WINDOWS])]
    changes += [F.struct(F.least(F.col("day") + length, F.col("next")).alias("day"),
                         *[F.lit(-1 if w == length else 0).alias(f"c{w}") for w in WINDOWS]) for length in WINDOWS]
    daily = stays.select("merchant_id", F.inline(F.array(*changes))).groupBy("merchant_id", "day").agg(
        *[F.sum(f"c{w}").alias(f"c{w}") for w in WINDOWS])
    by_day = Window.partitionBy("merchant_id").orderBy("day")
    levels = daily.select("merchant_id", "day", F.lead("day").over(by_day).alias("next"),
                          *[F.sum(f"c{w}").over(by_day).alias(f"active_{w}d") for w in WINDOWS])
    last_day = facts.select(F.max(number)).scalar()
    # Levels hold until the next change; after the last one nobody is left.
    return (levels.where(F.col(f"active_{longest}d") > 0)
            .withColumn("day", F.explode(F.sequence("day", F.col("next") - 1))).where(F.col("day") <= last_day)
            .select("merchant_id", F.date_from_unix_date("day").alias("day"), *[f"active_{w}d" for w in WINDOWS]))


def run_rolling_active_users(spark: SparkSession, base: str) -> DataFrame:
    return rolling_active_users(read_table(spark, base, "conversion_facts"))


ROLLING_ACTIVE_USERS_SQL = """
WITH a AS (SELECT DISTINCT merchant_id, user_id, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS active FROM conversion_facts WHERE user_id IS NOT NULL),
w AS (SELECT merchant_id, user_id, back, CAST(active + CAST(back AS INTEGER) AS DATE) AS day FROM a, range(28) r(back))
SELECT merchant_id, day, count(DISTINCT user_id) FILTER (back = 0) AS active_1d, count(DISTINCT user_id) FILTER (back < 7) AS active_7d,
       count(DISTINCT user_id) AS active_28d
FROM w WHERE day <= (SELECT max(CAST(event_ts AT TIME ZONE 'UTC' AS DATE)) FROM conversion_facts) GROUP BY merchant_id, day
"""
