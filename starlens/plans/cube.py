"""Revenue, conversions and users by merchant country, category and month, with every subtotal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.operators.joins import join_dimension
from starlens.plans.conversions import MONEY_SUM
from starlens.tables import read_table

# Each dimension of the cube and the column that tells whether a row is grouped by it.
DIMENSIONS = {"merchant_country": "by_country", "category_name": "by_category", "month": "by_month"}


# Every choice of dimensions is the beginning of one of these orders.
ORDERS = [["merchant_country", "category_name", "month"], ["category_name", "month", "merchant_country"],
          ["month", "merchant_country", "category_name"]]
# For each value of grouping_id(), from all dimensions (0) to none (7): the order that begins with them, and how many they are.
BEGINNINGS = [(0, 3), (0, 2), (2, 2), (0, 1), (1, 2), (1, 1), (2, 1), (0, 0)]


def _values_shared(order: list[str]) -> Column:
    """How many leading values of ``order`` a row shares with the same user's row before it in that order; -1 for the first."""
    rows = Window.partitionBy("user_id", "spread").orderBy(*order)
    shared = F.when(F.row_number().over(rows) == 1, -1)
    for size, column in enumerate(order[:-1]):
        shared = shared.when(~F.col(column).eqNullSafe(F.lag(column).over(rows)), size)
    return shared.otherwise(len(order) - 1)


def conversion_cube(facts: DataFrame, merchants: DataFrame, categories: DataFrame) -> DataFrame:
    """One row for each combination of country, category and month, and for each subtotal up to the grand total.

    A dimension that a row isn't grouped by is null and its ``by_`` column false; a null in a grouped one is a group of its
    own. Every delivered row counts, also without a merchant or category. No rows give no groups.

    A user counts in a group at the first of their rows there, which sorting finds. So only the sums of each country,
    category and month are multiplied by the eight groupings, not the rows of each user.
    """
    month = F.floor(F.col("date_id") / 100).cast("int").alias("month")
    named = join_dimension(join_dimension(facts.select("merchant_id", "category_id", month, "user_id", "conversion_value"),
                                          merchants.select("merchant_id", F.col("country").alias("merchant_country")),
                                          "merchant_id", "left"),
                           categories.select("category_id", "category_name"), "category_id", "left")
    per_user = named.groupBy(*DIMENSIONS, "user_id").agg(
        F.sum("conversion_value").cast(MONEY_SUM).alias("value"), F.count(F.lit(1)).alias("rows"))
    # Rows without a user count for no user, so they needn't meet in one task.
    per_user = per_user.withColumn("spread", F.when(F.col("user_id").isNull(), F.xxhash64(*DIMENSIONS)))
    # Sorted rows take many times their shuffled size; a set number of partitions keeps Spark from merging them by that size.
    partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_user = per_user.repartition(partitions, "user_id", "spread")
    for i, order in enumerate(ORDERS):
        per_user = per_user.withColumn(f"shared_{i}", _values_shared(order))
    users = {f"users_{grouping}": F.count_if(F.col("user_id").isNotNull() & (F.col(f"shared_{i}") < size))
             for grouping, (i, size) in enumerate(BEGINNINGS)}
    finest = per_user.groupBy(*DIMENSIONS).agg(
        F.sum("value").cast(MONEY_SUM).alias("value"), F.sum("rows").alias("rows"),
        *[count.alias(name) for name, count in users.items()])
    totals = finest.cube(*DIMENSIONS).agg(
        *[(F.grouping(column) == 0).alias(flag) for column, flag in DIMENSIONS.items()],
        F.sum("value").cast(MONEY_SUM).alias("revenue"), F.sum("rows").alias("conversions"),
        F.array(*[F.sum(name) for name in users])[F.grouping_id()].alias("distinct_users"))
    return totals.select(*DIMENSIONS.values(), *DIMENSIONS, "revenue", "conversions", "distinct_users")


def run_conversion_cube(spark: SparkSession, base: str) -> DataFrame:
    return conversion_cube(*[read_table(spark, base, name) for name in ("conversion_facts", "merchant_dim", "category_dim")])


CONVERSION_CUBE_SQL = """
SELECT grouping(m.country) = 0 AS by_country, grouping(c.category_name) = 0 AS by_category, grouping(f.month) = 0 AS by_month,
       m.country AS merchant_country, c.category_name, f.month, CAST(sum(f.conversion_value) AS DECIMAL(28,2)) AS revenue,
       count(*) AS conversions, count(DISTINCT f.user_id) AS distinct_users
FROM (SELECT *, CAST(date_id // 100 AS INTEGER) AS month FROM conversion_facts) f
LEFT JOIN merchant_dim m ON f.merchant_id = m.merchant_id LEFT JOIN category_dim c ON f.category_id = c.category_id
GROUP BY CUBE (m.country, c.category_name, f.month)
"""
