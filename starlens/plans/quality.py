"""Data-quality reports: duplicated dimension keys, orphan fact keys and report totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlens.operators.joins import join_dimension
from starlens.tables import read_table

# Each dimension and the fact column that references its first column.
DIMENSION_KEYS = (("user_dim", "user_id"), ("merchant_dim", "merchant_id"),
                  ("campaign_dim", "campaign_id"), ("category_dim", "category_id"))


def dimension_key_duplicates(dims: dict[str, DataFrame]) -> DataFrame:
    """Keys occurring more than once in a dimension's first column, with distinct row versions."""
    parts = []
    for name, df in dims.items():
        key = df.columns[0]
        full_row = F.struct(*[F.col(c) for c in df.columns])
        parts.append(df.groupBy(F.col(key).cast("long").alias("key_value"))
                     .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(full_row).alias("distinct_versions"))
                     .where(F.col("row_count") > 1)
                     .select(F.lit(name).alias("table_name"), "key_value", "row_count", "distinct_versions"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_fact_keys(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose key is null or matches no dimension row, per key kind and value.

    Facts are first summed per key value (partially, before the shuffle), then a
    left anti join against the dimension's keys keeps the values with no match (a
    null key never matches).
    """
    parts = []
    for name, key in DIMENSION_KEYS:
        per_value = facts.groupBy(key).agg(F.count(F.lit(1)).alias("fact_rows"),
                                          F.sum("conversion_value").alias("fact_revenue"))
        orphans = per_value.join(dims[name].select(key), key, "left_anti")
        parts.append(orphans.select(F.lit(key).alias("key_kind"), F.col(key).alias("key_value"), "fact_rows",
                                    "fact_revenue"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cross_report_totals(facts: DataFrame, merchants: DataFrame, categories: DataFrame, campaigns: DataFrame,
                        users: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Grand totals of the merchant, category-campaign, cohort and snapshot reports beside the facts'.

    Each report contributes its joined row count and revenue; ``revenue_gap`` is its
    revenue minus the facts'. Facts are summed per join key before each join, so
    fan-out from a repeated dimension key is counted exactly without joining every
    fact row. The five one-row totals are combined with a window over five rows.
    """
    def per(keys: list[str]) -> DataFrame:
        return facts.groupBy(*keys).agg(F.sum("conversion_value").alias("revenue"),
                                        F.count(F.lit(1)).alias("rows"))

    def total(name: str, rows: DataFrame) -> DataFrame:
        return rows.agg(F.sum("rows").cast("long").alias("joined_rows"),
                        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue")) \
            .select(F.lit(name).alias("report"), F.coalesce("joined_rows", F.lit(0).cast("long"))
                    .alias("joined_rows"), "total_revenue")

    cc = join_dimension(join_dimension(per(["category_id", "campaign_id"]), categories.select("category_id"),
                                       "category_id"), campaigns.select("campaign_id"), "campaign_id")
    parts = [
        total("facts", per([])),
        total("merchant", join_dimension(per(["merchant_id"]), merchants.select("merchant_id"), "merchant_id")),
        total("category_campaign", cc),
        total("cohort", per(["user_id"]).join(users.select("user_id"), "user_id")),
        total("snapshot", snapshot.select(F.col("total_revenue").alias("revenue"), F.lit(1).alias("rows"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    facts_total = F.max(F.when(F.col("report") == "facts", F.col("total_revenue"))).over(Window.partitionBy())
    return out.withColumn("revenue_gap", (F.col("total_revenue") - facts_total).cast("decimal(29,2)"))


def _dims(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base, name) for name, _ in DIMENSION_KEYS}


def run_dimension_key_duplicates(spark: SparkSession, base: str) -> DataFrame:
    return dimension_key_duplicates(_dims(spark, base))


def run_orphan_fact_keys(spark: SparkSession, base: str) -> DataFrame:
    return orphan_fact_keys(read_table(spark, base, "conversion_facts"), _dims(spark, base))


def run_cross_report_totals(spark: SparkSession, base: str) -> DataFrame:
    names = ("conversion_facts", "merchant_dim", "category_dim", "campaign_dim", "user_dim", "conversion_snapshot")
    return cross_report_totals(*[read_table(spark, base, name) for name in names])


# ----------------------------------------------- expected results as DuckDB SQL


def _duplicates_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(c.k AS BIGINT) AS key_value, c.n AS row_count, v.versions AS distinct_versions
FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY {key} HAVING count(*) > 1) c
JOIN (SELECT {key} AS k, count(*) AS versions FROM (SELECT DISTINCT * FROM {table}) GROUP BY {key}) v ON c.k = v.k
"""


def _orphans_sql(table: str, key: str) -> str:
    return f"""
SELECT '{key}' AS key_kind, f.{key} AS key_value, count(*) AS fact_rows, sum(f.conversion_value) AS fact_revenue
FROM conversion_facts f
WHERE NOT EXISTS (SELECT 1 FROM {table} d WHERE d.{key} = f.{key})
GROUP BY f.{key}
"""


DIMENSION_KEY_DUPLICATES_SQL = "UNION ALL".join(_duplicates_sql(t, k) for t, k in DIMENSION_KEYS)

ORPHAN_FACT_KEYS_SQL = "UNION ALL".join(_orphans_sql(t, k) for t, k in DIMENSION_KEYS)

CROSS_REPORT_TOTALS_SQL = """
WITH t AS (
  SELECT 'facts' AS report, count(*) AS joined_rows, sum(conversion_value) AS total_revenue FROM conversion_facts
  UNION ALL
  SELECT 'merchant', count(*), sum(f.conversion_value)
  FROM conversion_facts f JOIN merchant_dim m ON f.merchant_id = m.merchant_id
  UNION ALL
  SELECT 'category_campaign', count(*), sum(f.conversion_value)
  FROM conversion_facts f JOIN category_dim c ON f.category_id = c.category_id
  JOIN campaign_dim k ON f.campaign_id = k.campaign_id
  UNION ALL
  SELECT 'cohort', count(*), sum(f.conversion_value)
  FROM conversion_facts f JOIN user_dim u ON f.user_id = u.user_id
  UNION ALL
  SELECT 'snapshot', count(*), sum(total_revenue) FROM conversion_snapshot)
SELECT report, joined_rows, CAST(total_revenue AS DECIMAL(28, 2)) AS total_revenue,
       CAST(total_revenue - (SELECT total_revenue FROM t WHERE report = 'facts') AS DECIMAL(29, 2)) AS revenue_gap
FROM t
"""
