"""Products that customers buy together, found by frequent-pattern growth."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.tables import read_table

LEAST_BASKETS = 5
LEAST_SHARE = 2000  # a set must be in at least one of so many baskets


def frequent_product_sets(lines: DataFrame, least_baskets: int = LEAST_BASKETS, least_share: int = LEAST_SHARE) -> DataFrame:
    """Every set of two or more products that is in enough orders, with its basket count, support and lift.

    A basket is the set of products of one order. A set counts if at least ``least_baskets`` baskets and at least one
    in ``least_share`` of all baskets hold it. ``lift`` compares its support with that of independent products.
    """
    baskets = lines.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    total = baskets.count()
    least = max(least_baskets, -(-total // least_share))
    # The search takes a share of the baskets; half a basket below the limit, rounding can't lose a set at the limit.
    share = min(1.0, (least - 0.5) / max(total, 1))
    found = FPGrowth(minSupport=share, itemsCol="items").fit(baskets).freqItemsets.where(F.col("freq") >= least)
    sets = found.where(F.size("items") > 1).select(F.sort_array("items").alias("products"), F.col("freq").alias("basket_count"))
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("product"), (F.col("freq") / total).alias("alone"))
    expected = (sets.select("products", "basket_count", F.explode("products").alias("product")).join(single, "product")
                .groupBy("products", "basket_count").agg(F.sort_array(F.collect_list("alone")).alias("alone")))
    support = F.col("basket_count") / F.lit(total)
    return expected.select("products", "basket_count", support.alias("support"),
                           (support / F.aggregate("alone", F.lit(1.0), lambda a, b: a * b)).alias("lift"))


def run_frequent_product_sets(spark: SparkSession, base: str) -> DataFrame:
    return frequent_product_sets(read_table(spark, base, "store_orders"))


# Lists every subset of every basket, so it is for small tables only.
FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE b AS (SELECT DISTINCT order_id, product_id FROM store_orders),
s AS (SELECT order_id, [product_id] AS products FROM b
      UNION ALL
      SELECT s.order_id, list_append(s.products, b.product_id) FROM s JOIN b ON b.order_id = s.order_id AND b.product_id > s.products[-1]),
t AS (SELECT count(DISTINCT order_id) AS total FROM store_orders),
c AS (SELECT products, count(*) AS n FROM s GROUP BY products),
big AS (SELECT products, n FROM c, t WHERE len(products) > 1 AND n >= {LEAST_BASKETS} AND n * {LEAST_SHARE} >= total)
SELECT products, n AS basket_count, n / total AS support, n / total / expected AS lift
FROM (SELECT big.products, big.n, product(c.n / total) AS expected
      FROM (SELECT products, n, unnest(products) AS one FROM big) big JOIN c ON c.products = [big.one], t GROUP BY big.products, big.n), t
"""
