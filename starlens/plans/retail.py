"""Reports over retail order lines (``store_orders``) and the shop customer/order pair.

``store_orders`` has one row per order line; about one line in 150 is delivered
twice as an identical row (same ``row_id``). Jobs that count deliveries use every
row; jobs that count lines first collapse copies by ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.columns import ratio
from starlens.operators.dedupe import distinct_by
from starlens.operators.ordering import sort_with_position
from starlens.operators.topk import top_k_per_group
from starlens.session import work_folder
from starlens.tables import read_table


def profit_by_customer(lines: DataFrame) -> DataFrame:
    """Total profit per customer id (text compared exactly); profit may be negative."""
    return lines.groupBy("customer_id").agg(F.sum("profit").alias("total_profit"))


def sales_by_date_geography(lines: DataFrame, geography: str = "state") -> DataFrame:
    """Total sales per order date and a geography column (``state`` by default)."""
    return lines.groupBy("order_date", geography).agg(F.sum("sales").alias("total_sales"))


def sales_by_date_category(lines: DataFrame) -> DataFrame:
    """Total sales per order date and product category."""
    return lines.groupBy("order_date", "category").agg(F.sum("sales").alias("total_sales"))


def quantity_by_order_product(lines: DataFrame) -> DataFrame:
    """Total quantity per order and product, merging lines that repeat a product."""
    return lines.groupBy("order_id", "product_id").agg(F.sum("quantity").alias("total_quantity"))


def order_basket_summary(lines: DataFrame) -> DataFrame:
    """Distinct products and total quantity per order (every line counted)."""
    return lines.groupBy("order_id").agg(F.count_distinct("product_id").alias("distinct_products"),
                                         F.sum("quantity").alias("total_quantity"))


def order_line_summary(lines: DataFrame) -> DataFrame:
    """Line count and total quantity per order (every line counted)."""
    return lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"),
                                         F.sum("quantity").alias("total_quantity"))


def customer_lifetime_summary(lines: DataFrame) -> DataFrame:
    """Orders, lines, sales, profit and first and last order date per customer."""
    unique = distinct_by(lines, "row_id")
    return unique.groupBy("customer_id").agg(
        F.min("customer_name").alias("customer_name"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"))


def discount_profit_bands(lines: DataFrame) -> DataFrame:
    """Lines, sales, profit, loss-making lines and margin per category and discount level."""
    per = lines.groupBy("category", "discount").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales").alias("sales"),
        F.sum("profit").alias("profit"),
        F.count(F.when(F.col("profit") < 0, 1)).alias("loss_lines"))
    return per.withColumn("margin", ratio(F.col("profit"), F.col("sales")))


def retail_monthly_sales(lines: DataFrame) -> DataFrame:
    """Monthly sales, profit, quantity, orders and margin per region and category."""
    per = (lines.withColumn("month", F.date_format("order_date", "yyyy-MM"))
           .groupBy("month", "region", "category")
           .agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
                F.sum("quantity").alias("quantity"), F.count_distinct("order_id").alias("orders")))
    return per.withColumn("profit_margin", ratio(F.col("profit"), F.col("sales")))


def repeat_product_orders(lines: DataFrame) -> DataFrame:
    """Orders listing a product on more than one distinct line."""
    unique = distinct_by(lines, "row_id")
    return (unique.groupBy("order_id", "product_id")
            .agg(F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("total_quantity"))
            .where(F.col("line_count") > 1))


def ship_delay_by_mode(lines: DataFrame, late_after_days: int = 4) -> DataFrame:
    """Shipping delay statistics per ship mode and region over distinct lines."""
    unique = distinct_by(lines, "row_id").withColumn("delay", F.datediff("ship_date", "order_date"))
    return unique.groupBy("ship_mode", "region").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("delay").cast("double").alias("avg_delay_days"),
        F.max("delay").cast("int").alias("max_delay_days"),
        F.count(F.when(F.col("delay") > late_after_days, 1)).alias("late_lines"))


def top_products_by_sales(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest sales in each category.

    Sales are summed per (category, product) first; the per-category ranking then
    runs on one row per product, in salted sub-groups so a large category is not
    sorted by a single task.
    """
    per = lines.groupBy("category", "product_id").agg(
        F.sum("sales").alias("total_sales"), F.min("product_name").alias("product_name"))
    ranked = top_k_per_group(per, ["category"], [F.desc("total_sales"), F.asc("product_id")], k,
                             salt_col="product_id")
    return ranked.select("category", F.col("rank").cast("int"), "product_id", "product_name", "total_sales")


def sort_order_lines_by_sales_desc(lines: DataFrame) -> DataFrame:
    """All lines by sales, highest first, ties by ``row_id``; with a 1-based position."""
    rows = lines.select("row_id", "order_id", "sales")
    ranked = sort_with_position(rows, [F.desc("sales"), F.asc("row_id"), F.asc("order_id")])
    return ranked.select("position", "row_id", "order_id", "sales")


def sort_product_ids_ascending(lines: DataFrame) -> DataFrame:
    """Distinct product ids in ascending UTF-8 byte order, with a 1-based position.

    Spark compares strings by their UTF-8 bytes, so '10' sorts before '2' and upper
    case before lower case.
    """
    ids = lines.select("product_id").distinct()
    return sort_with_position(ids, [F.asc("product_id")]).select("position", "product_id")


def validate_store_orders(lines: DataFrame) -> DataFrame:
    """One row per distinct line with ``status`` ok/rejected and the first failed rule."""
    unique = distinct_by(lines, "row_id")
    reason = (F.when(F.col("quantity") <= 0, "quantity")
              .when(F.col("sales") < 0, "sales")
              .when((F.col("discount") < 0) | (F.col("discount") > 1), "discount")
              .when(F.col("ship_date") < F.col("order_date"), "ship_date")
              .when(F.col("profit").isNull(), "profit"))
    checked = unique.withColumn("reject_reason", reason)
    return checked.select("row_id", "order_id", "order_date", "ship_date", "customer_id", "product_id", "sales",
                          "quantity", "discount", "profit",
                          F.when(F.col("reject_reason").isNull(), "ok").otherwise("rejected").alias("status"),
                          "reject_reason")


def ingest_store_orders_validated(lines: DataFrame, accepted_path: str, rejected_path: str) -> None:
    """Write validated lines to an accepted table and rejected lines to a quarantine table.

    Both folders must be new; an existing folder is never overwritten.
    """
    checked = validate_store_orders(lines)
    checked.where(F.col("status") == "ok").write.mode("errorifexists").parquet(accepted_path)
    checked.where(F.col("status") == "rejected").write.mode("errorifexists").parquet(rejected_path)


# ------------------------------------------------------------------ shop tables


def join_customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order with its customer's name; the comment is the order's comment."""
    joined = orders.select("customer_key", F.col("comment").alias("order_comment")).join(
        customers.select("customer_key", "customer_name"), "customer_key")
    return joined.select("customer_name", "order_comment")


def customer_order_counts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and their total value per customer, zero for customers without orders.

    Orders are summed per customer before the join, so a customer with a large
    share of all orders is reduced on every partition first.
    """
    per = orders.groupBy("customer_key").agg(F.count(F.lit(1)).alias("order_count"),
                                             F.sum("total_price").alias("total_price_sum"))
    joined = customers.select("customer_key", "customer_name").join(per, "customer_key", "left")
    return joined.select("customer_key", "customer_name",
                         F.coalesce("order_count", F.lit(0).cast("long")).alias("order_count"),
                         F.coalesce("total_price_sum", F.lit(0).cast("decimal(28,2)")).alias("total_price_sum"))


def union_tagged_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows of several sources in one bag: ``source`` tag, ``customer_key`` and ``payload``.

    Each input must already expose ``customer_key`` and ``payload``.
    """
    tagged = [df.select(F.lit(tag).alias("source"), F.col("customer_key").cast("long").alias("customer_key"),
                        F.col("payload").cast("string").alias("payload")) for tag, df in sources.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def shop_tagged_sources(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers tagged 'customer' with their name, orders tagged 'order' with their comment."""
    return union_tagged_sources({
        "customer": customers.select("customer_key", F.col("customer_name").alias("payload")),
        "order": orders.select("customer_key", F.col("comment").alias("payload")),
    })


# ------------------------------------------------------------ table-reading jobs


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "store_orders")


def run_profit_by_customer(spark: SparkSession, base: str) -> DataFrame:
    return profit_by_customer(_orders(spark, base))


def run_sales_by_date_state(spark: SparkSession, base: str) -> DataFrame:
    return sales_by_date_geography(_orders(spark, base), "state")


def run_sales_by_date_category(spark: SparkSession, base: str) -> DataFrame:
    return sales_by_date_category(_orders(spark, base))


def run_quantity_by_order_product(spark: SparkSession, base: str) -> DataFrame:
    return quantity_by_order_product(_orders(spark, base))


def run_order_basket_summary(spark: SparkSession, base: str) -> DataFrame:
    return order_basket_summary(_orders(spark, base))


def run_order_line_summary(spark: SparkSession, base: str) -> DataFrame:
    return order_line_summary(_orders(spark, base))


def run_customer_lifetime_summary(spark: SparkSession, base: str) -> DataFrame:
    return customer_lifetime_summary(_orders(spark, base))


def run_discount_profit_bands(spark: SparkSession, base: str) -> DataFrame:
    return discount_profit_bands(_orders(spark, base))


def run_retail_monthly_sales(spark: SparkSession, base: str) -> DataFrame:
    return retail_monthly_sales(_orders(spark, base))


def run_repeat_product_orders(spark: SparkSession, base: str) -> DataFrame:
    return repeat_product_orders(_orders(spark, base))


def run_ship_delay_by_mode(spark: SparkSession, base: str) -> DataFrame:
    return ship_delay_by_mode(_orders(spark, base))


def run_top_products_by_sales(spark: SparkSession, base: str) -> DataFrame:
    return top_products_by_sales(_orders(spark, base))


def run_sort_order_lines_by_sales_desc(spark: SparkSession, base: str) -> DataFrame:
    return sort_order_lines_by_sales_desc(_orders(spark, base))


def run_sort_product_ids_ascending(spark: SparkSession, base: str) -> DataFrame:
    return sort_product_ids_ascending(_orders(spark, base))


def run_validate_store_orders(spark: SparkSession, base: str) -> DataFrame:
    """Accepted and rejected lines, read back from the two tables they were saved in."""
    folder = work_folder(spark, "store-orders")
    ingest_store_orders_validated(_orders(spark, base), f"{folder}/accepted", f"{folder}/rejected")
    return spark.read.parquet(f"{folder}/accepted", f"{folder}/rejected")


def run_join_customer_orders(spark: SparkSession, base: str) -> DataFrame:
    return join_customer_orders(read_table(spark, base, "shop_customers"), read_table(spark, base, "shop_orders"))


def run_customer_order_counts(spark: SparkSession, base: str) -> DataFrame:
    return customer_order_counts(read_table(spark, base, "shop_customers"), read_table(spark, base, "shop_orders"))


def run_union_tagged_sources(spark: SparkSession, base: str) -> DataFrame:
    return shop_tagged_sources(read_table(spark, base, "shop_customers"), read_table(spark, base, "shop_orders"))


# ----------------------------------------------- expected results as DuckDB SQL

PROFIT_BY_CUSTOMER_SQL = """
SELECT customer_id, sum(profit) AS total_profit FROM store_orders GROUP BY customer_id
"""

SALES_BY_DATE_STATE_SQL = """
SELECT order_date, state, sum(sales) AS total_sales FROM store_orders GROUP BY order_date, state
"""

SALES_BY_DATE_CATEGORY_SQL = """
SELECT order_date, category, sum(sales) AS total_sales FROM store_orders GROUP BY order_date, category
"""

QUANTITY_BY_ORDER_PRODUCT_SQL = """
SELECT order_id, product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM store_orders GROUP BY order_id, product_id
"""

ORDER_BASKET_SUMMARY_SQL = """
SELECT order_id, count(DISTINCT product_id) AS distinct_products, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM store_orders GROUP BY order_id
"""

ORDER_LINE_SUMMARY_SQL = """
SELECT order_id, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM store_orders GROUP BY order_id
"""

_DISTINCT_LINES = "(SELECT DISTINCT * FROM store_orders)"

CUSTOMER_LIFETIME_SUMMARY_SQL = """
SELECT customer_id, min(customer_name) AS customer_name, count(DISTINCT order_id) AS orders, count(*) AS lines,
       sum(sales) AS sales, sum(profit) AS profit, min(order_date) AS first_order, max(order_date) AS last_order
FROM """ + _DISTINCT_LINES + """ GROUP BY customer_id
"""

DISCOUNT_PROFIT_BANDS_SQL = """
SELECT category, discount, count(*) AS lines, sum(sales) AS sales, sum(profit) AS profit,
       count(*) FILTER (WHERE profit < 0) AS loss_lines,
       CASE WHEN sum(sales) = 0 THEN NULL ELSE CAST(sum(profit) AS DOUBLE) / CAST(sum(sales) AS DOUBLE) END AS margin
FROM store_orders GROUP BY category, discount
"""

RETAIL_MONTHLY_SALES_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, region, category, sum(sales) AS sales, sum(profit) AS profit,
       CAST(sum(quantity) AS BIGINT) AS quantity, count(DISTINCT order_id) AS orders,
       CASE WHEN sum(sales) = 0 THEN NULL
            ELSE CAST(sum(profit) AS DOUBLE) / CAST(sum(sales) AS DOUBLE) END AS profit_margin
FROM store_orders GROUP BY 1, 2, 3
"""

REPEAT_PRODUCT_ORDERS_SQL = """
SELECT order_id, product_id, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM """ + _DISTINCT_LINES + """ GROUP BY order_id, product_id HAVING count(*) > 1
"""

SHIP_DELAY_BY_MODE_SQL = """
SELECT ship_mode, region, count(*) AS lines, avg(ship_date - order_date) AS avg_delay_days,
       CAST(max(ship_date - order_date) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE ship_date - order_date > 4) AS late_lines
FROM """ + _DISTINCT_LINES + """ GROUP BY ship_mode, region
"""

TOP_PRODUCTS_BY_SALES_SQL = """
SELECT category, rank, product_id, product_name, total_sales FROM (
  SELECT category, product_id, product_name, total_sales,
         CAST(row_number() OVER (PARTITION BY category ORDER BY total_sales DESC, product_id) AS INTEGER) AS rank
  FROM (SELECT category, product_id, min(product_name) AS product_name, sum(sales) AS total_sales
        FROM store_orders GROUP BY category, product_id))
WHERE rank <= 10
"""

SORT_ORDER_LINES_BY_SALES_DESC_SQL = """
SELECT row_number() OVER (ORDER BY sales DESC, row_id, order_id) AS position, row_id, order_id, sales
FROM store_orders
"""

SORT_PRODUCT_IDS_ASCENDING_SQL = """
SELECT row_number() OVER (ORDER BY product_id) AS position, product_id
FROM (SELECT DISTINCT product_id FROM store_orders)
"""

VALIDATE_STORE_ORDERS_SQL = """
SELECT row_id, order_id, order_date, ship_date, customer_id, product_id, sales, quantity, discount, profit,
       CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason AS reject_reason
FROM (SELECT *, CASE WHEN quantity <= 0 THEN 'quantity' WHEN sales < 0 THEN 'sales'
                     WHEN discount < 0 OR discount > 1 THEN 'discount'
                     WHEN ship_date < order_date THEN 'ship_date'
                     WHEN profit IS NULL THEN 'profit' END AS reason
      FROM """ + _DISTINCT_LINES + """)
"""

JOIN_CUSTOMER_ORDERS_SQL = """
SELECT c.customer_name, o.comment AS order_comment
FROM shop_customers c JOIN shop_orders o ON c.customer_key = o.customer_key
"""

CUSTOMER_ORDER_COUNTS_SQL = """
SELECT c.customer_key, c.customer_name, count(o.order_key) AS order_count,
       CAST(coalesce(sum(o.total_price), 0) AS DECIMAL(28, 2)) AS total_price_sum
FROM shop_customers c LEFT JOIN shop_orders o ON c.customer_key = o.customer_key
GROUP BY c.customer_key, c.customer_name
"""

UNION_TAGGED_SOURCES_SQL = """
SELECT 'customer' AS source, customer_key, customer_name AS payload FROM shop_customers
UNION ALL
SELECT 'order' AS source, customer_key, comment AS payload FROM shop_orders
"""
