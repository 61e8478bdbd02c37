"""Tables written in each text layout and read back come out unchanged."""

import os
from collections import Counter

from pyspark.sql import functions as F

from starlens import schemas
from starlens.sources import delimited
from starlens.sources.text import scan_numbered_lines
from starlens.tables import read_table


def test_pipe_tables_round_trip(spark, sf001, scratch_dir):
    customers = read_table(spark, sf001, "shop_customers")
    path = os.path.join(scratch_dir, "customers")
    delimited.write_pipe_table(customers, path)
    back = delimited.scan_pipe_table(spark, path, schemas.SHOP_CUSTOMERS)
    assert Counter(back.collect()) == Counter(customers.collect())


def test_csv_with_quotes_and_commas_round_trips(spark, sf001, scratch_dir):
    lines = read_table(spark, sf001, "store_orders")
    path = os.path.join(scratch_dir, "orders")
    lines.write.option("header", True).option("quote", '"').option("escape", '"').csv(path)
    back = delimited.scan_csv(spark, path, schemas.STORE_ORDERS)
    assert Counter(back.collect()) == Counter(lines.collect())


def test_text_files_round_trip_with_line_numbers(spark, sf001, scratch_dir):
    lines = read_table(spark, sf001, "text_lines")
    path = os.path.join(scratch_dir, "corpus")
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select(F.regexp_replace("file_name", "/", "_").alias("f"), "line").write.partitionBy("f").text(path))
    back = scan_numbered_lines(spark, path).select(
        F.regexp_extract("file_name", "f=([^/]+)/", 1).alias("f"), "line_no", "line")
    expected = lines.select(F.regexp_replace("file_name", "/", "_").alias("f"), "line_no", "line")
    assert Counter(back.collect()) == Counter(expected.collect())
