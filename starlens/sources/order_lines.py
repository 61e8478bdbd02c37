"""Retail order lines as comma-separated text without quotes.

Product names hold commas, so fields are counted from both ends of a line: the first ones and the last ones
have fixed places, and everything between them is the product name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens import schemas
from starlens.sources.sinks import write_table
from starlens.sources.text import scan_numbered_lines

FREE_TEXT = "product_name"
ORDER_COLUMNS = ["row_id", "order_id", "order_date", "customer_id", "state", "product_id", "category", FREE_TEXT, "sales",
                 "quantity", "discount", "profit"]
MAY_BE_EMPTY = {"profit"}


def _typed(text: Column, kind: T.DataType) -> Column:
    """``text`` as ``kind``, or null if it isn't written as a whole number, plain decimal or ISO date of that kind."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.DateType):
        pattern = r"^\d{4}-\d{2}-\d{2}$"
    else:
        scale = kind.scale if isinstance(kind, T.DecimalType) else 0
        pattern = r"^-?\d+$" if not scale else rf"^-?\d+([.]\d{{1,{scale}}})?$"
    return F.when(text.rlike(pattern), text.try_cast(kind))


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with the columns of an order line and ``reason``: null if valid, else ``field_count`` or ``bad_value``.

    An empty profit is valid and gives null. Empty text fields stay empty. Columns that the result doesn't keep are
    checked as well.
    """
    fields = T.StructType.fromDDL(schemas.STORE_ORDERS).fields
    middle = [f.name for f in fields].index(FREE_TEXT)
    after = len(fields) - middle - 1
    # One split for each line, whatever filters Spark moves down.
    split = lines.select("*", F.explode(F.array(F.split("line", ",", -1))).alias("_parts"))
    parts, typed, valid = F.col("_parts"), {}, F.lit(True)
    enough = F.size(parts) >= len(fields)
    for place, field in enumerate(fields):
        if field.name == FREE_TEXT:
            text = F.array_join(F.slice(parts, middle + 1, F.greatest(F.size(parts) - middle - after, F.lit(0))), ",")
        else:
            text = F.try_element_at(parts, F.lit(place + 1 if place < middle else place - len(fields)))
        typed[field.name] = _typed(text, field.dataType)
        valid &= F.coalesce(typed[field.name].isNotNull() | ((text == "") & F.lit(field.name in MAY_BE_EMPTY)), F.lit(False))
    reason = F.when(~enough, "field_count").when(~valid, "bad_value")
    return split.select(*lines.columns, *[typed[c].alias(c) for c in ORDER_COLUMNS], reason.alias("reason"))


def ingest_unquoted_order_lines(spark: SparkSession, folder: str, accepted: str, rejected: str, header: bool = True) -> DataFrame:
    """Read every file under ``folder``; typed rows go to the table ``accepted``, invalid lines to ``rejected``.

    Both tables are new folders. With ``header`` the first line of each file is skipped; blank lines always are.
    Returns the accepted table.
    """
    lines = scan_numbered_lines(spark, folder).where(F.trim("line") != "")
    parsed = parse_order_lines(lines.where("line_no > 1") if header else lines)
    write_table(parsed.where("reason is null").select(*ORDER_COLUMNS), accepted)
    write_table(parsed.where("reason is not null").select("file_name", "line_no", "line", "reason"), rejected)
    return spark.read.parquet(accepted)
