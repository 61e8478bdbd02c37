"""Keyed text: the hand-off format between stages, ``key<TAB>value`` lines.

Keys and values hold several fields joined by a delimiter (``|`` by default). A
null is written as an empty field, so null and empty text cannot be told apart
when read back (both read as null). The format has no escaping, so a value that
contains the field delimiter, a tab or a line break fails the write with an error
naming the value instead of producing a line that reads back differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.columns import plain_decimal


def _checked_text(c: Column, name: str, delimiters: str) -> Column:
    text = c.cast("string")
    bad = text.rlike(f"[{delimiters}\\t\\n\\r]")
    message = F.concat(F.lit(f"value of {name} contains a delimiter, tab or line break: "), text)
    return F.when(bad, F.raise_error(message).cast("string")).otherwise(F.coalesce(text, F.lit("")))


def keyed_line(df: DataFrame, keys: list[str], values: list[str], field_sep: str = "|",
               key_sep: str = "\t", value_text: dict[str, Column] | None = None) -> Column:
    """The ``key<TAB>value`` line of each row as a column expression.

    ``value_text`` may give the text of a value column (for example a decimal with a
    fixed number of places); other columns are cast to string.
    """
    escaped = "\\" + field_sep
    value_text = value_text or {}
    key_parts = [_checked_text(F.col(c), c, escaped) for c in keys]
    value_parts = [_checked_text(value_text.get(c, F.col(c)), c, escaped) for c in values]
    return F.concat(F.concat_ws(field_sep, *key_parts), F.lit(key_sep), F.concat_ws(field_sep, *value_parts))


def write_keyed_text(df: DataFrame, keys: list[str], values: list[str], path: str, field_sep: str = "|",
                     key_sep: str = "\t", value_text: dict[str, Column] | None = None) -> None:
    """Write rows as ``key<TAB>value`` text part files into a new folder ``path``."""
    line = keyed_line(df, keys, values, field_sep, key_sep, value_text)
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def parse_keyed_text(lines: DataFrame, key_schema: list[tuple[str, str]], value_schema: list[tuple[str, str]],
                     field_sep: str = "|", key_sep: str = "\t", line_col: str = "value") -> DataFrame:
    """Typed rows from ``key<TAB>value`` lines; empty fields become null.

    The line is split on the first ``key_sep`` only, then each side on ``field_sep``.
    Each schema is a list of ``(name, type)`` pairs in field order.
    """
    halves = F.split(F.col(line_col), key_sep, 2)
    key_fields = F.split(F.element_at(halves, 1), "\\" + field_sep, -1)
    value_fields = F.split(F.element_at(halves, 2), "\\" + field_sep, -1)
    cols = []
    for fields, schema in ((key_fields, key_schema), (value_fields, value_schema)):
        for i, (name, kind) in enumerate(schema):
            raw = F.element_at(fields, i + 1)
            cols.append(F.when(raw == F.lit(""), F.lit(None)).otherwise(raw).cast(kind).alias(name))
    return lines.select(*cols)


def read_keyed_text(spark: SparkSession, path: str, key_schema: list[tuple[str, str]],
                    value_schema: list[tuple[str, str]], field_sep: str = "|", key_sep: str = "\t") -> DataFrame:
    """Read ``key<TAB>value`` part files back into typed rows with an explicit schema."""
    lines = spark.read.text(path)
    return parse_keyed_text(lines, key_schema, value_schema, field_sep, key_sep)


def labelled_measures(measures: dict[str, Column]) -> Column:
    """Measures as tab-separated ``name=value`` text; a null measure is written ``null``."""
    parts = [F.concat(F.lit(f"{name}="), F.coalesce(text, F.lit("null"))) for name, text in measures.items()]
    return F.concat_ws("\t", *parts)


def money_text(c: Column | str) -> Column:
    """Money as plain text with exactly two places ('-' for negatives); null stays null."""
    return plain_decimal(c, 2)
