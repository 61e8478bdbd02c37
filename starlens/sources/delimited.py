"""Delimited tables: comma-separated files with a header and pipe-separated ``.tbl`` files.

All readers take an explicit schema (a DDL column list) and never infer types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.sources.text import scan_numbered_lines


def scan_csv(spark: SparkSession, path: str, schema: str, header: bool = True) -> DataFrame:
    """Comma-separated files under ``path`` (a file or a folder of files).

    With ``header`` the first line of every file is skipped. Fields may be quoted
    with ``"`` so commas and quotes inside a value survive; a malformed line fails
    the read rather than yielding shifted columns, whichever columns are selected.
    """
    return (spark.read.schema(schema).option("header", header).option("quote", '"').option("escape", '"')
            .option("mode", "FAILFAST").option("recursiveFileLookup", True)
            .option("columnPruning", False).option("dateFormat", "yyyy-MM-dd").csv(path))


def scan_pipe_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Headerless pipe-separated files whose lines end with a trailing pipe.

    Quoting is off and outer spaces are kept. The trailing pipe yields one empty
    extra field, read into a padding column and dropped.
    """
    padded = f"{schema}, __trailing string"
    df = (spark.read.schema(padded).option("sep", "|").option("header", False).option("quote", "")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("mode", "FAILFAST").option("recursiveFileLookup", True).csv(path))
    return df.drop("__trailing")


def write_pipe_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless pipe-separated lines with a trailing pipe."""
    line = F.concat(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]),
                    F.lit("|"))
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def scan_ragged_rows(spark: SparkSession, path: str, head: dict[str, int], tail: dict[str, int],
                     sep: str = ",", header: bool = True) -> DataFrame:
    """Pick fields by position from the left (``head``) and from the right (``tail``).

    Unquoted separators in the middle of a line do not shift the picked fields. A
    trailing separator is ignored; positions are 0-based from the left and 1-based
    from the right. With ``header`` the first line of each file is skipped; blank
    lines are skipped. All values come back as strings.
    """
    lines = scan_numbered_lines(spark, path)
    if header:
        lines = lines.where(F.col("line_no") > 1)
    body = F.regexp_replace(F.col("line"), f"[{sep}]$", "")
    parts = F.split(body, f"[{sep}]", -1)
    cols = [F.element_at(parts, i + 1).alias(name) for name, i in head.items()]
    cols += [F.element_at(parts, -i).alias(name) for name, i in tail.items()]
    return lines.where(F.trim(F.col("line")) != "").select(*cols)
