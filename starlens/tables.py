"""Reading the conversion, retail and text tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder. Reads
are lazy; Catalyst prunes the columns a job does not use and pushes its filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(base, name))
