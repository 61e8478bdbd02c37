"""Writers for report outputs: run folders that are never overwritten, and text lines."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame


def run_folder(prefix: str, started: float | None = None) -> str:
    """Output folder for one run: ``prefix`` followed by the start time in epoch seconds."""
    return f"{prefix}{int(started if started is not None else time.time())}"


def write_lines(df: DataFrame, line: Column, path: str) -> str:
    """Write one text line per row into a new folder; fails when ``path`` already exists."""
    df.select(line.alias("value")).write.mode("errorifexists").text(path)
    return path


def write_table(df: DataFrame, path: str) -> str:
    """Write rows as Parquet into a new folder; fails when ``path`` already exists."""
    df.write.mode("errorifexists").parquet(path)
    return path
