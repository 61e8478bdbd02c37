"""Equi-joins with a size-checked broadcast of the small side.

A dimension is broadcast only after a bounded check shows it has at most
``max_rows`` rows: the check reads at most ``max_rows + 1`` rows. Past the bound
the join is left to Spark, which shuffles both sides (sort-merge) and, with
adaptive execution on, still switches to a broadcast at run time when the
filtered side turns out small and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a narrow dimension projection is shipped to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its row count is proven to be at most ``max_rows``."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def join_dimension(facts: DataFrame, dim: DataFrame, on: str | list[str], how: str = "inner",
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Bag-semantics equi-join of a fact table with a dimension.

    Every fact row yields one row per matching dimension row, so a key repeated in
    the dimension multiplies its facts; null keys never match.
    """
    return facts.join(small_side(dim, max_broadcast_rows), on=on, how=how)


def join_many_to_many(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """General inner equi-join with bag semantics: m and n rows of a key give m*n rows.

    The strategy is Spark's: broadcast-hash when one side is small by its
    statistics, otherwise a shuffled sort-merge join with skew splitting.
    """
    return left.join(right, on=on, how="inner")
