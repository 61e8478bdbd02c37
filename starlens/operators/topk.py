"""Top-k selection, global and per group.

Global top-k is ``orderBy(...).limit(k)``: Spark keeps the best k rows of every
partition and merges them in one small final step, so no full sort happens.

Per-group top-k must not sort a hot group in a single task. Rows are first
spread over ``salt_buckets`` sub-groups by a hash of their tie-break column; the
best k of each sub-group are kept, and only those (at most ``k * salt_buckets``
per group) are ranked for the final answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def checked_k(k) -> int:
    """``k`` as an int; values <= 0 become 1; a non-integer is an error."""
    if isinstance(k, bool) or not isinstance(k, int):
        if isinstance(k, str) and k.strip().lstrip("+-").isdigit():
            k = int(k)
        else:
            raise ValueError(f"k must be an integer, got {k!r}")
    return max(k, 1)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, with a 1-based rank, in rank order.

    ``order`` must be a total order on the rows that matter (ties broken by a key)
    for the result to be deterministic.
    """
    k = checked_k(k)
    best = df.orderBy(*order).limit(k)
    # At most k rows remain, so a single-partition window is cheap here.
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.orderBy(rank_col)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    salt_col: str, rank_col: str = "rank", salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with a 1-based rank per group."""
    k = checked_k(k)
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets))
    salted = df.withColumn("__salt", salt)
    first_pass = Window.partitionBy(*group, "__salt").orderBy(*order)
    candidates = (salted.withColumn("__r", F.row_number().over(first_pass))
                  .where(F.col("__r") <= k).drop("__r", "__salt"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(final))
            .where(F.col(rank_col) <= k))
