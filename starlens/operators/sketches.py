"""Frequent items in bounded memory: mergeable Misra-Gries summaries.

A summary with ``k`` counters never overestimates a count and underestimates it
by at most ``n / (k + 1)`` for ``n`` items seen. Summaries merge by adding
counters and subtracting the ``(k + 1)``-th largest counter from all of them
(dropping those that fall to zero), with the same guarantee for the union of the
inputs.

Every partition summarises its own items batch by batch (``mapInPandas``), so
memory per task stays at ``k`` counters plus one Arrow batch; the partition
summaries are merged by a grouped sum, and the final truncation reads only the
``k + 1`` largest counters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.session import checkpoint_root


def _summariser(item_col: str, k: int):
    """The per-partition summary function.

    Everything it needs is defined inside it, so Spark ships it to the Python
    workers by value and they need nothing but numpy and pandas installed.
    """
    def truncate(counts: pd.Series) -> pd.Series:
        if len(counts) <= k:
            return counts
        floor = counts.nlargest(k + 1).iloc[-1]
        counts = counts - floor
        return counts[counts > 0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[item_col].value_counts()
            summary = truncate(summary.add(counts, fill_value=0).astype("int64"))
        yield pd.DataFrame({"item": summary.index.astype(object), "counter": summary.values.astype("int64")})
    return run


def frequent_items(items: DataFrame, item_col: str, k: int) -> DataFrame:
    """Items with estimated counts (``item``, ``estimated_count``) from a ``k``-counter summary.

    Every item whose true count exceeds ``n / (k + 1)`` is returned; each estimate
    lies in ``[true - n / (k + 1), true]``; at most ``k`` rows come back.
    """
    partial = items.select(F.col(item_col).cast("string").alias(item_col)).where(F.col(item_col).isNotNull()) \
        .mapInPandas(_summariser(item_col, k), schema="item string, counter long")
    checkpoint_root(items.sparkSession)
    # Saved, as the counters are read twice; there are at most k for each partition.
    merged = partial.groupBy("item").agg(F.sum("counter").alias("counter")).checkpoint()
    floor_row = merged.orderBy(F.desc("counter")).limit(k + 1).agg(
        F.count(F.lit(1)).alias("n"), F.min("counter").alias("smallest")).first()
    floor = floor_row["smallest"] if floor_row["n"] > k else 0
    return (merged.where(F.col("counter") > F.lit(floor))
            .select("item", (F.col("counter") - F.lit(floor)).cast("long").alias("estimated_count")))
