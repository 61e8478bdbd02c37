"""Pair co-occurrence counts from an incidence table, by blocked matrix products.

For an incidence table of (group, item) pairs (here a user and a merchant the user
bought from), the number of groups two items share is an entry of ``X^T X``, where
``X`` is the group-by-item 0/1 matrix. Rows are hash-partitioned by group and sorted
within each partition, so the Arrow batches of a partition are streamed and only an
unfinished group is carried from one batch to the next. Groups are cut into chunks of
at most ``chunk`` incidence rows; a chunk's dense matrix covers only the items present
in it (so at most ``chunk`` by ``chunk``, whatever the number of items overall) and is
multiplied by itself (a float32 matrix product, exact for counts below 2**24). Only the non-zero item pairs of each chunk leave Python, and Spark sums
them per pair before the shuffle. A single group with more than ``chunk`` items has
all its item pairs counted once, emitted block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_SCHEMA = "item_a long, item_b long, shared long"


def _pair_counter(chunk: int):
    """The per-partition pair-count function.

    Everything it needs is defined inside it, so Spark ships it to the Python
    workers by value and they need nothing but numpy and pandas installed.
    """
    def chunk_pairs(groups: np.ndarray, items: np.ndarray) -> pd.DataFrame:
        group_codes, group_index = np.unique(groups, return_inverse=True)
        item_codes, item_index = np.unique(items, return_inverse=True)
        matrix = np.zeros((len(group_codes), len(item_codes)), dtype=np.float32)
        matrix[group_index, item_index] = 1.0
        counts = matrix.T @ matrix
        a, b = np.nonzero(np.triu(counts, k=1))
        return pd.DataFrame({"item_a": item_codes[a].astype("int64"), "item_b": item_codes[b].astype("int64"),
                             "shared": counts[a, b].astype("int64")})

    def all_pairs(items: np.ndarray) -> Iterator[pd.DataFrame]:
        """Every pair of a large group's (sorted, distinct) items once, in blocks."""
        n = len(items)
        for lo in range(0, n - 1, chunk):
            first = np.arange(lo, min(lo + chunk, n - 1))
            a = np.repeat(first, n - 1 - first)
            b = np.concatenate([np.arange(i + 1, n) for i in first])
            yield pd.DataFrame({"item_a": items[a].astype("int64"), "item_b": items[b].astype("int64"),
                                "shared": np.ones(len(a), dtype="int64")})

    def chunks(groups: np.ndarray, items: np.ndarray) -> Iterator[pd.DataFrame]:
        """Pair counts of complete groups, cut into chunks of at most ``chunk`` incidence rows."""
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        ends = np.r_[starts[1:], len(groups)]
        lo = 0
        while lo < len(starts):
            if ends[lo] - starts[lo] > chunk:
                yield from all_pairs(items[starts[lo]:ends[lo]])
                lo += 1
                continue
            hi = lo + 1
            while hi < len(starts) and ends[hi] - starts[lo] <= chunk:
                hi += 1
            out = chunk_pairs(groups[starts[lo]:ends[hi - 1]], items[starts[lo]:ends[hi - 1]])
            if len(out):
                yield out
            lo = hi

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Stream a partition sorted by group; the last, maybe unfinished group waits for the next batch."""
        carry_groups = np.empty(0, dtype="int64")
        carry_items = np.empty(0, dtype="int64")
        for batch in batches:
            if not len(batch):
                continue
            groups = np.concatenate([carry_groups, batch["grp"].to_numpy(dtype="int64")])
            items = np.concatenate([carry_items, batch["item"].to_numpy(dtype="int64")])
            last = np.searchsorted(groups, groups[-1], side="left")
            carry_groups, carry_items = groups[last:], items[last:]
            if last:
                yield from chunks(groups[:last], items[:last])
        if len(carry_groups):
            yield from chunks(carry_groups, carry_items)
    return run


def item_pair_counts(incidence: DataFrame, group_col: str, item_col: str, partitions: int | None = None,
                     chunk: int = 4096) -> DataFrame:
    """``(item_a, item_b, shared)`` for every pair of items (``item_a < item_b``) sharing a group.

    ``incidence`` holds (group, item) rows; repeats and nulls are dropped first.
    """
    pairs = (incidence.select(F.col(group_col).cast("long").alias("grp"), F.col(item_col).cast("long").alias("item"))
             .where(F.col("grp").isNotNull() & F.col("item").isNotNull()).distinct())
    parts = partitions or int(incidence.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_group = pairs.repartition(parts, "grp").sortWithinPartitions("grp", "item")
    counted = by_group.mapInPandas(_pair_counter(chunk), schema=PAIR_SCHEMA)
    return counted.groupBy("item_a", "item_b").agg(F.sum("shared").alias("shared"))
