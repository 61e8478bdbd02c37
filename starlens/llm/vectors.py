"""Queries against all rows of an embeddings table, block by block.

Rows are dealt into shards of about ``SHARD`` vectors and queries into blocks of about
``BLOCK``. Each pair of a shard and a block is one group for a search function, so a task
holds one shard and one block whatever the table's size. It builds the shard's index once
and passes the block through it, ``ASKED`` queries at a time. Each group returns its best
rows per query, and only those are ranked for the final answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD = 20_000
BLOCK = 50_000
ASKED = 2_000  # queries that a search function works on at a time


def usable_vectors(embeddings: DataFrame, *more: str) -> DataFrame:
    """``vec_id, vector, shard``: rows whose vector is there and has only finite components, as doubles.

    Vectors of different lengths never share a shard. The columns ``more`` are kept, and rows with a null there left out.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select("vec_id", vector.alias("vector"), *more).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & finite).dropna(subset=["vec_id", *more])
    shards = max(1, -(-rows.count() // SHARD))
    return rows.withColumn("shard", F.struct(F.size("vector").alias("length"),
                                             F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("part")))


def searched(rows: DataFrame, queries: DataFrame, block: Column, blocks: int, search: Callable, schema: str) -> DataFrame:
    """``search(rows, queries)`` for each shard and each block of the queries that name the shard.

    ``queries`` has ``shard`` and ``vector``; ``search`` gets both groups as Arrow tables.
    """
    dealt = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    # Names of their own: rows and queries come from the same table, which leaves equal names ambiguous.
    asked = queries.withColumn("block", block.cast("int"))
    asked = asked.select(*[F.col(c).alias(f"asked_{c}") for c in asked.columns])

    def run(left, right):
        return search(left, right.rename_columns([c.removeprefix("asked_") for c in right.column_names]))
    return (dealt.groupBy("shard", "block").cogroup(asked.groupBy("asked_shard", "asked_block"))
            .applyInArrow(run, schema))


def asked_parts(count: int) -> Iterator[slice]:
    """The places of ``count`` queries, ``ASKED`` at a time."""
    return (slice(i, i + ASKED) for i in range(0, count, ASKED))


def matrix(table: pa.Table) -> np.ndarray:
    """The ``vector`` column as a matrix with a row for each vector."""
    values = table["vector"].combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def best_rows(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their rank from 1; ties to the smaller ``vec_id``.

    A query has ``k`` rows for each shard at most.
    """
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


class Best:
    """The best ``k`` scores and ids found so far for each query, highest first; ties to the smaller id."""

    def __init__(self, count: int, k: int, floor: np.ndarray):
        self.floor = floor.astype(float)
        self.scores = np.full((count, k), -np.inf)
        self.ids = np.full((count, k), np.iinfo(np.int64).max)

    def add(self, asked: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in ``scores``, a row for each of the ``asked`` queries and a column for each of ``ids``."""
        better = (scores >= self.floor[asked, None]).any(1)
        asked, scores = asked[better], scores[better]
        scores = np.concatenate([self.scores[asked], scores], 1)
        ids = np.concatenate([self.ids[asked], np.broadcast_to(ids, (len(asked), len(ids)))], 1)
        order = np.lexsort((ids, -scores), axis=1)[:, :self.ids.shape[1]]
        self.scores[asked] = np.take_along_axis(scores, order, 1)
        self.ids[asked] = np.take_along_axis(ids, order, 1)
        self.floor[asked] = np.maximum(self.floor[asked], self.scores[asked, -1])

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, id, score)`` of everything found."""
        query, place = np.nonzero(self.scores > -np.inf)
        return query, self.ids[query, place], self.scores[query, place]
