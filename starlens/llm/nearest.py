"""Approximate nearest neighbours by counting collisions on single projections.

A shard's unit vectors are projected on ``PROJECTIONS`` random directions and each
projection is kept as a sorted array. A query opens a window around its own projection in
every array. A vector that lies in at least ``COLLISIONS`` of the windows is verified, that
is, its cosine is computed on the original vectors. If the k-th verified vector is not yet
as near as the search radius, the radius grows and every window widens in its sorted array
(virtual rehashing); nothing is hashed again. The last radius covers everything, so a query
always gets its k rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.vectors import BLOCK, asked_parts, best_rows, matrix, searched, usable_vectors

PROJECTIONS = 48
COLLISIONS = 36
WIDTH = 1.4  # half a window, in multiples of the search radius
RADII = (0.25, 0.5, 0.7, 0.9, 1.0, 1.1, 1.2, 1.3, 1.4, 2.0)
FOUND = "query_id long, vec_id long, score double"


def search_shard(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query ids, row ids, cosines)`` of the ``k`` nearest rows found for each query."""
    directions = np.random.default_rng(11).normal(size=(rows.shape[1], PROJECTIONS))
    norms = np.linalg.norm(rows, axis=1)
    keys = (rows / norms[:, None]) @ directions
    order = np.argsort(keys, axis=0, kind="stable").T.copy()
    keys = np.take_along_axis(keys.T, order, axis=1)
    out = [found for part in asked_parts(len(queries))
           for found in _windows_opened(rows, ids, norms, keys, order, queries[part], query_ids[part], directions, k)]
    return tuple(np.concatenate(x) for x in zip(*out))


def _windows_opened(rows: np.ndarray, ids: np.ndarray, norms: np.ndarray, keys: np.ndarray, order: np.ndarray, queries: np.ndarray,
                    query_ids: np.ndarray, directions: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """What :func:`search_shard` finds for each query, from the sorted projections ``keys`` and the rows they belong to."""
    lengths = np.linalg.norm(queries, axis=1)
    centres = (queries / lengths[:, None]) @ directions
    half = np.array([WIDTH * r for r in RADII[:-1]] + [np.inf])
    # The windows' ends in each sorted array, by query, radius and projection.
    lows, highs = (np.stack([np.searchsorted(keys[p], centres[:, p, None] + sign * half, side)
                             for p in range(PROJECTIONS)], 2) for sign, side in ((-1, "left"), (1, "right")))
    for q in range(len(queries)):
        collisions = np.zeros(len(rows), np.int64)
        open_rows = ids != query_ids[q]
        near, score = np.empty(0, np.int64), np.empty(0)
        low = high = lows[q, 0]
        for radius, wider_low, wider_high in zip(RADII, lows[q], highs[q]):
            added = [order[p, a:b] for p in range(PROJECTIONS)
                     for a, b in ((wider_low[p], low[p]), (high[p], wider_high[p])) if b > a]
            low, high = wider_low, wider_high
            if added:
                collisions += np.bincount(np.concatenate(added), minlength=len(rows))
            verified = np.flatnonzero(open_rows & (collisions >= COLLISIONS))
            open_rows[verified] = False
            near = np.concatenate([near, verified])
            score = np.concatenate([score, rows[verified] @ queries[q] / (norms[verified] * lengths[q])])
            best = np.lexsort((ids[near], -score))[:k]
            near, score = near[best], score[best]
            # On unit vectors the squared distance is 2 - 2 * cosine.
            if len(near) == k and 2 - 2 * score[-1] <= radius**2:
                break
        yield np.full(len(near), query_ids[q]), ids[near], score


def _search(k: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(rows) or not len(queries):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        found = search_shard(matrix(rows), rows["vec_id"].to_numpy(), matrix(queries), queries["vec_id"].to_numpy(), k)
        return pa.table(dict(zip(names, found)))
    return run


def nearest_vectors(embeddings: DataFrame, every: int, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of largest cosine found for each query.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; all other rows are candidates, and
    every row is indexed. Ties go to the smaller id. Vectors that are null, empty or zero, or hold null
    or non-finite components, take no part; vectors are compared with those of their own length.
    """
    rows = usable_vectors(embeddings).where(F.exists("vector", lambda x: x != 0))
    queries = rows.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"])
    shards = rows.select("shard").distinct().withColumnRenamed("shard", "other")
    asked = (queries.join(shards, F.col("shard.length") == F.col("other.length")).drop("shard")
             .withColumnRenamed("other", "shard"))
    blocks = max(1, -(-queries.count() // BLOCK))
    return best_rows(searched(rows, asked, F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)), blocks, _search(k), FOUND), k)


def run_nearest_vectors(spark, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one by cosine."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), every=50, k=5)
